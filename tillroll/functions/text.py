"""String expressions whose results don't depend on the session's locale or time zone."""

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillroll.functions.values import as_column, matches

_JSON_SPACE = r"[ \t\r\n]*+"
_JSON_STRING = r'"(?:[^"\\\x00-\x1f]++|\\["\\/bfnrt]|\\u[0-9a-fA-F]{4})*+"'
_JSON_MEMBER = _JSON_SPACE.join([_JSON_STRING, ":", f"(?:{_JSON_STRING}|null)", ""])
_JSON_MEMBERS = f"(?:{_JSON_MEMBER}(?:,{_JSON_SPACE}{_JSON_MEMBER})*+)?"


def lower_case(text: Column | str) -> Column:
    """Lowercase Unicode text, with a fast path for ASCII.

    Spark's ``lower`` spends seconds loading case tables on its first call in each JVM, so it
    is only called for text whose non-ASCII characters might change.
    """
    ascii_lower = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return F.when(F.rlike(text, F.lit(r"[^\p{ASCII}\p{Ll}]")), F.lower(text)).otherwise(
        ascii_lower
    )


def ctime_text(time: Column | str) -> Column:
    """A wall-clock time as text like ``Tue Mar  5 07:04:09 2024``."""
    date = as_column(time).cast("date")
    parts = [F.dayname(date), F.monthname(date), F.day(date)]
    parts += [F.hour(time), F.minute(time), F.second(time), F.year(date)]
    return F.when(
        F.isnotnull(time), F.format_string("%s %s %2d %02d:%02d:%02d %d", *parts)
    )


def is_json_string_object(line: Column | str) -> Column:
    """Check that a line is exactly one valid JSON object whose values are all strings or null.

    Spark's parser is more lenient: it coerces numbers to strings and ignores trailing content.
    """
    return matches(line, _JSON_SPACE.join(["", r"\{", _JSON_MEMBERS + r"\}", ""]))
