"""Column expressions for parsing CSV lines into arrays of fields.

Each delivered file has its own header, so there is no single schema to pass to ``from_csv``,
which would also silently repair malformed quoting. The regexes use possessive quantifiers to
match in linear time and avoid stack overflows on long lines.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillroll.functions.text import lower_case
from tillroll.functions.values import matches

FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"|(?!")[^,]*+)'


def split_fields(line: Column | str) -> Column:
    """Split a CSV line into unquoted fields, or return null if a quoted field is malformed.

    A quote is special only at the start of a field; backslashes and spaces are always literal.
    """
    tokens = F.regexp_extract_all(
        F.concat(line, F.lit(",")), F.lit(f"({FIELD_PATTERN}),")
    )
    return F.when(F.instr(line, '"') == 0, F.split(line, ",")).when(
        matches(line, f"{FIELD_PATTERN}(?:,{FIELD_PATTERN})*+"),
        F.transform(tokens, _unquote),
    )


def quote_field(value: Column | str) -> Column:
    """Format a value as a CSV field, quoting it only if needed. Null becomes an empty field."""
    quoted = F.concat(F.lit('"'), F.replace(value, F.lit('"'), F.lit('""')), F.lit('"'))
    needs_quotes = F.rlike(value, F.lit(r'[",\x00-\x1f]|\A | \z'))
    return F.when(needs_quotes, quoted).otherwise(F.coalesce(value, F.lit("")))


def unique_names(header: Column | str) -> Column:
    """Make header names unique, ignoring case.

    An empty name becomes ``Unnamed: <index>``, and a duplicate name is suffixed with ``a``
    until it is unique.
    """
    names = F.transform(
        header,
        lambda name, i: F.when(name != "", name).otherwise(
            F.format_string("Unnamed: %d", i)
        ),
    )
    keys = F.aggregate(
        names, F.expr("CAST(array() AS array<string>)"), _append_unique_key
    )
    return F.zip_with(
        names,
        keys,
        lambda name, key: _pad_name(name, F.length(key) - F.length(lower_case(name))),
    )


def _unquote(token: Column) -> Column:
    inner = F.replace(
        F.substr(token, F.lit(2), F.length(token) - 2), F.lit('""'), F.lit('"')
    )
    return F.when(F.startswith(token, F.lit('"')), inner).otherwise(token)


def _append_unique_key(taken: Column, name: Column) -> Column:
    """Append lowercased ``name`` to ``taken``, using the shortest suffix that makes it unique."""
    max_padding = F.when(
        F.array_contains(taken, lower_case(name)), F.size(taken)
    ).otherwise(0)
    candidates = F.transform(
        F.sequence(F.lit(0), max_padding),
        lambda padding: lower_case(_pad_name(name, padding)),
    )
    return F.array_append(taken, F.get(F.array_except(candidates, taken), 0))


def _pad_name(name: Column, padding: Column) -> Column:
    return F.concat(name, F.repeat(F.lit("a"), padding))
