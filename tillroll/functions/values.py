"""Strict parsers for exported strings. Malformed values and the null marker become null."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Sentinel that the receipt exporter writes for a missing value.
NULL_MARKER = "(null)"
AMOUNT_TYPE = "decimal(18,4)"

_AMOUNT_PATTERN = r" *-?[0-9]{1,14}(\.[0-9]{1,4})? *"
_DATE_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIMESTAMP_PATTERN = (
    _DATE_PATTERN + r" ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9](\.[0-9]{1,6})?"
)
_ID_PATTERN = r"[0-9]{1,18}"


def as_column(value: Column | str) -> Column:
    return F.col(value) if isinstance(value, str) else value


def matches(text: Column | str, pattern: str) -> Column:
    """Check that the entire string, including any trailing newline, matches the pattern."""
    return F.rlike(text, F.lit(rf"\A(?:{pattern})\z"))


def to_amount(text: Column | str) -> Column:
    """Parse a plain decimal (up to 14 integer and 4 fractional digits), optionally space-padded."""
    return _cast_if_matches(text, _AMOUNT_PATTERN, AMOUNT_TYPE)


def to_date(text: Column | str) -> Column:
    """Parse a date in ``YYYY-MM-DD`` format."""
    return _cast_if_matches(text, _DATE_PATTERN, "date")


def to_time(text: Column | str) -> Column:
    """Parse ``YYYY-MM-DD HH:MM:SS``, with optional fractional seconds, as ``timestamp_ntz``."""
    return _cast_if_matches(text, _TIMESTAMP_PATTERN, "timestamp_ntz")


def to_id(text: Column | str) -> Column:
    """Parse an unsigned integer of up to 18 digits."""
    return _cast_if_matches(text, _ID_PATTERN, "bigint")


def empty_to_null(text: Column | str) -> Column:
    """Convert empty strings to null, preserving whitespace-only strings."""
    return F.nullif(text, F.lit(""))


def utc_to_mst(timestamp: Column | str) -> Column:
    """Convert UTC to Mountain Standard Time (fixed UTC-7, no daylight saving time)."""
    return as_column(timestamp) - F.expr("INTERVAL 7 HOURS")


def age_in_year(year: int, birth_date: Column | str) -> Column:
    """Return the age reached during ``year``, ignoring month and day."""
    return F.lit(year) - F.year(birth_date)


def _cast_if_matches(text: Column | str, pattern: str, data_type: str) -> Column:
    return F.when(matches(text, pattern), as_column(text).try_cast(data_type))
