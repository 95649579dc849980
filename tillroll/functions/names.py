"""File name rules that determine ingestion eligibility, landing paths and table names."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillroll.functions.text import lower_case
from tillroll.functions.values import as_column, matches

# The token that marks a warehouse feed, the two file classes, and the prefix for table names
# that would otherwise be empty or start with a digit.
WAREHOUSE_TOKEN = "iidw_"
WAREHOUSE_CLASS = "warehouse_data"
ADHOC_CLASS = "adhoc_data"
TABLE_PREFIX = "ii"

# Common file system and catalog name limits, leaving room for a suffix.
MAX_SEGMENT_BYTES = 240
MAX_CATALOG_NAME = 128


def is_ingestible(file_name: Column | str, extension: str) -> Column:
    """Check that a file has this exact extension and is at the top level of its drop folder."""
    return F.endswith(file_name, F.lit(extension)) & (F.instr(file_name, "/") == 0)


def file_class(file_name: Column | str) -> Column:
    """Return the warehouse class if the name contains the token (case-sensitive), else ad hoc."""
    is_feed = F.contains(file_name, F.lit(WAREHOUSE_TOKEN))
    return F.when(is_feed, WAREHOUSE_CLASS).otherwise(ADHOC_CLASS)


def landing_folder(organization: Column | str, file_class: Column | str) -> Column:
    return F.format_string("%s/data/%s/", organization, file_class)


def file_stem(file_name: Column | str) -> Column:
    """Remove ``.csv``, ``.json``, spaces and underscores from a file name."""
    return F.translate(
        F.replace(F.replace(file_name, F.lit(".csv")), F.lit(".json")), " _", ""
    )


def table_name(file_name: Column | str) -> Column:
    """Return the lowercased file stem, prefixed if it is empty or starts with a digit."""
    return F.regexp_replace(
        lower_case(file_stem(file_name)), r"\A(?=[0-9]|\z)", TABLE_PREFIX
    )


def catalog_name(table: Column | str) -> Column:
    """Return a catalog-safe table name, escaping by code point: ``é`` becomes ``_e9_``.

    If the escaped name is too long for a catalog, it is truncated and suffixed with a hash.
    """
    name = _escape_chars(table, "[^a-z0-9]", "_%x_")
    hashed = F.concat(F.substring(name, 1, MAX_CATALOG_NAME - 64), F.sha2(table, 256))
    return F.when(F.length(name) < MAX_CATALOG_NAME, name).otherwise(hashed)


def encode_path_segment(text: Column | str, extra_unsafe_chars: str = "") -> Column:
    """Convert text to a file name by percent-encoding characters that are unsafe in paths.

    A name that is too long for a file system is split into subdirectories, joined by ``%/%``.
    """
    name = _escape_chars(text, rf"[\x00-\x1f\x7f/\\:%{extra_unsafe_chars}]", "%%%02X")
    nested = F.regexp_replace(name, f"(?s).{{{MAX_SEGMENT_BYTES // 4}}}(?=.)", "$0%/%")
    return F.when(F.octet_length(name) <= MAX_SEGMENT_BYTES, name).otherwise(nested)


def folder_name(text: Column | str) -> Column:
    """Encode text as a non-empty path segment that Spark won't treat as hidden or as a glob."""
    name = encode_path_segment(text, r"*?\[\]{}")
    for pattern, replacement in {r"\A\.": "%2E", r"\A_": "%5F", r"\A\z": "%"}.items():
        name = F.regexp_replace(name, pattern, replacement)
    return name


def escape_reserved(name: Column | str, reserved: Sequence[str]) -> Column:
    """Append an underscore to reserved names and names that collide with their escaped forms."""
    return F.regexp_replace(name, rf"\A((?:{'|'.join(reserved)})_*)\z", "$1_")


def unescape_reserved(name: Column | str, reserved: Sequence[str]) -> Column:
    """Undo ``escape_reserved``."""
    return F.regexp_replace(name, rf"\A((?:{'|'.join(reserved)})_*)_\z", "$1")


def _escape_chars(text: Column | str, unsafe_pattern: str, code_format: str) -> Column:
    """Replace each character matching ``unsafe_pattern`` with its formatted code point."""

    def escape(character: Column) -> Column:
        code = F.format_string(code_format, F.ascii(character))
        return F.when(matches(character, unsafe_pattern), code).otherwise(character)

    escaped = F.array_join(
        F.transform(F.regexp_extract_all(text, F.lit("(?s)."), 0), escape), ""
    )
    return F.when(F.rlike(text, F.lit(unsafe_pattern)), escaped).otherwise(
        as_column(text)
    )
