"""Column expressions shared by the corpus operators."""

from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.sources.warehouse import quote_identifier

# A word is a sequence of characters other than ASCII whitespace.
WORD = r"[^\x20\x09-\x0D]+"


def column(name: str) -> Column:
    """Reference a column by its exact name, treating dots literally."""
    return F.col(quote_identifier(name))


def sanitize_text(name: str) -> Column:
    """Cast a column to string, replacing null with ``""`` and invalid UTF-8 with U+FFFD."""
    return F.make_valid_utf8(F.coalesce(column(name).cast("string"), F.lit("")))


def select_id_and_text(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Select only ``doc_id`` and ``text`` to allow column pruning and avoid name collisions."""
    return docs.select(
        column(id_col).cast("bigint").alias("doc_id"),
        sanitize_text(text_col).alias("text"),
    )


def row_hash(column_names: Iterable[str]) -> Column:
    """Hash columns of any type, taking the positions of nulls into account."""
    return F.xxhash64(
        *(F.xxhash64(column(name).cast("string")) for name in column_names)
    )


def word_count(text: Column) -> Column:
    return F.regexp_count(text, F.lit(WORD)).cast("bigint")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once per row despite optimizer inlining."""
    return F.transform(F.array(value), body)[0]
