"""Deduplicate runs of lines across a corpus, using only built-in DataFrame functions.

A single line can repeat by chance, but several in a row indicate boilerplate or copied text. Each
window of consecutive lines is hashed, a min aggregate finds the first occurrence of each repeated
window, and the lines covered by later occurrences are removed. Only the last step shuffles text.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm.columns import WORD, column, let
from tillroll.operators.frames import aggregate, derive
from tillroll.operators.joins import lookup_join, materialize_for_stats
from tillroll.scratch import materialize

_DOCUMENT_KEY = ["doc_id", "text_hash"]
# Use two 64-bit hashes, since a single hash would collide across billions of windows.
_WINDOW_KEY = ["high", "low"]


def remove_repeated_lines(
    docs: DataFrame,
    *,
    window_lines: int = 3,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Remove each window of ``window_lines`` lines that also occurs earlier, by id and line number.

    Text is split on line feeds and lines are compared exactly, always against the original input.
    Blank lines don't count towards a window and are removed only from inside a removed window.
    Every row is returned with all its columns and its remaining text, plus ``n_lines`` and
    ``n_removed``. Both count only lines containing a word, and replace any columns of those names.

    Null and empty texts, texts with too few lines and rows with a null id are left unchanged; long
    texts are not truncated. Duplicate rows share the same position and have the same lines
    removed. An empty table returns no rows.
    """
    if window_lines < 1:
        raise ValueError("A window needs at least one line")
    text = column(text_col).cast("string")
    keys = [
        column(id_col).cast("bigint").alias("doc_id"),
        F.hash(text).alias("text_hash"),
    ]
    # Project the keys first; in the same select as the generator, the text is rehashed per window.
    keyed = docs.select(*keys, text.alias("text")).where("doc_id IS NOT NULL")
    windows = keyed.select(
        *_DOCUMENT_KEY, F.inline(_hash_line_windows(F.col("text"), window_lines))
    )
    rows = docs.select(*keys, F.struct(*map(column, docs.columns)).alias("row"))
    joined = rows.join(
        _find_lines_to_remove(materialize(windows)), _DOCUMENT_KEY, "left"
    )

    deduplicated = _remove_lines(
        F.col("row")[text_col].cast("string"), F.coalesce("covered", F.array())
    )
    replacements = {text_col.lower(): F.col("cut.text")}
    retained_cols = [
        name for name in docs.columns if name.lower() not in ("n_lines", "n_removed")
    ]
    return joined.select("row", F.explode(F.array(deduplicated)).alias("cut")).select(
        *(
            replacements.get(name.lower(), F.col("row")[name]).alias(name)
            for name in retained_cols
        ),
        "cut.n_lines",
        "cut.n_removed",
    )


def _hash_line_windows(text: Column, width: int) -> Column:
    """Return the first and last line number and the two hashes of each sliding window."""

    def hash_line(line: Column, line_number: Column) -> Column:
        entry = F.struct(line_number.alias("at"), F.xxhash64(line).alias("hash"))
        return F.when(line.rlike(WORD), entry)

    def build_windows(lines: Column) -> Column:
        def hash_window(first_line: Column, index: Column) -> Column:
            hashes = [lines[index + offset]["hash"] for offset in range(width)]
            return F.struct(
                first_line["at"].alias("first"),
                lines[index + width - 1]["at"].alias("last"),
                F.xxhash64(*hashes).alias("high"),
                F.xxhash64(F.lit(1), *hashes).alias("low"),
            )

        n_windows = F.greatest(F.size(lines) - width + 1, F.lit(0))
        return F.transform(F.slice(lines, 1, n_windows), hash_window)

    return let(
        F.array_compact(F.transform(F.split(text, "\n"), hash_line)), build_windows
    )


def _find_lines_to_remove(windows: DataFrame) -> DataFrame:
    """Return the line numbers to remove for each document that has any."""
    # Encode (doc_id, line) as one sortable number so that min() remains a hash aggregate.
    occurrences = derive(
        windows, place=f"CAST(doc_id AS decimal(19)) * {1 << 31} + first"
    )
    window_stats = aggregate(
        occurrences, _WINDOW_KEY, first_place="min(place)", places="count(*)"
    )
    repeated = materialize_for_stats(window_stats.where("places > 1").drop("places"))
    matches = lookup_join(
        occurrences, repeated, _WINDOW_KEY, spread_by=["doc_id", "first"], how="inner"
    )
    covered_expr = "array_distinct(flatten(collect_set(sequence(first, last))))"
    return aggregate(
        matches.where("place > first_place"), _DOCUMENT_KEY, covered=covered_expr
    )


def _remove_lines(text: Column, covered: Column) -> Column:
    """Drop the ``covered`` lines and return a struct of ``text``, ``n_lines`` and ``n_removed``."""

    def count_non_blank(lines: Column) -> Column:
        return F.size(F.filter(lines, lambda line: line.rlike(WORD))).cast("bigint")

    def drop_covered_lines(lines: Column) -> Column:
        def select_lines(line_numbers: Column) -> Column:
            return F.transform(
                line_numbers, lambda line_number: F.get(lines, line_number)
            )

        remaining = select_lines(
            F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), covered)
        )
        return F.struct(
            F.when(F.size(covered) > 0, F.array_join(remaining, "\n"))
            .otherwise(text)
            .alias("text"),
            count_non_blank(lines).alias("n_lines"),
            count_non_blank(select_lines(covered)).alias("n_removed"),
        )

    return let(F.split(F.coalesce(text, F.lit("")), "\n"), drop_covered_lines)
