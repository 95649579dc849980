"""Represent exact duplicate rows as a single row with a count.

Joining tables that both have duplicates of a key emits their Cartesian product. Deduplicating
first and multiplying the counts gives the same aggregates from a single row.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tillroll.operators.frames import aggregate, derive
from tillroll.operators.joins import HotKeys, KeySample, shuffle_partitions

COPIES_PER_CHUNK = 1000


def repartition_by_key(
    df: DataFrame, keys: Sequence[str], weight_col: str, tasks: int, hot_keys: HotKeys
) -> DataFrame:
    """Hash-partition rows by ``keys`` into ``tasks`` partitions ahead of an aggregation.

    When most keys are rare, map-side aggregation holds a whole input split in memory for little
    benefit. Only identical rows with hot keys are pre-aggregated, summing ``weight_col``.
    """
    if hot_keys.hashes:
        is_hot = hot_keys.include(keys)
        group_cols = df.drop(weight_col).columns
        pre_aggregated = aggregate(
            df.where(is_hot), group_cols, **{weight_col: f"sum({weight_col})"}
        )
        df = df.where(~is_hot).unionByName(pre_aggregated)
    return df.repartition(tasks, *keys)


def deduplicate_with_counts(
    df: DataFrame,
    key: str,
    count_col: str = "copies",
    tasks: int | None = None,
    sample: KeySample | None = None,
) -> DataFrame:
    """Return one row per ``key`` with its row count. Rows with the same key must be identical.

    For large tables, set ``tasks`` to the partition count; tables with the same count then join on
    the key without another shuffle. Pass ``sample`` to avoid resampling for hot keys.
    """
    value_aggs = {name: f"first({name})" for name in df.columns if name != key}
    counted = derive(df, **{count_col: "1L"})
    if tasks:
        hot_keys = (sample or KeySample(df, [[key]])).hot_keys([key])
        counted = repartition_by_key(counted, [key], count_col, tasks, hot_keys)
    return aggregate(counted, [key], **value_aggs, **{count_col: f"sum({count_col})"})


def expand_duplicates(df: DataFrame, spread: bool) -> DataFrame:
    """Repeat each row ``copies`` times, replacing that column with a zero-based ``copy_no``.

    Rows are exploded in bounded-size chunks. ``spread`` first repartitions the chunks across all
    tasks, which is worth the shuffle when some rows have very many duplicates.
    """
    chunks = derive(
        df, _start=f"explode(sequence(0L, copies - 1, {COPIES_PER_CHUNK}L))"
    )
    if spread:
        chunks = chunks.repartition(shuffle_partitions(df))
    copy_no_expr = (
        f"explode(sequence(_start, least(_start + {COPIES_PER_CHUNK}, copies) - 1))"
    )
    return derive(chunks, copy_no=copy_no_expr).drop("_start", "copies")


def deduplicate_within_batches(df: DataFrame, key: str) -> DataFrame:
    """Keep the first row per ``key`` within each Arrow batch.

    Streaming deduplication has no map-side step of its own. This adds one without a shuffle, so
    duplicates of a hot key don't overload the single task that processes it.
    """

    def deduplicate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            _, first_indices = np.unique(batch[key], return_index=True)
            yield batch.take(first_indices)

    return df.mapInArrow(deduplicate, df.schema)
