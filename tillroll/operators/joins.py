"""Skew-tolerant many-to-one joins, for when one key (including null) dominates the rows.

A table under the session's broadcast threshold is broadcast, so skew doesn't matter. Otherwise,
hot keys are detected by sampling; their rows are salted and the matching lookup rows are
replicated per salt. The sample only affects partitioning and never changes the result.
"""

import math
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import cached_property, lru_cache

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from tillroll.scratch import materialize

SAMPLE_FRACTION = 0.01
MIN_SAMPLED_ROWS = 10
# Any remaining keys hold at most 0.1% of the rows each and are left to AQE skew handling.
MAX_HOT_KEYS = 999
SALTS_PER_PARTITION = 8
KEY_RANGE_BITS = 7
ROWS_PER_TASK = 500_000
# Repeated arrays, such as CSV headers, can compress 1000x in Parquet.
ARRAY_COMPRESSION = 1000
MAX_UNPACKED_BYTES = 128 << 20


@dataclass(frozen=True)
class HotKeys:
    """Hashes of the join keys to salt, and the number of salt buckets per key."""

    hashes: tuple[int, ...] = ()
    slices: int = 1

    def include(self, keys: Sequence[str]) -> Column:
        """Return a condition matching rows with a hot key. ``hashes`` must not be empty."""
        return F.expr(
            f"xxhash64({', '.join(keys)}) IN ({', '.join(map(str, self.hashes))})"
        )


class KeySample:
    """Detects hot keys for several joins on one DataFrame, using a single lazy sample."""

    def __init__(self, rows: DataFrame, key_sets: Iterable[Sequence[str]]):
        self._rows = rows
        self._key_sets = list(map(tuple, key_sets))

    def hot_keys(self, keys: Sequence[str]) -> HotKeys:
        """Return the keys that would each fill a significant part of a shuffle partition."""
        index = self._key_sets.index(tuple(keys))
        top = sorted(
            (row for row in self._counts if row.pos == index), key=lambda row: row.rank
        )
        if not top:
            return HotKeys()
        total, *key_counts = top
        rows_per_salt = total.n / (shuffle_partitions(self._rows) * SALTS_PER_PARTITION)
        hashes = [
            row.col
            for row in key_counts
            if row.n > max(rows_per_salt, MIN_SAMPLED_ROWS)
        ]
        return HotKeys(tuple(hashes), math.ceil(key_counts[0].n / rows_per_salt))

    @cached_property
    def _counts(self) -> list[Row]:
        """The sample size and the counts of the most frequent hashes, for each key set."""
        if _is_small_on_disk(self._rows):
            return []
        key_columns = sorted({name for keys in self._key_sets for name in keys})
        sample = self._rows.select(*key_columns).sample(SAMPLE_FRACTION, seed=0)
        hash_array = F.array([F.xxhash64(*keys) for keys in self._key_sets])
        hashes = sample.select(F.posexplode(hash_array))
        counts = hashes.groupingSets([["pos", "col"], ["pos"]], "pos", "col").count()
        rank = "row_number() OVER (PARTITION BY pos ORDER BY count DESC, col) AS rank"
        ranked = counts.selectExpr("pos", "col", "count AS n", rank)
        return ranked.where(f"rank <= {MAX_HOT_KEYS + 1}").collect()


def shuffle_partitions(rows: DataFrame) -> int:
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def estimate_task_count(*tables: DataFrame) -> int | None:
    """Return a task count that bounds rows per task for these stored tables; None if all are small.

    Spark sizes tasks by compressed bytes, which can put many millions of narrow rows in one task.
    """
    large = [table for table in tables if not _is_small_on_disk(table)]
    if not large:
        return None
    cores = min(
        large[0].sparkSession.sparkContext.defaultParallelism,
        shuffle_partitions(large[0]),
    )
    return cores * (max(map(_row_count, large)) // (cores * ROWS_PER_TASK) + 1)


def fits_broadcast(table: DataFrame) -> bool:
    """Return whether a table is under the broadcast threshold and stays small uncompressed."""
    return _is_small_on_disk(table) and not _exceeds_unpacked_limit(table)


def materialize_for_stats(table: DataFrame) -> DataFrame:
    """Materialize a table that may be far smaller than its input, so joins see its actual size."""
    return table if _is_small_on_disk(table) else materialize(table)


def salted_join(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    hot_keys: HotKeys,
    spread_by: Sequence[str],
    how: str,
    tasks: int | None = None,
) -> DataFrame:
    """Join on ``keys``, salting the rows of each hot key with a hash of ``spread_by``.

    The salt is deterministic, so a retried task sends every row to the same partition.
    For a full outer join, every hot key must occur in ``rows``. If ``tasks`` is given, a shuffle
    join runs in at least that many tasks and relies solely on ``hot_keys`` to handle skew.
    """
    if not hot_keys.hashes:
        return _join_with_task_count(rows, table, list(keys), how, tasks)
    is_hot = hot_keys.include(keys)
    is_replicated = is_hot & F.expr(" AND ".join(f"{key} IS NOT NULL" for key in keys))
    salt = F.when(is_hot, F.pmod(F.hash(*spread_by), F.lit(hot_keys.slices))).otherwise(
        0
    )
    all_salts = F.sequence(
        F.lit(0), F.when(is_replicated, hot_keys.slices - 1).otherwise(0)
    )
    left = rows.withColumns({"_salt": salt, "_row": F.lit(True)})
    right = table.withColumn("_salt", F.explode(all_salts))
    joined = _join_with_task_count(left, right, [*keys, "_salt"], how, tasks)
    if how == "full":
        joined = joined.where(F.isnotnull("_row") | ~is_replicated)
    return joined.drop("_salt", "_row")


class LookupJoin:
    """A join strategy for ``rows``, chosen once and reused for lookup tables the size of ``like``.

    ``spread_by`` names the columns to salt by, which should vary within a key. ``key_source`` is
    a DataFrame with the same key columns and distribution that is cheaper to sample than ``rows``,
    or a sample shared by several joins. A shuffle join runs in at least ``tasks`` tasks.
    """

    def __init__(
        self,
        rows: DataFrame,
        keys: Sequence[str],
        *,
        like: DataFrame,
        spread_by: Sequence[str],
        key_source: DataFrame | KeySample | None = None,
        tasks: int | None = None,
    ):
        self._rows = rows
        self._keys = list(keys)
        self._spread_by = spread_by
        self._tasks = tasks
        self._broadcast = fits_broadcast(like)
        self._hot = HotKeys()
        if not self._broadcast:
            source = rows if key_source is None else key_source
            sample = (
                source if isinstance(source, KeySample) else KeySample(source, [keys])
            )
            self._hot = sample.hot_keys(keys)

    def join(self, table: DataFrame, how: str = "left") -> DataFrame:
        """Join the rows to ``table``. Supports inner, left and semi joins."""
        if self._broadcast:
            return self._rows.join(F.broadcast(table), self._keys, how)
        if _is_small_on_disk(table):
            # Force a sort-merge join, or Spark would auto-broadcast based on the size on disk.
            table = table.hint("merge")
        return salted_join(
            self._rows, table, self._keys, self._hot, self._spread_by, how, self._tasks
        )


def lookup_join(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    *,
    spread_by: Sequence[str],
    how: str = "left",
    key_source: DataFrame | KeySample | None = None,
    tasks: int | None = None,
) -> DataFrame:
    """Join ``rows`` to a lookup table that has one or a few rows per key."""
    strategy = LookupJoin(
        rows, keys, like=table, spread_by=spread_by, key_source=key_source, tasks=tasks
    )
    return strategy.join(table, how)


def prune_by_key_ranges(table: DataFrame, rows: DataFrame, key: str) -> DataFrame:
    """Filter ``table`` to a few ranges of an integer key that cover all keys in ``rows``.

    The range predicates are pushed down to the scan. If the table is stored roughly in key order,
    joining a small batch to it reads little more than the matching data.
    """
    min_key, max_key = rows.selectExpr(f"min({key})", f"max({key})").first()
    if min_key is None:
        return table.limit(0)
    shift = max((max_key - min_key).bit_length() - KEY_RANGE_BITS, 0)
    buckets = (
        rows.groupBy(F.shiftright(key, shift)).agg(F.min(key), F.max(key)).collect()
    )
    ranges: list[list[int]] = []
    for bucket, first, last in sorted(buckets):
        if ranges and ranges[-1][1] >> shift == bucket - 1:
            ranges[-1][1] = last
        else:
            ranges.append([first, last])
    return table.where(
        " OR ".join(f"{key} BETWEEN {first} AND {last}" for first, last in ranges)
    )


def _join_with_task_count(
    rows: DataFrame, table: DataFrame, keys: list[str], how: str, tasks: int | None
) -> DataFrame:
    # Spark broadcasts a small table and avoids the shuffle, except in a full outer join.
    if tasks and (how == "full" or not _is_small_on_disk(table)):
        # Spark would increase a lower count itself, and then stop adapting the plan to real sizes.
        tasks = max(tasks, shuffle_partitions(rows))
        rows = rows.repartition(tasks, *keys)
        table = table.repartition(tasks, *keys)
    return rows.join(table, keys, how)


@lru_cache(maxsize=16)
def _row_count(table: DataFrame) -> int:
    return table.count()


def _size_on_disk(table: DataFrame) -> int:
    """Return the optimizer's size estimate in bytes, which is based on input file sizes."""
    return int(str(table._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def _is_small_on_disk(table: DataFrame) -> bool:
    return (
        _size_on_disk(table) <= table.sparkSession._jconf.autoBroadcastJoinThreshold()
    )


def _exceeds_unpacked_limit(table: DataFrame) -> bool:
    has_arrays = any("array<" in data_type for _, data_type in table.dtypes)
    if not has_arrays or _size_on_disk(table) * ARRAY_COMPRESSION <= MAX_UNPACKED_BYTES:
        return False
    (unpacked_bytes,) = table.selectExpr(
        "sum(octet_length(to_json(struct(*))))"
    ).first()
    return (unpacked_bytes or 0) > MAX_UNPACKED_BYTES
