"""Corpus-wide hash aggregation for operators that emit roughly one hash per word.

Shuffling one row per hash would move several times the size of the corpus. Instead, documents
are hash-partitioned once, by ID, into blocks of a few megabytes. Each block pre-aggregates its
hashes and sends them to their buckets as packed requests. A bucket replies only for hashes whose
global aggregate differs from the block's partial aggregate. The block then recomputes its hashes
and applies those updates.

This avoids skew: a bucket receives even a frequent hash at most once per block, and duplicate
documents have different IDs, so they are distributed across blocks. Every step is a pure function
of shuffled rows, so Spark can recompute it if an executor is lost.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass, replace
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.arrays import pack_lists, concat_ranges, run_bounds, unpack_lists
from tillroll.operators.frames import derive, union_all
from tillroll.operators.joins import shuffle_partitions

BLOCK_BYTES = 6 << 20
# Per-row overhead, so that block size stays bounded even when the texts are empty.
ROW_BYTES = 32
# Above this many blocks, each task processes several sequentially. One task per block would
# require millions of shuffle partitions for a multi-terabyte corpus.
MAX_PARTITIONS = 100_000

_REQUEST_SCHEMA = "bucket int, block int, first_slot bigint, keys binary, values binary"
_REPLY_SCHEMA = "block int, slots binary, values binary"


class Entries(NamedTuple):
    """A block's hashes, integer values and routing keys. Equal hashes need equal ``routes``."""

    hashes: np.ndarray
    values: np.ndarray
    routes: np.ndarray

    @classmethod
    def occurrences(cls, hashes: np.ndarray) -> "Entries":
        return cls(hashes, np.broadcast_to(np.int64(1), hashes.shape), hashes)


@dataclass(frozen=True)
class HashAggregation:
    """Defines how the values for each hash are aggregated across the corpus.

    The high 32 bits of the routing key select the bucket, and only the low ``key_type`` bits of
    the hash are shuffled. Hashes that collide on both share one aggregate across all blocks.
    """

    name: str
    combine: np.ufunc
    key_type: type


class Block:
    """One block's documents, sorted by ID with nulls last, and its aggregation replies."""

    def __init__(self, docs: pa.Table, replies: pa.Table | None, num_buckets: int):
        docs = docs.sort_by("doc_id")
        self.doc_ids = docs["doc_id"].combine_chunks()
        self.texts = docs["text"].combine_chunks()
        self._number = docs["block"][0].as_py()
        self._replies = replies
        self._buckets = num_buckets

    def requests(self, agg: HashAggregation, entries: Entries) -> pa.Table:
        """Pack the block's distinct hashes and partial aggregates into one row per bucket."""
        runs, buckets, slots = self._arrange(entries)
        keys = runs.first(entries.hashes)[slots].astype(agg.key_type)
        bounds = run_bounds(buckets)
        columns = {
            "bucket": buckets[bounds[:-1]],
            "block": np.full(len(bounds) - 1, self._number, np.int32),
            "first_slot": bounds[:-1],
            "keys": pack_lists(keys, bounds),
            "values": pack_lists(
                runs.reduce(agg.combine, entries.values)[slots], bounds
            ),
        }
        return pa.table(columns)

    def totals(self, agg: HashAggregation, entries: Entries) -> np.ndarray:
        """Return each entry's global aggregate. Entries must match those passed to ``requests``."""
        runs, _, slots = self._arrange(entries)
        totals = runs.reduce(agg.combine, entries.values)
        replies = self._replies.filter(pc.equal(self._replies["tally"], agg.name))
        changed, _ = unpack_lists(replies["slots"], np.uint32)
        totals[slots[changed]], _ = unpack_lists(replies["values"], np.int64)
        return runs.spread(totals)

    def _arrange(self, entries: Entries) -> tuple["_Runs", np.ndarray, np.ndarray]:
        """Return the hash groups, their sorted bucket IDs and the group index for each slot."""
        runs = _Runs(entries.hashes)
        buckets = ((runs.first(entries.routes) >> 32) * self._buckets >> 32).astype(
            np.int32
        )
        slots = np.argsort(buckets, kind="stable")
        return runs, buckets[slots], slots


@dataclass(frozen=True)
class TextBlocks:
    """Documents partitioned into blocks. All passes of a query reuse the same document shuffle."""

    docs: DataFrame
    count: int
    partitions: int
    replies: tuple[DataFrame, ...] = ()

    @classmethod
    def of(cls, docs: DataFrame) -> "TextBlocks":
        """Hash-partition rows of ``doc_id`` and non-null ``text`` into blocks."""
        (total_bytes,) = docs.selectExpr(
            f"sum(octet_length(text) + {ROW_BYTES}L)"
        ).first()
        parallelism = docs.sparkSession.sparkContext.defaultParallelism
        count = max(math.ceil((total_bytes or 0) / BLOCK_BYTES), parallelism)
        partitions = max(min(count, MAX_PARTITIONS), shuffle_partitions(docs))
        block_id = f"int(pmod(xxhash64(coalesce(doc_id, xxhash64(text))), {count}))"
        return cls(
            derive(docs, block=block_id).repartition(partitions, "block"),
            count,
            partitions,
        )

    def map(self, func: Callable[[Block], pa.Table], schema: str) -> DataFrame:
        """Apply ``func`` to each block and return the combined rows."""
        num_buckets = self.count
        grouped = self.docs.groupBy("block")
        if not self.replies:
            return grouped.applyInArrow(
                lambda docs: func(Block(docs, None, num_buckets)), schema
            )
        replies = (
            union_all(self.replies)
            .repartition(self.partitions, "block")
            .groupBy("block")
        )
        return grouped.cogroup(replies).applyInArrow(
            lambda docs, block_replies: func(Block(docs, block_replies, num_buckets)),
            schema,
        )

    def with_tally(
        self, agg: HashAggregation, get_entries: Callable[[Block], Entries]
    ) -> "TextBlocks":
        """Return a copy with a global aggregation whose results are read via ``Block.totals``."""
        requests = self.map(
            lambda block: block.requests(agg, get_entries(block)), _REQUEST_SCHEMA
        )
        buckets = requests.repartition(self.partitions, "bucket").groupBy("bucket")
        replies = buckets.applyInArrow(
            lambda group: _aggregate_requests(agg, group), _REPLY_SCHEMA
        )
        tagged_replies = replies.withColumn("tally", F.lit(agg.name))
        return replace(self, replies=(*self.replies, tagged_replies))


class _Runs:
    """Sort-based grouping of array indices by key."""

    def __init__(self, keys: np.ndarray):
        self._order = np.argsort(keys)
        self._bounds = run_bounds(keys[self._order])

    def first(self, values: np.ndarray) -> np.ndarray:
        return values[self._order[self._bounds[:-1]]]

    def reduce(self, combine: np.ufunc, values: np.ndarray) -> np.ndarray:
        return combine.reduceat(values[self._order], self._bounds[:-1])

    def spread(self, group_values: np.ndarray) -> np.ndarray:
        values = np.empty(len(self._order), group_values.dtype)
        values[self._order] = np.repeat(group_values, np.diff(self._bounds))
        return values


def _aggregate_requests(agg: HashAggregation, requests: pa.Table) -> pa.Table:
    keys, bounds = unpack_lists(requests["keys"], agg.key_type)
    values, _ = unpack_lists(requests["values"], np.int64)
    runs = _Runs(keys)
    totals = runs.spread(runs.reduce(agg.combine, values))
    changed = np.flatnonzero(totals != values)
    slots = concat_ranges(requests["first_slot"].to_numpy(), np.diff(bounds))[changed]
    reply_bounds = np.searchsorted(changed, bounds)
    columns = {
        "block": requests["block"].combine_chunks(),
        "slots": pack_lists(slots.astype(np.uint32), reply_bounds),
        "values": pack_lists(totals[changed], reply_bounds),
    }
    return pa.table(columns).filter(np.diff(reply_bounds) > 0)
