"""Mix sources to target weights and assign output shards with a hypergeometric splitting tree.

Each source's documents are put in a seeded random order that repeats every epoch. This stream is
truncated at the source's target and divided into blocks of equal word count. A tree recursively
bisects the shards and splits the per-source block counts between the halves with a multivariate
hypergeometric draw. Quotas therefore stay exact, while each shard's source distribution varies as
it would after a global shuffle. Each shard computes its allocation by traversing the tree from the
root, takes a disjoint range of each source's permuted blocks, and shuffles their documents.
"""

import math
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.arrays import concat_ranges
from tillroll.llm.columns import column, row_hash, sanitize_text, word_count
from tillroll.operators.frames import (
    aggregate,
    collect_at_most,
    derive,
    flat_map,
    local_frame,
)
from tillroll.operators.ordering import with_preceding_sum
from tillroll.scratch import materialize

# Source targets are computed on the driver, and every tree node holds a count per source.
MAX_SOURCES = 1_000_000
# NumPy's sampler needs a population below one billion, so larger mixes use larger blocks.
MAX_BLOCKS = 500_000_000

# Matches the key's type after materialization, so the join avoids a cast and an extra shuffle.
_ROW_KEY_TYPE = "struct<lot: bigint, doc_id: bigint, rest: bigint>"

Weights = Mapping[str | None, float] | Callable[[Sequence[str | None]], Sequence[float]]


@dataclass(frozen=True)
class Mix:
    """A sampling plan: which documents are sampled, how often, and into which shards.

    ``documents`` has one row per input row, with ``doc_id``, ``source``, ``size``, ``source_size``
    and ``target``. ``draws`` has one row per sampled occurrence, with ``doc_id``, ``epoch``,
    ``shard``, and a ``shuffle_key`` that orders rows within the shard.
    """

    documents: DataFrame
    draws: DataFrame
    _keyed_rows: DataFrame

    def report(self) -> DataFrame:
        """Return ``documents`` with each one's sampled word count (``taken``) and ``shards``."""
        join_keys = ["source_no", "words_before", "size"]
        sample_stats_df = aggregate(
            self.draws,
            join_keys,
            taken="sum(size)",
            shards="array_sort(collect_list(shard))",
        )
        return self.documents.join(sample_stats_df, join_keys, "left").selectExpr(
            "doc_id",
            "size",
            "source_size",
            "target",
            "coalesce(taken, 0) AS taken",
            "source",
            "coalesce(shards, array()) AS shards",
        )

    def rows(self, shard_col: str | None = None) -> DataFrame:
        """Return one input row per draw, partitioned by shard and shuffled within each shard.

        ``shard_col`` adds or replaces a column with the shard number, for partitioned writes.
        """
        deduped_df = self._keyed_rows.dropDuplicates(["row_key"])
        sampled_df = deduped_df.join(
            self.draws.select("row_key", "shard", "shuffle_key"), "row_key"
        )
        shuffled_df = sampled_df.repartition("shard").sortWithinPartitions(
            "shard", "shuffle_key"
        )
        col_names = deduped_df.schema["row"].dataType.names
        columns = {name.lower(): F.col("row")[name].alias(name) for name in col_names}
        if shard_col:
            columns[shard_col.lower()] = F.col("shard").alias(shard_col)
        return shuffled_df.select(*columns.values())


def mix_sources(
    docs: DataFrame,
    weights: Weights,
    *,
    total_share: float = 1.0,
    max_epochs: float = 1.0,
    block_words: int = 4096,
    blocks_per_shard: int = 64,
    seed: int = 0,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
) -> Mix:
    """Allocate a budget of ``total_share`` times the corpus word count across sources by weight.

    ``weights`` maps sources to weights (0 if missing), or is a function of all sources, sorted by
    code point with null last. Each target is capped at ``max_epochs`` times its source's size, and
    the excess is redistributed by weight. Documents are never truncated, so a source typically
    misses its target by a few words, and by at most half a document. The result depends only on
    the rows and the seed.

    A null source is treated as a separate source. Text that is null or has no words has size 0 and
    is never sampled. Duplicate rows and rows with null ids count as separate documents. Empty input
    produces an empty mix. Other columns only distinguish otherwise identical rows, and are
    preserved in ``Mix.rows``.
    """
    spark = docs.sparkSession
    doc_id = column(id_col).cast("bigint").alias("doc_id")
    source = column(source_col).cast("string").alias("source")
    text = sanitize_text(text_col)
    sort_hash = F.xxhash64(F.lit(seed), doc_id, source, text).alias("lot")
    metadata_hash = row_hash(name for name in docs.columns if name != text_col)
    row_key = (
        F.struct(sort_hash, doc_id, metadata_hash).cast(_ROW_KEY_TYPE).alias("row_key")
    )
    sizes_df = materialize(docs.select(row_key, source, word_count(text).alias("size")))

    source_totals = collect_at_most(
        sizes_df.groupBy("source").sum("size"), MAX_SOURCES, "sources"
    )
    source_totals.sort(key=lambda row: (row.source is None, row.source))
    names = [name for name, _ in source_totals]
    sizes = [size for _, size in source_totals]
    source_weights = (
        weights(names)
        if callable(weights)
        else [weights.get(name, 0) for name in names]
    )
    targets = capped_targets(sizes, source_weights, total_share, max_epochs)
    sources_df = local_frame(
        spark,
        zip(range(len(names)), names, sizes, map(float, targets)),
        "source_no int, name string, source_size bigint, target double",
    )
    joined_df = sizes_df.join(F.broadcast(sources_df), F.expr("source <=> name")).drop(
        "name"
    )
    offsets_df = with_preceding_sum(
        joined_df, ["source_no"], ["row_key"], "size", "words_before"
    )
    documents = materialize(derive(offsets_df, doc_id="row_key.doc_id"))

    block_words = max(block_words, math.ceil(sum(targets) / MAX_BLOCKS))
    quotas = np.array([math.ceil(target / block_words) for target in targets], np.int64)
    blocks_df = _assign_blocks_to_shards(
        spark, quotas, math.ceil(quotas.sum() / blocks_per_shard), seed
    )
    draws_df = _sample_to_target(documents, block_words).join(
        blocks_df, ["source_no", "block"]
    )
    row_struct = F.struct(*map(column, docs.columns)).alias("row")
    return Mix(
        documents,
        derive(draws_df, shuffle_key="xxhash64(row_key.lot, words_before, epoch)"),
        docs.select(row_key, row_struct),
    )


def capped_targets(
    sizes: Sequence[int],
    weights: Sequence[float],
    total_share: float,
    max_epochs: float,
) -> list[Fraction]:
    """Compute per-source word targets by weight, redistributing any excess over a source's cap."""
    if len(weights) != len(sizes) or min([*weights, total_share, max_epochs]) < 0:
        raise ValueError(
            "Every source needs a weight, and no weight or share may be negative"
        )
    caps = [Fraction(max_epochs) * size for size in sizes]
    nonzero_weights = {
        source: Fraction(weight) for source, weight in enumerate(weights) if weight
    }
    words_left = Fraction(total_share) * sum(sizes)
    weight_left = sum(nonzero_weights.values())
    targets = [Fraction(0)] * len(sizes)
    for source in sorted(
        nonzero_weights, key=lambda source: caps[source] / nonzero_weights[source]
    ):
        targets[source] = min(
            caps[source], words_left * nonzero_weights[source] / weight_left
        )
        words_left -= targets[source]
        weight_left -= nonzero_weights[source]
    return targets


def get_shard_draw_ranges(
    quotas: np.ndarray, num_shards: int, shard_id: int, seed: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and count of a shard's consecutive draws from each source."""
    total_blocks = int(quotas.sum())
    low = 0
    high = num_shards
    starts = np.zeros_like(quotas)
    counts = quotas
    while high - low > 1:
        middle = (low + high) // 2
        left_size = (
            total_blocks * middle // num_shards - total_blocks * low // num_shards
        )
        left_counts = np.random.default_rng(
            [seed, low, high]
        ).multivariate_hypergeometric(counts, left_size)
        if shard_id < middle:
            high, counts = middle, left_counts
        else:
            low = middle
            starts = starts + left_counts
            counts = counts - left_counts
    return starts, counts


def _sample_to_target(documents: DataFrame, block_words: int) -> DataFrame:
    """Return one row per sampled document and epoch, with its block number.

    Each source's stream ends at the last document that fits within the target. The later document
    whose size best matches the remaining gap is appended if it brings the total closer to target.
    """
    epoch_expr = "explode(sequence(0L, ceil(target / source_size) - 1))"
    epochs_df = derive(documents.where("size > 0 AND target > 0"), epoch=epoch_expr)
    offsets_df = derive(epochs_df, start="epoch * source_size + words_before")
    overflow_df = offsets_df.where("start + size > target")
    # Safe to broadcast: at most one row per source.
    gaps_df = F.broadcast(
        overflow_df.where("start < target").selectExpr(
            "source_no", "start AS gap_start"
        )
    )
    candidates_df = derive(overflow_df.join(gaps_df, "source_no"), start="gap_start")
    best_fit_expr = f"min_by(({', '.join(offsets_df.columns)}), (abs(target - start - size), words_before))"
    best_fit_df = aggregate(
        candidates_df.where("start + size / 2 < target"),
        ["source_no"],
        best=best_fit_expr,
    )
    sampled_df = offsets_df.where("start + size <= target").union(
        best_fit_df.select("best.*")
    )
    return derive(sampled_df, block=f"start DIV {block_words}")


def _assign_blocks_to_shards(
    spark: SparkSession, quotas: np.ndarray, num_shards: int, seed: int
) -> DataFrame:
    """Return the ``shard`` assigned to every block of every source."""
    # Draw d of a source maps to block (stride * d + shift) mod quota, with stride coprime to quota.
    moduli = np.maximum(quotas, 1)
    strides, shifts = np.random.default_rng(seed).integers(
        moduli, size=(2, len(moduli))
    )
    while (has_common_factor := np.gcd(strides, moduli) > 1).any():
        strides += has_common_factor

    def generate_shard_blocks(shard: dict) -> Iterator[tuple]:
        starts, counts = get_shard_draw_ranges(quotas, num_shards, shard["id"], seed)
        sources = np.repeat(np.arange(len(counts)), counts)
        blocks = (
            strides[sources] * concat_ranges(starts, counts) + shifts[sources]
        ) % moduli[sources]
        return (
            (*block_key, shard["id"])
            for block_key in zip(sources.tolist(), blocks.tolist())
        )

    blocks_df = flat_map(
        spark.range(num_shards),
        generate_shard_blocks,
        "source_no int, block bigint, shard bigint",
    )
    # Force a sort-merge join: Spark would estimate one row per shard and broadcast the blocks.
    return blocks_df.hint("merge")
