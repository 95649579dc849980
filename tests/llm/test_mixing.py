import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    sort_rows,
    random_words,
    split_words,
)
from tests.support import get_executed_plan
from tillroll.llm import queries
from tillroll.llm.mixing import capped_targets, mix_sources, get_shard_draw_ranges


def reference_capped_targets(sizes: list[int], weights: list[int]) -> list[float]:
    """Iteratively cap targets at twice their source size and redistribute the excess."""
    capped: set[int] = set()
    while True:
        remaining = 1.5 * sum(sizes) - sum(2 * sizes[source] for source in capped)
        uncapped_weight = sum(
            weight for source, weight in enumerate(weights) if source not in capped
        )
        targets = [
            (
                2 * size
                if source in capped
                else remaining * weights[source] / uncapped_weight
            )
            for source, size in enumerate(sizes)
        ]
        over_cap = {
            source for source, size in enumerate(sizes) if targets[source] > 2 * size
        }
        if not over_cap:
            return targets
        capped |= over_cap


def assert_valid_report(report: list) -> None:
    rows_by_source = defaultdict(list)
    for row in report:
        rows_by_source[row.source].append(row)
    names = sorted(rows_by_source, key=lambda name: (name is None, name))
    sizes = [sum(row.size for row in rows_by_source[name]) for name in names]
    weights = [(3, 1, 2)[i % 3] for i in range(len(names))]
    for name, size, target in zip(
        names, sizes, reference_capped_targets(sizes, weights)
    ):
        rows = rows_by_source[name]
        assert all(
            row.source_size == size and row.target == pytest.approx(target)
            for row in rows
        )
        assert all(row.taken in (0, row.size, 2 * row.size) for row in rows)
        assert (
            abs(sum(row.taken for row in rows) - target)
            <= max(row.size for row in rows) / 2
        )


def make_edge_case_rows() -> list[tuple]:
    rng = random.Random(6)
    sources = ["hot"] * 5 + ["a", "B", "é", "", None]
    texts = [" ".join(random_words(rng, rng.randrange(60))) for _ in range(800)]
    texts += [*EDGE_CASE_TEXTS, "long " * 30_000]
    rows = [(doc_id, text, rng.choice(sources)) for doc_id, text in enumerate(texts)]
    return [*rows, *rows[:20], (None, "no id", "a"), (9000, None, "wordless")]


@given(
    st.lists(st.tuples(st.integers(0, 1000), st.integers(1, 5)), min_size=1, max_size=8)
)
def test_targets_match_iterative_redistribution(sources):
    sizes, weights = map(list, zip(*sources))
    assert capped_targets(sizes, weights, 1.5, 2) == pytest.approx(
        reference_capped_targets(sizes, weights)
    )


@given(st.lists(st.integers(0, 200), min_size=1, max_size=6), st.integers(1, 20))
def test_shards_split_every_quota_exactly(quotas, n_shards):
    allocated = np.zeros(len(quotas), int)
    for shard in range(n_shards):
        starts, counts = get_shard_draw_ranges(
            np.array(quotas), n_shards, shard, seed=1
        )
        assert (starts == allocated).all() and abs(
            counts.sum() - sum(quotas) / n_shards
        ) < 1
        allocated += counts
    assert allocated.tolist() == quotas


def test_per_shard_count_variance_matches_global_shuffle():
    quotas = np.array([6400, 19_200])
    counts = [
        get_shard_draw_ranges(quotas, 400, shard, seed=0)[1][0] for shard in range(400)
    ]
    assert np.var(counts) == pytest.approx(64 * 0.25 * 0.75, rel=0.25)


def test_sample_mix_meets_source_targets(spark, sample_dir):
    report_df = queries.source_mix(spark, sample_dir)
    assert_valid_report(report_df.collect())
    for _, target, sampled_words in (
        report_df.groupBy("source", "target").sum("taken").collect()
    ):
        assert sampled_words == pytest.approx(target, rel=0.02)


def test_edge_case_mix_is_independent_of_row_order_and_partitioning(
    spark, cluster_like
):
    rows = make_edge_case_rows()
    docs = documents(spark, rows, ", source string")
    mix = queries.training_mix(docs)
    report = mix.report().collect()
    assert_valid_report(report)
    sizes = [(doc_id, len(split_words(text))) for doc_id, text, _ in rows]
    assert sort_rows(row[:2] for row in report) == sort_rows(sizes)

    reordered_mix = queries.training_mix(
        documents(cluster_like, rows[::-1], ", source string")
    )
    assert sort_rows(reordered_mix.report().collect()) == sort_rows(report)

    sampled_ids = [row.doc_id for row in report for _ in row.shards]
    assert mix.rows().columns == docs.columns
    assert Counter(row.doc_id for row in mix.rows().collect()) == Counter(sampled_ids)


def test_shuffles_once_for_join_and_once_for_sharding(cluster_like, sample_dir):
    plan = get_executed_plan(
        queries.training_mix(queries.read_corpus(cluster_like, sample_dir)).rows()
    )
    keys = re.findall(r"Exchange hashpartitioning\((.*)", plan)
    assert [sum(name in key for key in keys) for name in ("row_key", "shard")] == [
        2,
        1,
    ], keys


def test_shards_interleave_sources_by_weight(spark):
    rows = [(doc_id, "one two three four", "abc"[doc_id % 3]) for doc_id in range(3000)]
    docs = documents(spark, rows, ", source string")
    mix = mix_sources(
        docs, {"a": 3, "b": 1}, total_share=0.4, block_words=4, blocks_per_shard=400
    )
    sources_by_shard = defaultdict(list)
    for row in mix.rows("shard").collect():
        sources_by_shard[row.shard].append(row.source)
    assert Counter(sum(sources_by_shard.values(), [])) == {"a": 900, "b": 300}
    assert len(sources_by_shard) >= 3
    for sources in sources_by_shard.values():
        assert 0.65 < sources.count("a") / len(sources) < 0.85
        assert (
            sum(prev != curr for prev, curr in zip(sources, sources[1:]))
            > len(sources) / 4
        )


@pytest.mark.parametrize("rows", [[], [(1, None, None)]])
def test_handles_tables_without_words(spark, rows):
    mix = queries.training_mix(documents(spark, rows, ", source string"))
    assert [row[:5] for row in mix.report().collect()] == [(1, 0, 0, 0.0, 0)] * len(
        rows
    )
    assert mix.rows().collect() == []


def test_preserves_rows_differing_only_in_extra_columns(spark):
    extras = [("a", None), (None, "a"), ("b", None), ("b", None)]
    rows = [
        (doc_id, "same words", "web", *extra)
        for doc_id in (None, 1)
        for extra in extras
    ]
    docs = documents(spark, rows, ", source string, url string, title string")
    tagged_df = docs.selectExpr("*", "map('url', url) AS tags")
    mixed_df = mix_sources(tagged_df, {"web": 1}, total_share=2, max_epochs=2).rows()
    assert sort_rows(row[:5] for row in mixed_df.collect()) == sort_rows(rows * 2)
