import math
from collections import defaultdict

import numpy as np
import pytest

from tests.llm.support import read_sample_rows, with_conflicting_columns
from tillroll.llm import queries, vector_search
from tillroll.llm.vector_search import BitIndex, build_index, search
from tillroll.operators.frames import local_frame


def make_embeddings_df(spark, rows):
    return with_conflicting_columns(
        local_frame(spark, rows, "vec_id bigint, embedding array<float>")
    )


def compute_recall(results: list, rows: list[tuple], k: int) -> float:
    """Return recall@k, asserting that ranks, ordering and scores are exact."""
    ids = np.array([vec_id for vec_id, _ in rows])
    vectors = np.array([vector for _, vector in rows], np.float32).astype(float)
    results_by_query = defaultdict(list)
    for row in sorted(results):
        results_by_query[row.query_id].append(row)
    assert sorted(results_by_query) == sorted(ids[ids % 20 == 0])
    hits = 0
    for query_id, neighbours in results_by_query.items():
        scores = dict(zip(ids, (vectors * vectors[ids == query_id]).sum(axis=1)))
        del scores[query_id]
        assert [row.rank for row in neighbours] == list(range(1, k + 1))
        assert [row.score for row in neighbours] == [
            scores[row.vec_id] for row in neighbours
        ]
        assert neighbours == sorted(
            neighbours, key=lambda row: (-row.score, row.vec_id)
        )
        true_top_k = sorted(scores, key=lambda vec_id: (-scores[vec_id], vec_id))[:k]
        hits += len({row.vec_id for row in neighbours}.intersection(true_top_k))
    return hits / k / len(results_by_query)


def test_recall_on_sample(spark, sample_dir):
    rows = read_sample_rows(sample_dir, "vec_id", "embedding", table="embeddings")
    assert (
        compute_recall(
            queries.nearest_embeddings(spark, sample_dir).collect(), rows, 20
        )
        >= 0.97
    )


def test_recall_across_blocks_with_skewed_norms_and_duplicates(
    cluster_like, monkeypatch
):
    monkeypatch.setattr(vector_search, "COMPONENTS_PER_BLOCK", 128 * 500)
    rng = np.random.default_rng(7)
    vectors = (rng.normal(size=(3000, 100)) + 0.5) * rng.lognormal(0, 0.5, (3000, 1))
    vectors[::3] = vectors[0] * 3
    rows = list(enumerate(vectors.tolist()))
    embeddings_df = make_embeddings_df(cluster_like, rows)
    results = search(
        build_index(embeddings_df), embeddings_df.where("vec_id % 20 = 0"), 20
    ).collect()
    assert compute_recall(results, rows, 20) >= 0.97


def test_score_estimates_are_unbiased_and_match_predicted_error(spark):
    rng = np.random.default_rng(8)
    index = build_index(
        make_embeddings_df(spark, enumerate(rng.normal(1, 1, (2000, 64)).tolist()))
    )
    query = rng.normal(size=64)
    errors = []
    for row in index.rows.collect():
        assert len(row.code) == 8
        signs = np.unpackbits(np.frombuffer(row.code, np.uint8)) * 2.0 - 1
        estimate = query @ index.centre + row.scale * (query @ index.rotation @ signs)
        errors.append(
            (estimate - query @ row.vector) / row.error / np.linalg.norm(query)
        )
    assert abs(np.mean(errors)) < 0.1 and np.std(errors) == pytest.approx(1, abs=0.1)


def test_search_ignores_invalid_vectors_and_breaks_ties_by_lowest_id(spark):
    invalid = [None, [], [0, 0], [1, None], [1, math.nan], [-math.inf, 1]]
    rows = [
        (0, [1, 0]),
        (7, [2, 1]),
        (7, [2, 1]),
        (5, [2]),
        (-3, [-1, 0, 4]),
        (None, [9, 9]),
    ]
    embeddings_df = make_embeddings_df(
        spark, [*rows, *((20 * n, vector) for n, vector in enumerate(invalid, 1))]
    )
    results = search(
        build_index(embeddings_df), embeddings_df.where("vec_id % 20 = 0"), 20
    ).collect()
    assert sorted(map(tuple, results)) == [
        (0, 1, 5, 2.0),
        (0, 2, 7, 2.0),
        (0, 3, -3, -1.0),
    ]


def test_search_returns_no_rows_for_empty_inputs_or_self_matches(spark):
    empty_df = make_embeddings_df(spark, [])
    single_df = make_embeddings_df(spark, [(0, [1, 2])])
    for corpus_df, query_df in [
        (empty_df, empty_df),
        (empty_df, single_df),
        (single_df, empty_df),
        (single_df, single_df),
    ]:
        assert search(build_index(corpus_df), query_df, 3).collect() == []


@pytest.mark.parametrize("size", [0, 200])
def test_index_returns_same_results_after_save_and_load(spark, output, size):
    vectors = np.random.default_rng(2).normal(size=(size, 70))
    embeddings_df = make_embeddings_df(spark, enumerate(vectors.tolist()))
    index = build_index(embeddings_df)
    index.save(str(output))
    results = sorted(
        search(BitIndex.load(spark, str(output)), embeddings_df, 3).collect()
    )
    assert len(results) == 3 * size and results == sorted(
        search(index, embeddings_df, 3).collect()
    )
