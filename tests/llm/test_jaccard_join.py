import random
from collections import defaultdict
from itertools import combinations

import pytest

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    ascii_lower,
    documents,
    apply_random_edits,
    sort_rows,
    random_words,
    read_sample_rows,
    split_words,
)
from tillroll.llm import blocks, jaccard_join, queries
from tillroll.llm.components import connected_components
from tillroll.llm.jaccard_join import drop_near_duplicates, cluster_near_duplicates
from tillroll.operators.frames import local_frame


def brute_force_clusters(
    rows: list[tuple], width: int = 5, percent: int = 75
) -> list[tuple]:
    shingles = defaultdict(set)
    for doc_id, text in rows:
        words = split_words(ascii_lower(text))
        starts = range(max(len(words) - width + 1, bool(words)))
        shingles[doc_id] |= {" ".join(words[i : i + width]) for i in starts}
    clusters, degrees = {doc_id: doc_id for doc_id in shingles}, dict.fromkeys(
        shingles, 0
    )
    for (a, left), (b, right) in combinations(shingles.items(), 2):
        overlap = len(left & right)
        if overlap and 100 * overlap >= percent * (len(left) + len(right) - overlap):
            degrees[a] += 1
            degrees[b] += 1
            low, high = sorted([clusters[a], clusters[b]])
            clusters = {
                key: low if root == high else root for key, root in clusters.items()
            }
    return sort_rows(
        (key, len(shingles[key]), clusters[key], degrees[key]) for key in shingles
    )


def generate_near_duplicate_texts() -> list[str | None]:
    """Generate near-duplicate clusters, a long chain, many duplicates and one frequent passage."""
    rng = random.Random(2)
    passage, word_lists = random_words(rng, 40), []
    for n_words, n_docs in [(8, 6), (30, 12), (120, 70), (400, 10), (20_000, 2)]:
        original = random_words(rng, n_words)
        word_lists += [
            apply_random_edits(rng, original, rng.randrange(n_words // 15 + 2))
            for _ in range(n_docs)
        ]
    chain = random_words(rng, 900)
    word_lists += [chain[i : i + 100] for i in range(0, 800, 10)]
    word_lists += [passage + random_words(rng, rng.randrange(30)) for _ in range(60)]
    word_lists += [passage] * 100
    texts = (
        [" ".join(words) for words in word_lists]
        + EDGE_CASE_TEXTS * 2
        + ["WORD", "two WORDS"]
    )
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize(("width", "percent"), [(5, 75), (2, 50), (3, 100)])
def test_clusters_and_degrees_match_brute_force_with_small_tiles(
    cluster_like, monkeypatch, width, percent
):
    monkeypatch.setattr(jaccard_join, "SETS_PER_CHUNK", 16)
    monkeypatch.setattr(blocks, "BLOCK_BYTES", 30_000)
    rows = list(enumerate(generate_near_duplicate_texts(), -50))
    docs = documents(cluster_like, rows)
    clusters_df = cluster_near_duplicates(
        docs, shingle_words=width, threshold=percent / 100
    )
    assert sort_rows(clusters_df.collect()) == brute_force_clusters(
        rows, width, percent
    )


def test_sample_clusters_match_brute_force(spark, sample_dir):
    expected = brute_force_clusters(read_sample_rows(sample_dir, "doc_id", "text"))
    assert sort_rows(queries.near_copy_classes(spark, sample_dir).collect()) == expected


def test_large_near_duplicate_cluster_avoids_pairwise_comparison(spark, monkeypatch):
    tiled_row_counts = []
    join_tiles = jaccard_join._join_tiles

    def count_tiled_rows(sets, chunked, threshold):
        tiled_row_counts.append(chunked.groupBy().sum("partners").first()[0])
        return join_tiles(sets, chunked, threshold)

    monkeypatch.setattr(jaccard_join, "_join_tiles", count_tiled_rows)
    template = " ".join(random_words(random.Random(13), 60))
    rows = [(doc_id, f"{template} {doc_id}") for doc_id in range(20_000)]
    rows.append((20_000, f"{template} {' '.join('abcdefghijklmnop')}"))
    counts_df = (
        cluster_near_duplicates(documents(spark, rows))
        .groupBy("component_id", "n_links")
        .count()
    )
    assert counts_df.collect() == [(0, 20_000, 20_001)]
    assert tiled_row_counts[0] < 2 * len(rows)


def test_handles_threshold_ties_duplicate_rows_and_null_ids(spark):
    rows = [
        (1, "a b c d e f g"),
        (2, "a b c d e f g h"),
        (2, "a b c d e f g h"),
        (3, "b c d e f g"),
        (None, "a b c d e f g"),
    ]
    docs = documents(spark, rows)
    clusters_df = cluster_near_duplicates(docs)
    expected = [(1, 3, 1, 1), (2, 4, 1, 1), (3, 2, 3, 0), (None, 3, None, 0)]
    assert sort_rows(clusters_df.collect()) == expected
    deduped_df = drop_near_duplicates(docs, clusters_df)
    assert deduped_df.columns == docs.columns
    assert sort_rows(deduped_df.select("doc_id").collect()) == [(1,), (3,), (None,)]


@pytest.mark.parametrize("rows", [[], [(1, None), (2, " ")]])
def test_handles_tables_without_words(spark, rows):
    assert sort_rows(
        cluster_near_duplicates(documents(spark, rows)).collect()
    ) == brute_force_clusters(rows)


def test_shuffled_chain_forms_one_connected_component(spark):
    nodes = random.Random(3).sample(range(10, 70), 60)
    edges = [*zip(nodes, nodes[1:]), (1, 2), (2, 1), (5, 5)]
    components_df = connected_components(
        local_frame(spark, edges, "a bigint, b bigint")
    )
    assert dict(components_df.collect()) == {2: 1, **dict.fromkeys(range(11, 70), 10)}
