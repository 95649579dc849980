import hashlib
import random
import re

import pytest

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    apply_random_edits,
    sort_rows,
    random_words,
    read_sample_rows,
    split_words,
)
from tests.support import get_executed_plan
from tillroll.llm import blocks, line_dedup, queries
from tillroll.llm.line_dedup import remove_repeated_lines
from tillroll.llm.substring_dedup import difference_cover, remove_repeated_passages
from tillroll.scratch import materialize


def reference_passage_dedup(rows: list[tuple], width: int) -> list[tuple]:
    """Return each document's ID, word count, removed word positions and remaining words."""
    tokenized = [(doc_id, split_words(text)) for doc_id, text in rows]
    first_doc = {}
    for doc_id, words in sorted(tokenized):
        for i in range(len(words) - width + 1):
            first_doc.setdefault(" ".join(words[i : i + width]), doc_id)
    results = []
    for doc_id, words in tokenized:
        starts = range(len(words) - width + 1)
        duplicate_starts = [
            i for i in starts if first_doc[" ".join(words[i : i + width])] < doc_id
        ]
        removed = {i + offset for i in duplicate_starts for offset in range(width)}
        remaining_words = [word for i, word in enumerate(words) if i not in removed]
        results.append((doc_id, len(words), sorted(removed), remaining_words))
    return sort_rows(results)


def test_passage_dedup_handles_more_blocks_than_partitions(cluster_like, monkeypatch):
    monkeypatch.setattr(blocks, "BLOCK_BYTES", 1000)
    monkeypatch.setattr(blocks, "MAX_PARTITIONS", 4)
    rng = random.Random(3)
    texts = [" ".join(random_words(rng, 60)) for _ in range(50)]
    docs_df = documents(cluster_like, enumerate(texts * 2))
    text_blocks = blocks.TextBlocks.of(docs_df.select("doc_id", "text"))
    assert text_blocks.count > 30 and text_blocks.partitions == 4
    deduped_rows = remove_repeated_passages(docs_df).orderBy("doc_id").collect()
    assert [row.text for row in deduped_rows] == texts + [""] * 50


@pytest.mark.parametrize("width", [1, 12, 50])
def test_duplicate_passages_are_removed_at_every_alignment(
    cluster_like, monkeypatch, width
):
    monkeypatch.setattr(blocks, "BLOCK_BYTES", 30_000)
    rng = random.Random(4)
    long_doc = random_words(rng, 20_000)
    texts = [
        long_doc,
        apply_random_edits(rng, long_doc, 300),
        ["la"] * 200,
        ["la"] * 60,
        *[long_doc[:70]] * 40,
    ]
    for offset in range(70):
        passage = random_words(rng, width - 1 + offset % 3)
        texts.append(
            random_words(rng, offset) + passage + random_words(rng, offset % 2 * 9)
        )
        texts.append(
            random_words(rng, rng.randrange(40))
            + passage
            + random_words(rng, offset % 5)
        )
    corpus = [" ".join(words) for words in texts] + EDGE_CASE_TEXTS * 2
    rng.shuffle(corpus)
    rows = list(enumerate(corpus, -20))
    rows += rows[:30]

    deduped_rows = remove_repeated_passages(
        documents(cluster_like, rows), min_words=width
    ).collect()
    actual = [
        (
            doc_id,
            n_words,
            [i for span in removed for i in range(*span)],
            split_words(text),
        )
        for doc_id, text, n_words, removed in deduped_rows
    ]
    assert sort_rows(actual) == reference_passage_dedup(rows, width)


def test_passage_dedup_on_sample_matches_reference_with_one_file_scan(
    spark, sample_dir
):
    reference_rows = reference_passage_dedup(
        read_sample_rows(sample_dir, "doc_id", "text"), 50
    )
    expected = [
        (
            doc_id,
            n_words,
            len(removed),
            hashlib.sha256(" ".join(remaining_words).encode()).hexdigest(),
        )
        for doc_id, n_words, removed, remaining_words in reference_rows
    ]
    result_df = queries.repeated_passages(spark, sample_dir)
    assert sort_rows(result_df.collect()) == sort_rows(expected)
    plan, _ = get_executed_plan(result_df).split("== Initial Plan ==")
    assert plan.count("FileScan") == 1


def test_passage_dedup_preserves_whitespace_and_orders_null_ids_last(spark):
    rows = [(None, "a b c"), (2, " x\ty\na  b c\n\nz\n"), (1, "a b c a b c"), (3, None)]
    deduped_df = remove_repeated_passages(documents(spark, rows), min_words=3)
    texts = dict(deduped_df.select("doc_id", "text").collect())
    assert texts == {1: "a b c a b c", 2: " x\ty\nz\n", 3: "", None: ""}


@pytest.mark.parametrize(("period", "size"), [(1, 1), (7, 3), (13, 4), (31, 6)])
def test_any_two_positions_share_a_shift_into_the_difference_cover(period, size):
    cover = difference_cover(period)
    assert len(cover) == size
    for a in range(period):
        for b in range(period):
            shifted = [
                ((a + shift) % period, (b + shift) % period) for shift in range(period)
            ]
            assert any(left in cover and right in cover for left, right in shifted)


def reference_line_dedup(rows: list[tuple]) -> list[tuple]:
    seen, results = set(), []
    for doc_id, text in sorted(rows):
        lines, removed = (text or "").split("\n"), set()
        nonblank = [i for i, line in enumerate(lines) if split_words(line)]
        for window in zip(nonblank, nonblank[1:], nonblank[2:]):
            content = tuple(lines[i] for i in window)
            if content in seen:
                removed.update(range(window[0], window[2] + 1))
            seen.add(content)
        deduped_text = text and "\n".join(
            line for i, line in enumerate(lines) if i not in removed
        )
        results.append(
            (doc_id, deduped_text, len(nonblank), len(removed.intersection(nonblank)))
        )
    return sort_rows(results)


def test_line_dedup_matches_reference(cluster_like):
    rng = random.Random(5)
    lines = ["", " ", "a", "A", "a ", "b\r", "c", "d e", "é"]
    texts = ["\n".join(rng.choices(lines, k=rng.randrange(12))) for _ in range(150)]
    texts += [f"own {i}\nfoot 1\nfoot 2\nfoot 3" for i in range(3000)]
    texts += [*EDGE_CASE_TEXTS, "\n".join(random_words(rng, 50_000, 40))]
    rng.shuffle(texts)
    rows = list(enumerate(texts, -9))
    deduped_df = remove_repeated_lines(documents(cluster_like, rows))
    actual = deduped_df.select("doc_id", "text", "n_lines", "n_removed").collect()
    assert sort_rows(actual) == reference_line_dedup(rows)


def test_line_dedup_on_sample_matches_reference_without_python_udfs(spark, sample_dir):
    result_df = queries.deduplicated_lines(spark, sample_dir)
    expected = reference_line_dedup(read_sample_rows(sample_dir, "doc_id", "text"))
    assert sort_rows(result_df.collect()) == expected
    assert "Python" not in get_executed_plan(result_df)


def test_exploded_line_windows_exclude_the_text_column(spark, monkeypatch):
    plans = []

    def materialize_spy(windows_df):
        plans.append(get_executed_plan(windows_df))
        return materialize(windows_df)

    monkeypatch.setattr(line_dedup, "materialize", materialize_spy)
    remove_repeated_lines(documents(spark, [(1, "a\nb\nc")]))
    (passthrough_columns,) = re.findall(r"\[([^\[]*)\], false, \[first", plans[0])
    assert re.findall(r"(\w+)#", passthrough_columns) == ["doc_id", "text_hash"]


def test_line_dedup_handles_ties_null_ids_and_extra_columns(spark):
    first = (-(2**63), "a\nb\nc")
    second = (2**63 - 1, "x\na\n\nb\nc\n\ny")
    docs_df = documents(spark, [first, first, second, second, (None, "a\nb\nc")])
    deduped_df = remove_repeated_lines(docs_df)
    expected = [(*first, 0, "extra"), (second[0], "x\n\ny", 3, "extra")] * 2
    actual = deduped_df.select("doc_id", "text", "n_removed", "`a.b`").collect()
    assert sort_rows(actual) == sort_rows([*expected, (None, "a\nb\nc", 0, "extra")])
    assert sorted(deduped_df.columns) == sorted({*docs_df.columns, "n_removed"})


@pytest.mark.parametrize("remove", [remove_repeated_lines, remove_repeated_passages])
def test_empty_input_returns_no_rows(spark, remove):
    assert remove(documents(spark, [])).collect() == []
