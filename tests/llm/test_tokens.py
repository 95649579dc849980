import random
import zlib
from collections import defaultdict
from itertools import accumulate, combinations

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer, pre_tokenizers

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    sort_rows,
    random_words,
    read_sample_rows,
)
from tillroll.llm import packing, queries, token_counts, tokenizer
from tillroll.llm.tokenizer import SharedTokenizer, resolve_tokenizer_path
from tillroll.operators.frames import local_frame

TOKENIZER_FILES = [queries.COUNTING_TOKENIZER, queries.PACKING_TOKENIZER]


def make_edge_case_rows() -> list[tuple]:
    rng = random.Random(1)
    # Synthetic data: random strings built from fragments that affect token boundaries.
    fragments = [
        *" \n\t\r\xa0\x85'.é9a",
        "  ",
        "'s",
        "'ll",
        "<|endoftext|>",
        "\N{EM SPACE}",
        "ß",
        "à",
    ]
    random_texts = [
        "".join(rng.choices(fragments, k=rng.randrange(30))) for _ in range(300)
    ]
    texts = [*EDGE_CASE_TEXTS, *random_texts, " ".join(random_words(rng, 30_000))]
    return [*enumerate(texts), (3, "word"), (3, "another text"), (None, "no id")]


def reference_token_ids(name: str, rows: list[tuple]) -> list[list[int]]:
    hf_tokenizer = Tokenizer.from_file(resolve_tokenizer_path(name))
    return [
        hf_tokenizer.encode(text or "", add_special_tokens=False).ids
        for _, text in rows
    ]


@pytest.mark.parametrize("name", TOKENIZER_FILES)
@pytest.mark.parametrize("broadcast_bytes", [0, 2000, 1 << 20])
def test_token_counts_match_reference_for_any_broadcast_limit(
    cluster_like, monkeypatch, name, broadcast_bytes
):
    monkeypatch.setattr(token_counts, "BROADCAST_BYTES", broadcast_bytes)
    rows = make_edge_case_rows()
    counts_df = token_counts.count_tokens(
        documents(cluster_like, rows), resolve_tokenizer_path(name)
    )
    expected = [
        (doc_id, len((text or "").encode()), len(ids))
        for (doc_id, text), ids in zip(rows, reference_token_ids(name, rows))
    ]
    assert sort_rows(counts_df.collect()) == sort_rows(expected)


def test_token_counts_on_sample_match_reference(spark, sample_dir):
    rows = read_sample_rows(sample_dir, "doc_id", "text")
    expected = [
        (doc_id, len(text.encode()), len(ids), len(ids) > 1024)
        for (doc_id, text), ids in zip(
            rows, reference_token_ids(queries.COUNTING_TOKENIZER, rows)
        )
    ]
    assert sort_rows(queries.token_counts(spark, sample_dir).collect()) == sort_rows(
        expected
    )


def test_rejects_tokenizer_that_cannot_encode_words_independently(spark, tmp_path):
    prefix_space_tokenizer = Tokenizer.from_file(
        resolve_tokenizer_path(queries.COUNTING_TOKENIZER)
    )
    prefix_space_tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(
        add_prefix_space=True
    )
    prefix_space_tokenizer.save(str(tmp_path / "prefixing.json"))
    with pytest.raises(ValueError, match="across the end of a word"):
        SharedTokenizer(spark, str(tmp_path / "prefixing.json"))


def reference_pieces(rows: list[tuple], capacity: int) -> list[tuple]:
    return [
        (doc_id, start // capacity, start, len(piece), np.array(piece, "<u4").tobytes())
        for (doc_id, _), ids in zip(
            rows, reference_token_ids(queries.PACKING_TOKENIZER, rows)
        )
        for start in range(0, len(ids) + 1, capacity)
        for piece in [[*ids, 1][start : start + capacity]]
    ]


def collect_contiguous_sequences(packed_rows: list, capacity: int) -> dict[int, list]:
    sequences = defaultdict(list)
    for piece in sorted(packed_rows, key=lambda piece: piece.offset):
        sequences[piece.sequence_id].append(piece)
    for pieces in sequences.values():
        *starts, end = accumulate((piece.length for piece in pieces), initial=0)
        assert starts == [piece.offset for piece in pieces] and end <= capacity
    return sequences


def test_packed_sequences_contain_every_token_exactly_once(cluster_like, monkeypatch):
    monkeypatch.setattr(packing, "PIECES_PER_GROUP", 500)
    monkeypatch.setattr(tokenizer, "CACHE_BYTES", 4000)
    monkeypatch.setattr("tillroll.llm.arrays.SLICE_BYTES", 500)
    rows = make_edge_case_rows()
    path = resolve_tokenizer_path(queries.PACKING_TOKENIZER)
    pieces_df = packing.split_into_pieces(
        documents(cluster_like, rows), path, capacity=64, end_id=1
    )
    packed_df = packing.pack_pieces(pieces_df, 64)
    actual = packed_df.collect()
    assert sort_rows(row[:5] for row in actual) == sort_rows(reference_pieces(rows, 64))
    sequences = collect_contiguous_sequences(actual, 64)
    assembled = {
        row.sequence_id: row.ids
        for row in packing.assemble_sequences(packed_df).collect()
    }
    assert assembled == {
        seq_id: b"".join(piece.ids for piece in pieces)
        for seq_id, pieces in sequences.items()
    }


def test_packing_on_sample_is_near_optimal(spark, sample_dir):
    actual = queries.packed_sequences(spark, sample_dir).collect()
    pieces = reference_pieces(read_sample_rows(sample_dir, "doc_id", "text"), 4096)
    expected = [(*piece[:4], zlib.crc32(piece[4])) for piece in pieces]
    assert sort_rows(row[:5] for row in actual) == sort_rows(expected)
    assert (
        len(collect_contiguous_sequences(actual, 4096))
        <= sum(row.length for row in actual) / 4096 + 2
    )


def test_packing_uses_fewer_sequences_than_greedy_fit(spark):
    rows = [(n, 0, length, "old", "x") for n, length in enumerate([5, 4, 4, 3, 2, 2])]
    schema = "doc_id bigint, piece int, length bigint, offset string, `a.b` string"
    pieces_df = local_frame(spark, rows, schema)
    packed_rows = packing.pack_pieces(pieces_df, 10).collect()
    assert len(collect_contiguous_sequences(packed_rows, 10)) == 2
    assert {row["a.b"] for row in packed_rows} == {"x"}


def test_null_doc_ids_do_not_reduce_packing_efficiency(spark, monkeypatch):
    monkeypatch.setattr(packing, "PIECES_PER_GROUP", 500)
    rng = random.Random(5)
    path = resolve_tokenizer_path(queries.PACKING_TOKENIZER)
    # Each letter is one token, so a long and a short text plus their EOS tokens fill a sequence.
    rows = [
        (None, " ".join(rng.choices("abcdefgh", k=size))) for size in (39, 23) * 2000
    ]
    packed_df = packing.pack_documents(
        documents(spark, rows), path, capacity=64, end_id=1
    )
    assert len(collect_contiguous_sequences(packed_df.collect(), 64)) <= 2100


@given(st.lists(st.integers(1, 30), max_size=9), st.integers(0, 30))
def test_subset_sum_finds_largest_total_within_capacity(lengths, capacity):
    length_counts = np.bincount(np.array(lengths, int), minlength=31)
    selected = packing.solve_subset_sum(length_counts, capacity)
    subset_sums = [
        sum(subset) for size in range(10) for subset in combinations(lengths, size)
    ]
    assert sum(selected) == max(total for total in subset_sums if total <= capacity)
    assert all(selected.count(length) <= length_counts[length] for length in selected)


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "")]])
def test_counting_and_packing_handle_input_without_text(spark, rows):
    docs_df = documents(spark, rows)
    path = resolve_tokenizer_path(queries.COUNTING_TOKENIZER)
    counts = token_counts.count_tokens(docs_df, path).collect()
    assert sort_rows(counts) == [(doc_id, 0, 0) for doc_id, _ in rows]
    packed_df = packing.pack_pieces(
        packing.split_into_pieces(docs_df, path, capacity=8, end_id=1), 8
    )
    assert [row.length for row in packed_df.collect()] == [1] * len(rows)
