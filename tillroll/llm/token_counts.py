"""Count tokens without materializing token ids by tokenizing each distinct pre-token once.

The first pass builds a vocabulary of pre-tokens and their subword piece counts. The second joins
it to each document's pre-token frequencies. The most frequent pre-tokens, which would be the hot
keys of that join, are broadcast up to a size limit; only the rare ones are shuffled.
"""

import re
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tillroll.llm.arrays import (
    lengths_to_bounds,
    slice_batches,
    concat_ranges,
    sum_lists,
)
from tillroll.llm.columns import select_id_and_text
from tillroll.llm.tokenizer import SharedTokenizer
from tillroll.operators.frames import aggregate, derive
from tillroll.scratch import materialize

BROADCAST_BYTES = 16 << 20

# A null pre_token marks a document's header row; its frequency sums the broadcast piece counts.
_FREQUENCY_SCHEMA = (
    "doc_id bigint, text_hash bigint, n_bytes int, pre_token string, frequency bigint"
)


def count_tokens(
    docs: DataFrame,
    tokenizer_path: str,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes`` and ``n_tokens`` per row, using a ``tokenizers`` JSON file.

    No BOS or EOS token is added, and a special token in the text counts as one token. Null and
    empty texts count as 0, and long texts are not truncated. Duplicate rows and rows with null ids
    each produce an output row. Empty input returns no rows; other columns are ignored.
    """
    shared_tokenizer = SharedTokenizer(docs.sparkSession, tokenizer_path)
    texts = select_id_and_text(docs, id_col, text_col)
    vocabulary = materialize(_build_vocabulary(texts, shared_tokenizer))
    frequencies = _count_frequencies(
        texts, shared_tokenizer, _collect_most_frequent(vocabulary)
    )

    # Header rows don't need a match, so salt their null join key to avoid skew.
    keyed = derive(
        frequencies, key="coalesce(pre_token, string(hash(doc_id, text_hash)))"
    )
    joined = keyed.join(
        vocabulary.selectExpr("pre_token AS key", "pieces"), "key", "left"
    )
    doc_totals = aggregate(
        joined,
        ["doc_id", "text_hash"],
        copies="count(n_bytes)",
        size="bigint(max(n_bytes))",
        tokens="sum(frequency * if(pre_token IS NULL, 1, pieces))",
    )
    exploded = derive(doc_totals, copy="explode(sequence(1L, copies))")
    return exploded.selectExpr(
        "doc_id", "size AS n_bytes", "tokens DIV copies AS n_tokens"
    )


def _build_vocabulary(texts: DataFrame, shared_tokenizer: SharedTokenizer) -> DataFrame:
    """Return each distinct pre-token with its frequency and piece count."""

    def count_pre_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            distinct, codes, _ = _pre_tokenize(batch["text"], shared_tokenizer)
            yield pa.record_batch(
                {"pre_token": distinct, "frequency": np.bincount(codes)}
            )

    def count_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        special_tokens = set(_get_special_tokens(shared_tokenizer.tokenizer))
        tokenize = shared_tokenizer.tokenizer.model.tokenize
        for batch in batches:
            pre_tokens = batch["pre_token"].to_numpy(zero_copy_only=False)
            piece_counts = [
                1 if token in special_tokens else len(tokenize(token))
                for token in pre_tokens
            ]
            yield batch.append_column("pieces", pa.array(piece_counts, pa.int32()))

    partial_counts = texts.select("text").mapInArrow(
        count_pre_tokens, "pre_token string, frequency bigint"
    )
    total_counts = aggregate(partial_counts, ["pre_token"], frequency="sum(frequency)")
    return total_counts.mapInArrow(
        count_pieces, "pre_token string, frequency bigint, pieces int"
    )


def _collect_most_frequent(vocabulary: DataFrame) -> pa.Table:
    """Collect the pre-tokens of the highest frequency buckets that fit in ``BROADCAST_BYTES``."""
    bucketed = derive(vocabulary, level="int(4 * log2(frequency))")
    buckets = aggregate(
        bucketed, ["level"], size="sum(octet_length(pre_token) + 8L)"
    ).collect()
    buckets.sort(reverse=True)
    num_selected = np.searchsorted(
        np.cumsum([size for _, size in buckets]), BROADCAST_BYTES
    )
    frequent = bucketed.where(
        F.col("level").isin([level for level, _ in buckets[:num_selected]])
    )
    return frequent.select("pre_token", "pieces").toArrow().combine_chunks()


def _count_frequencies(
    texts: DataFrame, shared_tokenizer: SharedTokenizer, frequent: pa.Table
) -> DataFrame:
    broadcast = texts.sparkSession.sparkContext.broadcast(frequent)

    def count_per_document(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            distinct, codes, bounds = _pre_tokenize(batch["text"], shared_tokenizer)
            piece_counts = _lookup_piece_counts(distinct, broadcast.value)[codes]
            byte_lengths = pc.binary_length(batch["text"]).cast(pa.int32())
            frequent_totals = sum_lists(np.maximum(piece_counts, 0), bounds)
            yield _build_frequency_batch(
                batch, byte_lengths, pa.nulls(len(batch), pa.string()), frequent_totals
            )

            rare_positions = np.flatnonzero(piece_counts < 0)
            row_indices = np.searchsorted(bounds, rare_positions, side="right") - 1
            pairs, counts = np.unique(
                row_indices << 32 | codes[rare_positions], return_counts=True
            )
            doc_keys = batch.drop_columns("text").take(pairs >> 32)
            pre_tokens = distinct.take(pairs & 0xFFFFFFFF)
            yield _build_frequency_batch(
                doc_keys, pa.nulls(len(pairs), pa.int32()), pre_tokens, counts
            )

    return derive(texts, text_hash="xxhash64(text)").mapInArrow(
        count_per_document, _FREQUENCY_SCHEMA
    )


def _build_frequency_batch(
    docs: pa.RecordBatch,
    byte_lengths: pa.Array,
    pre_tokens: pa.Array,
    frequencies: np.ndarray,
) -> pa.RecordBatch:
    keys = {name: docs[name] for name in ("doc_id", "text_hash")}
    return pa.record_batch(
        {
            **keys,
            "n_bytes": byte_lengths,
            "pre_token": pre_tokens,
            "frequency": frequencies,
        }
    )


def _lookup_piece_counts(pre_tokens: pa.Array, frequent: pa.Table) -> np.ndarray:
    """Return the piece count of each distinct pre-token, or -1 if it is not in ``frequent``."""
    indices = pc.index_in(frequent["pre_token"], value_set=pre_tokens)
    piece_counts = np.full(len(pre_tokens), -1, np.int32)
    piece_counts[indices.drop_null().to_numpy()] = (
        frequent["pieces"].filter(indices.is_valid()).to_numpy()
    )
    return piece_counts


def _pre_tokenize(
    texts: pa.Array, shared_tokenizer: SharedTokenizer
) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return the distinct pre-tokens, each position's dictionary code, and each text's bounds."""
    tokenizer = shared_tokenizer.tokenizer
    special_pattern = re.compile(
        f"({'|'.join(map(re.escape, _get_special_tokens(tokenizer))) or '(?!)'})"
    )
    normalize = tokenizer.normalizer.normalize_str if tokenizer.normalizer else str
    pre_tokenize = tokenizer.pre_tokenizer.pre_tokenize_str

    def split_word(word: str) -> list[str]:
        """Split a word into pre-tokens. The regex split puts special tokens at odd indices."""
        pre_tokens = []
        for i, part in enumerate(special_pattern.split(word)):
            if i % 2:
                pre_tokens.append(part)
            else:
                pre_tokens += [
                    pre_token for pre_token, _ in pre_tokenize(normalize(part))
                ]
        return pre_tokens

    def split_words(words: Sequence[str]) -> list[list[str]]:
        return list(map(split_word, words))

    pre_token_lists, word_codes, bounds = shared_tokenizer.map_words(
        texts, split_words, pa.string()
    )
    encoded = pre_token_lists.values.dictionary_encode()
    lengths = pre_token_lists.value_lengths().to_numpy()[word_codes]
    codes = encoded.indices.to_numpy()[
        concat_ranges(pre_token_lists.offsets.to_numpy()[word_codes], lengths)
    ]
    return encoded.dictionary, codes, lengths_to_bounds(lengths)[bounds]


def _get_special_tokens(tokenizer: Tokenizer) -> list[str]:
    """Return the tokenizer's added tokens as strings, longest first."""
    added_tokens = tokenizer.get_added_tokens_decoder().values()
    return sorted((token.content for token in added_tokens), key=len, reverse=True)
