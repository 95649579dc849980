"""Exact substring deduplication across documents, using difference-cover sampling.

A difference cover is a set of residues such that any two positions both fall in it after a
common shift of less than one period. Short windows (anchors) are hashed only at those positions,
so two documents that share a passage are guaranteed to hash the same anchor inside it.

Each anchor that occurs more than once is extended to the full windows containing it, which are
aggregated to find the minimum document id per window. This avoids pairwise comparisons.
"""

from dataclasses import dataclass
from itertools import combinations, count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tillroll.llm.arrays import window_coverage_mask, sum_lists, utf8_bytes
from tillroll.llm.blocks import Block, Entries, HashAggregation, TextBlocks
from tillroll.llm.columns import select_id_and_text
from tillroll.llm.words import Words

# Periods that have a perfect difference cover, of 1 to 6 residues.
_PERIODS = (1, 3, 7, 13, 21, 31)

# A 32-bit key collision only adds a candidate to the extension pass, which compares 64-bit keys.
_ANCHOR_COUNT_AGG = HashAggregation("anchor_count", np.add, np.uint32)
_FIRST_OCCURRENCE_AGG = HashAggregation("first_holder", np.minimum, np.uint64)

_SCHEMA = "doc_id bigint, text string, n_words bigint, removed array<struct<start: bigint, end: bigint>>"
_SPANS_TYPE = pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()}))


def remove_repeated_passages(
    docs: DataFrame,
    *,
    min_words: int = 50,
    id_col: str = "doc_id",
    text_col: str = "text"
) -> DataFrame:
    """Remove every run of ``min_words`` words that also occurs in a document with a smaller id.

    Returns ``doc_id``, the remaining ``text`` with its whitespace preserved, the input's
    ``n_words``, and the ``removed`` spans as zero-based, end-exclusive word positions.
    Words are split on ASCII whitespace and matched exactly, always against the original input.

    Null text becomes an empty string, and long texts are not truncated. Repeats within a document
    or between rows with the same id are kept, and each input row produces an output row. Null ids
    sort last. Empty input returns no rows; other columns are ignored.
    """
    if min_words < 1:
        raise ValueError("A passage needs at least one word")
    # Keep anchors at least a third of the window length so that false positives stay rare.
    period = max(period for period in _PERIODS if period <= max(2 * min_words // 3, 1))
    finder = _DuplicateSpanFinder(min_words, period, difference_cover(period))
    return (
        TextBlocks.of(select_id_and_text(docs, id_col, text_col))
        .with_tally(
            _ANCHOR_COUNT_AGG, lambda block: finder.anchors(Words(block.texts))[1]
        )
        .with_tally(
            _FIRST_OCCURRENCE_AGG,
            lambda block: finder.extensions(block, Words(block.texts))[1],
        )
        .map(finder.cut, _SCHEMA)
    )


def difference_cover(period: int) -> tuple[int, ...]:
    """Find a minimum difference cover modulo ``period`` by brute force (small periods only)."""
    candidates = (
        (0, *rest) for size in count() for rest in combinations(range(1, period), size)
    )
    return next(
        cover
        for cover in candidates
        if len({(a - b) % period for a in cover for b in cover}) == period
    )


@dataclass(frozen=True)
class _DuplicateSpanFinder:
    """The three passes over a block: hash anchors, extend repeated ones, remove duplicate spans."""

    width: int
    period: int
    cover: tuple[int, ...]

    def anchors(self, words: Words) -> tuple[np.ndarray, Entries]:
        """Return the start positions and hashes of the anchors."""
        anchor_width = self.width - self.period + 1
        positions = np.arange(len(words.codes)) - words.per_word(words.bounds[:-1])
        in_cover = np.isin(np.arange(self.period), self.cover)[positions % self.period]
        starts = np.flatnonzero(in_cover & words.starts_window(anchor_width))
        return starts, Entries.occurrences(words.window_hashes(anchor_width)[starts])

    def extensions(self, block: Block, words: Words) -> tuple[np.ndarray, Entries]:
        """Return the start, hash and document id of each window containing a repeated anchor."""
        anchor_starts, anchors = self.anchors(words)
        repeated_starts = anchor_starts[block.totals(_ANCHOR_COUNT_AGG, anchors) > 1]
        max_shift = self.period - 1
        has_anchor = window_coverage_mask(
            repeated_starts, self.period, len(words.codes) + max_shift
        )[max_shift:]
        starts = np.flatnonzero(has_anchor & words.starts_window(self.width))
        doc_ids = block.doc_ids.fill_null(np.iinfo(np.int64).max).to_numpy()
        # A second hash selects the bucket, so the effective key length grows with the corpus.
        hashes, bucket_hashes = (
            words.window_hashes(self.width, seed)[starts] for seed in (0, 1)
        )
        return starts, Entries(hashes, words.per_word(doc_ids)[starts], bucket_hashes)

    def cut(self, block: Block) -> pa.Table:
        words = Words(block.texts)
        starts, windows = self.extensions(block, words)
        duplicate_starts = starts[
            block.totals(_FIRST_OCCURRENCE_AGG, windows) < windows.values
        ]
        is_removed = window_coverage_mask(
            duplicate_starts, self.width, len(words.codes)
        )

        texts = utf8_bytes(block.texts)
        spans = [[] for _ in range(len(block.texts))]
        for row in np.flatnonzero(sum_lists(is_removed, words.bounds)):
            doc_mask = is_removed[words.bounds[row] : words.bounds[row + 1]]
            span_bounds = np.flatnonzero(np.diff(doc_mask, prepend=False, append=False))
            spans[row] = list(
                zip(span_bounds[::2].tolist(), span_bounds[1::2].tolist())
            )
            texts[row] = _remove_spans(texts[row], span_bounds)
        columns = {
            "doc_id": block.doc_ids,
            "text": pa.array(texts, pa.string()),
            "n_words": words.counts,
            "removed": pa.array(spans, _SPANS_TYPE),
        }
        return pa.table(columns)


def _remove_spans(text: bytes, span_bounds: np.ndarray) -> bytes:
    """Remove word spans and their trailing whitespace, given alternating start and end indices."""
    in_word = ~np.isin(np.frombuffer(text, np.uint8), list(b" \t\n\v\f\r"))
    word_starts = np.append(
        np.flatnonzero(np.diff(in_word, prepend=False))[::2], len(text)
    )
    byte_offsets = [0, *word_starts[span_bounds].tolist(), len(text)]
    return b"".join(
        text[start:end] for start, end in zip(byte_offsets[::2], byte_offsets[1::2])
    )
