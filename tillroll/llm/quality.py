"""Document quality filtering based on distribution divergence.

Prose in a given language has a stable distribution of character classes and common words. Keyword
lists, symbol noise and all-caps text do not. A document is kept if both of its histograms are
close to one language's reference in Jensen-Shannon distance (base 2, so 0 to 1), and it passes
two base rules on length and repetition.
"""

import unicodedata
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm.arrays import (
    window_coverage_mask,
    slice_batches,
    sum_lists,
    text_slices,
    utf8_bytes,
)
from tillroll.llm.columns import column, sanitize_text
from tillroll.llm.words import Words, combine_hashes
from tillroll.operators.frames import aggregate, collect_at_most, derive

CHAR_CLASSES = ("letter", "capital", "digit", "punctuation", "symbol", "space")
# References are broadcast, so limit their number and the size of their words.
MAX_LANGUAGES = 10_000
MAX_COMMON_WORD_BYTES = 64

# Punctuation found in ordinary prose, and the symbols counted in ``n_symbols``.
_PUNCTUATION = ".,;:!?'\"()-¡¿«»‘’“”„–—…、。，！？।،؟"
_COUNTED_SYMBOLS = "[#*$%&|<>]"
# Sum proportions as fixed-point integers so the references don't depend on row order.
_FIXED_POINT_SCALE = 1 << 20

_VERDICT_SCHEMA = (
    "n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint,"
    " n_repeat_words bigint, base_failed boolean, kept boolean, nearest_lang string,"
    " class_distance double, word_distance double"
)


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for the quality rules. A value exactly at its threshold passes.

    Histograms with fewer than ``min_class_chars`` characters or ``min_histogram_words`` words are
    not checked. Otherwise, the threshold is relaxed by the sampling noise expected at that length.
    """

    min_words: int = 20
    repeat_window: int = 8
    max_repeat_percent: int = 30
    max_class_distance: float = 0.16
    max_word_distance: float = 0.25
    min_class_chars: int = 100
    min_histogram_words: int = 50


@dataclass(frozen=True)
class LanguageReference:
    """Distributions over ``CHAR_CLASSES`` and common ``words``, with a last bin for other words."""

    lang: str | None
    class_shares: Sequence[float]
    words: Sequence[str]
    word_shares: Sequence[float]


def fit_language_references(
    docs: DataFrame,
    rules: QualityRules = QualityRules(),
    *,
    num_common_words: int = 24,
    min_words: int = 2000,
    text_col: str = "text",
    lang_col: str = "lang",
) -> list[LanguageReference]:
    """Fit a reference per language, including null, from all documents that pass the base rules.

    A language needs at least ``min_words`` words in those documents. Class proportions are averaged
    as square roots with equal weight per document, so a minority of junk has little effect.
    """

    def compute_partial_counts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            yield from _TextProfile(batch["text"], rules).reference_counts(
                batch["lang"]
            )

    texts_df = docs.select(
        _language_column(lang_col).alias("lang"), sanitize_text(text_col).alias("text")
    )
    partial_counts_df = texts_df.mapInArrow(
        compute_partial_counts, "lang string, kind string, item string, n bigint"
    )
    counts_df = aggregate(partial_counts_df, ["lang", "kind", "item"], n="sum(n)")
    # Spark keeps only each task's top-k rows before shuffling by language for this window.
    rank_expr = "row_number() OVER (PARTITION BY lang, kind ORDER BY n DESC, item)"
    top_items_df = derive(counts_df, rank=rank_expr).where(
        F.col("rank") <= max(num_common_words, len(CHAR_CLASSES))
    )
    languages_df = aggregate(
        top_items_df,
        ["lang"],
        total="sum(n) FILTER (WHERE kind = 'total')",
        roots="map_from_entries(collect_list(struct(item, n)) FILTER (WHERE kind = 'class'))",
        common="array_sort(collect_list(struct(rank, item, n)) FILTER (WHERE kind = 'word'))",
    ).where(F.col("total") >= max(min_words, 1))

    references = []
    for lang, total, sqrt_sums, top_words in collect_at_most(
        languages_df, MAX_LANGUAGES, "languages"
    ):
        class_shares = _normalize_counts(
            np.array([sqrt_sums[name] for name in CHAR_CLASSES], float) ** 2
        )
        word_counts = {word.item: word.n for word in top_words[:num_common_words]}
        word_shares = _normalize_counts(
            np.array([*word_counts.values(), total - sum(word_counts.values())])
        )
        references.append(
            LanguageReference(
                lang, class_shares.tolist(), list(word_counts), word_shares.tolist()
            )
        )
    return sorted(
        references, key=lambda reference: (reference.lang is None, reference.lang)
    )


def evaluate_quality(
    docs: DataFrame,
    references: Sequence[LanguageReference],
    rules: QualityRules = QualityRules(),
    *,
    text_col: str = "text",
    lang_col: str = "lang",
) -> Column:
    """Return a struct column with quality metrics and a ``kept`` flag for each row of ``docs``.

    The metrics are ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` (non-blank lines
    that duplicate an earlier one), ``n_repeat_words`` (words in n-grams repeated within the text),
    ``base_failed``, ``nearest_lang``, and the ``class_distance`` and ``word_distance`` to it.

    A document may match any reference, so a wrong or null language label is not penalized; ties go
    to the first reference. If a row's language has no reference, only its character classes are
    checked, and with no references at all only the base rules apply. Null and empty texts have no
    words, fail the base rules and have null distances. Long texts are not truncated. Rows are
    evaluated independently, so duplicates, other columns and empty input need no special handling.
    """
    broadcast_refs = docs.sparkSession.sparkContext.broadcast(
        [vars(entry) for entry in references]
    )

    @F.arrow_udf(_VERDICT_SCHEMA)
    def evaluate_batch(texts: pa.Array, langs: pa.Array) -> pa.Array:
        local_refs = [LanguageReference(**entry) for entry in broadcast_refs.value]
        chunks = (
            (_TextProfile(texts[rows], rules), langs[rows])
            for rows in text_slices(texts)
        )
        return pa.concat_arrays(
            [
                profile.verdicts(chunk_langs, local_refs)
                for profile, chunk_langs in chunks
            ]
        )

    return evaluate_batch(sanitize_text(text_col), _language_column(lang_col))


def jensen_shannon(counts: np.ndarray, reference: Sequence[float]) -> np.ndarray:
    """Return the Jensen-Shannon distance from each row of counts to the reference distribution."""

    def entropy(probs: np.ndarray) -> np.ndarray:
        return -(probs * np.log2(np.where(probs > 0, probs, 1))).sum(axis=-1)

    p = _normalize_counts(counts)
    q = np.asarray(reference)
    divergence = entropy((p + q) / 2) - (entropy(p) + entropy(q)) / 2
    return np.sqrt(divergence.clip(0, 1))


class _TextProfile:
    """Metrics and histograms for a batch of texts. Each distinct word is processed once."""

    def __init__(self, texts: pa.Array, rules: QualityRules):
        self._texts, self._rules = texts, rules
        self._words = words = Words(texts)
        self._owners = words.per_word(np.arange(len(texts)))

        # Count a run of digits once, so a single phone number doesn't get a short text rejected.
        class_counts = _count_char_classes(
            pc.replace_substring_regex(words.distinct, "[0-9]{2,}", "0")
        )
        class_totals = [self._sum_over_words(counts) for counts in class_counts.T]
        self._word_chars = self._sum_over_words(
            pc.utf8_length(words.distinct).to_numpy()
        )
        space_counts = pc.utf8_length(texts).to_numpy() - self._word_chars
        self._classes = np.column_stack([*class_totals, space_counts])

        normalized = pc.utf8_trim(
            pc.utf8_lower(words.distinct), _PUNCTUATION
        ).dictionary_encode()
        self._bare_words = normalized.dictionary
        self._bare_codes = normalized.indices.to_numpy()[words.codes]

        self._repeat_words = self._count_repeat_words(rules.repeat_window)
        is_repetitive = (
            100 * self._repeat_words > rules.max_repeat_percent * words.counts
        )
        self._base_failed = (words.counts < rules.min_words) | is_repetitive

    def reference_counts(self, langs: pa.Array) -> Iterator[pa.RecordBatch]:
        """Yield each language's word total, summed square roots of class shares and word counts."""
        sqrt_shares = np.rint(
            np.sqrt(_normalize_counts(self._classes)) * _FIXED_POINT_SCALE
        ).astype(np.int64)
        byte_lengths = pc.binary_length(self._bare_words).to_numpy()
        has_letter = pc.match_substring_regex(self._bare_words, r"\pL").to_numpy(False)
        is_eligible = has_letter & (byte_lengths <= MAX_COMMON_WORD_BYTES)
        encoded_langs = langs.dictionary_encode(null_encoding="encode")
        for code, lang in enumerate(encoded_langs.dictionary):
            doc_mask = (encoded_langs.indices.to_numpy() == code) & ~self._base_failed
            counts = np.bincount(
                self._bare_codes[doc_mask[self._owners]], minlength=len(byte_lengths)
            )
            word_codes = np.flatnonzero(is_eligible & (counts > 0))
            yield _build_count_batch(
                lang, "total", pa.array([""]), counts.sum(keepdims=True)
            )
            yield _build_count_batch(
                lang, "class", pa.array(CHAR_CLASSES), sqrt_shares[doc_mask].sum(axis=0)
            )
            yield _build_count_batch(
                lang, "word", self._bare_words.take(word_codes), counts[word_codes]
            )

    def verdicts(
        self, langs: pa.Array, references: Sequence[LanguageReference]
    ) -> pa.StructArray:
        symbol_counts = pc.count_substring_regex(
            self._words.distinct, _COUNTED_SYMBOLS
        ).to_numpy()
        exceeds_threshold, nearest_columns = self._nearest(langs, references)
        columns = {
            "n_words": self._words.counts,
            "word_chars": self._word_chars,
            "n_symbols": self._sum_over_words(symbol_counts),
            "n_dup_lines": list(map(_count_duplicate_lines, utf8_bytes(self._texts))),
            "n_repeat_words": self._repeat_words,
            "base_failed": self._base_failed,
            "kept": ~self._base_failed & ~exceeds_threshold,
        }
        return pa.record_batch(columns | nearest_columns).to_struct_array()

    def _nearest(
        self, langs: pa.Array, references: Sequence[LanguageReference]
    ) -> tuple[np.ndarray, dict[str, pa.Array]]:
        """Return whether the nearest reference exceeds a threshold, its language and distances."""
        rules, num_rows = self._rules, len(langs)
        ref_langs = pa.array([reference.lang for reference in references], langs.type)
        has_reference = pc.or_(pc.is_in(langs, ref_langs), langs.is_null()).to_numpy(
            False
        )
        class_thresholds = _distance_thresholds(
            self._classes, rules.max_class_distance, rules.min_class_chars
        )

        # Best match per row: score, class distance, word distance and reference index.
        best = np.full((num_rows, 4), np.inf)
        for ref_index, reference in enumerate(references):
            word_counts = self._word_histograms(reference.words)
            word_thresholds = _distance_thresholds(
                word_counts, rules.max_word_distance, rules.min_histogram_words
            )
            class_dist = jensen_shannon(self._classes, reference.class_shares)
            word_dist = jensen_shannon(word_counts, reference.word_shares)
            score = np.maximum(
                class_dist / class_thresholds,
                has_reference * word_dist / word_thresholds,
            )
            # Rank passing references (distance-to-threshold ratio <= 1) by word distance.
            score = np.where(score > 1, score, word_dist)
            candidate = np.column_stack(
                [score, class_dist, word_dist, np.full(num_rows, ref_index)]
            )
            best = np.where((score < best[:, 0])[:, None], candidate, best)

        score, class_dist, word_dist, ref_indices = best.T
        is_unscored = np.isinf(score) | (self._words.counts == 0)
        nearest_columns = {
            "nearest_lang": ref_langs.take(
                pa.array(ref_indices, mask=is_unscored).cast(pa.int32())
            ),
            "class_distance": pa.array(class_dist, mask=is_unscored),
            "word_distance": pa.array(word_dist, mask=is_unscored),
        }
        return ~is_unscored & (score > 1), nearest_columns

    def _word_histograms(self, common_words: Sequence[str]) -> np.ndarray:
        num_bins = len(common_words) + 1
        num_rows = len(self._texts)
        bin_indices = pc.index_in(
            self._bare_words, pa.array(common_words, self._bare_words.type)
        )
        flat_indices = (
            self._owners * num_bins
            + bin_indices.fill_null(len(common_words)).to_numpy()[self._bare_codes]
        )
        return np.bincount(flat_indices, minlength=num_rows * num_bins).reshape(
            num_rows, num_bins
        )

    def _sum_over_words(self, per_distinct_word: np.ndarray) -> np.ndarray:
        return sum_lists(per_distinct_word[self._words.codes], self._words.bounds)

    def _count_repeat_words(self, width: int) -> np.ndarray:
        words = self._words
        starts = np.flatnonzero(words.starts_window(width))
        hashes = combine_hashes(
            words.window_hashes(width), self._owners.astype(np.uint64)
        )[starts]
        order = np.argsort(hashes)
        duplicate_indices = np.flatnonzero(np.diff(hashes[order]) == 0)
        repeated_starts = starts[
            order[np.union1d(duplicate_indices, duplicate_indices + 1)]
        ]
        return sum_lists(
            window_coverage_mask(repeated_starts, width, len(words.codes)), words.bounds
        )


def _count_char_classes(words: pa.Array) -> np.ndarray:
    """Count each word's characters by class, excluding the whitespace class."""
    joined = "".join(words.to_numpy(zero_copy_only=False))
    code_points = np.frombuffer(joined.encode("utf-32-le"), np.uint32)
    class_lookup = np.bincount(code_points, minlength=1)
    present = np.flatnonzero(class_lookup)
    class_lookup[present] = [
        CHAR_CLASSES.index(_classify_char(chr(code_point))) for code_point in present
    ]
    num_bins = len(CHAR_CLASSES) - 1
    word_indices = np.repeat(np.arange(len(words)), pc.utf8_length(words).to_numpy())
    flat_indices = word_indices * num_bins + class_lookup[code_points]
    return np.bincount(flat_indices, minlength=len(words) * num_bins).reshape(
        -1, num_bins
    )


def _classify_char(character: str) -> str:
    category = unicodedata.category(character)
    if category == "Lu":
        return "capital"
    if category[0] in "LM":
        return "letter"
    if category[0] == "N":
        return "digit"
    return "punctuation" if character in _PUNCTUATION else "symbol"


def _distance_thresholds(
    counts: np.ndarray, base_threshold: float, min_total: int
) -> np.ndarray:
    """Return per-row thresholds, allowing for a sampling divergence of ~bins / (5.5 * total)."""
    totals = counts.sum(axis=1)
    num_bins = counts.shape[1]
    noise = 2 * num_bins / (5.5 * np.maximum(totals, 1))
    return np.where(totals >= min_total, np.sqrt(base_threshold**2 + noise), np.inf)


def _normalize_counts(counts: np.ndarray) -> np.ndarray:
    return counts / np.maximum(counts.sum(axis=-1, keepdims=True), 1)


def _count_duplicate_lines(text: bytes) -> int:
    lines = [line for line in text.split(b"\n") if line.strip()]
    return len(lines) - len(set(lines))


def _build_count_batch(
    lang: pa.Scalar, kind: str, items: pa.Array, counts: np.ndarray
) -> pa.RecordBatch:
    labels = {"lang": pa.repeat(lang, len(items)), "kind": pa.repeat(kind, len(items))}
    return pa.record_batch({**labels, "item": items.cast(pa.string()), "n": counts})


def _language_column(lang_col: str) -> Column:
    return column(lang_col).cast("string")
