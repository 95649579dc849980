"""Detect license text by n-gram diagonal voting, using only built-in DataFrame functions.

Each word n-gram is hashed and joined to its positions in the templates. A hit votes for a
diagonal: the document offset at which the template would start. An inserted or deleted word
shifts later votes to a neighbouring diagonal, so nearby diagonals are merged into one span, which
is kept if it covers enough of the template. Only the votes are shuffled, never the texts.
"""

import re
import string
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.columns import select_id_and_text
from tillroll.llm.license_templates import NOTICES, PHRASES, Template
from tillroll.operators.frames import aggregate, derive, local_frame

# Matches digits, letters and all non-ASCII characters. Assumes A-Z is already lowercased.
_WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
# The templates are broadcast, so their total size is capped.
MAX_TEMPLATE_WORDS = 1_000_000
# Maximum gap between merged diagonals, further capped at a quarter of the template length.
MAX_DRIFT = 8

_DOCUMENT_COLUMNS = ["doc_id", "text_hash", "n_words"]
_RULE_COLUMNS = ["template", "label", "exact", "length", "required"]


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[Template] = PHRASES + NOTICES,
    *,
    gram_words: int = 3,
    min_score: float = 0.7,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return ``doc_id``, ``n_words`` and all license ``matches``, in text order, for every row.

    Each match has a zero-based ``first_word`` and ``last_word``, its template's ``label`` and
    ``exact`` flag, and a ``score``: the number of matched template words divided by the template
    length or span length, whichever is greater. Overlapping matches are all returned, and
    ``min_score`` is inclusive.

    Null and empty texts have no words or matches; long texts are not truncated. Duplicate rows and
    rows with null ids each get a result. An empty table returns no rows, and other columns are
    ignored.
    """
    ngrams, rules = _build_template_tables(docs.sparkSession, templates, gram_words)
    votes = _match_ngrams(
        select_id_and_text(docs, id_col, text_col), ngrams, gram_words
    )
    with_rules = votes.repartition(*_DOCUMENT_COLUMNS).join(
        F.broadcast(rules), "template", "left"
    )
    spans = _score_spans(with_rules, gram_words)

    has_required = "forall(required, grams -> arrays_overlap(grams, found))"
    is_verified = f"score >= if(exact, 1, {min_score}D) AND {has_required}"
    match = (
        f"if({is_verified}, struct(first_word, last_word, label, exact, score), NULL)"
    )
    documents = aggregate(
        spans,
        _DOCUMENT_COLUMNS,
        matches=f"array_sort(collect_list({match}))",
        copies="sum(copies)",
    )
    rows = derive(documents, copy="explode(sequence(1L, copies))")
    return rows.select("doc_id", "n_words", "matches")


def _match_ngrams(
    texts: DataFrame, template_ngrams: DataFrame, gram_words: int
) -> DataFrame:
    """Return the template positions ``found`` on each diagonal of each document.

    A text's last n-gram is too short to match. It is kept with a null template as a sentinel, so
    that every input row is represented.
    """
    lowercased = F.translate("text", string.ascii_uppercase, string.ascii_lowercase)
    tokenized = texts.withColumn(
        "words", F.regexp_extract_all(lowercased, F.lit(_WORD_PATTERN), 0)
    )
    keyed = derive(tokenized, text_hash="xxhash64(text)", n_words="bigint(size(words))")
    shifted = ", ".join(
        f"slice(words, {offset + 1}, size(words))" for offset in range(gram_words)
    )
    ngrams = keyed.selectExpr(
        *_DOCUMENT_COLUMNS, f"posexplode_outer(arrays_zip({shifted})) AS (at, gram)"
    )
    word_cols = ", ".join(f"gram.`{offset}`" for offset in range(gram_words))

    hashed = derive(
        ngrams, hash=f"xxhash64({word_cols})", is_last="coalesce(at + 1, 0) = n_words"
    )
    hits = hashed.join(F.broadcast(template_ngrams), "hash", "left")
    verified = hits.where(
        f"is_last OR (template IS NOT NULL AND wording = array({word_cols}))"
    )
    return aggregate(
        derive(verified, diagonal="bigint(at - position)"),
        [*_DOCUMENT_COLUMNS, "template", "diagonal"],
        found="collect_set(position)",
        copies="count_if(is_last)",
    )


def _score_spans(votes: DataFrame, gram_words: int) -> DataFrame:
    """Merge neighbouring diagonals into bands and score the span that each band covers."""
    over_clause = f"OVER (PARTITION BY {', '.join(_DOCUMENT_COLUMNS)}, template ORDER BY diagonal)"
    with_band_starts = derive(
        votes, opens=f"diagonal - lag(diagonal) {over_clause} > drift"
    )
    spans = aggregate(
        derive(with_band_starts, band=f"count_if(opens) {over_clause}"),
        [*_DOCUMENT_COLUMNS, *_RULE_COLUMNS, "band"],
        first_word="min(diagonal + array_min(found))",
        last_word=f"max(diagonal + array_max(found)) + {gram_words - 1}",
        found="flatten(collect_set(found))",
        copies="sum(copies)",
    )
    matched_words = f"array_distinct(flatten(transform(found, at -> sequence(at, at + {gram_words - 1}))))"
    return derive(
        spans,
        score=f"size({matched_words}) / greatest(length, last_word - first_word + 1)",
    )


def _build_template_tables(
    spark: SparkSession, templates: Sequence[Template], gram_words: int
) -> tuple[DataFrame, DataFrame]:
    """Build the n-gram table (one row per template position) and rule table (one per template)."""
    ngram_rows, rule_rows = [], []
    for template_id, template in enumerate(templates):
        words = _words(template.text)
        if not 2 <= gram_words <= len(words):
            raise ValueError(
                f"A gram needs 2 words or more, and must fit in {template.text!r}"
            )
        ngrams = [words[i : i + gram_words] for i in range(len(words) - gram_words + 1)]
        required = [
            _find_ngrams_containing(ngrams, phrase) for phrase in template.required
        ]
        drift = 0 if template.exact else min(MAX_DRIFT, len(words) // 4)
        ngram_rows += [
            (template_id, position, ngram) for position, ngram in enumerate(ngrams)
        ]
        rule_rows.append(
            (template_id, template.label, template.exact, len(words), required, drift)
        )
    if len(ngram_rows) > MAX_TEMPLATE_WORDS:
        raise ValueError(f"The templates have more than {MAX_TEMPLATE_WORDS} words")
    ngram_table = local_frame(
        spark, ngram_rows, "template int, position int, wording array<string>"
    )
    ngram_hash = F.xxhash64(*(F.col("wording")[offset] for offset in range(gram_words)))
    rule_schema = (
        "template int, label string, exact boolean, length int, required array<array<int>>,"
        " drift int"
    )
    return ngram_table.withColumn("hash", ngram_hash), local_frame(
        spark, rule_rows, rule_schema
    )


def _find_ngrams_containing(ngrams: Sequence[list[str]], phrase: str) -> list[int]:
    """Return the positions of the n-grams that contain the whole ``phrase``."""
    padded_phrase = f" {' '.join(_words(phrase))} "
    positions = [
        i for i, ngram in enumerate(ngrams) if padded_phrase in f" {' '.join(ngram)} "
    ]
    if not positions:
        raise ValueError(f"No gram of its template holds {phrase!r}")
    return positions


def _words(text: str) -> list[str]:
    return re.findall(_WORD_PATTERN, text.encode().lower().decode())
