import random
import re
from collections import Counter

import numpy as np
import pytest

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    sort_rows,
    read_sample_rows,
    split_words,
)
from tillroll.llm import queries
from tillroll.llm.quality import (
    jensen_shannon,
    evaluate_quality,
    fit_language_references,
)


def reference_quality_metrics(
    doc_id: int | None, text: str | None, _lang: str | None
) -> tuple:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    counts = Counter(ngrams)
    repeated_positions = {
        i + offset
        for i, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for offset in range(8)
    }
    return (
        doc_id,
        len(words),
        sum(map(len, words)),
        len(re.findall("[#*$%&|<>]", text or "")),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(words) < 20 or 100 * len(repeated_positions) > 30 * len(words),
    )


def generate_prose(rng: random.Random, stopwords: str, n_words: int) -> str:
    """Generate synthetic text that is about half stopwords and half random-letter words."""
    rare_words = ["".join(rng.choices("abcdefghij", k=6)) for _ in range(n_words)]
    return (
        " ".join(
            rng.choice([word, rng.choice(stopwords.split())]) for word in rare_words
        )
        + "."
    )


def verdicts(spark, rows: list[tuple]) -> dict:
    docs = documents(spark, rows, ", lang string")
    return dict(
        docs.select(
            "doc_id", evaluate_quality(docs, fit_language_references(docs))
        ).collect()
    )


def test_base_metrics_match_brute_force(cluster_like, sample_dir, data):
    rng = random.Random(10)
    boundary_text = "a b c d e f g h i " * 2 + " ".join(map(str, range(42)))
    texts = [
        *EDGE_CASE_TEXTS,
        boundary_text,
        boundary_text[:-3],
        "a " * 9,
        "a\n \n \na\na\r\n#<",
    ]
    texts += [" ".join(rng.choices("abc", k=size)) for size in (19, 20, 300, 50_000)]
    rows = read_sample_rows(sample_dir, "doc_id", "text", "lang")
    rows += [(-i, text, None) for i, text in enumerate(texts, 1)]
    rows += [rows[0], (None, "no id", "xx")]
    documents(cluster_like, rows, ", lang string").write.parquet(
        str(data / "documents.parquet")
    )

    actual = queries.quality_verdicts(cluster_like, str(data)).collect()
    expected = [reference_quality_metrics(*row) for row in rows]
    assert sort_rows(row[:7] for row in actual) == sort_rows(expected)
    assert not any(row.kept for row in actual if row.base_failed)


def test_predictions_agree_with_held_out_labels(spark, sample_dir):
    labels = dict(read_sample_rows(sample_dir, "doc_id", "quality", table="labels"))
    predictions = (
        queries.quality_verdicts(spark, sample_dir).where("NOT base_failed").collect()
    )
    confusion_matrix = Counter(
        (labels.get(row.doc_id), row.kept) for row in predictions
    )
    assert confusion_matrix[1, False] <= 0.01 * confusion_matrix[1, True]
    assert confusion_matrix[0, True] <= 0.1 * confusion_matrix[0, False]


def test_histogram_filters_and_their_exemptions(spark):
    rng = random.Random(11)
    en_stopwords = "the of and to in is"
    de_stopwords = "der die und das ist zu"
    rows = [
        (doc_id, generate_prose(rng, en_stopwords, 200), "en")
        for doc_id in range(100, 200)
    ]
    rows += [
        (doc_id, generate_prose(rng, de_stopwords, 200), "de")
        for doc_id in range(200, 300)
    ]
    keywords = [
        word
        for word in split_words(generate_prose(rng, en_stopwords, 400))
        if len(word) > 3
    ]
    cases = {
        "shouting": (generate_prose(rng, en_stopwords, 200).upper(), "en", False),
        "keywords": (" ".join(keywords), "en", False),
        "keywords without a language": (" ".join(keywords), None, False),
        "too few words to judge": (" ".join(keywords[:30]), "en", True),
        "language without a reference": (
            generate_prose(rng, "ja se on ei", 200),
            "fi",
            True,
        ),
        "wrong label": (generate_prose(rng, de_stopwords, 200), "en", True),
    }
    rows += [
        (doc_id, text, lang) for doc_id, (text, lang, _) in enumerate(cases.values())
    ]
    actual = verdicts(spark, rows)
    kept_by_case = {name: actual[doc_id].kept for doc_id, name in enumerate(cases)}
    assert kept_by_case == {name: expected for name, (_, _, expected) in cases.items()}
    assert actual[len(cases) - 1].nearest_lang == "de"
    assert all(actual[doc_id].kept for doc_id in range(100, 300))


def test_applies_only_base_rules_without_language_references(spark):
    assert verdicts(spark, []) == {}
    actual = verdicts(
        spark, [(1, " ".join(map(str, range(30))), "en"), (2, None, None)]
    )
    assert [
        (actual[doc_id].kept, actual[doc_id].class_distance) for doc_id in (1, 2)
    ] == [
        (True, None),
        (False, None),
    ]


def test_jensen_shannon_matches_known_distances():
    distances = jensen_shannon(np.array([[4, 0], [0, 9], [1, 1]]), [1, 0])
    assert distances == pytest.approx([0, 1, 0.5579], abs=1e-4)
