import random
import re

import pytest

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    ascii_lower,
    documents,
    sort_rows,
    read_sample_rows,
)
from tests.support import get_executed_plan
from tillroll.llm import queries
from tillroll.llm.license_templates import NOTICES, Template
from tillroll.llm.licenses import scan_licenses

PHRASES = {
    "mit": "under the mit license".split(),
    "apache-2": "apache license version 2".split(),
    "cc-by-nc": "cc by nc".split(),
}


def reference_license_scan(doc_id: int | None, text: str | None) -> tuple:
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))
    matches = [
        (start, label)
        for label, phrase in PHRASES.items()
        for start in range(len(words))
        if words[start : start + len(phrase)] == phrase
    ]
    starts = [start for start, _ in matches]
    labels = ",".join(sorted({label for _, label in matches}))
    first = min(starts, default=None)
    last = max(starts, default=None)
    return doc_id, len(words), len(matches), first, last, labels


def test_exact_phrase_scan_matches_brute_force(cluster_like, sample_dir, data):
    rng = random.Random(9)
    # Synthetic phrases: complete, truncated, overlapping and with unusual separators.
    fragments = ["under the", "MIT", "License", "Apache license", "version_2"]
    fragments += ["cc", "BY-nc", "é", "cc by"]
    fuzzed_texts = [
        rng.choice(" \n.").join(rng.choices(fragments, k=40)) for _ in range(200)
    ]
    texts = [*EDGE_CASE_TEXTS, *fuzzed_texts, "cc by nc " * 20_000]
    texts += ["CC BY NC", "cc by", "under the mİt license"]
    rows = [*read_sample_rows(sample_dir, "doc_id", "text"), *enumerate(texts, 10**6)]
    rows += [rows[-3], (None, "cc by nc")]
    documents(cluster_like, rows).write.parquet(str(data / "documents.parquet"))

    result_df = queries.license_labels(cluster_like, str(data))
    actual = result_df.collect()
    assert sort_rows(row[:6] for row in actual) == sort_rows(
        reference_license_scan(*row) for row in rows
    )
    for row in actual:
        assert set(row.base_labels.split(",")) - {""} <= set(row.labels.split(","))
        assert 0 <= row.score <= 1 and bool(row.score) == bool(row.labels)
    assert not re.search("Python|Arrow", get_executed_plan(result_df))


def test_edited_notice_matches_as_single_span(spark):
    notice = NOTICES[0].text
    edited = notice.replace("any person", "any natural or legal person").replace(
        "merge, ", ""
    )
    words = notice.split()
    rows = [
        (1, f"one two {notice} three"),
        (2, f"one two {edited} three"),
        (3, " ".join(words[:20])),
        (4, " ".join([*words[:25], *["far"] * 50, *words[25:]])),
        (5, f"{notice} {notice}"),
    ]
    actual = {
        row.doc_id: row for row in scan_licenses(documents(spark, rows)).collect()
    }
    assert actual[1].matches == [(2, actual[1].n_words - 2, "mit", False, 1.0)]
    (match,) = actual[2].matches
    assert match[:3] == (2, actual[2].n_words - 2, "mit") and 0.8 < match.score < 1
    assert actual[3].matches == actual[4].matches == []
    assert [match.score for match in actual[5].matches] == [1.0, 1.0]


def test_distinguishes_related_licenses(spark):
    rows = list(enumerate(template.text for template in NOTICES))
    for row in scan_licenses(documents(spark, rows)).collect():
        assert {match.label for match in row.matches} == {NOTICES[row.doc_id].label}


def test_handles_empty_table_and_rejects_short_template(spark):
    assert scan_licenses(documents(spark, [])).collect() == []
    with pytest.raises(ValueError, match="must fit"):
        scan_licenses(documents(spark, []), [Template("mit", "MIT")])
