import random
from collections import Counter

import pytest

import corpus_pipeline
from tests.llm.support import EDGE_CASE_TEXTS, documents, read_sample_rows, split_words
from tests.support import SimulatedCrash
from tillroll.llm.__main__ import main
from tillroll.scratch import materialize

EXTRA_COLUMNS_DDL = ", lang string, source string, n_chars bigint"


def test_each_stage_produces_expected_output(spark, sample_dir):
    rows = read_sample_rows(sample_dir, "doc_id", "text", "lang", "source", "n_chars")
    rng = random.Random(12)
    english_text = " ".join(text for _, text, lang, *_ in rows if lang == "en")
    english_words = [word for word in split_words(english_text) if word.isalpha()]

    def random_line(n_words: int) -> str:
        return " ".join(rng.choices(english_words, k=n_words)).lower()

    # Synthetic documents: one case per stage, built from the sample's vocabulary.
    footer = "\n".join(random_line(20) for _ in range(3))
    unique_body = random_line(200)
    original = random_line(300)
    synthetic_texts = {
        5001: random_line(100).replace(" ", "$$$ "),
        5002: f"{random_line(200)}\n{footer}",
        5003: f"{unique_body}\n{footer}",
        5004: footer,
        5005: original,
        5006: f"{original} and more",
    }
    rows += [
        (doc_id, text, "en", "planted", len(text))
        for doc_id, text in synthetic_texts.items()
    ]
    rows += [
        (doc_id, text, None, None, None)
        for doc_id, text in enumerate(EDGE_CASE_TEXTS, 6000)
    ]
    rows += [
        rows[1],
        (None, random_line(100), None, None, None),
        (7000, random_line(30_000), "en", None, 0),
    ]

    docs = documents(spark, rows, EXTRA_COLUMNS_DDL)
    outputs = {}
    input_dtypes = docs.dtypes
    for name, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == input_dtypes
        docs = materialize(stage(spark, docs, sample_dir))
        outputs[name] = docs.collect()

    def get_synthetic_ids(stage: str) -> set[int]:
        return {row.doc_id for row in outputs[stage]} & set(range(5000, 7001))

    assert get_synthetic_ids("quality_rules") == {5002, 5003, 5004, 5005, 5006, 7000}
    assert get_synthetic_ids("line_dedup") == {5002, 5003, 5005, 5006, 7000}
    assert (unique_body, len(unique_body)) in {
        (row.text, row.n_chars) for row in outputs["line_dedup"]
    }
    assert get_synthetic_ids("near_duplicates") == {5002, 5003, 5005, 7000}
    words_before_mix, words_after_mix = (
        sum(len(split_words(row.text)) for row in outputs[stage])
        for stage in ("near_duplicates", "source_mix")
    )
    assert words_after_mix == pytest.approx(1.5 * words_before_mix, rel=0.05)
    first_piece_counts = Counter(
        row.doc_id for row in outputs["packing"] if row.piece == 0
    )
    assert first_piece_counts == Counter(row.doc_id for row in outputs["source_mix"])
    assert all(len(row.ids) == 4 * row.length for row in outputs["packing"])


@pytest.mark.parametrize("rows", [[], [(1, None, None, None, None)]])
def test_empty_or_fully_filtered_corpus_produces_no_sequences(spark, data, rows):
    documents(spark, rows, EXTRA_COLUMNS_DDL).write.parquet(
        str(data / "documents.parquet")
    )
    assert corpus_pipeline.run(spark, str(data)).collect() == []


def test_resumes_from_checkpoint_unless_corpus_changes(
    spark, data, output, monkeypatch, stop_before_publishing
):
    stage_calls = []

    def make_filter_stage(doc_id: int):
        def stage(spark, docs, data_dir):
            stage_calls.append(doc_id)
            return docs.where(f"doc_id != {doc_id}")

        return f"without_{doc_id}", stage

    def append_documents(*doc_ids: int) -> None:
        new_docs = documents(spark, [(doc_id, "text") for doc_id in doc_ids])
        new_docs.write.parquet(str(data / "documents.parquet"), mode="append")

    def run_and_get_ids() -> list[int]:
        rows = corpus_pipeline.run_with_checkpoints(
            spark, str(data), str(output)
        ).collect()
        return sorted(row.doc_id for row in rows)

    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [make_filter_stage(1), make_filter_stage(2)]
    )
    append_documents(1, 2, 3)
    stop_before_publishing("without_2")
    with pytest.raises(SimulatedCrash):
        run_and_get_ids()
    assert run_and_get_ids() == run_and_get_ids() == [3] and stage_calls == [1, 2, 2]
    append_documents(4)
    assert run_and_get_ids() == [3, 4] and stage_calls == [1, 2, 2, 1, 2]


def test_cli_writes_result_to_parquet(spark, data, output):
    documents(spark, [(1, "CC BY-NC")]).write.parquet(str(data / "documents.parquet"))
    main(["license_labels", "--data", str(data), "--output", str(output)])
    assert spark.read.parquet(str(output)).first().labels == "cc-by-nc"
