"""Compare the corpus jobs with their reference SQL, which uses no hashes, blocks or filters."""

import random
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.llm.support import EDGE_CASE_TEXTS, apply_random_edits, random_words
from tests.support import assert_same_rows
from tillroll.llm import queries
from tillroll.plain_sql import load_sql

# The last two SQL queries return only the implementation-independent columns of their jobs.
JOBS = {
    "near_copy_classes": queries.near_copy_classes,
    "repeated_passages": queries.repeated_passages,
    "deduplicated_lines": queries.deduplicated_lines,
    "quality_measures": queries.quality_verdicts,
    "license_phrases": queries.license_labels,
}


@pytest.fixture(scope="module")
def patchwork_dir(tmp_path_factory) -> str:
    """Write synthetic documents built from a few shared passages, some with random edits."""
    rng = random.Random(21)
    phrases = [
        "Under the MIT license.",
        "CC-BY-NC",
        "(Apache License, Version 2.0)",
        "cc by ncd",
    ]
    passages = [random_words(rng, length) for length in (3, 5, 8, 49, 50, 51, 80, 200)]
    passages += [text.split(" ") for text in [*phrases, *filter(None, EDGE_CASE_TEXTS)]]

    def random_passage() -> str:
        words = apply_random_edits(rng, rng.choice(passages), rng.randrange(2))
        lines = (" ".join(words[i : i + 9]) for i in range(0, len(words), 9))
        return rng.choice(["\n", "\n\n", " \r\n", " "]).join(lines)

    texts = EDGE_CASE_TEXTS * 2
    texts += [
        "\n".join(random_passage() for _ in range(rng.randrange(1, 5)))
        for _ in range(300)
    ]
    data_dir = tmp_path_factory.mktemp("patchwork")
    columns = {"doc_id": rng.sample(range(-500, 500), len(texts)), "text": texts}
    pq.write_table(
        pa.table({**columns, "lang": ["en"] * len(texts)}),
        data_dir / "documents.parquet",
    )
    return str(data_dir)


@pytest.mark.parametrize("tables", ["sample_dir", "patchwork_dir"])
@pytest.mark.parametrize("name", JOBS)
def test_job_matches_reference_sql(spark, request, name, tables):
    data_dir = request.getfixturevalue(tables)
    with duckdb.connect() as connection:
        connection.register(
            "documents", pq.read_table(Path(data_dir, "documents.parquet"))
        )
        expected = connection.sql(load_sql(name))
        assert_same_rows(
            JOBS[name](spark, data_dir).select(expected.columns), expected.fetchall()
        )
