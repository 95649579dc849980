"""Small synthetic corpora and reference implementations shared across tests."""

import random
import re
from collections.abc import Iterable

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.operators.frames import local_frame

# Column names the operators use internally, plus two that need quoting.
CONFLICTING_COLUMNS = (
    "block bucket size tokens digest words hash first last high low row cut covered key n_words"
    " n_lines kept score shard target length offset ids piece rank vector code a.b x`y"
).split()

# Synthetic texts: null, blank, unusual whitespace, special tokens and rare characters.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "word",
    "  Two\x0bwords\x0c",
    "it's  a\xa0 b \xa0c\N{IDEOGRAPHIC SPACE} d\x85 e \N{LINE SEPARATOR}\n f\x1c g\x00h",
    "<|endoftext|> a<|endoftext|>b <|startoftext|>  <|endoftext|>\n<|ENDOFTEXT|>",
    "ÉCOLE École e\N{COMBINING ACUTE ACCENT} \N{COMBINING ACUTE ACCENT}x ΟΔΟΣ İ 日本語 🙂🙂 ½ 12345",
    "x" * 5000,
]


def documents(
    spark: SparkSession, rows: Iterable[tuple], extra_ddl: str = ""
) -> DataFrame:
    """Build a repartitioned DataFrame of ``doc_id``, ``text``, extra and conflicting columns."""
    df = local_frame(spark, rows, f"doc_id bigint, text string{extra_ddl}")
    return with_conflicting_columns(df.repartition(3))


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *(F.lit("extra").alias(name) for name in CONFLICTING_COLUMNS))


def read_sample_rows(
    sample_dir: str, *columns: str, table: str = "documents"
) -> list[tuple]:
    rows = pq.read_table(
        f"{sample_dir}/{table}.parquet", columns=list(columns)
    ).to_pylist()
    return [tuple(row.values()) for row in rows]


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text: str | None) -> str:
    return re.sub("[A-Z]", lambda match: match[0].lower(), text or "")


def random_words(rng: random.Random, count: int, vocab_size: int = 5000) -> list[str]:
    return [f"w{rng.randrange(vocab_size)}" for _ in range(count)]


def apply_random_edits(rng: random.Random, words: list[str], n_edits: int) -> list[str]:
    """Return a copy of ``words`` with random substitutions, insertions and deletions."""
    words = list(words)
    for _ in range(n_edits):
        i = rng.randrange(len(words))
        words[i : i + rng.randrange(2)] = random_words(rng, rng.randrange(2))
    return words


def sort_rows(rows: Iterable) -> list[tuple]:
    return sorted(map(tuple, rows), key=repr)
