"""Jobs that run each corpus operator with its production settings on a directory of tables.

The directory contains ``documents`` (doc_id, text, lang, source), ``embeddings`` (vec_id,
embedding) and ``pages`` (page_id, url, html), each stored as ``<table>.parquet``.
"""

from collections.abc import Sequence
from itertools import cycle, islice

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.columns import WORD
from tillroll.llm.html_text import extract_main_text
from tillroll.llm.jaccard_join import cluster_near_duplicates
from tillroll.llm.licenses import scan_licenses
from tillroll.llm.line_dedup import remove_repeated_lines
from tillroll.llm.mixing import Mix, mix_sources
from tillroll.llm.packing import split_into_pieces, pack_documents, pack_pieces
from tillroll.llm.quality import evaluate_quality, fit_language_references
from tillroll.llm.substring_dedup import remove_repeated_passages
from tillroll.llm.token_counts import count_tokens
from tillroll.llm.tokenizer import resolve_tokenizer_path
from tillroll.llm.vector_search import build_index, search
from tillroll.operators.frames import derive

COUNTING_TOKENIZER = "byte_bpe_50k.json"
CONTEXT_TOKENS = 1024

PACKING_TOKENIZER = "word_bpe_49k.json"
SEQUENCE_TOKENS = 4096
END_OF_DOCUMENT = 1

SOURCE_WEIGHTS = (3, 1, 2)
MIX_SHARE = 1.5
MAX_EPOCHS = 2

QUERY_STRIDE = 20
NEIGHBOURS = 20


def read_corpus(
    spark: SparkSession, data_dir: str, table: str = "documents"
) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count each document's bytes and tokens, and flag those that exceed the context window."""
    path = resolve_tokenizer_path(COUNTING_TOKENIZER, tokenizer_dir)
    counts_df = count_tokens(read_corpus(spark, data_dir), path)
    return derive(counts_df, over_limit=f"n_tokens > {CONTEXT_TOKENS}")


def near_copy_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and its number of similar documents."""
    return cluster_near_duplicates(read_corpus(spark, data_dir))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's sampled word count in the training mix, with its source's target."""
    report_df = training_mix(
        read_corpus(spark, data_dir).select("doc_id", "text", "source")
    ).report()
    return derive(report_df, first_shard="array_min(shards)").drop("shards")


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search all rows for the top 20 neighbours by inner product of every 20th embedding."""
    embeddings_df = read_corpus(spark, data_dir, "embeddings")
    queries_df = embeddings_df.where(f"vec_id % {QUERY_STRIDE} = 0")
    return search(build_index(embeddings_df), queries_df, NEIGHBOURS)


def packed_sequences(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document piece's training sequence, offset and token id checksum."""
    path = resolve_tokenizer_path(PACKING_TOKENIZER, tokenizer_dir)
    docs = read_corpus(spark, data_dir)
    pieces = split_into_pieces(
        docs, path, capacity=SEQUENCE_TOKENS, end_id=END_OF_DOCUMENT
    )
    return pack_pieces(
        derive(pieces, ids_crc32="crc32(ids)").drop("ids"), SEQUENCE_TOKENS
    )


def license_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's licenses: exact phrase matches (``base_labels``) and all matches."""
    scanned_df = scan_licenses(read_corpus(spark, data_dir))
    return derive(scanned_df, base="filter(matches, match -> match.exact)").selectExpr(
        "doc_id",
        "n_words",
        "bigint(size(base)) AS n_base",
        "array_min(base.first_word) AS first_word",
        "array_max(base.first_word) AS last_word",
        "array_join(array_sort(array_distinct(base.label)), ',') AS base_labels",
        "array_join(array_sort(array_distinct(matches.label)), ',') AS labels",
        "coalesce(array_max(matches.score), 0D) AS score",
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words that duplicate an earlier document, and hash the rest."""
    deduped_df = remove_repeated_passages(read_corpus(spark, data_dir))
    num_removed = F.expr(
        "aggregate(removed, 0L, (words, span) -> words + span.end - span.start)"
    )
    remaining_words = F.array_join(F.regexp_extract_all("text", F.lit(WORD), 0), " ")
    digest = F.sha2(remaining_words, 256).alias("kept_sha256")
    return deduped_df.select(
        "doc_id", "n_words", num_removed.alias("n_removed"), digest
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics and verdict, using references fit on this corpus."""
    docs = read_corpus(spark, data_dir)
    verdict = evaluate_quality(docs, fit_language_references(docs))
    return docs.select("doc_id", verdict.alias("verdict")).select("doc_id", "verdict.*")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main article text from each web page."""
    pages_df = extract_main_text(read_corpus(spark, data_dir, "pages"))
    return pages_df.selectExpr(
        "page_id", "url", "text", "bigint(length(text)) AS n_chars"
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove from each document any three-line spans that appeared earlier in the corpus."""
    return remove_repeated_lines(read_corpus(spark, data_dir).select("doc_id", "text"))


def training_mix(docs: DataFrame) -> Mix:
    """Build a mix 1.5 times the size of the corpus, sampling each document at most twice."""

    def cycle_weights(sources: Sequence[str | None]) -> list[int]:
        return list(islice(cycle(SOURCE_WEIGHTS), len(sources)))

    return mix_sources(
        docs, cycle_weights, total_share=MIX_SHARE, max_epochs=MAX_EPOCHS
    )


def training_pieces(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Return the packed pieces with their token ids and a CRC32 checksum of the ids."""
    path = resolve_tokenizer_path(PACKING_TOKENIZER, tokenizer_dir)
    packed_df = pack_documents(
        docs, path, capacity=SEQUENCE_TOKENS, end_id=END_OF_DOCUMENT
    )
    return derive(packed_df, ids_crc32="crc32(ids)")
