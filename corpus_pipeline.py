"""Pipeline from raw documents to packed training sequences. This file is part of ``tillroll.llm``.

Each stage reads the previous stage's output back from Parquet. All stages except the last preserve
the input schema. A document sampled twice by the source mix appears downstream as duplicate rows.
Edge cases are handled as documented by each operator, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.columns import column
from tillroll.llm.jaccard_join import drop_near_duplicates, cluster_near_duplicates
from tillroll.llm.line_dedup import remove_repeated_lines
from tillroll.llm.quality import evaluate_quality, fit_language_references
from tillroll.llm.queries import read_corpus, training_mix, training_pieces
from tillroll.scratch import materialize
from tillroll.sources.warehouse import Warehouse


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules, including null, empty and very short texts."""
    return docs.where(evaluate_quality(docs, fit_language_references(docs))["kept"])


def cut_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate runs of lines, recompute ``n_chars``, and drop documents that lose every line."""
    other_columns = [name for name in docs.columns if name != "text"]
    nested_df = docs.select(
        "doc_id", "text", F.struct(*map(column, other_columns)).alias("others")
    )
    deduped_df = remove_repeated_lines(nested_df).where(
        "n_removed = 0 OR n_removed < n_lines"
    )
    updated_columns = {
        "text": F.col("text"),
        "n_chars": F.length("text").cast("bigint"),
    }
    columns = {name: F.col("others")[name] for name in other_columns} | updated_columns
    return deduped_df.select(*(columns[name].alias(name) for name in docs.columns))


def keep_one_of_each_class(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the rows with the smallest ``doc_id`` in each near-duplicate cluster."""
    return drop_near_duplicates(docs, cluster_near_duplicates(docs))


def mix_by_source(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample documents to match the source weights, then shuffle them."""
    return training_mix(docs).rows()


def pack_into_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize every row and assign each chunk of token IDs a position in a training sequence."""
    return training_pieces(docs)


STAGES = [
    ("quality_rules", keep_good_documents),
    ("line_dedup", cut_repeated_lines),
    ("near_duplicates", keep_one_of_each_class),
    ("source_mix", mix_by_source),
    ("packing", pack_into_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table and return the final stage's output."""
    docs = read_corpus(spark, sf_dir)
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


def run_with_checkpoints(spark: SparkSession, data_dir: str, output: str) -> DataFrame:
    """Run all stages like ``run``, checkpointing each stage's result under ``output``.

    An interrupted run resumes after its last completed stage. If the ``documents`` files have
    changed since then, all stages are rerun. Configuration changes require a new ``output``.
    """
    docs = read_corpus(spark, data_dir)
    warehouse = Warehouse(spark, output)
    fingerprint = _fingerprint_table(docs)
    for name, stage in STAGES:
        folder = warehouse.folder(name)
        if not folder.find(fingerprint):
            folder.publish(stage(spark, docs, data_dir).write.parquet, fingerprint)
        docs = spark.read.parquet(folder.find(fingerprint).path)
    return docs


def _fingerprint_table(table: DataFrame) -> str:
    """Return a hash of the paths, sizes and modification times of a table's files."""
    file_hash = "xxhash64(_metadata.file_path, _metadata.file_size, _metadata.file_modification_time)"
    return table.selectExpr(f"hex(coalesce(bit_xor(DISTINCT {file_hash}), 0))").first()[
        0
    ]
