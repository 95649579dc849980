"""Streaming file ingestion. A file appears in ``drop_files`` only after all its lines are stored."""

from pyspark.sql import DataFrame, SparkSession

from tillroll.operators.frames import aggregate
from tillroll.operators.joins import prune_by_key_ranges
from tillroll.plans.drops.landing import land, read_landed
from tillroll.plans.drops.records import CsvDrop
from tillroll.sources.tables import read_table, stream_table
from tillroll.sources.warehouse import Warehouse
from tillroll.streaming.runner import append_stream, publish_batches

_NOTICE_SCHEMA = (
    "file_id bigint, organization_code string, file_name string, status string,"
    " good_records bigint, bad_records bigint"
)


def stream_drop_ingest(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Ingest each new CSV file into the landing zone exactly once, by organization and class."""
    landing_folder = (warehouse or Warehouse(spark)).folder("streamed_landing")

    def ingest_batch(new_files: DataFrame, label: str) -> None:
        landing_folder.publish(
            lambda path: land(_open(new_files, data_dir, path), path), label
        )

    publish_batches(
        stream_table(spark, data_dir, "drop_files"), landing_folder, ingest_batch
    )
    return read_landed(spark, landing_folder.paths("records")).drop("json_line")


def stream_file_notices(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Emit one notice per delivered file, with its ingestion status and record counts."""
    return append_stream(
        stream_table(spark, data_dir, "drop_files"),
        warehouse or Warehouse(spark),
        "file_notices",
        _NOTICE_SCHEMA,
        lambda new_files, path: _build_notices(
            new_files, _open(new_files, data_dir, path)
        ),
    )


def _open(new_files: DataFrame, data_dir: str, load_path: str) -> CsvDrop:
    """Build a batch's ``CsvDrop``, re-listing ``drop_lines`` and storing headers with the load."""
    lines = read_table(new_files.sparkSession, data_dir, "drop_lines")
    return CsvDrop.of(
        new_files,
        prune_by_key_ranges(lines, new_files, "file_id"),
        f"{load_path}/deliveries",
    )


def _build_notices(new_files: DataFrame, drop: CsvDrop) -> DataFrame:
    bad_record_counts = aggregate(
        drop.bad_records(), ["file_id"], bad_records="count(*)"
    )
    counts = drop.files.select("file_id", "record_count").join(
        bad_record_counts, "file_id", "left"
    )
    status_expr = """
        CASE WHEN record_count IS NULL THEN 'ignored'
             WHEN record_count = 0 THEN 'empty'
             WHEN bad_records > 0 THEN 'faulty'
             ELSE 'complete' END AS status"""
    return (
        new_files.join(counts, "file_id", "left")
        .fillna(0, ["bad_records"])
        .selectExpr(
            "file_id",
            "organization_code",
            "file_name",
            status_expr,
            "coalesce(record_count - bad_records, 0) AS good_records",
            "bad_records",
        )
    )
