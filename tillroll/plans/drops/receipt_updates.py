"""Upsert new and corrected receipts from delivered files into the cleaned receipts table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.concurrency import run_concurrently
from tillroll.functions.values import to_amount, to_id, to_time
from tillroll.operators.frames import aggregate, derive
from tillroll.plans.drops.records import CsvDrop
from tillroll.scratch import materialize
from tillroll.sources.tables import read_table
from tillroll.sources.warehouse import Warehouse

# The table name that identifies receipt feed files.
RECEIPT_FEED = "iidwreceipts"
MERGED_TABLE = "merged_receipts"

_VALUE_COLUMNS = ("customer_id", "retailer_id", "total_price", "created_at")
_UPDATE_ORDER = ("modified_at", "file_id", "line_no")


def merge_dropped_receipts(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Upsert delivered receipts, using the latest update per id to replace or insert the full row.

    The merged table tracks the source update of each receipt, so replaying a file is idempotent
    and a late-arriving file cannot overwrite newer data. Malformed records and records without
    a valid id are quarantined.
    """
    warehouse = warehouse or Warehouse(spark)
    folder = warehouse.folder(MERGED_TABLE)
    feed = CsvDrop.read(spark, data_dir).where(f"table_name = '{RECEIPT_FEED}'")
    incoming = materialize(_parse_receipt_feed(feed))
    updates = incoming.where("receipt_id IS NOT NULL").drop("line_text")
    if folder.latest:
        applied = spark.read.parquet(f"{folder.latest.path}/receipts").where(
            "file_id IS NOT NULL"
        )
        updates = updates.unionByName(applied.drop("outcome"))
    merged = _upsert_receipts(read_table(spark, data_dir, "receipts"), updates)
    rejected = derive(incoming.where("receipt_id IS NULL"), reason="'faulty_id'")
    malformed = feed.bad_records()

    def write_version(path: str) -> None:
        run_concurrently(
            spark,
            lambda: merged.write.parquet(f"{path}/receipts"),
            lambda: malformed.union(rejected.select(*malformed.columns)).write.parquet(
                f"{path}/quarantine"
            ),
        )

    table = warehouse.point_table(
        MERGED_TABLE, f"{folder.publish(write_version).path}/receipts"
    )
    return table.select("receipt_id", *_VALUE_COLUMNS, "outcome", "file_id")


def _parse_receipt_feed(feed: CsvDrop) -> DataFrame:
    """Parse well-formed records into typed receipts, keeping the raw text if the id is invalid."""
    columns = ["id", *_VALUE_COLUMNS]
    fields = [
        f"nullif(values[{index}], '') AS {name}" for index, name in enumerate(columns)
    ]
    records = feed.keyed_records("modified_at", keys=F.lit(columns))
    raw = records.selectExpr(*fields, *_UPDATE_ORDER, "line_text")
    typed = _cast_receipts(
        raw.withColumns({"id": to_id("id"), "customer_id": to_id("customer_id")})
    )
    return derive(typed, line_text="nvl2(receipt_id, NULL, line_text)")


def _cast_receipts(receipts: DataFrame) -> DataFrame:
    casts = {
        "total_price": to_amount("total_price"),
        "created_at": to_time("created_at"),
    }
    return receipts.withColumns(casts).withColumnRenamed("id", "receipt_id")


def _upsert_receipts(receipts: DataFrame, updates: DataFrame) -> DataFrame:
    """Select the latest version of each receipt in a single aggregation.

    Existing receipts have null ordering columns, which sort first, so any update supersedes them.
    """
    versions = _cast_receipts(receipts).unionByName(updates, allowMissingColumns=True)
    order_by = ", ".join(_UPDATE_ORDER)
    latest = aggregate(
        versions,
        ["receipt_id"],
        winner=f"max_by(struct({', '.join(_VALUE_COLUMNS)}, {order_by}), struct({order_by}))",
        existed="bool_or(file_id IS NULL)",
    )
    outcome_expr = """
        CASE WHEN winner.file_id IS NULL THEN 'kept'
             WHEN existed THEN 'updated'
             ELSE 'inserted' END AS outcome"""
    return latest.selectExpr("receipt_id", "winner.*", outcome_expr)
