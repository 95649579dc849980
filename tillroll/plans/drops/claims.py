"""Bulk-load delivered JSON Lines files into the fixed-schema offer claims table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.names import is_ingestible
from tillroll.functions.text import is_json_string_object
from tillroll.operators.frames import derive
from tillroll.operators.joins import lookup_join
from tillroll.plans.drops.records import QUARANTINE_SCHEMA, load_new_deliveries
from tillroll.plans.drops.text_tables import MAX_TEXT_LENGTH
from tillroll.scratch import materialize
from tillroll.sources.loaded_table import attach_loads, table_folder
from tillroll.sources.tables import read_table
from tillroll.sources.warehouse import Warehouse

CLAIMS_TABLE = "offer_claims"
CLAIM_COLUMNS = ("claim_id", "customer_id", "offer_code", "amount", "remark")

_TABLE_COLUMNS = {
    "file_id": "bigint",
    "line_no": "bigint",
    **dict.fromkeys(CLAIM_COLUMNS, f"varchar({MAX_TEXT_LENGTH})"),
}


def json_lines_load(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Append new JSON deliveries to the claims table and return each line's load status.

    JSON keys must match column names exactly. Lines that are malformed or exceed the column
    length limit are quarantined with their raw text.
    """
    area = (warehouse or Warehouse(spark)).area("claims")
    loads = area.folder("loads")

    def write_batch(files: DataFrame, lines: DataFrame, path: str) -> None:
        new_lines = lookup_join(
            lines, files, ["file_id"], spread_by=["line_no"], how="left_semi"
        )
        parsed = materialize(_validate_lines(new_lines.where("line_text != ''")))
        accepted = parsed.where("reason IS NULL").select(*_TABLE_COLUMNS)
        accepted.write.parquet(table_folder(path, CLAIMS_TABLE))
        parsed.where("reason IS NOT NULL").drop(*CLAIM_COLUMNS).write.parquet(
            f"{path}/quarantine"
        )

    files = read_table(spark, data_dir, "drop_files").where(
        is_ingestible("file_name", ".json")
    )
    load_new_deliveries(
        loads, files, read_table(spark, data_dir, "drop_lines"), write_batch
    )
    table = attach_loads(area, CLAIMS_TABLE, _TABLE_COLUMNS, "parquet", loads)
    loaded = table.selectExpr(
        "file_id", "line_no", "'loaded' AS status", *CLAIM_COLUMNS
    )
    quarantine = loads.read_all("quarantine", QUARANTINE_SCHEMA)
    rejected = quarantine.selectExpr("file_id", "line_no", "reason AS status")
    return loaded.unionByName(rejected, allowMissingColumns=True)


def _validate_lines(lines: DataFrame) -> DataFrame:
    """Parse each line into claim columns and add a rejection ``reason`` (null if valid)."""
    schema = ", ".join(f"{name} string" for name in CLAIM_COLUMNS)
    parsed = lines.withColumn(
        "claim",
        F.when(is_json_string_object("line_text"), F.from_json("line_text", schema)),
    )
    max_field_length = (
        f"greatest({', '.join(f'length(claim.{name})' for name in CLAIM_COLUMNS)})"
    )
    reason = f"""
        CASE WHEN claim IS NULL THEN 'malformed'
             WHEN {max_field_length} > {MAX_TEXT_LENGTH} THEN 'too_long' END"""
    return derive(parsed, reason=reason).selectExpr(
        "file_id",
        "line_no",
        "reason",
        "nvl2(reason, line_text, NULL) AS line_text",
        "claim.*",
    )
