"""Ingest files from drop folders into the source tables for downstream jobs."""

from pyspark.sql import DataFrame, SparkSession

from tillroll.functions.names import is_ingestible
from tillroll.operators.frames import derive
from tillroll.operators.joins import lookup_join
from tillroll.operators.ordering import with_row_index
from tillroll.plans.drops.records import FILE_KEY
from tillroll.plans.drops.workbooks import (
    SHEET_KEY,
    WORKBOOK_EXTENSION,
    workbooks_to_csv,
)
from tillroll.scratch import materialize
from tillroll.sources.drop_folders import list_files, read_contents, read_records
from tillroll.sources.tables import SCHEMAS, read_optional_table

ERRORS_TABLE = "drop_faults"
ERRORS_SCHEMA = "modified_at timestamp_ntz, organization_code string, file_name string, fault string"

_DELIVERY_KEY = ["modified_at", *FILE_KEY]


def ingest_deliveries(
    spark: SparkSession, drop_root: str, data_dir: str, encoding: str = "UTF-8"
) -> DataFrame:
    """Append the new and modified files under ``drop_root`` to ``drop_files`` and ``drop_lines``.

    Each non-empty workbook sheet also becomes a CSV delivery. Corrupt workbooks and text files
    that cannot be decoded with ``encoding`` are logged to ``drop_faults`` instead and retried on
    the next run. Returns the new deliveries, with ``fault`` set for those that failed.

    Lines are written before their file metadata, and file IDs are never reused. An interrupted
    run therefore leaves only orphaned lines, and the next run re-ingests those files.
    """
    existing, existing_lines = (
        read_optional_table(spark, data_dir, table_name, SCHEMAS[table_name])
        for table_name in ("drop_files", "drop_lines")
    )
    used_ids = existing.select("file_id").union(existing_lines.select("file_id"))
    (first_id,) = used_ids.selectExpr("coalesce(max(file_id) + 1, 1)").first()
    pending = materialize(
        list_files(spark, drop_root).join(existing, _DELIVERY_KEY, "left_anti")
    )
    new_files = _assign_sequential_ids(pending, _DELIVERY_KEY, "file_id", first_id)

    is_workbook = is_ingestible("file_name", WORKBOOK_EXTENSION)
    lines, errors = read_records(drop_root, new_files.where(~is_workbook), encoding)
    files = new_files.select(*existing.columns)
    workbooks = new_files.where(is_workbook)
    if not workbooks.isEmpty():
        converted = workbooks_to_csv(
            workbooks.join(read_contents(drop_root, workbooks), "file_id", "left")
        )
        non_empty = converted.sheets.dropna(subset="csv_name")
        sheets = _assign_sequential_ids(
            non_empty, SHEET_KEY, "sheet_id", first_id + new_files.count()
        )
        sheet_lines = lookup_join(
            converted.lines, sheets, SHEET_KEY, spread_by=["line_no"]
        )
        sheet_files = derive(sheets, file_id="sheet_id", file_name="csv_name")
        files = files.union(sheet_files.select(*existing.columns))
        lines = lines.union(sheet_lines.select("sheet_id", "line_no", "line_text"))
        errors = errors.union(converted.damaged.select("file_id", "fault"))

    results = materialize(files.join(errors, "file_id", "left"))
    error_log = read_optional_table(spark, data_dir, ERRORS_TABLE, ERRORS_SCHEMA)
    rows_by_table = {
        ERRORS_TABLE: results.dropna(subset="fault")
        .select(*error_log.columns)
        .subtract(error_log),
        "drop_lines": lines,
        "drop_files": results.where("fault IS NULL").drop("fault"),
    }
    for table_name, df in rows_by_table.items():
        df.write.mode("append").parquet(f"{data_dir}/{table_name}.parquet")
    return results


def _assign_sequential_ids(
    df: DataFrame, order: list[str], name: str, start: int
) -> DataFrame:
    return materialize(
        derive(with_row_index(df, [], order, name), **{name: f"{name} + {start}"})
    )
