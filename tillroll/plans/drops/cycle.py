"""End-to-end load for all organizations, from deliveries to tables and load notices.

An input is a CSV file or a non-empty workbook sheet. New inputs are first staged with sequential
IDs in delivery order, and downstream steps use that ``input_id`` as the file ID. Each step tracks
the inputs it has processed, so the next run can resume after an interruption at any point.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.concurrency import map_concurrently, run_concurrently
from tillroll.functions.names import ADHOC_CLASS, WAREHOUSE_CLASS, is_ingestible
from tillroll.operators.frames import aggregate, derive, union_all
from tillroll.operators.joins import lookup_join
from tillroll.operators.ordering import with_row_index
from tillroll.plans.drops.adhoc import DefinedTable, register_adhoc_tables
from tillroll.plans.drops.inventory import compare_with_previous, with_digests
from tillroll.plans.drops.records import FILE_KEY, CsvDrop
from tillroll.plans.drops.warehouse_load import append_deliveries
from tillroll.plans.drops.workbooks import (
    SHEET_KEY,
    WORKBOOK_EXTENSION,
    workbooks_to_csv,
)
from tillroll.scratch import materialize
from tillroll.sources.jdbc import SqlDatabase, get_configured_database
from tillroll.sources.loaded_table import ROWS_FOLDER, attach_loads, table_folder
from tillroll.sources.tables import SCHEMAS, read_optional_table, read_table
from tillroll.sources.versions import VersionedFolder
from tillroll.sources.warehouse import Warehouse, validate_count

NOTICE_TABLE = "input_notices"

_INPUT_ORDER = ["modified_at", "source_id", "sheet_no"]
_INPUT_SCHEMA = (
    "file_id bigint, source_id bigint, sheet_no int, organization_code string, file_name string,"
    " modified_at timestamp_ntz, file_class string, table_name string, status string,"
    " record_count bigint, digest struct<lines: bigint, checksum: bigint>"
)
_NOTICE_COLUMNS = {
    "input_id": "bigint",
    "file_id": "bigint",
    "sheet_no": "int",
    "organization_code": "string",
    "file_name": "string",
    "file_class": "string",
    "table_name": "string",
    "status": "string",
    "rows_loaded": "bigint",
    "rows_rejected": "bigint",
}


def client_drop_cycle(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    mirror: SqlDatabase | None = None,
) -> DataFrame:
    """Convert workbooks, load new and changed files, and record a load notice for each input.

    Warehouse feeds are appended to length-limited text tables and mirrored to ``mirror`` or the
    session's SQL database. Ad hoc data gets external tables and copies with no length limit. An
    input is skipped as ``unchanged`` if it matches its predecessor among the inputs received so
    far. Returns all notices, each with the current row count of its target table.
    """
    area = (warehouse or Warehouse(spark)).area("cycle")
    staging = area.folder("inputs")
    _stage_new_inputs(staging, data_dir)
    inputs = staging.read_all("inputs", _INPUT_SCHEMA)
    lines = staging.read_all("lines", SCHEMAS["drop_lines"])
    feeds, adhoc = (
        inputs.where(f"status != 'unchanged' AND file_class = '{file_class}'").select(
            "file_id", *FILE_KEY, "modified_at"
        )
        for file_class in (WAREHOUSE_CLASS, ADHOC_CLASS)
    )
    mirror = mirror or get_configured_database(spark)
    feed_audit, copy_audit, external_tables = run_concurrently(
        spark,
        lambda: append_deliveries(feeds, lines, area.area("feeds"), mirror=mirror),
        lambda: append_deliveries(adhoc, lines, area.area("copies"), max_length=None),
        lambda: register_adhoc_tables({"drop_files": adhoc, "drop_lines": lines}, area),
    )

    notices = area.folder("notices")
    reported = notices.read_all(
        f"{ROWS_FOLDER}/{NOTICE_TABLE}", "input_id bigint"
    ).toDF("file_id")
    unreported = inputs.join(reported, "file_id", "left_anti")
    if not unreported.isEmpty():
        _validate_copy_counts(external_tables, copy_audit)
        new_notices = _build_notices(unreported, feed_audit.union(copy_audit))
        notices.publish(
            lambda path: new_notices.write.parquet(table_folder(path, NOTICE_TABLE))
        )
    all_notices = attach_loads(area, NOTICE_TABLE, _NOTICE_COLUMNS, "parquet", notices)

    table_key = ["file_class", "table_name"]
    row_counts = aggregate(all_notices, table_key, table_rows="sum(rows_loaded)")
    with_counts = lookup_join(
        all_notices, row_counts, table_key, spread_by=["input_id"]
    )
    return with_counts.select(*_NOTICE_COLUMNS, "table_rows").drop("input_id")


def _stage_new_inputs(staging: VersionedFolder, data_dir: str) -> None:
    """Stage the inputs from all new deliveries and record any corrupt workbooks."""
    spark = staging.spark
    existing = staging.read_all("inputs", _INPUT_SCHEMA)
    seen_files = existing.where("sheet_no = 0").selectExpr("source_id AS file_id")
    seen_workbooks = staging.read_all("workbooks", "file_id bigint")
    files = read_table(spark, data_dir, "drop_files").where(
        is_ingestible("file_name", ".csv")
    )
    files = files.join(seen_files, "file_id", "left_anti")
    workbooks = read_optional_table(spark, data_dir, "workbooks", SCHEMAS["workbooks"])
    workbooks = workbooks.where(is_ingestible("file_name", WORKBOOK_EXTENSION))
    workbooks = workbooks.join(seen_workbooks, "file_id", "left_anti")
    if files.isEmpty() and workbooks.isEmpty():
        return

    def write_inputs(path: str) -> None:
        converted = workbooks_to_csv(workbooks)
        converted.damaged.write.parquet(f"{path}/damaged")
        workbooks.select("file_id").write.parquet(f"{path}/workbooks")
        sheets = converted.sheets.dropna(subset="csv_name")
        sources = derive(files, sheet_no="0"), derive(sheets, file_name="csv_name")
        incoming = union_all(
            df.select(*SHEET_KEY, *FILE_KEY, "modified_at") for df in sources
        )
        new_inputs = _assign_file_ids(
            incoming.withColumnRenamed("file_id", "source_id"), existing
        )

        raw_lines = derive(read_table(spark, data_dir, "drop_lines"), sheet_no="0")
        raw_lines = raw_lines.unionByName(converted.lines).withColumnRenamed(
            "file_id", "source_id"
        )
        join_keys = ["source_id", "sheet_no"]
        id_mapping = new_inputs.select(*join_keys, "file_id")
        rekeyed = lookup_join(
            raw_lines, id_mapping, join_keys, spread_by=["line_no"], how="inner"
        )
        lines = materialize(rekeyed.drop(*join_keys), f"{path}/lines")
        existing_lines = staging.read_all("lines", SCHEMAS["drop_lines"])
        _with_status(new_inputs, lines, existing, existing_lines).write.parquet(
            f"{path}/inputs"
        )

    staging.publish(write_inputs)


def _assign_file_ids(incoming: DataFrame, existing: DataFrame) -> DataFrame:
    (last_id,) = existing.selectExpr("coalesce(max(file_id), 0)").first()
    indexed = with_row_index(incoming, [], _INPUT_ORDER, "file_id")
    return materialize(derive(indexed, file_id=f"file_id + {last_id + 1}"))


def _with_status(
    new_inputs: DataFrame,
    lines: DataFrame,
    existing: DataFrame,
    existing_lines: DataFrame,
) -> DataFrame:
    file_metadata = CsvDrop.of(with_digests(new_inputs, lines), lines).files
    compared = compare_with_previous(
        file_metadata.unionByName(existing, allowMissingColumns=True),
        lines.unionByName(existing_lines),
        _INPUT_ORDER,
        wanted=F.isnull("status"),
    )
    status = """
        CASE WHEN decision = 'skip' THEN 'unchanged'
             WHEN size(header) = 0 THEN 'no_columns'
             ELSE 'loaded' END"""
    return derive(compared, status=status).select(*existing.columns)


def _validate_copy_counts(
    external_tables: list[DefinedTable], copy_audit: DataFrame
) -> None:
    """Check that each external table has the same row count as its copy."""
    copy_counts = dict(copy_audit.groupBy("table_name").max("rows_after").collect())

    def validate_table(external_table: DefinedTable) -> None:
        table, df = external_table
        validate_count(
            f"Rows of {table.table_name}", df.count(), copy_counts[table.table_name]
        )

    map_concurrently(copy_audit.sparkSession, validate_table, external_tables)


def _build_notices(inputs: DataFrame, audit: DataFrame) -> DataFrame:
    load_counts = audit.selectExpr("file_id", "rows_after - rows_before AS rows_loaded")
    notices = derive(
        inputs.join(load_counts, "file_id", "left").fillna(0, ["rows_loaded"]),
        rows_rejected="IF(status = 'unchanged', 0, record_count - rows_loaded)",
        input_id="file_id",
        file_id="source_id",
    )
    return notices.select(*_NOTICE_COLUMNS)
