"""Full-refresh loader: each CSV file atomically replaces the typed table named after it."""

from pyspark.sql import DataFrame, Row, SparkSession

from tillroll.concurrency import map_concurrently, run_concurrently
from tillroll.functions.delimited import unique_names
from tillroll.functions.names import catalog_name
from tillroll.operators.frames import aggregate, derive, local_frame
from tillroll.operators.joins import lookup_join, prune_by_key_ranges
from tillroll.plans.drops.profiling import infer_types
from tillroll.plans.drops.records import CsvDrop
from tillroll.scratch import materialize, materialize_partitioned
from tillroll.sources.jdbc import SqlDatabase, get_configured_database
from tillroll.sources.warehouse import Warehouse, validate_count


def truncate_reload_tables(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    mirror: SqlDatabase | None = None,
) -> DataFrame:
    """Replace each table with its latest valid CSV delivery and report every file's load status.

    A file is valid only if all its records match its header. Every file is validated, but only
    the latest valid file per table is written, since it would overwrite the others anyway. Each
    replaced table is also bulk-loaded into ``mirror``, or the session's configured SQL database.
    """
    target = (warehouse or Warehouse(spark)).area("reloaded")
    drop = CsvDrop.read(spark, data_dir)
    files = materialize(_with_status(drop))
    results = _reload_tables(
        drop.with_files(files), target, mirror or get_configured_database(spark)
    )
    return lookup_join(
        files, results, ["table_name"], spread_by=["file_id"]
    ).selectExpr(
        "file_id",
        "table_name",
        "status",
        "IF(status = 'loaded', record_count, 0) AS records_inserted",
        "file_id <=> current_file_id AS is_current",
        "table_rows",
    )


def _reload_tables(
    drop: CsvDrop, target: Warehouse, mirror: SqlDatabase | None
) -> DataFrame:
    """Reload the tables concurrently and return each table's current file id and row count."""
    spark = target.spark
    latest_valid = aggregate(
        drop.files,
        ["table_name", "catalog_name"],
        file_id="max_by(file_id, struct(modified_at, file_id)) FILTER (WHERE status = 'loaded')",
    )
    tables = latest_valid.collect()
    current_ids = local_frame(
        spark, [(table.file_id,) for table in tables], "file_id bigint"
    )
    current_files = materialize(drop.files.join(current_ids, "file_id", "left_semi"))
    current_drop = CsvDrop(
        current_files, prune_by_key_ranges(drop.lines, current_files, "file_id")
    )
    file_schemas, records = run_concurrently(
        spark,
        lambda: _layouts(current_drop),
        lambda: materialize_partitioned(
            current_drop.records("catalog_name").select("catalog_name", "fields"),
            "catalog_name",
            [table.catalog_name for table in tables],
        ),
    )

    def reload_table(table: Row) -> tuple:
        name = table.catalog_name
        if table.file_id is not None:
            row_count = _replace_table(
                target, name, records[name], file_schemas[table.file_id]
            ).count()
            if mirror:
                mirror.reload(
                    mirror.quote(name), target.table(name), keep_definition=False
                )
        elif previous_version := target.folder(name).latest:
            row_count = target.point_table(name, previous_version.path).count()
        else:
            row_count = None
        return table.table_name, table.file_id, row_count

    result_schema = "table_name string, current_file_id bigint, table_rows bigint"
    return local_frame(
        spark, map_concurrently(spark, reload_table, tables), result_schema
    )


def _with_status(drop: CsvDrop) -> DataFrame:
    invalid = drop.records().where("NOT array_size(fields) <=> width")
    files = drop.files.join(
        aggregate(invalid, ["file_id"], misfits="count(*)"), "file_id", "left"
    )
    status_expr = """
        CASE WHEN header_line_no IS NULL THEN 'empty'
             WHEN size(header) = 0 OR misfits > 0 THEN 'failed'
             ELSE 'loaded' END"""
    return derive(files, status=status_expr).withColumn(
        "catalog_name", catalog_name("table_name")
    )


def _layouts(drop: CsvDrop) -> dict[int, Row]:
    """Map each file id to its column ``names``, inferred ``types`` and ``record_count``."""
    types = aggregate(
        infer_types(drop),
        ["file_id"],
        types="sort_array(collect_list(struct(column_index, inferred_type))).inferred_type",
    )
    names = drop.files.select(
        "file_id", "record_count", unique_names("header").alias("names")
    )
    return {row.file_id: row for row in names.join(types, "file_id").collect()}


def _replace_table(
    target: Warehouse, name: str, records: DataFrame, file_schema: Row
) -> DataFrame:
    casts = [
        f"CAST(nullif(fields[{index}], '') AS {data_type})"
        for index, data_type in enumerate(file_schema.types)
    ]

    def check_row_count(written: DataFrame) -> None:
        validate_count(f"Rows of {name}", written.count(), file_schema.record_count)

    return target.replace_table(
        name, records.selectExpr(*casts).toDF(*file_schema.names), check=check_row_count
    )
