"""Parse the raw export's string columns into typed columns."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from tillroll.concurrency import map_concurrently
from tillroll.functions.values import (
    NULL_MARKER,
    age_in_year,
    empty_to_null,
    to_amount,
    to_date,
    to_time,
    utc_to_mst,
)
from tillroll.operators.frames import aggregate, derive, local_frame
from tillroll.plans.receipts.rules import LEGACY_RULES, MEASURES, OutlierRules
from tillroll.sources.tables import TableFolder, Tables, read_parquet, read_table
from tillroll.sources.warehouse import Warehouse, validate_count

AMOUNT_COLUMNS = {"receipts": ("total_price",), "receiptitems": MEASURES}
# Deduplication key per table: rows with the same value are duplicates.
ROW_IDS = {
    "receipts": "id",
    "receiptitemdetails": "receipt_item_id",
    "receiptitems": "receipt_item_id",
}

_AUDIT_SCHEMA = (
    "table_name string, column_name string, row_count bigint, already_null bigint,"
    " sentinels bigint, amounts bigint, unreadable bigint, nulls_after bigint,"
    " amount_sum decimal(28,4)"
)


def with_typed_amounts(tables: Tables, table_name: str) -> DataFrame:
    """Return the table with string amount columns cast to numeric; typed ones are unchanged."""
    df = tables[table_name]
    string_columns = [
        column
        for column in AMOUNT_COLUMNS[table_name]
        if (column, "string") in df.dtypes
    ]
    return df.withColumns({column: to_amount(column) for column in string_columns})


def clean_customers(
    spark: SparkSession, data_dir: str, rules: OutlierRules = LEGACY_RULES
) -> DataFrame:
    """Return customers with empty gender and education as null, a parsed birth date and age."""
    customers = read_table(spark, data_dir, "customers").select(
        F.col("id").alias("customer_id"),
        empty_to_null("gender").alias("gender"),
        empty_to_null("education").alias("education"),
        "state",
        to_date("birth_date").alias("birth_date"),
    )
    return customers.withColumn("age", age_in_year(rules.as_of_year, "birth_date"))


def clean_receipts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all receipt rows with a numeric total and timestamps in UTC and MST."""
    receipts = read_table(spark, data_dir, "receipts").select(
        F.col("id").alias("receipt_id"),
        "customer_id",
        "retailer_id",
        to_amount("total_price").alias("total_price"),
        to_time("created_at").alias("created_at_utc"),
    )
    return receipts.withColumn("created_at_mst", utc_to_mst("created_at_utc"))


def clean_receipt_items(
    spark: SparkSession, data_dir: str, rules: OutlierRules = LEGACY_RULES
) -> DataFrame:
    """Return all item rows with numeric price and quantity, each flagged missing, outlier or ok."""
    status_exprs = {f"{measure}_status": f"""
            CASE WHEN {measure} IS NULL THEN 'missing'
                 WHEN {measure} > {rules.limit(measure)} THEN 'outlier'
                 ELSE 'ok' END""" for measure in MEASURES}
    return derive(
        with_typed_amounts(TableFolder(spark, data_dir), "receiptitems"), **status_exprs
    )


def clean_receipt_amounts(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Publish typed receipt and item tables, and return the audit of null amounts by cause."""
    published = publish_typed_tables(
        TableFolder(spark, data_dir), warehouse or Warehouse(spark)
    )
    return published["amount_audit"]


def publish_typed_tables(
    tables: Tables,
    warehouse: Warehouse,
    expected_null_counts: Mapping[str, int] | None = None,
    label: str | None = None,
) -> dict[str, DataFrame]:
    """Atomically publish both typed tables with their audit and quarantine data.

    Each written amount column must have the null count expected from profiling its raw values,
    or the override in ``expected_null_counts``. Otherwise an ``AuditError`` is raised.
    """
    spark = warehouse.spark
    area = warehouse.area("clean")

    def write_tables(output_dir: str) -> None:
        table_audits = map_concurrently(
            spark,
            lambda name: _write_typed_table(
                tables, name, output_dir, expected_null_counts or {}
            ),
            AMOUNT_COLUMNS,
        )
        audit = local_frame(
            spark, [row for rows in table_audits for row in rows], _AUDIT_SCHEMA
        )
        audit.write.parquet(f"{output_dir}/amount_audit")

    version = area.folder("tables").publish(write_tables, label)
    table_names = [*AMOUNT_COLUMNS, "amount_audit"]
    dfs = map_concurrently(
        spark,
        lambda name: area.point_table(name, f"{version.path}/{name}"),
        table_names,
    )
    return dict(zip(table_names, dfs))


def _write_typed_table(
    tables: Tables,
    table_name: str,
    output_dir: str,
    expected_null_counts: Mapping[str, int],
) -> list[tuple]:
    """Write one typed table, quarantine unparseable values and return validated audit rows."""
    columns = AMOUNT_COLUMNS[table_name]
    cells = _classify_cells(tables[table_name], ROW_IDS[table_name], columns)
    source_counts = {
        (column, kind): count
        for column, kind, count in cells.groupBy("column_name", "kind")
        .count()
        .collect()
    }

    typed = with_typed_amounts(tables, table_name)
    typed.write.parquet(f"{output_dir}/{table_name}")
    unparseable = cells.where("kind = 'unreadable'").drop("kind")
    unparseable.write.parquet(f"{output_dir}/quarantine/table_name={table_name}")
    output_totals = _column_totals(
        read_parquet(typed.sparkSession, [f"{output_dir}/{table_name}"], typed.schema),
        columns,
    )

    audit_rows = []
    for column in columns:
        counts = {
            kind: source_counts.get((column, kind), 0)
            for kind in ("null", "marker", "amount", "unreadable")
        }
        row_count = sum(counts.values())
        expected_nulls = expected_null_counts.get(column, row_count - counts["amount"])
        rows_after, nulls_after, amount_sum = output_totals[column]
        validate_count(f"Rows of {table_name}", rows_after, row_count)
        validate_count(f"Nulls in {table_name}.{column}", nulls_after, expected_nulls)
        audit_rows.append(
            (table_name, column, row_count, *counts.values(), nulls_after, amount_sum)
        )
    return audit_rows


def _classify_cells(
    df: DataFrame, id_column: str, columns: tuple[str, ...]
) -> DataFrame:
    cells = df.withColumnRenamed(id_column, "row_id").unpivot(
        "row_id", list(columns), "column_name", "raw_text"
    )
    kind_expr = (
        F.when(F.isnull("raw_text"), "null")
        .when(F.col("raw_text") == NULL_MARKER, "marker")
        .when(F.isnull(to_amount("raw_text")), "unreadable")
        .otherwise("amount")
    )
    return cells.withColumn("kind", kind_expr)


def _column_totals(df: DataFrame, columns: tuple[str, ...]) -> Row:
    """Return the row count, null count and sum for each column."""
    agg_exprs = {
        name: f"struct(count(*), count_if({name} IS NULL), sum({name}))"
        for name in columns
    }
    return aggregate(df, [], **agg_exprs).first()
