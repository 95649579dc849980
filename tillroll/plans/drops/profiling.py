"""Profile delivered CSV files: columns, inferred types, malformed records and value statistics."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.delimited import unique_names
from tillroll.functions.text import lower_case
from tillroll.functions.values import NULL_MARKER, matches
from tillroll.operators.frames import aggregate, derive
from tillroll.operators.joins import lookup_join
from tillroll.plans.drops.records import CsvDrop, lowercase_header
from tillroll.plans.drops.text_tables import MAX_TEXT_LENGTH
from tillroll.sources.tables import read_parquet
from tillroll.sources.warehouse import Warehouse, validate_count

# A type is inferred only if every non-empty value in the column matches its pattern.
_TYPE_PATTERNS = {
    "bigint": r"[+-]?[0-9]{1,18}",
    "double": r"[+-]?(?:[0-9]++[.]?[0-9]*+|[.][0-9]++)(?:[eE][+-]?[0-9]++)?",
    "boolean": r"(?i)true|false",
}
_PADDED_FIELDS = "concat(fields, array_repeat(string(NULL), width - size(fields)))"


def csv_header_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw name, lowercase JSON key and unique name of each CSV file's columns."""
    files = CsvDrop.read(spark, data_dir).files.withColumn(
        "names", unique_names("header")
    )
    columns = files.selectExpr("file_id", "posexplode(arrays_zip(header, names))")
    return columns.select(
        "file_id",
        F.expr("pos AS column_index"),
        F.expr("col.header AS raw_name"),
        lower_case("col.header").alias("json_key"),
        F.expr("col.names AS unique_name"),
    )


def csv_type_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the narrowest type for each column of each CSV file from all its valid records."""
    return infer_types(CsvDrop.read(spark, data_dir))


def infer_types(drop: CsvDrop) -> DataFrame:
    """Infer column types, returning one row per file and column.

    Missing values widen integer columns to double and boolean columns to string.
    """
    cells = drop.good_records().selectExpr(
        "file_id", "posexplode(fields) AS (column_index, cell)"
    )
    cell_counts = cells.groupBy("file_id", "column_index").agg(
        F.expr("count(*) AS present"),
        F.expr("count_if(cell != '') AS filled"),
        *[
            F.count_if(matches("cell", pattern)).alias(f"like_{type_name}")
            for type_name, pattern in _TYPE_PATTERNS.items()
        ],
    )
    header = drop.files.selectExpr(
        "file_id", "posexplode(header) AS (column_index, raw_name)"
    )
    # Every valid record has a first field, so a file's maximum count is its record count.
    column_stats = derive(
        header.join(cell_counts, ["file_id", "column_index"], "left").fillna(0),
        records="max(present) OVER (PARTITION BY file_id)",
    )
    inferred_type = """
        CASE WHEN records = 0 THEN 'string'
             WHEN like_bigint = records THEN 'bigint'
             WHEN like_double = filled THEN 'double'
             WHEN like_boolean = records THEN 'boolean'
             ELSE 'string' END AS inferred_type"""
    return column_stats.selectExpr(
        *header.columns,
        inferred_type,
        "filled AS filled_count",
        "records - filled AS missing_count",
    )


def csv_quarantine(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Partition records into valid and quarantined, and report those not matching their header.

    Short records are reported but kept, padded with nulls. Nothing is published unless the two
    partitions together contain every record exactly once.
    """
    drop = CsvDrop.read(spark, data_dir)
    validated = drop.records().selectExpr(
        "file_id",
        "line_no",
        """CASE WHEN fields IS NULL THEN 'misquoted'
                WHEN size(fields) > width THEN 'too_many_fields'
                WHEN size(fields) < width THEN 'too_few_fields' END AS reason""",
        "width AS expected_fields",
        "array_size(fields) AS found_fields",
        "is_bad AS quarantined",
        "IF(array_size(fields) = width, NULL, line_text) AS line_text",
        f"IF(is_bad, NULL, {_PADDED_FIELDS}) AS padded_fields",
    )

    def write_and_verify(path: str) -> None:
        validated.write.partitionBy("quarantined").parquet(path)
        stored = read_parquet(spark, [path], validated.schema)
        total, distinct = stored.selectExpr(
            "count(*)", "count(DISTINCT file_id, line_no)"
        ).first()
        (expected_count,) = drop.files.selectExpr(
            "coalesce(sum(record_count), 0)"
        ).first()
        validate_count("Stored records", total, expected_count)
        validate_count("Distinct stored records", distinct, expected_count)

    version = (
        (warehouse or Warehouse(spark))
        .folder("checked_records")
        .publish(write_and_verify)
    )
    malformed = read_parquet(spark, [version.path], validated.schema).where(
        "reason IS NOT NULL"
    )
    return malformed.select(*validated.drop("padded_fields").columns)


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing, sentinel, distinct and overlong values per table column, and find its mode."""
    records = CsvDrop.read(spark, data_dir).good_records(
        "table_name", lowercase_header().alias("names")
    )
    cells = records.selectExpr(
        "table_name", "inline(arrays_zip(names, fields))"
    ).selectExpr("table_name", "names AS column_name", "nullif(fields, '') AS value")
    value_counts = aggregate(
        cells, ["table_name", "column_name", "value"], uses="count(*)"
    )
    return aggregate(
        value_counts,
        ["table_name", "column_name"],
        cells="sum(uses)",
        missing="sum(IF(value IS NULL, uses, 0))",
        sentinels=f"sum(IF(value = '{NULL_MARKER}', uses, 0))",
        distinct_values="count(value)",
        over_255=f"sum(IF(length(value) > {MAX_TEXT_LENGTH}, uses, 0))",
        max_length="max(length(value))",
        top_value="min_by(value, struct(-uses, value)) FILTER (WHERE value IS NOT NULL)",
    )


def file_preview(spark: SparkSession, data_dir: str, records: int = 5) -> DataFrame:
    """Return the first valid records of each CSV file to preview new deliveries.

    Spark applies the rank limit in each task before the shuffle, so even a large file shuffles
    only a few rows per task.
    """
    drop = CsvDrop.read(spark, data_dir)
    ranked = derive(
        drop.good_records(),
        preview_no="row_number() OVER (PARTITION BY file_id ORDER BY line_no)",
    )
    preview = ranked.where(f"preview_no <= {records}")
    headers = drop.files.select("file_id", "header")
    joined = lookup_join(
        preview, headers, ["file_id"], spread_by=["line_no"], key_source=headers
    )
    return joined.selectExpr(
        "file_id",
        "preview_no",
        "line_no",
        "header AS column_names",
        f"{_PADDED_FIELDS} AS column_values",
    )
