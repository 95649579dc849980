"""Generate and save DDL for the external JSON tables over each organization's landed files."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.names import (
    catalog_name,
    file_stem,
    folder_name,
    landing_folder,
    encode_path_segment,
)
from tillroll.operators.frames import latest_per_key
from tillroll.plans.drops.records import DELIVERY_ORDER, CsvDrop, lowercase_header
from tillroll.scratch import materialize
from tillroll.sources import filesystem
from tillroll.sources.loaded_table import JSON_SOURCE
from tillroll.sources.named_files import read_whole_files, write_text_files
from tillroll.sources.warehouse import Warehouse

# Database for the external tables, and the file name suffix for their DDL files.
EXTERNAL_DATABASE = "spectrumdb"
DEFINITION_SUFFIX = "_athena_ddl.txt"


def external_table_ddl(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    landing_root: str | None = None,
) -> DataFrame:
    """Write a CREATE statement per CSV file stem to each organization's folder.

    The latest delivery with a non-empty header defines the schema, and each run replaces the
    previous output. Table locations are under ``landing_root``, which defaults to the warehouse's
    latest landing version. The returned ``ddl_text`` is read back from the saved files.
    """
    warehouse = warehouse or Warehouse(spark)
    if not landing_root:
        latest_landing = warehouse.folder("landing").latest
        landing_root = (
            f"{latest_landing.path}/records" if latest_landing else warehouse.root
        )
    files = CsvDrop.read(spark, data_dir).files.where("size(header) > 0")
    with_stems = files.withColumn("stem", file_stem("file_name"))
    latest_files = latest_per_key(
        with_stems, ["organization_code", "stem"], DELIVERY_ORDER
    )

    ddl_file_name = F.concat("stem", F.lit(DEFINITION_SUFFIX))
    path_segments = [
        folder_name("organization_code"),
        encode_path_segment(ddl_file_name),
    ]
    definitions = materialize(
        latest_files.withColumn(
            "column_names", F.array_distinct(lowercase_header())
        ).select(
            "organization_code",
            F.concat_ws("/ddl_files/", "organization_code", ddl_file_name).alias(
                "ddl_path"
            ),
            "file_id",
            "table_name",
            landing_folder("organization_code", "file_class").alias("landing_folder"),
            "column_names",
            F.concat_ws("/ddl_files/", *path_segments).alias("path"),
            _create_statement(landing_root).alias("line"),
        )
    )
    version = warehouse.folder("external_definitions").publish(
        lambda path: write_text_files(definitions.select("path", "line"), path)
    )
    saved_ddl = read_whole_files(definitions, version.path).withColumnRenamed(
        "text", "ddl_text"
    )
    return definitions.join(saved_ddl, "path").drop("path", "line")


def register_saved_table(spark: SparkSession, definition_file: str) -> None:
    """Register an external table from a saved DDL file. Works in any Spark session."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {EXTERNAL_DATABASE}")
    spark.sql(filesystem.read_file(spark, definition_file))


def _create_statement(landing_root: str) -> Column:
    columns = F.transform(
        "column_names", lambda name: F.format_string("  %s string", _name(name))
    )
    folder = landing_folder(folder_name("organization_code"), "file_class")
    return F.format_string(
        f"CREATE EXTERNAL TABLE IF NOT EXISTS {EXTERNAL_DATABASE}.`%s` (\n%s\n)\n"
        f"USING {JSON_SOURCE}\nLOCATION %s",
        catalog_name("table_name"),
        F.array_join(columns, ",\n"),
        _sql_literal(F.concat(F.lit(f"{landing_root.rstrip('/')}/"), folder)),
    )


def _name(identifier: Column) -> Column:
    """Quote a SQL identifier.

    Names containing ``${`` are wrapped in ``IDENTIFIER()``, because variable substitution can
    only be escaped inside a string literal.
    """
    quoted = F.format_string("`%s`", F.replace(identifier, F.lit("`"), F.lit("``")))
    escaped = F.format_string("IDENTIFIER(%s)", _sql_literal(quoted))
    return F.when(F.contains(identifier, F.lit("${")), escaped).otherwise(quoted)


def _sql_literal(text: Column) -> Column:
    return F.format_string("'%s'", F.regexp_replace(text, r"[\\'{]", r"\\$0"))
