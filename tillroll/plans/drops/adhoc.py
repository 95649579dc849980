"""Query ad hoc deliveries in place as JSON, and copy them into the warehouse on request."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.concurrency import map_concurrently
from tillroll.functions.names import ADHOC_CLASS, file_class
from tillroll.operators.frames import aggregate, local_frame, union_all
from tillroll.plans.drops.landing import ORIGIN_KEYS, land
from tillroll.plans.drops.text_tables import (
    TableDefinition,
    load_into_tables,
    stored_name,
    table_definitions,
)
from tillroll.sources.loaded_table import ROWS_FOLDER, attach_loads, save_definition
from tillroll.sources.tables import TableFolder, Tables
from tillroll.sources.warehouse import Warehouse, validate_count

_STACKED_SCHEMA = (
    "table_name string, organization_code string, file_id bigint, cells array<string>"
)

DefinedTable = tuple[TableDefinition, DataFrame]


def adhoc_external_tables(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Register landed ad hoc JSON as all-string external tables and profile each column."""
    tables = register_adhoc_tables(
        TableFolder(spark, data_dir), warehouse or Warehouse(spark)
    )
    cells = _union_tables(spark, tables).selectExpr(
        "table_name", "posexplode(cells) AS (position, cell)"
    )
    stats = aggregate(
        cells,
        ["table_name", "position"],
        row_count="count(*)",
        null_count="count_if(cell IS NULL)",
        empty_count="count_if(cell = '')",
        max_value="max(cell)",
    )
    schema_columns = local_frame(
        spark,
        [(table.table_name, table.table_columns) for table, _ in tables],
        "table_name string, names array<string>",
    ).selectExpr("table_name", "posexplode(names) AS (position, column_name)")
    return (
        schema_columns.join(stats, ["table_name", "position"], "left")
        .drop("position")
        .fillna(0)
    )


def promote_adhoc_tables(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Copy each ad hoc external table to the warehouse if absent, and summarize the copies."""
    warehouse = warehouse or Warehouse(spark)
    area = warehouse.area("promoted")

    def promote_table(external_table: DefinedTable) -> DefinedTable:
        table, source = external_table

        def validate_copy(target: DataFrame) -> None:
            validate_count(
                f"Rows copied from {table.table_name}", target.count(), source.count()
            )

        return table, area.create_table_once(table.catalog_name, source, validate_copy)

    external_tables = register_adhoc_tables(TableFolder(spark, data_dir), warehouse)
    return aggregate(
        _union_tables(spark, map_concurrently(spark, promote_table, external_tables)),
        ["table_name", "organization_code"],
        files="count(DISTINCT file_id)",
        row_count="count(*)",
        filled_cells="sum(size(filter(cells, cell -> cell != '')))",
    )


def register_adhoc_tables(inputs: Tables, warehouse: Warehouse) -> list[DefinedTable]:
    """Land new ad hoc files by table, then register and return all ad hoc external tables."""
    area = warehouse.area("adhoc")
    loads = area.folder("loads")
    load_into_tables(
        loads,
        inputs["drop_files"].where(file_class("file_name") == ADHOC_CLASS),
        inputs["drop_lines"],
        lambda drop, path: land(
            drop, path, ROWS_FOLDER, F.col("catalog_name"), stored_name
        ),
    )

    def register_table(table: TableDefinition) -> DefinedTable:
        columns = dict.fromkeys([*table.stored_columns, *ORIGIN_KEYS], "string")
        df = attach_loads(area, table.catalog_name, columns, "json", loads)
        save_definition(area, table.catalog_name)
        return table, df

    return map_concurrently(area.spark, register_table, table_definitions(loads))


def _union_tables(spark: SparkSession, tables: list[DefinedTable]) -> DataFrame:
    """Union tables with different schemas by packing their data columns into a ``cells`` array."""

    def pack_columns(table: TableDefinition, df: DataFrame) -> DataFrame:
        # Source column names may contain any character, so rename the columns by position.
        num_columns = len(table.stored_columns)
        aliases = [f"c{index}" for index in range(num_columns)]
        return df.toDF(*aliases, *df.columns[num_columns:]).select(
            F.lit(table.table_name).alias("table_name"),
            F.expr("_Organization AS organization_code"),
            F.expr("bigint(_FileId) AS file_id"),
            F.expr(f"array({', '.join(aliases)}) AS cells"),
        )

    if not tables:
        return local_frame(spark, [], _STACKED_SCHEMA)
    return union_all(pack_columns(*table) for table in tables)
