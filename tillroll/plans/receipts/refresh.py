"""Incrementally refresh the six simple fallback levels without reprocessing earlier receipts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillroll.functions.values import to_time
from tillroll.plans.receipts.averages import (
    GROUPING_KEYS,
    SIMPLE_AVG_EXPRS,
    aggregate_simple_levels,
)
from tillroll.plans.receipts.lines import matched_lines
from tillroll.sources.keyed_table import KeyedTable
from tillroll.sources.tables import TableFolder, Tables, read_table
from tillroll.sources.warehouse import Warehouse

_KEYS = ("fallback_level", *GROUPING_KEYS)
_SUMS = "line_count bigint, price_sum decimal(38,4), quantity_sum decimal(38,4)"


class StoredAverages:
    """An incrementally updated table of exact sums and counts per fallback level and group."""

    def __init__(self, warehouse: Warehouse):
        schema = StructType.fromDDL(
            ", ".join([*(f"{name} string" for name in _KEYS), _SUMS])
        )
        self._table = KeyedTable(warehouse, "fallback_sums", _KEYS, schema)

    def add_load(self, tables: Tables, load_name: str) -> None:
        """Merge in the lines of ``tables["receipts"]``, which must not overlap any other load.

        Only the affected groups are upserted. Repeating a ``load_name`` is a no-op.
        """
        self._table.accumulate(
            aggregate_simple_levels(matched_lines(tables, GROUPING_KEYS)), load_name
        )

    def read(self) -> DataFrame:
        """Return the line count and averages per group; keys unused by its level are null."""
        return self._table.read().selectExpr(*_KEYS, "line_count", *SIMPLE_AVG_EXPRS)


def refresh_fallback_averages(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    cutoff: str = "2024-07-01",
) -> DataFrame:
    """Store simple-level averages for receipts before the UTC ``cutoff``, then merge the rest."""
    receipts = read_table(spark, data_dir, "receipts")
    is_before_cutoff = F.ifnull(
        to_time("created_at") < F.lit(cutoff).cast("timestamp_ntz"), F.lit(False)
    )
    averages = StoredAverages(warehouse or Warehouse(spark))
    for load_name, predicate in {
        f"before-{cutoff}": is_before_cutoff,
        f"from-{cutoff}": ~is_before_cutoff,
    }.items():
        averages.add_load(
            TableFolder(spark, data_dir, receipts=receipts.where(predicate)), load_name
        )
    return averages.read()
