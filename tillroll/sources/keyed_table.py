"""A merge-on-read Parquet table that supports upserts, exposed in the catalog as a view."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillroll.sources.tables import read_parquet
from tillroll.sources.versions import Version
from tillroll.sources.warehouse import Warehouse, quote_identifier

MAX_UNMERGED_UPSERTS = 8
_MERGED_PREFIX = "merged-"


class KeyedTable:
    """A table with one row per key, using null-safe key comparison.

    An upsert writes only the changed rows, so its cost scales with the delta, not the table size.
    The table is compacted every few upserts to keep reads cheap.
    """

    def __init__(
        self, warehouse: Warehouse, name: str, keys: Sequence[str], schema: StructType
    ):
        self.folder = warehouse.folder(name)
        self.keys = list(keys)
        self._warehouse = warehouse
        self._name = name
        self._schema = schema

    def read(self) -> DataFrame:
        """Return the current rows and refresh the catalog view."""
        if not self.folder.latest:
            return read_parquet(self.folder.spark, [], self._schema)
        return self._warehouse.replace_view(self._name, self._current_rows_sql())

    def upsert(self, changes: DataFrame, label: str) -> DataFrame:
        """Upsert ``changes``, which must have at most one row per key, and return them as stored.

        The operation is idempotent per ``label``.
        """
        version = self.folder.publish(
            changes.select(*self._schema.names).write.parquet, label
        )
        if len(self._live_versions()) > MAX_UNMERGED_UPSERTS:
            self.folder.publish(
                self.read().write.parquet,
                f"{_MERGED_PREFIX}{self.folder.latest.number}",
            )
        self.read()
        return read_parquet(self.folder.spark, [version.path], self._schema)

    def accumulate(self, increments: DataFrame, label: str) -> DataFrame:
        """Add ``increments`` to the non-key columns by key, and return the updated totals."""
        if self.folder.latest and not self.folder.find(label):
            combined = increments.withColumn("_new", F.lit(True)).unionByName(
                self.read(), True
            )
            sum_exprs = [
                F.sum(name).alias(name)
                for name in increments.columns
                if name not in self.keys
            ]
            totals = combined.groupBy(*self.keys).agg(
                *sum_exprs, F.max("_new").alias("_changed")
            )
            increments = totals.where("_changed")
        return self.upsert(increments, label)

    def _live_versions(self) -> list[Version]:
        versions = self.folder.versions
        compacted_indices = [
            i
            for i, version in enumerate(versions)
            if version.label.startswith(_MERGED_PREFIX)
        ]
        return versions[max(compacted_indices, default=0) :]

    def _current_rows_sql(self) -> str:
        base_query, *delta_queries = (
            f"SELECT struct({', '.join(self.keys)}) AS key, struct(*) AS entry,"
            f" {version.number} AS version FROM parquet.{quote_identifier(version.path)}"
            for version in self._live_versions()
        )
        if not delta_queries:
            return f"SELECT entry.* FROM ({base_query})"
        return f"""
            WITH changes AS ({" UNION ALL ".join(delta_queries)})
            SELECT entry.* FROM ({base_query}) AS base ANTI JOIN changes USING (key)
            UNION ALL
            SELECT entry.* FROM (SELECT max_by(entry, version) AS entry FROM changes GROUP BY key)
            """
