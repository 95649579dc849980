"""Job output storage: a root folder, and a catalog database in which its tables are registered."""

import hashlib
import re
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tillroll.scratch import scratch_folder
from tillroll.sources import filesystem
from tillroll.sources.tables import read_parquet
from tillroll.sources.versions import VersionedFolder

# Config key for the default output folder.
ROOT_SETTING = "spark.tillroll.output.dir"


class AuditError(RuntimeError):
    """Raised when counts in the written data don't reconcile with the source."""


def validate_count(description: str, actual: int, expected: int) -> None:
    """Raise an ``AuditError`` if the actual and expected counts differ."""
    if actual != expected:
        raise AuditError(f"{description}: found {actual}, expected {expected}")


def quote_identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def quote_literal(text: str) -> str:
    """Quote a Spark SQL string literal, escaping ``${...}`` to prevent variable substitution."""
    return "'" + re.sub(r"[\\'{]", r"\\\g<0>", text) + "'"


class Warehouse:
    """Published folders under ``root``, registered as external tables in ``database``.

    The folders are the source of truth, so a session with an empty catalog can resume from the
    previous session's output. If no root is passed or configured on the session, results are
    deleted when the application exits.
    """

    def __init__(
        self, spark: SparkSession, root: str | None = None, database: str | None = None
    ):
        self.spark = spark
        root = root or spark.conf.get(ROOT_SETTING, None)
        self.root = (
            filesystem.qualify_path(spark, root)
            if root
            else scratch_folder(spark, "output")
        )
        root_hash = hashlib.sha256(self.root.encode()).hexdigest()[:12]
        self.database = database or f"tillroll_{root_hash}"
        if not re.fullmatch(r"[A-Za-z0-9_]+", self.database):
            raise ValueError(f"Not a valid database name: {self.database!r}")

    def area(self, name: str) -> "Warehouse":
        """Return a warehouse in a subfolder, with its own database to avoid name collisions."""
        return Warehouse(self.spark, f"{self.root}/{name}", f"{self.database}_{name}")

    def folder(self, name: str) -> VersionedFolder:
        return VersionedFolder(self.spark, f"{self.root}/{name}")

    def full_name(self, table: str) -> str:
        return f"{quote_identifier(self.database)}.{quote_identifier(table)}"

    def table(self, name: str) -> DataFrame:
        return self.spark.table(self.full_name(name))

    def replace_table(
        self,
        name: str,
        df: DataFrame,
        label: str | None = None,
        check: Callable[[DataFrame], None] | None = None,
    ) -> DataFrame:
        """Replace the table's schema and data with those of ``df``, and return the table.

        ``check`` validates the written data before it is published; if it raises, the existing
        table is unchanged. The write is skipped if ``label`` is already published.
        """

        def write_and_validate(path: str) -> None:
            df.write.parquet(path)
            if check:
                check(read_parquet(self.spark, [path], df.schema))

        folder = self.folder(name)
        if folder.find(label):
            return self.point_table(name, folder.latest.path)
        return self.point_table(
            name, folder.publish(write_and_validate, label).path, df.schema
        )

    def create_table_once(
        self, name: str, df: DataFrame, check: Callable[[DataFrame], None] | None = None
    ) -> DataFrame:
        """Create the table from ``df`` if it doesn't exist, and return it."""
        return self.replace_table(name, df, "created", check)

    def point_table(
        self, name: str, path: str, known_schema: StructType | None = None
    ) -> DataFrame:
        """Point a catalog table at the Parquet data in ``path``, and return the table.

        Passing ``known_schema`` avoids a Spark job for schema inference.
        """
        qualified_name = self.full_name(name)
        reader = (
            self.spark.read.schema(known_schema) if known_schema else self.spark.read
        )
        schema = reader.parquet(path).schema
        if not self.declare_table(name, path, schema):
            if self.table(name).schema == schema:
                self.spark.sql(
                    f"ALTER TABLE {qualified_name} SET LOCATION {quote_literal(path)}"
                )
            else:
                self._forget_table(name)
                self.declare_table(name, path, schema)
        return self.table(name)

    def replace_view(self, name: str, query: str) -> DataFrame:
        """Create or replace a view defined by ``query``, and return it."""
        self.create_database()
        self.spark.sql(f"CREATE OR REPLACE VIEW {self.full_name(name)} AS {query}")
        return self.table(name)

    def declare_table(self, name: str, path: str, schema: StructType) -> bool:
        """Register an external Parquet table if it doesn't exist; return whether it was created."""
        if self.has_table(name):
            return False
        self.create_database()
        self.spark.catalog.createTable(self.full_name(name), path, "parquet", schema)
        return True

    def has_table(self, name: str) -> bool:
        return self.spark.catalog.tableExists(self.full_name(name))

    def create_database(self) -> None:
        location = quote_literal(self.root)
        self.spark.sql(
            f"CREATE DATABASE IF NOT EXISTS `{self.database}` LOCATION {location}"
        )

    def _forget_table(self, name: str) -> None:
        """Drop an external table. Reject managed tables, as dropping one would delete its files."""
        qualified_name = self.full_name(name)
        if self.spark.catalog.getTable(qualified_name).tableType != "EXTERNAL":
            raise ValueError(f"{qualified_name} exists and is not an external table")
        self.spark.sql(f"DROP TABLE {qualified_name}")
