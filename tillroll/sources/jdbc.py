"""Bulk loading into an external SQL database."""

import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass, field
from itertools import accumulate

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from tillroll.sources.warehouse import validate_count, quote_identifier

URL_SETTING = "spark.tillroll.jdbc.url"
ROWS_PER_INSERT_BATCH = 10_000
MAX_LOAD_ATTEMPTS = 3

# Derby reports a successful drop as an exception with this SQL state.
_DERBY_DROPPED_SQLSTATE = "08006"


@dataclass(frozen=True)
class SqlDatabase:
    """JDBC connection settings, including the maximum number of parallel writers."""

    url: str = field(repr=False)
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    max_connections: int = 8

    def create_table(
        self, name: str, df: DataFrame, max_length: int | None = None
    ) -> None:
        """Create an empty table with the columns of ``df`` if it doesn't exist.

        If ``max_length`` is set, all columns are ``varchar(max_length)``, except in Derby, where
        Spark can write null strings only to unbounded text columns.
        """
        writer = self._writer(name, df.limit(0)).mode("ignore")
        if max_length and not self.url.startswith("jdbc:derby"):
            column_types = (
                f"{quote_identifier(column)} varchar({max_length})"
                for column in df.columns
            )
            writer = writer.option("createTableColumnTypes", ", ".join(column_types))
        writer.save()

    def catch_up(
        self, name: str, df: DataFrame, load_column: str, max_length: int | None = None
    ) -> tuple[int, int]:
        """Append the table's missing numbered loads, and return its row counts before and after.

        The initial row count identifies the loads already present. A count that doesn't fall on a
        load boundary indicates a partial or duplicate append and triggers a full reload.
        """
        spark = df.sparkSession
        load_number = df[load_column].cast("int")
        load_sizes = sorted(df.groupBy(load_number).count().collect())
        *offsets, total = accumulate((size for _, size in load_sizes), initial=0)
        load_by_offset = {
            offset: number for offset, (number, _) in zip(offsets, load_sizes)
        }

        def to_table_schema(source_df: DataFrame) -> DataFrame:
            data_df = source_df.drop(load_column)
            return data_df.toDF(*(column or "_Unnamed" for column in data_df.columns))

        self.create_table(name, to_table_schema(df), max_length)
        count_before = count_after = self.count(spark, name)
        if count_before in load_by_offset:
            missing_df = to_table_schema(
                df.where(load_number >= load_by_offset[count_before])
            )
            self._writer(name, missing_df).mode("append").save()
            count_after = self.count(spark, name)
        return count_before, (
            count_after
            if count_after == total
            else self.reload(name, to_table_schema(df))
        )

    def reload(self, name: str, df: DataFrame, keep_definition: bool = True) -> int:
        """Overwrite a table using batched inserts, and return its row count in the database.

        With ``keep_definition``, the table is truncated, preserving its grants and indexes;
        otherwise it is recreated from ``df``. Each task commits independently, so losing an
        executor just after a commit duplicates its rows. The load is retried on a count mismatch.
        """
        expected_count = df.count()
        for _ in range(MAX_LOAD_ATTEMPTS):
            self._writer(name, df).option("truncate", keep_definition).mode(
                "overwrite"
            ).save()
            if (actual_count := self.count(df.sparkSession, name)) == expected_count:
                break
        validate_count(f"Rows of {name} in the database", actual_count, expected_count)
        return actual_count

    def count(self, spark: SparkSession, name: str, expression: str = "*") -> int:
        """Return the table's ``COUNT(expression)``, pushed down to the database."""
        query = f"SELECT COUNT({expression}) AS n FROM {name}"
        count_df = spark.read.format("jdbc").load(
            url=self.url, query=query, **self.properties
        )
        return int(count_df.first()[0])

    def quote(self, name: str) -> str:
        """Quote an identifier as Spark does for new columns, keeping case and special characters."""
        quote_char = (
            "`" if self.url.startswith(("jdbc:mysql", "jdbc:databricks")) else '"'
        )
        return quote_char + name.replace(quote_char, quote_char * 2) + quote_char

    def _writer(self, name: str, df: DataFrame) -> DataFrameWriter:
        return df.write.format("jdbc").options(
            url=self.url,
            dbtable=name,
            batchsize=ROWS_PER_INSERT_BATCH,
            numPartitions=self.max_connections,
            **self.properties,
        )


def get_configured_database(spark: SparkSession) -> SqlDatabase | None:
    """Return the database configured on the session, if any."""
    url = spark.conf.get(URL_SETTING, None)
    return SqlDatabase(url) if url else None


@contextmanager
def default_database(spark: SparkSession) -> Iterator[SqlDatabase]:
    """Yield the configured database, falling back to temporary in-memory Derby in local mode."""
    if database := get_configured_database(spark):
        yield database
        return
    if spark.sparkContext.master.partition("[")[0] != "local":
        raise ValueError(
            f"Executors can't reach an embedded database; set {URL_SETTING}."
        )
    java = spark._jvm.java
    java.lang.System.setProperty(
        "derby.stream.error.method", "java.io.Writer.nullWriter"
    )
    url = f"jdbc:derby:memory:tillroll_{uuid.uuid4().hex}"
    java.sql.DriverManager.getConnection(f"{url};create=true").close()
    try:
        yield SqlDatabase(url)
    finally:
        try:
            java.sql.DriverManager.getConnection(f"{url};drop=true")
        except Py4JJavaError as error:
            if error.java_exception.getSQLState() != _DERBY_DROPPED_SQLSTATE:
                raise
