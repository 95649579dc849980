"""General-purpose helpers for creating, transforming and collecting DataFrames."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import islice

import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def aggregate(rows: DataFrame, keys: Sequence[str], /, **measures: str) -> DataFrame:
    """Group by ``keys`` and compute one column per named SQL aggregate."""
    columns = [F.expr(f"{sql} AS {name}") for name, sql in measures.items()]
    return rows.groupBy(*keys).agg(*columns)


def derive(rows: DataFrame, /, **columns: str) -> DataFrame:
    """Add or replace one column per named SQL expression."""
    return rows.withColumns({name: F.expr(sql) for name, sql in columns.items()})


def latest_per_key(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the latest row per key. Unlike a window, this reduces hot keys before the shuffle."""
    value_cols = [name for name in rows.columns if name not in keys]
    latest = F.max_by(F.struct(*value_cols), F.struct(*order_by)).alias("_latest")
    return rows.groupBy(*keys).agg(latest).select(*keys, "_latest.*")


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union one or more DataFrames by column name, keeping the query plan balanced."""
    dfs = list(dfs)
    if len(dfs) <= 1:
        return dfs[0]
    middle = len(dfs) // 2
    return union_all(dfs[:middle]).unionByName(union_all(dfs[middle:]))


def local_frame(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame from rows on the driver without starting Python workers."""
    struct = StructType.fromDDL(schema)
    columns = list(zip(*rows)) or [()] * len(struct)
    return spark.createDataFrame(
        pa.table(list(map(list, columns)), names=struct.names), struct
    )


def flat_map(
    rows: DataFrame,
    func: Callable[[dict], Iterable[tuple]],
    schema: str,
    batch_size: int = 10_000,
) -> DataFrame:
    """Apply ``func`` to each input row (e.g. a file to read) and stream the rows it yields."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        results = (
            out for batch in batches for row in batch.to_pylist() for out in func(row)
        )
        while chunk := list(islice(results, batch_size)):
            yield pa.record_batch(list(zip(*chunk)), schema=arrow_schema)

    return rows.mapInArrow(map_batches, schema)


def collect_at_most(rows: DataFrame, limit: int, description: str) -> list[Row]:
    """Collect rows to the driver, raising ``ValueError`` if there are more than ``limit``."""
    collected = rows.limit(limit + 1).collect()
    if len(collected) > limit:
        raise ValueError(f"More than {limit} {description}")
    return collected
