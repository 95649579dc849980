"""Materialize intermediate results in the cluster's shared checkpoint directory.

A materialized table survives executor loss, is computed once no matter how often it is read,
and gives the optimizer accurate size statistics.
"""

import tempfile
import threading
import uuid
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from tillroll.session import default_settings
from tillroll.sources import filesystem
from tillroll.sources.tables import read_parquet

_SHUFFLE_CLEANUP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

_run_folders: dict[str, str] = {}
_run_folders_lock = threading.Lock()


def scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path whose contents are deleted when the application exits."""
    return f"{_run_folder(spark)}/{prefix}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame, path: str | None = None) -> DataFrame:
    """Write ``df`` as Parquet to ``path`` or a scratch folder, and read it back."""
    path = path or scratch_folder(df.sparkSession, "rows")
    df.write.parquet(path)
    return read_parquet(df.sparkSession, [path], df.schema)


def materialize_with_shuffle_cleanup(df: DataFrame) -> DataFrame:
    """Materialize ``df`` and have Spark clean up its shuffle files immediately."""
    with default_settings(df.sparkSession, _SHUFFLE_CLEANUP_SETTINGS):
        return materialize(df)


def materialize_in_order(df: DataFrame) -> DataFrame:
    """Checkpoint a sorted DataFrame, since a Parquet round trip would not preserve row order."""
    sc = df.sparkSession.sparkContext
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(scratch_folder(df.sparkSession, "ordered"))
    return df.checkpoint()


def materialize_partitioned(
    df: DataFrame, column: str, values: Iterable[str]
) -> dict[str, DataFrame]:
    """Write ``df`` once, partitioned by ``column``, and return one DataFrame per value.

    The results exclude the partition column. The values must be safe to use as folder names.
    """
    spark = df.sparkSession
    path = scratch_folder(spark, "parts")
    df.write.partitionBy(column).parquet(path)
    partition_paths = filesystem.partition_folders(spark, path)
    schema = df.drop(column).schema
    return {
        value: read_parquet(
            spark, [partition_paths[value]] if value in partition_paths else [], schema
        )
        for value in values
    }


def _run_folder(spark: SparkSession) -> str:
    app_id = spark.sparkContext.applicationId
    with _run_folders_lock:
        if app_id not in _run_folders:
            _run_folders[app_id] = filesystem.make_temporary_folder(
                spark, _shared_root(spark)
            )
        return _run_folders[app_id]


def _shared_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root
    if sc.master.partition("[")[0] == "local":
        return tempfile.gettempdir()
    raise RuntimeError(
        "Set spark.checkpoint.dir to a folder that every executor can reach."
    )
