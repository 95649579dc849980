"""Streaming linear regression on patient records."""

from pyspark.sql import DataFrame, SparkSession

from tillroll.plans.models.regression import fit_linear_regression
from tillroll.sources.tables import SCHEMAS, read_parquet, stream_table
from tillroll.sources.warehouse import Warehouse
from tillroll.streaming.runner import publish_batches

REGRESSION_TABLE = "regression_line"


def stream_linreg_fit(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Incrementally fit a simple linear regression, using a few moments as constant-size state."""
    warehouse = warehouse or Warehouse(spark)
    publish_batches(
        fit_linear_regression(stream_table(spark, data_dir, "patients")),
        warehouse.folder(REGRESSION_TABLE),
        lambda batch, label: warehouse.replace_table(REGRESSION_TABLE, batch, label),
    )
    if latest_version := warehouse.folder(REGRESSION_TABLE).latest:
        return warehouse.point_table(REGRESSION_TABLE, latest_version.path)
    return fit_linear_regression(read_parquet(spark, [], SCHEMAS["patients"]))
