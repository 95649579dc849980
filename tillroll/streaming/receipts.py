"""Streaming receipt aggregates for dashboards. Late rows are included; duplicates are dropped."""

from pyspark.sql import DataFrame, SparkSession

from tillroll.functions.values import to_amount, to_time, utc_to_mst
from tillroll.operators.frames import aggregate
from tillroll.plans.receipts.imputation import total_is_unusable
from tillroll.plans.receipts.questions import (
    RETAILER_LIST,
    RETURNING_CUSTOMER_THRESHOLD,
)
from tillroll.plans.receipts.rules import LEGACY_RULES, OutlierRules
from tillroll.sources.tables import stream_table
from tillroll.sources.warehouse import Warehouse
from tillroll.streaming.runner import deduplicate_stream, upsert_stream


def stream_customer_answers(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Incrementally update each customer's receipt count, maximum total and retailer list."""
    customer_metrics = aggregate(
        _stream_receipts(spark, data_dir),
        ["customer_id"],
        count_of_receipts="count(*)",
        three_plus=f"count(*) >= {RETURNING_CUSTOMER_THRESHOLD}",
        max_total_price="max(total_price)",
        retail_ids=RETAILER_LIST,
    )
    warehouse = warehouse or Warehouse(spark)
    return upsert_stream(
        customer_metrics, warehouse, "customer_answers", ["customer_id"]
    )


def stream_daily_retailer_totals(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    rules: OutlierRules = LEGACY_RULES,
) -> DataFrame:
    """Incrementally update daily receipt counts and revenue per retailer (Mountain Standard Time)."""
    keys = ["day_mst", "retailer_id"]
    needs_imputation = total_is_unusable(rules)
    day = utc_to_mst(to_time("created_at")).cast("date")
    totals = aggregate(
        _stream_receipts(spark, data_dir).withColumn("day_mst", day),
        keys,
        receipt_count="count(*)",
        totals_to_impute=f"count_if({needs_imputation})",
        trusted_total=f"sum(IF({needs_imputation}, 0, total_price))",
    )
    return upsert_stream(
        totals, warehouse or Warehouse(spark), "daily_retailer_totals", keys
    )


def _stream_receipts(spark: SparkSession, data_dir: str) -> DataFrame:
    receipts = deduplicate_stream(stream_table(spark, data_dir, "receipts"), "id")
    return receipts.withColumn("total_price", to_amount("total_price"))
