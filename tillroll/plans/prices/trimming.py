"""Outlier-resistant average prices per category, using iterative sigma clipping."""

from decimal import Decimal
from math import isqrt

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.operators.frames import aggregate, derive, union_all
from tillroll.operators.joins import LookupJoin
from tillroll.plans.receipts.lines import categorized_items
from tillroll.scratch import materialize
from tillroll.sources.tables import TableFolder

_CATEGORY_KEY = ["primary_category_id"]
# Prices are scaled to integer ticks of 1/10,000. Each value is split into two nine-digit halves
# before squaring, so sums of squares stay exact within 38 digits of decimal precision.
_TICKS_PER_UNIT = 10_000
_SPLIT_BASE = 10**9
_MOMENTS = """array(
    min(ticks),
    max(ticks),
    sum(items),
    sum(weight * ticks),
    sum(weight * (upper * upper)),
    sum(weight * (upper * lower)),
    sum(weight * (lower * lower)))"""
_IS_CONVERGED = "bounds[0] = moments[0] AND bounds[1] = moments[1]"


def trimmed_category_prices(
    spark: SparkSession, data_dir: str, deviations: int = 3, max_passes: int = 10
) -> DataFrame:
    """Return the mean price per category after iteratively removing outliers.

    Each pass drops prices more than ``deviations`` sample standard deviations from the mean.
    The remaining prices always form an interval, so each pass applies two bounds per category
    to a price histogram instead of rescanning the items. A category has converged, and is
    skipped, once a pass would remove nothing.
    """
    items = categorized_items(TableFolder(spark, data_dir)).where("price IS NOT NULL")
    price_counts = aggregate(items, [*_CATEGORY_KEY, "price"], items="count(*)")
    histogram = derive(
        materialize(derive(price_counts, ticks=f"bigint(price * {_TICKS_PER_UNIT})")),
        weight="CAST(items AS decimal(17,0))",
        upper=f"ticks DIV {_SPLIT_BASE}",
        lower=f"ticks % {_SPLIT_BASE}",
    )
    agg_exprs = {
        "kept_items": "sum(items)",
        "avg_price": "double(sum(price * items)) / sum(items)",
        "max_price": "max(price)",
        "moments": _MOMENTS,
    }

    @F.arrow_udf("array<bigint>")
    def trim_bounds_udf(moments: pa.Array) -> pa.Array:
        bounds = [compute_trim_bounds(row, deviations) for row in moments.to_pylist()]
        return pa.array(bounds, pa.list_(pa.int64()))

    def compute_stats(prices: DataFrame, count_expr: str, iteration: int) -> DataFrame:
        summary = aggregate(
            prices,
            _CATEGORY_KEY,
            item_count=count_expr,
            rounds=str(iteration),
            **agg_exprs,
        )
        return materialize(summary.withColumn("bounds", trim_bounds_udf("moments")))

    stats = compute_stats(histogram, "sum(items)", 0)
    converged = []
    histogram_join = LookupJoin(
        histogram, _CATEGORY_KEY, like=stats, spread_by=["ticks"]
    )
    for iteration in range(1, max_passes + 1):
        unconverged = stats.where(f"NOT ({_IS_CONVERGED})")
        if unconverged.isEmpty():
            break
        converged.append(stats.where(_IS_CONVERGED))
        inliers = histogram_join.join(unconverged, "inner").where(
            "ticks BETWEEN bounds[0] AND bounds[1]"
        )
        stats = compute_stats(inliers, "first(item_count)", iteration)
    return union_all([*converged, stats]).drop("moments", "bounds")


def compute_trim_bounds(moments: list[Decimal], deviations: int) -> tuple[int, int]:
    """Return the inclusive lower and upper price bounds for one pass, in ticks.

    Integer arithmetic retains prices exactly on a bound, which float rounding could exclude.
    """
    min_ticks, max_ticks, count, total, upper_squares, cross_products, lower_squares = (
        map(int, moments)
    )
    if count == 1:
        return min_ticks, max_ticks
    sum_squares = (
        upper_squares * _SPLIT_BASE**2
        + 2 * cross_products * _SPLIT_BASE
        + lower_squares
    )
    scaled_margin = isqrt(
        deviations**2 * count * (count * sum_squares - total**2) // (count - 1)
    )
    return max(min_ticks, -((scaled_margin - total) // count)), min(
        max_ticks, (total + scaled_margin) // count
    )
