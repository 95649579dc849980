"""Approximate aggregates using sketches, which are fixed-size per group and merge map-side."""

from pyspark.sql import DataFrame, SparkSession

from tillroll.operators.frames import aggregate, derive
from tillroll.operators.joins import lookup_join
from tillroll.plans.receipts.lines import categorized_items, join_receipts
from tillroll.scratch import materialize
from tillroll.sources.tables import TableFolder

# 2^14 HyperLogLog registers give distinct counts a standard error of 0.8%.
DISTINCT_SKETCH_BITS = 14
PERCENTILES = (50, 90, 95, 99)
# The relative rank error of an approximate percentile is at most 1 / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 5000
# An unreported price occurs in under 1/500 of the lines; count error is under 1/2000 of the lines.
REPORTED_PRICES = 500
TRACKED_PRICES = 6000

# Amounts below this limit have at most 15 digits and round-trip through a double without loss.
_DOUBLE_PRECISION_LIMIT = "1e11"


def approx_retailer_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct receipts, customers and products per retailer."""
    tables = TableFolder(spark, data_dir)
    # HLL sketches ignore duplicates, so the details need no deduplication.
    details = tables["receiptitemdetails"].withColumnRenamed("global_product_id", "upc")
    products = join_receipts(details.where("upc IS NOT NULL"), tables)
    sketch_input = (
        tables["receipts"].select("retailer_id", "id", "customer_id")
        # Hash the UPCs because the sketch ignores empty strings.
        .unionByName(
            products.selectExpr("retailer_id", "xxhash64(upc) AS product"), True
        )
    )
    metric_columns = {
        "receipt_count": "id",
        "customer_count": "customer_id",
        "product_count": "product",
    }
    estimates = {
        name: f"hll_sketch_estimate(hll_sketch_agg({column}, {DISTINCT_SKETCH_BITS}))"
        for name, column in metric_columns.items()
    }
    return aggregate(sketch_input, ["retailer_id"], **estimates)


def approx_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate median and upper-tail prices per category to help assess the fixed price limits."""
    items = categorized_items(TableFolder(spark, data_dir)).where("price IS NOT NULL")
    fractions = ", ".join(str(percentile / 100) for percentile in PERCENTILES)
    quantiles = aggregate(
        items,
        ["primary_category_id"],
        item_count="count(*)",
        estimate=f"percentile_approx(double(price), array({fractions}), {PERCENTILE_ACCURACY})",
        percentile=f"array{PERCENTILES}",
    )
    estimates = materialize(
        quantiles.selectExpr(
            "primary_category_id",
            "item_count",
            "inline(arrays_zip(percentile, estimate))",
        )
    )
    with_prices = _with_exact_price(estimates, items)
    return with_prices.select(
        "primary_category_id", "percentile", "item_count", "price"
    )


def approx_mode_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each category's modal price and its frequency, to within 0.5% of its line count.

    The frequent-items sketch does not support weights, so the few duplicated items are counted
    exactly outside it. Falls back to the minimum price when no price is frequent.
    """
    items = categorized_items(TableFolder(spark, data_dir)).where("price IS NOT NULL")
    price_stats = aggregate(
        derive(items, repeated_price="IF(item_copies > 1, price, NULL)"),
        ["primary_category_id", "repeated_price"],
        lines="sum(item_copies)",
        smallest="min(price)",
        frequent=f"approx_top_k(price, {REPORTED_PRICES}, {TRACKED_PRICES})",
    )
    counts_expr = """
        IF(repeated_price IS NULL AND size(frequent) > 0,
           frequent,
           array(named_struct('item', smallest, 'count', nvl2(repeated_price, lines, 1))))"""
    candidates = aggregate(
        price_stats.selectExpr(
            "primary_category_id", "lines", f"posexplode({counts_expr})"
        ),
        ["primary_category_id", "col.item"],
        lines="sum(IF(pos = 0, lines, 0))",
        votes="sum(col.count)",
    )
    return aggregate(
        candidates,
        ["primary_category_id"],
        line_count="sum(lines)",
        mode_price="max_by(item, struct(votes, -item))",
        mode_count="max(votes)",
    )


def _with_exact_price(estimates: DataFrame, items: DataFrame) -> DataFrame:
    """Recover exact decimal prices, joining to ``items`` only if a cast could lose precision."""
    if estimates.where(f"abs(estimate) >= {_DOUBLE_PRECISION_LIMIT}").isEmpty():
        return derive(estimates, price="CAST(estimate AS decimal(18,4))")
    join_keys = ["primary_category_id", "estimate"]
    matched_items = lookup_join(
        derive(items, estimate="double(price)"),
        estimates,
        join_keys,
        spread_by=["receipt_item_id"],
        how="left_semi",
    )
    return estimates.join(
        aggregate(matched_items, join_keys, price="min(price)"), join_keys
    )
