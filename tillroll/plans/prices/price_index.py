"""Relative price index per retailer, controlling for product mix."""

from pyspark.sql import DataFrame, SparkSession

from tillroll.concurrency import run_concurrently
from tillroll.functions.values import NULL_MARKER
from tillroll.operators.frames import aggregate
from tillroll.operators.joins import LookupJoin
from tillroll.plans.receipts.lines import matched_lines
from tillroll.plans.receipts.rules import LEGACY_RULES, OutlierRules
from tillroll.scratch import materialize
from tillroll.sources.tables import TableFolder

# Truncate lineage at this interval to limit planning time and recomputation after executor loss.
ITERATIONS_PER_PLAN = 2


def retailer_price_index(
    spark: SparkSession,
    data_dir: str,
    rules: OutlierRules = LEGACY_RULES,
    iterations: int = 10,
) -> DataFrame:
    """Model each price as product price level times retailer index, and return the indexes.

    Levels and indexes are fitted alternately. Each iteration reads pre-aggregated sales with
    one row per retailer and product, regardless of the number of items sold.
    """
    not_missing = f"NOT IN ('', '{NULL_MARKER}')"
    items = matched_lines(TableFolder(spark, data_dir)).where(
        f"retailer_id {not_missing} AND upc {not_missing} AND price > 0 AND price < {rules.summed_price_limit}"
    )
    sales = materialize(
        aggregate(
            items,
            ["retailer_id", "upc"],
            items="count(*)",
            takings="double(sum(price))",
        )
    )
    count_exprs = {"item_count": "sum(items)", "product_count": "count(*)"}
    retailers, products = run_concurrently(
        spark,
        lambda: materialize(
            aggregate(sales, ["retailer_id"], **count_exprs, price_index="1D")
        ),
        lambda: materialize(
            aggregate(sales, ["upc"], level="sum(takings) / sum(items)")
        ),
    )
    sales_by_retailer = LookupJoin(
        sales, ["retailer_id"], like=retailers, spread_by=["upc"]
    )
    sales_by_product = LookupJoin(
        sales, ["upc"], like=products, spread_by=["retailer_id"]
    )

    for iteration in range(1, iterations + 1):
        if iteration > 1:
            products = aggregate(
                sales_by_retailer.join(retailers),
                ["upc"],
                level="sum(takings) / sum(items * price_index)",
            )
        retailers = aggregate(
            sales_by_product.join(products),
            ["retailer_id"],
            **count_exprs,
            price_index="sum(takings) / sum(items * level)",
        )
        if iteration % ITERATIONS_PER_PLAN == 0:
            retailers = materialize(retailers)
    return retailers
