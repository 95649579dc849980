"""Customer analytics queries. Receipts with a null customer ID are grouped together."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.operators.frames import aggregate
from tillroll.plans.receipts.cleaning import with_typed_amounts
from tillroll.plans.receipts.lines import distinct_receipts
from tillroll.sources.tables import TableFolder, read_table
from tillroll.sources.warehouse import Warehouse

RETURNING_CUSTOMER_THRESHOLD = 3

# SQL aggregate: a customer's sorted distinct retailer IDs, plus a trailing null if any receipt
# has no retailer. The null customer group is not a real customer, so its list is empty.
RETAILER_LIST = """
    concat(
        sort_array(collect_set(retailer_id) FILTER (WHERE customer_id IS NOT NULL)),
        IF(bool_or(customer_id IS NOT NULL AND retailer_id IS NULL), array(string(NULL)), array())
    )"""


def receipts_per_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct receipts per customer, sorted by count descending."""
    return _receipt_counts(spark, data_dir).orderBy(
        F.desc("count_of_receipts"), "customer_id"
    )


def customers_three_plus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return customers with at least three distinct receipts."""
    returning_customers = _receipt_counts(spark, data_dir).where(
        f"count_of_receipts >= {RETURNING_CUSTOMER_THRESHOLD}"
    )
    return returning_customers.select("customer_id").orderBy(
        F.desc_nulls_first("customer_id")
    )


def max_receipt_per_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's maximum receipt total, compared numerically rather than as text."""
    receipts = with_typed_amounts(TableFolder(spark, data_dir), "receipts")
    max_totals = aggregate(
        receipts, ["customer_id"], max_total_price="max(total_price)"
    )
    return max_totals.orderBy(F.desc_nulls_first("customer_id"))


def customer_retailers_table(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Return the dashboard table of retailers per customer, creating it if it does not exist."""
    receipts = read_table(spark, data_dir, "receipts")
    retailers = aggregate(receipts, ["customer_id"], retail_ids=RETAILER_LIST)
    return (warehouse or Warehouse(spark)).create_table_once(
        "customer_retailers", retailers
    )


def top_customers(spark: SparkSession, data_dir: str, places: int = 10) -> DataFrame:
    """Rank the top customers by receipt count, with their max total, retailer count and state."""
    tables = TableFolder(spark, data_dir)
    customer_stats = aggregate(
        distinct_receipts(tables).where("customer_id IS NOT NULL"),
        ["customer_id"],
        count_of_receipts="count(*)",
        max_total_price="max(total_price)",
        retailer_count="count(DISTINCT retailer_id)",
    )
    top_n = customer_stats.orderBy(F.desc("count_of_receipts"), "customer_id").limit(
        places
    )
    ranked = top_n.selectExpr(
        "posexplode(sort_array(collect_list(struct(-count_of_receipts, struct(*) AS customer))))"
    ).selectExpr("pos + 1 AS place", "col.customer.*")
    states = tables["customers"].selectExpr("id AS customer_id", "state")
    ranked_with_state = ranked.join(states, "customer_id", "left")
    return ranked_with_state.select(*ranked.columns, "state").orderBy("place")


def _receipt_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    receipts = read_table(spark, data_dir, "receipts")
    return aggregate(receipts, ["customer_id"], count_of_receipts="count(DISTINCT id)")
