"""Data quality checks on the raw receipt tables, for issues that imputation would mask."""

from pyspark.sql import DataFrame, SparkSession

from tillroll.functions.values import NULL_MARKER, to_amount
from tillroll.operators.copies import deduplicate_with_counts
from tillroll.operators.frames import aggregate, derive, union_all
from tillroll.plans.receipts.lines import (
    distinct_details,
    distinct_items,
    distinct_receipts,
    item_join_partitions,
    join_receipts,
)
from tillroll.plans.receipts.rules import LEGACY_RULES, MEASURES, OutlierRules
from tillroll.sources.tables import TableFolder, Tables

# (child table, foreign key column, parent table, referenced column)
FOREIGN_KEYS = (
    ("receipts", "customer_id", "customers", "id"),
    ("receipts", "retailer_id", "retailers", "id"),
    ("receiptitemdetails", "receipt_id", "receipts", "id"),
    ("receiptitemdetails", "receipt_item_id", "receiptitems", "receipt_item_id"),
    ("receiptitemdetails", "brand_id", "brands", "id"),
    ("receiptitemdetails", "primary_category_id", "productcategories", "id"),
    ("receiptitemdetails", "secondary_category_id", "productcategories", "id"),
    ("receiptitemdetails", "tertiary_category_id", "productcategories", "id"),
    ("receiptitems", "receipt_item_id", "receiptitemdetails", "receipt_item_id"),
)


def receipt_total_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile receipt totals with their item sums to detect scan errors and partial scans."""
    tables = TableFolder(spark, data_dir)
    item_totals = aggregate(
        distinct_items(tables),
        ["receipt_id"],
        item_count="count(*)",
        priced_items="count(price, quantity)",
        items_total="sum(price * quantity)",
    )
    comparison = (
        distinct_receipts(tables)
        .join(item_totals, "receipt_id", "left")
        .selectExpr(
            "receipt_id",
            "total_price AS stated_total",
            "coalesce(item_count, 0) AS item_count",
            "coalesce(priced_items, 0) AS priced_items",
            "items_total",
            # Reserve one digit of precision so the subtraction does not reduce the scale.
            "total_price - CAST(items_total AS decimal(37,8)) AS gap",
        )
    )
    status_expr = """
        CASE WHEN stated_total IS NULL THEN 'no_total'
             WHEN item_count = 0 THEN 'no_items'
             WHEN priced_items < item_count THEN 'incomplete'
             WHEN abs(gap) < 0.01 THEN 'match'
             WHEN gap > 0 THEN 'over'
             ELSE 'under' END"""
    return derive(comparison, status=status_expr)


def receipt_reference_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count null, matched and orphaned rows for each foreign key in the receipt tables."""
    tables = TableFolder(spark, data_dir)
    return union_all(
        _audit_foreign_key(tables, *foreign_key) for foreign_key in FOREIGN_KEYS
    )


def sentinel_rates_by_retailer(
    spark: SparkSession, data_dir: str, rules: OutlierRules = LEGACY_RULES
) -> DataFrame:
    """Report null sentinels, other missing values and outliers per retailer and measure."""
    tables = TableFolder(spark, data_dir)
    parsed_items = tables["receiptitems"].withColumns(
        {f"{measure}_amount": to_amount(measure) for measure in MEASURES}
    )
    flag_exprs, count_exprs = [], {}
    for measure in MEASURES:
        flag_exprs.append(f"{measure} <=> '{NULL_MARKER}' AS {measure}_marked")
        flag_exprs.append(
            f"{measure}_amount > {rules.limit(measure)} AS {measure}_outlying"
        )
        count_exprs[measure] = f"""named_struct(
            'sentinels', count_if({measure}_marked),
            'other_missing', count(*) - count({measure}_outlying) - count_if({measure}_marked),
            'outliers', count_if({measure}_outlying))"""
    join_key = "receipt_item_id"
    num_partitions = item_join_partitions(tables)
    item_flags = deduplicate_with_counts(
        parsed_items.selectExpr(join_key, *flag_exprs), join_key, tasks=num_partitions
    )
    items = join_receipts(
        distinct_details(tables, num_partitions).join(item_flags, join_key, "left"),
        tables,
    )
    counts = (
        aggregate(items, ["retailer_id"], item_count="count(*)", **count_exprs)
        .unpivot(["retailer_id", "item_count"], list(MEASURES), "measure", "counts")
        .select("retailer_id", "measure", "item_count", "counts.*")
    )
    return derive(
        counts, share_to_impute="(sentinels + other_missing + outliers) / item_count"
    )


def upc_category_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find products with multiple categories at one retailer, which fan out report lines."""
    tables = TableFolder(spark, data_dir)
    details = distinct_details(tables).where(
        "upc IS NOT NULL AND primary_category_id IS NOT NULL"
    )
    items = join_receipts(details, tables).where("retailer_id IS NOT NULL")
    category_counts = aggregate(
        items, ["retailer_id", "upc", "primary_category_id"], items="count(*)"
    )
    products = aggregate(
        category_counts,
        ["retailer_id", "upc"],
        category_ids="sort_array(collect_list(primary_category_id))",
        item_count="sum(items)",
        main_category_id="min_by(primary_category_id, struct(-items, primary_category_id))",
        other_items="sum(items) - max(items)",
    )
    return products.where("other_items > 0")


def _audit_foreign_key(
    tables: Tables, table: str, column: str, parent_table: str, parent_column: str
) -> DataFrame:
    """Audit one foreign key, using a union and aggregation to avoid join skew on hot keys."""
    key_type = dict(tables[table].dtypes)[column]
    child_keys = tables[table].selectExpr(
        f"{column} AS key", "1L AS uses", "false AS known"
    )
    parent_keys = tables[parent_table].selectExpr(
        f"CAST({parent_column} AS {key_type})", "0L", "true"
    )
    key_counts = aggregate(
        child_keys.union(parent_keys), ["key"], uses="sum(uses)", known="bool_or(known)"
    )
    return key_counts.selectExpr(
        f"'{table}' AS table_name",
        f"'{column}' AS column_name",
        "coalesce(sum(uses) FILTER (WHERE key IS NULL), 0) AS null_rows",
        "coalesce(sum(uses) FILTER (WHERE known), 0) AS matched_rows",
        "coalesce(sum(uses) FILTER (WHERE key IS NOT NULL AND NOT known), 0) AS unmatched_rows",
        "count(key) FILTER (WHERE NOT known) AS unmatched_keys",
    )
