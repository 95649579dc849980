"""Join the receipt tables into line items.

The three large tables contain duplicates that would cause join fan-out. Receipts and items are
deduplicated first, and ``copies`` holds the number of rows a naive join would have produced.
"""

from collections.abc import Collection, Sequence
from functools import lru_cache

from pyspark.sql import Column, DataFrame, SparkSession

from tillroll.functions.values import to_date, to_time
from tillroll.operators.copies import deduplicate_with_counts, expand_duplicates
from tillroll.operators.frames import derive
from tillroll.operators.joins import (
    KeySample,
    fits_broadcast,
    lookup_join,
    salted_join,
    estimate_task_count,
)
from tillroll.plans.receipts.cleaning import ROW_IDS, with_typed_amounts
from tillroll.sources.tables import TableFolder, Tables

LINE_KEY = ("receipt_id", "receipt_item_id")
CUSTOMER_COLUMNS = ("known_customer_id", "gender", "birth_date", "education", "state")
RETAILER_COLUMNS = ("known_retailer_id", "retailer_type")

# Output name column -> (string join key, lookup table).
_NAME_LOOKUPS = {
    "brand_name": ("brand_id", "brands"),
    "primary_category": ("primary_category_id", "productcategories"),
    "secondary_category": ("secondary_category_id", "productcategories"),
    "tertiary_category": ("tertiary_category_id", "productcategories"),
}
_JOIN_KEYS = {
    "id",
    "customer_id",
    "retailer_id",
    *LINE_KEY,
    *(key for key, _ in _NAME_LOOKUPS.values()),
}


def distinct_receipts(tables: Tables, num_partitions: int | None = None) -> DataFrame:
    """Return typed, deduplicated receipts with the source row count in ``receipt_copies``."""
    source = tables["receipts"]
    typed = with_typed_amounts(tables, "receipts").withColumn(
        "created_at", to_time("created_at")
    )
    num_partitions = num_partitions or estimate_task_count(source)
    receipts = deduplicate_with_counts(
        typed, "id", "receipt_copies", num_partitions, _key_sample(source)
    )
    return receipts.withColumnRenamed("id", "receipt_id")


def distinct_details(tables: Tables, num_partitions: int | None = None) -> DataFrame:
    """Return deduplicated item details with the source row count in ``detail_copies``."""
    source = tables["receiptitemdetails"]
    details = source.withColumnRenamed("global_product_id", "upc")
    num_partitions = num_partitions or estimate_task_count(source)
    return deduplicate_with_counts(
        details, "receipt_item_id", "detail_copies", num_partitions, _key_sample(source)
    )


def item_join_partitions(tables: Tables) -> int | None:
    """Estimate the partition count for joining item details to their amounts."""
    return estimate_task_count(tables["receiptitemdetails"], tables["receiptitems"])


def distinct_items(tables: Tables, how: str = "left") -> DataFrame:
    """Return deduplicated item details with price, quantity and ``item_copies``.

    An ``inner`` join drops items that have no amounts row.
    """
    num_partitions = item_join_partitions(tables)
    amounts = deduplicate_with_counts(
        with_typed_amounts(tables, "receiptitems"),
        "receipt_item_id",
        "amount_copies",
        num_partitions,
    )
    items = distinct_details(tables, num_partitions).join(
        amounts, "receipt_item_id", how
    )
    items_with_counts = derive(
        items, item_copies="detail_copies * coalesce(amount_copies, 1)"
    )
    return items_with_counts.drop("detail_copies", "amount_copies")


def categorized_items(tables: Tables) -> DataFrame:
    """Return items that have a primary category and an amounts row."""
    details = tables["receiptitemdetails"].where("primary_category_id IS NOT NULL")
    return distinct_items(
        {"receiptitemdetails": details, "receiptitems": tables["receiptitems"]}, "inner"
    )


def join_receipts(
    items: DataFrame,
    tables: Tables,
    how: str = "inner",
    attributes: Collection[str] = (),
) -> DataFrame:
    """Join items to their receipts and look up the requested customer and retailer attributes.

    Attributes are joined at receipt grain, before the item join increases the row count.
    """
    # Both sides of the join share a partition count, so it must be large enough for either.
    num_partitions = estimate_task_count(
        tables["receipts"], tables["receiptitemdetails"]
    )
    receipts = distinct_receipts(tables, num_partitions)
    join_options = {
        "spread_by": ["receipt_id"],
        "key_source": _key_sample(tables["receipts"]),
    }
    if any(name in attributes for name in CUSTOMER_COLUMNS):
        receipts = lookup_join(
            receipts,
            _customer_lookup(tables),
            ["customer_id"],
            tasks=num_partitions,
            **join_options,
        )
    if any(name in attributes for name in RETAILER_COLUMNS):
        receipts = lookup_join(
            receipts,
            _retailer_lookup(tables),
            ["retailer_id"],
            tasks=num_partitions,
            **join_options,
        )
    hot_keys = _key_sample(tables["receiptitemdetails"]).hot_keys(["receipt_id"])
    return salted_join(
        items,
        receipts,
        ["receipt_id"],
        hot_keys,
        ["receipt_item_id"],
        how,
        num_partitions,
    )


def all_lines(tables: Tables) -> DataFrame:
    """Full outer join items and receipts. ``copies`` is null for items without a receipt."""
    lines = join_receipts(
        distinct_items(tables), tables, "full", CUSTOMER_COLUMNS + RETAILER_COLUMNS
    )
    return derive(lines, copies="receipt_copies * coalesce(item_copies, 1)")


def matched_lines(tables: Tables, attributes: Collection[str] = ()) -> DataFrame:
    """Return items that have both a receipt and an amounts row, with ``copies``."""
    lines = join_receipts(distinct_items(tables, "inner"), tables, "inner", attributes)
    return derive(lines, copies="receipt_copies * item_copies")


def build_name_lookup(tables: Tables, name_column: str) -> DataFrame:
    """Build a brand or category name lookup, keyed by the string ID used in item details."""
    join_key, table = _NAME_LOOKUPS[name_column]
    return tables[table].selectExpr(
        f"CAST(id AS string) AS {join_key}", f"name AS {name_column}"
    )


def expand_lines_with_names(
    lines: DataFrame, tables: Tables, order_by: Sequence[Column | str] = ()
) -> DataFrame:
    """Expand each line that has a receipt into ``copies`` rows and add brand and category names.

    ``order_by`` may reference ``copy_no``. If all name lookups can be broadcast, they are
    joined after the shuffle for the sort.
    """
    hot_key_hashes = (
        _key_sample(tables[name]).hot_keys([key]).hashes
        for name, key in ROW_IDS.items()
    )
    expanded = expand_duplicates(
        lines.where("copies IS NOT NULL"), spread=any(hot_key_hashes)
    )
    if order_by and all(
        fits_broadcast(build_name_lookup(tables, name)) for name in _NAME_LOOKUPS
    ):
        expanded = expanded.repartitionByRange(*order_by)
    for name, (join_key, _) in _NAME_LOOKUPS.items():
        expanded = lookup_join(
            expanded,
            build_name_lookup(tables, name),
            [join_key],
            spread_by=[*LINE_KEY, "copy_no"],
            key_source=_key_sample(tables["receiptitemdetails"]),
        )
    return expanded.orderBy(*order_by) if order_by else expanded


def receipt_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return typed line items enriched with customer, retailer, brand and category attributes.

    Duplicate source rows fan out as in a naive join. A receipt without items keeps one line.
    """
    tables = TableFolder(spark, data_dir)
    return expand_lines_with_names(all_lines(tables), tables).select(
        "receipt_id",
        "customer_id",
        "gender",
        "birth_date",
        "education",
        "state",
        "retailer_id",
        "retailer_type",
        "total_price",
        "created_at",
        "receipt_item_id",
        "upc",
        "brand_id",
        "brand_name",
        "primary_category_id",
        "primary_category",
        "secondary_category",
        "tertiary_category",
        "price",
        "quantity",
    )


@lru_cache(maxsize=16)
def _key_sample(table: DataFrame) -> KeySample:
    """Return a join key sample, cached per DataFrame for reuse across joins."""
    return KeySample(table, [[name] for name in table.columns if name in _JOIN_KEYS])


def _customer_lookup(tables: Tables) -> DataFrame:
    customers = tables["customers"].withColumn("birth_date", to_date("birth_date"))
    return derive(customers, known_customer_id="id").withColumnRenamed(
        "id", "customer_id"
    )


def _retailer_lookup(tables: Tables) -> DataFrame:
    return tables["retailers"].selectExpr(
        "CAST(id AS string) AS retailer_id", "id AS known_retailer_id", "retailer_type"
    )
