"""Tests for the imputation rules (with hand-calculated results) and the receipt jobs' output tables."""

from decimal import Decimal

import pyarrow.parquet as pq
import pytest

from tests.support import (
    add_rows,
    assert_matches_sql,
    assert_same_rows,
    get_executed_plan,
)
from tillroll.plans.receipts import (
    averages,
    cleaning,
    questions,
    refresh,
)
from tillroll.sources.tables import TableFolder, read_table
from tillroll.sources.warehouse import AuditError


@pytest.fixture
def quirky_dir(data):
    """Write tables where product P belongs to two categories and receipt 4 has no items."""
    return add_rows(
        data,
        customers=[(1, "F")],
        productcategories=[(1, "Tea"), (2, "Herbs")],
        receipts=[
            (1, 1, "9", "1000"),
            (2, 1, "9", "5000"),
            (3, 1, "9", "(null)"),
            (4, 1, "9"),
        ],
        receiptitemdetails=[
            (1, 1, "P", None, "1"),
            (2, 2, "P", None, "2"),
            (3, 3, "P", None, "1"),
        ],
        receiptitems=[(1, "4", "1"), (2, "6", "3"), (3, "(null)", "51")],
    )


def test_prices_above_outlier_threshold_use_mode_and_prices_at_threshold_are_ignored(
    spark, data
):
    prices = ["2", "2.00", "11", "12", "500"]
    data_dir = add_rows(
        data,
        receipts=[(1, None, "9")],
        receiptitemdetails=[(n, 1, "P", None, "1") for n in range(5)],
        receiptitems=enumerate(prices),
    )
    assert (
        averages.imputed_retailer_upc(spark, data_dir).first().avg_price
        == (2 + 2 + 11 + 2) / 4
    )


def test_duplicates_are_weighted_without_join_explosion(spark, data):
    data_dir = add_rows(
        data,
        receipts=[(1,)] * 20_000,
        receiptitemdetails=[(1, 1)] * 30_000 + [(2, 1)] * 10_000,
        receiptitems=[(1, "1", "1"), (2, "5", "1")] * 20_000,
    )
    assert_same_rows(averages.imputed_gender(spark, data_dir), [(None, 2.0, 1.0)])


def test_aggregation_level_scans_only_required_tables_and_columns(spark, sample_dir):
    plan = get_executed_plan(averages.imputed_brand_category(spark, sample_dir))
    assert plan.count("FileScan") == 3
    assert not any(
        column in plan for column in ("created_at", "global_product_id", "customer_id")
    )


def test_query_results_are_sorted(spark, awkward_dir):
    counts = [
        n for _, n in questions.receipts_per_customer(spark, awkward_dir).collect()
    ]
    assert counts == sorted(counts, reverse=True)
    for query in (questions.customers_three_plus, questions.max_receipt_per_customer):
        first_id, *ids = [
            row.customer_id for row in query(spark, awkward_dir).collect()
        ]
        assert first_id is None and ids == sorted(ids, reverse=True)


def test_existing_dashboard_table_is_not_overwritten(spark, data, warehouse):
    data_dir = add_rows(
        data, receipts=[(1, 7, "3"), (2, 7, None), (3, 7, "11"), (4, None, "3")]
    )
    questions.customer_retailers_table(spark, data_dir, warehouse)
    add_rows(data, receipts=[(5, 8, "3")])
    result_df = questions.customer_retailers_table(spark, data_dir, warehouse)
    assert_same_rows(result_df, [(7, ["11", "3", None]), (None, [])])


def test_cleaning_publishes_both_tables_atomically(spark, data, warehouse):
    data_dir = add_rows(
        data, receipts=[(1, 7, "(null)", "$3")], receiptitems=[(5, "(null)", "2")]
    )
    clean_area = warehouse.area("clean")
    for _ in range(2):
        cleaning.clean_receipt_amounts(spark, data_dir, warehouse)
    add_rows(data, receipts=[(2,)], receiptitems=[(6,)])
    with pytest.raises(AuditError, match="receiptitems.price"):
        cleaning.publish_typed_tables(
            TableFolder(spark, data_dir), warehouse, {"price": 1}
        )

    assert_same_rows(clean_area.table("receipts"), [(1, 7, "(null)", None, None)])
    assert_same_rows(clean_area.table("receiptitems"), [(5, None, Decimal(2))])
    quarantine_df = spark.read.parquet(
        f"{clean_area.folder('tables').latest.path}/quarantine"
    )
    assert_same_rows(quarantine_df, [(1, "total_price", "$3", "receipts")])


def test_refresh_fallback_averages_is_idempotent(spark, awkward_dir, warehouse):
    refresh.refresh_fallback_averages(spark, awkward_dir, warehouse)
    rerun_df = refresh.refresh_fallback_averages(spark, awkward_dir, warehouse)
    assert_matches_sql(rerun_df, awkward_dir, "refresh_fallback_averages")
    assert len(warehouse.folder("fallback_sums").versions) == 2
