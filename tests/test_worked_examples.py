"""Test report jobs on small datasets against hand-computed expected results."""

import math
from decimal import Decimal

import pytest

from tests.support import add_rows, assert_same_rows, add_delivery
from tillroll.jobs import JOBS

SHOP_TABLES = {
    "customers": [(7, "F", None, "BA", "CO")],
    "retailers": [(1, "Grocer")],
    "brands": [(5, "Brand")],
    "productcategories": [(9, "Food"), (10, "Drink")],
    "receipts": [
        *[(1, 7, "1", "8", "2024-03-01 06:00:00")] * 2,
        (2, 7, "1", "20", "2024-03-01 08:00:00"),
        (3, 8, "01", "(null)"),
        (4, None, None, "5"),
    ],
    "receiptitemdetails": [
        (11, 1, "A", "5", "9"),
        (12, 1, "B", "5", "9"),
        (21, 2, "A", "5", "9"),
        (22, 2, "B", None, "10"),
        (31, 3, None, "6"),
        (91, 9),
    ],
    "receiptitems": [
        (11, "2", "1"),
        (12, "3", "2"),
        (21, "(null)", "3"),
        (22, "7", "1"),
        (31, "2000", "junk"),
        (99, "1", "1"),
    ],
}

SHOP_RESULTS = {
    "top_customers": [(1, 7, 2, Decimal(20), 1, "CO"), (2, 8, 1, None, 1, None)],
    "receipt_total_reconciliation": [
        (1, Decimal(8), 2, 2, Decimal(8), Decimal(0), "match"),
        (2, Decimal(20), 2, 1, Decimal(7), Decimal(13), "incomplete"),
        (3, None, 1, 0, None, None, "no_total"),
        (4, Decimal(5), 0, 0, None, None, "no_items"),
    ],
    "receipt_reference_audit": [
        ("receipts", "customer_id", 1, 3, 1, 1),
        ("receipts", "retailer_id", 1, 3, 1, 1),
        ("receiptitemdetails", "receipt_id", 0, 5, 1, 1),
        ("receiptitemdetails", "receipt_item_id", 0, 5, 1, 1),
        ("receiptitemdetails", "brand_id", 2, 3, 1, 1),
        ("receiptitemdetails", "primary_category_id", 2, 4, 0, 0),
        ("receiptitemdetails", "secondary_category_id", 6, 0, 0, 0),
        ("receiptitemdetails", "tertiary_category_id", 6, 0, 0, 0),
        ("receiptitems", "receipt_item_id", 0, 5, 1, 1),
    ],
    "sentinel_rates_by_retailer": [
        ("1", "price", 4, 1, 0, 0, 0.25),
        ("1", "quantity", 4, 0, 0, 0, 0.0),
        ("01", "price", 1, 0, 0, 1, 1.0),
        ("01", "quantity", 1, 0, 1, 0, 1.0),
    ],
    "upc_category_conflicts": [("1", "B", ["10", "9"], 2, "10", 1)],
    "imputation_level_usage": [
        ("price", "missing", "retailer_upc", 1, 1, 2.0),
        ("price", "outlier", "none", 1, 1, None),
        ("quantity", "missing", "none", 2, 2, None),
        ("price", "missing", "none", 1, 1, None),
    ],
    # The known prices are 2 and 3 in one category, and 7 in another.
    "imputation_backtest": [
        *((level, 2, 1.0, 1.0) for level in ("brand_category", "brand", "category")),
        *(
            (level, 3, (3 + 1.5 + 4.5) / 3, math.sqrt((9 + 2.25 + 20.25) / 3))
            for level in ("retailer", "demographic", "gender")
        ),
    ],
    "imputed_spend_by_segment": [
        ("2024-02", "Grocer", "F", 2, 1, 1, 8.0, 0.0),
        ("2024-03", "Grocer", "F", 2, 1, 1, 13.0, 6.0),
        (None, None, None, 1, 1, 1, 0.0, 0.0),
    ],
}

DROP_RESULTS = {
    "header_drift": [
        (2, 1, "acme", "t.csv", [], []),
        (3, 2, "acme", "t.csv", ["c"], ["b"]),
    ],
    "cross_file_dedup": [
        ("acme", 1, 2, ["a", "b"], ["1", "x"], 3, 2),
        ("acme", 2, 3, ["a"], ["(null)"], 1, 1),
        ("acme", 3, 2, ["A"], ["2"], 1, 1),
    ],
    "column_profile": [
        ("t", "a", 5, 0, 1, 3, 0, 6, "1"),
        ("t", "b", 4, 1, 0, 1, 0, 1, "x"),
        ("t", "c", 1, 1, 0, 0, 0, None, None),
    ],
}


@pytest.mark.parametrize("name", SHOP_RESULTS)
def test_receipt_reports_match_expected_rows(spark, data, name):
    assert_same_rows(
        JOBS[name](spark, add_rows(data, **SHOP_TABLES)), SHOP_RESULTS[name]
    )


@pytest.mark.parametrize("name", DROP_RESULTS)
def test_drop_reports_handle_redelivered_file(spark, data, name):
    add_delivery(data, 1, "t.csv", ["a,b", "1,x", "1,x", "1,x,too wide"])
    add_delivery(data, 2, "t.csv", ["b,a", "x,1", ",(null)"])
    data_dir = add_delivery(data, 3, "t.csv", ["A,c", "2"])
    assert_same_rows(JOBS[name](spark, data_dir), DROP_RESULTS[name])


def test_knn_predicts_majority_class_for_large_k(spark, data):
    samples = {
        0: ("old", 1),
        1: ("new", 9),
        3: ("old", 0),
        4: ("new", 10),
        5: ("new", 11),
    }
    data_dir = add_rows(
        data, specimens=[(n, *row, 1, 1, 1) for n, row in samples.items()]
    )
    assert_same_rows(
        JOBS["knn_confusion"](spark, data_dir),
        [(1, era, era, 1, 1.0, 1.0) for era in ("old", "new")]
        + [(k, era, "new", 1, 1.0, 0.5) for era in ("old", "new") for k in (23, 90)],
    )


def test_feature_screen_evaluates_on_holdout_set(spark, data):
    # The training rows fit 2 * age + 1 exactly; both test rows have an absolute error of 1.
    samples = {3: (1, 3), 4: (2, 5), 0: (3, 8), 1: (6, 12)}
    patients = [(n, age, *[None] * 9, outcome) for n, (age, outcome) in samples.items()]
    scores = JOBS["linreg_feature_screen"](spark, add_rows(data, patients=patients))
    assert_same_rows(
        scores.where("feature IN ('age', 'bmi')"),
        [("age", 2, 2, 2.0, 1.0, 1.0, 0.75), ("bmi", 0, 0, None, None, None, None)],
    )


def test_retailer_price_index_reflects_relative_prices(spark, data):
    data_dir = add_rows(
        data,
        receipts=[(1, None, "cheap"), (2, None, "dear")],
        receiptitemdetails=[
            (1, 1, "A"),
            (2, 1, "B"),
            (3, 2, "A"),
            (4, 2, "B"),
            (5, 2, "B"),
        ],
        receiptitems=[(1, "1"), (2, "10"), (3, "3"), (4, "30"), (5, "100")],
    )
    price_index = JOBS["retailer_price_index"](spark, data_dir)
    assert_same_rows(price_index, [("cheap", 2, 2, 0.5), ("dear", 2, 2, 1.5)])
