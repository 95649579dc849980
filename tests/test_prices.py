import random
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from decimal import Decimal
from statistics import median

import pytest

from tests.support import (
    add_rows,
    assert_same_rows,
    get_executed_plan,
    collect_rows,
    run_sql,
)
from tillroll.plain_sql import load_sql
from tillroll.plans.prices import estimates, learned, trimming


def write_price_tables(data, **category_prices):
    """Write the item tables with the given prices for each category."""
    items = [
        (category, price)
        for category, prices in category_prices.items()
        for price in prices
    ]
    return add_rows(
        data,
        receiptitemdetails=[
            (n, None, None, None, category) for n, (category, _) in enumerate(items)
        ],
        receiptitems=[(n, str(price)) for n, (_, price) in enumerate(items)],
    )


def prices_by_category(data_dir, collection_type):
    _, items = run_sql(data_dir, load_sql("categorized_items"))
    prices = defaultdict(list)
    for _, category, price, _ in collection_type(items):
        if price is not None:
            prices[category].append(price)
    return {category: sorted(values) for category, values in prices.items()}


@pytest.fixture
def crowded_dir(data):
    """Write more distinct prices than a sketch can hold, plus prices that exceed double precision."""
    rng = random.Random(0)
    skewed_prices = [
        rng.choice([7, *rng.sample(range(10**6), 60)]) for _ in range(40_000)
    ]
    large_prices = [
        "99999999999999.9999",
        "12345678901234.5678",
        "-12345678901234.5671",
    ]
    return write_price_tables(
        data, flat=range(40_000), spiked=skewed_prices, huge=large_prices
    )


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir"])
def test_approx_reach_is_within_five_percent(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    _, expected = run_sql(data_dir, load_sql("exact_retailer_reach"))
    actual = {
        row[0]: row[1:]
        for row in collect_rows(estimates.approx_retailer_reach(spark, data_dir))
    }
    assert actual == {row[0]: pytest.approx(row[1:], rel=0.05) for row in expected}


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir", "crowded_dir"])
def test_approx_quantiles_are_observed_prices_within_rank_tolerance(
    spark, request, tables
):
    data_dir = request.getfixturevalue(tables)
    category_prices = prices_by_category(data_dir, set)
    actual = collect_rows(estimates.approx_price_quantiles(spark, data_dir))
    assert len(actual) == len(category_prices) * len(estimates.PERCENTILES)
    for category, percentile, count, price in actual:
        prices = category_prices[category]
        min_rank = bisect_left(prices, price) + 1
        max_rank = bisect_right(prices, price)
        tolerance = count / 1000 + 1
        assert count == len(prices) and min_rank <= max_rank
        assert min_rank - tolerance <= count * percentile / 100 <= max_rank + tolerance


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir", "crowded_dir"])
def test_approx_mode_is_within_frequency_tolerance(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    category_prices = prices_by_category(data_dir, list)
    actual = collect_rows(estimates.approx_mode_price(spark, data_dir))
    assert len(actual) == len(category_prices)
    for category, count, price, estimated_frequency in actual:
        frequencies = Counter(category_prices[category])
        assert count == frequencies.total() and price in frequencies
        assert frequencies[price] >= max(frequencies.values()) - count / 200
        assert abs(estimated_frequency - frequencies[price]) <= count / 200


def test_trimming_is_exact_at_threshold_and_for_large_prices(spark, data):
    max_price = Decimal("99999999999999.9999")
    data_dir = write_price_tables(
        data,
        on_limit=["0.1", "0.3", *["0.2"] * 17],
        masked=[max_price, 500, *["1.5"] * 30],
        endless=[*[0] * 99, *(10**power for power in range(12))],
        single=[max_price],
    )
    assert_same_rows(
        trimming.trimmed_category_prices(spark, data_dir),
        [
            ("on_limit", 19, 0, 19, 0.2, Decimal("0.3")),
            ("masked", 32, 2, 30, 1.5, Decimal("1.5")),
            ("endless", 111, 10, 101, 11 / 101, Decimal(10)),
            ("single", 1, 0, 1, float(max_price), max_price),
        ],
    )


def test_learned_imputer_outperforms_category_median_baseline(spark, sample_dir):
    def median_absolute_error(rows):
        return median(
            abs(float(price) - predicted)
            for _, split, price, predicted in rows
            if split == "test"
        )

    _, baseline = run_sql(sample_dir, load_sql("category_median_guesses"))
    actual = collect_rows(learned.learned_price_imputer(spark, sample_dir))
    assert_same_rows([row[:3] for row in actual], [row[:3] for row in baseline])
    assert median_absolute_error(actual) <= 0.6 * median_absolute_error(baseline)


def test_predictions_depend_only_on_features_and_training_prices(
    cluster_like, tmp_path
):
    def predict(held_out_price):
        prices = [
            (n, held_out_price if n % 10 < 3 else str(n % 7 - 1)) for n in range(90)
        ]
        unseen_items = [(100,), (101, 5, "new")]
        data_dir = add_rows(
            tmp_path / held_out_price,
            receipts=[(0, None, "a"), (1, None, "b")],
            receiptitemdetails=[
                *((n, n % 2, str(n % 3)) for n in range(90)),
                *unseen_items,
            ],
            receiptitems=prices,
        )
        result_df = learned.learned_price_imputer(cluster_like, data_dir)
        return dict(
            collect_rows(result_df.select("receipt_item_id", "predicted_price"))
        )

    predictions = predict("1")
    assert predictions == predict("900")
    assert (
        predictions[0] == predictions[30] and predictions[100] == predictions[101] > 0
    )


def test_trimming_stops_at_last_iteration_that_removes_outliers(spark, data):
    data_dir = write_price_tables(data, calm=[1, 2, 3], spiked=[5] * 30 + [900])
    result_df = trimming.trimmed_category_prices(spark, data_dir)
    assert_same_rows(result_df.select("rounds", "kept_items"), [(0, 3), (1, 30)])
    assert get_executed_plan(result_df).count(
        "FileScan"
    ) == 2 and "Python" not in get_executed_plan(result_df)


def test_approx_reach_does_not_deduplicate_item_details(spark, sample_dir):
    plan = get_executed_plan(estimates.approx_retailer_reach(spark, sample_dir))
    assert "hashpartitioning(receipt_item_id" not in plan
