"""Scalability tests covering shuffles, materialized data and per-task data volume."""

import re
from xml.etree import ElementPath

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from tests.support import (
    add_rows,
    assert_matches_sql,
    assert_same_rows,
    get_executed_plan,
    collect_rows,
)
from tests.workbooks import build_single_sheet_workbook, build_text_cells
from tillroll.jobs import JOBS
from tillroll.operators import copies, joins, neighbours
from tillroll.sources.xlsx import parse_workbook


@pytest.fixture
def shop_dir(data):
    """Write a receipt with no total and 40 items, including one null price and one high outlier."""
    return add_rows(
        data,
        brands=[(1, "Acme")],
        receipts=[(1, None, "9")],
        receiptitemdetails=[(n, 1, f"P{n % 4}", "1", str(n % 8)) for n in range(40)],
        receiptitems=[
            (0, None, "1"),
            (1, "100", "1"),
            *[(n, "2", "1") for n in range(2, 40)],
        ],
    )


def write_skewed_receipts(data, hot_receipt_size):
    """Write 4,000 receipts and 4,000 items, with ``hot_receipt_size`` items on a single receipt.

    Every other receipt has a null customer ID, and one receipt and one item are duplicated.
    """
    ids = [1, *range(4000)]
    return add_rows(
        data,
        customers=[
            (n, "FM"[n % 3 % 2], None, "college", f"S{n % 5}") for n in range(3000)
        ],
        receipts=[(n, n if n % 2 else None, str(n % 7)) for n in ids],
        receiptitemdetails=[(n, 1 if n < hot_receipt_size else n) for n in ids],
        receiptitems=[(n, str(n % 11), str(n % 3)) for n in ids],
    )


def get_shuffle_task_counts(df, key):
    """Return the partition count of each shuffle on ``key``, including salted shuffles."""
    shuffle_pattern = rf"Exchange hashpartitioning\({key}#\w+, (?:_salt#\d+, )?(\d+)\)"
    return list(map(int, re.findall(shuffle_pattern, get_executed_plan(df))))


@pytest.fixture
def stored(monkeypatch):
    """Return a function that reads every Parquet dataset written so far that has a given column."""
    original_write = DataFrameWriter.parquet
    writes = []

    def spy_write(writer, path):
        original_write(writer, path)
        writes.append((writer._df, path))

    monkeypatch.setattr(DataFrameWriter, "parquet", spy_write)
    return lambda column: [
        df.sparkSession.read.parquet(path)
        for df, path in writes
        if column in df.columns
    ]


def test_repartition_by_key_preaggregates_only_hot_keys(cluster_like):
    df = cluster_like.range(60_000).selectExpr(
        "IF(id < 4, id DIV 2, NULL) AS key", "2L AS n"
    )
    hot_keys = joins.KeySample(df, [["key"]]).hot_keys(["key"])
    repartitioned_df = copies.repartition_by_key(df, ["key"], "n", 5, hot_keys)
    assert_same_rows(
        repartitioned_df, [(0, 2), (0, 2), (1, 2), (1, 2), (None, 2 * 59_996)]
    )
    assert (
        repartitioned_df.select("key", F.spark_partition_id()).distinct().count() == 3
    )


def test_stream_imputation_prunes_columns_before_materializing(spark, shop_dir, stored):
    name = "stream_impute_items"
    assert_matches_sql(JOBS[name](spark, shop_dir), shop_dir, name)
    (line_items_df,) = stored("item_copies")
    assert not {"total_price", "created_at", "tertiary_category_id"} & set(
        line_items_df.columns
    )


@pytest.mark.parametrize(
    "name",
    [
        "receipt_total_reconciliation",
        "imputed_demographic",
        "imputed_gender",
        "imputed_retailer",
        "sentinel_rates_by_retailer",
        "approx_mode_price",
    ],
)
def test_shuffle_partitions_scale_with_item_count(
    cluster_like, shop_dir, monkeypatch, name
):
    monkeypatch.setattr(joins, "ROWS_PER_TASK", 5)
    result_df = JOBS[name](cluster_like, shop_dir)
    shuffle_pattern = r"Exchange hashpartitioning\(receipt_item_id#\w+, (\d+)\).*\n(.*)"
    shuffles = re.findall(shuffle_pattern, get_executed_plan(result_df))
    assert len(shuffles) == 2
    assert all(
        int(tasks) >= 40 / 5 and "Aggregate" not in child_node
        for tasks, child_node in shuffles
    )
    assert_same_rows(
        result_df, collect_rows(JOBS[name](cluster_like.newSession(), shop_dir))
    )


@pytest.mark.parametrize(
    ("how", "tasks"), [("inner", []), ("left", []), ("full", [20, 20])]
)
def test_small_table_is_shuffled_only_for_full_join(spark, how, tasks):
    df = spark.range(10**9).selectExpr("id", "id % 100 AS key")
    lookup_df = spark.range(100).selectExpr("id AS key")
    joined_df = joins.salted_join(
        df, lookup_df, ["key"], joins.HotKeys(), ["id"], how, 20
    )
    assert get_shuffle_task_counts(joined_df, "key") == tasks


def test_xpath_search_count_is_independent_of_cell_count(monkeypatch):
    original_iterfind = ElementPath.iterfind
    call_counts = []

    def spy_iterfind(*args):
        call_counts[-1] += 1
        return original_iterfind(*args)

    monkeypatch.setattr(ElementPath, "iterfind", spy_iterfind)
    for num_rows in (1, 50):
        call_counts.append(0)
        entries = parse_workbook(
            build_single_sheet_workbook(
                [build_text_cells("a") + "<c><v>1.50</v></c>"] * num_rows
            )
        )
        assert [entry.text for entry in entries if entry.kind == "cell"] == [
            "a",
            "1.5",
        ] * num_rows
    assert call_counts[0] == call_counts[1]


def test_high_dimensional_points_are_replicated_per_core_not_per_shuffle_partition(
    spark, monkeypatch
):
    session = spark.newSession()
    cores = spark.sparkContext.defaultParallelism
    session.conf.set("spark.sql.shuffle.partitions", 50 * cores)
    df = session.range(100 * cores).selectExpr(
        "id",
        "array_repeat(double(id), 20) AS vector",
        "0 AS label",
        "int(id % 2) AS fold",
    )
    original_visit = neighbours._PartitionedPoints.visit
    slice_rows = []

    def spy_visit(points, *args):
        slice_rows.append(points.slice_rows)
        return original_visit(points, *args)

    monkeypatch.setattr(neighbours._PartitionedPoints, "visit", spy_visit)
    neighbours.nearest_neighbours(
        df, df, 1, 20, limits=neighbours.BlockLimits(min_cell_rows=1)
    )
    assert slice_rows == [50]


def test_spend_by_segment_prunes_columns_before_materializing(spark, shop_dir, stored):
    name = "imputed_spend_by_segment"
    assert_matches_sql(JOBS[name](spark, shop_dir), shop_dir, name)
    (line_items_df,) = stored("item_copies")
    assert not {"birth_date", "total_price", "tertiary_category_id"} & set(
        line_items_df.columns
    )
