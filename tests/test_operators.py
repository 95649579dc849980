import itertools
import random

import pytest
from pyspark.sql import functions as F

from tests.support import (
    assert_same_rows,
    jobs_started,
    get_executed_plan,
    collect_rows,
)
from tillroll.operators import copies, joins, ordering
from tillroll.operators.frames import collect_at_most, local_frame
from tillroll.scratch import materialize


def largest_partition_share(df):
    sizes = [size for _, size in df.groupBy(F.spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


@pytest.fixture
def skewed(cluster_like):
    """Return a skewed DataFrame where 70% of rows share one key and 20% have a null key."""
    key_expr = "CASE WHEN id % 10 < 7 THEN 7 WHEN id % 10 = 9 THEN id END AS key"
    return cluster_like.range(60_000).selectExpr("id", key_expr)


@pytest.mark.parametrize("how", ["inner", "left", "full", "left_semi"])
def test_salted_join_matches_unsalted_join(skewed, how):
    lookup_df = skewed.sparkSession.range(-1, 100).selectExpr(
        "nullif(id, -1) AS key", "id AS value"
    )
    hot_keys = joins.KeySample(skewed, [["key"]]).hot_keys(["key"])
    assert len(hot_keys.hashes) == 2 and hot_keys.slices > 1
    joined_df = joins.salted_join(skewed, lookup_df, ["key"], hot_keys, ["id"], how)
    assert_same_rows(joined_df, collect_rows(skewed.join(lookup_df, "key", how)))


def test_lookup_join_salts_hot_keys_when_it_cannot_broadcast(skewed):
    lookup_df = skewed.sparkSession.range(100).selectExpr("id AS key", "id AS value")
    joined_df = joins.lookup_join(skewed, lookup_df, ["key"], spread_by=["id"])
    assert "Broadcast" not in get_executed_plan(joined_df)
    assert largest_partition_share(joined_df) < 0.5
    assert largest_partition_share(skewed.join(lookup_df, "key", "left")) > 0.7


def test_lookup_join_broadcasts_only_small_tables(spark):
    df = spark.range(10**9).selectExpr("id", "id AS key")

    def get_join_plan(lookup_size):
        lookup_df = spark.range(lookup_size).selectExpr("id AS key")
        joined_df = joins.lookup_join(
            df, lookup_df, ["key"], spread_by=["id"], key_source=df.limit(9)
        )
        return get_executed_plan(joined_df)

    assert "BroadcastHashJoin" in get_join_plan(100)
    assert "Broadcast" not in get_join_plan(10**9)


def test_table_with_large_uncompressed_size_is_not_broadcast(spark, monkeypatch):
    monkeypatch.setattr(joins, "MAX_UNPACKED_BYTES", 1 << 20)
    lookup_df = materialize(
        spark.range(2000).selectExpr("id", "array_repeat('column', 200) AS header")
    )
    joined_df = joins.lookup_join(
        spark.range(10**7), lookup_df, ["id"], spread_by=["id"]
    )
    assert "Broadcast" not in get_executed_plan(joined_df)


def test_deduplicate_and_expand_round_trip(spark):
    rows = [(1, None)] * 2501 + [(2, "b")] * 1000 + [(3, "c")]
    deduped_df = copies.deduplicate_with_counts(
        local_frame(spark, rows, "id int, value string"), "id"
    )
    assert_same_rows(deduped_df, [(1, None, 2501), (2, "b", 1000), (3, "c", 1)])
    expanded_df = copies.expand_duplicates(deduped_df, spread=False)
    assert_same_rows(expanded_df.distinct().drop("copy_no"), rows)


def test_hot_keys_are_detected_and_duplicates_expand_across_partitions(spark, skewed):
    sample = joins.KeySample(skewed, [["key"], ["id"]])
    assert sample.hot_keys(["key"]).hashes
    with jobs_started(spark) as jobs:
        assert not sample.hot_keys(["id"]).hashes
    assert not jobs
    hot_key_df = local_frame(spark, [(1, 80_000)], "id int, copies bigint")
    assert (
        largest_partition_share(copies.expand_duplicates(hot_key_df, spread=True)) < 0.2
    )


def test_removes_duplicates_within_batches(spark):
    deduped_df = copies.deduplicate_within_batches(
        spark.range(30_000).selectExpr("id % 2 AS key"), "key"
    )
    assert deduped_df.count() < 300
    assert_same_rows(deduped_df.distinct(), [(0,), (1,)])


@pytest.mark.parametrize(
    "keys", [[], [5], [3, *range(9000, 9400)], [-(2**63), -1, 2**63 - 1]]
)
def test_key_range_pruning_keeps_matching_keys_and_drops_out_of_range_rows(spark, keys):
    keys_df = local_frame(spark, zip(keys), "id bigint")
    pruned_df = joins.prune_by_key_ranges(
        spark.range(10_000).union(keys_df).distinct(), keys_df, "id"
    )
    assert_same_rows(pruned_df, zip(keys))


def test_window_operators_are_correct_across_range_partitions(cluster_like):
    rng = random.Random(3)
    keys = [None, "a", *["hot"] * 9, "z"]
    rows = [(rng.choice(keys), position, rng.randrange(9)) for position in range(400)]
    df = local_frame(
        cluster_like, rng.sample(rows, len(rows)), "key string, at int, n int"
    )
    expected_sums, expected_lags = [], []
    for key in {row[0] for row in rows}:
        group = [row for row in rows if row[0] == key]
        amounts = [row[2] for row in group]
        expected_sums += [
            (*row, n) for row, n in zip(group, itertools.accumulate(amounts, initial=0))
        ]
        expected_lags += [(*row, n) for row, n in zip(group, [None, *amounts])]

    assert_same_rows(
        ordering.with_preceding_sum(df, ["key"], ["at"], "n", "total"), expected_sums
    )
    assert_same_rows(
        ordering.with_lag(df, ["key"], ["at"], {"n": "before"}), expected_lags
    )
    assert (
        ordering.with_row_index(df, [], ["at"], "place").where("place != at").isEmpty()
    )


def test_collect_at_most_raises_instead_of_truncating(spark):
    assert len(collect_at_most(spark.range(3), 3, "rows")) == 3
    with pytest.raises(ValueError, match="More than 3 rows"):
        collect_at_most(spark.range(4), 3, "rows")
