"""Ordered window functions for groups too large for one task.

Rows are range-partitioned by (group, order). The window runs within each partition and is then
combined with a carry value from the preceding ones. Only the first group in a partition can have
a carry, so the carry table has fewer rows than there are partitions and is safe to broadcast.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.scratch import materialize

_RANGE_KEYS = ["_group", "_range"]


def with_preceding_sum(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    value: Column | str,
    name: str,
) -> DataFrame:
    """Add the sum of ``value`` over the preceding rows in each group, or 0 for the first row."""
    carry_df, local_sum = _preceding_aggregate(df, keys, order_by, F.sum, value)
    total = F.coalesce("_carry", F.lit(0)) + F.coalesce(local_sum, F.lit(0))
    return carry_df.select(*df.columns, total.alias(name))


def with_preceding_max(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    value: Column | str,
    name: str,
) -> DataFrame:
    """Add the maximum non-null ``value`` over the preceding rows in each group, or null if none."""
    carry_df, local_max = _preceding_aggregate(df, keys, order_by, F.max, value)
    return carry_df.select(*df.columns, F.greatest("_carry", local_max).alias(name))


def with_row_index(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], name: str
) -> DataFrame:
    """Add a zero-based row index per group. ``order_by`` must be unique within a group."""
    return with_preceding_sum(df, keys, order_by, F.lit(1), name)


def with_lag(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    columns: Mapping[str, str],
) -> DataFrame:
    """Add the previous row's ``columns`` under their mapped names, or null for the first row."""
    payload = F.struct(*columns)
    carry_window = Window.partitionBy("_group").orderBy("_range")
    local_window = Window.partitionBy(*_RANGE_KEYS).orderBy(*order_by)
    last_payload = F.max_by(payload, F.struct(*order_by))
    carry_df = _with_carry(
        df, keys, order_by, last_payload, F.lag("_summary").over(carry_window)
    )
    lagged = carry_df.withColumn(
        "_previous", F.coalesce(F.lag(payload).over(local_window), "_carry")
    )
    lag_exprs = [
        f"_previous.{source} AS {target}" for source, target in columns.items()
    ]
    return lagged.selectExpr(*df.columns, *lag_exprs)


def _preceding_aggregate(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    agg_fn: Callable[[Column | str], Column],
    value: Column | str,
) -> tuple[DataFrame, Column]:
    """Return ``df`` with the ``_carry`` from preceding ranges, and the within-range aggregate."""
    preceding = (Window.unboundedPreceding, -1)
    carry_window = (
        Window.partitionBy("_group").orderBy("_range").rowsBetween(*preceding)
    )
    local_window = (
        Window.partitionBy(*_RANGE_KEYS).orderBy(*order_by).rowsBetween(*preceding)
    )
    carry_df = _with_carry(
        df, keys, order_by, agg_fn(value), agg_fn("_summary").over(carry_window)
    )
    return carry_df, agg_fn(value).over(local_window)


def _with_carry(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    summary: Column,
    carry: Column,
) -> DataFrame:
    # Materialize so that the aggregation and the join below see the same range boundaries.
    partitioned = materialize(
        df.repartitionByRange(*keys, *order_by).withColumns(
            {
                "_group": F.struct(F.lit(0).alias("_all"), *keys),
                "_range": F.spark_partition_id(),
            }
        )
    )
    summaries = partitioned.groupBy(*_RANGE_KEYS).agg(summary.alias("_summary"))
    carries = summaries.select(*_RANGE_KEYS, carry.alias("_carry")).where(
        "_carry IS NOT NULL"
    )
    return partitioned.join(F.broadcast(carries), _RANGE_KEYS, "left")
