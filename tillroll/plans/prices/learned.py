"""A price model trained on receipt items, as an alternative to the fixed hierarchy of averages.

Price is modelled as a product's base price times a retailer markup. Both are medians, which are
robust to misread prices. Log prices are binned, so each median is deterministic and computed
from a histogram of bounded size.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tillroll.functions.values import NULL_MARKER
from tillroll.operators.frames import aggregate, derive
from tillroll.operators.joins import lookup_join, materialize_for_stats
from tillroll.operators.splitting import holdout_condition
from tillroll.plans.receipts.lines import distinct_items, join_receipts
from tillroll.plans.receipts.rules import LEGACY_RULES, OutlierRules
from tillroll.scratch import materialize, materialize_partitioned
from tillroll.sources.tables import TableFolder

# Fallback order: an item uses the median price of the first of its groups seen in training.
PRODUCT_GROUPS = {
    "product": ("upc",),
    "brand_line": ("brand_id", "tertiary_category_id"),
    "tertiary": ("tertiary_category_id",),
    "secondary": ("secondary_category_id",),
    "primary": ("primary_category_id",),
    "brand": ("brand_id",),
    "overall": (),
}
FEATURES = (
    *dict.fromkeys(key for keys in PRODUCT_GROUPS.values() for key in keys),
    "retailer_id",
)

# Each log-price bin (step) spans 0.1% of the price.
STEPS_PER_LOG_UNIT = 1000
MIN_PRICE = 0.01
# A product needs at least MIN_PRODUCT_ITEMS items to be informative about markups. Small-sample
# markups are shrunk towards zero by a prior of MARKUP_PRIOR_ITEMS items with no markup.
MIN_PRODUCT_ITEMS = 3
MARKUP_PRIOR_ITEMS = 2

_ITEM_KEY = ["receipt_item_id"]


@dataclass(frozen=True)
class PriceModel:
    """A ``markup`` per retailer and a median log-price ``step`` per group at each grouping level."""

    markups: DataFrame
    typical: dict[str, DataFrame]

    @classmethod
    def fit(cls, items: DataFrame) -> "PriceModel":
        """Fit on materialized items with ``receipt_item_id``, ``price`` and the feature columns."""
        binned = derive(
            items,
            step=f"int(round(ln(greatest(price, {MIN_PRICE})) * {STEPS_PER_LOG_UNIT}))",
        )
        markups = materialize(_retailer_markups(binned))
        normalized = derive(_with_markup(binned, markups), step="step - markup")
        stack_args = ", ".join(
            f"'{name}', {_group_key(keys)}" for name, keys in PRODUCT_GROUPS.items()
        )
        unpivoted = normalized.selectExpr(
            "step", f"stack({len(PRODUCT_GROUPS)}, {stack_args}) AS (kind, group_key)"
        )
        medians = _median_steps(
            unpivoted.where("group_key IS NOT NULL"), ["kind", "group_key"]
        )
        return cls(
            markups,
            materialize_partitioned(medians.drop("items"), "kind", PRODUCT_GROUPS),
        )

    def predict(self, items: DataFrame) -> DataFrame:
        """Add ``predicted_price``, which is null only if the training set was empty."""
        group_keys = {
            f"{name}_key": _group_key(keys) for name, keys in PRODUCT_GROUPS.items()
        }
        keyed = derive(items, **group_keys)
        joined = _with_markup(keyed, self.markups)
        for name, medians in self.typical.items():
            lookup = medians.selectExpr(
                f"group_key AS {name}_key", f"step AS {name}_step"
            )
            joined = lookup_join(
                joined, lookup, [f"{name}_key"], spread_by=_ITEM_KEY, key_source=keyed
            )
        step_expr = (
            f"coalesce({', '.join(f'{name}_step' for name in self.typical)}) + markup"
        )
        return joined.selectExpr(
            *items.columns,
            f"exp(({step_expr}) / {STEPS_PER_LOG_UNIT}) AS predicted_price",
        )


def learned_price_imputer(
    spark: SparkSession, data_dir: str, rules: OutlierRules = LEGACY_RULES
) -> DataFrame:
    """Train on valid non-holdout prices, then predict holdout, missing and outlier prices."""
    tables = TableFolder(spark, data_dir)
    is_valid_price = f"price <= {rules.price_limit}"
    role_expr = f"""
        CASE WHEN {is_valid_price} AND {holdout_condition("receipt_item_id")} THEN 'test'
             WHEN {is_valid_price} THEN 'train'
             ELSE 'fill' END AS item_role"""
    items = join_receipts(distinct_items(tables), tables, "left").selectExpr(
        *_ITEM_KEY,
        *[
            f"nullif(nullif({name}, ''), '{NULL_MARKER}') AS {name}"
            for name in FEATURES
        ],
        f"IF({is_valid_price}, price, NULL) AS price",
        role_expr,
    )
    materialized = materialize(items)
    model = PriceModel.fit(materialized.where("item_role = 'train'"))
    return model.predict(materialized.where("item_role != 'train'")).selectExpr(
        *_ITEM_KEY, "item_role", "price AS actual_price", "predicted_price"
    )


def _retailer_markups(items: DataFrame) -> DataFrame:
    """Estimate each retailer's markup from its median offset, in steps, from product medians."""
    product_medians = _median_steps(items.where("upc IS NOT NULL"), ["upc"])
    baselines = product_medians.where(f"items >= {MIN_PRODUCT_ITEMS}").selectExpr(
        "upc", "step AS usual"
    )
    joined = lookup_join(
        items,
        materialize_for_stats(baselines),
        ["upc"],
        spread_by=_ITEM_KEY,
        how="inner",
    )
    median_offsets = _median_steps(derive(joined, step="step - usual"), ["retailer_id"])
    return median_offsets.selectExpr(
        "retailer_id", f"int(step * items DIV (items + {MARKUP_PRIOR_ITEMS})) AS markup"
    )


def _with_markup(items: DataFrame, markups: DataFrame) -> DataFrame:
    return lookup_join(items, markups, ["retailer_id"], spread_by=_ITEM_KEY).fillna(
        0, ["markup"]
    )


def _group_key(keys: Sequence[str]) -> str:
    """Build a SQL expression that hashes ``keys`` into a group key, or null if any key is null."""
    all_not_null = " AND ".join(f"{key} IS NOT NULL" for key in keys) or "true"
    return f"IF({all_not_null}, xxhash64({', '.join(['0', *keys])}), NULL)"


def _median_steps(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute the median ``step`` and the row count (``items``) per key.

    Rows are pre-aggregated into a histogram, so each window partition has one row per bin.
    """
    histogram = aggregate(df, [*keys, "step"], hits="count(*)")
    partition_by = f"PARTITION BY {', '.join(keys)}"
    cumulative = derive(
        histogram,
        reached=f"sum(hits) OVER ({partition_by} ORDER BY step)",
        total=f"sum(hits) OVER ({partition_by})",
    )
    median_bins = cumulative.where(
        "2 * reached >= total AND 2 * (reached - hits) <= total"
    )
    return aggregate(
        median_bins, keys, step="int(floor(avg(step)))", items="first(total)"
    )
