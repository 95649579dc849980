"""The seven levels of fallback averages used to impute a missing price or quantity.

Averages are kept as exact decimal sums and counts until the last step, so they don't depend on
how the rows are partitioned and can be merged across loads.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.operators.copies import repartition_by_key
from tillroll.operators.frames import aggregate, derive
from tillroll.operators.joins import (
    KeySample,
    lookup_join,
    estimate_task_count,
    materialize_for_stats,
)
from tillroll.plans.receipts.lines import (
    LINE_KEY,
    distinct_items,
    matched_lines,
    build_name_lookup,
    join_receipts,
)
from tillroll.plans.receipts.modes import category_modes
from tillroll.plans.receipts.rules import (
    LEGACY_RULES,
    MEASURES,
    SIMPLE_LEVELS,
    PRODUCT_LEVEL,
    OutlierRules,
)
from tillroll.scratch import materialize, materialize_partitioned
from tillroll.sources.tables import TableFolder, Tables

GROUPING_KEYS = (
    "gender",
    "education",
    "state",
    "retailer_type",
    "retailer_id",
    "brand_id",
    "primary_category_id",
)
HAS_BOTH_AMOUNTS = "price IS NOT NULL AND quantity IS NOT NULL"
SIMPLE_AVG_EXPRS = [
    f"CAST({name}_sum AS double) / line_count AS avg_{name}" for name in MEASURES
]

_SIMPLE_SUM_TERMS = {
    "line_count": "copies",
    **{f"{name}_sum": f"{name} * copies" for name in MEASURES},
}
_SIMPLE_SUM_EXPRS = {name: f"sum({term})" for name, term in _SIMPLE_SUM_TERMS.items()}
_RETAILER_PRODUCT_KEY = ("retailer_id", "upc")
_CATEGORY_COLUMN = "primary_category_id"


def aggregate_simple_levels(lines: DataFrame) -> DataFrame:
    """Compute sums and counts for the six simple levels in one pass, by ``fallback_level``."""
    level_cases = " ".join(
        f"WHEN {_grouping_id(keys)} THEN '{level}'"
        for level, keys in SIMPLE_LEVELS.items()
    )
    grouping_sets = [list(keys) for keys in SIMPLE_LEVELS.values()]
    # Grouping sets replicate each row, so do the high-precision decimal multiplications first.
    return (
        derive(lines.where(HAS_BOTH_AMOUNTS), **_SIMPLE_SUM_TERMS)
        .groupingSets(grouping_sets, *GROUPING_KEYS)
        .agg(
            F.expr(f"CASE grouping_id() {level_cases} END AS fallback_level"),
            *[F.sum(name).alias(name) for name in _SIMPLE_SUM_TERMS],
        )
    )


def materialize_level_sums(lines: DataFrame) -> dict[str, DataFrame]:
    """Materialize each simple level's sums as a separate table so joins can check its size."""
    level_sums = materialize_partitioned(
        aggregate_simple_levels(lines), "fallback_level", SIMPLE_LEVELS
    )
    return {
        level: sums.select(*SIMPLE_LEVELS[level], *_SIMPLE_SUM_EXPRS)
        for level, sums in level_sums.items()
    }


def product_averages(
    lines: DataFrame, tables: Tables, rules: OutlierRules
) -> DataFrame:
    """Compute level 1 averages per retailer and product, capping outliers at the category mode.

    A pair with no usable value falls back to the product mean, then the retailer mean.
    ``lines`` should be materialized because it is read several times. It must include items
    without a receipt, which contribute to the modes.
    """
    modes = materialize_for_stats(category_modes(lines))
    sums = materialize(_retailer_product_sums(lines, modes, rules))
    avg_exprs = {
        f"avg_{name}": f"double({name}_sum) / {name}_count" for name in MEASURES
    }
    # Wrap retailer_id in a struct to make the join key null-safe.
    pair_stats = derive(sums, retailer="struct(retailer_id)", **avg_exprs)
    # Most pairs need no fallback, so they skip further shuffles.
    is_resolved = " AND ".join(f"{name}_count IS NOT NULL" for name in MEASURES)
    if rules.corrected:
        fallback_rows = _with_fallback_averages(
            pair_stats.where(f"NOT ({is_resolved})"), pair_stats
        )
        return (
            pair_stats.where(is_resolved)
            .unionByName(fallback_rows)
            .select(*_RETAILER_PRODUCT_KEY, *avg_exprs)
        )

    exploded = derive(
        derive(pair_stats, has_several_categories="size(categories) > 1"),
        **{_CATEGORY_COLUMN: "explode(categories)"},
    ).drop("categories")
    is_resolved += " AND NOT has_several_categories"
    join_options = {
        "spread_by": _RETAILER_PRODUCT_KEY,
        "key_source": KeySample(exploded, [[_CATEGORY_COLUMN]]),
    }

    def with_category_name(df: DataFrame) -> DataFrame:
        category_names = build_name_lookup(tables, "primary_category")
        return lookup_join(
            df, category_names, [_CATEGORY_COLUMN], **join_options
        ).selectExpr(
            *_RETAILER_PRODUCT_KEY,
            "primary_category AS category_name",
            "has_several_categories",
            *avg_exprs,
        )

    fallback_rows = _with_fallback_averages(
        exploded.where(f"NOT ({is_resolved})"), pair_stats
    )
    mode_fallback_exprs = {
        f"avg_{name}": f"coalesce(avg_{name}, double(mode_{name}))" for name in MEASURES
    }
    fallback_rows = derive(
        lookup_join(fallback_rows, modes, [_CATEGORY_COLUMN], **join_options),
        **mode_fallback_exprs,
    )
    return with_category_name(exploded.where(is_resolved)).union(
        with_category_name(fallback_rows).distinct()
    )


def register_level_view(level: str, averages: DataFrame) -> DataFrame:
    """Register a level's averages as the temp view ``imputed_<level>`` and return them."""
    view = averages.drop("has_several_categories")
    view.createOrReplaceTempView(f"imputed_{level}")
    return view


def imputed_retailer_upc(
    spark: SparkSession, data_dir: str, rules: OutlierRules = LEGACY_RULES
) -> DataFrame:
    """Fallback 1: average capped price and quantity by retailer and product."""
    tables = TableFolder(spark, data_dir)
    items = distinct_items(tables).where("primary_category_id IS NOT NULL")
    lines = join_receipts(items, tables, "left").selectExpr(
        *LINE_KEY,
        "retailer_id",
        "upc",
        "primary_category_id",
        *MEASURES,
        "item_copies",
        "receipt_copies * item_copies AS copies",
    )
    return register_level_view(
        PRODUCT_LEVEL, product_averages(materialize(lines), tables, rules)
    )


def imputed_brand_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fallback 2: average price and quantity by brand and primary category."""
    return _build_simple_level(TableFolder(spark, data_dir), "brand_category")


def imputed_brand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fallback 3: average price and quantity by brand, gender and retailer type."""
    return _build_simple_level(TableFolder(spark, data_dir), "brand")


def imputed_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fallback 4: average price and quantity by category, gender and retailer type."""
    return _build_simple_level(TableFolder(spark, data_dir), "category")


def imputed_retailer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fallback 5: average price and quantity by retailer and gender."""
    return _build_simple_level(TableFolder(spark, data_dir), "retailer")


def imputed_demographic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fallback 6: average price and quantity by gender, education and state."""
    return _build_simple_level(TableFolder(spark, data_dir), "demographic")


def imputed_gender(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fallback 7 (final): average price and quantity by gender."""
    return _build_simple_level(TableFolder(spark, data_dir), "gender")


def _build_simple_level(tables: Tables, level: str) -> DataFrame:
    keys = SIMPLE_LEVELS[level]
    sums = aggregate(
        matched_lines(tables, keys).where(HAS_BOTH_AMOUNTS), keys, **_SIMPLE_SUM_EXPRS
    )
    return register_level_view(level, sums.selectExpr(*keys, *SIMPLE_AVG_EXPRS))


def _grouping_id(keys: Sequence[str]) -> int:
    """Return Spark's ``grouping_id`` bitmask, with a bit set for each column not in ``keys``."""
    return int("".join("0" if name in keys else "1" for name in GROUPING_KEYS), 2)


def _retailer_product_sums(
    lines: DataFrame, modes: DataFrame, rules: OutlierRules
) -> DataFrame:
    """Sum and count capped values per retailer and product; legacy rules add ``categories``."""
    product_lines = lines.where(
        f"copies IS NOT NULL AND upc IS NOT NULL AND {_CATEGORY_COLUMN} IS NOT NULL"
    )
    capped = lookup_join(
        product_lines, modes, [_CATEGORY_COLUMN], spread_by=LINE_KEY
    ).selectExpr(
        *_RETAILER_PRODUCT_KEY,
        _CATEGORY_COLUMN,
        "copies",
        *[f"{_capped_measure_expr(name, rules)} AS {name}" for name in MEASURES],
    )
    if num_partitions := estimate_task_count(lines):
        capped = repartition_by_key(
            capped,
            _RETAILER_PRODUCT_KEY,
            "copies",
            num_partitions,
            KeySample(lines, [_RETAILER_PRODUCT_KEY]).hot_keys(_RETAILER_PRODUCT_KEY),
        )
    agg_exprs = (
        {} if rules.corrected else {"categories": f"collect_set({_CATEGORY_COLUMN})"}
    )
    for measure in MEASURES:
        agg_exprs[f"{measure}_sum"] = f"sum({measure} * copies)"
        agg_exprs[f"{measure}_count"] = (
            f"sum(copies) FILTER (WHERE {measure} IS NOT NULL)"
        )
    return aggregate(capped, _RETAILER_PRODUCT_KEY, **agg_exprs)


def _with_fallback_averages(unresolved: DataFrame, pair_stats: DataFrame) -> DataFrame:
    """Fill null averages with the product mean from ``pair_stats``, then the retailer mean."""
    result = unresolved
    fallback_keys = ("upc", "retailer")
    key_sample = KeySample(unresolved, [[key] for key in fallback_keys])
    avg_exprs = {
        f"wider_{name}": f"double(sum({name}_sum)) / sum({name}_count)"
        for name in MEASURES
    }
    fill_exprs = {
        f"avg_{name}": f"coalesce(avg_{name}, wider_{name})" for name in MEASURES
    }
    for key in fallback_keys:
        fallback_averages = aggregate(pair_stats, [key], **avg_exprs)
        joined = lookup_join(
            result,
            fallback_averages,
            [key],
            spread_by=_RETAILER_PRODUCT_KEY,
            key_source=key_sample,
        )
        result = derive(joined, **fill_exprs).drop(*avg_exprs)
    return result


def _capped_measure_expr(measure: str, rules: OutlierRules) -> str:
    excess = f"{measure} - mode_{measure}"
    value_column, cap_operator = (measure, ">=") if rules.corrected else ("price", ">")
    return f"""
        CASE WHEN {excess} < {rules.mode_margin} THEN {value_column}
             WHEN {excess} {cap_operator} {rules.mode_margin} THEN mode_{measure} END"""
