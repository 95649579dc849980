"""Metrics on imputation usage, accuracy and impact on reported figures."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.values import empty_to_null, utc_to_mst
from tillroll.operators.frames import aggregate
from tillroll.operators.joins import lookup_join
from tillroll.plans.receipts.averages import (
    HAS_BOTH_AMOUNTS,
    GROUPING_KEYS,
    materialize_level_sums,
)
from tillroll.plans.receipts.imputation import (
    Imputation,
    any_needs_filling,
    needs_filling,
)
from tillroll.plans.receipts.lines import matched_lines
from tillroll.plans.receipts.rules import (
    CORRECTED_RULES,
    LEGACY_RULES,
    MEASURES,
    SIMPLE_LEVELS,
    OutlierRules,
)
from tillroll.scratch import materialize
from tillroll.sources.tables import TableFolder


def imputation_level_usage(
    spark: SparkSession, data_dir: str, rules: OutlierRules = LEGACY_RULES
) -> DataFrame:
    """Count the missing values and outliers imputed by each fallback level or left unfilled."""
    imputation = Imputation.prepare(TableFolder(spark, data_dir), rules)
    lines_to_impute = imputation.lines.where(any_needs_filling(rules))
    measure_structs = ", ".join(f"""named_struct(
            'measure', '{measure}',
            'needed', {needs_filling(measure, rules)},
            'reason', nvl2({measure}, 'outlier', 'missing'),
            'fallback_level', {measure}_level,
            'filled', {measure}_fallback)""" for measure in MEASURES)
    fallback_values = imputation.with_fallbacks(lines_to_impute).selectExpr(
        "receipt_id", "copies", f"inline(array({measure_structs}))"
    )
    return aggregate(
        fallback_values.where("needed"),
        ["measure", "reason", "fallback_level"],
        report_rows="sum(copies)",
        receipt_count="count(DISTINCT receipt_id)",
        mean_filled="sum(filled * copies) / sum(copies)",
    )


def imputation_backtest(
    spark: SparkSession, data_dir: str, rules: OutlierRules = LEGACY_RULES
) -> DataFrame:
    """Compute the leave-one-out error of each simple fallback level on known prices.

    Each line is estimated from the rest of its group by subtracting its own price from the
    group's exact sum, which avoids a pairwise self-join.
    """
    complete_lines = matched_lines(TableFolder(spark, data_dir), GROUPING_KEYS).where(
        HAS_BOTH_AMOUNTS
    )
    lines = materialize(
        complete_lines.selectExpr(
            "receipt_item_id", *GROUPING_KEYS, *MEASURES, "1L AS copies"
        )
    )
    eval_lines = lines.where(f"price <= {rules.price_limit}")
    for level, sums in materialize_level_sums(lines).items():
        keys = SIMPLE_LEVELS[level]
        group_totals = sums.where("line_count > 1").selectExpr(
            *keys, f"price_sum AS {level}_sum", f"line_count - 1 AS {level}_others"
        )
        eval_lines = lookup_join(
            eval_lines,
            group_totals,
            keys,
            spread_by=["receipt_item_id"],
            key_source=lines,
        )
    errors = eval_lines.selectExpr(
        *[
            f"double({level}_sum - price) / {level}_others - double(price) AS {level}_error"
            for level in SIMPLE_LEVELS
        ]
    )
    metric_structs = ", ".join(
        f"""named_struct(
            'fallback_level', '{level}',
            'lines_scored', count({level}_error),
            'mean_abs_error', avg(abs({level}_error)),
            'rmse', sqrt(avg({level}_error * {level}_error)))"""
        for level in SIMPLE_LEVELS
    )
    return errors.selectExpr(f"inline(array({metric_structs}))")


def imputed_spend_by_segment(
    spark: SparkSession, data_dir: str, rules: OutlierRules = CORRECTED_RULES
) -> DataFrame:
    """Return total and imputed monthly spend by retailer type and gender."""
    tables = TableFolder(spark, data_dir)
    imputation = Imputation.prepare(tables, rules, carry=["customer_id", "created_at"])
    items = imputation.filled_items().where("receipt_item_id IS NOT NULL")
    receipts = aggregate(
        items,
        ["receipt_id", "customer_id", "created_at", "retailer_type", "gender"],
        item_count="count(*)",
        spend="sum(price * quantity)",
        imputed_spend="sum(price * quantity) FILTER (WHERE price_imputed OR quantity_imputed)",
    )
    month = F.substring(utc_to_mst("created_at").cast("string"), 1, len("YYYY-MM"))
    return aggregate(
        receipts.withColumns({"month_mst": month, "gender": empty_to_null("gender")}),
        ["month_mst", "retailer_type", "gender"],
        item_count="sum(item_count)",
        receipt_count="count(*)",
        shopper_count="count(DISTINCT customer_id)",
        spend="coalesce(sum(spend), 0)",
        imputed_spend="coalesce(sum(imputed_spend), 0)",
    )
