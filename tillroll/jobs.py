"""Job registry. Each job takes a SparkSession and an input directory, and returns a DataFrame."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from tillroll.plans.drops import (
    adhoc,
    claims,
    cycle,
    definitions,
    inventory,
    landing,
    latest,
    master,
    profiling,
    receipt_updates,
    reload,
    warehouse_load,
    workbooks,
)
from tillroll.plans.models import classification, regression
from tillroll.plans.prices import estimates, learned, price_index, trimming
from tillroll.plans.receipts import (
    audits,
    averages,
    cleaning,
    database,
    exports,
    insights,
    lines,
    modes,
    questions,
    refresh,
    report,
)
from tillroll.streaming import drops, items, patients, receipts

JOBS: dict[str, Callable[..., DataFrame]] = {
    job.__name__: job
    for job in (
        report.imputed_receipt_lines,
        report.receipt_total_imputed,
        report.imputed_lines_corrected,
        exports.receipt_exports_to_report,
        cleaning.clean_customers,
        cleaning.clean_receipts,
        cleaning.clean_receipt_items,
        cleaning.clean_receipt_amounts,
        lines.receipt_lines,
        modes.mode_price,
        averages.imputed_retailer_upc,
        averages.imputed_brand_category,
        averages.imputed_brand,
        averages.imputed_category,
        averages.imputed_retailer,
        averages.imputed_demographic,
        averages.imputed_gender,
        refresh.refresh_fallback_averages,
        questions.receipts_per_customer,
        questions.customers_three_plus,
        questions.max_receipt_per_customer,
        questions.customer_retailers_table,
        questions.top_customers,
        audits.receipt_total_reconciliation,
        audits.receipt_reference_audit,
        audits.sentinel_rates_by_retailer,
        audits.upc_category_conflicts,
        insights.imputation_level_usage,
        insights.imputation_backtest,
        insights.imputed_spend_by_segment,
        database.sql_database_reload,
        estimates.approx_retailer_reach,
        estimates.approx_price_quantiles,
        estimates.approx_mode_price,
        trimming.trimmed_category_prices,
        price_index.retailer_price_index,
        learned.learned_price_imputer,
        inventory.file_inventory,
        inventory.table_names,
        inventory.header_drift,
        inventory.skip_unchanged_deliveries,
        profiling.csv_header_schema,
        profiling.csv_type_inference,
        profiling.csv_quarantine,
        profiling.column_profile,
        profiling.file_preview,
        cycle.client_drop_cycle,
        workbooks.spreadsheet_to_csv,
        definitions.external_table_ddl,
        landing.land_csv_as_json,
        latest.landing_upsert_latest,
        warehouse_load.drop_to_warehouse_load,
        adhoc.adhoc_external_tables,
        adhoc.promote_adhoc_tables,
        reload.truncate_reload_tables,
        claims.json_lines_load,
        master.consolidate_csv_master,
        master.master_csv_export,
        master.cross_file_dedup,
        receipt_updates.merge_dropped_receipts,
        classification.label_first_seen,
        classification.train_test_split,
        classification.knn_classify,
        classification.knn_random_holdout,
        classification.knn_embeddings_classify,
        classification.knn_neighbours,
        classification.knn_approx_neighbours,
        classification.knn_confusion,
        classification.knn_cross_validation,
        regression.linreg_predict,
        regression.linreg_random_holdout,
        regression.linreg_feature_screen,
        regression.linreg_all_features,
        receipts.stream_customer_answers,
        receipts.stream_daily_retailer_totals,
        items.stream_item_assembly,
        items.stream_impute_items,
        items.stream_mode_price,
        drops.stream_drop_ingest,
        drops.stream_file_notices,
        patients.stream_linreg_fit,
    )
}
