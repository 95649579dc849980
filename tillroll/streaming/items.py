"""Streaming jobs that process receipt items incrementally."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tillroll.concurrency import map_concurrently
from tillroll.functions.values import to_amount
from tillroll.operators.frames import aggregate
from tillroll.operators.joins import prune_by_key_ranges
from tillroll.plans.receipts.imputation import (
    Imputation,
    any_needs_filling,
    apply_fallbacks,
)
from tillroll.plans.receipts.lines import categorized_items
from tillroll.plans.receipts.modes import count_votes, elect_modes
from tillroll.plans.receipts.rules import CORRECTED_RULES, MEASURES, OutlierRules
from tillroll.scratch import materialize
from tillroll.sources.keyed_table import KeyedTable
from tillroll.sources.loaded_table import ROWS_FOLDER
from tillroll.sources.tables import TableFolder, Tables, read_table, stream_table
from tillroll.sources.versions import VersionedFolder
from tillroll.sources.warehouse import Warehouse
from tillroll.streaming.runner import append_stream, deduplicate_stream, publish_batches

_ITEM_ID_COLUMN = "receipt_item_id"
_CATEGORY_COLUMN = "primary_category_id"
_ASSEMBLED_TABLE = "assembled_items"
_ASSEMBLED_SCHEMA = (
    "receipt_item_id bigint, receipt_id bigint, upc string, brand_id string,"
    " primary_category_id string, price decimal(18,4), quantity decimal(18,4)"
)
_IMPUTED_SCHEMA = (
    "receipt_item_id bigint, price double, price_imputed boolean, quantity double,"
    " quantity_imputed boolean"
)
_VALUE_COUNTS_SCHEMA = (
    "primary_category_id string, measure string, value decimal(18,4), votes bigint"
)


def stream_item_assembly(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Join the item details and amounts streams, appending each item exactly once.

    Either side may arrive first, with no limit on the delay. Only unmatched items are kept as
    state, which each batch publishes along with its output. Late duplicates are dropped by
    checking their IDs against the output table.
    """
    details = stream_table(spark, data_dir, "receiptitemdetails").selectExpr(
        _ITEM_ID_COLUMN,
        "struct(receipt_id, global_product_id AS upc, brand_id, primary_category_id) AS details",
    )
    amounts = _cast_measures(stream_table(spark, data_dir, "receiptitems")).selectExpr(
        _ITEM_ID_COLUMN, "struct(price, quantity) AS amounts"
    )
    item_events = details.unionByName(amounts, allowMissingColumns=True)
    warehouse = warehouse or Warehouse(spark)

    def assemble_batch(batch: DataFrame, load_path: str) -> DataFrame:
        previous_loads = VersionedFolder(
            batch.sparkSession, f"{warehouse.root}/{_ASSEMBLED_TABLE}"
        )
        if previous_loads.latest:
            assembled_ids = previous_loads.read_all(
                f"{ROWS_FOLDER}/{_ASSEMBLED_TABLE}", f"{_ITEM_ID_COLUMN} bigint"
            )
            pending_items = batch.sparkSession.read.parquet(
                f"{previous_loads.latest.path}/waiting"
            )
            batch = batch.join(
                prune_by_key_ranges(assembled_ids, batch, _ITEM_ID_COLUMN),
                _ITEM_ID_COLUMN,
                "left_anti",
            ).union(pending_items)
        agg_exprs = {
            side: f"first({side}) IGNORE NULLS" for side in ("details", "amounts")
        }
        items = materialize(aggregate(batch, [_ITEM_ID_COLUMN], **agg_exprs))
        items.where("details IS NULL OR amounts IS NULL").write.parquet(
            f"{load_path}/waiting"
        )
        return items.dropna().select(_ITEM_ID_COLUMN, "details.*", "amounts.*")

    return append_stream(
        item_events, warehouse, _ASSEMBLED_TABLE, _ASSEMBLED_SCHEMA, assemble_batch
    )


def stream_impute_items(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    rules: OutlierRules = CORRECTED_RULES,
) -> DataFrame:
    """Impute missing and outlier amounts in the item stream using precomputed averages.

    The averages are computed once, on the first run. That run also resolves the fallbacks for
    every known item and writes them sorted by ID, so each batch's invalid items need only one
    join against the matching key ranges.
    """
    warehouse = warehouse or Warehouse(spark)
    fallbacks_version = warehouse.folder("fixed_fallbacks").publish(
        lambda path: _store_fallbacks(TableFolder(spark, data_dir), rules, path),
        "prepared",
    )
    fallbacks = spark.read.parquet(f"{fallbacks_version.path}/by_item")

    def impute_batch(batch: DataFrame, load_path: str) -> DataFrame:
        items = materialize(batch, f"{load_path}/as_scanned")
        needs_imputation = any_needs_filling(rules)
        invalid_items = items.where(needs_imputation)
        valid_items = items.where(f"NOT ({needs_imputation})")
        joined_items = invalid_items.join(
            prune_by_key_ranges(fallbacks, invalid_items, _ITEM_ID_COLUMN),
            _ITEM_ID_COLUMN,
            "left",
        )
        all_items = joined_items.unionByName(valid_items, allowMissingColumns=True)
        return apply_fallbacks(all_items, rules).drop(
            "price_fallback", "quantity_fallback"
        )

    amounts = _cast_measures(
        deduplicate_stream(
            stream_table(spark, data_dir, "receiptitems"), _ITEM_ID_COLUMN
        )
    )
    return append_stream(
        amounts, warehouse, "imputed_items", _IMPUTED_SCHEMA, impute_batch
    )


def stream_mode_price(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Incrementally update each category's most common price and quantity.

    Each batch is accumulated into a table of value counts. Counts only increase, so the new mode
    is either the current mode or a value whose count has just changed.
    """
    warehouse = warehouse or Warehouse(spark)
    details = read_table(spark, data_dir, "receiptitemdetails")
    count_keys = [_CATEGORY_COLUMN, "measure", "value"]
    value_counts = KeyedTable(
        warehouse,
        "category_votes",
        count_keys,
        StructType.fromDDL(_VALUE_COUNTS_SCHEMA),
    )
    modes = KeyedTable(
        warehouse,
        "category_modes",
        [_CATEGORY_COLUMN],
        elect_modes(value_counts.read()).schema,
    )
    stack_args = ", ".join(
        f"'{measure}', mode_{measure}, {measure}_votes" for measure in MEASURES
    )

    def update_modes(batch: DataFrame, label: str) -> None:
        tables = {
            "receiptitems": batch,
            "receiptitemdetails": prune_by_key_ranges(details, batch, _ITEM_ID_COLUMN),
        }
        updated_counts = value_counts.accumulate(
            count_votes(categorized_items(tables)), label
        )
        current_modes = modes.read().selectExpr(
            _CATEGORY_COLUMN, f"stack({len(MEASURES)}, {stack_args})"
        )
        modes.upsert(elect_modes(updated_counts.union(current_modes)), label)

    publish_batches(
        stream_table(spark, data_dir, "receiptitems"), modes.folder, update_modes
    )
    return modes.read()


def _cast_measures(items: DataFrame) -> DataFrame:
    return items.withColumns({measure: to_amount(measure) for measure in MEASURES})


def _store_fallbacks(tables: Tables, rules: OutlierRules, path: str) -> None:
    imputation = Imputation.prepare(tables, rules, carry=())
    items = imputation.with_fallbacks(
        imputation.lines.where(f"{_ITEM_ID_COLUMN} IS NOT NULL")
    )
    item_fallbacks = materialize(
        items.select(_ITEM_ID_COLUMN, "price_fallback", "quantity_fallback")
    )
    outputs = {"by_item": item_fallbacks.orderBy(_ITEM_ID_COLUMN), **imputation.levels}
    map_concurrently(
        items.sparkSession,
        lambda name: outputs[name].write.parquet(f"{path}/{name}"),
        outputs,
    )
