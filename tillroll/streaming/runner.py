"""Streaming sinks that write each micro-batch exactly once.

A run stops after processing all available data, and the next run resumes from the checkpoint.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from tillroll.operators.copies import deduplicate_within_batches
from tillroll.session import STATE_SETTINGS, default_settings
from tillroll.sources.keyed_table import KeyedTable
from tillroll.sources.loaded_table import attach_loads, table_folder
from tillroll.sources.versions import VersionedFolder
from tillroll.sources.warehouse import Warehouse

# Processing-time trigger interval, such as "1 minute". If set, streams run indefinitely.
POLL_SETTING = "spark.tillroll.stream.pollInterval"


def deduplicate_stream(stream: DataFrame, key: str) -> DataFrame:
    """Keep the first row per key. No watermark is set, as duplicates can be arbitrarily late."""
    return deduplicate_within_batches(stream, key).dropDuplicates([key])


def publish_batches(
    stream: DataFrame,
    folder: VersionedFolder,
    publish: Callable[[DataFrame, str], object],
) -> None:
    """Call ``publish`` with each batch and its label, skipping labels already in ``folder``.

    The checkpoint is stored in ``folder`` to keep it together with the output.
    """

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        label = f"batch-{batch_id}"
        if folder.find(label):
            # A replayed batch still has to run, or its state would not be committed.
            batch.write.format("noop").mode("append").save()
        else:
            publish(batch, label)

    interval = folder.spark.conf.get(POLL_SETTING, None)
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    writer = (
        stream.writeStream.outputMode("update")
        .foreachBatch(process_batch)
        .trigger(**trigger)
    )
    # A streaming query copies the session configuration at startup.
    with default_settings(stream.sparkSession, STATE_SETTINGS):
        query = writer.start(checkpointLocation=f"{folder.root}/checkpoint")
    try:
        query.awaitTermination()
    finally:
        query.stop()


def append_stream(
    stream: DataFrame,
    warehouse: Warehouse,
    table: str,
    schema: str,
    transform_batch: Callable[[DataFrame, str], DataFrame],
) -> DataFrame:
    """Transform each batch, append the result to a table, and return the table.

    ``transform_batch`` also receives the batch's load path, for persisting state or side outputs.
    """
    loads = warehouse.folder(table)
    columns = {
        field.name: field.dataType.simpleString()
        for field in StructType.fromDDL(schema)
    }

    def append_batch(batch: DataFrame, label: str) -> None:
        loads.publish(
            lambda path: transform_batch(batch, path).write.parquet(
                table_folder(path, table)
            ),
            label,
        )
        attach_loads(warehouse, table, columns, "parquet", loads)

    publish_batches(stream, loads, append_batch)
    return attach_loads(warehouse, table, columns, "parquet", loads).select(*columns)


def upsert_stream(
    stream: DataFrame, warehouse: Warehouse, table: str, keys: list[str]
) -> DataFrame:
    """Upsert the changed rows of a streaming aggregate into a table, and return the table."""
    target_table = KeyedTable(warehouse, table, keys, stream.schema)
    publish_batches(stream, target_table.folder, target_table.upsert)
    return target_table.read()
