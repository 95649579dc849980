"""Streaming jobs must produce the same tables regardless of batch boundaries or restarts."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests.support import add_rows, assert_matches_sql, add_delivery
from tillroll.jobs import JOBS
from tillroll.session import STATE_SETTINGS
from tillroll.sources.tables import SCHEMAS
from tillroll.sources.versions import VersionedFolder
from tillroll.sources.warehouse import Warehouse

STREAMED_TABLES = {
    "stream_customer_answers": ["receipts"],
    "stream_daily_retailer_totals": ["receipts"],
    "stream_item_assembly": ["receiptitemdetails", "receiptitems"],
    "stream_mode_price": ["receiptitems"],
    "stream_drop_ingest": ["drop_files"],
    "stream_file_notices": ["drop_files"],
    "stream_linreg_fit": ["patients"],
}


def read_stored_rows(data_dir):
    tables = {
        name: pq.read_table(Path(data_dir, f"{name}.parquet")) for name in SCHEMAS
    }
    return {
        name: [tuple(row.values()) for row in t.to_pylist()]
        for name, t in tables.items()
    }


@pytest.mark.parametrize("name", STREAMED_TABLES)
def test_incremental_runs_match_batch_result(spark, awkward_dir, data, warehouse, name):
    static_tables = read_stored_rows(awkward_dir)
    streamed_tables = {
        table: static_tables.pop(table) for table in STREAMED_TABLES[name]
    }
    data_dir = add_rows(data, **static_tables)
    for run in range(3):
        add_rows(
            data, **{table: rows[run::3] for table, rows in streamed_tables.items()}
        )
        JOBS[name](spark, data_dir, warehouse)
    assert_matches_sql(JOBS[name](spark, data_dir, warehouse), awkward_dir, name)


@pytest.mark.parametrize("name", [name for name in JOBS if name.startswith("stream_")])
@pytest.mark.parametrize("after_publishing", [False, True])
def test_interrupted_batch_is_applied_exactly_once(
    spark, data, warehouse, monkeypatch, name, after_publishing
):
    original_publish = VersionedFolder.publish

    def publish_with_failure(folder, write, label):
        if not label.startswith("batch"):
            return original_publish(folder, write, label)

        def write_and_fail(path):
            write(path)
            raise InterruptedError

        original_publish(folder, write if after_publishing else write_and_fail, label)
        raise InterruptedError

    add_rows(data, receipts=[(1, 7, "a", "5"), (2, 7, "b", "9")])
    add_rows(data, receiptitemdetails=[(n, 1, "P", None, "c") for n in (1, 2)])
    add_rows(data, receiptitems=[(1, "4", "1")])
    patients = [(n, *[n * n / 7] * 10, 3.0 * n) for n in range(20)]
    add_rows(data, patients=patients[:10])
    data_dir = add_delivery(data, 1, "a.csv", ["v", "1"])
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(VersionedFolder, "publish", publish_with_failure)
        JOBS[name](spark, data_dir, warehouse)
    add_rows(data, receipts=[(2, 7, "b", "9"), (3, 7, None, "1")])
    add_rows(data, receiptitems=[(1, "4", "1"), (2, "3", "1")], patients=patients[10:])
    add_delivery(data, 2, "a.csv", ["v", "2"])
    assert_matches_sql(JOBS[name](spark, data_dir, warehouse), data_dir, name)


def test_only_unmatched_items_are_buffered(spark, data, warehouse):
    def append_and_run(**tables):
        items_df = JOBS["stream_item_assembly"](
            spark, add_rows(data, **tables), warehouse
        )
        unmatched_df = spark.read.parquet(
            f"{warehouse.folder('assembled_items').latest.path}/waiting"
        )
        return [
            sorted(row.receipt_item_id for row in df.collect())
            for df in (items_df, unmatched_df)
        ]

    assert append_and_run(
        receiptitemdetails=[(1, 9), (2, 9)], receiptitems=[(1,), (3,)]
    ) == [[1], [2, 3]]
    assert append_and_run(receiptitemdetails=[(1, 9)], receiptitems=[(1,), (2,)]) == [
        [1, 2],
        [3],
    ]


def test_state_store_defaults_to_rocksdb(spark, data, output):
    session = spark.newSession()
    for key in STATE_SETTINGS:
        session.conf.unset(key)
    data_dir = add_rows(data, receipts=[(1, 7, "a", "5")])
    JOBS["stream_customer_answers"](session, data_dir, Warehouse(session, str(output)))
    assert list(output.rglob("*.changelog")) and not list(output.rglob("*.delta"))
    assert not any(session.conf.get(key, None) for key in STATE_SETTINGS)


def test_items_are_imputed_with_averages_from_first_run(spark, data, warehouse):
    data_dir = add_rows(
        data,
        receipts=[(1, None, "9")],
        receiptitemdetails=[(n, 1, "P", None, "1") for n in (1, 2, 3)],
        receiptitems=[(1, "4", "1")],
    )
    JOBS["stream_impute_items"](spark, data_dir, warehouse)
    add_rows(
        data,
        receiptitems=[
            (1, "4", "1"),
            (2, "8", "1"),
            (3, "(null)", "60"),
            (4, None, "2"),
        ],
    )
    assert sorted(
        JOBS["stream_impute_items"](spark, data_dir, warehouse).collect()
    ) == [
        (1, 4.0, False, 1.0, False),
        (2, 8.0, False, 1.0, False),
        (3, 4.0, True, 1.0, True),
        (4, None, True, 2.0, False),
    ]
