from urllib.parse import urlparse

import pytest
from pyspark.sql.types import StructType

from tests.support import assert_same_rows
from tillroll.operators.frames import local_frame
from tillroll.scratch import materialize
from tillroll.sources.keyed_table import MAX_UNMERGED_UPSERTS, KeyedTable
from tillroll.sources.warehouse import AuditError, Warehouse, validate_count

SCHEMA = "key string, n int"


def test_materialize_writes_to_shared_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir", None)
    if not checkpoint_dir:
        pytest.skip("the session names no checkpoint folder")
    files = materialize(spark.range(3)).inputFiles()
    assert all(
        urlparse(file).path.startswith(urlparse(checkpoint_dir).path) for file in files
    )


def test_replace_table_overwrites_data_and_schema(spark, warehouse):
    warehouse.replace_table("t", local_frame(spark, [("a", 1)], SCHEMA))
    assert_same_rows(warehouse.table("t"), [("a", 1)])
    warehouse.replace_table("t", local_frame(spark, [("b", 2)], SCHEMA))
    assert_same_rows(warehouse.table("t"), [("b", 2)])
    warehouse.replace_table("t", spark.range(1))
    assert_same_rows(warehouse.table("t"), [(0,)])


def test_failed_audit_preserves_previous_table_version(spark, warehouse):
    warehouse.replace_table("t", spark.range(1))
    with pytest.raises(AuditError):
        warehouse.replace_table(
            "t", spark.range(5), check=lambda _: validate_count("t", 5, 4)
        )
    assert warehouse.table("t").count() == 1
    assert len(warehouse.folder("t").versions) == 1


def test_create_table_once_preserves_data_after_catalog_loss(spark, warehouse):
    warehouse.create_table_once("t", spark.range(1))
    reopened = Warehouse(spark, warehouse.root, f"{warehouse.database}_anew")
    assert reopened.create_table_once("t", spark.range(5)).count() == 1


def test_upserts_survive_compaction_and_are_idempotent(spark, warehouse):
    table = KeyedTable(warehouse, "t", ["key"], StructType.fromDDL(SCHEMA))
    expected = {}
    for n in range(MAX_UNMERGED_UPSERTS + 3):
        changes = {None: n, f"k{n % 4}": n, f"only{n}": n}
        table.upsert(local_frame(spark, changes.items(), SCHEMA), f"load-{n}")
        expected |= changes
    reopened = KeyedTable(warehouse, "t", ["key"], StructType.fromDDL(SCHEMA))
    reopened.upsert(local_frame(spark, [(None, -1)], SCHEMA), "load-0")
    assert_same_rows(warehouse.table("t"), expected.items())
