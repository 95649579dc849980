"""Tests for the file loaders' output, idempotency and crash recovery."""

import csv
import gzip
import json
from collections import Counter
from datetime import datetime

import pytest

from tests.support import (
    SimulatedCrash,
    add_rows,
    assert_matches_sql,
    assert_same_rows,
    add_delivery,
    jobs_started,
    get_executed_plan,
)
from tillroll.plans.drops import (
    adhoc,
    claims,
    definitions,
    inventory,
    latest,
    master,
    profiling,
    receipt_updates,
    reload,
)
from tillroll.sources import filesystem
from tillroll.sources.jdbc import default_database
from tillroll.sources.tables import TableFolder


def read_quarantine(spark, output):
    paths = map(str, output.rglob("quarantine"))
    return spark.read.parquet(*paths).select("file_id", "line_no", "reason").distinct()


@pytest.mark.parametrize(
    "job",
    [
        latest.landing_upsert_latest,
        master.consolidate_csv_master,
        master.master_csv_export,
        definitions.external_table_ddl,
    ],
)
def test_filesystem_calls_do_not_scale_with_organization_count(
    spark, tmp_path, monkeypatch, job
):
    calls = Counter()
    locate = filesystem._locate
    timestamp = datetime(2024, 5, 1)
    for n_orgs in (1, 2, 40):
        data_dir = add_rows(
            tmp_path / str(n_orgs),
            drop_files=[
                (n, f"org{n}", "a.csv", "owner", timestamp, timestamp)
                for n in range(n_orgs)
            ],
            drop_lines=[(n, line_no, "v") for n in range(n_orgs) for line_no in (1, 2)],
        )
        monkeypatch.setattr(
            filesystem, "_locate", lambda *args: calls.update([n_orgs]) or locate(*args)
        )
        assert job(spark, data_dir).count() == n_orgs
    assert calls[40] == calls[2]


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir"])
def test_external_table_ddl_matches_reference_sql_and_executes(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    ddl_df = definitions.external_table_ddl(spark, data_dir)
    assert_matches_sql(ddl_df.drop("ddl_text"), data_dir, "external_table_columns")
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {definitions.EXTERNAL_DATABASE}")
    for definition in ddl_df.collect():
        spark.sql(definition.ddl_text)
        table_name = definition.ddl_text.split()[6]
        assert spark.table(table_name).columns == definition.column_names
        spark.sql(f"DROP TABLE {table_name}")


def test_new_deliveries_update_external_tables_but_not_promoted_tables(
    spark, data, warehouse
):
    data_dir = add_delivery(data, 1, "visits.csv", ["Store", "1"])
    adhoc.promote_adhoc_tables(spark, data_dir, warehouse)
    add_delivery(data, 2, "visits.csv", ["extra,STORE", "x,2"])
    for _ in range(2):
        external_df = adhoc.adhoc_external_tables(spark, data_dir, warehouse)
        assert_same_rows(external_df, [("visits", "store", 2, 0, 0, "2")])
    promoted_df = adhoc.promote_adhoc_tables(spark, data_dir, warehouse)
    assert_same_rows(promoted_df, [("visits", "acme", 1, 1, 1)])


def test_reload_infers_types_and_is_atomic(
    spark, data, warehouse, stop_before_publishing
):
    data_dir = add_delivery(data, 1, "t.csv", ["n,N,,ok", "01,1.,x,TRUE", "+2,,,false"])
    reload.truncate_reload_tables(spark, data_dir, warehouse)
    add_delivery(data, 2, "t.csv", ["a,b", "1,2", "short"])
    reload.truncate_reload_tables(spark, data_dir, warehouse)
    add_delivery(data, 3, "t.csv", ["only"])
    stop_before_publishing("/reloaded/")
    with pytest.raises(SimulatedCrash):
        reload.truncate_reload_tables(spark, data_dir, warehouse)

    reloaded_df = warehouse.area("reloaded").table("t")
    dtypes = [
        ("n", "bigint"),
        ("Na", "double"),
        ("Unnamed: 2", "string"),
        ("ok", "boolean"),
    ]
    assert reloaded_df.dtypes == dtypes
    assert_same_rows(reloaded_df, [(1, 1.0, "x", True), (2, None, None, False)])
    reload.truncate_reload_tables(spark, data_dir, warehouse)
    assert warehouse.area("reloaded").table("t").dtypes == [("only", "string")]


def test_replace_table_runs_one_spark_job(spark, warehouse):
    for n_rows in (2, 3):
        with jobs_started(spark) as job_ids:
            df = warehouse.replace_table(
                "t", spark.range(n_rows).selectExpr("array(id) AS ids")
            )
        assert len(job_ids) == 1 and df.count() == n_rows


def test_reloaded_tables_can_be_mirrored_to_a_database(spark, data):
    with default_database(spark) as database:
        for file_id, lines in enumerate([["old", "x"], ["Unit Price,n", "1.5,2"]]):
            data_dir = add_delivery(data, file_id, "order.csv", lines)
            reload.truncate_reload_tables(spark, data_dir, mirror=database)
        assert_same_rows(spark.read.jdbc(database.url, '"order"'), [(1.5, 2)])


def test_json_deliveries_are_appended_once(spark, data, warehouse):
    data_dir = add_delivery(data, 1, "a.json", ['{"amount": "1"}', '{"amount": 1}'])
    claims.json_lines_load(spark, data_dir, warehouse)
    add_delivery(data, 2, "a.json", ['{"Amount": "2"}'])
    result_df = claims.json_lines_load(spark, data_dir, warehouse)
    assert_matches_sql(result_df, data_dir, "json_lines_load")
    claims_df = warehouse.area("claims").table(claims.CLAIMS_TABLE)
    assert_same_rows(claims_df.select("file_id", "amount"), [(1, "1"), (2, None)])


def test_late_arriving_delivery_does_not_overwrite_newer_data(
    spark, data, warehouse, output
):
    add_delivery(data, 1, "a.csv", ["v", "first"])
    add_delivery(data, 2, "b.csv", ["v", "other"])
    add_delivery(data, 3, "a.csv", ["v", "newest"])
    tables = TableFolder(spark, add_delivery(data, 4, "a.csv", ["v", "stale"], day=0))
    landing = latest.LatestLanding(warehouse)
    for max_id in (2, 3, 4, 4):
        landing.merge(
            tables["drop_files"].where(f"file_id <= {max_id}"), tables["drop_lines"]
        )
    assert_same_rows(
        landing.records().select("object_path", "json_values"),
        [
            ("acme/data/adhoc_data/a.json.gz", ["newest"]),
            ("acme/data/adhoc_data/b.json.gz", ["other"]),
        ],
    )
    assert_same_rows(
        landing.manifest().select("file_id", "deliveries"), [(3, 3), (2, 1)]
    )
    assert len(warehouse.folder("latest_landing").versions) == 3

    for path, (location,) in (
        landing.manifest().select("object_path", "locations").collect()
    ):
        assert (
            location.endswith(f"/{path}")
            and (output / "latest_landing" / location).is_file()
        )
    # Corrupt the superseded file to verify that it is not read.
    ((superseded_path,),) = landing.superseded().collect()
    (output / "latest_landing" / superseded_path).write_bytes(b"no gzip")
    assert landing.records().count() == 2


def test_large_object_is_split_into_parts_and_empty_object_has_one_file(
    spark, data, warehouse, output, monkeypatch
):
    monkeypatch.setattr(latest, "LINES_PER_PART", 20)
    add_delivery(data, 1, "_a.csv", ["n", *map(str, range(50))])
    objects_df = latest.landing_upsert_latest(
        spark, add_delivery(data, 2, "b.csv", []), warehouse
    )
    assert_same_rows(objects_df.select("file_id", "records"), [(1, 50), (2, 0)])
    file_names = sorted(path.name for path in output.rglob("*.gz"))
    assert file_names == [
        "_a.json.gz",
        "_a.json.gz.1.gz",
        "_a.json.gz.2.gz",
        "b.json.gz",
    ]


def test_json_master_omits_nulls_and_renames_conflicting_columns(
    spark, data, warehouse, output
):
    data_dir = add_delivery(data, 4, "a.csv", ["filename,Empty", "mine,", "mine"])
    master.consolidate_csv_master(spark, data_dir, warehouse)
    (part_file,) = output.rglob("acme.json/*.json")
    assert json.loads(part_file.read_text()) == {
        "filetype": "to_be_assigned",
        "filename": "a.csv",
        "file_user": "owner",
        "createtime": "Tue Mar  5 07:04:09 2024",
        "modifytime": "Tue Mar  5 07:04:09 2024",
        "filename_": "mine",
    }


def test_large_csv_master_is_split_into_files_with_one_header_each(
    spark, data, warehouse, output, monkeypatch
):
    monkeypatch.setattr(master, "LINES_PER_PART", 10)
    add_delivery(data, 1, "a.csv", ["n", *map(str, range(50))])
    data_dir = add_delivery(data, 2, "b.csv", ["z,Say", ',"a,""b""\nç "'])
    stats_df = master.master_csv_export(spark, data_dir, warehouse)
    assert_matches_sql(stats_df, data_dir, "master_csv_export")

    part_files = list(output.rglob("acme/*.csv"))
    records = []
    for part_file in part_files:
        with part_file.open(newline="", encoding="utf-8") as stream:
            header, *rows = csv.reader(stream)
        assert header == [*master.PROVENANCE_COLUMNS, "Say", "n", "z"]
        records += [row[len(master.PROVENANCE_COLUMNS) :] for row in rows]
    assert len(part_files) == 6
    assert_same_rows(
        records, [('a,"b"\nç ', "", ""), *[("", str(n), "") for n in range(50)]]
    )


def test_quarantine_separates_valid_and_invalid_records(spark, data, warehouse):
    data_dir = add_delivery(data, 1, "a.csv", ["a,b", "1,2", "", "3", "4,5,"])
    profiling.csv_quarantine(spark, data_dir, warehouse)
    path = warehouse.folder("checked_records").latest.path
    valid_df, invalid_df = (
        spark.read.parquet(f"{path}/quarantined={flag}") for flag in ("false", "true")
    )
    assert_same_rows(
        valid_df.select("line_no", "padded_fields"), [(2, ["1", "2"]), (4, ["3", None])]
    )
    assert_same_rows(invalid_df.select("line_no", "line_text"), [(5, "4,5,")])


def test_reordered_lines_are_detected_as_changed_despite_equal_checksum(spark, data):
    for file_id, lines in enumerate(
        [["h", "1", "2"], ["h", "2", "1"], ["h", "2", "1"], [], []]
    ):
        data_dir = add_delivery(data, file_id, "a.csv", lines)
    decisions_df = inventory.skip_unchanged_deliveries(spark, data_dir).select(
        "file_id", "decision"
    )
    assert_same_rows(
        decisions_df, enumerate(["new", "changed", "skip", "changed", "skip"])
    )


def test_preview_limits_rows_per_file_before_shuffle(spark, sample_dir):
    assert "row_number(), 5, Partial" in get_executed_plan(
        profiling.file_preview(spark, sample_dir)
    )


def test_receipt_merge_ignores_duplicate_and_stale_files(
    spark, tmp_path, warehouse, output
):
    recent_dir = tmp_path / "recent"
    stale_dir = tmp_path / "stale"
    add_delivery(
        recent_dir,
        5,
        "iidw_receipts.csv",
        ["ID,retailer_id", "1,new", "3,added", "x,rejected"],
    )
    add_delivery(stale_dir, 2, "iidw_receipts.csv", ["id,retailer_id", "1,old"])
    for input_dir in (recent_dir, recent_dir, stale_dir):
        data_dir = add_rows(input_dir, receipts=[(1, 7, "first"), (2, 7, "second")])
        merged_df = receipt_updates.merge_dropped_receipts(spark, data_dir, warehouse)
        assert_same_rows(
            merged_df.select("receipt_id", "customer_id", "retailer_id", "outcome"),
            [
                (1, None, "new", "updated"),
                (2, 7, "second", "kept"),
                (3, None, "added", "inserted"),
            ],
        )
    assert_same_rows(read_quarantine(spark, output), [(5, 4, "faulty_id")])
