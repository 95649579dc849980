"""Tests for ingesting directories and workbooks from disk. The corrupt files are synthetic."""

import codecs
import os
import random

import pytest

from tests.support import add_rows, assert_same_rows, add_delivery, collect_rows
from tests.test_functions import reference_split_csv
from tests.workbooks import WORKBOOK_PARTS, build_workbook
from tillroll.__main__ import main
from tillroll.jobs import JOBS
from tillroll.plans.drops.intake import ingest_deliveries
from tillroll.sources.jdbc import default_database
from tillroll.sources.tables import read_table


@pytest.fixture
def drop(tmp_path):
    def write_file(name, content):
        path = tmp_path / "drop" / "acme" / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(content)
        return str(tmp_path / "drop")

    return write_file


def read_stored_lines(spark, data_dir):
    files_df, lines_df = (
        read_table(spark, str(data_dir), name) for name in ("drop_files", "drop_lines")
    )
    return files_df.join(lines_df, "file_id").select(
        "file_name", "line_no", "line_text"
    )


def reference_parse_records(lines):
    """Yield each record's line number and text, parsing sequentially with unlimited lookahead."""
    start = 0
    while start < len(lines):
        end = start
        while end + 1 < len(lines) and has_unclosed_quote(
            "\n".join(lines[start : end + 1])
        ):
            end += 1
        if reference_split_csv("\n".join(lines[start : end + 1])) is None:
            end = start
        yield start + 1, "\n".join(lines[start : end + 1])
        start = end + 1


def has_unclosed_quote(text):
    return (
        reference_split_csv(text) is None
        and reference_split_csv(text + '"') is not None
    )


def session_with_split_size(spark, split_bytes):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", split_bytes)
    return session


def test_ingest_matches_sequential_parser_on_random_quotes_and_newlines(
    spark, drop, data
):
    rng = random.Random(0)
    lines = ["".join(rng.choices('a,""', k=rng.randrange(5))) for _ in range(6000)]
    root = drop("a.csv", "".join(f"{line}\n" for line in lines).encode())
    ingest_deliveries(session_with_split_size(spark, 3000), root, str(data))
    assert_same_rows(
        read_stored_lines(spark, data).drop("file_name"), reference_parse_records(lines)
    )


def test_multi_megabyte_quoted_field_stays_in_one_record(spark, drop, data):
    records = ["a,b", '1,"' + ("x" * 999 + "\n") * 5000 + '"', "2,y"]
    root = drop("a.csv", "\n".join(records).encode())
    ingest_deliveries(session_with_split_size(spark, 1 << 20), root, str(data))
    assert [
        text for *_, text in sorted(collect_rows(read_stored_lines(spark, data)))
    ] == records


def test_decoding_error_is_recorded_and_retry_with_correct_encoding_succeeds(
    spark, drop, data
):
    root = drop("a.csv", "name\ncafé\ncafè\n".encode("latin-1"))
    ingest_deliveries(spark, root, str(data))
    errors_df = spark.read.parquet(f"{data}/drop_faults.parquet").select(
        "file_name", "fault"
    )
    assert_same_rows(errors_df, [("a.csv", "2 lines are not UTF-8")])
    assert read_table(spark, str(data), "drop_files").isEmpty()
    ingest_deliveries(spark, root, str(data), "ISO-8859-1")
    lines_df = read_stored_lines(spark, data).select("line_text")
    assert_same_rows(lines_df, [("name",), ("café",), ("cafè",)])


def test_ingest_reads_hidden_files_and_subdirectories_and_preserves_text(
    spark, drop, data
):
    records = [
        "a,b",
        '1,"x\n""y"",\nlooks,like,rows\n"',
        "",
        '2,"cut off',
        '3,"é"',
        '4,5" nail',
    ]
    drop("_hidden [1].csv", codecs.BOM_UTF8 + "\r\n".join(records).encode())
    drop("empty.csv", b"")
    root = drop("old/notes.txt", b'"one\ntwo"\n')
    assert ingest_deliveries(spark, root, str(data)).count() == 3
    assert_same_rows(
        read_stored_lines(spark, data),
        [("_hidden [1].csv", *line) for line in zip([1, 2, 6, 7, 8, 9], records)]
        + [("old/notes.txt", 1, '"one'), ("old/notes.txt", 2, 'two"')],
    )


def test_only_new_and_modified_files_are_ingested(spark, drop, data):
    drop("kept.csv", b"k\n")
    root = drop("a.csv", b"old\n")
    os.utime(f"{root}/acme/a.csv", (1e9, 1e9))
    ingest_deliveries(spark, root, str(data))
    drop("a.csv", b"new\n")
    ingested_df = ingest_deliveries(spark, root, str(data))
    assert [row[:3] for row in collect_rows(ingested_df)] == [(3, "acme", "a.csv")]
    assert sorted(
        line for *_, line in collect_rows(read_stored_lines(spark, data))
    ) == ["k", "new", "old"]


def test_sheets_are_ingested_as_csv_and_corrupt_workbooks_are_reported(
    spark, drop, data
):
    drop("junk.xlsx", b"not a workbook")
    drop(
        "torn.xlsx", build_workbook(WORKBOOK_PARTS | {"worksheets/2.xml": "<worksheet"})
    )
    ingested_df = ingest_deliveries(
        spark, drop("sales.xlsx", build_workbook(WORKBOOK_PARTS)), str(data)
    )
    corrupt_df = ingested_df.where("fault IS NOT NULL").select("file_name")
    assert_same_rows(corrupt_df, [("junk.xlsx",), ("torn.xlsx",)])
    errors_df = spark.read.parquet(f"{data}/drop_faults.parquet").select("file_name")
    assert_same_rows(errors_df, collect_rows(corrupt_df))
    assert_same_rows(
        read_stored_lines(spark, data),
        [
            ("sales.csv", 1, 'Day,,"a, ""b"""'),
            ("sales.csv", 2, "2024-03-05,2.5,TRUE"),
            ("sales.csv", 4, "2024-03-05 12:00:00,,"),
            ("sales South.csv", 1, "é,2"),
        ],
    )


def test_cli_loads_directory_into_tables_end_to_end(spark, drop, data, output, capsys):
    main(["list"])
    assert len(capsys.readouterr().out.splitlines()) == len(JOBS)
    main(
        [
            "take-in",
            drop("Store Visits.csv", b"Store,Visitors\n1,30\n"),
            "--data",
            str(data),
        ]
    )
    for job in ("truncate_reload_tables", "file_inventory"):
        main(
            [
                "run",
                job,
                "--data",
                str(data),
                "--output",
                str(output),
                "--database",
                "shop",
            ]
        )
    assert_same_rows(spark.table("shop_reloaded.storevisits"), [(1, 30)])
    assert spark.table("shop.file_inventory").first().size_bytes == 20


def test_cli_supports_as_of_year_and_mirror_options(spark, data, output):
    add_rows(data, customers=[(1, "F", "1990-05-05")])
    path_args = [
        "--data",
        add_delivery(data, 1, "t.csv", ["n", "7"]),
        "--output",
        str(output),
    ]
    main(
        [
            "run",
            "clean_customers",
            *path_args,
            "--database",
            "later",
            "--as-of-year",
            "2030",
        ]
    )
    assert spark.table("later.clean_customers").first().age == 40
    with default_database(spark) as database:
        main(["run", "truncate_reload_tables", *path_args, "--mirror", database.url])
        assert_same_rows(spark.read.jdbc(database.url, '"t"'), [(7,)])
    with pytest.raises(SystemExit):
        main(["run", "file_inventory", *path_args, "--as-of-year", "2030"])
