"""Convert delivered spreadsheet workbooks to CSV files for ingestion."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tillroll.functions.delimited import quote_field
from tillroll.functions.names import is_ingestible
from tillroll.operators.frames import aggregate, derive, flat_map
from tillroll.operators.joins import lookup_join, shuffle_partitions
from tillroll.scratch import materialize, materialize_partitioned
from tillroll.sources.tables import read_table
from tillroll.sources.warehouse import Warehouse
from tillroll.sources.xlsx import ENTRY_KINDS, ENTRY_SCHEMA, parse_workbook

WORKBOOK_EXTENSION = ".xlsx"
SHEET_KEY = ["file_id", "sheet_no"]

# The epoch for Excel's 1900 and 1904 date systems, and the supported date range.
_EXCEL_EPOCH = "unix_date(IF(is_1904, DATE '1904-01-01', DATE '1899-12-30'))"
_FIRST_DAY = "unix_date(DATE '1900-03-01')"
_LAST_DAY = "unix_date(DATE '9999-12-31')"


@dataclass(frozen=True)
class ConvertedWorkbooks:
    """Conversion result: ``sheets``, their CSV ``lines``, and the ``damaged`` workbooks.

    ``sheets`` holds the workbook columns plus ``sheet_no`` (1-based, in tab order), ``sheet_name``
    and ``csv_name`` (null for an empty sheet). ``damaged`` holds the workbook columns plus the
    error message in ``fault``. Damaged workbooks produce no sheets or lines.
    """

    sheets: DataFrame
    lines: DataFrame
    damaged: DataFrame


def spreadsheet_to_csv(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Convert each workbook sheet to CSV lines and report a status for every delivery.

    A ``converted`` sheet produces one row per line. An ``empty`` sheet, a ``damaged`` workbook and
    a file ``ignored`` because of its name each produce one row with null line columns.
    """
    deliveries = read_table(spark, data_dir, "workbooks")
    is_workbook = is_ingestible("file_name", WORKBOOK_EXTENSION)
    converted = workbooks_to_csv(deliveries.where(is_workbook))
    lines = lookup_join(
        converted.lines, converted.sheets, SHEET_KEY, spread_by=["line_no"]
    )
    empty_sheets = converted.sheets.where("csv_name IS NULL")
    outcomes = (
        derive(lines, status="'converted'")
        .unionByName(derive(empty_sheets, status="'empty'"), True)
        .unionByName(derive(converted.damaged, status="'damaged'"), True)
        .unionByName(derive(deliveries.where(~is_workbook), status="'ignored'"), True)
    )
    result = outcomes.select(
        *SHEET_KEY,
        "organization_code",
        "file_name",
        "modified_at",
        "status",
        "fault",
        "sheet_name",
        "csv_name",
        "line_no",
        "line_text",
    )
    return (warehouse or Warehouse(spark)).replace_table("converted_sheets", result)


def workbooks_to_csv(workbooks: DataFrame) -> ConvertedWorkbooks:
    """Convert the workbooks in the binary ``content`` column to CSV lines.

    The first non-empty sheet of ``x.xlsx`` becomes ``x.csv``, and later ones ``x <sheet>.csv``.
    Lines keep the sheet's row numbers and are padded to its widest row. Blank rows are skipped.
    """
    files = workbooks.drop("content")
    # Unzipping is expensive relative to input size, so repartition to a fixed number of tasks.
    contents = workbooks.select("file_id", "content")
    parsed = flat_map(
        contents.repartition(shuffle_partitions(files), "file_id"),
        lambda row: (
            (row["file_id"], *entry) for entry in parse_workbook(row["content"])
        ),
        f"file_id bigint, {ENTRY_SCHEMA}",
    )
    entries = materialize_partitioned(parsed, "kind", ENTRY_KINDS)

    errors = materialize(_find_corrupt_workbooks(entries))
    rows = materialize(_csv_rows(_format_cells(entries["cell"], entries["string"])))
    widths = aggregate(rows, SHEET_KEY, width="max(reach)")
    sheet_names = entries["sheet"].selectExpr(*SHEET_KEY, "text AS sheet_name")
    valid_sheets = files.join(errors, "file_id", "left_anti").join(
        sheet_names, "file_id"
    )
    sheets = materialize(_with_csv_name(valid_sheets.join(widths, SHEET_KEY, "left")))

    rows_with_width = lookup_join(
        rows, sheets, SHEET_KEY, spread_by=["line_no"], how="inner"
    )
    lines = derive(rows_with_width, line_text="filled || repeat(',', width - reach)")
    return ConvertedWorkbooks(
        sheets.drop("width"),
        lines.select(*SHEET_KEY, "line_no", "line_text"),
        files.join(errors, "file_id"),
    )


def _with_csv_name(sheets: DataFrame) -> DataFrame:
    stem = f"left(file_name, length(file_name) - {len(WORKBOOK_EXTENSION)})"
    first_non_empty = "min(nvl2(width, sheet_no, NULL)) OVER (PARTITION BY file_id)"
    suffix = (
        f"IF(sheet_no > {first_non_empty}, ' ' || translate(sheet_name, '/', '-'), '')"
    )
    return derive(sheets, csv_name=f"nvl2(width, {stem} || {suffix} || '.csv', NULL)")


def _find_corrupt_workbooks(entries: dict[str, DataFrame]) -> DataFrame:
    """Find workbooks that failed to parse or that reference a missing shared string."""
    max_indexes = aggregate(entries["cell"], ["file_id"], wanted="max(string_no)")
    string_counts = aggregate(entries["string"], ["file_id"], present="count(*)")
    out_of_range = max_indexes.join(string_counts, "file_id", "left").where(
        "wanted >= coalesce(present, 0)"
    )
    index_errors = out_of_range.selectExpr(
        "file_id", "'no such shared string: ' || wanted AS text"
    )
    errors = index_errors.union(entries["fault"].select("file_id", "text"))
    return aggregate(errors, ["file_id"], fault="min(text)")


def _format_cells(cells: DataFrame, shared_strings: DataFrame) -> DataFrame:
    """Return non-empty cells with shared strings resolved and dates and times formatted."""
    cell_key = [*SHEET_KEY, "row_no", "column_no"]
    shared_cells = lookup_join(
        cells.where("string_no IS NOT NULL").select(*cell_key, "string_no"),
        shared_strings.select("file_id", "string_no", "text"),
        ["file_id", "string_no"],
        spread_by=cell_key,
        how="inner",
    )
    with_seconds = derive(
        cells.where("string_no IS NULL"),
        seconds="""CASE WHEN (shows_day OR shows_time) AND NOT startswith(text, '-')
                        THEN try_cast(try_cast(text AS double) * 86400 + 0.5 AS bigint) END""",
    )
    with_date_parts = derive(
        with_seconds,
        day=f"seconds DIV 86400 + {_EXCEL_EPOCH}",
        second="seconds % 86400",
    )
    date_expr = "IF(shows_day, string(date_from_unix_date(try_cast(day AS int))), NULL)"
    time_expr = "format_string('%02d:%02d:%02d', second DIV 3600, second DIV 60 % 60, second % 60)"
    text_expr = f"""
        CASE WHEN seconds IS NULL OR (shows_day AND day NOT BETWEEN {_FIRST_DAY} AND {_LAST_DAY})
             THEN text ELSE concat_ws(' ', {date_expr}, IF(shows_time, {time_expr}, NULL)) END"""
    inline_cells = derive(with_date_parts, text=text_expr).select(*cell_key, "text")
    return inline_cells.unionByName(shared_cells.drop("string_no")).where("text != ''")


def _csv_rows(cells: DataFrame) -> DataFrame:
    """Return each row's unpadded CSV text (``filled``) and last non-empty column (``reach``)."""
    fields = cells.withColumn("field", quote_field("text"))
    sorted_cells = "array_sort(collect_list(struct(column_no, field)))"
    # Emit an extra comma for each empty column skipped before a field.
    commas = "repeat(',', cell.column_no - coalesce(get(cells, at - 1).column_no, 1))"
    return aggregate(fields, [*SHEET_KEY, "row_no"], cells=sorted_cells).selectExpr(
        *SHEET_KEY,
        "row_no AS line_no",
        f"array_join(transform(cells, (cell, at) -> {commas} || cell.field), '') AS filled",
        "array_max(cells.column_no) AS reach",
    )
