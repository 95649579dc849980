"""Consolidate each organization's CSV files into one master table, regardless of their headers.

A master row stores only its non-empty cells, keyed by column name. This aligns files with
different columns without a per-organization schema and reduces shuffle size for wide, sparse files.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.delimited import quote_field, unique_names
from tillroll.functions.names import escape_reserved, folder_name, unescape_reserved
from tillroll.functions.text import ctime_text
from tillroll.operators.frames import aggregate, derive, union_all
from tillroll.operators.joins import lookup_join
from tillroll.plans.drops.records import QUARANTINE_ENTRY, CsvDrop
from tillroll.scratch import materialize
from tillroll.sources.csv_files import csv_reader
from tillroll.sources.named_files import LINES_PER_PART, part_path, write_text_files
from tillroll.sources.warehouse import Warehouse

# Source file metadata columns, and the default file type for every master row.
PROVENANCE_COLUMNS = ("filetype", "filename", "file_user", "createtime", "modifytime")
UNASSIGNED_TYPE = "to_be_assigned"

_CONTENT_COLUMNS = ("column_names", "column_values")


def consolidate_csv_master(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Build each organization's master table and export it as ``<organization>.json``.

    Provenance is added before deduplication, so only duplicates within a file are removed.
    The export omits null fields, and bad records are quarantined alongside it.
    """
    drop = CsvDrop.read(spark, data_dir)
    master = materialize(master_rows(drop, with_bad=True))
    names = F.concat(
        F.lit(list(PROVENANCE_COLUMNS)), F.transform("column_names", _exported_name)
    )
    fields = F.map_from_arrays(
        names, F.concat(F.array(*PROVENANCE_COLUMNS), "column_values")
    )
    json_line = F.to_json(F.map_filter(fields, lambda _, value: F.isnotnull(value)))
    num_parts = f"sum(record_count) DIV {LINES_PER_PART} + 1"
    folders = aggregate(drop.files, ["organization_code"], parts=num_parts).withColumn(
        "folder", F.concat(folder_name("organization_code"), F.lit(".json"))
    )
    routed = lookup_join(
        master, folders, ["organization_code"], spread_by=master.columns
    )
    target = F.when(
        F.isnull("rest"), part_path("json", *PROVENANCE_COLUMNS, *_CONTENT_COLUMNS)
    )
    lines = routed.select(target.alias("path"), json_line.alias("line"), "rest")
    (warehouse or Warehouse(spark)).folder("master_json").publish(
        lambda path: write_text_files(
            lines, f"{path}/masters", rest=f"{path}/quarantine"
        )
    )
    return master.where("rest IS NULL").drop("rest")


def master_csv_export(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Export each master table as wide CSV in its own folder and return column statistics."""
    drop = CsvDrop.read(spark, data_dir)
    layouts = materialize(_csv_layouts(drop.files))
    lines = _csv_lines(master_rows(drop), layouts)
    folder = (warehouse or Warehouse(spark)).folder("master_csv")
    version = folder.publish(
        lambda path: write_text_files(lines, path, order=["is_record"])
    )
    return _compute_csv_stats(version.path, layouts)


def cross_file_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate each organization's records by content, so redelivered data counts once.

    Each row has the location of the first occurrence, the occurrence count and the file count.
    """
    records = CsvDrop.read(spark, data_dir).filled_records(
        "organization_code", "modified_at"
    )
    per_file = aggregate(
        records,
        ["organization_code", *_CONTENT_COLUMNS, "modified_at", "file_id"],
        line_no="min(line_no)",
        copies="count(*)",
    )
    deduplicated = aggregate(
        per_file,
        ["organization_code", "column_values", "column_names"],
        earliest="min(struct(modified_at, file_id, line_no))",
        copies="sum(copies)",
        files="count(*)",
    )
    return deduplicated.select(
        "organization_code",
        "earliest.file_id",
        "earliest.line_no",
        *_CONTENT_COLUMNS,
        "copies",
        "files",
    )


def master_rows(drop: CsvDrop, with_bad: bool = False) -> DataFrame:
    """Return the distinct valid records of all organizations, with provenance columns.

    ``with_bad`` adds a row per bad record, with its quarantine entry in ``rest``.
    """
    records = drop.filled_records(
        "organization_code",
        F.expr("file_name AS filename"),
        F.expr("file_owner AS file_user"),
        ctime_text("created_at").alias("createtime"),
        ctime_text("modified_at").alias("modifytime"),
        with_bad=with_bad,
    )
    enriched = derive(records, filetype=f"'{UNASSIGNED_TYPE}'", rest=QUARANTINE_ENTRY)
    rows = enriched.select(
        "organization_code", *PROVENANCE_COLUMNS, *_CONTENT_COLUMNS, "rest"
    )
    return (rows if with_bad else rows.drop("rest")).distinct()


def _exported_name(name: Column) -> Column:
    return escape_reserved(name, PROVENANCE_COLUMNS)


def _csv_layouts(files: DataFrame) -> DataFrame:
    """Return each organization's output ``folder``, data ``columns`` and number of ``parts``."""
    names = files.select(
        "organization_code", "record_count", F.posexplode(unique_names("header"))
    )
    layouts = aggregate(
        names,
        ["organization_code"],
        columns="sort_array(collect_set(col))",
        parts=f"sum(IF(pos = 0, record_count, 0)) DIV {LINES_PER_PART} + 1",
    )
    # File names encode an upper bound on the column count, so similar widths can be read together.
    width = F.expr("int(pow(2, ceil(log2(size(columns)))))")
    return layouts.withColumns(
        {"folder": folder_name("organization_code"), "width": width}
    )


def _csv_lines(master: DataFrame, layouts: DataFrame) -> DataFrame:
    """Build CSV header and record lines for all organizations, each with its output ``path``."""
    provenance = F.concat_ws(",", *map(quote_field, PROVENANCE_COLUMNS))
    quoted = master.withColumns(
        {"provenance": provenance, "cells": F.transform("column_values", quote_field)}
    )
    with_positions = derive(
        lookup_join(
            quoted, layouts, ["organization_code"], spread_by=["provenance", "cells"]
        ),
        stops="concat(array(0L), transform(column_names, name -> array_position(columns, name)))",
    )
    # Iterate over non-empty cells only, prefixing each with enough commas to skip empty columns.
    cells = "transform(cells, (cell, at) -> repeat(',', int(stops[at + 1] - stops[at])) || cell)"
    trailing_commas = "repeat(',', int(size(columns) - element_at(stops, -1)))"
    records = with_positions.selectExpr(
        "folder",
        "width",
        "pmod(hash(provenance, cells), parts) AS part",
        "true AS is_record",
        f"provenance || array_join({cells}, '') || {trailing_commas} AS line",
    )
    names = F.transform("columns", lambda name: quote_field(_exported_name(name)))
    headers = layouts.select(
        "folder",
        "width",
        F.expr("explode(sequence(0L, parts - 1)) AS part"),
        F.expr("false AS is_record"),
        F.concat_ws(",", F.lit(",".join(PROVENANCE_COLUMNS)), names).alias("line"),
    )
    path = "format_string('%s/part-%05d-w%d.csv', folder, part, width) AS path"
    return headers.unionByName(records).selectExpr(path, "is_record", "line")


def _read_cells(spark: SparkSession, root: str, width: int) -> DataFrame:
    """Read non-empty cells, with folder and position, from CSV files of the given ``width``."""
    names = [*PROVENANCE_COLUMNS, *(f"c{index}" for index in range(width))]
    # Leaving a column unread makes the parser pad short records instead of raising for each.
    schema = ", ".join(f"{name} string" for name in [*names, "unread"])
    reader = csv_reader(spark).options(columnPruning=True, maxColumns=len(names) + 1)
    indexed_cells = f"""transform(
        array({", ".join(names)}), (cell, position) -> nvl2(cell, struct(position, cell), NULL))"""
    relative_path = (
        f"substring_index(_metadata.file_path, '/{root.rpartition('/')[2]}/', -1)"
    )
    folder = f"regexp_replace({relative_path}, '/[^/]*$', '')"
    filtered_reader = reader.options(
        recursiveFileLookup=True, pathGlobFilter=f"*-w{width}.csv"
    )
    return filtered_reader.csv(root, schema).selectExpr(
        f"url_decode(replace({folder}, '+', '%2B')) AS folder",
        "filetype = 'filetype' AS is_header",
        f"inline(array_compact({indexed_cells})) AS (position, cell)",
    )


def _compute_csv_stats(path: str, layouts: DataFrame) -> DataFrame:
    """Compute column statistics for the exported CSV files.

    Files of similar width are read together, and column names come from their header rows.
    """
    spark = layouts.sparkSession
    widths = [width for (width,) in layouts.select("width").distinct().collect()]
    raw_cells = union_all(_read_cells(spark, path, width) for width in widths or [1])
    cells = derive(raw_cells, name="IF(is_header, cell, NULL)")
    partial_stats = aggregate(
        cells,
        ["folder", "position", "name"],
        filled_count="count_if(NOT is_header)",
        total_length="sum(IF(is_header, 0, length(cell)))",
    )
    column_stats = aggregate(
        partial_stats,
        ["folder", "position"],
        name="max(name)",
        filled_count="sum(filled_count)",
        total_length="sum(total_length)",
    )
    # The file type (position 0) is always populated, so the maximum count is the row count.
    stats = derive(
        column_stats, master_rows="max(filled_count) OVER (PARTITION BY folder)"
    )
    data_columns = stats.where(f"position >= {len(PROVENANCE_COLUMNS)}").join(
        layouts, "folder"
    )
    return data_columns.select(
        "organization_code",
        unescape_reserved("name", PROVENANCE_COLUMNS).alias("column_name"),
        "master_rows",
        "filled_count",
        "total_length",
    )
