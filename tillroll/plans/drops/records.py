"""Parse delivered CSV files, each with its own header, in a single pass over all their lines.

A file's first non-empty line is its header, and the remaining non-empty lines are its records.
A record is malformed if it has invalid quoting or more fields than the header. Records with
fewer fields are valid.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.delimited import split_fields, unique_names
from tillroll.functions.names import file_class, is_ingestible, table_name
from tillroll.functions.text import lower_case
from tillroll.operators.frames import aggregate, derive
from tillroll.operators.joins import lookup_join, prune_by_key_ranges
from tillroll.scratch import materialize
from tillroll.sources.tables import read_table
from tillroll.sources.versions import VersionedFolder

DELIVERY_ORDER = ("modified_at", "file_id")
FILE_KEY = ("organization_code", "file_name")
QUARANTINE_SCHEMA = "file_id bigint, line_no bigint, reason string, line_text string"
# SQL expression for a record's quarantine entry; null for valid records.
QUARANTINE_ENTRY = """IF(is_bad, struct(
    file_id, line_no, nvl2(fields, 'too_many_fields', 'misquoted') AS reason, line_text), NULL)"""


@dataclass(frozen=True)
class CsvDrop:
    """Delivered CSV files and their lines.

    ``files`` holds the delivery columns plus ``file_class``, ``table_name``, ``record_count``,
    ``header_line_no`` (null if there is no header) and ``header`` (empty if missing or
    misquoted).
    """

    files: DataFrame
    lines: DataFrame

    @classmethod
    def read(cls, spark: SparkSession, data_dir: str) -> "CsvDrop":
        """Read all CSV deliveries from the input tables in ``data_dir``."""
        return cls.of(
            read_table(spark, data_dir, "drop_files"),
            read_table(spark, data_dir, "drop_lines"),
        )

    @classmethod
    def of(
        cls, deliveries: DataFrame, lines: DataFrame, output_path: str | None = None
    ) -> "CsvDrop":
        """Filter ``deliveries`` to CSV files and parse their headers."""
        headers = aggregate(
            lines.where("line_text != ''"),
            ["file_id"],
            header_line_no="min(line_no)",
            header="min_by(line_text, line_no)",
            record_count="count(*) - 1",
        )
        files = routed_csv_files(deliveries).join(headers, "file_id", "left")
        parsed_columns = {
            "header": F.coalesce(split_fields("header"), F.array()),
            "record_count": F.zeroifnull("record_count"),
        }
        return cls(materialize(files.withColumns(parsed_columns), output_path), lines)

    def with_files(self, files: DataFrame) -> "CsvDrop":
        """Return a copy with the same lines and a filtered or enriched ``files`` DataFrame."""
        return CsvDrop(files, self.lines)

    def where(self, condition: Column | str) -> "CsvDrop":
        """Filter to the files that match ``condition``."""
        return self.with_files(self.files.where(condition))

    def records(self, *file_columns: Column | str) -> DataFrame:
        """Return all records with ``fields`` (null if misquoted), header ``width`` and ``is_bad``."""
        parsed = self.lines.where("line_text != ''").withColumn(
            "fields", split_fields("line_text")
        )
        files = self.files.select(
            "file_id", "header_line_no", F.expr("size(header) AS width"), *file_columns
        )
        joined = lookup_join(
            parsed,
            files,
            ["file_id"],
            spread_by=["line_no"],
            how="inner",
            key_source=self.lines,
        )
        records = joined.where("line_no > header_line_no").drop("header_line_no")
        return derive(records, is_bad="coalesce(array_size(fields) > width, true)")

    def good_records(self, *file_columns: Column | str) -> DataFrame:
        return self.records(*file_columns).where("NOT is_bad")

    def bad_records(self) -> DataFrame:
        """Return the records to quarantine, with the rejection reason and raw text."""
        entries = (
            self.records().where("is_bad").selectExpr(f"{QUARANTINE_ENTRY} AS entry")
        )
        return entries.select("entry.*")

    def keyed_records(
        self,
        *file_columns: Column | str,
        keys: Column | None = None,
        with_bad: bool = False,
    ) -> DataFrame:
        """Return valid records with ``keys`` and ``values``, matched by lowercase header name.

        The keys default to the file's sorted header names. Duplicate names resolve to the last
        occurrence, and missing fields are null. Set ``with_bad`` to include malformed records.
        """
        files = self.files.withColumn("_names", lowercase_header())
        records = self._arranged(
            files, json_keys("_names") if keys is None else keys, file_columns
        )
        return records if with_bad else records.where("NOT is_bad")

    def filled_records(
        self, *file_columns: Column | str, with_bad: bool = False
    ) -> DataFrame:
        """Return valid records with only their non-empty fields, sorted by unique column name.

        Records with the same content then compare equal regardless of a file's column order or
        column count. Set ``with_bad`` to include malformed records.
        """
        files = self.files.withColumn("_names", unique_names("header"))
        records = self._arranged(files, F.sort_array("_names"), file_columns)
        non_empty = "filter(arrays_zip(keys, values), cell -> cell.values != '')"
        cells = derive(
            records if with_bad else records.where("NOT is_bad"), _cells=non_empty
        )
        normalized = derive(
            cells, column_names="_cells.keys", column_values="_cells.values"
        )
        return normalized.drop("keys", "values", "_cells")

    def _arranged(
        self, files: DataFrame, keys: Column, file_columns: tuple
    ) -> DataFrame:
        """Align fields with ``keys``, resolving field indexes once per file, not per record."""
        last_index = "transform(keys, key -> size(_names) - array_position(reverse(_names), key))"
        indexed_files = derive(files.withColumn("keys", keys), _indexes=last_index)
        records = self.with_files(indexed_files).records(
            "keys", "_indexes", *file_columns
        )
        values_expr = "transform(_indexes, index -> get(fields, int(index)))"
        return derive(records, values=values_expr).drop("_indexes")


def routed_csv_files(deliveries: DataFrame) -> DataFrame:
    """Filter deliveries to ingestible CSV files and add ``file_class`` and ``table_name``."""
    routes = {
        "file_class": file_class("file_name"),
        "table_name": table_name("file_name"),
    }
    return deliveries.where(is_ingestible("file_name", ".csv")).withColumns(routes)


def lowercase_header() -> Column:
    return F.transform("header", lower_case)


def json_keys(lowercase_names: Column | str) -> Column:
    """Return a file's distinct lowercase header names, sorted by code point."""
    return F.sort_array(F.array_distinct(lowercase_names))


def load_new_deliveries(
    loads: VersionedFolder,
    deliveries: DataFrame,
    lines: DataFrame,
    write: Callable[[DataFrame, DataFrame, str], None],
) -> None:
    """Publish one incremental load for any deliveries that have not been processed yet.

    ``write`` receives the new deliveries, a superset of their lines, and the output path. The
    delivery manifest is published together with the output, so an interrupted run neither loses
    nor duplicates a delivery.
    """
    if loads.latest:
        processed = loads.read_all("deliveries", "file_id bigint")
        deliveries = deliveries.join(processed, "file_id", "left_anti")
        if deliveries.isEmpty():
            return

    def write_version(path: str) -> None:
        batch = materialize(deliveries, f"{path}/deliveries")
        write(
            batch,
            prune_by_key_ranges(lines, batch, "file_id") if loads.latest else lines,
            path,
        )

    loads.publish(write_version)
