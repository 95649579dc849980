"""File inventory, table routing, schema drift and change detection for deliveries."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession

from tillroll.functions.names import is_ingestible, landing_folder
from tillroll.operators.frames import aggregate, derive
from tillroll.operators.joins import lookup_join
from tillroll.operators.ordering import with_row_index, with_lag
from tillroll.plans.drops.records import (
    DELIVERY_ORDER,
    FILE_KEY,
    CsvDrop,
    lowercase_header,
    routed_csv_files,
)
from tillroll.scratch import materialize
from tillroll.sources.tables import read_table


def file_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each delivered file's owner, timestamps and size, and flag ingestible CSV files."""
    sizes = aggregate(
        read_table(spark, data_dir, "drop_lines"),
        ["file_id"],
        line_count="count(*)",
        size_bytes="sum(octet_length(line_text) + 1L)",
    )
    files = read_table(spark, data_dir, "drop_files")
    flagged = files.withColumn("is_csv", is_ingestible("file_name", ".csv"))
    return flagged.join(sizes, "file_id", "left").fillna(
        0, ["line_count", "size_bytes"]
    )


def table_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each CSV file name to its class, folder and table, and count the names per table."""
    file_keys = read_table(spark, data_dir, "drop_files").select(*FILE_KEY)
    routes = routed_csv_files(file_keys.distinct())
    counts = aggregate(
        routes, ["table_name"], names_in_table="count(DISTINCT file_name)"
    )
    with_counts = lookup_join(
        routes,
        counts,
        ["table_name"],
        spread_by=FILE_KEY,
        key_source=routed_csv_files(file_keys),
    )
    return with_counts.select(
        *FILE_KEY,
        "file_class",
        landing_folder("organization_code", "file_class").alias("landing_folder"),
        "table_name",
        "names_in_table",
    )


def header_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find redelivered files with added, removed or reordered columns, ignoring case."""
    files = CsvDrop.read(spark, data_dir).files.where("size(header) > 0")
    headers = files.select(
        *FILE_KEY, *DELIVERY_ORDER, lowercase_header().alias("names")
    )
    with_previous = with_lag(
        headers,
        FILE_KEY,
        DELIVERY_ORDER,
        {"file_id": "previous_file_id", "names": "before"},
    )
    return with_previous.where("names != before").selectExpr(
        "file_id",
        "previous_file_id",
        *FILE_KEY,
        "sort_array(array_except(names, before)) AS added",
        "sort_array(array_except(before, names)) AS removed",
    )


def skip_unchanged_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each CSV delivery as new, changed or skippable (identical to the previous one)."""
    lines = read_table(spark, data_dir, "drop_lines")
    files = read_table(spark, data_dir, "drop_files").where(
        is_ingestible("file_name", ".csv")
    )
    file_digests = with_digests(files.select(*FILE_KEY, *DELIVERY_ORDER), lines)
    compared = compare_with_previous(file_digests, lines, DELIVERY_ORDER)
    return compared.select("file_id", *FILE_KEY, "previous_file_id", "decision")


def with_digests(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Add each file's line count and checksum as ``digest`` (null for empty files)."""
    digest = "struct(count(*) AS lines, bit_xor(xxhash64(line_text)) AS checksum)"
    return files.join(aggregate(lines, ["file_id"], digest=digest), "file_id", "left")


def compare_with_previous(
    file_digests: DataFrame,
    lines: DataFrame,
    order: Sequence[str],
    wanted: Column | str = "true",
) -> DataFrame:
    """Compare each file matching the ``wanted`` filter with its previous delivery.

    Adds ``previous_file_id`` and a ``decision`` of new, changed or skip. Digests rule out most
    pairs without shuffling any text. Pairs with matching digests are compared line by line, so a
    checksum collision cannot cause a changed file to be skipped.
    """
    lag_columns = {"file_id": "previous_file_id", "digest": "before"}
    with_previous = with_lag(file_digests, FILE_KEY, order, lag_columns).where(wanted)
    digest_matches = with_previous.where("digest = before")
    decision = """
        CASE WHEN previous_file_id IS NULL THEN 'new'
             WHEN digest <=> before AND differs IS NULL THEN 'skip'
             ELSE 'changed' END"""
    compared = with_previous.join(
        _find_changed_files(digest_matches, lines), "file_id", "left"
    )
    return derive(compared, decision=decision).drop("before", "differs")


def _find_changed_files(pairs: DataFrame, lines: DataFrame) -> DataFrame:
    """Return the files that differ from their previous delivery at any line position."""
    pair_files = materialize(
        pairs.selectExpr(
            "file_id AS pair_id", "explode(array(file_id, previous_file_id)) AS side"
        )
    ).withColumnRenamed("side", "file_id")
    pair_lines = lookup_join(
        lines, pair_files, ["file_id"], spread_by=["line_no"], how="inner"
    )
    indexed = with_row_index(
        pair_lines, ["pair_id", "file_id"], ["line_no"], "position"
    )
    occurrences = aggregate(
        indexed, ["pair_id", "position", "line_text"], sides="count(*)"
    )
    unmatched = occurrences.where("sides = 1").selectExpr("pair_id AS file_id")
    return derive(unmatched.distinct(), differs="true")
