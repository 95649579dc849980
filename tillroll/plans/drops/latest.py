"""A landing area that holds only the latest delivery of each file."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.names import (
    file_class,
    folder_name,
    landing_folder,
    encode_path_segment,
)
from tillroll.operators.frames import aggregate, derive, latest_per_key
from tillroll.operators.joins import lookup_join
from tillroll.plans.drops.landing import json_lines, parse_landed
from tillroll.plans.drops.records import (
    DELIVERY_ORDER,
    FILE_KEY,
    CsvDrop,
    load_new_deliveries,
    routed_csv_files,
)
from tillroll.scratch import materialize
from tillroll.sources.named_files import (
    LINES_PER_PART,
    read_gzip_lines,
    write_text_files,
)
from tillroll.sources.tables import read_table
from tillroll.sources.warehouse import Warehouse

_MANIFEST_SCHEMA = (
    "organization_code string, file_name string, modified_at timestamp_ntz, file_id bigint,"
    " deliveries bigint, object_path string, locations array<string>"
)


class LatestLanding:
    """Store the latest delivery for each organization and file name as one logical object.

    Each run writes its latest deliveries to their object paths under its own folder, then
    publishes them atomically with their manifest rows. Other objects are left untouched, and
    superseded files are never read again. Large deliveries are split into multiple part files.
    """

    def __init__(self, warehouse: Warehouse):
        self._runs = warehouse.folder("latest_landing")

    def merge(self, deliveries: DataFrame, lines: DataFrame) -> None:
        """Upsert unprocessed deliveries. Older ones are counted but never overwrite newer data."""
        load_new_deliveries(self._runs, deliveries, lines, self._write_run)

    def manifest(self) -> DataFrame:
        """Return one row per object with its latest delivery, delivery count and file paths."""
        changes = self._runs.read_all("manifest", _MANIFEST_SCHEMA)
        return latest_per_key(changes, FILE_KEY, ["deliveries"])

    def records(self) -> DataFrame:
        """Return the current records, each with its ``object_path``."""
        objects = self.manifest().select("file_id", "object_path")
        return lookup_join(
            self._landed(), objects, ["file_id"], spread_by=["line_no"], how="inner"
        )

    def objects(self) -> DataFrame:
        """Return the manifest with each object's stored record count in ``records``."""
        record_counts = aggregate(self._landed(), ["file_id"], records="count(*)")
        return (
            self.manifest()
            .join(record_counts, "file_id", "left")
            .fillna(0, ["records"])
        )

    def superseded(self) -> DataFrame:
        """Return the ``path`` of each file that is no longer referenced and can be expired."""
        history = self._runs.read_all("manifest", _MANIFEST_SCHEMA)
        return _manifest_paths(history).subtract(_manifest_paths(self.manifest()))

    def _write_run(self, deliveries: DataFrame, lines: DataFrame, path: str) -> None:
        changes = materialize(self._manifest_changes(routed_csv_files(deliveries)))
        latest = CsvDrop.of(deliveries.join(changes, "file_id", "left_semi"), lines)
        with_paths = latest.files.withColumn(
            "written", _storage_paths(path.rpartition("/")[2])
        )
        target_path = F.expr("written[pmod(hash(line_no), size(written))]")
        records = json_lines(latest.with_files(with_paths), target_path, ["written"])
        all_paths = with_paths.selectExpr("explode(written) AS path")
        rows = records.unionByName(all_paths, allowMissingColumns=True)
        write_text_files(rows, self._runs.root, rest=f"{path}/quarantine")

        joined = changes.join(
            with_paths.select("file_id", "written"), "file_id", "left"
        )
        manifest = derive(joined, locations="coalesce(written, locations)").drop(
            "written"
        )
        manifest.write.parquet(f"{path}/manifest")

    def _landed(self) -> DataFrame:
        return parse_landed(
            read_gzip_lines(_manifest_paths(self.manifest()), self._runs.root)
        )

    def _manifest_changes(self, files: DataFrame) -> DataFrame:
        incoming = derive(
            files.select(*FILE_KEY, *DELIVERY_ORDER), deliveries="1L", is_new="true"
        )
        existing = derive(self.manifest().drop("object_path"), is_new="false")
        merged = aggregate(
            incoming.unionByName(existing, allowMissingColumns=True),
            FILE_KEY,
            winner="max(struct(modified_at, file_id))",
            deliveries="sum(deliveries)",
            locations="max(locations)",
            changed="bool_or(is_new)",
        )
        folder = landing_folder("organization_code", file_class("file_name"))
        object_path = F.concat(folder, _object_name()).alias("object_path")
        return merged.where("changed").select(
            *FILE_KEY, "winner.*", "deliveries", object_path, "locations"
        )


def _object_name() -> Column:
    return F.regexp_replace("file_name", r"\.csv\z", ".json.gz")


def _storage_paths(run_dir: str) -> Column:
    """Build a delivery's part file paths for a run: ``x.json.gz``, ``x.json.gz.1.gz``, etc."""
    folder = landing_folder(folder_name("organization_code"), "file_class")
    base = F.concat(F.lit(f"{run_dir}/"), folder, encode_path_segment(_object_name()))
    part_numbers = F.expr(f"sequence(0L, record_count DIV {LINES_PER_PART})")
    return F.transform(
        part_numbers,
        lambda n: F.when(n == 0, base).otherwise(F.format_string("%s.%d.gz", base, n)),
    )


def _manifest_paths(manifest: DataFrame) -> DataFrame:
    return manifest.selectExpr("explode(locations) AS path")


def landing_upsert_latest(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    backfill_before: str = "2024-01-01",
) -> DataFrame:
    """Upsert recent deliveries into the landing area, then backfill older ones.

    A redelivered file replaces its earlier version. Backfills never overwrite a newer version.
    """
    deliveries = read_table(spark, data_dir, "drop_files")
    lines = read_table(spark, data_dir, "drop_lines")
    landing = LatestLanding(warehouse or Warehouse(spark))
    is_backfill = F.col("modified_at") < F.lit(backfill_before).cast("timestamp_ntz")
    landing.merge(deliveries.where(~is_backfill), lines)
    landing.merge(deliveries.where(is_backfill), lines)
    return landing.objects().select(
        *FILE_KEY, "file_id", "deliveries", "object_path", "records"
    )
