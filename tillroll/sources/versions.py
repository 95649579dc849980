"""Atomic, versioned writes on plain files.

Each write goes to a new numbered folder and is committed by creating a marker file. A failed or
interrupted job leaves earlier output intact, and nothing is ever deleted. Concurrent writers to
the same folder are not supported.
"""

import re
import uuid
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tillroll.sources import filesystem
from tillroll.sources.tables import read_parquet

_MARKERS_FOLDER = "_published"
_VERSION_NAME = re.compile(
    r"v(?P<number>[0-9]{8})-(?P<label>[A-Za-z0-9_-]+)-[0-9a-f]{8}"
)


@dataclass(frozen=True)
class Version:
    """A published write and the path to its data."""

    number: int
    label: str
    path: str


class VersionedFolder:
    """A folder whose published versions are listed, oldest first, in ``versions``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        markers = map(
            _VERSION_NAME.fullmatch,
            filesystem.list_names(spark, f"{root}/{_MARKERS_FOLDER}"),
        )
        self.versions = [
            Version(int(marker["number"]), marker["label"], f"{root}/{marker[0]}")
            for marker in markers
            if marker
        ]

    @property
    def latest(self) -> Version | None:
        return self.versions[-1] if self.versions else None

    def find(self, label: str) -> Version | None:
        return next(
            (version for version in self.versions if version.label == label), None
        )

    def publish(
        self, write_fn: Callable[[str], object], label: str | None = None
    ) -> Version:
        """Call ``write_fn`` with a new version's path, and publish the version on success.

        ``label`` is an idempotency key: if it is already published, the existing version is
        returned without calling ``write_fn``.
        """
        if label and (existing_version := self.find(label)):
            return existing_version
        number = self.latest.number + 1 if self.latest else 1
        label = label or "run"
        name = f"v{number:08d}-{label}-{uuid.uuid4().hex[:8]}"
        if not _VERSION_NAME.fullmatch(name):
            raise ValueError(
                f"A label may hold only letters, digits, '_' and '-': {label!r}"
            )
        version = Version(number, label, f"{self.root}/{name}")
        write_fn(version.path)
        filesystem.create_file(self.spark, f"{self.root}/{_MARKERS_FOLDER}/{name}")
        self.versions.append(version)
        return version

    def paths(self, subfolder: str) -> list[str]:
        """Return the path to ``subfolder`` in every published version."""
        return [f"{version.path}/{subfolder}" for version in self.versions]

    def read_all(self, subfolder: str, schema: StructType | str) -> DataFrame:
        """Read the Parquet data in ``subfolder`` across all published versions."""
        return read_parquet(self.spark, self.paths(subfolder), schema)
