"""Test helpers for building small input tables and comparing results."""

import math
import uuid
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from datetime import datetime, timedelta
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tillroll.plain_sql import load_sql
from tillroll.sources.tables import SCHEMAS

ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "binary": pa.binary(),
    "timestamp_ntz": pa.timestamp("us"),
    "array<float>": pa.list_(pa.float32()),
}


class SimulatedCrash(Exception):
    """Raised to simulate a job being killed."""


def add_rows(data_dir: Path, **tables: Iterable[Sequence]) -> str:
    """Append one Parquet file to each named table, creating all tables on first use.

    Rows shorter than the schema are padded with nulls.
    """
    for name, schema_ddl in SCHEMAS.items():
        table_dir = data_dir / f"{name}.parquet"
        if table_dir.exists() and name not in tables:
            continue
        table_dir.mkdir(parents=True, exist_ok=True)
        columns = [column.split() for column in schema_ddl.split(",")]
        schema = pa.schema(
            [(column, ARROW_TYPES[data_type]) for column, data_type in columns]
        )
        records = [dict(zip(schema.names, row)) for row in tables.get(name, [])]
        part_file = table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet"
        pq.write_table(pa.Table.from_pylist(records, schema), part_file)
    return str(data_dir)


def add_delivery(
    data_dir: Path,
    file_id: int,
    file_name: str,
    lines: Sequence[str],
    organization: str = "acme",
    day: int | None = None,
) -> str:
    """Add one file delivery. Its timestamp increases with ``file_id`` unless ``day`` is set."""
    timestamp = datetime(2024, 3, 1, 7, 4, 9) + timedelta(
        days=file_id if day is None else day
    )
    return add_rows(
        data_dir,
        drop_lines=[(file_id, line_no, line) for line_no, line in enumerate(lines, 1)],
        drop_files=[(file_id, organization, file_name, "owner", timestamp, timestamp)],
    )


def collect_rows(df: DataFrame) -> list[tuple]:
    return list(zip(*(column.to_pylist() for column in df.toArrow().columns)))


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def jobs_started(spark: SparkSession) -> Iterator[list[int]]:
    """Yield a list that is populated on exit with the IDs of the Spark jobs run in the block."""
    job_group, job_ids = uuid.uuid4().hex, []
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", job_group)
    yield job_ids
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    job_ids += spark.sparkContext.statusTracker().getJobIdsForGroup(job_group)


def run_sql(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB query on the tables in ``data_dir`` and return its column names and rows."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            path = Path(data_dir, f"{name}.parquet")
            source = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{source}')"
            )
        result = connection.sql(sql)
        return list(result.columns), result.fetchall()


def assert_matches_sql(df: DataFrame, data_dir: str, query_name: str) -> None:
    columns, expected = run_sql(data_dir, load_sql(query_name))
    assert df.columns == columns
    assert_same_rows(collect_rows(df), expected)


def assert_same_rows(
    actual: DataFrame | Iterable[Sequence], expected: Iterable[Sequence]
) -> None:
    """Assert that the rows match in any order, comparing floats with a tolerance of 1e-9."""
    if isinstance(actual, DataFrame):
        actual = collect_rows(actual)
    actual = sorted(actual, key=_sort_key)
    expected = sorted(expected, key=_sort_key)
    for got, wanted in zip(actual, expected):
        matches = len(got) == len(wanted) and all(map(_values_match, got, wanted))
        assert (
            matches
        ), f"{tuple(got)} != {tuple(wanted)} ({len(actual)} and {len(expected)} rows)"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def _sort_key(row: Sequence) -> tuple:
    exact_values = [_format_exact_value(value) for value in row]
    return exact_values, [value for value in row if isinstance(value, float)]


def _format_exact_value(value: object) -> str:
    if isinstance(value, float):
        return ""
    return f"{value:.8f}" if isinstance(value, Decimal) else repr(value)


def _values_match(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return got == wanted
