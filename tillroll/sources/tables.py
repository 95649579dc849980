"""Input table schemas and readers. Each table is a file or folder named ``<table>.parquet``."""

from collections.abc import Iterator, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tillroll.sources import filesystem

SCHEMAS = {
    "receipts": (
        "id bigint, customer_id bigint, retailer_id string, total_price string, created_at string"
    ),
    "receiptitemdetails": (
        "receipt_item_id bigint, receipt_id bigint, global_product_id string, brand_id string,"
        " primary_category_id string, secondary_category_id string, tertiary_category_id string"
    ),
    "receiptitems": "receipt_item_id bigint, price string, quantity string",
    "customers": "id bigint, gender string, birth_date string, education string, state string",
    "retailers": "id bigint, retailer_type string",
    "brands": "id bigint, name string",
    "productcategories": "id bigint, name string",
    "drop_files": (
        "file_id bigint, organization_code string, file_name string, file_owner string,"
        " created_at timestamp_ntz, modified_at timestamp_ntz"
    ),
    "drop_lines": "file_id bigint, line_no bigint, line_text string",
    "workbooks": (
        "file_id bigint, organization_code string, file_name string, file_owner string,"
        " created_at timestamp_ntz, modified_at timestamp_ntz, content binary"
    ),
    "specimens": "specimen_id bigint, era string, breadth int, height int, depth int, aperture int",
    "patients": (
        "patient_id bigint, age double, sex double, bmi double, pressure double, serum_1 double,"
        " serum_2 double, serum_3 double, serum_4 double, serum_5 double, serum_6 double,"
        " progression double"
    ),
    "embeddings": "vec_id bigint, embedding array<float>, label int",
}

MAX_FILES_PER_BATCH = 2000

Tables = Mapping[str, DataFrame]


class TableFolder(Tables):
    """A lazily loaded mapping of table names to DataFrames for one data folder.

    Keyword arguments override the stored table of the same name.
    """

    def __init__(self, spark: SparkSession, data_dir: str, **overrides: DataFrame):
        self._spark = spark
        self._data_dir = data_dir
        self._opened = overrides

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._opened:
            self._opened[name] = read_table(self._spark, self._data_dir, name)
        return self._opened[name]

    def __iter__(self) -> Iterator[str]:
        return iter(SCHEMAS)

    def __len__(self) -> int:
        return len(SCHEMAS)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return read_parquet(spark, [f"{data_dir}/{name}.parquet"], SCHEMAS[name])


def read_optional_table(
    spark: SparkSession, data_dir: str, name: str, schema: str
) -> DataFrame:
    """Read a table, or return an empty DataFrame if it doesn't exist yet."""
    path = f"{data_dir}/{name}.parquet"
    return read_parquet(spark, [path] if filesystem.exists(spark, path) else [], schema)


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table as a stream; files added to its folder arrive as new rows."""
    reader = spark.readStream.schema(SCHEMAS[name])
    # A file stream accepts a single file only if the path is a glob pattern, hence the braces.
    path_glob = f"{data_dir}/{{{name}.parquet}}"
    return reader.option("maxFilesPerTrigger", MAX_FILES_PER_BATCH).parquet(path_glob)


def read_parquet(
    spark: SparkSession, paths: Sequence[str], schema: StructType | str
) -> DataFrame:
    """Read Parquet data with an explicit schema. The result is empty if ``paths`` is empty."""
    return spark.read.schema(schema).parquet(*paths)
