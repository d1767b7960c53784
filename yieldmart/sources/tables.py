"""Readers for stored datasets with declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bit_xor, lit, xxhash64
from pyspark.sql.types import StructType

from yieldmart import filesystem
from yieldmart.errors import MissingDatasetError
from yieldmart.schemas import INPUT_TABLES, require_schema
from yieldmart.sources.conform import conform_to_schema


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def require_path(spark: SparkSession, path: str) -> str:
    if not filesystem.exists(spark, path):
        raise MissingDatasetError(f"Dataset not found: {path}")
    return path


def empty_frame(spark: SparkSession, schema: StructType) -> DataFrame:
    return spark.range(0).select(
        *[lit(None).cast(field.dataType).alias(field.name) for field in schema]
    )


def read_parquet(
    spark: SparkSession, path: str, schema: StructType | None = None
) -> DataFrame:
    """Read a Parquet dataset, inferring the schema unless one is given."""
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(require_path(spark, path))


def read_or_empty(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a Parquet dataset, or return an empty DataFrame if it does not exist."""
    if filesystem.exists(spark, path):
        return spark.read.schema(schema).parquet(path)
    return empty_frame(spark, schema)


def read_latest(
    spark: SparkSession, pattern: str, schema: StructType | None = None
) -> DataFrame:
    """Read the most recently completed Parquet dataset that matches a glob pattern."""
    success_marker = filesystem.find_latest_path(spark, f"{pattern}/_SUCCESS")
    if success_marker is None:
        raise MissingDatasetError(f"No complete dataset matches {pattern}")
    return read_parquet(spark, success_marker.removesuffix("/_SUCCESS"), schema)


def read_with_schema_check(
    spark: SparkSession, path: str, schema: StructType
) -> DataFrame:
    """Read a Parquet dataset and validate its footer schema against ``schema``."""
    df = read_parquet(spark, path)
    require_schema(df.schema, schema, path)
    return df


def read_table(
    spark: SparkSession, data_dir: str, name: str, *, check: bool = False
) -> DataFrame:
    """Read an input table with its declared schema.

    With ``check``, the stored schema is validated first. Drifted types are cast to the declared ones, and
    an error is raised if a column is missing or a cast would lose values.
    """
    path = table_path(data_dir, name)
    schema = INPUT_TABLES[name]
    return (
        conform_to_schema(read_parquet(spark, path), schema, name)
        if check
        else read_parquet(spark, path, schema)
    )


def read_series_and_listing(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "pool_points"), read_table(
        spark, data_dir, "pools"
    )


def read_all_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the union of the current pool listing and all historical snapshots."""
    snapshots = read_table(spark, data_dir, "pool_snapshots").drop("snapshot_date")
    return read_table(spark, data_dir, "pools").unionByName(snapshots)


def compute_input_fingerprint(spark: SparkSession, data_dir: str, *names: str) -> int:
    """Hash the file metadata of the input tables to detect added, deleted or rewritten files. No file is opened."""
    paths = [
        path
        for name in names
        if filesystem.exists(spark, path := table_path(data_dir, name))
    ]
    if not paths:
        return 0
    files = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .load(paths)
    )
    return (
        files.select(bit_xor(xxhash64("path", "length", "modificationTime"))).first()[0]
        or 0
    )


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read an input table as a streaming file source."""
    path = require_path(spark, table_path(data_dir, name))
    reader = spark.readStream.schema(INPUT_TABLES[name])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if filesystem.is_dir(spark, path):
        return reader.parquet(path)
    # A streaming file source requires a directory or a glob, so match a single file with a one-alternative glob.
    return reader.parquet(table_path(data_dir, "{" + name + "}"))
