"""Profiling jobs for the stored datasets: a catalog, summary statistics and column profiles."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, count, inline, lit

from yieldmart import filesystem
from yieldmart.functions.columns import record
from yieldmart.jobs import job
from yieldmart.operators import profiling
from yieldmart.operators.joins import union_by_name
from yieldmart.plans.transform import historical_facts, target_dimension
from yieldmart.schemas import INPUT_TABLES, compare_schemas
from yieldmart.session import run_concurrently
from yieldmart.sinks.warehouse import warehouse_type
from yieldmart.sinks.workspace import Workspace
from yieldmart.sources.tables import read_parquet, table_path


def _describe_datasets(
    spark: SparkSession,
    data_dir: str,
    datasets: Sequence[str],
    profile_fn: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Apply ``profile_fn`` to each dataset. Accepts any Parquet table in ``data_dir``, even with no declared schema."""

    def profile_dataset(name: str) -> DataFrame:
        df = read_parquet(spark, table_path(data_dir, name), INPUT_TABLES.get(name))
        return profile_fn(df).select(lit(name).alias("dataset"), "*")

    return union_by_name(
        run_concurrently(spark, *[partial(profile_dataset, name) for name in datasets])
    )


@job
def schema_summary(
    spark: SparkSession,
    data_dir: str,
    *,
    datasets: Sequence[str] = ("pool_points", "pools"),
) -> DataFrame:
    """Compute summary statistics for each dataset based on its column types."""
    return _describe_datasets(spark, data_dir, datasets, profiling.schema_summary)


@job
def numeric_profile(
    spark: SparkSession,
    data_dir: str,
    *,
    datasets: Sequence[str] = ("pool_points", "pools"),
) -> DataFrame:
    """Compute the range, mean, exact median and spread of each numeric column."""
    return _describe_datasets(spark, data_dir, datasets, profiling.numeric_profile)


@job
def categorical_profile(
    spark: SparkSession,
    data_dir: str,
    *,
    datasets: Sequence[str] = ("pool_points", "pools", "protocols"),
) -> DataFrame:
    """Count the distinct values in each string column, and list them if there are at most ten."""
    return _describe_datasets(spark, data_dir, datasets, profiling.categorical_profile)


@job
def null_profile(
    spark: SparkSession,
    data_dir: str,
    *,
    datasets: Sequence[str] = ("pool_points", "pools", "pool_snapshots", "protocols"),
) -> DataFrame:
    """Compute the count and percentage of missing values in each column."""
    return _describe_datasets(spark, data_dir, datasets, profiling.null_profile)


def _build_catalog_entry(
    name: str, df: DataFrame, size_bytes: int, is_series: bool
) -> DataFrame:
    columns = [
        record(
            column_name=field.name,
            position=position,
            warehouse_type=warehouse_type(field.dataType),
        )
        for position, field in enumerate(df.schema, start=1)
    ]
    return df.agg(count("*").alias("row_count")).select(
        lit(name).alias("dataset"),
        inline(array(*columns)),
        "row_count",
        lit(len(columns)).alias("column_count"),
        lit(size_bytes).cast("bigint").alias("size_bytes"),
        lit(is_series).alias("is_series"),
    )


@job
def dataset_catalog(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    datasets: Sequence[str] = (
        "pool_points",
        "pools",
        "pool_snapshots",
        "protocols",
        "load_log",
    ),
) -> DataFrame:
    """Return one row per stored column, with its warehouse type and its dataset's size.

    ``is_series`` indicates whether a dataset matches the raw series schema. On a mismatch, the report
    includes the expected and actual schemas.
    """
    paths = {name: table_path(data_dir, name) for name in datasets}
    dfs = run_concurrently(
        spark, *[partial(read_parquet, spark, path) for path in paths.values()]
    )
    dfs_by_name = dict(zip(paths, dfs, strict=True))
    schema_checks = {
        name: compare_schemas(df.schema, INPUT_TABLES["pool_points"])
        for name, df in dfs_by_name.items()
    }
    Workspace.open(spark, out_dir, "dataset_catalog").report(
        series_schema=schema_checks
    )
    return union_by_name(
        _build_catalog_entry(
            name,
            df,
            filesystem.size_bytes(spark, paths[name]),
            schema_checks[name]["matches"],
        )
        for name, df in dfs_by_name.items()
    )


@job
def dimension_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the target pool dimension: size, cardinality, token list lengths, total TVL and mean yields."""
    return profiling.dimension_summary(target_dimension(spark, data_dir))


@job
def fact_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the fact table: size, pool count, date range, total TVL and mean yields."""
    return profiling.fact_summary(historical_facts(spark, data_dir))
