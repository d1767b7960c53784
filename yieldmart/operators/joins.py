"""Helpers for joining the potentially skewed time series to lookup tables that grow with the pool count."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, xxhash64


def join_lookup(
    df: DataFrame, lookup_df: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a potentially skewed ``df`` to a ``lookup_df`` with few rows per key.

    No broadcast hint is used: Spark broadcasts the lookup table if it is under the session's threshold.
    Otherwise, adaptive query execution (AQE) splits skewed partitions across tasks. It only does so when
    the join's shuffles are not shared with an upstream or downstream aggregation or window. Adding a
    hash of the key to the join keys guarantees that.
    """
    join_keys = [on] if isinstance(on, str) else list(on)
    key_hash = xxhash64(*join_keys).alias("_key_hash")
    joined_df = df.select("*", key_hash).join(
        lookup_df.select("*", key_hash), ["_key_hash", *join_keys], how
    )
    return joined_df.drop("_key_hash")


def filter_by_projects(
    df: DataFrame, projects: DataFrame | Iterable[str], column: str = "protocol_slug"
) -> DataFrame:
    """Return rows whose ``column`` is in ``projects``, given as slugs or a DataFrame with a ``slug`` column."""
    if isinstance(projects, DataFrame):
        return df.join(
            projects.select(col("slug").alias("_slug")),
            col(column) == col("_slug"),
            "semi",
        )
    return df.filter(col(column).isin(sorted(projects)))


def count_rows_by_key(
    df: DataFrame, key: str, count_col: str, as_key: str | None = None
) -> DataFrame:
    """Count rows per ``key`` into ``count_col``. The result has one row per key, so it joins without skew."""
    return df.groupBy(col(key).alias(as_key or key)).agg(count("*").alias(count_col))


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union one or more DataFrames, matching columns by name."""
    return reduce(lambda acc, df: acc.unionByName(df), dfs)
