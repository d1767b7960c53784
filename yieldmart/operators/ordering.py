"""Sorting, ranking and row numbering without moving a whole table to a single partition."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    broadcast,
    col,
    count,
    desc,
    desc_nulls_first,
    monotonically_increasing_id,
    spark_partition_id,
)

from yieldmart.functions.columns import ColumnLike
from yieldmart.session import checkpoint_frame, get_shuffle_partitions


def sort_globally(df: DataFrame, *order_by: ColumnLike) -> DataFrame:
    """Sort across all partitions.

    The source partition id breaks ties, so even a heavily skewed sort key is spread
    across many tasks.
    """
    return (
        df.withColumn("_origin", spark_partition_id())
        .orderBy(*order_by, "_origin")
        .drop("_origin")
    )


def sort_without_coalescing(df: DataFrame, *order_by: ColumnLike) -> DataFrame:
    """Sort like :func:`sort_globally`, but keep all shuffle partitions to preserve write and read parallelism."""
    with_partition_id = df.withColumn("_origin", spark_partition_id())
    partitioned_df = with_partition_id.repartitionByRange(
        get_shuffle_partitions(df.sparkSession), *order_by, "_origin"
    )
    return partitioned_df.drop("_origin").sortWithinPartitions(*order_by)


def nulls_first(column: str, descending: bool = False) -> Column:
    """Return the sort order for listings, with nulls first in either direction so they are easy to spot."""
    return desc_nulls_first(column) if descending else asc_nulls_first(column)


def top_n_rows(df: DataFrame, n: int) -> DataFrame:
    """Return the first ``n`` rows of a sorted DataFrame, with a 1-based ``position``."""
    position = (monotonically_increasing_id() + 1).cast("int")
    return df.limit(n).coalesce(1).select(position.alias("position"), "*")


def top_n_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[ColumnLike], n: int
) -> DataFrame:
    """Return the first ``n`` rows per key, with a 1-based ``position``.

    Spark applies the limit in each task before the shuffle, so few rows are shuffled even for a skewed key.
    """
    position = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("position", position).filter(col("position") <= n)


def last_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the row with the greatest ``order_by`` values per key. Handles skew like :func:`top_n_per_key`."""
    row_number = F.row_number().over(
        Window.partitionBy(*keys).orderBy(*[desc(name) for name in order_by])
    )
    return (
        df.withColumn("_recency", row_number)
        .filter(col("_recency") == 1)
        .drop("_recency")
    )


def with_global_row_number(df: DataFrame, *order_by: ColumnLike) -> DataFrame:
    """Sort all rows and prepend a consecutive, 1-based ``position`` column.

    Rows are range-partitioned, sorted and numbered within each partition. The result is checkpointed
    because range bounds are sampled and can differ between evaluations. Row numbers are then offset by
    the row count of the preceding partitions, using a lookup table with one row per partition.
    """
    sorted_df = sort_globally(df, *order_by).select(
        "*",
        spark_partition_id().alias("_range"),
        monotonically_increasing_id().alias("_serial"),
    )
    sorted_df = checkpoint_frame(sorted_df)
    partition_sizes = sorted_df.groupBy("_range").agg(
        count("*").alias("size"), F.min("_serial").alias("first_serial")
    )
    preceding_count = F.sum("size").over(Window.orderBy("_range")) - col("size")
    offsets = partition_sizes.select(
        "_range", (preceding_count + 1 - col("first_serial")).alias("_offset")
    )
    with_offsets = sorted_df.join(broadcast(offsets), "_range")
    position = col("_serial") + col("_offset")
    return with_offsets.select(position.alias("position"), *df.columns)
