"""Corpus table reader, plus column expressions and joins shared by several operators."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count_if,
    lit,
    pmod,
    row_number,
    sha2,
    sort_array,
    struct,
    substring,
    transform,
    unhex,
    xxhash64,
)

from yieldmart.functions.columns import ColumnLike
from yieldmart.session import get_shuffle_partitions
from yieldmart.sources.tables import read_parquet, table_path

# A word is a sequence of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def read_corpus(
    spark: SparkSession, data_dir: str, table: str = "documents"
) -> DataFrame:
    return read_parquet(spark, table_path(data_dir, table))


def text_or_empty(column: ColumnLike = "text") -> Column:
    return coalesce(column, lit(""))


def digest(value: Column) -> Column:
    """Return the first 16 bytes of the SHA-256 hash, to be shuffled in place of the full text."""
    return substring(unhex(sha2(value, 256)), 1, 16)


def text_key() -> Column:
    """Return a hash key shared by documents with identical text."""
    return digest(text_or_empty())


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once, however often ``body`` references it inside its lambdas."""
    return transform(array(value), lambda bound: body(bound))[0]


def temp_column_name(prefix: str) -> str:
    """Return a temporary column name that will not collide with the caller's columns."""
    return f"{prefix}_{uuid.uuid4().hex}"


def join_results(df: DataFrame, key: Column, results: DataFrame) -> DataFrame:
    """Left join ``results``, which has one row per ``key``, onto ``df``.

    Unmatched rows get nulls, and result columns replace existing columns of the same name. As in
    :func:`yieldmart.operators.joins.join_lookup`, the join uses dedicated shuffles so that adaptive query
    execution can split skewed keys.
    """
    left_key = temp_column_name("key")
    right_key = temp_column_name("key")
    keyed = df.withColumn(left_key, key).drop(
        *[name for name in results.columns if name != "key"]
    )
    condition = (col(left_key) == col(right_key)) & (
        F.hash(left_key) == F.hash(right_key)
    )
    return keyed.join(
        results.withColumnRenamed("key", right_key), condition, "left"
    ).drop(left_key, right_key)


def deduplicate_by_key(df: DataFrame, key: str) -> DataFrame:
    """Keep one arbitrary row per ``key``. Each task deduplicates locally first, so a hot key shuffles few rows."""
    row_num = temp_column_name("copy")
    numbered = df.withColumn(
        row_num, row_number().over(Window.partitionBy(key).orderBy(key))
    )
    return numbered.filter(col(row_num) == 1).drop(row_num)


def merge_spans(spans: DataFrame, output_col: str) -> DataFrame:
    """Merge overlapping or adjacent (``start``, ``end``) spans into a sorted array for each text ``key``."""
    window = Window.partitionBy("key").orderBy("start", "end")
    max_prev_end = F.max("end").over(window.rowsBetween(Window.unboundedPreceding, -1))
    flagged = spans.select(
        "key", "start", "end", (col("start") > max_prev_end).alias("after_gap")
    )
    runs = flagged.withColumn("run", count_if("after_gap").over(window)).groupBy(
        "key", "run"
    )
    merged = runs.agg(
        struct(F.min("start").alias("start"), F.max("end").alias("end")).alias("span")
    )
    return merged.groupBy("key").agg(sort_array(collect_list("span")).alias(output_col))


def with_group_row_number(
    df: DataFrame, group_col: str, id_cols: Sequence[str], output_col: str
) -> DataFrame:
    """Add consecutive zero-based row numbers per ``group_col``, using salting to handle large groups.

    Each group is salted by a hash of ``id_cols``, with as many salts as shuffle partitions. Rows are numbered
    within their salt and then offset by the row counts of the preceding salts, so the numbers do not depend on
    the order or partitioning of ``df``. The input is read twice.
    """
    salt = temp_column_name("salt")
    offset = temp_column_name("offset")
    salted = df.withColumn(
        salt, pmod(xxhash64(*id_cols), lit(get_shuffle_partitions(df.sparkSession)))
    )
    preceding_count = F.sum("count").over(
        Window.partitionBy(group_col).orderBy(salt)
    ) - col("count")
    offsets = (
        salted.groupBy(group_col, salt)
        .count()
        .select(group_col, salt, preceding_count.alias(offset))
    )
    local_index = (
        row_number().over(Window.partitionBy(group_col, salt).orderBy(*id_cols)) - 1
    )
    return (
        salted.join(offsets, [group_col, salt])
        .withColumn(output_col, col(offset) + local_index)
        .drop(salt, offset)
    )
