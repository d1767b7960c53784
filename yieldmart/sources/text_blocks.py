"""Reading of text files of any size as small *blocks*. Sorting by ``place`` restores their original order."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    concat,
    floor,
    lit,
    monotonically_increasing_id,
    replace,
    sort_array,
    struct,
    url_decode,
)

from yieldmart.functions.columns import record
from yieldmart.sources.tables import require_path

BLOCK_KEY = ["file", "file_name", "place"]


def concat_ordered_text(order_by: str, separator: str = "") -> Column:
    """Return an aggregate that concatenates a group's ``text`` values, sorted by ``order_by``."""
    return array_join(
        sort_array(collect_list(struct(order_by, "text")))["text"], separator
    )


def read_blocks(
    spark: SparkSession,
    path: str,
    line_sep: str,
    lines_per_block: int,
    file_filter: Column | None = None,
) -> DataFrame:
    """Read files as blocks of ``text``, optionally filtered by ``file_name``. Tasks read splits, not whole files.

    Every block ends with ``line_sep``. Use ``file_size`` to tell whether the final separator was in the source file.
    """
    lines = spark.read.text(require_path(spark, path), lineSep=line_sep).select(
        col("_metadata.file_path").alias("file"),
        url_decode(replace("_metadata.file_name", lit("+"), lit("%2B"))).alias(
            "file_name"
        ),
        col("_metadata.file_block_start").alias("range"),
        col("_metadata.file_size").alias("file_size"),
        col("value").alias("text"),
    )
    filtered = lines if file_filter is None else lines.filter(file_filter)
    numbered = filtered.withColumn("number", monotonically_increasing_id())
    keyed = numbered.withColumn(
        "place", record(range=col("range"), run=floor(col("number") / lines_per_block))
    )
    text = concat(concat_ordered_text("number", line_sep), lit(line_sep))
    return keyed.groupBy(*BLOCK_KEY, "file_size").agg(text.alias("text"))
