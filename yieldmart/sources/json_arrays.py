"""Splitting of files that hold one large JSON array into small arrays that can be parsed in parallel.

A file is read as *blocks* of text that end at a closing brace. Tracking quote state and nesting depth across blocks
identifies the braces that end a record, as opposed to those inside a string or an object. The text between two
such boundaries is a *chunk*. Once its brackets are balanced on both sides, a chunk is a standalone JSON document,
and a file is valid if and only if all its chunks are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    count_if,
    first,
    lead,
    left,
    length,
    lit,
    max_by,
    min_by,
    octet_length,
    posexplode,
    regexp_extract_all,
    regexp_replace,
    repeat,
    replace,
    when,
)

from yieldmart.functions.columns import record
from yieldmart.session import get_shuffle_partitions
from yieldmart.sinks.scratch import ScratchSpace
from yieldmart.sources.text_blocks import BLOCK_KEY, concat_ordered_text, read_blocks

# Spark processes rows in batches of thousands, so keep each block to a few kilobytes.
BLOCK_BRACES = 64


def blocks_from_rows(files: DataFrame) -> DataFrame:
    """Split files, given as rows of ``file_name`` and ``content``, into blocks."""
    block_pattern = rf"(?:[^}}]*+\}}){{1,{BLOCK_BRACES}}}+|[^}}]++|\A"
    blocks = regexp_extract_all(coalesce("content", lit("")), lit(block_pattern), 0)
    return files.select(
        col("file_name").alias("file"),
        "file_name",
        posexplode(blocks).alias("place", "text"),
    )


def read_json_blocks(
    spark: SparkSession, path: str, is_wanted: Column | None = None
) -> DataFrame:
    """Read the files at ``path`` as blocks, optionally filtered by the ``is_wanted`` predicate on ``file_name``."""
    return read_blocks(spark, path, "}", BLOCK_BRACES, is_wanted)


def _nesting_depth_delta(unescaped: Column) -> Column:
    """Return the net change in brace and bracket depth over the text, assuming it starts outside a string."""
    delimiters = regexp_replace(unescaped, r'(?:"[^"]*+"?|[^"{}\[\]]++)++', "")

    def count_net_open(opening: str, closing: str) -> Column:
        return length(replace(delimiters, lit(closing))) - length(
            replace(delimiters, lit(opening))
        )

    return record(braces=count_net_open("{", "}"), brackets=count_net_open("[", "]"))


def _assign_chunks(blocks: DataFrame) -> DataFrame:
    """Assign each block a ``chunk`` and compute the array nesting depth ``before`` and ``after`` it.

    The windows operate on a few numbers per block, not on the text.
    """
    unescaped = regexp_replace("text", r"(?s)\\.", "")
    block_stats = blocks.select(
        *BLOCK_KEY,
        octet_length("text").alias("size"),
        (octet_length(unescaped) - octet_length(replace(unescaped, lit('"')))).alias(
            "quotes"
        ),
        _nesting_depth_delta(unescaped).alias("from_outside"),
        _nesting_depth_delta(concat(lit('"'), unescaped)).alias("from_inside"),
        col("text").rlike(r"\A\s*+\[\s*+\[").alias("starts_nested"),
    )
    file_window = Window.partitionBy("file")
    ordered_window = file_window.orderBy("place")
    starts_outside = (F.sum("quotes").over(ordered_window) - col("quotes")) % 2 == 0
    delta = when(col("starts_outside"), col("from_outside")).otherwise(
        col("from_inside")
    )
    braces, brackets = (
        F.sum(delta[field]).over(ordered_window) - delta[field]
        for field in ("braces", "brackets")
    )
    with_depth = block_stats.withColumn("starts_outside", starts_outside).withColumns(
        {
            "before": brackets,
            "is_cut": col("starts_outside") & (braces == 0) & (brackets > 0),
        }
    )
    is_last = lead("size").over(ordered_window).isNull()
    return with_depth.select(
        *BLOCK_KEY,
        count_if("is_cut").over(ordered_window).alias("chunk"),
        "before",
        when(is_last, 0).otherwise(col("before") + delta.brackets).alias("after"),
        when(is_last, F.sum("size").over(file_window)).alias("size_read"),
        first("starts_nested").over(ordered_window).alias("is_nested"),
    )


def chunks(blocks: DataFrame, scratch: ScratchSpace) -> DataFrame:
    """Merge blocks into chunks with ``file``, ``file_name``, ``chunk``, original ``text`` and standalone ``document``.

    A document that continues an array starts with a null placeholder for the preceding elements. ``is_nested``
    indicates whether the first element of the whole file is an array.
    """
    blocks = scratch.keep(blocks)
    num_partitions = get_shuffle_partitions(blocks.sparkSession)
    blocks = blocks.repartition(num_partitions, *BLOCK_KEY)
    assigned = blocks.join(scratch.keep(_assign_chunks(blocks)), BLOCK_KEY)
    if "file_size" in blocks.columns:
        has_extra_brace = coalesce(col("size_read") != col("file_size"), lit(False))
        assigned = assigned.withColumn(
            "text", left("text", length("text") - has_extra_brace.cast("int"))
        )
    grouped = assigned.repartition(num_partitions, "file", "chunk").groupBy(
        "file", "file_name", "chunk", "is_nested"
    )
    merged = grouped.agg(
        concat_ordered_text("place").alias("text"),
        min_by("before", "place").cast("int").alias("before"),
        max_by("after", "place").cast("int").alias("after"),
    )
    prefix = when(
        col("before") > 0, concat(repeat(lit("["), col("before")), lit("null"))
    )
    document = concat_ws("", prefix, "text", repeat(lit("]"), col("after")))
    return merged.withColumn("document", document).drop("before", "after")
