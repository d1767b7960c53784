"""CSV parsing expressions, and splitting of large CSV files into chunks that can be parsed in parallel.

Spark's CSV reader requires one schema for all files, and reads each file in a single task in multiline mode.
This module reads a file as blocks of lines instead. Each block is scanned as if it started both outside and inside
a quoted cell, to find the blocks that start on a record boundary. The text between two such boundaries is a *chunk*.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    coalesce,
    col,
    concat,
    concat_ws,
    count_if,
    lead,
    left,
    length,
    lit,
    octet_length,
    pmod,
    regexp_extract,
    regexp_extract_all,
    replace,
    struct,
    transform,
    when,
)

from yieldmart.operators.joins import join_lookup
from yieldmart.sinks.scratch import ScratchSpace
from yieldmart.sources.text_blocks import BLOCK_KEY, concat_ordered_text, read_blocks

BLOCK_LINES = 64

# All quantifiers are possessive, so matching takes linear time regardless of cell length.
_INSIDE_QUOTES = r'(?:[^"]++|"")*+'
_CELL = rf'(?:"{_INSIDE_QUOTES}"?+)?+(?:[^,\r\n]++|\r(?!\n))*+'
_LINE = rf"({_CELL}(?:,{_CELL})*+)(?:\r?\n|\z)"
_QUOTED_CELL = rf'(?s)\A"({_INSIDE_QUOTES})"?(.*)'
_CLOSED_CELLS = rf'\A(?:(?:"{_INSIDE_QUOTES}"|(?!"))[^,\n]*+[,\n])*+\z'
# Size of the UTF-8 byte order mark, which the text reader skips.
_BOM_BYTES = 3


def is_csv() -> Column:
    return col("file_name").endswith(".csv")


def split_records(text: Column) -> Column:
    """Split CSV text into records without line terminators, skipping empty lines."""
    return array_remove(regexp_extract_all(text, lit(_LINE), 1), "")


def _parse_cell(cell: Column) -> Column:
    unescaped = replace(regexp_extract(cell, _QUOTED_CELL, 1), lit('""'), lit('"'))
    after_quotes = regexp_extract(cell, _QUOTED_CELL, 2)
    return (
        when(cell.isin("", '"', '""'), None)
        .when(cell.startswith('"'), concat(unescaped, after_quotes))
        .otherwise(cell)
    )


def split_cells(line: Column) -> Column:
    """Split a record into cell values. Empty cells become null."""
    return transform(
        regexp_extract_all(concat(lit(","), line), lit(f",({_CELL})"), 1), _parse_cell
    )


def _assign_chunks(blocks: DataFrame) -> DataFrame:
    """Assign each block a ``chunk``, and set ``is_added`` if its trailing newline is not in the source file.

    The windows operate on a few numbers per block, not on the text.
    """
    block_stats = blocks.select(
        *BLOCK_KEY,
        "file_size",
        octet_length("text").alias("size"),
        (~col("text").rlike(_CLOSED_CELLS)).alias("opens"),
        (~concat(lit('"'), "text").rlike(_CLOSED_CELLS)).alias("stays_open"),
    )
    window = Window.partitionBy("file").orderBy("place")
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    # A block that ends in the same quote state from either start state resets the state.
    # After that, each block that opens a quoted cell toggles it.
    with_flips = block_stats.withColumn(
        "flips", count_if("opens").over(preceding_window)
    )
    flips_at_reset = F.max(when(col("opens") == col("stays_open"), col("flips"))).over(
        preceding_window
    )
    flagged = with_flips.withColumn(
        "is_cut", (col("flips") - coalesce(flips_at_reset, lit(0))) % 2 == 0
    )
    extra_bytes = pmod(F.sum("size").over(window) - col("file_size"), lit(_BOM_BYTES))
    is_added = lead("size").over(window).isNull() & (extra_bytes == 1)
    return flagged.select(
        *BLOCK_KEY,
        count_if("is_cut").over(window).alias("chunk"),
        is_added.alias("is_added"),
    )


def chunks_from_rows(files: DataFrame) -> DataFrame:
    """Select the CSV files from rows of ``file_name`` and ``content``, treating each as a single ``chunk``."""
    return files.filter(is_csv()).select("file_name", lit(0).alias("chunk"), "content")


def read_csv_chunks(
    spark: SparkSession, folder: str, scratch: ScratchSpace
) -> DataFrame:
    """Read the UTF-8 CSV files in ``folder`` as ``file_name, chunk, content``. Each chunk starts with the header."""
    blocks = scratch.keep(read_blocks(spark, folder, "\n", BLOCK_LINES, is_csv()))
    original_text = left("text", length("text") - col("is_added").cast("int"))
    assigned = blocks.join(_assign_chunks(blocks), BLOCK_KEY).withColumn(
        "text", original_text
    )
    chunks = scratch.keep(
        assigned.groupBy("file", "file_name", "chunk").agg(
            concat_ordered_text("place").alias("text")
        )
    )
    first_record = regexp_extract("text", rf"\A(?:\r?\n)*+{_LINE}", 1)
    non_empty = chunks.filter(first_record != "")
    headers = non_empty.groupBy("file").agg(
        F.min(struct("chunk", first_record.alias("line"))).alias("header")
    )
    repeated_header = when(col("chunk") > col("header.chunk"), col("header.line"))
    content = concat_ws("\r\n", repeated_header, "text")
    return join_lookup(non_empty, headers, "file").select(
        "file_name", "chunk", content.alias("content")
    )
