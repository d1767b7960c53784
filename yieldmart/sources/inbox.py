"""Parse the CSV files and time series dumps in a drop folder, chunk by chunk."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_position,
    array_size,
    coalesce,
    col,
    concat_ws,
    flatten,
    floor,
    get,
    lit,
    lower,
    posexplode,
    struct,
    substring_index,
    transform,
    translate,
    when,
)
from pyspark.sql.types import ArrayType

from yieldmart.functions.columns import deduplicate_names, with_expensive_columns
from yieldmart.functions.json_values import (
    as_number,
    as_text,
    parse_variant,
    extract_typed,
    shape,
)
from yieldmart.schemas import MEASURES, SERIES_JSON
from yieldmart.session import get_shuffle_partitions
from yieldmart.sources.csv_text import split_cells, split_records

UNNAMED_COLUMN = "unnamed"
DUMP_RECORD = shape(*SERIES_JSON.names)

# Lines per batch when repartitioning a large file, so that cell parsing is distributed across tasks.
_RUN_LINES = 50_000


def _column_keys(header: Column) -> Column:
    """Build an ``occurrence:name`` key per column, where ``occurrence`` counts earlier columns of the same name."""
    names = transform(header, lambda name: coalesce(name, lit(UNNAMED_COLUMN)))

    def build_key(name: Column, index: Column) -> Column:
        occurrence = array_size(
            F.filter(F.slice(names, 1, index), lambda prior_name: prior_name == name)
        )
        return concat_ws(":", occurrence, name)

    return transform(names, build_key)


def csv_records(chunks_df: DataFrame) -> DataFrame:
    """Parse CSV chunks into one row per record, with its ``cells`` and its file's ``header`` and ``table_name``.

    The table name is the file name up to the first dot, lowercased and with spaces replaced by ``_``.
    Empty lines are skipped and empty cells are null. A record's cell count may differ from its header's.
    ``column_keys`` identifies columns across files, including those with missing or duplicate names.
    """
    lines_df = with_expensive_columns(chunks_df, lines=split_records(col("content")))
    with_header_df = with_expensive_columns(
        lines_df,
        table_name=translate(lower(substring_index("file_name", ".", 1)), " ", "_"),
        header=split_cells(get("lines", 0)),
        column_keys=_column_keys(col("header")),
    )
    metadata_cols = ["table_name", "file_name", "header", "column_keys"]
    data_df = with_header_df.select(
        *metadata_cols, "chunk", posexplode("lines").alias("number", "line")
    ).filter(col("number") > 0)
    batch_id = floor(col("number") / _RUN_LINES)
    repartitioned_df = data_df.repartition(
        get_shuffle_partitions(chunks_df.sparkSession), "file_name", "chunk", batch_id
    )
    return with_expensive_columns(
        repartitioned_df, cells=split_cells(col("line"))
    ).select(*metadata_cols, "cells")


def csv_table(
    records_df: DataFrame, column_keys: Sequence[str], label: str
) -> DataFrame:
    """Select the ``label`` column and one column per key, with nulls where the source file lacks that column."""
    column_names = deduplicate_names(
        [label, *[key.partition(":")[2] for key in column_keys]]
    )
    value_cols = [
        get("cells", array_position("column_keys", key).cast("int") - 1)
        for key in column_keys
    ]
    return records_df.select(label, *value_cols).toDF(*column_names)


def is_dump() -> Column:
    """Return a predicate matching time series dumps: ``.json`` files with ``tvl`` (in any case) in their name."""
    return col("file_name").endswith(".json") & col("file_name").rlike("(?i)tvl")


def decode_dump_chunks(chunks_df: DataFrame) -> DataFrame:
    """Parse each dump chunk into typed ``records``, or null if the chunk is not a complete JSON array.

    A dump whose first element is an array holds one array of records per pool; these arrays are flattened.
    """

    def cast_record(record: Column) -> Column:
        measure_cols = [
            as_number(record[measure]).alias(measure) for measure in MEASURES
        ]
        return struct(
            as_text(record.pool_id).alias("pool_id"),
            as_text(record.timestamp).alias("ts"),
            *measure_cols,
        )

    flat_schema = ArrayType(DUMP_RECORD)
    flattened_records = flatten(
        array_compact(extract_typed("parsed", ArrayType(flat_schema).simpleString()))
    )
    raw_records = when(col("is_nested"), flattened_records).otherwise(
        extract_typed("parsed", flat_schema.simpleString())
    )
    parsed_df = with_expensive_columns(chunks_df, parsed=parse_variant("document"))
    return parsed_df.select(
        "file_name",
        "chunk",
        "text",
        transform(array_compact(raw_records), cast_record).alias("records"),
    )
