"""Drop folder ingestion: load CSV files into named tables and series dumps into one Parquet dataset."""

from __future__ import annotations

from functools import partial
from hashlib import sha256
from itertools import islice

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    array_sort,
    col,
    collect_list,
    concat,
    inline,
    lit,
    octet_length,
    posexplode,
    sha2,
    struct,
    xxhash64,
)

from yieldmart import filesystem
from yieldmart.functions.values import total
from yieldmart.jobs import job
from yieldmart.operators.joins import join_lookup
from yieldmart.operators.profiling import figures
from yieldmart.schemas import SERIES, STRING, build_schema
from yieldmart.session import run_concurrently
from yieldmart.sinks.files import observe_metrics, save_parquet
from yieldmart.sinks.scratch import ScratchSpace
from yieldmart.sinks.tables import PartitionedTable
from yieldmart.sinks.workspace import Workspace
from yieldmart.sources import csv_text, inbox, json_arrays
from yieldmart.sources.tables import read_with_schema_check, read_table

CSV_TABLES = "raw/csv_tables"
CONVERTED_SERIES = build_schema(
    file_name=STRING, **{field.name: field.dataType for field in SERIES}
)

_LAYOUTS_AT_ONCE = 64


def get_csv_table_folder(table_name: str) -> str:
    """Return a table's path in the workspace. The name is hashed so the path is valid on any file system."""
    return f"{CSV_TABLES}/csv_table={sha256(table_name.encode()).hexdigest()}"


def _infer_table_layouts(records: DataFrame) -> DataFrame:
    """Return one row per ``table_name``, with its ordered column keys (``columns``) and their hash (``layout``)."""
    headers = records.select("table_name", "column_keys").distinct()
    columns = headers.select(
        "table_name", posexplode("column_keys").alias("place", "key")
    )
    column_positions = columns.groupBy("table_name", "key").agg(
        F.min("place").alias("place")
    )
    ordered_keys = array_sort(collect_list(struct("place", "key")))["key"]
    tables = column_positions.groupBy("table_name").agg(ordered_keys.alias("columns"))
    return tables.withColumns(
        {"csv_table": sha2("table_name", 256), "layout": xxhash64("columns")}
    )


def _write_csv_tables(
    workspace: Workspace, records: DataFrame, layout: int, column_keys: list[str]
) -> None:
    """Overwrite all tables that share a layout in a single write."""
    df = inbox.csv_table(
        records.filter(col("layout") == layout), column_keys, label="csv_table"
    )
    PartitionedTable(
        workspace.spark, workspace.path(CSV_TABLES), df.schema, slice_by="csv_table"
    ).replace_slices(df)


def _write_layouts(workspace: Workspace, records: DataFrame, tables: DataFrame) -> int:
    """Write all tables and return the layout count. Writes need their columns on the driver, so layouts are fetched in batches."""
    layouts = tables.select("layout", "columns").distinct().toLocalIterator()
    layout_count = 0
    while batch := list(islice(layouts, _LAYOUTS_AT_ONCE)):
        run_concurrently(
            workspace.spark,
            *[
                partial(_write_csv_tables, workspace, records, *layout)
                for layout in batch
            ],
        )
        layout_count += len(batch)
    return layout_count


@job
def ingest_csv_folder(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    folder: str | None = None,
) -> DataFrame:
    """Load CSV files from the inbox table, or from ``folder`` if given, into one table per base name.

    Columns are matched by header name across files. Records with too few or too many fields are
    quarantined. ``raw/csv_table_index`` lists the folder of each table. Returns the accepted records.
    Files in ``folder`` can be any size, as they are parsed in parallel chunks.
    """
    workspace = Workspace.open(spark, out_dir, "ingest_csv_folder")
    with ScratchSpace(spark, "csv-chunks") as scratch:
        if folder:
            chunks = csv_text.read_csv_chunks(spark, folder, scratch)
        else:
            chunks = csv_text.chunks_from_rows(
                read_table(spark, data_dir, "inbox_files")
            )
        records = workspace.save("raw/csv_records", inbox.csv_records(chunks))
    field_count_matches = array_size("cells") == array_size("header")
    accepted = records.filter(field_count_matches)
    rejected = records.filter(~field_count_matches).drop("column_keys")

    with ScratchSpace(spark, "csv-tables") as scratch:
        tables, table_metrics = scratch.keep_measured(_infer_table_layouts(accepted))
        records_with_layout = join_lookup(
            accepted, tables.drop("columns"), "table_name"
        )
        partitioned_records = save_parquet(
            records_with_layout, scratch.new_path(), partition_by=["layout"]
        )
        index = tables.select(
            "table_name",
            concat(lit(f"{CSV_TABLES}/csv_table="), "csv_table").alias("folder"),
        )
        quarantined_count, layout_count, _ = run_concurrently(
            spark,
            lambda: workspace.quarantine("csv_records", rejected),
            lambda: _write_layouts(workspace, partitioned_records, tables),
            lambda: workspace.save("raw/csv_table_index", index),
        )
    workspace.report(
        tables=table_metrics["rows"],
        layouts=layout_count,
        quarantined_records=quarantined_count,
    )
    return accepted.drop("column_keys")


@job
def convert_series_json(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    folder: str | None = None,
) -> DataFrame:
    """Convert series dumps from the inbox table, or from ``folder`` if given, into one typed Parquet dataset.

    Dumps of any size are parsed in parallel chunks. If any chunk is malformed, the whole dump is quarantined.
    """
    workspace = Workspace.open(spark, out_dir, "convert_series_json")
    if folder:
        blocks = json_arrays.read_json_blocks(spark, folder, inbox.is_dump())
    else:
        blocks = json_arrays.blocks_from_rows(
            read_table(spark, data_dir, "inbox_files").filter(inbox.is_dump())
        )
    with ScratchSpace(spark, "dumps") as scratch:
        decoded = inbox.decode_dump_chunks(json_arrays.chunks(blocks, scratch))
        chunks, read_metrics = scratch.keep_measured(
            decoded, bytes=total(octet_length("text"))
        )
        malformed_files = (
            chunks.filter(col("records").isNull()).select("file_name").distinct()
        )
        accepted, rejected = (
            join_lookup(chunks, malformed_files, "file_name", how)
            for how in ("anti", "semi")
        )
        records, observation = observe_metrics(
            accepted.select("file_name", inline("records"))
        )
        input_metrics, malformed_count, *_ = run_concurrently(
            spark,
            lambda: figures(accepted, rows=total(array_size("records")))
            | {"bytes": read_metrics["bytes"]},
            malformed_files.count,
            lambda: workspace.save("raw/converted_series", records),
            lambda: workspace.quarantine("dumps", rejected.drop("records")),
        )
    path = workspace.path("raw/converted_series")
    output_metrics = {**observation.get, "bytes": filesystem.size_bytes(spark, path)}
    workspace.report(
        before=input_metrics, after=output_metrics, unreadable_dumps=malformed_count
    )
    return read_with_schema_check(spark, path, CONVERTED_SERIES)
