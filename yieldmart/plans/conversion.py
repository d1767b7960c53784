"""Lossless conversion of any dataset between Parquet and JSON."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    concat,
    explode,
    from_json,
    lit,
    raise_error,
    translate,
    when,
)
from pyspark.sql.types import StructType

from yieldmart.errors import DataQualityError
from yieldmart.functions.columns import with_expensive_columns
from yieldmart.functions.json_values import parse_variant, extract_typed
from yieldmart.jobs import job
from yieldmart.schemas import INPUT_TABLES
from yieldmart.session import run_concurrently
from yieldmart.sinks.files import load_json, observe_metrics, save_json, save_lines
from yieldmart.sinks.scratch import ScratchSpace
from yieldmart.sinks.workspace import Workspace
from yieldmart.sources import json_arrays
from yieldmart.sources.conform import conform_to_schema
from yieldmart.sources.tables import (
    empty_frame,
    read_with_schema_check,
    read_parquet,
    require_path,
    table_path,
)


def _parse_schema(schema: StructType | str | None) -> StructType | None:
    return StructType.fromDDL(schema) if isinstance(schema, str) else schema


def _validate_dataset_name(dataset: str) -> str:
    if "/" in dataset:
        raise ValueError(f"A dataset is named without its folder, unlike {dataset!r}")
    return dataset


def _ensure_json_lines(spark: SparkSession, path: str, scratch: ScratchSpace) -> str:
    """Return a path to the records as JSON Lines, converting JSON array files in scratch space if needed."""
    file_prefix = spark.read.text(require_path(spark, path), lineSep="{").first()
    if file_prefix is None or "[" not in file_prefix.value:
        return path
    chunks = json_arrays.chunks(json_arrays.read_json_blocks(spark, path), scratch)
    is_array = extract_typed("parsed", "array<variant>").isNotNull()
    parse_error = raise_error(concat("file", lit(" is not a complete JSON array")))
    records = when(is_array, from_json("document", "array<string>")).otherwise(
        parse_error
    )
    json_strings = (
        with_expensive_columns(chunks, parsed=parse_variant("document"))
        .select(explode(records).alias("text"))
        .dropna()
    )
    save_lines(
        json_strings.select(translate("text", "\r\n", "  ")),
        json_lines_path := scratch.new_path(),
    )
    return json_lines_path


@job
def parquet_to_json(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    dataset: str,
    schema: str | None = None,
) -> DataFrame:
    """Convert ``<dataset>.parquet`` to JSON Lines in ``exports/<dataset>.json`` and read the output back.

    If a ``schema`` is given, such as ``"id bigint, name string"``, the Parquet schema must match it.
    """
    source_path = table_path(data_dir, _validate_dataset_name(dataset))
    expected_schema = _parse_schema(schema)
    df = (
        read_with_schema_check(spark, source_path, expected_schema)
        if expected_schema
        else read_parquet(spark, source_path)
    )
    workspace = Workspace.open(spark, out_dir, f"parquet_to_json.{dataset}")
    exported_df, write_metrics = workspace.export(f"{dataset}.json", df, save_json)
    workspace.report(**write_metrics, columns=exported_df.columns)
    return exported_df


@job
def json_to_parquet(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    dataset: str,
    schema: str | None = None,
) -> DataFrame:
    """Convert ``<dataset>.json`` to ``raw/<dataset>.parquet`` and read the output back.

    The source is a file or a directory, holding either JSON Lines or one array of records per file. Without a
    ``schema``, types are inferred from all records, and strings stay strings. Malformed input fails the job
    before any existing output is modified.
    """
    workspace = Workspace.open(
        spark, out_dir, f"json_to_parquet.{_validate_dataset_name(dataset)}"
    )
    with ScratchSpace(spark, "conversion") as scratch:
        df = load_json(
            spark,
            _ensure_json_lines(spark, f"{data_dir}/{dataset}.json", scratch),
            _parse_schema(schema),
        )
        if not df.columns:
            raise DataQualityError(
                f"{dataset}.json has no record to take types from; declare its schema"
            )
        observed_df, observation = observe_metrics(df)
        table = workspace.table(f"raw/{dataset}.parquet", df.schema)
        table.replace(observed_df)
    workspace.report(**observation.get, columns=df.columns)
    return read_with_schema_check(spark, table.path, df.schema)


@job
def round_trip_through_json(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    tables: Sequence[str] = ("pool_snapshots", "protocols", "load_log"),
    inferred: Sequence[str] = ("protocols",),
) -> DataFrame:
    """Convert input tables to JSON and back, and return their union with a ``source_table`` column.

    This shows what a consumer of the JSON gets. Tables in ``inferred`` are read back with schema inference.
    """
    workspace = Workspace.open(spark, out_dir, "round_trip_through_json")

    def round_trip(name: str) -> DataFrame:
        schema = INPUT_TABLES[name]
        exported_df = parquet_to_json(
            spark, data_dir, workspace.root, dataset=name, schema=schema.toDDL()
        )
        if name in inferred and exported_df.isEmpty():
            df = empty_frame(spark, schema)
        else:
            schema_ddl = None if name in inferred else schema.toDDL()
            df = json_to_parquet(
                spark,
                workspace.path("exports"),
                workspace.root,
                dataset=name,
                schema=schema_ddl,
            )
        return conform_to_schema(df, schema, name).select(
            lit(name).alias("source_table"), "*"
        )

    converted_dfs = run_concurrently(
        spark, *[partial(round_trip, name) for name in tables]
    )
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True),
        converted_dfs,
    )
