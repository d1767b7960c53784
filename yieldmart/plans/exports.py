"""Exports for a warehouse and other downstream consumers: CSV, JSON and published tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import from_json, to_json

from yieldmart import filesystem
from yieldmart.functions.ids import clean_id
from yieldmart.functions.times import whole_seconds
from yieldmart.functions.values import fixed_point
from yieldmart.jobs import job
from yieldmart.operators.facts import build_facts
from yieldmart.plans.transform import read_target_pools
from yieldmart.schemas import (
    FACT_ATTRIBUTES,
    FACTS,
    LABEL_COLUMNS,
    LISTING,
    MEASURES,
    PUBLISHED_FACTS,
    PUBLISHED_LISTING,
    SERIES,
    SERIES_JSON,
    TOKEN_LIST_COLUMNS,
)
from yieldmart.sinks.files import Saver, save_csv, save_json, save_lines
from yieldmart.sinks.warehouse import to_insert_json_lines, build_table_definition
from yieldmart.sinks.workspace import Workspace
from yieldmart.sources.tables import read_table


def _export(
    workspace: Workspace, name: str, df: DataFrame, save_fn: Saver
) -> DataFrame:
    exported_df, write_metrics = workspace.export(name, df, save_fn)
    workspace.report(**write_metrics)
    return exported_df


def _read_series(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "pool_points")


@job
def export_pools_csv(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export the listing as CSV, with arrays as JSON strings, whole-second timestamps and the cleaned legacy id."""
    df = read_table(spark, data_dir, "pools").select(
        "pool",
        *LABEL_COLUMNS,
        *[to_json(name).alias(f"{name}_json") for name in TOKEN_LIST_COLUMNS],
        whole_seconds("ts").alias("ts"),
        *MEASURES,
        "pool_old",
        clean_id("pool_old").alias("pool_old_clean"),
    )
    return _export(
        Workspace.open(spark, out_dir, "export_pools_csv"), "pools_csv", df, save_csv
    )


@job
def export_series_csv(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export the series as CSV, with each measure as both a fixed-point integer (millionths) and a float."""
    df = _read_series(spark, data_dir).select(
        whole_seconds("ts").alias("ts"),
        "pool_id",
        *[fixed_point(measure).alias(f"{measure}_scaled") for measure in MEASURES],
        *MEASURES,
    )
    return _export(
        Workspace.open(spark, out_dir, "export_series_csv"), "series_csv", df, save_csv
    )


@job
def export_series_json(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export the series as JSON records and read them back. The round trip is lossless."""
    df = (
        _read_series(spark, data_dir)
        .withColumnRenamed("ts", "timestamp")
        .select(*SERIES_JSON.names)
    )
    exported_df = _export(
        Workspace.open(spark, out_dir, "export_series_json"),
        "series_json",
        df,
        save_json,
    )
    return exported_df.withColumnRenamed("timestamp", "ts").select(*SERIES.names)


@job
def publish_facts_ndjson(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the facts as NDJSON for a warehouse insert, along with the table definition.

    Returns each written ``line`` with the values parsed from it.
    """
    workspace = Workspace.open(spark, out_dir, "publish_facts_ndjson")
    filesystem.write_json_document(
        spark,
        workspace.path("exports/facts.definition.json"),
        build_table_definition("facts", FACTS),
    )
    facts = build_facts(
        _read_series(spark, data_dir),
        read_target_pools(spark, data_dir, FACT_ATTRIBUTES),
    )
    lines = _export(workspace, "facts_ndjson", to_insert_json_lines(facts), save_lines)
    return lines.select(
        from_json("line", PUBLISHED_FACTS).alias("fact"), "line"
    ).select("fact.*", "line")


def publish_listing(workspace: Workspace, listing: DataFrame) -> DataFrame:
    """Overwrite the published pool table with ``listing`` and return the table."""
    table, row_count = workspace.publish("pools", listing.select(*LISTING.names))
    workspace.report(rows=row_count)
    return table


@job
def publish_pools(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish the current listing as a full refresh, replacing all previously published rows."""
    return publish_listing(
        Workspace.open(spark, out_dir, "publish_pools"),
        read_table(spark, data_dir, "pools"),
    )


def clear_published_pools(spark: SparkSession, out_dir: str) -> None:
    """Truncate the published pool table, keeping its schema."""
    Workspace.open(spark, out_dir, "clear_published_pools").published(
        "pools", PUBLISHED_LISTING
    ).clear()
