"""Load log auditing: dataset freshness, missing loads and record retention."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, explode, lit, when

from yieldmart.functions.times import hours_between, timestamp_literal
from yieldmart.functions.values import total
from yieldmart.operators.joins import join_lookup

UPLOAD_DATASET = "facts"
FETCHED_DATASETS = ("pools", "tvl")

# Long enough to cover a weekend without runs.
RETENTION_HOURS = 72
# Loads newer than this are fresh and do not need to be rerun.
MAX_AGE_HOURS = 24


def is_upload() -> Column:
    return col("dataset") == UPLOAD_DATASET


def is_expired(as_of: datetime, retention_hours: float = RETENTION_HOURS) -> Column:
    return col("loaded_at") < timestamp_literal(
        as_of - timedelta(hours=retention_hours)
    )


def compute_freshness(
    load_log: DataFrame, targets: DataFrame, as_of: datetime, max_age_hours: float
) -> DataFrame:
    """Return the age of the latest load per protocol and dataset, including targets that were never loaded."""
    as_of_ts = timestamp_literal(as_of)
    expected = targets.select(
        col("slug").alias("protocol_slug"),
        explode(lit(list(FETCHED_DATASETS))).alias("dataset"),
    )
    loads = load_log.select(*expected.columns, "loaded_at").unionByName(
        expected, allowMissingColumns=True
    )
    last_loaded_at = F.max(when(col("loaded_at") <= as_of_ts, col("loaded_at")))
    return (
        loads.groupBy(*expected.columns)
        .agg(last_loaded_at.alias("last_loaded_at"))
        .withColumn("age_hours", hours_between("last_loaded_at", as_of_ts))
        .withColumn("is_fresh", coalesce(col("age_hours") < max_age_hours, lit(False)))
    )


def filter_not_uploaded(df: DataFrame, load_log: DataFrame) -> DataFrame:
    """Return rows whose ``protocol_slug`` and ``day`` have no upload record in the load log."""
    uploads = (
        load_log.filter(is_upload())
        .select("protocol_slug", col("target_date").alias("day"))
        .distinct()
    )
    return join_lookup(df, uploads, uploads.columns, "anti").select(*df.columns)


def status(load_log: DataFrame, as_of: datetime, max_age_hours: float) -> DataFrame:
    """Summarize load counts, row counts and freshness per protocol and dataset, up to ``as_of``."""
    is_fresh = F.max("loaded_at") > timestamp_literal(
        as_of - timedelta(hours=max_age_hours)
    )
    return (
        load_log.filter(col("loaded_at") <= timestamp_literal(as_of))
        .groupBy("protocol_slug", "dataset")
        .agg(
            count("*").alias("loads"),
            total("row_count").alias("logged_rows"),
            F.max("target_date").alias("last_target_date"),
            F.max("loaded_at").alias("last_loaded_at"),
            is_fresh.alias("is_fresh"),
        )
    )


def count_loaded_rows(df: DataFrame) -> DataFrame:
    return df.groupBy("protocol_slug", "day").agg(count("*").alias("row_count"))


def load_records(
    row_counts: DataFrame, dataset: str, load_id: Column, loaded_at: datetime
) -> DataFrame:
    """Convert the output of :func:`count_loaded_rows` to load log records."""
    return row_counts.select(
        load_id.alias("load_id"),
        lit(dataset).alias("dataset"),
        "protocol_slug",
        col("day").alias("target_date"),
        "row_count",
        timestamp_literal(loaded_at).alias("loaded_at"),
    )
