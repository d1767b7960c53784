"""Audits of decoded responses: validation status, type drift and data lineage."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, count, count_if, inline, when

from yieldmart.functions.columns import record
from yieldmart.functions.ids import is_bad_id
from yieldmart.functions.json_values import as_measure, json_type
from yieldmart.functions.times import day_of, is_well_formed
from yieldmart.operators.joins import join_lookup
from yieldmart.operators.quality import has_negative_measure
from yieldmart.sinks.scratch import materialize
from yieldmart.sources import responses


def chart_verdicts(charts: DataFrame) -> DataFrame:
    """Return each chart's ``verdict``: its failure reason, else ``bad_points`` if a point is invalid, else ``ok``."""
    failure_conditions = {
        "bad_timestamps": ~is_well_formed("ts"),
        "negative_points": has_negative_measure(),
    }
    has_bad_points = col("bad_timestamps") + col("negative_points") > 0
    status = coalesce(
        "failure", when(has_bad_points, "bad_points").otherwise("ok")
    ).alias("verdict")
    return responses.count_points(charts, **failure_conditions).select(
        "response_id", "pool_id", status, "points", *failure_conditions
    )


def profile_measure_types(pages: DataFrame) -> DataFrame:
    """Count ``records`` and failed numeric conversions (``lost``) per measure field and JSON type."""
    raw_fields = {
        field: (field, lambda value: value)
        for field, _ in responses.MEASURE_FIELDS.values()
    }
    field_structs = [record(field=field, value=col(field)) for field in raw_fields]
    unpivoted = responses.records(responses.good(pages), raw_fields).select(
        inline(array(*field_structs))
    )
    parsed = unpivoted.select(
        "field",
        json_type("value").alias("json_type"),
        as_measure("value").alias("number"),
    )
    conversion_failed = col("number").isNull() & ~col("json_type").isin(
        "absent", "null"
    )
    return parsed.groupBy("field", "json_type").agg(
        count("*").alias("records"), count_if(conversion_failed).alias("lost")
    )


def trace_chart_lineage(
    charts: DataFrame, pages: DataFrame, targets: DataFrame
) -> DataFrame:
    """Return each chart's fact count and outcome: the first reason a full load would drop it, or ``loaded``."""
    point_counts = materialize(
        responses.count_points(charts, dated_points=day_of("ts").isNotNull()),
        "chart-sizes",
    )
    latest_ids = (
        point_counts.filter(col("failure").isNull())
        .groupBy("pool_id")
        .agg(F.max("response_id").alias("latest_id"))
    )
    latest_listing = responses.newest_records(responses.listing_records(pages))
    listed_pools = latest_listing.join(
        targets, col("protocol_slug") == col("slug"), "left"
    ).select(
        col("pool").alias("pool_id"),
        col("response_id").alias("listing_response_id"),
        col("slug").isNotNull().alias("is_target"),
        is_bad_id("pool_old").alias("has_bad_id"),
    )
    outcome = (
        when(col("failure").isNotNull(), "failed")
        .when(col("response_id") < col("latest_id"), "superseded")
        .when(col("listing_response_id").isNull(), "unlisted")
        .when(~col("is_target"), "not_target")
        .when(col("has_bad_id"), "bad_id")
        .otherwise("loaded")
    )
    return join_lookup(
        point_counts,
        latest_ids.join(listed_pools, "pool_id", "full"),
        "pool_id",
        "left",
    ).select(
        "response_id",
        "pool_id",
        "listing_response_id",
        outcome.alias("outcome"),
        "points",
        when(outcome == "loaded", col("dated_points")).otherwise(0).alias("facts"),
    )
