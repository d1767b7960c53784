"""Audit reports on the raw responses, before they are landed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from yieldmart.jobs import job
from yieldmart.operators import response_audits
from yieldmart.sinks.workspace import Workspace
from yieldmart.sources.responses import read_charts, read_pages
from yieldmart.sources.tables import read_table


@job
def validate_chart_responses(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Validate each chart response, and quarantine those that are not ``ok`` along with their bodies."""
    workspace = Workspace.open(spark, out_dir, "validate_chart_responses")
    validation_results = workspace.save(
        "reports/chart_verdicts",
        response_audits.chart_verdicts(read_charts(spark, data_dir)),
    )
    failures = validation_results.filter(col("verdict") != "ok").select(
        "response_id", "verdict"
    )
    rejected_responses = read_table(spark, data_dir, "chart_responses").join(
        failures, "response_id"
    )
    workspace.report(
        quarantined=workspace.quarantine("chart_responses", rejected_responses)
    )
    return validation_results


@job
def listing_type_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the JSON types of the listing's measures, and count the values that fail numeric conversion."""
    return response_audits.profile_measure_types(read_pages(spark, data_dir))


@job
def load_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace every chart response through a full load, accounting for the points excluded from the facts."""
    target_projects = read_table(spark, data_dir, "target_projects")
    return response_audits.trace_chart_lineage(
        read_charts(spark, data_dir), read_pages(spark, data_dir), target_projects
    )
