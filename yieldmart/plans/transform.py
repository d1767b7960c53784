"""Transformations: build the pool dimension, facts and daily closes from stored raw data."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct, trunc

from yieldmart.jobs import job
from yieldmart.operators.facts import (
    get_accepted_facts,
    build_facts,
    enrich_points,
    judged_points,
    get_latest_snapshot,
    pool_dimension,
    get_rejected_points,
)
from yieldmart.operators.integrity import compute_join_coverage
from yieldmart.operators.joins import filter_by_projects
from yieldmart.operators.ordering import sort_globally, sort_without_coalescing
from yieldmart.operators.profiling import figures
from yieldmart.operators.series import compute_closes, filter_dated_points
from yieldmart.plans import defaults
from yieldmart.schemas import (
    FACT_ATTRIBUTES,
    FACTS,
    POOL_ATTRIBUTES,
    POOL_DIMENSION,
    require_schema,
)
from yieldmart.session import run_concurrently
from yieldmart.sinks.files import observe_metrics
from yieldmart.sinks.scratch import ScratchSpace
from yieldmart.sinks.warehouse import to_warehouse_rows
from yieldmart.sinks.workspace import Workspace
from yieldmart.sources.tables import read_series_and_listing, read_table


def save_star_schema(
    workspace: Workspace, listing: DataFrame, points: DataFrame
) -> tuple[DataFrame, dict]:
    """Save the pool dimension and facts for ``listing``, and quarantine rejected points.

    Returns the facts read back from storage and metrics for the job report.
    """
    dimension = pool_dimension(listing, *POOL_ATTRIBUTES)
    require_schema(dimension.schema, POOL_DIMENSION, "pool dimension")
    dimension = workspace.save("model/pool_dimension", dimension)
    with ScratchSpace(workspace.spark, "judged-points") as scratch:
        validated_points = scratch.keep(judged_points(points, dimension))
        accepted_facts = get_accepted_facts(validated_points)
        require_schema(accepted_facts.schema, FACTS, "facts")
        sorted_facts = sort_without_coalescing(
            accepted_facts.withColumn("month", trunc("day", "month")),
            "month",
            "day",
            "pool_id",
        )
        facts, observation = observe_metrics(
            sorted_facts, first_day=F.min("day"), last_day=F.max("day")
        )
        saved_facts, quarantined_count, dimension_counts = run_concurrently(
            workspace.spark,
            lambda: workspace.save("model/facts", facts, partition_by=["month"]).drop(
                "month"
            ),
            lambda: workspace.quarantine(
                "points", get_rejected_points(validated_points)
            ),
            lambda: figures(
                dimension, pools=count("*"), protocols=count_distinct("protocol_slug")
            ),
        )
    return saved_facts, {
        "dimension": dimension_counts,
        "facts": observation.get,
        "quarantined_points": quarantined_count,
    }


@job
def latest_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest stored snapshot of the pool listing."""
    return get_latest_snapshot(read_table(spark, data_dir, "pool_snapshots"))


@job
def transform_latest_snapshot(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build and save the dimension and facts from the latest listing snapshot and the stored time series."""
    workspace = Workspace.open(spark, out_dir, "transform_latest_snapshot")
    target_pools = filter_by_projects(
        latest_listing(spark, data_dir), read_table(spark, data_dir, "target_projects")
    )
    facts, report = save_star_schema(
        workspace, target_pools, read_table(spark, data_dir, "pool_points")
    )
    workspace.report(**report)
    return to_warehouse_rows(facts)


def read_target_pools(
    spark: SparkSession, data_dir: str, attributes: Sequence[str]
) -> DataFrame:
    """Read the listed pools of the target projects, pruning columns to ``attributes``."""
    listing = filter_by_projects(
        read_table(spark, data_dir, "pools"),
        read_table(spark, data_dir, "target_projects"),
    )
    return pool_dimension(listing, *attributes)


@job
def target_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the pool dimension, with one row per currently listed pool of a target project."""
    return read_target_pools(spark, data_dir, POOL_ATTRIBUTES)


@job
def historical_facts(
    spark: SparkSession,
    data_dir: str,
    *,
    first: date | None = None,
    last: date | None = None,
) -> DataFrame:
    """Build facts by enriching each dated point of a target pool with the pool's address and labels."""
    points = read_table(spark, data_dir, "pool_points")
    return to_warehouse_rows(
        build_facts(
            points, read_target_pools(spark, data_dir, FACT_ATTRIBUTES), first, last
        )
    )


@job
def day_facts(
    spark: SparkSession, data_dir: str, *, day: date = defaults.INSPECTED_DAY
) -> DataFrame:
    """Build the facts for one day, scanning only the time series data that can contain that day."""
    return historical_facts(spark, data_dir, first=day, last=day)


@job
def fact_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the target pools' points that are rejected from the fact table, with the rejection reason."""
    points = read_table(spark, data_dir, "pool_points")
    return get_rejected_points(
        judged_points(points, read_target_pools(spark, data_dir, FACT_ATTRIBUTES))
    )


@job
def enrich_series(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Join each point to its pool's current attributes and report the join coverage."""
    points, listing = read_series_and_listing(spark, data_dir)
    coverage = compute_join_coverage(points, listing).first()
    Workspace.open(spark, out_dir, "enrich_series").report(
        rows=coverage.points,
        matched_rows=coverage.matched_points,
        match_pct=coverage.match_pct,
        pools=coverage.pools_in_both + coverage.pools_only_in_series,
    )
    return enrich_points(points, listing)


@job
def daily_close_table(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Deduplicate the time series to one row per pool and day, keeping the latest timestamp and revision.

    The table is partitioned by month and sorted by day, so date range queries can skip unrelated data.
    """
    closes = compute_closes(
        filter_dated_points(read_table(spark, data_dir, "pool_points"))
    ).drop("fetched_at")
    sorted_closes = sort_globally(
        closes.withColumn("month", trunc("day", "month")), "month", "day", "pool_id"
    )
    workspace = Workspace.open(spark, out_dir, "daily_close_table")
    return workspace.save(
        "model/daily_closes", sorted_closes, partition_by=["month"]
    ).drop("month")
