"""Jobs that load the published facts: full load, daily incremental load, upsert and backfill."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_distinct

from yieldmart.filesystem import ManagedDirectory
from yieldmart.jobs import job
from yieldmart.operators.audit import UPLOAD_DATASET, filter_not_uploaded
from yieldmart.operators.facts import (
    get_accepted_facts,
    get_pools_with_address,
    judged_points,
    pool_dimension,
    get_rejected_points,
)
from yieldmart.operators.integrity import find_mismatched_days
from yieldmart.operators.joins import filter_by_projects, join_lookup
from yieldmart.operators.profiling import figures
from yieldmart.operators.series import filter_dated_points, with_day
from yieldmart.plans.extract import land_responses, read_latest_landing
from yieldmart.plans.transform import day_facts, historical_facts, save_star_schema
from yieldmart.schemas import FACT_ATTRIBUTES, FACTS, SERIES
from yieldmart.session import persisted, run_concurrently
from yieldmart.sinks.facts import PublishedFacts
from yieldmart.sinks.files import observe_metrics, save_parquet
from yieldmart.sinks.load_log import LoadLog
from yieldmart.sinks.warehouse import to_warehouse_rows
from yieldmart.sinks.workspace import Workspace
from yieldmart.sources import responses
from yieldmart.sources.tables import read_table


@job
def initial_load(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    dry_run: bool = False,
    test_table: bool = False,
    reuse_landed: bool = False,
) -> DataFrame:
    """Land the raw responses, build the dimension and all historical facts, and publish as a full refresh.

    With ``reuse_landed``, start from the raw data last landed in the workspace. Returns the published table.
    A dry run saves the star schema, skips publishing and returns the rows that would have been published.
    """
    workspace = Workspace.open(spark, out_dir, "initial_load")
    records, points, landing_metrics = (
        read_latest_landing(workspace)
        if reuse_landed
        else land_responses(workspace, data_dir)
    )
    listing = filter_by_projects(
        responses.newest_records(records),
        read_table(spark, data_dir, "target_projects"),
    )
    facts, model_metrics = save_star_schema(workspace, listing, points)
    published = PublishedFacts(workspace, test_table, LoadLog(workspace, data_dir))
    if not dry_run:
        published.replace_all(facts)
        published.log_uploads(facts, datetime.now(UTC))
    workspace.report(
        table=published.name, dry_run=dry_run, **landing_metrics, **model_metrics
    )
    return to_warehouse_rows(facts) if dry_run else published.table.read()


def _quarantine_by_day(workspace: Workspace, points: DataFrame) -> None:
    """Quarantine points partitioned by day, so that a run overwrites only its own partitions."""
    workspace.sliced(
        f"quarantine/{workspace.job}/points", points.schema
    ).replace_slices(points)


@job
def daily_update(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    days: Sequence[date],
    dry_run: bool = False,
    test_table: bool = False,
    now: datetime | None = None,
) -> DataFrame:
    """Idempotently append the facts for each of ``days`` from the raw responses, subject to data quality checks.

    The responses are parsed once for all days. The report gives each day's outcome, points with an invalid id
    are quarantined by day, and a failed run keeps its staging directory for debugging. Returns the published table.
    """
    workspace = Workspace.open(spark, out_dir, "daily_update")
    records = responses.listing_records(responses.read_pages(spark, data_dir))
    listing = filter_by_projects(
        responses.newest_records(records),
        read_table(spark, data_dir, "target_projects"),
    )
    incoming_points = responses.latest_chart_points(
        responses.read_charts(spark, data_dir), days
    )

    staging_dir = ManagedDirectory(spark, workspace.path("stage"), "daily")
    dimension, points = run_concurrently(
        spark,
        lambda: save_parquet(
            pool_dimension(listing, *FACT_ATTRIBUTES), f"{staging_dir.path}/dimension"
        ),
        lambda: save_parquet(
            incoming_points.select(*SERIES.names), f"{staging_dir.path}/points"
        ),
    )
    checked_points, observation = observe_metrics(
        judged_points(points, dimension), rejected=count("reason")
    )
    checked_points, rejected_count = (
        save_parquet(checked_points, f"{staging_dir.path}/facts"),
        observation.get["rejected"],
    )
    published = PublishedFacts(workspace, test_table, LoadLog(workspace, data_dir))
    actions = [
        lambda: published.append_days(
            get_accepted_facts(checked_points), days, now or datetime.now(UTC), dry_run
        )
    ]
    if rejected_count and not dry_run:
        actions.append(
            lambda: _quarantine_by_day(
                workspace, with_day(get_rejected_points(checked_points))
            )
        )
    outcomes, *_ = run_concurrently(spark, *actions)
    staging_dir.remove()
    workspace.report(
        table=published.name,
        dry_run=dry_run,
        quarantined_points=rejected_count,
        days=outcomes,
    )
    return published.table.read()


@job
def find_stale_days(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    test_table: bool = False,
) -> DataFrame:
    """Return the days whose published facts differ from a fresh build and are candidates for an upsert."""
    published = PublishedFacts(
        Workspace.open(spark, out_dir, "find_stale_days"), test_table
    )
    return find_mismatched_days(
        published.table.read(), historical_facts(spark, data_dir)
    )


@job
def upsert_day(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    day: date,
    dry_run: bool = False,
    test_table: bool = False,
) -> DataFrame:
    """Rebuild and overwrite one published day from the stored series, including late-arriving and revised points.

    If the day has no facts, the table is left unchanged. Returns the published table.
    """
    workspace = Workspace.open(spark, out_dir, "upsert_day")
    published = PublishedFacts(workspace, test_table, LoadLog(workspace, data_dir))
    with persisted(day_facts(spark, data_dir, day=day)) as facts:
        counts = figures(facts, points=count("*"), pools=count_distinct("pool_id"))
        if counts["points"] and not dry_run:
            published.replace_days(facts)
            published.log_uploads(facts, datetime.now(UTC))
    workspace.report(table=published.name, day=day, dry_run=dry_run, **counts)
    return published.table.read()


@job
def backfill_missing_days(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    first: date,
    last: date,
) -> DataFrame:
    """Backfill the (protocol, day) pairs that have points but no upload record, and add them to the load log.

    Each run writes one partition of backfilled facts, numbered by this job's commit count in the log. If a run
    fails before it is logged, the next run overwrites its output instead of duplicating it. Returns the point
    and pool counts loaded per protocol and day.
    """
    workspace = Workspace.open(spark, out_dir, "backfill_missing_days")
    load_log = LoadLog(workspace, data_dir)
    pools = get_pools_with_address(read_table(spark, data_dir, "pools")).filter(
        col("protocol_slug").isNotNull()
    )
    facts = join_lookup(
        filter_dated_points(read_table(spark, data_dir, "pool_points"), first, last),
        pools,
        "pool_id",
    )
    missing_facts, observation = observe_metrics(
        filter_not_uploaded(facts.select(*FACTS.names), load_log.read())
    )
    backfilled_facts = workspace.save(
        f"model/backfilled_facts/run={load_log.commits_of_job()}", missing_facts
    )
    load_log.record(UPLOAD_DATASET, backfilled_facts, datetime.now(UTC))
    workspace.report(first=first, last=last, **observation.get)
    return backfilled_facts.groupBy("protocol_slug", "day").agg(
        count("*").alias("points"), count_distinct("pool_id").alias("pool_count")
    )
