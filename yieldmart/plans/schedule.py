"""Scheduled pipelines in which each job reads the stored output of its upstream jobs."""

from __future__ import annotations

from datetime import UTC, date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from yieldmart.errors import MissingDatasetError
from yieldmart.functions.times import timestamp_literal
from yieldmart.jobs import job
from yieldmart.operators import audit
from yieldmart.operators.facts import build_facts, pool_dimension
from yieldmart.operators.joins import filter_by_projects
from yieldmart.operators.quality import evaluate_daily_quality_gate
from yieldmart.plans import series, versioning
from yieldmart.schemas import (
    LONG,
    FACT_ATTRIBUTES,
    BOOLEAN,
    LISTING,
    SERIES,
    STRING,
    build_schema,
)
from yieldmart.sinks.facts import PublishedFacts, report_gate_result
from yieldmart.sinks.load_log import LoadLog
from yieldmart.sinks.scratch import ScratchSpace
from yieldmart.sinks.tables import AtomicSwapTable
from yieldmart.sinks.workspace import Workspace
from yieldmart.sources import responses
from yieldmart.sources.tables import read_table

LANDED_RECORDS = build_schema(LISTING, response_id=LONG, is_newest=BOOLEAN)
LANDED_POINTS = build_schema(SERIES, protocol_slug=STRING)


@job
def scheduled_fact_cycle(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    facts_only: bool = False,
    dry_run: bool = False,
) -> DataFrame:
    """Update the dimension table, resume the series load, and publish versioned facts built from both.

    With ``facts_only``, the tables from earlier runs are reused. A dry run leaves both tables unchanged,
    publishes nothing, and returns the saved facts. Otherwise the published facts are returned.
    """
    workspace = Workspace.open(
        spark, None if dry_run and not facts_only else out_dir, "scheduled_fact_cycle"
    )
    if not facts_only:
        versioning.weekly_dimension_update(spark, data_dir, workspace.root)
        series.resume_series_load(spark, data_dir, workspace.root)
    dimension_table = versioning.get_dimension_table(workspace)
    series_table = series.resumed_series(workspace)
    for table, upstream_job in (
        (dimension_table, "weekly_dimension_update"),
        (series_table, "resume_series_load"),
    ):
        if not table.exists():
            raise MissingDatasetError(
                f"Nothing is stored in {table.path}; run {upstream_job} first"
            )
    facts = versioning.save_versioned_facts(
        workspace, series_table.read(), dimension_table.read(), None, dry_run
    )
    return (
        facts if dry_run else versioning.get_published_versioned_facts(workspace).read()
    )


def _land_records(table: AtomicSwapTable, data_dir: str, targets: DataFrame) -> None:
    """Write the target projects' listing records, flagging each pool's latest record across all projects."""
    with ScratchSpace(table.spark, "records") as scratch:
        records = scratch.keep(
            responses.listing_records(responses.read_pages(table.spark, data_dir))
        )
        latest_df = responses.newest_records(records).select(
            "response_id", "position", lit(True).alias("is_newest")
        )
        flagged_df = filter_by_projects(records, targets).join(
            latest_df, ["response_id", "position"], "left"
        )
        table.replace(
            flagged_df.fillna({"is_newest": False}).select(*LANDED_RECORDS.names)
        )


def _append_logged_day(
    workspace: Workspace, load_log: LoadLog, facts: DataFrame, day: date, now: datetime
) -> dict:
    """Publish, then log, a day's facts if they pass the quality gate. A retry overwrites a day left unlogged."""
    with ScratchSpace(workspace.spark, "day") as scratch:
        facts = scratch.keep(facts)
        gate_result = evaluate_daily_quality_gate(facts).first()
        if gate_result is None:
            return {"day": day, "outcome": "no_facts"}
        if gate_result.accepted:
            PublishedFacts(workspace).replace_days(facts)
            load_log.record(audit.UPLOAD_DATASET, facts, now)
        return report_gate_result(gate_result)


@job
def logged_daily_load(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    day: date,
    now: datetime | None = None,
) -> DataFrame:
    """Load one day, using the load log to skip completed steps and record new ones. Returns the log.

    The listing and the charts are landed only if they are missing or were last logged at least a day ago. The
    day's facts are built from the landing tables, unless their upload is already logged.
    """
    workspace = Workspace.open(spark, out_dir, "logged_daily_load")
    now = now or datetime.now(UTC)
    load_log = LoadLog(workspace, data_dir)
    targets = read_table(spark, data_dir, "target_projects")
    pools_table = workspace.state("landed_pools", LANDED_RECORDS)
    tvl_table = workspace.state("landed_tvl", LANDED_POINTS)

    def build_dimension() -> DataFrame:
        return pool_dimension(pools_table.read().filter("is_newest"), *FACT_ATTRIBUTES)

    def land_points() -> None:
        fetched_points = responses.latest_chart_points(
            responses.read_charts(spark, data_dir), pools=build_dimension()
        )
        tvl_table.replace(fetched_points.select(*LANDED_POINTS.names))

    landed_datasets = []
    is_fresh = col("loaded_at") > timestamp_literal(
        now - timedelta(hours=audit.MAX_AGE_HOURS)
    )
    landing_steps = (
        ("pools", pools_table, lambda: _land_records(pools_table, data_dir, targets)),
        ("tvl", tvl_table, land_points),
    )
    for dataset, table, land_fn in landing_steps:
        if (
            not table.exists()
            or load_log.own_records()
            .filter((col("dataset") == dataset) & is_fresh)
            .isEmpty()
        ):
            land_fn()
            load_log.record(dataset, table.read().withColumn("day", lit(day)), now)
            landed_datasets.append(dataset)

    if filter_by_projects(
        load_log.read().filter(audit.is_upload() & (col("target_date") == day)), targets
    ).isEmpty():
        facts = build_facts(
            tvl_table.read().select(*SERIES.names), build_dimension(), day, day
        )
        outcome = _append_logged_day(workspace, load_log, facts, day, now)
    else:
        outcome = {"day": day, "outcome": "already_logged"}
    workspace.report(landed=landed_datasets, **outcome)
    return load_log.read()
