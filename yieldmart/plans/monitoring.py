"""Monitoring jobs for load freshness, load log retention and series completeness."""

from __future__ import annotations

from datetime import UTC, date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count_if

from yieldmart.jobs import job
from yieldmart.operators import audit, completeness
from yieldmart.operators.profiling import figures
from yieldmart.plans import defaults
from yieldmart.schemas import INPUT_TABLES
from yieldmart.session import run_concurrently
from yieldmart.sinks.load_log import LoadLog
from yieldmart.sinks.workspace import Workspace
from yieldmart.sources.tables import read_series_and_listing, read_table


def _read_load_log(
    spark: SparkSession, data_dir: str, out_dir: str | None
) -> DataFrame:
    """Read the workspace's load log, or only the log in ``data_dir`` if ``out_dir`` is not set."""
    if out_dir:
        return LoadLog(Workspace.open(spark, out_dir, "monitoring"), data_dir).read()
    return read_table(spark, data_dir, "load_log")


@job
def freshness_check(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    as_of: datetime | None = None,
    max_age_hours: float = audit.MAX_AGE_HOURS,
) -> DataFrame:
    """Check whether each protocol and dataset is fresh enough at ``as_of`` (default: now) to skip a fetch."""
    load_log = _read_load_log(spark, data_dir, out_dir)
    targets = read_table(spark, data_dir, "target_projects")
    return audit.compute_freshness(
        load_log, targets, as_of or datetime.now(UTC), max_age_hours
    )


@job
def load_status(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    as_of: datetime | None = None,
    max_age_hours: float = audit.MAX_AGE_HOURS,
) -> DataFrame:
    """Summarize the count, size and recency of loads to date per protocol and dataset."""
    return audit.status(
        _read_load_log(spark, data_dir, out_dir),
        as_of or datetime.now(UTC),
        max_age_hours,
    )


@job
def load_log_retention(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    as_of: datetime | None = None,
    retention_hours: float = audit.RETENTION_HOURS,
) -> DataFrame:
    """Maintain a copy of the load log with expired upload records purged. Each run picks up new records."""
    workspace, as_of = Workspace.open(
        spark, out_dir, "load_log_retention"
    ), as_of or datetime.now(UTC)
    retained_table, log_df = (
        workspace.state("load_log", INPUT_TABLES["load_log"]),
        LoadLog(workspace, data_dir).read(),
    )
    if last_cutoff := retained_table.commit_note().get("cutoff"):
        log_df = log_df.filter(
            ~(
                audit.is_upload()
                & audit.is_expired(datetime.fromisoformat(last_cutoff), 0)
            )
        )
    should_purge = audit.is_upload() & audit.is_expired(as_of, retention_hours)
    _, counts = run_concurrently(
        spark,
        lambda: retained_table.replace(
            log_df.filter(~should_purge),
            cutoff=as_of - timedelta(hours=retention_hours),
        ),
        lambda: figures(
            log_df, removed=count_if(should_purge), kept=count_if(~should_purge)
        ),
    )
    workspace.report(**counts)
    return retained_table.read()


@job
def series_gaps(
    spark: SparkSession, data_dir: str, *, as_of: date = defaults.LAST_SERIES_DAY
) -> DataFrame:
    """Find ranges of consecutive missing days per pool, including pools that stopped reporting."""
    return completeness.find_gaps(
        read_table(spark, data_dir, "pool_points"), through=as_of
    )


@job
def late_arrival_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize, per day, the readings that arrived after the next morning's append or were revised later."""
    return completeness.compute_arrival_stats(
        read_table(spark, data_dir, "pool_points")
    )


@job
def quality_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count data quality issues in the series by fetch date and protocol."""
    return completeness.count_faults_by_fetch_date(
        *read_series_and_listing(spark, data_dir)
    )
