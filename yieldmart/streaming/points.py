"""Tables maintained from the stream of pool points: latest state, daily bars and TVL drop alerts."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, datediff, struct, unix_date

from yieldmart.functions.times import is_day_in, is_well_formed, utc_day
from yieldmart.jobs import job
from yieldmart.operators.ordering import last_per_key
from yieldmart.operators.series import (
    compute_closes,
    filter_dated_points,
    value_at_day_offset,
)
from yieldmart.schemas import (
    LONG,
    DATE,
    INPUT_TABLES,
    TIMESTAMP,
    DOUBLE,
    STRING,
    build_schema,
)
from yieldmart.session import run_concurrently
from yieldmart.sinks.tables import PartitionedStateTable
from yieldmart.sinks.workspace import Workspace
from yieldmart.sources.tables import stream_table
from yieldmart.streaming.runtime import (
    POOL_BUCKETS,
    pool_bucket,
    run_stream,
    set_aside,
    touched_buckets,
)

TVL_LOG = build_schema(
    pool_id=STRING, day=DATE, ts=STRING, fetched_at=TIMESTAMP, tvl_usd=DOUBLE
)
OHLC_BARS = build_schema(
    pool_id=STRING,
    day=DATE,
    open_tvl=DOUBLE,
    high_tvl=DOUBLE,
    low_tvl=DOUBLE,
    close_tvl=DOUBLE,
    points=LONG,
)
ALERTS = build_schema(
    pool_id=STRING, day=DATE, previous_tvl=DOUBLE, tvl_usd=DOUBLE, drop_share=DOUBLE
)


def _shift_dates(days: set[date], offset: int) -> set[date]:
    ordinals = {day.toordinal() + offset for day in days}
    return {
        date.fromordinal(ordinal)
        for ordinal in ordinals
        if 1 <= ordinal <= date.max.toordinal()
    }


def daily_bars(points: DataFrame) -> DataFrame:
    """Deduplicate points and compute the open, high, low and close TVL per pool and day."""
    sort_key = struct("ts", "fetched_at", "tvl_usd")
    return (
        points.distinct()
        .groupBy("day", "pool_id")
        .agg(
            F.min(sort_key)["tvl_usd"].alias("open_tvl"),
            F.max("tvl_usd").alias("high_tvl"),
            F.min("tvl_usd").alias("low_tvl"),
            F.max(sort_key)["tvl_usd"].alias("close_tvl"),
            count("*").alias("points"),
        )
    )


def detect_tvl_drops(
    points: DataFrame, min_tvl: float, remaining_share: float
) -> DataFrame:
    """Return daily closes below ``remaining_share`` of the previous day's close, if that close was at least ``min_tvl``."""
    previous_tvl = col("previous_tvl")
    current_tvl = col("tvl_usd")
    closes = compute_closes(points, ["tvl_usd"]).withColumn(
        "previous_tvl", value_at_day_offset("tvl_usd", -1)
    )
    drops = closes.filter(
        (previous_tvl >= min_tvl)
        & (current_tvl >= 0)
        & (current_tvl < previous_tvl * remaining_share)
    )
    return drops.withColumn("drop_share", 1 - current_tvl / previous_tvl).select(
        *ALERTS.names
    )


@job
def stream_latest_pool_state(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    buckets: int = POOL_BUCKETS,
    files_per_batch: int | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Upsert each pool's latest well-formed point, ordering by ``ts`` and breaking ties by ``fetched_at``."""
    workspace = Workspace.open(spark, out_dir, "stream_latest_pool_state")
    bucket = pool_bucket(workspace, buckets)
    state = PartitionedStateTable(
        spark,
        workspace.path("state/latest_pool_state"),
        INPUT_TABLES["pool_points"],
        bucket,
    )

    def upsert(points: DataFrame, _: int) -> None:
        affected_buckets = touched_buckets(points, bucket)
        state.replace(
            last_per_key(
                state.read(affected_buckets).union(points),
                ["pool_id"],
                ["ts", "fetched_at"],
            ),
            affected_buckets,
        )

    stream = stream_table(spark, data_dir, "pool_points", files_per_batch)
    run_stream(workspace, stream.filter(is_well_formed("ts")), upsert, interval)
    return state.read()


@job
def stream_daily_bars(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    max_delay_days: int = 3,
    files_per_batch: int | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Maintain each pool's daily TVL bars, quarantining points fetched more than ``max_delay_days`` after their day.

    Accepted points are appended to a log, from which the days affected by each micro-batch are recomputed.
    """
    workspace = Workspace.open(spark, out_dir, "stream_daily_bars")
    points_log = workspace.sliced("state/bar_points", TVL_LOG)
    bars = workspace.sliced("model/daily_bars", OHLC_BARS)
    is_too_late = datediff(utc_day("fetched_at"), "day") > max_delay_days

    def process_batch(points: DataFrame, batch_id: int) -> None:
        valid_points = points.filter(~is_too_late & col("tvl_usd").isNotNull())
        affected_days, _ = run_concurrently(
            spark,
            lambda: points_log.append(valid_points.select(*TVL_LOG.names)),
            lambda: set_aside(
                workspace, "late_points", points.filter(is_too_late), batch_id
            ),
        )
        bars.replace_slices(
            daily_bars(points_log.read_slices(affected_days)).select(*OHLC_BARS.names)
        )

    run_stream(
        workspace,
        filter_dated_points(
            stream_table(spark, data_dir, "pool_points", files_per_batch)
        ),
        process_batch,
        interval,
    )
    return bars.read()


@job
def stream_tvl_drop_alerts(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    min_tvl: float = 10_000,
    remaining_share: float = 0.5,
    files_per_batch: int | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Maintain the active alerts for pools with a large day-over-day TVL drop.

    A late-arriving point can create, update or retract the alerts for its own day and the next. Only
    those days' alerts are recomputed, using a log of daily closes.
    """
    workspace = Workspace.open(spark, out_dir, "stream_tvl_drop_alerts")
    closes_log = workspace.sliced("state/alert_closes", TVL_LOG)
    alerts = PartitionedStateTable(
        spark, workspace.path("state/tvl_drop_alerts"), ALERTS, unix_date("day")
    )

    def process_batch(points: DataFrame, _: int) -> None:
        batch_days = set(
            closes_log.append(
                compute_closes(points, ["tvl_usd"]).select(*TVL_LOG.names)
            )
        )
        affected_days = batch_days | _shift_dates(batch_days, 1)
        recomputed_alerts = detect_tvl_drops(
            closes_log.read_slices(affected_days | _shift_dates(batch_days, -1)),
            min_tvl,
            remaining_share,
        )
        alerts.replace(
            recomputed_alerts.filter(is_day_in(affected_days)),
            [(day - date(1970, 1, 1)).days for day in affected_days],
        )

    run_stream(
        workspace,
        filter_dated_points(
            stream_table(spark, data_dir, "pool_points", files_per_batch)
        ),
        process_batch,
        interval,
    )
    return alerts.read()
