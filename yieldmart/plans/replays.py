"""Replay the date-dependent jobs with fixed dates around the end of June 2025, each in a new workspace.

The underlying jobs take their dates from the caller or the system clock. Replays are deterministic, so they
can be used to compare two versions of the library on the same data.
"""

from __future__ import annotations

from datetime import UTC, date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from yieldmart.plans import defaults, extract, load, monitoring, schedule, versioning
from yieldmart.session import new_temp_path

_LOG_READ_AT = datetime(2025, 6, 30, 12, tzinfo=UTC)
_FIRST_RUN_AT = datetime(2025, 7, 7, 8, tzinfo=UTC)


def _july_dates(*days: int) -> list[date]:
    return [date(2025, 7, day) for day in days]


def daily_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append five days, then rerun the first day and request a day that has no facts yet."""
    return load.daily_update(spark, data_dir, days=_july_dates(1, 2, 3, 4, 5, 1, 8))


def load_log_cycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run four hourly loads against one log, the last repeating a day, and return the status an hour later."""
    out_dir = new_temp_path(spark, "load_log_cycle")
    now = _FIRST_RUN_AT
    for day in _july_dates(4, 5, 6, 5):
        schedule.logged_daily_load(spark, data_dir, out_dir, day=day, now=now)
        now += timedelta(hours=1)
    return monitoring.load_status(spark, data_dir, out_dir, as_of=now)


def backfill_missing_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the missing days in June."""
    return load.backfill_missing_days(
        spark, data_dir, first=date(2025, 6, 1), last=defaults.LAST_SERIES_DAY
    )


def refresh_recent_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the week up to June 25."""
    return versioning.refresh_recent_days(spark, data_dir, as_of=defaults.REBUILD_DAY)


def pool_metadata_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the pool metadata under its fetch date."""
    return extract.pool_metadata_load(spark, data_dir, day=defaults.PROCESSING_DAY)


def freshness_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check load freshness as of noon UTC on June 30."""
    return monitoring.freshness_check(spark, data_dir, as_of=_LOG_READ_AT)


def load_log_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply load log retention as of noon UTC on June 30."""
    return monitoring.load_log_retention(spark, data_dir, as_of=_LOG_READ_AT)
