"""Per-pool reports on historical yield and TVL."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from yieldmart.jobs import job
from yieldmart.operators import pool_metrics
from yieldmart.operators.series import daily_closes
from yieldmart.sources.tables import read_table


def _read_daily_closes(spark: SparkSession, data_dir: str, *measures: str) -> DataFrame:
    return daily_closes(read_table(spark, data_dir, "pool_points"), *measures)


@job
def rolling_yield_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each plausible daily yield with its change over 1, 7 and 30 calendar days and its 30-day rolling mean."""
    return pool_metrics.compute_rolling_yields(
        _read_daily_closes(spark, data_dir, "apy")
    )


@job
def pool_risk_return(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each pool's compounded yield, yield volatility and maximum TVL drawdown."""
    return pool_metrics.compute_risk_and_return(
        _read_daily_closes(spark, data_dir, "tvl_usd", "apy")
    )


@job
def reward_campaigns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each pool's contiguous reward periods, with the TVL at the start and end of each."""
    return pool_metrics.find_reward_streaks(
        _read_daily_closes(spark, data_dir, "tvl_usd", "apy_reward")
    )


@job
def apy_anomalies(
    spark: SparkSession, data_dir: str, *, threshold: float = 3.5, min_days: int = 30
) -> DataFrame:
    """Find daily yields that are outliers relative to their pool's history."""
    return pool_metrics.find_yield_outliers(
        _read_daily_closes(spark, data_dir, "apy"), threshold, min_days
    )


@job
def yield_spread_over_base_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the spread of each daily yield over the benchmark rate in effect on that day."""
    return pool_metrics.compute_spread_over_rate(
        _read_daily_closes(spark, data_dir, "apy"),
        read_table(spark, data_dir, "base_rates"),
    )
