"""Aggregate pool reports by protocol, chain and launch month."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from yieldmart.jobs import job
from yieldmart.operators import market_metrics
from yieldmart.plans import defaults
from yieldmart.sources.tables import read_series_and_listing, read_table


@job
def protocol_chain_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily TVL, TVL-weighted yield and market share per protocol and chain."""
    return market_metrics.daily_markets(*read_series_and_listing(spark, data_dir))


@job
def monthly_tvl_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate month-end TVL by protocol and chain, with subtotals for each and a total per month."""
    return market_metrics.month_end_rollup(*read_series_and_listing(spark, data_dir))


@job
def top_yields_by_chain(
    spark: SparkSession, data_dir: str, *, count: int = 5, min_tvl: float = 100_000
) -> DataFrame:
    """Rank the highest-yielding pools per chain and day, among those that meet the ``min_tvl`` threshold."""
    return market_metrics.rank_top_yields(
        *read_series_and_listing(spark, data_dir), count, min_tvl
    )


@job
def tvl_change_breakdown(
    spark: SparkSession, data_dir: str, *, as_of: date = defaults.LAST_SERIES_DAY
) -> DataFrame:
    """Break down each protocol's daily TVL change by the pools that entered, exited, grew or shrank."""
    return market_metrics.compute_tvl_movements(
        *read_series_and_listing(spark, data_dir), through=as_of
    )


@job
def pool_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group pools into cohorts by their first month with TVL and compute the share with TVL in each later month."""
    return market_metrics.compute_cohort_retention(
        read_table(spark, data_dir, "pool_points")
    )


@job
def approx_active_pools(
    spark: SparkSession, data_dir: str, *, window_days: int = 30
) -> DataFrame:
    """Estimate the distinct count of reporting pools per chain and day over a trailing window."""
    return market_metrics.estimate_trailing_active_pools(
        *read_series_and_listing(spark, data_dir), window_days
    )


@job
def approx_apy_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate APY quantiles per protocol and month."""
    return market_metrics.monthly_yield_quantiles(
        *read_series_and_listing(spark, data_dir)
    )
