"""Per-pool time series metrics.

All functions take daily closes. Each pool has at most one close per calendar day, so window partitions
stay small regardless of polling frequency.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    coalesce,
    col,
    count,
    date_add,
    datediff,
    exp,
    explode,
    lead,
    least,
    lit,
    log1p,
    max_by,
    median,
    min_by,
    row_number,
    sequence,
    stddev_samp,
    try_divide,
    unix_date,
)

from yieldmart.functions.values import MIN_APY, is_plausible_apy
from yieldmart.operators.series import (
    value_at_day_offset,
    cumulative_pool_window,
    pool_day_window,
    trailing_count,
    trailing_mean,
)

# Scales a median absolute deviation (MAD) to the standard deviation of normally distributed data.
MAD_TO_SIGMA = 1.4826


def compute_rolling_yields(closes: DataFrame) -> DataFrame:
    """Return each plausible APY with its 1-, 7- and 30-day changes and 30-day mean. Gaps are not filled."""
    return closes.filter(is_plausible_apy("apy")).select(
        "pool_id",
        "day",
        "apy",
        *[
            (col("apy") - value_at_day_offset("apy", -days)).alias(
                f"apy_change_{days}d"
            )
            for days in (1, 7, 30)
        ],
        trailing_mean("apy", 30).alias("apy_mean_30d"),
        trailing_count("apy", 30).cast("int").alias("days_30d"),
    )


def compute_risk_and_return(closes: DataFrame) -> DataFrame:
    """Compute risk and return metrics per pool over days with positive TVL and a plausible APY.

    ``growth`` is the compounded growth factor of a deposit; missing days accrue no yield.
    ``max_drawdown`` is the largest fractional decline in TVL from an earlier peak.
    """
    valid_closes = closes.filter(
        (col("tvl_usd") > 0) & is_plausible_apy("apy") & (col("apy") > MIN_APY)
    )
    with_peak = valid_closes.withColumn(
        "peak", F.max("tvl_usd").over(cumulative_pool_window())
    )
    return with_peak.groupBy("pool_id").agg(
        count("*").alias("days"),
        exp(F.sum(log1p(col("apy") / 100)) / 365).alias("growth"),
        stddev_samp("apy").alias("apy_std"),
        F.max(1 - col("tvl_usd") / col("peak")).alias("max_drawdown"),
    )


def find_reward_streaks(closes: DataFrame) -> DataFrame:
    """Return one row per pool and streak of consecutive days with a positive reward APY."""
    # Gaps and islands: the day minus the row number is constant within a streak.
    streak_id = unix_date("day") - row_number().over(pool_day_window())
    reward_days = closes.filter(col("apy_reward") > 0).withColumn("run", streak_id)
    streaks = reward_days.groupBy("pool_id", "run").agg(
        F.min("day").alias("start_day"),
        F.max("day").alias("end_day"),
        count("*").cast("int").alias("days"),
        avg("apy_reward").alias("mean_apy_reward"),
        min_by("tvl_usd", "day").alias("start_tvl"),
        max_by("tvl_usd", "day").alias("end_tvl"),
    )
    return streaks.drop("run")


def find_yield_outliers(
    closes: DataFrame, threshold: float, min_days: int
) -> DataFrame:
    """Return APYs whose absolute robust z-score exceeds ``threshold``. Pools with zero MAD have no outliers."""
    pool_window = Window.partitionBy("pool_id")
    deviation = col("apy") - col("median_apy")
    return (
        closes.filter(col("apy").isNotNull())
        .withColumns(
            {
                "days": count("*").over(pool_window),
                "median_apy": median("apy").over(pool_window),
            }
        )
        .filter(col("days") >= min_days)
        .withColumn("mad", median(F.abs(deviation)).over(pool_window))
        .withColumn("score", try_divide(deviation, MAD_TO_SIGMA * col("mad")))
        .filter(F.abs("score") > threshold)
        .select("pool_id", "day", "apy", "median_apy", "mad", "score")
    )


def compute_spread_over_rate(closes: DataFrame, rates: DataFrame) -> DataFrame:
    """Compute each APY's spread over the latest known ``rate`` as of its day, with no staleness limit.

    ``rates`` must have at most one row per ``rate_date``. Forward-filling it to one row per day turns the
    as-of join into an equi-join against a table whose size is bounded by the date range.
    """
    known_rates = rates.filter(col("rate").isNotNull())
    next_rate_date = coalesce(
        lead("rate_date").over(Window.orderBy("rate_date")), date_add("rate_date", 1)
    )
    daily_rates = (
        known_rates.withColumn("days_in_force", datediff(next_rate_date, "rate_date"))
        .withColumn("offset", explode(sequence(lit(0), col("days_in_force") - 1)))
        .select(date_add("rate_date", "offset").alias("rate_day"), "rate_date", "rate")
    )
    last_rate_date = known_rates.select(F.max("rate_date")).scalar()
    yields = closes.filter(col("apy").isNotNull()).withColumn(
        "rate_day", least("day", last_rate_date)
    )
    joined = yields.join(broadcast(daily_rates), "rate_day", "left")
    return joined.select(
        "pool_id",
        "day",
        "apy",
        "rate_date",
        "rate",
        (col("apy") - col("rate")).alias("spread"),
    )
