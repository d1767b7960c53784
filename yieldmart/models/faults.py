"""Anomaly scoring: estimate the probability that a daily close is a data fault rather than a market move.

Market moves persist, while faults are outliers relative to both earlier and later days. Each close therefore
has three signals: the deviations of TVL and APY from their centered rolling medians, and the deviation of APY
from the sum of its components. Baselines for these signals are fitted per *peer group*: pools with the same
protocol and TVL order of magnitude. The score is the posterior of a two-component mixture: a heavy-tailed
Student's t distribution with the group's spreads and correlation, and a much wider one for faults.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    asinh,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    exp,
    floor,
    get,
    greatest,
    lit,
    log10,
    log1p,
    percentile_approx,
    sort_array,
    sqrt,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from yieldmart.operators.joins import join_lookup
from yieldmart.operators.profiling import figures
from yieldmart.operators.series import pool_day_window

SIGNALS = ("tvl_deviation", "apy_deviation", "parts_deviation")
SURROUNDING_DAYS = 3

# A signal's spread is this quantile of its absolute value, which makes it robust to faults.
SPREAD_QUANTILE = 0.8
MIN_SPREAD = 0.01
# Signals beyond this many spreads are excluded from the correlation estimate.
INLIER_SPREADS = 5
MAX_CORRELATION = 0.9
# Number of closes at which a group's estimates and the global estimates have equal weight.
SHRINKAGE_CLOSES = 100

DEGREES_OF_FREEDOM = 4
FAULT_WIDTH = 30
FAULT_PRIOR = 0.005


def _lower_median(array_col: str) -> Column:
    return get(
        sort_array(array_col), floor((array_size(array_col) - 1) / 2).cast("int")
    )


def compute_signals(closes: DataFrame, pools: DataFrame) -> DataFrame:
    """Compute each close's ``peer_group`` and signals, using an asinh scale (logarithmic for large values)."""
    centered_window = pool_day_window().rangeBetween(
        -SURROUNDING_DAYS, SURROUNDING_DAYS
    )
    windowed = closes.withColumns(
        {
            "tvls": collect_list("tvl_usd").over(centered_window),
            "apys": collect_list("apy").over(centered_window),
        }
    )
    smoothed = windowed.withColumns(
        {"usual_tvl": _lower_median("tvls"), "usual_apy": _lower_median("apys")}
    )
    component_sum = col("apy_base") + zeroifnull("apy_reward")
    magnitude = floor(log10(greatest("usual_tvl", lit(1.0))))
    return join_lookup(smoothed, pools, "pool_id", "left").select(
        "pool_id",
        "day",
        concat(
            coalesce("protocol_slug", lit("")), lit("/1e"), magnitude.cast("string")
        ).alias("peer_group"),
        "tvl_usd",
        "apy",
        (asinh("tvl_usd") - asinh("usual_tvl")).alias("tvl_deviation"),
        (asinh("apy") - asinh("usual_apy")).alias("apy_deviation"),
        (asinh("apy") - asinh(component_sum)).alias("parts_deviation"),
    )


def fit(observations: DataFrame) -> DataFrame:
    """Estimate each signal's spread and the correlation between the TVL and APY signals per peer group."""
    spreads = {
        f"{name}_spread": percentile_approx(F.abs(name), SPREAD_QUANTILE, 200)
        for name in SIGNALS
    }
    global_spreads = {
        name: max(spread or 0, MIN_SPREAD)
        for name, spread in figures(observations, **spreads).items()
    }

    tvl = col("tvl_deviation")
    apy = col("apy_deviation")
    is_inlier = (
        F.abs(tvl) < INLIER_SPREADS * global_spreads["tvl_deviation_spread"]
    ) & (F.abs(apy) < INLIER_SPREADS * global_spreads["apy_deviation_spread"])
    sum_products, sum_sq_tvl, sum_sq_apy = (
        F.sum(when(is_inlier, product)) for product in (tvl * apy, tvl * tvl, apy * apy)
    )
    correlation = coalesce(
        try_divide(sum_products, sqrt(sum_sq_tvl * sum_sq_apy)), lit(0.0)
    )

    weight = count("*") / (count("*") + SHRINKAGE_CLOSES)
    shrunk_spreads = [
        greatest(
            weight * group_spread + (1 - weight) * global_spreads[name], lit(MIN_SPREAD)
        ).alias(name)
        for name, group_spread in spreads.items()
    ]
    return observations.groupBy("peer_group").agg(
        *shrunk_spreads, (weight * MAX_CORRELATION * correlation).alias("correlation")
    )


def score(observations: DataFrame, model: DataFrame) -> DataFrame:
    """Compute the Mahalanobis ``distance``, ``fault_probability`` and ``main_signal`` for each close.

    A null or negative TVL is invalid and always gets a fault probability of 1.
    """
    scaled = {
        name: coalesce(col(name) / col(f"{name}_spread"), lit(0.0)) for name in SIGNALS
    }
    tvl_z, apy_z, parts_z = scaled.values()
    correlation = col("correlation")
    squared_distance = (tvl_z**2 - 2 * correlation * tvl_z * apy_z + apy_z**2) / (
        1 - correlation**2
    ) + parts_z**2
    main_signal = greatest(
        *[
            struct(F.abs(z).alias("size"), lit(name).alias("name"))
            for name, z in scaled.items()
        ]
    )
    with_distance = join_lookup(observations, model, "peer_group").withColumn(
        "distance", sqrt(squared_distance)
    )

    def log_density(scale: float) -> Column:
        log_term = log1p((col("distance") / scale) ** 2 / DEGREES_OF_FREEDOM)
        return (
            -len(SIGNALS) * math.log(scale)
            - (DEGREES_OF_FREEDOM + len(SIGNALS)) / 2 * log_term
        )

    log_odds = (
        math.log(FAULT_PRIOR / (1 - FAULT_PRIOR))
        + log_density(FAULT_WIDTH)
        - log_density(1)
    )
    is_invalid_tvl = col("tvl_usd").isNull() | (col("tvl_usd") < 0)
    return with_distance.select(
        "pool_id",
        "day",
        "peer_group",
        "tvl_usd",
        "apy",
        "distance",
        when(is_invalid_tvl, 1.0)
        .otherwise(1 / (1 + exp(-log_odds)))
        .alias("fault_probability"),
        when(is_invalid_tvl, "impossible_tvl")
        .otherwise(main_signal["name"])
        .alias("main_signal"),
    )
