"""Forecast TVL with prediction intervals, using historical changes in pools of similar volatility.

The model is a table of log TVL change quantiles by horizon and volatility regime. Quantiles are robust
to outliers in the series, and the interval requires no assumptions about the distribution's tails.
"""

from __future__ import annotations

from datetime import date, timedelta
from sys import float_info

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asinh,
    broadcast,
    coalesce,
    col,
    date_add,
    datediff,
    exp,
    explode,
    floor,
    lead,
    lit,
    log,
    log2,
    rint,
    sequence,
    sinh,
    struct,
    when,
    zip_with,
)

from yieldmart.functions.values import clamp
from yieldmart.operators.series import (
    value_at_day_offset,
    pool_day_window,
    trailing_count,
    trailing_mean,
)

BAND_QUANTILES = {"low_tvl": 0.1, "forecast_tvl": 0.5, "high_tvl": 0.9}

VOLATILITY_DAYS = 28
# Maximum lookback needed to compute a day's features.
FEATURE_SPAN = timedelta(days=VOLATILITY_DAYS)
# Each regime spans a factor of two in mean absolute daily change. Pools with too little history get their own.
CALMEST_REGIME = -12
WILDEST_REGIME = 0
YOUNG_REGIME = 1
MIN_DAILY_CHANGES = 5
# Histogram bins have a relative width of 2%, becoming constant-width below SMALL_CHANGE.
BINS_PER_LOG_UNIT = 50
SMALL_CHANGE = 0.001
# Number of examples at which a regime's quantiles and the global quantiles have equal weight.
SHRINKAGE_EXAMPLES = 50


def with_features(closes: DataFrame) -> DataFrame:
    """Filter to closes with positive TVL and add the log TVL ``level`` and volatility ``regime``."""
    levels = closes.filter(col("tvl_usd") > 0).withColumn("level", log("tvl_usd"))
    daily_changes = levels.withColumn(
        "move", F.abs(col("level") - value_at_day_offset("level", -1))
    )
    volatility_bucket = floor(log2(trailing_mean("move", VOLATILITY_DAYS)))
    regime = clamp(volatility_bucket, CALMEST_REGIME, WILDEST_REGIME)
    has_short_history = trailing_count("move", VOLATILITY_DAYS) < MIN_DAILY_CHANGES
    return daily_changes.withColumn(
        "regime", when(has_short_history, YOUNG_REGIME).otherwise(regime)
    ).drop("move")


def _change_histogram(features: DataFrame, horizon_days: int) -> DataFrame:
    """Build a histogram of the forward ``change`` in log TVL by ``horizon`` and ``regime``."""
    next_closes = [
        lead(struct("day", "level"), offset + 1).over(pool_day_window())
        for offset in range(horizon_days)
    ]
    pairs = features.withColumn("ahead", array(*next_closes)).withColumn(
        "later", explode("ahead")
    )
    bin_index = rint(
        asinh((col("later.level") - col("level")) / SMALL_CHANGE) * BINS_PER_LOG_UNIT
    )
    examples = pairs.select(
        "regime", datediff("later.day", "day").alias("horizon"), bin_index.alias("bin")
    )
    counts = (
        examples.filter(col("horizon") <= horizon_days)
        .groupBy("horizon", "regime", "bin")
        .count()
    )
    return counts.withColumn(
        "change", sinh(col("bin") / BINS_PER_LOG_UNIT) * SMALL_CHANGE
    ).drop("bin")


def fit(features: DataFrame, horizon_days: int) -> DataFrame:
    """Estimate log TVL change quantiles per ``regime`` and ``horizon``. A null regime aggregates all regimes.

    Quantiles are computed from a histogram, so the model is deterministic regardless of input partitioning.
    """
    keys = ["horizon", "regime", "change"]
    histogram = _change_histogram(features, horizon_days).groupingSets(
        [keys, ["horizon", "change"]], *keys
    )
    window = Window.partitionBy("horizon", "regime")
    cdf = F.sum("count").over(window.orderBy("change")) / F.sum("count").over(window)
    cumulative = histogram.agg(F.sum("count").alias("count")).withColumn("share", cdf)
    quantiles = [
        F.min(when(col("share") >= probability, col("change")))
        for probability in BAND_QUANTILES.values()
    ]
    return cumulative.groupBy("horizon", "regime").agg(
        array(*quantiles).alias("changes"), F.sum("count").alias("examples")
    )


def predict_tvl(
    features: DataFrame, model: DataFrame, origin: date, horizon_days: int
) -> DataFrame:
    """Forecast TVL for pools with a close on ``origin``. Horizons with no fitted quantiles use the last value."""
    origin_closes = features.filter(col("day") == origin)
    pool_horizons = origin_closes.withColumn(
        "horizon", explode(sequence(lit(1), lit(horizon_days)))
    )
    # The model is safe to broadcast: it has at most one row per regime and horizon, regardless of data size.
    global_quantiles = model.filter(col("regime").isNull()).select(
        "horizon", col("changes").alias("overall")
    )
    joined = pool_horizons.join(broadcast(model), ["horizon", "regime"], "left")
    joined = joined.join(broadcast(global_quantiles), "horizon", "left")
    weight = col("examples") / (col("examples") + SHRINKAGE_EXAMPLES)
    shrunk_quantiles = zip_with(
        "changes",
        "overall",
        lambda regime_q, global_q: weight * regime_q + (1 - weight) * global_q,
    )
    changes = coalesce(shrunk_quantiles, "overall", lit([0.0] * len(BAND_QUANTILES)))
    forecast_cols = {
        name: clamp(
            col("tvl_usd") * exp(changes[index]), float_info.min, float_info.max
        )
        for index, name in enumerate(BAND_QUANTILES)
    }
    forecasts = joined.withColumns({"day": date_add("day", "horizon"), **forecast_cols})
    return forecasts.select("pool_id", "day", "forecast_tvl", "low_tvl", "high_tvl")
