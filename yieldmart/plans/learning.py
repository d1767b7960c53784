"""Machine learning jobs on the daily closes. Features read repeatedly during training are materialized once."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from yieldmart.jobs import job
from yieldmart.models import faults, forecast, yield_drops
from yieldmart.models.segments import assign_segments, build_pool_features
from yieldmart.operators.facts import pool_dimension
from yieldmart.operators.series import daily_closes
from yieldmart.plans import defaults
from yieldmart.schemas import MEASURES
from yieldmart.sinks.scratch import materialize
from yieldmart.sources.tables import read_table


@job
def tvl_forecast(
    spark: SparkSession,
    data_dir: str,
    *,
    origin: date = defaults.FORECAST_ORIGIN,
    horizon_days: int = 7,
) -> DataFrame:
    """Forecast TVL over the horizon for every pool active on ``origin``, with an 80% prediction interval."""
    points = read_table(spark, data_dir, "pool_points")
    history = forecast.with_features(daily_closes(points, "tvl_usd", through=origin))
    model = materialize(forecast.fit(history, horizon_days), "forecast-model")
    recent_closes = daily_closes(
        points, "tvl_usd", since=origin - forecast.FEATURE_SPAN, through=origin
    )
    return forecast.predict_tvl(
        forecast.with_features(recent_closes), model, origin, horizon_days
    )


@job
def apy_drop_classifier(
    spark: SparkSession,
    data_dir: str,
    *,
    trained_through: date = defaults.CLASSIFIER_TRAINED_THROUGH,
    scored_days: int = 14,
) -> DataFrame:
    """Predict whether each APY will be over 20% lower four weeks later, and include the actual outcome."""
    closes = daily_closes(
        read_table(spark, data_dir, "pool_points"), "apy", "apy_reward"
    )
    examples = materialize(yield_drops.examples(closes), "drop-examples")
    return yield_drops.fit_and_score(examples, trained_through, scored_days)


@job
def pool_segments(
    spark: SparkSession, data_dir: str, *, segments: int = 6
) -> DataFrame:
    """Cluster the pools into segments by size, yield and yield stability."""
    closes = daily_closes(read_table(spark, data_dir, "pool_points"), "tvl_usd", "apy")
    return assign_segments(
        materialize(build_pool_features(closes), "segment-features"), segments
    )


@job
def learned_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score how likely each pool-day is to be a data error, relative to the baseline for similar pools."""
    closes = daily_closes(read_table(spark, data_dir, "pool_points"), *MEASURES)
    pools = pool_dimension(read_table(spark, data_dir, "pools"), "protocol_slug")
    signals = materialize(faults.compute_signals(closes, pools), "fault-signals")
    return faults.score(signals, materialize(faults.fit(signals), "fault-model"))
