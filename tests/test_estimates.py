"""Tests for approximate aggregations against exact results, and for ML models against held-out data."""

import math
import random
from bisect import bisect_left, bisect_right
from datetime import date, timedelta

import numpy as np
import pytest
from pyspark.sql.functions import col, substring, when

from tests.support import (
    assert_same_rows,
    query_duckdb,
    make_point,
    pool,
    sample_data_dir,
    values,
)
from yieldmart.expected import expected_sql
from yieldmart.models.segments import FEATURES
from yieldmart.operators.market_metrics import QUANTILES
from yieldmart.plans import defaults, learning, markets
from yieldmart.sources.tables import read_table

EXPECTED_SQL = expected_sql("yieldmart.plans")


@pytest.fixture
def data_dir():
    return sample_data_dir("sf0.1")


def roc_auc(scores, labels):
    positives = labels.sum()
    return (scores.rank()[labels].sum() - positives * (positives + 1) / 2) / (
        positives * (len(labels) - positives)
    )


def perturb_future_data(spark, data_dir, out_dir, cutoff_date):
    """Write a copy of the time series with TVL, APY and reward APY scaled down after ``cutoff_date``."""
    factor = when(substring("ts", 1, 10) > cutoff_date.isoformat(), 0.1).otherwise(1.0)
    perturbed = {
        measure: col(measure) * factor for measure in ("tvl_usd", "apy", "apy_reward")
    }
    read_table(spark, data_dir, "pool_points").withColumns(perturbed).write.parquet(
        f"{out_dir}/pool_points.parquet"
    )
    return str(out_dir)


def test_approx_active_pools_are_within_five_percent(spark, data_dir):
    counts = query_duckdb(data_dir, EXPECTED_SQL["exact_active_pools"]).to_pylist()
    exact = {(row["chain"], row["day"]): row["active_pools"] for row in counts}
    estimates = {
        (chain, day): pools
        for chain, day, pools in markets.approx_active_pools(spark, data_dir).collect()
    }
    assert estimates == pytest.approx(exact, rel=0.05, abs=1)


def test_quantile_rank_error_is_within_one_percent(spark, data_dir):
    groups = query_duckdb(data_dir, EXPECTED_SQL["monthly_apy_values"]).to_pylist()
    apys = {(row["protocol_slug"], row["month"]): row["apys"] for row in groups}
    estimates = markets.approx_apy_quantiles(spark, data_dir).collect()
    sizes = {(row.protocol_slug, row.month): row.points for row in estimates}
    assert sizes == {key: len(group_apys) for key, group_apys in apys.items()}
    for row in estimates:
        sorted_apys = apys[row.protocol_slug, row.month]
        for name, quantile in QUANTILES.items():
            below = bisect_left(sorted_apys, row[name])
            at_or_below = bisect_right(sorted_apys, row[name])
            assert below < at_or_below
            assert (
                below <= (quantile + 0.01) * row.points + 1
                and at_or_below >= (quantile - 0.01) * row.points - 1
            )


def test_prediction_interval_coverage_is_about_eighty_percent(spark, data_dir):
    closes = (
        query_duckdb(data_dir, EXPECTED_SQL["daily_close_table"])
        .to_pandas()
        .query("tvl_usd > 0")
    )
    origin_tvl = (
        closes[closes.day == defaults.FORECAST_ORIGIN].set_index("pool_id").tvl_usd
    )
    forecast = learning.tvl_forecast(spark, data_dir).toArrow().to_pandas()
    backtest = forecast.merge(closes, on=["pool_id", "day"])

    assert len(forecast) == 7 * len(origin_tvl)
    assert forecast.eval("0 < low_tvl <= forecast_tvl <= high_tvl").all()
    assert 0.75 <= backtest.eval("low_tvl <= tvl_usd <= high_tvl").mean() <= 0.85
    error = np.log(backtest.forecast_tvl / backtest.tvl_usd).abs().mean()
    assert (
        error
        <= 1.02
        * np.log(backtest.pool_id.map(origin_tvl) / backtest.tvl_usd).abs().mean()
    )


def test_constant_tvl_produces_constant_forecast(spark, tables):
    constant_points = [
        make_point("p", f"2025-06-{day:02}", 12_345.678) for day in range(1, 23)
    ]
    forecast = learning.tvl_forecast(spark, tables(pool_points=constant_points))
    assert values(forecast, "low_tvl", "high_tvl") == [(12_345.678, 12_345.678)] * 7


def test_forecast_does_not_leak_future_data(spark, tmp_path):
    data_dir = sample_data_dir("sf0.001")
    perturbed_dir = perturb_future_data(
        spark, data_dir, tmp_path, defaults.FORECAST_ORIGIN
    )
    assert values(learning.tvl_forecast(spark, perturbed_dir)) == values(
        learning.tvl_forecast(spark, data_dir)
    )


def test_classifier_meets_auc_threshold_on_held_out_data(spark, data_dir):
    result = learning.apy_drop_classifier(spark, data_dir)
    assert_same_rows(
        result.drop("probability"),
        query_duckdb(data_dir, EXPECTED_SQL["yield_drop_labels"]),
    )
    scored = result.toArrow().to_pandas()
    labelled = scored.dropna(subset="dropped")
    assert scored.probability.between(0, 1).all()
    assert roc_auc(labelled.probability, labelled.dropped.astype(bool)) >= 0.7


def test_classifier_does_not_leak_future_data(spark, tmp_path):
    data_dir = sample_data_dir("sf0.001")
    cutoff_date = date(2025, 5, 20)
    perturbed_dir = perturb_future_data(spark, data_dir, tmp_path, cutoff_date)
    original_scores, perturbed_scores = (
        values(
            learning.apy_drop_classifier(spark, input_dir).where(
                col("day") <= cutoff_date
            ),
            "probability",
        )
        for input_dir in (data_dir, perturbed_dir)
    )
    assert original_scores and perturbed_scores == pytest.approx(
        original_scores, rel=1e-9
    )


def test_segments_have_low_within_cluster_variance(spark, data_dir):
    result = learning.pool_segments(spark, data_dir)
    assert_same_rows(
        result.drop("segment"), query_duckdb(data_dir, EXPECTED_SQL["segment_features"])
    )
    pools = result.toArrow().to_pandas()
    features = pools[list(FEATURES)]
    scaled = (features - features.mean()) / features.std(ddof=0)
    centroids = scaled.groupby(pools.segment).mean()
    distances = ((scaled.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(axis=2)

    assert list(centroids.index) == list(range(6))
    assert (distances.argmin(axis=1) == pools.segment).mean() >= 0.95
    assert (
        distances[np.arange(len(pools)), pools.segment].sum()
        <= 0.45 * (scaled**2).to_numpy().sum()
    )


def test_flags_injected_anomalies_but_not_level_shifts(spark, tables):
    rng = random.Random(4)
    # Synthetic anomalies: a misplaced decimal point in the TVL, an implausible APY and a negative TVL.
    anomalies = {
        ("p1", 20): {"tvl_usd": 1e9},
        ("p2", 30): {"apy": 1e13},
        ("p3", 40): {"tvl_usd": -5.0},
    }
    start, points = date(2025, 1, 1), []
    for pool_id in (f"p{index}" for index in range(12)):
        tvl = 1e6
        for day_offset in range(60):
            tvl *= math.exp(rng.gauss(0, 0.03)) * (
                5 if (pool_id, day_offset) == ("p4", 25) else 1
            )
            apy = 5 * math.exp(rng.gauss(0, 0.1))
            clean_point = make_point(
                pool_id,
                str(start + timedelta(days=day_offset)),
                tvl,
                apy=apy,
                apy_base=apy,
            )
            points.append(clean_point | anomalies.get((pool_id, day_offset), {}))
    scores = learning.learned_anomaly_scores(
        spark, tables(pool_points=points, pools=[pool("p1"), pool("p2")])
    )

    assert scores.where(col("fault_probability").between(0, 1)).count() == len(points)
    flagged = values(
        scores.where("fault_probability > 0.5"), "pool_id", "day", "main_signal"
    )
    assert [
        (pool_id, (day - start).days, signal) for pool_id, day, signal in flagged
    ] == [
        ("p1", 20, "tvl_deviation"),
        ("p2", 30, "parts_deviation"),
        ("p3", 40, "impossible_tvl"),
    ]
