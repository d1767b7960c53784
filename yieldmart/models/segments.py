"""K-means segmentation of pools by TVL, yield level and yield volatility."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, avg, col, count, lit, log10, log1p, stddev_pop

from yieldmart.functions.columns import record
from yieldmart.functions.values import MAX_APY
from yieldmart.operators.profiling import figures

FEATURES = ("log_tvl", "yield_level", "yield_spread")
MIN_DAYS = 30


def build_pool_features(closes: DataFrame) -> DataFrame:
    """Return one feature row per pool with at least ``MIN_DAYS`` valid daily closes."""
    valid_closes = closes.filter((col("tvl_usd") > 0) & col("apy").between(0, MAX_APY))
    pool_features = valid_closes.groupBy("pool_id").agg(
        count("*").alias("days"),
        avg(log10("tvl_usd")).alias("log_tvl"),
        avg(log1p("apy")).alias("yield_level"),
        stddev_pop(log1p("apy")).alias("yield_spread"),
    )
    return pool_features.filter(col("days") >= MIN_DAYS).drop("days")


def assign_segments(
    pool_features: DataFrame, num_segments: int, seed: int = 7
) -> DataFrame:
    """Add a ``segment`` column by running k-means on features standardized to mean 0 and variance 1."""
    feature_stats = figures(
        pool_features,
        **{name: record(mean=avg(name), std=stddev_pop(name)) for name in FEATURES},
    )
    scaled_cols = [
        (col(name) - stats["mean"]) / stats["std"]
        for name, stats in feature_stats.items()
        if stats["std"]
    ]
    if not scaled_cols:
        return pool_features.withColumn("segment", lit(0))
    feature_vectors = pool_features.withColumn(
        "features", array_to_vector(array(*scaled_cols))
    )
    model = KMeans(
        k=num_segments, seed=seed, maxIter=50, tol=1e-2, predictionCol="segment"
    ).fit(feature_vectors)
    return model.transform(feature_vectors).drop("features")
