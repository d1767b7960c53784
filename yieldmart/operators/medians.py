"""Exact medians for groups that are too large for a single task.

Spark's ``median`` collects all values of a group in one task. This module builds a histogram instead,
then iteratively refines the bins containing the middle ranks until each holds a single distinct
value. Only bin summaries are shuffled and sorted, never the raw values.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    ceil,
    col,
    count,
    count_if,
    floor,
    log1p,
    posexplode,
    rint,
    signum,
    try_divide,
)

from yieldmart.sinks.scratch import ScratchSpace, materialize

# First-pass bins per natural log unit. This covers all doubles in under a million bins.
_BINS_PER_LOG_UNIT = 512
# Number of sub-bins per bin in each refinement pass.
_FINE_BINS_PER_COARSE_BIN = 65_536


def _coarse_bin(value: Column) -> Column:
    return rint(signum(value) * log1p(F.abs(value)) * _BINS_PER_LOG_UNIT)


def _fine_bin(value: Column) -> Column:
    return rint(
        try_divide(value - col("low"), col("high") - col("low"))
        * _FINE_BINS_PER_COARSE_BIN
    )


def _histogram(df: DataFrame, keys: list[str], bin_expr: Column) -> DataFrame:
    by_bin = df.groupBy(*keys, bin_expr.alias("bin"))
    return by_bin.agg(
        count("*").alias("size"),
        F.min("value").alias("low"),
        F.max("value").alias("high"),
    )


def _find_rank_bins(histogram: DataFrame, key: str) -> DataFrame:
    """For each group and ``middle``, return the bin containing the target ``rank`` and the rank within it."""
    preceding_count = F.sum("size").over(
        Window.partitionBy(key, "middle").orderBy("bin")
    ) - col("size")
    ranked_bins = histogram.withColumn("rank", col("rank") - preceding_count)
    return ranked_bins.filter(col("rank").between(1, col("size"))).select(
        key, "middle", "rank", "low", "high"
    )


def exact_medians(df: DataFrame, key: str) -> DataFrame:
    """Compute the exact ``median`` of the non-null doubles in ``value`` for each ``key``.

    Two rows per key are broadcast, so the keys must be a bounded set, such as a table's column names.
    """
    value = col("value")
    group_count = F.sum("size").over(Window.partitionBy(key))
    coarse_histogram = _histogram(df, [key], _coarse_bin(value)).withColumn(
        "count", group_count
    )
    middle_ranks = array(ceil(col("count") / 2), floor(col("count") / 2) + 1)
    histogram = coarse_histogram.select(
        "*", posexplode(middle_ranks).alias("middle", "rank")
    )
    unresolved_count = count_if(col("low") < col("high"))
    with ScratchSpace(df.sparkSession, "medians") as scratch:
        while True:
            median_bins, metrics = scratch.keep_measured(
                _find_rank_bins(histogram, key), unresolved=unresolved_count
            )
            if not metrics["unresolved"]:
                return materialize(
                    median_bins.groupBy(key).agg(F.sum(col("low") / 2).alias("median")),
                    "medians",
                )
            candidates = df.join(broadcast(median_bins), key).filter(
                value.between(col("low"), col("high"))
            )
            histogram = _histogram(
                candidates, [key, "middle", "rank"], _fine_bin(value)
            )
