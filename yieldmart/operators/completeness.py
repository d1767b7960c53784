"""Completeness, timeliness and data quality metrics for the time series."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    date_add,
    date_sub,
    datediff,
    lead,
    lit,
)

from yieldmart.functions.times import is_well_formed, utc_day
from yieldmart.functions.values import any_of, is_plausible_apy, total
from yieldmart.operators.facts import pool_dimension
from yieldmart.operators.joins import join_lookup
from yieldmart.operators.profiling import copies
from yieldmart.operators.series import READING_KEY, filter_dated_points, pool_day_window
from yieldmart.schemas import MEASURES
from yieldmart.session import get_shuffle_partitions, compute_task_count

# A reading is on time if it arrives no later than the day after its event date.
EXPECTED_DELAY_DAYS = 1
# Bounds task memory: aggregation needs a few hundred bytes per reading.
POINTS_PER_TASK = 250_000


def find_gaps(points: DataFrame, through: date) -> DataFrame:
    """Return one row per run of missing days after a pool's first point. Open gaps end at ``through``."""
    pool_days = (
        filter_dated_points(points, last=through).select("pool_id", "day").distinct()
    )
    next_report = coalesce(
        lead("day").over(pool_day_window()), lit(through + timedelta(days=1))
    )
    gaps = pool_days.withColumn("next_report", next_report).select(
        "pool_id",
        date_add("day", 1).alias("gap_start"),
        date_sub("next_report", 1).alias("gap_end"),
        (datediff("next_report", "day") - 1).alias("missing_days"),
        (col("next_report") > through).alias("is_open"),
    )
    return gaps.filter(col("missing_days") > 0)


def compute_arrival_stats(points: DataFrame) -> DataFrame:
    """Count total, late, refetched and revised readings per day. A reading is keyed by pool and exact ``ts``.

    The key is nearly unique, so map-side aggregation would hold a whole input split in memory without reducing
    the shuffle. Instead, points are repartitioned by key first, with the partition count based on the row count.
    """
    num_partitions = max(
        compute_task_count(points.count(), POINTS_PER_TASK),
        get_shuffle_partitions(points.sparkSession),
    )
    # A reading is revised if any measure has multiple distinct values, or a mix of nulls and non-nulls.
    is_revised = any_of(
        (F.min(measure) < F.max(measure)) | count(measure).between(1, count("*") - 1)
        for measure in MEASURES
    )
    readings = (
        filter_dated_points(points)
        .repartition(num_partitions, *READING_KEY)
        .groupBy("day", *READING_KEY)
        .agg(
            datediff(utc_day(F.min("fetched_at")), "day").alias("delay"),
            (F.min("fetched_at") < F.max("fetched_at")).alias("is_refetched"),
            is_revised.alias("is_revised"),
        )
    )
    return readings.groupBy("day").agg(
        count("*").alias("readings"),
        count_if(col("delay") > EXPECTED_DELAY_DAYS).alias("late_readings"),
        count_if("is_refetched").alias("refetched_readings"),
        count_if("is_revised").alias("revised_readings"),
        F.max("delay").alias("max_delay_days"),
    )


def count_faults_by_fetch_date(points: DataFrame, listing: DataFrame) -> DataFrame:
    """Count data quality faults by type per fetch date and protocol. Unlisted pools count under a null protocol."""
    fault_conditions = {
        "orphan_points": col("is_listed").isNull(),
        "bad_timestamps": ~is_well_formed("ts"),
        "null_tvls": col("tvl_usd").isNull(),
        "negative_tvls": col("tvl_usd") < 0,
        "extreme_apys": ~is_plausible_apy("apy"),
    }
    pools = pool_dimension(listing, "protocol_slug").withColumn("is_listed", lit(True))
    joined_df = join_lookup(copies(points), pools, "pool_id", "left")
    return joined_df.groupBy(
        utc_day("fetched_at").alias("fetch_date"), "protocol_slug"
    ).agg(
        F.sum("copies").alias("points"),
        count_distinct("pool_id").alias("pool_count"),
        *[
            total("copies", where=condition).alias(name)
            for name, condition in fault_conditions.items()
        ],
        (F.sum("copies") - count("*")).alias("duplicate_rows"),
    )
