"""Referential integrity checks between the series and listing, and reconciliation of published facts.

For counts, the series and the listing are aggregated to one row per pool before joining, which avoids
key skew.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, when, xxhash64

from yieldmart.functions.columns import record
from yieldmart.functions.values import is_blank, is_plausible_apy, percent, total
from yieldmart.operators.joins import join_lookup, count_rows_by_key
from yieldmart.operators.profiling import copies, aggregate_to_rows
from yieldmart.operators.series import with_day


def _count_listing_rows(listing: DataFrame) -> DataFrame:
    return count_rows_by_key(listing, "pool", "listing_rows", as_key="pool_id")


def find_orphan_points(points: DataFrame, listing: DataFrame) -> DataFrame:
    """Return points whose pool is missing from the listing."""
    return join_lookup(points, _count_listing_rows(listing), "pool_id", "anti")


def count_points_per_pool(points: DataFrame, listing: DataFrame) -> DataFrame:
    """Return the point count and date range of each pool in the series, flagging unlisted pools as orphans."""
    by_pool = with_day(points).groupBy("pool_id")
    pool_stats = by_pool.agg(
        count("*").alias("points"),
        F.min("day").alias("first_day"),
        F.max("day").alias("last_day"),
    )
    return pool_stats.join(_count_listing_rows(listing), "pool_id", "left").select(
        "pool_id",
        col("listing_rows").isNull().alias("is_orphan"),
        "points",
        "first_day",
        "last_day",
    )


def compute_join_coverage(points: DataFrame, listing: DataFrame) -> DataFrame:
    """Return one row with the point match rate and the pool overlap between the series and the listing."""
    pool_counts = count_rows_by_key(points, "pool_id", "points").join(
        _count_listing_rows(listing), "pool_id", "full"
    )
    in_series = col("points").isNotNull()
    is_listed = col("listing_rows").isNotNull()
    matched_count = total("points", where=is_listed)
    return pool_counts.agg(
        total("points").alias("points"),
        matched_count.alias("matched_points"),
        total("points", where=~is_listed).alias("orphan_points"),
        percent(matched_count, total("points")).alias("match_pct"),
        count_if(in_series & is_listed).alias("pools_in_both"),
        count_if(~is_listed).alias("pools_only_in_series"),
        count_if(~in_series).alias("pools_only_in_listing"),
    )


def _daily_checksums(facts: DataFrame, prefix: str) -> DataFrame:
    # xxhash64 skips nulls, so include a null indicator for each column.
    row_hash = xxhash64(*facts.columns, *[col(name).isNull() for name in facts.columns])
    checksum = F.sum(row_hash.cast("decimal(38,0)"))
    return facts.groupBy("day").agg(
        count("*").alias(f"{prefix}_rows"), checksum.alias(f"{prefix}_digest")
    )


def find_mismatched_days(published_df: DataFrame, fresh_df: DataFrame) -> DataFrame:
    """Return days where the fact tables differ: ``unpublished``, ``unsourced`` (no fresh facts) or ``stale``.

    Days are compared by row count and the sum of 64-bit row hashes, which avoids shuffling fact rows.
    """
    checksums = (
        _daily_checksums(published_df, "published")
        .join(_daily_checksums(fresh_df, "fresh"), "day", "full")
        .fillna(0)
    )
    status = (
        when(col("published_rows") == 0, "unpublished")
        .when(col("fresh_rows") == 0, "unsourced")
        .when(
            expr("published_rows != fresh_rows OR published_digest != fresh_digest"),
            "stale",
        )
    )
    return checksums.select(
        "day", status.alias("status"), "published_rows", "fresh_rows"
    ).dropna()


def health_metrics(points: DataFrame, listing: DataFrame) -> DataFrame:
    """Return size, duplicate, invalid value and orphan metrics as (``dataset``, ``metric``, ``value``) rows."""
    fault_conditions = {
        "negative_tvl": col("tvl_usd") < 0,
        "extreme_apy": ~is_plausible_apy("apy"),
        "invalid_timestamps": is_blank("ts"),
    }
    series_stats = (
        copies(points, ignoring=["fetched_at"])
        .groupBy("pool_id")
        .agg(
            F.sum("copies").alias("points"),
            count("*").alias("distinct_points"),
            *[
                total("copies", where=condition).alias(name)
                for name, condition in fault_conditions.items()
            ],
        )
    )
    listing_stats = (
        copies(listing)
        .groupBy(col("pool").alias("pool_id"))
        .agg(
            F.sum("copies").alias("listing_rows"),
            count("*").alias("distinct_listing_rows"),
        )
    )
    is_listed = col("listing_rows").isNotNull()
    metrics = {
        "pool_points": {
            "rows": total("points"),
            "unique_pools": count("points"),
            "duplicate_rows": total("points") - total("distinct_points"),
            **{name: total(name) for name in fault_conditions},
            "orphan_rows": total("points", where=~is_listed),
            "join_success_pct": percent(
                total("points", where=is_listed), total("points")
            ),
        },
        "pools": {
            "rows": total("listing_rows"),
            "unique_pools": count("listing_rows"),
            "duplicate_rows": total("listing_rows") - total("distinct_listing_rows"),
            "duplicate_pools": count_if(col("listing_rows") > 1),
        },
    }
    records = [
        record(dataset=dataset, metric=metric, value=value.cast("double"))
        for dataset, dataset_metrics in metrics.items()
        for metric, value in dataset_metrics.items()
    ]
    return aggregate_to_rows(
        series_stats.join(listing_stats, "pool_id", "full"), records
    )
