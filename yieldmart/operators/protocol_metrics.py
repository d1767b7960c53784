"""Protocol metrics: TVL rankings, TVL by chain and over time, and reconciliation against pool data."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    date_add,
    datediff,
    dayofmonth,
    desc,
    explode,
    lead,
    lit,
    lower,
    sequence,
    struct,
    trim,
    weekday,
    when,
)

from yieldmart.operators.facts import pool_dimension
from yieldmart.operators.joins import count_rows_by_key
from yieldmart.operators.ordering import top_n_rows


def largest(protocols: DataFrame, limit: int) -> DataFrame:
    """Return the top ``limit`` protocols by ``tvl``, breaking ties by ascending ``protocol_id``."""
    with_tvl = protocols.filter(col("tvl").isNotNull()).select(
        "protocol_id", "slug", "name", "tvl"
    )
    return top_n_rows(with_tvl.orderBy(desc("tvl"), "protocol_id"), limit)


def compute_chain_totals(chain_tvls: DataFrame) -> DataFrame:
    """Compute the total reported TVL and distinct protocol count per chain."""
    return chain_tvls.groupBy("chain").agg(
        F.sum("chain_tvl").alias("total_tvl"),
        count_distinct("slug").alias("protocol_count"),
    )


def split_by_time_grain(history_entries: DataFrame) -> dict[str, DataFrame]:
    """Return daily (all), weekly (Monday) and monthly (first-of-month) entries, filling null TVL with 0."""
    daily = history_entries.select(
        "protocol_slug", "protocol_version", "chain", "day", "total_tvl_usd"
    ).fillna(0.0)
    return {
        "daily": daily,
        "weekly": daily.filter(weekday("day") == 0),
        "monthly": daily.filter(dayofmonth("day") == 1),
    }


def forward_fill(history_entries: DataFrame, before: date) -> DataFrame:
    """Forward-fill daily TVL per protocol and chain, from the first known value up to ``before`` (exclusive).

    Each day uses its latest non-null entry, or else the last known value. ``days_stale`` is that value's age.
    """
    daily_tvl = (
        history_entries.filter(col("total_tvl_usd").isNotNull() & (col("day") < before))
        .groupBy("day", "slug", "chain")
        .agg(
            F.max(struct("seconds", "total_tvl_usd"))["total_tvl_usd"].alias(
                "total_tvl_usd"
            )
        )
    )
    valid_until = coalesce(
        lead("day").over(Window.partitionBy("slug", "chain").orderBy("day")),
        lit(before),
    )
    intervals = daily_tvl.withColumn("days_valid", datediff(valid_until, "day"))
    filled = intervals.withColumn(
        "days_stale", explode(sequence(lit(0), col("days_valid") - 1))
    )
    return filled.select(
        "slug",
        "chain",
        date_add("day", "days_stale").alias("day"),
        "total_tvl_usd",
        "days_stale",
    )


def reconcile_tvl(chain_tvls: DataFrame, listing: DataFrame) -> DataFrame:
    """Compare reported TVL with the sum of positive pool TVLs for each protocol and chain.

    Chain names are trimmed and lowercased before matching because the two sources format them differently.
    """
    normalized_chain = lower(trim("chain")).alias("chain")
    pools = pool_dimension(listing, "protocol_slug", "chain", "tvl_usd").filter(
        col("tvl_usd") > 0
    )
    pool_tvls = pools.select(
        col("protocol_slug").alias("slug"), normalized_chain, "tvl_usd"
    )
    reported_tvls = chain_tvls.select("slug", normalized_chain, "chain_tvl")
    combined = pool_tvls.unionByName(reported_tvls, allowMissingColumns=True).dropna(
        subset=["slug", "chain"]
    )
    return combined.groupBy("slug", "chain").agg(
        count("tvl_usd").alias("pool_count"),
        F.sum("tvl_usd").alias("pool_tvl"),
        F.sum("chain_tvl").alias("reported_tvl"),
        (F.sum("tvl_usd") / F.sum("chain_tvl")).alias("ratio"),
    )


def compute_slug_coverage(
    targets: DataFrame, protocols: DataFrame, listing: DataFrame
) -> DataFrame:
    """Label tracked or listed slugs ``unexpected`` (untracked), ``missing`` (no protocol record) or ``found``."""
    pools = pool_dimension(listing, "protocol_slug").dropna()
    slugs = (
        targets.withColumn("is_target", lit(True))
        .join(
            count_rows_by_key(pools, "protocol_slug", "pool_count", as_key="slug"),
            "slug",
            "full",
        )
        .join(count_rows_by_key(protocols, "slug", "protocol_rows"), "slug", "left")
        .fillna(0)
    )
    status = when(col("is_target").isNull(), "unexpected").when(
        col("protocol_rows") == 0, "missing"
    )
    return slugs.select(
        "slug", status.otherwise("found").alias("status"), "protocol_rows", "pool_count"
    )
