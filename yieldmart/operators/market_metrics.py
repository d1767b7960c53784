"""Market metrics aggregated across pools by protocol, chain and launch month."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    date_add,
    desc,
    get,
    grouping_id,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    months_between,
    percentile_approx,
    struct,
    trunc,
    unix_date,
    when,
    xxhash64,
)

from yieldmart.functions.columns import record
from yieldmart.functions.values import is_plausible_apy, total
from yieldmart.operators.facts import pool_dimension, join_pool_attributes
from yieldmart.operators.joins import join_lookup
from yieldmart.operators.ordering import top_n_per_key
from yieldmart.operators.series import (
    daily_closes,
    filter_dated_points,
    value_at_day_offset,
)
from yieldmart.schemas import LABEL_COLUMNS
from yieldmart.sinks.scratch import materialize

# 2**14 HyperLogLog registers keep the relative standard error of a distinct count under 1%.
SKETCH_BITS = 14
# The relative rank error of approximate quantiles is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1_000
QUANTILES = {"p05": 0.05, "p50": 0.5, "p95": 0.95, "p99": 0.99}


def _with_month(points: DataFrame) -> DataFrame:
    return filter_dated_points(points).withColumn("month", trunc("day", "month"))


def daily_markets(points: DataFrame, listing: DataFrame) -> DataFrame:
    """Compute total positive TVL, share of chain TVL and TVL-weighted APY per day, protocol and chain."""
    closes = daily_closes(points, "tvl_usd", "apy").filter(col("tvl_usd") > 0)
    weight = when(is_plausible_apy("apy"), col("tvl_usd"))
    by_market = join_pool_attributes(closes, listing, "protocol_slug", "chain").groupBy(
        "day", "protocol_slug", "chain"
    )
    market_totals = by_market.agg(
        count("*").alias("pool_count"),
        F.sum("tvl_usd").alias("tvl_usd"),
        (F.sum(weight * col("apy")) / F.sum(weight)).alias("weighted_apy"),
    )
    # Join the chain totals back, since a window would shuffle all protocols of a chain to one task.
    markets = materialize(market_totals, "daily-markets")
    chain_totals = markets.groupBy("day", "chain").agg(
        F.sum("tvl_usd").alias("chain_tvl")
    )
    chain_share = (col("tvl_usd") / col("chain_tvl")).alias("chain_share")
    return join_lookup(markets, chain_totals, ["day", "chain"]).select(
        *markets.columns, chain_share
    )


def month_end_rollup(points: DataFrame, listing: DataFrame) -> DataFrame:
    """Roll up each pool's last positive TVL per month at four grouping levels, each summing to the same total."""
    month_ends = (
        _with_month(points.filter(col("tvl_usd") > 0))
        .groupBy("month", "pool_id")
        .agg(F.max(struct("ts", "fetched_at", "tvl_usd"))["tvl_usd"].alias("value"))
    )
    # Entries must be ordered by grouping id.
    grouping_sets = {
        "protocol_chain": ["month", "protocol_slug", "chain"],
        "protocol": ["month", "protocol_slug"],
        "chain": ["month", "chain"],
        "total": ["month"],
    }
    level = get(lit(list(grouping_sets)), grouping_id().cast("int"))
    return (
        join_pool_attributes(month_ends, listing, "protocol_slug", "chain")
        .groupingSets(list(grouping_sets.values()), "month", "protocol_slug", "chain")
        .agg(
            level.alias("level"),
            count("*").alias("pool_count"),
            F.sum("value").alias("tvl_usd"),
        )
        .select("month", "level", "protocol_slug", "chain", "pool_count", "tvl_usd")
    )


def rank_top_yields(
    points: DataFrame, listing: DataFrame, n: int, min_tvl: float
) -> DataFrame:
    """Return the top ``n`` plausible APYs per day and chain, breaking ties by higher TVL, then lower pool id."""
    closes = daily_closes(points, "tvl_usd", "apy").filter(
        (col("tvl_usd") >= min_tvl) & is_plausible_apy("apy")
    )
    pools = pool_dimension(listing, *LABEL_COLUMNS).filter(col("chain").isNotNull())
    order_by = [desc("apy"), desc("tvl_usd"), "pool_id"]
    top_pools = top_n_per_key(
        join_lookup(closes, pools, "pool_id"), ["day", "chain"], order_by, n
    )
    return top_pools.select(
        "day",
        "chain",
        "position",
        "pool_id",
        "protocol_slug",
        "symbol",
        "apy",
        "tvl_usd",
    )


def compute_tvl_movements(
    points: DataFrame, listing: DataFrame, through: date
) -> DataFrame:
    """Break down daily TVL changes per protocol: previous TVL + entered + grown - exited - shrunk = current TVL."""
    active_closes = daily_closes(points, "tvl_usd", through=through).filter(
        col("tvl_usd") > 0
    )
    with_adjacent_days = active_closes.withColumns(
        {
            "day_before": value_at_day_offset("tvl_usd", -1),
            "day_after": value_at_day_offset("tvl_usd", 1),
        }
    )
    active_record = record(day=col("day"), before=col("day_before"), now=col("tvl_usd"))
    exit_record = record(
        day=date_add("day", 1), before=col("tvl_usd"), now=lit(None).cast("double")
    )
    exploded_records = inline(
        array(active_record, when(col("day_after").isNull(), exit_record))
    )
    movements = with_adjacent_days.select("pool_id", exploded_records).filter(
        col("day") <= through
    )
    previous_tvl = col("before")
    current_tvl = col("now")
    return (
        join_pool_attributes(movements, listing, "protocol_slug")
        .groupBy("protocol_slug", "day")
        .agg(
            total(current_tvl).alias("tvl_usd"),
            total(current_tvl, where=previous_tvl.isNull()).alias("entered_tvl"),
            total(previous_tvl, where=current_tvl.isNull()).alias("exited_tvl"),
            total(current_tvl - previous_tvl, where=current_tvl > previous_tvl).alias(
                "grown_tvl"
            ),
            total(previous_tvl - current_tvl, where=current_tvl < previous_tvl).alias(
                "shrunk_tvl"
            ),
        )
    )


def compute_cohort_retention(points: DataFrame) -> DataFrame:
    """Compute retention of active (positive TVL) pools by cohort (first active month) and age in months."""
    active_months = (
        _with_month(points.filter(col("tvl_usd") > 0))
        .select("pool_id", "month")
        .distinct()
    )
    cohorts = active_months.withColumn(
        "cohort", F.min("month").over(Window.partitionBy("pool_id"))
    )
    age_months = months_between("month", "cohort").cast("int").alias("age_months")
    active_counts = cohorts.groupBy("cohort", age_months).agg(
        count("*").alias("active_pools")
    )
    # Every pool in a cohort is active in its first month, so the maximum count is the cohort size.
    with_cohort_size = active_counts.withColumn(
        "cohort_pools", F.max("active_pools").over(Window.partitionBy("cohort"))
    )
    return with_cohort_size.withColumn(
        "retention", col("active_pools") / col("cohort_pools")
    )


def estimate_trailing_active_pools(
    points: DataFrame, listing: DataFrame, window_days: int
) -> DataFrame:
    """Estimate the distinct count of pools reporting in the trailing ``window_days``, per chain and day.

    Builds a bounded-size HyperLogLog sketch per chain and day, then merges the sketches over the window.
    """
    # Sketches skip empty strings, so hash the id to ensure that every pool is counted.
    sketch = hll_sketch_agg(xxhash64("pool_id"), SKETCH_BITS).alias("sketch")
    daily_sketches = (
        join_pool_attributes(filter_dated_points(points), listing, "chain")
        .groupBy("day", "chain")
        .agg(sketch)
    )
    window = (
        Window.partitionBy("chain")
        .orderBy(unix_date("day"))
        .rangeBetween(1 - window_days, Window.currentRow)
    )
    estimate = hll_sketch_estimate(hll_union_agg("sketch").over(window))
    return daily_sketches.select("chain", "day", estimate.alias("active_pools"))


def monthly_yield_quantiles(points: DataFrame, listing: DataFrame) -> DataFrame:
    """Compute the count and approximate quantiles of APYs per protocol and month, using mergeable summaries."""
    yields = join_pool_attributes(
        _with_month(points.filter(col("apy").isNotNull())), listing, "protocol_slug"
    )
    quantiles = percentile_approx("apy", list(QUANTILES.values()), QUANTILE_ACCURACY)
    return yields.groupBy("protocol_slug", "month").agg(
        count("*").alias("points"),
        *[quantiles[index].alias(name) for index, name in enumerate(QUANTILES)],
    )
