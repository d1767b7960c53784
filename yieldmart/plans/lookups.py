"""Lookup queries: sorted listings and filters by pool, protocol, time range or day."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import asc_nulls_last, col, count, count_distinct, desc

from yieldmart.jobs import job
from yieldmart.operators.facts import find_row, pool_dimension
from yieldmart.operators.joins import join_lookup
from yieldmart.operators.ordering import (
    sort_globally,
    nulls_first,
    with_global_row_number,
)
from yieldmart.operators.series import filter_by_ts_string_range
from yieldmart.plans import defaults
from yieldmart.plans.transform import day_facts
from yieldmart.schemas import LABEL_COLUMNS, MEASURES, SERIES
from yieldmart.sinks.scratch import materialize
from yieldmart.sources.tables import read_all_listings, read_table


def find_pool(spark: SparkSession, data_dir: str, pool_id: str) -> Row:
    """Return the listing row for a pool. Raises ``UnknownKeyError`` if it is not listed."""
    return find_row(read_table(spark, data_dir, "pools"), "pool", pool_id)


def find_protocol(spark: SparkSession, data_dir: str, slug: str) -> Row:
    """Return a protocol record matching ``slug``. Raises ``UnknownKeyError`` if there is none."""
    return find_row(read_table(spark, data_dir, "protocols"), "slug", slug)


@job
def pools_by_tvl(
    spark: SparkSession, data_dir: str, *, ascending: bool = False
) -> DataFrame:
    """Rank all listed pools by current TVL, descending by default, with nulls first."""
    pools = (
        read_table(spark, data_dir, "pools")
        .select("pool", *LABEL_COLUMNS, "tvl_usd")
        .distinct()
    )
    return with_global_row_number(
        pools, nulls_first("tvl_usd", descending=not ascending), "pool"
    )


@job
def pool_history(
    spark: SparkSession, data_dir: str, *, legacy_id: str = defaults.LEGACY_ID
) -> DataFrame:
    """Return the full history of the pools that exactly match ``legacy_id``, sorted by timestamp."""
    pools = pool_dimension(
        read_table(spark, data_dir, "pools").filter(col("pool_old") == legacy_id),
        *LABEL_COLUMNS,
    )
    # Materialize the few matching pools so Spark has accurate size statistics and can avoid shuffling the series.
    points = join_lookup(
        read_table(spark, data_dir, "pool_points"),
        materialize(pools, "matching-pools"),
        "pool_id",
    )
    history = with_global_row_number(
        points, asc_nulls_last("ts"), "pool_id", "fetched_at"
    )
    return history.select("position", "pool_id", "ts", *LABEL_COLUMNS, *MEASURES)


@job
def series_in_time_order(
    spark: SparkSession, data_dir: str, *, descending: bool = False
) -> DataFrame:
    """Return the full series sorted by ``ts``, with nulls first."""
    return sort_globally(
        read_table(spark, data_dir, "pool_points"),
        nulls_first("ts", descending),
        "pool_id",
        "fetched_at",
    )


@job
def series_date_range(
    spark: SparkSession,
    data_dir: str,
    *,
    start: str = defaults.RANGE_START,
    end: str = defaults.RANGE_END,
    descending: bool = False,
) -> DataFrame:
    """Return the points with ``ts`` between ``start`` and ``end`` (compared as strings), sorted by ``ts``."""
    points = filter_by_ts_string_range(
        read_table(spark, data_dir, "pool_points"), start, end
    )
    sorted_points = with_global_row_number(
        points, nulls_first("ts", descending), "pool_id", "fetched_at"
    )
    return sorted_points.select("position", *SERIES.names)


@job
def slug_search(
    spark: SparkSession, data_dir: str, *, pattern: str = defaults.SLUG_PATTERN
) -> DataFrame:
    """Count distinct pools across all listings for each protocol slug that matches a regular expression."""
    matches = read_all_listings(spark, data_dir).filter(
        col("protocol_slug").rlike(pattern)
    )
    return matches.groupBy("protocol_slug").agg(
        count_distinct("pool").alias("pool_count")
    )


@job
def address_day_counts(
    spark: SparkSession, data_dir: str, *, day: date = defaults.INSPECTED_DAY
) -> DataFrame:
    """Count fact rows and pools per address on ``day``, with the day's total row count. Empty if it has no facts."""
    facts = day_facts(spark, data_dir, day=day)
    counts = facts.groupBy("address").agg(
        count("*").alias("row_count"), count_distinct("pool_id").alias("pool_count")
    )
    day_row_count = facts.select(count("*")).scalar()
    return counts.withColumn("day_rows", day_row_count).orderBy(
        desc("row_count"), "address"
    )
