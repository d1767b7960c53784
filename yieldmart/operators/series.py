"""Pool time series operations. Each row is a *point*: ``pool_id``, ``ts`` and the four measures."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    date_add,
    lead,
    struct,
    try_divide,
    unix_date,
    when,
    zeroifnull,
)

from yieldmart.functions.columns import ColumnLike, with_expensive_columns
from yieldmart.functions.times import day_of
from yieldmart.operators.ordering import last_per_key
from yieldmart.schemas import MEASURES, SERIES

READING_KEY = ["pool_id", "ts"]
MERGE_ACTIONS = ("inserted", "kept", "unchanged", "updated")


def with_day(points: DataFrame) -> DataFrame:
    """Add a ``day`` column, which is null when no date can be parsed from ``ts``."""
    return with_expensive_columns(points, day=day_of("ts"))


def filter_dated_points(
    points: DataFrame, first: date | None = None, last: date | None = None
) -> DataFrame:
    """Return points with a non-null ``day`` within the optional inclusive bounds ``first`` and ``last``.

    The bounds are applied to the ``ts`` string so they are pushed down to the Parquet scan and skip row groups.
    """
    if first:
        points = points.filter(col("ts") >= first.isoformat())
    if last:
        points = points.filter(
            (col("ts") < last.isoformat()) | col("ts").startswith(last.isoformat())
        )
    return with_day(points).filter(col("day").isNotNull())


def sort_partitions_by_pool(points: DataFrame) -> DataFrame:
    """Sort each partition by ``pool_id`` so repeated values compress well during a shuffle."""
    return points.sortWithinPartitions("pool_id")


def filter_by_ts_string_range(points: DataFrame, start: str, end: str) -> DataFrame:
    """Return points whose ``ts`` is between ``start`` and ``end`` inclusive, compared as strings.

    A date-only ``end`` excludes later timestamps on that day; use :func:`filter_dated_points` for whole days.
    """
    return points.filter(col("ts").between(start, end))


def compute_closes(
    dated_points: DataFrame, measures: Sequence[str] = MEASURES
) -> DataFrame:
    """Return each pool's daily *close*: the point with the greatest ``ts``, with ties going to the latest fetch.

    ``points`` is the row count for that pool and day. Partial aggregation runs before the shuffle, so
    frequently polled pools cost no more downstream than pools that report once a day.
    """
    latest_point = F.max(struct("ts", "fetched_at", *measures))
    closes = dated_points.groupBy("day", "pool_id").agg(
        latest_point.alias("close"), count("*").alias("points")
    )
    return closes.select("pool_id", "day", "close.*", "points")


def daily_closes(
    points: DataFrame,
    *measures: str,
    since: date | None = None,
    through: date | None = None,
) -> DataFrame:
    """Return ``pool_id``, ``day`` and the requested measures for each daily close."""
    return compute_closes(filter_dated_points(points, since, through), measures).select(
        "pool_id", "day", *measures
    )


def pool_day_window() -> WindowSpec:
    """Return a window partitioned by pool and ordered by day, with range frames measured in calendar days.

    Use it on DataFrames with one row per pool and day so the date range bounds the partition size.
    """
    return Window.partitionBy("pool_id").orderBy(unix_date("day"))


def cumulative_pool_window() -> WindowSpec:
    """Return a window over a pool's rows up to and including the current row."""
    return pool_day_window().rowsBetween(Window.unboundedPreceding, Window.currentRow)


def _trailing_total(agg_expr: Column, days: int) -> Column:
    """Subtract two running totals to get a trailing total. A sliding frame would be re-aggregated for every row."""
    preceding_window = pool_day_window().rangeBetween(Window.unboundedPreceding, -days)
    return agg_expr.over(cumulative_pool_window()) - zeroifnull(
        agg_expr.over(preceding_window)
    )


def trailing_count(column: ColumnLike, days: int) -> Column:
    """Count the pool's non-null values over the last ``days`` calendar days, including the current day."""
    return _trailing_total(count(column), days)


def trailing_mean(column: ColumnLike, days: int) -> Column:
    """Return the trailing mean. Filter out extreme values first, as they degrade the precision of all later means."""
    return try_divide(
        _trailing_total(F.sum(column), days), trailing_count(column, days)
    )


def value_at_day_offset(column: ColumnLike, offset: int) -> Column:
    """Return the pool's value exactly ``offset`` calendar days later (earlier if negative), or null if missing."""
    if abs(offset) == 1:
        is_adjacent = lead("day", offset).over(pool_day_window()) == date_add(
            "day", offset
        )
        return when(is_adjacent, lead(column, offset).over(pool_day_window()))
    return F.max(column).over(pool_day_window().rangeBetween(offset, offset))


def deduplicate_readings(points: DataFrame, recency: str) -> DataFrame:
    """Deduplicate points on ``pool_id`` and exact ``ts``, keeping the row with the greatest ``recency`` value."""
    timestamped_points = points.filter(col("ts").isNotNull()).select(
        *SERIES.names, recency
    )
    return last_per_key(timestamped_points, READING_KEY, [recency]).drop(recency)


def upsert_readings(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """Upsert readings: incoming rows overwrite all measures, and unmatched existing rows are retained.

    Both inputs must be unique on ``READING_KEY``. ``action`` is ``inserted``, ``kept``, ``unchanged`` or ``updated``.
    """
    old, new = col("old"), col("new")
    joined = existing.select(*READING_KEY, struct(*MEASURES).alias("old")).join(
        incoming.select(*READING_KEY, struct(*MEASURES).alias("new")),
        READING_KEY,
        "full",
    )
    action = (
        when(old.isNull(), "inserted")
        .when(new.isNull(), "kept")
        .when(old.eqNullSafe(new), "unchanged")
        .otherwise("updated")
    )
    measures = [coalesce(new, old)[measure].alias(measure) for measure in MEASURES]
    return joined.select(*READING_KEY, *measures, action.alias("action"))
