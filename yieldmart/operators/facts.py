"""Star schema transformations: the pool dimension and the facts built by joining the time series to it."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from yieldmart.errors import UnknownKeyError
from yieldmart.functions.columns import ColumnLike
from yieldmart.functions.ids import extract_address, is_bad_id
from yieldmart.operators.joins import join_lookup
from yieldmart.operators.series import filter_dated_points, with_day
from yieldmart.schemas import FACTS, LABEL_COLUMNS, MEASURES, SERIES, TOKEN_LIST_COLUMNS


def pool_dimension(listing: DataFrame, *attributes: ColumnLike) -> DataFrame:
    """Return one row per listed pool, keyed by ``pool_id``, with the given attributes.

    The result is deduplicated because a listing may contain exact duplicates, which would fan out joins.
    """
    return listing.select(col("pool").alias("pool_id"), *attributes).distinct()


def join_pool_attributes(
    df: DataFrame, listing: DataFrame, *attributes: str
) -> DataFrame:
    """Join pool ``attributes`` to ``df``, dropping rows whose pool is unlisted or has a null in any of them."""
    return join_lookup(df, pool_dimension(listing, *attributes).dropna(), "pool_id")


def get_latest_snapshot(snapshots: DataFrame) -> DataFrame:
    """Return the listing with the latest ``snapshot_date``."""
    latest_date = snapshots.select(F.max("snapshot_date")).scalar()
    return snapshots.filter(col("snapshot_date") == latest_date).drop("snapshot_date")


def find_row(df: DataFrame, column: str, value: object) -> Row:
    """Return a row where ``column`` equals ``value``, or raise ``UnknownKeyError`` if there is none."""
    row = df.filter(col(column) == value).first()
    if row is None:
        raise UnknownKeyError(f"No row has {column} = {value!r}")
    return row


def get_pools_with_address(listing: DataFrame) -> DataFrame:
    """Return every listed pool with its labels and binary ``address`` (null if it has none)."""
    return pool_dimension(
        listing, extract_address("pool_old").alias("address"), *LABEL_COLUMNS
    )


def get_fact_eligible_pools(dimension: DataFrame) -> DataFrame:
    """Return pools with their labels and binary ``address``, excluding those with an invalid legacy id."""
    eligible_pools = dimension.filter(~is_bad_id("pool_old"))
    return eligible_pools.select(
        "pool_id", extract_address("pool_old").alias("address"), *LABEL_COLUMNS
    )


def build_facts(
    points: DataFrame,
    dimension: DataFrame,
    first: date | None = None,
    last: date | None = None,
) -> DataFrame:
    """Build one fact row per dated point of an eligible pool, from ``first`` through ``last`` if given."""
    return join_lookup(
        filter_dated_points(points, first, last),
        get_fact_eligible_pools(dimension),
        "pool_id",
    ).select(*FACTS.names)


def judged_points(points: DataFrame, dimension: DataFrame) -> DataFrame:
    """Inner join points to the dimension, returning fact columns and a rejection ``reason`` (null if valid)."""
    id_cols = [
        extract_address("pool_old").alias("address"),
        is_bad_id("pool_old").alias("has_bad_id"),
    ]
    matched_df = join_lookup(
        with_day(points),
        dimension.select("pool_id", *LABEL_COLUMNS, "pool_old", *id_cols),
        "pool_id",
    )
    reason = when(col("has_bad_id"), "bad_id").when(col("day").isNull(), "undated")
    return matched_df.select(*FACTS.names, "ts", "pool_old", reason.alias("reason"))


def get_accepted_facts(validated_points: DataFrame) -> DataFrame:
    return validated_points.filter(col("reason").isNull()).select(*FACTS.names)


def get_rejected_points(validated_points: DataFrame) -> DataFrame:
    """Return points that failed validation. ``reason`` is ``bad_id`` or ``undated``."""
    return validated_points.filter(col("reason").isNotNull()).select(
        *SERIES.names, "pool_old", "reason"
    )


def enrich_points(points: DataFrame, listing: DataFrame) -> DataFrame:
    """Left join each point to its pool's current attributes and measures, which are null for unlisted pools."""
    yield_cols = [
        col(measure).alias(f"historical_{measure}")
        for measure in MEASURES
        if measure != "tvl_usd"
    ]
    history = points.select("ts", "pool_id", "tvl_usd", *yield_cols)
    current_cols = [col(measure).alias(f"current_{measure}") for measure in MEASURES]
    pools = pool_dimension(
        listing, *LABEL_COLUMNS, *TOKEN_LIST_COLUMNS, "pool_old", *current_cols
    )
    return join_lookup(history, pools, "pool_id", "left").select(
        *history.columns, *pools.columns[1:]
    )
