"""The pool dimension as a type 2 slowly changing dimension (SCD2), and as-of joins against it.

A version is valid from ``valid_from`` (inclusive) to ``valid_to`` (exclusive). A pool's versions have no
overlaps or gaps. Records are deduplicated before any window function runs, so each window partition holds
at most one row per snapshot date.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from math import ceil

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_size,
    broadcast,
    coalesce,
    col,
    count,
    date_sub,
    explode,
    inline,
    lag,
    lead,
    lit,
    row_number,
    sequence,
    struct,
    to_json,
    when,
    xxhash64,
)

from yieldmart.functions.columns import record
from yieldmart.functions.ids import clean_id
from yieldmart.functions.values import fingerprint, array_or_empty
from yieldmart.operators.facts import pool_dimension
from yieldmart.operators.joins import join_lookup
from yieldmart.operators.series import filter_dated_points
from yieldmart.schemas import (
    LABEL_COLUMNS,
    POOL_ATTRIBUTES,
    TOKEN_LIST_COLUMNS,
    VERSIONED_FACTS,
)

# Sentinel dates: valid_from of a pool's first version and valid_to of its current version.
HISTORY_START = date(2022, 1, 1)
OPEN_END_DATE = date(9999, 12, 31)

DESCRIPTIVE_COLUMNS = (*LABEL_COLUMNS, *TOKEN_LIST_COLUMNS, "pool_old")
STATE_COLUMNS = tuple(name for name in POOL_ATTRIBUTES if name != "ts")
VALIDITY_COLUMNS = ("valid_from", "valid_to", "is_current")

# Short periods mean fewer comparisons per row in an as-of join, but more copies of long-lived versions.
MIN_CHANGES_PER_PERIOD = 4
MAX_PERIODS = 32


def compute_snapshot_checksums(snapshots: DataFrame) -> dict[date, str]:
    """Return an order-independent checksum for each snapshot date. Only one row per date is collected."""
    # Hashing the columns directly would skip nulls, and so miss a value that moves to the next column.
    row_hash = xxhash64(to_json(struct("pool", *POOL_ATTRIBUTES))).cast(
        "decimal(38, 0)"
    )
    return dict(
        snapshots.groupBy("snapshot_date").agg(F.sum(row_hash).cast("string")).collect()
    )


def get_snapshot_records(snapshots: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return distinct rows of ``pool_id``, ``snapshot_date`` and ``columns`` after ``HISTORY_START``."""
    recent = snapshots.filter(col("snapshot_date") > HISTORY_START)
    return recent.select(
        col("pool").alias("pool_id"), "snapshot_date", *columns
    ).distinct()


def _fill_null_token_lists(listing: DataFrame) -> DataFrame:
    return listing.withColumns(
        {name: array_or_empty(name) for name in TOKEN_LIST_COLUMNS}
    )


def get_full_snapshot_records(snapshots: DataFrame) -> DataFrame:
    """Return snapshot records with all listing columns, replacing null token lists with empty arrays."""
    return get_snapshot_records(_fill_null_token_lists(snapshots), POOL_ATTRIBUTES)


def build_versions(
    snapshot_records: DataFrame, tracked_columns: Sequence[str]
) -> DataFrame:
    """Build SCD2 versions from snapshot records, starting a new one whenever a tracked column changes.

    A version takes the values of its first record, and ``snapshots`` counts its records. A pool's first
    version starts at ``HISTORY_START``, unless its record already has a ``valid_from``.
    """
    existing_valid_from = (
        col("valid_from") if "valid_from" in snapshot_records.columns else lit(None)
    )
    initial_valid_from = coalesce(existing_valid_from, lit(HISTORY_START))
    pool_window = Window.partitionBy("pool_id")
    ordered_window = pool_window.orderBy("snapshot_date")
    tracked_values = struct(*tracked_columns)
    numbered = snapshot_records.withColumns(
        {
            "_number": row_number().over(ordered_window),
            "_after_last": count("*").over(pool_window) + 1,
            "_opens": ~tracked_values.eqNullSafe(
                lag(tracked_values).over(ordered_window)
            ),
        }
    )
    next_valid_from = lead("snapshot_date").over(ordered_window)
    return numbered.filter("_opens").select(
        *[
            name
            for name in snapshot_records.columns
            if name not in ("snapshot_date", "valid_from")
        ],
        when(col("_number") == 1, initial_valid_from)
        .otherwise(col("snapshot_date"))
        .alias("valid_from"),
        coalesce(next_valid_from, lit(OPEN_END_DATE)).alias("valid_to"),
        next_valid_from.isNull().alias("is_current"),
        (
            coalesce(lead("_number").over(ordered_window), "_after_last")
            - col("_number")
        ).alias("snapshots"),
    )


def _with_version_metadata(
    versions: DataFrame, tracked_columns: Sequence[str]
) -> DataFrame:
    attrib_hash = fingerprint(versions.schema[name] for name in tracked_columns)
    return versions.withColumns({"attrib_hash": attrib_hash, "is_active": lit(True)})


def pool_versions(
    snapshot_records: DataFrame, tracked_columns: Sequence[str] = STATE_COLUMNS
) -> DataFrame:
    """Build the SCD2 dimension in its storage schema, where ``attrib_hash`` is a hash of the tracked columns."""
    return _with_version_metadata(
        build_versions(snapshot_records, tracked_columns).drop("snapshots"),
        tracked_columns,
    )


def build_initial_versions(
    listing: DataFrame, tracked_columns: Sequence[str] = STATE_COLUMNS
) -> DataFrame:
    """Build the SCD2 dimension from a single listing, with one version per pool covering all of history."""
    validity = {
        "valid_from": lit(HISTORY_START),
        "valid_to": lit(OPEN_END_DATE),
        "is_current": lit(True),
    }
    return _with_version_metadata(
        pool_dimension(_fill_null_token_lists(listing), *POOL_ATTRIBUTES).withColumns(
            validity
        ),
        tracked_columns,
    )


def merge_snapshot_records(
    dimension: DataFrame,
    snapshot_records: DataFrame,
    tracked_columns: Sequence[str] = STATE_COLUMNS,
) -> DataFrame:
    """Merge the records of one or more later snapshots into an existing dimension.

    Closed versions pass through without a shuffle. Each current version is treated as a snapshot record dated
    ``valid_from``, and incoming records on or before that date are ignored, so the merge is idempotent.
    """
    current = dimension.filter("is_current").withColumn(
        "snapshot_date", col("valid_from")
    )
    combined = current.select(*snapshot_records.columns, "valid_from").unionByName(
        snapshot_records, allowMissingColumns=True
    )
    current_valid_from = coalesce(
        F.max("valid_from").over(Window.partitionBy("pool_id")), lit(HISTORY_START)
    )
    is_current_or_newer = col("valid_from").isNotNull() | (
        col("snapshot_date") > current_valid_from
    )
    records_to_merge = (
        combined.withColumn("_is_relevant", is_current_or_newer)
        .filter("_is_relevant")
        .drop("_is_relevant")
    )
    return dimension.filter(~col("is_current")).unionByName(
        pool_versions(records_to_merge, tracked_columns)
    )


def roll_back_dimension(
    dimension: DataFrame, snapshot_records: DataFrame, cutoff_date: date
) -> DataFrame:
    """Restore the dimension to its state before ``cutoff_date``. The records must cover all earlier snapshots."""
    existing_pool_ids = snapshot_records.filter(
        col("snapshot_date") < cutoff_date
    ).select("pool_id")
    prior_versions = dimension.filter(col("valid_from") < cutoff_date).join(
        existing_pool_ids, "pool_id", "semi"
    )
    was_current = col("valid_to") >= cutoff_date
    valid_to = when(was_current, OPEN_END_DATE).otherwise(col("valid_to"))
    return prior_versions.withColumns({"valid_to": valid_to, "is_current": was_current})


def filter_valid_during(
    versions: DataFrame, first: date | None, last: date | None
) -> DataFrame:
    """Return the versions valid on any day from ``first`` through ``last``. Either bound may be ``None``."""
    return versions.filter(
        (col("valid_to") > (first or HISTORY_START))
        & (col("valid_from") <= (last or OPEN_END_DATE))
    )


def _compute_period_starts(versions: DataFrame) -> list[date]:
    """Return period boundaries that split the change dates about evenly. Only one row per date is collected."""
    change_dates = sorted(
        row.valid_to for row in versions.select("valid_to").distinct().collect()
    )[:-1]
    return change_dates[
        :: max(MIN_CHANGES_PER_PERIOD, ceil(len(change_dates) / MAX_PERIODS))
    ]


def _period(day: Column, period_starts: Sequence[date]) -> Column:
    return sum(((day >= start).cast("int") for start in period_starts), lit(0))


def as_of(df: DataFrame, versions: DataFrame, join_key: str = "pool_id") -> DataFrame:
    """Join each row to the version of its key that was valid on its ``day``, dropping unmatched rows.

    This is a binned range join: each version is exploded into the periods it overlaps, so a row is compared
    with the few versions in its own period instead of its key's full history.
    """
    period_starts = _compute_period_starts(versions)
    day = col("day")
    valid_from = col("valid_from")
    valid_to = col("valid_to")
    overlapping_periods = sequence(
        _period(valid_from, period_starts),
        _period(date_sub(valid_to, 1), period_starts),
    )
    versions_by_period = versions.withColumn("_period", explode(overlapping_periods))
    candidates = join_lookup(
        df.withColumn("_period", _period(day, period_starts)),
        versions_by_period,
        [join_key, "_period"],
    )
    return candidates.filter((valid_from <= day) & (day < valid_to)).drop("_period")


def versioned_facts(
    points: DataFrame,
    versions: DataFrame,
    first: date | None = None,
    last: date | None = None,
) -> DataFrame:
    """Build facts with point-in-time pool attributes, optionally limited to a date range."""
    attributes = filter_valid_during(versions, first, last).select(
        "pool_id",
        clean_id("pool_old").alias("pool_old_clean"),
        *LABEL_COLUMNS,
        *VALIDITY_COLUMNS,
        "attrib_hash",
        "is_active",
    )
    return as_of(filter_dated_points(points, first, last), attributes).select(
        *VERSIONED_FACTS.names
    )


def diff_snapshots(
    snapshots: DataFrame, compare_columns: Sequence[str] = STATE_COLUMNS
) -> DataFrame:
    """Return the pools that were ``added``, ``removed`` or ``changed`` between consecutive snapshots."""
    date_window = Window.orderBy("snapshot_date")
    # One row per snapshot date, so both the unpartitioned window and the broadcast stay small.
    dates = (
        snapshots.select("snapshot_date")
        .distinct()
        .withColumn("previous_date", lag("snapshot_date").over(date_window))
        .withColumn("next_date", lead("snapshot_date").over(date_window))
    )
    pool_states = snapshots.select("pool", "snapshot_date", *compare_columns).distinct()
    pool_window = Window.partitionBy("pool").orderBy("snapshot_date")
    flagged_states = pool_states.join(broadcast(dates), "snapshot_date").withColumns(
        {
            "is_added": ~lag("snapshot_date")
            .over(pool_window)
            .eqNullSafe(col("previous_date")),
            "is_removed": ~lead("snapshot_date")
            .over(pool_window)
            .eqNullSafe(col("next_date")),
            "before": lag(struct(*compare_columns)).over(pool_window),
        }
    )
    column_diffs = [
        when(~col(name).eqNullSafe(col("before")[name]), name)
        for name in compare_columns
    ]
    changed_columns = when(
        col("before").isNotNull(), array_compact(array(*column_diffs))
    )
    snapshot_date = col("snapshot_date")
    empty_array = array().cast("array<string>")
    events = array(
        when(
            col("is_added"),
            record(
                snapshot_date=snapshot_date, change="added", changed_columns=empty_array
            ),
        ).when(
            array_size(changed_columns) > 0,
            record(
                snapshot_date=snapshot_date,
                change="changed",
                changed_columns=changed_columns,
            ),
        ),
        when(
            col("is_removed"),
            record(
                snapshot_date=col("next_date"),
                change="removed",
                changed_columns=empty_array,
            ),
        ),
    )
    changes = flagged_states.select("pool", inline(events)).filter(
        col("change").isNotNull()
    )
    return changes.select("snapshot_date", "pool", "change", "changed_columns")
