"""Tests for the SCD Type 2 pool dimension and point-in-time facts."""

import random
from datetime import date, timedelta
from itertools import pairwise, product

import pytest
from pyspark.sql.functions import col, lit

from tests.support import (
    append_rows,
    assert_same_rows,
    make_point,
    pool,
    read_report,
    values,
)
from yieldmart import filesystem
from yieldmart.errors import SchemaMismatchError
from yieldmart.operators.versions import HISTORY_START, OPEN_END_DATE, as_of
from yieldmart.plans import versioning
from yieldmart.schemas import POOL_VERSIONS
from yieldmart.sinks.workspace import Workspace
from yieldmart.sources.tables import read_table

WEEKS = [date(2025, 6, day) for day in (2, 9, 16, 23)]


@pytest.fixture
def snapshots(tables):
    """Write snapshots where ``flip`` changes and reverts, ``gap`` skips two weeks and ``late`` is only in the last."""
    rows = [
        pool("flip", symbol=symbol, snapshot_date=week)
        for symbol, week in zip("ABAA", WEEKS, strict=True)
    ]
    rows += [
        pool("gap", snapshot_date=WEEKS[0]),
        pool("gap", snapshot_date=WEEKS[3], ts="new", reward_tokens=[]),
    ]
    rows += [pool("late", snapshot_date=WEEKS[3], chain=None)] * 2
    points = [
        make_point("flip", ts)
        for ts in (
            "2021-12-31",
            "2025-06-08T23:59:59Z",
            "2025-06-09",
            "2025-06-16",
            None,
        )
    ]
    return tables(pool_snapshots=rows, pool_points=points)


def test_changes_create_versions_and_equal_attributes_share_hash(
    spark, snapshots, out_dir
):
    dimension = versioning.weekly_dimension_update(spark, snapshots, out_dir)

    assert values(dimension, "pool_id", "valid_from", "valid_to", "is_current") == [
        ("flip", HISTORY_START, WEEKS[1], False),
        ("flip", WEEKS[1], WEEKS[2], False),
        ("flip", WEEKS[2], OPEN_END_DATE, True),
        ("gap", HISTORY_START, OPEN_END_DATE, True),
        ("late", HISTORY_START, OPEN_END_DATE, True),
    ]
    first, second, third = (
        row[1]
        for row in values(
            dimension.filter("pool_id = 'flip'"), "valid_from", "attrib_hash"
        )
    )
    assert first == third != second
    assert (
        dict(spark.read.parquet(f"{out_dir}/published/pool_versions").dtypes)[
            "reward_tokens"
        ]
        == "string"
    )


def test_incremental_merge_with_reruns_matches_full_rebuild(spark, snapshots, out_dir):
    for week in (0, 1, 1, 3, 1):
        merged = versioning.weekly_dimension_update(
            spark, snapshots, out_dir, snapshot_date=WEEKS[week]
        )
    assert_same_rows(
        merged, versioning.weekly_dimension_update(spark, snapshots, dry_run=True)
    )


def test_merging_late_snapshots_and_rows_matches_full_rebuild(spark, tables, out_dir):
    batches = [
        [
            pool("p", symbol="A", snapshot_date=WEEKS[0]),
            pool("p", symbol="A", snapshot_date=WEEKS[2]),
        ],
        [
            pool("p", symbol="B", snapshot_date=WEEKS[1]),
            pool("q", symbol="C", snapshot_date=WEEKS[2]),
        ],
        [pool("q", symbol="D", snapshot_date=WEEKS[1])],
    ]
    data_dir = tables()
    for rows in batches:
        append_rows(data_dir, "pool_snapshots", rows)
        merged = versioning.weekly_dimension_update(spark, data_dir, out_dir)
    assert merged.count() == 5
    assert_same_rows(
        merged, versioning.weekly_dimension_update(spark, data_dir, dry_run=True)
    )


@pytest.mark.parametrize(
    "correction", [{"chain": None, "symbol": "C"}, {"chain": "B", "symbol": None}]
)
def test_corrected_snapshot_with_same_row_count_is_reprocessed(
    spark, tmp_path, out_dir, correction
):
    for batch_name, attributes in {
        "first": {"chain": None, "symbol": "B"},
        "corrected": correction,
    }.items():
        data_dir = str(tmp_path / batch_name)
        rows = [
            pool("p", snapshot_date=week, **(attributes if week == WEEKS[1] else {}))
            for week in WEEKS
        ]
        append_rows(data_dir, "pool_snapshots", rows)
        append_rows(data_dir, "target_projects", [{"slug": "alpha"}])
        merged = versioning.weekly_dimension_update(spark, data_dir, out_dir)
    assert values(merged.filter(col("valid_from") == WEEKS[1]), *correction) == [
        tuple(correction.values())
    ]
    assert_same_rows(
        merged, versioning.weekly_dimension_update(spark, data_dir, dry_run=True)
    )


def test_facts_use_stored_dimension_unless_stale(spark, snapshots, out_dir):
    versioning.weekly_dimension_update(spark, snapshots, out_dir)
    files = versioning.versioned_day_facts(
        spark, snapshots, out_dir, day=WEEKS[1]
    ).inputFiles()
    assert all(
        "/pool_points.parquet/" in file or "/state/pool_versions/" in file
        for file in files
    )

    append_rows(
        snapshots,
        "pool_snapshots",
        [pool("flip", symbol="Z", snapshot_date=date(2025, 6, 8))],
    )
    assert values(
        versioning.versioned_day_facts(spark, snapshots, out_dir, day=date(2025, 6, 8)),
        "symbol",
    ) == ["Z"]


def test_interrupted_or_dry_run_leaves_dimension_unchanged(
    spark, snapshots, out_dir, stop_at
):
    before = values(
        versioning.weekly_dimension_update(
            spark, snapshots, out_dir, snapshot_date=WEEKS[1]
        )
    )
    versioning.weekly_dimension_update(spark, snapshots, out_dir, dry_run=True)
    stop_at(filesystem, "commit_document")
    with pytest.raises(InterruptedError):
        versioning.weekly_dimension_update(spark, snapshots, out_dir)
    assert (
        values(
            Workspace.open(spark, out_dir, "test")
            .state("pool_versions", POOL_VERSIONS)
            .read()
        )
        == before
    )


def test_rejects_snapshot_with_schema_mismatch(spark, snapshots, tmp_path):
    drifted = read_table(spark, snapshots, "pool_snapshots").withColumn(
        "apy", lit("high")
    )
    drifted.write.parquet(f"{tmp_path}/drifted/pool_snapshots.parquet")
    with pytest.raises(SchemaMismatchError, match="apy:string"):
        versioning.weekly_dimension_update(spark, f"{tmp_path}/drifted")


def test_facts_join_dimension_version_valid_on_fact_date(spark, snapshots, out_dir):
    facts = versioning.versioned_fact_update(spark, snapshots, out_dir)
    assert values(facts, "day", "symbol") == [
        (date(2025, 6, 8), "A"),
        (WEEKS[1], "B"),
        (WEEKS[2], "A"),
    ]


@pytest.mark.parametrize("changes", [0, 1, 9, 200])
def test_as_of_join_matches_brute_force_search(spark, changes):
    rng = random.Random(changes)
    days = [HISTORY_START + timedelta(days=offset) for offset in range(-2, 400)]
    intervals = [
        (pool_id, start, end)
        for pool_id, count in (("busy", changes), ("calm", changes // 50))
        for start, end in pairwise(
            [HISTORY_START, *sorted(rng.sample(days[3:], count)), OPEN_END_DATE]
        )
    ]
    df = spark.createDataFrame(
        list(product(["busy", "calm", "lost"], days)), "pool_id string, day date"
    )
    joined = as_of(
        df,
        spark.createDataFrame(
            intervals, "pool_id string, valid_from date, valid_to date"
        ),
    )

    expected = [
        (pool_id, day, start)
        for pool_id, start, end in intervals
        for day in days
        if start <= day < end
    ]
    assert values(joined, "pool_id", "day", "valid_from") == sorted(expected)


def test_partial_refresh_overwrites_only_target_days(spark, snapshots, out_dir):
    versioning.versioned_fact_update(spark, snapshots, out_dir)
    append_rows(
        snapshots,
        "pool_points",
        [make_point("flip", f"2025-06-{day}T01:00:00Z") for day in ("08", "09", "16")],
    )

    assert (
        versioning.refresh_recent_days(
            spark, snapshots, out_dir, as_of=WEEKS[2], days_back=7
        ).count()
        == 2
    )
    assert (
        versioning.versioned_fact_update(
            spark, snapshots, out_dir, day=date(2025, 6, 8)
        ).count()
        == 2
    )

    daily_counts = (
        spark.read.parquet(f"{out_dir}/published/versioned_facts")
        .groupBy("day")
        .count()
    )
    assert values(daily_counts) == [(date(2025, 6, 8), 2), (WEEKS[1], 1), (WEEKS[2], 2)]
    saved_facts = versioning.get_saved_versioned_facts(
        Workspace.open(spark, out_dir, "test")
    ).read()
    assert values(saved_facts.groupBy("day").count()) == [
        (date(2025, 6, 8), 2),
        (WEEKS[1], 1),
        (WEEKS[2], 1),
    ]


def test_day_without_source_facts_is_reported_stale_and_can_be_cleared(
    spark, snapshots, out_dir, tmp_path
):
    versioning.versioned_fact_update(spark, snapshots, out_dir)
    new_data_dir = str(tmp_path / "later")
    append_rows(new_data_dir, "pool_points", [make_point("flip", "2025-06-08")])
    append_rows(new_data_dir, "pool_snapshots", [pool("flip", snapshot_date=WEEKS[0])])
    append_rows(new_data_dir, "target_projects", [{"slug": "alpha"}])

    refreshed = versioning.refresh_recent_days(
        spark, new_data_dir, out_dir, as_of=WEEKS[1]
    )
    assert values(refreshed, "day") == [date(2025, 6, 8)]
    assert read_report(out_dir, "refresh_recent_days")["stale_days"] == ["2025-06-09"]
    assert versioning.versioned_fact_update(
        spark, new_data_dir, out_dir, day=WEEKS[1]
    ).isEmpty()
    assert values(
        spark.read.parquet(f"{out_dir}/published/versioned_facts"), "day"
    ) == [date(2025, 6, 8), WEEKS[2]]


def test_tracked_columns_are_configurable(spark, snapshots):
    rebuilt = versioning.dimension_history_rebuild(spark, snapshots, tracked=["chain"])
    expected = [("flip", "Main", 4), ("gap", "Main", 2), ("late", None, 1)]
    assert values(rebuilt, "pool_id", "chain", "snapshots") == expected


def test_detects_changes_between_consecutive_snapshots(spark, snapshots):
    assert values(versioning.snapshot_changes(spark, snapshots)) == [
        (WEEKS[1], "flip", "changed", ["symbol"]),
        (WEEKS[1], "gap", "removed", []),
        (WEEKS[2], "flip", "changed", ["symbol"]),
        (WEEKS[3], "gap", "added", []),
        (WEEKS[3], "late", "added", []),
    ]
