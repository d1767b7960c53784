"""Pool attribute history: the versioned (SCD Type 2) dimension and point-in-time facts."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, year

from yieldmart.jobs import job
from yieldmart.operators import versions
from yieldmart.operators.joins import filter_by_projects
from yieldmart.operators.profiling import dimension_summary
from yieldmart.operators.series import sort_partitions_by_pool
from yieldmart.plans import defaults
from yieldmart.schemas import (
    MEASURES,
    POOL_VERSIONS,
    TOKEN_LIST_COLUMNS,
    VERSIONED_FACTS,
)
from yieldmart.session import run_concurrently, sized_for
from yieldmart.sinks.scratch import materialize
from yieldmart.sinks.tables import (
    PartitionedStateTable,
    PartitionedTable,
    AtomicSwapTable,
)
from yieldmart.sinks.workspace import Workspace
from yieldmart.sources.tables import compute_input_fingerprint, read_table

_DIMENSION_INPUTS = ("pool_snapshots", "target_projects")


def _read_target_projects(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "target_projects")


def get_dimension_table(workspace: Workspace) -> AtomicSwapTable:
    """Return the versioned dimension table. Its commit metadata stores the checksum of each merged snapshot."""
    return workspace.state("pool_versions", POOL_VERSIONS)


def get_saved_versioned_facts(workspace: Workspace) -> PartitionedStateTable:
    """Return the saved versioned fact table, partitioned by month."""
    month = year("day") * 100 + F.month("day")
    return PartitionedStateTable(
        workspace.spark, workspace.path("model/versioned_facts"), VERSIONED_FACTS, month
    )


def get_published_versioned_facts(workspace: Workspace) -> PartitionedTable:
    workspace.define("versioned_facts", VERSIONED_FACTS)
    return workspace.published_by_day("versioned_facts", VERSIONED_FACTS)


def _get_or_build_target_versions(
    workspace: Workspace, data_dir: str, first: date | None, last: date | None
) -> DataFrame:
    """Return the stored dimension if it is up to date, otherwise build only the versions valid in the date range."""
    spark = workspace.spark
    table = get_dimension_table(workspace)
    stored_fingerprint = table.commit_note().get("inputs")
    if (
        stored_fingerprint is not None
        and stored_fingerprint
        == compute_input_fingerprint(spark, data_dir, *_DIMENSION_INPUTS)
    ):
        return table.read()
    snapshots = filter_by_projects(
        read_table(spark, data_dir, "pool_snapshots"),
        _read_target_projects(spark, data_dir),
    )
    versions_in_range = versions.filter_valid_during(
        versions.pool_versions(versions.get_full_snapshot_records(snapshots)),
        first,
        last,
    )
    return materialize(
        versions_in_range.drop("ts", *MEASURES, *TOKEN_LIST_COLUMNS), "pool-versions"
    )


def _merged(
    table: AtomicSwapTable, records: DataFrame, checksums: dict[str, str]
) -> DataFrame:
    """Return the stored dimension merged with the snapshots in ``checksums``, replayed from the first changed date."""
    stored_checksums = table.commit_note().get("checksums", {})
    changed_dates = [
        day
        for day in stored_checksums.keys() | checksums.keys()
        if stored_checksums.get(day) != checksums.get(day)
    ]
    if not changed_dates:
        return table.read()
    replay_from = min(changed_dates)
    replay_records = records.filter(
        col("snapshot_date").isin(
            [date.fromisoformat(day) for day in checksums if day >= replay_from]
        )
    )
    if not stored_checksums:
        return versions.pool_versions(replay_records)
    base_dimension = (
        table.read()
        if replay_from > max(stored_checksums)
        else versions.roll_back_dimension(
            table.read(), records, date.fromisoformat(replay_from)
        )
    )
    return versions.merge_snapshot_records(base_dimension, replay_records)


@job
def weekly_dimension_update(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    snapshot_date: date | None = None,
    dry_run: bool = False,
) -> DataFrame:
    """Merge a weekly snapshot (the latest by default) into the stored versioned dimension and publish it.

    Earlier snapshots missing from the dimension are backfilled. A late-arriving or corrected snapshot is replayed
    along with all later ones, so the result does not depend on arrival order. Merging the same snapshot again
    is a no-op. A dry run returns the result without storing or publishing it.
    """
    workspace = Workspace.open(spark, out_dir, "weekly_dimension_update")
    table = get_dimension_table(workspace)
    input_fingerprint = compute_input_fingerprint(spark, data_dir, *_DIMENSION_INPUTS)
    snapshots = filter_by_projects(
        read_table(spark, data_dir, "pool_snapshots", check=True),
        _read_target_projects(spark, data_dir),
    )
    records = versions.get_full_snapshot_records(snapshots)
    source_checksums = versions.compute_snapshot_checksums(snapshots)
    snapshot_date = snapshot_date or max(
        source_checksums, default=versions.HISTORY_START
    )
    cutoff_date = max(
        [
            snapshot_date,
            *map(date.fromisoformat, table.commit_note().get("checksums", {})),
        ]
    )
    checksums = {
        day.isoformat(): checksum
        for day, checksum in source_checksums.items()
        if day <= cutoff_date
    }
    commit_metadata = {
        "checksums": checksums,
        "inputs": (
            input_fingerprint if len(checksums) == len(source_checksums) else None
        ),
    }

    def update_dimension() -> DataFrame:
        merged_dimension = _merged(table, records, checksums)
        if dry_run:
            return merged_dimension
        if not commit_metadata.items() <= table.commit_note().items():
            table.replace(merged_dimension, **commit_metadata)
        workspace.publish("pool_versions", table.read())
        return table.read()

    dimension, summary = run_concurrently(
        spark,
        update_dimension,
        lambda: dimension_summary(
            records.filter(col("snapshot_date") == snapshot_date)
        ).first(),
    )
    workspace.report(
        snapshot_date=snapshot_date, dry_run=dry_run, snapshot=summary.asDict()
    )
    return dimension


@job
def initial_pool_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bootstrap a versioned dimension from the current listing, with one open-ended version per target pool."""
    return versions.build_initial_versions(
        filter_by_projects(
            read_table(spark, data_dir, "pools"), _read_target_projects(spark, data_dir)
        )
    )


@job
def dimension_history_rebuild(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    tracked: Sequence[str] = versions.DESCRIPTIVE_COLUMNS,
) -> DataFrame:
    """Rebuild the validity intervals of each pool's ``tracked`` columns from all snapshots."""
    records = versions.get_snapshot_records(
        read_table(spark, data_dir, "pool_snapshots"), tracked
    )
    workspace = Workspace.open(spark, out_dir, "dimension_history_rebuild")
    return workspace.save(
        "model/pool_history", versions.build_versions(records, tracked)
    )


@job
def snapshot_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pools added, removed or changed between consecutive snapshots, with the changed columns."""
    return versions.diff_snapshots(read_table(spark, data_dir, "pool_snapshots"))


@job
def versioned_day_facts(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    day: date = defaults.REBUILD_DAY,
) -> DataFrame:
    """Build one day's facts with point-in-time pool attributes, without saving them."""
    dimension = _get_or_build_target_versions(
        Workspace.open(spark, out_dir, "versioned_day_facts"), data_dir, day, day
    )
    return versions.versioned_facts(
        read_table(spark, data_dir, "pool_points"), dimension, day, day
    )


def save_versioned_facts(
    workspace: Workspace,
    points: DataFrame,
    dimension: DataFrame,
    day: date | None,
    dry_run: bool,
) -> DataFrame:
    """Save, publish and return the facts for one day or all days. A dry run saves but does not publish."""
    table = get_saved_versioned_facts(workspace)
    sort_columns = ["day", "pool_id"]
    if day:
        facts = versions.versioned_facts(points, dimension, day, day)
        partitions = [day.year * 100 + day.month]
        table.replace(
            table.read(partitions).filter(col("day") != day).union(facts),
            partitions,
            sort_columns,
        )
        saved_facts = table.read(partitions).filter(col("day") == day)
        if not dry_run:
            get_published_versioned_facts(workspace).replace_slice(day, saved_facts)
    else:
        with sized_for(workspace.spark, points.count()):
            table.replace(
                versions.versioned_facts(sort_partitions_by_pool(points), dimension),
                order=sort_columns,
            )
            saved_facts = table.read()
            if not dry_run:
                get_published_versioned_facts(workspace).replace(saved_facts)
    workspace.report(day=day, dry_run=dry_run, rows=saved_facts.count())
    return saved_facts


@job
def versioned_fact_update(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    day: date | None = None,
    dry_run: bool = False,
) -> DataFrame:
    """Build, save and publish facts with point-in-time pool attributes.

    Overwrites only ``day`` if given, otherwise runs a full refresh. Returns the facts written by this run.
    """
    workspace = Workspace.open(spark, out_dir, "versioned_fact_update")
    points = read_table(spark, data_dir, "pool_points", check=True)
    return save_versioned_facts(
        workspace,
        points,
        _get_or_build_target_versions(workspace, data_dir, day, day),
        day,
        dry_run,
    )


@job
def refresh_recent_days(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    as_of: date,
    days_back: int = 7,
) -> DataFrame:
    """Rebuild the published versioned facts for the lookback window in one pass, and return the rows written.

    A published partition whose day no longer has any facts is left unchanged and reported as stale.
    """
    if days_back < 1:
        raise ValueError("days_back must be at least 1")
    workspace = Workspace.open(spark, out_dir, "refresh_recent_days")
    days = {as_of - timedelta(days=offset) for offset in range(days_back)}
    dimension = _get_or_build_target_versions(workspace, data_dir, min(days), as_of)
    facts = versions.versioned_facts(
        read_table(spark, data_dir, "pool_points"), dimension, min(days), as_of
    )
    table = get_published_versioned_facts(workspace)
    written_days = table.replace_slices(facts)
    workspace.report(
        written_days=written_days, stale_days=table.stored(days - set(written_days))
    )
    return table.read_slices(written_days).drop("attrib_hash", "is_active")
