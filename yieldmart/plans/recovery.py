"""Backup and restore jobs for the published fact table."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession

from yieldmart import filesystem
from yieldmart.errors import DataQualityError, MissingDatasetError
from yieldmart.jobs import job
from yieldmart.operators.facts import build_facts
from yieldmart.plans.transform import read_target_pools
from yieldmart.schemas import FACT_ATTRIBUTES, PUBLISHED_FACTS
from yieldmart.sinks.facts import PublishedFacts
from yieldmart.sinks.files import observe_metrics
from yieldmart.sinks.load_log import LoadLog
from yieldmart.sinks.scratch import ScratchSpace
from yieldmart.sinks.workspace import Workspace
from yieldmart.sources.tables import read_with_schema_check, read_table, require_path

BACKUPS = "backups/facts"
# The manifest is written last, so its presence marks a backup as complete.
MANIFEST = "_manifest.json"


@job
def back_up_facts(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """Copy the published facts to a new timestamped backup and return the copy."""
    workspace = Workspace.open(spark, out_dir, "back_up_facts")
    table = PublishedFacts(workspace).table
    require_path(spark, table.path)
    backup_path = workspace.path(f"{BACKUPS}/{datetime.now(UTC):%Y-%m-%dT%H%M%S.%fZ}")
    facts, observation = observe_metrics(table.read())
    facts.write.parquet(backup_path)
    filesystem.commit_document(spark, f"{backup_path}/{MANIFEST}", observation.get)
    workspace.report(backup=backup_path, **observation.get)
    return read_with_schema_check(spark, backup_path, PUBLISHED_FACTS)


def _find_latest_backup(workspace: Workspace) -> str:
    for name in sorted(
        filesystem.list_dir(workspace.spark, workspace.path(BACKUPS)), reverse=True
    ):
        backup_path = workspace.path(f"{BACKUPS}/{name}")
        if filesystem.exists(workspace.spark, f"{backup_path}/{MANIFEST}"):
            return backup_path
    raise MissingDatasetError(
        f"There is no complete backup in {workspace.path(BACKUPS)}"
    )


def _require_row_count(df: DataFrame, expected_count: int, dataset: str) -> None:
    if (actual_count := df.count()) != expected_count:
        raise DataQualityError(
            f"{dataset} has {actual_count} rows, but {expected_count} were backed up"
        )


@job
def recover_facts(
    spark: SparkSession, data_dir: str, out_dir: str, *, days: Sequence[date] = ()
) -> DataFrame:
    """Restore the latest complete backup, then backfill any missing ``days`` that pass the quality gate.

    The backup is validated before it overwrites the table, and the restored table is validated before any day
    is appended. Returns the published table.
    """
    workspace = Workspace.open(spark, out_dir, "recover_facts")
    published_facts = PublishedFacts(workspace, load_log=LoadLog(workspace, data_dir))
    backup_path = _find_latest_backup(workspace)
    row_count = filesystem.read_json_document(spark, f"{backup_path}/{MANIFEST}")[
        "rows"
    ]
    backup_df = read_with_schema_check(spark, backup_path, PUBLISHED_FACTS)
    _require_row_count(backup_df, row_count, backup_path)
    published_facts.replace_all(backup_df)
    _require_row_count(
        published_facts.table.read(), row_count, published_facts.table.path
    )

    outcomes = []
    if days:
        points = read_table(spark, data_dir, "pool_points")
        pools = read_target_pools(spark, data_dir, FACT_ATTRIBUTES)
        with ScratchSpace(spark, "catch-up") as scratch:
            facts = scratch.keep(build_facts(points, pools, min(days), max(days)))
            outcomes = published_facts.append_days(facts, days, datetime.now(UTC))
    workspace.report(backup=backup_path, restored_rows=row_count, days=outcomes)
    return published_facts.table.read()
