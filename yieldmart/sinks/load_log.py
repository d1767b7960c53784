"""The load log, written by all loaders in a workspace and read by its monitoring jobs."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import least, lit, monotonically_increasing_id

from yieldmart.operators import audit
from yieldmart.schemas import INPUT_TABLES
from yieldmart.sinks.workspace import Workspace
from yieldmart.sources.tables import read_or_empty, table_path

_SCHEMA = INPUT_TABLES["load_log"]


class LoadLog:
    """The union of the read-only ``load_log`` input table and the workspace's own load records.

    Workspace records use descending negative IDs, so they cannot collide with IDs added to the input table later.
    """

    def __init__(self, workspace: Workspace, data_dir: str) -> None:
        self._job = workspace.job
        self._earlier = read_or_empty(
            workspace.spark, table_path(data_dir, "load_log"), _SCHEMA
        )
        self._own = workspace.state("load_records", _SCHEMA)

    def read(self) -> DataFrame:
        return self._earlier.union(self._own.read())

    def own_records(self) -> DataFrame:
        """Return the load records for data stored in this workspace."""
        return self._own.read()

    def commits_of_job(self) -> int:
        """Return the number of log commits made by the workspace's current job, excluding interrupted runs."""
        return self._commits().get(self._job, 0)

    def record(self, dataset: str, rows: DataFrame, now: datetime) -> None:
        """Atomically append one load record per ``protocol_slug`` and ``day`` in the stored ``rows``."""
        self._add(audit.count_loaded_rows(rows), dataset, now)

    def record_first_uploads(self, facts: DataFrame, now: datetime) -> None:
        """Idempotently record published facts, skipping (protocol, day) pairs that are already logged."""
        self._add(
            audit.filter_not_uploaded(audit.count_loaded_rows(facts), self.read()),
            audit.UPLOAD_DATASET,
            now,
        )

    def _add(self, counts: DataFrame, dataset: str, now: datetime) -> None:
        min_load_id = self.read().select(least(F.min("load_id"), lit(0))).scalar()
        records = audit.load_records(
            counts, dataset, min_load_id - 1 - monotonically_increasing_id(), now
        )
        commit_counts = {**self._commits(), self._job: self.commits_of_job() + 1}
        self._own.replace(self._own.read().union(records), commits=commit_counts)

    def _commits(self) -> dict[str, int]:
        return self._own.commit_note().get("commits", {})
