"""The output directory that jobs write to."""

from __future__ import annotations

import json
import logging
from dataclasses import dataclass
from datetime import UTC, datetime
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from yieldmart import filesystem
from yieldmart.errors import YieldmartError
from yieldmart.session import new_temp_path
from yieldmart.sinks.files import Saver, observe_metrics, save_parquet
from yieldmart.sinks.tables import PartitionedTable, AtomicSwapTable, Table
from yieldmart.sinks.warehouse import build_table_definition, to_warehouse_rows

log = logging.getLogger(__name__)

MARKER_FILE = "_workspace.json"


@dataclass(frozen=True)
class Workspace:
    """The root directory for job output. Jobs that share a workspace build on each other's output.

    ==============  =================================================================
    ``raw/``        responses and files, landed as typed rows
    ``model/``      dimension and fact tables
    ``state/``      tables that a job reads and rewrites on each run
    ``published/``  tables for consumers, each with its warehouse definition
    ``backups/``    copies of the published fact tables
    ``exports/``    CSV and JSON
    ``quarantine/`` rejected input, with the rejection reason
    ``reports/``    metrics from each job's latest run
    ==============  =================================================================
    """

    spark: SparkSession
    root: str
    job: str

    @classmethod
    def open(cls, spark: SparkSession, out_dir: str | None, job: str) -> Workspace:
        """Open the workspace in ``out_dir`` or, if none is given, create one in the cluster's shared directory.

        Jobs overwrite their previous output. To keep a wrong path from destroying unrelated data, the
        directory must be new, empty or already marked as a workspace.
        """
        workspace = cls(
            spark, str(out_dir) if out_dir else new_temp_path(spark, job), job
        )
        if not filesystem.exists(spark, workspace.path(MARKER_FILE)):
            if filesystem.has_content(spark, workspace.root):
                raise YieldmartError(
                    f"{workspace.root} is neither empty nor a workspace"
                )
            filesystem.write_json_document(
                spark, workspace.path(MARKER_FILE), {"created_by": job}
            )
        return workspace

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def save(
        self, name: str, df: DataFrame, partition_by: list[str] | None = None
    ) -> DataFrame:
        """Overwrite a Parquet dataset and read it back."""
        return save_parquet(df, self.path(name), partition_by)

    def export(
        self, name: str, df: DataFrame, save_fn: Saver
    ) -> tuple[DataFrame, dict]:
        """Overwrite an export. Return it as read back, with counts of the ``rows`` and ``bytes`` written."""
        path = self.path(f"exports/{name}")
        observed_df, observation = observe_metrics(df)
        exported_df = save_fn(observed_df, path)
        return exported_df, {
            **observation.get,
            "bytes": filesystem.size_bytes(self.spark, path),
        }

    def quarantine(self, name: str, df: DataFrame) -> int:
        """Write rows to quarantine for inspection and return the row count."""
        observed_df, observation = observe_metrics(df)
        observed_df.write.mode("overwrite").parquet(
            self.path(f"quarantine/{self.job}/{name}")
        )
        return observation.get["rows"]

    def state(self, name: str, schema: StructType) -> AtomicSwapTable:
        return AtomicSwapTable(self.spark, self.path(f"state/{name}"), schema)

    def table(self, name: str, schema: StructType) -> Table:
        table = Table(self.spark, self.path(name), schema)
        table.finish_swap()
        return table

    def sliced(
        self, name: str, schema: StructType, slice_by: str = "day"
    ) -> PartitionedTable:
        table = PartitionedTable(self.spark, self.path(name), schema, slice_by)
        table.finish_swap()
        return table

    def published(self, name: str, schema: StructType) -> Table:
        return self.table(f"published/{name}", schema)

    def published_by_day(self, name: str, schema: StructType) -> PartitionedTable:
        return self.sliced(f"published/{name}", schema)

    def define(self, name: str, schema: StructType) -> None:
        """Write the warehouse definition of a published table."""
        path = self.path(f"published/{name}.definition.json")
        filesystem.write_json_document(
            self.spark, path, build_table_definition(name, schema)
        )

    def publish(self, name: str, df: DataFrame) -> tuple[DataFrame, int]:
        """Publish a table in warehouse format by full refresh. Return it as read back, with its row count."""
        observed_df, observation = observe_metrics(to_warehouse_rows(df))
        table = self.published(name, observed_df.schema)
        self.define(name, df.schema)
        table.replace(observed_df)
        return table.read(), observation.get["rows"]

    def report(self, **metrics: Any) -> dict[str, Any]:
        """Log this run's metrics and write them to ``reports/<job>.json``."""
        document = {
            "job": self.job,
            "finished_at": datetime.now(UTC).isoformat(),
            **metrics,
        }
        filesystem.write_json_document(
            self.spark, self.path(f"reports/{self.job}.json"), document
        )
        log.info("%s in %s: %s", self.job, self.root, json.dumps(metrics, default=str))
        return document
