"""Intermediate results, materialized in the shared checkpoint directory so that they survive executor loss.

Writing a table truncates the lineage like a checkpoint, and also gives Spark accurate size statistics,
which it checks before choosing a broadcast join.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from yieldmart.filesystem import ManagedDirectory
from yieldmart.session import get_checkpoint_dir
from yieldmart.sinks.files import observe_metrics, save_parquet


def materialize(rows: DataFrame, label: str) -> DataFrame:
    """Write ``rows`` to the checkpoint directory and read them back. The files are deleted on application exit."""
    directory = ManagedDirectory(
        rows.sparkSession, get_checkpoint_dir(rows.sparkSession), label
    )
    try:
        return save_parquet(rows, directory.path)
    finally:
        directory.remove_at_exit()


class ScratchSpace:
    """Temporary storage for the intermediate tables of an iterative computation, deleted on context exit."""

    def __init__(self, spark: SparkSession, label: str) -> None:
        self._spark = spark
        self._folder = ManagedDirectory(spark, get_checkpoint_dir(spark), label)
        self._steps = count(1)

    def __enter__(self) -> ScratchSpace:
        return self

    def __exit__(self, *_: object) -> None:
        self._folder.remove()

    def new_path(self) -> str:
        return f"{self._folder.path}/step-{next(self._steps)}"

    def keep(self, rows: DataFrame) -> DataFrame:
        return save_parquet(rows, self.new_path())

    def keep_measured(
        self, rows: DataFrame, **metrics: Column
    ) -> tuple[DataFrame, dict]:
        """Materialize ``rows``, collecting the row count (key ``rows``) and ``metrics`` in the same pass."""
        observed_df, observation = observe_metrics(rows, **metrics)
        return self.keep(observed_df), observation.get

    def all_kept(self, schema: StructType) -> DataFrame:
        """Read all tables materialized so far in a single scan. They must share ``schema``."""
        return (
            self._spark.read.schema(schema)
            .option("recursiveFileLookup", "true")
            .parquet(self._folder.path)
        )
