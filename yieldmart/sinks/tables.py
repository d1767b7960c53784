"""Parquet tables that jobs update across runs. Concurrent writes to a table are not supported."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from contextlib import AbstractContextManager
from dataclasses import dataclass
from datetime import date
from typing import Any

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import collect_set
from pyspark.sql.types import StructType

from yieldmart import filesystem
from yieldmart.operators.ordering import sort_without_coalescing
from yieldmart.schemas import LONG, build_schema, require_schema
from yieldmart.session import with_setting
from yieldmart.sinks.files import observe_metrics
from yieldmart.sources.tables import empty_frame, read_or_empty

# Most of the data is hex IDs, which Snappy cannot compress. Parquet's default dictionary page holds about
# 26,000 of them, after which the writer would fall back to plain encoding.
_PARQUET_OPTIONS = {"compression": "zstd", "parquet.dictionary.page.size": 16 * 2**20}


@dataclass(frozen=True)
class Table:
    """A table that is updated by full refresh. It reads as empty until it is first written."""

    spark: SparkSession
    path: str
    schema: StructType

    def exists(self) -> bool:
        return filesystem.exists(self.spark, self.path)

    def read(self) -> DataFrame:
        return read_or_empty(self.spark, self.path, self.schema).select(
            *self.schema.names
        )

    def replace(self, rows: DataFrame) -> None:
        """Replace the entire table with ``rows``, creating it if it does not exist.

        The rows are written to a standby directory, which is then swapped with the table. A failed write
        therefore leaves the table unchanged. After the swap, the standby holds the previous version.
        """
        self.finish_swap()
        self.overwrite(rows, f"{self.path}.standby")
        if self.exists():
            filesystem.rename(self.spark, self.path, f"{self.path}.outgoing")
        filesystem.rename(self.spark, f"{self.path}.standby", self.path)
        self.finish_swap()

    def finish_swap(self) -> None:
        """Complete any pending directory swap, including one left by an interrupted run."""
        if filesystem.exists(self.spark, f"{self.path}.outgoing"):
            if not self.exists():
                filesystem.rename(self.spark, f"{self.path}.standby", self.path)
            filesystem.rename(
                self.spark, f"{self.path}.outgoing", f"{self.path}.standby"
            )

    def overwrite(self, rows: DataFrame, path: str | None = None) -> None:
        """Overwrite a directory in place. Not safe with concurrent readers."""
        self._writer(rows).mode("overwrite").option(
            "partitionOverwriteMode", "static"
        ).parquet(path or self.path)

    def clear(self) -> None:
        self.replace(empty_frame(self.spark, self.schema))

    def _writer(self, rows: DataFrame) -> DataFrameWriter:
        require_schema(rows.schema, self.schema, self.path)
        return rows.write.options(**_PARQUET_OPTIONS)


@dataclass(frozen=True)
class PartitionedTable(Table):
    """A table partitioned by ``slice_by``, so that each partition (slice) can be read and replaced independently.

    :meth:`replace` does not repartition its input, so pass rows that are sorted or clustered by the
    partition column. :meth:`replace_slices` and :meth:`append` repartition the rows themselves.
    """

    slice_by: str = "day"

    def read(self) -> DataFrame:
        with self._few_listing_tasks():
            return super().read()

    def has_slice(self, value: date | int) -> bool:
        """Return whether a partition has rows. Storage errors are raised, never treated as a missing partition."""
        return bool(self.stored([value])) and not self.read_slices([value]).isEmpty()

    def stored(self, values: Iterable[date | int]) -> list[date | int]:
        """Return the ``values`` that have a partition directory, sorted."""
        partition_dirs = set(filesystem.list_dir(self.spark, self.path))
        return [
            value
            for value in sorted(set(values))
            if f"{self.slice_by}={value}" in partition_dirs
        ]

    def read_slices(self, values: Iterable[date | int]) -> DataFrame:
        """Read the given partitions without listing the files of any others."""
        paths = [
            f"{self.path}/{self.slice_by}={value}" for value in self.stored(values)
        ]
        if not paths:
            return empty_frame(self.spark, self.schema)
        with self._few_listing_tasks():
            reader = self.spark.read.schema(self.schema).option("basePath", self.path)
            return reader.parquet(*paths).select(*self.schema.names)

    def replace_slices(self, rows: DataFrame, order: Sequence[str] = ()) -> list:
        """Overwrite only the partitions present in ``rows``, optionally sorted, and return their partition values.

        Each partition is staged and then moved into place, so an interrupted call can safely be retried.
        """
        return self._write_slices(rows, "overwrite", order)

    def replace_slice(self, value: date | int, rows: DataFrame) -> None:
        """Overwrite the partition for ``value``, even if ``rows`` is empty. All rows must belong to that partition."""
        if not self.replace_slices(rows) and self.stored([value]):
            empty_df = empty_frame(self.spark, self.schema).drop(self.slice_by)
            empty_df.write.mode("overwrite").parquet(
                f"{self.path}/{self.slice_by}={value}"
            )

    def append(self, rows: DataFrame) -> list:
        """Append rows and return their partition values. Retrying an interrupted call may write duplicates."""
        return self._write_slices(rows, "append")

    def _write_slices(
        self, rows: DataFrame, mode: str, order: Sequence[str] = ()
    ) -> list:
        # Rebalancing writes each small partition as one file and splits large ones across tasks.
        shuffled_df = (
            sort_without_coalescing(rows, self.slice_by, *order)
            if order
            else rows.hint("rebalance", self.slice_by)
        )
        observed_df, observation = observe_metrics(
            shuffled_df, slices=collect_set(self.slice_by)
        )
        sorted_df = observed_df.sortWithinPartitions(self.slice_by, *order)
        # Even a tiny partition has the overhead of a directory and a file, so spread the writes across all cores.
        with with_setting(
            rows.sparkSession,
            "spark.sql.adaptive.coalescePartitions.minPartitionSize",
            "1k",
        ):
            self._writer(sorted_df).mode(mode).option(
                "partitionOverwriteMode", "dynamic"
            ).parquet(self.path)
        return sorted(observation.get["slices"])

    def _few_listing_tasks(self) -> AbstractContextManager:
        """Cap partition discovery parallelism. By default, Spark lists years of daily partitions with one task each."""
        parallelism = self.spark.sparkContext.defaultParallelism
        return with_setting(
            self.spark,
            "spark.sql.sources.parallelPartitionDiscovery.parallelism",
            parallelism,
        )

    def _writer(self, rows: DataFrame) -> DataFrameWriter:
        return super()._writer(rows).partitionBy(self.slice_by)


@dataclass(frozen=True)
class AtomicSwapTable:
    """A table that can be atomically replaced with data derived from its own contents.

    It alternates between two directories. A write goes to the inactive one and becomes current only once its
    commit file exists, so an interruption at any point leaves either the old version or the new one.
    """

    spark: SparkSession
    path: str
    schema: StructType

    def commit_note(self) -> dict[str, Any]:
        """Return the ``generation`` and metadata of the latest commit, or an empty dict if there is none."""
        paths = [self._note_path(generation) for generation in (0, 1)]
        commits = [
            filesystem.read_json_document(self.spark, path)
            for path in paths
            if filesystem.exists(self.spark, path)
        ]
        return max(commits, key=lambda commit: commit["generation"], default={})

    def exists(self) -> bool:
        return bool(self.commit_note())

    def read(self) -> DataFrame:
        commit = self.commit_note()
        return (
            self._side(commit["generation"]).read()
            if commit
            else empty_frame(self.spark, self.schema)
        )

    def next_generation(self) -> int:
        """Return the generation number of the next commit. An interrupted write does not consume a number."""
        return self.commit_note().get("generation", -1) + 1

    def replace(self, rows: DataFrame, **metadata: Any) -> None:
        generation = self.next_generation()
        self._side(generation).overwrite(rows)
        filesystem.commit_document(
            self.spark,
            self._note_path(generation),
            {**metadata, "generation": generation},
        )

    def mark(self, label: str) -> None:
        """Write a marker file for the current generation. The marker expires atomically with the next commit."""
        filesystem.write_bytes(self.spark, f"{self._marks_path()}/{label}", b"")

    def marks(self) -> list[str]:
        return filesystem.list_dir(self.spark, self._marks_path())

    def _marks_path(self) -> str:
        return f"{self._side(self.next_generation() - 1).path}/_marks"

    def _side(self, generation: int) -> Table:
        return Table(self.spark, f"{self.path}/side-{generation % 2}", self.schema)

    def _note_path(self, generation: int) -> str:
        return f"{self._side(generation).path}/_commit.json"


class PartitionedStateTable:
    """A table in which a subset of partitions can be atomically replaced with data derived from its own contents.

    ``part`` is an integer expression, such as a hash bucket, that gives each row's logical partition. Each logical
    partition alternates between two physical partitions (slices), and one commit file lists all active slices.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: StructType, part: Column
    ) -> None:
        self._part = part.cast("long")
        self._slices = PartitionedTable(
            spark, f"{path}/rows", build_schema(schema, slice=LONG), slice_by="slice"
        )
        self._index = AtomicSwapTable(spark, f"{path}/index", build_schema(slice=LONG))

    def read(self, parts: Iterable[int] | None = None) -> DataFrame:
        active_slices = self._current()
        selected_parts = (
            active_slices.keys() if parts is None else active_slices.keys() & set(parts)
        )
        return self._slices.read_slices(
            active_slices[part] for part in selected_parts
        ).drop("slice")

    def replace(
        self,
        rows: DataFrame,
        parts: Iterable[int] | None = None,
        order: Sequence[str] = (),
    ) -> None:
        """Replace the logical partitions in ``parts`` (default: all) with ``rows``, which must belong to them."""
        active_slices = self._current()
        base_slice = 2 * self._part
        inactive_slice = base_slice + base_slice.isin(
            list(active_slices.values())
        ).cast("long")
        written = self._slices.replace_slices(
            rows.withColumn("slice", inactive_slice), order
        )
        unchanged = (
            []
            if parts is None
            else [active_slices[part] for part in active_slices.keys() - set(parts)]
        )
        self._index.replace(
            empty_frame(self._index.spark, self._index.schema),
            slices=unchanged + written,
        )

    def _current(self) -> dict[int, int]:
        return {
            slice_id // 2: slice_id
            for slice_id in self._index.commit_note().get("slices", [])
        }
