"""SparkSession setup and helpers for running Spark actions."""

from __future__ import annotations

import tempfile
import threading
import uuid
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from yieldmart.errors import YieldmartError

CHECKPOINT_DIR_SETTING = "spark.checkpoint.dir"
SHUFFLE_PARTITIONS_SETTING = "spark.sql.shuffle.partitions"
SCAN_PARTITIONS_SETTING = "spark.sql.files.minPartitionNum"

# Target on-disk bytes per shuffle partition, and a cap on the partition count to limit tracking overhead.
BYTES_PER_PARTITION = 128 * 2**20
MAX_PARTITIONS = 200_000
# Rows a task can sort in memory at a few hundred bytes each, regardless of their size on disk.
ROWS_PER_TASK = 1_000_000

# Tuning only: results are the same under any time zone, ANSI mode or partition count.
SESSION_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # The library has no session-specific artifacts, and isolation slows all code generation on the executors.
    "spark.sql.artifact.isolation.enabled": "false",
    # Capturing the Python call site of each column expression takes longer than building the expression.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}
# On the local filesystem, Hadoop writes a .crc sidecar for every file and spawns a process to set the
# permissions of each. Parquet has its own page checksums, so local sessions skip the sidecar files.
LOCAL_SETTINGS = {
    "spark.hadoop.fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "spark.hadoop.parquet.page.verify-checksum.enabled": "true",
}

_SETTINGS_LOCK = threading.RLock()


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. ``master`` defaults to the one passed to ``spark-submit``."""
    builder = SparkSession.builder.appName("yieldmart").config(map=SESSION_SETTINGS)
    if master:
        builder = builder.master(master).config(
            map=LOCAL_SETTINGS if master.startswith("local") else {}
        )
    return builder.config(map=dict(settings or {})).getOrCreate()


def create_isolated_session(spark: SparkSession) -> SparkSession:
    """Create a session with the same configuration and its own temporary views."""
    session = spark.newSession()
    inherited_conf = session.conf.getAll
    for key, value in spark.conf.getAll.items():
        if inherited_conf.get(key) != value and session.conf.isModifiable(key):
            session.conf.set(key, value)
    return session


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the shuffle partition count. Pass it to ``repartition`` to stop AQE coalescing small but costly tasks."""
    return int(spark.conf.get(SHUFFLE_PARTITIONS_SETTING))


def tune_shuffle_partitions(
    spark: SparkSession,
    input_bytes: int,
    bytes_per_partition: int = BYTES_PER_PARTITION,
) -> None:
    """Set the shuffle partition count from the input size, unless it is already configured.

    Adaptive query execution coalesces small partitions, but cannot compensate for too few.
    """
    if spark.conf.get(SHUFFLE_PARTITIONS_SETTING, None) is None:
        num_partitions = min(input_bytes // bytes_per_partition, MAX_PARTITIONS)
        spark.conf.set(
            SHUFFLE_PARTITIONS_SETTING,
            max(num_partitions, spark.sparkContext.defaultParallelism),
        )


def compute_task_count(rows: int, rows_per_task: int) -> int:
    return min(-(-rows // rows_per_task), MAX_PARTITIONS)


@contextmanager
def sized_for(spark: SparkSession, rows: int) -> Iterator[None]:
    """Temporarily raise scan and shuffle parallelism enough to sort this many ``rows`` without spilling."""
    num_tasks = compute_task_count(rows, ROWS_PER_TASK)
    scan_partitions = int(
        spark.conf.get(SCAN_PARTITIONS_SETTING, None)
        or spark.sparkContext.defaultParallelism
    )
    with (
        with_setting(spark, SCAN_PARTITIONS_SETTING, max(num_tasks, scan_partitions)),
        with_setting(
            spark,
            SHUFFLE_PARTITIONS_SETTING,
            max(num_tasks, get_shuffle_partitions(spark)),
        ),
    ):
        yield


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the shared checkpoint directory, used for data that must survive executor loss.

    On a cluster, configure it with ``spark.checkpoint.dir``. Only local sessions may leave it
    unset, in which case a temporary directory is used.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR_SETTING, None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise YieldmartError(
            f"Set {CHECKPOINT_DIR_SETTING} to a folder that the whole cluster shares."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="yieldmart-"))
    return sc.getCheckpointDir()


def new_temp_path(spark: SparkSession, label: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/{label}-{uuid.uuid4().hex}"


def checkpoint_frame(frame: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``frame`` to the shared directory, preserving its partitioning and ordering."""
    spark = frame.sparkSession
    checkpoint_dir = get_checkpoint_dir(spark)
    if checkpoint_dir not in (spark.sparkContext.getCheckpointDir() or ""):
        spark.sparkContext.setCheckpointDir(checkpoint_dir)
    return frame.checkpoint()


@contextmanager
def with_setting(spark: SparkSession, key: str, value: object) -> Iterator[None]:
    """Temporarily override a Spark SQL setting, restoring the previous value on exit."""
    with _SETTINGS_LOCK:
        previous_value = spark.conf.get(key, None)
        spark.conf.set(key, value)
        try:
            yield
        finally:
            if previous_value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, previous_value)


@contextmanager
def persisted(frame: DataFrame) -> Iterator[DataFrame]:
    """Persist ``frame`` and unpersist it on exit. Lineage is preserved, so lost blocks can be recomputed."""
    # Without this, AQE cannot coalesce the small shuffle partitions of a cached plan.
    with with_setting(
        frame.sparkSession,
        "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning",
        "true",
    ):
        frame.persist()
    try:
        yield frame
    finally:
        frame.unpersist()


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in order.

    The actions inherit the caller's job group, so cancelling the job cancels them all.
    """
    with ThreadPoolExecutor(max_workers=4) as thread_pool:
        futures = [
            thread_pool.submit(inheritable_thread_target(spark)(action))
            for action in actions
        ]
        return [future.result() for future in futures]
