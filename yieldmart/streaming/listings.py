"""The SCD Type 2 pool dimension, updated incrementally from a stream of listing snapshots."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from yieldmart.jobs import job
from yieldmart.operators.versions import build_versions, get_snapshot_records
from yieldmart.schemas import LONG, DATE, FACT_ATTRIBUTES, BOOLEAN, STRING, build_schema
from yieldmart.sinks.tables import PartitionedStateTable
from yieldmart.sinks.workspace import Workspace
from yieldmart.sources.tables import stream_table
from yieldmart.streaming.runtime import POOL_BUCKETS, pool_bucket, run_stream

_TRACKED_FIELDS = dict.fromkeys(FACT_ATTRIBUTES, STRING)
SNAPSHOT_RECORDS = build_schema(
    pool_id=STRING, snapshot_date=DATE, **_TRACKED_FIELDS, bucket=LONG
)
HISTORY = build_schema(
    pool_id=STRING,
    **_TRACKED_FIELDS,
    valid_from=DATE,
    valid_to=DATE,
    is_current=BOOLEAN,
)


@job
def stream_dimension_history(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    buckets: int = POOL_BUCKETS,
    files_per_batch: int | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Merge listing snapshots into each pool's version history, regardless of arrival order.

    A late snapshot can split a version at a date that cannot be recovered from the versions alone, so all snapshot
    records are appended to a log. Each micro-batch rebuilds the versions of the affected pools from that log.
    """
    workspace = Workspace.open(spark, out_dir, "stream_dimension_history")
    bucket = pool_bucket(workspace, buckets)
    snapshot_log = workspace.sliced(
        "state/pool_sightings", SNAPSHOT_RECORDS, slice_by="bucket"
    )
    history = PartitionedStateTable(
        spark, workspace.path("state/streamed_pool_history"), HISTORY, bucket
    )

    def merge_batch(batch_df: DataFrame, _: int) -> None:
        records = get_snapshot_records(batch_df, FACT_ATTRIBUTES)
        bucket_ids = snapshot_log.append(records.withColumn("bucket", bucket))
        pool_ids = records.select("pool_id").distinct()
        all_records = (
            snapshot_log.read_slices(bucket_ids)
            .drop("bucket")
            .join(pool_ids, "pool_id", "semi")
            .distinct()
        )
        versions = build_versions(all_records, FACT_ATTRIBUTES).select(*HISTORY.names)
        history.replace(
            history.read(bucket_ids).join(pool_ids, "pool_id", "anti").union(versions),
            bucket_ids,
        )

    run_stream(
        workspace,
        stream_table(spark, data_dir, "pool_snapshots", files_per_batch),
        merge_batch,
        interval,
    )
    return history.read()
