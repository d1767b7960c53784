"""Series maintenance jobs: resume a load, upsert refetched data and serve daily slices."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    lit,
    struct,
    unix_micros,
)

from yieldmart.functions.times import day_of
from yieldmart.jobs import job
from yieldmart.operators.joins import join_lookup, union_by_name
from yieldmart.operators.ordering import sort_without_coalescing
from yieldmart.operators.profiling import figures
from yieldmart.operators.series import (
    MERGE_ACTIONS,
    deduplicate_readings,
    upsert_readings,
    sort_partitions_by_pool,
)
from yieldmart.plans import defaults
from yieldmart.plans.transform import read_target_pools
from yieldmart.schemas import BOOLEAN, SERIES, STRING, build_schema
from yieldmart.session import run_concurrently, sized_for
from yieldmart.sinks.day_cache import DayCache
from yieldmart.sinks.files import observe_metrics, save_gzipped_json
from yieldmart.sinks.scratch import ScratchSpace
from yieldmart.sinks.tables import AtomicSwapTable
from yieldmart.sinks.workspace import Workspace
from yieldmart.sources import responses
from yieldmart.sources.tables import (
    compute_input_fingerprint,
    read_or_empty,
    read_table,
    table_path,
)

RESUMED_SERIES = build_schema(SERIES, is_new=BOOLEAN)
MERGED_SERIES = build_schema(SERIES, action=STRING)


def _distinct_pool_ids(points: DataFrame) -> DataFrame:
    return points.select("pool_id").distinct()


def resumed_series(workspace: Workspace) -> AtomicSwapTable:
    return workspace.state("resumed_series", RESUMED_SERIES)


def _export_if_changed(workspace: Workspace, table: AtomicSwapTable) -> None:
    """Export the saved series as gzipped JSON, unless the current version has already been exported."""
    if "exported" not in table.marks():
        points = table.read()
        with sized_for(workspace.spark, points.count()):
            workspace.export(
                "resumed_series",
                points.sortWithinPartitions("ts", "pool_id"),
                save_gzipped_json,
            )
        table.mark("exported")


def _summarize_series(points: DataFrame) -> dict:
    day = day_of("ts")
    return figures(
        points,
        rows=count("*"),
        pools=count_distinct("pool_id"),
        first=F.min(day),
        last=F.max(day),
    )


@job
def resume_series_load(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Resume an interrupted load by adding the target pools that are missing from the stored series.

    Only the charts of those pools are parsed. ``is_new`` flags the points added by this job, in this
    run or an earlier one. The result is written in ``ts`` order as Parquet and as gzipped JSON. The
    writes are skipped if nothing has changed since the last run.
    """
    workspace = Workspace.open(spark, out_dir, "resume_series_load")
    table = resumed_series(workspace)
    fingerprint = compute_input_fingerprint(spark, data_dir, "pool_points")
    existing_df = read_or_empty(
        spark, table_path(data_dir, "pool_points"), SERIES
    ).withColumn("is_new", lit(False))
    if table.exists():
        existing_df = existing_df.unionByName(
            join_lookup(
                table.read().filter("is_new"),
                _distinct_pool_ids(existing_df),
                "pool_id",
                "anti",
            )
        )

    with ScratchSpace(spark, "resume") as scratch:
        missing_pools = scratch.keep(
            read_target_pools(spark, data_dir, attributes=()).subtract(
                _distinct_pool_ids(existing_df)
            )
        )
        chart_responses = join_lookup(
            read_table(spark, data_dir, "chart_responses"),
            missing_pools,
            "pool_id",
            "semi",
        )
        points = responses.latest_chart_points(
            responses.decode(chart_responses)
        ).select(*SERIES.names)
        new_df, metrics = scratch.keep_measured(points.withColumn("is_new", lit(True)))
        if metrics["rows"] or table.commit_note().get("inputs") != fingerprint:
            combined_df = existing_df.unionByName(new_df)
            with sized_for(spark, combined_df.count()):
                table.replace(
                    sort_without_coalescing(
                        sort_partitions_by_pool(combined_df), "ts", "pool_id"
                    ),
                    inputs=fingerprint,
                )
        _, summary, pools_without_chart = run_concurrently(
            spark,
            lambda: _export_if_changed(workspace, table),
            lambda: _summarize_series(table.read()),
            lambda: workspace.quarantine(
                "pools_without_chart",
                missing_pools.subtract(_distinct_pool_ids(new_df)),
            ),
        )
    workspace.report(**summary, pools_without_chart=pools_without_chart)
    return table.read()


@job
def merge_refetched_series(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert the fetched charts into a stored copy of the series, created on the first run.

    Revised readings are updated and readings missing from the fetch are retained, as recorded in ``action``. Later
    runs first pick up the readings added or revised in the source series since the previous run.
    """
    workspace = Workspace.open(spark, out_dir, "merge_refetched_series")
    table = workspace.state("merged_series", MERGED_SERIES)
    points = read_table(spark, data_dir, "pool_points").withColumn(
        "arrival", unix_micros("fetched_at")
    )
    # For deduplication, treat previously merged rows as arriving just after the last run's high-water mark.
    previous_df = table.read().withColumn(
        "arrival", lit(table.commit_note().get("arrived_through")).cast("long")
    )
    combined_df = points.unionByName(previous_df, allowMissingColumns=True)
    existing_df = deduplicate_readings(
        combined_df.withColumn("recency", struct("arrival", "action")),
        recency="recency",
    )
    fetched_points = responses.latest_chart_points(
        responses.read_charts(spark, data_dir)
    )
    merged_df, observation = observe_metrics(
        upsert_readings(
            existing_df, deduplicate_readings(fetched_points, recency="position")
        ),
        **{action: count_if(col("action") == action) for action in MERGE_ACTIONS},
    )
    table.replace(merged_df, **figures(points, arrived_through=F.max("arrival")))
    workspace.report(**observation.get)
    return table.read()


def day_cache(workspace: Workspace, data_dir: str) -> DayCache:
    """Return the workspace's cache of daily slices of the stored series."""
    spark = workspace.spark
    return DayCache(
        spark,
        workspace.path("state/day_cache"),
        lambda: read_table(spark, data_dir, "pool_points"),
    )


@job
def serve_day_slices(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    days: Sequence[date] = (defaults.INSPECTED_DAY,),
) -> DataFrame:
    """Read ``days`` through the day cache in order, returning summary statistics and a cache hit flag per request."""
    cache = day_cache(Workspace.open(spark, out_dir, "serve_day_slices"), data_dir)
    summaries = []
    for request_no, day in enumerate(days, start=1):
        points, from_cache = cache.get(day)
        summaries.append(
            points.agg(
                lit(request_no).alias("request_no"),
                lit(day).alias("day"),
                lit(from_cache).alias("from_cache"),
                count("*").alias("points"),
                count_distinct("pool_id").alias("pools"),
                F.max("tvl_usd").alias("max_tvl_usd"),
            )
        )
    return union_by_name(summaries)
