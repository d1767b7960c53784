"""Scalability tests for the jobs: scan pruning, skew handling and shared storage."""

import re
import subprocess
import sys
from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, spark_partition_id, when

from tests.support import append_rows, list_parquet_files, pool, sample_data_dir
from yieldmart.errors import YieldmartError
from yieldmart.operators import completeness, versions
from yieldmart.operators.ordering import with_global_row_number
from yieldmart.plans import markets, monitoring, profiles, transform, validation
from yieldmart.session import (
    CHECKPOINT_DIR_SETTING,
    SHUFFLE_PARTITIONS_SETTING,
    get_checkpoint_dir,
    tune_shuffle_partitions,
)
from yieldmart.sinks.scratch import ScratchSpace
from yieldmart.sources.tables import read_table


def final_plan(df: DataFrame) -> str:
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


@pytest.fixture
def hot_pool(spark, tmp_path, settings):
    """Write a skewed series with a third of its points in one pool, and scale the AQE thresholds down to match."""
    pool_ids = [f"p{i}" for i in range(300)]
    append_rows(tmp_path, "pools", [pool(pool_id) for pool_id in pool_ids])
    append_rows(
        tmp_path,
        "pool_snapshots",
        [pool(pool_id, snapshot_date=date(2025, 6, 2)) for pool_id in pool_ids],
    )
    append_rows(tmp_path, "target_projects", [{"slug": "alpha"}])
    spark.range(30_000, numPartitions=8).selectExpr(
        "concat('p', if(id % 3 = 0, 0, id % 300)) AS pool_id",
        "concat('2025-06-01T00:00:00.', id, 'Z') AS ts",
        *[
            f"sqrt(id) AS {measure}"
            for measure in ("tvl_usd", "apy", "apy_base", "apy_reward")
        ],
        "timestamp_seconds(1750000000) AS fetched_at",
    ).write.parquet(f"{tmp_path}/pool_points.parquet")
    settings(
        **{
            "spark.sql.shuffle.partitions": "32",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
            "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
        }
    )
    return str(tmp_path)


def facts_as_of_their_day(spark, data_dir):
    dimension = versions.pool_versions(
        versions.get_full_snapshot_records(
            read_table(spark, data_dir, "pool_snapshots")
        )
    )
    return versions.versioned_facts(
        read_table(spark, data_dir, "pool_points"), dimension
    )


@pytest.mark.parametrize(
    "job",
    [
        transform.historical_facts,
        transform.enrich_series,
        facts_as_of_their_day,
        profiles.fact_summary,
        validation.daily_gate_report,
        validation.orphan_points,
        monitoring.quality_dashboard,
        markets.approx_apy_quantiles,
    ],
)
def test_uses_skew_join_when_listing_is_too_large_to_broadcast(spark, hot_pool, job):
    plan = final_plan(job(spark, hot_pool))
    assert "skew=true" in plan
    assert "Broadcast" not in plan


def test_global_row_number_distributes_tied_keys_across_partitions(spark, settings):
    settings(**{"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    df = spark.range(12_000, numPartitions=24).select(
        when(col("id") % 2 == 0, -col("id")).alias("key")
    )
    numbered = with_global_row_number(df, asc_nulls_last("key")).withColumn(
        "task", spark_partition_id()
    )

    expected_keys = [*range(-11_998, 1, 2), *[None] * 6_000]
    assert [(row.position, row.key) for row in numbered.collect()] == list(
        enumerate(expected_keys, start=1)
    )
    assert numbered.groupBy("task").count().agg(F.max("count")).first()[0] < 2_400


def test_arrival_stats_aggregate_only_after_shuffle_sized_to_row_count(spark):
    points = spark.range(3_000_000, numPartitions=2).selectExpr(
        "concat('p', id DIV 2) AS pool_id",
        "concat('2025-06-01T0', id DIV 2 % 10, ':00:00Z') AS ts",
        *[
            f"1D AS {measure}"
            for measure in ("tvl_usd", "apy", "apy_base", "apy_reward")
        ],
        "timestamp_seconds(1750000000 + id % 2) AS fetched_at",
    )
    report = completeness.compute_arrival_stats(points)
    _, shuffle, pre_shuffle_plan = re.split(
        r"(Exchange hashpartitioning\([^)]*pool_id[^)]*\))", final_plan(report)
    )
    assert shuffle.endswith(", 12)") and "Aggregate" not in pre_shuffle_plan
    assert report.collect() == [
        (date(2025, 6, 1), 1_500_000, 1_500_000, 1_500_000, 0, 14)
    ]


def test_day_facts_pushes_down_date_filter_and_prunes_columns(spark, settings):
    settings(**{"spark.sql.maxMetadataStringLength": "1000"})
    plan = final_plan(
        transform.day_facts(spark, sample_data_dir("sf0.001"), day=date(2025, 6, 27))
    )
    assert re.search(
        r"PushedFilters: \[[^]]*GreaterThanOrEqual\(ts,2025-06-27\)[^]]*StringStartsWith",
        plan,
    )
    assert "fetched_at" not in plan and "underlying_tokens" not in plan


def test_scratch_tables_are_written_to_checkpoint_dir_and_cleaned_up(spark):
    with ScratchSpace(spark, "test") as scratch:
        (file,) = scratch.keep(spark.range(1, numPartitions=1)).inputFiles()
        path = Path(file.removeprefix("file://"))
        assert (
            path.is_relative_to(spark.conf.get(CHECKPOINT_DIR_SETTING))
            and path.exists()
        )
    assert not path.exists()


def test_materialized_tables_are_deleted_on_application_exit(tmp_path):
    script = f"""
from yieldmart.session import build_session
from yieldmart.sinks.scratch import materialize
spark = build_session("local[1]", {{"{CHECKPOINT_DIR_SETTING}": "{tmp_path}"}})
assert materialize(spark.range(3), "test").count() == 3
"""
    # Capturing output makes the call wait for the JVM too, since the pipes stay open until it exits.
    subprocess.run(
        [sys.executable, "-c", script],
        cwd=Path(__file__).parents[1],
        check=True,
        capture_output=True,
    )
    assert not list_parquet_files(tmp_path)


@pytest.mark.parametrize(
    ("input_bytes", "partitions"), [(2**40, "8192"), (100 * 2**40, "200000")]
)
def test_shuffle_partitions_scale_with_input_unless_configured(
    spark, settings, input_bytes, partitions
):
    settings(**{SHUFFLE_PARTITIONS_SETTING: "3"})
    tune_shuffle_partitions(spark, input_bytes)
    assert spark.conf.get(SHUFFLE_PARTITIONS_SETTING) == "3"

    spark.conf.unset(SHUFFLE_PARTITIONS_SETTING)
    tune_shuffle_partitions(spark, input_bytes)
    assert spark.conf.get(SHUFFLE_PARTITIONS_SETTING) == partitions


def test_checkpoint_dir_has_no_local_fallback_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(YieldmartError, match=CHECKPOINT_DIR_SETTING):
        get_checkpoint_dir(SimpleNamespace(sparkContext=context, conf={}))
