"""Tests that streaming jobs produce the same table regardless of input order, batching and restarts."""

import random
import time
from concurrent.futures import ThreadPoolExecutor
from datetime import date, timedelta

import pyarrow.parquet as pq
import pytest

from tests.support import (
    FETCHED_AT,
    append_rows,
    make_chart_response,
    make_point,
    pool,
    sample_data_dir,
    values,
)
from yieldmart.expected import expected_sql
from yieldmart.streaming import points

EXPECTED_SQL = expected_sql("yieldmart.streaming")


def read_sample_rows(table):
    return pq.read_table(f"{sample_data_dir('sf0.01')}/{table}.parquet").to_pylist()


def make_table_rows(table, pool_id, day):
    if table == "chart_responses":
        return [make_chart_response(day.toordinal(), pool_id, (day.isoformat(), 1))]
    if table == "pool_snapshots":
        return [pool(pool_id, symbol=str(day), snapshot_date=day)]
    return [
        make_point(pool_id, str(day), 50_000),
        make_point(pool_id, str(day + timedelta(days=1)), 1),
    ]


def test_revised_point_retracts_alert_in_next_micro_batch(spark, tables, out_dir):
    data_dir = tables(pool_points=[make_point("p", "2025-06-01", 4_000)])
    assert values(points.stream_tvl_drop_alerts(spark, data_dir, out_dir)) == []

    append_rows(data_dir, "pool_points", [make_point("p", "2025-05-31", 10_000)])
    assert values(
        points.stream_tvl_drop_alerts(spark, data_dir, out_dir), "drop_share"
    ) == [0.6]

    append_rows(
        data_dir,
        "pool_points",
        [
            make_point(
                "p", "2025-05-31", None, fetched_at=FETCHED_AT + timedelta(days=1)
            )
        ],
    )
    assert values(points.stream_tvl_drop_alerts(spark, data_dir, out_dir)) == []


def test_points_over_three_days_late_are_quarantined(spark, tables, out_dir):
    data_dir = tables(
        pool_points=[
            make_point("p", "2025-07-04", 1),
            make_point("p", "2025-07-03T23:59:59Z", 2),
        ]
    )
    assert values(points.stream_daily_bars(spark, data_dir, out_dir), "close_tvl") == [
        1
    ]
    assert values(
        spark.read.parquet(f"{out_dir}/quarantine/stream_daily_bars/late_points"),
        "tvl_usd",
    ) == [2]


def test_stream_with_trigger_interval_runs_until_stopped(spark, tables, out_dir):
    data_dir = tables(pool_points=[make_point("p", "2025-07-01", 1)])
    with ThreadPoolExecutor(max_workers=1) as executor:
        future = executor.submit(
            points.stream_latest_pool_state,
            spark,
            data_dir,
            out_dir,
            interval="100 milliseconds",
        )
        while not (spark.streams.active or future.done()):
            time.sleep(0.1)
        (query,) = spark.streams.active
        try:
            query.processAllAvailable()
            append_rows(data_dir, "pool_points", [make_point("p", "2025-07-02", 2)])
            # Call twice: the first call may return based on a file listing that started before the append.
            query.processAllAvailable()
            query.processAllAvailable()
        finally:
            query.stop()
    assert values(future.result(), "tvl_usd") == [2]
