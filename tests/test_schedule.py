"""Tests for multi-stage jobs: the fact cycle, logged loads and recovery from a backup."""

from datetime import UTC, date, datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.llm.support import physical_plan
from tests.support import (
    append_rows,
    make_chart_response,
    list_parquet_files,
    make_point,
    pool,
    record,
    read_report,
    make_response,
    values,
)
from yieldmart import filesystem, session
from yieldmart.errors import DataQualityError, MissingDatasetError
from yieldmart.plans import load, recovery, schedule
from yieldmart.sinks.facts import PublishedFacts
from yieldmart.sinks.load_log import LoadLog
from yieldmart.sinks.tables import AtomicSwapTable
from yieldmart.sinks.workspace import Workspace

JULY = {day: date(2025, 7, day) for day in range(1, 5)}
NOW = datetime(2025, 7, 7, 8, tzinfo=UTC)


def test_facts_only_run_reads_only_persisted_upstream_output(spark, tables, out_dir):
    data_dir = tables(
        pools=[pool("stored"), pool("fetched")],
        pool_snapshots=[
            pool(pool_id, snapshot_date=JULY[1]) for pool_id in ("stored", "fetched")
        ],
        pool_points=[make_point("stored", "2025-07-01", 1)],
        chart_responses=[make_chart_response(1, "fetched", ("2025-07-02", 2))],
    )
    assert values(
        schedule.scheduled_fact_cycle(spark, data_dir, out_dir, dry_run=True), "tvl_usd"
    ) == [1, 2]
    with pytest.raises(MissingDatasetError, match="weekly_dimension_update"):
        schedule.scheduled_fact_cycle(spark, data_dir, out_dir, facts_only=True)
    facts = values(schedule.scheduled_fact_cycle(spark, data_dir, out_dir))
    assert (
        values(
            schedule.scheduled_fact_cycle(
                spark, f"{data_dir}/nowhere", out_dir, facts_only=True
            )
        )
        == facts
    )


def test_fact_cycle_sorts_in_bounded_partitions_and_compresses_output(
    spark, tables, out_dir, monkeypatch
):
    pool_ids = [f"p{i:03}" for i in range(300)]
    points = [
        make_point(pool_id, f"2025-07-01T{hour:02}:00:00Z")
        for hour in range(10)
        for pool_id in pool_ids
    ]
    data_dir = tables(
        pool_snapshots=[pool(pool_id, snapshot_date=JULY[1]) for pool_id in pool_ids],
        pool_points=points,
    )
    monkeypatch.setattr(session, "ROWS_PER_TASK", 100, raising=False)
    assert schedule.scheduled_fact_cycle(spark, data_dir, out_dir).count() == len(
        points
    )

    for table in (
        "state/resumed_series",
        "model/versioned_facts/rows",
        "published/versioned_facts",
    ):
        footers = [
            pq.read_metadata(file) for file in list_parquet_files(f"{out_dir}/{table}")
        ]
        assert max(footer.num_rows for footer in footers) < 300
        assert {footer.row_group(0).column(0).compression for footer in footers} == {
            "ZSTD"
        }
    export_dir = Path(out_dir, "exports/resumed_series")
    assert {file.suffix for file in export_dir.glob("part-*")} == {".gz"}
    assert values(spark.read.json(str(export_dir)), "ts", "pool_id") == [
        (row["ts"], row["pool_id"]) for row in points
    ]


def test_logged_load_lands_once_per_day_and_resumes_after_interruption(
    spark, tables, out_dir, stop_at
):
    data_dir = tables(
        pool_responses=[
            make_response(1, [record("p"), record("moved")]),
            make_response(2, [record("moved", project="beta")]),
        ],
        chart_responses=[
            make_chart_response(1, "p", ("2025-07-01", 1), ("2025-07-02", None)),
            make_chart_response(2, "moved", ("2025-07-01", 9)),
        ],
    )

    def run_load(day, hours):
        log = schedule.logged_daily_load(
            spark, data_dir, out_dir, day=JULY[day], now=NOW + timedelta(hours=hours)
        )
        report = read_report(out_dir, "logged_daily_load")
        return log, (report["landed"], report["outcome"])

    stop_at(LoadLog, "record", call=3)
    with pytest.raises(InterruptedError):
        run_load(1, hours=0)
    assert run_load(1, hours=1)[1] == ([], "accepted")
    assert run_load(1, hours=23)[1] == ([], "already_logged")
    log, outcome = run_load(2, hours=24)

    assert outcome == (["pools", "tvl"], "rejected")
    assert values(log, "dataset", "row_count") == [
        ("facts", 1),
        *[("pools", 2)] * 2,
        *[("tvl", 2)] * 2,
    ]
    assert len(set(values(log, "load_id"))) == 5
    assert values(spark.read.parquet(f"{out_dir}/published/facts"), "tvl_usd") == [1]


def test_fetched_points_are_landed_without_broadcast(
    spark, tables, out_dir, monkeypatch
):
    data_dir = tables(
        pool_responses=[make_response(1, [record("p")])],
        chart_responses=[make_chart_response(1, "p", ("2025-07-01", 1))],
    )
    plans = {}
    original_replace = AtomicSwapTable.replace

    def spy_replace(table, df, **metadata):
        plans[Path(table.path).name] = physical_plan(df)
        original_replace(table, df, **metadata)

    monkeypatch.setattr(AtomicSwapTable, "replace", spy_replace)
    log = schedule.logged_daily_load(spark, data_dir, out_dir, day=JULY[1], now=NOW)
    assert values(log, "dataset", "row_count") == [
        ("facts", 1),
        ("pools", 1),
        ("tvl", 1),
    ]
    assert "Broadcast" not in plans["landed_tvl"]


def test_recovery_restores_latest_complete_backup_and_backfills(
    spark, tables, out_dir, stop_at
):
    data_dir = tables(pools=[pool("p")], pool_points=[make_point("p", "2025-07-01", 1)])
    with pytest.raises(MissingDatasetError, match="no complete backup"):
        recovery.recover_facts(spark, data_dir, out_dir)
    table = PublishedFacts(Workspace.open(spark, out_dir, "test")).table
    table.clear()
    recovery.back_up_facts(spark, data_dir, out_dir)
    assert recovery.recover_facts(spark, data_dir, out_dir).isEmpty()

    load.upsert_day(spark, data_dir, out_dir, day=JULY[1])
    recovery.back_up_facts(spark, data_dir, out_dir)
    table.clear()
    stop_at(filesystem, "commit_document")
    with pytest.raises(InterruptedError):
        recovery.back_up_facts(spark, data_dir, out_dir)
    new_points = [
        make_point("p", "2025-07-01T05:00:00Z", 8),
        make_point("p", "2025-07-02", None),
        make_point("p", "2025-07-03", 3),
    ]
    append_rows(data_dir, "pool_points", new_points)

    for _ in range(2):
        assert values(
            recovery.recover_facts(spark, data_dir, out_dir, days=list(JULY.values())),
            "tvl_usd",
        ) == [1, 3]
    report = read_report(out_dir, "recover_facts")
    assert [day["outcome"] for day in report["days"]] == [
        "already_published",
        "rejected",
        "accepted",
        "no_facts",
    ]

    Path(report["backup"], recovery.MANIFEST).write_text('{"rows": 2}')
    with pytest.raises(DataQualityError, match="2 were backed up"):
        recovery.recover_facts(spark, data_dir, out_dir)
    assert table.read().count() == 2
