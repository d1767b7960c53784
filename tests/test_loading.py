"""Test fact publishing and table maintenance, including idempotency and recovery from interruptions."""

from datetime import UTC, date, datetime, timedelta
from functools import partial
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import assert_true, col

from tests.support import (
    append_rows,
    make_chart_response,
    list_parquet_files,
    make_point,
    pool,
    record,
    read_report,
    make_response,
    sample_data_dir,
    values,
)
from yieldmart import filesystem
from yieldmart.errors import MissingDatasetError, YieldmartError
from yieldmart.plans import extract, load, monitoring, series, transform
from yieldmart.sinks.facts import PublishedFacts
from yieldmart.sinks.tables import PartitionedTable
from yieldmart.sinks.workspace import Workspace
from yieldmart.sources.tables import read_table

JULY = {day: date(2025, 7, day) for day in range(1, 6)}
NOW = datetime(2025, 7, 7, 6, tzinfo=UTC)


@pytest.fixture
def fetched(tables):
    """Create raw responses where July 1 and 4 are valid, July 2 has a null TVL and July 3 has a duplicate fact."""
    points = [
        ("2025-07-01", 1),
        ("2025-07-01T12:00:00Z", 2),
        ("2025-07-02", None),
        ("2025-07-04", 4),
        ("soon", 5),
    ]
    return tables(
        pool_responses=[
            make_response(
                1,
                [
                    record("p"),
                    record("bad", pool_old="0xZ"),
                    record("other", project="beta"),
                ],
            )
        ],
        chart_responses=[
            make_chart_response(
                1, "p", *points, ("2025-07-03", 3), ("2025-07-03T09:00:00Z", 3)
            ),
            make_chart_response(2, "bad", ("2025-07-01", 6)),
            make_chart_response(3, "other", ("2025-07-01", 7)),
        ],
    )


def published(spark, out_dir, test_table=False):
    return PublishedFacts(Workspace.open(spark, out_dir, "test"), test_table)


def read_outcomes(out_dir):
    return [day["outcome"] for day in read_report(out_dir, "daily_update")["days"]]


def test_initial_load_is_idempotent(spark, fetched, out_dir):
    first_run_rows = values(load.initial_load(spark, fetched, out_dir))
    assert values(load.initial_load(spark, fetched, out_dir)) == first_run_rows
    assert len(first_run_rows) == 6
    assert set(values(spark.read.parquet(f"{out_dir}/model/facts"), "address")) == {
        b"\xab"
    }
    quarantined_df = spark.read.parquet(f"{out_dir}/quarantine/initial_load/points")
    assert values(quarantined_df, "pool_id", "reason") == [
        ("bad", "bad_id"),
        ("p", "undated"),
    ]


def test_initial_load_can_reuse_landed_data(spark, fetched, out_dir):
    dry_run_rows = values(load.initial_load(spark, fetched, out_dir, dry_run=True))
    append_rows(
        fetched, "chart_responses", [make_chart_response(9, "p", ("2025-07-05", 5))]
    )
    assert (
        values(load.initial_load(spark, fetched, out_dir, reuse_landed=True))
        == dry_run_rows
    )


def test_dry_runs_and_test_tables_do_not_modify_production_table(
    spark, fetched, out_dir
):
    assert load.initial_load(spark, fetched, out_dir, dry_run=True).count() == 6
    load.daily_update(spark, fetched, out_dir, days=[JULY[1]], dry_run=True)
    assert read_outcomes(out_dir) == ["accepted"]
    assert not Path(out_dir, "published").exists()

    assert (
        load.daily_update(
            spark, fetched, out_dir, days=[JULY[1]], test_table=True
        ).count()
        == 2
    )
    assert not published(spark, out_dir).table.exists()


def test_daily_update_rejects_invalid_days_and_skips_published_days(
    spark, fetched, out_dir
):
    load.daily_update(
        spark, fetched, out_dir, days=[JULY[day] for day in (1, 2, 3, 1, 5)], now=NOW
    )
    assert read_outcomes(out_dir) == [
        "accepted",
        "rejected",
        "rejected",
        "already_published",
        "no_facts",
    ]
    reasons = [
        day["reasons"] for day in read_report(out_dir, "daily_update")["days"][:3]
    ]
    assert reasons == [{}, {"null_tvls": 1}, {"duplicate_rows": 1}]
    assert values(published(spark, out_dir).audit.read(), "day", "row_count") == [
        (JULY[1], 2)
    ]

    facts_df = load.daily_update(
        spark, fetched, out_dir, days=[JULY[1], JULY[4]], now=NOW + timedelta(hours=73)
    )
    assert read_outcomes(out_dir) == ["already_published", "accepted"]
    assert values(facts_df, "tvl_usd") == [1, 2, 4]
    assert values(published(spark, out_dir).audit.read(), "day") == [JULY[4]]
    assert not list_parquet_files(f"{out_dir}/stage")


def test_daily_update_appends_nothing_if_partition_check_fails(
    spark, fetched, out_dir, stop_at
):
    stop_at(PartitionedTable, "has_slice", call=2)
    with pytest.raises(InterruptedError):
        load.daily_update(spark, fetched, out_dir, days=[JULY[1], JULY[4]])
    assert published(spark, out_dir).table.read().isEmpty()


@pytest.mark.parametrize("commit", [1, 2], ids=["log", "audit"])
def test_daily_update_interrupted_after_append_records_one_load_on_retry(
    spark, fetched, out_dir, stop_at, commit
):
    stop_at(filesystem, "commit_document", commit)
    with pytest.raises(InterruptedError):
        load.daily_update(spark, fetched, out_dir, days=[JULY[1]])
    assert values(
        load.daily_update(spark, fetched, out_dir, days=[JULY[1]]), "tvl_usd"
    ) == [1, 2]
    assert values(published(spark, out_dir).audit.read(), "day", "row_count") == [
        (JULY[1], 2)
    ]
    assert values(
        monitoring.load_status(spark, fetched, out_dir), "loads", "logged_rows"
    ) == [(1, 2)]


def test_daily_update_retains_quarantine_by_day_and_loads_empty_partition(
    spark, fetched, out_dir
):
    load.daily_update(spark, fetched, out_dir, days=[JULY[1]])
    Path(out_dir, "published/facts/day=2025-07-04").mkdir()
    for dry_run in (True, False):
        facts_df = load.daily_update(
            spark, fetched, out_dir, days=[JULY[4]], dry_run=dry_run
        )
    assert values(facts_df, "tvl_usd") == [1, 2, 4]
    quarantined_df = spark.read.parquet(f"{out_dir}/quarantine/daily_update/points")
    assert values(quarantined_df, "day", "pool_id") == [(JULY[1], "bad")]


def test_failed_full_refresh_preserves_existing_table(spark, out_dir):
    workspace = Workspace.open(spark, out_dir, "test")
    workspace.publish("numbers", spark.range(3))
    failing_df = spark.range(9).filter(
        assert_true(col("id") < 8, "failed for the test").isNull()
    )
    with pytest.raises(Exception, match="failed for the test"):
        workspace.publish("numbers", failing_df)
    assert values(spark.read.parquet(f"{out_dir}/published/numbers")) == [0, 1, 2]


@pytest.mark.parametrize(("move", "rows"), [(1, 1), (2, 2), (3, 2)])
def test_interrupted_swap_leaves_complete_table(spark, out_dir, stop_at, move, rows):
    workspace = Workspace.open(spark, out_dir, "test")
    workspace.publish("numbers", spark.range(1))
    stop_at(filesystem, "rename", move)
    with pytest.raises(InterruptedError):
        workspace.publish("numbers", spark.range(2))
    assert workspace.published("numbers", spark.range(0).schema).read().count() == rows
    assert workspace.publish("numbers", spark.range(3))[0].count() == 3


def test_freshness_check_and_backfill_account_for_workspace_loads(
    spark, fetched, out_dir
):
    append_rows(fetched, "pools", [pool("p")])
    append_rows(
        fetched,
        "pool_points",
        [make_point("p", "2025-07-01"), make_point("p", "2025-07-02")],
    )
    extract.extract_pools(spark, fetched, out_dir)
    extract.extract_charts(spark, fetched, out_dir)
    load.daily_update(spark, fetched, out_dir, days=[JULY[1]])

    fresh_df = monitoring.freshness_check(spark, fetched, out_dir).filter("is_fresh")
    assert values(fresh_df, "dataset") == ["facts", "pools", "tvl"]
    assert values(
        load.backfill_missing_days(
            spark, fetched, out_dir, first=JULY[1], last=JULY[2]
        ),
        "day",
    ) == [JULY[2]]


def test_upsert_overwrites_only_target_partition(spark, tables, out_dir):
    data_dir = tables(
        pools=[pool("p")],
        pool_points=[
            make_point("p", "2025-07-01", 1),
            make_point("p", "2025-07-02", 2),
        ],
    )
    for day in (1, 2):
        load.upsert_day(spark, data_dir, out_dir, day=JULY[day])
    files_before = list_parquet_files(f"{out_dir}/published/facts/day=2025-07-01")
    append_rows(
        data_dir,
        "pool_points",
        [
            make_point("p", "2025-07-01T01:00:00Z", 8),
            make_point("p", "2025-07-02T01:00:00Z", 9),
        ],
    )

    assert values(
        load.upsert_day(spark, data_dir, out_dir, day=JULY[2], dry_run=True), "tvl_usd"
    ) == [1, 2]
    assert values(
        load.upsert_day(spark, data_dir, out_dir, day=JULY[3]), "tvl_usd"
    ) == [1, 2]
    assert values(
        load.upsert_day(spark, data_dir, out_dir, day=JULY[2]), "tvl_usd"
    ) == [1, 2, 9]
    assert (
        list_parquet_files(f"{out_dir}/published/facts/day=2025-07-01") == files_before
    )
    assert (
        read_report(out_dir, "upsert_day").items() >= {"points": 2, "pools": 1}.items()
    )


def test_find_stale_days_detects_value_and_null_swapped_between_columns(
    spark, tables, tmp_path, out_dir
):
    unchanged = make_point("p", "2025-07-01")
    original_points = [
        unchanged,
        make_point("p", "2025-07-02", apy=1.0),
        make_point("p", "2025-07-03"),
    ]
    data_dir = tables(pools=[pool("p")], pool_points=original_points)
    published(spark, out_dir).replace_days(transform.historical_facts(spark, data_dir))

    updated_dir = str(tmp_path / "later")
    append_rows(
        updated_dir,
        "pool_points",
        [
            unchanged,
            make_point("p", "2025-07-02", apy_base=1.0),
            make_point("p", "2025-07-04"),
        ],
    )
    append_rows(updated_dir, "pools", [pool("p")])
    append_rows(updated_dir, "target_projects", [{"slug": "alpha"}])

    assert values(load.find_stale_days(spark, updated_dir, out_dir)) == [
        (JULY[2], "stale", 1, 1),
        (JULY[3], "unsourced", 1, 0),
        (JULY[4], "unpublished", 0, 1),
    ]


def test_backfill_recovers_from_interruption_and_is_idempotent(
    spark, tables, out_dir, stop_at
):
    log_defaults = {"protocol_slug": "alpha", "loaded_at": NOW}
    data_dir = tables(
        pools=[pool("p", pool_old="bad"), pool("q", protocol_slug=None)],
        pool_points=[
            make_point(pool_id, f"2025-06-0{day}")
            for pool_id in "pq"
            for day in (1, 2, 2)
        ],
        load_log=[
            {
                "load_id": 1,
                "dataset": "facts",
                "target_date": date(2025, 6, 1),
                **log_defaults,
            },
            {
                "load_id": 2,
                "dataset": "tvl",
                "target_date": date(2025, 6, 2),
                **log_defaults,
            },
        ],
    )
    backfill = partial(
        load.backfill_missing_days,
        spark,
        data_dir,
        out_dir,
        first=date(2025, 6, 1),
        last=JULY[1],
    )
    stop_at(filesystem, "commit_document")
    with pytest.raises(InterruptedError):
        backfill()

    assert values(backfill()) == [("alpha", date(2025, 6, 2), 2, 1)]
    assert values(backfill()) == []
    assert spark.read.parquet(f"{out_dir}/model/backfilled_facts").count() == 2


def test_resume_loads_only_missing_pools_and_is_idempotent(spark, tables, out_dir):
    fetched_pools = ["stored", "missing", "other"]
    data_dir = tables(
        pools=[
            *map(pool, ["stored", "missing", "missing", "unfetched"]),
            pool("other", protocol_slug="beta"),
        ],
        pool_points=[make_point("stored", None)] * 2,
        chart_responses=[
            make_chart_response(i, pool_id, ("2025-07-01", 5))
            for i, pool_id in enumerate(fetched_pools)
        ],
    )
    expected = [("missing", True), ("stored", False), ("stored", False)]
    files_per_run = []
    for _ in range(2):
        assert (
            values(
                series.resume_series_load(spark, data_dir, out_dir), "pool_id", "is_new"
            )
            == expected
        )
        files_per_run.append(list_parquet_files(f"{out_dir}/state"))
    assert files_per_run[0] == files_per_run[1]
    assert values(
        spark.read.parquet(
            f"{out_dir}/quarantine/resume_series_load/pools_without_chart"
        )
    ) == ["unfetched"]
    assert spark.read.json(f"{out_dir}/exports/resumed_series").count() == 3


def test_resume_treats_missing_series_as_empty(spark, tmp_path, out_dir):
    append_rows(tmp_path, "pools", [pool("p")])
    append_rows(tmp_path, "target_projects", [{"slug": "alpha"}])
    append_rows(
        tmp_path, "chart_responses", [make_chart_response(1, "p", ("2025-07-01", 5))]
    )
    assert values(
        series.resume_series_load(spark, str(tmp_path), out_dir), "tvl_usd"
    ) == [5]


def test_merge_is_idempotent_and_preserves_table_on_interruption(
    spark, tables, out_dir, stop_at
):
    revised = make_point("p", "b", 2, fetched_at=NOW + timedelta(days=1))
    data_dir = tables(
        pool_points=[
            make_point("p", "a", 1),
            make_point("p", "b", 0),
            revised,
            make_point("p", "c", 3),
            make_point("p", None),
        ],
        chart_responses=[
            make_chart_response(
                1, "p", ("b", 2), ("c", 3), ("c", None), ("d", None), (None, 9)
            )
        ],
    )
    expected = [
        ("a", 1, "kept"),
        ("b", 2, "unchanged"),
        ("c", None, "updated"),
        ("d", None, "inserted"),
    ]
    assert (
        values(
            series.merge_refetched_series(spark, data_dir, out_dir),
            "ts",
            "tvl_usd",
            "action",
        )
        == expected
    )

    stop_at(filesystem, "commit_document")
    with pytest.raises(InterruptedError):
        series.merge_refetched_series(spark, data_dir, out_dir)
    state_table = Workspace.open(spark, out_dir, "test").state(
        "merged_series", series.MERGED_SERIES
    )
    assert values(state_table.read(), "ts", "tvl_usd", "action") == expected

    rerun_df = series.merge_refetched_series(spark, data_dir, out_dir)
    assert values(rerun_df, "ts", "tvl_usd") == [row[:2] for row in expected]
    assert (
        read_report(out_dir, "merge_refetched_series").items()
        >= {"unchanged": 3, "kept": 1, "updated": 0}.items()
    )

    append_rows(
        data_dir,
        "pool_points",
        [
            make_point("p", "a", 5, fetched_at=NOW + timedelta(days=2)),
            make_point("p", "e", 6),
        ],
    )
    updated_df = series.merge_refetched_series(spark, data_dir, out_dir)
    assert values(updated_df.filter("action = 'kept'"), "ts", "tvl_usd") == [
        ("a", 5),
        ("e", 6),
    ]


def test_cache_rebuilds_invalid_entry_and_serves_hits_without_reading_source(
    spark, tables, out_dir
):
    data_dir = tables(
        pool_points=[make_point("p", "2025-07-01", 1), make_point("p", "2025-07-02", 2)]
    )
    cache = series.day_cache(Workspace.open(spark, out_dir, "test"), data_dir)
    cache.put(JULY[2], read_table(spark, data_dir, "pool_points"))

    cache_miss_df = series.serve_day_slices(
        spark, data_dir, out_dir, days=[JULY[2], JULY[3], JULY[3]]
    )
    assert values(cache_miss_df, "request_no", "from_cache", "points") == [
        (1, False, 1),
        (2, False, 0),
        (3, False, 0),
    ]
    cache_hit_df = series.serve_day_slices(
        spark, f"{data_dir}/nowhere", out_dir, days=[JULY[2]]
    )
    assert values(cache_hit_df, "from_cache", "max_tvl_usd") == [(True, 2)]


def test_retention_removes_only_expired_fact_loads(spark, tables, out_dir):
    ages = [
        ("facts", timedelta(hours=72)),
        ("facts", timedelta(hours=72, microseconds=1)),
        ("tvl", timedelta(days=9)),
    ]
    log_rows = [
        {
            "load_id": load_id,
            "dataset": dataset,
            "target_date": JULY[1],
            "loaded_at": NOW - age,
        }
        for load_id, (dataset, age) in enumerate(ages)
    ]
    data_dir = tables(load_log=log_rows)
    for expected_removed in (1, 0):
        assert values(
            monitoring.load_log_retention(spark, data_dir, out_dir, as_of=NOW),
            "load_id",
        ) == [0, 2]
        assert read_report(out_dir, "load_log_retention")["removed"] == expected_removed
    assert read_table(spark, data_dir, "load_log").count() == 3
    append_rows(data_dir, "load_log", [log_rows[0] | {"load_id": 3}])
    assert values(
        monitoring.load_log_retention(spark, data_dir, out_dir, as_of=NOW), "load_id"
    ) == [0, 2, 3]


@pytest.mark.parametrize(
    ("job", "folder", "order"),
    [
        (transform.transform_latest_snapshot, "model/facts", ["day", "pool_id"]),
        (transform.daily_close_table, "model/daily_closes", ["day", "pool_id"]),
        (series.resume_series_load, "state/resumed_series", ["ts"]),
    ],
)
def test_output_is_sorted_across_files(spark, out_dir, settings, job, folder, order):
    settings(**{"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    job(spark, sample_data_dir("sf0.001"), out_dir)
    files = sorted(list_parquet_files(f"{out_dir}/{folder}"))
    keys = [
        tuple(row.values())
        for file in files
        for row in pq.read_table(file, columns=order).drop_null().to_pylist()
    ]
    assert len(files) > 1 and keys == sorted(keys)


def test_rejects_non_empty_output_directory_that_is_not_a_workspace(spark, fetched):
    files_before = list_parquet_files(fetched)
    with pytest.raises(YieldmartError, match="neither empty nor a workspace"):
        load.initial_load(spark, fetched, out_dir=fetched)
    assert list_parquet_files(fetched) == files_before


def test_missing_input_raises_error_with_dataset_name(spark, tmp_path, out_dir):
    with pytest.raises(MissingDatasetError, match="pool_snapshots"):
        transform.transform_latest_snapshot(spark, str(tmp_path), out_dir)
