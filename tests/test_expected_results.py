"""Tests that every job with an exact result matches its reference SQL on sample and edge-case tables."""

import inspect

import pytest

from tests.odd_tables import write_edge_case_tables
from tests.support import assert_same_rows, query_duckdb, sample_data_dir
from yieldmart.expected import expected_sql
from yieldmart.jobs import find_jobs
from yieldmart.plans import replays

# Jobs that require a date argument run through their replay wrappers.
JOBS = find_jobs() | dict(inspect.getmembers(replays, inspect.isfunction))
EXPECTED_SQL = expected_sql("yieldmart.plans", "yieldmart.streaming")
EXACT_JOBS = sorted(JOBS.keys() & EXPECTED_SQL.keys())
# Jobs that write to out_dir are excluded because they have their own edge-case tests.
REPORTS = [
    name
    for name in EXACT_JOBS
    if "out_dir" not in inspect.signature(JOBS[name]).parameters
]


@pytest.mark.parametrize("name", EXACT_JOBS)
def test_job_matches_reference_sql(spark, name):
    data_dir = sample_data_dir("sf0.01")
    assert_same_rows(
        JOBS[name](spark, data_dir), query_duckdb(data_dir, EXPECTED_SQL[name])
    )


@pytest.mark.parametrize(
    ("name", "open_column", "statement"),
    [
        ("weekly_dimension_update", "attrib_hash", "pool_versions_without_hash"),
        ("versioned_fact_update", "attrib_hash", "versioned_facts_without_hash"),
        ("scheduled_fact_cycle", "attrib_hash", "scheduled_facts_without_hash"),
        ("initial_pool_versions", "attrib_hash", "initial_versions_without_hash"),
        ("versioned_day_facts", "attrib_hash", "versioned_day_facts_without_hash"),
        ("publish_facts_ndjson", "line", "historical_facts"),
    ],
)
def test_job_matches_reference_sql_excluding_one_column(
    spark, name, open_column, statement
):
    data_dir = sample_data_dir("sf0.01")
    assert_same_rows(
        JOBS[name](spark, data_dir).drop(open_column),
        query_duckdb(data_dir, EXPECTED_SQL[statement]),
    )


@pytest.fixture(scope="module")
def odd_dir(tmp_path_factory):
    return write_edge_case_tables(
        sample_data_dir("sf0.01"), str(tmp_path_factory.mktemp("odd"))
    )


@pytest.mark.parametrize("name", REPORTS)
def test_report_matches_reference_sql_on_edge_case_rows(spark, odd_dir, name):
    assert_same_rows(
        JOBS[name](spark, odd_dir), query_duckdb(odd_dir, EXPECTED_SQL[name])
    )
