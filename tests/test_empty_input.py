"""Tests that every job handles empty input tables."""

import inspect
from datetime import date

import pytest

from yieldmart.jobs import find_jobs

DAY = date(2025, 7, 1)
REQUIRED_ARGS = {
    "day": DAY,
    "days": [DAY],
    "as_of": DAY,
    "first": DAY,
    "last": DAY,
    "dataset": "pools",
}
# These jobs read an upstream job's output, so empty input is covered where the two are tested together.
DEPENDENT_JOBS = {"back_up_facts", "recover_facts", "json_to_parquet"}
JOBS = {name: job for name, job in find_jobs().items() if name not in DEPENDENT_JOBS}

# These jobs summarize their input and return rows even when it is empty.
REPORTS = {
    "categorical_profile",
    "dataset_catalog",
    "dimension_summary",
    "fact_summary",
    "join_coverage",
    "null_profile",
    "quality_report",
    "schema_summary",
    "serve_day_slices",
    "validate_star_schema",
}


@pytest.mark.parametrize("name", JOBS)
def test_job_runs_on_empty_tables(spark, tables, name):
    _, _, *parameters = inspect.signature(JOBS[name]).parameters.values()
    kwargs = {
        param.name: REQUIRED_ARGS[param.name]
        for param in parameters
        if param.default is param.empty
    }
    rows = JOBS[name](spark, tables(target_projects=[]), **kwargs).collect()
    assert bool(rows) == (name in REPORTS)
