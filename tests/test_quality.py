"""Test data quality rules, validation results, profiling and monitoring with invalid and edge-case rows."""

import random
import statistics
from datetime import UTC, date, datetime, timedelta

import pytest

from tests.support import make_point, pool, read_report, sample_data_dir, values
from yieldmart.errors import DataQualityError, MissingDatasetError, SchemaMismatchError
from yieldmart.operators import profiling
from yieldmart.operators.medians import exact_medians
from yieldmart.plans import monitoring, profiles, transform, validation
from yieldmart.schemas import DOUBLE, STRING, build_schema
from yieldmart.sources import conform
from yieldmart.sources.tables import read_table

MONDAY = date(2025, 6, 2)


def test_pool_rows_are_split_into_valid_and_quarantined(spark, tables, out_dir):
    rows = [
        pool("fine", symbol="", underlying_tokens=["a", None]),
        *[pool("worst", chain=None, ts="2025-06-31", apy_reward=-1.0)] * 2,
        pool("timeless", ts=None),
    ]
    data_dir = tables(pool_snapshots=[row | {"snapshot_date": MONDAY} for row in rows])
    validation_df = validation.validate_pool_rows(spark, data_dir, out_dir)

    all_rules = ["missing_field", "bad_timestamp", "negative_measure", "duplicate_pool"]
    expected = [
        ("fine", []),
        ("timeless", ["missing_field"]),
        ("worst", all_rules),
        ("worst", all_rules),
    ]
    assert values(validation_df, "pool", "failed_rules") == expected
    valid_df = spark.read.parquet(f"{out_dir}/raw/valid_pool_snapshots")
    assert values(valid_df, "underlying_tokens", "reward_tokens") == [(["a"], [])]
    assert (
        read_report(out_dir, "validate_pool_rows").items()
        >= {"valid": 1, "quarantined": 3}.items()
    )


def test_warnings_do_not_invalidate_star_schema(spark, tables, out_dir):
    data_dir = tables(
        pools=[pool("p")] * 2,
        pool_points=[make_point("p", "2025-01-01", -1, apy=1e6)] * 2,
    )
    validation_df = validation.validate_star_schema(
        spark, data_dir, out_dir, enforce=True
    )
    assert set(
        values(validation_df.filter("violations > 0"), "severity", "is_valid")
    ) == {("warning", True)}


def test_enforced_validation_writes_report_before_raising(spark, tables, out_dir):
    data_dir = tables(
        pools=[pool("p")], pool_points=[make_point("orphan", "2025-01-01")]
    )
    with pytest.raises(DataQualityError):
        validation.validate_star_schema(spark, data_dir, out_dir, enforce=True)
    facts_report = read_report(out_dir, "validate_star_schema")["facts"]
    assert facts_report["schema"] == {"matches": True}
    assert facts_report["columns"]["address"] == {"type": "binary", "nulls": 1}


def test_schema_drift_is_reported_and_all_rules_still_run(
    spark, tables, tmp_path, out_dir
):
    data_dir = tables(pools=[pool("p")], pool_points=[make_point("p", "2025-01-01")])
    drifted_dir = f"{tmp_path}/drifted"
    for table_name in ("pools", "pool_points"):
        df = read_table(spark, data_dir, table_name)
        df.withColumn("tvl_usd", df.tvl_usd.cast("bigint")).write.parquet(
            f"{drifted_dir}/{table_name}.parquet"
        )

    assert validation.validate_star_schema(spark, drifted_dir, out_dir).count() == 16
    report = read_report(out_dir, "validate_star_schema")
    assert all(
        "tvl_usd:bigint" in report[table]["schema"]["actual"]
        for table in ("dimension", "facts")
    )
    assert values(
        read_table(spark, drifted_dir, "pool_points", check=True), "tvl_usd"
    ) == [1.0]


def test_reports_include_null_counts_duplicate_pools_and_match_rate(
    spark, tables, out_dir
):
    data_dir = tables(
        pools=[pool("p")] * 3,
        pool_points=[make_point("p", None), *[make_point("orphan", "")] * 3],
    )

    validation.quality_report(spark, data_dir, out_dir)
    assert read_report(out_dir, "quality_report")["pool_points"]["ts"] == {
        "type": "string",
        "nulls": 1,
    }
    assert values(spark.read.parquet(f"{out_dir}/reports/repeated_pools")) == [("p", 3)]

    assert transform.enrich_series(spark, data_dir, out_dir).count() == 4
    assert (
        read_report(out_dir, "enrich_series").items()
        >= {"rows": 4, "match_pct": 25, "pools": 2}.items()
    )


def test_medians_are_exact_for_any_distribution(spark):
    rng = random.Random(2)
    groups = {
        "single": [3.5],
        "split": [-1e300, 1e300],
        "tied": [0.0] * 500 + [-0.0, 1.0, -1.0],
        "adjacent": [1 + step * 2**-52 for step in range(200)],
        "tiny": [10.0**-power for power in range(1, 40)],
        "wide": [rng.choice([-1, 1]) * rng.lognormvariate(0, 9) for _ in range(2_001)],
    }
    pairs = [(key, value) for key, samples in groups.items() for value in samples]
    df = spark.createDataFrame(pairs, "key string, value double")
    assert dict(values(exact_medians(df, "key"))) == {
        key: statistics.median(samples) for key, samples in groups.items()
    }


def test_profiling_supports_arbitrary_schemas(spark):
    schema = "`a.b` string, empty string, tags array<string>, size int, labels map<string,int>"
    rows = [
        ("b", None, [None], 1, {"x": 1, "y": 2}),
        ("B", None, None, None, {"y": 2, "x": 1}),
    ]
    df = spark.createDataFrame([*rows, (None, None, [], 4, None)], schema)
    summary = {
        (name, stat): value
        for name, stat, value in values(profiling.schema_summary(df))
    }
    assert (
        summary.items()
        >= {
            ("a.b", "unique"): 3,
            ("tags", "avg_count"): 0.5,
            ("labels", "unique"): 2,
        }.items()
    )
    assert values(profiling.categorical_profile(df)) == [
        ("a.b", 2, ["B", "b"]),
        ("empty", 0, []),
    ]
    assert values(profiling.categorical_profile(df, list_up_to=1))[0] == (
        "a.b",
        2,
        None,
    )
    assert values(profiling.numeric_profile(df), "column_name", "median") == [
        ("size", 2.5)
    ]
    assert values(profiling.numeric_profile(df.select("tags"))) == []
    assert values(profiling.copies(df.select("labels")), "copies") == [1, 2]


def test_conform_casts_drifted_types_unless_lossy(spark):
    drifted_df = spark.createDataFrame(
        [([1], "2.5", 7), ([], "n/a", None)], "tvl array<int>, apy string, legacy long"
    )
    schema = build_schema(legacy=STRING, tvl=DOUBLE, apy=DOUBLE)
    assert values(conform.cast_to_schema(drifted_df, schema)) == [
        ("7", 1.0, 2.5),
        (None, None, None),
    ]
    assert conform.count_cast_losses(drifted_df, schema) == {"tvl": 1, "apy": 1}
    assert values(
        conform.conform_to_schema(drifted_df.filter("legacy = 7"), schema, "drifted")
    ) == [("7", 1.0, 2.5)]
    for incompatible_df in (drifted_df, drifted_df.drop("apy")):
        with pytest.raises(SchemaMismatchError):
            conform.conform_to_schema(incompatible_df, schema, "drifted")


def test_catalog_detects_series_dataset_and_reports_schema_mismatches(spark, out_dir):
    data_dir = sample_data_dir("sf0.001")
    catalog_df = profiles.dataset_catalog(spark, data_dir, out_dir)

    series_columns = catalog_df.filter("is_series").orderBy("position").collect()
    assert [row.warehouse_type for row in series_columns] == ["varchar"] * 2 + [
        "double"
    ] * 4 + ["timestamp"]
    assert {(row.dataset, row.row_count) for row in series_columns} == {
        ("pool_points", spark.read.parquet(f"{data_dir}/pool_points.parquet").count())
    }
    assert catalog_df.filter("size_bytes <= 0").isEmpty()
    assert read_report(out_dir, "dataset_catalog")["series_schema"]["pools"].keys() == {
        "matches",
        "expected",
        "actual",
    }
    with pytest.raises(MissingDatasetError):
        profiles.dataset_catalog(spark, data_dir, out_dir, datasets=["absent"])


def test_load_exactly_24_hours_old_is_stale(spark, tables):
    now = datetime(2025, 3, 9, 12, tzinfo=UTC)
    log_rows = [
        {
            "load_id": hours,
            "dataset": "tvl",
            "protocol_slug": "alpha",
            "loaded_at": now - timedelta(hours=hours),
        }
        for hours in (24, -1)
    ]
    freshness_df = monitoring.freshness_check(
        spark, tables(load_log=log_rows), as_of=now
    )
    assert values(freshness_df, "dataset", "age_hours", "is_fresh") == [
        ("pools", None, False),
        ("tvl", 24, False),
    ]


def test_update_to_null_counts_as_revision(spark, tables):
    first_fetch = datetime(2025, 6, 3, 23, 59, tzinfo=UTC)
    second_fetch = datetime(2025, 6, 4, tzinfo=UTC)
    points = [
        make_point("revised", "2025-06-02", 1, fetched_at=first_fetch),
        make_point("revised", "2025-06-02", None, fetched_at=second_fetch),
        *[make_point("late", "2025-06-02", None, fetched_at=second_fetch)] * 2,
    ]
    assert values(
        monitoring.late_arrival_report(spark, tables(pool_points=points))
    ) == [(MONDAY, 2, 1, 1, 1, 2)]
