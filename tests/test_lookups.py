"""Test lookups, ad hoc SQL queries and the CLI."""

from datetime import date

import pytest

from tests.support import make_point, pool, read_report, values
from yieldmart import cli
from yieldmart.errors import UnknownKeyError
from yieldmart.operators.joins import filter_by_projects
from yieldmart.plans import lookups, sql_queries


@pytest.fixture
def data_dir(tables):
    timestamps = [
        "2025-03-01",
        "2025-04-oops",
        "2025-06-01",
        "2025-06-01T00:00:00Z",
        None,
    ]
    return tables(
        pools=[
            pool("a", tvl_usd=-1.0),
            *[pool("b", tvl_usd=5.0)] * 2,
            pool("c", protocol_slug="it's"),
        ],
        pool_points=[make_point("a", ts) for ts in timestamps],
        protocols=[{"protocol_id": "1", "slug": "alpha"}],
    )


def test_lookup_returns_row_or_raises_for_unknown_key(spark, data_dir):
    assert lookups.find_pool(spark, data_dir, "b").tvl_usd == 5
    assert lookups.find_protocol(spark, data_dir, "alpha").protocol_id == "1"
    with pytest.raises(UnknownKeyError, match="'z'"):
        lookups.find_pool(spark, data_dir, "z")


def test_null_tvl_sorts_first_in_both_directions(spark, data_dir):
    assert [row.pool for row in lookups.pools_by_tvl(spark, data_dir).collect()] == [
        "c",
        "b",
        "a",
    ]
    assert [
        row.pool
        for row in lookups.pools_by_tvl(spark, data_dir, ascending=True).collect()
    ] == ["c", "a", "b"]


def test_series_is_sorted_by_timestamp(spark, data_dir):
    timestamps = [
        row.ts
        for row in lookups.series_in_time_order(
            spark, data_dir, descending=True
        ).collect()
    ]
    assert timestamps == [
        None,
        "2025-06-01T00:00:00Z",
        "2025-06-01",
        "2025-04-oops",
        "2025-03-01",
    ]


def test_date_range_uses_string_comparison(spark, data_dir):
    assert values(
        lookups.series_date_range(spark, data_dir, descending=True), "position", "ts"
    ) == [
        (1, "2025-06-01"),
        (2, "2025-04-oops"),
        (3, "2025-03-01"),
    ]


def test_sql_binds_parameters_and_preserves_temp_views(spark, data_dir):
    spark.range(3).createOrReplaceTempView("pools")
    preview_df = sql_queries.sql_query_preview(
        spark,
        data_dir,
        sql="SELECT pool FROM pools WHERE protocol_slug <> :slug ORDER BY pool DESC",
        parameters={"slug": "it's' OR '1' = '1"},
        steps={
            "pools": [
                lambda df: df.distinct(),
                lambda df: filter_by_projects(df, {"alpha"}),
            ]
        },
    )
    assert values(preview_df) == [(1, "b"), (2, "a")]
    assert spark.table("pools").count() == 3
    assert not spark.catalog.tableExists("tvl_data")


@pytest.mark.parametrize(
    "ending", [";\n", " -- the largest first", "; -- the largest first"]
)
def test_sql_supports_ctes_braces_and_trailing_comments(spark, data_dir, ending):
    sql = (
        "WITH ids AS (SELECT DISTINCT pool FROM pools) SELECT pool || '{x}' FROM ids ORDER BY pool DESC"
        + ending
    )
    assert values(sql_queries.sql_query_preview(spark, data_dir, sql=sql, rows=2)) == [
        (1, "c{x}"),
        (2, "b{x}"),
    ]


@pytest.mark.parametrize(
    ("sql", "row_count", "column_count"),
    [
        ("SELECT * FROM tvl_data JOIN pools ON pool = pool_id", 5, 19),
        ("SELECT round(avg(tvl_usd)*1.5) FROM pools", 1, 1),
        ("DESCRIBE pools", 12, 3),
        ("EXPLAIN SELECT * FROM pools", 1, 1),
    ],
)
def test_sql_results_can_be_previewed_and_saved(
    spark, data_dir, out_dir, tmp_path, sql, row_count, column_count
):
    assert (
        len(sql_queries.sql_query_preview(spark, data_dir, out_dir, sql=sql).collect())
        == row_count
    )
    assert len(read_report(out_dir, "sql_query_preview")["columns"]) == column_count
    sql_queries.sql_query_result(spark, data_dir, sql=sql).write.parquet(
        f"{tmp_path}/result"
    )
    assert spark.read.parquet(f"{tmp_path}/result").toArrow().shape == (
        row_count,
        column_count,
    )


def test_preview_handles_position_column_name_collision(spark, data_dir, out_dir):
    preview_df = sql_queries.sql_query_preview(
        spark, data_dir, out_dir, sql="SELECT 7 AS position"
    )
    assert preview_df.first().asDict() == {"position": 1, "position_": 7}
    (column,) = read_report(out_dir, "sql_query_preview")["columns"]
    assert (column["name"], column["type"], column["summary"]["max"]) == (
        "position",
        "int",
        "7",
    )


@pytest.mark.parametrize(
    "job",
    ["daily_update", "upsert_day", "refresh_recent_days", "backfill_missing_days"],
)
def test_incremental_jobs_require_date_arguments(job):
    with pytest.raises(SystemExit):
        cli.build_parser().parse_args([job, "--data-dir", "in"])


def test_cli_options_match_job_parameters():
    parse_args = cli.build_parser().parse_args
    args = parse_args(
        [
            "daily_update",
            "--data-dir",
            "in",
            "--days",
            "2025-07-01",
            "2025-07-02",
            "--dry-run",
        ]
    )
    assert (args.days, args.dry_run) == ([date(2025, 7, 1), date(2025, 7, 2)], True)
    assert parse_args(
        ["sql_query_preview", "--data-dir", "in", "--parameters", "a=b=c"]
    ).parameters == {"a": "b=c"}
    assert "tvl_forecast" in cli.build_parser().format_help()


def test_cli_runs_job_and_returns_nonzero_on_failure(
    spark, data_dir, out_dir, monkeypatch
):
    monkeypatch.setattr(cli, "build_session", lambda: spark)
    assert (
        cli.main(
            [
                "slug_search",
                "--data-dir",
                data_dir,
                "--pattern",
                "^al",
                "--save-result",
                out_dir,
            ]
        )
        == 0
    )
    assert values(spark.read.parquet(out_dir)) == [("alpha", 2)]
    assert cli.main(["slug_search", "--data-dir", f"{data_dir}/nowhere"]) == 1
