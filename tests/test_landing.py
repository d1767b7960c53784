"""Test ingestion and auditing of raw responses. All malformed response bodies are synthetic."""

import json
from datetime import date

import pytest

from tests.support import (
    FETCHED_AT,
    make_chart_response,
    record,
    read_report,
    make_response,
    values,
)
from yieldmart.plans import extract, fetch_audit, protocols


def make_malformed_response(response_id, body, pool_id=None):
    return {
        "response_id": response_id,
        "pool_id": pool_id,
        "fetched_at": FETCHED_AT,
        "body": body,
    }


def history(slug, name, **chains):
    series = {
        chain: {
            "tvl": [
                {"date": seconds, "totalLiquidityUSD": tvl} for seconds, tvl in entries
            ]
        }
        for chain, entries in chains.items()
    }
    return {
        "slug": slug,
        "fetched_at": FETCHED_AT,
        "body": json.dumps({"name": name, "chainTvls": series}),
    }


def to_unix_seconds(day: date) -> int:
    return (day - date(1970, 1, 1)).days * 86_400


def test_mistyped_field_does_not_drop_record_or_page(spark, tables, out_dir):
    mistyped_record = record(
        "p",
        tvlUsd=["12.5"],
        apy={"a": 1},
        pool_old=42,
        underlyingTokens="none",
        symbol=True,
    )
    page = make_response(
        1, [7, mistyped_record, None, record(None), record("q", project="Alpha")]
    )
    data_dir = tables(
        pool_responses=[
            page,
            make_malformed_response(2, page["body"][:-1]),
            make_response(3, []),
        ]
    )

    landed_df = extract.extract_pools(spark, data_dir, out_dir)

    assert values(
        landed_df, "pool", "tvl_usd", "apy", "pool_old", "underlying_tokens", "symbol"
    ) == [
        ("p", 12.5, None, "42", None, None),
        (None, None, None, "0xAB", None, "A-B"),
    ]
    quarantined_df = spark.read.parquet(
        f"{out_dir}/quarantine/extract_pools/pool_responses"
    )
    assert values(quarantined_df, "response_id", "failure") == [
        (2, "unreadable"),
        (3, "no_data"),
    ]
    assert all("/raw/pools/2025-07-07/" in path for path in landed_df.inputFiles())


def test_extract_charts_keeps_latest_valid_response_and_quarantines_failed_pools(
    spark, tables, out_dir
):
    charts = [
        make_chart_response(1, "p", ("2025-01-01", 1)),
        make_chart_response(2, "p", ("2025-01-01", 2), ("2025-01-01", 2), (None, 3)),
        make_malformed_response(3, "<html>", "p"),
        make_response(4, [{"tvlUsd": 9}], "q", status="partial"),
    ]
    landed_df = extract.extract_charts(spark, tables(chart_responses=charts), out_dir)

    assert values(landed_df, "ts", "tvl_usd") == [
        ("2025-01-01", 2.0),
        ("2025-01-01", 2.0),
        (None, 3.0),
    ]
    failed_pools_df = spark.read.parquet(
        f"{out_dir}/quarantine/extract_charts/pools_without_chart"
    )
    assert values(failed_pools_df) == [("q", 1, "bad_status")]


def test_metadata_load_applies_defaults_and_reports_invalid_records(
    spark, tables, out_dir
):
    records = [
        record("p", poolMeta="", rewardTokens=None),
        record("p", poolMeta=" "),
        record("q", chain=None),
    ]
    data_dir = tables(pool_responses=[make_response(1, records)])
    metadata_df = extract.pool_metadata_load(
        spark, data_dir, out_dir, day=date(2025, 7, 7)
    )

    assert values(metadata_df, "pool", "pool_meta", "reward_tokens") == [
        ("p", " ", []),
        ("p", "main_pool", None),
        ("q", "main_pool", []),
    ]
    assert read_report(out_dir, "pool_metadata_load")["invalid_records"] == 3


def test_chart_validation_classifies_responses_and_quarantines_failures(
    spark, tables, out_dir
):
    charts = [
        make_malformed_response(1, "[]", "p"),
        make_malformed_response(2, "{}", "p"),
        make_response(3, {"timestamp": "2025-01-01"}, "p"),
        make_chart_response(
            4, "p", ("2025-01-01", -1), ("yesterday", -1), (None, None)
        ),
        make_response(5, [None, {"timestamp": "2025-01-01", "apy": "x"}], "p"),
        make_response(6, [None], "p"),
    ]
    validation_df = fetch_audit.validate_chart_responses(
        spark, tables(chart_responses=charts), out_dir
    )

    assert values(validation_df.drop("pool_id")) == [
        (1, "unreadable", 0, 0, 0),
        (2, "bad_status", 0, 0, 0),
        (3, "no_data", 0, 0, 0),
        (4, "bad_points", 3, 2, 2),
        (5, "ok", 1, 0, 0),
        (6, "ok", 0, 0, 0),
    ]
    quarantined_df = spark.read.parquet(
        f"{out_dir}/quarantine/validate_chart_responses/chart_responses"
    )
    assert values(quarantined_df, "response_id", "body") == [
        (row["response_id"], row["body"]) for row in charts[:4]
    ]


def test_lineage_accounts_for_every_response(spark, tables):
    pages = [
        make_response(1, [record("moved"), record("good", pool_old="0xZ")]),
        make_response(
            2,
            [
                record("moved", project="beta"),
                record("bad"),
                record("bad", pool_old="0xZ"),
                record("good"),
            ],
        ),
    ]
    points = (("2025-01-01", 1), ("n/a", 1))
    charts = [
        make_chart_response(i, pool_id, *points)
        for i, pool_id in enumerate(["good", "good", "moved", "bad", "lost"])
    ]
    data_dir = tables(
        pool_responses=pages,
        chart_responses=[*charts, make_malformed_response(5, None, "good")],
    )

    assert values(fetch_audit.load_lineage(spark, data_dir).drop("pool_id")) == [
        (0, 2, "superseded", 2, 0),
        (1, 2, "loaded", 2, 1),
        (2, 2, "not_target", 2, 0),
        (3, 2, "bad_id", 2, 0),
        (4, None, "unlisted", 2, 0),
        (5, 2, "failed", 0, 0),
    ]


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        (
            '{"A": 1, "a ": 2.5, "B": "3", "C": 0, "D": null, "E": true, "F": [1]}',
            [("A", 1.0), ("a ", 2.5)],
        ),
        ('{"A": 1, "B"', []),
        ('[{"A": 1}]', []),
    ],
)
def test_chain_breakdown_keeps_positive_numbers_from_valid_json_objects(
    spark, tables, text, expected
):
    data_dir = tables(protocols=[{"protocol_id": "1", "chain_tvls": text}])
    assert (
        values(protocols.chain_breakdown(spark, data_dir), "chain", "chain_tvl")
        == expected
    )


def test_overview_reports_missing_targets_and_largest_protocols(spark, tables, out_dir):
    protocol_rows = [
        {"protocol_id": "1", "slug": "alpha", "tvl": 1.0, "chain_tvls": '{"Main": 1}'},
        {
            "protocol_id": "2",
            "slug": "alpha",
            "tvl": 7.0,
            "chain_tvls": '{"Main": 2, "Side": 5}',
        },
        {"protocol_id": "3", "slug": "other", "tvl": 9.0, "chain_tvls": '{"Main": 9}'},
    ]
    data_dir = tables(
        protocols=protocol_rows, target_projects=[{"slug": "alpha"}, {"slug": "gone"}]
    )

    chains_df = protocols.protocol_overview(spark, data_dir, out_dir)

    assert [tuple(row) for row in chains_df.collect()] == [
        ("Side", 5, 1),
        ("Main", 3, 1),
    ]
    report = read_report(out_dir, "protocol_overview")
    assert (
        report["missing_targets"],
        [row["protocol_id"] for row in report["largest"]],
    ) == (["gone"], ["2", "1"])
    assert spark.read.json(f"{out_dir}/exports/target_protocols").count() == 2


def test_protocol_history_grains(spark, tables, out_dir):
    week_and_month_start = date(2024, 1, 1)
    entries = [
        (to_unix_seconds(week_and_month_start), None),
        (to_unix_seconds(date(2025, 7, 7)), 1),
        (None, 1),
        ("1704067200", 1),
        (1e30, 1),
    ]
    details = [
        history("a", " Ärt\tV3 x", Main=entries),
        history("b", "  ", Main=entries),
    ]

    history_df = protocols.protocol_tvl_history(
        spark, tables(protocol_details=details), out_dir
    )

    grains = ("daily", "monthly", "weekly")
    assert values(history_df) == [
        (grain, "ärt", "v3", "Main", week_and_month_start, 0) for grain in grains
    ]
    assert read_report(out_dir, "protocol_tvl_history")["quarantined"] == 1


def test_forward_fill_stays_within_each_series(spark, tables):
    start = to_unix_seconds(date(2025, 7, 4))
    main_entries = [(start + 5, 1), (start + 5, 2), (start, 9), (start + 86_400, None)]
    details = [history("a", None, Main=main_entries, Side=[(start + 2 * 86_400, 7)])]

    filled_df = protocols.protocol_tvl_forward_fill(
        spark, tables(protocol_details=details)
    )

    assert values(filled_df, "chain", "total_tvl_usd", "days_stale") == [
        ("Main", 2, 0),
        ("Main", 2, 1),
        ("Main", 2, 2),
        ("Side", 7, 0),
    ]
