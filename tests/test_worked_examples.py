"""Edge-case tests for the reports, using small inputs and hand-computed expected results."""

import math
from datetime import UTC, date, datetime, timedelta

from pytest import approx

from tests.support import FETCHED_AT, make_point, pool, record, make_response, values
from yieldmart.plans import (
    fetch_audit,
    lookups,
    markets,
    monitoring,
    networks,
    protocols,
    validation,
    yields,
)


def june(day):
    return date(2025, 6, 1) + timedelta(days=day - 1)


def close(pool_id, day, tvl_usd=1.0, **columns):
    return make_point(pool_id, june(day).isoformat(), tvl_usd, **columns)


def test_rolling_metrics_use_inclusive_apy_bounds_and_do_not_fill_gaps(spark, tables):
    apys = {1: -100, 2: 1000, 3: 1000.5, 8: 0, 31: 200}
    points = [close("p", day, apy=apy) for day, apy in apys.items()]
    points.append(close("p", 3, apy=5, fetched_at=FETCHED_AT - timedelta(days=1)))
    assert values(
        yields.rolling_yield_metrics(spark, tables(pool_points=points)).drop("pool_id")
    ) == [
        (june(1), -100, None, None, None, -100, 1),
        (june(2), 1000, 1100, None, None, 450, 2),
        (june(8), 0, None, 100, None, 300, 3),
        (june(31), 200, None, None, 300, 400, 3),
    ]


def test_risk_return_excludes_total_loss_and_zero_tvl(spark, tables):
    points = [
        close("p", 1, 900, apy=-100),
        close("p", 2, 100, apy=1000),
        close("p", 3, 0, apy=5),
    ]
    points += [close("p", 9, 25, apy=0), close("q", 1, apy=0)]
    assert values(yields.pool_risk_return(spark, tables(pool_points=points))) == [
        ("p", 2, approx(11 ** (1 / 365)), approx(500 * math.sqrt(2)), 0.75),
        ("q", 1, 1, None, 0),
    ]


def test_reward_campaign_ends_on_missing_day_or_zero_reward(spark, tables):
    rewards = {
        1: (10, 2),
        2: (None, 4),
        4: (30, 6),
        5: (40, 0),
        6: (50, 8),
        7: (60, None),
    }
    points = [
        close("p", day, tvl, apy_reward=reward)
        for day, (tvl, reward) in rewards.items()
    ]
    assert values(yields.reward_campaigns(spark, tables(pool_points=points))) == [
        ("p", june(1), june(2), 2, 3, 10, None),
        ("p", june(4), june(4), 1, 6, 30, 30),
        ("p", june(6), june(6), 1, 8, 50, 50),
    ]


def test_anomaly_detection_requires_thirty_closes_and_nonzero_deviation(spark, tables):
    apys = {
        "p": [1] * 15 + [3] * 14 + [102],
        "short": [1] * 14 + [3] * 14 + [102],
        "flat": [1] * 29 + [102],
    }
    points = [
        close(pool_id, day, apy=apy)
        for pool_id, series in apys.items()
        for day, apy in enumerate(series, 1)
    ]
    anomalies = yields.apy_anomalies(spark, tables(pool_points=points))
    assert values(anomalies) == [("p", june(30), 102, 2, 1, approx(100 / 1.4826))]


def test_spread_forward_fills_base_rate_and_is_null_before_first_rate(spark, tables):
    rates = [{"rate_date": june(2), "rate": 3}, {"rate_date": june(4), "rate": None}]
    points = [close("p", day, apy=5) for day in (1, 2, 40)] + [close("p", 3)]
    assert values(
        yields.yield_spread_over_base_rate(
            spark, tables(pool_points=points, base_rates=rates)
        )
    ) == [
        ("p", june(1), 5, None, None, None),
        ("p", june(2), 5, june(2), 3, 2),
        ("p", june(40), 5, june(2), 3, 2),
    ]


def test_pool_with_out_of_range_apy_counts_toward_tvl_but_not_mean_apy(spark, tables):
    pools = [
        pool("a"),
        pool("a"),
        pool("b"),
        pool("c", protocol_slug="beta"),
        pool("d", chain=None),
    ]
    points = [
        close("a", 1, 10, apy=1000),
        close("b", 1, 30, apy=-100),
        close("c", 1, 60, apy=1001),
        close("d", 1, 5),
    ]
    assert values(
        markets.protocol_chain_daily(spark, tables(pools=pools, pool_points=points))
    ) == [
        (june(1), "alpha", "Main", 2, 40, 175, 0.4),
        (june(1), "beta", "Main", 1, 60, None, 0.6),
    ]


def test_monthly_rollup_uses_last_positive_tvl_per_pool(spark, tables):
    points = [close("a", 1, 9), close("a", 29, 2), close("a", 30, 0), close("b", 5, 3)]
    rollup = markets.monthly_tvl_rollup(
        spark, tables(pools=[pool("a"), pool("b", chain="Side")], pool_points=points)
    )
    assert values(rollup.filter(rollup.month == june(1)).drop("month")) == [
        ("chain", None, "Main", 1, 2),
        ("chain", None, "Side", 1, 3),
        ("protocol", "alpha", None, 2, 5),
        ("protocol_chain", "alpha", "Main", 1, 2),
        ("protocol_chain", "alpha", "Side", 1, 3),
        ("total", None, None, 2, 5),
    ]


def test_top_yields_break_ties_by_tvl_and_then_by_id(spark, tables):
    closes = {
        "a": (1e5, 5),
        "b": (1e5, 5),
        "c": (2e5, 5),
        "d": (99_999, 9),
        "e": (1e5, 1000),
        "f": (1e5, 1001),
    }
    closes |= {"g": (1e5, -100), "h": (1e5, -100)}
    points = [close(pool_id, 1, tvl, apy=apy) for pool_id, (tvl, apy) in closes.items()]
    top_yields = markets.top_yields_by_chain(
        spark, tables(pools=list(map(pool, closes)), pool_points=points)
    )
    assert values(top_yields, "position", "pool_id") == list(enumerate("ecabg", 1))


def test_tvl_changes_reconcile_and_end_at_as_of_date(spark, tables):
    tvls = {
        "grows": (10, 15),
        "shrinks": (20, 13),
        "exits": (4, 0),
        "enters": (None, 2),
    }
    points = [
        close(pool_id, day, tvl)
        for pool_id, series in tvls.items()
        for day, tvl in enumerate(series, 1)
    ]
    data_dir = tables(pools=list(map(pool, tvls)), pool_points=points)
    changes = markets.tvl_change_breakdown(spark, data_dir, as_of=june(2))
    assert values(changes) == [
        ("alpha", june(1), 34, 34, 0, 0, 0),
        ("alpha", june(2), 30, 2, 4, 5, 7),
    ]


def test_cohort_retention_counts_reactivated_pools(spark, tables):
    points = [
        make_point("a", "2024-12-31"),
        make_point("a", "2025-02-01"),
        make_point("a", "2025-02-02"),
        make_point("b", "2024-12-01"),
    ]
    points += [make_point("b", "2024-11-01", 0), make_point("b", "2025-01-01", -1)]
    assert values(markets.pool_cohort_retention(spark, tables(pool_points=points))) == [
        (date(2024, 12, 1), 0, 2, 2, 1),
        (date(2024, 12, 1), 2, 1, 2, 0.5),
    ]


def test_exposure_splits_positive_tvl_among_distinct_tokens(spark, tables):
    pools = [
        pool(
            "p",
            tvl_usd=10,
            underlying_tokens=["A", "a", None, "b"],
            reward_tokens=["r", "B"],
        )
    ] * 2
    pools.append(pool("q", protocol_slug=None, tvl_usd=-4, underlying_tokens=["a"]))
    assert values(networks.token_exposure(spark, tables(pools=pools))) == [
        ("Main", "a", 2, 0, 1, 5),
        ("Main", "b", 1, 1, 1, 5),
        ("Main", "r", 0, 1, 0, 0),
    ]


def test_gap_is_open_when_it_reaches_as_of_date(spark, tables):
    points = [
        close("p", 1),
        close("p", 3, None),
        close("p", 9),
        close("whole", 4),
        close("whole", 5),
    ]
    assert values(
        monitoring.series_gaps(spark, tables(pool_points=points), as_of=june(5))
    ) == [
        ("p", june(2), june(2), 1, False),
        ("p", june(4), june(5), 2, True),
    ]


def test_dashboard_groups_by_utc_date_and_combines_unknown_protocols(spark, tables):
    overrides = {"fetched_at": datetime(2025, 6, 2, 0, 30, tzinfo=UTC)}
    points = [close("p", 1, None, apy=1000, **overrides)] * 2 + [
        make_point("p", "soon", -1, apy=-100.5, **overrides)
    ]
    points += [
        close("unlisted", 1, **overrides),
        make_point("nameless", None, **overrides),
    ]
    data_dir = tables(
        pools=[pool("p"), pool("nameless", protocol_slug=None)], pool_points=points
    )
    assert values(monitoring.quality_dashboard(spark, data_dir)) == [
        (june(2), "alpha", 3, 1, 0, 1, 2, 1, 1, 1),
        (june(2), None, 2, 2, 1, 1, 0, 0, 0, 0),
    ]


def test_reconciliation_matches_chains_case_insensitively(spark, tables):
    payloads = ['{"MAIN": 5, "Side": 2, "Far": 0}', '{"main ": 3}', '{"Main": 1']
    protocol_rows = [
        {"protocol_id": str(i), "slug": "alpha", "chain_tvls": text}
        for i, text in enumerate(payloads)
    ]
    pools = [pool("p", chain=" Main", tvl_usd=4)] * 2 + [
        pool("q", chain="Far", tvl_usd=1),
        pool("r", tvl_usd=0),
    ]
    assert values(
        protocols.protocol_tvl_reconciliation(
            spark, tables(protocols=protocol_rows, pools=pools)
        )
    ) == [
        ("alpha", "far", 1, 1, None, None),
        ("alpha", "main", 1, 4, 8, 0.5),
        ("alpha", "side", 0, None, 2, None),
    ]


def test_protocol_validation_accepts_empty_strings_and_rejects_nulls(spark, tables):
    protocol_rows = [
        {"protocol_id": "1", "name": "", "address": "", "symbol": "", "slug": ""}
    ]
    protocol_rows.append(
        {"protocol_id": "2", "address": "x", "tvl": -0.5, "chains": ["Main"]}
    )
    assert values(
        validation.validate_protocol_rows(spark, tables(protocols=protocol_rows))
    ) == [
        ("1", [], [], True),
        (
            "2",
            ["Main"],
            ["missing_name", "missing_symbol", "missing_slug", "negative_tvl"],
            False,
        ),
    ]


def test_type_drift_counts_unparseable_numeric_values(spark, tables):
    records = [
        record("p", apy=apy) for apy in (None, 1, "2e1", "", ["3"], [], True)
    ] + [record("p")]
    drift = fetch_audit.listing_type_drift(
        spark, tables(pool_responses=[make_response(1, records)])
    )
    assert values(drift.filter("field = 'apy'").drop("field")) == [
        ("absent", 1, 0),
        ("array", 2, 1),
        ("null", 1, 0),
        ("number", 1, 0),
        ("other", 1, 1),
        ("string", 2, 1),
    ]


def test_history_matches_exact_legacy_id_and_numbers_duplicate_rows(spark, tables):
    pools = [pool("a"), pool("a"), pool("b"), pool("c", pool_old="0xab")]
    points = [
        make_point("a", None),
        close("b", 1),
        close("a", 1),
        close("a", 1),
        close("c", 1),
    ]
    history = lookups.pool_history(
        spark, tables(pools=pools, pool_points=points), legacy_id="0xAB"
    )
    expected = [
        (1, "a", "2025-06-01"),
        (2, "a", "2025-06-01"),
        (3, "b", "2025-06-01"),
        (4, "a", None),
    ]
    assert values(history, "position", "pool_id", "ts") == expected
