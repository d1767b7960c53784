"""Data quality checks for individual rows, daily facts and the star schema as a whole."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    bool_or,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    inline,
    struct,
    when,
)

from yieldmart.functions.columns import record
from yieldmart.functions.times import is_well_formed
from yieldmart.functions.values import (
    any_of,
    is_blank,
    is_plausible_apy,
    array_or_empty,
    total,
    without_nulls,
)
from yieldmart.operators.joins import join_lookup
from yieldmart.operators.profiling import copies, aggregate_to_rows
from yieldmart.schemas import MEASURES, TOKEN_LIST_COLUMNS

# A daily fact count outside this range triggers a warning but does not block publishing.
MIN_DAILY_FACTS = 100
MAX_DAILY_FACTS = 10_000

# A nonzero count for any of these rules blocks the day from being published.
QUALITY_GATE_RULES = ("null_keys", "null_addresses", "null_tvls", "duplicate_rows")


def has_negative_measure() -> Column:
    return any_of(col(measure) < 0 for measure in MEASURES)


def apply_rules(df: DataFrame, failure_conditions: Mapping[str, Column]) -> DataFrame:
    """Add ``failed_rules`` (the violated rule names, in the order given) and an ``is_valid`` flag."""
    failed_rules = array_compact(
        array(
            *[when(condition, rule) for rule, condition in failure_conditions.items()]
        )
    )
    return df.withColumns(
        {"failed_rules": failed_rules, "is_valid": ~any_of(failure_conditions.values())}
    )


def _with_duplicate_flag(df: DataFrame, keys: list[str]) -> DataFrame:
    duplicate_flags = df.groupBy(*keys).agg((count("*") > 1).alias("_is_repeated"))
    return join_lookup(df, duplicate_flags.filter("_is_repeated"), keys, "left")


def check_listing(listing: DataFrame, keys: list[str]) -> DataFrame:
    """Validate listing rows, including uniqueness on ``keys``, and remove nulls from their token lists."""
    failure_conditions = {
        "missing_field": any_of(
            col(name).isNull() for name in ("protocol_slug", "chain", "symbol", "ts")
        ),
        "bad_timestamp": col("ts").isNotNull() & ~is_well_formed("ts"),
        "negative_measure": has_negative_measure(),
        "duplicate_pool": col("_is_repeated"),
    }
    validated = apply_rules(_with_duplicate_flag(listing, keys), failure_conditions)
    cleaned = validated.withColumns(
        {name: without_nulls(name) for name in TOKEN_LIST_COLUMNS}
    )
    return cleaned.select(*listing.columns, "failed_rules", "is_valid")


def check_metadata(metadata: DataFrame) -> DataFrame:
    """Check pool metadata rows for missing fields and duplicate pools."""
    failure_conditions = {
        "missing_field": any_of(
            col(name).isNull() for name in ("pool", "protocol_slug", "chain", "symbol")
        ),
        "duplicate_pool": col("_is_repeated"),
    }
    validated = apply_rules(
        _with_duplicate_flag(metadata, ["pool"]), failure_conditions
    )
    return validated.select(*metadata.columns, "failed_rules", "is_valid")


def check_protocols(protocols: DataFrame) -> DataFrame:
    """Validate protocol rows and replace null ``chains`` with an empty array."""
    failure_conditions = {
        f"missing_{name}": col(name).isNull()
        for name in ("name", "address", "symbol", "slug")
    }
    failure_conditions["negative_tvl"] = col("tvl") < 0
    return apply_rules(
        protocols.withColumn("chains", array_or_empty("chains")), failure_conditions
    )


def evaluate_daily_quality_gate(facts: DataFrame) -> DataFrame:
    """Count quality violations per day and flag whether the day is ``accepted`` for publishing.

    Facts for the same pool and day with different measures count in ``duplicate_keys`` but do not fail the gate.
    """
    per_pool = (
        copies(
            facts.select(
                "day",
                "pool_id",
                col("address").isNull().alias("lacks_address"),
                *MEASURES,
            )
        )
        .groupBy("day", "pool_id")
        .agg(
            F.sum("copies").alias("rows"),
            count("*").alias("distinct_rows"),
            total("copies", where=col("lacks_address")).alias("null_addresses"),
            total("copies", where=col("tvl_usd").isNull()).alias("null_tvls"),
        )
    )
    row_count = F.sum("rows")
    per_day = per_pool.groupBy("day").agg(
        row_count.alias("fact_rows"),
        total("rows", where=col("day").isNull() | col("pool_id").isNull()).alias(
            "null_keys"
        ),
        F.sum("null_addresses").alias("null_addresses"),
        F.sum("null_tvls").alias("null_tvls"),
        (row_count - F.sum("distinct_rows")).alias("duplicate_rows"),
        (row_count - count("*")).alias("duplicate_keys"),
        when(row_count < MIN_DAILY_FACTS, "low")
        .when(row_count > MAX_DAILY_FACTS, "high")
        .alias("size_warning"),
    )
    return per_day.withColumn(
        "accepted", ~any_of(col(rule) > 0 for rule in QUALITY_GATE_RULES)
    )


def count_rule_violations(
    df: DataFrame, dataset: str, **rules_by_severity: Mapping[str, Column]
) -> DataFrame:
    """Count ``violations``, one row per rule. Each keyword is a severity that maps rule names to aggregates."""
    agg_structs = [
        record(dataset=dataset, rule=rule, severity=severity, violations=violations)
        for severity, rules in rules_by_severity.items()
        for rule, violations in rules.items()
    ]
    return aggregate_to_rows(df, agg_structs)


def _null_rules(*columns: str) -> dict[str, Column]:
    return {f"null_{name}": count_if(col(name).isNull()) for name in columns}


def _duplicate_row_count(*keys: str) -> Column:
    return count("*") - count_distinct(struct(*keys))


def count_star_schema_violations(listing: DataFrame, facts: DataFrame) -> DataFrame:
    """Check required fields, key uniqueness, business rules and referential integrity, one row per rule.

    ``is_valid`` is the overall result: true when no rule of severity ``error`` is violated and every
    fact's pool exists in the listing.
    """
    blank_rules = {
        f"blank_{name}": count_if(is_blank(name)) for name in ("protocol_slug", "chain")
    }
    listing_results = count_rule_violations(
        listing,
        "dimension",
        error={
            **_null_rules("pool", "protocol_slug", "chain", "symbol"),
            **blank_rules,
        },
        warning={"duplicate_key": _duplicate_row_count("pool")},
    )
    fact_results = count_rule_violations(
        facts,
        "facts",
        error=_null_rules("day", "address", "protocol_slug", "chain", "symbol"),
        warning={
            "duplicate_key": _duplicate_row_count("day", "address"),
            "negative_tvl": count_if(col("tvl_usd") < 0),
            "extreme_apy": count_if(~is_plausible_apy("apy")),
        },
    )
    orphan_pools = (
        facts.select("pool_id").distinct().subtract(listing.select("pool").distinct())
    )
    results = listing_results.union(fact_results).union(
        count_rule_violations(
            orphan_pools, "facts", warning={"orphan_pools": count("*")}
        )
    )
    is_fatal = (col("violations") > 0) & (
        (col("severity") == "error") | (col("rule") == "orphan_pools")
    )
    summary = results.agg(
        collect_list(struct("*")).alias("rules"), (~bool_or(is_fatal)).alias("is_valid")
    )
    return summary.select(inline("rules"), "is_valid")
