"""Validation: data quality checks on responses, rows, days and the star schema, with quarantine for failures."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bool_and, col, lit

from yieldmart.errors import DataQualityError
from yieldmart.jobs import job
from yieldmart.operators import integrity, quality
from yieldmart.operators.facts import get_pools_with_address
from yieldmart.operators.identity import audit_legacy_ids
from yieldmart.operators.joins import join_lookup, count_rows_by_key, union_by_name
from yieldmart.operators.profiling import figures, null_counts, find_duplicate_keys
from yieldmart.operators.series import filter_dated_points, with_day
from yieldmart.plans.transform import historical_facts
from yieldmart.schemas import (
    FACTS,
    LISTING,
    TOKEN_LIST_COLUMNS,
    column_types,
    compare_schemas,
)
from yieldmart.session import run_concurrently
from yieldmart.sinks.files import observe_metrics
from yieldmart.sinks.workspace import Workspace
from yieldmart.sources.tables import (
    read_parquet,
    read_series_and_listing,
    read_table,
    table_path,
)


def _write_valid_and_quarantined(
    workspace: Workspace, name: str, checked_df: DataFrame
) -> None:
    valid_df, observation = observe_metrics(
        checked_df.filter("is_valid").drop("failed_rules", "is_valid")
    )
    _, quarantined_count = run_concurrently(
        workspace.spark,
        lambda: workspace.save(f"raw/valid_{name}", valid_df),
        lambda: workspace.quarantine(
            name, checked_df.filter(~col("is_valid")).drop("is_valid")
        ),
    )
    workspace.report(valid=observation.get["rows"], quarantined=quarantined_count)


def _build_column_report(df: DataFrame) -> dict:
    nulls_by_column = figures(df, nulls=null_counts(df.columns))["nulls"]
    return {
        name: {"type": data_type, "nulls": nulls_by_column[name]}
        for name, data_type in column_types(df.schema)
    }


@job
def validate_pool_rows(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Validate all pool snapshot rows, save the valid ones with cleaned token lists and quarantine the rest."""
    checked_df = quality.check_listing(
        read_table(spark, data_dir, "pool_snapshots"), ["snapshot_date", "pool"]
    )
    _write_valid_and_quarantined(
        Workspace.open(spark, out_dir, "validate_pool_rows"),
        "pool_snapshots",
        checked_df,
    )
    return checked_df.select(
        "snapshot_date", "pool", *TOKEN_LIST_COLUMNS, "failed_rules", "is_valid"
    )


@job
def validate_protocol_rows(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Validate all protocol records, save the valid ones and quarantine the rest."""
    checked_df = quality.check_protocols(read_table(spark, data_dir, "protocols"))
    _write_valid_and_quarantined(
        Workspace.open(spark, out_dir, "validate_protocol_rows"),
        "protocols",
        checked_df,
    )
    return checked_df.select("protocol_id", "chains", "failed_rules", "is_valid")


@job
def validate_star_schema(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    enforce: bool = False,
) -> DataFrame:
    """Count the violations of each dimension and fact rule, and report an overall pass/fail result.

    Points are not filtered first, so the rules also cover undated points, orphans and invalid IDs. With
    ``enforce``, a failed validation raises ``DataQualityError`` after all reports are written.
    """
    workspace = Workspace.open(spark, out_dir, "validate_star_schema")
    listing = read_parquet(spark, table_path(data_dir, "pools"))
    points = with_day(read_parquet(spark, table_path(data_dir, "pool_points")))
    facts = join_lookup(
        points, get_pools_with_address(listing), "pool_id", "left"
    ).select(*FACTS.names)
    rule_results, observation = observe_metrics(
        quality.count_star_schema_violations(listing, facts),
        is_valid=bool_and("is_valid"),
    )
    saved_results, dimension_profile, facts_profile = run_concurrently(
        spark,
        lambda: workspace.save("reports/star_schema_rules", rule_results),
        lambda: _build_column_report(listing),
        lambda: _build_column_report(facts),
    )
    workspace.report(
        is_valid=observation.get["is_valid"],
        dimension={
            "schema": compare_schemas(listing.schema, LISTING),
            "columns": dimension_profile,
        },
        facts={
            "schema": compare_schemas(facts.schema, FACTS),
            "columns": facts_profile,
        },
    )
    if enforce and not observation.get["is_valid"]:
        raise DataQualityError(
            f"The star schema is not valid; see {workspace.path('reports/star_schema_rules')}"
        )
    return saved_results


@job
def quality_report(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compute quality metrics for the time series and listing: sizes, duplicates, orphans and implausible values.

    The job report includes each column's type and null count. Duplicate pools are saved to a separate report.
    """
    workspace = Workspace.open(spark, out_dir, "quality_report")
    points, listing = read_series_and_listing(spark, data_dir)
    duplicate_pools = count_rows_by_key(listing, "pool", "row_count").filter(
        col("row_count") > 1
    )
    metrics, points_profile, listing_profile, _ = run_concurrently(
        spark,
        lambda: workspace.save(
            "reports/health_metrics", integrity.health_metrics(points, listing)
        ),
        lambda: _build_column_report(points),
        lambda: _build_column_report(listing),
        lambda: workspace.save("reports/repeated_pools", duplicate_pools),
    )
    workspace.report(pool_points=points_profile, pools=listing_profile)
    return metrics


@job
def daily_gate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the daily quality gate over the full history to show which days would be rejected and why."""
    return quality.evaluate_daily_quality_gate(historical_facts(spark, data_dir)).drop(
        "null_keys"
    )


@job
def duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate primary keys in the listings and time series, with the distinct row count for each key."""
    key_renames = {"pool": "pool_id", "snapshot_date": "day"}
    datasets = {
        "pools": read_table(spark, data_dir, "pools").withColumn(
            "day", lit(None).cast("date")
        ),
        "pool_snapshots": read_table(spark, data_dir, "pool_snapshots"),
        "pool_points": filter_dated_points(
            read_table(spark, data_dir, "pool_points")
        ).drop("fetched_at"),
    }
    return union_by_name(
        find_duplicate_keys(
            df.withColumnsRenamed(key_renames), ["pool_id", "day"]
        ).select(lit(name).alias("dataset"), "*")
        for name, df in datasets.items()
    )


@job
def join_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the join coverage between the time series and the listing, by rows and by distinct pools."""
    return integrity.compute_join_coverage(*read_series_and_listing(spark, data_dir))


@job
def pool_join_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each pool's point count and date range, flagging pools that are missing from the listing."""
    return integrity.count_points_per_pool(*read_series_and_listing(spark, data_dir))


@job
def orphan_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return points with no matching pool in the listing, which an inner join would silently drop."""
    return integrity.find_orphan_points(*read_series_and_listing(spark, data_dir))


@job
def legacy_id_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean each legacy ID, flag whether it contains an address, and count the pools sharing that address."""
    return audit_legacy_ids(read_table(spark, data_dir, "pools"))
