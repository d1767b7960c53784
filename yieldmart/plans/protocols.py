"""Protocol reports: TVL by chain, TVL history and reconciliation against pool TVL."""

from __future__ import annotations

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc, lit

from yieldmart.jobs import job
from yieldmart.operators import protocol_metrics
from yieldmart.operators.joins import filter_by_projects, union_by_name
from yieldmart.plans import defaults
from yieldmart.session import persisted, run_concurrently
from yieldmart.sinks.files import save_csv, save_json
from yieldmart.sinks.workspace import Workspace
from yieldmart.sources.protocols import (
    explode_chain_tvls,
    decode_histories,
    flatten_protocols,
    explode_history_entries,
)
from yieldmart.sources.tables import read_table

TOP_N = 10


@job
def top_protocols(
    spark: SparkSession, data_dir: str, *, count: int = TOP_N
) -> DataFrame:
    """Return the top ``count`` protocols by TVL."""
    return protocol_metrics.largest(read_table(spark, data_dir, "protocols"), count)


@job
def chain_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per protocol and chain with positive TVL. An unparseable TVL map produces no rows."""
    return explode_chain_tvls(read_table(spark, data_dir, "protocols")).select(
        "protocol_id",
        col("slug").alias("protocol_slug"),
        col("name").alias("protocol_name"),
        "chain",
        "chain_tvl",
    )


@job
def protocol_overview(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Save the target protocols and return their TVL by chain in descending order.

    The report lists the targets missing from the protocol list and the top matched targets by TVL.
    """
    workspace = Workspace.open(spark, out_dir, "protocol_overview")
    targets = read_table(spark, data_dir, "target_projects")
    protocols = filter_by_projects(
        read_table(spark, data_dir, "protocols"), targets, "slug"
    )
    sort_keys = [desc("total_tvl"), "chain"]
    chain_totals = protocol_metrics.compute_chain_totals(
        explode_chain_tvls(protocols)
    ).orderBy(*sort_keys)
    saved_totals, missing, largest, *_ = run_concurrently(
        spark,
        lambda: workspace.save("reports/tvl_by_chain", chain_totals),
        targets.subtract(protocols.select("slug").distinct()).collect,
        protocol_metrics.largest(protocols, TOP_N).collect,
        lambda: workspace.save("raw/target_protocols", flatten_protocols(protocols)),
        lambda: workspace.export(
            "target_protocols", flatten_protocols(protocols), save_json
        ),
    )
    workspace.report(
        missing_targets=sorted(row.slug for row in missing),
        largest=[row.asDict() for row in largest],
    )
    return saved_totals.orderBy(*sort_keys)


@job
def protocol_tvl_history(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    since: date = defaults.PROTOCOL_HISTORY_START,
    as_of: date = defaults.PROCESSING_DAY,
) -> DataFrame:
    """Export the protocol histories as daily, weekly (Mondays) and monthly (first of the month) CSV datasets.

    The ``as_of`` day is excluded because it is incomplete. Returns the union of all three with a ``grain`` column.
    """
    workspace = Workspace.open(spark, out_dir, "protocol_tvl_history")
    with persisted(
        decode_histories(read_table(spark, data_dir, "protocol_details"))
    ) as histories:
        failed_df = histories.filter(col("failure").isNotNull()).select(
            "slug", "fetched_at", "failure", "body"
        )
        grain_dfs = protocol_metrics.split_by_time_grain(
            explode_history_entries(
                histories.filter(col("failure").isNull()), since, as_of
            )
        )
        writes = [
            partial(workspace.export, f"protocol_tvl_{grain}", df, save_csv)
            for grain, df in grain_dfs.items()
        ]
        *exports, failures = run_concurrently(
            spark, *writes, lambda: workspace.quarantine("protocol_details", failed_df)
        )
    exports_by_grain = dict(zip(grain_dfs, exports, strict=True))
    workspace.report(
        quarantined=failures,
        **{grain: metrics for grain, (_, metrics) in exports_by_grain.items()},
    )
    return union_by_name(
        df.select(lit(grain).alias("grain"), "*")
        for grain, (df, _) in exports_by_grain.items()
    )


@job
def protocol_tvl_forward_fill(
    spark: SparkSession,
    data_dir: str,
    *,
    since: date = defaults.PROTOCOL_HISTORY_START,
    as_of: date = defaults.PROCESSING_DAY,
) -> DataFrame:
    """Build a daily TVL series per protocol and chain, forward-filling missing days."""
    histories = decode_histories(read_table(spark, data_dir, "protocol_details"))
    return protocol_metrics.forward_fill(
        explode_history_entries(histories, since, as_of), before=as_of
    )


@job
def protocol_tvl_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each protocol's reported TVL per chain against the total TVL of its pools on that chain."""
    reported_tvl = explode_chain_tvls(read_table(spark, data_dir, "protocols"))
    return protocol_metrics.reconcile_tvl(
        reported_tvl, read_table(spark, data_dir, "pools")
    )


@job
def target_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the target protocols with the ingested data to find missing targets and unexpected protocols."""
    tables = [
        read_table(spark, data_dir, name)
        for name in ("target_projects", "protocols", "pools")
    ]
    return protocol_metrics.compute_slug_coverage(*tables)
