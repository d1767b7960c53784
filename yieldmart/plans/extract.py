"""Landing jobs that parse the source's raw responses into typed tables."""

from __future__ import annotations

from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from yieldmart import filesystem
from yieldmart.functions.times import utc_day
from yieldmart.jobs import job
from yieldmart.operators.facts import join_pool_attributes
from yieldmart.operators.joins import filter_by_projects
from yieldmart.operators.quality import check_metadata
from yieldmart.schemas import FLAT_PROTOCOLS, LISTING, SERIES, require_schema
from yieldmart.session import persisted, run_concurrently
from yieldmart.sinks.files import save_json
from yieldmart.sinks.load_log import LoadLog
from yieldmart.sinks.workspace import Workspace
from yieldmart.sources import responses
from yieldmart.sources.protocols import flatten_protocols
from yieldmart.sources.tables import read_latest, read_table

RAW_LISTING = "raw/listing"
RAW_TARGET_POOLS = "raw/pools"
RAW_SERIES = "raw/series"


def _get_fetch_date(spark: SparkSession, data_dir: str, table: str) -> date:
    """Return the UTC date of the latest ``fetched_at``, or today's date if nothing was fetched."""
    last_fetch_date = (
        read_table(spark, data_dir, table)
        .select(utc_day(F.max("fetched_at")))
        .first()[0]
    )
    return last_fetch_date or datetime.now(UTC).date()


def land_listing(
    workspace: Workspace, data_dir: str, projects: DataFrame | None = None
) -> tuple[DataFrame, dict]:
    """Write the pool records, optionally filtered to ``projects``, and quarantine the failed pages.

    Returns the records read back from storage, and metrics for the report.
    """
    spark = workspace.spark
    folder = RAW_LISTING if projects is None else RAW_TARGET_POOLS
    with persisted(responses.read_pages(spark, data_dir)) as pages:
        records = responses.listing_records(pages).select(
            "response_id", "position", *LISTING.names
        )
        if projects is not None:
            records = filter_by_projects(records, projects)
        landed_df, failed_count = run_concurrently(
            spark,
            lambda: workspace.save(
                f"{folder}/{_get_fetch_date(spark, data_dir, 'pool_responses')}",
                records,
            ),
            lambda: workspace.quarantine("pool_responses", responses.failed(pages)),
        )
    return landed_df, {"failed_pages": failed_count}


def land_charts(workspace: Workspace, data_dir: str) -> tuple[DataFrame, dict]:
    """Write each pool's latest valid chart; quarantine failed charts and pools with no valid chart.

    Returns the points read back from storage, and metrics for the report.
    """
    spark = workspace.spark
    with persisted(responses.read_charts(spark, data_dir)) as charts:
        points = responses.latest_chart_points(charts).select(*SERIES.names)
        require_schema(points.schema, SERIES, "raw series")
        landed_df, failed_count, missing_count = run_concurrently(
            spark,
            lambda: workspace.save(
                f"{RAW_SERIES}/{_get_fetch_date(spark, data_dir, 'chart_responses')}",
                points,
            ),
            lambda: workspace.quarantine("chart_responses", responses.failed(charts)),
            lambda: workspace.quarantine(
                "pools_without_chart", responses.pools_without_chart(charts)
            ),
        )
    return landed_df, {
        "failed_charts": failed_count,
        "pools_without_chart": missing_count,
    }


def land_responses(
    workspace: Workspace, data_dir: str
) -> tuple[DataFrame, DataFrame, dict]:
    """Land the listing and chart responses. Returns the records of all projects, the points and their metrics."""
    (records, listing_metrics), (points, chart_metrics) = run_concurrently(
        workspace.spark,
        lambda: land_listing(workspace, data_dir),
        lambda: land_charts(workspace, data_dir),
    )
    return records, points, listing_metrics | chart_metrics


def read_latest_landing(workspace: Workspace) -> tuple[DataFrame, DataFrame, dict]:
    """Read the latest output of :func:`land_responses` and return it in the same form."""
    records = read_latest(workspace.spark, workspace.path(f"{RAW_LISTING}/*"))
    points = read_latest(workspace.spark, workspace.path(f"{RAW_SERIES}/*"))
    return records, points, {"reused_landing": True}


def _log_landing(
    workspace: Workspace, data_dir: str, dataset: str, df: DataFrame, source_table: str
) -> None:
    dated_df = df.withColumn(
        "day", lit(_get_fetch_date(workspace.spark, data_dir, source_table))
    )
    LoadLog(workspace, data_dir).record(dataset, dated_df, datetime.now(UTC))


@job
def extract_pools(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Land the listing pages as typed pool records of the target projects, by fetch date, and log the load."""
    workspace = Workspace.open(spark, out_dir, "extract_pools")
    landed_df, metrics = land_listing(
        workspace, data_dir, read_table(spark, data_dir, "target_projects")
    )
    _log_landing(workspace, data_dir, "pools", landed_df, "pool_responses")
    workspace.report(**metrics)
    return landed_df.drop("position")


@job
def extract_charts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Land the charts as one typed series, by fetch date, and record the pools whose fetch failed.

    Charts have no project field, so the load is logged for the pools in this workspace's latest ``extract_pools`` output.
    """
    workspace = Workspace.open(spark, out_dir, "extract_charts")
    landed_df, metrics = land_charts(workspace, data_dir)
    listing_glob = workspace.path(f"{RAW_TARGET_POOLS}/*")
    if filesystem.find_latest_path(spark, f"{listing_glob}/_SUCCESS"):
        listing = responses.newest_records(read_latest(spark, listing_glob))
        _log_landing(
            workspace,
            data_dir,
            "tvl",
            join_pool_attributes(landed_df, listing, "protocol_slug"),
            "chart_responses",
        )
    workspace.report(**metrics)
    return landed_df


@job
def extract_protocols(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Flatten and land the full protocol list, with nested values serialized as JSON strings."""
    protocols = flatten_protocols(read_table(spark, data_dir, "protocols"))
    require_schema(protocols.schema, FLAT_PROTOCOLS, "protocols")
    return Workspace.open(spark, out_dir, "extract_protocols").save(
        "raw/protocols", protocols
    )


@job
def pool_metadata_load(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, *, day: date
) -> DataFrame:
    """Land the descriptive metadata of the target pools as JSON, with the processing date in ``dt``.

    Records with a missing required field or a duplicate pool id are reported but still written.
    """
    workspace = Workspace.open(spark, out_dir, "pool_metadata_load")
    pages = responses.good(responses.read_pages(spark, data_dir))
    records = responses.records(pages, responses.METADATA_FIELDS)
    target_pools = filter_by_projects(
        records, read_table(spark, data_dir, "target_projects")
    )
    metadata = target_pools.select(lit(day).alias("dt"), *responses.METADATA_FIELDS)
    exported_df, write_metrics = workspace.export(
        f"pool_metadata/{day}", metadata, save_json
    )
    invalid_count = workspace.quarantine(
        "pool_metadata", check_metadata(exported_df).filter(~col("is_valid"))
    )
    workspace.report(**write_metrics, invalid_records=invalid_count)
    return exported_df
