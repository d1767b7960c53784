"""Ad hoc SQL queries over the listing and the series, returning a preview or the full result."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from yieldmart.functions.columns import deduplicate_names
from yieldmart.jobs import job
from yieldmart.operators.ordering import top_n_rows
from yieldmart.plans import defaults
from yieldmart.schemas import column_types
from yieldmart.session import checkpoint_frame, create_isolated_session
from yieldmart.sinks.workspace import Workspace
from yieldmart.sources.tables import read_table

TableTransforms = Mapping[str, Sequence[Callable[[DataFrame], DataFrame]]]

# Maps SQL view names to input tables.
SQL_TABLES = {"pools": "pools", "tvl_data": "pool_points"}

BUSIEST_MARKETS_SQL = """
SELECT protocol_slug, chain,
       count(*) AS points, count(DISTINCT pool_id) AS pool_count, max(tvl_usd) AS max_tvl_usd
FROM tvl_data
JOIN (SELECT DISTINCT pool, protocol_slug, chain FROM pools) ON pool = pool_id
WHERE startswith(ts, CAST(:day AS STRING))
GROUP BY protocol_slug, chain
ORDER BY points DESC, protocol_slug NULLS LAST, chain NULLS LAST
"""
# Join to get the peak, as a window would put a skewed pool in one task. The hash join key lets Spark split that pool.
SHARES_OF_PEAK_SQL = """
WITH large AS (SELECT pool_id, ts, tvl_usd FROM tvl_data WHERE tvl_usd >= :floor),
peaks AS (
    SELECT pool, protocol_slug, chain, peak_tvl
    FROM (SELECT pool_id AS pool, max(tvl_usd) AS peak_tvl FROM large GROUP BY pool_id)
    JOIN (SELECT DISTINCT pool, protocol_slug, chain FROM pools) USING (pool)
)
SELECT pool_id, ts, protocol_slug, chain, tvl_usd, peak_tvl, try_divide(tvl_usd, peak_tvl) AS share_of_peak
FROM large JOIN peaks ON pool = pool_id AND hash(pool) = hash(pool_id)
"""
EXAMPLE_PARAMETERS = {
    BUSIEST_MARKETS_SQL: {"day": defaults.PREVIEW_DAY},
    SHARES_OF_PEAK_SQL: {"floor": 10_000},
}


def run_sql(
    spark: SparkSession,
    data_dir: str,
    query: str,
    parameters: Mapping[str, object] | None = None,
    steps: TableTransforms | None = None,
) -> DataFrame:
    """Run a SQL statement verbatim, binding ``:name`` markers to ``parameters``.

    ``steps`` maps view names to transformations applied before the statement runs. The tables are registered
    as temp views in an isolated session, so the caller's views are unaffected.
    """
    session = create_isolated_session(spark)
    for view_name, table_name in SQL_TABLES.items():
        df = read_table(session, data_dir, table_name)
        reduce(
            lambda acc, step: step(acc), (steps or {}).get(view_name, ()), df
        ).createTempView(view_name)
    return session.sql(
        query, args={**EXAMPLE_PARAMETERS.get(query, {}), **(parameters or {})}
    )


@job
def sql_query_result(
    spark: SparkSession,
    data_dir: str,
    *,
    sql: str = SHARES_OF_PEAK_SQL,
    parameters: Mapping[str, object] | None = None,
    steps: TableTransforms | None = None,
) -> DataFrame:
    """Return the full result of a SQL query over the tables ``pools`` and ``tvl_data``.

    Duplicate column names get a trailing ``_`` so that the result can be saved.
    """
    result = run_sql(spark, data_dir, sql, parameters, steps)
    return result.toDF(*deduplicate_names(result.columns))


@job
def sql_query_preview(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    sql: str = BUSIEST_MARKETS_SQL,
    parameters: Mapping[str, object] | None = None,
    steps: TableTransforms | None = None,
    rows: int = 20,
) -> DataFrame:
    """Preview the first rows of a SQL query over the tables ``pools`` and ``tvl_data``.

    The report lists each column with its type, plus summary statistics for numeric and string columns.
    """
    workspace = Workspace.open(spark, out_dir, "sql_query_preview")
    result = run_sql(spark, data_dir, sql, parameters, steps)
    aliases = [f"column_{index}" for index in range(len(result.columns))]
    preview = checkpoint_frame(top_n_rows(result.toDF(*aliases), rows))
    stats = [row.asDict() for row in preview.describe().collect()]
    columns = [
        {
            "name": name,
            "type": data_type,
            "summary": {row["summary"]: row[alias] for row in stats if alias in row},
        }
        for alias, (name, data_type) in zip(
            aliases, column_types(result.schema), strict=True
        )
    ]
    workspace.report(columns=columns)
    return preview.toDF(*deduplicate_names(["position", *result.columns]))
