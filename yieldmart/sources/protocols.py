"""Parsers for the protocol list and each protocol's nested TVL history."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    get,
    inline,
    lit,
    lower,
    nullif,
    regexp_extract_all,
    when,
)
from pyspark.sql.types import ArrayType, MapType

from yieldmart.functions.columns import with_expensive_columns
from yieldmart.functions.json_values import (
    ANY,
    as_number,
    as_text,
    parse_variant,
    extract_typed,
    shape,
)
from yieldmart.functions.times import unix_day
from yieldmart.functions.values import filled_json
from yieldmart.schemas import STRING, build_schema

# Default version for protocols with a single-word name.
UNKNOWN_VERSION = "unknown"

CHAIN_TVLS = MapType(STRING, ANY)
HISTORY = build_schema(name=ANY, chainTvls=MapType(STRING, shape("tvl")))
HISTORY_ENTRIES = ArrayType(shape("date", "totalLiquidityUSD"))


def flatten_protocols(protocols: DataFrame) -> DataFrame:
    """Convert the protocol list to its storage format, with nested values as JSON strings."""
    chain_tvls = coalesce(nullif("chain_tvls", lit("")), lit("{}"))
    return protocols.withColumns(
        {"chains": filled_json("chains"), "chain_tvls": chain_tvls}
    )


def explode_chain_tvls(protocols: DataFrame) -> DataFrame:
    """Explode ``chain_tvls`` into rows with ``chain`` and ``chain_tvl``, keeping only positive numeric values."""
    parsed = with_expensive_columns(protocols, parsed=parse_variant("chain_tvls"))
    entries = parsed.select(
        "*",
        explode(extract_typed("parsed", CHAIN_TVLS.simpleString())).alias(
            "chain", "value"
        ),
    )
    typed = entries.select(
        *protocols.columns, "chain", as_number("value").alias("chain_tvl")
    )
    return typed.filter(col("chain_tvl") > 0)


def decode_histories(details: DataFrame) -> DataFrame:
    """Parse each history once, and split its name into ``protocol_slug`` and ``protocol_version``.

    ``failure`` is ``unreadable``, ``nameless`` or null. The raw ``body`` is retained only for failed rows.
    """
    parsed = with_expensive_columns(details, parsed=parse_variant("body"))
    extracted = with_expensive_columns(
        parsed, history=extract_typed("parsed", HISTORY.simpleString())
    )
    name_tokens = regexp_extract_all(as_text("history.name"), lit(r"\S+"), 0)
    failure = when(col("history").isNull(), "unreadable").when(
        get(name_tokens, 0).isNull(), "nameless"
    )
    return extracted.select(
        "slug",
        "fetched_at",
        failure.alias("failure"),
        when(failure.isNotNull(), col("body")).alias("body"),
        lower(get(name_tokens, 0)).alias("protocol_slug"),
        coalesce(lower(get(name_tokens, 1)), lit(UNKNOWN_VERSION)).alias(
            "protocol_version"
        ),
        col("history.chainTvls").alias("chains"),
    )


def explode_history_entries(
    histories: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Return one row per chain and history entry whose UTC ``day`` is in ``[start_date, end_date)``.

    ``seconds`` is the entry's Unix timestamp and ``total_tvl_usd`` is its value, or null if non-numeric.
    """
    id_cols = ["slug", "protocol_slug", "protocol_version"]
    chains = histories.select(*id_cols, explode("chains").alias("chain", "series"))
    entries = chains.select(
        *id_cols, "chain", inline(col("series.tvl").try_cast(HISTORY_ENTRIES))
    )
    typed = with_expensive_columns(
        entries, seconds=as_number("date"), total_tvl_usd=as_number("totalLiquidityUSD")
    )
    with_day = typed.select(
        *id_cols, "chain", unix_day("seconds").alias("day"), "seconds", "total_tvl_usd"
    )
    return with_day.filter((col("day") >= start_date) & (col("day") < end_date))
