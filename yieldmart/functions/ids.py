"""Column expressions for parsing legacy pool ids and extracting their on-chain addresses."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    lit,
    lower,
    regexp_extract,
    replace,
    unhex,
    when,
)

from yieldmart.functions.columns import ColumnLike, as_column

# Capture a dash-separated segment that starts with 0x, trying the first segment and then the second.
_ADDRESS_PATTERN = r"\A(?:[^-]*-)??(0x[^-]*)"
_HEX_BYTES_PATTERN = r"\A(?:0x)?+(?:[0-9A-Fa-f]{2})*+\z"


def clean_id(legacy_id: ColumnLike) -> Column:
    """Strip the chain name prefix or suffix from a legacy id. Ids without an address are returned unchanged."""
    address = regexp_extract(legacy_id, _ADDRESS_PATTERN, 1)
    return when(address != "", address).otherwise(as_column(legacy_id))


def hex_to_binary(hex_string: ColumnLike) -> Column:
    """Decode a hex string with an optional ``0x`` prefix to binary, returning null for invalid input.

    The input is validated first because ``unhex`` pads odd-length strings, which would produce a spurious address.
    """
    hex_string = as_column(hex_string)
    return when(
        hex_string.rlike(_HEX_BYTES_PATTERN), unhex(replace(hex_string, lit("0x")))
    )


def binary_to_hex(binary: ColumnLike) -> Column:
    """Encode binary as a lowercase hex string with a ``0x`` prefix."""
    return concat(lit("0x"), lower(F.hex(binary)))


def extract_address(legacy_id: ColumnLike) -> Column:
    """Extract the binary address from a legacy id, returning null if the id is null or malformed."""
    return hex_to_binary(clean_id(legacy_id))


def is_bad_id(legacy_id: ColumnLike) -> Column:
    """Return whether the id is non-null but contains no valid address. The result is never null."""
    return as_column(legacy_id).isNotNull() & extract_address(legacy_id).isNull()
