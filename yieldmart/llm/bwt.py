"""Build a Burrows-Wheeler transform (BWT) per shard of passages and merge them by interleave refinement.

Each shard sorts its own suffixes once. The merge (based on Holt and McMillan, 2014) then uses only the BWTs:
it determines how their rows interleave and preserves the row order within each shard. Rows that are still
tied form a block. The depth at which a block splits is the longest common prefix (LCP) of the adjacent rows
it separates (Egidi and Manzini, 2017), and the remaining blocks are the repeated substrings. Each pass follows
the last-to-first (LF) mapping several steps at a time, so the depth doubles instead of growing by one.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from yieldmart.llm.tasks import sizes_to_offsets, run_starts

# Bytes map to symbols 1 to 256, so the separator never occurs inside a passage.
SEPARATOR = 0
SHARD_BYTES = 2**15

_SYMBOL_BITS = 9
_PACKED_SYMBOLS = 63 // _SYMBOL_BITS


class MergedOrder(NamedTuple):
    """The merged sort order of ``rows``, which are indexed consecutively across all shards.

    ``common_prefix`` is the last depth at which a row was still tied with the previous row. It is at least
    half of their true LCP, and equals the full merge depth if and only if they match up to that depth.
    """

    rows: np.ndarray
    common_prefix: np.ndarray


def _tied_positions(is_block_start: np.ndarray) -> np.ndarray:
    """Return a mask of the positions whose block has more than one row."""
    return ~(is_block_start & np.append(is_block_start[1:], True))


def suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Build the suffix array by prefix doubling, re-sorting only the suffixes that are still tied."""
    size = len(symbols)
    padded = np.append(
        symbols.astype(np.int64) + 1, np.zeros(_PACKED_SYMBOLS, np.int64)
    )
    sort_keys = np.zeros(size, np.int64)
    for offset in range(_PACKED_SYMBOLS):
        sort_keys = sort_keys << _SYMBOL_BITS | padded[offset : offset + size]
    suffixes = np.arange(size)
    positions = np.arange(size)
    ranks = np.zeros(size + 1, np.int64)
    depth = _PACKED_SYMBOLS
    while len(positions):
        order = np.argsort(sort_keys)
        suffixes[positions] = sorted_suffixes = suffixes[positions[order]]
        is_block_start = run_starts(sort_keys[order])
        ranks[sorted_suffixes] = np.maximum.accumulate(positions * is_block_start) + 1
        positions = positions[_tied_positions(is_block_start)]
        tied_suffixes = suffixes[positions]
        sort_keys = ranks[tied_suffixes] << 32 | ranks[tied_suffixes + depth]
        depth *= 2
    return suffixes


def merge_transforms(transforms: Sequence[np.ndarray], depth: int) -> MergedOrder:
    """Merge the rows of several BWTs, ordered by their first ``depth`` symbols. Separators never compare equal."""
    shard_offsets = sizes_to_offsets([len(transform) for transform in transforms])
    # Invert the LF mapping to get each row's successor (the row of its next suffix) and its first symbol.
    successor = np.concatenate(
        [
            np.argsort(transform, kind="stable") + offset
            for transform, offset in zip(transforms, shard_offsets, strict=False)
        ]
    )
    first_symbols = np.concatenate(transforms)[successor]
    rows = np.argsort(first_symbols, kind="stable")
    is_block_start = run_starts(first_symbols[rows]) | (
        first_symbols[rows] == SEPARATOR
    )
    positions = np.arange(len(rows))
    block_ids = np.empty(len(rows), np.int64)
    block_ids[rows] = np.maximum.accumulate(positions * is_block_start)
    common_prefix = (~is_block_start).astype(np.int64)

    # Double-and-add: each bit of depth after the first doubles the sorted depth, and a set bit adds one more symbol.
    doubling_schedule = [
        is_doubling
        for bit in f"{depth:b}"[1:]
        for is_doubling in (True, False)[: 1 + int(bit)]
    ]
    sorted_depth, lookahead = 1, successor
    for is_doubling in doubling_schedule:
        jump_table = lookahead if is_doubling else successor
        positions = positions[_tied_positions(is_block_start)]
        tied_rows = rows[positions]
        sort_keys = block_ids[tied_rows] << 32 | block_ids[jump_table[tied_rows]]
        # Within a block, each shard's rows are already a sorted run, so the stable sort only has to merge runs.
        order = np.argsort(sort_keys, kind="stable")
        rows[positions] = tied_rows = tied_rows[order]
        is_block_start = run_starts(sort_keys[order])
        block_ids[tied_rows] = np.maximum.accumulate(positions * is_block_start)
        sorted_depth = sorted_depth + (sorted_depth if is_doubling else 1)
        lookahead = jump_table[lookahead]
        common_prefix[positions[~is_block_start]] = sorted_depth
    return MergedOrder(rows, common_prefix)


def find_repeated_runs(
    passages: Sequence[bytes],
    counts: np.ndarray,
    window_size: int,
    shard_bytes: int = SHARD_BYTES,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Find duplicate substrings of ``window_size`` bytes, given each passage's occurrence count in ``counts``.

    Returns the passage index, start offset and window count of each maximal run. Passages are sharded round-robin,
    so that content shared by adjacent passages is found during the merge and does not slow down suffix sorting.
    """
    sizes = np.fromiter(map(len, passages), np.int64) + 1
    shard_count = min(-(-int(sizes.sum()) // shard_bytes), len(passages))
    indices_by_shard = [
        np.arange(shard, len(passages), shard_count) for shard in range(shard_count)
    ]
    passage_order = np.concatenate(indices_by_shard)
    offsets = sizes_to_offsets(sizes[passage_order])
    symbols = (
        np.frombuffer(
            b"".join(passages[index] + b"\0" for index in passage_order), np.uint8
        ).astype(np.uint16)
        + 1
    )
    symbols[offsets[1:] - 1] = SEPARATOR

    transforms, positions = [], []
    shard_offsets = offsets[
        sizes_to_offsets([len(shard) for shard in indices_by_shard])
    ]
    for start, stop in zip(shard_offsets, shard_offsets[1:], strict=False):
        suffixes = suffix_array(symbols[start:stop])
        transforms.append(symbols[start:stop][suffixes - 1])
        positions.append(suffixes + start)
    merged = merge_transforms(transforms, window_size)

    # Each suffix is weighted by its passage's count. An interval with a total weight of two or more is a duplicate.
    has_full_window = np.repeat(
        offsets[1:] - window_size, sizes[passage_order]
    ) > np.arange(len(symbols))
    is_duplicate = has_full_window & np.repeat(
        counts[passage_order] > 1, sizes[passage_order]
    )
    is_duplicate[
        np.concatenate(positions)[
            merged.rows[_tied_positions(merged.common_prefix < window_size)]
        ]
    ] = True
    starts, stops = (
        np.flatnonzero(np.diff(is_duplicate, prepend=False)).reshape(-1, 2).T
    )
    passage_positions = np.searchsorted(offsets, starts, "right") - 1
    return (
        passage_order[passage_positions],
        starts - offsets[passage_positions],
        stops - starts,
    )
