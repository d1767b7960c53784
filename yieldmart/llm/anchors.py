"""Split texts into passages so that identical windows always get the same anchor.

A window's anchor is its minimizer (Roberts et al., 2004): the smallest hash among its fixed-length substrings.
It depends only on the window's bytes. Adjacent windows usually share an anchor, and each run of such windows
forms a passage. A hash collision only groups unrelated passages together.
"""

from __future__ import annotations

from functools import cache
from itertools import pairwise
from typing import NamedTuple

import numpy as np

from yieldmart.llm.tasks import run_starts

_BLOCK_BYTES = 2**15
_BASE = 0x9E3779B97F4A7C15


class AnchoredPassages(NamedTuple):
    """Parallel arrays of each passage's text index, start offset in that text, window count and anchor.

    ``recurs`` is true if the anchor occurs at multiple positions in the passage. Otherwise, all windows
    in the passage are distinct.
    """

    texts: np.ndarray
    starts: np.ndarray
    windows: np.ndarray
    anchors: np.ndarray
    recurs: np.ndarray


@cache
def _powers(count: int) -> tuple[np.ndarray, np.ndarray]:
    return tuple(
        np.cumprod(np.full(count, base, np.uint64))
        for base in (_BASE, pow(_BASE, -1, 2**64))
    )


def _rolling_hashes(data: np.ndarray, length: int, table_size: int) -> np.ndarray:
    powers, inverses = _powers(table_size)
    prefix_sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(data * powers[: len(data)], out=prefix_sums[1:])
    hashes = (prefix_sums[length:] - prefix_sums[:-length]) * inverses[
        : len(prefix_sums) - length
    ]
    return (hashes * np.uint64(_BASE)).view(np.int64)


def token_hashes(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Hash each token in ``data``, delimited by ``offsets``, so that windows can be measured in tokens."""
    powers, _ = _powers(_BLOCK_BYTES)
    hashes = np.empty(len(offsets) - 1, np.uint64)
    for start, stop in pairwise(
        np.unique(
            np.searchsorted(offsets, [*range(0, len(data), _BLOCK_BYTES), len(data)])
        )
    ):
        block = data[offsets[start] : offsets[stop]]
        local_offsets = offsets[start : stop + 1] - offsets[start]
        positions = np.arange(len(block)) - np.repeat(
            local_offsets[:-1], np.diff(local_offsets)
        )
        hashes[start:stop] = np.add.reduceat(
            block * powers[positions & (_BLOCK_BYTES - 1)], local_offsets[:-1]
        )
    # Mix the bits: window hashes use the same powers, so swapping bytes between adjacent tokens could otherwise collide.
    return hashes ^ hashes >> np.uint64(32)


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width += step
    return values


def split_passages(
    data: np.ndarray, offsets: np.ndarray, window_size: int, anchor_bytes: int
) -> AnchoredPassages:
    """Assign each window to exactly one passage. ``offsets`` delimits the texts in ``data``."""
    hashes_per_window = window_size - anchor_bytes + 1
    change_points, anchors, recurrences = ([np.empty(0, np.int64)] for _ in range(3))
    for block_start in range(0, len(data) - window_size + 1, _BLOCK_BYTES):
        # Overlap the previous block by one window to detect an anchor change at the block boundary.
        overlap = min(block_start, 1)
        block = data[
            block_start - overlap : block_start + _BLOCK_BYTES + window_size - 1
        ]
        hashes = _rolling_hashes(block, anchor_bytes, _BLOCK_BYTES + window_size)
        minimizers = _sliding_minimum(hashes, hashes_per_window)
        anchor_changed = run_starts(minimizers)
        positions = np.flatnonzero(anchor_changed[overlap:])
        change_points.append(positions + block_start)
        anchors.append(minimizers[positions + overlap])
        outgoing_positions = np.flatnonzero(
            hashes[: len(minimizers) - 1] == minimizers[:-1]
        )
        recurrences.append(
            outgoing_positions[~anchor_changed[outgoing_positions + 1]]
            + block_start
            - overlap
        )
    change_points, anchors, recurrences = map(
        np.concatenate, (change_points, anchors, recurrences)
    )

    # The anchor never changes in periodic text, so split long runs into short passages, most of them duplicates.
    run_stops = np.append(change_points[1:], len(data))
    long_runs = np.flatnonzero(
        run_stops[: len(change_points)] - change_points > hashes_per_window
    )
    extra_boundaries = [
        np.arange(change_points[run], run_stops[run], hashes_per_window)
        for run in long_runs
    ]
    boundaries = np.unique(np.concatenate([change_points, offsets, *extra_boundaries]))
    text_indices = np.searchsorted(offsets, boundaries[:-1], "right") - 1
    stops = np.minimum(boundaries[1:], offsets[text_indices + 1] - window_size + 1)
    has_window = boundaries[:-1] < stops
    text_indices = text_indices[has_window]
    starts = boundaries[:-1][has_window]
    stops = stops[has_window]
    return AnchoredPassages(
        text_indices,
        starts - offsets[text_indices],
        stops - starts,
        anchors[np.searchsorted(change_points, starts, "right") - 1],
        np.searchsorted(recurrences, starts) < np.searchsorted(recurrences, stops - 1),
    )
