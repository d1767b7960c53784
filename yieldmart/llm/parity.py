"""Parity sketches of shingle sets, and an exact similarity join over a bounded number of sets.

Each shingle is hashed to one block of its set's sketch and XORed into it. A block has a 64-bit word, which
accumulates the full hash and serves as a join key, and 16 parity bits, of which each shingle flips one. Shared
shingles cancel out between two sketches, so the number of differing blocks and the Hamming distance of the
parity bits are both lower bounds on the size of the symmetric difference. Sets of similar size use the same
block count, which exceeds the maximum difference between similar sets. By the pigeonhole principle, similar
sets therefore have at least one identical block.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple, TypeVar

import numpy as np
from xxhash import xxh3_64_intdigest

from yieldmart.llm.tasks import run_starts

Size = TypeVar("Size")

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_HASH_SHIFT = np.uint64(32)


def _mix_bits(values: np.ndarray) -> np.ndarray:
    return (values ^ (values >> _HASH_SHIFT)) * _HASH_MULTIPLIER


class Sketch(NamedTuple):
    """The join ``keys`` of the non-empty blocks and the parity ``bits`` of all blocks."""

    keys: np.ndarray
    bits: np.ndarray


@dataclass(frozen=True)
class Similarity:
    """Two texts match if their ``shingle_words``-word shingle sets have a Jaccard similarity of ``percent`` or more."""

    shingle_words: int = 5
    percent: int = 80

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 50 < self.percent <= 100:
            raise ValueError(
                "A shingle needs a word, and the similarity must be above 50 and at most 100 percent."
            )

    def shingles(self, text: bytes) -> np.ndarray:
        """Return the sorted, distinct 64-bit shingle hashes. A text shorter than a shingle is treated as one."""
        words = text.lower().split()
        hashes = np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))
        width = min(self.shingle_words, len(words))
        count = len(words) - width + 1
        shingles = hashes[:count]
        for offset in range(1, width):
            shingles = _mix_bits(shingles) + hashes[offset : offset + count]
        shingles = np.sort(shingles)
        return shingles[run_starts(shingles)]

    def max_difference(self, size: int) -> int:
        """Return the largest symmetric difference between a set of this size and any matching set."""
        return size * (100 - self.percent) // self.percent

    def allows(self, total_size: Size, difference: Size) -> Size:
        """Return whether two sets with this combined size and symmetric difference meet the threshold."""
        return difference * (100 + self.percent) <= total_size * (100 - self.percent)

    def bands(self, size: int) -> range:
        """Return the size bands of a set and its largest possible match. Band ``b`` holds sizes below ``2**b``."""
        return (
            range(size.bit_length(), (size * 100 // self.percent).bit_length() + 1)
            if size
            else range(0)
        )

    def sketch(self, shingles: np.ndarray, band: int) -> Sketch:
        """Build the parity sketch of a shingle set for the given size band.

        Uses a third more blocks than the band's maximum difference, rounded up to whole words of parity bits.
        """
        block_count = 4 * (self.max_difference(2**band) // 3 + 2)
        blocks = (
            (shingles >> _HASH_SHIFT) * np.uint64(block_count) >> _HASH_SHIFT
        ).astype(np.int64)
        starts = np.flatnonzero(run_starts(blocks))
        bits = np.zeros(block_count, np.uint16)
        bit_masks = np.uint16(1) << (shingles & np.uint64(15)).astype(np.uint16)
        bits[blocks[starts]] = np.bitwise_xor.reduceat(bit_masks, starts)
        keys = np.bitwise_xor.reduceat(shingles, starts) + np.uint64(band)
        # Matching sets may have just empty blocks in common, but only if neither has more non-empty blocks than
        # its own maximum difference. Add a sentinel key to such sets so that they still join.
        if len(keys) <= self.max_difference(len(shingles)):
            keys = np.append(keys, np.uint64(band))
        return Sketch(keys.view(np.int64), bits.view(np.uint64))


def find_spanning_edges(
    similarity: Similarity,
    band: int,
    sets: Sequence[np.ndarray],
    keys: Sequence[np.ndarray],
    labels: np.ndarray,
    probe_count: int,
) -> Iterator[tuple[int, int]]:
    """Yield enough verified edges to connect each of the first ``probe_count`` sets to all later matching sets.

    Candidate pairs share at least one join key. They are filtered by Hamming distance and then verified against
    the full sets, nearest first. Sets with the same component label are already connected and are skipped, so a
    cluster of near-duplicates costs one verification per member.
    """
    sizes = np.fromiter(map(len, sets), np.int64)
    bits = np.stack([similarity.sketch(shingles, band).bits for shingles in sets])
    all_keys = np.concatenate(keys)
    order = np.argsort(all_keys)
    all_keys, set_ids = (
        all_keys[order],
        np.repeat(np.arange(len(sets)), [len(set_keys) for set_keys in keys])[order],
    )
    labels = labels.copy()
    for probe in range(probe_count):
        is_eligible = labels != labels[probe]
        is_eligible[:probe] = False
        if not is_eligible.any():
            continue
        shares_key = np.zeros(len(sets), bool)
        starts, ends = (
            all_keys.searchsorted(keys[probe], side).tolist()
            for side in ("left", "right")
        )
        for start, end in zip(starts, ends, strict=True):
            shares_key[set_ids[start:end]] = True
        candidates = np.flatnonzero(shares_key & is_eligible)
        distances = np.bitwise_count(bits[candidates] ^ bits[probe]).sum(
            axis=1, dtype=np.int64
        )
        lower_bounds = np.maximum(distances, np.abs(sizes[candidates] - sizes[probe]))
        may_match = similarity.allows(sizes[candidates] + sizes[probe], lower_bounds)
        for candidate in candidates[may_match][
            np.argsort(lower_bounds[may_match], kind="stable")
        ].tolist():
            if labels[candidate] != labels[probe]:
                difference = len(
                    np.setxor1d(sets[probe], sets[candidate], assume_unique=True)
                )
                if similarity.allows(sizes[probe] + sizes[candidate], difference):
                    labels[labels == labels[candidate]] = labels[probe]
                    yield probe, candidate
