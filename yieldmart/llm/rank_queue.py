"""Byte-pair merging using a bucket queue, with one bucket per merge rank and a hierarchical bitmap index.

All pre-tokens in a batch share one linked list and one queue, so each bucket is merged with a few vectorised
operations. Runtime is roughly linear in the input bytes, for many short pre-tokens or a single very long one.
"""

from __future__ import annotations

from collections.abc import Mapping

import numpy as np

from yieldmart.llm.tasks import run_starts

NULL_INDEX = -1

# Batch size for enqueuing the initial pairs, which bounds the memory needed to sort them.
_FILL_PAIRS = 2**18


class MergeTable:
    """A lookup table from token pairs to merged tokens. A token's id is the rank of the merge that produces it."""

    def __init__(self, ranks: Mapping[bytes, int]) -> None:
        self.rank_count = max(ranks.values()) + 1
        self.byte_ids = np.array(
            [ranks[bytes([byte])] for byte in range(256)], np.int32
        )
        merges = [
            (ranks[token[:split]], ranks[token[split:]], rank)
            for token, rank in ranks.items()
            for split in range(1, len(token))
            if token[:split] in ranks and token[split:] in ranks
        ]
        left, right, merged = np.array(sorted(merges), np.int32).reshape(-1, 3).T
        self._pairs = np.append(self._pair_keys(left, right), np.iinfo(np.int64).max)
        self._merged = np.append(merged, np.int32(NULL_INDEX))
        self.byte_pair_ranks = self.pair_ranks(
            np.repeat(self.byte_ids, 256), np.tile(self.byte_ids, 256)
        )
        # Tokens that can merge into a token of lower rank than their own.
        self.can_undercut = {
            *left[left > merged].tolist(),
            *right[right > merged].tolist(),
        }

    @staticmethod
    def _pair_keys(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return left.astype(np.int64) << 32 | right

    def pair_ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        keys = self._pair_keys(left, right)
        indices = self._pairs.searchsorted(keys)
        return np.where(self._pairs[indices] == keys, self._merged[indices], NULL_INDEX)


class RankQueue:
    """A bucket priority queue of positions, keyed by rank.

    The bitmap's lowest level marks non-empty buckets, and each higher level marks the non-zero words below it.
    """

    def __init__(self, rank_count: int) -> None:
        self._buckets: list[list[np.ndarray]] = [[] for _ in range(rank_count)]
        self._levels = [[0] * -(-rank_count // 64)]
        while len(self._levels[-1]) > 1:
            self._levels.append([0] * -(-len(self._levels[-1]) // 64))

    def __bool__(self) -> bool:
        return self._levels[-1][0] != 0

    def push(self, ranks: np.ndarray, positions: np.ndarray) -> None:
        """Add each position to the bucket for its rank, skipping those with rank :data:`NULL_INDEX`."""
        valid_indices = np.flatnonzero(ranks != NULL_INDEX)
        order = valid_indices[np.argsort(ranks[valid_indices])]
        ranks, positions = ranks[order], positions[order]
        starts = np.flatnonzero(run_starts(ranks))
        bounds = [*starts.tolist(), len(ranks)]
        for rank, start, stop in zip(
            ranks[starts].tolist(), bounds, bounds[1:], strict=False
        ):
            bucket = self._buckets[rank]
            if not bucket:
                self._mark(rank)
            bucket.append(positions[start:stop])

    def _mark(self, index: int) -> None:
        for words in self._levels:
            words[index >> 6] |= 1 << (index & 63)
            index >>= 6

    def pop(self) -> tuple[int, np.ndarray]:
        """Remove and return the lowest rank and its positions, following the lowest set bit of one word per level."""
        rank = 0
        for words in reversed(self._levels):
            rank = (rank << 6) + (words[rank] & -words[rank]).bit_length() - 1
        index = rank
        for words in self._levels:
            words[index >> 6] ^= 1 << (index & 63)
            index >>= 6
            if words[index]:
                break
        positions, self._buckets[rank] = np.concatenate(self._buckets[rank]), []
        return rank, positions


class _TokenList:
    """A doubly linked list of tokens, indexed by first byte position. Links do not cross pre-token boundaries.

    Every array ends with a sentinel element, which :data:`NULL_INDEX` links point to.
    """

    def __init__(
        self, data: np.ndarray, offsets: np.ndarray, table: MergeTable
    ) -> None:
        self._offsets = offsets
        self._pair_ranks = table.pair_ranks
        self.tokens = np.append(table.byte_ids[data], np.int32(NULL_INDEX))
        self._after = np.arange(1, len(self.tokens) + 1, dtype=np.int32)
        self._before = self._after - 2
        self._after[offsets - 1] = NULL_INDEX
        self._before[offsets] = NULL_INDEX
        # The rank of the pair that starts at each position. A queue entry with a different rank is stale.
        self.pending = np.full(len(self.tokens), NULL_INDEX, np.int32)
        self.pending[:-2] = table.byte_pair_ranks[
            data[:-1].astype(np.uint16) << 8 | data[1:]
        ]
        self.pending[offsets - 1] = NULL_INDEX

    def without_stale(self, rank: int, positions: np.ndarray) -> np.ndarray:
        return positions[self.pending[positions] == rank]

    def without_overlaps(self, positions: np.ndarray) -> np.ndarray:
        """Keep every other pair from the left where pairs overlap, as in ``aaaa``. ``positions`` must be sorted."""
        overlaps = self._after[positions[:-1]] == positions[1:]
        if overlaps.any():
            indices = np.arange(len(positions))
            chain_start = np.maximum.accumulate(
                np.where(np.append(False, overlaps), 0, indices)
            )
            positions = positions[(indices - chain_start) % 2 == 0]
        return positions

    def until_undercut(self, rank: int, positions: np.ndarray) -> np.ndarray:
        """Keep each pre-token's merges through the first that creates a lower-rank pair, which must merge next."""
        successors = self._after[self._after[positions]]
        left = self.tokens[self._before[positions]]
        left[1:][successors[:-1] == positions[1:]] = rank
        merged = np.full_like(positions, rank)
        new_ranks = self._pair_ranks(
            np.append(left, merged), np.append(merged, self.tokens[successors])
        )
        preempts = (
            ((new_ranks != NULL_INDEX) & (new_ranks < rank)).reshape(2, -1).any(axis=0)
        )
        if not preempts.any():
            return positions
        pretoken = np.searchsorted(self._offsets, positions, "right")
        deferred = np.append(
            False,
            np.maximum.accumulate(np.where(preempts, pretoken, NULL_INDEX))[:-1]
            == pretoken[1:],
        )
        return positions[~deferred]

    def merge(self, rank: int, positions: np.ndarray) -> np.ndarray:
        """Merge the pairs at ``positions`` into token ``rank`` and return the positions whose pair changed."""
        right_positions = self._after[positions]
        successors = self._after[right_positions]
        self.tokens[positions] = rank
        self.tokens[right_positions] = self.pending[right_positions] = NULL_INDEX
        self._after[positions] = successors
        self._before[successors] = positions
        predecessors = self._before[positions]
        has_unmerged_predecessor = predecessors != NULL_INDEX
        has_unmerged_predecessor[1:] &= predecessors[1:] != positions[:-1]
        changed = np.concatenate([positions, predecessors[has_unmerged_predecessor]])
        self.pending[changed] = self._pair_ranks(
            self.tokens[changed], self.tokens[self._after[changed]]
        )
        return changed


def merge_pretokens(
    data: np.ndarray, offsets: np.ndarray, table: MergeTable
) -> tuple[np.ndarray, np.ndarray]:
    """Encode the pre-tokens delimited by ``offsets`` in ``data``; return the token ids and the offsets into them.

    Within a pre-token, the lowest-rank pair merges first, with ties broken from left to right.
    """
    tokens = _TokenList(data, offsets, table)
    queue = RankQueue(table.rank_count)
    for start in range(0, len(data), _FILL_PAIRS):
        positions = np.arange(
            start, min(start + _FILL_PAIRS, len(data)), dtype=np.int32
        )
        queue.push(tokens.pending[positions], positions)
    while queue:
        rank, queued = queue.pop()
        candidates = np.sort(tokens.without_stale(rank, queued))
        if not len(candidates):
            continue
        mergeable = tokens.without_overlaps(candidates)
        if len(mergeable) > 1 and rank in table.can_undercut:
            mergeable = tokens.until_undercut(rank, mergeable)
        changed = tokens.merge(rank, mergeable)
        if len(mergeable) < len(candidates):
            changed = np.concatenate([changed, tokens.without_stale(rank, candidates)])
        queue.push(tokens.pending[changed], changed)
    token_positions = np.flatnonzero(tokens.tokens != NULL_INDEX)
    return tokens.tokens[token_positions], np.searchsorted(token_positions, offsets)
