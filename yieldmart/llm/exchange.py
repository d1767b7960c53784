"""Learn word classes with distributed exchange clustering (Martin et al., 1998; Uszkoreit and Brants, 2008).

The objective is the likelihood of the class bigram model of Brown et al. (1992). Words are sharded round-robin
into stripes, each holding the left and right neighbour counts of its words. In each step, tasks move a subset of
words to the class with the largest likelihood gain, and the class counts are then recomputed. Only the class
assignments (one byte per word for up to 256 classes) and the class transition matrix are broadcast or collected.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby
from operator import itemgetter

import numpy as np
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, floor, spark_partition_id

from yieldmart.llm.tasks import (
    Batches,
    Columns,
    iter_rows,
    balanced_ranges,
    map_batches,
    run_starts,
)
from yieldmart.session import get_shuffle_partitions

STRIPE_SCHEMA = "stripe int, followers binary, precursors binary"

# Stripes stay small until there are enough for parallelism, then grow to a maximum size, after which more are added.
_SMALL_STRIPE_WORDS = 128
_ENOUGH_STRIPES = 128
_LARGE_STRIPE_WORDS = 2**15
# A task merges a stripe's partial counts once this many cells are buffered.
_MAX_BUFFERED_CELLS = 2**21
# Stripes are pre-aggregated in groups of this many tasks, so that no task has to read a stripe from all of them.
_FAN_IN = 256
# Words that move in the same step use stale counts, so each sweep is split into this many rounds.
_TURNS = 3
# Within a stripe, rare words move in blocks, capped at roughly this fraction of all tokens and this token count.
_BLOCK_SHARE, _BLOCK_TOKENS = 2**-10, 2**13


def _pack(cells: np.ndarray, counts: np.ndarray) -> bytes:
    """Serialize sorted cell indices (delta-encoded) and their counts, split into byte planes to compress well."""
    values = np.concatenate([np.diff(cells, prepend=0), counts]).astype("<u8")
    width = max(int(values.max(initial=0)).bit_length() + 7, 8) // 8
    return bytes([width]) + values.view(np.uint8).reshape(-1, 8)[:, :width].T.tobytes()


def _unpack(packed: bytes) -> tuple[np.ndarray, np.ndarray]:
    planes = np.frombuffer(packed, np.uint8, offset=1).reshape(packed[0], -1)
    deltas, counts = sum(
        plane.astype(np.int64) << 8 * i for i, plane in enumerate(planes)
    ).reshape(2, -1)
    return np.cumsum(deltas), counts


def _sum_sparse_counts(
    parts: list[tuple[np.ndarray, np.ndarray]],
) -> tuple[np.ndarray, np.ndarray]:
    """Sum sparse vectors, each given as sorted cell indices and their counts."""
    cells, counts = map(np.concatenate, zip(*parts, strict=True))
    order = np.argsort(cells, kind="stable")
    starts = np.flatnonzero(run_starts(cells[order]))
    return cells[order[starts]], np.add.reduceat(counts[order], starts)


def _x_log_x(counts: np.ndarray) -> np.ndarray:
    return counts * np.log(np.maximum(counts, 1))


def _gain(counts: np.ndarray, delta: np.ndarray) -> np.ndarray:
    return _x_log_x(counts + delta) - _x_log_x(counts)


def log_likelihood(transitions: np.ndarray) -> float:
    """Return the class-dependent part of the training log likelihood."""
    marginal_terms = (
        _x_log_x(transitions.sum(axis=0)).sum()
        + _x_log_x(transitions.sum(axis=1)).sum()
    )
    return float(_x_log_x(transitions).sum() - marginal_terms)


def move_gains(
    transitions: np.ndarray,
    following: np.ndarray,
    preceding: np.ndarray,
    self_loops: float,
) -> np.ndarray:
    """Return the gain in :func:`log_likelihood` from adding an unassigned word to each class.

    ``following`` and ``preceding`` count the word's neighbours by class. ``self_loops`` is how often it follows itself.
    """
    diagonal = np.diagonal(transitions)
    row_col_gains = _gain(transitions, following).sum(axis=1) + _gain(
        transitions.T, preceding
    ).sum(axis=1)
    diag_correction = (
        _gain(diagonal, following + preceding + self_loops)
        - _gain(diagonal, following)
        - _gain(diagonal, preceding)
    )
    row_marginal_gains = _gain(
        transitions.sum(axis=1) + preceding, following.sum() + self_loops
    )
    col_marginal_gains = _gain(
        transitions.sum(axis=0) + following, preceding.sum() + self_loops
    )
    return row_col_gains + diag_correction - row_marginal_gains - col_marginal_gains


def _side_gains(
    transitions: np.ndarray,
    classes: np.ndarray,
    following: np.ndarray,
    preceding: np.ndarray,
    self_loops: np.ndarray,
) -> np.ndarray:
    """Return the contribution to :func:`block_gains` from the bigrams that start with each word."""
    words = np.arange(len(classes))
    class_count = len(transitions)
    word, next_class = np.divmod(np.flatnonzero(following > 0), class_count)
    counts = following[word, next_class]

    # The gain for a given neighbouring class and count is the same for all words, and most counts are one.
    gains = (following == 1).astype(float) @ _gain(transitions.T, 1)
    is_repeated = counts > 1
    keys, key_idx = np.unique(
        counts[is_repeated].astype(np.int64) * class_count + next_class[is_repeated],
        return_inverse=True,
    )
    gains_by_key = _gain(
        transitions.T[keys % class_count], keys[:, None] // class_count
    )
    starts = np.flatnonzero(run_starts(word[is_repeated]))
    gains[word[is_repeated][starts]] += np.add.reduceat(gains_by_key[key_idx], starts)

    # Removing a word from its class subtracts its counts from that class's column and row.
    intra_class = np.flatnonzero(following[words, classes])
    column = transitions.T[classes[intra_class]]
    delta = following[intra_class, classes[intra_class], None]
    gains[intra_class] += _gain(column - preceding[intra_class], delta) - _gain(
        column, delta
    )
    remaining = (
        transitions[classes[word], next_class]
        - counts
        - (next_class == classes[word])
        * (preceding[word, next_class] + self_loops[word])
    )
    current_class_gains = np.bincount(word, _gain(remaining, counts), len(classes))

    marginals = transitions.sum(axis=1)
    token_counts = np.bincount(word, counts, len(classes)) + self_loops
    unique_counts, count_idx = np.unique(token_counts, return_inverse=True)
    gains -= _gain(marginals, unique_counts[:, None])[count_idx]
    gains[words, classes] = current_class_gains - _gain(
        marginals[classes] - token_counts, token_counts
    )
    return gains


def block_gains(
    transitions: np.ndarray,
    classes: np.ndarray,
    following: np.ndarray,
    preceding: np.ndarray,
    self_loops: np.ndarray,
) -> np.ndarray:
    """Return :func:`move_gains` for each word in a block, after removing only that word from its current class.

    The cost scales with the number of classes adjacent to a word, which is small for rare words.
    """
    if len(classes) == 1:
        remaining = transitions - _transition_counts(
            classes, following, preceding, self_loops
        )
        return move_gains(remaining, following[0], preceding[0], self_loops[0])[None]
    gains = _side_gains(transitions, classes, following, preceding, self_loops)
    gains += _side_gains(transitions.T, classes, preceding, following, self_loops)
    on_both_sides = (following > 0) & (preceding > 0) | (self_loops > 0)[:, None]
    word, target = np.divmod(np.flatnonzero(on_both_sides), len(transitions))
    after = following[word, target]
    before = preceding[word, target]
    delta = after + before + self_loops[word]
    diagonal = transitions[target, target] - (target == classes[word]) * delta
    gains[word, target] += (
        _gain(diagonal, delta) - _gain(diagonal, after) - _gain(diagonal, before)
    )
    return gains


@dataclass(frozen=True)
class Clustering:
    """Clusters ``word_count`` word ids into ``class_count`` classes. The first ``fixed`` keep singleton classes."""

    word_count: int
    class_count: int
    fixed: int

    @property
    def _stripe_count(self) -> int:
        n_small, n_large = (
            -(-self.word_count // size)
            for size in (_SMALL_STRIPE_WORDS, _LARGE_STRIPE_WORDS)
        )
        return max(min(n_small, _ENOUGH_STRIPES), n_large)

    def _words(self, stripe: int) -> np.ndarray:
        return np.arange(stripe, self.word_count, self._stripe_count)

    def count_pairs(self, first: np.ndarray, second: np.ndarray) -> Columns:
        """Count a batch of bigrams, producing one :data:`STRIPE_SCHEMA` row per stripe."""
        stripe_cells = len(self._words(0)) * self.word_count

        def count_by_stripe(words: np.ndarray, neighbours: np.ndarray) -> list[bytes]:
            positions, stripes = np.divmod(words.astype(np.int64), self._stripe_count)
            cells = stripes * stripe_cells + positions * self.word_count + neighbours
            cells, counts = np.unique(cells, return_counts=True)
            bounds = np.searchsorted(
                cells, np.arange(1, self._stripe_count) * stripe_cells
            )
            return list(
                map(
                    _pack,
                    np.split(cells % stripe_cells, bounds),
                    np.split(counts, bounds),
                )
            )

        return (
            np.arange(self._stripe_count),
            count_by_stripe(first, second),
            count_by_stripe(second, first),
        )

    def add_up(self, partial_counts: DataFrame) -> DataFrame:
        """Sum the output of :meth:`count_pairs` into one row per stripe with a two-level tree aggregation."""

        def merge_counts(batches: Batches) -> Iterator[Columns]:
            for stripe, rows in groupby(iter_rows(batches), itemgetter(0)):
                buffers = [], []
                for row in rows:
                    for parts, packed in zip(buffers, row[1:], strict=True):
                        parts.append(_unpack(packed))
                        if (
                            sum(len(cells) for cells, _ in parts[1:])
                            >= _MAX_BUFFERED_CELLS
                        ):
                            parts[:] = [_sum_sparse_counts(parts)]
                yield [stripe], *[
                    [_pack(*_sum_sparse_counts(parts))] for parts in buffers
                ]

        def aggregate(df: DataFrame, task: Column) -> DataFrame:
            repartitioned = (
                df.withColumn("task", task.cast("int"))
                .repartitionById(num_partitions, "task")
                .drop("task")
            )
            return map_batches(
                repartitioned.sortWithinPartitions("stripe"),
                merge_counts,
                STRIPE_SCHEMA,
            )

        # Stripes are few and expensive, so assign them round-robin: hash partitioning would load tasks unevenly.
        num_partitions = get_shuffle_partitions(partial_counts.sparkSession)
        stripe = col("stripe")
        source_group = floor(spark_partition_id() / _FAN_IN)
        return aggregate(
            aggregate(partial_counts, stripe + source_group * self._stripe_count),
            stripe / _TURNS,
        )

    def _by_class(
        self, stripe: int, packed: bytes, classes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return neighbour counts by class (excluding self-loops) and self-loop counts for each word in a stripe."""
        words, (cells, counts) = self._words(stripe), _unpack(packed)
        positions = cells // self.word_count
        neighbours = cells - positions * self.word_count
        columns = np.where(
            neighbours == words[positions], self.class_count, classes[neighbours]
        )
        width = self.class_count + 1
        table = np.bincount(
            positions * width + columns, counts, len(words) * width
        ).reshape(-1, width)
        return table[:, :-1], table[:, -1]

    def transitions(self, stripes: DataFrame, classes: Broadcast) -> np.ndarray:
        """Compute the matrix of class-to-class transition counts."""

        def count_transitions(batches: Batches) -> Iterator[Columns]:
            totals = np.zeros(self.class_count**2)
            for stripe, followers in iter_rows(batches):
                cells, counts = _unpack(followers)
                positions = cells // self.word_count
                row_offsets = (
                    classes.value[self._words(stripe)].astype(np.int64)
                    * self.class_count
                )
                columns = classes.value[cells - positions * self.word_count]
                totals += np.bincount(
                    row_offsets[positions] + columns, counts, len(totals)
                )
            yield np.flatnonzero(totals), totals[totals != 0]

        partial_counts = map_batches(
            stripes.select("stripe", "followers"),
            count_transitions,
            "cell long, pairs double",
        )
        cells, pair_counts = (
            column.to_numpy()
            for column in partial_counts.groupBy("cell").sum("pairs").toArrow().columns
        )
        return (
            np.bincount(cells, pair_counts, self.class_count**2)
            .astype(float)
            .reshape(self.class_count, -1)
        )

    def _exchanged(
        self, stripes: DataFrame, classes: Broadcast, transitions: np.ndarray
    ) -> np.ndarray:
        """Return class assignments after moving each word in ``stripes`` to its best class.

        Every stripe starts from the same transition counts.
        """
        block_tokens = int(np.clip(transitions.sum() * _BLOCK_SHARE, 1, _BLOCK_TOKENS))

        def reassign_words(batches: Batches) -> Iterator[Columns]:
            for stripe, followers, precursors in iter_rows(batches):
                words = self._words(stripe)
                counts = transitions.copy()
                following, self_loops = self._by_class(stripe, followers, classes.value)
                preceding, _ = self._by_class(stripe, precursors, classes.value)
                assignments = classes.value[words]
                first_movable = np.searchsorted(words, self.fixed)
                token_counts = (following.sum(axis=1) + self_loops).astype(np.int64)
                for start, stop in balanced_ranges(
                    token_counts[first_movable:], block_tokens
                ):
                    block = slice(first_movable + start, first_movable + stop)
                    neighbours = following[block], preceding[block], self_loops[block]
                    gains = block_gains(counts, assignments[block], *neighbours)
                    counts -= _transition_counts(assignments[block], *neighbours)
                    assignments[block] = self.fixed + np.argmax(
                        gains[:, self.fixed :], axis=1
                    )
                    counts += _transition_counts(assignments[block], *neighbours)
                yield [stripe], [assignments.tobytes()]

        new_classes = classes.value.copy()
        for stripe, assignments in map_batches(
            stripes, reassign_words, "stripe int, classes binary"
        ).collect():
            new_classes[self._words(stripe)] = np.frombuffer(
                assignments, new_classes.dtype
            )
        return new_classes

    def fit(self, stripes: DataFrame, sweeps: int) -> tuple[np.ndarray, np.ndarray]:
        """Run ``sweeps`` passes and return the class assignments and transition counts with the highest likelihood."""
        sc = stripes.sparkSession.sparkContext
        free_classes = np.arange(self.fixed, self.class_count).astype(
            np.min_scalar_type(self.class_count - 1)
        )
        classes = np.tile(free_classes, self.word_count // len(free_classes) + 1)[
            : self.word_count
        ]
        classes[: self.fixed] = np.arange(self.fixed)
        classes_bc = sc.broadcast(classes)
        transitions = self.transitions(stripes, classes_bc)
        best = classes, transitions
        rounds = min(_TURNS, self._stripe_count)
        for step in range(sweeps * rounds):
            classes = self._exchanged(
                stripes.filter(col("stripe") % rounds == step % rounds),
                classes_bc,
                transitions,
            )
            classes_bc.destroy()
            classes_bc = sc.broadcast(classes)
            transitions = self.transitions(stripes, classes_bc)
            best = max(
                best, (classes, transitions), key=lambda state: log_likelihood(state[1])
            )
        classes_bc.destroy()
        return best


def _transition_counts(
    classes: np.ndarray,
    following: np.ndarray,
    preceding: np.ndarray,
    self_loops: np.ndarray,
) -> np.ndarray:
    """Return the transition counts contributed by a block of words assigned to ``classes``."""
    one_hot = np.eye(following.shape[1])[classes]
    return one_hot.T @ following + preceding.T @ one_hot + np.diag(self_loops @ one_hot)
