"""Score texts with a class-based bigram model: P(word | previous) = P(class | previous class) P(word | class).

Counts cover all training texts, and :mod:`yieldmart.llm.exchange` assigns a class to every training word. Unseen
words have a dedicated class. The full vocabulary stays in a DataFrame: only a bounded lexicon of word strings is
broadcast, and out-of-lexicon words are resolved with a join.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    desc,
    from_json,
    lag,
    least,
    lit,
    log10,
    monotonically_increasing_id,
    octet_length,
    posexplode,
    spark_partition_id,
    stack,
    struct,
    when,
)

from yieldmart.llm.corpus import join_results, temp_column_name
from yieldmart.llm.exchange import STRIPE_SCHEMA, Clustering
from yieldmart.llm.tasks import (
    Batches,
    Columns,
    from_byte_buffer,
    split_batches,
    map_batches,
    sizes_to_offsets,
    to_byte_buffer,
    staged,
    with_mapped_columns,
)
from yieldmart.operators.joins import join_lookup
from yieldmart.sinks.scratch import ScratchSpace, materialize

# Additive smoothing for every word count, the single count shared by unseen words, and every class transition count.
SMOOTHING = 0.5

# Special symbols with dedicated classes: end of text (also used as start of text) and any unseen word.
_END, _UNSEEN = 0, 1
_NUM_SPECIAL_SYMBOLS = 2
# Placeholder for the symbol or class of an out-of-lexicon word until a join resolves it.
_OUT_OF_LEXICON = -1
# Longer words are excluded from the lexicon to bound its size in bytes.
_LEXICON_WORD_BYTES = 48
# Joined bigrams are counted in batches of this size, because each batch emits a row for every stripe.
_PAIR_BATCH_SIZE = 2**19


@dataclass(frozen=True)
class ModelSettings:
    """Training settings. ``lexicon_words`` trades broadcast size for join cost without affecting classes or scores."""

    classes: int = 64
    lexicon_words: int = 2**18
    sweeps: int = 3


@dataclass(frozen=True)
class ClassModel:
    """A trained model. ``vocabulary`` has every training ``word`` with its ``count`` and its ``class``."""

    vocabulary: DataFrame
    lexicon: Broadcast
    lexicon_counts: np.ndarray
    lexicon_classes: np.ndarray
    class_sizes: np.ndarray
    transitions: np.ndarray
    distinct_words: int

    @property
    def train_tokens(self) -> int:
        return int(self.transitions.sum())

    @property
    def unigram_mass(self) -> float:
        """The total smoothed token count: all words, the end token if any text was seen, and the unseen token."""
        return self.train_tokens + SMOOTHING * (
            self.distinct_words + (self.train_tokens > 0) + 1
        )

    def step_scores(self) -> np.ndarray:
        """Return a token's log10 probability minus its log10 smoothed count, indexed by previous and current class."""
        in_use = self.class_sizes > 0
        smoothed = self.transitions + SMOOTHING
        class_probs = smoothed / smoothed[:, in_use].sum(axis=1, keepdims=True)
        return np.log10(
            class_probs
            / (
                self.transitions.sum(axis=0)
                + SMOOTHING * np.maximum(self.class_sizes, 1)
            )
        )


class _TokenizedTexts(NamedTuple):
    """Dictionary-encoded texts: the ``distinct`` words, each word's index into them, and each text's start offset."""

    distinct: pa.Array
    indices: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> _TokenizedTexts:
        # Arrow lower-cases the wrong bytes of a slice that has been cast, unless its offsets start at zero.
        rebased = from_byte_buffer(*to_byte_buffer(texts)).view(pa.large_string())
        split = pc.ascii_split_whitespace(pc.ascii_lower(rebased))
        is_word = pc.binary_length(split.values).to_numpy() > 0
        words = split.values.filter(is_word).dictionary_encode()
        return cls(
            words.dictionary,
            words.indices.to_numpy(),
            sizes_to_offsets(is_word)[split.offsets.to_numpy()],
        )

    def ranks(self, lexicon: pa.Array) -> np.ndarray:
        """Return each word's index in the lexicon, or ``len(lexicon)`` if it is missing."""
        return (
            pc.index_in(self.distinct, lexicon)
            .fill_null(len(lexicon))
            .to_numpy()[self.indices]
        )

    def tokens(self, ranks: np.ndarray, labels: np.ndarray) -> np.ndarray:
        """Map words to their lexicon ``labels`` or ``_OUT_OF_LEXICON``, appending an end token to each text."""
        return np.insert(
            np.append(labels.astype(np.int64), _OUT_OF_LEXICON)[ranks],
            self.offsets[1:],
            _END,
        )


def _count_words(texts: DataFrame) -> DataFrame:
    def count_per_batch(batches: Batches) -> Iterator[Columns]:
        for batch in split_batches(batches):
            words = _TokenizedTexts.of(batch["text"])
            yield words.distinct, np.bincount(words.indices)

    return (
        map_batches(texts, count_per_batch, "word string, count long")
        .groupBy("word")
        .agg(F.sum("count").alias("count"))
    )


def _assign_symbols(
    word_counts: DataFrame, scratch: ScratchSpace
) -> tuple[DataFrame, int]:
    """Assign consecutive ``symbol`` ids in lexicon order. Return the indexed words and the vocabulary size."""
    ordered = word_counts.orderBy(
        octet_length("word") > _LEXICON_WORD_BYTES, desc("count"), "word"
    )
    with_ids = scratch.keep(
        ordered.withColumns(
            {"part": spark_partition_id(), "id": monotonically_increasing_id()}
        )
    )
    parts = sorted(
        with_ids.groupBy("part")
        .agg(F.min("id").alias("first"), count("*").alias("words"))
        .collect()
    )
    starts = sizes_to_offsets([part.words for part in parts]).tolist()
    offsets = {
        part.part: _NUM_SPECIAL_SYMBOLS + start - part.first
        for part, start in zip(parts, starts, strict=False)
    }
    offset = _array_literal(
        [offsets.get(part) for part in range(max(offsets, default=0) + 1)], "long"
    )[col("part")]
    return (
        with_ids.select("word", "count", (col("id") + offset).alias("symbol")),
        starts[-1],
    )


def _array_literal(values: list, element_type: str) -> Column:
    """Build an array that appears in the query plan as a single literal, regardless of its length."""
    return from_json(lit(json.dumps(values)), f"array<{element_type}>")


def _lexicon_bigrams(
    texts: DataFrame, lexicon: Broadcast, clustering: Clustering
) -> DataFrame:
    """Return per-stripe counts of the bigrams that the broadcast lexicon resolves without a join."""

    def count_bigrams(batches: Batches) -> Iterator[Columns]:
        for batch in split_batches(batches):
            words = _TokenizedTexts.of(batch["text"])
            second = words.tokens(
                words.ranks(lexicon.value),
                np.arange(len(lexicon.value)) + _NUM_SPECIAL_SYMBOLS,
            )
            first = np.roll(second, 1)
            in_lexicon = (first != _OUT_OF_LEXICON) & (second != _OUT_OF_LEXICON)
            yield clustering.count_pairs(first[in_lexicon], second[in_lexicon])

    return map_batches(texts, count_bigrams, STRIPE_SCHEMA)


def _out_of_lexicon_bigrams(
    texts: DataFrame,
    lexicon: Broadcast,
    clustering: Clustering,
    indexed_words: DataFrame,
    scratch: ScratchSpace,
) -> DataFrame:
    """Return per-stripe counts of bigrams with an out-of-lexicon word. If both are, only the first emits the bigram."""

    def find_unresolved(batches: Batches) -> Iterator[Columns]:
        for batch in split_batches(batches):
            words = _TokenizedTexts.of(batch["text"])
            ranks = words.ranks(lexicon.value)
            tokens = words.tokens(
                ranks, np.arange(len(lexicon.value)) + _NUM_SPECIAL_SYMBOLS
            )
            positions = np.flatnonzero(tokens == _OUT_OF_LEXICON)
            before = tokens[positions - 1]
            after = tokens[positions + 1]
            indices = words.indices[ranks == len(lexicon.value)]
            next_words = words.distinct.take(
                pa.array(np.roll(indices, -1), mask=after != _OUT_OF_LEXICON)
            )
            yield words.distinct.take(indices), before, after, next_words

    def count_bigrams(batches: Batches) -> Iterator[Columns]:
        pending, size = [], 0
        for batch in batches:
            pending.append(np.stack([column.to_numpy() for column in batch.columns]))
            size += len(batch)
            if size >= _PAIR_BATCH_SIZE:
                yield clustering.count_pairs(*np.hstack(pending))
                pending, size = [], 0
        if pending:
            yield clustering.count_pairs(*np.hstack(pending))

    symbols = indexed_words.select("word", "symbol")
    unresolved = map_batches(
        texts, find_unresolved, "word string, before long, after long, next_word string"
    )
    joined = join_lookup(unresolved, symbols.withColumnRenamed("symbol", "own"), "word")
    resolved = scratch.keep(
        joined.select("before", "own", "after", col("next_word").alias("word"))
    )
    bigrams = resolved.select(
        stack(lit(2), "before", "own", "own", "after").alias("first", "second")
    )
    both_missing = join_lookup(
        resolved.filter(col("after") == _OUT_OF_LEXICON), symbols, "word"
    ).select("own", "symbol")
    return map_batches(
        bigrams.filter(least("first", "second") != _OUT_OF_LEXICON).union(both_missing),
        count_bigrams,
        STRIPE_SCHEMA,
    )


def _with_classes(indexed_words: DataFrame, classes: np.ndarray) -> DataFrame:
    """Replace each word's symbol with its class and materialize the vocabulary."""
    classes_bc = indexed_words.sparkSession.sparkContext.broadcast(classes)

    def assign_classes(batches: Batches) -> Iterator[Columns]:
        for batch in batches:
            yield batch["word"], batch["count"], classes_bc.value[
                batch["symbol"].to_numpy()
            ]

    vocabulary = materialize(
        map_batches(
            indexed_words, assign_classes, "word string, count long, class int"
        ),
        "vocabulary",
    )
    classes_bc.destroy()
    return vocabulary


def train_class_model(
    docs: DataFrame, settings: ModelSettings | None = None
) -> ClassModel:
    """Train a model on the ``text`` column of ``docs``.

    Texts are split on ASCII whitespace, with A-Z lower-cased and one end token appended. A null text is treated
    as empty, and duplicate rows are each counted. Words with equal counts are ranked lexicographically. Empty
    input produces a model with an empty vocabulary that still gives every text a finite score.
    """
    settings = settings or ModelSettings()
    spark = docs.sparkSession
    texts = docs.select("text")
    with staged(spark, "word-pairs") as scratch:
        indexed_words, distinct_words = _assign_symbols(_count_words(texts), scratch)
        top_words = indexed_words.filter(
            col("symbol") < settings.lexicon_words + _NUM_SPECIAL_SYMBOLS
        )
        lexicon_table = (
            top_words.filter(octet_length("word") <= _LEXICON_WORD_BYTES)
            .toArrow()
            .sort_by("symbol")
        )
        lexicon = spark.sparkContext.broadcast(
            lexicon_table["word"].cast(pa.large_string()).combine_chunks()
        )
        clustering = Clustering(
            distinct_words + _NUM_SPECIAL_SYMBOLS,
            settings.classes + _NUM_SPECIAL_SYMBOLS,
            _NUM_SPECIAL_SYMBOLS,
        )
        bigrams = _lexicon_bigrams(texts, lexicon, clustering)
        if distinct_words > len(lexicon_table):
            bigrams = bigrams.union(
                _out_of_lexicon_bigrams(
                    texts, lexicon, clustering, indexed_words, scratch
                )
            )
        classes, transitions = clustering.fit(
            scratch.keep(clustering.add_up(bigrams)), settings.sweeps
        )
        vocabulary = _with_classes(indexed_words, classes)
    counts = lexicon_table["count"].to_numpy()
    lexicon_classes = classes[lexicon_table["symbol"].to_numpy()]
    class_sizes = np.array(
        [np.count_nonzero(classes == class_id) for class_id in range(len(transitions))]
    )
    return ClassModel(
        vocabulary,
        lexicon,
        counts,
        lexicon_classes,
        class_sizes,
        transitions,
        distinct_words,
    )


def _partial_scores(docs: DataFrame, model: ClassModel, output_col: str) -> DataFrame:
    """Replace ``text`` with partial scores from the broadcast lexicon, listing out-of-lexicon words in ``open``.

    Each listed word carries the classes ``before`` and ``after`` it. Transitions to and from it are scored later.
    """
    lexicon = model.lexicon
    classes = model.lexicon_classes
    step_scores = model.step_scores()
    log_counts = np.append(np.log10(model.lexicon_counts + SMOOTHING), 0)

    def score_batch(texts: pa.Array) -> Columns:
        words = _TokenizedTexts.of(texts)
        ranks = words.ranks(lexicon.value)
        sizes = np.diff(words.offsets)
        rows = np.arange(len(texts))
        current = words.tokens(ranks, classes)
        previous = np.roll(current, 1)
        known_steps = np.where(
            (previous == _OUT_OF_LEXICON) | (current == _OUT_OF_LEXICON),
            0,
            step_scores[previous, current],
        )
        step_sums = np.bincount(np.repeat(rows, sizes + 1), known_steps)
        log_count_sums = np.bincount(
            np.repeat(rows, sizes), log_counts[ranks], len(texts)
        ).astype(float)
        word_pos = np.flatnonzero(ranks == len(lexicon.value))
        token_pos = np.flatnonzero(current == _OUT_OF_LEXICON)
        fields = [
            words.distinct.take(words.indices[word_pos]),
            previous[token_pos],
            current[token_pos + 1],
        ]
        unresolved = pa.StructArray.from_arrays(fields, ["word", "before", "after"])
        unresolved_by_text = pa.ListArray.from_arrays(
            np.searchsorted(word_pos, words.offsets), unresolved
        )
        return [
            pa.StructArray.from_arrays(
                [sizes, step_sums, log_count_sums, unresolved_by_text],
                ["words", "steps", "log_counts", "open"],
            )
        ]

    word_type = "struct<word: string, before: int, after: int>"
    schema = f"{output_col} struct<words: long, steps: double, log_counts: double, open: array<{word_type}>>"
    return with_mapped_columns(docs, [col("text")], score_batch, schema, drop=["text"])


def _out_of_lexicon_scores(
    unresolved: DataFrame, model: ClassModel, output_col: str
) -> DataFrame:
    """Sum the score contributions of out-of-lexicon words for each text ``key``."""
    step_scores = _array_literal(model.step_scores().tolist(), "array<double>")
    current = coalesce("class", lit(_UNSEEN))
    before = col("before")
    after = col("after")
    previous = when(before != _OUT_OF_LEXICON, before).otherwise(
        lag(current).over(Window.partitionBy("key").orderBy("place"))
    )
    steps = step_scores[col("previous")][current] + when(
        after != _OUT_OF_LEXICON, step_scores[current][after]
    ).otherwise(0)
    sums = struct(
        F.sum(steps).alias("steps"),
        F.sum(log10(coalesce("count", lit(0)) + SMOOTHING)).alias("log_counts"),
        count_if(col("count").isNull()).alias("unknown"),
    )
    joined = join_lookup(unresolved, model.vocabulary, "word", "left")
    return (
        joined.withColumn("previous", previous)
        .groupBy("key")
        .agg(sums.alias(output_col))
    )


def score_texts(docs: DataFrame, model: ClassModel) -> DataFrame:
    """Replace each row's ``text`` with its ``score`` (log10 probability) and ``perplexity``.

    Also adds ``n_tokens``, ``n_known`` (tokens seen in training), and ``base_score`` (from a smoothed unigram
    model on the same counts). A null or empty text is scored as a single end token, and long texts are not
    truncated. Duplicate rows are preserved, no id column is required, and empty input returns no rows. Other
    columns pass through unless an output column has the same name.
    """
    row_id = temp_column_name("row")
    partial_name = temp_column_name("partial")
    joined_name = temp_column_name("joined")
    with_ids = _partial_scores(docs, model, partial_name).withColumn(
        row_id, monotonically_increasing_id()
    )
    scored = materialize(with_ids, "partial-scores")
    partial = col(partial_name)
    joined = col(joined_name)

    unresolved = scored.select(
        col(row_id).alias("key"), posexplode(partial.open).alias("place", "open")
    )
    lookup_scores = _out_of_lexicon_scores(
        unresolved.select("key", "place", "open.*"), model, joined_name
    )

    end_count = float(model.transitions[:, _END].sum())
    n_tokens = partial.words + 1
    log_counts = (
        partial.log_counts
        + coalesce(joined.log_counts, lit(0))
        + log10(lit(end_count + SMOOTHING))
    )
    score = log_counts + partial.steps + coalesce(joined.steps, lit(0))
    results = {
        "n_tokens": n_tokens,
        "n_known": partial.words
        - coalesce(joined.unknown, lit(0))
        + int(end_count > 0),
        "base_score": log_counts - n_tokens * log10(lit(model.unigram_mass)),
        "score": score,
        "perplexity": F.pow(10, -score / n_tokens),
    }
    return (
        join_results(scored, col(row_id), lookup_scores)
        .withColumns(results)
        .drop(row_id, partial_name, joined_name)
    )
