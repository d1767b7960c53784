"""Exact substring deduplication: remove byte strings that occur more than once in a corpus.

Corpus suffixes are partitioned by content (:mod:`yieldmart.llm.anchors`), so all occurrences of a window land
in the same small group of passages. Singleton passages contain no repeats, so their text is never fetched.
Identical passages are deduplicated and shuffled once, with a copy count. Tasks then build and merge per-shard
Burrows-Wheeler transforms of their groups (:mod:`yieldmart.llm.bwt`) to determine which bytes to remove.

Skewed groups that are too large for one task, such as those caused by boilerplate, are split recursively with
longer anchors. The final anchor is the full window, leaving one distinct passage per group, so no group is truncated.

Repeats can also be defined by word count, with word runs (n-grams) matched by hash. Removal only needs the runs
shorter than the byte window. To report all runs, the same search is anchored on word and whitespace tokens instead
of bytes (:mod:`yieldmart.llm.word_runs`), so it shuffles passages rather than one row per word.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    inline,
    length,
    lit,
    struct,
    substring,
)

from yieldmart.functions.columns import named
from yieldmart.llm.anchors import AnchoredPassages, split_passages
from yieldmart.llm.bwt import find_repeated_runs
from yieldmart.llm.corpus import (
    join_results,
    merge_spans,
    deduplicate_by_key,
    temp_column_name,
    text_key,
    text_or_empty,
)
from yieldmart.llm.tasks import (
    BATCH_BYTES,
    Batches,
    Columns,
    iter_rows,
    split_batches,
    map_batches,
    to_byte_buffer,
    staged,
    with_mapped_columns,
)
from yieldmart.llm.word_runs import (
    split_token_passages,
    hash_spans,
    repeated_word_spans,
    find_word_runs,
)
from yieldmart.operators.joins import join_lookup
from yieldmart.session import get_shuffle_partitions
from yieldmart.sinks.scratch import ScratchSpace, materialize

WINDOW_BYTES = 400
GROUP_BYTES = 2**20

# Whole groups are batched up to this size, at which their arrays still fit in a CPU core's cache.
_MERGE_BYTES = 2**17
# Text with very short words produces a run every two bytes, so it is processed in small batches.
_WORD_BATCH_BYTES = 2**19


def _batch_by_anchor(rows: Iterable[tuple]) -> Iterator[list[tuple]]:
    """Batch ``(anchor, data, ...)`` rows by size, keeping consecutive rows with the same anchor together."""
    batch, batch_bytes = [], 0
    for row in rows:
        if batch_bytes >= _MERGE_BYTES and row[0] != batch[-1][0]:
            yield batch
            batch, batch_bytes = [], 0
        batch.append(row)
        batch_bytes += len(row[1])
    if batch:
        yield batch


def _merge_adjacent_runs(runs: DataFrame) -> DataFrame:
    """Merge adjacent runs before they are joined back to every copy of their passage."""
    spans = merge_spans(runs.withColumn("end", col("start") + col("windows")), "spans")
    return spans.select("key", inline("spans")).select(
        "key", "start", col("end") - col("start")
    )


def _anchor_lengths(window: int) -> list[int]:
    return sorted({-(-window // 4), window - window // 16, window})


def _filter_repeat_candidates(passages: DataFrame) -> DataFrame:
    """Keep passages whose anchor repeats. Most are singletons, and counting anchors is the cheapest way to drop them."""
    groups = passages.groupBy("anchor").agg(
        ((F.sum("copies") > 1) | bool_or("recurs")).alias("is_suspect")
    )
    return join_lookup(passages, groups.filter("is_suspect").select("anchor"), "anchor")


@dataclass(frozen=True)
class _RepeatSearch:
    """Recursive repeat search over ``key, data, copies`` rows: full texts first, then passages of oversized groups.

    ``partition`` splits texts into passages by anchors of a given length, and ``match`` finds repeats in passages.
    """

    scratch: ScratchSpace
    window: int
    group_bytes: int
    partition: Callable[[np.ndarray, np.ndarray, int], AnchoredPassages]
    match: Callable[
        [Sequence[bytes], np.ndarray], tuple[np.ndarray, np.ndarray, np.ndarray]
    ]
    slice_bytes: int = BATCH_BYTES

    def _passages(self, texts: DataFrame, anchor_length: int) -> DataFrame:
        window = self.window
        partition = self.partition
        slice_bytes = self.slice_bytes

        def extract_passages(batches: Batches) -> Iterator[Columns]:
            for batch in split_batches(batches, slice_bytes):
                data, offsets = to_byte_buffer(batch["data"])
                passages = partition(data, offsets, anchor_length)
                starts = offsets[passages.texts] + passages.starts
                hashes = hash_spans(
                    data, starts, starts + passages.windows + window - 1
                )
                yield batch["key"].take(passages.texts), batch["copies"].take(
                    passages.texts
                ), hashes, *passages[1:]

        schema = "key binary, copies long, variant binary, start int, windows int, anchor long, recurs boolean"
        return map_batches(
            texts.select("data", "key", "copies"), extract_passages, schema
        )

    def _suspects(self, passages: DataFrame) -> DataFrame:
        """Deduplicate candidate passages, keeping one source location for each."""
        variants = passages.groupBy("anchor", "variant", "windows").agg(
            F.sum("copies").alias("copies"),
            F.min(struct("key", "start")).alias("source"),
        )
        # A single passage is only oversized if it has very long words, which splitting again would just duplicate.
        is_large = (F.sum(col("windows") + (self.window - 1)) > self.group_bytes) & (
            count("*") > 1
        )
        candidates = join_lookup(
            variants,
            variants.groupBy("anchor").agg(is_large.alias("is_large")),
            "anchor",
        )
        return candidates.select(
            "anchor", "variant", "windows", "copies", "is_large", "source.*"
        )

    def _with_data(self, candidates: DataFrame, texts: DataFrame) -> DataFrame:
        """Fetch each candidate passage's bytes from the deduplicated texts."""
        candidates_by_key = candidates.groupBy("key").agg(
            collect_list(struct(*candidates.drop("key").columns)).alias("wanted")
        )
        joined = (
            deduplicate_by_key(texts.select("key", "data"), "key")
            .join(candidates_by_key, "key")
            .select("data", inline("wanted"))
        )
        passage = substring(
            "data", col("start") + 1, col("windows") + (self.window - 1)
        )
        return joined.select(
            "anchor", passage.alias("data"), "variant", "copies", "is_large"
        )

    def _merged(self, variants: DataFrame) -> DataFrame:
        match = self.match

        def match_partition(batches: Batches) -> Iterator[Columns]:
            for rows in _batch_by_anchor(iter_rows(batches)):
                _, passages, keys, copies = zip(*rows, strict=True)
                passage_indices, starts, counts = match(passages, np.array(copies))
                yield pa.array(keys).take(passage_indices), starts, counts

        repartitioned = variants.repartition(
            get_shuffle_partitions(variants.sparkSession), "anchor"
        )
        grouped = repartitioned.sortWithinPartitions("anchor").select(
            "anchor", "data", "variant", "copies"
        )
        return map_batches(
            grouped, match_partition, "key binary, start int, windows int"
        )

    def runs(self, texts: DataFrame, anchor_lengths: Sequence[int]) -> DataFrame:
        """Return the runs of repeated windows in each text as ``key, start, windows``."""
        anchor_length, *remaining_lengths = anchor_lengths
        passages = self.scratch.keep(
            _filter_repeat_candidates(
                self.scratch.keep(self._passages(texts, anchor_length))
            )
        )
        candidates = self.scratch.keep(self._suspects(passages))
        variants, metrics = self.scratch.keep_measured(
            self._with_data(candidates, texts), large=count_if("is_large")
        )
        if metrics["large"] and remaining_lengths:
            oversized = variants.filter("is_large").withColumnRenamed("variant", "key")
            matches = self._merged(variants.filter(~col("is_large"))).union(
                _merge_adjacent_runs(self.runs(oversized, remaining_lengths))
            )
        else:
            matches = self._merged(variants)
        variant_runs = self.scratch.keep(matches.toDF("variant", "shift", "windows"))
        passage_runs = join_lookup(
            passages.select("key", "variant", "start"), variant_runs, "variant"
        )
        return passage_runs.select(
            "key", (col("start") + col("shift")).alias("start"), "windows"
        )


def _short_word_runs(texts: DataFrame, words: int, window: int) -> DataFrame:
    """Return ``key, start, end`` and a hash for each run of ``words`` whole words shorter than ``window`` bytes."""

    def extract_short_runs(batches: Batches) -> Iterator[Columns]:
        for batch in split_batches(batches, _WORD_BATCH_BYTES):
            data, offsets = to_byte_buffer(batch["data"])
            text_indices, starts, ends = find_word_runs(data, offsets, words)
            is_short = ends - starts < window
            text_indices = text_indices[is_short]
            starts = starts[is_short]
            ends = ends[is_short]
            hashes = hash_spans(data, starts, ends)
            yield batch["key"].take(text_indices), starts - offsets[
                text_indices
            ], ends - offsets[text_indices], hashes

    return map_batches(
        texts.select("data", "key"),
        extract_short_runs,
        "key binary, start int, end int, variant binary",
    )


def _keyed_texts(docs: DataFrame) -> DataFrame:
    return docs.select(
        text_key().alias("key"),
        col("text").cast("binary").alias("data"),
        lit(1).alias("copies"),
    )


def _spans_by_text(
    docs: DataFrame,
    window: int,
    group_bytes: int,
    output_col: str,
    words: int | None = None,
) -> DataFrame:
    if window < 1:
        raise ValueError("A window has at least one byte.")
    if words is not None and words < 1:
        raise ValueError("A run has at least one word.")
    texts = _keyed_texts(docs)
    with staged(docs.sparkSession, "repeats") as scratch:
        search = _RepeatSearch(
            scratch,
            window,
            group_bytes,
            partition=lambda data, offsets, anchor_length: split_passages(
                data, offsets, window, anchor_length
            ),
            match=lambda passages, copies: find_repeated_runs(passages, copies, window),
        )
        runs = search.runs(
            texts.filter(length("data") >= window), _anchor_lengths(window)
        )
        spans = runs.select(
            "key", "start", (col("start") + col("windows") + (window - 1)).alias("end")
        )
        if words is not None:
            short_runs = scratch.keep(_short_word_runs(texts, words, window))
            duplicate_hashes = (
                short_runs.groupBy("variant").count().filter(col("count") > 1)
            )
            spans = spans.union(
                join_lookup(short_runs, duplicate_hashes, "variant").select(
                    "key", "start", "end"
                )
            )
        return materialize(merge_spans(spans.distinct(), output_col), "repeated-spans")


def _word_spans_by_text(
    docs: DataFrame, words: int, group_bytes: int, output_col: str
) -> DataFrame:
    if words < 1:
        raise ValueError("A run has at least one word.")
    # A run's tokens are its words and the whitespace between them. Its byte length varies, so spans use a 1-byte window.
    token_count = 2 * words - 1
    with staged(docs.sparkSession, "repeated-words") as scratch:
        search = _RepeatSearch(
            scratch,
            window=1,
            group_bytes=group_bytes,
            partition=lambda data, offsets, anchor_length: split_token_passages(
                data, offsets, token_count, anchor_length
            ),
            match=lambda passages, copies: repeated_word_spans(passages, copies, words),
            slice_bytes=_WORD_BATCH_BYTES,
        )
        runs = search.runs(
            _keyed_texts(docs).filter(length("data") >= token_count),
            _anchor_lengths(token_count),
        )
        spans = runs.select(
            "key", "start", (col("start") + col("windows")).alias("end")
        )
        return materialize(
            merge_spans(spans.distinct(), output_col), "repeated-word-spans"
        )


def find_repeats(
    docs: DataFrame,
    window: int = WINDOW_BYTES,
    group_bytes: int = GROUP_BYTES,
    passage_words: int | None = None,
) -> DataFrame:
    """Return ``docs`` with the repeated spans of ``text`` in ``repeats`` and the remaining bytes in ``kept``.

    ``repeats`` holds the maximal UTF-8 byte ranges (``start``, exclusive ``end``) covered by a substring of
    ``window`` bytes that also occurs at another position, in the same text or another. All occurrences count,
    including the first, and matches never cross text boundaries. ``group_bytes`` limits task memory and does
    not affect the result.

    If ``passage_words`` is set, a ``passages`` column holds the maximal ranges covered by exact duplicate runs of
    that many whole words, regardless of byte length. These are only reported and do not affect ``kept``.

    Null text is treated as empty, texts shorter than the window are kept intact, and long texts are searched in
    full. Duplicate rows count as repeats of each other and are all retained. No id column is required. Empty
    input returns no rows. Other columns pass through unless they share a name with an output column.
    """

    def compute_kept_bytes(texts: pa.Array, repeats: pa.Array) -> Columns:
        return [
            repeats,
            [b"".join(parts) for parts in _split_around_repeats(texts, repeats)],
        ]

    spans = _spans_by_text(docs, window, group_bytes, "repeats")
    if passage_words is None:
        annotated = join_results(docs, text_key(), spans)
    else:
        spans = spans.join(
            _word_spans_by_text(docs, passage_words, group_bytes, "passages"),
            "key",
            "full",
        )
        annotated = join_results(docs, text_key(), spans).withColumn(
            "passages", coalesce("passages", array())
        )
    inputs = [text_or_empty(), coalesce("repeats", array())]
    return with_mapped_columns(
        annotated,
        inputs,
        compute_kept_bytes,
        "repeats array<struct<start: int, end: int>>, kept binary",
    )


def remove_repeats(
    docs: DataFrame,
    window: int = WINDOW_BYTES,
    group_bytes: int = GROUP_BYTES,
    words: int | None = None,
) -> DataFrame:
    """Remove the repeated spans found by :func:`find_repeats` from each ``text``.

    If ``words`` is set, exact duplicate runs of that many whole words are also removed, regardless of byte
    length. Words are delimited by ASCII whitespace.

    Partially removed characters are dropped entirely, so the result is valid UTF-8. Null texts, texts without
    repeats and all other columns are unchanged.
    """

    def strip_repeats(texts: pa.Array, repeats: pa.Array) -> Columns:
        cleaned_texts = [
            "".join(part.decode(errors="ignore") for part in parts)
            for parts in _split_around_repeats(texts, repeats)
        ]
        return [
            pa.array(
                cleaned_texts,
                pa.string(),
                mask=texts.is_null().to_numpy(zero_copy_only=False),
            )
        ]

    spans_col = temp_column_name("repeats")
    annotated = join_results(
        docs, text_key(), _spans_by_text(docs, window, group_bytes, spans_col, words)
    )
    cleaned = with_mapped_columns(
        annotated,
        [col("text"), coalesce(spans_col, array())],
        strip_repeats,
        "text string",
        drop=[spans_col],
    )
    return cleaned.select(*map(named, docs.columns))


def _split_around_repeats(texts: pa.Array, repeats: pa.Array) -> Iterator[list[bytes]]:
    """Yield each text's byte segments before, between and after its repeated spans."""
    for data, spans in zip(
        texts.cast(pa.large_binary()).fill_null(b"").to_pylist(),
        repeats.to_pylist(),
        strict=True,
    ):
        bounds = [
            0,
            *[offset for span in spans for offset in (span["start"], span["end"])],
            len(data),
        ]
        yield [
            data[start:stop]
            for start, stop in zip(bounds[::2], bounds[1::2], strict=True)
        ]
