"""Pack tokenised documents into training sequences using shortest-pack-first histogram packing.

The algorithm follows Krell et al. (2021). Planning uses only the histogram of chunk lengths, so its cost
depends on the sequence length rather than the corpus size. The plan lists packing patterns and their counts,
and each chunk is assigned a slot by its rank among chunks of the same length.
"""

from __future__ import annotations

import heapq
from collections import Counter
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_count,
    broadcast,
    call_function,
    col,
    collect_list,
    concat,
    lit,
    rpad,
    sort_array,
    struct,
    when,
)

from yieldmart.llm.bpe import ENCODE_BATCH_BYTES, Vocabulary
from yieldmart.llm.corpus import with_group_row_number, temp_column_name
from yieldmart.llm.tasks import (
    Batches,
    Columns,
    from_byte_buffer,
    split_batches,
    map_batches,
    sizes_to_offsets,
)
from yieldmart.sinks.scratch import materialize

SEQUENCE_LENGTH = 2048
END_ID = 1
# Token ids are stored as little-endian uint32, so a trainer can memory-map them directly.
ID_TYPE = np.dtype("<u4")

# The ordered (length, repeats) pairs that describe the chunks in a sequence.
PackPattern = tuple[tuple[int, int], ...]


class _SlotRange(NamedTuple):
    """Slots for a rank range of equal-length chunks, with ``repeats`` slots in each consecutive sequence."""

    length: int
    first_rank: int
    end_rank: int
    first_sequence: int
    repeats: int
    offset: int


def chunk_documents(
    docs: DataFrame,
    vocabulary: Vocabulary,
    capacity: int = SEQUENCE_LENGTH,
    end_id: int = END_ID,
) -> DataFrame:
    """Tokenise each text, append ``end_id``, and split the ids into chunks of ``capacity`` plus any remainder.

    Returns ``doc_id, start, length, doc_tokens, ids``. A null or empty text produces one chunk with only the
    end id. Duplicate rows produce duplicate chunks, a null ``doc_id`` stays null, and other columns are ignored.
    """
    broadcast_vocabulary = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def chunk_batches(batches: Batches) -> Iterator[Columns]:
        for batch in split_batches(batches, ENCODE_BATCH_BYTES):
            encoded = broadcast_vocabulary.value.encode(batch["text"])
            offsets = encoded.offsets.to_numpy()
            ids = np.insert(encoded.values.to_numpy(), offsets[1:], end_id).astype(
                ID_TYPE
            )
            doc_tokens = np.diff(offsets) + 1
            chunk_counts = -(-doc_tokens // capacity)
            doc_indices = np.repeat(np.arange(len(batch)), chunk_counts)
            starts = (
                np.arange(len(doc_indices))
                - sizes_to_offsets(chunk_counts)[doc_indices]
            ) * capacity
            lengths = np.minimum(doc_tokens[doc_indices] - starts, capacity)
            chunks = from_byte_buffer(ids, sizes_to_offsets(lengths) * ID_TYPE.itemsize)
            yield batch["doc_id"].take(doc_indices), starts, lengths, doc_tokens[
                doc_indices
            ], chunks

    schema = "doc_id long, start long, length long, doc_tokens long, ids binary"
    return map_batches(
        docs.select("text", docs.doc_id.cast("long")), chunk_batches, schema
    )


def plan_packs(
    histogram: Mapping[int, int], capacity: int
) -> list[tuple[PackPattern, int]]:
    """Return (pattern, sequence count) pairs that exactly cover the chunks in ``histogram``.

    Chunks are assigned longest first to the currently shortest packs. When those have no room, new packs
    are created and filled with as many chunks of that length as fit.
    """
    packs: list[tuple[int, PackPattern, int]] = []

    def extend_packs(
        used: int, pattern: PackPattern, count: int, length: int, repeats: int
    ) -> None:
        if count and repeats:
            prev_repeats = pattern[-1][1] if pattern and pattern[-1][0] == length else 0
            new_pattern = (
                *(pattern[:-1] if prev_repeats else pattern),
                (length, prev_repeats + repeats),
            )
            heapq.heappush(packs, (used + length * repeats, new_pattern, count))

    for length, unassigned in sorted(histogram.items(), reverse=True):
        while unassigned and packs and packs[0][0] + length <= capacity:
            used, pattern, count = heapq.heappop(packs)
            if count > unassigned:
                heapq.heappush(packs, (used, pattern, count - unassigned))
            extend_packs(used, pattern, min(count, unassigned), length, 1)
            unassigned -= min(count, unassigned)
        full_packs, remainder = divmod(unassigned, capacity // length)
        extend_packs(0, (), full_packs, length, capacity // length)
        extend_packs(0, (), 1, length, remainder)
    return [(pattern, count) for _, pattern, count in sorted(packs, reverse=True)]


def _iter_slot_ranges(plan: list[tuple[PackPattern, int]]) -> Iterator[_SlotRange]:
    ranks, sequence_id = Counter(), 0
    for pattern, count in plan:
        offset = 0
        for length, repeats in pattern:
            yield _SlotRange(
                length,
                ranks[length],
                ranks[length] + count * repeats,
                sequence_id,
                repeats,
                offset,
            )
            ranks[length] += count * repeats
            offset += length * repeats
        sequence_id += count


def pack_pieces(chunks: DataFrame, capacity: int = SEQUENCE_LENGTH) -> DataFrame:
    """Assign each chunk from :func:`chunk_documents` a ``sequence_id`` and an ``offset`` within that sequence.

    Only ``doc_id``, ``start`` and ``length`` are read; other columns pass through unless an output column
    overwrites them. Chunks of equal length are ordered by a hash of their id and start, and duplicate rows get
    separate slots. An empty input produces no rows. Raises ``ValueError`` if a length is null or outside 1 to
    ``capacity``. The broadcast plan has at most three patterns per length.
    """
    chunks = materialize(chunks, "pieces")
    histogram = dict(chunks.groupBy("length").count().collect())
    if not histogram.keys() <= set(range(1, capacity + 1)):
        raise ValueError(f"Pieces must have 1 to {capacity} tokens.")
    table = np.array(
        list(_iter_slot_ranges(plan_packs(histogram, capacity))), np.int64
    ).reshape(-1, len(_SlotRange._fields))
    slot_name = temp_column_name("slot")
    rank_name = temp_column_name("rank")
    slots = chunks.sparkSession.createDataFrame(
        pa.table(list(table.T), names=list(_SlotRange._fields))
    )
    slot, rank = col(slot_name), col(rank_name)
    join_condition = (
        (col("length") == slot.length)
        & (rank >= slot.first_rank)
        & (rank < slot.end_rank)
    )
    ranked = with_group_row_number(chunks, "length", ["doc_id", "start"], rank_name)
    joined = ranked.join(
        broadcast(slots.select(struct("*").alias(slot_name))), join_condition
    )
    slot_index = rank - slot.first_rank
    output_columns = {
        "sequence_id": slot.first_sequence
        + call_function("div", slot_index, slot.repeats),
        "offset": slot.offset + slot_index % slot.repeats * slot.length,
    }
    return joined.withColumns(output_columns).drop(slot_name, rank_name)


def assemble_sequences(
    packed: DataFrame, capacity: int = SEQUENCE_LENGTH, pad_id: int = 0
) -> DataFrame:
    """Return one row per sequence with its ``ids`` and the ``piece_lengths`` needed for an attention mask.

    The ids are padded to ``capacity``, unless the token count is a power of two.
    """
    chunks = sort_array(collect_list(struct("offset", "length", "ids")))
    sequences = packed.groupBy("sequence_id").agg(
        chunks.alias("pieces"), F.sum("length").alias("tokens")
    )
    ids = aggregate("pieces.ids", lit(b""), lambda acc, chunk: concat(acc, chunk))
    byte_length = (
        when(bit_count("tokens") == 1, col("tokens")).otherwise(capacity)
        * ID_TYPE.itemsize
    )
    padded = rpad(
        ids, byte_length.cast("int"), lit(np.array(pad_id, ID_TYPE).tobytes())
    )
    return sequences.select(
        "sequence_id", padded.alias("ids"), col("pieces.length").alias("piece_lengths")
    )
