"""Fixed-length word runs (n-grams) for repeat detection. Words are delimited by ASCII whitespace."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from xxhash import xxh3_128_digest

from yieldmart.llm.anchors import AnchoredPassages, split_passages, token_hashes
from yieldmart.llm.tasks import sizes_to_offsets, run_starts


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> list[bytes]:
    slices = map(slice, starts.tolist(), ends.tolist())
    return list(map(xxh3_128_digest, map(memoryview(data).__getitem__, slices)))


def _find_word_boundaries(
    data: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return masks for the bytes inside words and for the boundaries of word and whitespace tokens."""
    in_word = (data != 0x20) & ((data < 0x09) | (data > 0x0D))
    is_boundary = np.append(run_starts(in_word), True)
    is_boundary[offsets] = True
    return in_word, is_boundary


def find_word_runs(
    data: np.ndarray, offsets: np.ndarray, word_count: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the text index and start and end offsets in ``data`` of each run of ``word_count`` words in a text."""
    in_word, is_boundary = _find_word_boundaries(data, offsets)
    ends = np.flatnonzero(is_boundary[1:] & in_word)[word_count - 1 :] + 1
    starts = np.flatnonzero(is_boundary[:-1] & in_word)[: len(ends)]
    text_indices = np.searchsorted(offsets, starts, "right") - 1
    within_text = ends <= offsets[text_indices + 1]
    return text_indices[within_text], starts[within_text], ends[within_text]


def split_token_passages(
    data: np.ndarray, offsets: np.ndarray, token_count: int, anchor_tokens: int
) -> AnchoredPassages:
    """Assign each run of ``token_count`` word and whitespace tokens to exactly one passage.

    The returned ``windows`` field holds each passage's length in bytes.
    """
    bounds = np.flatnonzero(_find_word_boundaries(data, offsets)[1])
    text_token_offsets = np.searchsorted(bounds, offsets)
    passages = split_passages(
        token_hashes(data, bounds), text_token_offsets, token_count, anchor_tokens
    )
    start_tokens = text_token_offsets[passages.texts] + passages.starts
    starts = bounds[start_tokens]
    ends = bounds[start_tokens + passages.windows + token_count - 1]
    return passages._replace(
        starts=starts - offsets[passages.texts], windows=ends - starts
    )


def repeated_word_spans(
    passages: Sequence[bytes], copies: np.ndarray, word_count: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Find spans covered by duplicate runs of ``word_count`` words, weighting each passage by its ``copies``.

    Returns the passage index, start offset and byte length of each maximal span.
    """
    data = np.frombuffer(b"".join(passages), np.uint8)
    offsets = sizes_to_offsets([*map(len, passages)])
    passage_indices, starts, ends = find_word_runs(data, offsets, word_count)
    run_ids = (
        pa.array(hash_spans(data, starts, ends), pa.binary())
        .dictionary_encode()
        .indices.to_numpy()
    )
    is_repeated = np.bincount(run_ids, copies[passage_indices])[run_ids] > 1
    passage_indices = passage_indices[is_repeated]
    starts = starts[is_repeated]
    ends = ends[is_repeated]
    is_span_start = run_starts(passage_indices)
    is_span_start[1:] |= starts[1:] > ends[:-1]
    passage_indices = passage_indices[is_span_start]
    starts = starts[is_span_start]
    ends = ends[np.roll(is_span_start, -1)]
    return passage_indices, starts - offsets[passage_indices], ends - starts
