"""Format conversations for training, with round-trip validation to prevent turn marker injection.

A turn is ``<|im_start|>role\\ntext<|im_end|>\\n``. Each turn is rendered unescaped, parsed back and compared
with its source. On a mismatch, it is retried with one more class of conflicting content escaped. Ordinary
text is therefore never modified, and every rendered turn is verified to parse back unchanged.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterable, Iterator
from itertools import groupby
from operator import itemgetter
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, floor, lit

from yieldmart.errors import DataQualityError
from yieldmart.llm.corpus import text_or_empty
from yieldmart.llm.tasks import (
    Batches,
    Columns,
    iter_rows,
    to_column_batches,
    map_batches,
    with_mapped_columns,
)

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>"
TRAINED_ROLE = "assistant"
PART_CHARS = 2**20
SECTION_TURNS = 4096

_ESCAPES = {"<": "&lt;", "\n": "&#10;", "&": "&amp;"}
_UNESCAPES = {entity: character for character, entity in _ESCAPES.items()}
_ENTITY = re.compile("|".join(_UNESCAPES))
_MARKER = re.compile(r"<\|im_(?:start|end)\|>")
# Match the first character of anything the parser would misread: a marker, an entity, or a newline in a role.
_TEXT_CONFLICTS = (r"<(?=\|im_(?:start|end)\|>)", r"&(?=lt;|#10;|amp;)")
_ROLE_CONFLICTS = (*_TEXT_CONFLICTS, r"\n")


class Turn(NamedTuple):
    role: str
    text: str


def unescape(content: str) -> str:
    return _ENTITY.sub(lambda match: _UNESCAPES[match[0]], content)


def parse_conversation(formatted: str) -> list[Turn] | None:
    """Parse a formatted conversation into turns. Return ``None`` if it is malformed."""
    turns, position = [], 0
    while position < len(formatted):
        body_start = position + len(TURN_START)
        next_marker = _MARKER.search(formatted, body_start)
        if not (next_marker and formatted.startswith(TURN_START, position)):
            return None
        role, line_break, text = formatted[body_start : next_marker.start()].partition(
            "\n"
        )
        if not (
            line_break and formatted.startswith(f"{TURN_END}\n", next_marker.start())
        ):
            return None
        turns.append(Turn(unescape(role), unescape(text)))
        position = next_marker.end() + 1
    return turns


def _escape(content: str, patterns: tuple[str, ...]) -> str:
    return (
        re.sub("|".join(patterns), lambda match: _ESCAPES[match[0]], content)
        if patterns
        else content
    )


def render(turn: Turn) -> tuple[str, int]:
    """Render a turn at the lowest escape level that round-trips. Return the rendered string and that level."""
    for level in range(len(_ROLE_CONFLICTS) + 1):
        role = _escape(turn.role, _ROLE_CONFLICTS[:level])
        text = _escape(turn.text, _TEXT_CONFLICTS[:level])
        rendered = f"{TURN_START}{role}\n{text}{TURN_END}\n"
        if parse_conversation(rendered) == [turn]:
            return rendered, level
    raise DataQualityError(
        f"A turn of role {turn.role!r} does not survive the round trip."
    )


def _render_batch(texts: pa.Array, roles: pa.Array) -> Columns:
    return list(
        zip(*map(render, map(Turn, roles.to_pylist(), texts.to_pylist())), strict=True)
    )


def _iter_parts(
    turns: Iterable[tuple], part_chars: int
) -> Iterator[tuple[str, list[dict], int]]:
    """Chunk a conversation's rendered turns into parts, yielding each part's text, loss spans and escaped turn count."""
    buffer = []
    loss_spans = []
    n_chars = 0
    n_escaped = 0
    for *_, rendered, level in turns:
        if buffer and n_chars + len(rendered) > part_chars:
            yield "".join(buffer), loss_spans, n_escaped
            buffer = []
            loss_spans = []
            n_chars = 0
            n_escaped = 0
        if rendered.startswith(header := f"{TURN_START}{TRAINED_ROLE}\n"):
            loss_spans.append(
                {
                    "start": n_chars + len(header),
                    "end": n_chars + len(rendered) - len(TURN_END) - 1,
                }
            )
        buffer.append(rendered)
        n_chars += len(rendered)
        n_escaped += level > 0
    yield "".join(buffer), loss_spans, n_escaped


def format_conversations(
    turns_df: DataFrame,
    section_turns: int | None = SECTION_TURNS,
    part_chars: int = PART_CHARS,
) -> DataFrame:
    """Format ``conv_id, turn, role, text`` rows as ``conv_id, section, part, formatted, loss_spans, n_escaped``.

    A conversation is the concatenation of its parts, ordered by section and part. Nearly all have a single part.
    ``loss_spans`` holds the code point ranges of the assistant's text in ``formatted``.

    Turns are rendered and validated before the shuffle. Very long conversations are then repartitioned into
    sections of ``section_turns`` turn numbers (``None`` disables this). Each section is streamed into parts of whole
    turns, limited to ``part_chars`` unless a single turn is longer. Its parts are consecutive within one partition.

    A null role or text is treated as empty, null ids form one conversation, and null turn numbers sort first.
    Rows with duplicate turn numbers are all preserved, ordered by rendered text. Empty input returns no rows.
    Other columns are ignored.
    """

    def assemble_parts(batches: Batches) -> Iterator[Columns]:
        parts = (
            (*section_key, part_index, *part)
            for section_key, rows in groupby(iter_rows(batches), itemgetter(0, 1))
            for part_index, part in enumerate(_iter_parts(rows, part_chars))
        )
        return to_column_batches(parts, size_of=lambda part: len(part[3]))

    rendered_df = with_mapped_columns(
        turns_df.select(turns_df.conv_id.cast("long"), "turn", "role", "text"),
        [text_or_empty("text"), text_or_empty("role")],
        _render_batch,
        "rendered string, level int",
        drop=["role", "text"],
    )
    section = (
        floor(col("turn") / section_turns) if section_turns else lit(0).cast("long")
    )
    sectioned_df = rendered_df.select(
        "conv_id", section.alias("section"), "turn", "rendered", "level"
    )
    sorted_df = (
        sectioned_df.repartition("conv_id", "section")
        .sortWithinPartitions(*sectioned_df.columns)
        .drop("turn")
    )
    content_schema = "formatted string, loss_spans array<struct<start: long, end: long>>, n_escaped long"
    return map_batches(
        sorted_df,
        assemble_parts,
        f"conv_id long, section long, part int, {content_schema}",
    )


def _summarize_conversation(conv_id: int | None, parts: Iterable[tuple]) -> tuple:
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    n_turns = loss_chars = formatted_chars = 0
    expected_index = 0
    for _, _, part_index, formatted, loss_spans in parts:
        turns = parse_conversation(formatted)
        if turns is None or part_index not in (0, expected_index):
            raise DataQualityError(
                f"Part {part_index} of conversation {conv_id} is malformed or out of order."
            )
        expected_index = part_index + 1
        loss_text = "".join(
            unescape(formatted[span["start"] : span["end"]]) for span in loss_spans
        )
        turns_hash.update("".join(f"{role}\n{text}\n" for role, text in turns).encode())
        loss_hash.update(loss_text.encode())
        n_turns += len(turns)
        loss_chars += len(loss_text)
        formatted_chars += len(formatted)
    return (
        conv_id,
        n_turns,
        turns_hash.hexdigest(),
        loss_chars,
        loss_hash.hexdigest(),
        formatted_chars,
    )


def summarize_formatted_conversations(
    parts_df: DataFrame, in_order: bool = False
) -> DataFrame:
    """Parse formatted conversations and return the size and SHA-256 of their turns and of their loss span text.

    SHA-256 cannot be computed in parallel, so each conversation's parts are hashed sequentially. Set ``in_order``
    to skip the shuffle when the parts come directly from :func:`format_conversations` with sections disabled.
    """

    def summarize_partition(batches: Batches) -> Iterator[Columns]:
        return to_column_batches(
            _summarize_conversation(*conversation)
            for conversation in groupby(iter_rows(batches), itemgetter(0))
        )

    parts_df = parts_df.select("conv_id", "section", "part", "formatted", "loss_spans")
    if not in_order:
        parts_df = parts_df.repartition("conv_id").sortWithinPartitions(
            "conv_id", "section", "part"
        )
    digest_schema = "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string"
    return map_batches(
        parts_df, summarize_partition, f"{digest_schema}, formatted_chars long"
    )
