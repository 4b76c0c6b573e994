"""Reconstruct conversations from an event log and render them as training text.

The log has the columns ``conv_id``, ``seq``, ``turn``, ``kind``, ``role`` and ``text``. Each event
applies to the message at its ``turn`` of the conversation, and events are ordered by ``seq``:

* ``message`` starts a message with a role and initial text.
* ``delta`` appends streamed text.
* ``edit`` and ``regenerate`` replace the text; after ``regenerate``, deltas stream again.
* ``delete`` soft-deletes the message until an ``edit`` or ``regenerate`` restores it.

The log is partitioned by conversation and page of turns, so a very large conversation is spread
over many tasks. Each task replays its sorted events, buffering one message and one output chunk at
a time.
"""

import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property, partial
from itertools import batched, groupby, permutations
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Events with the same sequence number are applied in this order.
EVENT_KINDS = ("message", "regenerate", "edit", "delta", "delete")

TURNS_PER_PAGE = 256

_PIECES_PER_BATCH = 256


class Message(NamedTuple):
    """The final state of a turn after all of its events are applied."""

    role: str
    text: str


@dataclass(frozen=True)
class ChatTemplate:
    """Renders a turn as ``begin``, role, ``separator``, text, ``end``.

    Roles and texts are escaped by doubling backslashes and inserting one after the first character
    of each marker. Escaped text contains no markers, and removing the added backslashes restores
    the original.
    """

    begin: str = "<turn>"
    separator: str = "<text>"
    end: str = "</turn>"
    trained_roles: tuple[str, ...] = ("assistant",)

    def __post_init__(self):
        markers = self._markers
        suffixes = tuple(
            marker[i:] for marker in markers for i in range(1, len(marker))
        )
        overlapping = any(
            a in b or a.startswith(suffixes) for a, b in permutations(markers, 2)
        )
        if overlapping or any(len(marker) < 2 or "\\" in marker for marker in markers):
            raise ValueError(
                "markers need two characters, no backslash, and may not overlap"
            )

    def escape(self, text: str) -> str:
        """Escape backslashes and markers in ``text``."""
        return self._controls.sub(r"\g<0>\\", text)

    def unescape(self, text: str) -> str:
        """Reverse ``escape``."""
        return re.sub(r"(?s)\\(.)", r"\1", text)

    def render(self, messages: Iterable[Message]) -> tuple[str, list[tuple[int, int]]]:
        """Return the formatted text and the code point span of each message in a trained role."""
        parts, spans, length = [], [], 0
        for role, text in messages:
            header = self.begin + self.escape(role) + self.separator
            body = self.escape(text)
            if role in self.trained_roles:
                spans.append((length + len(header), length + len(header) + len(body)))
            parts += header, body, self.end
            length += len(header) + len(body) + len(self.end)
        return "".join(parts), spans

    def parse(self, formatted: str) -> list[Message]:
        """Parse the output of ``render`` back into messages."""
        turns = (
            turn.removeprefix(self.begin) for turn in formatted.split(self.end)[:-1]
        )
        return [
            Message(*map(self.unescape, turn.split(self.separator))) for turn in turns
        ]

    @property
    def _markers(self) -> tuple[str, str, str]:
        return self.begin, self.separator, self.end

    @cached_property
    def _controls(self) -> re.Pattern:
        regexes = (
            f"{re.escape(marker[0])}(?={re.escape(marker[1:])})"
            for marker in self._markers
        )
        return re.compile("|".join([r"\\", *regexes]))


def turns_to_events(turns: DataFrame) -> DataFrame:
    """Convert completed turns (``conv_id``, ``turn``, ``role``, ``text``) to an event log."""
    return turns.selectExpr(
        "conv_id", "bigint(NULL) AS seq", "turn", "'message' AS kind", "role", "text"
    )


def turn_to_page(turn_column: str, page_turns: int = TURNS_PER_PAGE) -> Column:
    """Return a turn's page number. A log partitioned by conversation and page is not reshuffled."""
    return F.call_function("div", _turn_sort_key(turn_column), F.lit(page_turns))


def format_conversations(
    events: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    *,
    page_turns: int = TURNS_PER_PAGE,
    piece_chars: int = 250_000,
) -> DataFrame:
    """Replay an event log into final messages and render them with ``template``.

    Returns ``conv_id``, ``page``, ``piece``, ``n_turns``, ``text`` and its ``loss_spans``. Most
    conversations fit in one row. A new ``page`` starts every ``page_turns`` turn numbers, and a new
    ``piece`` within it after ``piece_chars`` characters. Concatenating the rows in that order gives
    the full conversation.

    Null roles and texts are treated as empty, and messages are never split. Null ids form a single
    conversation. Null turns sort last in a conversation, and null sequence numbers last in a turn.
    Ties are broken by ``EVENT_KINDS``, role and text. Identical events are deduplicated unless
    their ``seq`` is null. A second ``message`` at the same turn is emitted after the first, and any
    event starts a message if none exists. Extra columns and events with a null or unknown kind are
    ignored. An empty log produces no rows.
    """
    valid_events = events.where(F.col("kind").isin(*EVENT_KINDS)).select(
        "conv_id",
        turn_to_page("turn", page_turns).alias("page"),
        _turn_sort_key("turn").alias("turn"),
        "seq",
        "kind",
        *(F.coalesce(name, F.lit("")).alias(name) for name in ("role", "text")),
    )
    precedence = F.array_position(F.lit(list(EVENT_KINDS)), F.col("kind"))
    sorted_events = valid_events.repartition("conv_id", "page").sortWithinPartitions(
        "conv_id", "turn", F.asc_nulls_last("seq"), precedence, "role", "text"
    )
    schema = StructType.fromDDL(
        f"""conv_id {valid_events.schema["conv_id"].dataType.simpleString()}, page bigint, piece int,
        n_turns bigint, text string, loss_spans array<struct<start: int, end: int>>"""
    )
    format_partition = partial(
        _format_batches, template, piece_chars, to_arrow_schema(schema)
    )
    return sorted_events.mapInArrow(format_partition, schema)


def _turn_sort_key(turn_column: str) -> Column:
    return F.coalesce(F.col(turn_column).cast("bigint"), F.lit(2**63 - 1))


class _Event(NamedTuple):
    conv_id: object
    page: int
    turn: int
    seq: object
    kind: str
    role: str
    text: str


def _format_batches(
    template: ChatTemplate,
    piece_chars: int,
    schema: pa.Schema,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    events = (
        event for batch in batches for event in map(_Event, *batch.to_pydict().values())
    )
    rows = (
        (*page_key, piece, len(messages), *template.render(messages))
        for page_key, page_events in groupby(
            events, lambda event: (event.conv_id, event.page)
        )
        for piece, messages in enumerate(
            _chunk_messages(_replay_events(page_events), piece_chars)
        )
    )
    for batch_rows in batched(rows, _PIECES_PER_BATCH):
        yield pa.record_batch(list(map(list, zip(*batch_rows))), schema=schema)


def _replay_events(events: Iterable[_Event]) -> Iterator[Message]:
    """Replay events sorted by turn and sequence number, and yield the final messages."""
    previous = None
    role = ""
    parts = []
    is_active = False
    for event in events:
        if event == previous and event.seq is not None:
            continue
        if previous is None or event.turn != previous.turn or event.kind == "message":
            if is_active:
                yield Message(role, "".join(parts))
            role, parts, is_active = "", [], True
        previous, role = event, role or event.role
        if event.kind == "delta":
            parts.append(event.text)
        else:
            parts = [event.text]
            is_active = event.kind != "delete"
    if is_active:
        yield Message(role, "".join(parts))


def _chunk_messages(
    messages: Iterable[Message], piece_chars: int
) -> Iterator[list[Message]]:
    chunk, size = [], 0
    for message in messages:
        chunk.append(message)
        size += len(message.role) + len(message.text) + 1
        if size >= piece_chars:
            yield chunk
            chunk, size = [], 0
    if chunk:
        yield chunk
