r"""Reconstruct conversations from an event log and render them for training.

Each event has ``conv_id``, ``turn`` and ``message_id``, which identify its message;
``seq``, its order in the log; ``role``; ``text``; and one of these ``kind`` values:

* ``start`` opens the message, and ``delta`` appends streamed text to it.
* ``edit`` replaces its text, and ``regenerate`` discards it so that new deltas can follow.
* ``delete`` marks it deleted. In-flight deltas are discarded, but any other event restores it.

A turn is rendered as ``### <role>: <text></turn>`` plus a newline. Within a role or text, every
backslash, repeated ``#`` and the slash of ``</turn>`` is backslash-escaped, so content cannot be
mistaken for a delimiter and the output can be parsed back losslessly.
"""

import hashlib
import re
from collections.abc import Iterable, Iterator
from itertools import chain, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import asc_nulls_last

from peerlens.llm import arrays
from peerlens.operators.lookup import LookupTable

SECTION_TURNS = 256
CHUNK_CHARS = 2**20
TURN_START = "### "
TURN_END = "</turn>\n"

_CONTROL_PATTERN = re.compile(r"\\|#(?<=##)|/(?<=</)(?=turn>)")
_ESCAPED_PATTERN = re.compile(r"\\(.)", re.DOTALL)
_HEADER_PATTERN = re.compile(rf"{TURN_START}((?:[^\\:]|\\.)*): ", re.DOTALL)
_CHUNK_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "section": pa.int64(),
        "chunk": pa.int64(),
        "text": pa.string(),
        "loss_spans": pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()})),
    }
)
_DIGEST_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "n_turns": pa.int64(),
        "turns_sha256": pa.string(),
        "loss_chars": pa.int64(),
        "loss_sha256": pa.string(),
        "formatted_chars": pa.int64(),
    }
)
_PARTIAL_DIGEST_SCHEMA = _CHUNK_SCHEMA.append(
    pa.field("digest", pa.struct(_DIGEST_SCHEMA.remove(0)))
)


def format_conversations(
    events: DataFrame, trained_role: str = "assistant"
) -> DataFrame:
    """Replay the log into final messages and return their rendered ``text`` and ``loss_spans``.

    Spans are code point offsets covering the text of ``trained_role``. A typical conversation is
    one row. A longer one is split at turn boundaries into sections, processed by separate tasks,
    and then into chunks of bounded size; order by ``section`` and ``chunk`` to reassemble it.
    ``is_whole`` guarantees that the conversation has no other rows.

    Messages are ordered by turn, then id, with nulls last. A message's events are deduplicated on
    ``seq``, so redelivery is idempotent. A null text or role is treated as empty, a null or unknown
    kind is skipped, null ids are grouped into one conversation, and other columns are ignored.
    An empty log returns an empty DataFrame.
    """

    def format_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = (
            (*section_key, chunk_index, *chunk)
            for section_key, section_events in groupby(
                arrays.batches_to_rows(batches), itemgetter(0, 1)
            )
            for chunk_index, chunk in enumerate(
                _render_chunks(_resolve_final_messages(section_events), trained_role)
            )
        )
        return arrays.rows_to_batches(chunks, _CHUNK_SCHEMA)

    events = events.selectExpr(
        "bigint(conv_id) AS conv_id",
        f"turn DIV {SECTION_TURNS} AS section",
        *("turn", "message_id", "seq", "kind", "role"),
        "coalesce(text, '') AS text",
    ).filter("kind IN ('start', 'delta', 'edit', 'regenerate', 'delete')")
    chunks = (
        events.repartition("conv_id", "section")
        .sortWithinPartitions(
            *(events[name].asc_nulls_last() for name in events.columns)
        )
        .mapInArrow(format_partition, arrays.to_spark_schema(_CHUNK_SCHEMA))
    )
    continued_convs = events.filter("section IS DISTINCT FROM 0").selectExpr(
        "conv_id", "true AS goes_on"
    )
    is_whole = "goes_on IS NULL AND conv_id IS NOT NULL AND chunk = 0"
    return (
        LookupTable(continued_convs.distinct(), ["conv_id"])
        .attach_to(chunks)
        .selectExpr(
            *_CHUNK_SCHEMA.names,
            f"{is_whole} AND length(text) < {CHUNK_CHARS} AS is_whole",
        )
    )


def digest_conversations(chunks: DataFrame) -> DataFrame:
    """Parse and hash rendered conversations so they can be validated against their source.

    ``turns_sha256`` covers the role and text of each turn, each followed by a newline, and
    ``loss_sha256`` covers the unescaped text in the loss spans. ``is_whole`` rows are hashed
    map-side, so their text is not shuffled. SHA-256 is sequential, so the chunks of a longer
    conversation are streamed through a single task.
    """

    def digest_whole_rows(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        rows = (
            (
                (*chunk_key, None, None, _digest([(text, spans)]))
                if is_whole
                else (*chunk_key, text, spans, None)
            )
            for *chunk_key, text, spans, is_whole in arrays.batches_to_rows(batches)
        )
        return arrays.rows_to_batches(rows, _PARTIAL_DIGEST_SCHEMA)

    def get_or_compute_digest(rows: Iterator[tuple]) -> Iterable:
        *_, digest = first_row = next(rows)
        return (
            digest.values()
            if digest
            else _digest(row[3:5] for row in chain([first_row], rows))
        )

    def finalise_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conversations = groupby(arrays.batches_to_rows(batches), itemgetter(0))
        return arrays.rows_to_batches(
            (
                (conv_id, *get_or_compute_digest(rows))
                for conv_id, rows in conversations
            ),
            _DIGEST_SCHEMA,
        )

    return (
        chunks.select(*_CHUNK_SCHEMA.names, "is_whole")
        .mapInArrow(digest_whole_rows, arrays.to_spark_schema(_PARTIAL_DIGEST_SCHEMA))
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", asc_nulls_last("section"), "chunk")
        .mapInArrow(finalise_digests, arrays.to_spark_schema(_DIGEST_SCHEMA))
    )


def escape(text: str) -> str:
    return _CONTROL_PATTERN.sub(r"\\\g<0>", text)


def unescape(text: str) -> str:
    return _ESCAPED_PATTERN.sub(r"\1", text)


def parse_turns(rendered: str) -> Iterator[tuple[str, str]]:
    """Yield ``(role, text)`` for each turn in a rendered chunk."""
    for turn in rendered.split(TURN_END)[:-1]:
        header = _HEADER_PATTERN.match(turn)
        yield unescape(header[1]), unescape(turn[header.end() :])


def _resolve_final_messages(events: Iterable[tuple]) -> Iterator[tuple[str, str]]:
    for _, message_events in groupby(events, itemgetter(2, 3)):
        role, parts, is_deleted = None, [], False
        for _, deliveries in groupby(message_events, itemgetter(4)):
            *_, kind, event_role, text = next(deliveries)
            role = event_role or role
            if kind == "delta":
                parts.append(text)
            else:
                parts, is_deleted = [text], kind == "delete"
        if not is_deleted:
            yield role or "", "".join(parts)


def _render_chunks(
    messages: Iterable[tuple[str, str]], trained_role: str
) -> Iterator[tuple[str, list]]:
    parts, spans, n_chars = [], [], 0
    for role, text in messages:
        header = TURN_START + escape(role).replace(":", r"\:") + ": "
        body = escape(text)
        if role == trained_role:
            spans.append((n_chars + len(header), n_chars + len(header) + len(body)))
        parts += header, body, TURN_END
        n_chars += len(header) + len(body) + len(TURN_END)
        if n_chars >= CHUNK_CHARS:
            yield "".join(parts), spans
            parts, spans, n_chars = [], [], 0
    if parts:
        yield "".join(parts), spans


def _digest(chunks: Iterable[tuple]) -> tuple:
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    n_turns = loss_chars = formatted_chars = 0
    for rendered, spans in chunks:
        formatted_chars += len(rendered)
        for role, text in parse_turns(rendered):
            turns_hash.update(f"{role}\n{text}\n".encode())
            n_turns += 1
        for span in spans:
            loss_text = unescape(rendered[span["start"] : span["end"]])
            loss_hash.update(loss_text.encode())
            loss_chars += len(loss_text)
    return (
        n_turns,
        turns_hash.hexdigest(),
        loss_chars,
        loss_hash.hexdigest(),
        formatted_chars,
    )
