r"""Formatting conversations for training, and reading them back.

``format_conversations`` applies a template (see ``templates``) to the turns
of each conversation and keeps the spans that a model shall learn to write.
With ``TURNS``, control strings inside texts are escaped, so the output can be
taken apart again without loss.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hopgrid.llm.common import map_batches, rows
from hopgrid.llm.templates import Template, joined

#: Marks turns by ``### role: text</turn>``; ``#``, ``<`` and backslashes inside texts get a backslash.
TURNS = (
    "{% for message in messages %}### {{ message.role | escape('#<:') }}: "
    "{% if message.role == 'assistant' %}{% generation %}{{ message.text | escape('#<') }}{% endgeneration %}"
    "{% else %}{{ message.text | escape('#<') }}{% endif %}</turn>\n{% endfor %}"
)
# Possessive, so that a turn whose end is still to come fails at once.
_TURN = re.compile(r"### ((?:[^\\:]++|\\.)*+): ((?:[^\\<]++|\\.)*+)</turn>\n", re.DOTALL)
_ESCAPED = re.compile(r"\\(.)", re.DOTALL)

FORMATTED = "conv_id bigint, segment int, text string, generated array<struct<start:int,stop:int>>"
DIGESTS = (
    "conv_id bigint, n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, formatted_chars bigint"
)


def format_conversations(conversations: DataFrame, template: str = TURNS, segment_chars: int = 1 << 22) -> DataFrame:
    """Text and generated spans of every conversation of ``conv_id, turn, role, text``.

    Turns come in the order of ``turn``, ties by role and text, missing ones
    first; repeated rows are repeated turns; a missing role or text is empty.
    Rows without ``conv_id`` form one conversation of their own.  Turns are
    streamed through the template, and a conversation beyond ``segment_chars``
    characters continues in further rows, numbered by ``segment``, so none has
    to fit in memory.  Other columns are ignored.
    """
    Template(template)  # errors show here, not in a task

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compiled, done, size = Template(template), [], 0
        for conv_id, turns in groupby(rows(batches), key=lambda row: row[0]):
            messages = ({"role": role or "", "text": text or ""} for _, role, text in turns)
            for segment, pieces in enumerate(_cut(compiled.stream(messages=messages), segment_chars)):
                text, spans = joined(pieces)
                done.append((conv_id, segment, text, [{"start": a, "stop": b} for a, b in spans]))
                size += len(text)
                if size > segment_chars:
                    yield _batch(done, _FORMATTED)
                    done, size = [], 0
        yield _batch(done, _FORMATTED)

    turns = (
        conversations.select(F.col("conv_id").cast("long"), "turn", "role", "text")
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "turn", "role", "text")
        .drop("turn")
    )
    return map_batches(turns, write, FORMATTED)


_FORMATTED = pa.schema([
    ("conv_id", pa.int64()), ("segment", pa.int32()), ("text", pa.string()),
    ("generated", pa.list_(pa.struct([("start", pa.int32()), ("stop", pa.int32())]))),
])
_DIGESTS = pa.schema([
    ("conv_id", pa.int64()), ("n_turns", pa.int64()), ("turns_sha256", pa.string()),
    ("loss_chars", pa.int64()), ("loss_sha256", pa.string()), ("formatted_chars", pa.int64()),
])


def _batch(done: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    columns = zip(*done, strict=True) if done else [[] for _ in schema]
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema, strict=True)], schema=schema)


def _cut(pieces: Iterator[tuple[str, bool]], chars: int) -> Iterator[list[tuple[str, bool]]]:
    """Lists of pieces that end once they hold ``chars`` characters; one list if there are none."""
    held, size = [], 0
    for piece in pieces:
        if size >= chars:
            yield held
            held, size = [], 0
        held.append(piece)
        size += len(piece[0])
    yield held


def conversation_digests(formatted: DataFrame) -> DataFrame:
    """Take apart what ``format_conversations`` made with ``TURNS`` and digest it.

    ``turns_sha256`` covers role, line feed, text and line feed of each turn;
    ``loss_sha256`` and ``loss_chars`` the generated texts alone, all without
    escapes.  Expects the segments of a conversation together and in order, as
    ``format_conversations`` gives them; a digest reads a conversation from
    start to end, but holds only the turn at hand.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        done = []
        for conv_id, segments in groupby(rows(batches), key=lambda row: row[0]):
            turns, loss = hashlib.sha256(), hashlib.sha256()
            n_turns = loss_chars = chars = 0
            rest = ""
            for _, _, text, spans in segments:
                chars += len(text)
                for span in spans:
                    learnt = _ESCAPED.sub(r"\1", text[span["start"]:span["stop"]])
                    loss.update(learnt.encode())
                    loss_chars += len(learnt)
                rest, at = rest + text, 0
                while turn := _TURN.match(rest, at):
                    role, said = (_ESCAPED.sub(r"\1", part) for part in turn.groups())
                    turns.update(f"{role}\n{said}\n".encode())
                    n_turns, at = n_turns + 1, turn.end()
                rest = rest[at:]
            if rest:
                raise ValueError(f"conversation {conv_id} ends in text that is no turn: {rest[:80]!r}")
            done.append((conv_id, n_turns, turns.hexdigest(), loss_chars, loss.hexdigest(), chars))
            if len(done) == 10_000:
                yield _batch(done, _DIGESTS)
                done = []
        yield _batch(done, _DIGESTS)

    return map_batches(formatted, read, DIGESTS)
