"""Removing passages of several lines that other documents hold already.

A passage has ``LINES`` lines and ``WORDS`` words at least.  Each longer one is
made up of shortest ones: those that start at one of its lines and those that
end there.  Where they begin and end depends on their own lines alone, so they
are the same wherever the passage stands.  Shortest passages with equal hashes
are compared byte by byte; all but the first of each are repeats.
"""

from __future__ import annotations

import re
from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hopgrid.llm.common import bit_tables, document_keys, map_batches, rows, staged

#: What a removed passage has at least.
LINES, WORDS = 2, 20

#: Bits of the table that tells pairs of lines which occur again: 4 MB, whatever the corpus.
FILTER_BITS = 25

# A line ends at a line feed and, as prose may come without any, after a sentence.
_LINE_END = re.compile(r"[\n.!?](?:(?<=\n)|\s)\s*")
_FACTOR = np.uint64(0x9E3779B97F4A7C15)


def chunks(text: str) -> list[tuple[int, int, str]]:
    """``(start, end, line)`` of each line of a text that is not blank; lines come without outer white space."""
    found, start = [], 0
    for end in [*(m.end() for m in _LINE_END.finditer(text)), len(text)]:
        if line := text[start:end].strip():
            found.append((start, end, line))
            start = end
    return found


def pair_hashes(lines: list[str]) -> np.ndarray:
    """A hash of each line and the next one."""
    value = np.fromiter(map(xxhash.xxh64_intdigest, lines), np.uint64, len(lines))
    return (value[:-1] * _FACTOR + value[1:]).view(np.int64)


def shortest_passages(lines: list[str]) -> list[tuple[int, int]]:
    """``(first line, line behind the last)`` of the shortest passages from each line on and up to each line."""
    words = [0, *accumulate(len(line.split()) for line in lines)]
    found = set()
    for at, before in enumerate(words):
        if (end := max(at + LINES, bisect_left(words, before + WORDS))) <= len(lines):
            found.add((at, end))
        if (start := min(at - LINES, bisect_right(words, before - WORDS) - 1)) >= 0:
            found.add((start, at))
    return sorted(found)


def recurring_passages(lines: list[str], recurring: np.ndarray) -> Iterator[tuple[int, int, str]]:
    """The shortest passages in which each pair of lines has its bit in ``recurring``, with their text."""
    slot = pair_hashes(lines) & (len(recurring) * 32 - 1)
    again = recurring[slot >> 5] >> (slot & 31).astype(np.uint32) & 1
    edges = np.flatnonzero(np.diff(again, prepend=0, append=0).astype(bool)).tolist()
    for start, end in zip(edges[::2], edges[1::2], strict=True):
        for a, b in shortest_passages(lines[start:end + 1]):
            yield start + a, start + b, "\n".join(lines[start + a:start + b])


def without_lines(text: str, spans: list[tuple[int, int]]) -> tuple[str, int]:
    """The text without the lines in ``spans``, and how many went."""
    gone = {number for start, end in spans for number in range(start, end)}
    kept, at = [], 0
    for number, (start, end, _) in enumerate(chunks(text)):
        if number in gone:
            kept.append(text[at:start])
            at = end
    return "".join([*kept, text[at:]]), len(gone)


def repeated_lines(pieces: DataFrame) -> DataFrame:
    """``key_id, key_text, removed_lines``: for each document, the spans of lines that its repeated ``pieces`` take."""
    place = F.struct("key_id", "key_text", "start", "end")
    texts = pieces.groupBy("hash", "passage").agg(F.min(place).alias("first"), F.count("*").alias("n"))
    first, by = staged(
        texts.groupBy("hash").agg(F.min("first").alias("first"), F.sum("n").alias("n"), F.count("*").alias("texts")).where("n > 1"), "first-passages"
    ), ["hash"]
    if not first.where("texts > 1").isEmpty():  # passages that differ share a hash, so it can't stand for the text
        first, by = staged(texts.where("n > 1"), "first-passages-by-text"), ["hash", "passage"]
    # A passage that overlaps its own first occurrence leaves that one whole.
    same = (F.col("key_id") == F.col("first.key_id")) & (F.col("key_text") == F.col("first.key_text"))
    start = F.when(same, F.greatest("start", "first.end")).otherwise(F.col("start"))
    return pieces.select("key_id", "key_text", "start", "end", *by).join(first, by).where(place > F.col("first")).groupBy("key_id", "key_text").agg(
        F.collect_set(F.struct(start.alias("start"), "end")).alias("removed_lines")
    )


def without_repeated_passages(docs: DataFrame) -> DataFrame:
    """Every row of ``docs``, its ``text`` without passages that come earlier, and ``removed_lines``.

    Earlier means in a document with a smaller ``doc_id`` or further up in the
    same one.  Single lines and passages under ``WORDS`` words stay, and a text
    without repeats stays as it is, byte for byte.  Missing texts stay missing.
    Rows equal in ``doc_id`` and text are one document, so they don't empty
    each other.  Other columns pass through; one called ``removed_lines`` is
    replaced.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = [pair_hashes([line for *_, line in found]) for text in batch.column(0).to_pylist() if len(found := chunks(text)) > 1]
            if keys:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(keys))], ["key"])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 512):
                found = [
                    (key_id, key_text, start, end, xxhash.xxh64_intdigest(passage) - (1 << 63), passage)
                    for key_id, key_text, text in rows([batch.slice(at, 512)])
                    if len(lines := [line for *_, line in chunks(text)]) > 1
                    for start, end, passage in recurring_passages(lines, recurring.value)
                ]
                if found:
                    columns = zip(*found, strict=True)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.int32(), pa.int32(), pa.int64(), pa.string()), strict=True)],
                        ["key_id", "key_text", "start", "end", "hash", "passage"],
                    )

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, gone = [], []
            for text, spans in zip(batch.column("text").to_pylist(), batch.column("removed_lines").to_pylist(), strict=True):
                left, lines = without_lines(text, [(s["start"], s["end"]) for s in spans]) if spans else (text, 0)
                texts.append(left)
                gone.append(lines)
            new = {"text": pa.array(texts, pa.string()), "removed_lines": pa.array(gone, pa.int32())}
            names = batch.schema.names
            yield pa.RecordBatch.from_arrays([new.get(n, batch.column(i)) for i, n in enumerate(names)], names)

    columns = [c for c in docs.columns if c != "removed_lines"]
    docs = docs.select(*(F.col(f"`{c}`") for c in columns))
    texts = docs.select(*document_keys(docs), "text").where("text is not null")
    seen = map_batches(texts.select("text"), read, "key bigint").groupBy("key").count().where("count > 1")
    recurring = docs.sparkSession.sparkContext.broadcast(bit_tables(seen, FILTER_BITS, F.lit(True))[0])
    pieces = staged(
        map_batches(texts, cut, "key_id bigint, key_text bigint, start int, end int, hash bigint, passage string"), "recurring-passages"
    )
    repeats = staged(repeated_lines(pieces), "repeats")
    key_id, key_text = document_keys(docs)
    found = docs.join(repeats, (key_id == repeats["key_id"]) & (key_text == repeats["key_text"]), "left").select(
        *(docs[f"`{c}`"] for c in columns), "removed_lines"
    )
    schema = docs.select("*", F.lit(0).alias("removed_lines")).schema
    return map_batches(found, remove, schema)
