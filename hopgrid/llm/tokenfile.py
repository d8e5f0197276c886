"""Token ids in a compressed, checked and splittable file format.

A file is a Parquet table with one row per block.  A block holds the ids of
whole documents, in order, coded by a static range asymmetric numeral system
(rANS) in ``LANES`` interleaved states.  All blocks share one table of id
frequencies, so each can be decoded on its own; checkpoints let several
readers start inside a block, and a CRC-32 shows damage.
"""

from __future__ import annotations

import re
import zlib
from array import array
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain, groupby, islice

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hopgrid.llm.common import map_batches, rows, staged

#: States coded side by side; ids of a block from which on it is closed; steps between checkpoints.
LANES, BLOCK_IDS, CHECKPOINT_STEPS = 256, 1 << 17, 256
#: Frequencies add up to two to this power, at least, and more for large vocabularies.
MIN_BITS = 16
#: How byte-level BPE writes a space.
SPACE = "Ġ"
#: Marks that can close a word; after a letter they have ids of their own.
MARKS = ".,;:!?"
#: Words whose ids a worker remembers; beyond it, it starts afresh.
REMEMBERED = 1 << 20
_SPACE = re.compile(r" (?=\S)")
_LOW = np.uint64(1 << 31)
_32 = np.uint64(32)


class FrequencyTable:
    """Frequencies of ids ``0 .. n - 1``, scaled to a power of two with at least 1 for each."""

    def __init__(self, counts: np.ndarray):
        counts = np.maximum(np.asarray(counts, np.float64), 0)
        self.bits = max(MIN_BITS, int(2 * len(counts) - 1).bit_length())
        if self.bits > 30:
            raise ValueError("more than 2 ** 29 ids")
        spare = (1 << self.bits) - len(counts)
        share = counts * (spare / max(counts.sum(), 1.0))
        self.frequency = np.floor(share).astype(np.int64) + 1
        self.frequency[np.argmax(self.frequency)] += (1 << self.bits) - self.frequency.sum()
        self.start = (np.cumsum(self.frequency) - self.frequency).astype(np.uint64)
        self.frequency = self.frequency.astype(np.uint64)
        self.commonest = int(self.frequency.argmax())

    def encode(self, ids: np.ndarray) -> tuple[bytes, list[dict]]:
        """Coded ids, and checkpoints: the step, the 32-bit words before it and the states there."""
        steps = -(-len(ids) // LANES)
        table = np.full(steps * LANES, self.commonest, np.int64)
        table[:len(ids)] = ids
        frequencies, starts = (of[table].reshape(steps, LANES) for of in (self.frequency, self.start))
        limits, others = frequencies << np.uint64(63 - self.bits), np.uint64(1 << self.bits) - frequencies
        state = np.full(LANES, _LOW)
        words, marks, written = [], [], 0
        for step in range(steps - 1, -1, -1):
            full = state >= limits[step]
            long = state[full]
            words.append(long.astype("<u4"))  # the lower half
            written += len(long)
            state[full] = long >> _32
            # The quotient moves up by the table's bits, the remainder stays.
            state = state // frequencies[step] * others[step] + state + starts[step]
            if step % CHECKPOINT_STEPS == 0:
                marks.append((step, written, state.astype("<u8").tobytes()))
        data = np.concatenate(words[::-1]).tobytes() if words else b""
        return data, [{"step": s, "word": written - w, "states": states} for s, w, states in reversed(marks)]

    def decode(self, data: bytes, n_ids: int, checkpoints: list[dict], first: int = 0, last: int | None = None) -> np.ndarray:
        """Ids between checkpoints ``first`` and ``last`` of a block of ``n_ids``; all by default."""
        if not checkpoints:
            return np.empty(0, np.int64)
        if not hasattr(self, "_symbols"):
            self._symbols = np.repeat(np.arange(len(self.frequency)), self.frequency.astype(np.int64))
            self._factors = self.frequency[self._symbols]
            self._offsets = np.arange(len(self._symbols), dtype=np.uint64) - self.start[self._symbols]
        mark, steps = checkpoints[first], -(-n_ids // LANES)
        end = steps if last is None or last >= len(checkpoints) else checkpoints[last]["step"]
        words, at = np.frombuffer(data, "<u4").astype(np.uint64), mark["word"]
        state = np.frombuffer(mark["states"], "<u8").copy()
        bits, mask = np.uint64(self.bits), np.uint64((1 << self.bits) - 1)
        slots = np.empty((end - mark["step"], LANES), np.int64)
        for slot in slots:
            slot[:] = state & mask
            state = self._factors[slot] * (state >> bits) + self._offsets[slot]
            short = np.flatnonzero(state < _LOW)
            state[short] = state[short] << _32 | words[at:at + len(short)]
            at += len(short)
        return self._symbols[slots.ravel()[:n_ids - mark["step"] * LANES]]


class Encoder:
    """Token ids of texts, remembering those of words.

    Byte-level BPE never joins a space that stands before a character other
    than white space to what precedes it, nor closing marks to the letter
    before them, so a text cut there has the ids of its parts.
    """

    def __init__(self, model: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(model)
        self.known: dict[str, bytes] = {}
        self.marks: dict[str, bytes] = {}
        vocabulary = self.tokenizer.get_vocab()
        self.begins = np.zeros(max(vocabulary.values(), default=0) + 1, bool)
        self.begins[[i for token, i in vocabulary.items() if token.startswith(SPACE)]] = True

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """The ids of each text as little-endian 32-bit integers; none for a missing one."""
        split = [_SPACE.split(text) if text else [] for text in texts]
        known = self.known
        if len(known) > REMEMBERED:
            known.clear()
            self.marks.clear()
        words = list(chain.from_iterable([parts[1:] for parts in split]))
        found = list(map(known.get, words))
        unseen = [at for at, ids in enumerate(found) if ids is None]
        new = {words[at] for at in unseen}
        spaced = [word for word in new if " " in word]
        known.update(zip(spaced, self._ids([" " + word for word in spaced]), strict=True))
        new.difference_update(spaced)
        closed = [(word, bare) for word in new if word[-1] in MARKS and "a" <= (bare := word.rstrip(MARKS))[-1:].lower() <= "z"]
        new.difference_update([word for word, _ in closed])
        new.update({bare for _, bare in closed}.difference(known))
        # One text of all new words; a word's first id is the only one that begins with a space.
        ids = self._ids(["".join(" " + word for word in new)])[0]
        starts = [*(4 * np.flatnonzero(self.begins[np.frombuffer(ids, "<u4")])).tolist(), len(ids)]
        known.update((word, ids[a:b]) for word, a, b in zip(new, starts[:-1], starts[1:], strict=True))
        for word, bare in closed:
            known[word] = known[bare] + self._closing(word[len(bare):])
        for at in unseen:
            found[at] = known[words[at]]
        heads, rest = self._ids([parts[0] if parts else "" for parts in split]), iter(found)
        return [head + b"".join(islice(rest, max(len(parts) - 1, 0))) for head, parts in zip(heads, split, strict=True)]

    def _closing(self, marks: str) -> bytes:
        """The ids of marks that close a word."""
        if marks not in self.marks:
            self.marks[marks] = self._ids([marks])[0]
        return self.marks[marks]

    def _ids(self, texts: list[str]) -> list[bytes]:
        return [array("I", found.ids).tobytes() for found in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]


@lru_cache(maxsize=1)
def encoder(model: str) -> Encoder:
    """One encoder for all tasks of a Python worker."""
    return Encoder(model)


def tokenized(docs: DataFrame, tokenizer_path: str, end_id: int = 0) -> DataFrame:
    """``part, start, doc_id, ids, counts``: the ids of each whole text and ``end_id``, as little-endian 32-bit integers.

    Documents lie in ascending order of ``doc_id`` over the parts, missing ones
    first and ties by text; ``start`` counts the ids before a document in its
    part.  The last row of a part has no ``ids`` but ``counts``, how often the
    part holds each id from 0 on.  ``tokenizer_path`` names a byte-level BPE file of the ``tokenizers``
    library, which the driver reads.  A missing text is empty.
    """
    spark = docs.sparkSession
    with open(tokenizer_path, encoding="utf-8") as file:
        model = spark.sparkContext.broadcast(file.read())  # a tokenizer's file, a few MB

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        end, part, start = array("I", [end_id]).tobytes(), TaskContext.get().partitionId(), 0
        counts = np.zeros(1, np.int64)
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                docs = batch.slice(at, 256)
                ids = [found + end for found in encoder(model.value).encode(docs.column(1).to_pylist())]
                ends = start + np.cumsum([len(i) // 4 for i in ids])
                starts, start = [start, *ends[:-1].tolist()], int(ends[-1])
                found = np.bincount(np.frombuffer(b"".join(ids), "<u4"), minlength=len(counts))
                found[:len(counts)] += counts
                counts = found
                columns = [[part] * len(ids), starts, docs.column(0), ids, [None] * len(ids)]
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, _TOKENS, strict=True)], schema=_TOKENS)
        yield pa.RecordBatch.from_pylist([{"part": part, "counts": counts.tolist()}], schema=_TOKENS)

    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ordered = docs.select(F.col("doc_id").cast("long"), "text").repartitionByRange(parts, "doc_id").sortWithinPartitions("doc_id", "text")
    return map_batches(ordered, write, "part int, start bigint, doc_id bigint, ids binary, counts array<bigint>")


_TOKENS = pa.schema([
    ("part", pa.int32()), ("start", pa.int64()), ("doc_id", pa.int64()), ("ids", pa.binary()), ("counts", pa.list_(pa.int64())),
])


def id_frequencies(tokens: DataFrame) -> FrequencyTable:
    """The shared table for what ``tokenized`` gave: exact counts over all its parts, one number per id of the vocabulary."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(0, np.int64)
        for batch in batches:
            for counts in batch.column(0):
                part = counts.values.to_numpy()
                total = np.pad(total, (0, max(0, len(part) - len(total))))
                total[:len(part)] += part
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[seen])], ["id", "count"])

    # Parts are added up where they are read, so a task sends one number per id, not one per id and part.
    seen = map_batches(tokens.where("counts is not null").select("counts"), add, "id bigint, count bigint").groupBy("id").agg(F.sum("count").alias("count"))
    counts = np.zeros(1, np.int64)
    if found := seen.collect():
        counts = np.zeros(max(r["id"] for r in found) + 1, np.int64)
        for r in found:
            counts[r["id"]] = r["count"]
    return FrequencyTable(counts)


BLOCKS = (
    "part int, start bigint, n_ids int, doc_ids array<bigint>, lengths array<int>, crc32 bigint, data binary, "
    "checkpoints array<struct<step:int,word:int,states:binary>>"
)
_BLOCKS = pa.schema([
    ("part", pa.int32()), ("start", pa.int64()), ("n_ids", pa.int32()),
    ("doc_ids", pa.list_(pa.int64())), ("lengths", pa.list_(pa.int32())), ("crc32", pa.int64()), ("data", pa.binary()),
    ("checkpoints", pa.list_(pa.struct([("step", pa.int32()), ("word", pa.int32()), ("states", pa.binary())]))),
])


def write_token_files(tokens: DataFrame, path: str) -> FrequencyTable:
    """Write what ``tokenized`` gave (and was written once, as it is read twice) below ``path``; returns the shared table.

    ``path`` gets ``blocks``, in the order of ``part`` and ``start``, and
    ``frequencies``.  A block ends with the document that fills it.
    """
    spark = tokens.sparkSession
    table = id_frequencies(tokens)
    shared = spark.sparkContext.broadcast(table)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, found in groupby(rows(batches), key=lambda row: row[0]):
            docs, size = [], 0
            for _, start, doc_id, ids in found:
                if docs and (size >= BLOCK_IDS or start != docs[0][0] + size):
                    yield _block(shared.value, part, docs)
                    docs, size = [], 0
                docs.append((start, doc_id, ids))
                size += len(ids) // 4
            yield _block(shared.value, part, docs)

    map_batches(tokens.where("ids is not null").drop("counts"), write, BLOCKS).write.parquet(f"{path}/blocks")
    spark.createDataFrame([(table.frequency.astype(np.int64).tolist(),)], "frequency array<bigint>").write.parquet(f"{path}/frequencies")
    return table


def _block(table: FrequencyTable, part: int, docs: list[tuple]) -> pa.RecordBatch:
    raw = b"".join(ids for _, _, ids in docs)
    data, checkpoints = table.encode(np.frombuffer(raw, "<u4"))
    lengths = [len(ids) // 4 for _, _, ids in docs]
    row = (part, docs[0][0], len(raw) // 4, [doc_id for _, doc_id, _ in docs], lengths, zlib.crc32(raw), data, checkpoints)
    return pa.RecordBatch.from_arrays([pa.array([v], f.type) for v, f in zip(row, _BLOCKS, strict=True)], schema=_BLOCKS)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id, start, ids`` of every document in token files; ``start`` counts the ids of all before it.

    Blocks are decoded in parallel and held against their checksums.
    """
    blocks = spark.read.schema(BLOCKS).parquet(f"{path}/blocks")
    frequency = np.array(spark.read.parquet(f"{path}/frequencies").first()["frequency"], np.uint64)
    table = FrequencyTable.__new__(FrequencyTable)
    table.frequency, table.start = frequency, np.cumsum(frequency) - frequency
    table.bits = int(frequency.sum()).bit_length() - 1
    shared = spark.sparkContext.broadcast(table)
    total, before = 0, {}  # one number for each part that was written
    for row in sorted(blocks.groupBy("part").agg(F.sum("n_ids").alias("n")).collect()):
        before[row["part"]] = total
        total += row["n"]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, start, n_ids, doc_ids, lengths, crc32, data, checkpoints in rows(batches):
            raw = shared.value.decode(data, n_ids, checkpoints).astype("<u4").tobytes()
            if zlib.crc32(raw) != crc32:
                raise ValueError(f"token block of part {part} at {start} is damaged")
            ends = np.cumsum(lengths)
            starts = ends - lengths
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(doc_ids, pa.int64()), pa.array(before[part] + start + starts),
                    pa.array([raw[4 * a:4 * b] for a, b in zip(starts, ends, strict=True)], pa.binary()),
                ],
                ["doc_id", "start", "ids"],
            )

    return map_batches(blocks, read, "doc_id bigint, start bigint, ids binary")


def token_file_digests(docs: DataFrame, tokenizer_path: str, path: str) -> DataFrame:
    """Write the documents' token files below ``path``, read them back and describe each document.

    ``start``: ids of all documents before it; ``n_tokens``: its own, the end
    id included; ``ids_crc32``: CRC-32 of them as little-endian 32-bit integers.
    """
    spark = docs.sparkSession
    write_token_files(staged(tokenized(docs, tokenizer_path), "token-ids", compression="zstd"), path)
    return read_token_files(spark, path).select(
        "doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32")
    )
