"""Removing text that occurs earlier in the corpus, byte for byte, by suffix order.

Strings of ``length`` bytes that are equal share the smallest hash of the
shorter strings in them.  The corpus is cut into the fragments over which that
hash stays the same; only fragments whose hash occurs again can hold repeats.
Where a hash has different fragments, they meet in one task, where a suffix
array puts equal strings next to each other and so shows where each occurs
first.  A fragment that is the only one of its hash needs no order.  Where a
frequent line gives one hash more fragments than a task should hold, their
strings of ``length`` bytes are dealt out by hashes of their own instead.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hopgrid.llm.common import bit_tables, document_keys, has_bits, map_batches, rows, staged, whole_groups

#: Bytes of the short strings that are hashed, and of text that is put in order at a time.
GRAM, SORTED_BYTES = 32, 1 << 16
#: Bytes of fragments under one hash, copies included, up to which they meet in one task.
CROWDED_BYTES = 1 << 21
#: Bits of the tables that tell hashes which occur again from others: 4 MB each, whatever the corpus.
FILTER_BITS = 25


def sorted_suffixes(text: bytes, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Places of all suffixes of ``text`` in the order of their first ``length`` bytes, and the rank of each place.

    Suffixes that agree in these bytes have the same rank.  They are sorted by
    a few bytes first.  Then those that still agree are told apart by the rank
    of what follows, which doubles the bytes compared each time.
    """
    n, width = len(text), min(7, length)
    symbols = np.zeros(n + width, np.int64)  # 0 stands behind the end
    symbols[:n] = np.frombuffer(text, np.uint8)
    symbols[:n] += 1
    keys = np.zeros(n, np.int64)
    for at in range(width):
        keys = keys << 9 | symbols[at:at + n]
    order, slots = np.arange(n), np.arange(n)  # slots: places in the order that are not settled yet
    ranks = np.zeros(n + length, np.int64)
    while len(slots):
        by_key = np.argsort(keys)
        keys, suffixes = keys[by_key], order[slots][by_key]
        order[slots] = suffixes
        new = np.r_[True, keys[1:] != keys[:-1]]
        ranks[suffixes] = slots[np.flatnonzero(new)[np.cumsum(new) - 1]] + 1
        if width >= length:
            break
        slots = slots[~(new & np.r_[new[1:], True])]
        step = min(width, length - width)
        keys = ranks[order[slots]] * (n + 1) + ranks[order[slots] + step]
        width += step
    return order, ranks[:n]


def suffix_array(text: bytes) -> list[int]:
    """Places of all suffixes of ``text`` in lexicographic order."""
    return sorted_suffixes(text, len(text))[0].tolist()


def fragments(text: bytes, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Hashes, starts, stops and ``again`` of the fragments of a text; every string of ``length`` bytes lies in one.

    ``again`` tells that the text has the hash at a second place, so that a
    fragment may repeat itself.
    """
    gram = min(GRAM, length)
    if len(text) < length:
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, bool)
    value = np.frombuffer(text, np.uint8).astype(np.uint64)
    width = 1
    factors = iter(np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93, 0xA0761D6478BD642F, 0xE7037ED1A0B428DB], np.uint64))
    shift = np.uint64(31)
    while width < gram:  # hashes of strings twice as long, or as far apart as needed
        step = min(width, gram - width)
        value = value[:-step] * next(factors) + (value[step:] ^ value[step:] >> shift)
        value ^= value >> shift
        width += step
    value *= next(factors)
    value ^= value >> shift
    hashes, span, width = value, length - gram + 1, 1
    while width < span:
        step = min(width, span - width)
        value = np.minimum(value[:-step], value[step:])
        width += step
    cuts = np.flatnonzero(value[1:] != value[:-1]) + 1
    starts, stops = np.r_[0, cuts], np.r_[cuts, len(value)] + length - 1
    keys, low = value[starts], np.uint64(0xFFFF)
    listed = np.zeros(1 << 16, bool)
    listed[keys & low] = True
    likely = np.sort(hashes[listed[hashes & low]])
    again = np.isin(keys, likely[1:][likely[1:] == likely[:-1]])
    return keys.view(np.int64), starts, stops, again


def _digests(text: bytes, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    """Signed 64-bit hashes of parts of a text."""
    found = [xxhash.xxh3_64_intdigest(text[a:b]) for a, b in zip(starts.tolist(), stops.tolist(), strict=True)]
    return (np.array(found, np.uint64) ^ np.uint64(1 << 63)).view(np.int64)


def repeated_spans(pieces: list[tuple[int, bytes]], length: int) -> list[list[tuple[int, int]]]:
    """For each ``(place in the corpus, fragment)``, the spans under strings of ``length`` bytes that occur earlier.

    Fragments may overlap in the corpus; a string is not earlier than itself.
    """
    shifted = bytes(min(b + 1, 255) for b in range(256))  # UTF-8 has no byte 255, and 0 now ends fragments
    text = b"\0".join(piece.translate(shifted) for _, piece in pieces) + b"\0"
    sizes = np.array([len(piece) + 1 for _, piece in pieces])
    begins = np.cumsum(sizes) - sizes
    owner = np.repeat(np.arange(len(pieces)), sizes)
    inside = np.arange(len(text)) - begins[owner]
    whole = inside + length < sizes[owner]
    at = np.array([place for place, _ in pieces])[owner] + inside

    order, ranks = sorted_suffixes(text, length)
    order = order[whole[order]]
    spans: list[list[tuple[int, int]]] = [[] for _ in pieces]
    if not len(order):
        return spans
    ranks = ranks[order]
    first = np.r_[True, ranks[1:] != ranks[:-1]]
    earliest = np.minimum.reduceat(at[order], np.flatnonzero(first))
    later = np.sort(order[at[order] > earliest[np.cumsum(first) - 1]])
    if not len(later):
        return spans
    apart = (np.diff(later) > length) | np.diff(owner[later]).astype(bool)
    starts, ends = later[np.r_[True, apart]], later[np.r_[apart, True]] + length
    pieces_of = owner[starts]
    for piece, start, end in zip(pieces_of.tolist(), inside[starts].tolist(), (ends - begins[pieces_of]).tolist(), strict=True):
        spans[piece].append((start, end))
    return spans


_SPANS = pa.list_(pa.struct([("start", pa.int32()), ("stop", pa.int32())]))
_PLACE = pa.struct([("key_id", pa.int64()), ("key_text", pa.int64()), ("start", pa.int32())])


def _recurring(texts: DataFrame, length: int) -> list[np.ndarray]:
    """Three tables of ``FILTER_BITS`` bits: fragment hashes that may hold repeats, those whose fragments differ, and crowded ones.

    Other hashes can share a bit; their fragments are looked at in vain, or string by string without need.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for (text,) in rows(batches):
            keys, starts, stops, again = fragments(text, length)
            if len(keys):
                columns = [keys, _digests(text, starts, stops), again, (stops - starts).astype(np.int32)]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["key", "digest", "again", "size"])

    keys = map_batches(texts, read, "key bigint, digest bigint, again boolean, size int").groupBy("key").agg(
        F.count("*").alias("n"), F.max("again").alias("again"), (F.min("digest") != F.max("digest")).alias("differ"), F.sum("size").alias("size")
    )
    keys = keys.where("n > 1 or again")
    differ = F.col("differ") | F.col("again")
    return bit_tables(keys, FILTER_BITS, F.lit(True), differ, differ & (F.col("size") > CROWDED_BYTES))


def _repeats_by_string(pieces: DataFrame, length: int) -> DataFrame:
    """``key_id, key_text, start`` of the strings of ``length`` bytes in ``place, text`` that occur earlier.

    Strings are told apart by hashes of 128 bits, so those of one fragment spread over all tasks.
    """

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for place, text in rows(batches):
            for low in range(0, len(text) - length + 1, 1 << 16):
                places = range(low, min(low + (1 << 16), len(text) - length + 1))
                digests = b"".join([xxhash.xxh3_128_digest(text[at:at + length]) for at in places])
                high, rest = np.frombuffer(digests, np.int64).reshape(-1, 2).T.copy()
                same = np.ones(len(places), np.int64)
                columns = [high, rest, same * place["key_id"], same * place["key_text"], np.array(places, np.int32) + np.int32(place["start"])]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["high", "rest", "key_id", "key_text", "start"])

    strings = map_batches(pieces.select("place", "text"), spread, "high bigint, rest bigint, key_id bigint, key_text bigint, start int")
    place = F.struct("key_id", "key_text", "start")
    first = strings.groupBy("high", "rest").agg(F.min(place).alias("first"), F.count("*").alias("n")).where("n > 1").drop("n")
    return strings.join(staged(first, "first-strings"), ["high", "rest"]).where(place > F.col("first")).select("key_id", "key_text", "start")


def without_repeats(docs: DataFrame, length: int = 100) -> DataFrame:
    """``doc_id, text, removed``: what is left of each text as bytes, and the spans that went.

    Every byte goes that lies under a string of ``length`` bytes which also
    starts earlier: in a document with a smaller ``doc_id`` (missing ones come
    first), or further up in the same one.  Strings never cross documents and
    are judged on the input.  Missing texts are empty.  Rows that agree in
    ``doc_id`` and text are one document, which loses the same in each row.
    ``docs`` is read three times.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        listed, differing, crowded = tables.value
        for key_id, key_text, text in rows(batches):
            keys, starts, stops, _ = fragments(text, length)
            some = has_bits(listed, keys)
            if some.any():
                keys, starts, stops = keys[some], starts[some], stops[some]
                same = np.ones(len(keys), np.int64)
                place = pa.StructArray.from_arrays(
                    [pa.array(same * key_id), pa.array(same * key_text), pa.array(starts.astype(np.int32))], fields=list(_PLACE))
                bounds = zip(starts.tolist(), stops.tolist(), has_bits(differing, keys).tolist(), strict=True)
                columns = [
                    pa.array(keys), pa.array(_digests(text, starts, stops)), place, pa.array((stops - starts).astype(np.int32)),
                    pa.array(has_bits(crowded, keys)), pa.array([text[a:b] if differs else None for a, b, differs in bounds], pa.binary()),
                ]
                yield pa.RecordBatch.from_arrays(columns, ["key", "digest", "place", "size", "crowded", "text"])

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches):
            keys, texts = table.column("key").to_pylist(), table.column("text").to_pylist()
            places = [(p["key_id"], p["key_text"], p["start"]) for p in table.column("place").to_pylist()]
            number = {doc: n << 32 for n, doc in enumerate(sorted({place[:2] for place in places}))}
            start = size = 0
            for end in range(1, len(keys) + 1):
                size += len(texts[end - 1])
                if end == len(keys) or size >= SORTED_BYTES and keys[end] != keys[end - 1]:
                    pieces = [(number[place[:2]] + place[2], text) for place, text in zip(places[start:end], texts[start:end], strict=True)]
                    found = [[{"start": a, "stop": b} for a, b in s] for s in repeated_spans(pieces, length)]
                    part = table.slice(start, end - start).combine_chunks().to_batches()[0]
                    yield pa.RecordBatch.from_arrays(
                        [part.column("key"), part.column("digest"), part.column("place"), pa.array(found, _SPANS)],
                        ["key", "digest", "first", "spans"],
                    )
                    start, size = end, 0

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            left, removed = [], []
            for text, spans in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist(), strict=True):
                joined: list[list[int]] = []
                for start, stop in sorted((s["start"], s["stop"]) for s in spans or ()):
                    if joined and start <= joined[-1][1]:
                        joined[-1][1] = max(joined[-1][1], stop)
                    else:
                        joined.append([start, stop])
                edges = [0, *(e for span in joined for e in span), len(text)]
                left.append(b"".join(text[a:b] for a, b in zip(edges[::2], edges[1::2], strict=True)))
                removed.append([{"start": a, "stop": b} for a, b in joined])
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(left, pa.binary()), pa.array(removed, _SPANS)], ["doc_id", "text", "removed"])

    texts = docs.select(
        F.col("doc_id").cast("long"), *document_keys(docs), F.coalesce(F.col("text").cast("binary"), F.lit(b"")).alias("text")
    )
    tables = docs.sparkSession.sparkContext.broadcast(_recurring(texts.select("text"), length))
    place = "struct<key_id:bigint,key_text:bigint,start:int>"
    pieces = staged(
        map_batches(texts.select("key_id", "key_text", "text"), cut, f"key bigint, digest bigint, place {place}, size int, crowded boolean, text binary"),
        "fragments", "zstd",
    )
    # Equal fragments are one from here on, at their first place.
    alone = pieces.where("text is null").groupBy("key", "digest").agg(F.min("place").alias("first"), F.count("*").alias("n"))
    differing = pieces.where("text is not null and not crowded").groupBy("key", "digest").agg(F.min(F.struct("place", "text")).alias("first"))
    crowded = staged(
        pieces.where("text is not null and crowded").groupBy("key", "digest").agg(F.min(F.struct("place", "text")).alias("first"), F.count("*").alias("n"))
        .select("key", "digest", "first.*", "n"),
        "crowded-fragments",
    )
    spans = "array<struct<start:int,stop:int>>"
    judged = map_batches(
        differing.select("key", "digest", "first.*").repartition("key").sortWithinPartitions("key"), judge,
        f"key bigint, digest bigint, first {place}, spans {spans}",
    )
    alone = alone.union(crowded.select("key", "digest", "place", "n"))
    judged = staged(
        judged.union(alone.where("n > 1").select("key", "digest", "first", F.array().cast(spans))), "judged-fragments"
    )
    # There a fragment loses what the order of its strings showed; all of a later copy is a repeat.
    copy = F.array(F.struct(F.lit(0).alias("start"), F.col("size").alias("stop")))
    lost = pieces.drop("text").join(judged, ["key", "digest"]).select(
        "place.*", F.when(F.col("place") == F.col("first"), F.col("spans")).otherwise(copy).alias("spans")
    )
    string = F.array(F.struct(F.lit(0).alias("start"), F.lit(length).alias("stop")))
    lost = lost.where(F.size("spans") > 0).union(_repeats_by_string(crowded, length).select("*", string)).groupBy("key_id", "key_text").agg(
        F.flatten(F.collect_list(F.transform("spans", lambda s: F.struct(
            (s["start"] + F.col("start")).alias("start"), (s["stop"] + F.col("start")).alias("stop")
        )))).alias("spans")
    )
    found = texts.join(lost, ["key_id", "key_text"], "left").select("doc_id", "text", "spans")
    return map_batches(found, remove, f"doc_id bigint, text binary, removed {spans}")
