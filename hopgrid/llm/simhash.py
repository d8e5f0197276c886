"""Near-duplicate documents by SimHash and anchor points.

Two fingerprints of 64 bits that differ in few bits must agree almost wholly
in one of their halves.  The words of a Hamming code serve as anchors for a
half: every value lies within one bit of an anchor (the covering radius), so
of two values ``t`` bits apart one has an anchor within one bit and the other
within ``1 + t``.  Each fingerprint is therefore copied to all anchors within
``1 + t`` bits, and only fingerprints at the same anchor are compared.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from functools import reduce
from itertools import combinations
from operator import xor

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hopgrid.llm.common import map_batches, staged, whole_groups
from hopgrid.llm.components import connected_components

#: Bits of a half that the code covers; the one left out can only bring values closer.
CODE_BITS = 31
#: Fingerprints at one anchor that are compared in one piece.
BLOCK = 16_384
_SLICE = 1 << 16


def fingerprint(text: str | None, size: int = 3) -> int:
    """SimHash of a text as an unsigned integer: see ``fingerprints``."""
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    shingles = [b" ".join(words)] if len(words) < size else None
    total = 1 if shingles else len(words) - size + 1
    ones = np.zeros(64, np.int64)
    for start in range(0, total, _SLICE):
        part = shingles or map(b" ".join, zip(*(words[start + k:start + _SLICE + k] for k in range(size)), strict=False))
        hashes = np.fromiter((xxhash.xxh64_intdigest(s, 42) for s in part), ">u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > total).tobytes(), "big")


def fingerprints(docs: DataFrame, size: int = 3) -> DataFrame:
    """``doc_id, fingerprint`` (long with the 64 bits) for every row of ``doc_id, text``.

    Texts are split at ASCII white space after lower-casing A to Z.  Shingles
    of ``size`` words, repeats included, are hashed by XXH64 with seed 42, and
    a bit is set where more than half of the hashes have it.  A text with
    fewer words is one shingle; without any (or missing), its fingerprint is 0.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = np.array([fingerprint(text, size) for text in batch.column(1).to_pylist()], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(prints.view(np.int64))], ["doc_id", "fingerprint"])

    return map_batches(docs.select(F.col("doc_id").cast("long"), "text"), write, "doc_id bigint, fingerprint bigint")


def _patterns(distance: int) -> list[np.ndarray]:
    """By syndrome, the changes of at most ``distance`` bits that turn a value into an anchor."""
    found = defaultdict(list)
    for weight in range(distance + 1):
        for places in combinations(range(1, CODE_BITS + 1), weight):
            found[reduce(xor, places, 0)].append(sum(1 << (p - 1) for p in places))
    return [np.array(found[s], np.uint64) for s in range(CODE_BITS + 1)]


def _syndromes(values: np.ndarray) -> np.ndarray:
    masks = [sum(1 << (p - 1) for p in range(1, CODE_BITS + 1) if p >> bit & 1) for bit in range(5)]
    return sum((np.bitwise_count(values & np.uint64(mask)) & 1).astype(np.uint8) << bit for bit, mask in enumerate(masks))


def anchored(prints: DataFrame, max_distance: int = 3) -> DataFrame:
    """``key, doc_id, fingerprint``: every fingerprint at each anchor where it can meet another."""
    patterns = _patterns(1 + max_distance // 2)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, prints = (c.to_numpy(zero_copy_only=False) for c in batch.columns)
            for half in (0, 1):
                values = prints.view(np.uint64) >> np.uint64(32 * half) & np.uint64((1 << CODE_BITS) - 1)
                syndromes = _syndromes(values)
                for syndrome in np.unique(syndromes):
                    at = np.flatnonzero(syndromes == syndrome)
                    anchors = values[at][:, None] ^ patterns[syndrome]
                    at = np.repeat(at, anchors.shape[1])
                    keys = (anchors.ravel() << np.uint64(1) | np.uint64(half)).view(np.int64)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(keys), pa.array(ids[at]), pa.array(prints[at])], ["key", "doc_id", "fingerprint"]
                    )

    return map_batches(prints.select("doc_id", "fingerprint"), write, "key bigint, doc_id bigint, fingerprint bigint")


def spanning_links(ids: np.ndarray, prints: np.ndarray, max_distance: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Links that join all fingerprints within ``max_distance`` bits of each other, at most one for each."""
    if len(ids) == 2:
        if int(prints[0] ^ prints[1]).bit_count() <= max_distance:
            yield ids[:1], ids[1:]
        return
    while len(ids) > 1:
        reached = [(ids[0], prints[0])]
        ids, prints = ids[1:], prints[1:]
        while reached and len(ids):
            one, value = reached.pop()
            near = np.bitwise_count(prints ^ value) <= max_distance
            if near.any():
                yield np.full(near.sum(), one), ids[near]
                reached.extend(zip(ids[near], prints[near], strict=True))
                ids, prints = ids[~near], prints[~near]


def links(prints: DataFrame, max_distance: int = 3) -> DataFrame:
    """``a, b``: links between near fingerprints of ``doc_id, fingerprint``, enough to connect each group.

    An anchor with more than ``BLOCK`` fingerprints is cut into parts by a hash,
    and every two parts are compared on their own, so no task holds more than
    two parts at a time.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches):
            keys, ids, prints = (table.column(c).to_numpy() for c in ("key", "doc_id", "fingerprint"))
            prints = prints.view(np.uint64)
            starts = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1], True])
            wide = np.flatnonzero(np.diff(starts) > 1)
            found = [
                link for a, b in zip(starts[wide], starts[wide + 1], strict=True)
                for link in spanning_links(ids[a:b], prints[a:b], max_distance)
            ]
            if found:
                a, b = (np.concatenate(side) for side in zip(*found, strict=True))
                yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])

    placed = staged(anchored(prints, max_distance), "anchors")
    crowded = staged(
        placed.groupBy("key").count().where(F.col("count") > BLOCK)
        .select("key", F.ceil(F.col("count") / BLOCK).cast("int").alias("parts")),
        "crowded-anchors",
    )
    if not crowded.isEmpty():
        part = F.pmod(F.xxhash64("fingerprint"), F.col("parts")).cast("int")
        pairs = F.transform(
            F.sequence(F.lit(0), F.col("parts") - 1),
            lambda other: F.xxhash64("key", F.least(part, other), F.greatest(part, other)),
        )
        placed = placed.join(crowded, "key", "left").select(
            F.explode(F.when(F.col("parts").isNull(), F.array("key")).otherwise(pairs)).alias("key"), "doc_id", "fingerprint"
        )
    return map_batches(placed.repartition("key").sortWithinPartitions("key"), write, "a bigint, b bigint")


def near_duplicates(docs: DataFrame, size: int = 3, max_distance: int = 3) -> DataFrame:
    """``doc_id, fingerprint, component_id`` for every row of ``doc_id, text``.

    ``component_id`` is the smallest ``doc_id`` that can be reached over
    fingerprints at most ``max_distance`` bits apart, the row's own included.
    Equal fingerprints are one node of the search, so copies add no links.  A
    row without ``doc_id`` links nothing and takes the component of an equal
    fingerprint, if there is one.
    """
    prints = staged(fingerprints(docs, size), "fingerprints")
    nodes = staged(
        prints.where("doc_id is not null").groupBy("fingerprint").agg(F.min("doc_id").alias("doc_id")), "distinct-fingerprints"
    )
    components = connected_components(links(nodes, max_distance))
    named = staged(
        nodes.join(components, nodes["doc_id"] == components["node"], "left")
        .select("fingerprint", F.coalesce("component", "doc_id").alias("component_id")),
        "components",
    )
    return prints.join(named, "fingerprint", "left").select("doc_id", "fingerprint", "component_id")
