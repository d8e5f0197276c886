"""Best-fit packing of documents into fixed token windows, without repeats in a window.

A window (bin) may hold one document of each source and one of each cluster
of duplicates.  Open bins are kept by the room they have left and by bitmaps
of the sources and clusters in them; a document goes to the tightest bin with
enough room that has neither.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hopgrid.llm.common import NO_ID, map_batches, rows, staged

#: Documents packed together.  Larger shards pack a little tighter and take longer.
SHARD = 4096


class Bins:
    """Open bins by residual capacity."""

    def __init__(self, capacity: int):
        self.capacity = capacity
        self.levels: list[dict[tuple[int, int], list[int]]] = [{} for _ in range(capacity + 1)]
        self.open = 0  # bit r: some bin has room for exactly r more
        self.count = 0

    def place(self, length: int, source: int, cluster: int) -> tuple[int, int]:
        """Put an item into the tightest compatible bin or a new one: its number and where the item starts."""
        room, rest = length, self.open >> length
        while rest:
            step = (rest & -rest).bit_length() - 1
            room += step
            level = self.levels[room]
            fits = next((held for held in level if not (held[0] & source or held[1] & cluster)), None)
            if fits is not None:
                number = level[fits].pop()
                if not level[fits]:
                    del level[fits]
                    if not level:
                        self.open ^= 1 << room
                break
            rest >>= step + 1
            room += 1
        else:
            room, fits, number = self.capacity, (0, 0), self.count
            self.count += 1
        left = room - length
        self.levels[left].setdefault((fits[0] | source, fits[1] | cluster), []).append(number)
        self.open |= 1 << left
        return number, self.capacity - room


def pack_shard(items: Iterable[tuple], capacity: int) -> Iterator[tuple]:
    """``(id, source, cluster, length)`` into ``(id, start, length, bin, place)``, longest first.

    An item longer than a bin is cut: its whole windows fill bins of their own
    and only the rest is packed.  A missing source or cluster excludes nothing.
    """
    items = list(items)
    sources = {s: 1 << n for n, s in enumerate({s: 0 for _, s, _, _ in items if s is not None})}
    sizes = Counter(c for _, _, c, _ in items if c is not None)
    clusters = {c: 1 << n for n, c in enumerate(c for c, size in sizes.items() if size > 1)}
    bins, whole = Bins(capacity), []
    for item in items:
        for start in range(0, item[3] - capacity + 1, capacity):
            whole.append((item[0], start))
    tails = [(length if length <= 0 else length % capacity, i) for i, (_, _, _, length) in enumerate(items)]
    for tail, i in sorted(tails, key=lambda t: (-t[0], t[1])):
        item_id, source, cluster, length = items[i]
        if tail > 0 or length <= 0:
            number, place = bins.place(max(tail, 0), sources.get(source, 0), clusters.get(cluster, 0))
            yield item_id, max(length - tail, 0), max(tail, 0), number, place
    for number, (item_id, start) in enumerate(whole, bins.count):
        yield item_id, start, capacity, number, 0


def pack(items: DataFrame, capacity: int = 2048) -> DataFrame:
    """``doc_id, start, length, bin_id, place`` for ``doc_id, source, cluster, length``.

    Every token of every row gets a place: the piece of ``length`` tokens from
    ``start`` on lies at ``place`` in window ``bin_id``.  Rows of length 0 (or
    missing) are placed too, so no row is lost; repeated rows are packed as
    often as they come.  Rows are dealt by a hash into shards of about
    ``SHARD``, so a source or cluster with very many rows is spread over all.
    """
    if capacity < 1:
        raise ValueError("capacity must be positive")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard, members in groupby(rows(batches), key=lambda row: row[0]):
            packed = pack_shard((row[1:] for row in members), capacity)
            doc_id, start, length, number, place = (list(c) for c in zip(*packed, strict=True))
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(doc_id, pa.int64()), pa.array(start, pa.int64()), pa.array(length, pa.int32()),
                    pa.array([shard << 32 | n for n in number], pa.int64()), pa.array(place, pa.int32()),
                ],
                ["doc_id", "start", "length", "bin_id", "place"],
            )

    items = staged(
        items.select(F.col("doc_id").cast("long"), "source", "cluster", F.coalesce(F.col("length").cast("long"), F.lit(0)).alias("length")),
        "lengths",
    )
    shards = -(-items.count() // SHARD) or 1
    shard = F.pmod(F.xxhash64(F.coalesce("doc_id", F.lit(NO_ID)), "cluster", "length"), F.lit(shards)).alias("shard")
    dealt = items.select(shard, "*").repartition("shard").sortWithinPartitions("shard", F.desc("length"), "doc_id", "cluster", "source")
    return map_batches(dealt, write, "doc_id bigint, start bigint, length int, bin_id bigint, place int")
