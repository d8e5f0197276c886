"""Exact nearest vectors by a block matrix join.

Vectors are packed into blocks.  Each block of queries meets each block of
candidates in a tile: the product of their int8 forms gives every inner
product within a known error, the pairs that may still be among the nearest
are computed again from the original vectors, and heaps merge the tiles.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hopgrid.llm.common import map_batches, rows, staged

#: Vectors in a block of queries and in one of candidates.
QUERIES, CANDIDATES = 512, 4096
_TILE = "query_id bigint, vec_id bigint, score double"


def usable(vector: Column) -> Column:
    """Whether a vector has components, all finite and not all zero."""
    odd = lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))
    return F.coalesce((F.size(vector) > 0) & ~F.exists(vector, odd) & F.exists(vector, lambda x: x != 0), F.lit(False))


def _blocks(vectors: DataFrame, size: int, parts: int) -> DataFrame:
    """``part, width, ids, packed``: at most ``size`` vectors of one length in a row.

    Vectors are dealt to parts by a hash; the number of parts follows the row count.
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[int, list] = {}
        part = 0
        for vec_id, vector, its_part in rows(batches):
            if its_part != part:
                for group in held.values():
                    yield _packed(part, group)
                held, part = {}, its_part
            group = held.setdefault(len(vector), [])
            group.append((vec_id, vector))
            if len(group) == size:
                yield _packed(part, held.pop(len(vector)))
        for group in held.values():
            yield _packed(part, group)

    part = F.pmod(F.xxhash64("vec_id"), F.lit(parts)).cast("int").alias("part")
    dealt = vectors.select("vec_id", "embedding", part).repartition("part").sortWithinPartitions("part")
    return map_batches(dealt, pack, "part int, width int, ids binary, packed binary")


def _packed(part: int, group: list) -> pa.RecordBatch:
    ids = np.array([i for i, _ in group], np.int64)
    vectors = np.array([v for _, v in group], np.float64)
    return pa.RecordBatch.from_arrays(
        [pa.array([part], pa.int32()), pa.array([vectors.shape[1]], pa.int32()), pa.array([ids.tobytes()]), pa.array([vectors.tobytes()])],
        ["part", "width", "ids", "packed"],
    )


class Quantised:
    """Vectors as int8 steps, with what is needed to bound the error of their products."""

    def __init__(self, vectors: np.ndarray):
        self.step = np.abs(vectors).max(axis=1, keepdims=True) / 127
        self.step[self.step == 0] = 1.0  # too small to divide
        self.codes = np.rint(vectors / self.step).astype(np.int8)
        near = self.codes * self.step
        self.error = np.linalg.norm(vectors - near, axis=1)
        self.norm = np.linalg.norm(vectors, axis=1)
        self.near_norm = np.linalg.norm(near, axis=1)

    def products(self, other: Quantised) -> tuple[np.ndarray, np.ndarray]:
        """Approximate inner products and how far each can be from the true one."""
        # Sums of int8 products stay exact in single precision up to 1,040 components.
        exact = np.float32 if self.codes.shape[1] <= 1040 else np.float64
        steps = self.codes.astype(exact) @ other.codes.astype(exact).T
        bound = np.outer(self.error, other.near_norm) + np.outer(self.norm, other.error)
        bound = bound * (1 + 1e-9) + 1e-12 * np.outer(self.norm, other.norm)
        return steps * (self.step * other.step.T), np.nan_to_num(bound, nan=np.inf, posinf=np.inf)


def nearest_in_tile(query_ids, queries, ids, vectors, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``query_id, vec_id, score`` of each query's ``k`` nearest in a tile, ties by id; a vector is not its own neighbour."""
    near, bound = Quantised(queries).products(Quantised(vectors))
    own = query_ids[:, None] == ids
    low, high = np.where(own, -np.inf, near - bound), np.where(own, -np.inf, near + bound)
    least = np.partition(low, -k, axis=1)[:, -k] if len(ids) > k else np.full(len(queries), -np.inf)
    q, v = np.nonzero((high >= least[:, None]) & ~own)
    score = np.empty(len(q))
    for at in range(0, len(q), 1 << 14):
        part = slice(at, at + (1 << 14))
        score[part] = (queries[q[part]] * vectors[v[part]]).sum(axis=1)
    order = np.lexsort((ids[v], -score, q))
    q, v, score = q[order], v[order], score[order]
    first = np.searchsorted(q, q)
    keep = np.arange(len(q)) - first < k
    return query_ids[q[keep]], ids[v[keep]], score[keep]


def nearest_vectors(queries: DataFrame, vectors: DataFrame, k: int = 20) -> DataFrame:
    """``query_id, rank, vec_id, score``: for each query its ``k`` nearest other vectors.

    Both inputs have ``vec_id`` and ``embedding``.  Nearness is the inner
    product in double precision; ties go to the smaller ``vec_id``.  Vectors
    that are missing, zero or hold missing or non-finite components take no
    part, nor do rows without ``vec_id``; vectors meet those of their own length
    only.  A query has fewer rows if there are fewer candidates.  The search is exact.
    """

    def tile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for width, query_ids, queries, ids, packed in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                found = nearest_in_tile(
                    np.frombuffer(query_ids, np.int64), np.frombuffer(queries).reshape(-1, width),
                    np.frombuffer(ids, np.int64), np.frombuffer(packed).reshape(-1, width), k,
                )
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in found], ["query_id", "vec_id", "score"])

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        heaps: dict[int, list[tuple[float, int]]] = {}
        for batch in batches:
            for query_id, vec_id, score in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                heap = heaps.setdefault(query_id, [])
                (heapq.heappush if len(heap) < k else heapq.heappushpop)(heap, (score, -vec_id))
        found = [
            (query_id, rank, -vec_id, score)
            for query_id, heap in heaps.items() for rank, (score, vec_id) in enumerate(sorted(heap, reverse=True), 1)
        ]
        columns = zip(*found, strict=True) if found else [[]] * 4
        types = (pa.int64(), pa.int32(), pa.int64(), pa.float64())
        yield pa.RecordBatch.from_arrays(
            [pa.array(c, t) for c, t in zip(columns, types, strict=True)], ["query_id", "rank", "vec_id", "score"]
        )

    def clean(df: DataFrame) -> DataFrame:
        return df.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>").alias("embedding")).where(
            F.col("vec_id").isNotNull() & usable(F.col("embedding"))
        )

    queries, vectors = clean(queries), clean(vectors)
    parts = -(-vectors.count() // CANDIDATES) or 1
    asked = staged(_blocks(queries, QUERIES, -(-queries.count() // QUERIES) or 1), "query-blocks")
    held = staged(_blocks(vectors, CANDIDATES, parts), "vector-blocks")
    # Every block of queries goes to every part of the candidates.
    asked = asked.select(
        F.explode(F.sequence(F.lit(0), F.lit(parts - 1))).alias("part"), "width",
        F.col("ids").alias("query_ids"), F.col("packed").alias("queries"),
    )
    tiles = asked.join(held, ["part", "width"]).select("width", "query_ids", "queries", "ids", "packed")
    return map_batches(
        map_batches(tiles, tile, _TILE).repartition("query_id"), merge,
        "query_id bigint, rank int, vec_id bigint, score double",
    )
