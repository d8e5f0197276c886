"""Centroid clustering over dictionaries of subvectors.

Vectors are cut into blocks of neighbouring dimensions.  Each block is stored
without loss as the distinct subvectors it holds and one code per vector.  A
round takes the exact distance of each distinct subvector to every centroid
once; a vector's distances are then sums over its codes.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hopgrid.llm.common import map_batches, staged

#: Vectors that share dictionaries.
VECTORS = 8192
#: Dimensions in the widest block, a power of two; it is halved while it has more than one distinct subvector for ``SHARED`` vectors.
WIDEST, SHARED = 8, 4
#: Scaled components below this keep a squared distance in 64 bits.
LIMIT = 1 << 27

_ENCODED = "ids array<bigint>, blocks array<struct<start:int,width:int,codes:binary,entries:binary>>"


def scaled(vector: Column, scale: int) -> Column:
    """Each component times ``scale``, rounded down."""
    return F.transform(vector, lambda x: F.floor(x.cast("double") * float(scale)))


def _usable(vector: Column, dimensions: int, scale: int) -> Column:
    fits = lambda x: F.coalesce(F.abs(x.cast("double")) < LIMIT // scale, F.lit(False))
    # NaN is greater than any number.
    return F.coalesce((F.size(vector) == dimensions) & F.forall(vector, fits), F.lit(False))


def dictionary_blocks(vectors: np.ndarray) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """``start, width, codes, entries``: the columns of ``vectors`` as codes of their distinct rows."""
    pending = [(at, min(WIDEST, vectors.shape[1] - at)) for at in range(0, vectors.shape[1], WIDEST)][::-1]
    while pending:
        start, width = pending.pop()
        part = np.ascontiguousarray(vectors[:, start:start + width])
        entries, codes = np.unique(part.view(f"V{8 * width}").ravel() if width > 1 else part.ravel(), return_inverse=True)
        if width > 1 and len(entries) * SHARED > len(vectors):
            half = width // 2
            pending += [(start + half, width - half), (start, half)]
        else:
            yield start, width, codes.astype(np.uint16), entries.view(np.int64).reshape(-1, width)


def encode(vectors: DataFrame) -> DataFrame:
    """``vec_id, vector`` packed into rows of up to ``VECTORS`` vectors with their dictionaries."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for batch in batches:
            held.append(batch)
            if sum(b.num_rows for b in held) >= VECTORS:
                table = pa.Table.from_batches(held)
                for at in range(0, table.num_rows - VECTORS + 1, VECTORS):
                    yield _packed(table.slice(at, VECTORS))
                held = table.slice(table.num_rows - table.num_rows % VECTORS).combine_chunks().to_batches()
        if any(b.num_rows for b in held):
            yield _packed(pa.Table.from_batches(held))

    return map_batches(vectors, pack, _ENCODED)


def _packed(table: pa.Table) -> pa.RecordBatch:
    table = table.combine_chunks()
    values = pa.concat_arrays([chunk.flatten() for chunk in table["vector"].chunks]).to_numpy()
    blocks = [
        {"start": start, "width": width, "codes": codes.tobytes(), "entries": entries.tobytes()}
        for start, width, codes, entries in dictionary_blocks(values.reshape(table.num_rows, -1))
    ]
    kind = pa.struct([("start", pa.int32()), ("width", pa.int32()), ("codes", pa.binary()), ("entries", pa.binary())])
    return pa.RecordBatch.from_arrays([pa.array([table["vec_id"].to_pylist()], pa.list_(pa.int64())), pa.array([blocks], pa.list_(kind))], ["ids", "blocks"])


def nearest_centroids(blocks: list[dict], n: int, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each vector's nearest centroid, ties to the smaller number, its squared distance, and each centroid's sum of vectors."""
    k = len(centroids)
    held = [
        (b["start"], np.frombuffer(b["codes"], np.uint16), np.frombuffer(b["entries"], np.int64).reshape(-1, b["width"])) for b in blocks
    ]
    distances = np.zeros((n, k), np.int64)
    for start, codes, entries in held:
        apart = entries[:, None, :] - centroids[None, :, start:start + entries.shape[1]]
        distances += (apart * apart).sum(axis=2)[codes]
    nearest = distances.argmin(axis=1)
    sums = np.zeros_like(centroids)
    for start, codes, entries in held:
        # How often each centroid has each entry, times the entry.
        times = np.bincount(nearest * len(entries) + codes, minlength=k * len(entries)).reshape(k, -1)
        sums[:, start:start + entries.shape[1]] = times @ entries
    return nearest, distances[np.arange(n), nearest], sums


def _encoded_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[list, list[dict]]]:
    for batch in batches:
        for at in range(batch.num_rows):
            yield batch.column(0)[at].as_py(), batch.column(1)[at].as_py()


def _moved(encoded: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """The centroids after one round: the floor of the mean of their vectors, or as before without any."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, sums = np.zeros(len(centroids), np.int64), np.zeros_like(centroids)
        for ids, blocks in _encoded_rows(batches):
            nearest, _, more = nearest_centroids(blocks, len(ids), centroids)
            counts += np.bincount(nearest, minlength=len(centroids))
            sums += more
        found = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays(
            [pa.array(found, pa.int32()), pa.array(counts[found]), pa.array(sums[found].tolist(), pa.list_(pa.int64()))],
            ["cluster", "n", "sums"],
        )

    added = map_batches(encoded, add, "cluster int, n bigint, sums array<bigint>").groupBy("cluster").agg(
        F.sum("n").alias("n"), F.array(*(F.sum(F.col("sums")[i]) for i in range(centroids.shape[1]))).alias("sums"))
    moved = centroids.copy()
    for row in added.collect():  # one row per centroid
        moved[row["cluster"]] = [total // row["n"] for total in row["sums"]]
    return moved


def cluster(vectors: DataFrame, k: int, rounds: int, dimensions: int, scale: int = 1024, seed: int = 3) -> tuple[DataFrame, list[list[int]]]:
    """``vec_id, cluster, distance`` for every usable vector of ``vec_id, embedding``, and the final centroids.

    Components count as integers, ``floor(scale * x)``, so results are exact
    and do not depend on how rows are spread.  The first centroids are the
    ``k`` vectors with the smallest SHA-256 of ``<seed>:<vec_id>``, ties by
    their components; with fewer vectors there are fewer centroids.  Each round moves every centroid to the
    floor of its vectors' mean.  ``distance`` is squared and Euclidean.

    Vectors that are missing, have another length, or hold components that
    are missing, not finite or from ``LIMIT / scale`` on in size take no part.
    Repeated rows count as often as they occur.  A vector without an id is
    clustered but never starts a centroid.
    """
    usable = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").alias("vector")).where(_usable(F.col("vector"), dimensions, scale))
    numbers = usable.select("vec_id", scaled(F.col("vector"), scale).alias("vector"))
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    first = numbers.where("vec_id IS NOT NULL").orderBy(order, "vector").select("vector").limit(k).collect()
    centroids = np.array([row["vector"] for row in first], np.int64).reshape(-1, dimensions)
    if not len(centroids):
        return usable.select("vec_id", F.lit(0).alias("cluster"), F.lit(0).cast("long").alias("distance")).where("vec_id IS NOT NULL"), []
    encoded = staged(encode(numbers), "subvectors")
    for _ in range(rounds):
        centroids = _moved(encoded, centroids)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, blocks in _encoded_rows(batches):
            nearest, distance, _ = nearest_centroids(blocks, len(ids), centroids)
            yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(nearest, pa.int32()), pa.array(distance)], ["vec_id", "cluster", "distance"])

    return map_batches(encoded, assign, "vec_id bigint, cluster int, distance bigint"), centroids.tolist()


def clusters_with_inertia(vectors: DataFrame, k: int, rounds: int, dimensions: int) -> DataFrame:
    """``cluster``'s rows, with the distances summed over each cluster and over all, and a digest of each centroid."""
    found, centroids = cluster(vectors, k, rounds, dimensions)
    found = staged(found, "clusters")
    inertia = {row["cluster"]: row["inertia"] for row in found.groupBy("cluster").agg(F.sum("distance").alias("inertia")).collect()}
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids]
    per_cluster = lambda values, kind: F.array(*map(F.lit, values)).cast(f"array<{kind}>")[F.col("cluster")]
    return found.select(
        "vec_id", "cluster", "distance",
        per_cluster([inertia.get(c, 0) for c in range(len(centroids))], "bigint").alias("cluster_inertia"),
        F.lit(sum(inertia.values())).cast("long").alias("inertia"),
        per_cluster(digests, "string").alias("centroid_sha256"),
    )
