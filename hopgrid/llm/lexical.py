"""Ranked lexical search over buckets of impact vectors of similar length.

A document is a vector of impacts, one for each term of the items searched
for.  Documents are ordered by the length of their vectors and cut into
buckets.  By the Cauchy-Schwarz inequality a bucket whose longest vector can't
reach an item's score to beat is skipped whole; inside a bucket, the item's
heaviest coordinates are added first, and only documents that could still
reach that score with all others are scored again, exactly, in integers.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hopgrid.llm.common import map_batches, staged

#: Documents ordered by length together, and those of a bucket.
ORDERED, BUCKET = 1 << 15, 1 << 11
#: Bytes of items' texts searched for in one pass over the documents.
ITEM_BYTES = 1 << 23
#: Lets bounds in floating point err on the safe side.
SLACK = 1 + 1e-9

# Letters, digits and everything beyond ASCII; A-Z in lower case, all else a space.
_TERM_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or chr(b).isalnum() else 32 for b in range(256))


def terms(text: bytes | None) -> list[bytes]:
    """The terms of a UTF-8 text: runs of letters, digits and characters beyond ASCII, with A-Z in lower case."""
    return text.translate(_TERM_BYTES).split() if text else []


def term_weight(documents: int, holding: int) -> int:
    """Weight of a term that ``holding`` of ``documents`` hold."""
    return math.floor(1000 * math.log((2 * documents + 2) / (2 * holding + 1)))


def term_vectors(docs: DataFrame, numbers: dict[bytes, int]) -> DataFrame:
    """``doc_id, n, terms, times`` of each document with a term: all it has, and how often it has the numbered ones."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                if words := terms(text.as_py()):
                    times = Counter(map(numbers.get, words))
                    times.pop(None, None)
                    found.append((doc_id, len(words), list(times), list(times.values())))
            columns = zip(*found, strict=True) if found else [[]] * 4
            kinds = (pa.int64(), pa.int64(), pa.list_(pa.int32()), pa.list_(pa.int64()))
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, kinds, strict=True)], ["doc_id", "n", "terms", "times"])

    return map_batches(docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary").alias("text")), count,
                       "doc_id bigint, n bigint, terms array<int>, times array<bigint>")


class Impacts:
    """The vectors of some documents, longest first, with whole-number impacts and floating lengths."""

    def __init__(self, table: pa.Table, weights: np.ndarray, documents: int, all_terms: int):
        table = table.combine_chunks()
        n = table["n"].to_numpy()
        sizes = np.asarray(table["terms"].combine_chunks().value_lengths())
        term = np.concatenate([np.asarray(c.flatten()) for c in table["terms"].chunks])
        times = np.concatenate([np.asarray(c.flatten()) for c in table["times"].chunks])
        length_factor = 25 + np.array([75 * x * documents // all_terms for x in n.tolist()], np.int64)
        doc = np.repeat(np.arange(len(n)), sizes)
        impact = 1_000_000_000 * times // (1000 * times + 8 * length_factor[doc])
        length = np.sqrt(np.bincount(doc, weights=weights[term] * impact.astype(float) ** 2, minlength=len(n)))
        order = np.argsort(-length, kind="stable")
        place = np.empty_like(order)
        place[order] = np.arange(len(order))
        by_place = np.argsort(place[doc], kind="stable")
        self.ids, self.length = table["doc_id"].to_numpy()[order], length[order]
        self.term, self.impact, self.doc = term[by_place], impact[by_place], place[doc][by_place]
        self.ends = np.cumsum(sizes[order])

    def buckets(self) -> Iterator[Bucket]:
        for at in range(0, len(self.ids), BUCKET):
            yield Bucket(self, at, min(at + BUCKET, len(self.ids)))


class Bucket:
    """Documents of similar length, readable by document and by term."""

    def __init__(self, held: Impacts, first: int, last: int):
        part = slice(held.ends[first - 1] if first else 0, held.ends[last - 1])
        self.ids, self.length = held.ids[first:last], held.length[first:last]
        self.term, self.impact, doc = held.term[part], held.impact[part], held.doc[part] - first
        self.starts = np.searchsorted(doc, np.arange(last - first + 1))
        order = np.argsort(self.term, kind="stable")
        self.listed, self.listed_impact, sorted_terms = doc[order], self.impact[order], self.term[order]
        names, starts = np.unique(sorted_terms, return_index=True)
        self.lists = dict(zip(names.tolist(), zip(starts.tolist(), [*starts[1:].tolist(), len(order)], strict=True), strict=True))

    def candidates(self, item: Item, least: int) -> np.ndarray:
        """Documents that may score ``least`` or more."""
        if item.length * self.length[0] * SLACK < least:
            return np.empty(0, np.int64)
        score = np.zeros(len(self.ids))
        for term, coordinate, rest in item.coordinates:
            if rest * self.length[0] * SLACK < least:
                # The coordinates left can't lift a document that has none of the heavier ones.
                return np.flatnonzero((score > 0) & (score + rest * self.length >= least / SLACK))
            if term in self.lists:
                part = slice(*self.lists[term])
                score[self.listed[part]] += coordinate * self.listed_impact[part]
        return np.flatnonzero(score >= least / SLACK)

    def exact_scores(self, docs: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """Whole-number scores of ``docs`` by the weight of every term."""
        sizes = self.starts[docs + 1] - self.starts[docs]
        which = np.repeat(np.arange(len(docs)), sizes)
        at = np.arange(len(which)) - np.repeat(np.cumsum(sizes) - sizes, sizes) + self.starts[docs][which]
        scores = np.zeros(len(docs), np.int64)
        np.add.at(scores, which, weights[self.term[at]] * self.impact[at])
        return scores


class Item:
    """What is searched for: weights of its terms, and its best documents so far."""

    def __init__(self, counts: dict[int, int], weights: np.ndarray, k: int):
        self.k, self.scores, self.ids = k, np.empty(0, np.int64), np.empty(0, np.int64)
        term = np.array(list(counts), np.int64)
        times = np.array(list(counts.values()), np.int64)
        self.term, self.weight = term, times * weights[term]
        order = np.argsort(-self.weight, kind="stable")
        # A term's weight is shared between both vectors: its root lies in the document's length.
        root = times * np.sqrt(weights[term])
        rest = np.sqrt(np.cumsum((root[order] ** 2)[::-1])[::-1])
        self.length = float(rest[0]) if len(rest) else 0.0
        self.coordinates = list(zip(term[order].tolist(), self.weight[order].tolist(), rest.tolist(), strict=True))

    @property
    def least(self) -> int:
        """The score that a document must reach; equal ones count, as the smaller id wins."""
        return int(self.scores[-1]) if len(self.scores) == self.k else 1

    def search(self, bucket: Bucket, dense: np.ndarray) -> None:
        docs = bucket.candidates(self, self.least)
        if not len(docs):
            return
        dense[self.term] = self.weight
        scores = bucket.exact_scores(docs, dense)
        dense[self.term] = 0
        scores, ids = np.concatenate([self.scores, scores]), np.concatenate([self.ids, bucket.ids[docs]])
        best = np.lexsort((ids, -scores))[:self.k]
        best = best[scores[best] > 0]
        self.scores, self.ids = scores[best], ids[best]


def _search_vectors(vectors: DataFrame, items: list[dict[int, int]], weights: np.ndarray, documents: int, all_terms: int, k: int) -> DataFrame:
    """``item, doc_id, score``: the best ``k`` documents that each task finds for each item."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        wanted = [Item(counts, weights, k) for counts in items]
        dense = np.zeros(len(weights), np.int64)
        held: list[pa.RecordBatch] = []

        def run() -> None:
            if any(batch.num_rows for batch in held):
                for bucket in Impacts(pa.Table.from_batches(held), weights, documents, all_terms).buckets():
                    for item in wanted:
                        item.search(bucket, dense)
            held.clear()

        for batch in batches:
            held.append(batch)
            if sum(b.num_rows for b in held) >= ORDERED:
                run()
        run()
        columns = [np.repeat(np.arange(len(wanted)), [len(i.ids) for i in wanted])]
        columns += [np.concatenate([np.empty(0, np.int64), *(getattr(i, name) for i in wanted)]) for name in ("ids", "scores")]
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["item", "doc_id", "score"])

    ranked = vectors.where("doc_id IS NOT NULL AND size(terms) > 0")
    return map_batches(ranked, search, "item bigint, doc_id bigint, score bigint")


def _holding(vectors: DataFrame, n_terms: int) -> np.ndarray:
    """How many documents hold each numbered term."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(n_terms, np.int64)
        for batch in batches:
            counts += np.bincount(np.asarray(batch.column(0).flatten()), minlength=n_terms)
        seen = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(counts[seen])], ["term", "n"])

    counts = np.zeros(n_terms, np.int64)
    for term, n in map_batches(vectors.select("terms"), count, "term bigint, n bigint").groupBy("term").agg(F.sum("n")).collect():
        counts[term] = n
    return counts


def search(items: DataFrame, docs: DataFrame, k: int = 10) -> DataFrame:
    """``item_id, rank, doc_id, score``: the ``k`` documents that score highest for each item, ties by ascending ``doc_id``.

    ``items`` has ``item_id, text``, ``docs`` has ``doc_id, text``.  A score
    sums, over the item's terms with repeats, the term's weight times the
    document's impact, which grows with the term's count and falls with the
    document's length.  Only scores above 0 are returned.

    Missing and empty texts have no terms: such items have no rows, and such
    documents count nowhere.  A document without an id counts in the
    statistics but isn't ranked.  Repeated documents each take a rank.  Equal
    rows of ``items`` are one item; different texts under one ``item_id`` are
    one item with the terms of all.

    Items are searched for in blocks of ``ITEM_BYTES``; each block reads the
    documents once.  The search is exact.
    """
    spark = docs.sparkSession
    items = items.select(F.col("item_id").cast("long").alias("item_id"), F.col("text").cast("binary").alias("text")).where("text IS NOT NULL").distinct()
    items = staged(items, "items")
    blocks = (items.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // ITEM_BYTES + 1
    found = None
    for block in range(blocks):
        counts: dict[int | None, Counter] = {}
        for item_id, text in items.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block).toLocalIterator():
            counts.setdefault(item_id, Counter()).update(terms(bytes(text)))
        numbers = {term: n for n, term in enumerate(sorted(set().union(*counts.values())))}
        vectors = staged(term_vectors(docs, numbers), "term-vectors")
        documents, all_terms = vectors.agg(F.count("*"), F.sum("n")).first()
        weights = np.array([term_weight(documents, n) for n in _holding(vectors, len(numbers)).tolist()], np.int64)
        ids = list(counts)
        wanted = [{numbers[term]: times for term, times in counts[i].items()} for i in ids]
        best = _search_vectors(vectors, wanted, weights, documents, all_terms or 1, k)
        names = spark.createDataFrame(list(enumerate(ids)), "item bigint, item_id bigint")
        best = best.join(F.broadcast(names), "item").drop("item")  # as many rows as a block has items
        found = best if found is None else found.unionByName(best)
    # First among the finds of some tasks, then among the best of those.
    order = [F.desc("score"), "doc_id"]
    some = Window.partitionBy("item_id", F.pmod(F.xxhash64("doc_id"), F.lit(64))).orderBy(*order)
    rank = F.row_number().over(Window.partitionBy("item_id").orderBy(*order))
    near = found.withColumn("place", F.row_number().over(some)).where(F.col("place") <= k)
    return near.withColumn("rank", rank).where(F.col("rank") <= k).select("item_id", "rank", "doc_id", "score")
