"""Finding documents that hold the texts of a benchmark, in any order of their parts.

A document and a test text that share a run of five words are compared by
greedy string tiling: the longest matching runs are marked again and again,
none overlapping, with running Karp-Rabin hashes to find them.  The share of
the test's words under tiles does not depend on the order of the passages.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hopgrid.llm.common import bit_tables, document_keys, map_batches, rows, staged

#: Words of the shortest tile and share of a test's words under tiles.
TILE, COVERAGE = 5, 0.8
#: Bits of the table that sorts out words no test has: 2 MB, however many tests there are.
FILTER_BITS = 24

_WORD = re.compile(r"\w+")
_BASE = np.uint64(0x9E3779B97F4A7C15)


def words(text: str | None) -> list[str]:
    return _WORD.findall((text or "").lower())


def seeds(tokens: Sequence[str]) -> np.ndarray:
    """A hash for each run of ``TILE`` words."""
    if len(tokens) < TILE:
        return np.empty(0, np.int64)
    single = np.fromiter(map(xxhash.xxh64_intdigest, tokens), np.uint64, len(tokens))
    n = len(tokens) - TILE + 1
    mixed = np.zeros(n, np.uint64)
    for k in range(TILE):
        mixed = (mixed * _BASE) ^ (mixed >> np.uint64(29)) ^ single[k:k + n]
    return (mixed * _BASE).view(np.int64)


def tiles(test: Sequence[str], pieces: Sequence[Sequence[str]], least: int = TILE) -> list[tuple[int, int, int, int]]:
    """Greedy string tiling: ``(place in test, piece, place in piece, length)`` of each tile."""
    codes: dict[str, int] = {}
    test_codes = [codes.setdefault(word, len(codes) + 1) for word in test]
    text, origin = [], []
    for number, piece in enumerate(pieces):
        text += [codes.get(word, 0) for word in piece] + [-1]
        origin += [(number, at) for at in range(len(piece) + 1)]
    # Words that the test has not, ends of pieces and words under tiles match nothing.
    open_test, open_text = [True] * len(test), [code > 0 for code in text]
    found = []
    length = max(least, len(test))
    while length >= least:
        while matches := _longest(test_codes, text, open_test, open_text, length):
            for size, a, b in sorted(matches, key=lambda m: (-m[0], m[1], m[2])):
                if all(open_test[a:a + size]) and all(open_text[b:b + size]):
                    open_test[a:a + size] = [False] * size
                    open_text[b:b + size] = [False] * size
                    found.append((a, *origin[b], size))
        length = length // 2 if length >= 2 * least else length - 1 if length == least else least
    return found


def _runs(codes: list[int], free: list[bool], length: int) -> Iterator[tuple[int, int]]:
    """``(hash, place)`` of every run of ``length`` free words, the hash carried from run to run."""
    modulus, base = (1 << 61) - 1, 1_000_003
    top = pow(base, length, modulus)
    value = size = 0
    for at, code in enumerate(codes):
        if not free[at]:
            value = size = 0
            continue
        value, size = (value * base + code) % modulus, size + 1
        if size > length:
            value = (value - codes[at - length] * top) % modulus
        if size >= length:
            yield value, at - length + 1


def _longest(test: list[int], text: list[int], open_test: list[bool], open_text: list[bool], length: int) -> list[tuple[int, int, int]]:
    """The longest match from each free place of the test, where it has ``length`` words or more."""
    places = defaultdict(list)
    wanted = list(_runs(test, open_test, length))
    known = {value for value, _ in wanted}
    for value, b in _runs(text, open_text, length):
        if value in known:
            places[value].append(b)
    matches = []
    for value, a in wanted:
        best = (0, 0, 0)
        for b in places.get(value, ()):
            size = 0
            while a + size < len(test) and open_test[a + size] and open_text[b + size] and test[a + size] == text[b + size]:
                size += 1
            if size > best[0]:
                best = (size, a, b)
        if best[0] >= length:
            matches.append(best)
    return matches


def contaminated(docs: DataFrame, tests: DataFrame, coverage: float = COVERAGE) -> DataFrame:
    """``doc_id, item_id, n_words, covered, coverage`` for each document that holds a test text.

    ``docs`` has ``doc_id, text``, ``tests`` has ``item_id, text``.  ``covered``
    of the test's ``n_words`` words lie under tiles of ``TILE`` words or more,
    at least the share ``coverage``.  Words are compared in lower case, without
    punctuation.  Tests with equal words are one, under the smallest
    ``item_id``; tests under ``TILE`` words are too short to tell and take no
    part.  Missing texts hold nothing.  Rows equal in ``doc_id`` and text give one row.
    """
    return _contaminated(docs, tests, coverage).select("doc_id", "item_id", "n_words", "covered", "coverage")


def without_contaminated(docs: DataFrame, tests: DataFrame, coverage: float = COVERAGE) -> DataFrame:
    """The rows of ``docs``, all columns, that hold no test text."""
    found = staged(_contaminated(docs, tests, coverage).select("key_id", "key_text").distinct(), "contaminated")
    key_id, key_text = document_keys(docs)
    return docs.join(found, (key_id == found["key_id"]) & (key_text == found["key_text"]), "left_anti")


def _contaminated(docs: DataFrame, tests: DataFrame, coverage: float) -> DataFrame:
    spark = docs.sparkSession

    def read_tests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [" ".join(words(text)) for text in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(texts, pa.string())], ["item_id", "test"])

    def read_seeds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for item_id, test in rows(batches):
            found = seeds(test.split())
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(len(found), item_id)), pa.array(np.arange(len(found), dtype=np.int32)), pa.array(found)],
                ["item_id", "place", "seed"],
            )

    items = map_batches(tests.select(F.col("item_id").cast("long"), "text").where("item_id is not null"), read_tests, "item_id bigint, test string")
    items = items.groupBy("test").agg(F.min("item_id").alias("item_id")).select("item_id", "test", F.size(F.split("test", " ")).alias("n_words"))
    items = staged(items.where(F.col("n_words") >= TILE), "tests")
    test_seeds = staged(map_batches(items.select("item_id", "test"), read_seeds, "item_id bigint, place int, seed bigint"), "test-seeds")

    # A bitmap of fixed size tells most documents' words from those of tests.
    table = spark.sparkContext.broadcast(bit_tables(test_seeds.select(F.col("seed").alias("key")), FILTER_BITS, F.lit(True))[0])

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = table.value
        for doc_id, key_id, key_text, text in rows(batches):
            tokens = words(text)
            found = seeds(tokens)
            low = found & ((1 << FILTER_BITS) - 1)
            hits = np.flatnonzero(known[low >> 5] >> (low & 31).astype(np.uint32) & 1)
            if not len(hits):
                continue
            cuts = np.flatnonzero(np.diff(hits) > TILE) + 1
            runs = [" ".join(tokens[run[0]:run[-1] + TILE]) for run in np.split(hits, cuts)]
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array([doc_id], pa.int64()), pa.array([key_id], pa.int64()), pa.array([key_text], pa.int64()),
                    pa.array([runs], pa.list_(pa.string())), pa.array([np.unique(found[hits])], pa.list_(pa.int64())),
                ],
                ["doc_id", "key_id", "key_text", "runs", "seeds"],
            )

    def tile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for doc_id, key_id, key_text, runs, item_id, test, n_words in rows(batches):
            covered = sum(size for *_, size in tiles(test.split(), [run.split() for run in runs]))
            yield pa.RecordBatch.from_arrays(
                [pa.array([v]) if v is not None else pa.array([v], pa.int64()) for v in (doc_id, key_id, key_text, item_id)]
                + [pa.array([n_words], pa.int32()), pa.array([covered], pa.int32()), pa.array([covered / n_words])],
                ["doc_id", "key_id", "key_text", "item_id", "n_words", "covered", "coverage"],
            )

    suspects = staged(
        map_batches(
            docs.select(F.col("doc_id").cast("long"), *document_keys(docs), "text").distinct(), find,
            "doc_id bigint, key_id bigint, key_text bigint, runs array<string>, seeds array<bigint>",
        ),
        "suspects",
    )
    # A tile of n words has n - TILE + 1 seeds, so too few shared seeds can't cover enough.
    pairs = (
        suspects.select("key_id", "key_text", F.explode("seeds").alias("seed")).join(test_seeds, "seed")
        .groupBy("key_id", "key_text", "item_id").agg(F.count("*").alias("shared"))
    )
    pairs = staged(pairs.join(items, "item_id").where(F.col("shared") * TILE >= coverage * F.col("n_words")).drop("shared"), "pairs")
    found = suspects.drop("seeds").join(pairs, ["key_id", "key_text"]).select(
        "doc_id", "key_id", "key_text", "runs", "item_id", "test", "n_words"
    )
    schema = "doc_id bigint, key_id bigint, key_text bigint, item_id bigint, n_words int, covered int, coverage double"
    return map_batches(found, tile, schema).where(F.col("coverage") >= coverage)
