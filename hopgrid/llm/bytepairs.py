"""Byte-level BPE by recursive queries: texts to token ids and back.

Each task holds the merge table in a DuckDB database of its own.  Words are
rows of tokens and positions there; a recursive query joins neighbouring
tokens with the merge table and contracts each word's leftmost pair of the
lowest rank until none is left.  Decoding joins ids with the vocabulary and
aggregates the pieces in order.
"""

from __future__ import annotations

import base64
import heapq
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hopgrid.llm.common import map_batches

#: How texts fall into words that are encoded separately.
WORDS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: No word goes on across a space that stands before another character than white space.
_SPACE = re.compile(r" (?=\S)")
#: Stretches of text whose ids a worker remembers; beyond it, it starts afresh.
REMEMBERED = 1 << 19
#: Bytes of text, or of ids, handled at a time.
SLICE = 1 << 21
#: Words with more bytes are contracted by a heap, as the query keeps the rows of every step.
LONG = 256
#: Rows of all steps that one query may make.
ROWS = 1 << 20

CONTRACT_PAIRS_SQL = """
WITH RECURSIVE state AS (
  SELECT word, pos, token, false AS done FROM start
  UNION ALL (
    WITH pairs AS MATERIALIZED (
      SELECT word, pos, token, previous, merged
      FROM (
        SELECT *, lead(token) OVER w AS following, lead(word) OVER w AS next_word, lag(pos) OVER w AS previous
        FROM state WHERE NOT done WINDOW w AS (ORDER BY pos)
      ) LEFT JOIN merges ON pair = CASE WHEN next_word = word THEN (token::BIGINT << 32) | following END
    ), best AS (
      SELECT word, coalesce(min((merged::BIGINT << 32) | pos) & 4294967295, -1)::INT AS place FROM pairs GROUP BY word
    )
    SELECT word, pos, CASE WHEN pos = place THEN merged ELSE token END, place = -1
    FROM pairs JOIN best USING (word) WHERE previous IS DISTINCT FROM place
  )
)
SELECT word, token FROM state WHERE done ORDER BY pos
"""

# The database runs one thread, so that the aggregate takes its rows in the order of the inner query.
DECODE_IDS_SQL = """
SELECT doc, string_agg(piece, '') AS text
FROM (SELECT doc, piece FROM ids JOIN pieces USING (token) ORDER BY pos) GROUP BY doc
"""


class Codec:
    """Encodes and decodes by ``ranks``: lines of a base64 token and its rank, which is also its id."""

    def __init__(self, ranks: bytes):
        import duckdb
        import regex

        self.ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
        self.words = regex.compile(WORDS)
        self.known: dict[str, bytes] = {}
        self.single = np.array([self.ranks[bytes([b])] for b in range(256)], np.int32)
        self.database = duckdb.connect(config={"threads": 1, "memory_limit": "256MB"})

    @property
    def merges(self) -> dict[int, int]:
        """What each pair of neighbouring ids, as one number, becomes."""
        if not hasattr(self, "_merges"):
            self._merges = {
                self.ranks[token[:i]] << 32 | self.ranks[token[i:]]: rank
                for token, rank in self.ranks.items() for i in range(1, len(token))
                if token[:i] in self.ranks and token[i:] in self.ranks
            }
            self._table("merges", pair=list(self._merges), merged=np.array(list(self._merges.values()), np.int32))
        return self._merges

    def _table(self, name: str, **columns) -> None:
        self.database.register("given", pa.table(columns))
        self.database.execute(f"CREATE TABLE {name} AS SELECT * FROM given")
        self.database.unregister("given")

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """The ids of each text as little-endian 32-bit integers; none for a missing one."""
        known = self.known
        if len(known) > REMEMBERED:
            known.clear()
        split = [_SPACE.split(text) if text else [] for text in texts]
        # All stretches but a text's first begin with the space that they were cut at.
        heads = {parts[0] for parts in split if parts}
        stretches = {" " + part for part in set(chain.from_iterable(parts[1:] for parts in split)).difference(known)}
        words = {stretch: [word.encode() for word in self.words.findall(stretch)] for stretch in heads | stretches}
        ids = self._word_ids(set(chain.from_iterable(words.values())))
        whole = {stretch: b"".join([ids[word] for word in parts]) for stretch, parts in words.items()}
        known.update((stretch[1:], whole[stretch]) for stretch in stretches)
        return [b"".join([whole[parts[0]], *map(known.__getitem__, parts[1:])]) if parts else b"" for parts in split]

    def _word_ids(self, words: set[bytes]) -> dict[bytes, bytes]:
        """Ids of each word.  One that is a token itself has its id, whatever its pairs would give."""
        as_bytes = lambda ids: np.array(ids, "<u4").tobytes()
        found = {word: as_bytes([self.ranks[word]]) for word in words if word in self.ranks}
        rest = sorted((word for word in words if word not in found), key=len)
        while rest and len(rest[-1]) > LONG:
            found[rest[-1]] = as_bytes(self._contract(rest[-1]))
            rest.pop()
        steps = np.cumsum([len(word) ** 2 for word in rest])
        for _, group in _grouped(rest, steps // ROWS):
            found.update(zip(group, self._query(group), strict=True))
        return found

    def _query(self, words: list[bytes]) -> Iterator[bytes]:
        raw, lengths = np.frombuffer(b"".join(words), np.uint8), [len(word) for word in words]
        assert self.merges is not None  # made on first use
        number = lambda n: np.arange(n, dtype=np.int32)
        start = {"word": np.repeat(number(len(words)), lengths), "pos": number(len(raw)), "token": self.single[raw]}
        self.database.register("start", pa.table(start))
        found = self.database.sql(CONTRACT_PAIRS_SQL).to_arrow_table()
        ids = found["token"].to_numpy().astype("<u4").tobytes()
        ends = 4 * np.cumsum(np.bincount(found["word"].to_numpy(), minlength=len(words)))
        return (ids[a:b] for a, b in zip([0, *ends[:-1].tolist()], ends.tolist(), strict=True))

    def _contract(self, word: bytes) -> list[int]:
        """The same contraction for one word, with its pairs in a heap."""
        token = self.single[list(word)].tolist()
        after, before = [*range(1, len(token)), -1], [*range(-1, len(token) - 1)]
        pair = lambda i: self.merges.get(token[i] << 32 | token[after[i]]) if i >= 0 and after[i] >= 0 else None
        heap = [(rank, i) for i in range(len(token)) if (rank := pair(i)) is not None]
        heapq.heapify(heap)
        while heap:
            rank, i = heapq.heappop(heap)
            if token[i] < 0 or pair(i) != rank:
                continue  # one of the two has gone into another pair
            gone = after[i]
            token[i], after[i], token[gone] = rank, after[gone], -1
            if after[i] >= 0:
                before[after[i]] = i
            for j in (before[i], i):
                if (new := pair(j)) is not None:
                    heapq.heappush(heap, (new, j))
        return [t for t in token if t >= 0]

    def decode(self, ids: list[bytes | None]) -> list[bytes]:
        """The bytes that each row of ids stands for."""
        if not hasattr(self, "_pieces"):
            # Bytes as the characters of the same numbers: the database aggregates strings only.
            self._pieces = [token.decode("latin-1") for token in self.ranks]
            self._table("pieces", token=list(self.ranks.values()), piece=self._pieces)
        token = np.frombuffer(b"".join(i or b"" for i in ids), "<u4").astype(np.int64)
        doc = np.repeat(np.arange(len(ids)), [len(i or b"") // 4 for i in ids])
        self.database.register("ids", pa.table({"doc": doc, "pos": np.arange(len(token)), "token": token}))
        found = self.database.sql(DECODE_IDS_SQL).to_arrow_table()
        texts = dict(zip(found["doc"].to_pylist(), found["text"].to_pylist(), strict=True))
        return [texts.get(n, "").encode("latin-1") for n in range(len(ids))]


def _grouped(values: list, keys: np.ndarray) -> Iterator[tuple[int, list]]:
    """Runs of ``values`` with equal ``keys``."""
    cuts = [0, *(np.flatnonzero(np.diff(keys)) + 1).tolist(), len(values)]
    return ((n, values[a:b]) for n, (a, b) in enumerate(zip(cuts[:-1], cuts[1:], strict=True)) if b > a)


@lru_cache(maxsize=1)
def codec(ranks: bytes) -> Codec:
    """One codec for all tasks of a Python worker."""
    return Codec(ranks)


def _converted(df: DataFrame, ranks_path: str, source: str, **steps: str) -> DataFrame:
    """``df`` with binary columns that a codec's methods make, each of the one before and the first of ``source``.

    All are made in one pass, some MB at a time.
    """
    with open(ranks_path, "rb") as file:
        ranks = df.sparkSession.sparkContext.broadcast(file.read())  # a tokenizer's file, a few MB
    kept = [F.col(f"`{c}`") for c in df.columns if c not in steps]
    given = df.select(*kept, F.col(source).alias("given"))

    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch.column(batch.num_columns - 1)
            sizes = np.cumsum([len(v.as_buffer()) if v.is_valid else 0 for v in values])
            for _, rows in _grouped(range(batch.num_rows), sizes // SLICE):
                part = batch.slice(rows[0], len(rows))
                *columns, made = part.columns
                made = made.to_pylist()
                for method in steps.values():
                    made = getattr(codec(ranks.value), method)(made)
                    columns.append(pa.array(made, pa.binary()))
                yield pa.RecordBatch.from_arrays(columns, [*part.schema.names[:-1], *steps])

    schema = df.select(*kept, *(F.lit(None).cast("binary").alias(name) for name in steps)).schema
    return map_batches(given, convert, schema)


def encoded(docs: DataFrame, ranks_path: str) -> DataFrame:
    """``docs`` with ``ids``: the token ids of each whole ``text`` as little-endian 32-bit integers.

    ``ranks_path`` names a file with a base64 token and its rank per line,
    which the driver reads.  Strings of special tokens are ordinary text.  A
    missing or empty text has no ids; a column ``ids`` is replaced, all others
    and all rows stay as they are.
    """
    return _converted(docs, ranks_path, "text", ids="encode")


def decoded(tokens: DataFrame, ranks_path: str) -> DataFrame:
    """``tokens`` with ``decoded``: the bytes that their ``ids`` stand for, none for missing ids."""
    return _converted(tokens, ranks_path, "ids", decoded="decode")


def encoded_and_decoded(docs: DataFrame, ranks_path: str) -> DataFrame:
    """``docs`` with ``ids`` and the bytes ``decoded`` from them, in one pass that loads the vocabulary once."""
    return _converted(docs, ranks_path, "text", ids="encode", decoded="decode")
