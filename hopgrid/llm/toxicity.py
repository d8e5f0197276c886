"""Toxicity scores from boosted trees over a few dense features of a text.

Words and word beginnings that toxic documents use far more often than others
make up a lexicon.  Trees see how dense its words are, how near they stand to
words for the person spoken to, and the shares of capitals, punctuation and
disguised words; isotonic regression turns their output into a probability.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hopgrid.llm.common import map_batches, rows, slices, staged

#: The odds that a term needs to enter a lexicon.
LEAST_ODDS = 8.0
#: Letters of word beginnings, and words between a lexicon word and a second person.
BEGINNINGS, NEAR = range(3, 9), 5
THRESHOLD = 0.7
#: Tokens that a task remembers; beyond it, it starts afresh.
REMEMBERED = 1 << 17

#: Terms that a task counts before it passes their counts on.
TERMS_HELD = 1 << 18

SECOND_PERSON = frozenset(
    "you your yours yourself u ur du dich dir dein deine ihr euch sie tu te toi ton ta tes vous votre vos tú ti usted ustedes vosotros".split()
)
_DISGUISES = str.maketrans("013457@$", "oieastas")
_EDGES = re.compile(r"^\W+|\W+$")
_MIXED = re.compile(r"[^\W\d_][^\w\s'’-]+[^\W\d_]|[^\W\d_]\d+[^\W\d_]")
_MARKS = re.compile(r"[^\w\s]")
FEATURES = (
    "words", "lexicon_words", "lexicon_words_share", "lexicon_beginnings", "lexicon_beginnings_share", "strongest", "evidence",
    "near_second_person", "capitals", "capital_words", "punctuation", "exclamations", "disguised", "marked_words",
)


def plain(token: str) -> str:
    """A token in lower case without outer punctuation, digits and signs that stand for letters, and inner marks."""
    token = _EDGES.sub("", token).lower()
    if token.isalpha():
        return token
    return _MARKS.sub("", token.translate(_DISGUISES))


def terms(word: str) -> list[str]:
    """The word and its beginnings, each marked by a final star."""
    return [word, *(word[:n] + "*" for n in BEGINNINGS if len(word) >= n)] if word else []


class Reader:
    """Turns texts into features, remembering what it found out about a token."""

    def __init__(self, lexicon: dict[str, float]):
        self.lexicon = lexicon
        self.seen: dict[str, tuple] = {}

    def token(self, token: str) -> tuple[bool, bool, float, bool, bool, bool, bool]:
        """Lexicon word, lexicon beginning, strength, second person, capitals, disguised, marked."""
        word = plain(token)
        found = [self.lexicon.get(term, 0.0) for term in terms(word)] or [0.0]
        odd = not token.isalpha()
        return (
            found[0] > 0, any(found[1:]), max(found), word in SECOND_PERSON, len(token) > 1 and token.isupper(),
            odd and bool(_MIXED.search(token)), odd and sum(not c.isalnum() for c in token) > 1,
        )

    def features(self, text: str | None) -> list[float]:
        """One number for each of ``FEATURES``; all 0 for an empty text."""
        tokens = (text or "").split()
        if not tokens:
            return [0.0] * len(FEATURES)
        n, seen = len(tokens), self.seen
        if len(seen) > REMEMBERED:
            seen.clear()
        whole = begun = capital = disguised = marked = near = 0
        strongest = evidence = 0.0
        hits, persons = set(), set()
        for token, times in Counter(tokens).items():
            known = seen.get(token)
            if known is None:
                known = seen[token] = self.token(token)
            if known is _ORDINARY or known == _ORDINARY:
                seen[token] = _ORDINARY
                continue
            whole += times * known[0]
            begun += times * known[1]
            if known[2]:
                hits.add(token)
                strongest = max(strongest, known[2])
                evidence += known[2]
            if known[3]:
                persons.add(token)
            capital += times * known[4]
            disguised += times * known[5]
            marked += times * known[6]
        if hits and persons:
            places, at = [i for i, token in enumerate(tokens) if token in persons], 0
            for i, token in enumerate(tokens):
                if token in hits:
                    while at < len(places) and places[at] < i - NEAR:
                        at += 1
                    near += at < len(places) and places[at] <= i + NEAR
        chars = np.bincount(np.frombuffer(text.encode(), np.uint8), minlength=256)
        upper, lower = chars[65:91].sum(), chars[97:123].sum()
        marks = chars[33:48].sum() + chars[58:65].sum() + chars[91:97].sum() + chars[123:127].sum()
        return [
            math.log1p(n), float(whole), whole / n, float(begun), begun / n, strongest, evidence, float(near),
            upper / max(upper + lower, 1), capital / n, marks / len(text), chars[33] / n, disguised / n, marked / n,
        ]


_ORDINARY = (False, False, 0.0, False, False, False, False)


def learn_lexicon(labelled: DataFrame, size: int = 20_000) -> dict[str, float]:
    """Terms of ``text, toxic`` with the logarithm of their odds, the ``size`` strongest.

    Counts cover every row given; a term counts once in a document.  Odds are
    those left when both counts err by 1.5 standard deviations, so that a term
    from a few documents by chance is weak.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: tuple[Counter, Counter] = (Counter(), Counter())

        def counted() -> pa.RecordBatch:
            found = sorted(seen[0].keys() | seen[1].keys())
            columns = [pa.array(found, pa.string()), *(pa.array([side[t] for t in found], pa.int64()) for side in seen)]
            seen[0].clear()
            seen[1].clear()
            return pa.RecordBatch.from_arrays(columns, ["term", "others", "toxic"])

        for text, toxic in rows(batches):
            seen[toxic].update({""}.union(*(terms(plain(token)) for token in set((text or "").split()))))
            if len(seen[0]) + len(seen[1]) > TERMS_HELD:
                yield counted()
        yield counted()

    counts = staged(
        map_batches(labelled.select("text", F.col("toxic").cast("int")), count, "term string, others bigint, toxic bigint")
        .groupBy("term").agg(F.sum("others").alias("others"), F.sum("toxic").alias("toxic")),
        "terms",
    )
    total = counts.where("term = ''").first()
    if not total or not total["toxic"] or not total["others"]:
        return {}
    toxic, others = F.col("toxic"), F.col("others")
    odds = (toxic - 1.5 * F.sqrt(toxic)) / total["toxic"] * total["others"] / (others + 1.5 * F.sqrt(others) + 1)
    best = (
        counts.where("term <> ''").select("term", "toxic", odds.alias("odds"))
        .where(F.col("odds") >= LEAST_ODDS).orderBy(F.desc(F.log("odds") * F.col("toxic")), "term").limit(size)
    )
    return {row["term"]: math.log(row["odds"]) for row in best.collect()}


@dataclass
class ToxicityModel:
    """A lexicon, trees and their calibration; without trees every text scores ``base``."""

    lexicon: dict[str, float]
    trees: GBTClassificationModel | None
    calibration: IsotonicRegressionModel | None
    base: float

    def score(self, docs: DataFrame) -> DataFrame:
        """``docs`` and ``toxicity``, a probability, for every row; empty and missing texts score too."""
        if self.trees is None:
            return docs.withColumn("toxicity", F.lit(self.base))
        columns = [c for c in docs.columns if c != "toxicity"]
        found = with_features(docs.select(*(F.col(f"`{c}`") for c in columns)), self.lexicon, "toxicity")
        found = found.select(F.struct(*(F.col(f"`{c}`") for c in columns)).alias("row"), array_to_vector("toxicity").alias("features"))
        found = self.trees.transform(found).select("row", vector_to_array("probability")[1].alias("features"))
        found = self.calibration.transform(found)
        return found.select("row.*", F.least(F.greatest("prediction", F.lit(0.0)), F.lit(1.0)).alias("toxicity"))


def with_features(docs: DataFrame, lexicon: dict[str, float], into: str) -> DataFrame:
    """``docs`` and the array of ``FEATURES`` of each text."""
    shared = docs.sparkSession.sparkContext.broadcast(lexicon)  # of bounded size
    schema = docs.select("*", F.array(F.lit(0.0)).alias(into)).schema

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader = Reader(shared.value)
        for batch in slices(batches):
            found = [reader.features(text) for text in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(found, pa.list_(pa.float64()))], [*batch.schema.names, into])

    return map_batches(docs, write, schema)


def remainder(doc_id: Column) -> Column:
    """0, 1 or 2 by the CRC-32 of the id as text; 1 marks documents that no model learns from."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit("")).cast("binary")) % 3


def train(docs: DataFrame, labels: DataFrame, most_labels: int = 100_000, lexicon_size: int = 20_000) -> ToxicityModel:
    """Learn from the documents of ``docs`` that ``labels`` (``doc_id, toxic``) covers.

    A third of the ids is held out.  The lexicon comes from another third and
    the trees and their calibration from the last one, so that the trees see
    the lexicon as it works on unknown texts.  Rows without a label or id are
    left out; an id labelled more than once is toxic if any label says so.
    With too few labels to learn from, every text gets the share of toxic ones.

    At most ``most_labels`` labels are learned from, chosen by a hash of their
    id.  They are sent to the texts, so no text is shuffled.
    """
    labels = labels.where("toxic is not null and doc_id is not null").groupBy("doc_id").agg(F.max(F.col("toxic").cast("int")).alias("toxic"))
    labels = labels.withColumn("third", remainder(F.col("doc_id"))).where("third <> 1").orderBy(F.xxhash64("doc_id"), "doc_id").limit(most_labels)
    texts = staged(docs.select("doc_id", "text").join(F.broadcast(labels), "doc_id"), "labelled")
    lexicon = learn_lexicon(texts.where("third = 0"), lexicon_size)
    known = with_features(texts.where("third = 2").select("doc_id", "text", "toxic"), lexicon, "features").select(
        array_to_vector("features").alias("features"), F.col("toxic").cast("double").alias("label"),
        (F.xxhash64("doc_id") % 4 == 0).alias("calibrates"),
    )
    known = staged(known, "training-rows")
    counts = {(r["calibrates"], r["label"]): r["count"] for r in known.groupBy("calibrates", "label").count().collect()}
    toxic = sum(n for (_, label), n in counts.items() if label)
    base = toxic / max(sum(counts.values()), 1)
    if any((part, label) not in counts for part in (False, True) for label in (0.0, 1.0)):
        return ToxicityModel(lexicon, None, None, base)
    trees = GBTClassifier(maxIter=10, maxDepth=3, stepSize=0.3, seed=1).fit(known.where("not calibrates"))
    seen = trees.transform(known.where("calibrates")).select(vector_to_array("probability")[1].alias("features"), "label")
    return ToxicityModel(lexicon, trees, IsotonicRegression().fit(seen), base)
