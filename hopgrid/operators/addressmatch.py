"""Finding the brewery that a free-text address belongs to.

Texts are compared as sets of words.  Two sets that are similar enough share
one of the rarest words of each, so only those are joined: every brewery is
a candidate, yet common words such as "street" bring no pairs together.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hopgrid.operators.geocode import brewery_address
from hopgrid.session import materialize


def word_set(text: Column) -> Column:
    """The runs of letters and digits of a text in lower case, each once, in order; NULL without any."""
    found = F.transform(F.regexp_extract_all(text, F.lit(r"[\p{L}\p{Nd}]+"), F.lit(0)), F.lower)
    return F.when(F.size(found) > 0, F.array_sort(F.array_distinct(found)))


def _rarest_words(sets: DataFrame, counts: DataFrame, least: float) -> DataFrame:
    """``words, word``: of each set as many of its rarest words as a similar set can't all lack.

    A set of n words must share ``least * n`` of them at least, so one of the
    other words and one more is always shared.
    """
    ranked = sets.select("words", F.explode("words").alias("word")).join(counts, "word").groupBy("words").agg(
        F.array_sort(F.collect_list(F.struct("n", "word"))).alias("ranked"))
    shared = F.ceil(F.size("words") * F.lit(least) - 1e-9)
    return ranked.select("words", F.explode(F.slice("ranked", F.lit(1), (F.size("words") - shared + 1).cast("int"))["word"]).alias("word"))


def match_brewery_addresses(addresses: DataFrame, breweries: DataFrame, least: float = 0.5) -> DataFrame:
    """``address_id, brewery_url, brewery_id, similarity``: the most similar brewery of every address.

    Similarity is the number of words in both texts divided by the number in
    either.  Among equals the smallest URL wins.  The last three columns are
    NULL where no brewery reaches ``least`` or the address has no words.
    Equal texts are compared once, however many rows hold them.
    """
    if not 0 < least <= 1:
        raise ValueError("least must be above 0 and at most 1")
    wanted = materialize(addresses.select("address_id", word_set(F.col("address")).alias("words")))
    known = materialize(breweries.select("url", "brewery_id", word_set(brewery_address()).alias("words")).filter("words is not null").groupBy("words").agg(
        F.min(F.struct("url", "brewery_id")).alias("brewery")))
    texts = wanted.filter("words is not null").select("words").distinct()
    counts = materialize(texts.unionByName(known.select("words")).select(F.explode("words").alias("word")).groupBy("word").agg(F.count("*").alias("n")))

    candidates = _rarest_words(known, counts, least).withColumnRenamed("words", "known_words")
    pairs = _rarest_words(texts, counts, least).join(candidates, "word")
    shared = F.size(F.array_intersect("words", "known_words"))
    similarity = shared / (F.size("words") + F.size("known_words") - shared)
    similar = pairs.select("words", "known_words", similarity.alias("similarity")).filter(F.col("similarity") >= least)
    best = similar.join(known.withColumnRenamed("words", "known_words"), "known_words").groupBy("words").agg(
        F.min(F.struct((-F.col("similarity")).alias("distance"), "brewery")).alias("best"))
    return wanted.join(best, "words", "left").select(
        "address_id", F.col("best.brewery.url").alias("brewery_url"), F.col("best.brewery.brewery_id").alias("brewery_id"),
        (-F.col("best.distance")).alias("similarity"))
