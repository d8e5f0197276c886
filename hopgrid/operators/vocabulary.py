"""Words that set the reviews of one style of beer apart from all others."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hopgrid.session import dealt

#: Reviews whose words a task counts at a time.
TASK_REVIEWS = 1 << 14


def style_vocabulary(catalog: DataFrame, reviews: DataFrame, n: int = 20) -> DataFrame:
    """``style_url, style, rank, word, reviews, strength``: each style's ``n`` most telling words.

    ``catalog`` has ``beer_url, style_url, style``, ``reviews`` ``beer_url,
    review``; written reviews of catalogued beers take part.  A word is a run
    of letters in lower case and counts once per review.  With ``p`` the share
    of the style's reviews that hold it and ``q`` the share of all reviews,
    its strength is ``p * ln(p / q)``; only words above 0 are listed, ties in
    the order of their characters.  A beer of several styles counts in each.

    Words are counted per beer before they meet the styles, so texts are
    read once and no review is copied for each of its beer's styles.
    """
    if n < 1:
        raise ValueError("n must be at least 1")
    pairs = catalog.select("style_url", "style", "beer_url").distinct()
    written = dealt(reviews, TASK_REVIEWS, "beer_url").filter(F.col("review").isNotNull()).join(pairs.select("beer_url").distinct(), "beer_url", "left_semi")
    words = F.array_distinct(F.transform(F.regexp_extract_all("review", F.lit(r"(\p{L}+)")), F.lower))
    # A row without a word counts the reviews themselves.
    per_beer = written.select("beer_url", F.explode(F.concat(F.array(F.lit("")), words)).alias("word")).groupBy("beer_url", "word").agg(
        F.count(F.lit(1)).alias("n"))
    per_style = per_beer.join(pairs, "beer_url").groupBy("style_url", "style", "word").agg(F.sum("n").alias("reviews"))
    everywhere = per_beer.groupBy("word").agg(F.sum("n").alias("all_with"))
    no_word = F.col("word") == ""
    sizes = per_style.filter(no_word).select("style_url", F.col("reviews").alias("size"))
    total = everywhere.filter(no_word).select(F.col("all_with").alias("total"))  # one row

    p, q = F.col("reviews") / F.col("size"), F.col("all_with") / F.col("total")
    scored = per_style.filter(~no_word).join(everywhere, "word").join(sizes, "style_url").join(F.broadcast(total), F.lit(True)).select(
        "style_url", "style", "word", "reviews", F.round(p * F.log(p / q), 9).alias("strength")).filter(F.col("strength") > 0)
    rank = F.row_number().over(Window.partitionBy("style_url").orderBy(F.desc("strength"), "word"))
    return scored.withColumn("rank", rank).filter(F.col("rank") <= n).select("style_url", "style", "rank", "word", "reviews", "strength")
