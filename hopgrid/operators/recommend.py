"""Beers that members may like next, from the ratings they gave so far.

The model says how likely a member's next rating is for a beer: first a
brewery is chosen, as often as the member chose it before, smoothed by how
often everyone does; then one of its beers, by popularity.

Within a brewery, and among all breweries that a member never chose, the
order is therefore that of popularity.  So the best ``n`` beers of a member
are among the most popular ones of each of their breweries and of all beers,
and only those are scored: work grows with the ratings, not with members
times beers, and the lists are still exactly the model's best.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hopgrid.functions.dates import resolve_review_date
from hopgrid.functions.urls import member_id
from hopgrid.operators.windows import running_total
from hopgrid.session import materialize

#: The list of all beers, beside those of the breweries.
EVERYTHING = ""


def member_ratings(reviews: DataFrame) -> DataFrame:
    """``user_id, beer_url, score, date`` of the review rows that name a member; ``date`` is NULL where unreadable."""
    return reviews.select(
        member_id(F.col("user_url")).alias("user_id"), "beer_url", F.col("score").cast("double").alias("score"),
        resolve_review_date(F.col("date_raw"), F.col("scrap_time")).alias("date"),
    ).filter(F.col("user_id").isNotNull())


def _brewery(beer_url: str) -> Column:
    """What a beer's URL says before the beer's own part."""
    return F.regexp_extract(beer_url, "^(.*/)[^/]+/?$", 1)


def _popular_beers(counts: DataFrame) -> DataFrame:
    """``list, place, beer_url, brewery, times``: each brewery's beers and all beers, most rated first, ties by URL."""
    beers = counts.groupBy("beer_url", "brewery").agg(F.sum("times").alias("times"))
    lists = beers.withColumn("list", F.explode(F.array("brewery", F.lit(EVERYTHING))))
    # Blocks follow the order: fewer ratings later, and equal ones by the start of the URL.
    block = F.struct((-F.col("times")).alias("times"), F.col("brewery"))
    return running_total(lists, ["list"], [F.desc("times"), "beer_url"], block, out="place")


def recommend_beers(ratings: DataFrame, cutoff: str = "2014-09-01 00:00:00", n: int = 10, smoothing: float = 10.0) -> DataFrame:
    """``memberid, beer_url, score, mra, has_bought``: the ``n`` best beers for each member with a rating before ``cutoff``.

    ``ratings`` are those of ``member_ratings``; undated ones are left out.
    Only beers that others, but not the member, rated before the cutoff are
    listed, fewer where fewer exist.  ``score`` is the model's probability
    that the member's next rating is for the beer, ``mra`` the rank by it,
    ties by URL, and ``has_bought`` tells whether the member rated the beer
    from the cutoff on.  ``smoothing`` is how many ratings of one's own weigh as much
    as everyone's habits; the larger it is, the closer lists are to plain popularity.
    """
    if n < 1 or smoothing <= 0:
        raise ValueError("n and smoothing must be positive")
    moment = F.lit(cutoff).cast("timestamp_ntz")
    dated = ratings.filter(F.col("date").isNotNull())
    counts = materialize(
        dated.groupBy("user_id", "beer_url").agg(
            F.count_if(F.col("date") < moment).alias("times"), F.max(F.col("date") >= moment).cast("int").alias("later"))
        .withColumn("brewery", _brewery("beer_url")))
    before = counts.filter(F.col("times") > 0)
    popular = materialize(_popular_beers(before))
    total = before.agg(F.sum("times")).first()[0] or 0

    # A member who rated c beers of a list finds n others among its first n + c.
    habits = before.groupBy("user_id", "brewery").agg(F.sum("times").alias("own"), F.count("*").alias("rated"))
    members = habits.groupBy("user_id").agg(F.sum("own").alias("all_own"), F.sum("rated").alias("rated"))
    wanted = habits.select("user_id", F.col("brewery").alias("list"), "own", "rated").unionByName(
        members.select("user_id", F.lit(EVERYTHING).alias("list"), F.lit(0).cast("long").alias("own"), "rated"))
    places = wanted.withColumn("place", F.explode(F.sequence(F.lit(1).cast("long"), F.col("rated") + n)))
    # A beer of a brewery that the member chose before comes from both lists; the brewery's knows the habit.
    found = places.join(popular, ["list", "place"]).groupBy("user_id", "beer_url", "brewery").agg(
        F.max("times").alias("times"), F.max("own").alias("own"))
    new = found.join(before.select("user_id", "beer_url"), ["user_id", "beer_url"], "left_anti")

    breweries = before.groupBy("brewery").agg(F.sum("times").alias("brewery_times"))
    habit = (F.col("own") + smoothing * F.col("brewery_times") / F.lit(total)) / (F.col("all_own") + smoothing)
    scored = new.join(breweries, "brewery").join(members, "user_id").withColumn("score", habit * F.col("times") / F.col("brewery_times"))
    rank = F.row_number().over(Window.partitionBy("user_id").orderBy(F.desc("score"), "beer_url"))
    best = scored.select("user_id", "beer_url", "score", rank.alias("mra")).filter(F.col("mra") <= n)
    later = counts.filter(F.col("later") == 1).select("user_id", "beer_url", "later")
    return best.join(later, ["user_id", "beer_url"], "left").select(
        F.col("user_id").alias("memberid"), "beer_url", "score", "mra", F.coalesce("later", F.lit(0)).alias("has_bought"))
