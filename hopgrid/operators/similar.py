"""Beers that the same members like, or dislike, more than they do others."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hopgrid.session import materialize

#: Beers of one member that are paired with each other, or with as many more, in one row's work.
BLOCK = 128
#: Pairs that one task lists and sums.
TASK_PAIRS = 1 << 20
#: Members, the busiest ones, whose pairs of beers are at most left unlisted.
BUSIEST = 8


def _deviations(ratings: DataFrame) -> DataFrame:
    """``beer_url, user_id, deviation`` of each member's mean score of a beer from the mean over all beers they rated."""
    once = ratings.filter("score is not null and user_id is not null").groupBy("user_id", "beer_url").agg(
        F.avg(F.col("score").cast("double")).alias("score"))
    means = once.groupBy("user_id").agg(F.avg("score").alias("mean"))
    deviation = F.col("score") - F.col("mean")
    return once.join(means, "user_id").select(
        "beer_url", "user_id", F.when(F.abs(deviation) >= 1e-9, deviation).otherwise(0.0).alias("deviation"))


def _pairs(deviations: DataFrame) -> DataFrame:
    """``beer, other, product``: for each member the pairs of beers they rated, the smaller number first.

    A member's beers are cut into blocks, and each two blocks meet in a row of
    their own.  So the pairs of a member who rated very many beers are made by
    many tasks, and summed there before they are shuffled.
    """
    place = F.row_number().over(Window.partitionBy("user_id").orderBy("beer")) - 1
    blocks = materialize(deviations.withColumn("block", F.floor(place / BLOCK)).groupBy("user_id", "block").agg(
        F.sort_array(F.collect_list(F.struct("beer", "deviation"))).alias("beers")))
    count = blocks.groupBy("user_id").agg(F.max("block").alias("last"), F.sum(F.size("beers")).alias("rated"))
    tasks = 1 + int((count.agg(F.sum(F.col("rated") ** 2 / 2)).first()[0] or 0) // TASK_PAIRS)
    meetings = blocks.join(count, "user_id").select(
        "user_id", "block", F.col("beers").alias("left"), F.explode(F.sequence("block", "last")).alias("meets"))
    others = blocks.select("user_id", F.col("block").alias("meets"), F.col("beers").alias("right"))
    # Blocks are small next to the pairs they make, so tasks are dealt by the number of pairs.
    dealt = meetings.join(others, ["user_id", "meets"]).repartition(tasks, "user_id", "block", "meets")
    return dealt.select(F.explode("left").alias("one"), "right").select(
        "one", F.explode("right").alias("two")).filter("one.beer < two.beer").select(
        F.col("one.beer").alias("beer"), F.col("two.beer").alias("other"),
        (F.col("one.deviation") * F.col("two.deviation")).alias("product"))


def similar_beers(ratings: DataFrame, n: int = 10, least_common: int = 3) -> DataFrame:
    """``beer_url, rank, similar_url, similarity, common_raters``: the ``n`` beers most like each beer in taste.

    ``ratings`` has ``beer_url, user_id, score``; a member's ratings of one
    beer count once, as their mean.  Two beers are alike where members rate
    both above, or both below, their own mean: similarity is the cosine of
    the beers' deviations from it, from -1 to 1.  Only similarities above 0
    from ``least_common`` members or more count; equal ones rank by URL.

    The pairs of a member grow with the square of the beers they rated.  But
    beers with ``least_common`` raters in common have one even without the
    ``least_common - 1`` busiest members.  So only the others' pairs are
    listed, and what the busiest think of both beers is added to those.
    """
    deviations = materialize(_deviations(ratings))
    busiest = [row["user_id"] for row in deviations.groupBy("user_id").count().orderBy(F.desc("count"), "user_id").limit(
        max(0, min(least_common - 1, BUSIEST))).collect()]
    theirs = F.array(*(F.max(F.when(F.col("user_id") == member, F.col("deviation"))) for member in busiest)).cast("array<double>")
    # A beer with too few raters, or one that all of them rate as their mean, is like no other.
    beers = deviations.groupBy("beer_url").agg(
        F.sum(F.col("deviation") ** 2).alias("norm"), F.count("*").alias("raters"), theirs.alias("busiest")).filter(
        (F.col("norm") > 0) & (F.col("raters") >= least_common))
    # Numbers in the order of the URLs stand for them until the best are found.
    beers = materialize(beers.orderBy("beer_url").select(F.monotonically_increasing_id().alias("beer"), "beer_url", "norm", "busiest"))
    listed = deviations.filter(~F.col("user_id").isin(busiest)).join(beers.select("beer_url", "beer"), "beer_url")
    pairs = _pairs(listed.select("user_id", "beer", "deviation")).groupBy("beer", "other").agg(
        F.sum("product").alias("product"), F.count("*").alias("common"))

    others = beers.select(F.col("beer").alias("other"), F.col("norm").alias("other_norm"), F.col("busiest").alias("other_busiest"))
    both = F.filter(F.zip_with("busiest", "other_busiest", lambda one, two: one * two), lambda product: product.isNotNull())
    whole = pairs.join(beers.drop("beer_url"), "beer").join(others, "other").withColumn("both", both).select(
        "beer", "other", (F.col("common") + F.size("both")).alias("common_raters"),
        F.round(F.aggregate("both", F.col("product"), lambda total, product: total + product) / F.sqrt(F.col("norm") * F.col("other_norm")), 6)
        .alias("similarity"))
    alike = whole.filter((F.col("common_raters") >= least_common) & (F.col("similarity") > 0))
    ways = F.array(F.struct("beer", "other"), F.struct(F.col("other").alias("beer"), F.col("beer").alias("other")))
    rank = F.row_number().over(Window.partitionBy("beer").orderBy(F.desc("similarity"), "other"))
    best = alike.select(F.explode(ways).alias("way"), "similarity", "common_raters").select("way.*", "similarity", "common_raters").withColumn(
        "rank", rank).filter(F.col("rank") <= n)
    return best.join(beers.select("beer", "beer_url"), "beer").join(
        beers.select(F.col("beer").alias("other"), F.col("beer_url").alias("similar_url")), "other").select(
        "beer_url", "rank", "similar_url", "similarity", "common_raters")
