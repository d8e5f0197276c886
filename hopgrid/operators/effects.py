"""Scores of beers, freed from how harshly or generously each reviewer rates.

A rating is the mean of all ratings plus an effect of the beer, an effect of
the member and an error.  The effects that make the squared errors plus
``regularisation`` times the squared effects least solve a linear system with
one equation per beer and per member.  The members' are eliminated, and the
beers' are solved by conjugate gradients: each step is one pass over the
ratings, with partial sums before every shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hopgrid.session import materialize


def _through_members(pairs: DataFrame, members: DataFrame, beers: DataFrame, value: str) -> DataFrame:
    """``beer_url, back``: ``value`` of the beers carried to the members who rated them, divided by ``weight`` there, and back."""
    carried = pairs.join(beers.select("beer_url", value), "beer_url").groupBy("user_id").agg(F.sum(F.col("n") * F.col(value)).alias("sum"))
    carried = carried.join(members, "user_id").select("user_id", (F.col("sum") / F.col("weight")).alias("share"))
    return pairs.join(carried, "user_id").groupBy("beer_url").agg(F.sum(F.col("n") * F.col("share")).alias("back"))


def adjusted_scores(ratings: DataFrame, regularisation: float = 10.0, tolerance: float = 0.0005, max_steps: int = 500) -> DataFrame:
    """``beer_url, ratings, mean_score, adjusted_score`` for every beer with a rating.

    ``ratings`` has ``beer_url, user_id, score``.  Rows without a score or a
    member are left out; repeated ratings of a beer by one member all count.
    ``mean_score`` is the plain mean, ``adjusted_score`` the mean of all
    ratings plus the beer's effect.

    No eigenvalue of the system is below ``regularisation``, so the size of
    what is left of the equations, divided by it, bounds the error.  The
    steps end once no score can be off by more than ``tolerance``.
    """
    if regularisation <= 0 or tolerance <= 0:
        raise ValueError("regularisation and tolerance must be above 0")
    pairs = materialize(
        ratings.filter(F.col("score").isNotNull() & F.col("user_id").isNotNull()).groupBy("beer_url", "user_id").agg(
            F.count(F.lit(1)).alias("n"), F.sum(F.col("score").cast("double")).alias("total")))
    n, total = pairs.agg(F.sum("n"), F.sum("total")).first()
    mean = total / n if n else 0.0

    excess = F.sum(F.col("total") - F.col("n") * mean).alias("excess")
    members = materialize(pairs.groupBy("user_id").agg((F.sum("n") + regularisation).alias("weight"), excess))
    shares = members.select("user_id", (F.col("excess") / F.col("weight")).alias("share"))
    back = pairs.join(shares, "user_id").groupBy("beer_url").agg(F.sum(F.col("n") * F.col("share")).alias("back"))
    members = members.select("user_id", "weight")
    # effect: the solution so far; rest: what is left of each equation; way: the direction of the next step.
    beers = pairs.groupBy("beer_url").agg(F.sum("n").alias("ratings"), F.sum("total").alias("total"), excess).join(back, "beer_url").select(
        "beer_url", "ratings", "total", (F.col("ratings") + regularisation).alias("weight"),
        F.lit(0.0).alias("effect"), (F.col("excess") - F.col("back")).alias("rest"))
    beers = materialize(beers.withColumn("way", F.col("rest") / F.col("weight")))

    left, scaled = beers.agg(F.sum(F.col("rest") ** 2), F.sum(F.col("rest") ** 2 / F.col("weight"))).first()
    for _ in range(max_steps):
        if not left or left ** 0.5 <= tolerance * regularisation:
            return beers.select("beer_url", "ratings", (F.col("total") / F.col("ratings")).alias("mean_score"),
                                (F.col("effect") + mean).alias("adjusted_score"))
        image = F.col("weight") * F.col("way") - F.col("back")
        beers = materialize(beers.join(_through_members(pairs, members, beers, "way"), "beer_url").withColumn("image", image).drop("back"))
        length = scaled / beers.agg(F.sum(F.col("way") * F.col("image"))).first()[0]
        beers = beers.withColumns({"effect": F.col("effect") + length * F.col("way"), "rest": F.col("rest") - length * F.col("image")})
        before = scaled
        left, scaled = beers.agg(F.sum(F.col("rest") ** 2), F.sum(F.col("rest") ** 2 / F.col("weight"))).first()
        beers = beers.withColumn("way", F.col("rest") / F.col("weight") + scaled / before * F.col("way")).drop("image")
    raise ArithmeticError(f"scores are not within {tolerance} after {max_steps} steps")
