"""Who rates beers, and for how long: audiences of styles and retention of members."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hopgrid.session import dealt, materialize

#: Ratings that a task joins with the styles, and sums, at a time.
TASK_RATINGS = 1 << 18

UNKNOWN = "unknown"


def member_retention(ratings: DataFrame) -> DataFrame:
    """``cohort, months_since, members, active, retention`` from ``user_id, date`` of ratings.

    Members belong to the month of their earliest rating.  Each cohort has a
    row for every month up to that of the latest rating of all, also for
    months in which none of its members rated a beer.  Undated ratings are left out.
    """
    months = ratings.filter(F.col("date").isNotNull() & F.col("user_id").isNotNull()).select(
        "user_id", F.trunc(F.col("date").cast("date"), "month").alias("month")).distinct()
    cohorts = months.groupBy("user_id").agg(F.min("month").alias("cohort"))
    since = lambda month: F.months_between(month, "cohort").cast("int")
    active = months.join(cohorts, "user_id").groupBy("cohort", since("month").alias("months_since")).agg(F.count(F.lit(1)).alias("active"))
    sizes = cohorts.groupBy("cohort").agg(F.count(F.lit(1)).alias("members"))
    latest = months.agg(F.max("month").alias("latest"))  # one row
    every_month = sizes.join(F.broadcast(latest), F.lit(True)).select(
        "cohort", "members", F.explode(F.sequence(F.lit(0), since("latest"))).alias("months_since"))
    return every_month.join(active, ["cohort", "months_since"], "left").select(
        "cohort", "months_since", "members", F.coalesce("active", F.lit(0)).cast("long").alias("active"),
        (F.coalesce("active", F.lit(0)) / F.col("members")).alias("retention"))


def style_audience(catalog: DataFrame, ratings: DataFrame, profiles: DataFrame) -> DataFrame:
    """``style_url, style, gender, born, members, ratings, mean_score, affinity`` of each group that rated a style.

    ``ratings`` has ``user_id, beer_url, score``; ``born`` is the decade of
    birth.  ``affinity`` is the group's share of the style's ratings over its
    share of all ratings of catalogued beers.  A beer of several styles counts
    in each.  What a profile doesn't say is ``unknown``.

    Ratings are summed per member and beer before they meet the styles, and
    per member and style before they meet the profiles.
    """
    pairs = catalog.select("style_url", "style", "beer_url").distinct()
    decade = F.concat((F.floor(F.col("birth_year") / 10) * 10).cast("string"), F.lit("s"))
    groups = profiles.filter(F.col("user_id").isNotNull()).groupBy("user_id").agg(
        F.min_by(F.struct("gender", decade.alias("born")), "user_url").alias("of")).select("user_id", "of.gender", "of.born")
    sums = [F.sum("ratings").alias("ratings"), F.sum("total").alias("total"), F.sum("scored").alias("scored")]
    per_beer = materialize(dealt(ratings, TASK_RATINGS, "beer_url").filter(F.col("user_id").isNotNull()).groupBy("user_id", "beer_url").agg(
        F.count(F.lit(1)).alias("ratings"), F.sum(F.col("score").cast("double")).alias("total"), F.count("score").alias("scored")))
    rated = materialize(dealt(per_beer, TASK_RATINGS, "beer_url").join(pairs, "beer_url").drop("beer_url"))

    def grouped(rows: DataFrame) -> DataFrame:
        known = {name: F.coalesce(name, F.lit(UNKNOWN)) for name in ("gender", "born")}
        return rows.join(groups, "user_id", "left").withColumns(known)

    per_style = grouped(dealt(rated, TASK_RATINGS, "user_id").groupBy("style_url", "style", "user_id").agg(*sums)).groupBy(
        "style_url", "style", "gender", "born").agg(F.count(F.lit(1)).alias("members"), *sums)
    catalogued = per_beer.join(pairs.select("beer_url").distinct(), "beer_url", "left_semi").groupBy("user_id").agg(F.sum("ratings").alias("n"))
    everywhere = grouped(catalogued).groupBy("gender", "born").agg(F.sum("n").alias("group_ratings"))
    total = everywhere.agg(F.sum("group_ratings").alias("all_ratings"))  # one row
    sizes = per_style.groupBy("style_url").agg(F.sum("ratings").alias("style_ratings"))
    share, usual = F.col("ratings") / F.col("style_ratings"), F.col("group_ratings") / F.col("all_ratings")
    return per_style.join(sizes, "style_url").join(everywhere, ["gender", "born"]).join(F.broadcast(total), F.lit(True)).select(
        "style_url", "style", "gender", "born", "members", "ratings",
        F.try_divide("total", "scored").alias("mean_score"), (share / usual).alias("affinity"))
