"""Every version of each beer's profile across repeated crawls."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hopgrid.operators import entities as E
from hopgrid.sources.captures import captures_over_time


def beer_profile_history(captures: DataFrame) -> DataFrame:
    """Profile columns with ``valid_from, valid_to``: one row per version of a beer's profile.

    A version begins where any field differs from the capture before, also if
    it was like that once already, and ends where the next begins; the last
    has no ``valid_to``.  Captures that can't be read end no version.  Of
    several at one time the one with the lowest attempt counts, then the one
    with the smallest URL as captured.  Neither repeated rows nor the order
    of arrival matter.  Only parsed fields are shuffled, never page bodies.
    """
    parsed = E.parsed_beer_captures(captures_over_time(captures, "beer"), "captured_url")
    profile = F.struct(*E.BEER_COLUMNS[1:])
    at_once = E.beer_fields(parsed, "captured_url").groupBy("beer_url", "fetched_at").agg(
        F.min_by(profile, F.struct("attempt", "captured_url")).alias("profile"))
    by_time = Window.partitionBy("beer_url").orderBy("fetched_at")
    begins = ~F.col("profile").eqNullSafe(F.lag("profile").over(by_time))
    versions = at_once.withColumn("begins", begins).filter("begins").withColumn("valid_to", F.lead("fetched_at").over(by_time))
    return versions.select("beer_url", "profile.*", F.col("fetched_at").alias("valid_from"), "valid_to")
