"""Ratings kept over many crawls.

A new review pushes older ones down, and in time onto other pages, so one
rating appears on different pages of different crawls.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hopgrid.functions.dates import resolve_review_date
from hopgrid.functions.urls import member_id
from hopgrid.operators import entities as E
from hopgrid.sources.captures import captures_over_time


def review_archive(captures: DataFrame) -> DataFrame:
    """``beer_url, user_id, user_url, score, rdev, review, date, first_seen, last_seen``: each member's rating of each beer.

    The rating is the one in the latest capture that shows it; at one time the
    smallest place in the beer's list counts, then the smallest URL as
    captured.  ``first_seen`` and ``last_seen`` span all captures that show a
    rating of the beer by the member.  Ratings that newer pages lack stay,
    ratings without a member's number are left out, and neither repeated rows
    nor the order of arrival matter.
    """
    parsed = E.parsed_review_captures(captures_over_time(captures, "review"), "captured_url")
    rows = E.review_fields(parsed, "captured_url").withColumn("user_id", member_id(F.col("user_url"))).filter("user_id is not null")
    rating = F.struct("user_url", "score", "rdev", "review", resolve_review_date(F.col("date_raw"), F.col("scrap_time")).alias("date"))
    # Less is newer, so that the latest capture and the smallest place and URL are one minimum and every rating is dealt out once.
    before_1970 = F.expr("timestamp_ntz'1970-01-01' - scrap_time")
    latest = F.when(F.col("scrap_time").isNotNull(), F.struct(before_1970.alias("age"), "review_order", "captured_url"))
    return rows.groupBy("beer_url", "user_id").agg(
        F.min_by(rating, latest).alias("rating"), F.min("scrap_time").alias("first_seen"), F.max("scrap_time").alias("last_seen"),
    ).select("beer_url", "user_id", "rating.*", "first_seen", "last_seen")
