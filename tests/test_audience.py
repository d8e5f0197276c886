"""Retention and audiences of styles on a few made-up ratings, with results worked out by hand."""

import datetime as dt

import pytest

from hopgrid.operators import audience


def test_retention_by_month_of_the_first_rating(spark):
    at = lambda month, day=1: dt.datetime(2014, month, day, 12)
    rows = [(1, at(1, 31)), (1, at(3, 1)), (1, at(3, 30)), (2, at(1)), (3, at(3)), (3, at(4, 30)), (4, None), (None, at(9)), (2, None)]
    found = audience.member_retention(spark.createDataFrame(rows, "user_id long, date timestamp_ntz")).collect()
    january, march = dt.date(2014, 1, 1), dt.date(2014, 3, 1)
    assert sorted(map(tuple, found)) == [
        (january, 0, 2, 2, 1.0), (january, 1, 2, 0, 0.0), (january, 2, 2, 1, 0.5), (january, 3, 2, 0, 0.0), (march, 0, 1, 1, 1.0), (march, 1, 1, 1, 1.0)]
    assert audience.member_retention(spark.createDataFrame([], "user_id long, date timestamp_ntz")).count() == 0


def test_audience_of_styles(spark):
    catalog = [("b1", "s1", "Stout"), ("b1", "s1", "Stout"), ("b1", "s2", "Porter"), ("b2", "s2", "Porter"), ("b9", "s9", "Never rated")]
    ratings = [(1, "b1", 4.0), (1, "b1", None), (1, "b2", 2.0), (2, "b2", 3.0), (3, "b2", None), (1, "unlisted", 5.0), (None, "b1", 1.0)]
    profiles = [("u/a", 1, "Female", 1979), ("u/b", 1, "Male", 1990), ("u/c", 2, None, 1980), ("u/d", None, "Male", 1980)]
    found = audience.style_audience(
        spark.createDataFrame(catalog, "beer_url string, style_url string, style string"),
        spark.createDataFrame(ratings, "user_id long, beer_url string, score double"),
        spark.createDataFrame(profiles, "user_url string, user_id long, gender string, birth_year int")).collect()
    # Of the 5 ratings of listed beers, member 1 gave 3, members 2 and 3 one each; s2 has all 5, s1 the 2 of b1.
    assert sorted((*r[:6], r["mean_score"], round(r["affinity"], 9)) for r in found if r["gender"] == "Female") == [
        ("s1", "Stout", "Female", "1970s", 1, 2, 4.0, round(5 / 3, 9)), ("s2", "Porter", "Female", "1970s", 1, 3, 3.0, 1.0)]
    others = {r["born"]: r for r in found if r["gender"] == "unknown"}
    assert (others["1980s"]["members"], others["1980s"]["mean_score"], others["1980s"]["affinity"]) == (1, 3.0, pytest.approx(1))
    assert (others["unknown"]["ratings"], others["unknown"]["mean_score"]) == (1, None) and len(found) == 4


def test_audience_does_not_depend_on_how_ratings_are_dealt(spark, monkeypatch):
    catalog = spark.createDataFrame([("b0", "s1", "Stout"), ("b0", "s2", "Porter"), ("b1", "s2", "Porter")], "beer_url string, style_url string, style string")
    ratings = spark.createDataFrame([(n, f"b{n % 2}", 3.0) for n in range(60)], "user_id long, beer_url string, score double")
    profiles = spark.createDataFrame([(f"u/{n}", n, "Female", 1970 + n % 3 * 10) for n in range(60)], "user_url string, user_id long, gender string, birth_year int")
    rows = lambda: sorted(map(tuple, audience.style_audience(catalog, ratings, profiles).collect()))
    whole = rows()
    monkeypatch.setattr(audience, "TASK_RATINGS", 7)
    assert rows() == whole and len(whole) == 6
