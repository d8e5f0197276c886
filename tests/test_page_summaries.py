"""Summaries of the hand-written pages of the extraction tests, with results worked out by hand.

One beer claims 1,234 ratings and 56 reviews.  Its captured review page holds
two ratings, 4.75 with a text and 4 without one, by members 42 and 43.
"""

import datetime as dt

import pytest

from hopgrid import BASE_URL
from hopgrid.operators import geocode
from hopgrid.operators import entities as E
from hopgrid.plans import catalog
from test_extraction import captures

BEER, STYLE = BASE_URL + "/beer/profile/3/7/", BASE_URL + "/beer/style/9/"


@pytest.fixture(scope="module")
def reviews(captures):
    return catalog.reviews_by_beer(captures)


def values(df, *columns):
    return sorted(tuple(float(r[c]) if c.endswith("score") else r[c] for c in columns) for r in df.collect())


def test_reviews_of_beers(captures, reviews):
    assert values(E.review_order_keys(captures), "page_url", "beer_url", "start") == [(BEER + "?hideRatings=N&start=25", BEER, 25)]
    assert values(reviews, "beer_url", "review_order", "score") == [(BEER, 25, 4.75), (BEER, 26, 4.0)]


def test_addresses_find_their_responses(spark):
    """Made-up addresses: one answered, one not, one empty."""
    rows = [(1, " 1 Main  St ", "google"), (2, "Elsewhere", "google"), (3, " ", "google")]
    addresses = spark.createDataFrame([(*r, None, False) for r in rows], "address_id long, address string, way string, map_id string, has_api_key boolean")
    body = '{"results":[{"geometry":{"location":{"lat":1.5,"lng":2.5}}}]}'
    url = "https://maps.googleapis.com/maps/api/geocode/json?address=1+Main+St"
    responses = spark.createDataFrame([(url, "google", None, body, dt.datetime(2014, 9, 1))],
                                      "request_url string, way string, mapbox_type string, response string, fetched_at timestamp_ntz")
    found = geocode.geocode_addresses(addresses, responses).collect()
    assert sorted((r["address_id"], r["lat"], r["lon"], r["error"]) for r in found) == [
        (1, 1.5, 2.5, None), (2, None, None, "no response"), (3, None, None, "empty address")]
