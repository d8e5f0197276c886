"""Work-list jobs over the frontier table (``seq, list_name, url``)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hopgrid import BASE_URL
from hopgrid.functions.urls import brewery_id, brewery_url_of_beer, collapse_slashes


def brewery_frontier(frontier: DataFrame, base: str = BASE_URL) -> DataFrame:
    """``beer_url, brewery_url`` for each distinct listed beer URL."""
    beers = frontier.filter(F.col("list_name") == "beers").select(
        collapse_slashes(F.col("url")).alias("beer_url")
    ).distinct()
    return beers.select("beer_url", brewery_url_of_beer(F.col("beer_url"), base).alias("brewery_url"))


BREWERY_FRONTIER_SQL = """
SELECT DISTINCT regexp_replace(url, '([^:])/{2,}', '\\1/', 'g') AS beer_url,
       CASE WHEN regexp_matches(regexp_replace(url, '([^:])/{2,}', '\\1/', 'g'), 'profile/[0-9]')
            THEN 'https://www.brewtally.example/beer/profile/'
                 || regexp_extract(regexp_replace(url, '([^:])/{2,}', '\\1/', 'g'), 'profile/([0-9]+)', 1) || '/'
       END AS brewery_url
FROM frontier WHERE list_name = 'beers'
"""


def brewery_keys(frontier: DataFrame) -> DataFrame:
    """``seq, url, brewery_id`` for every brewery row of the frontier, repeats kept."""
    return frontier.filter(F.col("list_name") == "breweries").select(
        "seq", "url", brewery_id(F.col("url")).alias("brewery_id")
    )


BREWERY_KEYS_SQL = """
SELECT seq, url,
       CASE WHEN regexp_matches(url, 'profile/[0-9]+/?$')
            THEN CAST(regexp_extract(url, 'profile/([0-9]+)/?$', 1) AS BIGINT) END AS brewery_id
FROM frontier WHERE list_name = 'breweries'
"""
