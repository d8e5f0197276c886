"""Resolving URLs to captured pages.

A URL's page is its status-200 capture with the earliest ``fetched_at``, then
the lowest attempt; URLs match after repeated slashes after the host are
collapsed.  ``fetched_pages`` gives all such captures, with filters on
``status`` and ``kind`` that reach the Parquet scan; ``first_captures`` picks
one per URL with a ``row_number() = 1`` filter that Spark turns into a partial
per-URL limit before the shuffle.  Jobs that parse pages parse between the
two steps, so page bodies stay where they are read.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hopgrid.functions.urls import collapse_slashes


def fetched_pages(captures: DataFrame, kinds: Sequence[str] | None = None,
                  urls: DataFrame | None = None) -> DataFrame:
    """``url, kind, fetched_at, attempt, html`` of every status-200 capture, URLs normalised.

    With ``urls`` (a DataFrame with a ``url`` column, such as a list to
    export) only captures of those URLs.  Without an ``html`` column (a log
    of fetch keys only) the result has none.
    """
    c = captures.filter(F.col("status") == 200)
    if kinds:
        c = c.filter(F.col("kind").isin(list(kinds)))
    body = ["html"] if "html" in captures.columns else []
    c = c.select(
        collapse_slashes(F.col("url")).alias("url"), "kind", "fetched_at", "attempt", *body
    )
    return c if urls is None else c.join(urls.select("url"), "url", "left_semi")


def captures_over_time(captures: DataFrame, kind: str) -> DataFrame:
    """``url, captured_url, fetched_at, attempt, html`` of every status-200 capture of one kind, re-crawls included."""
    return captures.filter((F.col("status") == 200) & (F.col("kind") == kind)).select(
        collapse_slashes(F.col("url")).alias("url"), F.col("url").alias("captured_url"), "fetched_at", "attempt", "html")


def first_captures(rows: DataFrame, *also: str) -> DataFrame:
    """One row per ``url`` (and the columns ``also``): the earliest ``fetched_at``, then the lowest ``attempt``."""
    w = Window.partitionBy(*also, "url").orderBy("fetched_at", "attempt")
    return rows.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") == 1).drop("_rn")


def best_pages(captures: DataFrame, kinds: Sequence[str] | None = None,
               urls: DataFrame | None = None) -> DataFrame:
    """``url, kind, fetched_at, attempt, html``: one page per normalised URL.

    For jobs whose output is the pages themselves, or that need no bodies.
    """
    return first_captures(fetched_pages(captures, kinds, urls))


def listed_urls(frontier: DataFrame, list_name: str | None = None) -> DataFrame:
    """Distinct ``list_name, url`` of the frontier, URLs normalised, with their first ``seq``."""
    f = frontier if list_name is None else frontier.filter(F.col("list_name") == list_name)
    return f.groupBy("list_name", collapse_slashes(F.col("url")).alias("url")).agg(
        F.min("seq").alias("seq")
    )


def page_scan(frontier: DataFrame, captures: DataFrame) -> DataFrame:
    """Every distinct listed URL with its page, or NULLs when it has no status-200 capture."""
    listed = listed_urls(frontier)
    pages = best_pages(captures, urls=listed).select("url", "fetched_at", "attempt", "html")
    return listed.join(pages, "url", "left").select(
        "list_name", "url", "fetched_at", "attempt", "html"
    )
