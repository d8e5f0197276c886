"""CSV text form, byte sizes, the size budget, exports and run summaries."""

import datetime as dt
import decimal
import glob
import gzip
from hypothesis import strategies as st
from pyspark.sql import functions as F

from conftest import data_dir
from hopgrid.functions.urls import collapse_slashes
from hopgrid.plans import export as X

TEXT_SCHEMA = "k bigint, s string, d decimal(7,2), t timestamp_ntz, m map<string,string>"
# Made-up values: outer white space of several kinds, a U+0096 control
# character, quotes, commas, line breaks and non-ASCII text.
ODD_ROWS = [
    (1, " \t plain\u0096 text\n", decimal.Decimal("7.50"), dt.datetime(2014, 9, 10, 15, 30, 45), {"a": "1"}),
    (2, 'say "hi", then\nleave', decimal.Decimal("4.75"), None, None),
    (3, None, None, dt.datetime(2014, 9, 1, 0, 0, 0), {}),
    (4, "", decimal.Decimal("0.00"), None, None),
    (5, "bière 🍺,\r\nmore", decimal.Decimal("-1.25"), None, None),
]


def _odd(spark):
    return spark.createDataFrame(ODD_ROWS, TEXT_SCHEMA)


def _written_bytes(folder, gz):
    total = 0
    for f in glob.glob(folder + "/part-*"):
        data = gzip.open(f).read() if gz else open(f, "rb").read()
        total += len(data) - (len(data.split(b"\n", 1)[0]) + 1)
    return total


def _budget_rows(spark):
    # Made-up review rows on pages of two beers; beer B comes first in the frontier.
    rows = []
    for seq, beer, pages in ((2, "https://h/beer/profile/1/1/", 3), (1, "https://h/beer/profile/1/2/", 2)):
        for p in range(pages):
            url = f"{beer}?hideRatings=N&start={p * 25}"
            for i in range(p + 1):
                rows.append((beer, "/u.1/", decimal.Decimal("4.00"), None, "x" * (10 * (p + 1) + i),
                             p * 25 + i, "Today", url, seq))
    schema = ("beer_url string, user_url string, score decimal(7,2), rdev decimal(7,2), review string, "
              "review_order bigint, date_raw string, page_url string, seq bigint")
    df = spark.createDataFrame(rows, schema)
    return df.select(
        "beer_url", "user_url", "score", "rdev", F.lit(None).cast("timestamp_ntz").alias("date"), "review",
        F.lit(None).cast("timestamp_ntz").alias("scrap_time"), "review_order", "date_raw", "page_url", "seq",
    )


def test_size_budget_keeps_page_that_crosses(spark, monkeypatch):
    rows = _budget_rows(spark)
    wide = sorted(tuple(r) for r in X.page_sizes(rows).collect())
    # One page and one beer per block must give the same running totals.
    monkeypatch.setattr(X, "START_BLOCK", 25)
    monkeypatch.setattr(X, "SEQ_BLOCK", 1)
    assert sorted(tuple(r) for r in X.page_sizes(rows).collect()) == wide
    sizes = {r["page_url"]: r for r in X.page_sizes(rows).collect()}
    order = sorted(sizes, key=lambda u: (sizes[u]["seq"], int(u.rsplit("=", 1)[1])))
    running = 0
    for u in order:
        assert sizes[u]["bytes_before"] == running
        running += sizes[u]["bytes"]
    budget = sizes[order[2]]["bytes_before"]
    kept = {r["page_url"] for r in X.export_size_budget(rows, budget).collect()}
    assert kept == set(order[:3])
    assert {r["page_url"] for r in X.export_size_budget(rows, 0).collect()} == set(order)
    assert X.within_budget(rows, budget).count() == sum(sizes[u]["rows"] for u in order[:3])


def test_run_summary_counts_only_frontier_pairs(spark):
    frontier = spark.createDataFrame(
        [(1, "beers", "https://h//a/"), (2, "beers", "https://h/a/"), (3, "beers", "https://h/b/"),
         (4, "members", "https://h/m/")], "seq bigint, list_name string, url string")
    rejects = spark.createDataFrame(
        [("beers", "https://h/b/", "fetch", "no page"), ("reviews", "https://h/b/", "fetch", "no page")],
        "list_name string, url string, stage string, reason string")
    r = X.run_summary(frontier, rejects).first()
    assert (r["requested"], r["processed"], r["failed"]) == (3, 2, 1)
    assert abs(r["share_processed"] - 2 / 3) < 1e-12


def test_exports_cover_every_listed_url(spark, scratch):
    sf = data_dir("0.001")
    frontier = spark.read.parquet(f"{sf}/frontier.parquet")
    captures = spark.read.parquet(f"{sf}/captures.parquet")
    for list_name, fn, key in (("beers", X.export_beers, "beer_url"), ("breweries", X.export_breweries, "url"),
                               ("members", X.export_users, "user_url")):
        out = f"{scratch}/{list_name}"
        rows = fn(frontier, captures, out)
        listed = {r[0] for r in frontier.filter(F.col("list_name") == list_name)
                  .select(collapse_slashes(F.col("url"))).distinct().collect()}
        exported = [r[0] for r in rows.select(key).collect()]
        rejected = [r["url"] for r in spark.read.parquet(f"{out}/rejects").collect()]
        assert len(exported) == len(set(exported))
        assert set(exported).isdisjoint(rejected)
        assert set(exported) | set(rejected) == listed


TEXT = st.text(alphabet=st.sampled_from(list('ab ,"\n\r\t#\\\'é😀\u0096\u0001')), max_size=12)
