"""Page extraction jobs on small hand-written pages, and review date resolution.

All pages below are made up for the tests, shaped like the review site's
markup; line breaks between tags are removed because white space between
tags is a node and shifts sibling positions.
"""

import datetime as dt
import decimal

import pytest
from pyspark.sql import functions as F

from hopgrid import BASE_URL
from hopgrid.operators import entities as E, geocode

ANCHOR = dt.datetime(2014, 9, 10, 15, 30, 45)


def _page(html):
    return "<html><body>" + "".join(line.strip() for line in html.strip().splitlines()) + "</body></html>"


INDEX = _page("""
<table><tr><td><table><tr><td>Ales</td></tr><tr><td>
<b>Dark</b><br><a href="/beer/style/9/">Stout</a><br><a href="/beer/style/10/">Porter</a><br><br>
<b>Pale</b><br><a href="/beer/style/11/">Bitter</a><br><br>
</td></tr></table></td></tr></table>
""")

LISTING = _page("""
<div id="baContent"><table><tr><td><span><b>Stout (1 to 50 out of 101)</b></span></td></tr>
<tr><td><a href="/beer/profile/3/7/">Night Owl</a><a href="/beer/profile/3/">Hill Works</a></td></tr>
</table></div>
""")

BEER = _page("""
<div class="titleBar"><h1>Night Owl<span> - Hill Works</span></h1></div>
<div id="baContent"><table><tr><td><img src="/im/7.jpg"></td><td><table><tr><td>scores</td></tr><tr><td>
<b>Brewed by:</b><br><a href="/beer/profile/3/"><b>Hill Works</b></a><br>
<a href="/place/directory/US/VT/">Vermont</a>, <a href="/place/directory/US/">United States</a><br><br>
<b>Style | ABV</b><br><a href="/beer/style/9/"><b>Stout</b></a> | 7.50% <a href="/abv">ABV</a><br><br>
<b>Availability:</b> Winter<br><br><b>Notes:</b><br>Oak aged.<br><br>(Added by: taster on 03-16-2004)
</td></tr></table></td></tr></table><div></div><div></div><div></div><div></div>
<div><b>1</b><a href="?start=25">next</a><a href="?start=50">last</a></div>
<div>Ratings: 1,234 | Reviews: 56</div></div>
""")

REVIEWS = _page("""
<div id="rating_fullview_content_2"><span class="BAscore_norm">4.75</span>
<span class="rAvg_norm">/5</span> rDev <span>+4.2%</span><br><span class="muted">look: 4</span><br>
Dark and rich.<br>Long finish.<br>trailer one<br>trailer two
<div><span class="muted"><a class="username" href="/community/members/taster.42/">taster</a>
<a href="#">Yesterday at 09:45 PM</a></span></div></div>
<div id="rating_fullview_content_2"><span class="BAscore_norm">4</span>
<span class="rAvg_norm">/5</span> rDev 0%<br><br>
<div><span class="muted"><a class="username" href="/community/members/a.b.43/">a.b</a>
<a href="#">Mar 16, 2012</a></span></div></div>
""")

MEMBER = _page("""
<h1 itemprop="name" class="username">taster</h1>
<div class="secondaryContent pairsJustified"><dl><dt>Joined:</dt><dd>Mar 1, 2003</dd></dl></div>
<ul><li id="info" class="profileContent"><dl><dt>Birthday:</dt><dd>Mar 16, 1977 (Age: 37)</dd></dl>
<dl><dt>Location:</dt><dd><a href="#">Vermont</a></dd></dl><dl><dt>Occupation:</dt><dd>Cooper</dd></dl>
<dl><dt>Home page:</dt><dd>ignored</dd></dl><dl><dt>Club:</dt><dd>Hop Guild</dd></dl></li></ul>
""")

BREWERY = _page("""
<div class="titleBar"><h1>Hill Works</h1></div>
<div id="baContent"><table><tr><td><img src="/im/b3.jpg"></td><td><table><tr><td>1 Main St<br>
<a href="/place/list/?city=Stowe">Stowe</a>, <a href="/place/directory/US/VT/">Vermont</a>, 05672<br>
<a href="/place/directory/US/">United States</a><br>phone: 555-0100<br>
<a href="http://hill.example.org"><img alt="visit their website"></a>
</td></tr></table></td></tr></table></div>
""")

MAINTENANCE = _page("<div class='titleBar'><h1>Night Owl</h1></div><p>back soon</p>")


@pytest.fixture(scope="module")
def captures(spark):
    rows = [
        (BASE_URL + "/beer/style/", "index", INDEX),
        (BASE_URL + "/beer/style/9/?start=0", "listing", LISTING),
        (BASE_URL + "/beer/profile/3/7/", "beer", BEER),
        (BASE_URL + "/beer/profile/3/8/", "beer", MAINTENANCE),
        (BASE_URL + "/beer/profile/3/7/?hideRatings=N&start=25", "review", REVIEWS),
        (BASE_URL + "/community/members/taster.42/", "user", MEMBER),
        (BASE_URL + "/beer/profile/3", "brewery", BREWERY),
    ]
    df = spark.createDataFrame(rows, "url string, kind string, html string")
    return df.select("url", "kind", F.lit(1).alias("attempt"), F.lit(200).alias("status"),
                     F.lit(ANCHOR).cast("timestamp_ntz").alias("fetched_at"), "html")


def test_style_index_and_listing(captures):
    taxonomy = sorted(tuple(r) for r in E.style_taxonomy(captures).collect())
    assert taxonomy == sorted([
        (BASE_URL + "/beer/style/9/", "Stout", "Dark"),
        (BASE_URL + "/beer/style/10/", "Porter", "Dark"),
        (BASE_URL + "/beer/style/11/", "Bitter", "Pale"),
    ])
    assert [tuple(r) for r in E.style_declared_counts(captures).collect()] == [(BASE_URL + "/beer/style/9/", 101)]
    assert [r["beer_url"] for r in E.beer_links(captures).collect()] == [BASE_URL + "/beer/profile/3/7/"]


def test_beer_page(captures):
    (p,) = E.beer_profiles(captures).collect()
    assert p["beer_url"] == BASE_URL + "/beer/profile/3/7/"
    assert (p["name"], p["image_url"], p["brewery"], p["style"]) == ("Night Owl", "/im/7.jpg", "Hill Works", "Stout")
    assert p["brewery_location"] == "Vermont , United States"
    assert p["abv"] == decimal.Decimal("7.50")
    assert (p["availability"], p["notes"], p["added_by"], p["added_on"]) == ("Winter", "Oak aged.", "taster", "03-16-2004")
    offsets = {r["beer_url"]: r["last_offset"] for r in E.review_last_offsets(captures).collect()}
    assert offsets == {BASE_URL + "/beer/profile/3/7/": 50}
    counts = [tuple(r) for r in E.beer_rating_counts(captures).collect()]
    assert counts == [(BASE_URL + "/beer/profile/3/7/", 1234, 56)]
    rejects = {r["url"]: r["reason"] for r in E.beer_profiles_rejects(captures).collect()}
    assert list(rejects) == [BASE_URL + "/beer/profile/3/8/"]


def test_review_page(captures):
    rows = sorted(E.review_rows(captures).collect(), key=lambda r: r["review_order"])
    assert [r["review_order"] for r in rows] == [25, 26]
    assert [r["score"] for r in rows] == [decimal.Decimal("4.75"), decimal.Decimal("4.00")]
    assert [r["rdev"] for r in rows] == [decimal.Decimal("4.20"), decimal.Decimal("0.00")]
    assert [r["review"] for r in rows] == ["Dark and rich. Long finish.", None]
    ids = [r["user_id"] for r in sorted(E.user_keys(E.review_rows(captures)).collect(),
                                        key=lambda r: r["review_order"])]
    assert ids == [42, 43]
    dates = sorted((r["review_order"], r["date"]) for r in E.review_timestamps(E.review_rows(captures)).collect())
    assert dates == [(25, dt.datetime(2014, 9, 9, 21, 45)), (26, dt.datetime(2012, 3, 16))]


def test_member_and_brewery_pages(captures):
    (u,) = E.user_profiles(captures).collect()
    assert (u["user_id"], u["user_name"], u["join_date"], u["birth_year"]) == (42, "taster", "Mar 1, 2003", 1977)
    assert (u["location"], u["occupation"], u["gender"], u["content"], u["home_page"]) == (
        "Vermont", "Cooper", None, None, None)
    assert u["extra"] == {"Club:": "Hop Guild"}
    (b,) = E.brewery_profiles(captures).collect()
    assert (b["brewery_id"], b["name"], b["address"], b["city"]) == (3, "Hill Works", "1 Main St", "Stowe")
    assert (b["region"], b["postal_code"], b["country"]) == ("Vermont", "05672", "United States")
    assert (b["phone"], b["website"]) == ("555-0100", "http://hill.example.org")


DATES = [  # ANCHOR is a Wednesday
    ("Today at 9:05 AM", dt.datetime(2014, 9, 10, 9, 5)), ("Today at 12:00 AM", dt.datetime(2014, 9, 10)),
    ("Wednesday at 12:15 PM", dt.datetime(2014, 9, 10, 12, 15)), ("Thursday at 01:00 AM", dt.datetime(2014, 9, 4, 1, 0)),
    ("Yesterday at 7:30 PM", dt.datetime(2014, 9, 9, 19, 30)), ("Aug 31, 2014 at 02:03 PM", dt.datetime(2014, 9, 9, 14, 3)),
    ("30 minutes ago", dt.datetime(2014, 9, 10, 15, 0)), ("931 minutes ago", dt.datetime(2014, 9, 9, 23, 59)),
    ("Feb 29, 2012", dt.datetime(2012, 2, 29)), ("Feb 30, 2012", None),
    ("3 minutes and 20 seconds ago", None), ("-5 minutes ago", None), ("5 minutes", None), ("2 hours ago", None),
    ("Today", None), ("Today at noon", None), ("Friday at 25:00 PM", None), ("", None), (None, None),
]


def test_review_page_coverage(captures):
    from hopgrid.plans import catalog

    (row,) = catalog.review_page_coverage(captures).collect()
    # Pager offsets 0, 25 and 50 are planned; only start=25 was captured.
    assert tuple(row) == (BASE_URL + "/beer/profile/3/7/", 3, 1, 1, 2, False)


def test_pagination_edges(spark):
    declared = spark.createDataFrame([("s0", 0), ("s50", 50), ("s100", 100), ("s101", 101)],
                                     "style_url string, declared bigint")
    starts = {}
    for r in E.listing_page_frontier(declared).collect():
        starts.setdefault(r["style_url"], []).append(r["start"])
    assert {k: sorted(v) for k, v in starts.items()} == {"s50": [0], "s100": [0, 50], "s101": [0, 50, 100]}
    offsets = spark.createDataFrame([("b0", 0), ("b24", 24), ("b50", 50)], "beer_url string, last_offset bigint")
    pages = {}
    for r in E.review_page_frontier(offsets).collect():
        pages.setdefault(r["beer_url"], []).append(r["start"])
    assert {k: sorted(v) for k, v in pages.items()} == {"b0": [0], "b24": [0], "b50": [0, 25, 50]}


def test_frontier_reports_and_rejects(spark, captures):
    from hopgrid.plans import export as X

    beer = BASE_URL + "/beer/profile/3/"
    member = BASE_URL + "/community/members/"
    # Made-up work lists: a repeat with a double slash, a maintenance page and missing pages.
    frontier = spark.createDataFrame([
        (1, "beers", beer + "7/"), (2, "beers", BASE_URL + "//beer/profile/3/7/"), (3, "beers", beer + "8/"),
        (4, "beers", beer + "9/"), (5, "breweries", BASE_URL + "/beer/profile/3"),
        (6, "breweries", BASE_URL + "/beer/profile/4/"), (7, "members", member + "taster.42/"),
        (8, "members", member + "a.b.43/"),
    ], "seq bigint, list_name string, url string")

    from hopgrid.sources.captures import page_scan
    scan = {(r["list_name"], r["url"]): r["html"] is not None for r in page_scan(frontier, captures).collect()}
    assert scan == {("beers", beer + "7/"): True, ("beers", beer + "8/"): True, ("beers", beer + "9/"): False,
                    ("breweries", BASE_URL + "/beer/profile/3"): True,
                    ("breweries", BASE_URL + "/beer/profile/4/"): False,
                    ("members", member + "taster.42/"): True, ("members", member + "a.b.43/"): False}

    report = {r["list_name"]: tuple(r)[1:] for r in X.crawl_run_report(frontier, captures).collect()}
    assert report == {"beers": (3, 2, 1, 2, 1 / 3), "breweries": (2, 1, 1, 1, 0.5), "members": (2, 1, 1, 1, 0.5)}

    table = X.reject_table(frontier, captures, X.fresh_run_dir(spark, "rejects"))
    rejects = {(r["list_name"], r["url"]): r["stage"] for r in table.collect()}
    pages = beer + "7/?hideRatings=N&start="
    assert rejects == {
        ("beers", beer + "8/"): "parse", ("beers", beer + "9/"): "fetch",
        ("breweries", BASE_URL + "/beer/profile/4/"): "fetch", ("members", member + "a.b.43/"): "fetch",
        ("reviews", beer + "8/"): "parse", ("reviews", beer + "9/"): "fetch",
        ("reviews", pages + "0"): "fetch", ("reviews", pages + "50"): "fetch",
    }
    summary = X.run_summary(frontier, X.list_rejects(frontier, captures)).first()
    assert (summary["requested"], summary["processed"], summary["failed"]) == (7, 3, 4)


def test_brewery_coordinates_without_response(spark, captures):
    responses = spark.createDataFrame([], "request_url string, way string, mapbox_type string, "
                                          "response string, fetched_at timestamp_ntz")
    (row,) = geocode.brewery_coordinates(E.brewery_profiles(captures), responses).collect()
    assert row["address_text"] == "1 Main St Stowe Vermont 05672 United States"
    assert row["request_url"] == ("https://maps.googleapis.com/maps/api/geocode/json?address="
                                  "1+Main+St+Stowe+Vermont+05672+United+States")
    assert (row["lat"], row["lon"], row["error"]) == (None, None, "no response")


def test_catalog_writes_unfetched_listing_pages_to_rejects(spark, captures, scratch):
    from hopgrid.plans import catalog

    rows = catalog.build_beer_catalog(captures, f"{scratch}/rejects").collect()
    assert [r["beer_url"] for r in rows] == [BASE_URL + "/beer/profile/3/7/"]
    rejects = sorted(r["url"] for r in spark.read.parquet(f"{scratch}/rejects").collect())
    style9 = BASE_URL + "/beer/style/9/?start="
    assert rejects == [style9 + "100", style9 + "50"]


def test_member_attributes_need_no_heading(spark):
    html = '<li id="info" class="profileContent"><dl><dt>Gender:</dt><dd>Female</dd></dl></li>'  # made up
    log = spark.createDataFrame([("u/a.1/", "user", 1, 200, html)], "url string, kind string, attempt int, status int, html string")
    log = log.withColumn("fetched_at", F.lit("2014-09-01 10:00:00").cast("timestamp_ntz"))
    assert [r["gender"] for r in E.user_attribute_pivot(log).collect()] == ["Female"]


def test_start_offset_of_odd_urls(spark):
    urls = {"h/?hideRatings=N&start=25": 25, "h/?a=b c|d&start=50": 50, "h/": 0, "h/?restart=5": 0, "h/?start=x": None, "h/?start=75#start=1": 75}
    found = spark.createDataFrame([(u,) for u in urls], "url string").select("url", E.start_offset(F.col("url"))).collect()
    assert dict(map(tuple, found)) == urls


def test_text_after_a_geocoder_response_is_unreadable(spark):
    good = '{"results":[{"geometry":{"location":{"lat":1.5,"lng":2.5}}}]}'  # made up
    after = [" and more", "{}", "] junk", "} junk", ", {}", ', "a": 1']
    rows = spark.createDataFrame([(good,), *((good + more,) for more in after)], "response string")
    found = rows.select(geocode.read_coordinates(F.col("response"), F.lit("google"), F.lit(None).cast("string")).alias("c")).select("c.*").collect()
    assert [(r["lat"], r["error"]) for r in found] == [(1.5, None)] + [(None, "unreadable response")] * len(after)


def test_coordinates_must_be_finite_numbers(spark):
    shape = '{"results":[{"geometry":{"location":{"lat":%s,"lng":2.5}}}]}'  # made up
    rows = spark.createDataFrame([(shape % value,) for value in ('"NaN"', '"Infinity"', "null", "1e999")], "response string")
    found = rows.select(geocode.read_coordinates(F.col("response"), F.lit("google"), F.lit(None).cast("string")).alias("c")).select("c.*").collect()
    assert [tuple(r) for r in found] == [(None, None, "no result")] * 4
