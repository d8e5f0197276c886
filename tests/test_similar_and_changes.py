"""Similar beers, matched addresses, archived ratings and exported changes against plain versions; all rows are made up."""

import datetime as dt
import math
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from hopgrid.operators import addressmatch, similar
from hopgrid.plans import archive, changes


def test_similar_beers(spark, monkeypatch):
    monkeypatch.setattr(similar, "BLOCK", 4)
    chosen = random.Random(3)
    rows = [(f"b{beer}", member, float(chosen.choice([1, 2.5, 4, 5])))
            for member in range(25) for beer in chosen.sample(range(14), 13 if member == 7 else 1 + member % 9)]
    rows += [*rows[:9], ("b1", 3, 4.5), ("b1", None, 4.0), ("b2", 5, None), ("flat", 30, 3.0), ("flat", 31, 3.0), ("flat", 32, 3.0)]
    found = similar.similar_beers(spark.createDataFrame(rows, "beer_url string, user_id long, score double"), n=3, least_common=2).collect()

    scores = defaultdict(list)
    for beer, member, score in rows:
        if member is not None and score is not None:
            scores[member, beer].append(score)
    means = {key: sum(held) / len(held) for key, held in scores.items()}
    off = defaultdict(dict)
    for member, beer in means:
        own = [mean for (m, _), mean in means.items() if m == member]
        off[beer][member] = means[member, beer] - sum(own) / len(own)
    size = {beer: sum(d * d for d in held.values()) for beer, held in off.items()}
    expected = set()
    for beer in off:
        alike = []
        for other in set(off) - {beer}:
            both = off[beer].keys() & off[other].keys()
            product = sum(off[beer][m] * off[other][m] for m in both)
            if len(both) >= 2 and product > 1e-6:
                alike.append((-round(product / math.sqrt(size[beer] * size[other]), 6), other, len(both)))
        expected |= {(beer, rank, other, -s, n) for rank, (s, other, n) in enumerate(sorted(alike)[:3], 1)}
    assert {tuple(r) for r in found} == expected and len(found) == len(expected) > 20


def test_the_busiest_members_pairs_are_not_listed(spark, monkeypatch):
    listed, pairs = [], similar._pairs
    monkeypatch.setattr(similar, "_pairs", lambda deviations: listed.append(pairs(deviations)) or listed[-1])
    # Members 1 and 2 rated all of 120 beers, members 3 to 42 three neighbours each; odd beers are liked, even ones are not.
    rows = [(f"b{beer}", member, 5.0 if beer % 2 else 1.0) for member in (1, 2) for beer in range(120)]
    rows += [(f"b{3 * member - 9 + k}", member, 5.0 if (3 * member - 9 + k) % 2 else 1.0) for member in range(3, 43) for k in range(3)]
    found = similar.similar_beers(spark.createDataFrame(rows, "beer_url string, user_id long, score double"), least_common=3).collect()
    # Of three neighbours the outer ones are alike, by the two busy members and the one who rated just these.
    assert {(r["beer_url"], r["similar_url"], r["common_raters"]) for r in found} == {
        (f"b{a}", f"b{b}", 3) for first in range(0, 120, 3) for a, b in ((first, first + 2), (first + 2, first))}
    assert listed[0].count() == 40 * 3


def words(text):
    return set("".join(c if c.isalpha() or c.isdecimal() else " " for c in text or "").lower().split())


@pytest.mark.parametrize("least", [0.1, 0.5, 1.0])
def test_addresses_find_their_brewery(spark, least):
    chosen = random.Random(5)
    vocabulary = ["Main", "main", "Street", "street,", "12", "7", "Köln", "Koln", "Zürich", "(rear)", "Bräu-Haus", "٣", "…", "Rd."]
    text = lambda: " ".join(chosen.choices(vocabulary, k=chosen.randint(1, 6)))
    addresses = [(n, chosen.choice([None, "", "--"]) if n % 10 == 0 else text()) for n in range(80)] + [(n, "12 Main Street") for n in range(80, 120)]
    breweries = [(f"u{n}", n, chosen.choice([None, text()]), chosen.choice([None, "Köln", "Main"])) for n in range(40)]
    table = spark.createDataFrame(breweries, "url string, brewery_id long, address string, city string").select(
        "*", *(F.lit(None).cast("string").alias(c) for c in ("region", "postal_code", "country")))
    found = addressmatch.match_brewery_addresses(spark.createDataFrame(addresses, "address_id long, address string"), table, least).collect()
    expected = []
    for number, address in addresses:
        ranked = []
        for url, brewery, street, city in breweries:
            known = words(f"{street or ''} {city or ''}")
            if known and words(address) and (value := len(known & words(address)) / len(known | words(address))) >= least:
                ranked.append((-value, url, brewery))
        best = min(ranked, default=None)
        expected.append((number, best[1], best[2], -best[0]) if best else (number, None, None, None))
    assert sorted(map(tuple, found)) == expected
    assert any(row[1] for row in expected) and any(row[1] is None for row in expected)


SCHEMA = "url string, kind string, attempt int, status int, fetched_at timestamp_ntz, html string"
DAY = lambda n: dt.datetime(2014, 9, n)


def review(member, score, text="fine", date="Sep 01, 2014"):
    return (f'<div id="rating_fullview_content_2"><span class="BAscore_norm">{score}</span><span class="rAvg_norm">/5</span>'
            f'rDev +2%<br><br>{text}<br>a<br>b<span class="muted"><a class="username" href="/community/members/m.{member}/">m</a>'
            f'<a href="/x">{date}</a></span></div>')


def test_ratings_that_move_between_pages(spark):
    first, second = ("https://h/beer/profile/3/7/?hideRatings=N&start=" + n for n in ("0", "25"))
    log = [
        (first, "review", 1, 200, DAY(1), review(1, 3) + review(2, 4)),
        (first, "review", 1, 200, DAY(3), review(5, 2) + review(1, 3.5, "better")),
        (second, "review", 1, 200, DAY(3), review(1, 1, "lower on the list") + review(6, 1)),
        (first.replace("h/", "h//"), "review", 1, 200, DAY(4), "<div id='rating_fullview_content_2'></div>"),
        (first, "review", 1, 404, DAY(5), review(2, 1)),
        (second, "review", 2, 200, DAY(6), review("x", 1) + review(6, 5)),
    ]
    random.Random(2).shuffle(log)
    found = archive.review_archive(spark.createDataFrame([*log, *log[:3]], SCHEMA)).collect()
    assert {r["beer_url"] for r in found} == {"https://h/beer/profile/3/7/"}
    assert sorted((r["user_id"], float(r["score"]), r["review"], r["first_seen"].day, r["last_seen"].day) for r in found) == [
        (1, 3.5, "better", 1, 3), (2, 4.0, "fine", 1, 1), (5, 2.0, "fine", 3, 3), (6, 5.0, "fine", 3, 6)]
    assert {r["date"] for r in found} == {DAY(1)}


def test_ratings_of_one_time_and_of_captures_without_a_time(spark):
    page = "https://h/beer/profile/3/7/?hideRatings=N&start=0"
    log = [
        (page, "review", 1, 200, DAY(2), review(1, 3)), (page.replace("h/", "h//", 1), "review", 1, 200, DAY(2), review(1, 4)),
        (page, "review", 1, 200, None, review(1, 5) + review(2, 5)), (page, "review", 2, 200, DAY(1), review(3, 1, "") + review(1, 2)),
    ]
    found = archive.review_archive(spark.createDataFrame([*log, *log], SCHEMA)).collect()
    assert sorted((r["user_id"], r["score"] and float(r["score"]), r["review"], r["first_seen"], r["last_seen"]) for r in found) == [
        (1, 4.0, "fine", DAY(1), DAY(2)), (2, None, None, None, None), (3, 1.0, None, DAY(1), DAY(1))]


def test_archived_ratings_are_shuffled_once(spark):
    plan = archive.review_archive(spark.createDataFrame([], SCHEMA))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1


def profile(name, image="/im/7.jpg"):
    return (f'<div class="titleBar"><h1>{name}</h1></div><div id="baContent"><table><tr><td><img src="{image}"></td></tr></table></div>')


def member(name, *pairs):
    held = "".join(f"<dl><dt>{label}</dt><dd>{value}</dd></dl>" for label, value in pairs)
    return (f'<h1 itemprop="name" class="username">{name}</h1><div class="secondaryContent pairsJustified"><dl><dt>Joined:</dt><dd>2010</dd></dl></div>'
            f'<li class="profileContent" id="info">{held}</li>')


def test_changes_since_a_time(spark, scratch):
    beer, brewery, user = "https://h/beer/profile/3/{}/", "https://h/beer/profile/{}/", "https://h/community/members/m.{}/"
    log = [
        (beer.format(1), "beer", 1, 200, DAY(1), profile("Same")), (beer.format(1), "beer", 1, 200, DAY(9), profile("Same")),
        (beer.format(2), "beer", 1, 200, DAY(5), profile("Old")), (beer.format(2), "beer", 1, 200, DAY(6), profile("New", "/im/8.jpg")),
        (beer.format(3), "beer", 1, 200, DAY(1), profile("Closed")), (beer.format(3), "beer", 1, 404, DAY(7), None),
        (beer.format(4), "beer", 1, 200, DAY(1), profile("Kept")), (beer.format(4), "beer", 1, 500, DAY(7), None),
        (beer.format(4), "beer", 1, 200, DAY(8), "<p>unreadable</p>"),
        (beer.format(5), "beer", 1, 404, DAY(1), None), (beer.format(5), "beer", 1, 200, DAY(7), profile("Back")),
        (brewery.format(3), "brewery", 1, 200, DAY(8), profile("Brewery")),
        (user.format(1), "user", 1, 200, DAY(1), member("m", ("Mood:", "good"), ("Team:", "red"), ("Gender:", "Male"))),
        (user.format(1), "user", 1, 200, DAY(8), member("m", ("Team:", "red"), ("Mood:", "good"), ("Gender:", "Male"))),
        (user.format(2), "user", 1, 200, DAY(1), member("m", ("Mood:", "good"))), (user.format(2), "user", 1, 200, DAY(8), member("m", ("Mood:", "bad"))),
    ]
    random.Random(4).shuffle(log)
    captures = spark.createDataFrame([*log, *log[:6]], SCHEMA)
    found = changes.export_changes(captures, scratch, DAY(5)).collect()
    assert sorted((r["kind"], r["url"], r["change"], r["changed_fields"]) for r in found) == sorted([
        ("beer", beer.format(2), "changed", ["name", "image_url"]), ("beer", beer.format(3), "gone", []), ("beer", beer.format(5), "new", []),
        ("brewery", brewery.format(3), "new", []), ("user", user.format(2), "changed", ["extra"])])
    assert {r["name"] for r in changes.read_export(spark, scratch, "beer").collect()} == {"New", "Back"}
    assert changes.read_export(spark, scratch, "user").first()["extra"] == {"Mood:": "bad"}

    with pytest.raises(Exception):  # a run that can't read its captures leaves the export before as it was
        changes.export_changes(captures.withColumn("url", F.raise_error(F.lit("lost"))), scratch, DAY(5)).collect()
    assert changes.read_export(spark, scratch, "changes").count() == 5
    assert changes.export_changes(captures, scratch, DAY(5), DAY(6)).count() == 1
    assert changes.export_changes(captures.limit(0), scratch, DAY(5)).count() == 0
