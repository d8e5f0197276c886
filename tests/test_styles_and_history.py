"""Telling words, best-seller comparison and profile versions against plain versions; all rows are made up."""

import datetime as dt
import math
import random
import statistics
from collections import Counter

import pytest
from pyspark.sql import functions as F

from hopgrid.operators import bestsellers, vocabulary
from hopgrid.session import dealt


def words(text):
    """Runs of letters in lower case, without a regular expression."""
    return set("".join(c if c.isalpha() else " " for c in text).lower().split())


def test_words_of_styles(spark):
    chosen = random.Random(6)
    common = ["crisp", "Crisp", "CRÈME", "creme", "malt", "a", "naïve", "bière"]
    catalog = [("b1", "s1", "Stout"), ("b1", "s2", "Porter"), ("b2", "s1", "Stout"), ("b2", "s1", "Stout"), ("b3", "s3", "Ale"), ("b4", "s4", "None")]
    reviews = [(beer, chosen.choice(["!", ", ", " 7x "]).join(chosen.choices([*common, f"only{beer[1]}", beer], k=4)))
               for beer in ("b1", "b2", "b3", "unlisted") for _ in range(25)]
    reviews += [("b1", None), ("b3", ""), ("b3", "...")]
    found = vocabulary.style_vocabulary(spark.createDataFrame(catalog, "beer_url string, style_url string, style string"),
                                        spark.createDataFrame(reviews, "beer_url string, review string"), n=4).collect()
    kept = [(beer, words(text)) for beer, text in reviews if text is not None and beer != "unlisted"]
    everywhere = Counter(word for _, held in kept for word in held)
    expected = []
    for url, style in {(url, style) for _, url, style in catalog}:
        own = [held for beer, held in kept if (beer, url, style) in catalog]
        ranked = []
        for word, n in Counter(word for held in own for word in held).items():
            p, q = n / len(own), everywhere[word] / len(kept)
            ranked.append((-round(p * math.log(p / q), 9), word, n))
        expected += [(url, style, rank, word, n, -s) for rank, (s, word, n) in enumerate(sorted(r for r in ranked if r[0] < 0)[:4], 1)]
    assert sorted(map(tuple, found)) == sorted(expected) and {row[0] for row in expected} == {"s1", "s2", "s3"}


def test_recommended_order_against_sales(spark):
    chosen = random.Random(9)
    rows = []
    for member in range(30):
        items = chosen.sample(range(9000, 9040 + 8000 * (member == 7)), 3000 if member == 7 else 1 + member % 12)
        rows += [(member, item, 1.0, rank, rank, chosen.choice([None, 0, 1, 2, 3]) if member % 6 else 0, chosen.choice([None, 0, 1]))
                 for rank, item in enumerate(items, 3)]
    table = spark.createDataFrame(rows + rows[:40], "memberid long, item_id long, score double, mra int, ora int, rel int, has_bought int")
    sold = Counter(item for _, item, _, _, _, _, bought in rows if bought)
    differences, values = [], []
    for member in range(30):
        own = [(item, rank, rel or 0, bought or 0) for m, item, _, rank, _, rel, bought in rows if m == member]
        dcg = lambda items: sum((2**rel - 1) / math.log2(k + 1) for k, (_, _, rel, _) in enumerate(items, 1))
        ideal = dcg(sorted(own, key=lambda r: -r[2]))
        if ideal:
            pair = dcg(sorted(own, key=lambda r: r[1])) / ideal, dcg(sorted(own, key=lambda r: (r[3] - sold[r[0]], r[0]))) / ideal
            values.append(pair)
            differences.append(pair[0] - pair[1])
    (row,) = bestsellers.compare_with_bestsellers(table).collect()
    assert (row["scored"], row["better"]) == (len(values), sum(d > 1e-9 for d in differences))
    assert row["ndcg"] == pytest.approx(statistics.mean(v for v, _ in values))
    assert row["bestseller_ndcg"] == pytest.approx(statistics.mean(v for _, v in values))
    assert row["std_error"] == pytest.approx(statistics.stdev(differences) / math.sqrt(len(values)))
    assert tuple(bestsellers.compare_with_bestsellers(table.where("rel = 0")).first()) == (0, None, None, None, 0)
    (one,) = bestsellers.compare_with_bestsellers(table.where("memberid = 8")).collect()
    assert one["scored"] == 1 and one["std_error"] is None


PAGE = ('<html><body><div class="titleBar"><h1>{}</h1></div><div id="baContent"><table><tr>'
        '<td><img src="/im/7.jpg"></td></tr></table></div></body></html>')


def test_work_is_dealt_by_rows_not_by_bytes(spark):
    rows = spark.range(0, 5000, 1, 3).select((F.col("id") % 700).alias("beer"), "id")
    by_task = dealt(rows, 100, "beer").groupBy(F.spark_partition_id().alias("task")).agg(F.count("*").alias("n")).collect()
    assert sum(r["n"] for r in by_task) == 5000 and len(by_task) > 40 and max(r["n"] for r in by_task) < 500


def test_words_are_counted_in_tasks_of_few_reviews(spark, monkeypatch):
    catalog = spark.createDataFrame([(f"b{n}", f"s{n % 3}", f"Style {n % 3}") for n in range(30)], "beer_url string, style_url string, style string")
    reviews = spark.createDataFrame([(f"b{n % 30}", f"made up {'hops' if n % 3 else 'malt'} word{n % 7}") for n in range(600)], "beer_url string, review string")
    whole = sorted(map(tuple, vocabulary.style_vocabulary(catalog, reviews).collect()))
    monkeypatch.setattr(vocabulary, "TASK_REVIEWS", 40)
    assert sorted(map(tuple, vocabulary.style_vocabulary(catalog, reviews).collect())) == whole and whole
