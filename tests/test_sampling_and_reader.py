"""Approximate ranking evaluation and the generic page reader."""

import math

from pyspark.sql import functions as F

from conftest import data_dir
from hopgrid.operators import ranking, sampling
from hopgrid.operators.extract import PAGES_AT_ONCE, extract_records


def test_sample_size_follows_hoeffding():
    m = sampling.sample_size(0.01, 0.01)
    assert m == math.ceil(math.log(200) / 0.0002)
    assert 2 * math.exp(-2 * m * 0.01 ** 2) <= 0.01


def test_small_tables_are_scored_exactly(spark):
    rankings = spark.read.parquet(f"{data_dir('0.01')}/rankings.parquet")
    exact = ranking.evaluate_rankings(rankings).first()
    approx = sampling.approx_mean_ndcg(rankings).first()
    assert approx["members"] == exact["members"]
    assert abs(approx["map_at_10"] - exact["map_at_10"]) < 1e-12
    assert abs(approx["ndcg"] - exact["ndcg"]) < 1e-12


def test_sampled_estimate_within_its_bound(spark):
    # Many made-up members so that a loose bound (eps = 0.15) forces sampling.
    members = 4000
    rows = spark.range(members * 8).select(
        (F.col("id") % members).alias("memberid"),
        (F.col("id") / members).cast("long").alias("item_id"),
        F.lit(0.5).alias("score"),
        ((F.col("id") / members).cast("int") + 1).alias("mra"),
        ((F.col("id") / members).cast("int") + 1).alias("ora"),
        (F.abs(F.xxhash64("id")) % 4).cast("int").alias("rel"),
        (F.abs(F.xxhash64("id", F.lit(1))) % 2).cast("int").alias("has_bought"),
    )
    eps = 0.15
    assert sampling.sampling_rate(members, members, eps, 0.01) < 1.0
    exact = ranking.evaluate_rankings(rows).first()
    approx = sampling.approx_mean_ndcg(rows, eps=eps).first()
    assert approx["members"] == members
    assert abs(approx["map_at_10"] - exact["map_at_10"]) <= eps
    assert abs(approx["ndcg"] - exact["ndcg"]) <= eps
    assert 0.0 <= approx["ndcg"] <= 1.0


def test_extract_records_one_many_none_and_errors(spark):
    # Defined here so that it is shipped to the workers by value.
    def _reader(html):
        # Made-up page protocol for the test: "one:x", "many:a,b", "none", anything else raises.
        kind, _, rest = html.partition(":")
        if kind == "one":
            return {"value": rest}
        if kind == "many":
            return [{"value": v} for v in rest.split(",")]
        if kind == "none":
            return []
        raise ValueError("unreadable page")

    pages = spark.createDataFrame(
        [("u1", "one:x"), ("u2", "many:a,b,c"), ("u3", "none"), ("u4", "boom"), ("u5", None)],
        "url string, html string",
    )
    out = extract_records(pages, _reader, "value string").collect()
    got = sorted((r["url"], r["pos"], r["error"] is not None, r["value"]) for r in out)
    assert got == [
        ("u1", 0, False, "x"),
        ("u2", 0, False, "a"), ("u2", 1, False, "b"), ("u2", 2, False, "c"),
        ("u3", None, False, None),
        ("u4", None, True, None),
        ("u5", None, True, None),
    ]
    brute = []
    for url, html in [("u1", "one:x"), ("u2", "many:a,b,c")]:
        res = _reader(html)
        for pos, rec in enumerate([res] if isinstance(res, dict) else res):
            brute.append((url, pos, False, rec["value"]))
    assert [g for g in got if g[1] is not None] == sorted(brute)


def test_page_reader_from_sql(spark):
    from hopgrid.operators.extract import register_page_reader

    def split_reader(html):
        # Made-up page protocol: comma-separated values, "boom" raises.
        if html == "boom":
            raise ValueError("unreadable page")
        return [{"value": v} for v in html.split(",") if v]

    register_page_reader(spark, "split_reader", split_reader, "value string")
    spark.createDataFrame([("u1", "a,b"), ("u2", ""), ("u3", "boom")], "url string, html string") \
        .createOrReplaceTempView("made_up_pages")
    rows = spark.sql(
        "SELECT p.url, r.pos, r.error IS NOT NULL AS failed, r.value "
        "FROM made_up_pages p, LATERAL split_reader(p.html) r").collect()
    assert sorted((r["url"], r["pos"] if r["pos"] is not None else -1, r["failed"], r["value"]) for r in rows) == [
        ("u1", 0, False, "a"), ("u1", 1, False, "b"), ("u2", -1, False, None), ("u3", -1, True, None)]


def test_a_reader_task_holds_the_records_of_few_pages(spark):
    class Record(dict):
        alive = 0

        def __init__(self):
            Record.alive += 1
            super().__init__(held=Record.alive)

        def __del__(self):
            Record.alive -= 1

    pages = spark.range(0, 2000, 1, 1).select(F.col("id").cast("string").alias("url"), F.lit("<p>made up</p>").alias("html"))
    records = extract_records(pages, lambda html: Record(), "held bigint")
    pages_read, held = records.agg(F.count("held"), F.max("held")).first()
    assert pages_read == 2000 and held <= 2 * PAGES_AT_ONCE
