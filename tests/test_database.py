"""The linked database and the manifests that make it visible; pages are the hand-written ones of the extraction tests."""

import pytest
from pyspark.sql import functions as F

from hopgrid import BASE_URL
from hopgrid.operators import entities as E
from hopgrid.plans import catalog, database
from hopgrid.sources import files
from test_extraction import captures


def report(df):
    return {r["table_name"]: (r["rows"], r["orphans"]) for r in df.collect()}


def test_rows_and_broken_links(spark, captures, scratch):
    found = report(database.harvest_database(captures, f"{scratch}/db"))
    # One of the two reviews is by a member whose page was never captured.
    assert found == {"styles": (3, 0), "catalog": (1, 0), "beers": (1, 0), "breweries": (1, 0), "members": (1, 0), "reviews": (2, 1)}
    rejects = database.read_table(spark, f"{scratch}/db", "rejects").collect()
    assert [(r["table_name"], r["url"]) for r in rejects] == [("beers", BASE_URL + "/beer/profile/3/8/")]
    reviews = database.read_table(spark, f"{scratch}/db", "reviews").collect()
    assert sorted((r["user_id"], str(r["date"])) for r in reviews) == [(42, "2014-09-09 21:45:00"), (43, "2012-03-16 00:00:00")]


def test_one_pass_over_the_log_gives_the_tables_of_each_job(spark, captures, scratch):
    """With repeated rows, pages that changed later, pages without a body and a failed fetch."""
    later = captures.withColumns({"fetched_at": F.expr("fetched_at + interval 1 day"), "html": F.lit("<p>moved</p>")})
    bodiless = captures.withColumns({"url": F.regexp_replace("url", "/3", "/4"), "html": F.lit(None).cast("string")})
    log = captures.unionByName(captures).unionByName(later).unionByName(bodiless).unionByName(bodiless.withColumn("status", F.lit(404)))
    read = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            read.add(batch.num_rows)
            yield batch

    database.harvest_database(log.mapInArrow(counted, log.schema), f"{scratch}/db")
    assert read.value == log.count()
    rows = lambda table: sorted(map(str, table.collect()))
    expected = {"styles": E.style_taxonomy(log), "catalog": catalog.beer_catalog(log).distinct(), "beers": E.beer_profiles(log),
                "breweries": E.brewery_profiles(log), "members": E.user_profiles(log), "reviews": catalog.reviews_by_beer(log)}
    for name, table in expected.items():
        assert rows(database.read_table(spark, f"{scratch}/db", name).select(table.columns)) == rows(table) != [], name
    rejects = database.read_table(spark, f"{scratch}/db", "rejects")
    assert {(r["table_name"], r["reason"]) for r in rejects.where("url like '%/4%'").collect()} == {
        ("beers", "no page body"), ("breweries", "no page body")}


def test_missing_targets_break_links(spark, captures, scratch):
    without = captures.where("kind not in ('brewery', 'beer')")
    found = report(database.harvest_database(without, f"{scratch}/db"))
    assert found["catalog"] == (1, 1) and found["beers"] == found["breweries"] == found["reviews"] == (0, 0)
    assert set(report(database.harvest_database(captures.limit(0), f"{scratch}/none")).values()) == {(0, 0)}


def test_failed_strict_run_leaves_the_folder_as_it_was(spark, captures, scratch):
    """The style declares 101 beers; its captured pages link one."""
    folder = f"{scratch}/db"
    with pytest.raises(FileNotFoundError):
        database.read_table(spark, folder, "beers")
    database.harvest_database(captures.where("kind <> 'user'"), folder)
    before = sorted(files.child_names(spark, folder))
    with pytest.raises(database.CountMismatch, match="declares 101, links 1"):
        database.harvest_database(captures, folder, strict=True)
    assert sorted(files.child_names(spark, folder)) == before
    assert database.read_table(spark, folder, "members").count() == 0
    database.harvest_database(captures, folder)
    assert database.read_table(spark, folder, "members").count() == 1
