"""Physical plan checks: native execution where promised, filters at the scan."""

import pytest

from conftest import data_dir
from hopgrid import jobs

PYTHON_NODES = ("MapInPandas", "MapInArrow", "BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "PythonUDF")


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", [
    "evaluate_rankings", "average_precision", "map_at_cutoffs", "ndcg", "mean_ndcg", "mean_random_ndcg",
    "random_dcg", "ideal_ranks", "running_hits", "validate_rankings", "ranks_from_scores",
    "geocode_requests", "geocode_coordinates", "geocode_addresses", "url_availability",
])
def test_no_python_in_native_jobs(spark, name):
    plan = _plan(getattr(jobs, name)(spark, data_dir("0.01")))
    assert not any(node in plan for node in PYTHON_NODES), plan


def test_page_jobs_filter_at_the_scan(spark):
    plan = _plan(jobs.review_rows(spark, data_dir("0.01")))
    assert "PushedFilters: [IsNotNull(status), IsNotNull(kind), EqualTo(status,200), EqualTo(kind,review)]" in plan
    # One row per URL is kept on the map side before the shuffle.
    assert "WindowGroupLimit" in plan


@pytest.mark.parametrize("name", ["review_rows", "reviews_by_beer", "beer_catalog", "member_review_activity"])
def test_page_bodies_are_not_shuffled(spark, name):
    shuffles = getattr(jobs, name)(spark, data_dir("0.001"))._jdf.queryExecution().optimizedPlan().toString()
    assert "MapInArrow" in shuffles
    for line in shuffles.splitlines():
        assert not ("Window" in line and "html" in line), line
    plan = jobs.review_rows(spark, data_dir("0.001"))._jdf.queryExecution().executedPlan()
    text = plan.toString()
    assert text.index("Exchange") < text.index("MapInArrow")  # plans print from the last step to the first


@pytest.mark.parametrize("name, pages", [("user_profiles", 1), ("user_attribute_pivot", 1), ("style_score_summary", 5)])
def test_each_page_kind_is_parsed_once(spark, name, pages):
    # The style summary reads the index, listing headers, listing links, beers and reviews.
    assert _plan(getattr(jobs, name)(spark, data_dir("0.001"))).count("MapInArrow") == pages


def test_ranking_cutoff_reaches_the_scan(spark):
    # Average precision only needs ranks up to the cutoff: that filter runs at the
    # scan, before rows are de-duplicated and shuffled.
    plan = _plan(jobs.average_precision(spark, data_dir("0.01")))
    scans = [line for line in plan.splitlines() if "FileScan parquet" in line]
    assert any("DataFilters: [" in line and "<= 10)" in line.split("DataFilters: [", 1)[1] for line in scans)
