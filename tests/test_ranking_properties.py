"""Properties of the ranking metrics over generated grade lists."""

import itertools
import math

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from hopgrid.operators import ranking

GRADES = st.lists(st.integers(min_value=0, max_value=3), min_size=1, max_size=6)
LISTS = st.dictionaries(st.integers(min_value=1, max_value=50), GRADES, min_size=1, max_size=5)
SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


def _table(spark, lists, order=None):
    rows = []
    for member, rels in lists.items():
        for pos, rel in enumerate(rels, start=1):
            rows.append((member, member * 100 + pos, 1.0 / pos, pos, pos, rel, int(rel >= 2)))
    df = spark.createDataFrame(rows, "memberid bigint, item_id bigint, score double, mra int, ora int, "
                                     "rel int, has_bought int")
    return df if order is None else df.repartition(order)


def _dcg(rels):
    return sum((2 ** r - 1) / math.log2(i + 2) for i, r in enumerate(rels))


@SETTINGS
@given(lists=LISTS)
def test_ndcg_bounds_and_ideal_order(spark, lists):
    got = {r["memberid"]: r for r in ranking.ndcg(_table(spark, lists)).collect()}
    ideal = {m: sorted(v, reverse=True) for m, v in lists.items()}
    got_ideal = {r["memberid"]: r for r in ranking.ndcg(_table(spark, ideal)).collect()}
    for m, rels in lists.items():
        if max(rels) == 0:
            assert got[m]["ndcg"] is None
            continue
        assert -1e-12 <= got[m]["ndcg"] <= 1 + 1e-12
        assert abs(got_ideal[m]["ndcg"] - 1.0) < 1e-12
        assert abs(got[m]["dcg"] - _dcg(rels)) < 1e-9


@SETTINGS
@given(lists=LISTS)
def test_random_dcg_is_mean_over_permutations(spark, lists):
    got = {r["memberid"]: r["random_dcg"] for r in ranking.random_dcg(_table(spark, lists)).collect()}
    for m, rels in lists.items():
        perms = list(itertools.permutations(rels))
        assert abs(got[m] - sum(_dcg(p) for p in perms) / len(perms)) < 1e-9


@SETTINGS
@given(lists=LISTS)
def test_results_do_not_depend_on_partitioning(spark, lists):
    def rows(df):
        return sorted(tuple(round(v, 9) if isinstance(v, float) else v for v in r)
                      for r in ranking.ranking_metrics_per_member(df).collect())

    assert rows(_table(spark, lists, 1)) == rows(_table(spark, lists, 7))
