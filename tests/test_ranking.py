import itertools
import math

import pytest
from pyspark.sql import Row

from hopgrid.operators import ranking

# Grade lists in predicted order, with DCG, IDCG, NDCG, random DCG,
# linear-rule NDCG and linear-rule random NDCG worked out by hand.
GOLDEN = {
    1: ([2, 1, 0], 3.630930, 3.630930, 1.0, 2.841240, 1.0, 1.079937),
    2: ([0, 1, 2], 2.130930, 3.630930, 0.586883, 2.841240, 0.809953, 1.079937),
    3: ([1, 2], 2.892789, 3.630930, 0.796708, 3.261860, 1.099531, 1.239812),
    4: ([2], 3.0, 3.0, 1.0, 3.0, 1.0, 1.5),
    5: ([1, 0, 1, 0, 0], 1.5, 1.630930, 0.919721, 1.179384, 0.919721, 0.723136),
    6: ([0, 0, 0], 0.0, 0.0, None, 0.0, None, None),
    7: ([3, 2, 3, 0, 1, 2], 13.848264, 14.595391, 0.948811, 11.566332, 0.929486, 1.091638),
}


def _table(spark, lists, bought=None):
    rows = []
    for member, rels in lists.items():
        for pos, rel in enumerate(rels, start=1):
            hb = bought[member][pos - 1] if bought else int(rel >= 2)
            rows.append(Row(memberid=member, item_id=member * 100 + pos, score=1.0 / pos,
                            mra=pos, ora=pos, rel=rel, has_bought=hb))
    return spark.createDataFrame(rows, "memberid bigint, item_id bigint, score double, mra int, "
                                       "ora int, rel int, has_bought int")


def _close(a, b):
    if b is None:
        return a is None
    return a is not None and abs(a - b) < 1e-6


@pytest.fixture(scope="module")
def golden(spark):
    return _table(spark, {m: v[0] for m, v in GOLDEN.items()})


def test_dcg_idcg_random(golden):
    got = {r.memberid: r for r in ranking.ranking_metrics_per_member(golden).collect()}
    for m, (_, d, i, nd, rd, ndl, rndl) in GOLDEN.items():
        r = got[m]
        assert _close(r.dcg, d) and _close(r.idcg, i) and _close(r.ndcg, nd)
        assert _close(r.random_dcg, rd) and _close(r.ndcg_linear, ndl)
        assert _close(r.random_ndcg_linear, rndl)


def test_single_metric_jobs_agree(golden):
    d = {r.memberid: r.dcg for r in ranking.dcg(golden).collect()}
    i = {r.memberid: r.idcg for r in ranking.ideal_dcg(golden).collect()}
    rd = {r.memberid: r.random_dcg for r in ranking.random_dcg(golden).collect()}
    lin = {r.memberid: r.ndcg for r in ranking.ndcg(golden, "linear").collect()}
    for m, (_, dv, iv, _, rdv, ndl, _) in GOLDEN.items():
        assert _close(d[m], dv) and _close(i[m], iv) and _close(rd[m], rdv) and _close(lin[m], ndl)


def test_average_precision_cutoffs(spark):
    hits = {1: [1, 0, 1, 0, 0], 2: [0, 0, 0], 3: [2, 1]}
    df = _table(spark, {m: [0] * len(h) for m, h in hits.items()}, bought=hits)
    for n, expect in [(3, {1: 5 / 9, 2: 0.0, 3: 0.25}), (5, {1: 1 / 3}), (10, {1: 1 / 3}),
                      (2, {3: 0.25})]:
        got = {r.memberid: r.ap for r in ranking.average_precision(df, n).collect()}
        for m, v in expect.items():
            assert abs(got[m] - v) < 1e-9, (n, m, got[m], v)


def test_map_at_cutoffs_matches_single_cutoff(spark, golden):
    many = {r.n: r.map for r in ranking.map_at_cutoffs(golden, (1, 2, 3, 5)).collect()}
    for n in (1, 2, 3, 5):
        single = ranking.mean_average_precision(golden, n).collect()[0]
        assert abs(single.map - many[n]) < 1e-12 and single.members == len(GOLDEN)


def test_random_dcg_is_mean_over_permutations(golden):
    got = {r.memberid: r.random_dcg for r in ranking.random_dcg(golden).collect()}
    for m, (rels, *_rest) in GOLDEN.items():
        perms = list(itertools.permutations(rels))
        mean = sum(sum((2 ** g - 1) / math.log2(i + 2) for i, g in enumerate(p)) for p in perms) / len(perms)
        assert abs(got[m] - mean) < 1e-9


def test_repeats_and_nulls(spark):
    rows = [Row(memberid=1, item_id=1, score=0.9, mra=1, ora=1, rel=None, has_bought=None),
            Row(memberid=1, item_id=2, score=0.8, mra=2, ora=2, rel=2, has_bought=1),
            Row(memberid=1, item_id=2, score=0.8, mra=2, ora=2, rel=2, has_bought=1)]
    df = spark.createDataFrame(rows, "memberid bigint, item_id bigint, score double, mra int, "
                                     "ora int, rel int, has_bought int")
    r = ranking.ranking_metrics_per_member(df).collect()[0]
    assert r.list_size == 2
    assert abs(r.dcg - 3 / math.log2(3)) < 1e-9 and abs(r.idcg - 3) < 1e-9
    assert abs(r.ap_at_10 - 0.5 / 2) < 1e-9
    v = ranking.validate_rankings(df).collect()[0]
    assert v.rows == 3 and v.repeated == 1 and v.null_rel == 1 and not v.valid


def test_running_hits_and_ideal_ranks_with_ties(spark):
    # ties in mra are ordered by item id and counted row by row
    rows = [Row(memberid=7, item_id=i, score=0.0, mra=r, ora=1, rel=g, has_bought=h)
            for i, r, g, h in [(5, 1, 0, 1), (3, 1, 2, 1), (9, 2, 1, 0), (1, 3, 2, 1)]]
    df = spark.createDataFrame(rows, "memberid bigint, item_id bigint, score double, mra int, "
                                     "ora int, rel int, has_bought int")
    hits = {r.item_id: r.hits for r in ranking.running_hits(df).collect()}
    assert hits == {3: 1, 5: 2, 9: 2, 1: 3}
    ideal = {r.item_id: r.ideal_rank for r in ranking.ideal_ranks(df).collect()}
    assert ideal == {3: 1, 1: 2, 9: 3, 5: 4}


def test_ranks_from_scores_and_top_n(spark):
    rows = [Row(memberid=1, item_id=i, score=s, mra=i, ora=i, rel=0, has_bought=0)
            for i, s in [(1, 0.5), (2, 0.9), (3, 0.5), (4, None)]]
    rows.append(Row(memberid=1, item_id=1, score=0.95, mra=9, ora=9, rel=3, has_bought=1))
    df = spark.createDataFrame(rows, "memberid bigint, item_id bigint, score double, mra int, "
                                     "ora int, rel int, has_bought int")
    got = [(r.item_id, r.rank, r.rel) for r in ranking.ranks_from_scores(df, 3).orderBy("rank").collect()]
    assert got == [(1, 1, 3), (2, 2, 0), (3, 3, 0)]
    assert ranking.top_n_per_member(df, 2).count() == 2


def test_invalid_members_are_quarantined(spark, scratch):
    # Member 1 is well formed; member 2 repeats an item at two ranks; member 3 skips rank 2.
    rows = [(1, 10, 0.9, 1, 1, 2, 1), (1, 11, 0.5, 2, 2, 0, 0),
            (2, 20, 0.9, 1, 1, 1, 0), (2, 20, 0.8, 2, 2, 1, 0),
            (3, 30, 0.9, 1, 1, 3, 1), (3, 31, 0.1, 3, 2, 0, 0)]
    df = spark.createDataFrame(rows, "memberid bigint, item_id bigint, score double, mra int, ora int, "
                                     "rel int, has_bought int")
    report = {r.memberid: r.valid for r in ranking.validate_and_quarantine(df, f"{scratch}/q").collect()}
    assert report == {1: True, 2: False, 3: False}
    quarantined = sorted(tuple(r) for r in spark.read.parquet(f"{scratch}/q").collect())
    assert quarantined == sorted(r for r in rows if r[0] in (2, 3))
