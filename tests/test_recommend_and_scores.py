"""Recommendations and adjusted scores against plain versions; all ratings are made up."""

import datetime as dt
import random
from collections import Counter

import numpy as np
import pytest

from hopgrid.operators import effects, recommend

SITE = "https://beers.example/beer/profile"
RATINGS = "user_id long, beer_url string, score double, date timestamp_ntz"
MAY, OCTOBER = dt.datetime(2014, 5, 1), dt.datetime(2014, 10, 1)


def made_up_ratings(seed=4, members=60, beers=50, each=9):
    """Ratings with a taste for some breweries, one member with very many and one who only rates later."""
    chosen = random.Random(seed)
    url = lambda beer: f"{SITE}/{beer % 7}/{beer}/"
    rows = []
    for member in range(members):
        for _ in range(each if member else 3 * beers):
            beer = min(int(chosen.expovariate(4 / beers)), beers - 1)
            beer = beer if chosen.random() < 0.5 else (beer // 7 * 7 + member % 7) % beers
            rows.append((member, url(beer), float(chosen.randint(2, 10)) / 2, chosen.choice([MAY, MAY, OCTOBER])))
    return rows + [(members, url(1), 3.0, OCTOBER), (members + 1, url(2), 3.0, None), (members + 2, f"{SITE}/9/99/", None, MAY)]


def best_beers(rows, n, smoothing):
    """Every member's score for every beer, straight from the definition."""
    before = [(u, b) for u, b, _, date in rows if date == MAY]
    later = {(u, b) for u, b, _, date in rows if date == OCTOBER}
    brewery = lambda beer: beer.rsplit("/", 2)[0]
    times, brewery_times = Counter(b for _, b in before), Counter(brewery(b) for _, b in before)
    own, all_own = Counter((u, brewery(b)) for u, b in before), Counter(u for u, _ in before)
    lists = {}
    for user in all_own:
        scores = [
            (-(own[user, brewery(b)] + smoothing * brewery_times[brewery(b)] / len(before)) / (all_own[user] + smoothing)
             * times[b] / brewery_times[brewery(b)], b)
            for b in times if (user, b) not in before
        ]
        lists[user] = [(b, round(-score, 12), int((user, b) in later)) for score, b in sorted(scores)[:n]]
    return lists


@pytest.mark.parametrize("smoothing", [0.5, 10.0])
def test_lists_are_the_best_of_all_beers(spark, smoothing):
    rows = made_up_ratings()
    found = recommend.recommend_beers(spark.createDataFrame(rows, RATINGS).repartition(5), n=6, smoothing=smoothing).collect()
    lists = {}
    for r in sorted(found, key=lambda r: (r["memberid"], r["mra"])):
        lists.setdefault(r["memberid"], []).append(r)
    expected = best_beers(rows, 6, smoothing)
    assert {user: len(rows) for user, rows in lists.items()} == {user: len(rows) for user, rows in expected.items() if rows}
    for user, best in lists.items():
        assert [r["mra"] for r in best] == list(range(1, len(best) + 1))
        assert np.allclose([r["score"] for r in best], [score for _, score, _ in expected[user]], rtol=1e-9)
        scores = {beer: (score, bought) for beer, score, bought in best_beers(rows, 99, smoothing)[user]}
        assert all(np.isclose(scores[r["beer_url"]][0], r["score"]) and scores[r["beer_url"]][1] == r["has_bought"] for r in best)


def test_tastes_change_lists(spark):
    """Two members with equal counts but another favourite brewery get different beers."""
    url = lambda brewery, beer: f"{SITE}/{brewery}/{beer}/"
    rows = [(m, url(m % 2, b), 4.0, MAY) for m in range(20) for b in range(m % 5, m % 5 + 3)]
    found = recommend.recommend_beers(spark.createDataFrame(rows, RATINGS), n=2, smoothing=1.0).collect()
    first = {r["memberid"]: r["beer_url"] for r in found if r["mra"] == 1}
    assert first[0].startswith(f"{SITE}/0/") and first[5].startswith(f"{SITE}/1/")


def test_no_ratings_give_no_rows(spark):
    none = spark.createDataFrame([], RATINGS)
    assert recommend.recommend_beers(none).count() == 0
    assert effects.adjusted_scores(none).count() == 0


def exact_scores(rows, regularisation):
    """The normal equations of the least-squares problem, solved directly."""
    kept = [(u, b, s) for u, b, s, _ in rows if s is not None and u is not None]
    names = sorted({("beer", b) for _, b, _ in kept} | {("member", u) for u, _, _ in kept}, key=str)
    place = {name: i for i, name in enumerate(names)}
    design = np.zeros((len(kept), len(names)))
    for i, (u, b, _) in enumerate(kept):
        design[i, [place["beer", b], place["member", u]]] = 1
    scores = np.array([s for _, _, s in kept])
    effect = np.linalg.solve(design.T @ design + regularisation * np.eye(len(names)), design.T @ (scores - scores.mean()))
    return {b: scores.mean() + effect[i] for (kind, b), i in place.items() if kind == "beer"}


@pytest.mark.parametrize("regularisation", [0.1, 10.0])
def test_adjusted_scores_equal_a_direct_solution(spark, regularisation):
    rows = made_up_ratings(seed=8) + [(None, f"{SITE}/1/1/", 1.0, MAY)]
    table = spark.createDataFrame(rows, RATINGS)
    found = {r["beer_url"]: r for r in effects.adjusted_scores(table, regularisation).collect()}
    expected = exact_scores(rows, regularisation)
    assert found.keys() == expected.keys()
    assert max(abs(found[b]["adjusted_score"] - score) for b, score in expected.items()) < 0.001
    scores = [s for u, b, s, _ in rows if b == f"{SITE}/1/1/" and s is not None and u is not None]
    assert found[f"{SITE}/1/1/"]["ratings"] == len(scores)
    assert found[f"{SITE}/1/1/"]["mean_score"] == pytest.approx(np.mean(scores))


def test_a_harsh_reviewer_counts_less_against_a_beer(spark):
    """Member 0 gives everything 1; beer 9 is rated by that member only, beer 8 by a typical one."""
    url = lambda beer: f"{SITE}/1/{beer}/"
    rows = [(0, url(b), 1.0, MAY) for b in (1, 2, 3, 4, 5, 9)] + [(m, url(b), 4.0, MAY) for m in range(1, 8) for b in range(1, 6)] + [(1, url(8), 3.0, MAY)]
    found = {r["beer_url"]: r for r in effects.adjusted_scores(spark.createDataFrame(rows, RATINGS), 1.0).collect()}
    assert found[url(9)]["adjusted_score"] > found[url(9)]["mean_score"] + 1
    with pytest.raises(ValueError):
        effects.adjusted_scores(spark.createDataFrame(rows, RATINGS), 0)
