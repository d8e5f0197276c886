"""Purchase probabilities against the max-min formula of isotonic regression; all rows are made up."""

import random
from fractions import Fraction

import pytest

from hopgrid.operators import calibration

RANKINGS = "memberid long, item_id long, score double, mra int, ora int, rel int, has_bought int"


@pytest.mark.parametrize("seed", range(3))
def test_equal_to_the_max_min_formula(spark, seed):
    chosen = random.Random(seed)
    rows = []
    for n in range(600):
        score = chosen.randint(-20, 40) / 8
        rows.append((n, n, score, 1, 1, 0, chosen.choices([1, 0, None], [max(score + 3, 0.1), 4, 1])[0]))
    table = spark.createDataFrame(rows + rows[:50] + [(0, 0, float("nan"), 1, 1, 0, 1), (0, 0, None, 1, 1, 0, 1)], RANKINGS).repartition(4)
    scores = sorted({r[2] for r in rows})
    count = {s: (sum(r[2] == s for r in rows), sum(r[2] == s and r[6] == 1 for r in rows)) for s in scores}
    mean = lambda part: Fraction(sum(count[s][1] for s in part), sum(count[s][0] for s in part))
    fitted = {s: max(min(mean(scores[a:b]) for b in range(i + 1, len(scores) + 1)) for a in range(i + 1)) for i, s in enumerate(scores)}
    expected = []
    for probability in sorted(set(fitted.values())):
        held = [s for s in scores if fitted[s] == probability]
        expected.append((held[0], held[-1], sum(count[s][0] for s in held), sum(count[s][1] for s in held), float(probability)))
    assert sorted(map(tuple, calibration.purchase_probability(table).collect())) == expected


def test_no_rows(spark):
    assert calibration.purchase_probability(spark.createDataFrame([], RANKINGS)).count() == 0
