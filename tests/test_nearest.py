"""Nearest places against comparing all pairs; all places are made up."""

import math
import random

import pytest

from hopgrid.operators import nearest

PLACES = "{0}_id string, lat double, lon double"


def kilometres(a, b):
    """By the angle between two vectors, rather than by the formula of the library."""
    vector = lambda lat, lon: (math.cos(lat) * math.cos(lon), math.cos(lat) * math.sin(lon), math.sin(lat))
    u, v = (vector(*map(math.radians, place)) for place in (a, b))
    cross = (u[1] * v[2] - u[2] * v[1], u[2] * v[0] - u[0] * v[2], u[0] * v[1] - u[1] * v[0])
    return 6371 * math.atan2(math.hypot(*cross), sum(p * q for p, q in zip(u, v, strict=True)))


def places(seed):
    """Towns of very different size, the poles, both sides of the 180th meridian and many targets at one spot."""
    chosen = random.Random(seed)
    town = lambda lat, lon, size, many: [(lat + chosen.gauss(0, size), lon + chosen.gauss(0, size)) for _ in range(many)]
    found = town(48, 11, 0.05, 150) + town(-33, 151, 0.5, 8) + town(40, -100, 8, 60) + [(chosen.uniform(-89, 89), chosen.uniform(-180, 180)) for _ in range(40)]
    return found + [(90, 0), (90, 77.5), (-90, 10), (89.9, -170), (0, 180), (0, -180), (0.01, 179.99), (0.02, -179.99), (48, 11), (48, 11)]


@pytest.mark.parametrize("n", [1, 5])
def test_equal_to_all_pairs(spark, n):
    origins = [(f"o{i}", *map(float, p)) for i, p in enumerate(places(1))]
    targets = [(f"t{i:03}", *map(float, p)) for i, p in enumerate(places(2) + [(48, 11)] * 12)]
    found = nearest.nearest_places(spark.createDataFrame(origins, PLACES.format("origin")).repartition(3),
                                   spark.createDataFrame(targets, PLACES.format("target")).repartition(3), n).collect()
    lists = {}
    for row in sorted(found, key=lambda r: (r["origin_id"], r["rank"])):
        lists.setdefault(row["origin_id"], []).append(row)
    assert len(lists) == len(origins)
    for name, *place in origins:
        expected = sorted((round(kilometres(place, to), 3), target) for target, *to in targets)[:n]
        assert [r["rank"] for r in lists[name]] == list(range(1, n + 1))
        assert [r["distance_km"] for r in lists[name]] == pytest.approx([d for d, _ in expected], abs=0.0011)
        if all(b[0] - a[0] > 0.002 or a[0] == b[0] == 0 for a, b in zip(expected, expected[1:], strict=False)):
            assert [r["target_id"] for r in lists[name]] == [target for _, target in expected]


def test_few_targets_and_unusable_places(spark):
    odd = [("none", None, 1.0), ("north", 90.1, 0.0), ("east", 0.0, 180.5), ("nan", float("nan"), 0.0)]
    origins = spark.createDataFrame([("a", 0.0, 179.9), ("b", 0.0, 179.9), *odd], PLACES.format("origin"))
    targets = spark.createDataFrame([("x", 0.0, -179.9), ("y", 0.0, 179.0), *odd], PLACES.format("target"))
    found = sorted(map(tuple, nearest.nearest_places(origins, targets).collect()))
    assert [row[:3] for row in found] == [("a", 1, "x"), ("a", 2, "y"), ("b", 1, "x"), ("b", 2, "y")]
    assert found[0][3] == pytest.approx(6371 * math.radians(0.2), abs=0.001)
    assert nearest.nearest_places(origins, targets.limit(0)).count() == 0
