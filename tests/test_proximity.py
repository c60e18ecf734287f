"""Test the nearest-neighbour search against a brute-force comparison of all pairs."""

import math
import random

import pytest
from firmatlas.operators.nearest import find_nearest_with_different_owner
from tests.helpers import assert_same_rows

RADIUS = 5_000


def test_nearest_competitor_matches_brute_force_across_point_distributions(spark):
    rng = random.Random(7)

    def make_cluster(kind, owners, count, x, y, spread):
        return [
            (
                kind,
                rng.choice(owners),
                x + rng.randrange(spread),
                y + rng.randrange(spread),
            )
            for _ in range(count)
        ]

    firms = [f"firm{i}" for i in range(200)]
    points = [
        *make_cluster("countryside", firms, 150, 0, 0, 60_000),
        *make_cluster("city", firms, 700, 9_500, 9_500, 1_500),
        *make_cluster("city", firms, 20, 4_000, 4_000, 12_000),
        *make_cluster("tower", firms[:3], 500, 40, 40, 20),
        *make_cluster("two networks", ["east"], 300, 13_000, 1_000, 100),
        *make_cluster("two networks", ["west"], 300, 9_000, 1_000, 100),
        *make_cluster("one network", ["only"], 300, 0, 0, 500),
        *make_cluster("network and lodger", ["network"], 300, 0, 0, 500),
        ("network and lodger", "network", 250, 250),
        ("network and lodger", "lodger", 250, 250),
        *make_cluster("mailbox", firms, 200, 5, 5, 1),
        *[
            ("at the limit", owner, x, y)
            for owner, x, y in [("a", 0, 0), ("b", 3_000, 4_000), ("c", 3_000, 9_001)]
        ],
    ]
    points = [(f"{i:05d}", *point) for i, point in enumerate(points)]

    expected = []
    for site_id, kind, owner, x, y in points:
        candidates = [
            ((x - p[3]) ** 2 + (y - p[4]) ** 2, p[0])
            for p in points
            if p[1] == kind and p[2] != owner
        ]
        sq_dist, nearest_id = min(candidates, default=(math.inf, None))
        expected.append(
            (site_id, nearest_id, math.sqrt(sq_dist))
            if sq_dist <= RADIUS**2
            else (site_id, None, None)
        )
    df = spark.createDataFrame(
        points, "id string, kind string, owner string, x int, y int"
    )
    assert_same_rows(find_nearest_with_different_owner(df, RADIUS), expected)
