"""The as-of join and the search for neighbours against naive ones.  Events and places are made up."""

import math
import random

from stratus.plans.conditions import as_of
from stratus.plans.weather_checks import neighbours


def test_as_of_join_matches_a_naive_search(spark):
    rng = random.Random(1)
    events = [(rng.choice("ab"), rng.randrange(300), rng.randrange(50)) for _ in range(150)] + [("d", 5, 1)]
    moments = [(key, at, f"m{at}") for key in "abc" for at in range(0, 320, 3)]
    want = {(key, at, name, max((v for k, t, v in events if k == key and t < at), default=None)) for key, at, name in moments}
    for bucket in (7, 100, 1000):
        got = as_of(spark.createDataFrame(moments, "place string, at long, name string"),
                    spark.createDataFrame(events, "place string, at long, seen long"), "place", "seen", bucket_s=bucket)
        assert {tuple(r) for r in got.collect()} == want


def test_neighbours_match_all_distances(spark):
    rng = random.Random(5)
    places = [(i, rng.uniform(-90, 90), rng.uniform(-180, 180)) for i in range(250)]
    places += [(300 + i, rng.uniform(-60, 60), rng.choice([-179.5, 179.5, 180.0, -180.0])) for i in range(40)]
    places += [(400, 90.0, 0.0), (401, 89.0, 170.0), (402, -90.0, 5.0), (403, None, None)]

    def distance(a, b):
        (u, v), (x, y) = [tuple(map(math.radians, p[1:])) for p in (a, b)]
        half = math.sin((u - x) / 2) ** 2 + math.cos(u) * math.cos(x) * math.sin((v - y) / 2) ** 2
        return 2 * 6371 * math.asin(min(1, math.sqrt(half)))

    table = spark.createDataFrame(places, "location_id long, lat double, lon double")
    for radius in (500.0, 3000.0, 12000.0):
        want = {(a[0], b[0]) for a in places[:-1] for b in places[:-1] if a[0] != b[0] and distance(a, b) <= radius}
        got = [tuple(r) for r in neighbours(table, radius).collect()]
        assert len(got) == len(set(got)) and set(got) == want
