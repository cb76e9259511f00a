"""The nearest place by grids against a full search."""

from __future__ import annotations

import random

import pytest

from voltwatch.operators import geo


@pytest.mark.parametrize("few", [0, geo.FEW_PLACES])
def test_nearest_places_equal_those_of_a_full_search(spark, monkeypatch, few):
    monkeypatch.setattr(geo.nearest_place_ids, "__defaults__", ("lon", "lat", few))
    rng = random.Random(1)
    places = [(i, rng.choice([rng.uniform(100, 120), rng.gauss(113, 0.05)]), rng.uniform(20, 40)) for i in range(300)]
    places += [(900 + i, *p[1:]) for i, p in enumerate(places[:20])] + [(999, -170.0, -80.0), (998, None, 1.0)]
    points = [(rng.randrange(-180_000_000, 180_000_000), rng.randrange(-90_000_000, 90_000_000)) for _ in range(200)]
    points += [(int(p[1] * 1e6) + rng.randrange(-9, 9), int(p[2] * 1e6)) for p in places[:200]]
    points += [(0, 0), (4294967294, 4294967294), (4294967294, 30_000_000), (-2**62, 2**62), (None, 5), (113_000_000, 30_000_000)] * 2
    gazetteer = spark.createDataFrame([(i, lon, lat, *"pcar") for i, lon, lat in places],
                                      "place_id long, lon double, lat double, province string, city string, area string, region string")
    rows = spark.createDataFrame(points, "longitude long, latitude long")
    got = sorted(((r.longitude, r.latitude, r.place_id, r.dist2) for r in geo.locate(rows, gazetteer).collect()), key=str)

    def best(lon, lat):
        if lon is None:
            return None, None
        x, y = lon / 1e6, lat / 1e6
        return min(((x - a) * (x - a) + (y - b) * (y - b), i) for i, a, b in places if a is not None)[::-1]

    assert got == sorted(((*p, *best(*p)) for p in points), key=str)
    assert geo.locate(rows, gazetteer.limit(0)).where("place_id is not null").count() == 0
