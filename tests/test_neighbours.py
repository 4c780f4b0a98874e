"""The grid search for near points against comparing all pairs, all over the globe.

The points are made up for these tests.
"""

import math
import random

import pytest

from cellarflow.plans.neighbours import EARTH_RADIUS_KM, near_points, store_nearby_competition


def km(a, b):
    (lon_a, lat_a), (lon_b, lat_b) = [[math.radians(v) for v in p] for p in (a, b)]
    chord = math.sin((lat_b - lat_a) / 2) ** 2 + math.cos(lat_a) * math.cos(lat_b) * math.sin((lon_b - lon_a) / 2) ** 2
    return 2 * EARTH_RADIUS_KM * math.asin(math.sqrt(min(1, chord)))


@pytest.mark.parametrize("radius", [10.0, 700.0, 12_000.0])
def test_near_points_equal_all_pairs(spark, radius):
    rng = random.Random(4)
    step = math.degrees(radius / EARTH_RADIUS_KM)
    points = {(180.0, 5.0), (-180.0, 5.0), (0.0, 90.0), (90.0, 90.0), (0.0, -90.0), (-180.0, -90.0)}
    for lon, lat in [(179.99, 0.0), (-93.0, 42.0), (20.0, 89.95), (-60.0, -89.9), (0.0, 0.0), (180.0, 60.0)]:
        for _ in range(25):
            near = lon + rng.uniform(-2, 2) * step / max(0.01, math.cos(math.radians(lat))), lat + rng.uniform(-2, 2) * step
            points.add(((near[0] + 180) % 360 - 180, max(-90.0, min(90.0, near[1]))))
    table = spark.createDataFrame(sorted(points), "lon double, lat double")
    found = sorted((r.lon, r.lat, r.other.lon, r.other.lat) for r in near_points(table, radius).collect())
    assert found == sorted((*a, *b) for a in points for b in points if a != b and km(a, b) <= radius)


def test_stores_at_one_point_unreadable_and_moved_stores(spark):
    rows = [
        ("A", "2024-01-01", "POINT (10 50)", 60.0), ("A", "2024-02-01", None, None), ("B", "2024-01-01", "POINT (10 50)", 20.0),
        ("C", None, "POINT (10 50)", 5.0), ("C", "2024-01-01", "POINT (10.05 50)", 15.0), ("D", "2024-01-01", "POINT (200 50)", 9.0),
        ("E", "2024-01-01", "POINT (0 0)", None), (None, "2024-01-01", "POINT (10 50)", 99.0), ("F", "2024-01-01", "POINT (1 2 3)", 9.0),
    ]
    sales = spark.createDataFrame(rows, "store_number string, date string, store_location string, sale_dollars double")
    found = {r.store_number: (r.neighbours, r.nearest_km and round(r.nearest_km, 2), r.sales_share) for r in store_nearby_competition(sales).collect()}
    assert found == {"A": (2, 0.0, 0.6), "B": (2, 0.0, 0.2), "C": (2, 3.57, 0.2), "E": (0, None, None)}
    assert store_nearby_competition(sales.limit(0)).count() == 0
