"""Test the operators against brute-force results on skewed data and edge cases."""

from __future__ import annotations

import hashlib
import math
import random
import statistics
from collections import Counter
from datetime import date, timedelta

import numpy as np
import pytest
from pyspark.sql.functions import expr, lit, spark_partition_id

from riskmesh.functions import hexgrid
from riskmesh.functions.geometry import GEOMETRY_TYPE
from riskmesh.operators import ordering
from riskmesh.operators.frames import first_per_key, nulls_last, create_small_dataframe
from riskmesh.operators.intervals import sum_covering_intervals
from riskmesh.operators.joins import lookup_join
from riskmesh.operators.nearest import nearest_segment
from riskmesh.operators.polygons import PolygonTiles
from riskmesh.operators.radius import sum_within_radius
from riskmesh.operators.zones import with_zone
from tests.support import assert_same_rows, geom, setting, square

POINT_SCHEMA = "id int, x double, y double, stretch double"
SEGMENT_SCHEMA = "target bigint, x1 double, y1 double, x2 double, y2 double"


@pytest.fixture
def chance() -> random.Random:
    return random.Random(11)


@pytest.fixture
def skewed(spark):
    """Return a skewed DataFrame: a third of the rows have key 0 and a sixth have a null key."""
    key_expr = "CASE WHEN id % 3 = 0 THEN 0 WHEN id % 6 != 1 THEN id % 997 END AS key"
    return spark.range(0, 60_000, numPartitions=8).selectExpr(key_expr)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_join_matches_plain_join(spark, skewed, either_join, how):
    lookup = spark.range(700).selectExpr("id % 600 AS key", "id AS value")
    actual = lookup_join(skewed, lookup, ["key"], how)
    expected = skewed.join(lookup, "key", how)
    assert_same_rows(
        actual.groupBy(actual.columns).count(),
        expected.groupBy(expected.columns).count(),
    )


def test_lookup_join_spreads_hot_key_across_partitions(spark, skewed, no_broadcast):
    with setting(spark, "spark.sql.adaptive.enabled", "false"):
        joined = lookup_join(skewed, spark.range(997).toDF("key"), ["key"])
        partition_sizes = [
            row[1] for row in joined.groupBy(spark_partition_id()).count().collect()
        ]
    assert max(partition_sizes) < 0.2 * sum(partition_sizes)


def test_first_per_key_takes_all_columns_from_same_row(spark):
    df = create_small_dataframe(
        spark, [(1, None, 1), (1, 5, None), (1, 7, 3)], "key int, a int, b int"
    )
    assert first_per_key(df, ["key"], [nulls_last("a")]).collect() == [(1, 5, None)]
    assert first_per_key(df, ["key"], ["a"]).collect() == [(1, None, 1)]
    assert first_per_key(df, ["key"], ["a"], descending=True).collect() == [(1, 7, 3)]


def test_global_row_numbers_are_consecutive_across_partitions(spark):
    df = spark.range(5000).selectExpr("id", "if(id % 3 = 0, NULL, id % 17) AS day")
    with setting(spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"):
        numbered = ordering.with_global_row_number(df, ["day", "id"], "at").collect()
    numbered.sort(key=lambda row: (-1 if row.day is None else row.day, row.id))
    assert [row.at for row in numbered] == list(range(1, 5001))


@pytest.mark.parametrize("size", [1, 300, 6000])
def test_sample_exact_selects_rows_with_lowest_hashes(spark, monkeypatch, size):
    monkeypatch.setattr(ordering, "ROWS_FOR_ONE_TASK", 10)
    df = spark.range(5000).selectExpr("string(id) AS id")
    ids_by_hash = sorted(
        map(str, range(5000)), key=lambda n: hashlib.md5(f"42{n}".encode()).digest()
    )
    sampled = sorted(
        ordering.sample_exact(df, "id", size, 42).collect(), key=lambda row: row.draw_no
    )
    assert sampled == list(zip(ids_by_hash, range(1, size + 1)))


def test_exact_median(spark, chance):
    groups = [
        [chance.randrange(60) / 2 for _ in range(size)] for size in (1, 2, 3, 4, 50, 51)
    ]
    groups += [[1.0, 1.0, 29.0, 29.0], [7.0] * 9 + [0.0]]
    counts = [
        (key, *pair)
        for key, group in enumerate(groups)
        for pair in Counter(group).items()
    ]
    df = create_small_dataframe(spark, counts, "key int, value double, count bigint")
    medians = ordering.exact_median(df, "key", "value", expr("floor(value / 4)"))
    assert dict(medians.collect()) == dict(enumerate(map(statistics.median, groups)))


def test_polygons_exclude_holes_and_boundaries(spark, either_join):
    circle = [
        (20 + math.cos(n / 400 * math.pi), math.sin(n / 400 * math.pi))
        for n in range(800)
    ]
    shapes = [
        ("b", geom("POLYGON", square(0, 0, 4), square(1, 1, 1))),
        ("c", geom("POLYGON", square(0, 0, 4), square(1, 1, 1))),
        (None, geom("POLYGON", square(3, 3, 2))),
        (
            "a",
            geom(
                "MULTIPOLYGON",
                square(3.5, 3.5, 0.001),
                [(8, 0), (9, 1), (8, 2), (7, 1)],
            ),
        ),
        ("round", geom("POLYGON", circle)),
        ("broken", None),
    ]
    expected = {
        (0.5, 0.5): (2, "b"),
        (0.5, 1.0): (2, "b"),
        (3.2, 3.2): (3, "b"),
        (3.5005, 3.5005): (4, "a"),
        (4.5, 4.5): (1, None),
        (8.0, 1.0): (1, "a"),
        (20.7, 0.7): (1, "round"),
        (19.001, 0.0): (1, "round"),
    }
    outside = [
        (1.5, 1.5),
        (1, 1.5),
        (0, 0),
        (2, 4),
        (0, 2),
        (6, 1),
        (8.5, 0.5),
        (7, 1),
        (20.8, 0.7),
    ]
    expected |= dict.fromkeys(outside, (0, None))
    tiles = PolygonTiles.build(
        create_small_dataframe(spark, shapes, f"name string, g {GEOMETRY_TYPE}"),
        "g",
        ["name"],
    )
    actual = tiles.locate(
        create_small_dataframe(spark, expected, "x double, y double"),
        ["x", "y"],
        "y",
        "x",
    )
    actual = actual.select("x", "y", "containing_shapes", "shape.name").collect()
    assert {row[:2]: row[2:] for row in actual} == expected


def distance_to_segment(point: tuple, segment: tuple) -> float:
    (_, x, y, x_scale), (_, x1, y1, x2, y2) = point, segment
    start = complex((x1 - x) * x_scale, y1 - y)
    delta = complex((x2 - x1) * x_scale, y2 - y1)
    return (
        abs(start + delta * min(max((-start / delta).real, 0), 1))
        if delta
        else abs(start)
    )


@pytest.mark.parametrize("within_m", [None, 900.0])
def test_nearest_segment_is_exact_at_any_distance(spark, chance, within_m, request):
    if within_m:
        request.getfixturevalue("no_broadcast")

    def sample_point() -> tuple:
        scale = chance.choice([300, 300, 20_000, 3_000_000])
        return chance.gauss(0, scale), chance.gauss(0, scale)

    segments = []
    for target in range(600):
        (x, y), length = sample_point(), chance.choice([0, 30, 30, 400, 50_000])
        segments.append(
            (target, x, y, x + chance.gauss(0, length), y + chance.gauss(0, length))
        )
    segments += [(1000 + i, *segments[0][1:]) for i in range(300)]
    points = [(n, *sample_point(), chance.uniform(0.05, 1)) for n in range(500)]
    points.append((500, *segments[0][1:3], 1.0))
    actual = nearest_segment(
        create_small_dataframe(spark, points, POINT_SCHEMA),
        create_small_dataframe(spark, segments, SEGMENT_SCHEMA),
        within_m,
    )
    for point, row in zip(points, sorted(actual.collect()), strict=True):
        distance, target = min(
            (distance_to_segment(point, seg), seg[0]) for seg in segments
        )
        if within_m and distance > within_m:
            assert (row.distance_m, row.target) == (None, None)
        else:
            assert (row.distance_m, row.target) == (
                pytest.approx(distance, abs=1e-6),
                target,
            )


def test_nearest_segment_is_exact_when_both_inputs_cluster_in_one_grid_cell(spark):
    points, sites = np.random.default_rng(4).uniform(0, 120, (2, 4000, 2))
    actual = nearest_segment(
        create_small_dataframe(
            spark, [(n, *point, 1.0) for n, point in enumerate(points)], POINT_SCHEMA
        ),
        create_small_dataframe(
            spark, [(n, *site, *site) for n, site in enumerate(sites)], SEGMENT_SCHEMA
        ),
    )
    expected = [np.hypot(*(sites - point).T).argmin() for point in points]
    assert [row.target for row in sorted(actual.collect())] == expected


def test_nearest_segment_preserves_points_when_there_are_no_segments(spark):
    points = create_small_dataframe(spark, [(1, 0.0, 0.0, 1.0)], POINT_SCHEMA)
    actual = nearest_segment(points, create_small_dataframe(spark, [], SEGMENT_SCHEMA))
    assert actual.collect() == [(1, 0.0, 0.0, 1.0, None, None)]


def test_sum_within_radius_handles_antimeridian_and_pole(spark, chance, either_join):
    def sample_point() -> tuple:
        lat, lon, lon_spread = chance.choice(
            [(-23.5, -46.6, 0.004), (-40, 180, 0.004), (-89.996, 0, 180)]
        )
        lon += chance.uniform(-lon_spread, lon_spread)
        return lat + chance.uniform(-0.004, 0.004), (lon + 180) % 360 - 180

    def haversine_m(*points: tuple) -> float:
        (lat1, lon1), (lat2, lon2) = (map(math.radians, point) for point in points)
        lon_term = math.cos(lat1) * math.cos(lat2) * math.sin((lon2 - lon1) / 2) ** 2
        return (
            2
            * 6_371_007
            * math.asin(math.sqrt(math.sin((lat2 - lat1) / 2) ** 2 + lon_term))
        )

    sites = [*(sample_point() for _ in range(40)), (10.0, 10.0)] * 2
    events = [*(sample_point() for _ in range(4000)), *[sites[0]] * 2000]
    actual = sum_within_radius(
        create_small_dataframe(spark, sites, "lat double, lon double"),
        create_small_dataframe(spark, events, "lat double, lon double").withColumn(
            "n", lit(1)
        ),
        ["n"],
        250.0,
    )
    expected = [
        (*site, sum(haversine_m(site, event) <= 250 for event in events))
        for site in sites
    ]
    assert sorted(actual.collect()) == sorted(expected)


def test_sum_within_radius_is_exact_for_dense_cluster_on_boundary(spark):
    rng = np.random.default_rng(6)
    events = rng.uniform(0, 0.0003, (20_000, 2))
    sites = rng.uniform(0, 0.0003, (30, 2)) + (0.00225, 0)
    actual = sum_within_radius(
        create_small_dataframe(spark, sites, "lat double, lon double"),
        create_small_dataframe(spark, events, "lat double, lon double").withColumn(
            "n", lit(1)
        ),
        ["n"],
        250.0,
    )
    # This close to the equator, spherical and planar distances differ by less than a micrometre.
    counts = [
        (np.hypot(*np.radians(events - site).T) * 6_371_007 <= 250).sum()
        for site in sites
    ]
    assert sorted(actual.collect()) == sorted(
        (*site, count) for site, count in zip(sites, counts)
    )


def test_zones_match_connected_components_across_tile_boundaries(spark, chance):
    def to_cell_id(q: int, r: int) -> int:
        return int(f"a9{(q + 2**25) * 2**26 + r + 2**25:013x}", 16)

    clusters = [
        (q, r) for q in range(-25, 25) for r in range(-25, 25) if chance.random() < 0.45
    ]
    long_chain = [
        *((q, 300) for q in range(-5000, 5000)),
        *((4999, r) for r in range(-600, 300)),
    ]
    unvisited = {to_cell_id(*cell) for cell in clusters + long_chain}
    expected = {}
    cells = create_small_dataframe(
        spark, [(cell,) for cell in unvisited], "cell bigint"
    )
    for start in sorted(unvisited):
        frontier = [start]
        while frontier:
            if (cell := frontier.pop()) in unvisited:
                unvisited.remove(cell)
                expected[cell] = start
                frontier += [cell + offset for offset in hexgrid.NEIGHBOUR_OFFSETS]
    assert dict(with_zone(cells, "cell").select("cell", "zone").collect()) == expected


def test_sum_covering_intervals(spark, chance):
    days = [date(2024, 1, 1) + timedelta(n) for n in range(12)]
    intervals = [
        (chance.randrange(3), *chance.choices([*days, None], k=2), 2)
        for _ in range(200)
    ]
    events = [(chance.randrange(4), chance.choice(days)) for _ in range(100)]
    actual = sum_covering_intervals(
        create_small_dataframe(spark, events, "key int, day date"),
        create_small_dataframe(
            spark, intervals, "key int, start date, end date, size int"
        ),
        "key",
        "day",
        ["size"],
    )

    def sum_active_sizes(key: int, day: date) -> int:
        started = (
            row for row in intervals if row[0] == key and row[1] and row[1] <= day
        )
        return sum(size for _, _, end, size in started if end is None or day < end)

    assert sorted(actual.collect()) == sorted(
        (*event, sum_active_sizes(*event)) for event in events
    )
