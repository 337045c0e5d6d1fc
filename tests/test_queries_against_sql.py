"""Compare query results with their reference SQL on tables that include edge cases."""

from __future__ import annotations

import itertools
import re

import pytest

from riskmesh.functions import hexgrid
from riskmesh.queries import (
    features,
    incidents,
    mesh,
    mesh_sql,
    reports,
    reports_sql,
    spatial,
    spatial_sql,
)
from riskmesh.queries.workbench import Workbench
from tests.support import assert_same_rows, evaluate, read_rows, collect_rows, run_sql


def parametrize_queries(*queries):
    return pytest.mark.parametrize("query", queries, ids=lambda query: query.__name__)


@pytest.fixture(scope="module")
def built_once(spark, odd_dir) -> dict:
    workbench = Workbench(spark, odd_dir)
    return {"mesh": workbench.mesh, "geocoder": workbench.geocoder}


@pytest.fixture
def shared_mesh(built_once, monkeypatch) -> None:
    """Reuse the module-scoped mesh and geocoder to avoid rebuilding them for each query."""
    for name, value in built_once.items():
        monkeypatch.setattr(Workbench, name, value)


def test_coverage_estimates_are_close_to_exact_counts(spark, medium_dir):
    exact = run_sql(reports_sql.EXACT_CITY_COVERAGE, medium_dir)
    estimates = collect_rows(reports.approx_city_coverage(spark, medium_dir))
    estimates = {(row["city"], row["scope"]): row for row in estimates}
    assert len(estimates) == len(exact)
    for expected in exact:
        estimate = estimates[expected["city"], expected["scope"]]
        assert estimate["raw_rows"] == expected["raw_rows"]
        for name in ("reports", "cells", "streets"):
            tolerance = max(0.05 * expected[name], 1) if expected[name] else 0
            assert abs(estimate[name] - expected[name]) <= tolerance


def test_delay_quantiles_are_observed_values_within_rank_tolerance(spark, medium_dir):
    groups = run_sql(reports_sql.SORTED_REPORTING_DELAYS, medium_dir)
    groups = {
        (row["ano_arquivo"], row["label_peso_risco"]): row["delays"] for row in groups
    }
    estimates = reports.approx_reporting_delay(spark, medium_dir).collect()
    assert len(estimates) == len(groups)
    for year, label, count, *quantiles in estimates:
        delays = groups[year, label]
        assert count == len(delays)
        for probability, estimate in zip((0.5, 0.9, 0.99), quantiles):
            ranks = [rank for rank, delay in enumerate(delays, 1) if delay == estimate]
            assert (
                min(abs(rank - probability * count) for rank in ranks)
                <= 0.001 * count + 1
            )


def test_map_profile_counts_and_samples_each_geometry_kind(spark, odd_dir):
    profile = spatial.profile_map_features(spark, odd_dir)
    assert_same_rows(
        profile.drop("examples"), run_sql(spatial_sql.FEATURES_PER_KIND, odd_dir)
    )
    candidates = [
        ((row["geom"] or {}).get("kind") or "NONE", row["other_tags"])
        for row in read_rows(odd_dir, "map_features")
    ]
    for row in profile.collect():
        assert len(row.examples) == min(10, row.with_other_tags)
        for example in row.examples:
            candidates.remove((row.kind, example))


def test_cell_outlines_match_cell_assignment_near_vertices(spark, odd_dir):
    outlines = mesh.cell_outlines(spark, odd_dir).collect()
    points = []
    expected = []
    assert len(outlines) == len(run_sql(mesh_sql.LABEL_CELLS, odd_dir))
    for cell, _, _, lat, lon, wkt in outlines:
        vertices = [
            tuple(map(float, pair))
            for pair in re.findall(r"(-?[\d.]+) (-?[\d.]+)", wkt)
        ]
        assert len(set(vertices)) == 6 and vertices[0] == vertices[-1]
        for (x, y), scale in itertools.product(vertices, (0.999, 1.001)):
            points.append((lat + (y - lat) * scale, lon + (x - lon) * scale))
            expected.append((cell, scale < 1))
    actual = evaluate(
        spark, hexgrid.latlon_to_cell_id("lat", "lon"), points, "lat double, lon double"
    )
    assert all(
        (point_cell == cell) == inside
        for point_cell, (cell, inside) in zip(actual, expected)
    )
