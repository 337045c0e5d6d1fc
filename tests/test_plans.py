"""Test physical plan properties that only matter at scale and that other tests cannot detect."""

from __future__ import annotations

import re

import pytest

from riskmesh.operators.joins import lookup_join
from riskmesh.plans import incidents, maps
from riskmesh.plans.refresh import MESH_TABLES
from riskmesh.queries import features, models, spatial
from riskmesh.sources.tables import read_table


@pytest.fixture
def plan_of(capsys):
    def explain(df, mode: str = "formatted") -> str:
        df.explain(mode)
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize(
    "query",
    [
        features.expand_scenarios,
        spatial.sector_highway_distance,
        spatial.poi_crime_exposure,
    ],
)
def test_plans_avoid_cross_joins_python_udfs_and_single_partitions(
    spark, small_dir, query, written, plan_of
):
    result = query(spark, small_dir)
    assert written
    for plan in map(plan_of, [*written, result]):
        assert not re.search(
            "Cartesian|NestedLoop|EvalPython|InArrow|SinglePartition", plan
        )


def test_point_in_polygon_join_runs_once(
    spark, small_dir, no_broadcast, written, plan_of
):
    result = spatial.label_reports_by_polygon(spark, small_dir)
    plans = (plan_of(df, "simple") for df in [*written, result])
    assert sum(len(re.findall(r"Join \[level", plan)) for plan in plans) == 1


@pytest.mark.parametrize(
    "query", [models.prediction_quality_matrix, models.neighbourhood_alert_board]
)
def test_rows_are_scored_once_and_summaries_have_no_joins(
    spark, small_dir, query, no_broadcast, written, plan_of
):
    result = query(spark, small_dir, round_limit=2)
    assert "Join" not in plan_of(result)
    assert sum(plan_of(df, "simple").count("ArrowEvalPython") for df in written) == 1


def test_training_table_materializes_incidents_once(spark, small_dir, written):
    features.build_training_table(spark, small_dir)
    assert sum("label_peso_risco" in df.columns for df in written) == 1


def test_report_scan_prunes_unused_columns(spark, small_dir, plan_of):
    plan = plan_of(spatial.neighbour_cell_risk(spark, small_dir))
    (schema,) = re.findall("ReadSchema: struct<(.*)>", plan)
    required_columns = [
        "dataocorrencia",
        "dataregistro",
        "rubrica",
        "latitude",
        "longitude",
    ]
    assert re.findall(r"(\w+):", schema) == required_columns


def test_filters_are_pushed_down_to_scan(spark, small_dir, plan_of):
    plan = plan_of(
        maps.points_of_interest(read_table(spark, small_dir, "map_features"))
    )
    (pushed_filters,) = re.findall("PushedFilters: (.*)", plan)
    assert (
        "In(fclass" in pushed_filters and "EqualTo(geom.kind,POINT)" in pushed_filters
    )


def test_examples_are_limited_before_shuffle(spark, small_dir, plan_of):
    plan = plan_of(spatial.profile_map_features(spark, small_dir), "simple")
    assert re.search("WindowGroupLimit.*Partial", plan)


def test_duplicate_keys_are_sorted_before_salting(spark, no_broadcast, plan_of):
    duplicates = spark.range(9000).selectExpr("id % 2 AS key")
    plan = plan_of(
        lookup_join(duplicates, spark.range(5).toDF("key"), ["key"]), "simple"
    )
    assert re.search(r"monotonically_increasing_id.*\n.*Sort \[key", plan)


def test_report_parsing_codegen_stays_within_jit_method_size_limit(
    spark, small_dir, plan_of
):
    parsed = incidents.parse_incidents(read_table(spark, small_dir, "police_reports"))
    method_sizes = re.findall(r"maxMethodCodeSize:(\d+)", plan_of(parsed, "codegen"))
    assert 0 < max(map(int, method_sizes)) <= 8000
