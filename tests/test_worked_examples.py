"""Query tests on a small synthetic town, with all expected values calculated by hand."""

from __future__ import annotations

import math
from datetime import date, timedelta

import pytest

from riskmesh.operators.frames import create_small_dataframe
from riskmesh.plans import evaluation, monitoring
from riskmesh.queries import incidents, mesh, reports
from tests.support import geom, make_reports, write_tables

UNKNOWN = "DESCONHECIDO"
CELL_SPACING = 201 * math.sqrt(3)
FIRST_Q, R = -9000, -9150


def cell(steps_east: int) -> str:
    return f"a9{(FIRST_Q + steps_east + 2**25) * 2**26 + R + 2**25:013x}"


def point(steps_east: float) -> tuple[float, float]:
    """Return (longitude, latitude) along one row of cells; integer steps are cell centres."""
    x = (FIRST_Q + steps_east + R / 2) * CELL_SPACING
    y = R * 301.5
    scale_factor = math.cos(math.radians(23))
    return math.degrees(x / 6371007 / scale_factor), math.degrees(
        math.asin(y / 6371007 * scale_factor)
    )


def make_report(
    neighbourhood: str | None,
    street: str | None,
    at: int | None = None,
    **overrides: str,
) -> dict:
    coordinates = (
        {} if at is None else dict(zip(("longitude", "latitude"), map(str, point(at))))
    )
    defaults = {"municipio": "Vila", "rubrica": "Furto", "dataocorrencia": "2024-03-01"}
    return (
        defaults
        | {"bairro": neighbourhood, "logradouro": street}
        | coordinates
        | overrides
    )


def make_road_feature(
    feature_id: int, *paths: list[float], key: str = "highway"
) -> dict:
    geometry = geom("MULTILINESTRING", *(map(point, path) for path in paths))
    tags = [{"key": key, "value": None}]
    return {
        "feature_id": feature_id,
        "feature_type": "lines",
        "all_tags": tags,
        "geom": geometry,
    }


@pytest.fixture(scope="module")
def town(tmp_path_factory) -> str:
    """Write the synthetic town's input tables and return their directory.

    Centro covers cells 0 and 1 (500 households), Norte cells 2 and 3 (100), and Ermo cell 5 (0).
    """
    faces = [
        ("1", "Das Palmeiras Altas", 0, 100),
        ("1", "Das Palmeiras Altas", 1, 100),
        ("1", "Das Palmeiras Baixas", 1, 100),
        ("1", "Do Mercado", 1, 200),
        ("2", "Do Porto", 3, 50),
        ("2", None, 2, 50),
        ("3", "Do Fim", 5, 0),
    ]
    return write_tables(
        tmp_path_factory.mktemp("town"),
        neighbourhood_shapes=[],
        census_aggregates=[
            {"cd_setor": sector_digit * 15, "nm_mun": "Vila", "nm_bairro": name}
            for sector_digit, name in zip("123", ["Centro", "Norte", "Ermo"])
        ],
        street_faces=[
            {
                "face_id": face_id,
                "cd_setor": sector_digit * 15,
                "nm_log": name,
                "tot_res": households,
            }
            | {
                "geom": geom(
                    "LINESTRING", [point(steps_east - 0.1), point(steps_east + 0.1)]
                )
            }
            for face_id, (sector_digit, name, steps_east, households) in enumerate(
                faces
            )
        ],
        police_reports=make_reports(
            make_report("Centro", "Rua do Mercado", at=1, rubrica="Roubo de veículo"),
            make_report("Centro", "R. do Mercado", at=3, rubrica="Furto de carga"),
            make_report("Nort", "Do Porto", at=2),
            make_report("Nort", None, at=3),
            make_report("Nort", None, at=0),
            make_report("Ermo", "Outra", at=5),
            make_report("Centro", "Das Palmeiras"),
            make_report("Nort", "Outra", rubrica="Roubo"),
            make_report("Sul", "Uma"),
            make_report("Sul", "Rua Uma"),
            make_report("Sul", "Via pública"),
            make_report(None, "Uma"),
            make_report("Centro", "Uma", municipio="Aldeia"),
            make_report("Centro", None, municipio=None),
        ),
        map_features=[
            make_road_feature(1, [0, 4]),
            make_road_feature(2, [3.25, 2.75], [1.499, 2]),
            make_road_feature(3, [1, 1]),
        ]
        + [make_road_feature(4, [0, 4], key="railway")],
    )


def rows(df) -> list[tuple]:
    return sorted(map(tuple, df.collect()), key=repr)


def test_prefix_lookup_excludes_prefixes_matching_multiple_cells(spark, town):
    assert rows(mesh.prefix_lookup(spark, town)) == [
        ("VILA", "DOFIM", cell(5), 1),
        ("VILA", "DOMERCADO", cell(1), 1),
        ("VILA", "DOPORTO", cell(3), 1),
    ]


def test_neighbourhood_lookup_selects_cell_with_most_streets(spark, town):
    assert rows(mesh.neighbourhood_lookup(spark, town)) == [
        ("VILA", "CENTRO", cell(1), 2, 3),
        ("VILA", "ERMO", cell(5), 1, 1),
        ("VILA", "NORTE", cell(2), 1, 2),
    ]


def test_geocoding_error_is_distance_between_cell_centres(spark, town):
    one_cell_distance = pytest.approx(CELL_SPACING)
    assert rows(incidents.geocode_accuracy(spark, town)) == [
        ("exact", 2, 1, one_cell_distance, one_cell_distance),
        ("neighbourhood", 1, 1, 0, 0),
        ("none", 2, 0, None, None),
        ("prefix", 1, 0, one_cell_distance, one_cell_distance),
    ]


def test_unmatched_addresses_include_failure_reason(spark, town):
    assert rows(incidents.unplaced_addresses(spark, town)) == [
        ("ALDEIA", "CENTRO", "city_not_in_mesh", 1, 1, 2),
        (UNKNOWN, "CENTRO", "no_city", 1, 0, 2),
        ("VILA", UNKNOWN, "no_neighbourhood", 1, 1, 2),
        ("VILA", "NORT", "neighbourhood_not_in_mesh", 1, 1, 5),
        ("VILA", "SUL", "neighbourhood_not_in_mesh", 3, 1, 6),
    ]


def test_alias_suggestions_include_unknown_names_without_candidates(spark, town):
    assert rows(incidents.suggest_place_aliases(spark, town)) == [
        ("ALDEIA", "CENTRO", None, None, 0, 0, 1),
        ("VILA", "NORT", "VILA", "NORTE", 2, 3, 1),
        ("VILA", "SUL", None, None, 0, 0, 3),
    ]


def test_crime_rates_use_cell_neighbourhood_and_household_count(spark, town):
    assert rows(incidents.neighbourhood_crime_rates(spark, town)) == [
        ("VILA", "CENTRO", 2024, 500, 3, 9, 6, 2),
        ("VILA", "ERMO", 2024, 0, 1, 2, None, None),
        ("VILA", "NORTE", 2024, 100, 3, 6, 30, 1),
    ]


def test_road_score_is_weighted_by_length_in_each_cell(spark, town):
    def approx_metres(steps: float):
        return pytest.approx(steps * CELL_SPACING)

    assert rows(incidents.score_roads(spark, town)) == [
        (1, approx_metres(4), approx_metres(2), pytest.approx((5 + 2) / 4), cell(1)),
        (
            2,
            approx_metres(1.001),
            approx_metres(0.501),
            pytest.approx((2 * 0.5 + 5 * 0.001) / 1.001),
            cell(3),
        ),
        (3, 0, 0, None, None),
    ]


def test_months_without_reports_are_zero_filled(spark, tmp_path):
    days = ["2021-12-31", "2022-01-05", "2022-01-06", *["2023-01-09"] * 3, "2023-02-01"]
    records = make_reports(
        *(make_report(None, None, dataocorrencia=day) for day in days)
    )
    data_dir = write_tables(tmp_path, police_reports=records)
    assert sorted(
        reports.monthly_city_trends(spark, data_dir).drop("city").collect()
    ) == [
        (date(2022, 1, 1), 2, 4, None, None),
        *((date(2022, month, 1), 0, 0, None, None) for month in range(2, 13)),
        (date(2023, 1, 1), 3, 6, 2, 50),
        (date(2023, 2, 1), 1, 2, 0, None),
    ]


def test_duplicate_reports_count_once_at_max_severity(spark, tmp_path):
    report_offences = [
        ("a1", "Furto"),
        ("a1", "Furto"),
        (" A1", "Roubo"),
        ("b2", "Furto"),
        (None, "Roubo"),
    ]
    records = make_reports(
        *({"num_bo": number, "rubrica": offence} for number, offence in report_offences)
    )
    audit_df = reports.repeated_report_audit(
        spark, write_tables(tmp_path, police_reports=records)
    )
    assert audit_df.collect() == [(2024, 1, 4, 2, 1, 1, 11, 7)]


def test_hotspots_use_previous_year_ranking_and_break_ties_by_cell_id(spark):
    crimes = [
        (2022, "b", 5),
        (2022, "a", 5),
        (2022, "c", 1),
        (2025, "a", 1),
        (None, "a", 1),
    ]
    crimes += [(2023, "a", 1), (2023, "a", 1), (2023, "b", 3), (2023, "d", 5)]
    df = create_small_dataframe(
        spark, crimes, "event_year int, cell string, label_peso_risco double"
    )
    assert sorted(evaluation.hotspot_hit_rate(df, [25, 50]).collect()) == [
        (2023, 25, 3, 1, 4, 2, 0.2, 0.5),
        (2023, 50, 3, 2, 4, 3, 0.5, 0.8),
    ]


def test_feature_drift_compares_distributions_of_non_null_values(spark):
    values = [("a", 1.0)] * 8 + [("b", 2.0)] * 8 + [("b", None)]
    values += [("a", 1.0000001), ("c", 3.0), ("c", 3.0)]
    records = [
        (i, date(2024, 1, 1) + timedelta(i), 1, *row) for i, row in enumerate(values)
    ]
    schema = "row_id int, dataocorrencia date, label_peso_risco double, cell string, fs_x double"
    df = create_small_dataframe(spark, records, schema).selectExpr(
        "*", "if(row_id < 5, 1, NULL) AS fs_early"
    )
    assert rows(evaluation.feature_drift(df)) == [
        ("cell", 17, 0, 3, 0, 2, pytest.approx(2 / 3)),
        ("fs_early", 5, 12, 0, 3, None, None),
        ("fs_x", 16, 1, 3, 0, None, pytest.approx(2 / 3)),
    ]
    assert rows(evaluation.feature_drift(df.limit(0)))[0] == (
        "cell",
        0,
        0,
        0,
        0,
        0,
        None,
    )


def test_sketch_estimates_stay_within_error_bounds_on_large_input(spark):
    num_rows = 120_000
    df = spark.range(num_rows).selectExpr(
        "int(2023 + id % 2) AS ano_arquivo",
        "concat('B', id div 4) AS num_bo",
        "concat('Rua N', id % 30001) AS logradouro",
        "format_string('%.3f', -20D - id div 200 % 200 / 100) AS latitude",
        "format_string('%.3f', -45D - id % 200 / 100) AS longitude",
        "'1900-01-01' AS dataocorrencia",
        f"string(date'1900-01-01' + int(id div 2 * 7919 % {num_rows // 2})) AS dataregistro",
        *(f"'Vila' AS {name}" for name in ("municipio", "bairro", "rubrica")),
    )
    exact = {"TOTAL": (60_000, 40_000, 30_001)}
    exact |= dict.fromkeys(["2023", "2024"], (30_000, 20_000, 30_001))
    estimates = {
        row.scope: row[3:] for row in monitoring.estimate_city_coverage(df).collect()
    }
    assert (
        exact
        != estimates
        == {scope: pytest.approx(exact[scope], rel=0.05) for scope in exact}
    )

    # Each year's n rows contain every delay from 0 to n - 1 once, so a delay equals its rank.
    delays = monitoring.estimate_reporting_delay(df).collect()
    ranks = [quantile * num_rows / 2 for quantile in (0.5, 0.9, 0.99)]
    assert [row[3:] for row in delays] == [
        pytest.approx(ranks, abs=0.001 * num_rows / 2)
    ] * 2
