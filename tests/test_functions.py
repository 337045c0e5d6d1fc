"""Tests for column expressions, using synthetic boundary values for each rule."""

from __future__ import annotations

import hashlib
import math
import random
import re
import unicodedata
from datetime import date

import pytest
from pyspark.sql.functions import col, expr, struct

from riskmesh.functions import alerts, dates, geometry, hexgrid, numbers, offences, text
from riskmesh.functions.privacy import Secrets, pseudonym
from tests.support import evaluate, geom, square

UNKNOWN = text.UNKNOWN


def assert_cases(spark, expression, cases: dict, schema: str = "v string") -> None:
    assert dict(zip(cases, evaluate(spark, expression, cases, schema))) == cases


def test_clean_text_strips_accents_without_retrimming(spark):
    cases = {
        "Roubo (art. 157)": "ROUBO ART. 157 ",
        "\xa0\tPraça  da Sé\n": "PRACA DA SE",
        "Sa\N{COMBINING TILDE}o": "SA O",
        "Straße_1/2:3-4": "STRASSE_1/2:3-4",
        "": "",
        None: "NAO INFORMADO",
    }
    assert_cases(spark, text.clean_text("v"), cases)


def test_place_keys(spark):
    cases = {
        "S.Paulo": "SAO PAULO",
        "s paulo s paulo": "SAO PAULO SAO PAULO",
        "S. Bernardo": "SAO BERNARDO DO CAMPO",
        "S.Bernardo do Campo": "SAO BERNARDO DO CAMPO",
        "Campos Paulo": "CAMPOS PAULO",
        "null!": "NULL",
        **dict.fromkeys(
            [None, "", "0", ".", "---", " NaN\t", "Não informado"], UNKNOWN
        ),
    }
    assert_cases(spark, text.place_key("v"), cases)
    assert_cases(
        spark,
        text.is_unknown("v"),
        {value: key == UNKNOWN for value, key in cases.items()},
    )


def test_label_key_matches_place_key(spark):
    labels = ["S CAETANO", "S A", "0", "NULL", "NAO INFORMADO", "NAN 1", UNKNOWN]
    keys = evaluate(spark, text.place_key("v"), labels)
    assert evaluate(spark, text.label_key("v"), labels) == keys


def test_street_keys_and_prefixes(spark):
    cases = {
        "Av. Sto. Amaro": "SANTO AMARO",
        "Rua R": "RUA",
        "R": "RUA",
        "Avenida Marginal Tietê": "MARGINAL TIETE",
        "Via Pública": UNKNOWN,
        "Vedação de endereço": UNKNOWN,
        None: UNKNOWN,
    }
    assert_cases(spark, text.street_key(text.place_key("v")), cases)
    prefixes = {"BRIGADEIRO FARIA LIMA": "BRIGADEIRO", "DA PAZ": "DAPAZ", UNKNOWN: None}
    assert_cases(spark, text.street_prefix(col("v")), prefixes)


def test_normalise_label_matches_unicode_decomposition(spark):
    def normalise(name: str) -> str:
        chars = unicodedata.normalize("NFKD", name)
        stripped = "".join(
            char for char in chars if not unicodedata.category(char).startswith("M")
        )
        return re.sub("[^A-Z0-9]+", " ", stripped.upper()).strip()

    code_points = [
        *range(1, 0x530),
        *range(0x1E00, 0x2500),
        *range(0xFB00, 0xFB07),
        0x1D400,
        0x1F4CD,
    ]
    cases = {
        name: normalise(name) for name in (f"a{chr(code)}b" for code in code_points)
    }
    cases |= {
        "Santa Bárbara d'Oeste": "SANTA BARBARA D OESTE",
        "Não informado": "NAO INFORMADO",
    }
    cases |= dict.fromkeys([None, "", "None", "nan", " . "], UNKNOWN)
    assert_cases(spark, text.normalise_label("v"), cases)


def test_parse_sector_code(spark):
    code = "355030801000001"
    assert_cases(
        spark,
        text.parse_sector_code("v"),
        {f"{code}.0": code, f"{code}P9": code, "1.0.0": "10"},
    )


def test_date_parsing(spark):
    expected = date(2024, 3, 5)
    valid = ["2024-03-05 00:00:00", "05/03/2024 10:00", "5/3/2024", "\xa02024-3-5 "]
    invalid = [
        "5/3/2024 10:00",
        "31/02/2024",
        "05.03.2024",
        "45356",
        "0000-01-01",
        "",
        None,
    ]
    assert_cases(
        spark,
        dates.parse_date("v"),
        dict.fromkeys(valid, expected) | dict.fromkeys(invalid),
    )
    assert_cases(
        spark,
        dates.parse_iso_date("v"),
        {"2024-03-05": expected} | dict.fromkeys(valid),
    )


def test_day_period_uses_earliest_match_from_hour_or_text(spark):
    cases = {
        ("20:00", "pela manhã"): "MANHA",
        ("03:00", "à noite"): "MADRUGADA",
        ("830", None): "INCERTO",
        ("24h", "de tarde"): "TARDE",
        (None, None): "INCERTO",
    }
    assert_cases(spark, dates.day_period("t", "w"), cases, "t string, w string")


def test_parse_hour(spark):
    cases = {
        "830": 8,
        "1:30:00": 1,
        "7": 7,
        "23h59": 23,
        "24:00": None,
        "--": None,
        None: None,
    }
    assert_cases(spark, dates.parse_hour("v"), cases)


def test_number_parsing_and_rounding(spark):
    invalid = dict.fromkeys(["1.204,5", "X", "NaN", "Infinity", "1d", ".", "", None])
    assert_cases(
        spark,
        numbers.parse_decimal("v"),
        {"12,5": 12.5, "-3": -3.0, "0.25": 0.25} | invalid,
    )
    coordinates = {
        "-23,55°": -23.55,
        " -23.5 ": -23.5,
        "-23": None,
        "x,-23,5": None,
        None: None,
    }
    assert_cases(spark, numbers.parse_coordinate("v"), coordinates)
    rounding_cases = {
        1.005: 1.01,
        2.675: 2.68,
        0.1 + 0.2 + 0.005: 0.31,
        1.0049: 1.0,
        None: None,
    }
    assert_cases(spark, numbers.round_half_up(col("v"), 2), rounding_cases, "v double")


def test_offence_victim_profile_and_severity(spark):
    normalised = text.fold("v")
    cases = {
        "Roubo de veículo": ("MOTORISTA", 5.0),
        "furto - celular": ("PEDESTRE", 2.0),
        "Roubo seguido de morte (art.\n121)": ("GERAL", 10.0),
        "Homicídio": ("GERAL", 1.0),
        None: ("GERAL", 1.0),
    }
    assert_cases(
        spark,
        struct(offences.victim_profile(normalised), offences.severity(normalised)),
        cases,
    )


def test_points_map_to_cell_with_nearest_centre(spark):
    rng = random.Random(1)
    points = [(rng.uniform(-90, 90), rng.uniform(-180, 180)) for _ in range(3000)]
    points += [(0.0, 0.0), (-23.5, 0.0), (0.0, -46.0), (-90.0, -180.0), (90.0, 180.0)]
    xy_and_cell = struct(
        *hexgrid.project("lat", "lon"), hexgrid.latlon_to_cell_id("lat", "lon")
    )
    for x, y, cell in evaluate(spark, xy_and_cell, points, "lat double, lon double"):
        assert re.fullmatch("a9[0-9a-f]{13}", cell)
        q, r = (axis - 2**25 for axis in divmod(int(cell[2:], 16), 2**26))
        centre_distance, *neighbour_distances = (
            math.hypot(
                201 * math.sqrt(3) * (q + dq + (r + dr) / 2) - x, 301.5 * (r + dr) - y
            )
            for dq, dr in ((0, 0), *hexgrid.NEIGHBOUR_STEPS)
        )
        assert centre_distance <= min(neighbour_distances) + 1e-6


def evaluate_geometry(spark, segment_fn, expression, *shapes):
    df = spark.createDataFrame(
        [(shape,) for shape in shapes], f"g {geometry.GEOMETRY_TYPE}"
    )
    return [
        row[0]
        for row in df.withColumn("p", segment_fn("g")).select(expression).collect()
    ]


def test_line_centroid_is_length_weighted_and_keeps_paths_separate(spark):
    two_lines = geom(
        "MULTILINESTRING", [(0.0, 0.0), (3.0, 0.0)], [(10.0, 4.0), (11.0, 4.0)]
    )
    zero_length = geom("LINESTRING", [(2.0, 5.0), (2.0, 5.0)])
    actual = evaluate_geometry(
        spark, geometry.segments, geometry.line_centroid("p"), two_lines, zero_length
    )
    assert actual == [(3.75, 1.0), (2.0, 5.0)]


def test_area_centroid_subtracts_holes(spark):
    with_hole = geom("POLYGON", square(0.0, 0.0, 4.0), square(0.0, 0.0, 2.0)[::-1])
    unclosed = geom("POLYGON", square(1.0, 1.0, 2.0)[:-1])
    zero_area = geom("POLYGON", square(0.1, 0.2, 0.7), square(0.1, 0.2, 0.7)[::-1])
    centroid = geometry.area_centroid("p")
    actual = evaluate_geometry(
        spark, geometry.ring_edges, centroid, with_hole, unclosed, zero_area
    )
    assert actual == [pytest.approx((7 / 3, 7 / 3)), (2.0, 2.0), (0.1, 0.2)]


def test_line_can_intersect_box_with_no_vertex_inside(spark):
    cases = {
        ((-1.0, 0.5), (2.0, 0.5)): True,
        ((-1.0, 1.0), (1.0, -1.0)): True,
        ((-1.0, 0.9), (0.9, -1.0)): False,
        ((1.0, 1.0),): True,
        ((2.0, 0.5), (3.0, 0.5)): False,
    }
    intersects = geometry.intersects_box("p", geometry.Box(0.0, 0.0, 1.0, 1.0))
    actual = evaluate_geometry(
        spark, geometry.segments, intersects, *(geom("LINE", line) for line in cases)
    )
    assert actual == list(cases.values())


def test_risk_score_calibration(spark):
    raw_score = col("v")
    cases = {1.0: 0.5, 2.0: 5.25, 3.0: 10.0, 1.5: 2.88, 9.0: 10.0, None: None}
    assert_cases(spark, alerts.ScoreRange(1.0, 3.0).risk(raw_score), cases, "v double")
    assert_cases(
        spark,
        alerts.ScoreRange(3.0, 3.0).risk(raw_score),
        {3.0: 3.0, 12.0: 10.0, 0.1: 0.5},
        "v double",
    )


def test_dashboard_labels(spark):
    labels = alerts.risk_labels_sql("risk", "label", "future")
    cases = {
        (7.0, 0.0, True): (4.9, 1, "1 - CRÍTICO", "PREVISÃO", "N/A (Previsão)"),
        (5.0, 10.0, False): (2.5, 1, "2 - ALTO", "HISTÓRICO REAL", "FALSO NEGATIVO"),
        (3.5, 2.0, False): (1.23, 0, "3 - MODERADO", "HISTÓRICO REAL", "ALTA PRECISÃO"),
        (3.51, 2.0, False): (
            1.23,
            0,
            "3 - MODERADO",
            "HISTÓRICO REAL",
            "FALSO POSITIVO",
        ),
        (0.5, 2.0, False): (0.03, 0, "4 - BAIXO", "HISTÓRICO REAL", "ALTA PRECISÃO"),
        (None, 2.0, False): (None, 0, "4 - BAIXO", "HISTÓRICO REAL", "FALSO NEGATIVO"),
    }
    labels_struct = struct(*map(expr, labels.values()))
    assert_cases(
        spark, labels_struct, cases, "risk double, label double, future boolean"
    )


def test_secrets_are_required_and_hidden_from_plans_and_repr(spark, capsys):
    # Dummy secrets for testing.
    secrets = Secrets("made-up-pepper", "made-up-salt")
    hashed = spark.range(1).select(
        pseudonym(spark, col("id").cast("string"), secrets.pepper)
    )
    assert hashed.collect()[0][0] == hashlib.sha256(b"0made-up-pepper").hexdigest()
    hashed.explain("extended")
    hashed.explain("formatted")
    assert "made-up" not in capsys.readouterr().out + repr(secrets)
    with pytest.raises(ValueError):
        Secrets("", "made-up-salt")
    with pytest.raises(ValueError):
        pseudonym(spark, "id", "")
