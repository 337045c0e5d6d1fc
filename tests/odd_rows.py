"""Sample tables extended with edge-case rows. All of these rows are synthetic test data."""

from __future__ import annotations

import random
from datetime import date
from pathlib import Path

from riskmesh.sources.tables import SCHEMAS
from tests.support import geom, read_rows, square, write_tables

NON_NULLABLE_COLUMNS = {
    "ano_arquivo",
    "published_at",
    "data_extracao",
    "ano",
    "feature_type",
}
UNIQUE_KEYS = {
    "police_reports": "row_id",
    "street_faces": "face_id",
    "neighbourhood_shapes": "shape_id",
    "sector_shapes": "id_setor",
    "postcodes": "cep",
    "map_features": "feature_id",
    "map_nodes": "node_id",
}
PASSTHROUGH_TABLES = ("way_nodes", "landed_files")

EDGE_CASE_TEXTS = [
    "",
    " \t\xa0",
    " null\n",
    "NULL!",
    "Não  informado",
    "desconhecido",
    "0",
    ".",
    "S.Bernardo do Campo / s caetano",
    "R R AV r",
    "Rua",
    "Rodovia Pública",
    "Straße ñ Sa\N{COMBINING TILDE}o 📍",
    "art.\n157 vei\N{COMBINING ACUTE ACCENT}culo",
    "mânhã e noite",
    "o'x\\%`",
    "Av. " + "Sto. Amaro " * 900,
]
EDGE_CASE_DATES = [
    "\xa02024-3-5\t",
    "2024-3-5 10:00",
    "5/3/2024",
    "5/3/20245",
    "05/03/20245",
    "2024-02-30",
    "29/02/2023",
    "0000-01-01",
    "1500-03-01",
    "9999-12-31",
    "2024/03/05",
]
EDGE_CASE_TIMES = ["830", "1:30:00", "7", "24:00", "99", "h", "às 05h", "12345678"]
EDGE_CASE_POINTS = [
    ("-23,55", "-46,63"),
    ("1,-23,5", "-46.6"),
    ("lat -23.5 s", "--46.6"),
    ("-10.0", "-46.6"),
    ("-90.0", "180.0"),
    ("-90.1", "-46.6"),
    ("-23.5", "-180.1"),
    ("-30.5", "-50.5"),
    ("-30.25", "-50.25"),
    ("-31.0", "-50.5"),
    ("-30.1", "-50.1"),
]
BROKEN_GEOMETRIES = [
    {"kind": None, "paths": None},
    geom("LINESTRING"),
    geom("POINT", []),
    geom("POINT", [(None, -23.5)]),
    geom("POLYGON", [(-46.9, -23.7), (-46.1, None), (-46.5, -23.1)]),
    geom("LINESTRING", [(-46.81, -23.57)]),
    geom("POLYGON", [(-46.82, -23.56)] * 4),
]
POLYGON_WITH_HOLE = geom(
    "POLYGON", square(-51.0, -31.0, 1.0), square(-50.75, -30.75, 0.5)[::-1]
)
HIGHWAY = {
    "feature_type": "lines",
    "all_tags": [None, {"key": "highway", "value": "trunk"}],
}

ROW_OVERRIDES = {
    "police_reports": [
        *(
            {field: text, "latitude": None}
            for text in EDGE_CASE_TEXTS
            for field in (
                "num_bo",
                "municipio",
                "bairro",
                "logradouro",
                "rubrica",
                "periodo_nativo",
            )
        ),
        *({"dataocorrencia": text, "dataregistro": None} for text in EDGE_CASE_DATES),
        *({"horaocorrencia": text} for text in EDGE_CASE_TIMES),
        *({"latitude": lat, "longitude": lon} for lat, lon in EDGE_CASE_POINTS),
    ],
    "street_faces": [
        *({"geom": shape} for shape in BROKEN_GEOMETRIES),
        *({"nm_tip_log": None, "nm_log": text} for text in EDGE_CASE_TEXTS),
    ],
    "census_aggregates": [
        *({"nm_bairro": text} for text in EDGE_CASE_TEXTS),
        *(
            {"v0001": text, "v0002": text}
            for text in ("NaN", "1.204,5", "-3,5", ",5", "")
        ),
    ],
    "neighbourhood_shapes": [
        {"geom": shape}
        for shape in (*BROKEN_GEOMETRIES, POLYGON_WITH_HOLE, POLYGON_WITH_HOLE)
    ],
    "sector_shapes": [
        {"geometria": shape, "id_uf": "35"}
        for shape in (*BROKEN_GEOMETRIES, POLYGON_WITH_HOLE)
    ],
    "company_registry": [
        *(
            {
                "cnae_fiscal_principal": code,
                "sigla_uf": "SP",
                "situacao_cadastral": "02",
            }
            for code in ("", "6", "ab", "AB", "`.", "é+") * 3
        ),
        *[{"data_inicio_atividade": date(2025, 1, 1), "situacao_cadastral": "08"}] * 20,
    ],
    "map_features": [
        *({"geom": shape, "fclass": "police"} for shape in BROKEN_GEOMETRIES),
        *({"geom": shape, **HIGHWAY} for shape in BROKEN_GEOMETRIES),
        {"geom": geom("LINESTRING", [(-53.2, -25.0), (-52.9, -25.4)]), **HIGHWAY},
        {"geom": geom("LINESTRING", [(-53.3, -25.2), (-53.0, -25.5)]), **HIGHWAY},
    ],
}


def write_edge_case_tables(source_dir: str, folder: Path) -> str:
    """Copy the tables, adding duplicates, rows with nulls and rows with `ROW_OVERRIDES` applied."""
    rng, tables = random.Random(7), {}
    for name in SCHEMAS:
        rows = tables[name] = read_rows(source_dir, name)
        if name in PASSTHROUGH_TABLES:
            continue
        nullable = [column for column in rows[0] if column not in NON_NULLABLE_COLUMNS]
        null_overrides = [
            dict.fromkeys(rng.sample(nullable, 2)) for _ in range(len(rows) // 10)
        ]
        overrides = [
            *[{}] * (len(rows) // 10),
            *null_overrides,
            *ROW_OVERRIDES.get(name, ()),
        ]
        new_rows = [rng.choice(rows) | override for override in overrides]
        if key := UNIQUE_KEYS.get(name):
            new_rows = [
                row | {key: type(rows[0][key])(-n)} for n, row in enumerate(new_rows, 1)
            ]
        rows += new_rows
    return write_tables(folder, **tables)
