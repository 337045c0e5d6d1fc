"""Round-trip tests for every landed format. All files are synthetic; some are deliberately corrupt."""

from __future__ import annotations

import csv
import io
import os
from datetime import date, datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit

from riskmesh.functions import hexgrid
from riskmesh.plans import audits, businesses, deliveries, grids, incidents, mesh
from riskmesh.queries import files, incidents_sql, mesh_sql
from riskmesh.sources import census_csv, face_archives, landing, workbooks
from riskmesh.sources.census_csv import CENSUS_FILES, fill_missing_columns
from riskmesh.sources.tables import REPORT_FIELDS, read_table
from tests import file_builders as build
from tests.file_builders import NumberCell
from tests.support import (
    assert_same_rows,
    geom,
    raw_table,
    read_rows,
    collect_rows,
    run_sql,
    square,
    write_tables,
)

LINE = geom("LINESTRING", [(-46.5, -23.5), (-46.4, -23.6)])
LINES = geom("MULTILINESTRING", [(1.0, 2.0), (3.0, 4.0)], [(5.0, 6.0), (7.0, 8.0)])
POLYGON = geom("POLYGON", square(0.0, 0.0, 4.0), square(1.0, 1.0, 1.0))
POINT = geom("POINT", [(-46.5, -23.5)])

CELLS = [
    [" a & b ", None, ""],
    [],
    [
        NumberCell("45356.9", build.DATE),
        NumberCell("0.354166", build.TIME),
        NumberCell("1.50"),
    ],
    [
        NumberCell("59", build.CUSTOM_DATE),
        NumberCell("3", build.CUSTOM_NUMBER),
        *[None] * 24,
        "far",
    ],
]
HEADERS = {
    "plain": [
        ["Nº", "num_bo", "Cidade da rua", "Município", "Rua"],
        ["x", "1", "st", "city"],
        ["x"],
    ],
    "titled": [
        ["Relatório"],
        [],
        ["Bairro"],
        ["Coordenada_X", "Período", "Periodo"],
        ["-1", "n", "y"],
    ],
    "buried": [["title"]] * 21 + [["LATITUDE"], ["-2"]],
}
SHARD = build.shard_bytes(
    [
        {
            "lon": " -46,5\t",
            "lat": "-23.25",
            "cep": " 01",
            "data_inicio_atividade": "2020-02-29",
        },
        {
            "lon": "-46.5",
            "lat": "-23.25",
            "cep": "02",
            "data_inicio_atividade": "29/02/2020",
        },
        {"lon": "-46,5°", "lat": "-23.25", "cep": "03", "data_inicio_atividade": None},
    ]
)
QUOTED_CSV = ' nm_mun ;x;CD_SETOR;cd_setor\r\n"São; ""P""\n";1; 7 ;8;9\r\n\r\n""\r\n'
LANDING = {
    "reports/2023/shared.xlsx": build.xlsx_bytes({"Capa": [["x"]], "data": CELLS}),
    "reports/2023/inline.xlsx": build.xlsx_bytes(
        {"data": CELLS, "cut": CELLS}, True, broken="cut"
    ),
    "reports/2024/headers.xlsx": build.xlsx_bytes(HEADERS),
    "reports/2024/cut.xlsx": build.xlsx_bytes(HEADERS)[:300],
    "reports/24/misplaced.xlsx": build.xlsx_bytes(HEADERS),
    "census/latin.csv": QUOTED_CSV.encode("latin-1"),
    "census/marked.csv": "V0001|V0002|a,b\n1,5|é".encode("utf-8-sig"),
    "census/empty.csv": b"",
    "faces/a.zip": build.zip_bytes(
        {
            "x/1.json": build.feature_collection(
                ({"CD_SETOR": "1P", "NM_LOG": "Sé", "TOT_RES": 3}, LINE),
                ({"TOT_RES": "2.5"}, LINES),
                ({"TOT_RES": "n/d"}, None),
                (None, None),
            ),
            "x/2.json": build.feature_collection(({}, LINE))[:-5],
            "x/notes.txt": "not JSON",
        }
    ),
    "faces/cut.zip": b"PK",
    "layers/a.b.shp": build.shp_bytes([POLYGON, None, POINT]),
    "layers/a.b.dbf": build.dbf_bytes(
        ["x", "NM_MUN", "fclass"], [("", " Sé ", ""), ("", "", ""), ("", "", "bar")]
    ),
    "layers/cut.shp": build.shp_bytes([POINT, POINT])[:-28],
    "layers/cut.dbf": build.dbf_bytes(["fclass"], [("bar",), ("bar",)]),
    "layers/alone.shp": build.shp_bytes([POINT]),
    "layers/orphan.dbf": build.dbf_bytes(["fclass"], [("bar",)]),
    "businesses/1/a.parquet": SHARD,
    "businesses/2/deep/again.parquet": SHARD,
    "businesses/numbers.parquet": build.shard_bytes(
        [{"lat": 1e-7, "lon": 2.0}, {"lat": None, "lon": 2.0}]
    ),
    "businesses/1/cut.parquet": SHARD[:-9],
    "businesses/1/b.parquet.tmp": SHARD,
}


def make_landed_rows(contents: dict[str, bytes]) -> list[dict]:
    landed_at = datetime(2025, 1, 1)
    return [
        {"file_path": path, "landed_at": landed_at, "content": data}
        for path, data in contents.items()
    ]


@pytest.fixture(scope="module")
def folder(tmp_path_factory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("landing"), landed_files=make_landed_rows(LANDING)
    )


def test_shared_and_inline_strings_parse_identically(spark, folder):
    rows = (
        files.read_workbook_sheets(spark, folder)
        .filter("file_path LIKE '%/2023/%'")
        .collect()
    )
    expected = {
        1: [" a & b ", None, ""],
        3: ["2024-03-05", "08:30:00", "1.50"],
        4: ["1900-02-28", "3", *[None] * 24, "far"],
    }
    assert sorted(rows) == [
        (f"reports/2023/{name}.xlsx", "data", *row)
        for name in ("inline", "shared")
        for row in expected.items()
    ]


def test_header_maps_to_last_unassigned_matching_field(spark, folder):
    assert sorted(
        row[1:] for row in files.resolve_sheet_headers(spark, folder).collect()
    ) == [
        ("plain", "logradouro", 1, 3, "Cidade da rua"),
        ("plain", "municipio", 1, 4, "Município"),
        ("plain", "num_bo", 1, 2, "num_bo"),
        ("titled", "latitude", 4, 1, "Coordenada_X"),
        ("titled", "periodo_nativo", 4, 3, "Periodo"),
    ]


def test_unions_sheets_with_different_layouts(spark, folder):
    def report(sheet: str, row_no: int, **fields: str) -> dict:
        key = {
            "file_path": "reports/2024/headers.xlsx",
            "sheet": sheet,
            "row_no": row_no,
        }
        return key | {"ano_arquivo": 2024} | dict.fromkeys(REPORT_FIELDS) | fields

    expected = [
        report("plain", 2, num_bo="1", logradouro="st", municipio="city"),
        report("plain", 3),
        report("titled", 5, latitude="-1", periodo_nativo="y"),
    ]
    assert_same_rows(files.read_workbook_reports(spark, folder), expected)


def test_every_skipped_workbook_and_sheet_has_a_reason(spark, folder):
    skipped = workbooks.read_reports(
        read_table(spark, folder, "landed_files")
    ).skipped.collect()
    assert {
        (Path(path).stem, part): reason.split(":")[0] for path, part, reason in skipped
    } == {
        ("cut", None): "BadZipFile",
        ("inline", "cut"): "ParseError",
        ("inline", "data"): "no header",
        ("shared", "data"): "no header",
        ("headers", "buried"): "no header",
    }


def test_reads_census_files(spark, folder):
    assert sorted(files.read_census_csv(spark, folder).collect()) == [
        ("census/latin.csv", 1, " 7 ", 'São; "P"\n', *[None] * 5),
        ("census/latin.csv", 2, *[None] * 7),
        ("census/marked.csv", 1, *[None] * 5, "1,5", "é"),
    ]


def test_census_record_numbers_are_consistent_across_splits(spark, monkeypatch):
    monkeypatch.setattr(landing, "_BYTES_PER_SHARE", 300)
    monkeypatch.setattr(census_csv, "_BYTES_PER_STRIPE", 200)
    content = "cd_setor\n" + "".join(f'"{number}\n"\n\n' for number in range(1, 201))
    landed_df = raw_table(
        spark, "landed_files", make_landed_rows({"census/large.csv": content.encode()})
    )
    rows = (
        landing.decode(landed_df, CENSUS_FILES)
        .rows.select("record_no", "cd_setor")
        .collect()
    )
    assert sorted(rows) == [(number, f"{number}\n") for number in range(1, 201)]


def test_fills_missing_census_columns_but_not_empty_fields(spark, folder):
    census_df = landing.decode(
        read_table(spark, folder, "landed_files"), CENSUS_FILES
    ).rows
    filled_rows = sorted(fill_missing_columns(census_df).collect())
    assert [(row.nm_mun, row.v0001) for row in filled_rows[1:]] == [
        (None, "0"),
        ("DESCONHECIDO", "1,5"),
    ]


def test_reads_face_archives(spark, folder):
    rows = sorted(
        tuple(row.values())[1:]
        for row in collect_rows(files.read_face_archives(spark, folder))
    )
    assert rows == [
        ("x/1.json", 1, "1P", None, "Sé", 3.0, LINE),
        ("x/1.json", 2, None, None, None, 2.5, LINES),
        ("x/1.json", 3, *[None] * 5),
        ("x/1.json", 4, *[None] * 5),
    ]


def test_archive_members_are_read_once_across_splits(spark, monkeypatch):
    monkeypatch.setattr(landing, "_BYTES_PER_SHARE", 500)
    members = {f"{n}.json": build.feature_collection(({}, LINE)) for n in range(25)}
    archives = {
        "faces/large.zip": build.zip_bytes(members),
        "faces/junk.zip": b"junk" * 999,
    }
    faces_df, skipped_df = face_archives.read_faces(
        raw_table(spark, "landed_files", make_landed_rows(archives))
    )
    assert sorted(row.member for row in faces_df.collect()) == sorted(members)
    assert skipped_df.count() == 1


@pytest.mark.parametrize("bytes_per_share", [2_000, 1 << 30])
def test_chunked_sheet_read_is_all_or_nothing(spark, monkeypatch, bytes_per_share):
    monkeypatch.setattr(landing, "_BYTES_PER_SHARE", bytes_per_share)
    monkeypatch.setattr(workbooks, "_BYTES_PER_SPAN", 100)
    data_rows = [[str(number)] for number in range(400)]
    sheets = {
        "long": [["title"], ["LATITUDE"], *data_rows],
        "short": [["LATITUDE"], ["x" * 999]],
        "late header": [*data_rows[:30], ["LATITUDE"], *data_rows],
        "bad cell": [["LATITUDE"], *data_rows, [NumberCell("<")], *data_rows],
    }
    content = build.xlsx_bytes(sheets, inline=True)
    landed_df = raw_table(
        spark, "landed_files", make_landed_rows({"reports/2024/large.xlsx": content})
    )
    reports_df, skipped_df = workbooks.read_reports(landed_df)
    assert sorted(reports_df.select("sheet", "row_no", "latitude").collect()) == [
        *(("long", number + 3, str(number)) for number in range(400)),
        ("short", 2, "x" * 999),
    ]
    assert sorted(row.part for row in skipped_df.collect()) == [
        "bad cell",
        "late header",
    ]
    assert audits.audit_landed_files(landed_df).first()[3:] == (
        "partial",
        402 + 2 + 431,
    )


def test_reads_shapefile_layers(spark, folder):
    rows = sorted(
        tuple(row.values())
        for row in collect_rows(files.read_shapefile_layers(spark, folder))
    )
    assert rows == [
        ("layers/a.b", 1, " Sé", None, None, POLYGON),
        ("layers/a.b", 2, None, None, None, None),
        ("layers/a.b", 3, None, None, "bar", POINT),
    ]


def test_compaction_casts_types_and_preserves_duplicates(spark, folder):
    rows = files.compact_business_fragments(spark, folder)
    rows = (
        rows.select("cep", "data_inicio_atividade", "lat", "lon")
        .orderBy("cep")
        .collect()
    )
    assert rows == [
        (None, None, pytest.approx(1e-7), 2.0),
        *[(" 01", date(2020, 2, 29), -23.25, -46.5)] * 2,
        *[("02", None, -23.25, -46.5)] * 2,
    ]


def test_compaction_writes_a_file_per_group_of_readable_shards(spark, folder, lake):
    for _ in range(2):
        compacted_df = businesses.compact_shards(
            read_table(spark, folder, "landed_files"), lake, 2
        )
    output_files = list(Path(lake.path(businesses.COMPACTED)).glob("*.parquet"))
    assert (compacted_df.count(), len(output_files)) == (5, 2)
    assert (
        pq.read_metadata(output_files[0]).row_group(0).column(0).compression == "ZSTD"
    )
    assert (
        lake.read_audit("skipped_shards").first().file_path
        == "businesses/1/cut.parquet"
    )


def test_audit_covers_every_landed_file(spark, folder):
    expected = {
        "reports/2023/shared.xlsx": ("workbook", "read", 3),
        "reports/2023/inline.xlsx": ("workbook", "partial", 3),
        "reports/2024/headers.xlsx": ("workbook", "read", 30),
        "reports/2024/cut.xlsx": ("workbook", "unreadable", 0),
        "census/latin.csv": ("census", "read", 2),
        "census/marked.csv": ("census", "read", 1),
        "census/empty.csv": ("census", "read", 0),
        "faces/a.zip": ("faces", "partial", 4),
        "faces/cut.zip": ("faces", "unreadable", 0),
        "layers/a.b.shp": ("layer", "read", 3),
        "layers/cut.shp": ("layer", "unreadable", 0),
        "layers/alone.shp": ("layer", "unreadable", 0),
        "businesses/1/a.parquet": ("businesses", "read", 3),
        "businesses/2/deep/again.parquet": ("businesses", "read", 3),
        "businesses/numbers.parquet": ("businesses", "read", 2),
        "businesses/1/cut.parquet": ("businesses", "unreadable", 0),
    }
    audit_rows = files.audit_landed_files(spark, folder).collect()
    assert sorted(row.file_path for row in audit_rows) == sorted(LANDING)
    for path, kind, size, status, record_count in audit_rows:
        assert (kind, status, record_count) == expected.get(
            path, ("other", "ignored", 0)
        )
        assert size == len(LANDING[path])


def test_lists_all_unreadable_inputs(spark, folder):
    skipped = files.skipped_deliveries(spark, folder).collect()
    assert sorted(
        (row.file_path, row.part, row.reason.split(":")[0]) for row in skipped
    ) == [
        ("businesses/1/cut.parquet", None, "ArrowInvalid"),
        ("faces/a.zip", "x/2.json", "JSONDecodeError"),
        ("faces/cut.zip", None, "BadZipFile"),
        ("layers/alone.shp", None, "FileNotFoundError"),
        ("layers/cut.shp", None, "ValueError"),
        ("layers/orphan.shp", None, "FileNotFoundError"),
        ("reports/2023/inline.xlsx", "cut", "ParseError"),
        ("reports/2024/cut.xlsx", None, "BadZipFile"),
    ]


def test_read_folder_matches_landed_files_table(spark, tmp_path):
    hidden_or_empty_files = {
        "businesses/_b.parquet": b"b",
        ".staging/c": b"c",
        "_none": b"",
        "census/none": b"",
    }
    contents = LANDING | hidden_or_empty_files
    for path, data in contents.items():
        (tmp_path / "a b" / path).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / "a b" / path).write_bytes(data)
        os.utime(tmp_path / "a b" / path, (1e9, 1e9))
    landed_at = datetime(2001, 9, 9, 1, 46, 40)
    actual = sorted(landing.read_folder(spark, str(tmp_path / "a b")).collect())
    assert actual == [(*file, landed_at) for file in sorted(contents.items())]


def test_only_a_line_feed_ends_a_census_record(spark, tmp_path):
    content = b'cd_setor;nm_mun;nm_bairro\r\n1;A\rB;C\r\n2;"D\r\nE";\rF\n'
    folder = write_tables(
        tmp_path, landed_files=make_landed_rows({"census/a.csv": content})
    )
    census_df = files.read_census_csv(spark, folder).select(
        "record_no", "nm_mun", "nm_bairro"
    )
    assert sorted(census_df.collect()) == [(1, "A\rB", "C"), (2, "D\r\nE", "\rF")]


def test_poi_grid_counts_valid_points_from_complete_layers(spark, lake):
    out_of_range_point = geom("POINT", [(-4650000.0, -23.5)])
    records = [
        (POINT, "bar"),
        (POINT, "bar"),
        (POINT, "police"),
        (POINT, "Bar"),
        (POINT, "school"),
    ]
    records += [(out_of_range_point, "bank"), (None, "fuel"), (POLYGON, "hospital")]
    shapes, classes = zip(*records)
    shp = build.shp_bytes(shapes)
    dbf = build.dbf_bytes(["fclass"], list(zip(classes)))
    layers = {"a.shp": shp, "a.dbf": dbf, "b.shp": shp, "b.dbf": dbf, "alone.shp": shp}
    landed_rows = make_landed_rows(
        {f"layers/{name}": content for name, content in layers.items()}
    )
    grid_df = grids.build_poi_grid_from_files(
        raw_table(spark, "landed_files", landed_rows), lake
    )
    (cell,) = (
        spark.range(1)
        .select(hexgrid.latlon_to_cell_number(lit(-23.5), lit(-46.5)))
        .first()
    )
    expected_counts = {"police": 2, "hospital": 0, "bar": 4, "bank": 0, "fuel": 0}
    assert collect_rows(grid_df) == [{"cell_number": cell, **expected_counts}]
    invalid_points_df = lake.read_audit("impossible_points").select(
        "layer", "record_no"
    )
    assert sorted(invalid_points_df.collect()) == [("layers/a", 6), ("layers/b", 6)]
    assert lake.read_audit("skipped_layers").first().file_path == "layers/alone.shp"


def test_mesh_from_files_matches_mesh_from_tables(spark, small_dir, tmp_path):
    census = read_rows(small_dir, "census_aggregates")
    csv_buffer = io.StringIO()
    csv.writer(csv_buffer).writerows([census[0], *(row.values() for row in census)])
    faces = sorted(
        read_rows(small_dir, "street_faces"), key=lambda face: face["face_id"]
    )
    faces = [
        ({name.upper(): face[name] for name in face}, face["geom"]) for face in faces
    ]
    shapes = read_rows(small_dir, "neighbourhood_shapes")
    names = [(shape["nm_mun"], shape["nm_bairro"]) for shape in shapes]
    contents = {
        "census/all.csv": csv_buffer.getvalue().encode(),
        "faces/all.zip": build.zip_bytes(
            {"all.json": build.feature_collection(*faces)}
        ),
        "layers/all.shp": build.shp_bytes([shape["geom"] for shape in shapes]),
        "layers/all.dbf": build.dbf_bytes(["NM_MUN", "NM_BAIRRO"], names),
        "businesses/all.parquet": build.shard_bytes(
            run_sql(mesh_sql.EXPORT_BUSINESSES, small_dir)
        ),
    }
    mesh_df = files.build_mesh_from_files(
        spark, write_tables(tmp_path, landed_files=make_landed_rows(contents))
    )
    assert_same_rows(mesh_df, run_sql(mesh_sql.MESH_SUMMARY, small_dir))


def test_mesh_requires_census_faces_and_boundaries(spark, lake):
    faces_only_df = raw_table(
        spark, "landed_files", make_landed_rows({"faces/a.zip": LANDING["faces/a.zip"]})
    )
    with pytest.raises(FileNotFoundError, match="census, layers"):
        mesh.build_mesh_from_files(faces_only_df, lake)


def test_incidents_from_workbooks_match_incidents_from_report_table(
    spark, small_dir, tmp_path
):
    reports_by_year = {}
    for report in read_rows(small_dir, "police_reports"):
        reports_by_year.setdefault(report["ano_arquivo"], []).append(report)
    headers = [
        *REPORT_FIELDS[:4],
        "DT_OCORR",
        "DT_REGISTRO",
        "HR_OCORR",
        *REPORT_FIELDS[7:],
    ]
    contents = {
        f"reports/{year}/all.xlsx": build.xlsx_bytes(
            {
                "all": [
                    headers,
                    *([report[name] for name in REPORT_FIELDS] for report in reports),
                ]
            }
        )
        for year, reports in reports_by_year.items()
    }
    tables = ("street_faces", "census_aggregates", "neighbourhood_shapes")
    tables = {name: read_rows(small_dir, name) for name in tables}
    incidents_df = files.ingest_incident_workbooks(
        spark, write_tables(tmp_path, landed_files=make_landed_rows(contents), **tables)
    )
    rows = [
        {
            "row_id": reports_by_year[row["ano_arquivo"]][row.pop("row_no") - 2][
                "row_id"
            ],
            **row,
        }
        for row in collect_rows(incidents_df.drop("file_path", "sheet"))
    ]
    assert_same_rows(rows, run_sql(incidents_sql.INCIDENT_TABLE, small_dir))


def test_ingests_workbooks_for_selected_years_only(spark, lake):
    content = build.xlsx_bytes(
        {"data": [["LATITUDE", "LONGITUDE"], ["-23.5", "-46.6"]]}
    )
    landed_rows = make_landed_rows(
        {f"reports/{year}/a.xlsx": content for year in (2023, 2024)}
    )
    landed_df = raw_table(spark, "landed_files", landed_rows)
    incidents_df = incidents.ingest_workbooks(
        landed_df, None, lake, "made-up-pepper", years=[2024]
    )
    assert [row.ano_arquivo for row in incidents_df.collect()] == [2024]


def test_reloads_only_years_with_changed_inputs_or_incomplete_output(
    spark, lake, monkeypatch
):
    content = build.xlsx_bytes(
        {"data": [["LATITUDE", "LONGITUDE"], ["-23.5", "-46.6"]]}
    )
    landing_days = {}

    def load(force: bool = False) -> list[tuple[int, int]]:
        landed_rows = (
            dict(
                file_path=f"reports/{name}",
                landed_at=datetime(2025, 1, day),
                content=content,
            )
            for name, day in landing_days.items()
        )
        landed_df = raw_table(spark, "landed_files", landed_rows)
        incidents_df = deliveries.load_changed_years(
            landed_df, None, lake, "made-up-pepper", force
        )
        return sorted(incidents_df.select("ano_arquivo", "loaded_in_run").collect())

    assert load() == []
    landing_days |= {"2023/a.xlsx": 9, "2024/a.xlsx": 9}
    assert load() == load() == [(2023, 2), (2024, 2)]
    landing_days |= {"2023/late.xlsx": 1, "2024/notes.txt": 20}
    assert load() == [(2023, 4), (2023, 4), (2024, 2)]
    landing_days["2024/a.xlsx"] = 10
    assert load() == [(2023, 4), (2023, 4), (2024, 5)]
    next(Path(lake.path("incidents/ano_arquivo=2023")).glob("*.parquet")).unlink()
    assert load() == [(2023, 6), (2023, 6), (2024, 5)]

    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(incidents, "store_funnel", lambda *_: 1 / 0)
        load(force=True)
    assert load() == [(2023, 8), (2023, 8), (2024, 8)]
    history = sorted(
        deliveries.read_load_history(lake).filter("ano_arquivo = 2024").collect()
    )
    assert [row.outcome for row in history[-4:]] == [
        "rebuilt",
        "skipped",
        "unfinished",
        "rebuilt",
    ]
