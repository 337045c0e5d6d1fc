"""DuckDB SQL equivalents of the queries in `mesh`."""

from __future__ import annotations

from riskmesh.queries import sql_parts as sql
from riskmesh.queries.sql_parts import UNKNOWN, Statement

_SECTOR_ID = (
    r"left(regexp_replace(regexp_replace(cd_setor, '\.0$', ''), '[^0-9]', '', 'g'), 15)"
)
_HASHED_CNPJ = "sha256(cnpj || 'test-pepper' || 'test-salt')"


def _parse_decimal(column: str) -> str:
    normalized = f"regexp_replace({column}, ',', '.')"
    return rf"if(regexp_full_match({normalized}, '[+-]?(\d+\.?\d*|\.\d+)'), {normalized}, NULL)::DOUBLE"


def _null_if_blank(column: str) -> str:
    return f"CASE WHEN NOT regexp_full_match({column}, '{sql.WHITE_SPACE}*') THEN {column} END"


def select_exportable(companies: str) -> str:
    """Build a subquery for the exportable rows of `companies`, with 32-bit coordinates."""
    return f"""(
        SELECT *, centroide.paths[1][1].y::FLOAT AS lat, centroide.paths[1][1].x::FLOAT AS lon
        FROM {companies} JOIN postcodes USING (cep)
        WHERE sigla_uf = 'SP' AND cnae_fiscal_principal IS NOT NULL AND lat + lon IS NOT NULL
            AND (situacao_cadastral = '02' OR data_situacao_cadastral >= DATE '2022-01-01'))"""


def sum_industry_groups(count_expr: str) -> str:
    """Build SQL that sums `count_expr` for the finance, nightlife and retail industry groups."""
    return f"""sum(if(division IN ('64', '65', '66'), {count_expr}, 0))::BIGINT AS macro_financeiro,
        sum(if(division IN ('56', '90', '93'), {count_expr}, 0))::BIGINT AS macro_lazer_noturno,
        sum(if(division IN ('45', '47'), {count_expr}, 0))::BIGINT AS macro_varejo"""


EXPORT_BUSINESSES = Statement.of(
    "exported",
    f"""SELECT {_HASHED_CNPJ} AS id_protegido, cnae_fiscal_principal, data_inicio_atividade,
        data_situacao_cadastral::VARCHAR AS data_situacao_cadastral, situacao_cadastral,
        identificador_matriz_filial, cep, lat, lon
    FROM {select_exportable("company_registry")}""",
)

CURRENT_COMPANIES = Statement.of(
    "companies",
    f"""SELECT {_HASHED_CNPJ} AS id_protegido, data_extracao, cnae_fiscal_principal,
        situacao_cadastral, identificador_matriz_filial, cep, sigla_uf, data_inicio_atividade,
        data_situacao_cadastral
    FROM company_registry WHERE cnpj IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY cnpj
        ORDER BY data_extracao DESC, data_situacao_cadastral DESC, situacao_cadastral, cep,
            cnae_fiscal_principal, sigla_uf, identificador_matriz_filial, data_inicio_atividade
    ) = 1""",
)

PROJECT_CENSUS = Statement.of(
    "census",
    f"""FROM (
        SELECT {_SECTOR_ID} AS sector, nm_mun AS city,
            coalesce({_null_if_blank("nm_bairro")}, {_null_if_blank("nm_subdist")}, {_null_if_blank("nm_distr")},
                {UNKNOWN}) AS neighbourhood,
            {_parse_decimal("v0001")} AS population, {_parse_decimal("v0002")} AS income
        FROM census_aggregates)
    WHERE len(sector) = 15
    QUALIFY row_number() OVER (
        PARTITION BY sector ORDER BY city, neighbourhood, population, income) = 1""",
)

FACE_CENTROIDS = Statement.of(
    "face_centroids",
    f"""SELECT face_id,
        if(sum(length) = 0, min(x0), sum(length * (x1 + x2) / 2) / sum(length)) AS lon,
        if(sum(length) = 0, min(y0), sum(length * (y1 + y2) / 2) / sum(length)) AS lat
    FROM (
        SELECT *, sqrt(pow(x2 - x1, 2) + pow(y2 - y1, 2)) AS length
        FROM {sql.pieces("street_faces", "face_id", "geom", closed=False)})
    GROUP BY face_id""",
)

LOCATE_STREET_FACES = Statement.of(
    "faces",
    f"""SELECT face_id, lon, lat, cell,
        trim(coalesce(nm_tip_log, '') || ' ' || coalesce(nm_log, ''), ' ') AS street,
        {_SECTOR_ID} AS sector, city AS census_city, neighbourhood AS census_neighbourhood,
        population, income, tot_res
    FROM {sql.with_cell("face_centroids", "lat", "lon")}
    JOIN street_faces USING (face_id) LEFT JOIN census ON census.sector = {_SECTOR_ID}""",
    FACE_CENTROIDS,
    PROJECT_CENSUS,
)

LABEL_CELLS = Statement.of(
    "cell_labels",
    f"""WITH first_faces AS (FROM faces QUALIFY face_id = min(face_id) OVER (PARTITION BY cell))
    SELECT cell, face_id, {sql.label("coalesce(nm_mun, census_city)")} AS cidade,
        {sql.label("coalesce(nm_bairro, census_neighbourhood)")} AS bairro,
        (nm_bairro IS NOT NULL)::INTEGER AS match_poligonal
    FROM first_faces
    LEFT JOIN {sql.containing_shapes("first_faces", "cell")} USING (cell)
    LEFT JOIN neighbourhood_shapes USING (shape_id)
    QUALIFY row_number() OVER (PARTITION BY cell ORDER BY nm_mun, nm_bairro, shape_id) = 1""",
    LOCATE_STREET_FACES,
)

STREET_CELLS = Statement.of(
    "street_cells",
    f"""SELECT DISTINCT cidade, bairro, {sql.label("street")} AS rua, cell
    FROM faces JOIN cell_labels USING (cell)""",
    LABEL_CELLS,
)

GAZETTEER = Statement.of(
    "gazetteer",
    """SELECT cidade, list({'bairro': bairro, 'logradouros': streets} ORDER BY bairro) AS bairros
    FROM (
        SELECT cidade, bairro, list({'rua': rua, 'cells': cells} ORDER BY rua) AS streets
        FROM (
            SELECT cidade, bairro, rua, list(cell ORDER BY cell) AS cells
            FROM street_cells GROUP BY ALL)
        GROUP BY ALL)
    GROUP BY ALL""",
    STREET_CELLS,
)

STREET_DIRECTORY = Statement.of(
    "street_directory",
    """SELECT cidade, bairro, rua, list(cell ORDER BY cell) AS cells, min(cell) AS first_cell
    FROM street_cells GROUP BY ALL""",
    STREET_CELLS,
)

CELL_SOCIAL_STATS = Statement.of(
    "social",
    """SELECT cell, cidade, bairro, count(*) AS faces,
        coalesce(sum(tot_res), 0) AS micro_populacao_faces,
        coalesce(avg(population), 0) AS censo_media_v0001,
        coalesce(avg(income), 0) AS censo_media_v0002
    FROM faces JOIN cell_labels USING (cell) GROUP BY ALL""",
    LABEL_CELLS,
)

CELL_BUSINESS_COUNTS = Statement.of(
    "business_counts",
    f"""SELECT cell, left(cnae_fiscal_principal, 2) AS division, count(*) AS businesses,
        cidade, bairro
    FROM {sql.with_cell("exported", "lat", "lon")} LEFT JOIN cell_labels USING (cell)
    GROUP BY ALL""",
    EXPORT_BUSINESSES,
    LABEL_CELLS,
)

CELL_UNIVERSE = Statement.of(
    "universe",
    f"""SELECT cell, coalesce(min(s.cidade), {UNKNOWN}) AS cidade,
        coalesce(min(s.bairro), {UNKNOWN}) AS bairro,
        coalesce(min(micro_populacao_faces), 0) AS micro_populacao_faces,
        coalesce(min(censo_media_v0001), 0) AS censo_media_v0001,
        coalesce(min(censo_media_v0002), 0) AS censo_media_v0002, {sum_industry_groups("businesses")}
    FROM social AS s FULL JOIN business_counts USING (cell) GROUP BY cell""",
    CELL_SOCIAL_STATS,
    CELL_BUSINESS_COUNTS,
)

MESH_COVERAGE = Statement.of(
    "coverage",
    f"""SELECT * EXCLUDE (named), {sql.percent("faces_with_census", "faces", 2)} AS census_pct,
        {sql.percent("named", "cells", 2)} AS named_pct
    FROM (
        SELECT count(DISTINCT cidade) AS cities, count(DISTINCT (cidade, bairro)) AS neighbourhoods,
            count(DISTINCT (cidade, bairro, rua)) AS streets,
            (SELECT count(*) FROM cell_labels) AS cells, (SELECT count(*) FROM faces) AS faces,
            (SELECT count(population) FROM faces) AS faces_with_census,
            (SELECT count(*) FROM cell_labels WHERE bairro <> {UNKNOWN}) AS named
        FROM street_cells)""",
    STREET_CELLS,
)

MESH_SUMMARY = Statement.of(
    "mesh_summary",
    """SELECT cell, cidade, bairro, micro_populacao_faces, censo_media_v0001, censo_media_v0002,
        coalesce(streets, 0) AS streets, coalesce(businesses, 0)::BIGINT AS businesses,
        coalesce(divisions, 0) AS divisions
    FROM social
    JOIN (SELECT cell, count(*) AS streets FROM street_cells GROUP BY cell) USING (cell)
    FULL JOIN (
        SELECT cell, sum(businesses) AS businesses, count(*) AS divisions
        FROM business_counts GROUP BY cell) USING (cell)""",
    CELL_SOCIAL_STATS,
    STREET_CELLS,
    CELL_BUSINESS_COUNTS,
)

GAZETTEER_ENTRIES = Statement.of(
    "gazetteer_entries",
    f"""SELECT city, neighbourhood, {sql.normalize_street("street_as_place")} AS street, cell
    FROM (
        SELECT {sql.normalize_place("cidade")} AS city, {sql.normalize_place("bairro")} AS neighbourhood,
            {sql.normalize_place("rua")} AS street_as_place, min(cell) AS cell
        FROM street_cells GROUP BY cidade, bairro, rua)""",
    STREET_CELLS,
)

STREET_LOOKUP = Statement.of(
    "by_street",
    f"""SELECT city, neighbourhood, street, min(cell) AS cell, count(*) AS entries
    FROM gazetteer_entries WHERE {UNKNOWN} NOT IN (city, neighbourhood, street) GROUP BY ALL""",
    GAZETTEER_ENTRIES,
)

PREFIX_LOOKUP = Statement.of(
    "by_prefix",
    f"""SELECT city, {sql.street_prefix("street")} AS street_prefix, min(e.cell) AS cell,
        count(*) AS entries
    FROM gazetteer_entries AS e WHERE {UNKNOWN} NOT IN (city, street)
    GROUP BY ALL HAVING count(DISTINCT e.cell) = 1""",
    GAZETTEER_ENTRIES,
)

NEIGHBOURHOOD_LOOKUP = Statement.of(
    "by_neighbourhood",
    f"""SELECT city, neighbourhood, cell, count(*) AS votes,
        (sum(count(*)) OVER (PARTITION BY city, neighbourhood))::BIGINT AS entries
    FROM gazetteer_entries WHERE {UNKNOWN} NOT IN (city, neighbourhood)
    GROUP BY city, neighbourhood, cell
    QUALIFY row_number() OVER (PARTITION BY city, neighbourhood ORDER BY votes DESC, cell) = 1""",
    GAZETTEER_ENTRIES,
)
