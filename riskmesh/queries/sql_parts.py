"""Shared SQL fragments for the DuckDB reference statements used to test the queries.

They reimplement the rules as directly as possible and import nothing from the Spark code.
"""

from __future__ import annotations

_RESOLUTION = "/* resolution */ 9"


class Statement(str):
    """A complete SELECT statement that other statements can reference as a named CTE."""

    steps: dict[str, str]

    @classmethod
    def of(cls, name: str, body: str, *dependencies: Statement) -> Statement:
        """Build a statement from `body`, preceded by its dependencies as deduplicated CTEs."""
        ctes = {cte: sql for dep in dependencies for cte, sql in dep.steps.items()} | {
            name: body
        }
        definitions = ",\n".join(
            f"{cte} AS MATERIALIZED ({sql})" for cte, sql in ctes.items()
        )
        statement = cls(f"WITH {definitions}\nSELECT * FROM {name}")
        statement.steps = ctes
        return statement

    def at_resolution(self, resolution: int) -> str:
        """Return this statement's SQL for the given grid resolution."""
        return self.replace(_RESOLUTION, str(resolution))


UNKNOWN = "'DESCONHECIDO'"
EARTH_RADIUS_M = "6371007::DOUBLE"
WHITE_SPACE = r"[\t-\r\x{85}\pZ]"


def clean_text(value: str) -> str:
    """Return SQL that normalizes case, accents, punctuation and whitespace in free text."""
    expr = f"upper(replace(coalesce({value}, 'NAO INFORMADO'), 'ß', 'SS'))"
    expr = f"regexp_replace({expr}, '^{WHITE_SPACE}+|{WHITE_SPACE}+$', '', 'g')"
    expr = f"translate({expr}, 'ÁÀÂÃÄÉÈÊËÍÌÎÏÓÒÔÕÖÚÙÛÜÇ', 'AAAAAEEEEIIIIOOOOOUUUUC')"
    return f"regexp_replace(regexp_replace({expr}, '[^A-Z0-9_/:.-]', ' ', 'g'), ' +', ' ', 'g')"


def normalize_place(cleaned: str) -> str:
    """Return SQL that normalizes cleaned text into a place key."""
    expr = f"trim(regexp_replace({cleaned}, '[^A-Z0-9]+', ' ', 'g'))"
    for abbreviation, full_name in (
        ("S PAULO", "SAO PAULO"),
        ("S ANDRE", "SANTO ANDRE"),
        ("S BERNARDO( DO CAMPO)?", "SAO BERNARDO DO CAMPO"),
        ("S CAETANO( DO SUL)?", "SAO CAETANO DO SUL"),
    ):
        expr = rf"regexp_replace({expr}, '\b{abbreviation}\b', '{full_name}', 'g')"
    return f"""CASE WHEN {cleaned} IN ('NULL', 'NAN', '0', '.', 'NAO INFORMADO') THEN {UNKNOWN}
        ELSE coalesce(nullif({expr}, ''), {UNKNOWN}) END"""


def normalize_street(place_key: str) -> str:
    """Return SQL that normalizes a place key into a street key."""
    expanded = f"""array_to_string(list_transform(string_split({place_key}, ' '), lambda w: CASE w
        WHEN 'JD' THEN 'JARDIM' WHEN 'VL' THEN 'VILA' WHEN 'STA' THEN 'SANTA'
        WHEN 'STO' THEN 'SANTO' WHEN 'PC' THEN 'PRACA' WHEN 'TV' THEN 'TRAVESSA'
        WHEN 'AV' THEN 'AVENIDA' WHEN 'R' THEN 'RUA' ELSE w END), ' ')"""
    street_types = (
        "RUA|AVENIDA|TRAVESSA|PRACA|ALAMEDA|ESTRADA|RODOVIA|LADEIRA|VIADUTO|MARGINAL"
    )
    return f"""CASE WHEN regexp_matches({place_key}, 'VEDACAO|VIA PUBLICA|NAO INFORMADO')
        THEN {UNKNOWN} ELSE regexp_replace({expanded}, '^({street_types}) ', '') END"""


def street_prefix(street_key: str) -> str:
    """Return SQL for the first 10 non-space characters of a street key, or NULL if unknown."""
    return f"CASE WHEN {street_key} <> {UNKNOWN} THEN left(replace({street_key}, ' ', ''), 10) END"


def label(value: str) -> str:
    """Return SQL that formats an official Latin-script name as a display label."""
    expr = f"upper(replace(translate(strip_accents({value}), 'ºª', 'oa'), 'ß', 'SS'))"
    expr = f"nullif(trim(regexp_replace({expr}, '[^A-Z0-9]+', ' ', 'g')), '')"
    return f"""CASE WHEN upper({value}) IN ('NULL', 'NAN', 'NONE', 'NAO INFORMADO') THEN {UNKNOWN}
        ELSE coalesce({expr}, {UNKNOWN}) END"""


def cell_id(q: str, r: str) -> str:
    """Return SQL that encodes axial coordinates as a cell ID."""
    packed_coords = f"({q} + 33554432)::BIGINT * 67108864 + ({r} + 33554432)::BIGINT"
    return f"printf('a%x%013x', {_RESOLUTION}, {packed_coords})"


def with_cell(relation: str, lat: str, lon: str) -> str:
    """Return a subquery adding `q`, `r` and `cell` from the nearest of four candidate centres."""
    scale = f"pow(sqrt(7), 9 - {_RESOLUTION})"
    x = f"{plane_x(lon)} / {scale}"
    y = f"{plane_y(lat)} / {scale}"
    return f"""(
        SELECT * EXCLUDE (_x, _y, _best), _best.q AS q, _best.r AS r,
            {cell_id("_best.q", "_best.r")} AS cell
        FROM (
            SELECT *, list_min(list_transform(
                list_transform([[0, 0], [0, 1], [1, 0], [1, 1]], lambda step: [
                    floor(_x / (201 * sqrt(3)) - _y / 603)::BIGINT + step[1],
                    floor(_y / 301.5)::BIGINT + step[2]]),
                lambda c: {{
                    'd': pow(201 * sqrt(3) * (c[1] + c[2] / 2) - _x, 2) + pow(301.5 * c[2] - _y, 2),
                    'q': c[1], 'r': c[2]}})) AS _best
            FROM (SELECT *, {x} AS _x, {y} AS _y FROM {relation})))"""


def plane_x(lon: str) -> str:
    """Return SQL for the easting, in metres, in the grid's projection."""
    return f"({EARTH_RADIUS_M} * radians({lon}::DOUBLE) * cos(radians(23)))"


def plane_y(lat: str) -> str:
    """Return SQL for the northing, in metres, in the grid's projection."""
    return f"({EARTH_RADIUS_M} * sin(radians({lat}::DOUBLE)) / cos(radians(23)))"


def pieces(table: str, key: str, geom: str, closed: bool) -> str:
    """Return a subquery that explodes geometries into segments, one row per vertex.

    Each row also holds the next vertex and the geometry's first vertex. Geometries with
    null coordinates are skipped.
    """
    next_index = "i % len(path) + 1" if closed else "least(i + 1, len(path))"
    return f"""(
        SELECT {key}, origin.x AS x0, origin.y AS y0, path[i].x AS x1, path[i].y AS y1,
            path[{next_index}].x AS x2, path[{next_index}].y AS y2
        FROM (
            SELECT *, unnest(range(1, len(path) + 1)) AS i
            FROM (
                SELECT {key}, flatten({geom}.paths)[1] AS origin, unnest({geom}.paths) AS path
                FROM {table}
                WHERE len(list_filter(
                    flatten({geom}.paths), lambda v: v.x IS NULL OR v.y IS NULL)) = 0)))"""


def containing_shapes(points: str, key: str) -> str:
    """Return a subquery for the point-in-polygon join of `points` to neighbourhood shapes."""
    return f"""(
        SELECT {key}, shape_id
        FROM {points} AS p
        JOIN {pieces("neighbourhood_shapes", "shape_id", "geom", closed=True)} AS e
            ON p.lat >= least(y1, y2) AND p.lat <= greatest(y1, y2)
        GROUP BY ALL
        HAVING count_if((y1 > lat) <> (y2 > lat)
                AND lon < x1 + (lat - y1) * (x2 - x1) / (y2 - y1)) % 2 = 1
            AND NOT bool_or((x2 - x1) * (lat - y1) = (y2 - y1) * (lon - x1)
                AND lon BETWEEN least(x1, x2) AND greatest(x1, x2)))"""


def percent(numerator: str, denominator: str, decimals: int) -> str:
    """Return SQL for a percentage rounded half up in integer arithmetic (0 if dividing by 0)."""
    scale = 10**decimals
    rounded = (
        f"(2 * {100 * scale} * {numerator} + {denominator}) // (2 * {denominator})"
    )
    return f"CASE WHEN {denominator} = 0 THEN 0 ELSE ({rounded})::DOUBLE / {scale} END"
