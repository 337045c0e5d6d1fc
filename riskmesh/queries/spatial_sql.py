"""DuckDB reference SQL for the queries in `spatial`.

These compare every point with every candidate to verify that tiling drops no matches.
"""

from __future__ import annotations

from riskmesh.queries import mesh_sql, reports_sql
from riskmesh.queries import sql_parts as sql
from riskmesh.queries.sql_parts import EARTH_RADIUS_M, UNKNOWN, Statement

_NEIGHBOUR_OFFSETS = "(VALUES (1, 0), (-1, 0), (0, 1), (0, -1), (1, -1), (-1, 1), (0, 0)) AS steps(dq, dr)"


def _highway_distances(points: str) -> str:
    return f"""(
        SELECT lat, lon, min(CASE
            WHEN ax * (bx - ax) + ay * (by_ - ay) >= 0 THEN sqrt(ax * ax + ay * ay)
            WHEN bx * (ax - bx) + by_ * (ay - by_) >= 0 THEN sqrt(bx * bx + by_ * by_)
            ELSE abs(ax * by_ - ay * bx) / sqrt(pow(bx - ax, 2) + pow(by_ - ay, 2))
            END) * radians({EARTH_RADIUS_M}) AS distance_m
        FROM (
            SELECT lat, lon, (x1 - lon) * shrink AS ax, y1 - lat AS ay,
                (x2 - lon) * shrink AS bx, y2 - lat AS by_
            FROM (SELECT DISTINCT lat, lon, cos(radians(lat)) AS shrink FROM {points}),
                {sql.pieces("highways", "feature_id", "geom", closed=False)})
        GROUP BY lat, lon)"""


def _slab_interval(axis: str, low: float, high: float) -> str:
    """Return SQL for the parameter interval where a segment is within [low, high] on `axis`."""
    start, delta = f"{axis}1", f"({axis}2 - {axis}1)"
    return f"""CASE WHEN {delta} <> 0
        THEN list_sort([({low} - {start}) / {delta}, ({high} - {start}) / {delta}])
        WHEN {start} BETWEEN {low} AND {high} THEN [0, 1] ELSE [1, 0] END"""


CLIPPED_MAP_EXTRACT = Statement.of(
    "clipped",
    """WITH inside AS (
        SELECT node_id FROM map_nodes
        WHERE lon BETWEEN -53.15 AND -44.10 AND lat BETWEEN -25.35 AND -19.70),
    kept AS (
        FROM way_nodes WHERE way_id IN (SELECT way_id FROM way_nodes JOIN inside USING (node_id)))
    SELECT 'node' AS element, node_id AS element_id, lat, lon, NULL::BIGINT[] AS node_ids
    FROM map_nodes WHERE node_id IN (FROM inside UNION SELECT node_id FROM kept)
    UNION ALL
    SELECT 'way', way_id, NULL, NULL, list(node_id ORDER BY seq) FROM kept GROUP BY way_id""",
)

FEATURES_PER_KIND = Statement.of(
    "features_per_kind",
    """SELECT coalesce(geom.kind, 'NONE') AS kind, count(*) AS features,
        count(other_tags) AS with_other_tags
    FROM map_features GROUP BY ALL""",
)

HIGHWAYS = Statement.of(
    "highways",
    f"""SELECT feature_id, geom FROM map_features
    WHERE feature_type = 'lines'
        AND len(list_filter(all_tags,
            lambda t: t.key = 'highway' AND t.value IN ('motorway', 'trunk', 'primary'))) > 0
        AND feature_id IN (
            SELECT feature_id
            FROM (
                SELECT feature_id, {_slab_interval("x", -53.1, -44.1)} AS across,
                    {_slab_interval("y", -25.3, -19.7)} AS up
                FROM {sql.pieces("map_features", "feature_id", "geom", closed=False)})
            WHERE greatest(0, across[1], up[1]) <= least(1, across[2], up[2]))""",
)

_CENTROID_COORDINATES = f"""(
    SELECT id_setor,
        min(x0) + coalesce(sum(w * (x1 + x2 - 2 * x0)) / nullif(3 * sum(w), 0), 0) AS lon,
        min(y0) + coalesce(sum(w * (y1 + y2 - 2 * y0)) / nullif(3 * sum(w), 0), 0) AS lat
    FROM (
        SELECT *, (x1 - x0) * (y2 - y0) - (x2 - x0) * (y1 - y0) AS w
        FROM {sql.pieces("(FROM sector_shapes WHERE id_uf = '35')", "id_setor", "geometria", True)})
    GROUP BY id_setor)"""
SECTOR_CENTROIDS = Statement.of(
    "centroids",
    f"SELECT id_setor, lon, lat, cell FROM {sql.with_cell(_CENTROID_COORDINATES, 'lat', 'lon')}",
)

SECTOR_HIGHWAY_DISTANCES = Statement.of(
    "sector_distances",
    f"""SELECT id_setor, distance_m
    FROM centroids JOIN {_highway_distances("centroids")} USING (lat, lon)""",
    SECTOR_CENTROIDS,
    HIGHWAYS,
)

SECTOR_JOB_SHARES = Statement.of(
    "job_shares",
    """SELECT * EXCLUDE (pessoas),
        coalesce(municipal_jobs * pessoas / nullif(municipal_people, 0), 0) AS jobs
    FROM (
        SELECT id_setor, id_municipio, pessoas,
            (SELECT coalesce(sum(quantidade_vinculos_ativos), 0) FROM employers AS e
                WHERE ano = 2021 AND e.id_municipio = s.id_municipio)::BIGINT AS municipal_jobs,
            (SELECT coalesce(sum(pessoas), 0) FROM sector_shapes AS o
                WHERE id_uf = '35' AND o.id_municipio = s.id_municipio)::BIGINT AS municipal_people
        FROM sector_shapes AS s WHERE id_uf = '35')""",
)

MASTER_GRID = Statement.of(
    "master_grid",
    """SELECT cell, sum(coalesce(pessoas, 0))::BIGINT AS populacao_fixa,
        sum(jobs) AS vagas_trabalho, avg(distance_m) AS distancia_rodovia_media,
        coalesce(populacao_fixa / nullif(sum(area), 0), 0) AS densidade_demografica
    FROM centroids JOIN sector_shapes USING (id_setor)
    JOIN sector_distances USING (id_setor) JOIN job_shares USING (id_setor)
    GROUP BY cell""",
    SECTOR_HIGHWAY_DISTANCES,
    SECTOR_JOB_SHARES,
)

POINTS_OF_INTEREST = Statement.of(
    "pois",
    """SELECT feature_id, fclass, geom.paths[1][1].y AS lat, geom.paths[1][1].x AS lon
    FROM map_features
    WHERE geom.kind = 'POINT' AND fclass IN ('police', 'hospital', 'bar', 'bank', 'fuel')
        AND lat + lon IS NOT NULL""",
)

POI_GRID = Statement.of(
    "poi_grid",
    f"""SELECT ('0x' || cell)::BIGINT AS cell_number, count(*) FILTER (fclass = 'police') AS police,
        count(*) FILTER (fclass = 'hospital') AS hospital, count(*) FILTER (fclass = 'bar') AS bar,
        count(*) FILTER (fclass = 'bank') AS bank, count(*) FILTER (fclass = 'fuel') AS fuel
    FROM {sql.with_cell("pois", "lat::FLOAT", "lon::FLOAT")} GROUP BY cell""",
    POINTS_OF_INTEREST,
)

GPS_REPORTS = Statement.of(
    "gps_reports",
    """SELECT *, label_peso_risco AS severity
    FROM fixes JOIN offences USING (row_id) JOIN report_times USING (row_id)
    JOIN time_features USING (row_id)""",
    reports_sql.GPS_FIXES,
    reports_sql.CLASSIFY_OFFENCES,
    reports_sql.REPORT_TIME_FEATURES,
)

TOP_RISK_CELLS = Statement.of(
    "top_cells",
    """SELECT *
    FROM (
        SELECT cell, event_year, day_period, row_number() OVER (
                ORDER BY sum(severity) DESC, cell, event_year, day_period)::INTEGER AS risk_rank,
            count(*) AS incidents, sum(severity) AS severity_sum
        FROM gps_reports WHERE event_year IS NOT NULL GROUP BY cell, event_year, day_period)
    LEFT JOIN (
        SELECT cell, g.event_year + 1 AS event_year, count(*) AS prior_incidents,
            avg(severity) AS prior_mean_severity
        FROM gps_reports AS g GROUP BY ALL) USING (cell, event_year)
    WHERE risk_rank <= 20""",
    GPS_REPORTS,
)

NEIGHBOUR_CELL_RISK = Statement.of(
    "smoothed",
    f"""SELECT {sql.cell_id("q + dq", "r + dr")} AS cell, event_year,
        sum(if((dq, dr) = (0, 0), severity, 0)) AS own_severity,
        sum(severity) - own_severity AS neighbour_severity,
        count(DISTINCT g.cell) FILTER ((dq, dr) <> (0, 0))::INTEGER AS active_neighbours,
        sum(severity) / 7 AS smoothed_severity
    FROM gps_reports AS g, {_NEIGHBOUR_OFFSETS} WHERE event_year IS NOT NULL GROUP BY 1, 2""",
    GPS_REPORTS,
)

CELL_TOTALS = Statement.of(
    "cell_totals",
    """SELECT cell, q, r, count(*) AS reports, sum(severity) AS severity_sum
    FROM gps_reports GROUP BY ALL""",
    GPS_REPORTS,
)

HOTSPOT_CLUSTERS = Statement.of(
    "hotspots",
    f"""WITH RECURSIVE hot AS (
        FROM cell_totals QUALIFY severity_sum >= 2 * avg(severity_sum) OVER ()),
    links AS (
        SELECT a.cell AS one, b.cell AS other
        FROM hot AS a, {_NEIGHBOUR_OFFSETS}, hot AS b WHERE b.q = a.q + dq AND b.r = a.r + dr),
    reach AS (
        FROM links
        UNION SELECT reach.one, links.other FROM reach JOIN links ON links.one = reach.other)
    SELECT *, count(*) OVER zone_ AS zone_cells, sum(severity_sum) OVER zone_ AS zone_severity
    FROM (
        SELECT cell, severity_sum, min(other) AS zone_id
        FROM hot JOIN reach ON one = cell GROUP BY ALL)
    WINDOW zone_ AS (PARTITION BY zone_id)""",
    CELL_TOTALS,
)

REPORTS_BY_POLYGON = Statement.of(
    "reports_by_polygon",
    f"""SELECT row_id, coalesce(shapes, 0)::INTEGER AS containing_shapes, shape_id, cidade, bairro,
        nullif({sql.normalize_place("cidade")}, {UNKNOWN}) = nullif(city, {UNKNOWN}) AS city_agrees
    FROM fixes JOIN addresses USING (row_id)
    LEFT JOIN (
        SELECT row_id, count(*) OVER (PARTITION BY row_id) AS shapes, shape_id,
            {sql.label("nm_mun")} AS cidade, {sql.label("nm_bairro")} AS bairro
        FROM {sql.containing_shapes("fixes", "row_id")} JOIN neighbourhood_shapes USING (shape_id)
        QUALIFY row_number() OVER (PARTITION BY row_id ORDER BY nm_mun, nm_bairro, shape_id) = 1
    ) USING (row_id)""",
    reports_sql.GPS_FIXES,
    reports_sql.NORMALIZE_ADDRESSES,
)

RISK_BY_HIGHWAY_DISTANCE = Statement.of(
    "highway_bands",
    f"""SELECT CASE WHEN distance_m < 100 THEN 'under_100m' WHEN distance_m < 500 THEN 'under_500m'
            WHEN distance_m < 2000 THEN 'under_2km' ELSE 'far' END AS band,
        feat_perfil_vitima, count(*) AS reports, avg(severity) AS mean_severity
    FROM gps_reports LEFT JOIN {_highway_distances("fixes")} USING (lat, lon) GROUP BY ALL""",
    GPS_REPORTS,
    HIGHWAYS,
)

POI_CRIME_EXPOSURE = Statement.of(
    "poi_exposure",
    f"""SELECT feature_id, fclass, count(severity) AS reports,
        count(*) FILTER (sazon_periodo IN ('NOITE', 'MADRUGADA')) AS night_reports,
        coalesce(sum(severity), 0) AS severity_sum
    FROM pois
    LEFT JOIN (
        SELECT feature_id, sazon_periodo, severity
        FROM pois AS p JOIN gps_reports AS g ON g.lat BETWEEN p.lat - 0.003 AND p.lat + 0.003
        WHERE 2 * {EARTH_RADIUS_M} * asin(least(1, sqrt(
            pow(sin(radians(g.lat - p.lat) / 2), 2)
            + cos(radians(g.lat)) * cos(radians(p.lat)) * pow(sin(radians(g.lon - p.lon) / 2), 2)
        ))) <= 250) USING (feature_id)
    GROUP BY ALL""",
    POINTS_OF_INTEREST,
    GPS_REPORTS,
)

NEAREST_POLICE_STATION = Statement.of(
    "nearest_stations",
    f"""SELECT cell, reports, severity_sum, feature_id AS station_id,
        sqrt(pow({sql.plane_x("lon")} - 201 * sqrt(3) * (q + r / 2), 2)
            + pow({sql.plane_y("lat")} - 301.5 * r, 2)) AS distance_m
    FROM cell_totals LEFT JOIN (FROM pois WHERE fclass = 'police') ON true
    QUALIFY row_number() OVER (PARTITION BY cell ORDER BY distance_m, station_id) = 1""",
    CELL_TOTALS,
    POINTS_OF_INTEREST,
)

BUSINESSES_OPEN_AT_INCIDENT = Statement.of(
    "open_at_incident",
    f"""SELECT row_id, g.cell, event_date, count(division) AS open_businesses,
        {mesh_sql.sum_industry_groups("1")}
    FROM gps_reports AS g
    LEFT JOIN (
        SELECT *, left(cnae_fiscal_principal, 2) AS division
        FROM {sql.with_cell(mesh_sql.select_exportable("companies"), "lat", "lon")}) AS c
        ON c.cell = g.cell AND data_inicio_atividade <= event_date
            AND (situacao_cadastral = '02' OR data_situacao_cadastral > event_date)
    WHERE event_date IS NOT NULL
    GROUP BY ALL""",
    GPS_REPORTS,
    mesh_sql.CURRENT_COMPANIES,
)
