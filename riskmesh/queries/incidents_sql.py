"""DuckDB SQL equivalents of the queries in `incidents`."""

from __future__ import annotations

from riskmesh.queries import mesh_sql, reports_sql
from riskmesh.queries.sql_parts import (
    UNKNOWN,
    Statement,
    percent,
    pieces,
    normalize_place,
    plane_x,
    plane_y,
)

ADDRESS_MATCHES = Statement.of(
    "address_matches",
    """SELECT row_id, coalesce(s.cell, p.cell, n.cell) AS cell,
        CASE WHEN s.cell IS NOT NULL THEN 'exact' WHEN p.cell IS NOT NULL THEN 'prefix'
            WHEN n.cell IS NOT NULL THEN 'neighbourhood' ELSE 'none' END AS match_stage
    FROM addresses
    LEFT JOIN by_street AS s USING (city, neighbourhood, street)
    LEFT JOIN by_prefix AS p USING (city, street_prefix)
    LEFT JOIN by_neighbourhood AS n USING (city, neighbourhood)""",
    reports_sql.NORMALIZE_ADDRESSES,
    mesh_sql.STREET_LOOKUP,
    mesh_sql.PREFIX_LOOKUP,
    mesh_sql.NEIGHBOURHOOD_LOOKUP,
)

GEOCODE_CASCADE = Statement.of(
    "placements",
    """SELECT row_id, coalesce(f.cell, a.cell) AS cell,
        if(f.cell IS NULL, match_stage, 'gps') AS match_stage
    FROM address_matches AS a LEFT JOIN fixes AS f USING (row_id)""",
    ADDRESS_MATCHES,
    reports_sql.GPS_FIXES,
)

INCIDENT_TABLE = Statement.of(
    "incident_table",
    """SELECT row_id, ano_arquivo, t.num_bo, t.municipio, t.bairro, t.logradouro,
        event_date AS dataocorrencia, t.horaocorrencia, o.rubrica, lat AS latitude,
        lon AS longitude, t.descr_tipolocal, cell, match_stage, day_period AS sazon_periodo
    FROM police_reports
    JOIN placements USING (row_id) JOIN report_text AS t USING (row_id)
    JOIN offences AS o USING (row_id) JOIN report_times USING (row_id)
    JOIN coordinates USING (row_id)
    WHERE cell IS NOT NULL""",
    GEOCODE_CASCADE,
    reports_sql.CLEAN_REPORT_TEXT,
    reports_sql.CLASSIFY_OFFENCES,
    reports_sql.PARSE_REPORT_TIMES,
)

INCIDENTS_AFTER_REBUILT_YEARS = Statement.of(
    "rebuilt",
    """SELECT row_id, ano_arquivo, num_bo, dataocorrencia, cell, match_stage, sazon_periodo
    FROM incident_table
    WHERE ano_arquivo IN (2024, 2025)
        OR row_id IN (SELECT row_id FROM police_reports WHERE published_at < '2025-01-01')""",
    INCIDENT_TABLE,
)

_GEOCODED_COUNTS_BY_PERIOD = ", ".join(
    f"count(cell) FILTER (day_period = '{period.upper()}') AS {period}"
    for period in ("madrugada", "manha", "tarde", "noite", "incerto")
)
GEOCODE_FUNNEL = Statement.of(
    "funnel",
    f"""SELECT coalesce(ano_arquivo::VARCHAR, 'TOTAL') AS scope, count(*) AS raw_rows,
        count(*) FILTER (match_stage = 'gps') AS with_gps,
        count(*) FILTER (match_stage = 'exact') AS by_exact,
        count(*) FILTER (match_stage = 'prefix') AS by_prefix,
        count(*) FILTER (match_stage = 'neighbourhood') AS by_neighbourhood,
        count(cell) FILTER (match_stage <> 'gps') AS recovered, count(cell) AS kept,
        {percent("count(cell)", "count(*)", 1)} AS kept_pct, {_GEOCODED_COUNTS_BY_PERIOD}
    FROM police_reports JOIN placements USING (row_id) JOIN report_times USING (row_id)
    GROUP BY ROLLUP (ano_arquivo)""",
    GEOCODE_CASCADE,
    reports_sql.PARSE_REPORT_TIMES,
)

GEOCODE_ACCURACY = Statement.of(
    "accuracy",
    """SELECT match_stage, count(*) AS reports, count(*) FILTER (same) AS same_cell,
        avg(error_m) AS mean_error_m, median(error_m) AS median_error_m
    FROM (
        SELECT match_stage, a.cell = f.cell AS same, ('0x' || a.cell[3:])::BIGINT AS packed,
            packed // 67108864 - 33554432 - q AS dq, packed % 67108864 - 33554432 - r AS dr,
            sqrt(pow(201 * sqrt(3) * (dq + dr / 2), 2) + pow(301.5 * dr, 2)) AS error_m
        FROM fixes AS f JOIN address_matches AS a USING (row_id))
    GROUP BY ALL""",
    ADDRESS_MATCHES,
    reports_sql.GPS_FIXES,
)

UNMATCHED_ADDRESSES = Statement.of(
    "unplaced",
    f"""SELECT city, neighbourhood,
        CASE WHEN city = {UNKNOWN} THEN 'no_city'
            WHEN city NOT IN (SELECT city FROM by_neighbourhood) THEN 'city_not_in_mesh'
            WHEN neighbourhood = {UNKNOWN} THEN 'no_neighbourhood'
            ELSE 'neighbourhood_not_in_mesh' END AS reason,
        count(*) AS reports, count(DISTINCT nullif(street, {UNKNOWN})) AS streets,
        sum(label_peso_risco) AS severity_sum
    FROM placements JOIN addresses USING (row_id) JOIN offences USING (row_id)
    WHERE match_stage = 'none'
    GROUP BY city, neighbourhood""",
    GEOCODE_CASCADE,
    reports_sql.CLASSIFY_OFFENCES,
)

PLACE_ALIAS_SUGGESTIONS = Statement.of(
    "alias_suggestions",
    f"""WITH official AS (
        SELECT cell, {normalize_place("cidade")} AS suggested_city,
            {normalize_place("bairro")} AS suggested_neighbourhood
        FROM cell_labels WHERE {UNKNOWN} NOT IN (suggested_city, suggested_neighbourhood))
    SELECT city, neighbourhood, suggested_city, suggested_neighbourhood,
        count(suggested_city) AS votes,
        (sum(count(suggested_city)) OVER spelling)::BIGINT AS located_reports,
        (sum(count(*) - count(cell)) OVER spelling)::BIGINT AS reports_without_gps
    FROM addresses ANTI JOIN by_neighbourhood USING (city, neighbourhood)
    LEFT JOIN fixes USING (row_id) LEFT JOIN official USING (cell)
    WHERE {UNKNOWN} NOT IN (city, neighbourhood)
    GROUP BY city, neighbourhood, suggested_city, suggested_neighbourhood
    WINDOW spelling AS (PARTITION BY city, neighbourhood)
    QUALIFY row_number() OVER (
        spelling ORDER BY votes DESC, suggested_city, suggested_neighbourhood) = 1""",
    GEOCODE_CASCADE,
)

DATED_INCIDENTS = Statement.of(
    "dated_incidents",
    """SELECT cell, event_year, t.sazon_periodo, match_stage, label_peso_risco AS severity
    FROM incident_table JOIN offences USING (row_id) JOIN time_features AS t USING (row_id)
    WHERE dataocorrencia IS NOT NULL""",
    INCIDENT_TABLE,
    reports_sql.REPORT_TIME_FEATURES,
)

CELL_YEAR_HISTORY = Statement.of(
    "history",
    """WITH yearly AS (
        SELECT cell, event_year, count(*) AS incidents, avg(severity) AS mean_severity
        FROM dated_incidents GROUP BY ALL)
    SELECT y.*, p.incidents AS prior_incidents, p.mean_severity AS prior_mean_severity
    FROM yearly AS y
    LEFT JOIN yearly AS p ON p.cell = y.cell AND p.event_year = y.event_year - 1""",
    DATED_INCIDENTS,
)

CELL_SEVERITY_INDEX = Statement.of(
    "severity_index",
    f"""SELECT cell, event_year AS ano_ref, sazon_periodo AS periodo_dia,
        coalesce(cidade, {UNKNOWN}) AS nm_mun, coalesce(bairro, {UNKNOWN}) AS nm_bairro,
        count(*) AS total_crimes, count(*) FILTER (match_stage <> 'gps') AS by_address,
        sum(severity) AS indice_gravidade
    FROM dated_incidents LEFT JOIN cell_labels USING (cell) GROUP BY ALL""",
    DATED_INCIDENTS,
)

NEIGHBOURHOOD_CRIME_RATES = Statement.of(
    "crime_rates",
    """SELECT *, CASE WHEN per_1000_homes IS NOT NULL THEN rank() OVER (
        PARTITION BY cidade, event_year ORDER BY per_1000_homes DESC) END::INTEGER AS city_rank
    FROM (
        SELECT cidade, bairro, event_year, homes, count(*) AS incidents,
            sum(severity) AS severity_sum,
            CASE WHEN homes > 0 THEN 1000 * count(*) / homes END AS per_1000_homes
        FROM dated_incidents
        JOIN (
            SELECT *, sum(micro_populacao_faces) OVER (PARTITION BY cidade, bairro) AS homes
            FROM social) USING (cell)
        GROUP BY cidade, bairro, event_year, homes)""",
    DATED_INCIDENTS,
    mesh_sql.CELL_SOCIAL_STATS,
)

CRIME_MAP = Statement.of(
    "crime_map",
    f"""SELECT cell, coalesce(cidade, {UNKNOWN}) AS cidade, coalesce(bairro, {UNKNOWN}) AS bairro,
        coalesce(faces, 0) AS faces, count(row_id) AS incidents,
        count(row_id) FILTER (match_stage <> 'gps') AS by_address,
        coalesce(sum(label_peso_risco), 0) AS severity_sum
    FROM social
    FULL JOIN (FROM placements JOIN offences USING (row_id) WHERE cell IS NOT NULL) USING (cell)
    GROUP BY ALL""",
    GEOCODE_CASCADE,
    reports_sql.CLASSIFY_OFFENCES,
    mesh_sql.CELL_SOCIAL_STATS,
)

ZOOM_LEVELS = " UNION ALL ".join(
    f"SELECT {level} AS resolution, * FROM ({CRIME_MAP.at_resolution(level)})"
    for level in (8, 9, 10)
)

HOTSPOT_HIT_RATES = Statement.of(
    "hit_rates",
    """WITH ranked AS (
        SELECT event_year, cell, count(*) AS n, sum(severity) AS total,
            row_number() OVER (PARTITION BY event_year ORDER BY sum(severity) DESC, cell) AS rank
        FROM dated_incidents GROUP BY event_year, cell
    ), tests AS (
        SELECT event_year + 1 AS test_year, top_pct, count(*) AS ranked_cells,
            (count(*) * top_pct + 99) // 100 AS flagged_cells
        FROM ranked, unnest([1, 5, 10, 25, 100]) AS shares(top_pct)
        WHERE event_year >= 2022 GROUP BY event_year, top_pct)
    SELECT t.*, sum(y.n)::BIGINT AS incidents,
        sum(if(p.rank <= flagged_cells, y.n, 0))::BIGINT AS hits,
        sum(if(p.rank <= flagged_cells, y.total, 0)) / sum(y.total) AS severity_share,
        sum(if(y.rank <= flagged_cells, y.total, 0)) / sum(y.total) AS best_share
    FROM tests AS t JOIN ranked AS y ON y.event_year = test_year
    LEFT JOIN ranked AS p ON p.event_year = test_year - 1 AND p.cell = y.cell
    GROUP BY ALL""",
    DATED_INCIDENTS,
)

_ROADS = """(FROM map_features WHERE feature_type = 'lines'
    AND list_contains(list_transform(all_tags, lambda tag: tag.key), 'highway')
    AND len(list_filter(flatten(geom.paths), lambda v: abs(v.x) > 180 OR abs(v.y) > 90)) = 0)"""

# Clip each segment to every hexagon with motorist incidents. A hexagon is modelled as the
# intersection of three strips around its centre.
ROAD_SCORES = Statement.of(
    "road_scores",
    f"""WITH segments AS MATERIALIZED (
        SELECT row_number() OVER () AS segment, feature_id, {plane_x("x1")} AS x,
            {plane_y("y1")} AS y, {plane_x("x2")} - x AS dx, {plane_y("y2")} - y AS dy,
            sqrt(dx * dx + dy * dy) AS metres
        FROM {pieces(_ROADS, "feature_id", "geom", closed=False)}
    ), loads AS (
        SELECT *, ('0x' || cell[3:])::BIGINT AS number, number // 67108864 - 33554432 AS q,
            number % 67108864 - 33554432 AS r, 201 * sqrt(3) * (q + r / 2) AS cx, 301.5 * r AS cy
        FROM (
            SELECT cell, sum(label_peso_risco) AS severity
            FROM placements JOIN offences USING (row_id)
            WHERE feat_perfil_vitima = 'MOTORISTA' AND cell IS NOT NULL GROUP BY cell)
    ), bands AS (
        SELECT *, (x - cx) * cos(angle) + (y - cy) * sin(angle) AS away,
            dx * cos(angle) + dy * sin(angle) AS slope,
            (-100.5 * sqrt(3) - away) / slope AS t1, (100.5 * sqrt(3) - away) / slope AS t2
        FROM segments
        JOIN loads ON abs(x + dx / 2 - cx) < abs(dx) / 2 + 201
            AND abs(y + dy / 2 - cy) < abs(dy) / 2 + 201,
            unnest([0, pi() / 3, 2 * pi() / 3]) AS directions(angle)
    ), inside AS (
        SELECT feature_id, cell, severity, sum(stretch) AS metres
        FROM (
            SELECT feature_id, cell, severity, metres * greatest(
                least(min(greatest(t1, t2)), 1) - greatest(max(least(t1, t2)), 0), 0) AS stretch
            FROM bands GROUP BY segment, feature_id, cell, severity, metres)
        GROUP BY ALL)
    SELECT feature_id, length_m, coalesce(sum(metres), 0) AS exposed_m,
        coalesce(sum(metres * severity), 0) / nullif(length_m, 0) AS mean_load,
        first(cell ORDER BY severity DESC, cell) FILTER (metres >= 1) AS worst_cell
    FROM (SELECT feature_id, sum(metres) AS length_m FROM segments GROUP BY ALL)
    LEFT JOIN inside USING (feature_id)
    GROUP BY feature_id, length_m""",
    GEOCODE_CASCADE,
    reports_sql.CLASSIFY_OFFENCES,
)
