"""DuckDB reference SQL for the queries in `reports`."""

from __future__ import annotations

from riskmesh.queries.sql_parts import (
    UNKNOWN,
    Statement,
    clean_text,
    normalize_place,
    street_prefix,
    normalize_street,
    with_cell,
)

_FIELDS = (
    "num_bo, municipio, bairro, logradouro, dataocorrencia, dataregistro, horaocorrencia, "
    "rubrica, latitude, longitude, descr_tipolocal, periodo_nativo"
)


def _parse_date(cleaned: str) -> str:
    date_text = f"left({cleaned}, 10)"
    return rf"""CASE
        WHEN contains({date_text}, '0000') THEN NULL
        WHEN regexp_full_match({date_text}, '\d{{4}}-\d\d?-\d\d?')
            THEN try_strptime({date_text}, '%Y-%m-%d')::DATE
        WHEN regexp_full_match({date_text}, '\d\d?/\d\d?/\d{{4}}')
            THEN try_strptime({date_text}, '%d/%m/%Y')::DATE END"""


def _parse_coordinate(raw: str) -> str:
    return rf"try_cast(regexp_extract(regexp_replace({raw}, ',', '.'), '-?\d+\.\d+') AS DOUBLE)"


def _parse_hour(raw: str) -> str:
    digits = f"regexp_replace({raw}, '[^0-9]', '', 'g')"
    hour = f"try_cast(left(if(len({digits}) IN (3, 5), '0', '') || {digits}, 2) AS INTEGER)"
    return f"CASE WHEN {hour} <= 23 THEN {hour} END"


CLEANED_FIELDS = Statement.of(
    "cleaned_fields",
    f"""SELECT row_id, {", ".join(f"{clean_text(name)} AS {name}" for name in _FIELDS.split(", "))}
    FROM police_reports""",
)

CLEAN_REPORT_TEXT = Statement.of(
    "report_text",
    """SELECT row_id, sha256(num_bo || 'test-pepper') AS num_bo, municipio, bairro, logradouro,
        horaocorrencia, rubrica, descr_tipolocal, periodo_nativo
    FROM cleaned_fields""",
    CLEANED_FIELDS,
)

NORMALIZE_ADDRESSES = Statement.of(
    "addresses",
    f"""SELECT *, {street_prefix("street")} AS street_prefix
    FROM (
        SELECT row_id, city, neighbourhood, {normalize_street("street_as_place")} AS street
        FROM (
            SELECT row_id, {normalize_place("municipio")} AS city, {normalize_place("bairro")} AS neighbourhood,
                {normalize_place("logradouro")} AS street_as_place
            FROM cleaned_fields))""",
    CLEANED_FIELDS,
)

PARSE_REPORT_TIMES = Statement.of(
    "report_times",
    f"""SELECT row_id, occurred, registered, coalesce(occurred, registered) AS event_date,
        CASE WHEN hour BETWEEN 0 AND 5 OR contains(words, 'MADRUGADA') THEN 'MADRUGADA'
            WHEN hour BETWEEN 6 AND 11 OR contains(words, 'MANH') THEN 'MANHA'
            WHEN hour BETWEEN 12 AND 17 OR contains(words, 'TARDE') THEN 'TARDE'
            WHEN hour BETWEEN 18 AND 23 OR contains(words, 'NOITE') THEN 'NOITE'
            ELSE 'INCERTO' END AS day_period
    FROM (
        SELECT row_id, {_parse_date("dataocorrencia")} AS occurred, {_parse_date("dataregistro")} AS registered,
            try_cast(regexp_extract(horaocorrencia, '[0-9][0-9]?') AS INTEGER) AS hour,
            periodo_nativo AS words
        FROM cleaned_fields)""",
    CLEANED_FIELDS,
)

PARSED_COORDINATES = Statement.of(
    "coordinates",
    f"""SELECT row_id, {_parse_coordinate("latitude")} AS lat, {_parse_coordinate("longitude")} AS lon
    FROM police_reports""",
)

_VALID_COORDINATES = (
    "(FROM coordinates WHERE lat >= -90 AND lat < -10 AND lon BETWEEN -180 AND 180)"
)
GPS_FIXES = Statement.of(
    "fixes", f"FROM {with_cell(_VALID_COORDINATES, 'lat', 'lon')}", PARSED_COORDINATES
)

ASSIGN_REPORT_CELLS = Statement.of(
    "report_cells",
    """SELECT row_id, c.lat AS latitude, c.lon AS longitude, cell,
        ('0x' || cell)::BIGINT AS cell_number
    FROM coordinates AS c LEFT JOIN fixes USING (row_id)""",
    GPS_FIXES,
)

CLASSIFY_OFFENCES = Statement.of(
    "offences",
    f"""SELECT *,
        CASE WHEN regexp_matches(rubrica, 'VEICULO|CARGA') THEN 'MOTORISTA'
            WHEN regexp_matches(rubrica, 'TRANSEUNTE|CELULAR|PESSOA') THEN 'PEDESTRE'
            ELSE 'GERAL' END AS feat_perfil_vitima,
        CASE WHEN regexp_matches(rubrica, 'ART.*121|LATROC') THEN 10
            WHEN regexp_matches(rubrica, 'ART.*157|ROUBO') THEN 5
            WHEN regexp_matches(rubrica, 'ART.*155|FURTO') THEN 2
            ELSE 1 END::DOUBLE AS label_peso_risco
    FROM (SELECT row_id, {normalize_place("rubrica")} AS rubrica FROM cleaned_fields)""",
    CLEANED_FIELDS,
)

REPORT_TIME_FEATURES = Statement.of(
    "time_features",
    f"""SELECT row_id, {_parse_hour("horaocorrencia")} AS event_hour,
        CASE WHEN event_hour < 6 THEN 'MADRUGADA' WHEN event_hour < 12 THEN 'MANHA'
            WHEN event_hour < 18 THEN 'TARDE' WHEN event_hour < 24 THEN 'NOITE'
            ELSE day_period END AS sazon_periodo,
        year(event_date)::INTEGER AS event_year, month(event_date)::INTEGER AS feat_mes,
        isodow(event_date)::INTEGER AS feat_dia_semana,
        if(isodow(event_date) > 5, 'FIM_DE_SEMANA', 'DIA_UTIL') AS feat_tipo_dia
    FROM police_reports JOIN report_times USING (row_id)""",
    PARSE_REPORT_TIMES,
)

RAW_REPORT_QUALITY = Statement.of(
    "report_quality",
    f"""SELECT ano_arquivo, column_name,
        count(*) FILTER (verdict = 0) AS null_values,
        count(*) FILTER (verdict = 1) AS unknown_values,
        count(*) FILTER (verdict = 2) AS unreadable_values,
        count(*) FILTER (verdict = 3) AS usable_values, max(len(raw))::INTEGER AS max_length
    FROM (
        SELECT *, CASE WHEN raw IS NULL THEN 0
            WHEN {normalize_place("cleaned")} = {UNKNOWN} THEN 1
            WHEN column_name LIKE 'data%' AND {_parse_date("cleaned")} IS NULL THEN 2
            WHEN column_name = 'horaocorrencia' AND {_parse_hour("raw")} IS NULL THEN 2
            WHEN column_name LIKE '%itude' AND coalesce({_parse_coordinate("raw")}, 0) = 0 THEN 2
            ELSE 3 END AS verdict
        FROM (
            SELECT *, {clean_text("raw")} AS cleaned
            FROM police_reports UNPIVOT INCLUDE NULLS (raw FOR column_name IN ({_FIELDS}))))
    GROUP BY ALL""",
)

REPORT_NUMBERS = Statement.of(
    "report_numbers",
    f"SELECT row_id, num_bo AS number FROM cleaned_fields WHERE {normalize_place('num_bo')} <> {UNKNOWN}",
    CLEANED_FIELDS,
)

REPEATED_REPORT_AUDIT = Statement.of(
    "repeated_reports",
    f"""SELECT ano_arquivo, count(*) - count(number) AS unnumbered_rows,
        count(number) AS numbered_rows, count(DISTINCT number) AS reports,
        count(DISTINCT number) FILTER (nth = 2) AS repeated_reports,
        count(number) FILTER (nth_copy > 1) AS identical_rows,
        sum(if(number IS NULL, 0, label_peso_risco)) AS severity_by_row,
        sum(if(number IS NULL OR nth > 1, 0, label_peso_risco)) AS severity_by_report
    FROM (
        SELECT ano_arquivo, number, label_peso_risco,
            row_number() OVER (PARTITION BY ano_arquivo, number ORDER BY -label_peso_risco) AS nth,
            row_number() OVER (PARTITION BY ano_arquivo, {_FIELDS}) AS nth_copy
        FROM police_reports
        JOIN (SELECT row_id, label_peso_risco FROM offences) USING (row_id)
        LEFT JOIN report_numbers USING (row_id))
    GROUP BY ALL""",
    REPORT_NUMBERS,
    CLASSIFY_OFFENCES,
)

INCIDENT_CALENDAR = Statement.of(
    "calendar",
    """SELECT data_base, year(data_base)::INTEGER AS ano,
        ['Janeiro', 'Fevereiro', 'Março', 'Abril', 'Maio', 'Junho', 'Julho', 'Agosto', 'Setembro',
            'Outubro', 'Novembro', 'Dezembro'][month(data_base)] AS nome_mes_pt,
        if(isodow(data_base) > 5, 'FIM DE SEMANA', 'DIA UTIL') AS cal_tipo_dia,
        count(row_id) AS reports
    FROM (SELECT DATE '2020-01-01' + range::INTEGER AS data_base FROM range(4018))
    LEFT JOIN report_times ON event_date = data_base
    GROUP BY data_base""",
    PARSE_REPORT_TIMES,
)

DAILY_CITY_COUNTS = Statement.of(
    "daily_counts",
    """SELECT city, event_date, count(*) AS reports, sum(label_peso_risco) AS severity_sum,
        count(*) FILTER (published_at::DATE - event_date > 30) AS late_reports,
        max(published_at) AS last_published_at
    FROM police_reports
    JOIN addresses USING (row_id) JOIN report_times USING (row_id) JOIN offences USING (row_id)
    WHERE event_date IS NOT NULL
    GROUP BY ALL""",
    NORMALIZE_ADDRESSES,
    PARSE_REPORT_TIMES,
    CLASSIFY_OFFENCES,
)

MONTHLY_CITY_TRENDS = Statement.of(
    "monthly_trends",
    """WITH days AS (
        SELECT *, date_trunc('month', event_date)::DATE AS month_start FROM daily_counts
        WHERE event_date BETWEEN DATE '2022-01-01' AND DATE '2030-12-31'),
    months AS (
        SELECT city, month_start, coalesce(sum(reports), 0)::BIGINT AS reports,
            coalesce(sum(severity_sum), 0) AS severity_sum
        FROM (
            SELECT city, unnest(generate_series(DATE '2022-01-01',
                (SELECT max(month_start) FROM days), INTERVAL 1 MONTH))::DATE AS month_start
            FROM (SELECT DISTINCT city FROM days))
        LEFT JOIN days USING (city, month_start)
        GROUP BY city, month_start)
    SELECT *, 100 * (reports - reports_year_before) / nullif(reports_year_before, 0) AS change_pct
    FROM (
        SELECT *,
            lag(reports, 12) OVER (PARTITION BY city ORDER BY month_start) AS reports_year_before
        FROM months)""",
    DAILY_CITY_COUNTS,
)

BUSIEST_STREETS = Statement.of(
    "busiest_streets",
    f"""SELECT city, street, count(*) AS reports, (sum(count(*)) OVER ())::BIGINT AS total_rows
    FROM addresses WHERE city <> {UNKNOWN} AND street <> {UNKNOWN}
    GROUP BY city, street
    QUALIFY reports * 1000 >= total_rows""",
    NORMALIZE_ADDRESSES,
)

EXACT_CITY_COVERAGE = Statement.of(
    "city_coverage",
    f"""SELECT city, coalesce(ano_arquivo::VARCHAR, 'TOTAL') AS scope, count(*) AS raw_rows,
        count(DISTINCT ano_arquivo || ' ' || number) AS reports, count(DISTINCT cell) AS cells,
        count(DISTINCT nullif(street, {UNKNOWN})) AS streets
    FROM police_reports JOIN addresses USING (row_id)
    LEFT JOIN report_numbers USING (row_id) LEFT JOIN fixes USING (row_id)
    GROUP BY city, ROLLUP (ano_arquivo)""",
    NORMALIZE_ADDRESSES,
    REPORT_NUMBERS,
    GPS_FIXES,
)

SORTED_REPORTING_DELAYS = Statement.of(
    "reporting_delays",
    """SELECT ano_arquivo, label_peso_risco, list_sort(list(registered - occurred)) AS delays
    FROM police_reports JOIN report_times USING (row_id) JOIN offences USING (row_id)
    WHERE registered - occurred IS NOT NULL
    GROUP BY ALL""",
    PARSE_REPORT_TIMES,
    CLASSIFY_OFFENCES,
)
