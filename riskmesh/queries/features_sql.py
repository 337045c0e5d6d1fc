"""DuckDB SQL equivalents of the queries in `features`."""

from __future__ import annotations

from riskmesh.queries import incidents_sql, mesh_sql
from riskmesh.queries.sql_parts import UNKNOWN, Statement

_CELL_FEATURES = """micro_populacao_faces, censo_media_v0001, censo_media_v0002, macro_financeiro,
    macro_lazer_noturno, macro_varejo"""
_NUMERIC_FEATURES = f"{_CELL_FEATURES}, fs_vol_crimes_ano_ant, fs_risco_medio_ano_ant"

TRAINING_TABLE = Statement.of(
    "training",
    f"""SELECT row_id, dataocorrencia, latitude, longitude, coalesce(cidade, {UNKNOWN}) AS cidade,
        trim(regexp_replace(translate(i.bairro, '/:.-', '    '), ' +', ' ', 'g')) AS bairro,
        cell, t.sazon_periodo, feat_dia_semana, feat_mes, feat_tipo_dia, feat_perfil_vitima,
        t.sazon_periodo || '_' || feat_perfil_vitima AS feat_contexto_critico, {_CELL_FEATURES},
        prior_incidents AS fs_vol_crimes_ano_ant, prior_mean_severity AS fs_risco_medio_ano_ant,
        label_peso_risco
    FROM incident_table AS i JOIN time_features AS t USING (row_id) JOIN offences USING (row_id)
    LEFT JOIN universe USING (cell) LEFT JOIN history USING (cell, event_year)""",
    incidents_sql.CELL_YEAR_HISTORY,
    mesh_sql.CELL_UNIVERSE,
)

TRAINING_TABLE_CHECKS = Statement.of(
    "checks",
    """WITH cells AS (
        SELECT sum(label_peso_risco) AS total, count(*) AS n FROM training GROUP BY cell)
    SELECT *, violations = 0 AS passed
    FROM (
        SELECT 'required' AS check_name, subject, violations
        FROM (
            SELECT count(*) - count(COLUMNS(
                ['cell', 'dataocorrencia', 'cidade', 'sazon_periodo', 'label_peso_risco']))
            FROM training) UNPIVOT (violations FOR subject IN (COLUMNS(*)))
        UNION ALL
        SELECT 'forbidden', term, (term IN ('VITIMA', 'LATITUDE', 'LONGITUDE'))::BIGINT
        FROM unnest(['NOME', 'CPF', 'RG', 'VITIMA', 'AUTOR', 'TELEFONE', 'ENDERECO', 'LATITUDE',
            'LONGITUDE']) AS terms(term)
        UNION ALL
        SELECT 'format', 'cell', count(*) FROM training
        WHERE regexp_full_match(cell, '[0-9a-f]{15}') IS NOT TRUE
        UNION ALL
        SELECT 'non_negative', 'indice_gravidade', count(*) FROM cells
        WHERE (total >= 0) IS NOT TRUE
        UNION ALL
        SELECT 'covers_count', 'indice_gravidade', count(*) FROM cells
        WHERE (total >= n) IS NOT TRUE
    )""",
    TRAINING_TABLE,
)

TEMPORAL_SPLIT = Statement.of(
    "split",
    """SELECT row_id, row_position, if(trains, 'train', 'validation') AS subset,
        if(trains, max(label_peso_risco) FILTER (trains) OVER (), 1) AS weight
    FROM (
        SELECT *, row_position <= 85 * count(*) OVER () // 100 AS trains
        FROM (
            SELECT row_id, label_peso_risco,
                row_number() OVER (ORDER BY dataocorrencia NULLS FIRST, cell, row_id)
                    AS row_position
            FROM incident_table JOIN offences USING (row_id)))""",
    incidents_sql.INCIDENT_TABLE,
)

SEVERITY_DISTRIBUTION = Statement.of(
    "distribution",
    """SELECT label_peso_risco, count(*) AS incidents,
        count(*) FILTER (subset = 'train') AS train_rows,
        count(*) FILTER (subset = 'validation') AS validation_rows
    FROM split JOIN offences USING (row_id) GROUP BY ALL""",
    TEMPORAL_SPLIT,
)

CATEGORY_ENCODINGS = Statement.of(
    "encodings",
    f"""SELECT feature, coalesce(value, {UNKNOWN}) AS category, count(y) AS train_rows,
        avg(y) AS label_mean, (coalesce(sum(y), 0) + 20 * min(mean)) / (count(y) + 20) AS encoded
    FROM (
        SELECT COLUMNS('^(cell|sazon_.*|feat_.*)$')::VARCHAR,
            if(subset = 'train', label_peso_risco, NULL) AS y,
            avg(label_peso_risco) FILTER (subset = 'train') OVER () AS mean
        FROM training JOIN split USING (row_id))
    UNPIVOT INCLUDE NULLS (value FOR feature IN (COLUMNS(* EXCLUDE (y, mean))))
    GROUP BY ALL""",
    TRAINING_TABLE,
    TEMPORAL_SPLIT,
)

CELL_PROFILES = Statement.of(
    "profiles",
    f"""SELECT cell, row_id, latitude, longitude, cidade, bairro, {_NUMERIC_FEATURES} FROM training
    QUALIFY row_number() OVER (PARTITION BY cell ORDER BY dataocorrencia DESC, row_id DESC) = 1""",
    TRAINING_TABLE,
)

SCENARIOS = Statement.of(
    "scenarios",
    f"""SELECT concat_ws('|', cell, period, day_type, victim) AS dossier_id,
        DATE '2026-06-15' AS dataocorrencia, latitude, longitude, cidade, bairro, cell,
        period AS sazon_periodo, 1 AS feat_dia_semana, 6 AS feat_mes, day_type AS feat_tipo_dia,
        victim AS feat_perfil_vitima, period || '_' || victim AS feat_contexto_critico, {_NUMERIC_FEATURES},
        0::DOUBLE AS label_peso_risco
    FROM profiles, unnest(['MADRUGADA', 'MANHA', 'TARDE', 'NOITE']) AS periods(period),
        unnest(['DIA_UTIL', 'FIM_DE_SEMANA']) AS day_types(day_type),
        unnest(['MOTORISTA', 'PEDESTRE']) AS victims(victim)""",
    CELL_PROFILES,
)

EXPLANATION_SAMPLES = Statement.of(
    "samples",
    """SELECT *, row_number() OVER (
        PARTITION BY sample_name ORDER BY md5('42' || dossier_id), dossier_id)::INTEGER AS draw_no
    FROM (
        SELECT 'validation' AS sample_name, row_id::VARCHAR AS dossier_id
        FROM split WHERE subset = 'validation'
        UNION ALL SELECT 'dossier', row_id::VARCHAR FROM training
        UNION ALL SELECT 'dossier', dossier_id FROM scenarios)
    QUALIFY draw_no <= if(sample_name = 'dossier', 35000, 3000)""",
    SCENARIOS,
    TEMPORAL_SPLIT,
)

BASELINE_RISK_REPORT = Statement.of(
    "baseline_report",
    """SELECT row_id, label_peso_risco, raw_score, cents / 100 AS risk,
        (cents * cents + 500) // 1000 / 100 AS score_impacto_ponderado,
        if(cents >= 500, 1, 0) AS is_high_signal,
        CASE WHEN cents >= 700 THEN '1 - CRÍTICO' WHEN cents >= 400 THEN '2 - ALTO'
            WHEN cents >= 200 THEN '3 - MODERADO' ELSE '4 - BAIXO' END AS nivel_alerta,
        CASE WHEN abs(cents - 100 * label_peso_risco) <= 150 THEN 'ALTA PRECISÃO'
            WHEN cents > 100 * label_peso_risco THEN 'FALSO POSITIVO'
            ELSE 'FALSO NEGATIVO' END AS qualidade_predicao
    FROM (
        SELECT *, round(100 * if(hi = lo, raw_score, 0.5 + 9.5 * (raw_score - lo) / (hi - lo))
            ::DECIMAL(14, 11))::BIGINT AS cents
        FROM (
            SELECT row_id, label_peso_risco, fs_risco_medio_ano_ant AS raw_score,
                min(raw_score) OVER () AS lo, max(raw_score) OVER () AS hi
            FROM training))""",
    TRAINING_TABLE,
)

FEATURE_DRIFT = Statement.of(
    "drift",
    """WITH rows AS (FROM training JOIN split USING (row_id)), counts AS (
        SELECT feature, category, number, count(*) FILTER (subset = 'train') AS train,
            count(*) FILTER (subset = 'validation') AS validation,
            category IS NOT NULL OR number IS NOT NULL AS known
        FROM (
            FROM (SELECT subset, COLUMNS('^(cell$|sazon_|feat_)')::VARCHAR FROM rows)
            UNPIVOT INCLUDE NULLS (category FOR feature IN (COLUMNS(* EXCLUDE subset)))
            UNION ALL BY NAME
            FROM (SELECT subset, round(COLUMNS('^(micro|censo|macro|fs)_')::DOUBLE, 6) FROM rows)
            UNPIVOT INCLUDE NULLS (number FOR feature IN (COLUMNS(* EXCLUDE subset))))
        GROUP BY ALL
    ), gaps AS (
        SELECT *, sum(gap) OVER (PARTITION BY feature, known ORDER BY number) AS running
        FROM (
            SELECT *, train / nullif(sum(train) OVER side, 0)
                - validation / nullif(sum(validation) OVER side, 0) AS gap
            FROM counts WINDOW side AS (PARTITION BY feature, known)))
    SELECT feature, sum(if(known, train, 0))::BIGINT AS train_values,
        sum(if(known, 0, train))::BIGINT AS train_nulls,
        sum(if(known, validation, 0))::BIGINT AS validation_values,
        sum(if(known, 0, validation))::BIGINT AS validation_nulls,
        CASE WHEN regexp_matches(feature, '^(cell$|sazon_|feat_)')
            THEN sum(if(known AND train = 0, validation, 0))::BIGINT END AS unseen_rows,
        CASE WHEN unseen_rows IS NULL THEN max(abs(running)) FILTER (known)
            ELSE sum(abs(gap)) FILTER (known) / 2 END AS distance
    FROM gaps GROUP BY feature""",
    TRAINING_TABLE,
    TEMPORAL_SPLIT,
)
