"""Publish the catalog tables and view for dashboards, and summarise the published data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, expr, when

from riskmesh.functions import alerts, text
from riskmesh.ml.boosted import SHAP_PREFIX
from riskmesh.operators import quality
from riskmesh.operators.joins import fits_broadcast, fits_hash_join, get_max_salt_count
from riskmesh.plans import training
from riskmesh.plans.calendar import CALENDAR_END, CALENDAR_START, calendar_dimension
from riskmesh.plans.dossier import AREA_ATTRIBUTION, DOSSIER, RISK
from riskmesh.plans.features import LABEL
from riskmesh.plans.mesh import AREA
from riskmesh.session import run_concurrently
from riskmesh.sources import catalog
from riskmesh.sources.lake import Lake
from riskmesh.sources.releases import ReleaseStore
from riskmesh.sources.scratch import materialize
from riskmesh.sources.timings import timed

PUBLISHED = "published"
CELL_SCORES = "cell_risk_scores"
CALENDAR, VIEW = "calendar", "risk_report"
DEFAULT_DATABASE = "riskmesh"

CELL_SCORE_COLUMNS = (
    "cell",
    "periodo_dia",
    "dt_ref",
    "nm_mun",
    "nm_bairro",
    "score_risco_final",
)

# The view's base tables, mapped to their partition columns.
_TABLES = {DOSSIER: "is_forecast boolean, ano int", AREA_ATTRIBUTION: "", CALENDAR: ""}
_STAGING_SUFFIX = "_next"
_RISK_LABELS = alerts.risk_labels_sql(RISK, LABEL, "is_forecast")
_LABELS = [
    *(f"{sql} AS {name}" for name, sql in _RISK_LABELS.items()),
    "replace(feat_contexto_critico, '_', ' ') AS rubrica_cenario",
]


@timed("publish_report_view")
def publish_report(
    dossier: DataFrame, areas: DataFrame, lake: Lake, database: str = DEFAULT_DATABASE
) -> DataFrame:
    """Replace the published tables and the view over them, and return the view.

    Tables are copied to an inactive release folder, so a failure at any point leaves dashboards
    working. The dossier is partitioned by `is_forecast` and `ano`, which dashboards filter on.
    """
    releases = ReleaseStore(lake, PUBLISHED)
    event_date = col(training.DAY)
    if releases.current() and catalog.exists(lake.spark, database, VIEW):
        # An interrupted run may have left the view pointing at the folder about to be reused.
        _register_if_complete(lake, database, releases.current())
    year = when(
        event_date.between(CALENDAR_START, CALENDAR_END), F.year(event_date)
    ).alias("ano")
    with releases.upcoming() as folder:
        run_concurrently(
            lake.spark,
            lambda: lake.write(
                f"{folder}/{DOSSIER}", dossier["*", year], ["is_forecast", "ano"]
            ),
            lambda: lake.write(f"{folder}/{AREA_ATTRIBUTION}", areas),
            lambda: lake.write(f"{folder}/{CALENDAR}", calendar_dimension(lake.spark)),
        )
    return register_report(lake, database)


def register_report(lake: Lake, database: str = DEFAULT_DATABASE) -> DataFrame:
    """Register the lake's published tables in the session catalog and return the view.

    An existing view reads staging tables while its base tables are replaced, to avoid downtime.
    """
    spark = lake.spark
    folder = ReleaseStore(lake, PUBLISHED).current()
    if folder is None:
        raise FileNotFoundError(f"nothing is published in {lake.root}")
    catalog.create_database(spark, database, lake.path(PUBLISHED))

    def replace_tables_and_view(suffix: str) -> str:
        tables = (
            catalog.replace_table(
                spark,
                database,
                name + suffix,
                lake.path(f"{folder}/{name}"),
                partition_schema,
            )
            for name, partition_schema in _TABLES.items()
        )
        return catalog.replace_view(spark, database, VIEW, _view_sql(spark, *tables))

    if catalog.exists(spark, database, VIEW):
        replace_tables_and_view(_STAGING_SUFFIX)
    view = replace_tables_and_view("")
    for name in _TABLES:
        catalog.drop_table(spark, database, name + _STAGING_SUFFIX)
    return spark.table(view)


def _register_if_complete(lake: Lake, database: str, folder: str) -> None:
    if all(lake.has(f"{folder}/{name}") for name in _TABLES):
        register_report(lake, database)


def _view_sql(spark: SparkSession, dossier: str, areas: str, calendar: str) -> str:
    """Build the view SQL, broadcasting the fixed-size calendar and salting large area joins.

    Salt counts scale with an area's share of the dossier, so only the few skewed areas need a
    lookup. If area partitions are small enough, a shuffle hash join avoids sorting the dossier.
    """
    attributions = spark.table(areas)
    join_sql = f"LEFT JOIN {areas} AS a ON {_area_join_condition('a')}"
    hints = ["BROADCAST(c)"]
    if not fits_broadcast(attributions):
        if fits_hash_join(attributions):
            hints.append("SHUFFLE_HASH(a)")
        (total_rows,) = attributions.agg(F.sum("dossier_rows")).first()
        salt_count_sql = (
            f"ceil(dossier_rows / {total_rows or 1} * {get_max_salt_count(spark)})"
        )
        join_sql = f"""
            LEFT JOIN (
                SELECT /*+ BROADCAST */ cidade, bairro, {salt_count_sql} AS salts FROM {areas}
                WHERE {salt_count_sql} > 1) AS crowded ON {_area_join_condition("crowded")}
            LEFT JOIN (SELECT *, explode(sequence(0L, {salt_count_sql} - 1)) AS salt FROM {areas}) AS a
                ON {_area_join_condition("a")} AND pmod(xxhash64(dossier_id), coalesce(salts, 1)) = salt"""
    shap_columns = (
        name for name in attributions.columns if name.startswith(SHAP_PREFIX)
    )
    return f"""
        SELECT /*+ {", ".join(hints)} */
            d.* EXCEPT (dataocorrencia),
            d.dataocorrencia AS data_fato,
            c.* EXCEPT (data_base, ano),
            CASE WHEN longitude IS NOT NULL AND latitude IS NOT NULL
                THEN named_struct('x', longitude, 'y', latitude) END AS geometria_ponto,
            {", ".join([*_LABELS, *shap_columns])}
        FROM {dossier} AS d
        LEFT JOIN {calendar} AS c ON d.dataocorrencia = c.data_base
        {join_sql}"""


def _area_join_condition(right_alias: str) -> str:
    return " AND ".join(f"d.{name} = {right_alias}.{name}" for name in AREA)


def cell_scores(dossier: DataFrame, cell_names: DataFrame) -> DataFrame:
    """Return mean forecast risk per cell and day period, with official names and no free text."""
    mean_risk = expr(f"{alerts.exact_sum_sql(RISK)} / count(*) AS risk")
    return (
        dossier.filter("is_forecast")
        .groupBy("cell", "sazon_periodo", training.DAY)
        .agg(mean_risk)
        .join(cell_names, "cell", "left")
        .fillna(text.UNKNOWN, AREA)
        .select("cell", "sazon_periodo", training.DAY, *AREA, "risk")
        .toDF(*CELL_SCORE_COLUMNS)
    )


def publish_cell_scores(
    scores: DataFrame, lake: Lake, database: str = DEFAULT_DATABASE
) -> DataFrame:
    """Replace the catalog table for `cell_scores`, unless a privacy or integrity check fails."""
    spark = lake.spark
    scores = materialize(scores)
    releases = ReleaseStore(lake, CELL_SCORES)
    checks = [*quality.required(scores, CELL_SCORE_COLUMNS), *quality.forbidden(scores)]
    if "cell" in scores.columns:
        checks.append(quality.cell_format("cell"))
    quality.enforce(scores, checks)

    def register_table() -> str:
        catalog.create_database(spark, database, lake.path(PUBLISHED))
        path = lake.path(f"{releases.current()}/scores")
        return catalog.replace_table(spark, database, CELL_SCORES, path)

    if releases.current() and lake.has(f"{releases.current()}/scores"):
        # An interrupted run may have left the table pointing at the folder about to be reused.
        register_table()
    with releases.upcoming() as folder:
        lake.write(f"{folder}/scores", scores)
    return spark.table(register_table())


def prediction_quality_matrix(dossier: DataFrame) -> DataFrame:
    """Count accurate, false positive and false negative predictions per train/validation subset."""
    row_id_sql = "try_cast(dossier_id AS bigint) AS row_id"
    history = dossier.filter("NOT is_forecast").selectExpr("*", row_id_sql, *_LABELS)
    quality_labels = {
        "accurate": alerts.ACCURATE,
        "false_positives": alerts.FALSE_POSITIVE,
        "false_negatives": alerts.FALSE_NEGATIVE,
    }
    return (
        training.split(history)
        .groupBy("subset", "rubrica_cenario", LABEL)
        .agg(
            count("*").alias("incidents"),
            *_count_by_value("qualidade_predicao", quality_labels),
            avg(RISK).alias("mean_risk"),
        )
    )


def alert_board(dossier: DataFrame) -> DataFrame:
    """Return alert level counts and the riskiest cell per neighbourhood and forecast scenario."""
    alert_levels = {
        "critical_cells": alerts.CRITICAL,
        "high_cells": alerts.HIGH,
        "moderate_cells": alerts.MODERATE,
        "low_cells": alerts.LOW,
    }
    return (
        dossier.filter("is_forecast")
        .selectExpr("*", *_LABELS)
        .groupBy(*AREA, "rubrica_cenario", "feat_tipo_dia")
        .agg(
            count("*").alias("cells"),
            *_count_by_value("nivel_alerta", alert_levels),
            F.sum("is_high_signal").alias("high_signal_cells"),
            expr(alerts.exact_sum_sql("score_impacto_ponderado")).alias("impact"),
            F.max(RISK).alias("max_risk"),
            expr(f"min(struct(-{RISK}, cell)).cell AS worst_cell"),
        )
    )


def _count_by_value(column: str, values_by_alias: dict[str, str]) -> list:
    return [
        count_if(col(column) == value).alias(name)
        for name, value in values_by_alias.items()
    ]
