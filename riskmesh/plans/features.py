"""Build the training table: labelled incidents with temporal, cell and prior-year features."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count_if, expr, lit

from riskmesh.functions import offences, text
from riskmesh.operators import quality
from riskmesh.operators.frames import create_small_dataframe
from riskmesh.operators.joins import fits_broadcast, lookup_join
from riskmesh.plans import reports as report_plans
from riskmesh.plans.businesses import MACRO_GROUPS
from riskmesh.plans.geocoding import GEOCODE_INPUT_COLUMNS
from riskmesh.plans.incidents import INCIDENT_SCHEMA, INCIDENTS
from riskmesh.plans.mesh import SOCIAL_FEATURES
from riskmesh.session import run_concurrently
from riskmesh.sources.lake import Lake
from riskmesh.sources.scratch import materialize
from riskmesh.sources.timings import timed

TRAINING_TABLE = "training_table"
YEARLY_HISTORY = "cell_year_history"
LABEL = "label_peso_risco"

# Column name prefixes that identify model features other than `cell`.
CATEGORY_PREFIXES = ("sazon_", "feat_")
NUMBER_PREFIXES = ("micro_", "censo_", "macro_", "fs_")

CATEGORY_FEATURES = [
    "cell",
    "sazon_periodo",
    "feat_dia_semana",
    "feat_mes",
    "feat_tipo_dia",
    "feat_perfil_vitima",
    "feat_contexto_critico",
]
NUMBER_FEATURES = [
    *SOCIAL_FEATURES,
    *MACRO_GROUPS,
    "fs_vol_crimes_ano_ant",
    "fs_risco_medio_ano_ant",
]
PLACE_COLUMNS = ["latitude", "longitude", "cidade", "bairro"]
TRAINING_COLUMNS = [
    "row_id",
    "dataocorrencia",
    *PLACE_COLUMNS,
    *CATEGORY_FEATURES,
    *NUMBER_FEATURES,
    LABEL,
]
HISTORY_KEYS = ["cell", "event_year"]
HISTORY_COLUMNS = [
    *HISTORY_KEYS,
    "incidents",
    "mean_severity",
    "prior_incidents",
    "prior_mean_severity",
]
REQUIRED_COLUMNS = ("cell", "dataocorrencia", "cidade", "sazon_periodo", LABEL)


def get_feature_columns(table: DataFrame) -> tuple[list[str], list[str]]:
    """Return the categorical and numeric feature columns, selected by column name alone."""
    categorical_cols = [
        name for name in table.columns if name.startswith(CATEGORY_PREFIXES)
    ]
    numeric_cols = [name for name in table.columns if name.startswith(NUMBER_PREFIXES)]
    return ["cell", *categorical_cols], numeric_cols


def extract_incident_features(incidents: DataFrame) -> DataFrame:
    """Extract the label and row-level features from incidents, before or after geocoding."""
    features_df = (
        incidents.selectExpr(
            "*", "dataocorrencia AS event_date", "sazon_periodo AS day_period"
        )
        .transform(report_plans.with_clock_period)
        .transform(report_plans.with_calendar)
        .transform(report_plans.with_offence)
        .withColumns(
            {
                "bairro": text.strip_punctuation("bairro"),
                "feat_contexto_critico": offences.context("sazon_periodo", "profile"),
            }
        )
        .withColumnsRenamed({"profile": "feat_perfil_vitima", "severity": LABEL})
    )
    output_cols = [
        *TRAINING_COLUMNS,
        "event_year",
        "match_stage",
        *GEOCODE_INPUT_COLUMNS,
    ]
    return features_df.select(
        *(name for name in output_cols if name in features_df.columns)
    )


def cell_year_history(features_df: DataFrame) -> DataFrame:
    """Compute incident count and mean severity per cell and year, with the prior year's values."""
    return (
        with_yearly_means(aggregate_yearly_sums(features_df))
        .select(*HISTORY_COLUMNS)
        .filter("incidents > 0")
    )


def aggregate_yearly_sums(features_df: DataFrame) -> DataFrame:
    """Compute the additive aggregates for `cell_year_history`, which can be updated incrementally.

    Each incident contributes to its own year and to the next year's prior-year totals, which avoids
    a self-join.
    """
    return (
        features_df.filter("event_year IS NOT NULL")
        .selectExpr("cell", "event_year", LABEL, "explode(array(0, 1)) AS years_on")
        .groupBy("cell", expr("event_year + years_on").alias("event_year"))
        .agg(
            expr("count_if(years_on = 0) AS incidents"),
            expr(f"sum({LABEL}) FILTER (WHERE years_on = 0) AS severity"),
            expr("sum(1) FILTER (WHERE years_on = 1) AS prior_incidents"),
            expr(f"sum({LABEL}) FILTER (WHERE years_on = 1) AS prior_severity"),
        )
    )


def with_yearly_means(yearly_sums: DataFrame) -> DataFrame:
    """Add current-year and prior-year mean severity to the output of `aggregate_yearly_sums`."""
    return yearly_sums.selectExpr(
        "*",
        "try_divide(severity, incidents) AS mean_severity",
        "prior_severity / prior_incidents AS prior_mean_severity",
    )


def _select_prior_year_features(history: DataFrame) -> DataFrame:
    return history.filter("prior_incidents IS NOT NULL").selectExpr(
        "cell",
        "event_year",
        "prior_incidents AS fs_vol_crimes_ano_ant",
        "prior_mean_severity AS fs_risco_medio_ano_ant",
    )


def with_previous_year(features_df: DataFrame, history: DataFrame) -> DataFrame:
    """Add the cell's prior-year incident count and mean severity, or nulls if it had no incidents."""
    return lookup_join(
        features_df, _select_prior_year_features(history), ["cell", "event_year"]
    )


def join_features(
    features_df: DataFrame, universe: DataFrame, history: DataFrame
) -> DataFrame:
    """Join cell-level and prior-year features to the incident features.

    When neither lookup table can be broadcast, the history is first collected into a map per cell,
    so that the incidents are shuffled once instead of twice.
    """
    cells = universe.drop("bairro")
    if fits_broadcast(cells) or fits_broadcast(history):
        enriched = with_previous_year(features_df, history)
        table = lookup_join(enriched, cells, ["cell"], keys_like=features_df)
    else:
        # Each cell's map has at most one entry per calendar year.
        year_map_sql = "map_from_entries(collect_list(struct(event_year, struct(* EXCEPT (cell)))))"
        year_maps = (
            _select_prior_year_features(history)
            .groupBy("cell")
            .agg(expr(f"{year_map_sql} AS years"))
        )
        cells = materialize(cells.join(year_maps, "cell", "full"))
        table = lookup_join(features_df, cells, ["cell"], unique_keys=True)
        table = table.selectExpr("*", "years[event_year] AS previous").select(
            "*", "previous.*"
        )
    return table.select(*TRAINING_COLUMNS).fillna(text.UNKNOWN, "cidade")


@timed("build_training_table")
def build_training_table(universe: DataFrame, lake: Lake) -> DataFrame:
    """Write the training table (one labelled row per incident), the yearly history and audits."""
    incidents, skipped = lake.salvage(INCIDENTS, INCIDENT_SCHEMA)
    features_df = extract_incident_features(incidents)
    history, _ = run_concurrently(
        lake.spark,
        lambda: lake.write(YEARLY_HISTORY, cell_year_history(features_df)),
        lambda: lake.write_audit("skipped_incident_files", skipped),
    )
    return _store_and_audit(join_features(features_df, universe, history), lake)


def _store_and_audit(df: DataFrame, lake: Lake) -> DataFrame:
    """Write the training table and its audit, observing row counts per label during the write."""
    labels = sorted({offences.MIN_SEVERITY, *offences.SEVERITY_RULES.values()})
    counts = array(*(count_if(col(LABEL) == label) for label in labels))
    observation = Observation()
    observed_df = df.observe(
        observation, F.count("*").alias("rows"), counts.alias("per_label")
    )
    table = lake.write(TRAINING_TABLE, observed_df)
    metrics = observation.get
    label_counts = [
        (label, count) for label, count in zip(labels, metrics["per_label"]) if count
    ]
    schema = f"rows bigint, labels array<struct<{LABEL}:double,rows:bigint>>"
    lake.write_audit(
        TRAINING_TABLE,
        create_small_dataframe(lake.spark, [(metrics["rows"], label_counts)], schema),
    )
    return table


def severity_checks(severity_col: str, count_col: str) -> list[quality.Check]:
    """Return checks that total severity is non-negative and at least the incident count.

    Every incident has a severity of at least 1, so the count is a lower bound on the total.
    """
    return [
        quality.holds("non_negative", severity_col, col(severity_col) >= 0),
        quality.holds(
            "covers_count", severity_col, col(severity_col) >= col(count_col)
        ),
    ]


def check_training_table(table: DataFrame) -> DataFrame:
    """Run pre-release data quality checks on a training table. Failures are reported, not raised."""
    row_checks = [
        *quality.required(table, REQUIRED_COLUMNS),
        *quality.forbidden(table),
        quality.cell_format("cell"),
    ]
    for name, data_type in (("cell", "string"), (LABEL, "double")):
        if name not in table.columns:
            table = table.withColumn(name, lit(None).cast(data_type))
    cells = table.groupBy("cell").agg(
        F.sum(LABEL).alias("indice_gravidade"), F.count("*").alias("rows")
    )
    cell_checks = severity_checks("indice_gravidade", "rows")
    return quality.run_checks(table, row_checks).union(
        quality.run_checks(cells, cell_checks)
    )
