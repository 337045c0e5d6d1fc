"""The published risk scale and the dashboard labels derived from it.

Labels are defined as SQL strings because catalog views require SQL. `F.expr` converts them to
columns, so the view, batch reports and streaming job share one definition.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql.functions import greatest, least, lit, when

from riskmesh.functions.numbers import round_half_up

RISK_FLOOR, RISK_CEILING = 0.5, 10.0
HIGH_SIGNAL_THRESHOLD = 5.0
ACCURACY_TOLERANCE = 1.5

# Labels shown on the dashboards.
CRITICAL = "1 - CRÍTICO"
HIGH = "2 - ALTO"
MODERATE = "3 - MODERADO"
LOW = "4 - BAIXO"
FORECAST, HISTORY = "PREVISÃO", "HISTÓRICO REAL"
NOT_APPLICABLE = "N/A (Previsão)"
ACCURATE = "ALTA PRECISÃO"
FALSE_POSITIVE = "FALSO POSITIVO"
FALSE_NEGATIVE = "FALSO NEGATIVO"

# Minimum risk score for each alert level above LOW.
ALERT_THRESHOLDS = {CRITICAL: 7.0, HIGH: 4.0, MODERATE: 2.0}


class ScoreRange(NamedTuple):
    """Minimum and maximum raw scores, which map to the bounds of the risk scale."""

    low: float | None
    high: float | None

    def calibrate(self, raw_score: Column) -> Column:
        """Min-max scale and clip raw scores to the risk scale; only clip if `low == high`."""
        scaled = raw_score
        if self.low != self.high:
            normalised = (raw_score - self.low) / (self.high - self.low)
            scaled = normalised * (RISK_CEILING - RISK_FLOOR) + RISK_FLOOR
        clipped = least(greatest(scaled, lit(RISK_FLOOR)), lit(RISK_CEILING))
        return when(raw_score.isNotNull(), clipped)

    def risk(self, raw_score: Column) -> Column:
        """Return the calibrated score, rounded to two decimal places for publication."""
        return round_half_up(self.calibrate(raw_score), 2)


def exact_sum_sql(column: str) -> str:
    """Build SQL that sums two-decimal values as integer hundredths, to be order-independent."""
    return f"(sum(bigint(rint({column} * 100))) / 100)"


def alert_level_sql(risk: str) -> str:
    """Build SQL that maps a risk score to its alert level; null maps to LOW."""
    when_clauses = " ".join(
        f"WHEN {risk} >= {threshold} THEN '{level}'"
        for level, threshold in ALERT_THRESHOLDS.items()
    )
    return f"CASE {when_clauses} ELSE '{LOW}' END"


def risk_labels_sql(risk: str, label: str, is_forecast: str) -> dict[str, str]:
    """Return SQL for each dashboard column derived from the risk score, keyed by column name."""
    # Risk scores have two decimal places, so the square scaled by 10,000 is an integer.
    scaled_square = f"rint(pow({risk}, 2) * 10000)"
    return {
        "score_impacto_ponderado": f"floor(({scaled_square} + 500) / 1000) / 100",
        "is_high_signal": f"if({risk} >= {HIGH_SIGNAL_THRESHOLD}, 1, 0)",
        "nivel_alerta": alert_level_sql(risk),
        "status_dado": f"if({is_forecast}, '{FORECAST}', '{HISTORY}')",
        "qualidade_predicao": f"""CASE
            WHEN {is_forecast} THEN '{NOT_APPLICABLE}'
            WHEN abs({risk} - {label}) <= {ACCURACY_TOLERANCE} THEN '{ACCURATE}'
            WHEN {risk} > {label} THEN '{FALSE_POSITIVE}'
            ELSE '{FALSE_NEGATIVE}' END""",
    }
