"""Derive severity and victim profile from offence descriptions."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import concat, lit, when

# Severity by penal code article or offence name: homicide, robbery, theft. First match wins.
SEVERITY_RULES = {"ART.*121|LATROC": 10.0, "ART.*157|ROUBO": 5.0, "ART.*155|FURTO": 2.0}
MIN_SEVERITY = 1.0

# Victim profile: motorist, pedestrian, or general by default. First match wins.
PROFILE_RULES = {"VEICULO|CARGA": "MOTORISTA", "TRANSEUNTE|CELULAR|PESSOA": "PEDESTRE"}
GENERAL_PROFILE = "GERAL"


def _first_match(text: Column, rules: Mapping[str, object], default: object) -> Column:
    result = lit(default)
    for pattern, value in reversed(list(rules.items())):
        result = when(text.rlike(f"(?s){pattern}"), value).otherwise(result)
    return result


def severity(offence: Column, rules: Mapping[str, float] = SEVERITY_RULES) -> Column:
    """Map normalised offence text to a severity weight, which is the training label."""
    return _first_match(offence, rules, MIN_SEVERITY)


def victim_profile(offence: Column, rules: Mapping[str, str] = PROFILE_RULES) -> Column:
    """Map normalised offence text to a victim profile."""
    return _first_match(offence, rules, GENERAL_PROFILE)


def context(period: Column | str, profile: Column | str) -> Column:
    """Build the feature cross of day period and victim profile; null if either is null."""
    return concat(period, lit("_"), profile)
