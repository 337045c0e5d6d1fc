"""Parse dates, hours and day periods from the mixed formats used in reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    coalesce,
    get,
    least,
    length,
    lit,
    nullif,
    regexp_extract,
    regexp_replace,
    regexp_substr,
    reverse,
    split,
    substring,
    weekday,
    when,
)

from riskmesh.functions.text import WHITE_SPACE_PATTERN, fold

# Six-hour periods starting at midnight, mapped to the word stems that identify them in reports.
DAY_PERIODS = {
    "MADRUGADA": "MADRUGADA",
    "MANHA": "MANH",
    "TARDE": "TARDE",
    "NOITE": "NOITE",
}
UNCERTAIN = "INCERTO"
NIGHT_PERIODS = ("NOITE", "MADRUGADA")
WORKDAY, WEEKEND = "DIA_UTIL", "FIM_DE_SEMANA"

_YEAR_PATTERN = r"(?!0000)\d{4}"

# A ten-character date allows any suffix; a shorter date allows only trailing whitespace.
_LEADING_DATE_PATTERN = (
    rf"^{WHITE_SPACE_PATTERN}({_YEAR_PATTERN}-\d\d-\d\d|\d\d/\d\d/{_YEAR_PATTERN}"
    rf"|(?:{_YEAR_PATTERN}-\d\d?-\d\d?|\d\d?/\d\d?/{_YEAR_PATTERN})(?={WHITE_SPACE_PATTERN}\z))"
)


def parse_date(text: Column | str) -> Column:
    """Parse a leading year-month-day or day/month/year date; return null if invalid."""
    date_text = nullif(regexp_extract(text, _LEADING_DATE_PATTERN, 1), lit(""))
    return array_join(reverse(split(date_text, "/")), "-").try_cast("date")


def parse_iso_date(text: Column | str) -> Column:
    """Parse a strict yyyy-MM-dd date; return null if invalid."""
    return regexp_substr(text, lit(rf"^{_YEAR_PATTERN}-\d\d-\d\d\z")).try_cast("date")


def day_period(time: Column | str, description: Column | str) -> Column:
    """Return the earliest day period matching the first digits of `time` or the `description`."""
    hour = regexp_substr(time, lit(r"\d\d?")).cast("int")
    folded = fold(description)
    matched_indices = (
        when(folded.contains(stem), i) for i, stem in enumerate(DAY_PERIODS.values())
    )
    return _period_name(
        least((hour / 6).cast("int"), *matched_indices, lit(len(DAY_PERIODS)))
    )


def parse_hour(time: Column | str) -> Column:
    """Extract the hour, ignoring separators: `830` gives 8 and `1:30:00` gives 1."""
    digits = regexp_replace(time, r"\D+", "")
    num_digits = length(digits)
    hour = substring(
        digits, 1, when(num_digits.isin(3, 5), 1).when(num_digits > 0, 2)
    ).cast("int")
    return when(hour <= 23, hour)


def period_from_hour(hour: Column, otherwise: Column) -> Column:
    """Return the day period for an hour, falling back to `otherwise` if the hour is null."""
    return coalesce(_period_name((hour / 6).cast("int")), otherwise)


def _period_name(index: Column) -> Column:
    return get(lit([*DAY_PERIODS, UNCERTAIN]), index)


def iso_weekday(day: Column | str) -> Column:
    """Return the ISO weekday (Monday is 1, Sunday is 7)."""
    return weekday(day) + 1


def day_type(day: Column | str) -> Column:
    """Classify a date as weekend or workday; null dates count as workdays."""
    return when(iso_weekday(day) >= 6, WEEKEND).otherwise(WORKDAY)
