"""Parse Brazilian-format numbers and round values for publication."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    floor,
    lit,
    log1p,
    regexp_substr,
    replace,
    signum,
    split,
    try_divide,
)


def parse_decimal(text: Column | str, separators: str = ".,") -> Column:
    """Parse a plain decimal number; return null for other input such as `X`, `NaN` or `1.204,5`."""
    separator = f"[{separators}]"
    number = regexp_substr(
        text, lit(rf"^[+-]?(?:[0-9]++(?:{separator}[0-9]*+)?|{separator}[0-9]++)\z")
    )
    return replace(number, lit(","), lit(".")).cast("double")


def parse_coordinate(text: Column | str) -> Column:
    """Extract the first number with decimals, treating the first comma as a decimal point."""
    normalised = array_join(split(text, ",", 2), ".")
    return regexp_substr(normalised, lit(r"-?(?<!\d)\d++\.\d+")).cast("double")


def round_half_up(value: Column, decimals: int) -> Column:
    """Round half up, with an epsilon for ties that floating-point error puts just below half."""
    scale = 10.0**decimals
    return floor(value * scale + (0.5 + 1e-9)) / scale


def percentage(part: Column, total: Column, decimals: int) -> Column:
    """Return `part` as a rounded percentage of `total`, or 0 if `total` is zero or null."""
    return coalesce(round_half_up(try_divide(part * 100.0, total), decimals), lit(0.0))


def signed_log(value: Column) -> Column:
    """Compress heavy-tailed values with a monotonic log transform that preserves zero and sign."""
    return signum(value) * log1p(F.abs(value))
