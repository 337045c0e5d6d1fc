"""Calendar dimension for reporting."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, date_add, element_at, lit, month, translate, year

from riskmesh.functions import dates

CALENDAR_START = date(2020, 1, 1)
CALENDAR_END = date(2030, 12, 31)

# Month names in Portuguese.
MONTH_NAMES = [
    "Janeiro",
    "Fevereiro",
    "Março",
    "Abril",
    "Maio",
    "Junho",
    "Julho",
    "Agosto",
    "Setembro",
    "Outubro",
    "Novembro",
    "Dezembro",
]


def calendar_dimension(
    spark: SparkSession, start: date = CALENDAR_START, end: date = CALENDAR_END
) -> DataFrame:
    """Return one row per date, with its year, month name and day type (workday or weekend)."""
    days = spark.range((end - start).days + 1, numPartitions=1)
    return days.select(
        date_add(lit(start), col("id").cast("int")).alias("data_base")
    ).select(
        "data_base",
        year("data_base").alias("ano"),
        element_at(lit(MONTH_NAMES), month("data_base")).alias("nome_mes_pt"),
        translate(dates.day_type("data_base"), "_", " ").alias("cal_tipo_dia"),
    )
