"""Export the company registry, compact its shards and count companies per cell."""

from __future__ import annotations

import math
import re
from datetime import date
from urllib.parse import quote

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    expr,
    isnotnull,
    isnull,
    lit,
    substring,
    unix_date,
    when,
)

from riskmesh.functions import geometry, hexgrid
from riskmesh.functions.hexgrid import RESOLUTION
from riskmesh.functions.privacy import Secrets, pseudonym
from riskmesh.operators.frames import first_per_key, nulls_last
from riskmesh.operators.intervals import sum_covering_intervals
from riskmesh.operators.joins import lookup_join
from riskmesh.session import run_concurrently
from riskmesh.sources.business_shards import (
    BUSINESS_COLUMNS,
    BUSINESS_SHARDS,
    read_businesses,
)
from riskmesh.sources.lake import Lake
from riskmesh.sources.scratch import materialize, scratch_scope
from riskmesh.sources.timings import timed
from riskmesh.sources.upserts import UpsertTable

EXPORT = "business_export"
COMPACTED = "businesses_compacted"
COMPANIES = "companies"

STATE = "SP"
ACTIVE_STATUS = "02"
CHANGED_SINCE = date(2022, 1, 1)

# Industry divisions that make up finance, nightlife and retail.
MACRO_GROUPS = {
    "macro_financeiro": ("64", "65", "66"),
    "macro_lazer_noturno": ("56", "90", "93"),
    "macro_varejo": ("45", "47"),
}
DIVISION_PREFIX = "infra_div_"

COMPANY_COLUMNS = (
    "id_protegido",
    "data_extracao",
    "cnae_fiscal_principal",
    "situacao_cadastral",
    "identificador_matriz_filial",
    "cep",
    "sigla_uf",
    "data_inicio_atividade",
    "data_situacao_cadastral",
)


def pseudonymise(registry: DataFrame, secrets: Secrets) -> DataFrame:
    """Replace the company ID (`cnpj`) with its pseudonym, `id_protegido`."""
    pseudonymised_id = pseudonym(
        registry.sparkSession, "cnpj", secrets.pepper + secrets.salt
    )
    return registry.withColumn("id_protegido", pseudonymised_id).drop("cnpj")


def locate_businesses(
    registry: DataFrame,
    postcodes: DataFrame,
    state: str = STATE,
    since: date = CHANGED_SINCE,
) -> DataFrame:
    """Geocode the state's active or recently changed companies to their postcode centroids."""
    eligible = registry.filter(
        (col("sigla_uf") == state)
        & isnotnull("cnae_fiscal_principal")
        & (_is_active() | (col("data_situacao_cadastral") >= since))
    )
    centroids = (
        postcodes.select("cep", geometry.first_vertex("centroide").alias("centre"))
        .filter("centre IS NOT NULL")
        .selectExpr("cep", "centre.y AS lat", "centre.x AS lon")
    )
    return lookup_join(eligible, centroids, ["cep"], "inner")


@timed("export_businesses")
def export_businesses(
    registry: DataFrame,
    postcodes: DataFrame,
    lake: Lake,
    secrets: Secrets,
    force: bool = False,
) -> DataFrame:
    """Export geocoded, pseudonymised companies as text shards, unless a complete export exists."""
    if force or not lake.has(EXPORT):
        businesses = pseudonymise(locate_businesses(registry, postcodes), secrets)
        lake.write(
            EXPORT,
            businesses.selectExpr(*(f"string({name})" for name in BUSINESS_COLUMNS)),
        )
    return read_export(lake)


def read_export(lake: Lake) -> DataFrame:
    """Read the export and cast its opening date and coordinates from strings."""
    return lake.read(EXPORT).withColumns(
        {
            "data_inicio_atividade": expr("try_cast(data_inicio_atividade AS date)"),
            "lat": expr("float(double(lat))"),
            "lon": expr("float(double(lon))"),
        }
    )


def compact_shards(
    files: DataFrame, lake: Lake, shards_per_file: int = 100
) -> DataFrame:
    """Compact the landed company shards into fewer typed, highly compressed files.

    The source shards are left in place, so a rerun rebuilds the same rows instead of appending.
    """
    businesses, skipped = read_businesses(files)
    readable = (
        BUSINESS_SHARDS.select(files)
        .select("file_path")
        .join(skipped, "file_path", "anti")
    )
    shard_count, _ = run_concurrently(
        lake.spark, readable.count, lambda: lake.write_audit("skipped_shards", skipped)
    )
    compacted = businesses.drop("file_path").repartition(
        max(math.ceil(shard_count / shards_per_file), 1)
    )
    return lake.write(COMPACTED, compacted, zstd_level=9)


def with_cell_and_division(
    businesses: DataFrame, resolution: int = RESOLUTION
) -> DataFrame:
    """Add `cell_number`, computed from 32-bit coordinates, and the two-digit industry `division`."""
    lat = expr("float(lat)")
    lon = expr("float(lon)")
    return businesses.filter("cnae_fiscal_principal IS NOT NULL").withColumns(
        {
            "cell_number": hexgrid.latlon_to_cell_number(lat, lon, resolution),
            "division": substring("cnae_fiscal_principal", 1, 2),
        }
    )


def count_by_cell(businesses: DataFrame, resolution: int = RESOLUTION) -> DataFrame:
    """Count businesses per `cell` and industry `division`. Invalid coordinates get a null cell."""
    return (
        with_cell_and_division(businesses, resolution)
        .groupBy("cell_number", "division")
        .agg(count("*").alias("businesses"))
        .select(
            hexgrid.to_cell_id("cell_number").alias("cell"), "division", "businesses"
        )
    )


def pivot_divisions(counts: DataFrame) -> DataFrame:
    """Pivot the counts to one row per cell, with a zero-filled column for each division.

    Non-digit characters in a division are percent-encoded, as column names are case-insensitive.
    """
    limit = int(counts.sparkSession.conf.get("spark.sql.pivotMaxValues"))
    divisions = sorted(
        row.division for row in counts.select("division").distinct().take(limit + 1)
    )
    if len(divisions) > limit:
        raise ValueError(f"more than {limit} industry divisions")
    if not divisions:
        return counts.select("cell")

    def percent_encode(match: re.Match) -> str:
        return f"%{ord(match[0]):02X}" if match[0].isascii() else quote(match[0])

    division_cols = [
        DIVISION_PREFIX + re.sub("[^0-9]", percent_encode, division)
        for division in divisions
    ]
    wide_df = counts.groupBy("cell").pivot("division", divisions).sum("businesses")
    return wide_df.toDF("cell", *division_cols).fillna(0)


def unpivot_divisions(wide_df: DataFrame) -> DataFrame:
    """Reverse `pivot_divisions`, keeping only positive counts and preserving the other columns."""
    division_cols = [
        name for name in wide_df.columns if name.startswith(DIVISION_PREFIX)
    ]
    divisions = ", ".join(
        f"url_decode('{name.removeprefix(DIVISION_PREFIX)}')" for name in division_cols
    )
    values = ", ".join(f"`{name}`" for name in division_cols)
    return (
        wide_df.selectExpr(
            "*", f"posexplode(cast(array({values}) AS array<bigint>)) (at, businesses)"
        )
        .filter("businesses > 0")
        .selectExpr(
            "cell",
            f"string(array({divisions})[at]) AS division",
            "businesses",
            *(
                name
                for name in wide_df.columns
                if name != "cell" and name not in division_cols
            ),
        )
    )


def macro_counts(count_sql: str) -> dict[str, Column]:
    """Return a column per industry group: `count_sql` if `division` is in the group, else 0."""
    return {
        name: expr(f"if(division IN {divisions}, {count_sql}, 0)")
        for name, divisions in MACRO_GROUPS.items()
    }


def _is_active() -> Column:
    return col("situacao_cadastral") == ACTIVE_STATUS


def _latest_first_order() -> list[Column]:
    """Return sort keys that put a company's latest record first.

    The keys define a total ordering, so extracts can be merged in any order.
    """
    recency_cols = ("data_extracao", "data_situacao_cadastral")
    tiebreak_cols = (
        "situacao_cadastral",
        "cep",
        "cnae_fiscal_principal",
        "sigla_uf",
        "identificador_matriz_filial",
        "data_inicio_atividade",
    )
    return [
        *(nulls_last(-unix_date(name)) for name in recency_cols),
        *map(nulls_last, tiebreak_cols),
    ]


def get_latest_companies(registry: DataFrame) -> DataFrame:
    """Return the latest record for each non-null `cnpj` across all extracts."""
    return first_per_key(
        registry.filter("cnpj IS NOT NULL"), ["cnpj"], _latest_first_order()
    )


def upsert_extracts(registry: DataFrame, lake: Lake, secrets: Secrets) -> DataFrame:
    """Upsert each extract in turn into the companies table and return the table."""
    extract_stats = registry.groupBy("data_extracao").agg(
        count("*").alias("rows"), count_if(isnull("cnpj")).alias("rows_without_number")
    )
    companies = pseudonymise(registry.filter("cnpj IS NOT NULL"), secrets).select(
        *COMPANY_COLUMNS
    )
    table = UpsertTable(
        lake,
        COMPANIES,
        companies.schema.toDDL(),
        ["id_protegido"],
        _latest_first_order(),
    )
    with scratch_scope(lake.spark):
        # Partition by extract date so the registry is scanned once instead of once per extract.
        partitioned, audit_rows = run_concurrently(
            lake.spark,
            lambda: materialize(companies, partition_by=["data_extracao"]),
            lambda: sorted(
                lake.write_audit("registry_extracts", extract_stats).collect()
            ),
        )
        for extract in audit_rows:
            batch_df = partitioned.filter(col("data_extracao") == extract.data_extracao)
            table.merge(batch_df.select(*COMPANY_COLUMNS))
    return table.read()


def count_open_on_day(events: DataFrame, companies: DataFrame) -> DataFrame:
    """Add counts of the geocoded companies open in each event's cell on its `event_date`."""
    open_date = col("data_inicio_atividade")
    # An inactive company with no closing date is treated as never having been open.
    close_date = coalesce("data_situacao_cadastral", open_date)
    measures = {"open_businesses": lit(1), **macro_counts("1")}
    intervals = with_cell_and_division(companies).withColumns(
        {
            "start": open_date,
            "end": when(_is_active(), None).otherwise(close_date),
            **measures,
        }
    )
    return sum_covering_intervals(
        events, intervals, "cell_number", "event_date", list(measures)
    )
