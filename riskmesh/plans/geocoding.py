"""Geocode reports to cells by GPS, falling back to progressively less specific address matches."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, isnotnull

from riskmesh.functions import hexgrid, text
from riskmesh.operators.frames import filter_without_pushdown
from riskmesh.operators.joins import fits_broadcast, lookup_join
from riskmesh.plans import reports as report_plans
from riskmesh.sources.scratch import materialize, materialize_observed

GPS, UNPLACED = "gps", "none"
ADDRESS_KEYS = ["city", "neighbourhood", "street"]

# Columns required to geocode a report.
GEOCODE_INPUT_COLUMNS = ["cell_number", *ADDRESS_KEYS, "street_prefix"]

# Address matching passes and their join keys, in priority order.
MATCH_PASSES = {
    "exact": ["city", "neighbourhood", "street"],
    "prefix": ["city", "street_prefix"],
    "neighbourhood": ["city", "neighbourhood"],
}


@dataclass(frozen=True)
class Geocoder:
    """Address lookups over gazetteer `entries`: one row per street with its minimum cell number."""

    entries: DataFrame
    resolution: int | None
    stored_lookups: Sequence[DataFrame] = ()

    @classmethod
    def build(cls, streets: DataFrame) -> Geocoder:
        """Build a geocoder from a flat gazetteer, normalising its keys like report addresses."""
        min_cell = F.min(hexgrid.to_cell_number("cell")).alias("cell_number")
        entries = streets.groupBy("cidade", "bairro", "rua").agg(min_cell)
        normalised = entries.select(
            text.label_key("cidade").alias("city"),
            text.label_key("bairro").alias("neighbourhood"),
            text.street_key(text.label_key("rua")).alias("street"),
            "cell_number",
        )
        prefix = text.street_prefix(col("street"))
        entries, metrics = materialize_observed(
            normalised.withColumn("street_prefix", prefix),
            f"shiftright(max(cell_number), {2 * hexgrid.AXIS_BITS}) % 16 AS resolution",
        )
        return cls(entries, metrics["resolution"])

    def _knowing(self, *keys: str) -> DataFrame:
        return self.entries.filter(
            " AND ".join(f"{key} != '{text.UNKNOWN}'" for key in keys)
        )

    def by_street(self) -> DataFrame:
        """Return the minimum cell number for each full address."""
        return (
            self._knowing(*ADDRESS_KEYS)
            .groupBy(*MATCH_PASSES["exact"])
            .agg(expr("min(cell_number) AS cell_number"), expr("count(*) AS entries"))
        )

    def by_prefix(self) -> DataFrame:
        """Return the street prefixes that map to exactly one cell within their city."""
        return (
            self._knowing("city", "street")
            .groupBy(*MATCH_PASSES["prefix"])
            .agg(
                expr("min(cell_number) AS cell_number"),
                expr("count(*) AS entries"),
                expr("max(cell_number) AS highest"),
            )
            .filter("cell_number = highest")
            .drop("highest")
        )

    def by_neighbourhood(self) -> DataFrame:
        """Return each neighbourhood's most frequent entry cell, breaking ties by lowest number."""
        return (
            self._knowing("city", "neighbourhood")
            .groupBy(*MATCH_PASSES["neighbourhood"], "cell_number")
            .count()
            .groupBy(*MATCH_PASSES["neighbourhood"])
            .agg(
                expr("max_by(cell_number, struct(count, -cell_number)) AS cell_number"),
                expr("max(count) AS votes"),
                expr("sum(count) AS entries"),
            )
        )

    def for_many_batches(self) -> Geocoder:
        """Return a copy with materialized lookups, so `match` does not recompute them per call."""
        return replace(
            self, stored_lookups=[materialize(lookup) for lookup in self._lookups()]
        )

    def match(self, addresses: DataFrame) -> DataFrame:
        """Add `address_cell` and `address_stage` from the first pass that matches each row.

        A gazetteer within the broadcast limit is joined directly. With a larger one, rows without
        a city bypass the joins, and the three passes run on distinct addresses, so each remaining
        row is shuffled once rather than three times.
        """
        if fits_broadcast(self.entries):
            return self._run_passes(addresses)
        addresses = materialize(addresses)
        with_city = addresses.filter(col("city") != text.UNKNOWN)
        distinct_addresses = materialize(
            with_city.select(*ADDRESS_KEYS, "street_prefix").distinct()
        )
        matches = materialize(
            self._run_passes(distinct_addresses).drop("street_prefix")
        )
        without_city = _mark_unmatched(addresses.filter(col("city") == text.UNKNOWN))
        return lookup_join(
            with_city, matches, ADDRESS_KEYS, unique_keys=True
        ).unionByName(without_city)

    def _lookups(self) -> Sequence[DataFrame]:
        return self.stored_lookups or (
            self.by_street(),
            self.by_prefix(),
            self.by_neighbourhood(),
        )

    def _run_passes(self, addresses: DataFrame) -> DataFrame:
        matched = addresses
        for (stage, join_keys), lookup in zip(MATCH_PASSES.items(), self._lookups()):
            cells = lookup.selectExpr(*join_keys, f"cell_number AS by_{stage}")
            matched = lookup_join(matched, cells, join_keys, keys_like=addresses)
        when_clauses = " ".join(
            f"WHEN by_{stage} IS NOT NULL THEN '{stage}'" for stage in MATCH_PASSES
        )
        return matched.selectExpr(
            *addresses.columns,
            f"coalesce({', '.join(f'by_{stage}' for stage in MATCH_PASSES)}) AS address_cell",
            f"CASE {when_clauses} ELSE '{UNPLACED}' END AS address_stage",
        )


def _mark_unmatched(df: DataFrame) -> DataFrame:
    return df.selectExpr(
        "*", "bigint(NULL) AS address_cell", f"'{UNPLACED}' AS address_stage"
    )


def with_geocode_inputs(
    reports: DataFrame, resolution: int = hexgrid.RESOLUTION
) -> DataFrame:
    """Add `lat`, `lon` and `GEOCODE_INPUT_COLUMNS`. Only reports without GPS need an address."""
    reports_with_gps = report_plans.with_gps(reports, resolution)
    return report_plans.with_address(reports_with_gps, "cell_number IS NULL")


def geocode_rows(df: DataFrame, geocoder: Geocoder | None) -> DataFrame:
    """Replace `GEOCODE_INPUT_COLUMNS` with `cell` and `match_stage`; GPS only if no geocoder."""
    matched = _mark_unmatched(df) if geocoder is None else geocoder.match(df)
    return matched.select(
        *(name for name in df.columns if name not in GEOCODE_INPUT_COLUMNS),
        hexgrid.to_cell_id(coalesce("cell_number", "address_cell")).alias("cell"),
        expr(f"if(cell_number IS NULL, address_stage, '{GPS}') AS match_stage"),
    )


def geocode_and_drop_unmatched(df: DataFrame, geocoder: Geocoder | None) -> DataFrame:
    """Apply `geocode_rows` and drop rows with a null `cell`."""
    return filter_without_pushdown(geocode_rows(df, geocoder), isnotnull("cell"))
