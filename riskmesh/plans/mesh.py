"""Build the mesh: per-cell reference data that is independent of crime reports.

Street faces link the sources. They map census values and street names to cells, and one
representative face per cell determines the official boundary that supplies the cell's area names.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count_distinct, expr, inline, lit, struct

from riskmesh.functions import geometry, hexgrid, text
from riskmesh.functions.hexgrid import RESOLUTION
from riskmesh.functions.numbers import parse_decimal, percentage
from riskmesh.operators.frames import (
    first_per_key,
    nulls_last,
    create_small_dataframe,
    repartition_small_scan,
)
from riskmesh.operators.joins import lookup_join
from riskmesh.operators.polygons import PolygonTiles
from riskmesh.plans import businesses as business_plans
from riskmesh.session import run_concurrently
from riskmesh.sources.business_shards import read_businesses
from riskmesh.sources.census_csv import CENSUS_FILES, fill_missing_columns
from riskmesh.sources.face_archives import read_faces
from riskmesh.sources.lake import Lake
from riskmesh.sources.landing import decode
from riskmesh.sources.scratch import materialize, materialize_observed
from riskmesh.sources.shapefiles import read_layers
from riskmesh.sources.timings import timed

GAZETTEER = "gazetteer"
STREET_CELLS = "street_cells"
CELL_SOCIAL = "cell_social"
CELL_BUSINESS = "cell_business"
STORED_TABLES = (GAZETTEER, STREET_CELLS, CELL_SOCIAL, CELL_BUSINESS)
COVERAGE = "mesh_coverage"

SECTOR_CODE_LENGTH = 15
AREA = ["cidade", "bairro"]
SOCIAL_FEATURES = ["micro_populacao_faces", "censo_media_v0001", "censo_media_v0002"]


def project_census(census: DataFrame) -> DataFrame:
    """Parse valid census sectors and deduplicate them, keeping the first row in sort order."""
    parsed = census.select(
        text.parse_sector_code("cd_setor").alias("sector"),
        col("nm_mun").alias("city"),
        text.first_non_blank("nm_bairro", "nm_subdist", "nm_distr").alias(
            "neighbourhood"
        ),
        parse_decimal("v0001").alias("population"),
        parse_decimal("v0002").alias("income"),
    ).filter(f"length(sector) = {SECTOR_CODE_LENGTH}")
    return first_per_key(
        parsed, ["sector"], [nulls_last(name) for name in parsed.columns[1:]]
    )


def locate_faces(
    faces: DataFrame, census: DataFrame, resolution: int = RESOLUTION
) -> DataFrame:
    """Add the centroid, cell, street name and census values to faces with a complete geometry."""
    faces = faces.withColumn("sector", text.parse_sector_code("cd_setor"))
    sectors = project_census(census).withColumnsRenamed(
        {"city": "census_city", "neighbourhood": "census_neighbourhood"}
    )
    face_centroids = (
        faces.filter(geometry.is_complete("geom"))
        .withColumn("pieces", geometry.segments("geom"))
        .select(
            "*", inline(array(geometry.line_centroid("pieces"))).alias("lon", "lat")
        )
        .select(
            "face_id",
            "lon",
            "lat",
            hexgrid.latlon_to_cell_id("lat", "lon", resolution).alias("cell"),
            expr("trim(concat_ws(' ', nm_tip_log, nm_log)) AS street"),
            "sector",
            "tot_res",
        )
    )
    return lookup_join(face_centroids, sectors, ["sector"], keys_like=faces).select(
        "face_id", "lon", "lat", "cell", "street", *sectors.columns, "tot_res"
    )


def index_boundaries(shapes: DataFrame) -> PolygonTiles:
    """Build a spatial index of neighbourhoods. Overlaps resolve to the name that sorts first."""
    return PolygonTiles.build(
        shapes, "geom", prefer=["nm_mun", "nm_bairro", "shape_id"]
    )


def build_cell_attributes(faces: DataFrame, boundaries: PolygonTiles) -> DataFrame:
    """Aggregate located faces to one row per cell, with social features and area names.

    The face with the lowest `face_id` represents the cell. Names come from the boundary containing
    that face, falling back to the face's census sector.
    """
    by_cell = repartition_small_scan(faces, "cell").groupBy("cell")
    cells = by_cell.agg(
        expr(
            "min(struct(face_id, lat, lon, census_city, census_neighbourhood)) AS first"
        ),
        expr("count(*) AS faces"),
        expr("count(population) AS faces_with_census"),
        expr("coalesce(sum(tot_res), 0) AS micro_populacao_faces"),
        expr("coalesce(avg(population), 0) AS censo_media_v0001"),
        expr("coalesce(avg(income), 0) AS censo_media_v0002"),
    )
    points = cells.select("*", "first.*").drop("first")
    return boundaries.locate(points, ["cell"], "lat", "lon").select(
        "cell",
        "face_id",
        text.normalise_label(expr("coalesce(shape.nm_mun, census_city)")).alias(
            "cidade"
        ),
        text.normalise_label(
            expr("coalesce(shape.nm_bairro, census_neighbourhood)")
        ).alias("bairro"),
        expr("int(shape.nm_bairro IS NOT NULL) AS match_poligonal"),
        "faces",
        "faces_with_census",
        *SOCIAL_FEATURES,
    )


@dataclass(frozen=True)
class Mesh:
    """Located faces and cell attributes, materialized once for reuse by all derived tables.

    `faces_off_earth` is the number of faces dropped for invalid coordinates.
    """

    faces: DataFrame
    cells: DataFrame
    faces_off_earth: int

    @classmethod
    def build(
        cls,
        faces: DataFrame,
        census: DataFrame,
        shapes: DataFrame,
        resolution: int = RESOLUTION,
    ) -> Mesh:
        """Build a mesh from raw street faces, census records and boundary shapes."""

        def materialize_faces() -> tuple[DataFrame, dict]:
            located = locate_faces(faces, census, resolution)
            normalised = located.withColumn("rua", text.normalise_label("street")).drop(
                "street", "sector"
            )
            return materialize_observed(
                normalised, "count_if(cell IS NULL) AS off_earth"
            )

        (located, metrics), boundaries = run_concurrently(
            faces.sparkSession, materialize_faces, lambda: index_boundaries(shapes)
        )
        located = located.filter("cell IS NOT NULL")
        return cls(
            located,
            materialize(build_cell_attributes(located, boundaries)),
            metrics["off_earth"],
        )

    def regrid(self, resolution: int, boundaries: PolygonTiles) -> Mesh:
        """Reassign the faces to cells at another resolution and recompute the cell attributes."""
        faces = self.faces.withColumn(
            "cell", hexgrid.latlon_to_cell_id("lat", "lon", resolution)
        )
        return Mesh(
            faces,
            materialize(build_cell_attributes(faces, boundaries)),
            self.faces_off_earth,
        )

    def names(self) -> DataFrame:
        """Return each cell's city and neighbourhood."""
        return self.cells.select("cell", *AREA)

    def social(self) -> DataFrame:
        """Return each cell's home count and the mean census population and income of its faces."""
        return self.cells.select("cell", *AREA, "faces", *SOCIAL_FEATURES)

    def streets(self) -> DataFrame:
        """Return the flat gazetteer: the `cidade`, `bairro`, `rua` and `cell` of every face."""
        streets = lookup_join(self.faces.select("cell", "rua"), self.names(), ["cell"])
        return streets.select(*AREA, "rua", "cell")

    def coverage(self) -> DataFrame:
        """Return a single row of mesh size, census coverage and name coverage metrics."""
        area_counts = (
            self.streets()
            .groupBy(*AREA)
            .agg(count_distinct("rua").alias("streets"))
            .selectExpr("cidade", "1 AS neighbourhoods", "streets")
        )
        cell_counts = self.cells.selectExpr(
            "1 AS cells",
            "faces",
            "faces_with_census",
            f"int(bairro != '{text.UNKNOWN}') AS named",
        )
        combined = area_counts.unionByName(cell_counts, allowMissingColumns=True)
        totals = combined.selectExpr(
            "count(DISTINCT cidade) AS cities",
            *(f"coalesce(sum({name}), 0) AS {name}" for name in combined.columns[1:]),
        )
        return totals.withColumns(
            {
                "census_pct": percentage(col("faces_with_census"), col("faces"), 2),
                "named_pct": percentage(col("named"), col("cells"), 2),
            }
        ).drop("named")


def nest_gazetteer(streets: DataFrame) -> DataFrame:
    """Return one row per city, with sorted nested arrays of neighbourhoods, streets and cells.

    Each level is deduplicated, so row size scales with distinct streets and cells, not face count.
    """
    return (
        streets.groupBy(*AREA, "rua")
        .agg(expr("sort_array(collect_set(cell)) AS cells"))
        .groupBy(*AREA)
        .agg(expr("sort_array(collect_list(struct(rua, cells))) AS logradouros"))
        .groupBy("cidade")
        .agg(expr("sort_array(collect_list(struct(bairro, logradouros))) AS bairros"))
    )


def street_directory(gazetteer: DataFrame) -> DataFrame:
    """Explode a nested gazetteer to one row per street, with its `cells` and `first_cell`."""
    return (
        gazetteer.selectExpr("cidade", "inline(bairros)")
        .selectExpr(*AREA, "inline(logradouros)")
        .selectExpr("*", "cells[0] AS first_cell")
    )


def flatten_gazetteer(gazetteer: DataFrame) -> DataFrame:
    """Flatten the output of `nest_gazetteer` back to one row per street and cell."""
    return street_directory(gazetteer).selectExpr(
        *AREA, "rua", "explode(cells) AS cell"
    )


def cell_universe(social: DataFrame, business_counts: DataFrame) -> DataFrame:
    """Return one feature row per cell that has faces or businesses, with nulls filled."""
    industry_exprs = business_plans.macro_counts("businesses")
    industry_counts = business_counts.groupBy("cell").agg(
        *(F.sum(count).alias(name) for name, count in industry_exprs.items())
    )
    joined = social.select("cell", *AREA, *SOCIAL_FEATURES).join(
        industry_counts, "cell", "full"
    )
    return joined.fillna(0).fillna(text.UNKNOWN, AREA)


def store_business_table(
    pivoted_counts: DataFrame, cell_names: DataFrame, lake: Lake
) -> DataFrame:
    """Write pivoted business counts joined with each cell's area names."""
    return lake.write(CELL_BUSINESS, pivoted_counts.join(cell_names, "cell", "left"))


@timed("build_mesh")
def build_mesh(
    faces: DataFrame,
    census: DataFrame,
    shapes: DataFrame,
    businesses: DataFrame | None,
    lake: Lake,
    resolution: int = RESOLUTION,
) -> DataFrame:
    """Write the gazetteer, the social and business tables and the coverage audit.

    Without `businesses` the business table is left empty. Faces and businesses with invalid
    coordinates are dropped and counted in the audit. Returns the `summarise_stored_mesh` result.
    """

    def count_businesses() -> tuple[DataFrame, int]:
        if businesses is None:
            return create_small_dataframe(lake.spark, [], "cell string"), 0
        counts, metrics = materialize_observed(
            business_plans.count_by_cell(businesses, resolution),
            "coalesce(sum(if(cell IS NULL, businesses, 0)), 0) AS off_earth",
        )
        return (
            business_plans.pivot_divisions(counts.filter("cell IS NOT NULL")),
            metrics["off_earth"],
        )

    mesh, (pivoted_counts, invalid_business_count) = run_concurrently(
        lake.spark,
        lambda: Mesh.build(faces, census, shapes, resolution),
        count_businesses,
    )

    def store_gazetteer() -> None:
        streets = lake.write(STREET_CELLS, mesh.streets().distinct())
        lake.write(GAZETTEER, nest_gazetteer(streets))

    audit_columns = {
        "status": lit("complete" if businesses is not None else "without_businesses"),
        "faces_off_earth": lit(mesh.faces_off_earth),
        "businesses_off_earth": lit(invalid_business_count),
    }
    coverage, *_ = run_concurrently(
        lake.spark,
        lambda: mesh.coverage().withColumns(audit_columns).collect(),
        store_gazetteer,
        lambda: lake.write(CELL_SOCIAL, mesh.social()),
        lambda: store_business_table(pivoted_counts, mesh.names(), lake),
    )
    lake.write_figures(COVERAGE, coverage)
    return summarise_stored_mesh(lake)


@timed("build_mesh_from_files")
def build_mesh_from_files(
    files: DataFrame, lake: Lake, resolution: int = RESOLUTION
) -> DataFrame:
    """Run `build_mesh` on landed files and record skipped files in an audit."""
    folders = ("census", "faces", "layers", "businesses")
    file_counts = files.selectExpr(
        *(f"count_if(file_path LIKE '{folder}/%') {folder}" for folder in folders)
    ).first()
    if missing_folders := [
        folder for folder in folders[:-1] if not file_counts[folder]
    ]:
        raise FileNotFoundError(
            f"nothing has landed under {', '.join(missing_folders)}"
        )

    read_results = run_concurrently(
        lake.spark,
        lambda: decode(files, CENSUS_FILES),
        lambda: read_faces(files),
        lambda: read_layers(files),
        lambda: read_businesses(files),
    )
    (census, faces, layers, businesses), skipped = zip(*read_results)
    faces = faces.withColumn("face_id", struct("file_path", "member", "feature_no"))
    layers = layers.withColumn("shape_id", struct("layer", "record_no"))
    summary, _ = run_concurrently(
        lake.spark,
        lambda: build_mesh(
            faces,
            fill_missing_columns(census),
            layers.filter("geom.kind = 'POLYGON'"),
            businesses if file_counts.businesses else None,
            lake,
            resolution,
        ),
        lambda: lake.write_audit(
            "skipped_mesh_files", reduce(DataFrame.union, skipped)
        ),
    )
    return summary


def read_stored_streets(lake: Lake) -> DataFrame:
    """Read the gazetteer as flat rows. Prefer the flat table, which splits large cities across rows."""
    if lake.has(STREET_CELLS):
        return lake.read(STREET_CELLS)
    return flatten_gazetteer(lake.read(GAZETTEER))


def read_cell_universe(lake: Lake) -> DataFrame:
    """Build and materialize `cell_universe` from the stored mesh tables."""
    counts = business_plans.unpivot_divisions(lake.read(CELL_BUSINESS))
    return materialize(cell_universe(lake.read(CELL_SOCIAL), counts))


def summarise_stored_mesh(lake: Lake) -> DataFrame:
    """Return social features, street counts and business counts per cell of the stored mesh."""
    streets = read_stored_streets(lake).selectExpr(
        "cell", "1 streets", "0 businesses", "0 divisions"
    )
    counts = business_plans.unpivot_divisions(lake.read(CELL_BUSINESS))
    measures = streets.columns[1:]
    totals = (
        streets.union(counts.selectExpr("cell", "0", "businesses", "1"))
        .groupBy("cell")
        .agg(*(F.sum(name).alias(name) for name in measures))
    )
    return (
        lake.read(CELL_SOCIAL)
        .drop("faces")
        .join(totals, "cell", "full")
        .fillna(0, measures)
    )


def cell_outlines(cells: DataFrame) -> DataFrame:
    """Add each cell's centre coordinates and WKT boundary, so GIS tools can render the grid."""
    x, y = hexgrid.cell_centre(hexgrid.to_cell_number("cell"))
    cell_centres = cells.withColumns({"x": x, "y": y})
    x, y = col("x"), col("y")
    lat, lon = hexgrid.unproject(x, y)
    geometry_columns = {
        "centre_lat": lat,
        "centre_lon": lon,
        "outline_wkt": hexgrid.cell_boundary_wkt(x, y),
    }
    return cell_centres.withColumns(geometry_columns).drop("x", "y")
