"""Auxiliary grids of per-cell population, job, highway and point-of-interest features."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, expr, inline, struct

from riskmesh.functions import geometry, hexgrid
from riskmesh.operators.joins import lookup_join
from riskmesh.plans import maps
from riskmesh.session import run_concurrently
from riskmesh.sources.lake import Lake
from riskmesh.sources.shapefiles import read_layers

MASTER_GRID, POI_GRID = "master_grid", "poi_grid"

STATE_CODE = "35"
JOBS_YEAR = 2021


def sector_centroids(sectors: DataFrame, state: str = STATE_CODE) -> DataFrame:
    """Return the area centroid and cell of each sector in the state with a complete geometry."""
    return (
        sectors.filter((col("id_uf") == state) & geometry.is_complete("geometria"))
        .withColumn("edges", geometry.ring_edges("geometria"))
        .select(
            "id_setor",
            inline(array(geometry.area_centroid("edges"))).alias("lon", "lat"),
        )
        .withColumn("cell", hexgrid.latlon_to_cell_id("lat", "lon"))
    )


def sector_highway_distances(sectors: DataFrame, features: DataFrame) -> DataFrame:
    """Return `sector_centroids` with `distance_m` to the nearest highway; empty if none exist."""
    distances = maps.with_highway_distance(
        sector_centroids(sectors), maps.select_highways(features)
    )
    return distances.filter("distance_m IS NOT NULL")


def sector_job_shares(
    sectors: DataFrame,
    employers: DataFrame,
    state: str = STATE_CODE,
    year: int = JOBS_YEAR,
) -> DataFrame:
    """Allocate each municipality's jobs to its sectors in proportion to population.

    Both inputs are aggregated by municipality first to avoid a many-to-many join.
    """
    residents = sectors.filter(col("id_uf") == state).selectExpr(
        "id_setor", "id_municipio", "coalesce(pessoas, 0) AS people"
    )
    workplaces = employers.filter(col("ano") == year).selectExpr(
        "id_municipio", "coalesce(quantidade_vinculos_ativos, 0) AS jobs", "0 AS people"
    )
    municipal_totals = (
        workplaces.union(residents.selectExpr("id_municipio", "0", "people"))
        .groupBy("id_municipio")
        .agg(
            F.sum("jobs").alias("municipal_jobs"),
            F.sum("people").alias("municipal_people"),
        )
    )
    return lookup_join(residents, municipal_totals, ["id_municipio"]).selectExpr(
        "id_setor",
        "id_municipio",
        "coalesce(municipal_jobs, 0) AS municipal_jobs",
        "coalesce(municipal_people, 0) AS municipal_people",
        "coalesce(try_divide(double(municipal_jobs) * people, municipal_people), 0) AS jobs",
    )


def master_grid(
    sectors: DataFrame, employers: DataFrame, features: DataFrame
) -> DataFrame:
    """Aggregate residents, jobs, mean highway distance and population density per cell."""
    return (
        sector_highway_distances(sectors, features)
        .join(
            sector_job_shares(sectors, employers).select("id_setor", "jobs"), "id_setor"
        )
        .join(sectors.select("id_setor", "pessoas", "area"), "id_setor")
        .groupBy("cell")
        .agg(
            expr("coalesce(sum(pessoas), 0) AS populacao_fixa"),
            expr("sum(jobs) AS vagas_trabalho"),
            expr("avg(distance_m) AS distancia_rodovia_media"),
            expr(
                "coalesce(try_divide(sum(pessoas), sum(area)), 0) AS densidade_demografica"
            ),
        )
    )


def build_master_grid(
    lake: Lake, sectors_table: str, employers_table: str, features_table: str
) -> DataFrame:
    """Build and write `master_grid` from three named catalog tables or views."""
    tables = map(lake.spark.table, (sectors_table, employers_table, features_table))
    return lake.write(MASTER_GRID, master_grid(*tables))


def build_poi_grid(features: DataFrame, lake: Lake) -> DataFrame:
    """Write the count of points of interest per cell and class."""
    cell_number = hexgrid.latlon_to_cell_number(expr("float(lat)"), expr("float(lon)"))
    grid = (
        maps.points_of_interest(features)
        .filter(hexgrid.is_valid_coordinate("lat", "lon"))
        .groupBy(cell_number.alias("cell_number"))
        .agg(
            *(
                expr(f"count_if(fclass = '{poi_class}') AS {poi_class}")
                for poi_class in maps.POI_CLASSES
            )
        )
    )
    return lake.write(POI_GRID, grid)


def build_poi_grid_from_files(files: DataFrame, lake: Lake) -> DataFrame:
    """Run `build_poi_grid` on landed layers, auditing skipped layers and invalid coordinates."""
    records, skipped = read_layers(files)
    features = records.withColumn("feature_id", struct("layer", "record_no"))
    point = geometry.first_vertex("geom")
    invalid_points = records.filter(col("fclass").isin(*maps.POI_CLASSES)).filter(
        (col("geom.kind") == "POINT")
        & ~hexgrid.is_valid_coordinate(point["y"], point["x"]).eqNullSafe(True)
    )
    grid, *_ = run_concurrently(
        lake.spark,
        lambda: build_poi_grid(features, lake),
        lambda: lake.write_audit("skipped_layers", skipped),
        lambda: lake.write_audit(
            "impossible_points", invalid_points["layer", "record_no", "geom"]
        ),
    )
    return grid
