"""Point-in-polygon as an equi-join on tiles."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, explode, expr, first, lit, sha2, struct

from riskmesh.functions import geometry
from riskmesh.operators.frames import repartition_small_scan
from riskmesh.operators.joins import lookup_join
from riskmesh.sources.scratch import materialize_observed

_TILE_KEYS = ("level", "tile_x", "tile_y")


@dataclass(frozen=True)
class PolygonTiles:
    """Spatial index of polygons split into square tiles, each storing only its relevant edges.

    A tile's side is 4**level degrees. The level is chosen per polygon from its extent and edge
    count, so a large polygon covers a bounded number of tiles, and a point in a complex polygon
    is tested against only a small subset of its edges.
    """

    tiles: DataFrame
    levels: list[int]
    prefer: Sequence[str]

    @classmethod
    def build(
        cls, polygons: DataFrame, geom_col: str, prefer: Sequence[str]
    ) -> PolygonTiles:
        """Index polygons. Overlaps are resolved by the `prefer` columns, ascending, nulls last."""
        # Deduplicate identical geometries so that each is tested once, keeping their count.
        hashed_polygons = polygons.select(
            sha2(col(geom_col).cast("string"), 256).alias("outline"),
            struct(*prefer).alias("shape"),
            geom_col,
        )
        distinct_polygons = (
            repartition_small_scan(hashed_polygons, "outline")
            .groupBy("outline")
            .agg(
                count("*").alias("copies"),
                _pick_preferred_shape("shape", prefer).alias("shape"),
                first(geom_col).alias(geom_col),
            )
            .filter(geometry.is_complete(geom_col))
        )
        extents = distinct_polygons.select(
            "copies", "shape", geometry.ring_edges(geom_col).alias("edges")
        ).selectExpr(
            "*",
            "array_min(edges.x1) AS west",
            "array_max(edges.x1) AS east",
            "array_min(edges.y1) AS south",
            "array_max(edges.y1) AS north",
        )
        tiles_per_side = "least(greatest(sqrt(size(edges)) / 2, 2), 64)"
        level = f"int(ceil(log(4, greatest(east - west, north - south, 1e-3) / {tiles_per_side})))"
        in_tile_row = "least(e.y1, e.y2) < (tile_y + 1) * side AND greatest(e.y1, e.y2) >= tile_y * side"
        not_west_of_tile = "greatest(e.x1, e.x2) >= tile_x * side"
        tiles = (
            extents.withColumn("level", expr(level))
            .selectExpr("*", "pow(4, level) AS side")
            .selectExpr(
                "*",
                "explode(sequence(floor(south / side), floor(north / side))) tile_y",
            )
            .withColumn("edges", expr(f"filter(edges, e -> {in_tile_row})"))
            .selectExpr(
                "*", "explode(sequence(floor(west / side), floor(east / side))) tile_x"
            )
            .selectExpr(
                *_TILE_KEYS,
                "copies",
                "shape",
                f"filter(edges, e -> {not_west_of_tile}) AS edges",
            )
        )
        tiles, metrics = materialize_observed(tiles, "collect_set(level) AS levels")
        return cls(tiles, sorted(metrics["levels"]) or [0], prefer)

    def locate(
        self, points: DataFrame, keys: Sequence[str], lat_col: str, lon_col: str
    ) -> DataFrame:
        """Add the `containing_shapes` count and preferred `shape` to points unique on `keys`.

        Containment follows the even-odd rule over all rings and excludes the boundary.
        """
        keyed_points = points.withColumn("level", explode(lit(self.levels))).selectExpr(
            "*",
            f"floor({lon_col} / pow(4, level)) tile_x",
            f"floor({lat_col} / pow(4, level)) tile_y",
        )
        candidates = lookup_join(keyed_points, self.tiles, _TILE_KEYS).withColumn(
            "inside", geometry.contains_point("edges", lon_col, lat_col)
        )
        return candidates.groupBy(*keys).agg(
            *(
                expr(f"first({name}) AS {name}")
                for name in points.columns
                if name not in keys
            ),
            expr("int(sum(if(inside, copies, 0)))").alias("containing_shapes"),
            _pick_preferred_shape("shape", self.prefer, among="inside").alias("shape"),
        )


def _pick_preferred_shape(
    shape_col: str, prefer: Sequence[str], among: str = "true"
) -> Column:
    sort_key = ", ".join(
        f"{shape_col}.{name} IS NULL, {shape_col}.{name}" for name in prefer
    )
    return expr(f"min_by({shape_col}, struct({sort_key})) FILTER (WHERE {among})")
