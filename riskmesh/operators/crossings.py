"""Split line geometries at hex grid cell boundaries."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_sort,
    col,
    concat,
    expr,
    floor,
    greatest,
    hypot,
    inline,
    least,
    lit,
    posexplode,
    sequence,
    transform,
    when,
)

from riskmesh.functions import geometry, hexgrid

# Segments are first subdivided to at most this length, so row size stays bounded for long ones.
_MAX_STEP_M = 2000


def length_per_cell(lines_df: DataFrame, key_col: str, geom_col: str) -> DataFrame:
    """Compute each line's `length_m` within each `cell_number`, measured in the grid's projection.

    Every hexagon edge lies on one of three families of parallel lines. Segments are split wherever
    they cross one of these, and each subsegment is assigned to the cell containing its midpoint.
    """
    segments_df = lines_df.select(key_col, inline(geometry.segments(geom_col)))
    (x1, y1), (x2, y2) = hexgrid.project("y1", "x1"), hexgrid.project("y2", "x2")
    steps_df = (
        segments_df.withColumns({"x": x1, "y": y1, "dx": x2 - x1, "dy": y2 - y1})
        .withColumn("steps", expr(f"floor(hypot(dx, dy) / {_MAX_STEP_M}) + 1"))
        .withColumn("step", expr("explode(sequence(0, steps - 1))"))
        .selectExpr(
            key_col,
            "x + dx * step / steps AS x",
            "y + dy * step / steps AS y",
            "dx / steps AS dx",
            "dy / steps AS dy",
        )
    )
    x, y, dx, dy, start, end = map(col, ("x", "y", "dx", "dy", "start", "end"))
    crossings = map(
        _integer_crossing_fractions,
        hexgrid.triangular_coordinates(x, y),
        hexgrid.triangular_coordinates(x + dx, y + dy),
    )
    subsegments_df = (
        steps_df.withColumn("cuts", array_sort(concat(lit([0.0]), *crossings)))
        .select("*", posexplode("cuts").alias("place", "start"))
        .withColumn("end", expr("coalesce(get(cuts, place + 1), 1)"))
    )
    cell = hexgrid.xy_to_cell_number(
        x + dx * (start + end) / 2, y + dy * (start + end) / 2
    )
    length = F.sum(hypot(dx, dy) * (end - start)).alias("length_m")
    return subsegments_df.groupBy(key_col, cell.alias("cell_number")).agg(length)


def _integer_crossing_fractions(start: Column, end: Column) -> Column:
    """Return the interpolation fractions from `start` to `end` at which the value is an integer."""
    first = floor(least(start, end)) + 1
    last = floor(greatest(start, end))
    fractions = transform(sequence(first, last), lambda n: (n - start) / (end - start))
    return when(first <= last, fractions).otherwise(array())
