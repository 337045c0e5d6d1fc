"""The equal-area hexagonal grid used as the spatial key of every table.

The sphere is projected with a cylindrical equal-area projection (standard parallel at 23 degrees)
and tiled with hexagons with 201 m edges (0.105 km2). Each cell has axial coordinates (q, r),
packed into a 60-bit *cell number*. Its *cell id* is that number as 15 hexadecimal digits, so ids
and numbers have the same sort order.

These sizes are for resolution 9; the second digit of an id encodes the resolution. Each higher
resolution divides the cell area by seven. Points can be indexed at any resolution, but centres,
boundaries and distances assume resolution 9.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asin,
    concat_ws,
    conv,
    degrees,
    floor,
    format_string,
    greatest,
    least,
    lit,
    lower,
    radians,
    shiftright,
    sin,
    sqrt,
    when,
)

EARTH_RADIUS_M = 6_371_007.0
STANDARD_PARALLEL_DEGREES = 23.0
RESOLUTION = 9
EDGE_M = 201.0
CENTRE_SPACING_M = EDGE_M * math.sqrt(3)
CELL_ID_PATTERN = r"^[0-9a-f]{15}\z"

# Axial (q, r) offsets of the six adjacent cells.
NEIGHBOUR_STEPS = ((1, 0), (-1, 0), (0, 1), (0, -1), (1, -1), (-1, 1))

AXIS_BITS = 26
_AXIS_SIZE = 1 << AXIS_BITS
_AXIS_ORIGIN = _AXIS_SIZE // 2
_LONGITUDE_SCALE = math.cos(math.radians(STANDARD_PARALLEL_DEGREES))

# Cell number offsets of the six adjacent cells.
NEIGHBOUR_OFFSETS = [dq * _AXIS_SIZE + dr for dq, dr in NEIGHBOUR_STEPS]


def project(lat: Column | str, lon: Column | str) -> tuple[Column, Column]:
    """Project latitude and longitude to planar (x, y) coordinates in metres."""
    x = radians(lon) * (EARTH_RADIUS_M * _LONGITUDE_SCALE)
    y = sin(radians(lat)) * (EARTH_RADIUS_M / _LONGITUDE_SCALE)
    return x, y


def unproject(x: Column, y: Column) -> tuple[Column, Column]:
    """Convert projected (x, y) to (latitude, longitude), clamping latitude at the poles."""
    sin_lat = greatest(
        least(y * (_LONGITUDE_SCALE / EARTH_RADIUS_M), lit(1.0)), lit(-1.0)
    )
    return degrees(asin(sin_lat)), degrees(x / (EARTH_RADIUS_M * _LONGITUDE_SCALE))


def is_valid_coordinate(lat: Column | str, lon: Column | str) -> Column:
    """Check that latitude and longitude are within their valid ranges."""
    return (F.abs(lat) <= 90) & (F.abs(lon) <= 180)


def triangular_coordinates(
    x: Column, y: Column, resolution: int = RESOLUTION
) -> tuple[Column, Column, Column]:
    """Convert a projected point to triangular grid coordinates.

    Integer values define three sets of parallel lines that split each hexagon into six triangles.
    """
    if resolution not in range(16):
        raise ValueError("the resolution must be a whole number from 0 to 15")
    scale = math.sqrt(7) ** (RESOLUTION - resolution)
    scaled_x = x / (CENTRE_SPACING_M * scale)
    scaled_y = y / (EDGE_M * scale)
    return scaled_x - scaled_y, scaled_x + scaled_y, scaled_x * -2


def xy_to_cell_number(x: Column, y: Column, resolution: int = RESOLUTION) -> Column:
    """Return the number of the cell whose centre is nearest to a projected point.

    Flooring the `triangular_coordinates` identifies the triangle and its hexagon without branching.
    """
    tri_a, tri_b, tri_c = map(floor, triangular_coordinates(x, y, resolution))
    q = floor((tri_a - tri_c + 1) / 3)
    r = floor((tri_b - tri_a + 1) / 3)
    origin = (
        (0xA0 + resolution) * _AXIS_SIZE + _AXIS_ORIGIN
    ) * _AXIS_SIZE + _AXIS_ORIGIN
    return q * _AXIS_SIZE + r + origin


def latlon_to_cell_number(
    lat: Column | str, lon: Column | str, resolution: int = RESOLUTION
) -> Column:
    """Return the number of the cell containing the point, or null for invalid coordinates."""
    return when(
        is_valid_coordinate(lat, lon), xy_to_cell_number(*project(lat, lon), resolution)
    )


def latlon_to_cell_id(
    lat: Column | str, lon: Column | str, resolution: int = RESOLUTION
) -> Column:
    """Return the id of the cell containing the point, or null for invalid coordinates."""
    return to_cell_id(latlon_to_cell_number(lat, lon, resolution))


def to_cell_id(cell_number: Column | str) -> Column:
    """Convert a cell number to its hexadecimal cell id."""
    return lower(F.hex(cell_number))


def to_cell_number(cell_id: Column | str) -> Column:
    """Convert a hexadecimal cell id to its cell number."""
    return conv(cell_id, 16, 10).cast("long")


def to_axial(cell_number: Column) -> tuple[Column, Column]:
    """Unpack a cell number into axial (q, r) coordinates."""
    q = shiftright(cell_number, AXIS_BITS) % _AXIS_SIZE - _AXIS_ORIGIN
    return q, cell_number % _AXIS_SIZE - _AXIS_ORIGIN


def cell_centre(cell_number: Column) -> tuple[Column, Column]:
    """Return the projected (x, y) coordinates of a cell's centre."""
    q, r = to_axial(cell_number)
    return (q + r / 2) * CENTRE_SPACING_M, r * (1.5 * EDGE_M)


def cell_boundary_wkt(x: Column, y: Column) -> Column:
    """Return the hexagon around a `cell_centre` as a WKT polygon in degrees (~1 cm precision)."""
    vertices = []
    for angle in map(math.radians, range(30, 390, 60)):
        lat, lon = unproject(x + EDGE_M * math.cos(angle), y + EDGE_M * math.sin(angle))
        vertices.append(format_string("%.7f %.7f", lon, lat))
    return format_string("POLYGON ((%s))", concat_ws(", ", *vertices, vertices[0]))


def centre_distance_m(cell_a: Column, cell_b: Column) -> Column:
    """Return the distance in metres between two cell centres, given their cell numbers."""
    dq, dr = (a - b for a, b in zip(to_axial(cell_a), to_axial(cell_b)))
    return sqrt(dq * dq + dq * dr + dr * dr) * CENTRE_SPACING_M


def spatial_block_key(cell_number: Column, bits: int) -> Column:
    """Return a key that groups cells into spatial blocks of 2**bits cells per side."""
    axis_mask = (1 << min(bits, AXIS_BITS)) - 1
    return cell_number.bitwiseOR(axis_mask * _AXIS_SIZE + axis_mask)
