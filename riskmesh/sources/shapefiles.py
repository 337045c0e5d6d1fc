"""Reader for shapefile layers, pairing `.shp` geometries with `.dbf` attributes by position."""

from __future__ import annotations

import itertools
import struct
from collections.abc import Iterator, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, first, regexp_replace, when

from riskmesh.functions.geometry import GEOMETRY_TYPE
from riskmesh.sources.landing import DecodeResult, FileFormat, FilePart, decode, named

ATTRIBUTES = ("nm_mun", "nm_bairro", "fclass")

# Shape type codes from the shapefile spec; the Z and M variants add 10 and 20 respectively.
SHAPE_KINDS = {1: "POINT", 3: "LINESTRING", 5: "POLYGON"}

_SHP_HEADER_BYTES = 100
_DBF_ENTRY_BYTES = 32
_RECORDS_PER_PART = 1_000


def _pair_layer_files(files: DataFrame) -> DataFrame:
    """Group files into one row per layer, keyed by the `.shp` path even if that file is missing."""
    contents = (
        first(when(col("file_path").endswith(suffix), col("content")), ignorenulls=True)
        for suffix in (".shp", ".dbf")
    )
    return (
        files.filter(named("layers", r".*\.(shp|shx|dbf)"))
        .groupBy(regexp_replace("file_path", r"...\z", "shp").alias("layer"))
        .agg(array(*contents).alias("contents"))
        .withColumnRenamed("layer", "file_path")
    )


def _read_shape_records(shp: memoryview) -> Iterator[memoryview]:
    end = 2 * struct.unpack_from(">I", shp, 24)[0]
    if not _SHP_HEADER_BYTES <= end <= len(shp):
        raise ValueError("the .shp file is cut short")
    offset = _SHP_HEADER_BYTES
    while offset < end:
        size = 2 * struct.unpack_from(">I", shp, offset + 4)[0]
        record = shp[offset + 8 : offset + 8 + size]
        _parse_geometry(record)
        yield record
        offset += 8 + size


def _parse_geometry(record: memoryview) -> tuple[str, list[memoryview]] | None:
    """Return the geometry type and each path's packed vertices. Raise if any are out of bounds."""
    (type_code,) = struct.unpack_from("<I", record)
    if type_code == 0:
        return None
    if type_code % 10 not in SHAPE_KINDS or type_code > 25:
        raise ValueError(f"unsupported shape type {type_code}")
    geom_type, vertex_offset, path_bounds = SHAPE_KINDS[type_code % 10], 4, (0, 1)
    if geom_type != "POINT":
        num_paths, num_vertices = struct.unpack_from("<2I", record, 36)
        vertex_offset = 44 + 4 * num_paths
        path_bounds = (*struct.unpack_from(f"<{num_paths}I", record, 44), num_vertices)
    vertex_bytes = record[vertex_offset:]
    if 16 * max(path_bounds) > len(vertex_bytes):
        raise ValueError("a shape is cut short")
    return geom_type, [
        vertex_bytes[16 * start : 16 * end]
        for start, end in itertools.pairwise(path_bounds)
    ]


def _read_attribute_records(dbf: memoryview) -> tuple[list[slice], list[memoryview]]:
    """Return the byte range of each `ATTRIBUTES` field within a record, and the raw records."""
    num_records, header_size, record_size = struct.unpack_from("<IHH", dbf, 4)
    end = header_size + num_records * record_size
    if end > len(dbf):
        raise ValueError("the .dbf file is cut short")
    fields, offset = {}, 1
    for entry_offset in range(
        _DBF_ENTRY_BYTES, header_size - _DBF_ENTRY_BYTES, _DBF_ENTRY_BYTES
    ):
        name, width = struct.unpack_from("11s5xB", dbf, entry_offset)
        name = name.partition(b"\0")[0].decode("latin-1").lower()
        fields.setdefault(name, slice(offset, offset + width))
        offset += width
    records = [
        dbf[start : start + record_size]
        for start in range(header_size, end, record_size)
    ]
    return [fields.get(name, slice(0)) for name in ATTRIBUTES], records


def _decode_records(fields: list[slice], records: Sequence[tuple]) -> Iterator[tuple]:
    for record_no, (shape, attributes) in records:
        values = (
            str(attributes[field], "utf-8", "replace").rstrip(" \0") for field in fields
        )
        geom = _parse_geometry(shape) if shape else None
        if geom:
            geom = geom[0], [list(struct.iter_unpack("<2d", path)) for path in geom[1]]
        yield record_no, *(value or None for value in values), geom


def _open_layer(shp: bytes | None, dbf: bytes | None) -> list[FilePart]:
    """Split a layer into parts, validating it up front so that decoding is all-or-nothing."""
    if shp is None or dbf is None:
        raise FileNotFoundError(
            f"the {'.shp' if shp is None else '.dbf'} file is missing"
        )
    fields, attributes = _read_attribute_records(memoryview(dbf))
    records = itertools.zip_longest(
        _read_shape_records(memoryview(shp)), attributes, fillvalue=b""
    )
    batches = itertools.batched(enumerate(records, 1), _RECORDS_PER_PART)
    return [FilePart.of_rows(None, _decode_records, fields, batch) for batch in batches]


LAYERS = FileFormat(
    "layer",
    f"record_no int, {' string, '.join(ATTRIBUTES)} string, geom {GEOMETRY_TYPE}",
    _pair_layer_files,
    _open_layer,
)


def read_layers(files: DataFrame) -> DecodeResult:
    """Read one row per record of each complete layer. `layer` is the path without its extension."""
    df, skipped_df = decode(files, LAYERS)
    layer = regexp_replace("file_path", r"\.shp\z", "")
    return DecodeResult(df.select(layer.alias("layer"), *df.columns[1:]), skipped_df)
