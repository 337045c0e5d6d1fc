"""Reader for street faces delivered as zipped GeoJSON feature collections."""

from __future__ import annotations

import io
import json
import zipfile
from collections.abc import Iterator
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce

from riskmesh.functions.geometry import GEOMETRY_TYPE
from riskmesh.functions.numbers import parse_decimal
from riskmesh.sources.landing import (
    DecodeResult,
    FileFormat,
    FilePart,
    decode,
    single_files,
)

TEXT_PROPERTIES = ("CD_SETOR", "NM_TIP_LOG", "NM_LOG")
HOMES_PROPERTY = "TOT_RES"


def _coordinates_to_paths(coordinates: list) -> list[list[tuple]]:
    """Flatten GeoJSON coordinates of any nesting depth into a list of paths, dropping Z values."""
    if not coordinates:
        return [[]]
    if not isinstance(coordinates[0], list):
        return _coordinates_to_paths([coordinates])
    if coordinates[0] and not isinstance(coordinates[0][0], list):
        return [[(x, y) for x, y, *_ in coordinates]]
    return [path for nested in coordinates for path in _coordinates_to_paths(nested)]


def _read_features(archive: zipfile.ZipFile, member: str) -> Iterator[tuple]:
    features = json.loads(archive.read(member).decode("utf-8-sig"))["features"]
    for feature_no, feature in enumerate(features, 1):
        properties, geom = feature.get("properties") or {}, feature.get("geometry")
        text_values = (properties.get(name) for name in TEXT_PROPERTIES)
        home_count = properties.get(HOMES_PROPERTY)
        yield (
            member,
            feature_no,
            *(None if value is None else str(value) for value in text_values),
            float(home_count) if type(home_count) in (int, float) else None,
            (
                (geom["type"].upper(), _coordinates_to_paths(geom.get("coordinates")))
                if geom
                else None
            ),
            home_count if isinstance(home_count, str) else None,
        )


def _open_archive(content: bytes) -> list[FilePart]:
    archive = zipfile.ZipFile(io.BytesIO(content))
    members = sorted({name for name in archive.namelist() if name.endswith(".json")})
    return [
        FilePart.of_rows(member, _read_features, archive, member) for member in members
    ]


FACE_ARCHIVES = FileFormat(
    "faces",
    f"""member string, feature_no int, cd_setor string, nm_tip_log string, nm_log string,
    tot_res double, geom {GEOMETRY_TYPE}, tot_res_text string""",
    partial(single_files, folder="faces", rest=r"[^/]*\.zip"),
    _open_archive,
)


def read_faces(files: DataFrame) -> DecodeResult:
    """Read one row per feature of each `.json` member, parsing `tot_res` from a number or text."""
    df, skipped_df = decode(files, FACE_ARCHIVES)
    home_count = coalesce("tot_res", parse_decimal("tot_res_text", separators="."))
    return DecodeResult(
        df.withColumn("tot_res", home_count.cast("float")).drop("tot_res_text"),
        skipped_df,
    )
