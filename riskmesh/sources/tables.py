"""Raw input tables, each read with an explicit schema from `<folder>/<name>.parquet`."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riskmesh.functions.geometry import GEOMETRY_TYPE
from riskmesh.sources import filesystem

# The twelve fields of a police report, all raw strings as originally entered.
REPORT_FIELDS = (
    "num_bo",
    "municipio",
    "bairro",
    "logradouro",
    "dataocorrencia",
    "dataregistro",
    "horaocorrencia",
    "rubrica",
    "latitude",
    "longitude",
    "descr_tipolocal",
    "periodo_nativo",
)

SCHEMAS = {
    "police_reports": f"""
        row_id bigint, ano_arquivo int, {", ".join(f"{name} string" for name in REPORT_FIELDS)},
        published_at timestamp_ntz""",
    "street_faces": f"""
        face_id bigint, cd_setor string, nm_tip_log string, nm_log string, tot_res float,
        geom {GEOMETRY_TYPE}""",
    "census_aggregates": """
        cd_setor string, nm_mun string, nm_bairro string, nm_subdist string, nm_distr string,
        v0001 string, v0002 string""",
    "neighbourhood_shapes": f"""
        shape_id bigint, nm_mun string, nm_bairro string, geom {GEOMETRY_TYPE}""",
    "sector_shapes": f"""
        id_setor string, id_municipio string, id_uf string, pessoas bigint, area double,
        domicilios bigint, geometria {GEOMETRY_TYPE}""",
    "company_registry": """
        cnpj string, data_extracao date, cnae_fiscal_principal string, situacao_cadastral string,
        identificador_matriz_filial string, cep string, sigla_uf string,
        data_inicio_atividade date, data_situacao_cadastral date""",
    "postcodes": f"cep string, centroide {GEOMETRY_TYPE}",
    "employers": "id_municipio string, ano int, quantidade_vinculos_ativos bigint",
    "map_features": f"""
        feature_id bigint, feature_type string, fclass string,
        all_tags array<struct<key:string,value:string>>, other_tags string, geom {GEOMETRY_TYPE}""",
    "map_nodes": "node_id bigint, lat double, lon double",
    "way_nodes": "way_id bigint, seq int, node_id bigint",
    "landed_files": "file_path string, landed_at timestamp_ntz, content binary",
}


def table_path(folder: str, name: str) -> str:
    """Return the path of a raw table, which may be a single Parquet file or a folder."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def has_table(spark: SparkSession, folder: str, name: str) -> bool:
    """Return whether the raw table exists."""
    return filesystem.exists(spark, table_path(folder, name))


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a raw table, raising an error if it does not exist."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(folder, name))


def stream_table(
    spark: SparkSession, folder: str, name: str, files_per_batch: int = 1000
) -> DataFrame:
    """Read a raw table as a stream, ingesting new files regardless of modification time."""
    reader = spark.readStream.schema(SCHEMAS[name]).option(
        "maxFilesPerTrigger", files_per_batch
    )
    # By default, Spark ignores files more than a week older than the newest file seen.
    reader = reader.option("maxFileAge", "3650000d")
    # A literal path must be a folder; a glob also matches a single-file table.
    return reader.parquet(f"{folder.rstrip('/')}/{{{name}.parquet}}")
