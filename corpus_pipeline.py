"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes a session, the previous stage's output, and the table directory. All stages but the
last return full document rows and pass extra columns through. They treat null text as empty, drop
rows with a null `doc_id`, and deduplicate by `doc_id`, keeping the text that sorts first.
Empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riskmesh.llm import queries
from riskmesh.llm.corpus import deduplicate_by_id, read_corpus_table
from riskmesh.llm.exact_dedup import find_exact_duplicates
from riskmesh.llm.id_filter import exclude_ids
from riskmesh.llm.mixing import repeat_documents
from riskmesh.llm.simhash import find_near_duplicate_groups
from riskmesh.operators.frames import repartition_small_scan
from riskmesh.sources.scratch import materialize


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter with a quality classifier trained on `labels`; keep all if none are positive."""
    docs = deduplicate_by_id(docs)
    model = queries.train_quality_model(
        docs, read_corpus_table(spark, sf_dir, "labels")
    )
    return model.keep(docs, queries.MIN_QUALITY)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by whitespace-normalised text, keeping the lowest id."""
    docs = deduplicate_by_id(docs)
    return exclude_ids(docs, find_exact_duplicates(docs).filter("NOT kept"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop SimHash near-duplicates, keeping the lowest id in each connected component."""
    docs = deduplicate_by_id(docs)
    groups = find_near_duplicate_groups(
        docs, queries.SHINGLE_WORDS, queries.MAX_BIT_DISTANCE
    )
    return exclude_ids(docs, groups.filter("doc_id != component_id"))


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample each source to its target weight, returning one row per sampled copy."""
    docs = deduplicate_by_id(docs)
    return repeat_documents(docs, queries.plan_mix(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all rows into sequences and list their segments. `copy` identifies repeated rows."""
    return queries.pack_and_list(docs)


STAGES = [
    ("quality_classifier", drop_low_quality),
    ("exact_dedup", drop_exact_copies),
    ("simhash_near_dedup", drop_near_copies),
    ("source_mixing", mix_to_weights),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the stages on `documents`, materializing each output as Parquet for the next stage."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        materialized = materialize(stage(spark, docs, sf_dir))
        docs = repartition_small_scan(materialized)
    return materialized
