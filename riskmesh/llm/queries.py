"""Run each corpus operator on a full table with production settings, returning counts and digests.

`folder` contains `documents`, `labels` and `conversations` as `<name>.parquet`. Vocabulary files
are loaded from the directory set by `TOKENIZER_DIR`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, crc32, lower, lpad, sha2

from riskmesh.llm import chat_windows, mixing, packing, secret_scan
from riskmesh.llm.corpus import (
    deduplicate_by_id,
    read_corpus_table,
    collapse_white_space,
    select_texts,
)
from riskmesh.llm.exact_dedup import find_exact_duplicates
from riskmesh.llm.line_frequency import flag_frequent_lines
from riskmesh.llm.quality_classifier import QualityModel, fit_quality_model
from riskmesh.llm.simhash import find_near_duplicate_groups
from riskmesh.llm.text_statistics import text_statistics
from riskmesh.llm.token_counts import count_tokens
from riskmesh.llm.token_files import write_token_files
from riskmesh.llm.tokenizer import resolve_tokenizer_path
from riskmesh.sources.scratch import create_scratch_folder

BYTE_VOCABULARY = "byte_bpe_50k.json"
WORD_VOCABULARY = "word_bpe_49k.json"
END_ID = 2
TOKEN_LIMIT = 1024
SEQUENCE_LENGTH = 4096
SHINGLE_WORDS = 3
MAX_BIT_DISTANCE = 3
SOURCE_WEIGHTS = (1, 2, 3)
MAX_EPOCHS = 3
MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
MIN_QUALITY = 0.3
NUM_FOLDS = 5


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the minimum `doc_id` in its group."""
    documents = read_corpus_table(spark, folder, "documents")
    groups = find_near_duplicate_groups(documents, SHINGLE_WORDS, MAX_BIT_DISTANCE)
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def chat_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Return digests of each conversation's turns and targets, from its token-budgeted windows."""
    return format_and_digest(read_corpus_table(spark, folder, "conversations"))


def token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds the token limit."""
    documents = read_corpus_table(spark, folder, "documents")
    counts = count_tokens(documents, resolve_tokenizer_path(BYTE_VOCABULARY))
    return counts.withColumn("over_limit", col("n_tokens") > TOKEN_LIMIT)


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Return the location of each document piece in the packed training sequences."""
    return pack_and_list(read_corpus_table(spark, folder, "documents"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's word count in the data mix, with its source's size and target."""
    return plan_mix(read_corpus_table(spark, folder, "documents"))


def quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's statistics and length, repetition and boilerplate filter results."""
    documents = deduplicate_by_id(read_corpus_table(spark, folder, "documents"))
    statistics = text_statistics(documents)
    failed_expr = f"n_words < {MIN_WORDS} OR 100 * n_repeat_words > {MAX_REPEAT_PERCENT} * n_words"
    return statistics.join(flag_frequent_lines(documents), "doc_id").selectExpr(
        *statistics.columns,
        f"{failed_expr} AS base_failed",
        f"NOT ({failed_expr} OR depleted) AS kept",
        "bigint(size(removed_lines)) AS n_removed_lines",
        "lost_chars",
    )


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Return the id kept for each document's duplicate group, and its normalised text's digest."""
    documents = deduplicate_by_id(read_corpus_table(spark, folder, "documents"))
    digest = sha2(collapse_white_space(col("text")), 256).alias("text_sha256")
    digests = select_texts(documents).select("doc_id", digest)
    return find_exact_duplicates(documents).join(digests, "doc_id")


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's credential spans, with counts and a digest of the rule matches."""

    def serialise_spans(spans_expr: str) -> str:
        return f"array_join(transform({spans_expr}, s -> concat_ws(':', s.kind, s.start, s.end)), ',')"

    rule_spans_expr = f"filter(spans, s -> s.kind != '{secret_scan.LEARNT_KIND}')"
    return secret_scan.scan_secrets(
        read_corpus_table(spark, folder, "documents")
    ).selectExpr(
        "doc_id",
        *(
            f"bigint(size(filter(spans, s -> s.kind = '{rule.kind}'))) AS n_{rule.kind}"
            for rule in secret_scan.RULES
        ),
        f"sha2({serialise_spans(rule_spans_expr)}, 256) AS base_sha256",
        f"{serialise_spans('spans')} AS spans",
    )


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's quality score and prediction, and whether its label was held out."""
    documents = read_corpus_table(spark, folder, "documents")
    scores = train_quality_model(
        documents, read_corpus_table(spark, folder, "labels")
    ).score(documents)
    predicted = (col("score") >= MIN_QUALITY).cast("int").alias("predicted")
    return scores.select("doc_id", _is_held_out().alias("held_out"), "score", predicted)


def stored_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Write bit-packed token files and read back each document's offset, length and checksum."""
    documents = read_corpus_table(spark, folder, "documents")
    tokenizer_path = resolve_tokenizer_path(WORD_VOCABULARY)
    files = write_token_files(
        documents, create_scratch_folder(spark), tokenizer_path, END_ID
    )
    return files.documents().selectExpr(
        "doc_id", "start", "n_tokens", "crc32(ids) AS ids_crc32"
    )


def format_and_digest(conversations: DataFrame) -> DataFrame:
    """Run the `chat_digests` query on a DataFrame of conversation turns."""
    windows = chat_windows.format_conversations(
        conversations, resolve_tokenizer_path(BYTE_VOCABULARY)
    )
    return chat_windows.digest_conversations(windows)


def pack_and_list(documents: DataFrame) -> DataFrame:
    """Run the `packed_pieces` query on a DataFrame of documents."""
    tokenizer_path = resolve_tokenizer_path(WORD_VOCABULARY)
    sequences = packing.pack_documents(
        documents, tokenizer_path, END_ID, SEQUENCE_LENGTH
    )
    return packing.list_pieces(sequences)


def plan_mix(documents: DataFrame) -> DataFrame:
    """Run the `source_mix` query on a DataFrame of documents."""
    document_stats = mixing.compute_document_stats(documents)
    weights = mixing.assign_cyclic_weights(document_stats, SOURCE_WEIGHTS)
    return mixing.mix_sources(document_stats, weights, max_epochs=MAX_EPOCHS)


def train_quality_model(documents: DataFrame, labels: DataFrame) -> QualityModel:
    """Train the `quality_scores` model, using only positive labels outside the held-out fold."""
    return fit_quality_model(
        documents, labels.filter((col("quality") == 1) & ~_is_held_out())
    )


def _is_held_out() -> Column:
    return crc32(col("doc_id").cast("string")) % NUM_FOLDS == 0
