"""Small synthetic corpora with edge cases for operator tests."""

from __future__ import annotations

import random
from collections.abc import Iterable
from functools import cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from riskmesh.llm.corpus import SEGMENT_CHARS
from riskmesh.llm.tokenizer import resolve_tokenizer_path
from riskmesh.operators.frames import create_small_dataframe

DOCUMENT_SCHEMA = "doc_id bigint, text string, source string"
PIECE_VOCABULARY = "piece_bpe_32k.model"

# Names that collide with columns created by the operators.
CONFLICTING_COLUMNS = """
    row count size kept keep_id score predicted fingerprint component_id host hash lane copy
    repeats target quality spans start n_tokens n_words chapter carried _salt _range
""".split()


def generate_text(num_words: int, seed: int) -> str:
    """Generate sentences and lines of random synthetic words."""
    rng = random.Random(seed)
    syllables = "ta re mi so lu ké pan dor ith el un cho".split()

    def generate_word() -> str:
        return "".join(rng.choices(syllables, k=rng.randint(1, 4)))

    separators = rng.choices([" ", ", ", ". ", ".\n"], [30, 2, 2, 1], k=num_words)
    return "".join(generate_word() + separator for separator in separators).rstrip()


LONG_TEXT = generate_text(SEGMENT_CHARS // 3, seed=0)

# Synthetic cases: empty and blank texts, non-Latin scripts, special tokens and unusual whitespace.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r ",
    "One",
    "Two Words",
    "ÀÉ Σς İ ß e\N{COMBINING ACUTE ACCENT} \N{COMBINING ACUTE ACCENT}x 日本語 \N{GRINNING FACE}",
    "a\xa0b \xa0 c\x1c!\x1f \x85d\N{IDEOGRAPHIC SPACE}e\N{LINE SEPARATOR} f\x00g",
    "  lead,\n\n  trail  \r\n",
    "it's I'LL 'd 1234.5 <|endoftext|>\n <|endoftext|><|endoftext|>!<|startoftext|> <|end",
    "x" * 5000,
    "again " * 400,
    LONG_TEXT,
]


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a multi-partition DataFrame of `(id, text[, source])` rows plus conflicting columns."""
    df = create_small_dataframe(spark, rows, DOCUMENT_SCHEMA).coalesce(3)
    return with_conflicting_columns(df)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        dict.fromkeys([*CONFLICTING_COLUMNS, "odd.name"], lit("extra"))
    )


@cache
def library_tokenizer(name: str) -> Tokenizer:
    return Tokenizer.from_file(resolve_tokenizer_path(name))


@cache
def sentence_piece_model(name: str) -> SentencePieceProcessor:
    return SentencePieceProcessor(model_file=resolve_tokenizer_path(name))


def reference_token_ids(name: str, text: str | None) -> list[int]:
    if name == PIECE_VOCABULARY:
        return sentence_piece_model(name).encode(text or "")
    return library_tokenizer(name).encode(text or "", add_special_tokens=False).ids
