"""Per-document text statistics for detecting documents that are too short or too repetitive."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from riskmesh.llm.corpus import map_texts, select_texts

SYMBOLS = b"#*$%&|<>"

_COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def text_statistics(documents: DataFrame) -> DataFrame:
    """Return `doc_id` and five counts for each row. Words are split on ASCII whitespace.

    `n_words` and `word_chars` count words and their code points, and `n_symbols` counts `SYMBOLS`.
    `n_dup_lines` counts non-blank lines that duplicate an earlier line, and `n_repeat_words` counts
    words covered by a trigram that occurs more than once in the document.

    Null text is treated as empty, so all its counts are 0. Rows with a null or duplicate id are
    processed normally, and extra columns are ignored.
    """
    return map_texts(
        select_texts(documents),
        _compute_batch_counts,
        ", ".join(f"{name} bigint" for name in _COUNT_COLUMNS),
    )


def _compute_batch_counts(texts: pa.Array) -> list:
    word_lists = pc.ascii_split_whitespace(texts)
    is_word = pc.greater(pc.binary_length(word_lists.flatten()), 0)
    words = word_lists.flatten().filter(is_word)
    row_indices = pc.list_parent_indices(word_lists).filter(is_word).to_numpy()

    def sum_by_row(weights: np.ndarray | None) -> np.ndarray:
        return np.bincount(row_indices, weights, len(texts)).astype(np.int64)

    raw_texts = texts.cast(pa.large_binary()).to_pylist()
    return [
        sum_by_row(None),
        sum_by_row(pc.utf8_length(words).to_numpy()),
        [len(text) - len(text.translate(None, SYMBOLS)) for text in raw_texts],
        [_count_duplicate_lines(text) for text in raw_texts],
        sum_by_row(_repeated_ngram_mask(row_indices, _dictionary_encode(words))),
    ]


def _count_duplicate_lines(text: bytes) -> int:
    lines = [line for line in text.split(b"\n") if line.strip()]
    return len(lines) - len(set(lines))


def _dictionary_encode(values: pa.Array | np.ndarray) -> np.ndarray:
    """Encode values as dense integer codes, one per distinct value."""
    return pc.dictionary_encode(values).indices.to_numpy().astype(np.int64)


def _repeated_ngram_mask(row_indices: np.ndarray, word_codes: np.ndarray) -> np.ndarray:
    # Make codes unique to each row so that trigrams never match across rows.
    word_codes = _dictionary_encode(row_indices << 32 | word_codes)
    bigrams = _dictionary_encode(word_codes[:-1] << 32 | word_codes[1:])
    trigrams = _dictionary_encode(bigrams[:-1] << 32 | word_codes[2:])
    is_repeated = np.bincount(trigrams)[trigrams] > 1
    mask = np.zeros(len(word_codes), bool)
    for offset in range(3):
        mask[offset : offset + len(is_repeated)] |= is_repeated
    return mask
