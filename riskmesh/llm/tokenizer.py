"""Broadcast a `tokenizers` or SentencePiece vocabulary file to executors and tokenise word by word.

Supported tokenizers never emit a token that spans the end of a word and the whitespace after it.
A text's tokens are therefore the concatenation of its words' tokens, and a worker only needs to call
the library on a word cache miss. Tokenizers that violate this on a probe text are rejected.
"""

from __future__ import annotations

import gc
import os
import re
import string
import struct
from collections.abc import Callable, Iterable, Iterator
from pathlib import Path
from unicodedata import is_normalized

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from riskmesh.llm.corpus import WHITE_SPACE, batch_rows

ID_BYTES = 4
# Placeholder pre-token for any special token.
SPECIAL_TOKEN_SENTINEL = ""
WORD_CACHE_SIZE = 600_000
MAX_CACHED_WORD_LENGTH = 48

_WHITE_SPACE_CHARS = re.findall(f"[{WHITE_SPACE}]", "".join(map(chr, range(0x10000))))
# Prefixes each pre-token of a cached word. This byte never occurs in UTF-8.
_UNIT_MARKER = b"\xff"
_NON_PLAIN_SENTINEL = "\0"
# SentencePiece's replacement for a space. A word is a run of these plus the text up to the next run.
_METASPACE = "\N{LOWER ONE EIGHTH BLOCK}"
_METASPACE_WORD_PATTERN = re.compile(f"{_METASPACE}+[^{_METASPACE}]*")
_PROBE_TEXT = "It's 12 o'clock.\n\nTwo  spaces,\ta camelCase \n and ΟΔΟΣ, é日本語x?! "


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in `folder`, which defaults to `$TOKENIZER_DIR`."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def ids_to_bytes(*ids: int) -> bytes:
    """Serialise token ids as little-endian uint32, the format passed between operators."""
    return struct.pack(f"<{len(ids)}I", *ids)


class SharedTokenizer:
    """A tokenizer created once per job and shared by its tasks. Never adds tokens, truncates or pads.

    Paths ending in `.model` are loaded as SentencePiece, and all others as `tokenizers` JSON.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._load = (
            _SentencePieceWordTokenizer
            if Path(path).suffix == ".model"
            else _WordTokenizer
        )
        definition = Path(path).read_bytes()
        self.vocabulary_size = self._load(definition).vocabulary_size()
        # Workers reuse broadcast values across tasks, so this dict doubles as a per-worker cache.
        self._state = spark.sparkContext.broadcast({"definition": definition})

    @property
    def library(self) -> Tokenizer | SentencePieceProcessor:
        """This worker's instance of the underlying tokenizer."""
        return self._words().library

    def with_ids(self, rows: Iterable[tuple]) -> Iterator[tuple]:
        """Tokenise the last field of each row and append the token ids in `ids_to_bytes` format."""
        word_tokenizer = self._words()
        for batch in batch_rows(rows):
            word_lists = word_tokenizer.split(
                pa.array([row[-1] for row in batch], pa.large_string())
            )
            encoded_words = word_lists.flatten().dictionary_encode()
            ids = word_tokenizer.ids.of_all(
                encoded_words.dictionary, pa.large_binary()
            ).take(encoded_words.indices)
            ids_by_text = pa.ListArray.from_arrays(word_lists.offsets, ids)
            for row, text_ids in zip(
                batch, pc.binary_join(ids_by_text, pa.scalar(b"", ids.type))
            ):
                yield *row, text_ids.as_py()

    def pre_tokens(self, texts: pa.Array) -> tuple[np.ndarray, pa.DictionaryArray]:
        """Pre-tokenise `texts` and return parallel arrays of row indices and pre-tokens."""
        word_tokenizer = self._words()
        word_lists = word_tokenizer.split(texts)
        encoded_words = word_lists.flatten().dictionary_encode()
        delimited = word_tokenizer.pre_tokens.of_all(
            encoded_words.dictionary, pa.binary()
        )
        pre_token_lists = pc.list_slice(pc.split_pattern(delimited, _UNIT_MARKER), 1)
        pre_tokens = pre_token_lists.flatten().cast(pa.string()).dictionary_encode()
        codes_by_word = pa.ListArray.from_arrays(
            pre_token_lists.offsets, pre_tokens.indices
        ).take(encoded_words.indices)
        row_indices = pc.list_parent_indices(word_lists).take(
            pc.list_parent_indices(codes_by_word)
        )
        return row_indices.to_numpy(), pa.DictionaryArray.from_arrays(
            codes_by_word.flatten(), pre_tokens.dictionary
        )

    def count_pieces(self, pre_token: str) -> int:
        """Return the number of tokens the model produces for one of the `pre_tokens`."""
        return self._words().count_pieces(pre_token)

    def _words(self) -> _WordTokenizer | _SentencePieceWordTokenizer:
        state = self._state.value
        if "words" not in state:
            # Word tokenizers from earlier jobs have reference cycles, so only a GC run frees them.
            gc.collect()
            state["words"] = self._load(state["definition"])
        return state["words"]


class _WordCache(dict):
    """A bounded cache with no eviction, since frequent words are among the first ones seen."""

    def __init__(self, compute: Callable[[str], object]) -> None:
        self._compute = compute

    def __missing__(self, word: str) -> object:
        value = self._compute(word)
        if len(self) < WORD_CACHE_SIZE and len(word) <= MAX_CACHED_WORD_LENGTH:
            self[word] = value
        return value

    def of_all(self, words: pa.Array, data_type: pa.DataType) -> pa.Array:
        return pa.array(
            list(map(self.__getitem__, words.to_numpy(zero_copy_only=False))), data_type
        )


class _WordTokenizer:
    """A per-worker tokenizer that caches the `ids` and `pre_tokens` of each word.

    Normalisation and pre-tokenisation dominate the library's cost per word. Alphabetic words
    therefore use a fast path built from cached per-letter results, provided that it matches the
    library's output on the probe text.
    """

    def __init__(self, definition: bytes) -> None:
        self.library = Tokenizer.from_buffer(definition)
        self.library.no_truncation()
        self.library.no_padding()
        added_tokens = [
            token.content for token in self.library.get_added_tokens_decoder().values()
        ]
        longest_first = map(re.escape, sorted(added_tokens, key=len, reverse=True))
        self._special = re.compile("|".join(longest_first) or "(?!)")
        self._pieces, self._letters = self.library.model.tokenize, _WordCache(
            self._spell_letter
        )
        drops_whitespace = self._encodes_like(_PROBE_TEXT.split(), _PROBE_TEXT)
        self.split = (
            pc.ascii_split_whitespace if drops_whitespace else _split_before_white_space
        )
        (probe_words,) = _split_before_white_space(pa.array([_PROBE_TEXT])).to_pylist()
        if not self._encodes_like(probe_words, _PROBE_TEXT):
            raise ValueError("this tokenizer's tokens depend on neighbouring words")

        self.ids, self.pre_tokens = _WordCache(self._spelt_ids), _WordCache(
            self._spelt_pre_tokens
        )
        if any(
            self.ids[word] != self._library_ids(word)
            for word in probe_words + added_tokens
        ):
            self.ids, self.pre_tokens = _WordCache(self._library_ids), _WordCache(
                self._library_pre_tokens
            )

    def vocabulary_size(self) -> int:
        return max(self.library.get_vocab().values()) + 1

    def count_pieces(self, pre_token: str) -> int:
        return (
            1 if pre_token == SPECIAL_TOKEN_SENTINEL else len(self._pieces(pre_token))
        )

    def _encodes_like(self, words: list[str], text: str) -> bool:
        return b"".join(map(self._library_ids, words)) == self._library_ids(text)

    def _library_ids(self, word: str) -> bytes:
        return ids_to_bytes(*self.library.encode(word, add_special_tokens=False).ids)

    def _library_pre_tokens(self, word: str) -> bytes:
        return b"".join(
            _UNIT_MARKER + pre_token.encode() for pre_token in self._units(word)
        )

    def _units(self, word: str) -> list[str]:
        normalizer = self.library.normalizer
        pre_tokenize = self.library.pre_tokenizer.pre_tokenize_str
        pre_tokens = []
        for segment in self._special.split(word):
            segment = (
                segment if normalizer is None else normalizer.normalize_str(segment)
            )
            pre_tokens += [
                *(pre_token for pre_token, _ in pre_tokenize(segment)),
                SPECIAL_TOKEN_SENTINEL,
            ]
        return pre_tokens[:-1]

    def _spelt_ids(self, word: str) -> bytes:
        stem = word.rstrip(string.punctuation)
        if (pre_token := self._spell(stem)) is None:
            return self._library_ids(word)
        if stem != word:
            return self.ids[stem] + self.ids[word[len(stem) :]]
        return ids_to_bytes(*[piece.id for piece in self._pieces(pre_token)])

    def _spelt_pre_tokens(self, word: str) -> bytes:
        stem = word.rstrip(string.punctuation)
        if (pre_token := self._spell(stem)) is None:
            return self._library_pre_tokens(word)
        return _UNIT_MARKER + pre_token.encode() + self.pre_tokens[word[len(stem) :]]

    def _spell(self, stem: str) -> str | None:
        """Return the single pre-token for letters with an optional leading space, otherwise None."""
        if stem.removeprefix(" ").isalpha() and is_normalized("NFC", stem):
            pre_token = "".join(map(self._letters.__getitem__, stem))
            return None if _NON_PLAIN_SENTINEL in pre_token else pre_token
        return None

    def _spell_letter(self, letter: str) -> str:
        prefix = "" if letter == " " else "a"
        pre_tokens = self._units(f"{prefix}{letter}a")
        return (
            pre_tokens[0][len(prefix) : -1]
            if len(pre_tokens) == 1
            else _NON_PLAIN_SENTINEL
        )


class _SentencePieceWordTokenizer:
    """SentencePiece counterpart of `_WordTokenizer`. Pre-tokens are words of the normalised text."""

    def __init__(self, definition: bytes) -> None:
        self.library = SentencePieceProcessor(model_proto=definition)
        self.ids = _WordCache(self._library_ids)
        self.pre_tokens = _WordCache(lambda word: _UNIT_MARKER + word.encode())
        pieces = map(self.library.id_to_piece, range(self.vocabulary_size()))
        spans_words = any(_METASPACE in piece.lstrip(_METASPACE) for piece in pieces)
        per_word_ids = b"".join(map(self._library_ids, self._marked_words(_PROBE_TEXT)))
        if spans_words or per_word_ids != ids_to_bytes(
            *self.library.encode(_PROBE_TEXT)
        ):
            raise ValueError("this tokenizer's tokens depend on neighbouring words")

    def vocabulary_size(self) -> int:
        return self.library.get_piece_size()

    def count_pieces(self, pre_token: str) -> int:
        return len(self._library_ids(pre_token)) // ID_BYTES

    def split(self, texts: pa.Array) -> pa.ListArray:
        return pa.array(
            map(self._marked_words, texts.to_pylist()), pa.list_(pa.large_string())
        )

    def _marked_words(self, text: str) -> list[str]:
        return _METASPACE_WORD_PATTERN.findall(self.library.normalize(text))

    def _library_ids(self, word: str) -> bytes:
        # SentencePiece prepends a metaspace to any non-empty input, restoring the one removed here.
        if word == _METASPACE:
            return ids_to_bytes(self.library.piece_to_id(word))
        return ids_to_bytes(*self.library.encode(word.removeprefix(_METASPACE)))


def _split_before_white_space(texts: pa.Array) -> pa.ListArray:
    """Split each text before every space or line feed, unless it may be preceded by whitespace."""
    texts = pa.concat_arrays([texts.cast(pa.large_string())])
    _, text_offsets, data = texts.buffers()
    text_offsets = np.frombuffer(text_offsets, np.int64, len(texts) + 1)
    raw = np.frombuffer(data, np.uint8, text_offsets[-1])
    is_whitespace_suffix = np.zeros((256, 256), bool)
    for *leading, last in map(str.encode, _WHITE_SPACE_CHARS):
        is_whitespace_suffix[leading[-1] if leading else slice(None), last] = True
    candidates = np.flatnonzero((raw == ord(" ")) | (raw == ord("\n")))
    is_boundary = np.zeros(len(raw) + 1, bool)
    is_boundary[candidates] = ~is_whitespace_suffix[
        raw.take(candidates - 2, mode="clip"), raw.take(candidates - 1, mode="clip")
    ]
    is_boundary[text_offsets] = True
    word_offsets = np.flatnonzero(is_boundary)
    words = pa.LargeStringArray.from_buffers(
        len(word_offsets) - 1, pa.py_buffer(word_offsets), data
    )
    return pa.ListArray.from_arrays(
        np.searchsorted(word_offsets, text_offsets).astype(np.int32), words
    )
