"""A quality classifier trained on trusted and unlabelled documents, with no negative labels."""

from __future__ import annotations

import math
import re
import string
from collections import Counter
from collections.abc import Hashable, Iterable
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    ceil,
    col,
    greatest,
    least,
    lit,
    log1p,
    rint,
    signum,
)

from riskmesh.llm import pu_learning
from riskmesh.llm.corpus import (
    limit_arrow_batch_size,
    map_texts,
    deduplicate_by_id,
    iter_text_segments,
    text_or_empty,
    select_texts,
)
from riskmesh.operators.ordering import sample_exact
from riskmesh.sources.scratch import materialize, materialize_observed

FEATURE_NAMES = (
    "words",
    "word_length",
    "line_length",
    "word_variety",
    "repeated_word_pairs",
    "repeated_lines",
    "capitals",
    "digits",
    "stops",
    "symbols",
)

_LINE_PATTERN = re.compile(rb"[^\n]+")
_SENTENCE_PUNCTUATION = ".,"
_COUNTED_CHARACTERS = [
    list(characters.encode())
    for characters in (
        string.ascii_uppercase,
        string.digits,
        _SENTENCE_PUNCTUATION,
        "".join(
            char for char in string.punctuation if char not in _SENTENCE_PUNCTUATION
        ),
    )
]
# Quantiles of the trusted documents that bound each feature's inlier range.
_INLIER_QUANTILES = (0.02, 0.98)
_MIN_BIN_WIDTH = 1 / 16
# The coarsest bins only record whether each feature is below, within or above its inlier range.
_MAX_BINS = 3 ** len(FEATURE_NAMES)
# Deviations are summed in fixed point so that the sums do not depend on row order.
_FIXED_POINT_UNIT = 2.0**-20


@dataclass(frozen=True)
class QualityModel:
    """A linear model of how far each text feature lies outside the trusted documents' range."""

    low: np.ndarray
    high: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    prior: float

    def score(self, documents: DataFrame) -> DataFrame:
        """Return `doc_id` and a `score` from 0 to 1 for each row, based only on its full text.

        A null text is scored as an empty string. Rows with a null or duplicate id are scored like
        any other, and extra columns are ignored.
        """
        return limit_arrow_batch_size(select_texts(documents)).select(
            "doc_id", self._score().alias("score")
        )

    def keep(self, documents: DataFrame, threshold: float) -> DataFrame:
        """Filter to rows scoring at least `threshold`, keeping all columns. Needs no shuffle."""
        return limit_arrow_batch_size(documents).filter(self._score() >= threshold)

    def _score(self) -> Column:
        @arrow_udf("double")
        def score_batch(texts: pa.Array) -> pa.Array:
            inputs = _range_deviations(
                _extract_batch_features(texts), self.low, self.high, self.scale
            )
            return pa.array(pu_learning.sigmoid((inputs * self.weights).sum(axis=1)))

        return score_batch(text_or_empty("text"))


def fit_quality_model(
    documents: DataFrame, trusted: DataFrame, sample_rows: int = 20_000, seed: int = 42
) -> QualityModel:
    """Fit a model with the `doc_id`s in `trusted` as positives and the whole corpus as unlabelled.

    The trusted documents should be representative of good ones, since anything they lack is learnt
    as low quality. At most `sample_rows` of them are sampled by id hash, so fitting is
    deterministic. Rows with a null id are dropped, and the rest are deduplicated by id.
    If the corpus contains no trusted document, nothing can be learnt and every score is 0.5.
    """
    texts = select_texts(deduplicate_by_id(documents))
    schema = ", ".join(f"{name} double" for name in FEATURE_NAMES)
    features = materialize(
        map_texts(texts, lambda batch: _extract_batch_features(batch).T, schema)
    )
    positives = materialize(
        features.join(trusted.select("doc_id"), "doc_id", "left_semi")
    )
    sample = (
        sample_exact(positives, "doc_id", sample_rows, seed)
        .toArrow()
        .sort_by("draw_no")
    )
    return _fit(_to_feature_matrix(sample), features)


def extract_text_features(text: str) -> list[float]:
    """Return the log-scaled features of the full text, in `FEATURE_NAMES` order."""
    byte_counts = np.zeros(256, np.int64)
    num_words = 0
    last_word = []
    distinct_words = _DistinctCounter()
    distinct_bigrams = _DistinctCounter()
    for segment in iter_text_segments(text):
        encoded = segment.encode()
        words = encoded.split()
        byte_counts += np.bincount(np.frombuffer(encoded, np.uint8), minlength=256)
        num_words += len(words)
        distinct_words.add(words)
        distinct_bigrams.add(pairwise(last_word + words))
        last_word = words[-1:]
    line_counts = Counter(match[0] for match in _LINE_PATTERN.finditer(text.encode()))
    num_lines = line_counts.total()
    lexical_diversity = (
        num_words * math.log(2 + distinct_words.count()) / math.log(2 + num_words)
    )
    repeated_bigrams = max(num_words - 1, 0) - distinct_bigrams.count()
    repeated_bytes = sum(len(line) * (count - 1) for line, count in line_counts.items())
    num_bytes = int(byte_counts.sum())
    word_bytes = num_bytes - int(byte_counts[list(string.whitespace.encode())].sum())
    ratios = [
        lexical_diversity / (num_words + 1),
        repeated_bigrams / (num_words + 1),
        repeated_bytes / (num_bytes + 1),
        *(
            byte_counts[characters].sum() / (num_bytes + 1)
            for characters in _COUNTED_CHARACTERS
        ),
    ]
    lengths = [num_words, word_bytes / max(num_words, 1), num_words / max(num_lines, 1)]
    return [*map(math.log1p, lengths), *(math.log(0.02 + ratio) for ratio in ratios)]


class _DistinctCounter:
    """Counts distinct items, storing past batches as 64-bit hashes so huge texts fit in memory."""

    def __init__(self) -> None:
        self._latest, self._earlier = set(), []

    def add(self, batch: Iterable[Hashable]) -> None:
        if self._latest:
            self._earlier.append(self._hashes())
        self._latest = set(batch)

    def count(self) -> int:
        if not self._earlier:
            return len(self._latest)
        hashes = np.concatenate([*self._earlier, self._hashes()])
        hashes.sort()
        return 1 + np.count_nonzero(hashes[1:] != hashes[:-1])

    def _hashes(self) -> np.ndarray:
        return np.fromiter(map(hash, self._latest), np.int64, len(self._latest))


def _extract_batch_features(texts: pa.Array) -> np.ndarray:
    return np.array([extract_text_features(text) for text in texts.to_pylist()])


def _to_feature_matrix(table: pa.Table) -> np.ndarray:
    return np.column_stack([table[name].to_numpy() for name in FEATURE_NAMES])


def _fit(positive: np.ndarray, features: DataFrame) -> QualityModel:
    if not len(positive):
        zeros = np.zeros(len(FEATURE_NAMES))
        return QualityModel(
            zeros, zeros, zeros + 1, np.zeros(2 * len(FEATURE_NAMES) + 1), math.nan
        )
    low, high = np.quantile(positive, _INLIER_QUANTILES, axis=0)
    scale = (high - low) / 4 + 0.1
    positive = _range_deviations(positive, low, high, scale)
    unlabelled, counts = _bin_deviations(features, low, high, scale)
    prior = pu_learning.estimate_prior(positive, unlabelled, counts)
    weights = pu_learning.fit_weights(positive, unlabelled, prior, counts)
    return QualityModel(low, high, scale, weights, prior)


def _bin_deviations(
    features: DataFrame, low: np.ndarray, high: np.ndarray, scale: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Bin similar documents and return each bin's mean `_range_deviations` and document count.

    Every document is binned, including rare outliers. The bin width doubles until there are at
    most `_MAX_BINS` bins.
    """
    deviation_cols = []
    for name, lower, upper, feature_scale in zip(
        FEATURE_NAMES, low.tolist(), high.tolist(), scale.tolist()
    ):
        deviation = col(name) - least(greatest(name, lit(lower)), lit(upper))
        deviation_cols.append(
            (signum(deviation) * log1p(F.abs(deviation) / feature_scale)).alias(name)
        )
    deviations = features.select(deviation_cols)
    keys = [f"{name}_bin" for name in FEATURE_NAMES]
    sums = [
        F.sum(rint(col(name) / _FIXED_POINT_UNIT).cast("bigint")).alias(name)
        for name in FEATURE_NAMES
    ]
    bin_width = _MIN_BIN_WIDTH
    while True:
        bin_cols = [
            (signum(name) * ceil(F.abs(name) / bin_width)).cast("smallint").alias(key)
            for name, key in zip(FEATURE_NAMES, keys)
        ]
        bins, metrics = materialize_observed(
            deviations.groupBy(bin_cols).agg(F.count("*").alias("documents"), *sums),
            "count(*) AS bins",
        )
        if metrics["bins"] <= _MAX_BINS:
            break
        bin_width *= 2
    table = bins.toArrow().sort_by([(key, "ascending") for key in keys])
    counts = table["documents"].to_numpy()
    means = _to_feature_matrix(table) * _FIXED_POINT_UNIT / counts[:, None]
    return (
        np.column_stack(
            [np.ones(len(means)), np.maximum(np.hstack([-means, means]), 0)]
        ),
        counts,
    )


def _range_deviations(
    features: np.ndarray, low: np.ndarray, high: np.ndarray, scale: np.ndarray
) -> np.ndarray:
    """Return an intercept, then the log-scaled deviations below the inlier range, then above it."""
    deviations = np.hstack([(low - features) / scale, (features - high) / scale])
    return np.column_stack(
        [np.ones(len(features)), np.log1p(np.maximum(deviations, 0))]
    )
