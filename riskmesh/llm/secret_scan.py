"""Detect credentials in text using regex rules and formats learnt from labelled credentials.

The rules require a keyword or a known pattern. Their matches, plus any caller-labelled examples,
train one automaton per kind, which then recognises the same format without a nearby keyword.
"""

from __future__ import annotations

import hashlib
import math
import re
from collections import Counter
from collections.abc import Iterator
from functools import partial
from itertools import pairwise
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, expr, inline, length

from riskmesh.llm.automata import (
    Automaton,
    StringSummary,
    infer_automaton,
    summarise_string,
)
from riskmesh.llm.corpus import map_rows, text_or_empty, select_texts
from riskmesh.operators.ordering import sample_exact
from riskmesh.sources.scratch import materialize, materialize_observed


class DetectionRule(NamedTuple):
    """A regex rule whose capture `group`, the credential, needs at least `shortest` characters."""

    kind: str
    pattern: re.Pattern
    group: int
    shortest: int


_ASSIGNMENT_PATTERN = (
    r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
)
RULES = (
    DetectionRule(
        "assign", re.compile(_ASSIGNMENT_PATTERN, re.IGNORECASE | re.ASCII), 2, 8
    ),
    DetectionRule("access", re.compile("AKIA[A-Z0-9]+"), 0, 16),
    DetectionRule("hex", re.compile("[0-9a-f]{32,}"), 0, 32),
)
LEARNT_KIND = "format"

_LONG_TOKEN_MIN_LENGTH = 16
_PADDING = 2
# Sixteen or more standard or URL-safe Base64 characters, with optional dot-separated segments.
_LONG_TOKEN_PATTERN = rf"[\w+/-]{{{_LONG_TOKEN_MIN_LENGTH},}}(?:\.[\w+/-]{{8,}})*"
# Fewer than sixteen such characters, including dots.
_SHORT_TOKEN_PATTERN = (
    rf"(?!\.)[\w+/.-]{{1,{_LONG_TOKEN_MIN_LENGTH - 1}}}(?<!\.)(?![\w+/-])"
)
# The token characters, the padding character, and a space that marks the start and end.
_ALPHABET_SIZE = 69
_SPAN_TYPE = "struct<kind:string, start:int, end:int, value:string>"


def scan_secrets(
    documents: DataFrame,
    labelled: DataFrame | None = None,
    examples_per_kind: int = 1000,
    min_bits: float = 16.0,
) -> DataFrame:
    """Return each row's `doc_id` and `spans`: kind, [start, end) in code points, and score in bits.

    All `RULES` matches are kept. Every other token-like string is a candidate, and becomes a
    `LEARNT_KIND` span if some format's log-likelihood exceeds that of a character bigram model of
    the candidates by at least `min_bits`. Uppercase candidates are also scored in lowercase. Spans
    are sorted by start, then by rule.

    Strings under 16 characters are candidates if they reach the minimum length a format accepts.
    They are mostly words, so they get their own background model, and require a second pass.

    `labelled` can supply extra credentials as `kind` and `value`, with few distinct kinds. Each is
    learnt from at most `examples_per_kind` distinct values of any length, sampled by hash.
    Credentials are written to the scratch folder, so protect it like the corpus.

    A null text is treated as empty and has no spans. With no credentials to learn from, no learnt
    spans are added. Rows with a null or duplicate id are scanned like any other, and extra columns
    are ignored.
    """
    schema = f"doc_id bigint, ruled array<{_SPAN_TYPE}>, candidates array<{_SPAN_TYPE}>"
    matches = materialize(
        map_rows(select_texts(documents), _find_spans_and_candidates, schema)
    )
    credentials = matches.select(inline("ruled")).select("kind", "value")
    if labelled is not None:
        credentials = credentials.union(labelled.select("kind", "value"))
    automata = learn_formats(credentials, examples_per_kind).values()
    min_length = min((automaton.shortest() for automaton in automata), default=math.inf)
    if min_length < _LONG_TOKEN_MIN_LENGTH + _PADDING:
        find_matches = partial(_find_spans_and_candidates, shortest=min_length)
        matches = materialize(map_rows(select_texts(documents), find_matches, schema))
    values = matches.select(explode("candidates.value").alias("value"))
    long_model = _BackgroundModel(
        values.filter(length("value") >= _LONG_TOKEN_MIN_LENGTH)
    )
    short_model = (
        _BackgroundModel(values.filter(length("value") < _LONG_TOKEN_MIN_LENGTH))
        if min_length < _LONG_TOKEN_MIN_LENGTH
        else None
    )

    def log_likelihood_ratio(value: str) -> float:
        variants = (value, value.lower()) if value.isupper() else (value,)
        log_likelihoods = [
            automaton.log_likelihood(variant)
            for automaton in automata
            for variant in variants
        ]
        best = max(log_likelihoods, default=-math.inf)
        background = short_model if len(value) < _LONG_TOKEN_MIN_LENGTH else long_model
        return (
            best - background.log_likelihood(variants[-1]) if best > -math.inf else best
        )

    def score_candidates(rows: Iterator[tuple]) -> Iterator[tuple]:
        for doc_id, rule_spans, candidates in rows:
            scored = (
                {**span, "bits": log_likelihood_ratio(span["value"])}
                for span in candidates
            )
            spans = rule_spans + [span for span in scored if span["bits"] >= min_bits]
            yield doc_id, sorted(spans, key=lambda span: span["start"])

    spans_type = "array<struct<kind:string, start:int, end:int, bits:double>>"
    return map_rows(matches, score_candidates, f"doc_id bigint, spans {spans_type}")


def learn_formats(
    credentials: DataFrame, examples_per_kind: int
) -> dict[str, Automaton]:
    """Infer an automaton for each `kind` from a bounded sample of its distinct `value`s."""
    valid = credentials.select(col("kind").cast("string"), text_or_empty("value"))
    valid = valid.filter("kind IS NOT NULL AND value != ''")
    schema = "kind string, key string, head string, tail string, counts array<bigint>"
    summaries, metrics = materialize_observed(
        map_rows(valid, _summarise_credentials, schema).distinct(),
        "collect_set(kind) AS kinds",
    )
    automata = {}
    for kind in sorted(metrics["kinds"]):
        sample = sample_exact(
            summaries.filter(col("kind") == kind), "key", examples_per_kind, 0
        )
        automata[kind] = infer_automaton(
            StringSummary(row.head, dict(zip(row.tail, row.counts)))
            for row in sample.collect()
        )
    return automata


def _summarise_credentials(rows: Iterator[tuple]) -> Iterator[tuple]:
    """Yield a key and summary per credential, to avoid shuffling or collecting huge values."""
    for kind, value in rows:
        head, tail = summarise_string(value)
        key = head + hashlib.sha256(value.encode()).hexdigest() if tail else head
        yield kind, key, head, "".join(tail), list(tail.values())


def _find_spans_and_candidates(
    rows: Iterator[tuple], shortest: int | None = None
) -> Iterator[tuple]:
    """Yield each text's rule matches, and the candidate tokens that they do not fully cover.

    Long tokens are always candidates. If `shortest` is set, so are short ones at least that long.
    """
    token_pattern, min_length = _LONG_TOKEN_PATTERN, _LONG_TOKEN_MIN_LENGTH
    if shortest is not None:
        min_length = min(shortest, _LONG_TOKEN_MIN_LENGTH)
        token_pattern += rf"|(?=[\w+/.=-]{{{min_length}}}){_SHORT_TOKEN_PATTERN}"
    candidate_regex = re.compile(
        rf"(?<![\w+/-])(?:{token_pattern})={{0,{_PADDING}}}", re.ASCII
    )
    for doc_id, text in rows:
        rule_spans = [
            (rule.kind, *match.span(), match[rule.group])
            for rule in RULES
            for match in rule.pattern.finditer(text)
            if len(match[rule.group]) >= rule.shortest
        ]
        covered = bytearray(len(text))
        for _, start, end, _ in rule_spans:
            covered[start:end] = b"\1" * (end - start)
        candidates = [
            (LEARNT_KIND, *match.span(), match[0])
            for match in candidate_regex.finditer(text)
            if len(match[0]) >= min_length and covered.find(0, *match.span()) >= 0
        ]
        yield doc_id, rule_spans, candidates


class _BackgroundModel:
    """A character bigram model of ordinary tokens, fitted on all candidates.

    Uppercase candidates are lowercased, so an all-caps word is as likely as its lowercase form.
    """

    def __init__(self, values: DataFrame) -> None:
        normalised_expr = "if(value = upper(value), lower(value), value)"
        bigram_counts = (
            values.selectExpr(f"binary(concat(' ', {normalised_expr}, ' ')) AS padded")
            .selectExpr("padded", "explode(sequence(1, length(padded) - 1)) AS place")
            .groupBy(expr("string(substring(padded, place, 2))"))
            .count()
        )
        self._pairs = dict(bigram_counts.collect())
        self._firsts = Counter()
        for bigram, count in self._pairs.items():
            self._firsts[bigram[0]] += count

    def log_likelihood(self, value: str) -> float:
        return sum(
            math.log2(self._chance(*bigram)) for bigram in pairwise(f" {value} ")
        )

    def _chance(self, first: str, second: str) -> float:
        """Return the leave-one-out estimate of P(second | first), with add-one smoothing.

        A uniform distribution is mixed in at 10%, so the probability floor is independent of
        corpus size.
        """
        smoothed = self._pairs.get(first + second, 1) / (
            self._firsts[first] - 1 + _ALPHABET_SIZE
        )
        return 0.9 * smoothed + 0.1 / _ALPHABET_SIZE
