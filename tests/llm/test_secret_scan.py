"""Tests for secret detection by rules and learnt formats. All credentials are fake, from a seeded RNG."""

from __future__ import annotations

import itertools
import math
import random
import string

import pytest

from riskmesh.llm.automata import infer_automaton
from riskmesh.llm.secret_scan import scan_secrets
from riskmesh.operators.frames import create_small_dataframe
from tests.llm.support import LONG_TEXT, EDGE_CASE_TEXTS, documents, generate_text

ALPHANUMERIC = string.ascii_letters + string.digits
HEX = "0123456789abcdef"


def generate_fake_secrets(
    prefix: str, alphabet: str, length: int, count: int, seed: int
) -> list[str]:
    rng = random.Random(seed)
    return [prefix + "".join(rng.choices(alphabet, k=length)) for _ in range(count)]


def detect_spans(spark, texts, labelled_df=None) -> list[list[tuple[str, str]]]:
    results = sorted(
        scan_secrets(documents(spark, enumerate(texts)), labelled_df).collect()
    )
    return [
        [(span.kind, text[span.start : span.end]) for span in row.spans]
        for text, row in zip(texts, results, strict=True)
    ]


def test_state_merging_separates_formats_and_generalises_within_each():
    formats = [("demo_", ALPHANUMERIC, 24), ("fake-", string.digits, 12)]
    automaton = infer_automaton(
        key for spec in formats for key in generate_fake_secrets(*spec, 300, seed=1)
    )
    assert len(automaton.moves) < 60
    for prefix, alphabet, length in formats:
        expected_log_likelihood = -1 - length * math.log2(len(alphabet))
        for unseen_key in generate_fake_secrets(prefix, alphabet, length, 50, seed=2):
            assert automaton.log_likelihood(unseen_key) == pytest.approx(
                expected_log_likelihood, rel=0.1
            )
            assert automaton.log_likelihood(unseen_key[:-1]) == -math.inf
    (mixed_format_key,) = generate_fake_secrets("fake-", ALPHANUMERIC, 12, 1, seed=3)
    assert automaton.log_likelihood(mixed_format_key) < -120


def test_automaton_probabilities_sum_to_one():
    automaton = infer_automaton(["1", "12", "1-3", "45", "45", "-"])
    strings = (itertools.product("-0123456789", repeat=length) for length in range(5))
    probabilities = (
        2 ** automaton.log_likelihood("".join(chars))
        for chars in itertools.chain(*strings)
    )
    assert sum(probabilities) == pytest.approx(1)


def test_rules_take_leftmost_matches_and_enforce_min_length(spark):
    access_key, digest = "AKIA" + "X" * 12, "ab" * 16
    cases = {
        f'\N{GRINNING FACE} API_Key\' : "{digest}"': [
            ("assign", f"API_Key' : \"{digest}"),
            ("hex", digest),
        ],
        f"{access_key[:-1]} x{access_key}y": [("access", access_key)],
        f"{digest[1:]} token=1234567 to\N{KELVIN SIGN}en=12345678": [],
        "secret=token:12345678": [],
        f"{LONG_TEXT} passwd=12345678": [("assign", "passwd=12345678")],
    }
    actual = detect_spans(spark, list(cases))
    assert [[span for span in spans if span[0] != "format"] for spans in actual] == [
        *cases.values()
    ]


def test_learnt_formats_detect_held_out_credentials_without_false_positives(spark):
    training_texts = [
        f"token = '{key}'"
        for key in generate_fake_secrets("demo_", ALPHANUMERIC, 30, 40, seed=1)
    ]
    training_texts += generate_fake_secrets("", HEX, 40, 30, seed=2)
    labelled_rows = [
        ("fake", key)
        for key in generate_fake_secrets("fake-", string.digits, 20, 40, seed=3)
    ]
    held_out = generate_fake_secrets("demo_", ALPHANUMERIC, 30, 10, seed=4)
    held_out += generate_fake_secrets("fake-", string.digits, 20, 10, seed=5)
    held_out += generate_fake_secrets("", HEX.upper(), 40, 10, seed=6)
    clean_texts = [*EDGE_CASE_TEXTS, generate_text(3000, 1).upper(), "4111" * 4]
    clean_texts.append("see docs/some-long_path/of/35/chars/all")
    texts = [*(f"Use {key}. Thanks" for key in held_out), *clean_texts, *training_texts]
    actual = detect_spans(
        spark,
        texts,
        create_small_dataframe(spark, labelled_rows, "kind string, value string"),
    )
    assert actual[: -len(training_texts)] == [[("format", key)] for key in held_out] + [
        []
    ] * len(clean_texts)
    assert all(len(spans) == 1 for spans in actual[-len(training_texts) :])


def test_learns_and_detects_long_credentials_without_keyword(spark):
    known_keys = generate_fake_secrets("demo_session_", ALPHANUMERIC, 300, 40, seed=1)
    known_keys += generate_fake_secrets("demo_session_", ALPHANUMERIC, 3000, 5, seed=2)
    bare_keys = [
        known_keys[0],
        known_keys[-1],
        *generate_fake_secrets("demo_session_", ALPHANUMERIC, 450, 3, seed=3),
    ]
    clean_texts = generate_fake_secrets("", ALPHANUMERIC, 313, 3, seed=4)
    texts = [
        *(f"Bearer {key}" for key in bare_keys),
        *clean_texts,
        *(f"token={key}" for key in known_keys),
    ]
    actual = detect_spans(spark, texts)
    assert actual[: -len(known_keys)] == [[("format", key)] for key in bare_keys] + [
        []
    ] * len(clean_texts)


@pytest.mark.parametrize(("prefix", "length"), [("demo_", 10), ("zq.", 5)])
def test_detects_short_formats_without_keyword(spark, prefix, length):
    training_texts = [
        f"token={key}"
        for key in generate_fake_secrets(prefix, ALPHANUMERIC, length, 60, seed=1)
    ]
    bare_keys = generate_fake_secrets(prefix, ALPHANUMERIC, length, 2, seed=2)
    actual = detect_spans(
        spark,
        [
            *(f"Use {key}. Thanks" for key in bare_keys),
            generate_text(3000, 1),
            *training_texts,
        ],
    )
    assert actual[: -len(training_texts)] == [
        [("format", key)] for key in bare_keys
    ] + [[]]


def test_empty_or_secret_free_input_returns_no_spans(spark):
    assert scan_secrets(documents(spark, [])).collect() == []
    docs_df = documents(spark, [(None, "x" * 40), (1, None), (1, None)])
    assert [row.spans for row in scan_secrets(docs_df).collect()] == [[]] * 3
