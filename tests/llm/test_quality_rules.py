"""Tests for per-document text statistics and per-host boilerplate line removal."""

from __future__ import annotations

import re
from collections import Counter

import pytest

from riskmesh.llm.line_frequency import (
    LineFrequencyThresholds,
    flag_frequent_lines,
    remove_frequent_lines,
)
from riskmesh.llm.text_statistics import text_statistics
from tests.llm.support import LONG_TEXT, EDGE_CASE_TEXTS, documents, generate_text

LIMITS = LineFrequencyThresholds(
    max_documents=2, max_document_share=0.3, max_lost_share=0.5
)

# Synthetic pages that share a footer.
PAGES = [
    (1, "A long enough story of its own\n\nCopyright 2021 Us", "news"),
    (2, " COPYRIGHT\t1999  us\r\nAnother story, also long enough\n", "news"),
    (3, "Stub\nCopyright 7 Us", "news"),
    (4, None, "news"),
    (5, f"Copyright 7 Us\n{LONG_TEXT}", "news"),
    (6, "Copyright 2021 Us\nCopyright 2021 Us\nCopyright 2021 Us", "blog"),
    *((doc_id, "Menu\n \nHome", None) for doc_id in (7, 8, 9)),
    *(
        (doc_id, "By chance" if doc_id < 13 else "x" * doc_id, "large")
        for doc_id in range(10, 30)
    ),
]


def reference_statistics(text: str) -> tuple[int, ...]:
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        i + k
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for k in range(3)
    }
    n_symbols = len(re.findall("[#*$%&|<>]", text))
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_statistics_match_reference(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "a b c",
        "a b",
        "c a b c",
        "a a a",
        "a a a a",
        "a b c x a b c y",
    ]
    texts += ["# é\n \n# é\n \n# é \n#*$%&|<>!"]
    rows = [*enumerate(texts), (None, "no id"), (1, "")]
    expected = [(doc_id, *reference_statistics(text or "")) for doc_id, text in rows]
    actual = map(tuple, text_statistics(documents(spark, rows)).collect())
    assert sorted(actual, key=repr) == sorted(expected, key=repr)


@pytest.mark.parametrize("text", [None, "one", "one two"])
def test_handles_batch_with_fewer_words_than_ngram_size(spark, text):
    assert text_statistics(documents(spark, [(1, text)])).collect() == [
        (1, *reference_statistics(text or ""))
    ]


def test_flags_lines_exceeding_both_per_host_thresholds(spark, either_join):
    docs_df = documents(
        spark, [*PAGES, PAGES[5], PAGES[5], (None, PAGES[5][1], "blog")]
    )
    flagged_df = flag_frequent_lines(docs_df, limits=LIMITS)
    assert sorted(
        flagged_df.select("doc_id", "removed_lines", "depleted").collect()
    ) == [
        (1, [2], False),
        (2, [0], False),
        (3, [1], True),
        (4, [], True),
        (5, [0], False),
        (6, [], False),
        *((doc_id, [0, 2], True) for doc_id in (7, 8, 9)),
        *((doc_id, [], False) for doc_id in range(10, 30)),
    ]


def test_flags_long_but_not_short_duplicate_lines_on_large_host(spark):
    # Synthetic data: each shared line appears in far fewer than 0.5% of the host's documents.
    passage = generate_text(50, seed=1).replace("\n", " ")
    notice = "Shared under the Example Licence 2.0"
    texts = [passage] * 36 + [f"{notice}\n{'x' * (50 + i)}" for i in range(5)]
    texts += ["Thank you."] * 36 + [passage[::-1]] * 4
    texts += [f"Page {chr(0x4E00 + i)}" for i in range(20_000)]
    flagged_df = flag_frequent_lines(documents(spark, enumerate(texts))).filter(
        "lost_chars > 0"
    )
    assert sorted(
        flagged_df.select("doc_id", "removed_lines", "depleted").collect()
    ) == [(doc_id, [0], doc_id < 36) for doc_id in range(41)]


def test_removes_only_frequent_lines_from_retained_documents(spark):
    docs_df = documents(spark, PAGES)
    cleaned_df = remove_frequent_lines(docs_df, limits=LIMITS)
    assert cleaned_df.columns == docs_df.columns
    assert dict(
        cleaned_df.filter("doc_id < 10").select("doc_id", "text").collect()
    ) == {
        1: "A long enough story of its own\n",
        2: "Another story, also long enough\n",
        5: LONG_TEXT,
        6: PAGES[5][1],
    }


def test_empty_input_returns_no_rows(spark):
    for operator in (text_statistics, remove_frequent_lines):
        assert operator(documents(spark, [])).collect() == []
