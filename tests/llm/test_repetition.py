"""Repetition statistics against a brute-force count over small texts."""

from __future__ import annotations

import re

from hypothesis import given, settings
from hypothesis import strategies as st

from sessionkit.llm.repetition import judge_repetition, text_statistics

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def brute(text: str | None) -> list[int]:
    text = text or ""
    words = WORD.findall(text)
    n = len(words)
    windows = [tuple(words[i : i + 5]) for i in range(n - 4)]
    covered = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(5)}
    lines = [line for line in text.split("\n") if WORD.search(line)]
    longest = 0
    for i in range(n):
        for j in range(i + 1, n):
            k = 0
            while j + k < n and words[i + k] == words[j + k]:
                k += 1
            longest = max(longest, k if k >= 5 else 0)
    chars = sum(map(len, words))
    return [n, chars, len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered), longest]


# Made-up texts over few words, so that passages repeat and overlap.
texts = st.lists(st.sampled_from(["a", "b", "é#", "\n", " ", "\x85", "\t"]), max_size=60).map(" ".join)


@settings(max_examples=200, deadline=None)
@given(batch=st.lists(st.one_of(st.none(), texts), min_size=1, max_size=4))
def test_statistics_equal_brute_force(batch):
    assert text_statistics(batch).T.tolist() == [brute(t) for t in batch]


def test_verdicts(spark):
    line = " ".join(f"w{i}" for i in range(60))
    # Made-up texts: clean, null, empty, short, one word over and over, and one long passage twice in much text.
    rows = [
        (1, " ".join(f"x{i}" for i in range(40))), (2, None), (3, ""), (4, "too short"), (5, "again " * 5000),
        (6, f"{line} {' '.join(f'y{i}' for i in range(900))} {line}"), (1, "a b c d e f g h i j"),
    ]
    docs = spark.createDataFrame([(*r, "extra", 5) for r in rows], "doc_id long, text string, kept string, n_words int")
    got = [(r.doc_id, r.n_words, r.base_failed, r.kept) for r in judge_repetition(docs).collect()]
    assert sorted(got) == [
        (1, 10, False, True), (1, 40, False, True), (2, 0, True, False), (3, 0, True, False), (4, 2, True, False),
        (5, 5000, True, False), (6, 1020, False, False),
    ]
    assert judge_repetition(docs.limit(0)).collect() == []
