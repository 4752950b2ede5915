"""Rejecting texts that repeat themselves, found with a suffix array over each text's words.

Suffixes are sorted by doubling: ranks of the first 1, 2, 4, ... words, dropping suffixes as soon as
they are unique. Neighbours in the sorted order share the longest common prefixes, so the intervals
of that order are the text's maximal repeated passages. Their spans are united, and a text is kept
if neither the share of words they cover nor the longest one passes its limit.
"""

from __future__ import annotations

from collections import defaultdict
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from sessionkit.llm.worker_memory import keep

SPACES = b" \t\n\x0b\x0c\r"
SYMBOLS = b"#*$%&|<>"
WINDOW_WORDS = 5
CHARS_PER_STEP = 1_500_000
STAT_NAMES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "longest_repeat"]
STAT_FIELDS = ", ".join(f"{name} long" for name in STAT_NAMES)


def suffix_order(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Suffix array of ``ids`` and the common prefix length of each suffix with the next one.

    ``ids`` are integers from 0, and every text in it ends with an id that occurs once, so that no
    common prefix leaves its text. Takes four bytes a word for each doubling up to the longest repeat.
    """
    n = len(ids)
    counts = np.bincount(ids)
    ranks = [(np.cumsum(counts) - counts).astype(np.int32)[ids]]  # suffixes that start with a smaller word
    open_ = np.flatnonzero(counts[ids] > 1)
    while len(open_):
        rank, step = ranks[-1], 1 << (len(ranks) - 1)
        key = rank[open_].astype(np.int64) * (n + 1) + rank[open_ + step]
        order = np.argsort(key)
        key, open_ = key[order], open_[order]
        old = rank[open_]
        place = np.arange(len(key))
        first = np.r_[True, key[1:] != key[:-1]]
        first_old = np.r_[True, old[1:] != old[:-1]]
        start = np.maximum.accumulate(np.where(first, place, 0))
        start_old = np.maximum.accumulate(np.where(first_old, place, 0))
        finer = rank.copy()
        finer[open_] = old + start - start_old
        ranks.append(finer)
        alone = first & np.r_[first[1:], True]
        open_ = open_[~alone]
    suffixes = np.empty(n, np.int64)
    suffixes[ranks[-1]] = np.arange(n)
    shared = np.zeros(n, np.int64)
    pairs = np.flatnonzero(ranks[0][suffixes[:-1]] == ranks[0][suffixes[1:]])
    a, b = suffixes[pairs], suffixes[pairs + 1]
    for level in range(len(ranks) - 1, -1, -1):
        same = (ranks[level][a] == ranks[level][b]).astype(np.int64) << level
        shared[pairs] += same
        a, b = a + same, b + same
    return suffixes, shared


def repeated_spans(ids: np.ndarray, least: int) -> np.ndarray:
    """For each position, the longest passage of at least ``least`` ids from it that occurs again, or 0."""
    suffixes, shared = suffix_order(ids)
    longest = np.zeros(len(ids), np.int64)
    longest[suffixes] = np.maximum(shared, np.r_[0, shared[:-1]])
    longest[longest < least] = 0
    return longest


def text_statistics(texts: list[str | None]) -> np.ndarray:
    """A row for each of ``STAT_NAMES`` with its value for every text."""
    columns = np.zeros((len(STAT_NAMES), len(texts)), np.int64)
    parts, bounds, fresh = [], [0], count()
    for i, text in enumerate(texts):
        raw = (text or "").encode()
        words = raw.split()
        lines = [line for line in raw.split(b"\n") if line.strip(SPACES)]
        columns[0, i] = len(words)
        columns[1, i] = len(text or "") - (len(raw) - len(raw.translate(None, SPACES)))
        columns[2, i] = len(raw) - len(raw.translate(None, SYMBOLS))
        columns[3, i] = len(lines) - len(set(lines))
        known = defaultdict(fresh.__next__)  # ids of one text are no other's
        parts.append(np.fromiter(map(known.__getitem__, words), np.int64, len(words)))
        parts.append(np.array([next(fresh)]))
        bounds.append(bounds[-1] + len(words) + 1)
    longest = repeated_spans(np.concatenate(parts), WINDOW_WORDS)
    change = np.zeros(len(longest) + 1, np.int64)
    at = np.flatnonzero(longest)
    change[at] += 1
    np.subtract.at(change, at + longest[at], 1)
    covered = np.cumsum(change[:-1]) > 0
    columns[4] = np.add.reduceat(covered, bounds[:-1], dtype=np.int64)
    columns[5] = np.maximum.reduceat(longest, bounds[:-1])
    return columns


def _statistics(texts: pa.Array) -> pa.Array:
    """Statistics of a batch, worked out for about ``CHARS_PER_STEP`` characters at a time."""
    keep("repetition")
    ends = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
    found, start = [np.zeros((len(STAT_NAMES), 0), np.int64)], 0
    while start < len(texts):
        done = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, done + CHARS_PER_STEP, "right")))
        found.append(text_statistics(texts[start:stop].to_pylist()))
        start = stop
    return pa.StructArray.from_arrays([pa.array(c) for c in np.concatenate(found, axis=1)], names=STAT_NAMES)


def judge_repetition(
    docs: DataFrame,
    text: str = "text",
    least_words: int = 10,
    most_repeated_percent: int = 20,
    longest_repeat: int = 50,
) -> DataFrame:
    """``docs`` with its texts' statistics, base_failed and kept.

    Words are parted by ASCII white space. n_repeat_words counts the words in passages of five or
    more words that occur twice or more in the text, longest_repeat the words of the longest one.
    base_failed marks texts of under ``least_words`` words or with over ``most_repeated_percent`` of
    them repeated; kept also asks that no repeated passage is longer than ``longest_repeat`` words.
    A null text has no words, so it isn't kept. Columns that have the new names are replaced.
    """
    # Nondeterministic, so that a later filter on a result doesn't run the function twice.
    stats = arrow_udf(_statistics, STAT_FIELDS).asNondeterministic()(docs[text])
    old = [c for c in docs.columns if c not in {*STAT_NAMES, "base_failed", "kept"}]
    measured = docs.select(*[docs[f"`{c}`"] for c in old], stats.alias("_stats")).select(*[f"`{c}`" for c in old], "_stats.*")
    failed = (F.col("n_words") < least_words) | (
        100 * F.col("n_repeat_words") > most_repeated_percent * F.col("n_words")
    )
    return measured.withColumn("base_failed", failed).withColumn(
        "kept", ~failed & (F.col("longest_repeat") <= longest_repeat)
    )
