"""Text likelihoods: counts against a plain version, probabilities that add up, and held-out gain."""

from __future__ import annotations

import math
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from sessionkit.llm import language_model
from sessionkit.llm.jobs import text_likelihood
from sessionkit.llm.log_bilinear import LogBilinear


def plain_words(text: str | None) -> list[str]:
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x20\x09-\x0D]+", lower) + [""]


def plain_version(texts: list[str | None], learn: list[bool]) -> list[tuple]:
    counts = Counter(w for t, known in zip(texts, learn) if known for w in plain_words(t))
    total, every = sum(counts.values()), None
    every = math.log10(total + 0.1 * (len(counts) + 1))
    rows = []
    for text in texts:
        words = plain_words(text)
        rows.append((len(words), sum(w in counts for w in words), total, sum(math.log10(counts[w] + 0.1) - every for w in words)))
    return rows


# Made-up texts with odd white space, letters that only some lower-casing changes, and words of one byte.
TEXTS = ["The cat sat. THE END", None, "", "É É é a b\x85c\x1cd", "the cat\x0bthe\ttiger " * 40, "a", "never seen words É", "the cat"]


@pytest.mark.parametrize("frequent", [3, 100_000])
def test_counts_equal_plain_version(spark, scratch, monkeypatch, frequent):
    monkeypatch.setattr(language_model, "FREQUENT_WORDS", frequent)
    learn = [i != 6 for i in range(len(TEXTS))]
    rows = [(i, t, known, 1) for i, (t, known) in enumerate(zip(TEXTS, learn))]
    docs = spark.createDataFrame(rows, "doc_id long, text string, known boolean, n_tokens int").repartition(3)
    got = language_model.score_texts(spark, docs, F.col("known"), f"{scratch}/lm").orderBy("doc_id").collect()
    want = plain_version(TEXTS, learn)
    assert [(r.n_tokens, r.n_known, r.train_tokens) for r in got] == [w[:3] for w in want]
    assert np.allclose([r.base_score for r in got], [w[3] for w in want])
    assert all(r.score < 0 for r in got)


def test_nothing_to_learn_from(spark, scratch):
    docs = spark.createDataFrame([(1, "all new"), (1, "all new"), (None, None)], "doc_id long, text string")
    got = language_model.score_texts(spark, docs, F.lit(False), f"{scratch}/none").collect()
    assert sorted(r.n_tokens for r in got) == [1, 3, 3] and all(r.n_known == 0 and r.base_score == 0 for r in got)
    assert language_model.score_texts(spark, docs.limit(0), F.lit(True), f"{scratch}/empty").collect() == []


def test_probabilities_add_up_to_one(spark, scratch):
    docs = spark.createDataFrame([("one two three two",), ("four " * 70 + "five six",), ("lone",)], "text string")
    language_model.count_words(docs).write.parquet(f"{scratch}/counts")
    counts = spark.read.parquet(f"{scratch}/counts")
    vocabulary = language_model.Vocabulary.build(counts)
    model = LogBilinear(vocabulary.shares(), language_model.train(docs, vocabulary))
    # Every known word and, for each class of several words, one unknown word may follow "two".
    words = [bytes(r.word) for r in counts.collect()]
    places, classes, _ = vocabulary.look_up(words)
    several = np.flatnonzero(vocabulary.class_logs)
    inside = np.where(vocabulary.class_logs[classes] == 0, 1, 10 ** (vocabulary.logs[places] - vocabulary.class_logs[classes]))
    next_ids = np.r_[classes, several]
    two = vocabulary.look_up([b"two"])[1][0]
    ids, begins = np.stack([np.full(len(next_ids), two), next_ids], 1).ravel(), np.repeat(np.arange(len(next_ids)) * 2, 2)
    chances = np.exp(model.log_chances(ids, begins)[1::2]) * np.r_[inside, 0.1 / 10 ** vocabulary.class_logs[several]]
    unused = np.exp(model.log_chances(np.array([two, vocabulary.classes.max()]), np.zeros(2, int)))
    assert chances.sum() == pytest.approx(1, abs=1e-4) and 0 < unused[1] < 1


def test_every_word_is_learnt_from(monkeypatch):
    seen = []
    monkeypatch.setattr(LogBilinear, "_step", lambda self, ids, begins, at, drawn: seen.extend(at.tolist()))
    LogBilinear(np.full(4, 0.25)).learn(np.zeros(5000, int), np.zeros(5000, int), np.random.default_rng(1))
    assert seen == list(range(5000))


def test_model_beats_counts_on_held_out_documents(spark, data_root):
    rows = text_likelihood(spark, f"{data_root}/sf0.01").where("held_out").collect()
    words = sum(r.n_tokens for r in rows)
    assert sum(r.score - r.base_score for r in rows) / words > 0.25
