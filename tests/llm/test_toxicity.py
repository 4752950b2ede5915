"""The two-state field against enumeration, and held-out accuracy on labelled documents."""

from __future__ import annotations

import itertools
import random

import numpy as np

from sessionkit.llm.toxicity import chain, fit, labelled_rows, score_toxicity


def test_marginals_equal_enumeration():
    rng = np.random.default_rng(3)
    moves = rng.normal(size=(2, 2))
    lengths = np.array([3, 0, 1, 5, 3])
    emit = rng.normal(size=lengths.sum())
    got, pairs = chain(emit, lengths, moves)
    want, counts = np.zeros(len(emit)), np.zeros((2, 2))
    for end, n in zip(np.cumsum(lengths), lengths):
        own, paths = emit[end - n : end], list(itertools.product((0, 1), repeat=n))
        weights = [np.exp(own @ np.array(y, float) + sum(moves[a, b] for a, b in zip(y, y[1:]))) for y in paths]
        for y, w in zip(paths, np.array(weights) / sum(weights)):
            want[end - n : end] += w * np.array(y, float)
            for a, b in zip(y, y[1:]):
                counts[a, b] += w
    assert np.allclose(got, want) and np.allclose(pairs, counts)


def made_up_documents(n: int, seed: int) -> list[tuple[str, int]]:
    """Random words; toxic texts hold made-up insults that share a beginning."""
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        words = [f"{rng.choice('bdfgklmn')}o{rng.randrange(900)}" for _ in range(rng.randrange(5, 80))]
        if i % 4 == 0:
            words[rng.randrange(len(words))] = f"zarg{rng.choice(['ol', 'in', 'ut', 'em'])}{rng.randrange(9)}!"
        rows.append((" ".join(words), int(i % 4 == 0)))
    return rows


def test_held_out_accuracy_and_spans(spark):
    rows = made_up_documents(900, 1)
    docs = spark.createDataFrame([(i, t) for i, (t, _) in enumerate(rows)], "doc_id long, text string")
    labels = spark.createDataFrame([(i, y) for i, (_, y) in enumerate(rows)] + [(5, None), (None, 1)], "doc_id long, toxic int")
    model = fit(docs, labels)
    new = made_up_documents(300, 2) + [(None, 0), ("", 0), (" \n", 0)]
    table = spark.createDataFrame([(i, t, "x") for i, (t, _) in enumerate(new)], "doc_id long, text string, score string")
    right = 0
    for r in score_toxicity(table, model).collect():
        right += (r.score >= 0.3) == bool(new[r.doc_id][1])
        if r.score >= 0.5:
            assert any(r.text[s.start : s.stop].startswith("zarg") for s in r.offending)
    assert right >= 0.98 * len(new)
    assert score_toxicity(table.limit(0), model).collect() == []


def test_sample_is_filled_from_documents_that_are_there(spark):
    # Made-up texts. Most labels have no document here; most toxic texts are long.
    texts = [(i, "x" * (9 if i % 5 else 2 if i < 20 else 30 + i)) for i in range(50)] + [(7, "x" * 40), (60, None)]
    docs = spark.createDataFrame(texts, "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 5 == 0)) for i in range(3000)], "doc_id long, toxic int")
    limits = {"toxic_rows": 6, "clean_rows": 12, "most_chars": 10}
    got = [(r.text, r.toxic) for r in labelled_rows(docs, labels, **limits).collect()]
    assert sorted(got) == sorted([("x" * 9, 0)] * 12 + [("xx", 1)] * 4 + [("x" * 50, 1), ("x" * 55, 1)])
    fewer = labelled_rows(docs, labels, **limits, total_chars=100).collect()
    assert sorted(len(r.text) for r in fewer) == [2] * 4 + [9] * 11 + [50]


def test_long_labelled_texts_are_learned_from(spark):
    rows = [(" ".join(t.split() + [f"w{i}x{j}" for j in range(900)]), y) for i, (t, y) in enumerate(made_up_documents(200, 3))]
    docs = spark.createDataFrame([(i, t) for i, (t, _) in enumerate(rows)], "doc_id long, text string")
    labels = spark.createDataFrame([(i, y) for i, (_, y) in enumerate(rows)], "doc_id long, toxic int")
    model = fit(docs, labels)
    insult = spark.createDataFrame([(1, "bo1 zargol3! bo2"), (2, "bo1 bo3 bo2")], "doc_id long, text string")
    scores = {r.doc_id: r.score for r in score_toxicity(insult, model).collect()}
    assert scores[1] >= 0.3 > scores[2]


def test_nothing_is_toxic_without_labels(spark):
    docs = spark.createDataFrame([(1, "any text")], "doc_id long, text string")
    none = spark.createDataFrame([], "doc_id long, toxic int")
    assert score_toxicity(docs, fit(docs, none)).first().score < 0.01
