"""Near-duplicate classes against all pairs of a small table, and signatures against true similarity."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa

from sessionkit.llm.darts import dart_signatures, mix
from sessionkit.llm.near_duplicates import (
    _shingle_sets,
    components,
    keep_one_of_each_class,
    near_duplicate_classes,
    shingles,
)


def made_up_texts() -> list[str]:
    """Random words, with copies that differ from their original by few or by many words."""
    rng = random.Random(5)
    texts = []
    for _ in range(25):
        words = [f"w{rng.randrange(3000)}" for _ in range(rng.choice((8, 60, 300)))]
        texts.append(" ".join(words))
        for _ in range(rng.randrange(5)):
            copy = [w if rng.random() > 0.015 else "changed" for w in words]
            texts.append(" ".join(copy))
    return texts + ["short", "short", "", "", "two words", "again " * 3000, "again " * 2900]


def brute_classes(texts: list[str | None]) -> list[int]:
    sets = [set(shingles(t).tolist()) for t in texts]
    root = list(range(len(texts)))
    for _ in texts:
        for i in range(len(texts)):
            for j in range(len(texts)):
                a, b = sets[i], sets[j]
                if texts[i] is not None and (texts[i] == texts[j] or (a and b and len(a & b) >= 0.8 * len(a | b))):
                    root[i] = root[j] = min(root[i], root[j])
    return root


def test_classes_equal_all_pairs(spark):
    texts = made_up_texts() + [None, None]
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in enumerate(texts)], "doc_id long, text string, class_id string, node int")
    got = {r.doc_id: r.class_id for r in near_duplicate_classes(docs).collect()}
    want = brute_classes(texts)
    assert [got[i] for i in range(len(texts))] == want
    kept = keep_one_of_each_class(docs)
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(want))
    assert kept.columns == docs.columns


def test_links_inside_a_crowd_that_no_hub_connects(spark):
    # Made-up copies of one text: most differ too much from it and from each other, but come in pairs.
    rng = random.Random(3)
    words = [f"w{i}" for i in range(200)]
    texts = []
    for _ in range(60):
        copy = [w if rng.random() > 0.06 else f"n{rng.random()}" for w in words]
        texts += [" ".join(copy), " ".join(copy[:-3])]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r.class_id for r in near_duplicate_classes(docs).collect()}
    assert [got[i] for i in range(len(texts))] == brute_classes(texts)


def test_sketches_differ_in_no_more_bits_than_sets():
    texts = made_up_texts()
    sets = [np.frombuffer(r["set"], np.uint32) for r in _shingle_sets(pa.array(texts)).to_pylist()]
    bits = [np.array(r["sketch"], np.int64).view(np.uint8) for r in _shingle_sets(pa.array(texts)).to_pylist()]
    for a, x in zip(sets, bits):
        for b, y in zip(sets, bits):
            assert np.unpackbits(x ^ y).sum() <= len(np.setxor1d(a, b))


def test_odd_rows(spark):
    # Made-up rows: a repeated row, an id with two texts, copies without an id, and no rows.
    rows = [(1, "a b c d e f"), (1, "a b c d e f"), (1, "other text of this id"), (2, "a b c d e f"), (None, "a b c d e f"), (None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = sorted(((r.doc_id, r.class_id) for r in near_duplicate_classes(docs).collect()), key=str)
    assert got == sorted([(1, 1)] * 3 + [(2, 1), (None, 1), (None, None)], key=str)
    kept = sorted([tuple(r) for r in keep_one_of_each_class(docs).collect()], key=str)
    assert kept == sorted([rows[0], rows[2], rows[4], rows[5]], key=str)
    assert near_duplicate_classes(docs.limit(0)).collect() == []


def test_components_of_a_long_chain_and_a_ring(spark):
    links = [(i, i + 1) for i in range(-30, 0)] + [(10, 11), (11, 12), (12, 10), (5, 5)]
    got = {r.node: r.root for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {i: -30 for i in range(-30, 1)} | {10: 10, 11: 10, 12: 10} or got == {
        i: -30 for i in range(-29, 1)} | {11: 10, 12: 10}


def test_signatures_agree_as_often_as_weighted_sets_do():
    rng = np.random.default_rng(2)
    names = mix(np.arange(400, dtype=np.uint64))
    a, b = rng.uniform(0, 3, 400), rng.uniform(0, 3, 400)
    b[:300] = a[:300]
    owner = np.repeat([0, 1, 2], [400, 400, 0])
    signature = dart_signatures(np.r_[names, names], np.r_[a, b], owner, 3, 4096)
    want = np.minimum(a, b).sum() / np.maximum(a, b).sum()
    assert abs((signature[0] == signature[1]).mean() - want) < 0.04
    assert (signature[2] == np.uint64(0xFFFFFFFFFFFFFFFF)).all()
