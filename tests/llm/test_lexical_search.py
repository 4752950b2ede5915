"""Ranked search against a plain version that scores every document for every item."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from sessionkit.llm import lexical_search
from sessionkit.llm.jobs import ranked_documents
from sessionkit.llm.lexical_search import rank_documents
from sessionkit.llm.term_tree import TermTree

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def plain_terms(text: str | None) -> list[str]:
    return [re.sub("[A-Z]", lambda m: m[0].lower(), t) for t in TERM.findall(text or "")]


def plain_version(docs: list[tuple], items: list[tuple], k: int) -> list[tuple]:
    counts = [(id, Counter(plain_terms(text))) for id, text in docs]
    counts = [(id, own, sum(own.values())) for id, own in counts if own]
    n_docs, all_terms = len(counts), sum(n for _, _, n in counts)
    spread = Counter(t for _, own, _ in counts for t in own)
    out = []
    for item, text in dict.fromkeys(items):
        found = []
        for id, own, n in counts:
            m = 100 - 25 + (25 * n * n_docs) // all_terms
            score = 0
            for t in plain_terms(text):
                if own[t]:
                    w = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * spread[t] + 1)))
                    score += w * ((1000000000 * own[t]) // (1000 * own[t] + 12 * m))
            if score > 0:
                found.append((-score, math.inf if id is None else id, id))
        out += [(item, rank + 1, id, -score) for rank, (score, _, id) in enumerate(sorted(found, key=lambda f: f[:2])[:k])]
    return sorted(out, key=repr)


def test_ranking_equals_plain_version(spark, scratch, monkeypatch):
    monkeypatch.setattr(lexical_search, "GROUP_QUERIES", 5)
    pick = random.Random(3)
    # Made-up texts over few words, so that scores tie and paths are shared.
    words = ["the", "The", "of", "É", "é", "a1", "x-y", "rare", "it", "wh", "\x85", "z" * 50]

    def draw(n):
        return " ".join(pick.choices(words, range(len(words), 0, -1), k=n))

    docs = [(i, draw(pick.randrange(1, 12))) for i in range(400)]
    docs += [(7, docs[7][1]), (None, "rare it"), (500, None), (501, ""), (502, "-- !"), (503, "of rare " * 20_000)]
    items = [(i, draw(6)) for i in range(12)] + [(1, "rare"), (1, "rare"), (90, None), (91, ""), (92, "absent"), (None, "a1 x")]
    table = spark.createDataFrame([(*d, 1) for d in docs], "doc_id long, text string, score int").repartition(3)
    asked = spark.createDataFrame([(*i, 2) for i in items], "item_id long, text string, rank int")
    got = rank_documents(spark, table, asked, f"{scratch}/search", k=20).collect()
    assert sorted(map(tuple, got), key=repr) == plain_version(docs, items, 20)
    assert rank_documents(spark, table.limit(0), asked, f"{scratch}/none").collect() == []
    assert rank_documents(spark, table, asked.limit(0), f"{scratch}/unasked").collect() == []


def test_search_leaves_branches_that_cannot_win():
    # Made-up documents: ten with the two rare terms, thousands with a frequent one.
    offsets = np.arange(0, 2 * 5_000 + 1, 2)
    terms = np.tile([0, 1], 5_000)
    terms[:20] = np.tile([2, 3], 10)
    tree = TermTree(offsets, terms, np.ones(10_000, np.int64), np.full(5_000, 100), 4)
    scored = []
    monitored = tree.highest
    tree.highest = lambda a, b: scored.append((a, b)) or monitored(a, b)
    weights = np.array([[1], [1], [50], [50]])
    found = tree.search(weights, 5, np.zeros(1, np.int64), np.arange(5_000))
    assert sorted(d for _, d in found[0]) == [0, 1, 2, 3, 4]
    assert len(scored) <= 3


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_job_ranks_all_documents(spark, data_root, folder):
    d = f"{data_root}/{folder}"
    docs = spark.read.parquet(f"{d}/documents.parquet").select("doc_id", "text").collect()
    items = spark.read.parquet(f"{d}/benchmark.parquet").select("item_id", "text").collect()
    want = plain_version([tuple(r) for r in docs], [tuple(r) for r in items], 20)
    assert sorted(map(tuple, ranked_documents(spark, d).collect()), key=repr) == want
