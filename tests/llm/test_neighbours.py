"""Nearest neighbours against brute force: exact scores, ties, odd vectors and recall."""

from __future__ import annotations

import numpy as np

from sessionkit.llm import neighbours

FIELDS = "vec_id long, vector array<float>"


def brute(rows, query, k):
    ids = np.array([i for i, _ in rows])
    scores = np.array([np.dot(np.float64(np.float32(v)), np.float64(np.float32(query[1]))) for _, v in rows])
    order = [j for j in np.lexsort((ids, -np.round(scores, 12))) if ids[j] != query[0]]
    return [(int(ids[j]), scores[j]) for j in order[:k]]


def test_recall_scores_and_ties(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "LIST_ROWS", 50)
    monkeypatch.setattr(neighbours, "PART_ROWS", 100)  # so that a hot list is cut into parts
    rng = np.random.default_rng(6)
    rows = [(i, (rng.normal(size=8) * rng.uniform(0.5, 2)).tolist()) for i in range(900)]
    rows += [(i, rows[7][1]) for i in range(900, 1300)]  # one vector many times
    table = spark.createDataFrame(rows, FIELDS)
    got = {}
    for r in neighbours.nearest(table, table.where("vec_id % 20 = 0"), 10).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append((r.vec_id, r.score))
        assert r.rank == len(got[r.query_id])
    hits = 0
    for i in range(0, 1300, 20):
        want = brute(rows, rows[i], 10)
        hits += len({j for j, _ in want} & {j for j, _ in got[i]})
        for j, score in got[i]:
            assert abs(score - np.dot(np.float64(np.float32(rows[i][1])), np.float64(np.float32(rows[j][1])))) < 1e-9
    assert hits >= 0.9 * 10 * len(got) and len(got) == 65
    tied = [j for j, _ in got[900] if j == 7 or j >= 900]
    assert tied and tied == [7, *range(901, 911)][: len(tied)]


def test_recall_with_hundreds_of_lists(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "LIST_ROWS", 30)
    rng = np.random.default_rng(8)
    rows = [(i, rng.normal(size=24).tolist()) for i in range(6000)]
    table = spark.createDataFrame(rows, FIELDS)
    got = {(r.query_id, r.vec_id) for r in neighbours.nearest(table, table.where("vec_id % 120 = 0"), 10).collect()}
    want = {(i, j) for i in range(0, 6000, 120) for j, _ in brute(rows, rows[i], 10)}
    assert len(got) == len(want) and len(got & want) >= 0.98 * len(want)


def test_repeated_rows_take_one_place(spark):
    rng = np.random.default_rng(9)
    once = [(i, rng.normal(size=4).tolist()) for i in range(60)]
    close = max(range(1, 60), key=lambda i: np.dot(once[0][1], once[i][1]))
    other = [(close, [0.99 * x for x in once[close][1]])] * 20  # the same id with other vectors too
    table = spark.createDataFrame(once + [once[close]] * 30 + [once[0]] * 3 + other, FIELDS)
    got = neighbours.nearest(table, table.where("vec_id = 0"), 10).orderBy("rank").collect()
    assert [r.vec_id for r in got] == [i for i, _ in brute(once, once[0], 10)]


def test_ids_with_many_vectors_take_one_place(spark):
    rows = [(0, [1.0, 0.0]), *((1, [5.0 + i, 1.0]) for i in range(30)), *((i, [1.0 / i, 1.0]) for i in range(2, 12))]
    table = spark.createDataFrame(rows, FIELDS)
    got = neighbours.nearest(table, table.where("vec_id = 0"), 5).orderBy("rank").collect()
    assert [(r.vec_id, r.score) for r in got][:2] == [(1, 34.0), (2, 0.5)] and [r.vec_id for r in got] == [1, 2, 3, 4, 5]


def test_odd_vectors_take_no_part(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(0, [1.0, 0.0]), (1, [0.5, 0.5]), (1, [0.5, 0.5]), (2, None), (3, [0.0, 0.0]), (4, [nan, 1.0]), (5, [inf, 1.0]),
            (6, [None, 1.0]), (None, [1.0, 1.0]), (20, [-1.0, 0.0]), (40, [0.0, 0.0])]
    table = spark.createDataFrame(rows, FIELDS)
    got = [tuple(r) for r in neighbours.nearest(table, table.where("vec_id % 20 = 0"), 5).collect()]
    assert sorted(got) == [(0, 1, 1, 0.5), (0, 2, 20, -1.0), (20, 1, 1, -0.5), (20, 2, 0, -1.0)]
    assert neighbours.nearest(table.limit(0), table, 5).collect() == []
