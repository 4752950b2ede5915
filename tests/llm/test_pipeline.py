"""Each stage of the corpus pipeline with odd rows and columns that are named like an operator's own."""

from __future__ import annotations

import pytest

import corpus_pipeline

CLEAN = " ".join(f"word{i}" for i in range(40))
NEAR = CLEAN + " more"
LONG = " ".join(f"long{i}" for i in range(60_000))
# Made-up documents: clean, a near copy, null, empty, repetitive, very long, a repeated row, and no id.
ROWS = [(1, CLEAN), (2, NEAR), (3, None), (4, ""), (5, "again " * 300), (6, LONG), (6, LONG), (None, "odd " + LONG[:900])]
STAYS = {
    "quality rules": [(1, CLEAN), (2, NEAR), (6, LONG), (6, LONG), (None, ROWS[-1][1])],
    "toxicity": ROWS,
    "near duplicates": [r for i, r in enumerate(ROWS) if i not in (1, 6)],
}


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES[:-1], ids=list(STAYS))
@pytest.mark.parametrize("names", [["score", "kept", "_id", "n_words"], ["Score", "KEPT", "_text", "document"]])
def test_stage_returns_rows_as_they_were(spark, small_dir, name, stage, names):
    columns = ["doc_id", *names[:2], "text", *names[2:]]
    rows = [(id, "mine", i, text, -1, "own") for i, (id, text) in enumerate(ROWS)]
    docs = spark.createDataFrame(rows, "a long, b string, c int, d string, e int, f string").toDF(*columns)
    kept = stage(spark, docs, small_dir)
    assert kept.columns == columns
    got = [tuple(r) for r in kept.collect()]
    assert all(r in rows for r in got)
    assert sorted(((r[0], r[3]) for r in got), key=repr) == sorted(STAYS[name], key=repr)
    assert stage(spark, docs.limit(0), small_dir).collect() == []


def test_packing_takes_every_row(spark, small_dir):
    docs = spark.createDataFrame([(*r, 7) for r in ROWS], "doc_id long, text string, offset int")
    pieces = corpus_pipeline.pack(spark, docs, small_dir).where("piece = 0").collect()
    assert sorted((r.doc_id for r in pieces), key=repr) == sorted((r[0] for r in ROWS), key=repr)
    assert corpus_pipeline.pack(spark, docs.limit(0), small_dir).collect() == []
