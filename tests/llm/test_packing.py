"""Packing: pieces rebuild their documents, sequences have no gaps, and few are needed."""

from __future__ import annotations

from collections import defaultdict

import numpy as np
from tokenizers import Tokenizer

from sessionkit.llm.packing import OpenSequences, cut, pack_documents
from sessionkit.llm.tokens import tokenizer_file

SIZE, END = 16, 2
FIELDS = "doc_id long, text string, ids int, offset int"


def test_pieces_rebuild_documents_and_fill_sequences(spark):
    definition = tokenizer_file("byte_bpe_50k.json")
    # Made-up texts: null, empty, repeated rows, ties in length and one much longer than a sequence.
    texts = {1: None, 2: "", 3: "one two three", 4: "one two three", 5: "word " * 300, 6: "a b c d e f", None: "no id"}
    rows = [(k, t, 0, 0) for k, t in texts.items()] + [(3, "one two three", 0, 0)]
    packed = pack_documents(spark.createDataFrame(rows, FIELDS).coalesce(1), definition, END, SIZE).collect()
    whole = Tokenizer.from_str(definition)
    places, pieces = defaultdict(list), defaultdict(list)
    for r in packed:
        ids = np.frombuffer(bytes(r.ids), "<u4").tolist()
        assert len(ids) == r.length <= SIZE
        places[r.sequence_id].append((r.offset, r.length))
        pieces[r.doc_id].append((r.piece, r.start, ids))
    for spans in places.values():
        end = 0
        for offset, length in sorted(spans):
            assert offset == end
            end += length
        assert end <= SIZE
    for key, text in texts.items():
        want = whole.encode(text or "", add_special_tokens=False).ids + [END]
        times = 2 if key == 3 else 1  # that row is there twice
        assert len(pieces[key]) == times * len(cut(len(want), SIZE))
        assert [i for _, _, ids in sorted(pieces[key])[::times] for i in ids] == want
    assert len(places) <= sum(r.length for r in packed) / SIZE + 2


def test_many_tasks_need_hardly_more_sequences_than_one(spark):
    definition, rng = tokenizer_file("byte_bpe_50k.json"), np.random.default_rng(3)
    lengths = np.minimum(rng.lognormal(4.5, 1.2, 2500), 20_000).astype(int).tolist()
    docs = spark.createDataFrame([(i, "a " * n) for i, n in enumerate(lengths)], "doc_id long, text string")
    used = []
    for parts in (1, 211):
        packed = pack_documents(docs.repartition(parts), definition, END, 1024).drop("ids").cache()
        assert packed.select("doc_id").distinct().count() == len(lengths)
        spans = packed.groupBy("sequence_id").agg({"length": "sum", "*": "count", "offset": "max"}).collect()
        assert max(r["sum(length)"] for r in spans) <= 1024
        assert all(r["max(offset)"] < r["sum(length)"] for r in spans)
        used.append(len(spans))
    assert used[1] <= 1.01 * used[0]


def test_no_documents(spark):
    empty = spark.createDataFrame([], FIELDS)
    assert pack_documents(empty, tokenizer_file("byte_bpe_50k.json"), END, SIZE).collect() == []


def test_only_the_first_piece_is_short():
    assert cut(5, 4) == [(0, 1), (1, 4)]
    assert cut(8, 4) == [(0, 4), (4, 4)]
    assert cut(3, 4) == [(0, 3)]


def test_tightest_open_sequence_is_used_and_the_fullest_closes_first():
    bins = OpenSequences(10, limit=2)
    assert [bins.place(n) for n in (6, 7, 3)] == [(0, 0), (1, 0), (1, 7)]
    assert bins.place(5) == (2, 0)  # 0 has 4 free, 2 has 5 free
    assert bins.place(8) == (3, 0)  # the fullest of three: it closes at once
    assert bins.place(2) == (0, 6)
    assert bins.place(6) == (4, 0)  # 0 closes, with 2 free
    assert bins.place(1) == (4, 6)
