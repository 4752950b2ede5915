"""Token shards: exact round trip through files, and rank/select against plain lists."""

from __future__ import annotations

import numpy as np
from tokenizers import Tokenizer

from sessionkit.llm import wavelet
from sessionkit.llm.tokens import tokenizer_file
from sessionkit.llm.wavelet import WaveletMatrix, matrix_of

FIELDS = "doc_id long, text string, shard string, ids int"
END = 2


def test_rank_and_select_equal_plain_lists():
    rng = np.random.default_rng(1)
    for n, top in ((0, 5), (1, 1), (7, 300), (512, 3), (5000, 40), (1024, 1)):
        ids = rng.integers(0, top, n)
        m, plain = WaveletMatrix.build(ids), ids.tolist()
        assert m.decode().tolist() == plain
        assert [m.access(i) for i in range(0, n, 7)] == plain[::7]
        for value in {0, top - 1, top + 500, *plain[:3]}:
            assert m.positions(value) == [i for i, x in enumerate(plain) if x == value]
            assert m.count(value, n // 3, n) == plain[n // 3 :].count(value)


def test_files_give_back_every_document_in_order(spark, scratch):
    definition = tokenizer_file("word_bpe_49k.json")
    # Made-up texts: null, empty, a repeated row, a missing id and a long text.
    rows = [(9, "nine is last"), (1, None), (4, ""), (5, "word " * 900), (7, "seven"), (7, "seven"), (None, "no id")]
    docs = spark.createDataFrame([(k, t, "x", 0) for k, t in rows], FIELDS)
    path = f"{scratch}/shards"
    wavelet.write_token_shards(docs, path, definition, END)
    starts = {r.shard: r.shard_start for r in wavelet.shard_starts(spark, path).collect()}
    got = sorted(
        ((starts[r.shard] + r.begin, r.doc_id, np.frombuffer(bytes(r.ids), "<u4").tolist())
         for r in wavelet.read_token_shards(spark, path).collect())
    )
    whole, want, start = Tokenizer.from_str(definition), [], 0
    for key, text in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0)):
        ids = whole.encode(text or "", add_special_tokens=False).ids + [END]
        want.append((start, key, ids))
        start += len(ids)
    assert got == want
    shard = spark.read.schema(wavelet.SHARD_FIELDS).parquet(path).orderBy("first_doc").collect()[-1].asDict()
    assert matrix_of(shard).count(END) == len(shard["docs"])


def test_no_documents(spark, scratch):
    path = f"{scratch}/none"
    wavelet.write_token_shards(spark.createDataFrame([], FIELDS), path, tokenizer_file("word_bpe_49k.json"), END)
    assert wavelet.read_token_shards(spark, path).collect() == []
    assert wavelet.shard_starts(spark, path).collect() == []
