"""Lattice encoding against the sentencepiece library, and exact decoding."""

from __future__ import annotations

import os
import random

import numpy as np
from sentencepiece import SentencePieceProcessor

from sessionkit.llm.pieces import Lattice, PieceTable, decode_pieces, encode_pieces

NAME = "piece_bpe_32k.model"
# Made-up texts with odd spaces, characters without a piece and a very long word.
ODD = [" ", "  a", "a  b   c ", "x\n\ny \t z", "ᾞ0 \U0001f9e0\U0001f9e0", "é͸", "a" * 3000, "1234567890 " * 30, "the The THE", "▁ a▁b"]


def test_ids_equal_the_library():
    library = SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], NAME))
    rng = random.Random(7)
    letters = "etaoinshr dlu é.,\n"
    texts = ODD + [" " * n + "x" + " " * (n + 7) for n in range(1, 40)]
    texts += ["".join(rng.choice(letters) for _ in range(rng.randrange(1, 80))) for _ in range(500)]
    for text, raw in zip(texts, Lattice(PieceTable.load(NAME)).encode(texts)):
        assert np.frombuffer(raw, "<i4").tolist() == library.encode(text), text


def test_round_trip_and_odd_rows(spark):
    table = PieceTable.load(NAME)
    texts = [t for t in ODD if "▁" not in t] + ["", None, "plain text", "plain text"]
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, ids int")
    back = decode_pieces(encode_pieces(docs, table), table, text="decoded").collect()
    assert [r.decoded for r in sorted(back)] == [t or "" for t in texts]
    assert encode_pieces(docs.limit(0), table).collect() == []
