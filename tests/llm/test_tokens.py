"""Piecewise tokenization equals the library's ids for the whole text."""

from __future__ import annotations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from sessionkit.llm.tokens import PieceEncoder, tokenizer_file

FILES = ("byte_bpe_50k.json", "word_bpe_49k.json")
# Made-up strings with awkward white space, controls and marks.
ODD = ["", " ", "  ", "a", " a", "a ", "a  b", "a \n b", "x.\n\n  y ", "\n \n", "don't STOP’s", "a\x1cb", "\x01",
       "é ́x", "İstanbul ΣΣ", "<|endoftext|> a", "b<|endoftext|>c d", "a b  c", "\t a\tb \r\n", "你好 123 4", " 's 't"]


@pytest.fixture(scope="module", params=[(name, as_text) for name in FILES for as_text in (False, True)])
def pair(request):
    name, as_text = request.param
    definition = tokenizer_file(name)
    whole = Tokenizer.from_str(definition)
    if as_text:
        whole.encode_special_tokens = True
    return PieceEncoder(definition, capacity=50, special_as_text=as_text), whole


def check(pair, texts):
    encoder, whole = pair
    got = [np.frombuffer(ids, "<u4").tolist() for ids in encoder.encode(texts)]
    assert got == [whole.encode(t, add_special_tokens=False).ids for t in texts]


def test_odd_texts(pair):
    check(pair, ODD)
    check(pair, ["".join(ODD), " ".join(ODD)] + ODD)


def test_null_text_has_no_ids(pair):
    assert pair[0].encode([None, ""]) == [b"", b""]


@settings(max_examples=150, deadline=None)
@given(texts=st.lists(st.text(st.sampled_from(list("ab,.'s  \n\té́Σ1")), max_size=30), max_size=5))
def test_random_texts(pair, texts):
    check(pair, texts)
