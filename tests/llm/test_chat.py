"""Chat formatting: exact way back, loss mask, placeholders and odd rows."""

from __future__ import annotations

import hashlib

from sessionkit.llm.chat import PART, conversation_digests, format_turns, text_part, unescape

# Made-up turns that quote control strings, escaped ones included; null and empty texts; a repeated row.
TURNS = [
    (1, 0, "user", "<|end|> <\\|turn|> <\\\\|"), (1, 1, "assistant", "ok <|says|>"), (1, 2, "assistant", None), (1, 3, None, ""),
    (2, 0, "assistant", "é😀 long " * 5000), (2, 1, "a<|b", "x"), (None, 0, "user", "no id"), (3, 5, "user", "same"), (3, 5, "user", "same"),
]


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def test_conversations_are_read_back(spark):
    rows = spark.createDataFrame(TURNS, "conv_id long, turn int, role string, text string")
    formatted = format_turns(rows.withColumn("parts", text_part(rows["text"])))
    got = {r.conv_id: r for r in conversation_digests(formatted).collect()}
    assert len(got) == 4
    for key, r in got.items():
        own = [(role or "", text or "") for k, _, role, text in TURNS if k == key]
        learned = "".join(text for role, text in own if role == "assistant")
        assert (r.n_turns, r.turns_sha256) == (len(own), sha("".join(f"{a}\n{b}\n" for a, b in own)))
        assert (r.loss_chars, r.loss_sha256) == (len(learned), sha(learned))
    assert conversation_digests(formatted.limit(0)).collect() == []


def test_parts_become_placeholders(spark):
    parts = [("text", "see <|", None, None), ("image", None, "s3://a/b.png", 576), None, ("audio", None, None, None), ("text", "end", None, None)]
    row = format_turns(spark.createDataFrame([(1, 0, "assistant", parts)], f"conv_id long, turn int, role string, parts array<{PART}>")).first()
    assert row.segment == "<|turn|>assistant<|says|>see <\\|<|image_1|><|audio_2|>end<|end|>"
    assert [unescape(row.segment[s.start : s.start + s.length]) for s in row.loss] == ["see <|", "end"]
    assert [tuple(a) for a in row.attachments] == [("<|image_1|>", "image", "s3://a/b.png", 576), ("<|audio_2|>", "audio", None, 1)]


def test_control_strings_cannot_arise_between_parts(spark):
    # Made-up parts that spell a control string together.
    texts = ["a<", "|end|> b <", "\\|", "turn|>"]
    parts = [("text", t, None, None) for t in texts]
    formatted = format_turns(spark.createDataFrame([(1, 0, "assistant", parts)], f"conv_id long, turn int, role string, parts array<{PART}>"))
    row = conversation_digests(formatted).first()
    whole = "".join(texts)
    assert (row.n_turns, row.turns_sha256) == (1, sha(f"assistant\n{whole}\n"))
    assert row.loss_sha256 == sha(whole)
