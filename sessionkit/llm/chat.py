"""Chat turns of typed parts as training text with a loss mask, and the way back.

A visitor walks a turn's parts in order. Text is kept, with control strings escaped; an image, audio
or document part becomes a numbered placeholder, and its reference and expanded token count are
recorded. A turn reads ``<|turn|>role<|says|>content<|end|>``; a conversation is its turns' segments
joined in order. All control strings begin with ``<|``, and each ``<`` of a text gets a backslash behind
it. So none can arise inside a text, nor where one part's text ends and the next one's begins.
"""

from __future__ import annotations

import hashlib
import re

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURN, SAYS, END = "<|turn|>", "<|says|>", "<|end|>"
SEGMENT = re.compile(r"<\|turn\|>(.*?)<\|says\|>(.*?)<\|end\|>", re.DOTALL)
SPAN = "struct<start:int,length:int>"
ATTACHMENT = "struct<placeholder:string,kind:string,uri:string,n_tokens:long>"
PART = "struct<kind:string,text:string,uri:string,n_tokens:long>"


def escape(text: Column) -> Column:
    return F.replace(text, F.lit("<"), F.lit("<\\"))


def unescape(text: str) -> str:
    return text.replace("<\\", "<")


def text_part(text: Column) -> Column:
    """The parts of a turn that is only text."""
    none = F.lit(None)
    return F.array(F.struct(F.lit("text").alias("kind"), text.alias("text"), none.alias("uri"), none.alias("n_tokens")).cast(PART))


def _visit(seen: Column, part: Column) -> Column:
    """What was seen so far (content, spans of text, attachments) and one more part."""
    is_text = F.coalesce(part["kind"], F.lit("text")) == "text"
    number = F.size(seen["attachments"]) + 1
    mark = F.concat(F.lit("<|"), escape(part["kind"]), F.lit("_"), number.cast("string"), F.lit("|>"))
    text = escape(F.coalesce(part["text"], F.lit("")))
    span = F.struct(F.length(seen["content"]).alias("start"), F.length(text).alias("length")).cast(SPAN)
    tokens = F.coalesce(part["n_tokens"], F.lit(1))
    found = F.struct(mark.alias("placeholder"), part["kind"], part["uri"], tokens.alias("n_tokens")).cast(ATTACHMENT)
    return F.struct(
        F.concat(seen["content"], F.when(is_text, text).otherwise(mark)).alias("content"),
        F.when(is_text, F.concat(seen["spans"], F.array(span))).otherwise(seen["spans"]).alias("spans"),
        F.when(is_text, seen["attachments"]).otherwise(F.concat(seen["attachments"], F.array(found))).alias("attachments"),
    )


def format_turns(turns: DataFrame, learned_role: str = "assistant") -> DataFrame:
    """One row per turn: conv_id, turn, segment, loss (spans of the segment to learn), attachments.

    ``turns`` has conv_id, turn, role and parts, an array of kind, text, uri and n_tokens. A part
    without a kind is text; null texts, roles and parts are empty; an attachment counts one token if
    it has no count. Loss spans are code points of the escaped texts of ``learned_role``. Repeated
    rows give repeated turns.
    """
    start = F.struct(
        F.lit("").alias("content"), F.array().cast(f"array<{SPAN}>").alias("spans"),
        F.array().cast(f"array<{ATTACHMENT}>").alias("attachments"),
    )
    parts = F.filter(F.coalesce("parts", F.array().cast(f"array<{PART}>")), lambda p: p.isNotNull())
    role = escape(F.coalesce("role", F.lit("")))
    head = F.concat(F.lit(TURN), role, F.lit(SAYS))
    seen = turns.select("conv_id", "turn", "role", head.alias("head"), F.aggregate(parts, start, _visit).alias("seen"))
    moved = F.transform("seen.spans", lambda s: F.struct((s["start"] + F.length("head")).alias("start"), s["length"]))
    none = F.array().cast(f"array<{SPAN}>")
    return seen.select(
        "conv_id",
        "turn",
        F.concat("head", "seen.content", F.lit(END)).alias("segment"),
        F.when(F.col("role") == learned_role, moved).otherwise(none).alias("loss"),
        "seen.attachments",
    )


DIGESTS = pa.schema([
    ("conv_id", pa.int64()), ("n_turns", pa.int64()), ("turns_sha256", pa.string()), ("loss_chars", pa.int64()),
    ("loss_sha256", pa.string()), ("formatted_chars", pa.int64()),
])


def conversation_digests(formatted: DataFrame) -> DataFrame:
    """What each formatted conversation says, read back from its text: counts and checksums.

    turns_sha256 covers role, newline, text, newline of each turn; loss_sha256 all learned text,
    unescaped. Segments stream through in turn order (equal turns by their text), so a conversation
    of any length takes the memory of one batch. Turns without a conv_id are one conversation.
    """

    def digest(batches):
        key, state = None, None

        def row():
            n, turns, loss_chars, loss, chars = state
            values = (key, n, turns.hexdigest(), loss_chars, loss.hexdigest(), chars)
            return pa.RecordBatch.from_arrays([pa.array([v], f.type) for v, f in zip(values, DIGESTS)], schema=DIGESTS)

        for batch in batches:
            for r in batch.to_pylist():
                if state is None or r["conv_id"] != key:
                    if state is not None:
                        yield row()
                    key, state = r["conv_id"], [0, hashlib.sha256(), 0, hashlib.sha256(), 0]
                for role, content in SEGMENT.findall(r["segment"]):
                    state[0] += 1
                    state[1].update(f"{unescape(role)}\n{unescape(content)}\n".encode())
                for span in r["loss"]:
                    text = unescape(r["segment"][span["start"] : span["start"] + span["length"]])
                    state[2] += len(text)
                    state[3].update(text.encode())
                state[4] += len(r["segment"])
        if state is not None:
            yield row()

    fields = "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
    ordered = formatted.select(F.col("conv_id").cast("long"), "turn", "segment", "loss").repartition("conv_id")
    return ordered.sortWithinPartitions("conv_id", "turn", "segment").mapInArrow(digest, fields)
