"""Fill-in-the-middle examples: texts cut in three, with the middle moved to the end behind marks.

Texts are stored as independent compressed frames (see ``frames``). The cuts follow from the document's
id and its length, which the index gives. Only frames that hold a cut are decompressed; all others go
into the example as they are. Digests read the frames one after the other.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from sessionkit.llm.frames import FRAMED_FIELDS, FRAMED_TYPE, FramedText, framed, text_length

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
PLAIN, PREFIX_FIRST, SUFFIX_FIRST = "plain", "psm", "spm"
PLAIN_PERCENT = 10
SUFFIX_FIRST_PERCENT = 20


def holds_mark(text: str = "text") -> Column:
    """True for texts that hold one of the marks themselves; these can't be cut."""
    found = [F.contains(F.col(f"`{text}`"), F.lit(mark)) for mark in (PREFIX, SUFFIX, MIDDLE)]
    return F.coalesce(found[0] | found[1] | found[2], F.lit(False))


def draws(id: str, seed: int = 1) -> list[Column]:
    """Four numbers below 2**32 that depend on the seed and the id alone; a null id counts as empty text."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(f"`{id}`").cast("string"), F.lit(""))).cast("binary"), 256)
    return [F.conv(F.substring(digest, 8 * i + 1, 8), 16, 10).cast("long") for i in range(4)]


def rearrange(texts: pa.Array, forms: pa.Array, first: pa.Array, second: pa.Array) -> pa.Array:
    """The framed example of each framed text, from its form and its two cuts."""
    codec, reader, rows = zstandard.ZstdCompressor(level=1), zstandard.ZstdDecompressor(), []
    for value, form, a, b in zip(texts, forms.to_pylist(), first.to_pylist(), second.to_pylist()):
        text = framed(value.as_py())
        if form == PLAIN:
            rows.append(text.row())
            continue
        prefix, middle, suffix = (PREFIX, 0, a), (MIDDLE, a, b), (SUFFIX, b, text.chars)
        example = FramedText()
        for mark, start, stop in (prefix, suffix, middle) if form == PREFIX_FIRST else (suffix, prefix, middle):
            example.add_text(mark, codec)
            text.copy_range(start, stop, example, codec, reader)
        rows.append(example.row())
    return pa.array(rows, FRAMED_TYPE)


def fill_middle(stored: DataFrame, id: str = "doc_id", text: str = "stored", marked: str = "holds_mark", seed: int = 1) -> DataFrame:
    """``stored`` with form, n_chars, prefix_chars, middle_chars and example (framed).

    ``text`` has framed texts, ``marked`` says which of them hold a mark. Those, empty and null texts, and
    a tenth of the others stay plain, without prefix_chars and middle_chars; of the rest a fifth have the
    suffix first. Rows with the same id and length are cut alike. Texts of any length are taken whole.
    Columns that have the new names are replaced.
    """
    names = ["form", "n_chars", "prefix_chars", "middle_chars", "example"]
    one, two, plain, order = draws(id, seed)
    chars = text_length(text)
    cuts = [one % (chars + 1), two % (chars + 1)]
    whole = (chars == 0) | F.col(f"`{marked}`") | (plain % 100 >= 100 - PLAIN_PERCENT)
    form = F.when(whole, PLAIN).when(order % 100 < SUFFIX_FIRST_PERCENT, SUFFIX_FIRST).otherwise(PREFIX_FIRST)
    made = arrow_udf(rearrange, FRAMED_FIELDS).asNondeterministic()(F.col(f"`{text}`"), form, F.least(*cuts), F.greatest(*cuts))
    lengths = [F.when(form != PLAIN, n) for n in (F.least(*cuts), F.greatest(*cuts) - F.least(*cuts))]
    new = [form, chars, *lengths, made]
    return stored.select(*[f"`{c}`" for c in stored.columns if c not in names], *[c.alias(n) for c, n in zip(new, names)])


def find_marks(example: FramedText, reader: zstandard.ZstdDecompressor) -> dict[str, int]:
    """Where each mark stands in an example, in characters."""
    places, before, seen = {}, "", 0
    for piece in example.stream(reader):
        text = before + piece.decode()
        for mark in (PREFIX, SUFFIX, MIDDLE):
            at = text.find(mark)
            if at >= 0:
                places.setdefault(mark, seen + at)
        before = text[-2:]  # a mark may go over the end of a frame
        seen += len(text) - len(before)
    return places


def original_text(example: FramedText, form: str, reader: zstandard.ZstdDecompressor) -> Iterator[bytes]:
    """The text that an example was made from, piece by piece, rebuilt from the example and its form alone."""
    if form == PLAIN:
        yield from example.stream(reader)
        return
    places = find_marks(example, reader)
    ends = sorted(places.values())[1:] + [example.chars]
    stops = dict(zip(sorted(places, key=places.get), ends, strict=True))
    for mark in (PREFIX, MIDDLE, SUFFIX):
        yield from example.read(places[mark] + len(mark), stops[mark], reader)


def example_digests(examples: DataFrame) -> DataFrame:
    """``examples`` with output_sha256 of each example, and restored_sha256 of the text rebuilt from it.

    Frames are decompressed one at a time. Columns with the new names are replaced.
    """

    def digest(values: pa.Array, forms: pa.Array) -> pa.Array:
        reader, rows = zstandard.ZstdDecompressor(), []
        for value, form in zip(values, forms.to_pylist()):
            example, sums = framed(value.as_py()), []
            for pieces in (example.stream(reader), original_text(example, form, reader)):
                whole = hashlib.sha256()
                for piece in pieces:
                    whole.update(piece)
                sums.append(whole.hexdigest())
            rows.append({"output_sha256": sums[0], "restored_sha256": sums[1]})
        return pa.array(rows, pa.struct([("output_sha256", pa.string()), ("restored_sha256", pa.string())]))

    sums = arrow_udf(digest, "output_sha256 string, restored_sha256 string").asNondeterministic()
    old = [f"`{c}`" for c in examples.columns if c not in ("output_sha256", "restored_sha256")]
    return examples.select(*old, sums("example", "form").alias("_sums")).select(*old, "_sums.*")
