"""Texts as independent zstandard frames with an index, so that a place can be read without the rest.

Each frame holds the same number of characters, but for a text's last one. The frames of a text lie end
to end in one binary value, which any zstandard tool can decompress. The index gives, for the end of
each frame, the characters and the compressed bytes up to there.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

FRAME_CHARS = 16_384
FRAMED_FIELDS = "frames binary, char_ends array<long>, byte_ends array<long>"
FRAMED_TYPE = pa.struct([("frames", pa.binary()), ("char_ends", pa.list_(pa.int64())), ("byte_ends", pa.list_(pa.int64()))])


class FramedText:
    """The frames of one text; frames can be added at the end."""

    def __init__(self, frames: bytes = b"", char_ends: list[int] | None = None, byte_ends: list[int] | None = None):
        self.parts = [frames] if frames else []
        self.char_ends = char_ends or []
        self.byte_ends = byte_ends or []

    @property
    def chars(self) -> int:
        return self.char_ends[-1] if self.char_ends else 0

    def add_frame(self, frame: bytes, chars: int) -> None:
        self.parts.append(frame)
        self.char_ends.append(self.chars + chars)
        self.byte_ends.append((self.byte_ends[-1] if self.byte_ends else 0) + len(frame))

    def add_text(self, text: str, codec: zstandard.ZstdCompressor) -> None:
        for start in range(0, len(text), FRAME_CHARS):
            piece = text[start : start + FRAME_CHARS]
            self.add_frame(codec.compress(piece.encode()), len(piece))

    def frame(self, number: int) -> memoryview:
        """The compressed bytes of one frame."""
        if len(self.parts) > 1:
            self.parts = [b"".join(self.parts)]
        start = self.byte_ends[number - 1] if number else 0
        return memoryview(self.parts[0])[start : self.byte_ends[number]]

    def copy_range(self, start: int, stop: int, to: FramedText, codec, reader) -> None:
        """Add the characters from ``start`` to ``stop`` to another text; only frames that they cut are decompressed."""
        number = bisect_right(self.char_ends, start)
        while start < stop:
            first = self.char_ends[number - 1] if number else 0
            last = self.char_ends[number]
            if start == first and last <= stop:
                to.add_frame(bytes(self.frame(number)), last - first)
            else:
                text = reader.decompress(self.frame(number)).decode()
                to.add_text(text[start - first : stop - first], codec)
            start, number = last, number + 1

    def stream(self, reader: zstandard.ZstdDecompressor) -> Iterator[bytes]:
        """The text's UTF-8 bytes, frame by frame."""
        for number in range(len(self.char_ends)):
            yield reader.decompress(self.frame(number))

    def read(self, start: int, stop: int, reader: zstandard.ZstdDecompressor) -> Iterator[bytes]:
        """UTF-8 bytes of the characters from ``start`` to ``stop``."""
        number = bisect_right(self.char_ends, start)
        while start < stop:
            first = self.char_ends[number - 1] if number else 0
            piece = reader.decompress(self.frame(number))
            if start > first or stop < self.char_ends[number]:
                piece = piece.decode()[start - first : stop - first].encode()
            yield piece
            start, number = self.char_ends[number], number + 1

    def row(self) -> dict:
        return {"frames": b"".join(self.parts), "char_ends": self.char_ends, "byte_ends": self.byte_ends}


def framed(value: dict | None) -> FramedText:
    """A framed text from its row; a null one is empty."""
    return FramedText(value["frames"], value["char_ends"], value["byte_ends"]) if value else FramedText()


def compress_text(docs: DataFrame, text: str = "text", name: str = "stored") -> DataFrame:
    """``docs`` with its text replaced by ``name``, the text's frames and index. A null text has no frames."""

    def compress(texts: pa.Array) -> pa.Array:
        codec, rows = zstandard.ZstdCompressor(level=1), []
        for value in texts:
            own = FramedText()
            own.add_text(value.as_py() or "", codec)
            rows.append(own.row())
        return pa.array(rows, FRAMED_TYPE)

    stored = arrow_udf(compress, FRAMED_FIELDS).asNondeterministic()(docs[f"`{text}`"])
    return docs.select(*[docs[f"`{c}`"] for c in docs.columns if c not in (text, name)], stored.alias(name))


def text_length(stored: str = "stored"):
    """Characters of a framed text, read from its index."""
    return F.coalesce(F.try_element_at(F.col(f"`{stored}`.char_ends"), F.lit(-1)), F.lit(0))
