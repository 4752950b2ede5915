"""Fill-in-the-middle examples against a plain version that works on whole texts."""

from __future__ import annotations

import hashlib

import pytest
import zstandard

from sessionkit.llm import frames
from sessionkit.llm.fill_middle import example_digests, fill_middle, holds_mark
from sessionkit.llm.jobs import fill_middle_examples


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def plain_version(id: int | None, text: str | None) -> tuple:
    text, digest = text or "", sha(f"1:{'' if id is None else id}")
    h = [int(digest[8 * i : 8 * i + 8], 16) for i in range(4)]
    n = len(text)
    a, b = sorted((h[0] % (n + 1), h[1] % (n + 1)))
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or h[2] % 100 >= 90:
        return id, n, "plain", None, None, sha(text), sha(text)
    if h[3] % 100 < 20:
        return id, n, "spm", a, b - a, sha(f"<S>{text[b:]}<P>{text[:a]}<M>{text[a:b]}"), sha(text)
    return id, n, "psm", a, b - a, sha(f"<P>{text[:a]}<S>{text[b:]}<M>{text[a:b]}"), sha(text)


def test_examples_equal_plain_version(spark):
    # Made-up texts: null, empty, one character, marks and halves of marks, wide characters, very long, repeated ids.
    texts = [None, "", "x", "a<P>b", "<", "P>", "<<M", "é😀" * 40, "word " * 30_000, "<S" * 9, "😀" * 16_384, "y" * 32_768]
    rows = [(i, t) for i, t in enumerate(texts * 8)] + [(5, "again"), (5, "again"), (None, "no id")]
    docs = spark.createDataFrame([(*r, "mine", 7) for r in rows], "doc_id long, text string, form string, frames int")
    stored = frames.compress_text(docs.withColumn("holds_mark", holds_mark()))
    made = example_digests(fill_middle(stored))
    assert "frames" in made.columns
    columns = ["doc_id", "n_chars", "form", "prefix_chars", "middle_chars", "output_sha256", "restored_sha256"]
    got = sorted((tuple(r) for r in made.select(columns).collect()), key=repr)
    assert got == sorted((plain_version(*r) for r in rows), key=repr)
    assert {r[2] for r in got} == {"plain", "psm", "spm"}
    assert example_digests(fill_middle(stored.limit(0))).collect() == []


def test_only_cut_frames_are_decompressed():
    class Reader:
        count = 0

        def decompress(self, frame):
            self.count += 1
            return zstandard.ZstdDecompressor().decompress(frame)

    codec, reader = zstandard.ZstdCompressor(), Reader()
    text = "".join(chr(97 + i % 26) for i in range(20 * frames.FRAME_CHARS))
    stored, part = frames.FramedText(), frames.FramedText()
    stored.add_text(text, codec)
    start, stop = frames.FRAME_CHARS // 2, 15 * frames.FRAME_CHARS + 9
    stored.copy_range(start, stop, part, codec, reader)
    assert reader.count == 2
    assert b"".join(part.stream(reader)).decode() == text[start:stop] and part.chars == stop - start
    whole = zstandard.ZstdDecompressor().stream_reader(part.row()["frames"], read_across_frames=True)
    assert whole.read().decode() == text[start:stop]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_job_covers_every_document(spark, data_root, folder):
    docs = spark.read.parquet(f"{data_root}/{folder}/documents.parquet").select("doc_id", "text").collect()
    got = fill_middle_examples(spark, f"{data_root}/{folder}").collect()
    assert sorted(map(tuple, got), key=repr) == sorted((plain_version(*r) for r in docs), key=repr)
