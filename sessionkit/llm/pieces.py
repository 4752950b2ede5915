"""SentencePiece encoding through a lattice of pieces, and decoding, for byte-pair models.

No piece holds a space after another character, so a text's words are encoded on their own, and each
distinct word once. All substrings of a batch's new words, up to the longest piece, are joined with
the piece table on their hashes. The edges found make each word's lattice. A fold over the edges then
joins, in all words at once, the neighbours whose edge has the best score, until none is left: a
byte-pair model's ids follow this order, not the path of highest total score. Characters without a
piece are spelled out in bytes.
"""

from __future__ import annotations

import os
import re
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf
from sentencepiece import SentencePieceProcessor

SPACE = "▁"
SPACES = re.compile(r"\A |  ")  # runs of spaces, with the one put before the text
WORD = re.compile(r" +[^ ]*|[^ ]+")
ROWS_PER_STEP = 250
KNOWN_WORDS = 300_000
BASE = np.uint64(0x9E3779B97F4A7C15)


@dataclass
class PieceTable:
    """Pieces with their ids and scores, and the ids of single bytes."""

    pieces: list[str]
    ids: np.ndarray
    scores: np.ndarray
    first_byte: int
    as_bytes: list[bytes]

    @staticmethod
    def load(name: str, folder: str | None = None) -> PieceTable:
        """The table of a model file in ``folder`` (default: the folder named by TOKENIZER_DIR)."""
        model = SentencePieceProcessor(model_file=os.path.join(folder or os.environ["TOKENIZER_DIR"], name))
        every = range(model.get_piece_size())
        ids = [i for i in every if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i))]
        pieces = [model.id_to_piece(i) for i in ids]
        as_bytes = [b""] * len(every)
        for i, piece in zip(ids, pieces):
            as_bytes[i] = piece.replace(SPACE, " ").encode()
        first = model.piece_to_id("<0x00>")
        as_bytes[first : first + 256] = [bytes([b]) for b in range(256)]
        return PieceTable(pieces, np.array(ids), np.array([model.get_score(i) for i in ids]), first, as_bytes)


def _code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le", "surrogatepass"), "<u4").astype(np.uint64)


class Lattice:
    """Encodes words; ``known`` keeps the ids of a bounded number of them."""

    def __init__(self, table: PieceTable):
        self.table = table
        self.longest = max(map(len, table.pieces))
        self.by_length = {}
        lengths = np.array([len(p) for p in table.pieces])
        for n in set(lengths.tolist()):
            own = np.flatnonzero(lengths == n)
            points = _code_points("".join(table.pieces[i] for i in own)).reshape(-1, n)
            hashes = np.zeros(len(own), np.uint64)
            for k in range(n):
                hashes = (hashes + points[:, k] + np.uint64(1)) * BASE
            order = np.argsort(hashes)
            self.by_length[n] = hashes[order], own[order]
        self.scores = np.append(table.scores, -np.inf)  # the last one is "no piece"
        _, same, times = np.unique(self.scores, return_inverse=True, return_counts=True)
        self.alone = times[same] == 1  # no other piece has that score
        self.known: dict[str, bytes] = {}

    def edges(self, points: np.ndarray, room: np.ndarray) -> np.ndarray:
        """For each length and start the number of the piece that fits there, or -1."""
        found = np.full((self.longest + 1, len(points)), -1, np.int32)
        hashes, at = np.zeros(len(points), np.uint64), np.arange(len(points))
        for n in range(1, self.longest + 1):
            inside = room[at] >= n
            at, hashes = at[inside], hashes[inside]
            hashes = (hashes + points[at + n - 1] + np.uint64(1)) * BASE
            if n in self.by_length:
                keys, numbers = self.by_length[n]
                place = np.minimum(np.searchsorted(keys, hashes), len(keys) - 1)
                found[n, at] = np.where(keys[place] == hashes, numbers[place], -1)
        return found

    def learn(self, words: list[str]) -> dict[str, bytes]:
        """Ids of each word as little-endian 32-bit bytes."""
        sizes = np.array([len(w) for w in words])
        begin = np.cumsum(sizes) - sizes
        text = "".join(words)
        found = self.edges(_code_points(text), np.repeat(begin + sizes, sizes) - np.arange(len(text)))
        # The symbols of words that may still change: where each starts, its length and its word.
        start, length, word = np.arange(len(text)), np.ones(len(text), np.int64), np.repeat(np.arange(len(words)), sizes)
        done = []
        while len(start):
            both = np.append(length[:-1] + length[1:], self.longest + 1)
            fits = np.append(word[:-1] == word[1:], False) & (both <= self.longest)
            edge = np.where(fits, found[np.where(fits, both, 0), start], -1)
            score = self.scores[edge]
            first = np.flatnonzero(np.r_[True, word[1:] != word[:-1]])
            count = np.diff(np.r_[first, len(word)])
            top = np.repeat(np.maximum.reduceat(score, first), count)
            best = (score == top) & (edge >= 0)
            # Of overlapping pairs every other one; of pieces with equal scores only the first.
            place = np.arange(len(best))
            run = place - np.maximum.accumulate(np.where(best, -1, place))
            before = np.cumsum(best) - best
            leading = before == np.repeat(before[first], count)
            best &= (run % 2 == 1) & (self.alone[edge] | leading)
            changing = np.repeat(np.maximum.reduceat(best, first), count)
            done.append((start[~changing], length[~changing]))
            length = np.where(best, both, length)
            stay = changing & ~np.r_[False, best[:-1]]
            start, length, word = start[stay], length[stay], word[stay]
        start, length = (np.concatenate(x) for x in zip(*done))
        order = np.argsort(start)
        start, length = start[order], length[order]
        pieces = found[length, start]
        ids = self.table.ids[pieces]
        unknown = np.flatnonzero(pieces < 0)
        if len(unknown):  # characters without a piece
            spelled = [[self.table.first_byte + b for b in text[i].encode("utf-8", "replace")] for i in start[unknown]]
            sizes = np.ones(len(ids), np.int64)
            sizes[unknown] = [len(x) for x in spelled]
            ids, start = np.repeat(ids, sizes), np.repeat(start, sizes)
            ids[np.repeat(pieces < 0, sizes)] = np.concatenate(spelled)
        raw = ids.astype("<i4").tobytes()
        cuts = (4 * np.searchsorted(start, np.append(begin, len(text)))).tolist()
        return {w: raw[i:j] for w, i, j in zip(words, cuts, cuts[1:])}

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """Ids of each text, a space put before it; a null or empty text has none."""
        split = []
        for text in texts:
            if not text:
                split.append([])
            elif SPACES.search(text):
                split.append([w.replace(" ", SPACE) for w in WORD.findall(" " + text)])
            else:
                split.append([SPACE + w for w in text.split(" ")])
        new = list(set().union(*split).difference(self.known))
        recent = self.learn(new) if new else {}
        if len(self.known) < KNOWN_WORDS:
            self.known.update(recent)
            recent = {}
        known = self.known
        return [b"".join([known[w] if w in known else recent[w] for w in words]) for words in split]


_lattices: dict[int, Lattice] = {}


def worker_lattice(table: PieceTable) -> Lattice:
    """One lattice for each piece table in a worker process, kept between its tasks."""
    key = crc32("\n".join(table.pieces).encode())
    if key not in _lattices:
        _lattices[key] = Lattice(table)
    return _lattices[key]


def encode_pieces(docs: DataFrame, table: PieceTable, text: str = "text", ids: str = "ids") -> DataFrame:
    """``docs`` with the piece ids of ``text`` as column ``ids``, replacing one of that name.

    The ids are those of the sentencepiece library for a byte-pair model that keeps all white space
    and puts a space before a text. Null and empty texts have none.
    """

    def encode(texts: pa.Array) -> pa.Array:
        lattice, raw = worker_lattice(table), []
        for start in range(0, len(texts), ROWS_PER_STEP):
            raw += lattice.encode(texts[start : start + ROWS_PER_STEP].to_pylist())
        ends = np.cumsum([0] + [len(r) // 4 for r in raw]).astype(np.int32)
        return pa.ListArray.from_arrays(pa.array(ends), pa.array(np.frombuffer(b"".join(raw), "<i4")))

    return docs.withColumn(ids, arrow_udf(encode, "array<int>").asNondeterministic()(docs[text]))


def decode_pieces(rows: DataFrame, table: PieceTable, ids: str = "ids", text: str = "text") -> DataFrame:
    """``rows`` with the text that ``ids`` stand for; null ids give a null text, none an empty one."""
    as_bytes = table.as_bytes

    def decode(lists: pa.Array) -> pa.Array:
        rows = (row.as_py() for row in lists)  # one at a time: Python integers take much memory
        joined = (None if x is None else b"".join(map(as_bytes.__getitem__, x)) for x in rows)
        return pa.array([x if x is None else x[1:].decode("utf-8", "replace") for x in joined], pa.string())

    return rows.withColumn(text, arrow_udf(decode, "string")(F.col(ids)))
