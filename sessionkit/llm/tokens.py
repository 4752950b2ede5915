"""Fast exact tokenization inside tasks: the library encodes each space-delimited piece once.

Both kinds of tokenizer file used here never let a token cross a space, so the ids of a text are the
ids of its pieces in order. A worker keeps the ids of the pieces it has met, up to a fixed number,
and passes only unseen ones to the tokenizers library. Texts whose white space could be grouped
differently in context (runs of spaces and the like) are passed to the library whole, as are those that
hold a special token's string. Such a string gets the special token's id, as the library has it, unless
``special_as_text`` is set: then it is encoded like other text, so that no text can hold a separator.
"""

from __future__ import annotations

import os
import re

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from sessionkit.llm.worker_memory import keep

# A word that no ordinary text holds; it parts unseen pieces when many are encoded in one call.
MARK = "\x01"
# White space that tokenizers and str.split() treat differently, or the marking word itself.
ODD_DROPPED = re.compile("[\x01\x1c-\x1f]")
# A space inside or at the end of a run of white space may join its neighbours' token.
ODD_KEPT = re.compile(r"[\x01\x1c-\x1f]|\s (?:\s|\Z)")
PIECES_PER_CALL = 50
ROWS_PER_STEP = 250


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Text of a tokenizer file in ``folder`` (default: the folder named by TOKENIZER_DIR)."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as f:
        return f.read()


class PieceEncoder(dict):
    """Ids of pieces as little-endian 32-bit bytes, remembered for at most ``capacity`` pieces."""

    def __init__(self, definition: str, capacity: int = 500_000, special_as_text: bool = False):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        super().__init__()
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.encode_special_tokens = special_as_text
        self.special = [] if special_as_text else [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.capacity = capacity
        self.unseen: set[str] = set()
        self.keeps_spaces = self._ids(" a") != self._ids("a")
        self.odd = ODD_KEPT if self.keeps_spaces else ODD_DROPPED
        self.mark = np.array(self._ids(" " + MARK), np.uint32)

    def _ids(self, text: str) -> list[int]:
        return self.tokenizer.encode(text, add_special_tokens=False).ids

    def __missing__(self, piece: str) -> str:
        """An unseen piece stands for itself until it is encoded."""
        self.unseen.add(piece)
        return piece

    def _whole(self, texts: list[str]) -> list[bytes]:
        found = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [np.array(e.ids, "<u4").tobytes() for e in found]

    def _learn(self, pieces: list[str]) -> dict[str, bytes]:
        """Encode unseen pieces, many in one call, and cut the ids where the mark stands."""
        groups = [pieces[i : i + PIECES_PER_CALL] for i in range(0, len(pieces), PIECES_PER_CALL)]
        joined = ["".join(f" {p} {MARK}" for p in g) for g in groups]
        recent = {}
        for group, found in zip(groups, self.tokenizer.encode_batch_fast(joined, add_special_tokens=False)):
            ids = np.array(found.ids, "<u4")
            ends = np.flatnonzero(ids == self.mark[-1]) + 1
            raw, start = ids.tobytes(), 0
            for piece, end in zip(group, ends.tolist(), strict=True):
                recent[piece] = raw[4 * start : 4 * (end - len(self.mark))]
                start = end
        if len(self) < self.capacity:
            self.update(recent)
        return recent

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """Ids of each text; a null text has none."""
        out: list[bytes] = [b""] * len(texts)
        plain, odd = [], []
        for i, text in enumerate(texts):
            if text:
                whole = self.odd.search(text) or any(s in text for s in self.special)
                (odd if whole else plain).append(i)
        for i, ids in zip(odd, self._whole([texts[i] for i in odd])):
            out[i] = ids
        split = [texts[i].split(" ") if self.keeps_spaces else texts[i].split() for i in plain]
        heads = [b""] * len(plain)
        if self.keeps_spaces:  # the first piece has no space before it
            heads = self._whole([pieces.pop(0) for pieces in split])
        self.unseen = set()
        found = [list(map(self.__getitem__, pieces)) for pieces in split]
        recent = self._learn(list(self.unseen))
        for i, head, ids in zip(plain, heads, found):
            out[i] = head + b"".join([x if type(x) is bytes else recent[x] for x in ids])
        return out


def worker_encoder(definition: str, special_as_text: bool = False) -> PieceEncoder:
    """The tokenizer's encoder in this worker process, kept between its tasks."""
    key = ("tokens", definition, special_as_text)
    return keep(key, lambda: PieceEncoder(definition, special_as_text=special_as_text))


def encoded_rows(batches, definition: str, text: str = "text", special_as_text: bool = False):
    """(slice of a record batch, ids of its texts) a few rows at a time, to bound memory."""
    encoder = worker_encoder(definition, special_as_text)
    for batch in batches:
        for start in range(0, batch.num_rows, ROWS_PER_STEP):
            rows: pa.RecordBatch = batch.slice(start, ROWS_PER_STEP)
            yield rows, encoder.encode(rows.column(text).to_pylist())
