"""Packing documents into training sequences of a fixed length with bounded-space best fit.

Each task packs the rows it reads. At its end some sequences are still loosely filled; their pieces are
packed again together with those of other tasks, so that many small tasks need hardly more sequences than
one. All other pieces stay where they are and are never shuffled.

A task keeps a fixed number of sequences open. Open sequences hang on a bit set keyed by their free space,
so the tightest one that still fits a piece is one bit operation away. When too many are open, the
fullest closes first. Pieces of one window are placed longest first, which fills sequences tightly.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sessionkit.llm.tokens import encoded_rows
from sessionkit.session import new_run_dir

# Rows whose pieces are placed together, and sequences a task holds open.
WINDOW_PIECES = 8192
OPEN_SEQUENCES = 16384
TASK_SHIFT = 33
# A sequence is loosely filled if more than this share of it is free.
LOOSE = 1 / 128
# Tasks whose loose pieces are packed again together.
TASKS_TOGETHER = 32

PACKED_FIELDS = "doc_id long, piece int, start long, length long, ids binary, sequence_id long, offset long"
PACKED = pa.schema([
    ("doc_id", pa.int64()), ("piece", pa.int32()), ("start", pa.int64()), ("length", pa.int64()), ("ids", pa.binary()),
    ("sequence_id", pa.int64()), ("offset", pa.int64()),
])


class OpenSequences:
    """Open sequences by free space; at most ``limit`` are open at a time."""

    def __init__(self, size: int, limit: int, first_id: int = 0):
        self.size, self.limit, self.next_id = size, limit, first_id
        self.by_free: list[list[int]] = [[] for _ in range(size + 1)]
        self.free_set = 0  # bit f is set if a sequence with f free places is open
        self.open = 0

    def _take(self, free: int) -> int:
        sequence = self.by_free[free].pop()
        if not self.by_free[free]:
            self.free_set &= ~(1 << free)
        self.open -= 1
        return sequence

    def place(self, length: int) -> tuple[int, int]:
        """(sequence, offset) for a piece of 1 to ``size`` tokens."""
        fits = self.free_set >> length
        if fits:
            free = length + (fits & -fits).bit_length() - 1
            sequence = self._take(free)
        else:
            free, sequence = self.size, self.next_id
            self.next_id += 1
        left = free - length
        if left:
            if self.open >= self.limit:
                fullest = (self.free_set & -self.free_set).bit_length() - 1
                if left <= fullest:  # this one is the fullest: it closes at once
                    return sequence, self.size - free
                self._take(fullest)
            self.by_free[left].append(sequence)
            self.free_set |= 1 << left
            self.open += 1
        return sequence, self.size - free


def cut(n_tokens: int, size: int) -> list[tuple[int, int]]:
    """(start, length) of a document's pieces; only the first of several may be short."""
    head = n_tokens % size or size
    return [(0, head)] + [(s, size) for s in range(head, n_tokens, size)]


def place_pieces(pieces: Iterator[tuple], size: int, first_id: int, leave_loose: bool) -> Iterator[pa.RecordBatch]:
    """Place (document, piece, start, length, ids) rows in sequences numbered from ``first_id``.

    With ``leave_loose``, pieces in sequences that the last window opens and fills loosely get none.
    """
    bins = OpenSequences(size, OPEN_SEQUENCES, first_id)
    while window := list(islice(pieces, WINDOW_PIECES)):
        window.sort(key=lambda piece: -piece[3])
        opened = bins.next_id
        places = [bins.place(piece[3]) for piece in window]
        if leave_loose and len(window) < WINDOW_PIECES:
            filled: Counter[int] = Counter()
            for piece, (sequence, _) in zip(window, places):
                filled[sequence] += piece[3]
            places = [(s, at) if s < opened or size - filled[s] <= LOOSE * size else (None, None) for s, at in places]
        rows = [(*piece, *place) for piece, place in zip(window, places)]
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), PACKED)], schema=PACKED)


def pack_documents(
    docs: DataFrame, definition: str, end_id: int, size: int = 1024, doc_id: str = "doc_id", text: str = "text"
) -> DataFrame:
    """One row per piece: its document, place in the document, token ids, sequence and offset there.

    A document is its text's ids and ``end_id``; a null or empty text is ``end_id`` alone. Only
    documents longer than ``size`` are cut. ``ids`` holds little-endian unsigned 32-bit integers.
    Repeated rows are packed as often as they occur. Other columns are ignored. The pieces are stored
    below ``spark.checkpoint.dir`` before the loose ones are packed again, so texts are encoded once.
    """
    end = np.array([end_id], "<u4").tobytes()

    def pieces(batches):
        for rows, encoded in encoded_rows(batches, definition, "text"):
            for key, ids in zip(rows.column("doc_id").to_pylist(), encoded):
                ids += end
                for k, (start, length) in enumerate(cut(len(ids) // 4, size)):
                    yield key, k, start, length, ids[4 * start : 4 * (start + length)]

    def pack(batches):
        yield from place_pieces(pieces(batches), size, TaskContext.get().partitionId() << TASK_SHIFT, True)

    def pack_again(batches):
        rows = (row for batch in batches for row in zip(*[c.to_pylist() for c in batch.columns]))
        # Numbers below zero are free: the first pass counts from zero.
        yield from place_pieces(rows, size, -(TaskContext.get().partitionId() + 1) << TASK_SHIFT, False)

    spark, folder = docs.sparkSession, new_run_dir(docs.sparkSession, "packed-pieces")
    rows = docs.select(docs[doc_id].cast("long").alias("doc_id"), docs[text].alias("text"))
    tasks = F.floor(F.spark_partition_id() / TASKS_TOGETHER).alias("tasks")
    rows.mapInArrow(pack, PACKED_FIELDS).select("*", tasks).write.parquet(folder)
    stored = spark.read.schema(f"{PACKED_FIELDS}, tasks long").parquet(folder)
    loose = stored.where("sequence_id is null").repartition("tasks").drop("sequence_id", "offset", "tasks")
    # Sorted, so that a task that is repeated after a lost executor places its pieces alike.
    again = loose.sortWithinPartitions(F.desc("length"), "doc_id", "piece", "ids").mapInArrow(pack_again, PACKED_FIELDS)
    packed = stored.where("sequence_id is not null").drop("tasks").unionByName(again)
    return packed.withColumnRenamed("doc_id", doc_id)
