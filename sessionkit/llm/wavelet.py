"""Token ids kept in wavelet-matrix shards: one compressed file answers access, count and lookup.

A shard holds the ids of a run of whole documents. Bit plane ``k`` holds bit ``k`` (highest first)
of every id, in the order left by stably moving zeros before ones in the plane above. With the
number of ones before each block of a plane (its ranks), one id is read, counted or located by
touching one block in each plane, without unpacking the shard.

A shard is one row of a Parquet table, written one row to a file, so Spark commits each file once
whichever task attempt succeeds and any store that Spark knows can hold the table.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sessionkit.llm.tokens import encoded_rows

BLOCK_BITS = 512
SHARD_TOKENS = 2_000_000
SHARD_FIELDS = (
    "first_doc long, n_tokens long, docs array<long>, lengths array<long>,"
    " planes array<binary>, ranks array<binary>, zeros array<long>"
)


class WaveletMatrix:
    """Rank and select over a sequence of non-negative integers, by bit planes."""

    def __init__(self, n: int, planes: list[bytes], ranks: list[bytes], zeros: list[int]):
        self.n, self.zeros = n, zeros
        self.planes = [np.frombuffer(p, np.uint8) for p in planes]
        self.ranks = [np.frombuffer(r, "<u4") for r in ranks]

    @staticmethod
    def build(ids: np.ndarray) -> WaveletMatrix:
        """The matrix of ``ids`` with as many planes as its largest id needs."""
        width = max(1, int(ids.max(initial=0)).bit_length())
        planes, ranks, zeros = [], [], []
        for k in range(width - 1, -1, -1):
            ones = (ids >> k) & 1 == 1
            plane = np.packbits(ones)
            padded = np.zeros(-(-len(ids) // BLOCK_BITS) * BLOCK_BITS // 8, np.uint8)
            padded[: len(plane)] = plane
            per_block = np.bitwise_count(padded.reshape(-1, BLOCK_BITS // 8)).sum(axis=1, dtype=np.int64)
            planes.append(plane.tobytes())
            ranks.append((np.cumsum(per_block) - per_block).astype("<u4").tobytes())
            zeros.append(len(ids) - int(per_block.sum()))
            ids = np.concatenate([ids[~ones], ids[ones]])
        return WaveletMatrix(len(ids), planes, ranks, zeros)

    def _ones_before(self, k: int, i: int) -> int:
        block = i // BLOCK_BITS
        if block == len(self.ranks[k]):
            return self.n - self.zeros[k]
        bits = np.unpackbits(self.planes[k][block * BLOCK_BITS // 8 : i // 8 + 1], count=i % BLOCK_BITS)
        return int(self.ranks[k][block]) + int(bits.sum())

    def _bit(self, k: int, i: int) -> int:
        return int(self.planes[k][i // 8]) >> (7 - i % 8) & 1

    def access(self, i: int) -> int:
        """The id at position ``i``."""
        value = 0
        for k in range(len(self.planes)):
            bit, ones = self._bit(k, i), self._ones_before(k, i)
            i = self.zeros[k] + ones if bit else i - ones
            value = value * 2 + bit
        return value

    def _range(self, value: int, start: int, stop: int) -> tuple[int, int]:
        """Where the occurrences of ``value`` from positions start to stop lie below the last plane."""
        if value >> len(self.planes):
            return 0, 0
        for k in range(len(self.planes)):
            a, b = self._ones_before(k, start), self._ones_before(k, stop)
            one = value >> (len(self.planes) - 1 - k) & 1
            start, stop = (self.zeros[k] + a, self.zeros[k] + b) if one else (start - a, stop - b)
        return start, stop

    def count(self, value: int, start: int = 0, stop: int | None = None) -> int:
        """How often ``value`` occurs from position ``start`` up to ``stop``."""
        start, stop = self._range(value, start, self.n if stop is None else stop)
        return stop - start

    def positions(self, value: int) -> list[int]:
        """All positions of ``value``, in order, each found upwards through the planes."""
        start, stop = self._range(value, 0, self.n)
        at = np.arange(start, stop)
        for k in range(len(self.planes) - 1, -1, -1):
            if len(at):
                ones = np.unpackbits(self.planes[k], count=self.n) == 1
                one = value >> (len(self.planes) - 1 - k) & 1
                at = np.flatnonzero(ones == bool(one))[at - (self.zeros[k] if one else 0)]
        return at.tolist()

    def decode(self) -> np.ndarray:
        """All ids, from the last plane to the first."""
        out = np.zeros(self.n, np.uint32)
        for k in range(len(self.planes) - 1, -1, -1):
            ones = np.unpackbits(self.planes[k], count=self.n).view(bool)
            above = np.empty_like(out)
            above[~ones] = out[: self.zeros[k]]
            above[ones] = out[self.zeros[k] :] | np.uint32(1 << (len(self.planes) - 1 - k))
            out = above
        return out


def matrix_of(shard: dict) -> WaveletMatrix:
    """The matrix of one shard row."""
    return WaveletMatrix(shard["n_tokens"], shard["planes"], shard["ranks"], shard["zeros"])


def write_token_shards(
    docs: DataFrame, path: str, definition: str, end_id: int, doc_id: str = "doc_id", text: str = "text"
) -> None:
    """Tokenize ``docs`` and write their ids, each document ended by ``end_id``, as shard files.

    Documents lie in ascending ``doc_id`` order, rows without one first; repeated ids follow each
    other. A null or empty text is ``end_id`` alone; no documents give an empty table. A task
    starts a new shard at ``SHARD_TOKENS`` ids; a document is never split.
    """
    end = np.array([end_id], "<u4").tobytes()
    kinds = [("first_doc", pa.int64()), ("n_tokens", pa.int64())]
    lists = [("docs", pa.int64()), ("lengths", pa.int64()), ("planes", pa.binary()), ("ranks", pa.binary()),
             ("zeros", pa.int64())]
    out = pa.schema(kinds + [(name, pa.list_(kind)) for name, kind in lists])

    def shard(keys: list, parts: list[bytes]) -> pa.RecordBatch:
        ids = np.frombuffer(b"".join(parts), "<u4")
        if ids.max() < 1 << 16:
            ids = ids.astype(np.uint16)
        m = WaveletMatrix.build(ids)
        row = {"first_doc": keys[0], "n_tokens": m.n, "docs": keys, "lengths": [len(p) // 4 for p in parts],
               "planes": [p.tobytes() for p in m.planes], "ranks": [r.tobytes() for r in m.ranks], "zeros": m.zeros}
        return pa.RecordBatch.from_pylist([row], schema=out)

    def build(batches):
        keys, parts, held = [], [], 0
        for rows, encoded in encoded_rows(batches, definition):
            for key, ids in zip(rows.column("doc_id").to_pylist(), encoded):
                keys.append(key)
                parts.append(ids + end)
                held += len(ids) // 4 + 1
                if held >= SHARD_TOKENS:
                    yield shard(keys, parts)
                    keys, parts, held = [], [], 0
        if keys:
            yield shard(keys, parts)

    rows = docs.select(docs[doc_id].cast("long").alias("doc_id"), docs[text].alias("text"))
    ordered = rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    shards = ordered.mapInArrow(build, SHARD_FIELDS)
    shards.write.option("maxRecordsPerFile", 1).option("compression", "zstd").parquet(path)


def read_token_shards(spark: SparkSession, path: str) -> DataFrame:
    """One row per document of the files: doc_id, shard (file name), begin (place there) and its ids."""
    shards = spark.read.schema(SHARD_FIELDS).parquet(path).select("*", F.col("_metadata.file_name").alias("shard"))
    out = pa.schema([("doc_id", pa.int64()), ("shard", pa.string()), ("begin", pa.int64()), ("ids", pa.binary())])

    def read(batches):
        for batch in batches:
            for i in range(batch.num_rows):
                row = batch.slice(i, 1).to_pylist()[0]
                raw = matrix_of(row).decode().astype("<u4", copy=False).tobytes()
                stops = np.cumsum(row["lengths"]).tolist()
                begins = [0, *stops[:-1]]
                columns = (row["docs"], [row["shard"]] * len(stops), begins, [raw[4 * a : 4 * b] for a, b in zip(begins, stops)])
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, out)], schema=out)

    return shards.mapInArrow(read, "doc_id long, shard string, begin long, ids binary")


def shard_starts(spark: SparkSession, path: str) -> DataFrame:
    """(shard, shard_start): ids in all files before each one; a row stands for millions of ids."""
    shards = spark.read.schema(SHARD_FIELDS).parquet(path)
    # Two files of one task can begin with the same repeated id; their names keep the order of writing.
    before = Window.orderBy(F.asc_nulls_first("first_doc"), "shard").rowsBetween(Window.unboundedPreceding, -1)
    return shards.select(F.col("_metadata.file_name").alias("shard"), "first_doc", "n_tokens").select(
        "shard", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)).alias("shard_start")
    )
