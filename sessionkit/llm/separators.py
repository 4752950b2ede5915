"""Documents and their token counts in flat token files that have no index.

Files are cut into blocks of equal size whatever they hold. Each task searches its blocks for the
end-of-document id with vector operations. A prefix scan over the blocks of a file then carries the
tokens of unfinished documents on to the block that ends them.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sessionkit.session import new_run_dir

BLOCK_BYTES = 16 << 20


def open_store(uri: str) -> tuple[FileSystem, str]:
    """File system and path of a location as Spark names it (``file:/x`` has one slash there)."""
    return FileSystem.from_uri(re.sub(r"^file:/+|^/+", "file:///", uri))


def count_tokens(
    spark: SparkSession, path: str, end_id: int, kind: str = "<u2", block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """(file, document, start, n_tokens, ended): every document of the flat files below ``path``.

    ``kind`` is the numpy type of an id in the files. ``document`` counts from 0 in each file,
    ``start`` is in ids and ``n_tokens`` includes the end id. Ids after a file's last end id are an
    unfinished document (``ended`` is false). Empty files have no document. Files are read once: where
    documents end is stored below ``spark.checkpoint.dir``, a few bytes for each.
    """
    width = np.dtype(kind).itemsize
    per_block = block_bytes // width
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path).select("path", "length")
    n_ids = F.floor(F.col("length") / width)
    blocks = files.where(n_ids > 0).select(
        F.col("path").alias("file"),
        n_ids.alias("ids"),
        F.explode(F.sequence(F.lit(0).cast("long"), F.floor((n_ids - 1) / per_block))).alias("block"),
    )
    found = pa.schema([("file", pa.string()), ("ids", pa.int64()), ("block", pa.int64()), ("ends", pa.list_(pa.int64()))])

    def search(batches):
        for batch in batches:
            for row in batch.to_pylist():
                store, name = open_store(row["file"])
                first = row["block"] * per_block
                with store.open_input_file(name) as f:
                    raw = f.read_at(width * min(per_block, row["ids"] - first), width * first)
                row["ends"] = np.flatnonzero(np.frombuffer(raw, kind) == end_id) + first
                yield pa.RecordBatch.from_pylist([row], schema=found)

    fields, folder = "file string, ids long, block long, ends array<long>", new_run_dir(spark, "document-ends")
    blocks.repartition("file", "block").mapInArrow(search, fields).write.parquet(folder)
    searched = spark.read.schema(fields).parquet(folder)
    before = Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    after = Window.partitionBy("file").orderBy("block")
    # The scan of a file is one task's work, so its rows are small: the ends themselves stay out of it.
    last_end = F.element_at(F.when(F.size("ends") > 0, F.col("ends")), -1)
    small = searched.select("file", "block", F.size("ends").alias("n_ends"), last_end.alias("last_end"))
    # Where the document that is open at a block's start began, and how many ended before.
    carried = small.select(
        "file",
        "block",
        F.coalesce(F.max("last_end").over(before) + 1, F.lit(0)).alias("open"),
        F.coalesce(F.sum("n_ends").over(before), F.lit(0)).alias("ended_before"),
        F.lead("block").over(after).isNull().alias("last"),
    )
    stitched = searched.join(carried, ["file", "block"])
    # The last block also closes what no end id does, one past the file's end.
    begun = F.coalesce(last_end + 1, "open")
    rest = F.when(F.col("last") & (begun < F.col("ids")), F.array(F.col("ids"))).otherwise(F.array().cast("array<long>"))
    all_ends = stitched.withColumn("stops", F.concat("ends", rest))
    starts = F.concat(F.array("open"), F.transform("stops", lambda e: e + 1))
    documents = all_ends.select("file", "ids", "ended_before", F.posexplode(F.arrays_zip(starts.alias("start"), F.col("stops").alias("stop"))))
    ended = F.col("col.stop") < F.col("ids")
    return documents.where("col.stop is not null").select(
        "file",
        (F.col("ended_before") + F.col("pos")).alias("document"),
        F.col("col.start").alias("start"),
        (F.col("col.stop") - F.col("col.start") + ended.cast("long")).alias("n_tokens"),
        ended.alias("ended"),
    )
