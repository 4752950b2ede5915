"""The best documents for each of a set of query texts, by the terms that they share.

Terms are runs of ASCII letters and digits and of all characters beyond ASCII, with A-Z lower-cased. One
pass over the documents keeps, of each, the number of its terms and the counts of those that queries use.
Statistics over all documents then give the terms their weights. Every task searches its own documents
with a tree (see ``term_tree``), and the tasks' best ones meet in a ranking for each query.
"""

from __future__ import annotations

import math
from collections import Counter
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sessionkit.llm.term_tree import TermTree

TERMS = bytes(c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c > 127 else 32 for c in range(256))
# Queries are searched in groups of about this size, to bound the weights that tasks hold.
GROUP_QUERIES = 250
GROUP_CHARS = 100_000
TREE_DOCUMENTS = 16_384
TREE_ENTRIES = 2_000_000
NO_ID = 2**63 - 1


def terms_of(text: str | None) -> list[bytes]:
    return (text or "").encode().translate(TERMS).split()


def restricted_vectors(docs: DataFrame, numbers: dict[bytes, int]) -> DataFrame:
    """(id, n_terms, terms, counts): each document's length, and the counts of the terms in ``numbers`` (from 1)."""

    def restrict(batches):
        for batch in batches:
            lengths, offsets, terms, counts = [], [0], [], []
            for value in batch.column("text"):
                own = terms_of(value.as_py())
                found = Counter(filter(None, map(numbers.get, own)))
                lengths.append(len(own))
                terms += found.keys()
                counts += found.values()
                offsets.append(len(terms))
            ends = pa.array(offsets, pa.int32())
            lists = [pa.ListArray.from_arrays(ends, pa.array(v, pa.int32())) for v in (terms, counts)]
            columns = [batch.column("id"), pa.array(lengths, pa.int64()), *lists]
            yield pa.RecordBatch.from_arrays(columns, ["id", "n_terms", "terms", "counts"])

    return docs.mapInArrow(restrict, "id long, n_terms long, terms array<int>, counts array<int>")


def loads(batches):
    """Batches cut and put together so that a tree can hold them."""
    held, entries = [], 0
    for batch in batches:
        sizes = np.cumsum(np.diff(batch.column("terms").offsets.to_numpy()))
        start = 0
        while start < batch.num_rows:
            done = sizes[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(sizes, done + TREE_ENTRIES - entries, "right")))
            stop = min(stop, start + TREE_DOCUMENTS - sum(b.num_rows for b in held))
            held.append(batch.slice(start, stop - start))
            entries += int(sizes[stop - 1] - done)
            start = stop
            if entries >= TREE_ENTRIES or sum(b.num_rows for b in held) >= TREE_DOCUMENTS or start < batch.num_rows:
                yield pa.Table.from_batches(held).combine_chunks()
                held, entries = [], 0
    if held:
        yield pa.Table.from_batches(held).combine_chunks()


def search_group(spark: SparkSession, docs: DataFrame, queries: list, folder: str, k: int) -> DataFrame:
    """(query, id, score): for each query the best documents of every task. ``queries`` are (number, text)."""
    wanted = [Counter(terms_of(text)) for _, text in queries]
    numbers = {term: i + 1 for i, term in enumerate(dict.fromkeys(t for own in wanted for t in own))}
    restricted_vectors(docs, numbers).write.parquet(folder)
    vectors = spark.read.parquet(folder).where("n_terms > 0")
    size = vectors.agg(F.count("*").alias("documents"), F.sum("n_terms").alias("terms")).first()
    spread = vectors.select(F.explode("terms").alias("term")).groupBy("term").count().collect()
    frequency = np.zeros(len(numbers) + 1, np.int64)
    for row in spread:
        frequency[row.term] = row["count"]
    order = np.argsort(-frequency[1:], kind="stable") + 1
    place = np.zeros(len(numbers) + 1, np.int64)  # of each term when the most frequent comes first
    place[order] = np.arange(len(numbers))
    weight = [0] + [math.floor(1000 * math.log((2 * size.documents + 2) / (2 * n + 1))) for n in frequency[1:].tolist()]
    weights = np.zeros((len(numbers), len(queries)), np.int64)
    for column, own in enumerate(wanted):
        for term, times in own.items():
            weights[place[numbers[term]], column] = times * weight[numbers[term]]
    names = np.array([number for number, _ in queries], np.int64)

    def search(batches):
        least = np.zeros(len(names), np.int64)
        for table in loads(batches):
            terms, counts = (table.column(c).combine_chunks() for c in ("terms", "counts"))
            terms, counts = (c.chunk(0) if isinstance(c, pa.ChunkedArray) else c for c in (terms, counts))
            offsets = terms.offsets.to_numpy().astype(np.int64)
            lengths = table.column("n_terms").to_pylist()
            factors = np.array([75 + 25 * n * size.documents // size.terms for n in lengths], np.int64)
            ids = table.column("id").to_pylist()
            order = np.array([NO_ID if i is None else i for i in ids], np.int64)
            tree = TermTree(offsets - offsets[0], place[terms.flatten().to_numpy()], counts.flatten().to_numpy().astype(np.int64), factors, len(place) - 1)
            found = [(names[q], ids[d], s) for q, top in enumerate(tree.search(weights, k, least, order)) for s, d in top]
            columns = zip(*found) if found else ([], [], [])
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["query", "id", "score"])

    return vectors.where(F.size("terms") > 0).mapInArrow(search, "query long, id long, score long")


def rank_documents(
    spark: SparkSession, docs: DataFrame, items: DataFrame, folder: str, k: int = 20, id: str = "doc_id", item: str = "item_id", text: str = "text"
) -> DataFrame:
    """(``item``, rank, ``id``, score): the k highest-scoring rows of ``docs`` for each row of ``items``.

    Both tables have a ``text``. Rows that score 0 are left out; equal scores are ranked by ascending
    ``id``, an integer, null last. Repeated documents are ranked each on their own. Repeated items count
    once; an item id with several texts has a ranking for each of them. Null and empty texts match
    nothing. Other columns are ignored. Vectors of the documents are stored below ``folder``, which all
    executors can reach. Items are a query set: groups of them are searched one after the other, each
    over all documents, so the time grows with their number.
    """
    rows = docs.select(F.col(f"`{id}`").cast("long").alias("id"), F.col(f"`{text}`").alias("text"))
    asked = items.select(F.col(f"`{item}`").alias("item"), F.col(f"`{text}`").alias("text")).dropna(subset=["text"]).distinct()
    size = asked.agg(F.count("*").alias("n"), F.coalesce(F.sum(F.length("text")), F.lit(0)).alias("chars")).first()
    groups = 1 + max(size.n // GROUP_QUERIES, size.chars // GROUP_CHARS)
    found, names = [], []
    for group in range(groups):
        queries = asked.where(F.pmod(F.xxhash64("text"), F.lit(groups)) == group).collect()
        numbered = [(len(names) + i, q.text) for i, q in enumerate(queries)]
        names += [q.item for q in queries]
        found.append(search_group(spark, rows, numbered, f"{folder}/{group}", k))
    best = Window.partitionBy("query").orderBy(F.col("score").desc(), F.col("id").asc_nulls_last())
    ranked = reduce(DataFrame.unionByName, found).withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
    kind = items.schema[item].dataType.simpleString()
    known = spark.createDataFrame(list(enumerate(names)), f"query long, item {kind}")
    return ranked.join(known, "query").select(F.col("item").alias(item), "rank", F.col("id").alias(id), "score")
