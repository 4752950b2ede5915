"""Classes of near-duplicate texts: banded MinHash candidates, exact checks, connected components.

Rows with the same text are one node from the start, so copies cost no pairs. Nodes that share a band
of their dart signatures meet in a bucket. There each node is first compared with the bucket's hub, the
node with most company in all its buckets: in a large one, an original that copies derive from. Then
the pairs that are still in different components are compared. Every comparison is of whole shingle
sets, and connected components of the links are the classes.
"""

from __future__ import annotations

from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from sessionkit.llm.darts import dart_signatures, mix

SHINGLE_WORDS = 5
BANDS, BAND_ROWS = 25, 5  # at a similarity of 0.8 all but one pair in 20,000 share a band
TEXTS_PER_STEP = 500
SKETCH_BITS = 1024


def shingles(text: str | None) -> np.ndarray:
    """Hashes of all five-word passages; a shorter text is one passage, one without words has none."""
    words = (text or "").encode().split()
    if not words:
        return np.zeros(0, np.uint64)
    words += [b""] * (SHINGLE_WORDS - len(words))
    ids = np.fromiter(map(crc32, words), np.uint64, len(words))
    n = len(ids) - SHINGLE_WORDS + 1
    out = np.zeros(n, np.uint64)
    for i in range(SHINGLE_WORDS):
        out = mix(out + ids[i : n + i] + np.uint64(1))
    return out


def _band_keys(texts: pa.Array) -> pa.Array:
    """For each text the hashes of its signature's bands; none for a text without words."""
    keys = []
    for start in range(0, len(texts), TEXTS_PER_STEP):
        sets = [shingles(t) for t in texts[start : start + TEXTS_PER_STEP].to_pylist()]
        elements, sizes = np.concatenate(sets), [len(s) for s in sets]
        owner = np.repeat(np.arange(len(sets)), sizes)
        signature = dart_signatures(elements, np.ones(len(elements)), owner, len(sets), BANDS * BAND_ROWS)
        bands = signature.reshape(len(sets), BANDS, BAND_ROWS)
        key = np.broadcast_to(np.arange(BANDS, dtype=np.uint64), bands.shape[:2])
        for i in range(BAND_ROWS):
            key = mix(key * np.uint64(31) + bands[:, :, i])
        keys += [k if n else [] for k, n in zip(key.view(np.int64), sizes)]
    return pa.array(keys, pa.list_(pa.int64()))


def _shingle_sets(texts: pa.Array) -> pa.Array:
    """Each text's distinct shingles in order, as 32-bit integers in one binary value, their number and a sketch.

    Each shingle flips one of the sketch's bits, so two sketches differ in no more bits than their sets in
    shingles.
    """
    sets = [np.unique((shingles(t) >> np.uint64(32)).astype(np.uint32)) for t in texts.to_pylist()]
    odd = (np.bincount(s % SKETCH_BITS, minlength=SKETCH_BITS) & 1 for s in sets)
    return pa.StructArray.from_arrays(
        [
            pa.array([s.tobytes() for s in sets], pa.binary()),
            pa.array([len(s) for s in sets], pa.int64()),
            pa.array([np.packbits(bits.astype(bool)).view(np.int64) for bits in odd], pa.list_(pa.int64())),
        ],
        names=["set", "size", "sketch"],
    )


def _similarity(left: pa.Array, right: pa.Array) -> pa.Array:
    found = []
    for a, b in zip(left, right):
        a, b = np.frombuffer(a.as_buffer(), np.uint32), np.frombuffer(b.as_buffer(), np.uint32)
        both = len(np.intersect1d(a, b, assume_unique=True))
        found.append(both / (len(a) + len(b) - both))
    return pa.array(found, pa.float64())


def crowded_buckets(nodes: DataFrame) -> DataFrame:
    """(key, node, hub): the ``nodes`` (node, text) of every bucket that holds two or more, and its hub."""
    keys = arrow_udf(_band_keys, "array<long>")("text")
    bands = nodes.select("node", F.explode(keys).alias("key")).distinct().checkpoint()
    crowds = bands.groupBy("key").agg(F.count("*").alias("size")).where("size > 1")
    shared = bands.join(crowds, "key").checkpoint()
    company = shared.groupBy("node").agg(F.sum("size").alias("company"))
    hubs = shared.join(company, "node").groupBy("key").agg(F.max(F.struct("company", "node")).alias("hub"))
    return shared.join(hubs, "key").select("key", "node", F.col("hub.node").alias("hub")).checkpoint()


def may_be_similar(least: float) -> Column:
    """False only for pairs whose sketches differ in more bits than their sets may differ in shingles."""
    differing = sum(F.bit_count(F.col("sketch")[i].bitwiseXOR(F.col("stray_sketch")[i])) for i in range(SKETCH_BITS // 64))
    return differing <= (F.col("size") + F.col("stray_size")) * ((1 - least) / (1 + least)) + 1e-6


def pairs_apart(buckets: DataFrame, roots: DataFrame, sets: DataFrame, least: float) -> DataFrame:
    """(a, b): pairs of a bucket that may be similar, are in different components and don't include its hub.

    One node of each such pair is outside the bucket's largest component, so only those nodes meet the
    others: a large group of copies that its hub has already connected costs nothing here.
    """
    placed = buckets.where("node != hub").join(roots, "node", "left").select("key", "node", F.coalesce("root", "node").alias("part"))
    parts = placed.groupBy("key", "part").agg(F.count("*").alias("size"))
    largest = parts.groupBy("key").agg(F.max(F.struct("size", "part")).alias("top"), F.count("*").alias("n")).where("n > 1")
    split = placed.join(largest, "key").select("key", "node", "part", F.col("top.part").alias("main"))
    split = split.join(sets.select("node", "size", "sketch"), "node").checkpoint()
    strays = split.where("part != main").select("key", *[F.col(c).alias(f"stray_{c}") for c in ("node", "part", "size", "sketch")])
    strays = strays.withColumnRenamed("stray_node", "stray")
    apart = F.expr("part != stray_part and (part = main or node < stray)")
    met = split.join(strays, "key").where(apart & may_be_similar(least))
    return met.select(F.least("node", "stray").alias("a"), F.greatest("node", "stray").alias("b")).distinct()


def similar_pairs(pairs: DataFrame, sets: DataFrame, least: float) -> DataFrame:
    """(a, b) of ``pairs`` whose shingle ``sets`` (node, set) have a Jaccard similarity of ``least`` or more."""
    left = sets.select(F.col("node").alias("a"), F.col("set").alias("left"))
    right = sets.select(F.col("node").alias("b"), F.col("set").alias("right"))
    both = pairs.join(left, "a").join(right, "b")
    return both.where(arrow_udf(_similarity, "double")("left", "right") >= least).select("a", "b")


def linked_texts(nodes: DataFrame, least: float) -> DataFrame:
    """(node, root) of the ``nodes`` (node, text) that are like others; equal roots are one component.

    Every two nodes that share a bucket are compared, unless comparisons with hubs have connected them
    or their sketches rule a link out.
    """
    buckets = crowded_buckets(nodes)
    texts = nodes.join(buckets.select("node").distinct(), "node", "left_semi").dropDuplicates(["node"])
    measured = arrow_udf(_shingle_sets, "set binary, size long, sketch array<long>").asNondeterministic()("text")
    sets = texts.select("node", measured.alias("_")).select("node", "_.*").checkpoint()
    with_hub = buckets.where("node != hub").select(F.least("node", "hub").alias("a"), F.greatest("node", "hub").alias("b"))
    roots = components(similar_pairs(with_hub.distinct().checkpoint(), sets, least))
    others = similar_pairs(pairs_apart(buckets, roots, sets, least).checkpoint(), sets, least)
    return components(roots.toDF("a", "b").union(others))


def components(links: DataFrame) -> DataFrame:
    """(node, root) for every node of ``links`` (a, b); the root is its component's smallest node.

    Large-star and small-star steps hang nodes ever closer to their smallest neighbour, until every
    component is a star. Each round is checkpointed, and only two numbers reach the driver.
    """
    edges, before = links.where("a != b").distinct(), None
    while True:
        both = edges.union(edges.select("b", "a")).toDF("u", "v")
        least = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
        large = both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        hung = large.join(least, "u").where("v != m").select("v", "m")
        edges = hung.union(least.select("u", "m")).toDF("b", "a").select("a", "b").distinct().checkpoint()
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return edges.select(F.col("b").alias("node"), F.col("a").alias("root"))
        before = state


def near_duplicate_classes(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", least: float = 0.8) -> DataFrame:
    """One row per row of ``docs``: doc_id, class_id and text_hash, which tells a doc_id's texts apart.

    Two texts are linked if the sets of their five-word passages have a Jaccard similarity of
    ``least`` or more; a class is all that links connect, and class_id its smallest doc_id. Equal
    texts share a class, empty ones too; each null text is alone, as is one without a link. Rows
    without an id belong to classes as well; a class of only such rows has a null class_id.
    """
    alone = F.xxhash64(F.lit("no text"), F.monotonically_increasing_id())
    nodes = docs.select(docs[doc_id].alias("doc_id"), F.xxhash64(docs[text]).alias("node"), docs[text].alias("text"))
    linked = linked_texts(nodes.where("text is not null").select("node", "text"), least)
    rows = nodes.select("doc_id", F.when(F.col("text").isNull(), alone).otherwise(F.col("node")).alias("node"))
    classes = rows.join(linked, "node", "left").select(
        "doc_id", "node", F.coalesce("root", "node").alias("class")
    )
    named = classes.groupBy("class").agg(F.min("doc_id").alias("class_id"))
    return classes.join(named, "class").select("doc_id", "class_id", F.col("node").alias("text_hash"))


def keep_one_of_each_class(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", least: float = 0.8) -> DataFrame:
    """``docs`` without near duplicates: of each class the row with the smallest doc_id stays.

    Rows without an id or a text are in no one's way: they stay. Of rows that repeat both, one stays.
    All columns come back as they were, whatever their names.
    """
    classes = near_duplicate_classes(docs, doc_id, text, least)
    extra = classes.where("doc_id != class_id").select(F.col("doc_id").alias("_id"), F.col("text_hash").alias("_text")).distinct()
    row = F.struct(*[docs[f"`{c}`"] for c in docs.columns]).alias("_row")
    keyed = docs.select(row, docs[doc_id].alias("_id"), F.xxhash64(docs[text]).alias("_text"))
    # The same keys serve both steps, so the texts are shuffled once.
    return keyed.join(extra, ["_id", "_text"], "left_anti").dropDuplicates(["_id", "_text"]).select("_row.*")
