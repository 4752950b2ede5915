"""Ready-to-run jobs over a folder of Parquet tables; each returns its operator's result as digests."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sessionkit.llm import fill_middle, frames, language_model, lexical_search, neighbours, packing, pieces, repetition, toxicity, url_rules, wavelet
from sessionkit.llm.near_duplicates import near_duplicate_classes
from sessionkit.llm.tokens import tokenizer_file
from sessionkit.session import new_run_dir, shared_dir

END_ID = 2
SEQUENCE_TOKENS = 1024
TOXIC_SCORE = 0.3

# Host, path and action; the longest that fits a URL wins.
URL_RULES = [
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
]


def use_shared_checkpoints(spark: SparkSession) -> None:
    """Let checkpoints go to the folder that ``spark.checkpoint.dir`` names."""
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(shared_dir(spark))


def text_repetition(spark: SparkSession, data: str) -> DataFrame:
    """Repetition statistics and verdict of every document."""
    docs = spark.read.parquet(f"{data}/documents.parquet").select("doc_id", "text")
    return repetition.judge_repetition(docs).drop("text")


def url_verdicts(spark: SparkSession, data: str) -> DataFrame:
    """Host, path, deciding rule and verdict of every page's URL."""
    pages = spark.read.parquet(f"{data}/pages.parquet").select("page_id", "url")
    rules = spark.createDataFrame(URL_RULES, "host string, path string, action string")
    return url_rules.judge_urls(pages, rules).drop("url")


def token_files(spark: SparkSession, data: str) -> DataFrame:
    """Place, length and checksum of every document's ids, read back from token shard files."""
    docs = spark.read.parquet(f"{data}/documents.parquet").select("doc_id", "text")
    path = new_run_dir(spark, "token-shards")
    wavelet.write_token_shards(docs, path, tokenizer_file("word_bpe_49k.json"), END_ID)
    digests = wavelet.read_token_shards(spark, path).select(
        "doc_id", "shard", "begin", (F.length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32")
    )
    start = (F.col("begin") + F.col("shard_start")).alias("start")
    return digests.join(wavelet.shard_starts(spark, path), "shard").select("doc_id", start, "n_tokens", "ids_crc32")


def packed_sequences(spark: SparkSession, data: str) -> DataFrame:
    """Where every piece of every document lies in training sequences of 1,024 tokens."""
    docs = spark.read.parquet(f"{data}/documents.parquet").select("doc_id", "text")
    packed = packing.pack_documents(docs, tokenizer_file("byte_bpe_50k.json"), END_ID, SEQUENCE_TOKENS)
    return packed.withColumn("ids_crc32", F.crc32("ids")).drop("ids")


def near_duplicates(spark: SparkSession, data: str) -> DataFrame:
    """Near-duplicate class of every document."""
    docs = spark.read.parquet(f"{data}/documents.parquet").select("doc_id", "text")
    use_shared_checkpoints(spark)
    return near_duplicate_classes(docs).select("doc_id", "class_id")


def training_labels(spark: SparkSession, data: str) -> DataFrame:
    """Labels that a model may learn from: those of the held-out quarter of ids are left out."""
    return spark.read.parquet(f"{data}/labels.parquet").where(~held_out("doc_id"))


def held_out(doc_id: str) -> Column:
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 4 == 2, F.lit(False))


def toxic_scores(spark: SparkSession, data: str) -> DataFrame:
    """Toxicity score of every document, with offending spans, by a model trained on labelled ones."""
    docs = spark.read.parquet(f"{data}/documents.parquet").select("doc_id", "text")
    model = toxicity.fit(docs, training_labels(spark, data))
    scored = toxicity.score_toxicity(docs, model)
    predicted = (F.col("score") >= TOXIC_SCORE).cast("int")
    return scored.select("doc_id", held_out("doc_id").alias("held_out"), "score", predicted.alias("predicted"), "offending")


def nearest_vectors(spark: SparkSession, data: str) -> DataFrame:
    """The 20 nearest vectors by inner product of every twentieth embedding."""
    vectors = spark.read.parquet(f"{data}/embeddings.parquet").select("vec_id", F.col("embedding").alias("vector"))
    return neighbours.nearest(vectors, vectors.where("vec_id % 20 = 0"), 20)


def piece_ids(spark: SparkSession, data: str) -> DataFrame:
    """Piece ids of every document, and whether they decode to its text."""
    docs = spark.read.parquet(f"{data}/documents.parquet").select("doc_id", "text")
    table = pieces.PieceTable.load("piece_bpe_32k.model")
    decoded = pieces.decode_pieces(pieces.encode_pieces(docs, table), table, text="decoded")
    same = F.col("decoded") == F.coalesce("text", F.lit(""))
    return decoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), "ids", same.alias("decodes"))


def text_likelihood(spark: SparkSession, data: str) -> DataFrame:
    """Log10 probability of every document, under word counts and under a neural model, learnt from nine in ten."""
    docs = spark.read.parquet(f"{data}/documents.parquet").select("doc_id", "text")
    apart = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 10 == 0, F.lit(False))
    scored = language_model.score_texts(spark, docs, ~apart, new_run_dir(spark, "language-model"))
    return scored.select("doc_id", apart.alias("held_out"), *scored.columns[1:])


def fill_middle_examples(spark: SparkSession, data: str) -> DataFrame:
    """Form, cuts and checksums of every document's fill-in-the-middle example, made from its stored frames."""
    docs = spark.read.parquet(f"{data}/documents.parquet").select("doc_id", "text", fill_middle.holds_mark().alias("holds_mark"))
    folder = new_run_dir(spark, "framed-texts")
    frames.compress_text(docs).write.option("compression", "none").parquet(folder)  # frames are compressed already
    examples = fill_middle.example_digests(fill_middle.fill_middle(spark.read.parquet(folder)))
    n = F.col("n_chars").alias("n")
    return examples.select("doc_id", n, "form", "prefix_chars", "middle_chars", "output_sha256", "restored_sha256")


def ranked_documents(spark: SparkSession, data: str) -> DataFrame:
    """The 20 documents that share the most telling terms with each benchmark item."""
    docs = spark.read.parquet(f"{data}/documents.parquet").select("doc_id", "text")
    items = spark.read.parquet(f"{data}/benchmark.parquet").select("item_id", "text")
    return lexical_search.rank_documents(spark, docs, items, new_run_dir(spark, "ranked-search"))
