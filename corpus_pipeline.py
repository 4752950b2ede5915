"""From raw documents to packed training sequences, in stages that each keep what they pass on.

Every stage takes (spark, docs, data folder) and returns a DataFrame. Its result is written as Parquet
and read again as the next stage's documents; the last one returns the packed pieces.

The stages that filter return all columns as they were, whatever their names. Repeated rows are judged
alike, texts of any length are judged whole, and an empty table stays empty.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sessionkit.llm import jobs, near_duplicates, packing, repetition, toxicity
from sessionkit.llm.tokens import tokenizer_file
from sessionkit.session import new_run_dir


def whole_rows(docs: DataFrame) -> DataFrame:
    """Each text beside its whole row, so that an operator's new columns can't meet the row's own."""
    return docs.select(F.struct(*[docs[f"`{c}`"] for c in docs.columns]).alias("document"), docs["text"])


def drop_repetitive(spark: SparkSession, docs: DataFrame, data: str) -> DataFrame:
    """Documents of ten words or more that don't repeat themselves; null and empty texts go."""
    return repetition.judge_repetition(whole_rows(docs)).where("kept").select("document.*")


def drop_toxic(spark: SparkSession, docs: DataFrame, data: str) -> DataFrame:
    """Documents that a model trained on the labelled ones doesn't find toxic; null and empty texts stay."""
    model = toxicity.fit(docs, jobs.training_labels(spark, data))
    return toxicity.score_toxicity(whole_rows(docs), model).where(f"score < {jobs.TOXIC_SCORE}").select("document.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data: str) -> DataFrame:
    """One document of each group of near duplicates; rows without an id or a text stay."""
    jobs.use_shared_checkpoints(spark)
    return near_duplicates.keep_one_of_each_class(docs)


def pack(spark: SparkSession, docs: DataFrame, data: str) -> DataFrame:
    """Pieces of documents in training sequences, with their token ids; a null text is its end alone."""
    return packing.pack_documents(docs, tokenizer_file("byte_bpe_50k.json"), jobs.END_ID, jobs.SEQUENCE_TOKENS)


STAGES = [
    ("quality rules", drop_repetitive),
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("packing", pack),
]


def run(spark: SparkSession, data: str) -> DataFrame:
    """All stages over the ``documents`` table of a folder."""
    docs, folder = spark.read.parquet(f"{data}/documents.parquet"), new_run_dir(spark, "corpus")
    for i, (_, stage) in enumerate(STAGES):
        stage(spark, docs, data).write.parquet(f"{folder}/{i}")
        docs = spark.read.parquet(f"{folder}/{i}")
    return docs
