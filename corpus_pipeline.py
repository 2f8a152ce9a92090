"""Cleaning a corpus of documents for training: from the raw table to token ids.

Each stage takes the documents that the stage before it left and returns them
with the same columns; the last one returns token ids.  A stage's result is
stored before the next begins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.decontamination import without_contamination
from tillroll.llm.jaccard_join import keep_one_of_each
from tillroll.llm.language_id import identify_language, learn_languages
from tillroll.llm.repeated_text import remove_repeated_passages
from tillroll.llm.resources import BPE_PIECES, vocabulary_file
from tillroll.llm.sentencepiece_codec import encode_documents
from tillroll.session import stored


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents whose language can be told."""
    return identify_language(docs, learn_languages(docs)).where("NOT rejected").select(docs.columns)


def one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of every group of near duplicates."""
    return keep_one_of_each(docs)


def unrepeated_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages of over 50 words that occur in several places; ``n_chars`` follows the text."""
    left = remove_repeated_passages(docs, words=51)
    left = left.withColumn("text", F.when(F.col("n_removed") > 0, F.col("kept").cast("string")).otherwise(F.col("text")))
    return left.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def without_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that hold an item of the table ``benchmark``."""
    return without_contamination(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def token_ids(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode the documents: ``doc_id`` and ``ids``."""
    return encode_documents(docs.select("doc_id", "text"), vocabulary_file(BPE_PIECES)).select("doc_id", "ids")


STAGES = [
    ("language identification", known_language),
    ("near duplicates", one_of_each),
    ("repeated text", unrepeated_text),
    ("benchmark decontamination", without_benchmarks),
    ("token ids", token_ids),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, sf_dir), "stage")
    return STAGES[-1][1](spark, docs, sf_dir)
