"""Clean a table of documents and pack it for training.

The stages run in order; each works on all documents that the one before kept, and its result
is stored before the next begins. Each takes a session, the documents and the folder with the
sister tables (``labels``, ``benchmark``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from workforce_lake.llm.decontamination import without_benchmark_text
from workforce_lake.llm.languages import UNDETERMINED, language_mixture, learn_languages
from workforce_lake.llm.near_duplicates import without_near_duplicates
from workforce_lake.llm.packing import pack_documents
from workforce_lake.llm.quality import quality_score, train_quality_model
from workforce_lake.llm.queries import table, tokenizer_file
from workforce_lake.llm.stored import stored

MAIN_LANGUAGE_SHARE = 0.5


def good_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the quality classifier accepts; it learns from the folder's labels."""
    labels = table(spark, folder, "labels").select("doc_id", F.col("quality").alias("label"))
    weights = train_quality_model(docs, labels)
    return docs.where(quality_score(docs, weights) >= 0.5)


def known_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents with letters of which at least half is in one language."""
    found = docs.withColumn("_found", language_mixture(docs, learn_languages(docs)))
    kept = found.where((F.col("_found.lang") != UNDETERMINED) & (F.col("_found.share") >= MAIN_LANGUAGE_SHARE))
    return kept.drop("_found")


def one_of_each(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return without_near_duplicates(docs)


def no_benchmark_text(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents with benchmark passages cut out of their text."""
    cleaned = without_benchmark_text(docs, table(spark, folder, "benchmark"))
    if "n_chars" not in docs.columns:
        return cleaned
    return cleaned.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def training_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of every piece of every document, and its place in the training sequences."""
    return pack_documents(docs, tokenizer_file("byte_bpe_50k.json", True, 0), keep_ids=True)


STAGES = [
    ("quality", good_quality),
    ("language", known_language),
    ("near duplicates", one_of_each),
    ("decontamination", no_benchmark_text),
    ("packing", training_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over ``documents`` of ``folder``; returns the packed pieces."""
    docs = table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
