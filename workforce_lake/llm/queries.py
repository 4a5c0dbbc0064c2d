"""The text operators applied to the tables of a folder.

Every function takes a session and a folder that holds ``documents.parquet`` and its sister
tables, and returns one row per document (or piece) with ids, figures and digests.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from workforce_lake.llm.centroids import centroid_text, cluster_vectors
from workforce_lake.llm.class_model import score_documents, train_class_model
from workforce_lake.llm.decontamination import benchmark_hits
from workforce_lake.llm.fingerprints import neighbour_likeness
from workforce_lake.llm.languages import language_mixture, learn_languages
from workforce_lake.llm.licenses import licence_detections
from workforce_lake.llm.near_duplicates import near_duplicate_groups
from workforce_lake.llm.packing import pack_documents
from workforce_lake.llm.quality import quality_score, train_quality_model
from workforce_lake.llm.token_files import read_token_files, write_token_files
from workforce_lake.llm.tokens import TokenizerFile
from workforce_lake.llm.toxicity import toxicity_score, train_toxicity_model
from workforce_lake.sources.storage import shared_work_dir


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def id_remainder(parts: int) -> Column:
    """crc32 of the id as text, modulo ``parts``: a fixed split into folds. A null id falls
    into fold 0."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % parts, F.lit(0))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Main language and language mixture of every document; learned from the labelled
    documents outside fold 2 of 4."""
    docs = table(spark, folder, "documents")
    models = learn_languages(docs.where(id_remainder(4) != 2))
    return (docs.select("doc_id", "text").withColumn("found", language_mixture(docs, models))
            .select("doc_id", (id_remainder(4) == 2).alias("held_out"), F.col("found.lang").alias("lang_pred"),
                    F.col("found.share").alias("score"), F.col("found.mixture").alias("mixture")))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document; learned from labels outside fold 1 of 3."""
    docs = table(spark, folder, "documents")
    labels = table(spark, folder, "labels").select("doc_id", F.col("quality").alias("label"))
    weights = train_quality_model(docs, labels.where(id_remainder(3) != 1))
    return (docs.select("doc_id", "text").withColumn("score", quality_score(docs, weights))
            .select("doc_id", (id_remainder(3) == 1).alias("held_out"), "score",
                    (F.col("score") >= 0.5).cast("int").alias("predicted")))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score of every document; learned from confirmed examples and unlabelled texts
    outside fold 1 of 3."""
    docs = table(spark, folder, "documents")
    labels = table(spark, folder, "labels").select("doc_id", F.col("toxic").alias("label"))
    weights = train_toxicity_model(docs.where(id_remainder(3) != 1), labels.where(id_remainder(3) != 1))
    return (docs.select("doc_id", "text").withColumn("score", toxicity_score(docs, weights))
            .select("doc_id", (id_remainder(3) == 1).alias("held_out"), "score",
                    (F.col("score") >= 0.7).cast("int").alias("predicted")))


def document_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Group of near copies that each document belongs to, and whether it is the one kept."""
    groups = near_duplicate_groups(table(spark, folder, "documents"))
    return groups.select("doc_id", "n_shingles", "component_id",
                         F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept"))


def document_benchmark_hits(spark: SparkSession, folder: str) -> DataFrame:
    """Words of each document that stand in a benchmark passage, and the passages' items."""
    hits = benchmark_hits(table(spark, folder, "documents").select("doc_id", "text"), table(spark, folder, "benchmark"))
    n_hit = F.aggregate("leak.spans", F.lit(0).cast("long"), lambda n, s: n + s["last"] - s["first"] + 1)
    return hits.select("doc_id", F.col("leak.n_words").alias("n_words"), n_hit.alias("n_hit"),
                       F.size("leak.items").cast("long").alias("n_items"),
                       F.sha2(F.array_join("leak.items", ","), 256).alias("items_sha256"),
                       (n_hit > 0).alias("contaminated"))


def tokenizer_file(name: str, keeps_spaces: bool, end_id: int, block_bytes: int = TokenizerFile.block_bytes) -> TokenizerFile:
    """A tokeniser of the folder that the environment variable TOKENIZER_DIR names."""
    return TokenizerFile(os.path.join(os.environ["TOKENIZER_DIR"], name), keeps_spaces, end_id, block_bytes)


def document_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Tokenise all documents into seekable files in id order, and read them back: where each
    document starts, its number of ids and their crc32."""
    where = shared_work_dir(spark, "token-ids")
    files = write_token_files(table(spark, folder, "documents"), tokenizer_file("word_bpe_49k.json", False, 1, 16 << 20), where)
    return (read_token_files(files, where)
            .select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")))


def document_packing(spark: SparkSession, folder: str) -> DataFrame:
    """Place of every piece of every document in sequences of 1,024 tokens, and the crc32 of the
    ids that stand there."""
    packed = pack_documents(table(spark, folder, "documents"), tokenizer_file("byte_bpe_50k.json", True, 0, 8 << 20), keep_ids=True)
    return packed.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def document_class_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log10 probability of every document under a class-based language model, which learns
    from the documents outside fold 1 of 5."""
    docs = table(spark, folder, "documents")
    model, rare = train_class_model(docs.where(id_remainder(5) != 1))
    return (score_documents(docs, model, rare)
            .select("doc_id", (id_remainder(5) == 1).alias("held_out"), "n_tokens", "n_known",
                    F.lit(model.tokens).cast("long").alias("train_tokens"), "base_score", "score"))


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint of every document, compared with an edited copy and with its neighbour."""
    return neighbour_likeness(table(spark, folder, "documents"))


def document_licences(spark: SparkSession, folder: str) -> DataFrame:
    """Licence statements in every document: the plain phrases, and all labels that the
    signature rules give."""
    found = licence_detections(table(spark, folder, "documents").select("doc_id", "text"))
    places = F.col("licences.places")
    base = F.filter(places, lambda p: p["always"])

    def labels(of: Column) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(F.transform(of, lambda p: p["label"]))), ",")

    starts = F.transform(base, lambda p: p["first"])
    return found.select("doc_id", F.col("licences.n_words").alias("n_words"), F.size(base).cast("long").alias("n_base"),
                        F.array_min(starts).alias("first_word"), F.array_max(starts).alias("last_word"),
                        labels(base).alias("base_labels"), labels(places).alias("labels"),
                        F.coalesce(F.array_max(F.transform(places, lambda p: p["confidence"])), F.lit(0.0)).alias("score"))


def embedding_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster of every embedding, with the distances and a digest of the centroid."""
    found = cluster_vectors(table(spark, folder, "embeddings"))
    return found.select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", F.sha2(centroid_text(), 256).alias("centroid_sha256"))
