"""Text quality scores from hashed word n-grams.

A logistic regression is trained with follow-the-regularised-leader (FTRL-proximal) updates on
labelled documents. Its features are word n-grams hashed into a fixed number of buckets, so
the model is one small array whatever the vocabulary, and scoring a document is a sparse dot
product of its n-gram frequencies with that array.

Two views of each word enter the n-grams: the lower-cased word, and its outline (runs of
capitals, small letters and digits shortened to ``A``, ``a`` and ``0``; punctuation kept),
where a word equal to the one before it has the outline ``=``. Outlines let the model see
shouting, litter characters, tables and stuck repetition in words it never met.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from workforce_lake.llm.sampling import sample_of_ids
from workforce_lake.llm.words import in_blocks, mix, split_words, sum_by_document, word_hashes

# Five n-grams per word take many times the memory of the text itself.
BLOCK_BYTES = 2 << 20


@dataclass(frozen=True)
class FtrlSettings:
    """Training parameters; ``max_rows`` bounds the labelled documents that training takes."""

    bits: int = 18
    max_rows: int = 4_000
    passes: int = 2
    alpha: float = 0.5
    beta: float = 1.0
    l1: float = 0.02
    l2: float = 0.05
    scale: float = 20.0


def outlines(vocabulary: pa.Array) -> pa.Array:
    """Each word with its runs of capitals, small letters and digits shortened to one sign."""
    shape = pc.replace_substring_regex(vocabulary, r"\p{Lu}+", "A")
    shape = pc.replace_substring_regex(shape, r"[\p{Ll}\p{Lo}\p{Lm}\p{M}]+", "a")
    return pc.replace_substring_regex(shape, r"\p{N}+", "0")


def hashed_ngrams(texts: pa.Array, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Bucket numbers of all n-grams, and where each document's buckets start.

    Per word position: the word, the word pair, and the outline n-grams of one to three words
    that end there. Before the first word stands an edge mark, so each position has five.
    """
    words = split_words(texts)
    n = len(words.codes)
    if n == 0:
        return np.zeros((0, 5), np.int64), words.starts
    word = word_hashes(pc.utf8_lower(words.vocabulary))[words.codes]
    shape = mix(word_hashes(outlines(words.vocabulary)))[words.codes]
    first = np.zeros(n, bool)
    first[words.starts[:-1][words.counts > 0]] = True
    stuck = np.zeros(n, bool)
    stuck[1:] = word[1:] == word[:-1]
    shape[stuck & ~first] = np.uint64(61)

    def before(values: np.ndarray) -> np.ndarray:
        shifted = np.roll(values, 1)
        shifted[first] = 0
        return shifted

    three = np.uint64(3)
    pair = mix(before(word) * three + word)
    shape_pair = mix(before(shape) * three + shape + np.uint64(1))
    shape_triple = mix(before(shape_pair) * three + shape + np.uint64(2))
    mask = np.uint64((1 << bits) - 1)
    grams = np.stack([word, pair, shape, shape_pair, shape_triple], axis=1) & mask
    return grams.astype(np.int64), words.starts


def document_features(texts: pa.Array, settings: FtrlSettings) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Per document, its distinct buckets and their scaled frequencies."""
    grams, starts = hashed_ngrams(texts, settings.bits)
    for a, b in zip(starts[:-1], starts[1:]):
        buckets, counts = np.unique(grams[a:b], return_counts=True)
        yield buckets, counts * (settings.scale / max(1, (b - a) * grams.shape[1]))


def train_ftrl(examples: list[tuple[np.ndarray, np.ndarray, int]], settings: FtrlSettings) -> np.ndarray:
    """Weights after FTRL-proximal passes over ``(buckets, values, label)`` examples.

    The last weight is the intercept, which is not regularised.
    """
    size = (1 << settings.bits) + 1
    z, n = np.zeros(size), np.zeros(size)
    l1 = settings.l1

    def weights(i: np.ndarray) -> np.ndarray:
        shrunk = np.sign(z[i]) * np.maximum(np.abs(z[i]) - np.where(i == size - 1, 0.0, l1), 0.0)
        return -shrunk / ((settings.beta + np.sqrt(n[i])) / settings.alpha + settings.l2)

    order = np.random.default_rng(0)
    for _ in range(settings.passes):
        for k in order.permutation(len(examples)):
            buckets, values, label = examples[k]
            i, x = np.append(buckets, size - 1), np.append(values, 1.0)
            w = weights(i)
            g = (1.0 / (1.0 + np.exp(-np.clip(w @ x, -35, 35))) - label) * x
            z[i] += g - (np.sqrt(n[i] + g * g) - np.sqrt(n[i])) / settings.alpha * w
            n[i] += g * g
    return weights(np.arange(size)).astype(np.float32)


def score_texts(texts: pa.Array, weights: np.ndarray, settings: FtrlSettings) -> np.ndarray:
    """Probability of good quality per text."""
    parts = []
    for a, b in in_blocks(texts, BLOCK_BYTES):
        grams, starts = hashed_ngrams(texts.slice(a, b - a), settings.bits)
        total = sum_by_document(weights[grams].sum(axis=1, dtype=np.float64), starts)
        per_gram = settings.scale / np.maximum(1, np.diff(starts) * 5)
        parts.append(total * per_gram + weights[-1])
    margin = np.concatenate(parts) if parts else np.zeros(0)
    return 1.0 / (1.0 + np.exp(-np.clip(margin, -35, 35)))


def train_quality_model(docs: DataFrame, labels: DataFrame,
                        settings: FtrlSettings = FtrlSettings()) -> np.ndarray:
    """Train on the ``text`` of ``docs`` with the ``label`` (0 or 1) that ``labels`` gives its
    ``doc_id``.

    Null labels are left out, and an id labelled both ways counts as 0. Training takes the
    documents of at most ``settings.max_rows`` labels, picked by a hash of the id, so it fits
    one task at any corpus size. Without any label every text scores 0.5.
    """
    sample = sample_of_ids(labels.where(F.col("label").isNotNull() & F.col("doc_id").isNotNull())
                           .groupBy("doc_id").agg(F.min("label").alias("label")), settings.max_rows)
    labelled = (docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id")
                .select("text", F.col("label").cast("int")).limit(settings.max_rows))

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        examples = []
        for batch in batches:
            features = document_features(batch.column("text"), settings)
            examples += [(*x, y) for x, y in zip(features, batch.column("label").to_pylist())]
        examples.sort(key=lambda e: (len(e[0]), e[2], e[0].tobytes()))
        yield pa.record_batch({"weights": [train_ftrl(examples, settings).tobytes()]})

    fitted = labelled.repartition(1).mapInArrow(fit, "weights binary").first()
    if fitted is None:
        return np.zeros((1 << settings.bits) + 1, np.float32)
    return np.frombuffer(fitted.weights, np.float32)


def quality_score(docs: DataFrame, weights: np.ndarray, text: str = "text",
                  settings: FtrlSettings = FtrlSettings()) -> Column:
    """A column with the quality score (0 to 1) of ``text``; null and empty texts score as the
    model's intercept says."""
    shared = docs.sparkSession.sparkContext.broadcast(weights)

    def score(texts: pa.Array) -> pa.Array:
        return pa.array(score_texts(texts, shared.value, settings), pa.float64())

    return F.arrow_udf(score, "double").asNondeterministic()(F.col(text))
