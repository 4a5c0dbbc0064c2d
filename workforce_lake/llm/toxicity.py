"""Toxicity scores learned from confirmed toxic examples and unlabelled text.

Confirmed examples are few, and what is not marked toxic is not known to be clean. A logistic
model is therefore trained by non-negative positive-unlabelled learning: the loss of the unseen
clean texts is that of the unlabelled texts less the share of it that the toxic ones among them
cause, and it is never let fall below zero, which is where such models start to overfit.

A text is the set of its words and word beginnings, hashed into a fixed number of buckets. One
insult in a long text weighs as much as in a short one, and inflected or compound forms of an
insult share its beginning.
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
from workforce_lake.llm.words import in_blocks, mix, split_plain_words, sum_by_document, word_hashes

BLOCK_BYTES = 2 << 20


@dataclass(frozen=True)
class PuSettings:
    """Training parameters.

    ``max_positive`` and ``max_unlabelled`` bound the texts that training takes. A bucket is used
    if at least ``min_texts`` confirmed examples have it and if, by its frequency in both sets, at
    least ``min_purity`` of the texts with it are toxic.
    """

    bits: int = 20
    beginnings: tuple[int, ...] = (4, 5, 6)
    max_positive: int = 3_000
    max_unlabelled: int = 6_000
    min_texts: int = 3
    min_purity: float = 0.5
    steps: int = 1_500
    rate: float = 0.1
    l1: float = 0.00003


def text_features(texts: pa.Array, settings: PuSettings, wanted: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """The distinct buckets of each text, and where each text starts. With ``wanted`` (a flag per
    bucket) only those buckets."""
    words = split_plain_words(texts)
    parts = [words.vocabulary] + [pc.utf8_slice_codeunits(words.vocabulary, 0, k) for k in settings.beginnings]
    size = 1 << settings.bits
    per_word = np.stack([mix(word_hashes(p) + np.uint64(k)) % np.uint64(size) for k, p in enumerate(parts)], axis=1)
    buckets = per_word.astype(np.int64)[words.codes]
    owner = np.repeat(np.arange(len(words.counts)), words.counts)
    keys = owner[:, None] * size + buckets
    keys = np.unique(keys[wanted[buckets]] if wanted is not None else keys)
    return keys % size, np.searchsorted(keys, np.arange(len(words.counts) + 1) * size)


def train_non_negative(positive: tuple[np.ndarray, np.ndarray], unlabelled: tuple[np.ndarray, np.ndarray],
                       prior: float, settings: PuSettings) -> np.ndarray:
    """Weights (the last one is the intercept) from the buckets and starts of both sets.

    Minimises ``prior * loss(positive as toxic) + max(0, loss(unlabelled as clean) - prior *
    loss(positive as clean))`` with the logistic loss. While the second term is negative, a step
    only raises it again.
    """
    size = 1 << settings.bits
    seen_p, seen_u = (np.bincount(buckets, minlength=size) for buckets, _ in (positive, unlabelled))
    expected_u = prior * seen_p * (len(unlabelled[1]) - 1) / (len(positive[1]) - 1)
    used = np.flatnonzero((seen_p >= settings.min_texts) & (expected_u >= settings.min_purity * seen_u))
    place = np.full(size, -1)
    place[used] = np.arange(len(used))

    def kept(buckets: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        at = place[buckets]
        new = np.concatenate([[0], np.cumsum(at >= 0)])[starts]
        return at[at >= 0], new, np.repeat(np.arange(len(new) - 1), np.diff(new))

    sets = kept(*positive), kept(*unlabelled)
    w, b = np.zeros(len(used)), float(np.log(prior / (1 - prior)))
    mean, square = np.zeros(len(used) + 1), np.zeros(len(used) + 1)
    for step in range(1, settings.steps + 1):
        margins = [sum_by_document(w[at], starts) + b for at, starts, _ in sets]
        toxic_p, toxic_u = (1 / (1 + np.exp(-np.clip(m, -35, 35))) for m in margins)
        clean_loss = np.logaddexp(0, margins[1]).mean() - prior * np.logaddexp(0, margins[0]).mean()
        as_clean = [-prior * toxic_p / len(toxic_p), toxic_u / len(toxic_u)]
        if clean_loss >= 0:
            slopes = [prior * (toxic_p - 1) / len(toxic_p) + as_clean[0], as_clean[1]]
        else:
            slopes = [-as_clean[0], -as_clean[1]]
        gradient = np.zeros(len(used) + 1)
        for (at, _, owner), slope in zip(sets, slopes):
            gradient[:-1] += np.bincount(at, slope[owner], minlength=len(used))
            gradient[-1] += slope.sum()
        mean = 0.9 * mean + 0.1 * gradient
        square = 0.999 * square + 0.001 * gradient * gradient
        pace = settings.rate / (np.sqrt(square / (1 - 0.999 ** step)) + 1e-6)
        moved = np.append(w, b) - pace * mean / (1 - 0.9 ** step)
        w, b = np.sign(moved[:-1]) * np.maximum(np.abs(moved[:-1]) - pace[:-1] * settings.l1, 0), moved[-1]
    weights = np.zeros(size + 1, np.float32)
    weights[used], weights[-1] = w, b
    return weights


def _joined(parts: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    """Buckets and starts of several blocks of texts as those of one."""
    sizes = np.concatenate([np.diff(starts) for _, starts in parts])
    return np.concatenate([buckets for buckets, _ in parts]), np.concatenate([[0], np.cumsum(sizes)])


def train_toxicity_model(docs: DataFrame, labels: DataFrame, prior: float | None = None,
                         settings: PuSettings = PuSettings()) -> np.ndarray:
    """Train on the ``text`` of ``docs``; a ``label`` of 1 in ``labels`` confirms its ``doc_id`` as
    toxic, and all other documents count as unlabelled.

    ``prior`` is the share of toxic texts among all; by default the share of ones among the labels
    that are not null. An id labelled both ways is not confirmed. Training takes at most
    ``settings.max_positive`` confirmed and ``settings.max_unlabelled`` other documents, picked by a
    hash of the id, so it fits one task at any corpus size. Without confirmed or without unlabelled
    documents every text scores 0.
    """
    none = np.zeros((1 << settings.bits) + 1, np.float32)
    none[-1] = -np.inf
    known = (labels.where(F.col("label").isNotNull() & F.col("doc_id").isNotNull())
             .groupBy("doc_id").agg(F.min("label").alias("label")))
    if prior is None:
        prior = known.agg(F.avg(F.col("label").cast("double"))).first()[0]
    if not prior:
        return none
    prior = min(max(prior, 0.001), 0.9)
    confirmed = sample_of_ids(known.where("label = 1").select("doc_id"), settings.max_positive)
    others = sample_of_ids(docs.select("doc_id").where("doc_id is not null"), settings.max_unlabelled)
    sample = confirmed.withColumn("toxic", F.lit(True)).unionByName(others.distinct().withColumn("toxic", F.lit(False)))
    rows = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id").select("text", "toxic")

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = {True: [], False: []}
        for batch in batches:
            for toxic, parts in found.items():
                texts = batch.column("text").filter(pc.equal(batch.column("toxic"), toxic))
                parts += [text_features(texts.slice(a, b - a), settings) for a, b in in_blocks(texts, BLOCK_BYTES)]
        if all(found.values()):
            weights = train_non_negative(_joined(found[True]), _joined(found[False]), prior, settings)
            yield pa.record_batch({"weights": [weights.tobytes()]})

    fitted = rows.repartition(1).mapInArrow(fit, "weights binary").first()
    return none if fitted is None else np.frombuffer(fitted.weights, np.float32)


def toxicity_score(docs: DataFrame, weights: np.ndarray, text: str = "text",
                   settings: PuSettings = PuSettings()) -> Column:
    """A column with the toxicity (0 to 1) of ``text``; null and empty texts score as the model's
    intercept says. Repeated words count once, however long the text."""
    shared = docs.sparkSession.sparkContext.broadcast(weights)

    def score(texts: pa.Array) -> pa.Array:
        w = shared.value
        scores = []
        for a, b in in_blocks(texts, BLOCK_BYTES):
            buckets, starts = text_features(texts.slice(a, b - a), settings, w[:-1] != 0)
            margin = sum_by_document(w[buckets], starts) + w[-1]
            scores.append(np.exp(-np.logaddexp(0, -margin)))
        return pa.array(np.concatenate(scores) if scores else np.zeros(0), pa.float64())

    return F.arrow_udf(score, "double").asNondeterministic()(F.col(text))
