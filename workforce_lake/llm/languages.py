"""Language proportions of each document by expectation-maximisation.

A document is a mixture of languages. Its text is cut into short stretches, and a byte-trigram
model of each language gives every stretch a likelihood. Expectation-maximisation then
estimates what share of the stretches each language wrote. Which languages take part is chosen
by penalised likelihood: starting from all, the least used language is dropped as long as the
loss in log-likelihood stays below the penalty for keeping it.

Trigrams are taken over the UTF-8 bytes after lower-casing, with everything in ASCII that is
not a letter read as one space, and hashed into a table of fixed size.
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
from workforce_lake.llm.words import filled, in_blocks, sum_by_document

UNDETERMINED = "und"
BUCKETS = 1 << 16
# A block takes some fifty times its size in memory, more with many languages.
BLOCK_BYTES = 1 << 20
RESULT = "struct<lang: string, share: double, mixture: array<struct<lang: string, share: double>>>"

# ASCII letters keep their lower-case byte, other ASCII becomes a space, UTF-8 bytes stay.
_LETTERS = np.array([b if b >= 128 or 97 <= b <= 122 else b + 32 if 65 <= b <= 90 else 32
                     for b in range(256)], np.uint8)


@dataclass(frozen=True)
class MixtureSettings:
    """``max_rows`` bounds the documents that the trigram tables are learned from;
    ``stretch`` is the length in bytes of the pieces a mixture is made of."""

    max_rows: int = 20_000
    smoothing: float = 0.5
    stretch: int = 48
    iterations: int = 12
    penalty: float = 3.0


@dataclass(frozen=True)
class LanguageModels:
    """Log-probability of each trigram bucket (rows) in each language (columns)."""

    languages: list[str]
    table: np.ndarray


def trigrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """A bucket number per byte of each text, and where each text starts. Bucket 0 is a
    trigram without letters."""
    texts = filled(pc.utf8_lower(texts))
    sizes = pc.binary_length(texts).to_numpy(zero_copy_only=False)
    starts = np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])
    raw = np.frombuffer(b"".join(v.as_buffer() for v in texts) + b"  ", np.uint8)
    b = _LETTERS[raw].astype(np.uint32)
    last = starts[1:][sizes > 0] - 1
    second = b[1:].copy()
    third = b[2:].copy()
    second[last] = 32
    third[last] = 32
    third[last[last > 0] - 1] = 32
    code = (b[:-2] << 16) | (second[:-1] << 8) | third
    bucket = ((code * np.uint32(2654435761)) >> np.uint32(16)) | np.uint32(1)
    bucket[code == 0x202020] = 0
    return bucket, starts


def learn_languages(docs: DataFrame, settings: MixtureSettings = MixtureSettings()) -> LanguageModels:
    """Learn trigram models from ``text`` and ``lang`` of ``docs``.

    Rows with a null in either are left out. At most about ``settings.max_rows`` documents,
    picked by a hash of ``doc_id``, are read; their counts are added up per language across
    tasks.
    """
    known = docs.where(F.col("text").isNotNull() & F.col("lang").isNotNull() & F.col("doc_id").isNotNull())
    ids = sample_of_ids(known.select("doc_id").distinct(), settings.max_rows)
    sample = known.join(F.broadcast(ids), "doc_id").select("text", "lang")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            langs = np.array(batch.column("lang").to_pylist(), object)
            for lang in set(langs):
                of_lang = batch.column("text").filter(pa.array(langs == lang))
                for a, b in in_blocks(of_lang, BLOCK_BYTES):
                    counted = np.bincount(trigrams(of_lang.slice(a, b - a))[0], minlength=BUCKETS)
                    totals[lang] = totals.get(lang, 0) + counted
        for lang, counted in totals.items():
            seen = np.flatnonzero(counted)
            yield pa.record_batch({"lang": [lang] * len(seen), "bucket": seen.astype(np.int32),
                                   "n": counted[seen].astype(np.int64)})

    counts = (sample.mapInArrow(count, "lang string, bucket int, n long")
              .groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toPandas())
    languages = sorted(set(counts.lang))
    table = np.full((BUCKETS, len(languages)), settings.smoothing)
    table[counts.bucket, [languages.index(x) for x in counts.lang]] += counts.n
    table[0] = 0
    table = np.log(np.maximum(table, 1e-9)) - np.log(table.sum(axis=0))
    table[0] = 0.0
    return LanguageModels(languages, table.astype(np.float32))


def _shares(likelihood: np.ndarray, owner: np.ndarray, weights: np.ndarray, allowed: np.ndarray,
            iterations: int) -> tuple[np.ndarray, np.ndarray]:
    """Mixture shares and log-likelihood per document when only ``allowed`` languages write.

    ``likelihood`` has a row for each stretch, scaled so that its best language has 1.
    """
    docs, n = allowed.shape
    shares = allowed / allowed.sum(axis=1, keepdims=True)
    for _ in range(iterations):
        part = likelihood * shares[owner]
        part *= (weights / part.sum(axis=1))[:, None]
        shares = np.stack([np.bincount(owner, part[:, k], docs) for k in range(n)], axis=1)
        shares /= np.maximum(shares.sum(axis=1, keepdims=True), 1e-300)
    fit = np.log((likelihood * shares[owner]).sum(axis=1) + 1e-300)
    return shares, np.bincount(owner, weights * fit, docs)


def mixtures(texts: pa.Array, models: LanguageModels, settings: MixtureSettings) -> np.ndarray:
    """Share of each language (columns) in each text (rows); all zero where no letter is."""
    bucket, starts = trigrams(texts)
    sizes = np.diff(starts)
    result = np.zeros((len(sizes), len(models.languages)))
    pieces = -(-sizes // settings.stretch)
    owner = np.repeat(np.arange(len(sizes)), pieces)
    if not len(owner) or not models.languages:
        return result
    within = np.arange(len(owner)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
    begin = starts[owner] + within * settings.stretch
    logs = np.add.reduceat(models.table[bucket], begin, axis=0).astype(np.float64)
    lettered = np.add.reduceat((bucket != 0).astype(np.int64), begin) > 0
    owner, logs = owner[lettered], logs[lettered]
    if not len(owner):
        return result
    likelihood = np.exp(np.maximum(logs - logs.max(axis=1, keepdims=True), -60))
    live = np.unique(owner)
    owner = np.searchsorted(live, owner)
    weights = np.ones(len(owner))
    allowed = np.ones((len(live), len(models.languages)))
    shares, fit = _shares(likelihood, owner, weights, allowed, settings.iterations)
    final, open_docs = shares.copy(), np.arange(len(live))
    for _ in range(len(models.languages) - 1):
        fewer = allowed[open_docs].copy()
        used = np.where(fewer > 0, final[open_docs], np.inf)
        fewer[np.arange(len(open_docs)), used.argmin(axis=1)] = 0
        mine = np.isin(owner, open_docs)
        local = np.searchsorted(open_docs, owner[mine])
        less, less_fit = _shares(likelihood[mine], local, weights[mine], fewer, settings.iterations)
        better = less_fit + settings.penalty >= fit[open_docs]
        open_docs = open_docs[better]
        if not len(open_docs):
            break
        allowed[open_docs], final[open_docs], fit[open_docs] = fewer[better], less[better], less_fit[better]
    result[live] = final
    return result


def language_mixture(docs: DataFrame, models: LanguageModels, text: str = "text",
                     settings: MixtureSettings = MixtureSettings()) -> Column:
    """A column with the main language of ``text``, its share (0 to 1) and all languages found.

    A null text, or one without a letter, gets ``und`` with share 0 and no languages. Between
    languages with equal shares the first in alphabetical order is the main one.
    """
    shared = docs.sparkSession.sparkContext.broadcast(models)

    def detect(texts: pa.Array) -> pa.Array:
        known = shared.value
        lettered = pc.fill_null(pc.match_substring_regex(texts, r"\p{L}"), False).to_numpy(zero_copy_only=False)
        parts = [mixtures(texts.slice(a, b - a), known, settings) for a, b in in_blocks(texts, BLOCK_BYTES)]
        shares = np.concatenate(parts) if parts else np.zeros((0, len(known.languages)))
        rows = []
        for row, ok in zip(shares, lettered):
            if not ok or not row.any():
                rows.append({"lang": UNDETERMINED, "share": 0.0, "mixture": []})
                continue
            found = [{"lang": known.languages[k], "share": float(min(1.0, row[k]))}
                     for k in np.argsort(-row, kind="stable") if row[k] > 0]
            rows.append({**found[0], "mixture": found})
        kind = pa.struct([("lang", pa.string()), ("share", pa.float64())])
        return pa.array(rows, pa.struct([*kind, ("mixture", pa.list_(kind))]))

    return F.arrow_udf(detect, RESULT).asNondeterministic()(F.col(text))
