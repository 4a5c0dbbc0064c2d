"""Bottom-k fingerprints of documents.

A fingerprint keeps the ``k`` smallest hashes of a text's five-word shingles. Fingerprints of
parts merge into that of the whole, and two of them estimate how alike their texts are, how
much of one the other contains, and how many distinct shingles there are.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from workforce_lake.llm.shingles import shingle_hashes
from workforce_lake.llm.words import in_blocks

KEPT = 128
HASH_BYTES = 6
SPACE = float(1 << (8 * HASH_BYTES))


def bottom_k(texts: pa.Array, k: int = KEPT) -> list[np.ndarray]:
    """The ``k`` smallest distinct 48-bit shingle hashes of each text, ascending; a text without
    words has none."""
    hashes, starts = shingle_hashes(texts)
    hashes = hashes >> np.uint64(64 - 8 * HASH_BYTES)
    return [np.unique(hashes[a:b])[:k] for a, b in zip(starts[:-1], starts[1:])]


def merged(a: np.ndarray, b: np.ndarray, k: int = KEPT) -> np.ndarray:
    """Fingerprint of two texts' shingles together."""
    return np.union1d(a, b)[:k]


def distinct_shingles(a: np.ndarray, k: int = KEPT) -> float:
    """Number of distinct shingles: exact below ``k``, estimated from the largest hash above."""
    return float(len(a)) if len(a) < k else (k - 1) * SPACE / float(a[-1])


def resemblance(a: np.ndarray, b: np.ndarray, k: int = KEPT) -> float:
    """Estimated share of common shingles among all of both texts; 1 if neither has any."""
    both = merged(a, b, k)
    if not len(both):
        return 1.0
    return len(np.intersect1d(np.intersect1d(a, b, True), both, True)) / len(both)


def containment(a: np.ndarray, b: np.ndarray, k: int = KEPT) -> float:
    """Estimated share of the first text's shingles that the second has too."""
    alike, own = resemblance(a, b, k), distinct_shingles(a, k)
    if not own:
        return 1.0
    return min(1.0, alike * distinct_shingles(merged(a, b, k), k) / own)


def as_text(a: np.ndarray) -> str:
    """A fingerprint as base64 of its hashes, six bytes each."""
    return base64.b64encode(a.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :HASH_BYTES].tobytes()).decode()


def from_text(text: str) -> np.ndarray:
    """The fingerprint that ``as_text`` wrote."""
    packed = np.frombuffer(base64.b64decode(text), np.uint8).reshape(-1, HASH_BYTES)
    wide = np.zeros((len(packed), 8), np.uint8)
    wide[:, :HASH_BYTES] = packed
    return wide.view("<u8").ravel()


def fingerprint(texts: pa.Array) -> pa.Array:
    """Fingerprints of a column of texts, for use in an Arrow UDF."""
    return pa.array([as_text(x) for a, b in in_blocks(texts) for x in bottom_k(texts.slice(a, b - a))], pa.string())


def with_next_document(docs: DataFrame) -> DataFrame:
    """Deal ``docs`` (``doc_id``, ``text``) into ranges of falling ids, one to a task, each
    followed by the first document of the next range (``borrowed``).

    Each text is shuffled once. The last range borrows the first document of all. Null ids come
    last; rows with equal ids follow a hash of their text.
    """
    spark = docs.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    key = F.coalesce(F.col("doc_id").cast("long"), F.lit(-(2**63)))
    keyed = docs.select("doc_id", "text", key.alias("key"))
    cuts = sorted(set(keyed.approxQuantile("key", [i / parts for i in range(1, parts)], 0.2 / parts)), reverse=True)
    limits = np.array(cuts, np.float64)

    def range_of(keys: pa.Array) -> pa.Array:
        return pa.array(np.searchsorted(-limits, -keys.to_numpy().astype(np.float64), side="right").astype(np.int32))

    ranged = keyed.withColumn("range", F.arrow_udf(range_of, "int")("key")).withColumn("tie", F.xxhash64("text"))
    firsts = (ranged.groupBy("range").agg(F.min(F.struct(-F.col("key").cast("decimal(20,0)"), "tie")).alias("first"))
              .select("range", (-F.col("first.col1")).cast("long").alias("key"), F.col("first.tie").alias("tie")).collect())
    firsts.sort(key=lambda r: r.range)
    lent = {(r.key, r.tie): firsts[k - 1].range for k, r in enumerate(firsts)}
    lenders = spark.createDataFrame([(k, t, to) for (k, t), to in lent.items()] or [(0, 0, -1)], "key long, tie long, range int")
    # At most one row for each range: a list that the number of tasks bounds.
    borrowed = (keyed.withColumn("tie", F.xxhash64("text")).join(F.broadcast(lenders), ["key", "tie"])
                .dropDuplicates(["key", "tie"]).select("doc_id", "text", "key", "range", "tie", F.lit(True).alias("borrowed")))
    own = ranged.select("doc_id", "text", "key", "range", "tie", F.lit(False).alias("borrowed"))
    return (own.union(borrowed).repartitionById(parts, F.col("range"))
            .sortWithinPartitions("range", "borrowed", F.desc("key"), "tie").select("doc_id", "text", "range", "borrowed"))


def edited_text(text: str, following: str) -> str:
    """``text`` with its last third replaced by as much of the start of ``following``."""
    third = len(text) // 3
    return text[:len(text) - third] + following[:third]


def neighbour_likeness(docs: DataFrame) -> DataFrame:
    """Fingerprint every document of ``docs``, a copy whose last third comes from the next
    document (by falling id; the first follows the last), and compare.

    Null texts are empty. Returns a row for each input row: ``doc_id``, ``n_chars``,
    ``edited_sha256``, ``fingerprint``, ``edited_fingerprint``, ``near_edited``, ``near_next``
    and the estimated ``n_shingles``.
    """
    names = ["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next",
             "n_shingles"]

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple] = []
        for batch in batches:
            for a, b in in_blocks(batch.column("text")):
                part = batch.slice(a, b - a)
                rows = held + list(zip(part.column("doc_id").to_pylist(), (t or "" for t in part.column("text").to_pylist()),
                                       part.column("range").to_pylist(), part.column("borrowed").to_pylist()))
                held = rows[-1:]
                yield block(rows, batch.schema.field("doc_id").type)

    def block(rows: list[tuple], id_type: pa.DataType) -> pa.RecordBatch:
        own = bottom_k(pa.array([r[1] for r in rows], pa.string()))
        pairs = [k for k in range(len(rows) - 1) if not rows[k][3]]
        changed = [edited_text(rows[k][1], rows[k + 1][1]) for k in pairs]
        new = bottom_k(pa.array(changed, pa.string()))
        columns = [
            pa.array([rows[k][0] for k in pairs], id_type), pa.array([len(rows[k][1]) for k in pairs], pa.int64()),
            pa.array([hashlib.sha256(t.encode()).hexdigest() for t in changed], pa.string()),
            pa.array([as_text(own[k]) for k in pairs], pa.string()), pa.array([as_text(x) for x in new], pa.string()),
            pa.array([resemblance(own[k], x) for k, x in zip(pairs, new)], pa.float64()),
            pa.array([resemblance(own[k], own[k + 1]) for k in pairs], pa.float64()),
            pa.array([distinct_shingles(own[k]) for k in pairs], pa.float64())]
        return pa.RecordBatch.from_arrays(columns, names)

    id_type = dict(docs.dtypes)["doc_id"]
    return with_next_document(docs).mapInArrow(
        compare, f"doc_id {id_type}, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
                 "near_edited double, near_next double, n_shingles double")
