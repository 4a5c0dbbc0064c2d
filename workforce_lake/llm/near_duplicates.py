"""Near-duplicate documents by SuperMinHash, banding and exact confirmation.

Each document is a set of five-word shingles. SuperMinHash gives every shingle a random
permutation of the signature's places and adds the permutation rank to its random value, so
that the places of one signature spread evenly over the set (lower variance than independent
hashes); once all places of a document are below a rank, later ranks cannot change them and
the work for it stops. Bands of the signature are bucket keys.

Equal sets are folded into one node first, so copies cost nothing further. In every bucket
each node is compared with the bucket's smallest node on the full sets, which ties large
groups of near copies together with one comparison per node. Nodes of a bucket that are then
still apart are compared where they share one of their rarest shingles, as every linked pair
does, and where small bitmaps of the sets don't rule the link out. Confirmed links are grouped by union-find.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from workforce_lake.llm.components import connected_components
from workforce_lake.llm.shingles import shingle_hashes
from workforce_lake.llm.stored import stored
from workforce_lake.llm.words import in_blocks, mix

RANK_BITS = 56
# Bytes kept of a shingle hash for the exact comparison: two sets of 500 shingles share a
# chance value once in four million comparisons.
KEPT_BYTES = 5
FREQUENCY_BUCKETS = 1 << 20
PARITY_WORDS = 16
LARGE = 1000


@dataclass(frozen=True)
class Banding:
    """``bands`` of ``rows`` signature places each; a pair at similarity 0.85 shares no band
    once in two million cases, one at 0.8 once in 20,000."""

    bands: int = 25
    rows: int = 5

    @property
    def places(self) -> int:
        return self.bands * self.rows


def superminhash(elements: np.ndarray, starts: np.ndarray, places: int) -> np.ndarray:
    """Signatures (one row per set) of the sets ``elements[starts[i]:starts[i + 1]]``.

    Places hold the permutation rank in the top bits and the random value below it.
    """
    sets = len(starts) - 1
    signature = np.full(sets * places, np.iinfo(np.uint64).max, np.uint64)
    owner = np.repeat(np.arange(sets), np.diff(starts))
    order = np.tile(np.arange(places, dtype=np.uint8), (len(elements), 1))
    for rank in range(places):
        if not len(elements):
            break
        random = mix(elements + np.uint64((rank + 1) * 0x9E3779B97F4A7C15 % 2**64))
        rows = np.arange(len(elements))
        pick = rank + ((random >> np.uint64(40)) % np.uint64(places - rank)).astype(np.int64)
        place = order[rows, pick]
        order[rows, pick] = order[:, rank]
        value = np.uint64(rank << RANK_BITS) | (mix(random) >> np.uint64(64 - RANK_BITS))
        np.minimum.at(signature, owner * places + place, value)
        worst = signature.reshape(sets, places).max(axis=1)
        going = (worst >= np.uint64((rank + 1) << RANK_BITS))[owner]
        if not going.all():
            elements, owner, order = elements[going], owner[going], order[going]
    return signature.reshape(sets, places)


def band_keys(signature: np.ndarray, banding: Banding) -> np.ndarray:
    """One 64-bit bucket key per band; different bands never share keys on purpose."""
    shaped = signature.reshape(len(signature), banding.bands, banding.rows)
    keys = np.broadcast_to(np.arange(1, banding.bands + 1, dtype=np.uint64), shaped.shape[:2])
    for k in range(banding.rows):
        keys = mix(keys * np.uint64(0x9E3779B97F4A7C15) + shaped[:, :, k])
    return keys.view(np.int64)


def _pack(values: np.ndarray) -> bytes:
    return values.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :KEPT_BYTES].tobytes()


def _unpack(packed: bytes) -> np.ndarray:
    wide = np.zeros((len(packed) // KEPT_BYTES, 8), np.uint8)
    wide[:, :KEPT_BYTES] = np.frombuffer(packed, np.uint8).reshape(-1, KEPT_BYTES)
    return wide.view("<u8").ravel()


def sketch(texts: pa.Array, banding: Banding) -> Iterator[pa.RecordBatch]:
    """Per text: set size, a 128-bit name of the set, its band keys and its shingles."""
    for a, b in in_blocks(texts, 2 << 20):
        hashes, starts = shingle_hashes(texts.slice(a, b - a))
        signature = superminhash(hashes, starts, banding.places)
        keys = band_keys(signature, banding)
        sets = [np.unique(hashes[i:j]) for i, j in zip(starts[:-1], starts[1:])]
        names = [np.array([mix(s).sum(dtype=np.uint64), mix(s ^ np.uint64(0x5555)).sum(dtype=np.uint64)],
                          np.uint64).tobytes() if len(s) else None for s in sets]
        yield pa.record_batch({
            "n_shingles": pa.array([len(s) for s in sets], pa.int64()),
            "node": pa.array(names, pa.binary()),
            "bands": pa.array([k if len(s) else None for k, s in zip(keys, sets)], pa.list_(pa.int64())),
            "shingles": pa.array([_pack(s) for s in sets], pa.binary()),
        })


def shared_shingles(left: pa.Array, right: pa.Array) -> pa.Array:
    """Number of shingles that the packed sets of each row have in common."""
    return pa.array([len(np.intersect1d(_unpack(a), _unpack(b), assume_unique=True))
                     for a, b in zip(left.to_pylist(), right.to_pylist())], pa.int64())


def _compared(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """``pairs`` (``a``, ``b``) with the intersection and union sizes of their full sets."""
    count = F.arrow_udf(shared_shingles, "long").asNondeterministic()
    left = sets.select(F.col("node").alias("a"), F.col("shingles").alias("left"), F.col("n_shingles").alias("n_left"))
    right = sets.select(F.col("node").alias("b"), F.col("shingles").alias("right"), F.col("n_shingles").alias("n_right"))
    return (pairs.join(left, "a").join(right, "b").withColumn("shared", count("left", "right"))
            .select("a", "b", "shared", (F.col("n_left") + F.col("n_right") - F.col("shared")).alias("total")))


def _with_bucket(places: DataFrame, buckets: DataFrame) -> DataFrame:
    """``places`` with the columns of ``buckets`` (one row per ``band``, ``n`` its places), where
    there is one.

    Fewer than ``LARGE`` buckets can each hold over a ``LARGE``-th of all places. These are sent
    to every task, so that the places of a large bucket stay spread over all of them.
    """
    buckets = stored(buckets, "bucket-sizes")
    total = buckets.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    is_large = F.col("n") * LARGE > total
    large = F.broadcast(buckets.where(is_large))
    others = places.join(large.select("band"), "band", "left_anti").join(buckets.where(~is_large), "band")
    return places.join(large, "band").unionByName(others)


def _in_mixed_buckets(places: DataFrame, joined: DataFrame) -> DataFrame:
    """The rows of ``places`` whose bucket has nodes of several components, with theirs."""
    grouped = places.join(joined, "node", "left").withColumn("component", F.coalesce("component", "node"))
    mixed = (grouped.groupBy("band").agg(F.min("component").alias("low"), F.max("component").alias("high"), F.count("*").alias("n"))
             .where("low <> high"))
    return _with_bucket(grouped, mixed.select("band", "n")).drop("n")


def parity_bits(shingles: np.ndarray) -> np.ndarray:
    """A small bitmap of a set in which every shingle flips one bit. Two sets differ in at least
    as many shingles as their bitmaps differ in bits."""
    flips = np.bincount((mix(shingles) % np.uint64(64 * PARITY_WORDS)).astype(np.int64), minlength=64 * PARITY_WORDS)
    return np.packbits((flips & 1).astype(np.uint8)).view(np.int64)


def shingle_frequencies(sets: DataFrame) -> np.ndarray:
    """In how many of ``sets`` the shingles of each hash bucket are. The table has a fixed
    size; shingles that share a bucket only look more frequent than they are."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(FREQUENCY_BUCKETS, np.int64)
        for batch in batches:
            for packed in batch.column("shingles").to_pylist():
                np.add.at(total, (_unpack(packed) % FREQUENCY_BUCKETS).astype(np.int64), 1)
        seen = np.flatnonzero(total)
        yield pa.record_batch({"bucket": seen, "n": total[seen]})

    counted = sets.select("shingles").mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).toArrow()
    table = np.zeros(FREQUENCY_BUCKETS, np.int64)
    table[counted["bucket"].to_numpy()] = counted["n"].to_numpy()
    return table


def _sharing_rare_shingles(sets: DataFrame, frequencies: np.ndarray, percent: int) -> DataFrame:
    """Pairs of ``sets`` in different components that can be linked.

    With the shingles of all sets in one order, two linked sets must share one of the first
    ``n - ceil(n * percent / 100) + 1`` of either. In order of frequency those are rare, so a
    passage that many documents quote brings few pairs. Parity bitmaps then rule out most pairs
    that differ in more shingles than linked sets can.
    """
    shared = sets.sparkSession.sparkContext.broadcast(frequencies)

    def rarest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept, bits = [], []
            for packed in batch.column("shingles").to_pylist():
                shingles = _unpack(packed)
                bits.append(parity_bits(shingles))
                order = np.lexsort((shingles, shared.value[shingles % FREQUENCY_BUCKETS]))
                kept.append(shingles[order[:len(shingles) - -(-len(shingles) * percent // 100) + 1]].view(np.int64))
            rows = pa.array(np.repeat(np.arange(len(kept)), [len(k) for k in kept]))
            yield pa.record_batch({"shingle": np.concatenate(kept) if kept else np.zeros(0, np.int64),
                                   "parity": pa.array(bits, pa.list_(pa.int64())).take(rows),
                                   **{c: batch.column(c).take(rows) for c in ("node", "component", "n_shingles")}})

    places = stored(sets.select("node", "component", "n_shingles", "shingles").mapInArrow(
        rarest, "shingle long, parity array<long>, node binary, component binary, n_shingles long"), "rare-shingles")
    mixed = places.groupBy("shingle").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low <> high")
    places = places.join(mixed.select("shingle"), "shingle")
    left, right = (places.select("shingle", *(F.col(c).alias(f"{c}_{s}") for c in ("node", "component", "n_shingles", "parity")))
                   for s in ("a", "b"))
    sizes = F.col("n_shingles_a"), F.col("n_shingles_b")
    bits = sum((F.bit_count(F.get("parity_a", F.lit(k)).bitwiseXOR(F.get("parity_b", F.lit(k)))) for k in range(PARITY_WORDS)),
               F.lit(0))
    return (left.join(right, "shingle")
            .where((F.col("component_a") < F.col("component_b")) & (F.least(*sizes) * 100 >= F.greatest(*sizes) * percent)
                   & (bits * (100 + percent) <= (sizes[0] + sizes[1]) * (100 - percent)))
            .select(F.col("node_a").alias("a"), F.col("node_b").alias("b")).distinct())


def near_duplicate_groups(docs: DataFrame, percent: int = 85, banding: Banding = Banding()) -> DataFrame:
    """Group the rows of ``docs`` (``doc_id``, ``text``) whose shingle sets are linked.

    Two sets are linked when ``100 * intersection >= percent * union``. Returns one row per
    input row: ``doc_id``, ``text_key`` (a hash of the text), ``n_shingles``, ``component_id``
    (the smallest id that links lead to), ``kept`` (whether the row stands for its group) and
    ``wordless``. Null or wordless texts are linked with nothing and kept. Rows that repeat an
    id are rows of their own; null ids never name a group that has another id.
    """
    def sketched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = 0
            for part in sketch(batch.column("text"), banding):
                ids = batch.column("doc_id").slice(at, part.num_rows)
                at += part.num_rows
                keys = batch.column("text_key").slice(at - part.num_rows, part.num_rows)
                yield pa.RecordBatch.from_arrays([ids, keys, *part.columns], ["doc_id", "text_key", *part.schema.names])

    id_type = dict(docs.dtypes)["doc_id"]
    sketches = stored(docs.select("doc_id", "text", F.xxhash64("text").alias("text_key")).mapInArrow(
        sketched, f"doc_id {id_type}, text_key long, n_shingles long, node binary, bands array<long>, shingles binary"), "sketches")
    worded = sketches.where(F.col("node").isNotNull())

    places = worded.select("node", "bands").dropDuplicates(["node"]).select("node", F.explode("bands").alias("band"))
    buckets = places.groupBy("band").agg(F.min("node").alias("least"), F.count("*").alias("n")).where("n > 1")
    members = stored(_with_bucket(places, buckets).where("node <> least"), "buckets")
    sets = (worded.select("node", "n_shingles", "shingles")
            .join(members.select("node").union(members.select("least")).distinct(), "node", "left_semi")
            .dropDuplicates(["node"]))
    sets = stored(sets, "sets")

    near = F.col("shared") * 100 >= F.col("total") * percent
    firsts = stored(_compared(members.select(F.col("node").alias("a"), F.col("least").alias("b")).distinct(), sets),
                    "comparisons")
    links = firsts.where(near).select("a", "b")
    joined = stored(connected_components(links), "groups")

    # Buckets of three and more may still hold several groups. Each band now picks a member of
    # its own for comparison, so a node meets up to as many others as there are bands.
    wide = members.where("n > 2")
    wide = wide.select("band", "node").union(wide.select("band", "least").distinct())
    apart = stored(_in_mixed_buckets(wide, joined), "apart")
    pivots = apart.groupBy("band").agg(F.min_by(F.struct("node", "component"), F.xxhash64("node", "band")).alias("pivot"),
                                       F.count("*").alias("n"))
    second = (_with_bucket(apart, pivots).where(F.col("component") != F.col("pivot.component"))
              .select(F.col("node").alias("a"), F.col("pivot.node").alias("b")).distinct())
    more = stored(_compared(second, sets).where(near).select("a", "b"), "links")
    if not more.isEmpty():
        links = links.union(more)
        joined = stored(connected_components(links), "groups")

    # What is apart even then is compared wherever a link is possible.
    apart = _in_mixed_buckets(wide, joined).select("node", "component").distinct()
    rest = _sharing_rare_shingles(sets.join(apart, "node"), shingle_frequencies(sets), percent)
    more = stored(_compared(rest, sets).where(near).select("a", "b"), "links")
    if not more.isEmpty():
        joined = connected_components(links.union(more))

    first = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "text_key")
    named = (worded.groupBy("node").agg(F.min(first).alias("first")).join(joined, "node", "left")
             .select("node", "first", F.coalesce("component", "node").alias("component")))
    smallest = named.groupBy("component").agg(F.min("first").alias("first"))
    ids = named.select("node", "component").join(smallest, "component").select("node", "first")
    alone = F.col("node").isNull()
    return (sketches.select("doc_id", "text_key", "n_shingles", "node").join(ids, "node", "left")
            .select("doc_id", "text_key", "n_shingles",
                    F.when(alone, F.col("doc_id")).otherwise(F.col("first.doc_id")).alias("component_id"),
                    (alone | (F.col("doc_id").eqNullSafe(F.col("first.doc_id")) & (F.col("text_key") == F.col("first.text_key"))))
                    .alias("kept"), alone.alias("wordless")))


def without_near_duplicates(docs: DataFrame, percent: int = 80) -> DataFrame:
    """``docs`` with one row of each group of near duplicates: the one with the smallest id.

    All columns stay. Wordless texts are no duplicates of each other, and all of them stay.
    """
    groups = stored(near_duplicate_groups(docs, percent), "decisions")
    key = ["doc_id", "text_key"]
    keyed = docs.withColumn("_text_key", F.xxhash64("text"))

    def matches(other: DataFrame):
        return keyed["doc_id"].eqNullSafe(other["doc_id"]) & (keyed["_text_key"] == other["text_key"])

    gone = groups.where(~F.col("kept")).select(*key).distinct()
    again = groups.where("kept and not wordless").groupBy(*key).count().where("count > 1").select(*key)
    if again.isEmpty():
        return keyed.join(gone, matches(gone), "left_anti").drop("_text_key")
    # Rows that repeat both id and text: their group keeps a single one.
    out = gone.union(again)
    once = keyed.join(out, matches(out), "left_anti")
    copies = keyed.join(again, matches(again), "left_semi").dropDuplicates(["doc_id", "_text_key"])
    return once.union(copies).drop("_text_key")
