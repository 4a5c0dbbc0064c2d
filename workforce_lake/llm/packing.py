"""Pack tokenised documents into training sequences of fixed length.

Documents are cut into full-length pieces and a rest. Packing works on the histogram of piece
lengths alone: lengths are placed from the longest down, each into the shortest packs that
still have room (shortest-pack-first), and only the counts of equal packing patterns are
updated. The histogram has at most as many lines as a sequence has tokens, so this step takes
the same time at any corpus size. The pieces then join their pattern by their rank among the
pieces of equal length.
"""

from __future__ import annotations

import zlib
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from workforce_lake.llm.stored import stored
from workforce_lake.llm.tokens import TokenizerFile, encoded_blocks

SEQUENCE = 1024


def packing_patterns(histogram: dict[int, int], capacity: int = SEQUENCE) -> list[tuple[tuple[int, ...], int]]:
    """Patterns of piece lengths that share a sequence, with how many sequences follow each."""
    by_room: dict[int, Counter] = defaultdict(Counter)
    for length in sorted(histogram, reverse=True):
        left = histogram[length]
        # Packs that took this length before it is used up may take it again.
        for room in range(capacity - 1, length - 1, -1):
            while left and by_room[room]:
                pattern, count = by_room[room].popitem()
                taken = min(left, count)
                if taken < count:
                    by_room[room][pattern] = count - taken
                by_room[room - length][(*pattern, length)] += taken
                left -= taken
        if left:
            each = capacity // length
            full, rest = divmod(left, each)
            if full:
                by_room[capacity - each * length][(length,) * each] += full
            if rest:
                by_room[capacity - rest * length][(length,) * rest] += 1
    return sorted((pattern, count) for packs in by_room.values() for pattern, count in packs.items())


def cut_documents(docs: DataFrame, file: TokenizerFile, keep_ids: bool = False, capacity: int = SEQUENCE) -> DataFrame:
    """Pieces of at most ``capacity`` tokens of every document of ``docs`` (``doc_id``,
    ``text``): ``start`` and ``length`` in its ids, their crc32, ``doc_tokens`` and, with
    ``keep_ids``, the ids themselves as little-endian 32-bit integers.

    ``part`` and ``nth`` number the pieces of equal length within a task. A null text is empty
    and gives one piece with the end id.
    """
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, met = TaskContext.get().partitionId(), np.zeros(capacity + 1, np.int64)
        for doc_ids, ids, starts in encoded_blocks(batches, file):
            total = np.diff(starts)
            pieces = -(-total // capacity)
            owner = np.repeat(np.arange(len(total)), pieces)
            start = (np.arange(len(owner)) - np.repeat(np.cumsum(pieces) - pieces, pieces)) * capacity
            length = np.minimum(capacity, total[owner] - start)
            by_length = np.argsort(length, kind="stable")
            ordered = length[by_length]
            nth = np.empty(len(owner), np.int64)
            nth[by_length] = np.arange(len(owner)) - np.searchsorted(ordered, ordered) + met[ordered]
            met += np.bincount(length, minlength=capacity + 1)
            raw = ids.astype("<u4", copy=False).tobytes()
            spans = [raw[4 * a:4 * (a + n)] for a, n in zip(starts[owner] + start, length)]
            columns = {"doc_id": doc_ids.take(pa.array(owner)), "start": start, "length": length,
                       "ids_crc32": pa.array(map(zlib.crc32, spans), pa.int64()), "doc_tokens": total[owner],
                       "part": pa.array(np.full(len(owner), part, np.int32)), "nth": nth}
            yield pa.record_batch(columns | ({"ids": pa.array(spans, pa.binary())} if keep_ids else {}))

    id_type = dict(docs.dtypes)["doc_id"]
    return docs.select("doc_id", "text").mapInArrow(
        cut, f"doc_id {id_type}, start long, length long, ids_crc32 long, doc_tokens long, part int, nth long"
        + ", ids binary" * keep_ids)


def pack_pieces(pieces: DataFrame, capacity: int = SEQUENCE) -> DataFrame:
    """Give every row of ``pieces`` (a stored result of ``cut_documents``) its ``sequence_id``
    and ``offset`` there. Sequences fill from 0 without gaps; no piece is left out."""
    counts = stored(pieces.groupBy("length", "part").agg(F.count("*").alias("n")), "piece-counts")
    histogram = {r.length: r.n for r in counts.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    slots, sequence, ranked = [], 0, Counter()
    for pattern, count in packing_patterns(histogram, capacity):
        offset = 0
        for length in pattern:
            slots.append((length, ranked[length], ranked[length] + count, offset, sequence))
            ranked[length] += count
            offset += length
        sequence += count
    spark = pieces.sparkSession
    slots = spark.createDataFrame(slots, "length long, first long, next long, offset long, sequence long")
    before = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    earlier = counts.select("length", "part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("earlier"))
    rank = F.col("earlier") + F.col("nth")
    return (pieces.join(earlier, ["length", "part"]).withColumn("rank", rank)
            .join(F.broadcast(slots), "length").where("rank >= first and rank < next")
            .withColumn("sequence_id", F.col("sequence") + F.col("rank") - F.col("first"))
            .drop("part", "nth", "earlier", "rank", "first", "next", "sequence"))


def pack_documents(docs: DataFrame, file: TokenizerFile, keep_ids: bool = False, capacity: int = SEQUENCE) -> DataFrame:
    """Tokenise, cut and pack ``docs`` into sequences of at most ``capacity`` tokens."""
    return pack_pieces(stored(cut_documents(docs, file, keep_ids, capacity), "pieces"), capacity)
