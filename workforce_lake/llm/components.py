"""Connected components of a distributed list of links."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from workforce_lake.llm.stored import stored

BLOCK_LINKS = 200_000


def _join_up(links: list[tuple[object, object]]) -> dict[object, object]:
    """Union-find over ``links``: every node that isn't the smallest of its set, with that
    smallest node."""
    parent: dict[object, object] = {}

    def root(node: object) -> object:
        while (up := parent.get(node, node)) != node:
            parent[node] = parent.get(up, up)
            node = up
        return node

    for a, b in links:
        a, b = root(a), root(b)
        if a != b:
            parent[max(a, b)] = min(a, b)
    return {node: root(node) for node in parent if root(node) != node}


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``links`` (columns ``a`` and ``b``); the
    component is named by its smallest node.

    Union-find first shortens the links inside each task, in blocks of fixed size. Then every
    node's larger and smaller neighbours are tied to its smallest one in turns, until nothing
    changes. Neighbour lists are never gathered: a node with millions of links only has its
    minimum aggregated.
    """
    kind = dict(links.dtypes)["a"]

    def shorten(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block: list[tuple[object, object]] = []

        def done() -> pa.RecordBatch:
            found = _join_up(block)
            block.clear()
            return pa.RecordBatch.from_arrays(
                [pa.array(x, batches_type) for x in (list(found.keys()), list(found.values()))], ["a", "b"])

        batches_type = None
        for batch in batches:
            batches_type = batch.column(0).type
            block += zip(batch.column(0).to_pylist(), batch.column(1).to_pylist())
            if len(block) >= BLOCK_LINKS:
                yield done()
        if block:
            yield done()

    def state(edges: DataFrame) -> tuple[int, int | None]:
        row = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        return row[0], row[1]

    edges = stored(links.select("a", "b").where("a <> b").mapInArrow(shorten, f"a {kind}, b {kind}").distinct(),
                   "components")
    before = state(edges)
    while before[0]:
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
        larger = (both.where("b > a").join(least, "a").where("b <> least")
                  .select(F.col("b").alias("a"), F.col("least").alias("b")).distinct())
        # `larger` holds each node (a) with a smaller one (b).
        floor = larger.groupBy("a").agg(F.min("b").alias("least"))
        smaller = (larger.join(floor, "a").where("b <> least").select(F.col("b").alias("a"), F.col("least").alias("b"))
                   .union(floor.select("a", F.col("least").alias("b"))).distinct())
        edges = stored(smaller, "components")
        after = state(edges)
        if after == before:
            break
        before = after
    return (edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
            .union(edges.select("b", "b").distinct()))
