"""K-means over whole-number vectors, with bounds that spare most distance computations.

Each vector keeps a lower bound of its distance to every centroid but its own. When centroids
move, the bound must be loosened by as much as any of them may have come nearer. A centroid that
moves by ``d`` comes nearer by ``d`` only to points straight ahead. All members of a cluster lie in
a sphere around its old centroid, and seen from the middle of another centroid's way that sphere
fills a known angle. The plane through the sphere's centre and the way thus gives a smaller loss
for the whole cluster. Vectors that are nearer to their own centroid than the loosened bound stay
where they are; all others are compared with every centroid.

Distances are exact integers, so results don't depend on how Spark deals out the rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from workforce_lake.sources.storage import delete_path, shared_work_dir

# Squared distances of 64 components up to this size fit 64 bits; larger components are cut to it.
LARGEST = 1 << 27
# Up to this size, products of 64-bit floats are exact.
EXACT_IN_FLOATS = 1 << 20
STATE = "vec_id long, point binary, cluster int, distance long, lower double, total array<long>, members long, spread long, radius double"


@dataclass(frozen=True)
class ClusterSettings:
    """``size`` components per vector, multiplied by ``scale`` and rounded down."""

    clusters: int = 40
    rounds: int = 5
    size: int = 64
    scale: int = 256
    seed: int = 2


def whole_numbers(vectors: pa.Array, settings: ClusterSettings) -> tuple[np.ndarray, np.ndarray]:
    """Rows of the usable vectors, and their components as integers.

    Null vectors, those of another length and those with a null or non-finite component are not
    usable.
    """
    rows = np.flatnonzero(pc.fill_null(pc.equal(pc.list_value_length(vectors), settings.size), False).to_numpy(zero_copy_only=False))
    flat = vectors.take(pa.array(rows)).flatten().cast(pa.float64()).to_numpy(zero_copy_only=False)
    values = flat.reshape(-1, settings.size)
    finite = np.isfinite(values).all(axis=1)
    return rows[finite], np.clip(np.floor(values[finite] * settings.scale), -LARGEST, LARGEST).astype(np.int64)


def squared_distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Exact squared distance of every point to every centroid."""
    if max(np.abs(points).max(initial=0), np.abs(centroids).max(initial=0)) <= EXACT_IN_FLOATS:
        p, c = points.astype(np.float64), centroids.astype(np.float64)
        return ((p * p).sum(axis=1)[:, None] - 2 * (p @ c.T) + (c * c).sum(axis=1)).astype(np.int64)
    return np.stack([((points - c) ** 2).sum(axis=1) for c in centroids], axis=1)


def bound_losses(old: np.ndarray, new: np.ndarray, radii: np.ndarray) -> np.ndarray:
    """Per cluster, how much nearer any other centroid can have come to a point of its sphere.

    From the middle ``m`` of a centroid's way of length ``d``, a point at angle ``a`` to the way sees
    the centroid come nearer by less than ``d * cos(a)``, for the points of equal gain form a
    hyperbola whose asymptote has that angle.
    """
    old, new = old.astype(np.float64), new.astype(np.float64)
    way = new - old
    length = np.sqrt((way * way).sum(axis=1))
    to_sphere = old[:, None] - (old + new)[None] / 2
    away = np.sqrt((to_sphere * to_sphere).sum(axis=2))
    with np.errstate(divide="ignore", invalid="ignore"):
        cosine = np.clip((to_sphere * way[None]).sum(axis=2) / (away * length), -1, 1)
        sine_half = radii[:, None] / away
        angle = np.arccos(cosine) - np.arcsin(np.minimum(sine_half, 1))
    nearest = np.where(sine_half < 1, np.cos(np.clip(angle, 0, np.pi / 2)), 1.0)
    loss = np.where(length > 0, length * np.nan_to_num(nearest, nan=1.0), 0.0)
    np.fill_diagonal(loss, 0.0)
    return loss.max(axis=1) * (1 + 1e-9) + 1e-9


def assign(points: np.ndarray, cluster: np.ndarray, lower: np.ndarray,
           centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Nearest centroid (the smaller number of equals), squared distance and lower bound of each
    point; ``cluster`` and ``lower`` are what is known of it (-1: nothing)."""
    own = ((points - centroids[cluster]) ** 2).sum(axis=1)
    cluster, lower = cluster.copy(), lower.copy()
    open_ = np.flatnonzero((cluster < 0) | (np.sqrt(own) * (1 + 1e-9) >= lower))
    if len(open_):
        found = squared_distances(points[open_], centroids)
        best = found.argmin(axis=1)
        at = np.arange(len(open_))
        own[open_] = found[at, best]
        found[at, best] = np.iinfo(np.int64).max
        cluster[open_] = best
        lower[open_] = np.sqrt(found.min(axis=1).astype(np.float64)) * (1 - 1e-9)
    return cluster, own, lower


def _assigned(batches: Iterator[pa.RecordBatch], centroids: np.ndarray, losses: np.ndarray | None) -> Iterator[pa.RecordBatch]:
    """The state of every vector, and last a row per cluster that sums up the task's members."""
    k, size = centroids.shape
    total, members, spread, radius = np.zeros((k, size), np.int64), np.zeros(k, np.int64), np.zeros(k, np.int64), np.zeros(k)
    schema = pa.schema([("vec_id", pa.int64()), ("point", pa.binary()), ("cluster", pa.int32()), ("distance", pa.int64()), ("lower", pa.float64()),
                        ("total", pa.list_(pa.int64())), ("members", pa.int64()), ("spread", pa.int64()), ("radius", pa.float64())])
    for batch in batches:
        points = np.frombuffer(b"".join(batch.column("point").to_pylist()), np.int32).reshape(-1, size).astype(np.int64)
        if losses is None:
            cluster, lower = np.full(len(points), -1), np.zeros(len(points))
        else:
            cluster = batch.column("cluster").to_numpy(zero_copy_only=False).astype(np.int64)
            lower = batch.column("lower").to_numpy(zero_copy_only=False) - losses[cluster]
        cluster, distance, lower = assign(points, cluster, lower, centroids)
        np.add.at(total, cluster, points)
        np.add.at(spread, cluster, distance)
        np.maximum.at(radius, cluster, np.sqrt(distance))
        members += np.bincount(cluster, minlength=k)
        n = len(points)
        yield pa.record_batch([batch.column("vec_id"), batch.column("point"), pa.array(cluster, pa.int32()), pa.array(distance), pa.array(lower),
                               *[pa.nulls(n, f.type) for f in list(schema)[5:]]], schema=schema)
    held = np.flatnonzero(members)
    yield pa.record_batch([pa.nulls(len(held), pa.int64()), pa.nulls(len(held), pa.binary()), pa.array(held, pa.int32()), pa.nulls(len(held), pa.int64()),
                           pa.nulls(len(held), pa.float64()), pa.array(list(total[held]), pa.list_(pa.int64())), pa.array(members[held]),
                           pa.array(spread[held]), pa.array(radius[held])], schema=schema)


def _first_centroids(points: DataFrame, settings: ClusterSettings) -> np.ndarray:
    chosen = (points.select("point").orderBy(F.sha2(F.concat(F.lit(f"{settings.seed}:"), F.col("vec_id").cast("string")), 256).asc_nulls_last(), "point")
              .limit(settings.clusters).collect())
    return np.array([np.frombuffer(r.point, np.int32) for r in chosen], np.int64).reshape(-1, settings.size)


def cluster_vectors(vectors: DataFrame, settings: ClusterSettings = ClusterSettings()) -> DataFrame:
    """Cluster the ``embedding`` of every row that has a usable one.

    Starts from the vectors whose ``vec_id`` has the smallest hash, moves each centroid
    ``settings.rounds`` times to the mean of its members (rounded down; one without members
    stays) and assigns all vectors once more. Returns ``vec_id``, ``cluster``, ``distance`` (squared),
    ``centroid`` (array of long), ``cluster_inertia`` and ``inertia`` (distances summed over the
    cluster and over all).

    Null vectors, those of another length and those with null or non-finite components are left
    out. Repeated rows count each time. With fewer vectors than clusters there are as many clusters
    as vectors, and without vectors the result is empty. Only centroids and their sums reach the
    Spark driver. Each round's state is a table in the shared folder that replaces the last one.
    """
    spark = vectors.sparkSession

    def converted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, points = whole_numbers(batch.column("embedding"), settings)
            yield pa.record_batch({"vec_id": batch.column("vec_id").take(pa.array(rows)).cast(pa.int64()),
                                   "point": pa.array([p.tobytes() for p in points.astype(np.int32)], pa.binary())})

    def written(rows: DataFrame, purpose: str) -> tuple[str, DataFrame]:
        path = shared_work_dir(spark, purpose)
        rows.write.parquet(path)
        return path, spark.read.schema(rows.schema).parquet(path)

    path, state = written(vectors.select("vec_id", "embedding").mapInArrow(converted, "vec_id long, point binary"), "vectors")
    centroids, losses = _first_centroids(state, settings), None
    if not len(centroids):
        return spark.createDataFrame([], "vec_id long, cluster int, distance long, centroid array<long>, cluster_inertia long, inertia long")
    for turn in range(settings.rounds + 1):
        known = state if losses is None else state.where("total IS NULL").select("vec_id", "point", "cluster", "lower")
        last = path
        path, state = written(known.mapInArrow(lambda rows, c=centroids, x=losses: _assigned(rows, c, x), STATE), "clusters")
        delete_path(spark, last)
        parts = state.where("total IS NOT NULL")
        sums = parts.groupBy("cluster").agg(F.sum("members").alias("n"), F.max("radius").alias("radius"), F.sum("spread").alias("spread"),
                                            F.array(*[F.sum(F.col("total")[d]) for d in range(settings.size)]).alias("total")).collect()
        if turn < settings.rounds:
            moved, radii = centroids.copy(), np.zeros(len(centroids))
            for r in sums:
                moved[r.cluster] = [t // r.n for t in r.total]
                radii[r.cluster] = r.radius
            losses = bound_losses(centroids, moved, radii)
            centroids = moved
    inertia = sum(r.spread for r in sums)
    clusters = spark.createDataFrame([(r.cluster, centroids[r.cluster].tolist(), r.spread, inertia) for r in sums],
                                     "cluster int, centroid array<long>, cluster_inertia long, inertia long")
    return state.where("total IS NULL").select("vec_id", "cluster", "distance").join(F.broadcast(clusters), "cluster")


def centroid_text(centroid: str = "centroid"):
    """A centroid's components as decimal integers joined by commas."""
    return F.array_join(F.transform(centroid, lambda x: x.cast("string")), ",")
