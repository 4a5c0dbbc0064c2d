"""Rank rows inside large groups without sending a whole group to one task.

A window partitioned by department puts every employee of a department into one task, and one
department may hold a third of all rows. ``count_better_in_group`` computes the same numbers
(rows of the group with a strictly better value, and the group size) in steps that stay
bounded:

1. collapse equal values: ``(group, value) → rows`` (an aggregate with map-side combine);
2. split each group's distinct values into ``buckets`` ranges at approximate quantiles, so a
   window only ever sees one range of one group;
3. add running counts inside each range and running range totals per group (at most
   ``buckets`` rows per group);
4. join the counts back to the rows on ``(group, value)``.

Equal values always share a range, so the result is exact; the quantiles only decide how the
work is split.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from workforce_lake.functions.columns import quoted
from workforce_lake.sources.storage import materialise

DEFAULT_BUCKETS = 128
# Tasks that share the distinct values of one group while they look up their range.
SPREAD = 32


def _null_safe_on(left: DataFrame, right: DataFrame, cols: Sequence[str]):
    cond = None
    for c in cols:
        term = left[c].eqNullSafe(right[c])
        cond = term if cond is None else cond & term
    return cond


def count_better_in_group(df: DataFrame, groups: Sequence[str], value: str,
                          descending: bool = False,
                          buckets: int = DEFAULT_BUCKETS) -> DataFrame:
    """Add ``cnt_better`` and ``cnt_group`` to every row with a non-NULL ``value``.

    ``cnt_better`` counts rows of the same group whose value is strictly smaller (strictly
    larger when ``descending``); ``cnt_group`` counts the group's rows with a value. Group
    columns may be NULL (NULL is a group of its own); no groups ranks over all rows. Rows
    with a NULL value are dropped.
    """
    groups = list(groups)
    if not groups:
        tagged = df.withColumn("_all", F.lit(0))
        out = count_better_in_group(tagged, ["_all"], value, descending, buckets)
        return out.drop("_all")
    # The rows feed three steps (value counts, split points, the final join), so they are
    # computed once and their lineage cut; the split points below are then fixed as well.
    rows = materialise(df.where(quoted(value).isNotNull()))
    counts = rows.groupBy(*groups, value).agg(F.count(F.lit(1)).alias("_n"))

    fractions = [i / buckets for i in range(1, buckets)]
    # Approximate quantiles may differ between two evaluations (sketches merge in arrival
    # order), and every later step must see the same split points, so they are computed once.
    splits = materialise(counts.groupBy(*groups).agg(
        F.percentile_approx(value, fractions, 1000).alias("_splits")))
    # Every group's split points are repeated, so that a large group's values need not meet in one task.
    counts = counts.withColumn("_part", F.pmod(F.xxhash64(value), F.lit(SPREAD)))
    splits = splits.withColumn("_part", F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(SPREAD - 1).cast("bigint"))))
    bucketed = (counts.alias("c").join(splits.alias("s"), _null_safe_on(counts, splits, [*groups, "_part"]))
                .select(*[F.col(f"c.{g}").alias(g) for g in groups], F.col(f"c.{value}"),
                        F.col("c._n"),
                        F.size(F.filter("s._splits", lambda s: s < F.col(f"c.{value}")))
                        .alias("_b")))

    order = F.col(value).desc() if descending else F.col(value).asc()
    bucket_order = F.col("_b").desc() if descending else F.col("_b").asc()
    running = Window.partitionBy(*groups, "_b").orderBy(order).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    within = bucketed.withColumn("_within", F.sum("_n").over(running) - F.col("_n"))

    totals = bucketed.groupBy(*groups, "_b").agg(F.sum("_n").alias("_bn"))
    by_bucket = Window.partitionBy(*groups).orderBy(bucket_order).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    whole = Window.partitionBy(*groups)
    offsets = totals.select(
        *groups, "_b",
        (F.sum("_bn").over(by_bucket) - F.col("_bn")).alias("_offset"),
        F.sum("_bn").over(whole).alias("cnt_group"))

    ranked = (within.alias("w").join(
        offsets.alias("o"),
        _null_safe_on(within, offsets, groups) & (F.col("w._b") == F.col("o._b")))
        .select(*[F.col(f"w.{g}").alias(g) for g in groups], F.col(f"w.{value}").alias(value),
                (F.col("o._offset") + F.col("w._within")).alias("cnt_better"),
                F.col("o.cnt_group")))

    out = rows.alias("r").join(
        ranked.alias("k"),
        _null_safe_on(rows, ranked, groups) & (F.col(f"r.{value}") == F.col(f"k.{value}")))
    return out.select("r.*", "k.cnt_better", "k.cnt_group")
