"""Format preference pairs: one shared prompt and two completions with loss masks.

The prompt is the longest run of turns that the chosen and the rejected conversation have in
common from the start. It is rendered once; what follows on either side is a completion, in
which only the assistant's words are trained on.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The widely used chat markup with a start and an end mark around each turn.
TURN_START, TURN_END = "<|im_start|>", "<|im_end|>"
TRAINED_ROLE = "assistant"
COMPLETION = "struct<text: string, trained: array<struct<first: int, end: int>>>"


def _turns(conversations: DataFrame, name: str) -> DataFrame:
    turn = F.struct(F.col("turn").isNull().alias("unnumbered"), "turn", F.coalesce("role", F.lit("")).alias("role"),
                    F.coalesce("text", F.lit("")).alias("text"))
    return (conversations.where(F.col("conv_id").isNotNull()).groupBy("conv_id")
            .agg(F.array_sort(F.collect_set(turn)).alias(name)))


def _head(turn: Column) -> Column:
    return F.concat(F.lit(TURN_START), turn["role"], F.lit("\n"))


def _rendered(turns: Column) -> Column:
    """The text of ``turns`` and the character ranges to train on: an assistant's words and the
    mark that ends them."""
    def add(done: Column, turn: Column) -> Column:
        body = F.concat(turn["text"], F.lit(TURN_END))
        first = F.length(done["text"]) + F.length(_head(turn))
        span = F.struct(first.alias("first"), (first + F.length(body)).alias("end"))
        trained = F.when(turn["role"] == TRAINED_ROLE, F.concat(done["trained"], F.array(span))).otherwise(done["trained"])
        return F.struct(F.concat(done["text"], _head(turn), body, F.lit("\n")).alias("text"), trained.alias("trained"))

    return F.aggregate(turns, F.struct(F.lit("").alias("text"), F.lit([]).cast("array<struct<first: int, end: int>>")
                                       .alias("trained")), add).cast(COMPLETION)


def preference_pairs(chosen: DataFrame, rejected: DataFrame) -> DataFrame:
    """Pair two tables of turns (``conv_id``, ``turn``, ``role``, ``text``) by ``conv_id``.

    Returns ``conv_id``, ``n_shared`` turns, the ``prompt`` and, for either side, a completion:
    its ``text`` and the character ranges (``first``, ``end``) that are ``trained`` on. Turns
    are ordered by number, those without one last; equal rows count once; null roles and texts
    are empty; rows without ``conv_id`` are left out. A conversation that one side lacks has an
    empty completion there, and equal conversations have two empty completions.
    """
    both = _turns(chosen, "chosen").join(_turns(rejected, "rejected"), "conv_id", "full")
    empty = F.array().cast(both.schema["chosen"].dataType)
    both = both.withColumns({side: F.coalesce(side, empty) for side in ("chosen", "rejected")})
    same = F.zip_with("chosen", "rejected", lambda a, b: a.eqNullSafe(b))
    apart = F.array_position(same, False)
    shared = F.when(apart == 0, F.size("chosen")).otherwise(apart - 1).cast("int")

    def rest(side: str) -> Column:
        return _rendered(F.slice(side, F.col("n_shared") + 1, F.size(side)))

    return (both.withColumn("n_shared", shared)
            .select("conv_id", "n_shared", _rendered(F.slice("chosen", F.lit(1), F.col("n_shared")))["text"].alias("prompt"),
                    rest("chosen").alias("chosen"), rest("rejected").alias("rejected")))
