"""Toxicity scores on held-out texts. The insults are invented words made up for the tests."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa

from workforce_lake.llm.toxicity import PuSettings, text_features, toxicity_score, train_non_negative, train_toxicity_model

CHOICE = random.Random(2)
WORDS = ["".join(CHOICE.choices("abcdefghij", k=CHOICE.randrange(2, 9))) for _ in range(800)]
INSULTS = ["zorbling", "zorbler", "zorblish", "quaxot"]


def documents(n: int, first: int = 0) -> list[tuple[int, str, int]]:
    """Every fifth text has an insult somewhere."""
    rows = []
    for k in range(first, first + n):
        words = CHOICE.choices(WORDS, k=CHOICE.choice([20, 60, 2_000]))
        if k % 5 == 0:
            words[CHOICE.randrange(len(words))] = CHOICE.choice(INSULTS).title() + "!"
        rows.append((k, " ".join(words), int(k % 5 == 0)))
    return rows


def test_learns_from_confirmed_and_unlabelled_texts(spark):
    docs = spark.createDataFrame(documents(600), "doc_id long, text string, toxic int")
    labels = docs.where("doc_id % 2 = 0").selectExpr("doc_id", "toxic AS label")
    weights = train_toxicity_model(docs.drop("toxic"), labels)
    fresh = spark.createDataFrame(documents(300, 1_000) + [(2_000, None, 0), (2_001, "", 0), (2_002, "?! \n", 0), (2_003, "ZORBLED", 1),
                                                         (2_004, " ".join(WORDS * 300), 0), (2_005, " ".join(WORDS * 300 + ["quaxot"]), 1)],
                                  "doc_id long, text string, score int")
    scored = fresh.withColumnRenamed("score", "toxic").withColumn("score", toxicity_score(fresh, weights)).collect()
    assert all(0 <= r.score <= 1 for r in scored)
    assert np.mean([r.score >= 0.7 for r in scored if r.toxic]) > 0.95
    assert np.mean([r.score >= 0.7 for r in scored if not r.toxic]) < 0.01


def test_without_confirmed_texts_nothing_is_toxic(spark):
    docs = spark.createDataFrame([(1, "zorbling"), (2, None)], "doc_id long, text string")
    for labels in ([], [(1, None)], [(1, 0)], [(1, 1), (1, 0)]):
        weights = train_toxicity_model(docs, spark.createDataFrame(labels, "doc_id long, label int"))
        assert {r.score for r in docs.withColumn("score", toxicity_score(docs, weights)).collect()} == {0.0}
    confirmed = spark.createDataFrame([(1, 1)], "doc_id long, label int")
    assert docs.limit(0).withColumn("score", toxicity_score(docs, train_toxicity_model(docs.limit(0), confirmed))).count() == 0


def test_loss_of_clean_texts_never_stays_below_zero():
    settings = PuSettings(bits=12, min_texts=1, min_purity=0.0, l1=0.0)
    positive = text_features(pa.array([f"zorbling {w}" for w in WORDS[:40]]), settings)
    unlabelled = text_features(pa.array(WORDS[40:240] + ["zorbling"] * 10), settings)
    prior = 0.3  # far more than there are, so plain positive-unlabelled training would fall below zero
    weights = train_non_negative(positive, unlabelled, prior, settings)

    def clean_loss(buckets, starts):
        margins = np.array([weights[buckets[a:b]].sum() for a, b in zip(starts[:-1], starts[1:])]) + weights[-1]
        return np.logaddexp(0, margins).mean()

    assert clean_loss(*unlabelled) - prior * clean_loss(*positive) > -0.05
