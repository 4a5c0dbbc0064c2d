"""The cleaning and packing stages over a table of documents."""

from __future__ import annotations

import numpy as np

import corpus_pipeline
from workforce_lake.llm import tokens
from workforce_lake.llm.queries import tokenizer_file


def test_training_sequences_hold_the_token_ids(spark):
    texts = {1: "red wine " * 1500, 2: "old cheese", 3: None}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    packed = corpus_pipeline.training_sequences(spark, docs, "").orderBy("doc_id", "start").collect()
    file = tokenizer_file("byte_bpe_50k.json", True, 0)
    for doc_id, text in texts.items():
        ids = b"".join(bytes(r.ids) for r in packed if r.doc_id == doc_id)
        assert np.frombuffer(ids, "<u4").tolist() == list(tokens.encode_plainly(text, file))
