"""The text operators applied to the tables of a folder."""

from __future__ import annotations

import zlib

from pyspark.sql import functions as F

from workforce_lake.llm import packing, queries


def test_packing_digests_come_from_the_packed_ids(spark, small_dir, monkeypatch):
    def packed(*args, **kwargs):
        return packing.pack_documents(*args, **kwargs).withColumn("ids", F.lit(b"other"))

    monkeypatch.setattr(queries, "pack_documents", packed)
    assert {r.ids_crc32 for r in queries.document_packing(spark, small_dir).collect()} == {zlib.crc32(b"other")}
