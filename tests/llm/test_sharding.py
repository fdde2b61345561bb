"""Shards of a corpus in which one key has very many rows."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from galley.llm import sharding


@pytest.mark.parametrize("key", ["7", "null"])
def test_rows_of_one_key_spread_over_the_buckets_of_its_shard(spark, monkeypatch, key):
    def small_shuffle(rows, seed, shuffle=F.shuffle):
        return F.when(F.size(rows) > 400, F.raise_error(F.lit("too many rows in one bucket"))).otherwise(shuffle(rows, seed))

    monkeypatch.setattr(F, "shuffle", small_shuffle)
    docs = spark.range(6_000).selectExpr(f"CASE WHEN id % 3 = 0 THEN {key} ELSE id END AS doc_id", "'same text of 24 letters.' AS text")
    placed = sharding.shuffle_into_shards(docs, 8, bucket_bytes=200 * 32).toPandas()
    assert len(placed) == 6_000 and placed[placed.doc_id.isna() | (placed.doc_id == 7)]["shard"].nunique() == 1
    for _, shard in placed.groupby("shard"):
        assert sorted(shard.slot) == list(range(len(shard)))
