"""Dealing a corpus into shards in random order, in two passes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from galley.llm.storage import written

ROW_BYTES = 8


def shard_of(key: Column, shards: int) -> Column:
    """The shard that ``key`` belongs to among ``shards``.

    Shard j takes a key over from the shards before it with probability
    1 / (j + 1), and the last that does keeps it.  All shards are equally
    likely, and one more shard moves only the keys that it takes itself.
    """
    takers = F.filter(F.sequence(F.lit(0), F.lit(shards - 1)), lambda j: F.pmod(F.xxhash64(key, j), j + 1) == 0)
    return F.array_max(takers)


def shuffle_into_shards(
    docs: DataFrame,
    shards: int,
    bucket_bytes: int = 32_000_000,
    seed: int = 29,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Every row with its ``shard`` and its ``slot`` there, counted without gaps from 0.

    The first pass gives every row a seeded hash of its place in the input and writes
    it down, which scatters a shard's rows over as many buckets as keep each near
    ``bucket_bytes``, however many share a key.  The second shuffles each
    bucket in memory (Spark's ``shuffle`` function, a Fisher-Yates shuffle)
    and lays the buckets of a shard end to end.  Only the key and the number
    of shards decide the shard; see :func:`shard_of`.

    The shards are written, a folder ``shard=...`` each, and read back.  Spark's
    shuffle depends on the order in which rows arrive, so a bucket that is
    dealt again after a lost executor may get another order; once written,
    every row keeps its slot.

    A null text has no bytes.  Rows with a null key share a shard.  An empty
    input gives no rows.  Columns of the input named like the new ones are
    replaced.
    """
    size = F.coalesce(F.octet_length(text), F.lit(0)).cast("long") + ROW_BYTES
    kept = [c for c in docs.columns if c not in ("shard", "slot")]
    # A number in [0, 1) with 53 random bits.
    salt = F.shiftrightunsigned(F.xxhash64(F.monotonically_increasing_id(), F.lit(seed)), 11) / F.lit(float(1 << 53))
    rows = written(
        docs.select(F.struct(*kept).alias("_row"), size.alias("_size"), shard_of(F.col(key), shards).alias("_shard"), salt.alias("_salt")),
        "salted-rows",
    )
    buckets = [1] * shards
    for number, total in rows.groupBy("_shard").agg(F.sum("_size")).collect():
        buckets[number] += total // bucket_bytes
    of_shard = F.element_at(F.lit(buckets), F.col("_shard").cast("int") + 1)
    place = ["_shard", F.floor(F.col("_salt") * of_shard).alias("_bucket")]

    before = Window.partitionBy("_shard").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    first = rows.groupBy(*place).count().select(
        F.col("_shard").alias("_s"), F.col("_bucket").alias("_b"), F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_first")
    )
    shuffled = rows.groupBy(*place).agg(F.shuffle(F.collect_list("_row"), seed).alias("_rows"))
    dealt = (
        shuffled.join(first, (F.col("_shard") == F.col("_s")) & (F.col("_bucket") == F.col("_b")))
        .select("_shard", "_first", F.posexplode("_rows").alias("_at", "_row"))
        .select("_row.*", F.col("_shard").alias("shard"), (F.col("_first") + F.col("_at")).alias("slot"))
    )
    return written(dealt, "shards", "shard").select(*kept, "shard", "slot")
