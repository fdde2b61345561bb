"""Token totals of a corpus, kept up to date by signed changes."""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from galley.llm.exchange import one_array
from galley.llm.packing import word_encoder
from galley.llm.words import small_batches
from galley.warehouse import path_exists

DIMENSIONS = ("source", "lang", "tokenizer")
_DELTAS = "batch string, attempt string, source string, lang string, tokenizer string, documents long, tokens long"


def count_tokens(docs: DataFrame, tokenizer: str, text: str = "text", column: str = "tokens") -> DataFrame:
    """Every row with the number of ids that a tokenizer file gives its text (0 for a null or empty one)."""
    with open(tokenizer, encoding="utf-8") as file:
        definition = file.read()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, text):
            _, starts = word_encoder(definition).ids(one_array(pa.chunked_array([batch[text]])))
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(np.diff(starts) - 1)], names=[*batch.schema.names, column]
            )

    kept = docs.drop(column)
    return kept.mapInArrow(count, T.StructType([*kept.schema, T.StructField(column, T.LongType())]))


class TokenTotals:
    """Documents and tokens by source, language and tokenizer version, in a folder on shared storage.

    A batch of changes is reduced to one signed row for each combination that
    it touches, so keeping totals costs as much as what changed.  A batch
    counts once however often it is committed: each attempt writes its rows
    under a name of its own, and a line in the commit log makes them count.  Of
    several attempts at one batch the least name counts, for every reader.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.deltas, self.commits = os.path.join(root, "deltas"), os.path.join(root, "commits")

    def _read(self, path: str, schema: str) -> DataFrame:
        if path_exists(self.spark, path):
            return self.spark.read.schema(schema).parquet(path)
        return self.spark.createDataFrame([], schema)

    def commit(self, batch: str, changes: DataFrame) -> None:
        """Add the changes of ``batch``.

        A row has the dimensions and the document's tokens before and after: no
        ``tokens_before`` for an insert, no ``tokens_after`` for a delete, both
        for a revised count.  A row with neither changes nothing.  Null
        dimensions form combinations of their own.
        """
        if not self._read(self.commits, "batch string, attempt string").where(F.col("batch") == batch).isEmpty():
            return
        attempt = uuid.uuid4().hex
        there = [F.col(c).isNotNull().cast("long") for c in ("tokens_after", "tokens_before")]
        size = [F.coalesce(c, F.lit(0)).cast("long") for c in ("tokens_after", "tokens_before")]
        deltas = changes.groupBy(*DIMENSIONS).agg(
            F.sum(there[0] - there[1]).alias("documents"), F.sum(size[0] - size[1]).alias("tokens")
        )
        deltas.select(F.lit(batch).alias("batch"), F.lit(attempt).alias("attempt"), "*").write.mode("append").parquet(self.deltas)
        done = self.spark.createDataFrame([(batch, attempt)], "batch string, attempt string")
        done.coalesce(1).write.mode("append").parquet(self.commits)

    def totals(self) -> DataFrame:
        """``documents`` and ``tokens`` of every combination that still has documents."""
        counted = self._read(self.commits, "batch string, attempt string").groupBy("batch").agg(F.min("attempt").alias("attempt"))
        return (
            self._read(self.deltas, _DELTAS).join(counted, ["batch", "attempt"], "left_semi")
            .groupBy(*DIMENSIONS).agg(F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens"))
            .where("documents <> 0 or tokens <> 0")
        )
