"""From raw documents to packed training sequences, one stage after another.

Every stage takes all documents that the stage before kept.  All but the last
return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from galley.catalog import read_table
from galley.llm import jobs, mixing, packing, quality, simhash, substrings
from galley.llm.storage import written


def keep_good_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects."""
    weights = jobs.quality_weights(docs, read_table(spark, sf_dir, "labels"))
    return quality.score(docs, weights, column="_score").where(F.col("_score") >= jobs.GOOD_SCORE).select(*docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return simhash.drop_near_copies(docs)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut the passages that repeat an earlier one; a document that loses all its words stays, empty."""
    cut = substrings.remove_repeats(docs, jobs.PASSAGE_WORDS)
    return cut.withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat and drop documents so that their sources reach their shares of the mix."""
    return mixing.mix_sources(docs, copy="_copy").drop("_copy")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the documents' token ids into sequences of one length."""
    return packing.pack_documents(docs, jobs.tokenizer_path())


STAGES = [
    ("quality", keep_good_text),
    ("near_copies", drop_near_copies),
    ("repeated_passages", cut_repeated_passages),
    ("mix", mix_sources),
    ("pack", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages over ``documents``; each result but the last is written and read again."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = written(stage(spark, docs, sf_dir), name)
    return STAGES[-1][1](spark, docs, sf_dir)
