"""Ready-made jobs over a folder of tables, one for each operator.

Each takes ``(spark, source)``, reads whole tables, and returns one row per
document, piece or vector.
"""

from __future__ import annotations

import os

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from galley.catalog import read_table
from galley.llm import collocations, interpolation, languages, mixing, neighbours, packing, quality, rollups, search, sharding, simhash, substrings, vector_dedup
from galley.llm.storage import written
from galley.warehouse import new_run_root

GOOD_SCORE = 0.7
SHARDS = 24
PASSAGE_WORDS = 20


def tokenizer_path(folder: str | None = None) -> str:
    """The tokenizer file in ``folder`` (default: the folder that ``TOKENIZER_DIR`` names)."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], packing.TOKENIZER_FILE)


def held_out(folds: int, fold: int = 2, key: str = "doc_id") -> Column:
    """Whether a document belongs to the fold that is kept from training."""
    return F.coalesce(F.crc32(F.col(key).cast("string")) % folds == fold, F.lit(False))


def mixed_sources(spark: SparkSession, source: str) -> DataFrame:
    """All documents, repeated or dropped so that large sources take a smaller share, in random order."""
    return mixing.mix_sources(read_table(spark, source, "documents"))


def packed_documents(spark: SparkSession, source: str) -> DataFrame:
    """Where every piece of every document lies in sequences of 2048 token ids."""
    packed = packing.pack_documents(read_table(spark, source, "documents"), tokenizer_path())
    return packed.select(
        "doc_id", "piece", "start", "length", F.crc32("token_ids").alias("ids_crc32"), "sequence_id", "offset"
    )


def quality_weights(docs: DataFrame, labels: DataFrame) -> np.ndarray:
    """A classifier of good text, trained on the labelled documents outside the held-out fold."""
    return quality.train(docs, labels.where(~held_out(4)), "quality")


def document_quality(spark: SparkSession, source: str) -> DataFrame:
    """How likely each document is good text, and whether it passes."""
    docs = read_table(spark, source, "documents").select("doc_id", "text")
    weights = quality_weights(docs, read_table(spark, source, "labels"))
    return quality.score(docs, weights).select(
        "doc_id", held_out(4).alias("held_out"), "score", (F.col("score") >= GOOD_SCORE).cast("int").alias("predicted")
    )


def near_vector_groups(spark: SparkSession, source: str) -> DataFrame:
    """Each vector's number of near copies, and the least vector of its group."""
    return vector_dedup.vector_groups(read_table(spark, source, "embeddings"))


def nearest_vectors(spark: SparkSession, source: str) -> DataFrame:
    """The ten nearest vectors found for every vector whose id is divisible by 100."""
    return neighbours.nearest_neighbours(read_table(spark, source, "embeddings"), F.col("vec_id") % 100 == 0)


def near_copy_groups(spark: SparkSession, source: str) -> DataFrame:
    """Each document's fingerprint and the least document of its group of near copies."""
    return simhash.simhash_groups(read_table(spark, source, "documents"))


def text_likelihood(spark: SparkSession, source: str) -> DataFrame:
    """The log probability of each document under a model of those outside the held-out fold."""
    docs = read_table(spark, source, "documents").select("doc_id", "text")
    scored = interpolation.score_texts(docs, ~held_out(7))
    return scored.select("doc_id", held_out(7).alias("held_out"), *scored.columns[1:])


def token_totals(spark: SparkSession, source: str) -> DataFrame:
    """Tokens of all documents by source, language and tokenizer version; the toxic ones are withdrawn and put back."""
    path = tokenizer_path()
    docs = read_table(spark, source, "documents").select("doc_id", "source", "lang", "text")
    counts = written(
        rollups.count_tokens(docs, path).select("doc_id", "source", "lang", F.lit(packing.TOKENIZER_FILE).alias("tokenizer"), "tokens"),
        "document-tokens",
    )
    totals = rollups.TokenTotals(spark, new_run_root(spark, "token-totals"))
    none = F.lit(None).cast("long")
    totals.commit("documents", counts.withColumns({"tokens_before": none, "tokens_after": F.col("tokens")}))
    toxic = read_table(spark, source, "labels").where("toxic = 1").select("doc_id")
    withdrawn = counts.join(toxic, "doc_id", "left_semi")
    totals.commit("toxic-withdrawn", withdrawn.withColumns({"tokens_before": F.col("tokens"), "tokens_after": none}))
    totals.commit("toxic-restored", withdrawn.withColumns({"tokens_before": none, "tokens_after": F.col("tokens")}))
    return totals.totals()


def without_repeats(spark: SparkSession, source: str) -> DataFrame:
    """How many words each document loses to earlier passages, with a digest of those it keeps."""
    docs = read_table(spark, source, "documents").select("doc_id", "text")
    words = F.trim(F.regexp_replace(F.coalesce("text", F.lit("")), r"[\x20\x09-\x0D]+", " "))
    return substrings.remove_repeats(docs, PASSAGE_WORDS).select(
        "doc_id", "n_words", "n_removed", F.sha2(words, 256).alias("kept_sha256")
    )


def sharded_documents(spark: SparkSession, source: str) -> DataFrame:
    """The shard and slot of every document, and its shard if there were one more."""
    docs = read_table(spark, source, "documents").select("doc_id", "text")
    return sharding.shuffle_into_shards(docs, SHARDS).select(
        "doc_id",
        (F.coalesce(F.octet_length("text"), F.lit(0)).cast("long") + sharding.ROW_BYTES).alias("size"),
        F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"),
        F.lit("key").alias("law"),
        "shard", "slot",
        sharding.shard_of(F.col("doc_id"), SHARDS + 1).alias("grown_shard"),
    )


def document_languages(spark: SparkSession, source: str) -> DataFrame:
    """The language of each document's text, learned from the documents outside the held-out fold."""
    docs = read_table(spark, source, "documents").select("doc_id", "text", "lang")
    model = languages.train(docs.where(~held_out(3, 1)))
    return languages.identify(docs.select("doc_id", "text"), model).select(
        "doc_id", held_out(3, 1).alias("held_out"), "lang_pred", "score", "rejected"
    )


def common_phrases(spark: SparkSession, source: str) -> DataFrame:
    """The phrases of each language whose words belong together, from all documents."""
    return collocations.collocations(read_table(spark, source, "documents"))


def benchmark_matches(spark: SparkSession, source: str) -> DataFrame:
    """The ten documents that match each benchmark item best by their words."""
    return search.search(read_table(spark, source, "documents"), read_table(spark, source, "benchmark"))
