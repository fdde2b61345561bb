"""Mixing the sources of a corpus to target weights by repeating documents."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from galley.llm.storage import written


def _unit(*columns: Column | str) -> Column:
    """A number in [0, 1) that the hash of the columns decides, with 53 random bits."""
    return F.shiftrightunsigned(F.xxhash64(*columns), 11) / F.lit(float(1 << 53))


def _poisson_steps(rate: Column) -> Column:
    """Cumulative Poisson probabilities P(N <= k) for k = 0, 1, ... up to 53 bits of precision.

    The terms are taken in logarithms, so a large rate doesn't underflow.
    """
    most = F.ceil(rate + 12 * F.sqrt(rate) + 40).cast("int")
    logs = F.aggregate(
        F.sequence(F.lit(1), most), F.array(-rate),
        lambda done, k: F.concat(done, F.array(F.element_at(done, -1) + F.log(rate) - F.log(k.cast("double")))),
    )
    return F.aggregate(
        logs, F.array(F.lit(0.0)),
        lambda done, x: F.concat(done, F.array(F.element_at(done, -1) + F.exp(x))),
        lambda done: F.slice(done, 2, F.size(done) - 1),
    )


def repetition_rates(
    docs: DataFrame, source: str, text: str, weights: Mapping[str, float] | None, smoothing: float, epochs: float,
) -> DataFrame:
    """Mean number of times a document of each source is used, with the source's share of the mix.

    The sizes are bytes of text.  ``weights`` gives sources their share (they
    needn't add up to one; a source that isn't named gets none).  Without it,
    a source's share is its size to the power ``smoothing``.
    """
    sizes = docs.groupBy(F.col(source).alias("_source")).agg(
        F.sum(F.coalesce(F.octet_length(text), F.lit(0)).cast("double")).alias("_size")
    )
    if weights is None:
        sizes = sizes.withColumn("_weight", F.pow("_size", F.lit(smoothing)))
    else:
        given = F.create_map(*(F.lit(x) for pair in weights.items() for x in pair)).cast("map<string,double>")
        sizes = sizes.withColumn("_weight", F.coalesce(F.try_element_at(given, F.col("_source")), F.lit(0.0)))
    # A source without text can take no share of the mix.
    sizes = sizes.withColumn("_weight", F.when(F.col("_size") > 0, F.col("_weight")).otherwise(0.0))
    sizes = written(sizes, "source-sizes")
    size, weight = sizes.agg(F.sum("_size"), F.sum("_weight")).first()
    per_weight = epochs * size / weight if weight else 0.0
    return sizes.select("_source", F.coalesce(per_weight * F.try_divide("_weight", "_size"), F.lit(0.0)).alias("_rate"))


def mix_sources(
    docs: DataFrame,
    weights: Mapping[str, float] | None = None,
    smoothing: float = 0.7,
    epochs: float = 1.0,
    seed: int = 17,
    key: str = "doc_id",
    source: str = "source",
    text: str = "text",
    copy: str = "copy",
) -> DataFrame:
    """Repeat and drop documents so that sources reach their target shares, in random order.

    Each document is used a Poisson number of times whose mean is the rate
    its source needs; a hash of the document's id and ``seed`` picks the
    number, so a run can be repeated.  The whole mix holds about ``epochs``
    times the bytes of the input.  Rows keep their columns and get ``copy``,
    counted from 0 within a document.

    Rows are dealt to partitions and sorted there by a seeded hash of the row's place in
    the input and the copy, which is a random order over the whole output.  No step groups
    documents by source or id, so neither a source nor an id with most rows makes a large task.

    Null sources form one source of their own.  A document with a null id is
    picked by its text.  Rows equal in id get the same number of copies.
    Null or empty texts count no bytes, and follow their source's rate.  If no
    source has both text and weight, the mix is empty.  A column of the input named
    like ``copy`` is replaced.
    """
    docs = docs.drop(copy)
    rates = repetition_rates(docs, source, text, weights, smoothing, epochs)
    # Written, so that Spark doesn't move this work on sources to every document.
    steps = written(rates.select(
        "_source", F.when(F.col("_rate") > 0, _poisson_steps(F.greatest("_rate", F.lit(1e-300)))).alias("_steps")
    ), "repetition-steps")
    identity = F.coalesce(F.col(key).cast("string"), F.col(text))
    chance = _unit(identity, F.lit(seed))
    # The number of steps below the chance is its place among them.  (A lambda over the steps that reads a column of the
    # documents would end up in a filter on the sources alone, where Spark doesn't find that column.)
    times = F.array_position(F.array_sort(F.array_append("_steps", F.col("_chance"))), F.col("_chance")).cast("int") - 1
    repeated = (
        docs.withColumn("_row", F.monotonically_increasing_id()).join(steps, F.col(source).eqNullSafe(F.col("_source")))
        .withColumn("_chance", chance)
        .withColumn("_times", F.when(F.col("_steps").isNotNull(), times).otherwise(0))
        .where("_times > 0")
        .withColumn(copy, F.explode(F.sequence(F.lit(0), F.col("_times") - 1)))
        .withColumn("_place", F.xxhash64("_row", copy, F.lit(seed + 1)))
    )
    return repeated.repartition("_place").sortWithinPartitions("_place").select(*docs.columns, copy)
