"""A text quality classifier: logistic regression over hashed word n-grams."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from galley.llm.exchange import one_array
from galley.llm.words import SPACES, mix, small_batches, word_hashes

BITS = 20
SCALE = 20.0
# Words are runs of letters, digits and bytes above ASCII; a run of other marks is a word as well.
_KINDS = np.where(SPACES, 0, 2).astype(np.uint8)
for _first, _last in ((48, 57), (65, 90), (97, 122), (128, 255)):
    _KINDS[_first:_last + 1] = 1
_AGAIN = np.uint64(1)


def ngram_buckets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of every text's one- and two-word n-grams, and where each text's n-grams start.

    A word that stands right after itself, or after itself and one other,
    counts as the word "again", so that any repetition looks alike.
    """
    words, bounds = word_hashes(texts, lower=True, kinds=_KINDS)
    doc = np.repeat(np.arange(len(texts)), np.diff(bounds))
    seen = words.copy()
    for step in (1, 2):
        again = (words[step:] == words[:-step]) & (doc[step:] == doc[:-step])
        seen[step:][again] = _AGAIN
    before = np.zeros(len(seen), np.uint64)
    before[1:] = np.where(doc[1:] == doc[:-1], seen[:-1], 0)
    both = np.empty(2 * len(seen), np.uint64)
    both[::2], both[1::2] = mix(seen), mix(seen + np.uint64(3) * mix(before + np.uint64(7)))
    return (both >> np.uint64(64 - BITS)).astype(np.int64), 2 * bounds


class FollowTheLeader:
    """Logistic regression with follow-the-regularised-leader updates, one row at a time."""

    def __init__(self, alpha: float = 0.3, beta: float = 1.0, l1: float = 0.01, l2: float = 0.1):
        self.alpha, self.beta, self.l1, self.l2 = alpha, beta, l1, l2
        self.z, self.n = np.zeros((1 << BITS) + 1), np.zeros((1 << BITS) + 1)

    def weights(self, at: np.ndarray | slice = slice(None)) -> np.ndarray:
        z, n = self.z[at], self.n[at]
        pull = np.sign(z) * np.maximum(np.abs(z) - self.l1, 0)
        return -pull / ((self.beta + np.sqrt(n)) / self.alpha + self.l2)

    def learn(self, at: np.ndarray, value: np.ndarray, label: int) -> None:
        w = self.weights(at)
        slope = (1 / (1 + np.exp(-np.clip(w @ value, -35, 35))) - label) * value
        grown = self.n[at] + slope * slope
        self.z[at] += slope - (np.sqrt(grown) - np.sqrt(self.n[at])) / self.alpha * w
        self.n[at] = grown


def train(
    docs: DataFrame, labels: DataFrame, label: str, key: str = "doc_id", text: str = "text",
    max_rows: int = 20_000, passes: int = 3,
) -> np.ndarray:
    """Weights learned from at most ``max_rows`` labelled texts (the last weight is the constant's).

    ``labels`` gives a 0/1 ``label`` for some keys; rows without a label or a
    key are ignored.  If there are more rows, a hash of the key picks them.
    Updates depend on each other, so one task makes them all; the bound on the
    rows keeps it small, and lets the labels go to the texts instead of the
    texts to the labels.  Without labelled texts all weights are zero.
    """
    known = labels.where(F.col(label).isNotNull() & F.col(key).isNotNull()).select(
        F.col(key).alias("_key"), F.col(label).cast("int").alias("label"), F.xxhash64(key).alias("turn")
    )
    rows = known.count()
    if rows > max_rows:
        share = max_rows / rows * 0.97  # the number of hashes under a bound varies a little
        known = known.where(F.col("turn") < int((share * 2 - 1) * 2**63))
    chosen = docs.join(F.broadcast(known), F.col(key) == F.col("_key")).select(
        F.coalesce(text, F.lit("")).alias("text"), "label", "turn"
    )

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model, examples = FollowTheLeader(), []  # a few large arrays for each batch, which return their memory
        for batch in small_batches(batches, "text"):
            buckets, bounds = ngram_buckets(one_array(pa.chunked_array([batch["text"]])))
            found = []
            for start, end in zip(bounds[:-1], bounds[1:]):
                at, count = np.unique(buckets[start:end], return_counts=True)
                found.append((np.append(at, 1 << BITS), np.append(SCALE * count / max(end - start, 1), 1.0)))
            cuts = np.cumsum([0, *(len(at) for at, _ in found)])
            at, value = (np.concatenate(c).astype(kind) for c, kind in zip(zip(*found), (np.int32, np.float32)))
            examples.append((at, value, cuts, batch["label"].to_pylist()))
        for _ in range(passes):
            for at, value, cuts, known_labels in examples:
                for start, end, y in zip(cuts[:-1], cuts[1:], known_labels):
                    model.learn(at[start:end], value[start:end], y)
        yield pa.RecordBatch.from_arrays([pa.array([model.weights().astype("<f4").tobytes()])], names=["weights"])

    found = chosen.repartition(1).sortWithinPartitions("turn", "text").mapInArrow(fit, "weights binary").first()
    return np.frombuffer(found[0], "<f4") if found else np.zeros((1 << BITS) + 1, "<f4")


def score(docs: DataFrame, weights: np.ndarray, text: str = "text", column: str = "score") -> DataFrame:
    """Every row with the chance (0 to 1) that its text has label 1.

    A null or empty text has no n-grams and gets the model's constant.
    A column of the input named like the new one is replaced.
    """
    kept = docs.drop(column)

    def dot(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, text):
            buckets, bounds = ngram_buckets(one_array(pa.chunked_array([batch[text]])))
            total = np.concatenate([[0.0], np.cumsum(weights[buckets], dtype=np.float64)])
            size = np.diff(bounds)
            margin = weights[-1] + SCALE * (total[bounds[1:]] - total[bounds[:-1]]) / np.maximum(size, 1)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(1 / (1 + np.exp(-np.clip(margin, -35, 35))))], names=[*batch.schema.names, column]
            )

    return kept.mapInArrow(dot, T.StructType([*kept.schema, T.StructField(column, T.DoubleType())]))
