"""Language identification by the nearest of several centroids per language."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from galley.llm.exchange import one_array
from galley.llm.words import LOWER, blocks, small_batches

UNKNOWN = "und"
BITS = 13
_SIZE = 1 << BITS
_ROWS = 256  # texts whose dense vectors are held at once
_SPACE = 32
# Bytes of letters, lower-cased in A-Z; all else counts as a space.
_LETTERS = np.full(256, _SPACE, np.uint8)
for _first, _last in ((65, 90), (97, 122), (128, 255)):
    _LETTERS[_first:_last + 1] = LOWER[_first:_last + 1]


def gram_counts(texts: pa.Array) -> Iterator[np.ndarray]:
    """How often each text holds each three-byte gram (by hash), some texts at a time: one row per text.

    Grams take in the spaces around a word, but none is centred on a space.
    """
    for data, bounds in blocks(texts):
        data = _LETTERS[data].astype(np.uint32)
        before, after = np.roll(data, 1), np.roll(data, -1)
        filled = bounds[:-1] < bounds[1:]
        before[bounds[:-1][filled]] = after[bounds[1:][filled] - 1] = _SPACE
        grams = (before << 16 | data << 8 | after) * np.uint32(0x9E3779B1) >> np.uint32(32 - BITS)
        real = data != _SPACE
        for at in range(0, len(bounds) - 1, _ROWS):
            some = bounds[at:at + _ROWS + 1]
            own = slice(some[0], some[-1])
            row = np.repeat(np.arange(len(some) - 1), np.diff(some))[real[own]]
            yield np.bincount(row * _SIZE + grams[own][real[own]], minlength=(len(some) - 1) * _SIZE).reshape(-1, _SIZE)


def _unit(rows: np.ndarray) -> np.ndarray:
    return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-12)


@dataclass
class LanguageModel:
    """Centroids of unit length, with the language of each and the least cosine that its texts keep to."""

    rarity: np.ndarray
    languages: list[str]
    centroids: np.ndarray
    least: np.ndarray

    def vectors(self, counts: np.ndarray) -> np.ndarray:
        return _unit((np.log1p(counts) * self.rarity).astype(np.float32))


def _clusters(rows: np.ndarray, most: int, rounds: int = 12) -> tuple[np.ndarray, np.ndarray]:
    """Centroids of unit length, and each row's cosine with its nearest, by k-means on the sphere.

    Each first centroid is the row farthest from those before it.
    """
    centroids = _unit(rows.mean(0, keepdims=True))
    while len(centroids) < min(most, len(rows)):
        centroids = np.concatenate([centroids, rows[[(rows @ centroids.T).max(1).argmin()]]])
    for _ in range(rounds):
        nearest = (rows @ centroids.T).argmax(1)
        centroids = _unit(np.stack([rows[nearest == c].mean(0) for c in np.unique(nearest)]))
    return centroids, rows @ centroids.T


def train(
    docs: DataFrame, lang: str = "lang", text: str = "text", key: str = "doc_id",
    per_language: int = 1_000, most_languages: int = 500, clusters: int = 4, outside: float = 0.005,
) -> LanguageModel:
    """Learn the languages of ``docs`` from their texts.

    How rare each gram is gets counted over all rows with a language and a
    text.  The centroids (up to ``clusters`` for a language) come from about
    ``per_language`` texts of each language, picked by a hash, for the
    ``most_languages`` commonest languages.  All but the share ``outside`` of those
    texts have a cosine with their centroid above its ``least``.
    """
    known = docs.where(F.col(lang).isNotNull() & F.col(text).isNotNull()).select(
        F.col(lang).alias("lang"), F.col(text).alias("text"), F.xxhash64(key, text).alias("turn")
    )

    def document_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, texts = np.zeros(_SIZE, np.int64), 0
        for batch in small_batches(batches, "text"):
            for counts in gram_counts(one_array(pa.chunked_array([batch["text"]]))):
                total += (counts > 0).sum(0)
                texts += len(counts)
        if texts:  # the last row holds the number of texts
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(_SIZE + 1)), pa.array(np.append(total, texts))], names=["gram", "texts"])

    found = known.select("text").mapInArrow(document_counts, "gram long, texts long").groupBy("gram").agg(F.sum("texts"))
    holding = np.zeros(_SIZE + 1)
    for gram, texts in found.collect():  # one row for each gram
        holding[gram] = texts
    rarity = np.log((1 + holding[-1]) / (1 + holding[:-1])) + 1
    model = LanguageModel(rarity, [], np.zeros((0, _SIZE), np.float32), np.zeros(0))

    sizes = known.groupBy("lang").count().orderBy(F.desc("count"), "lang").limit(most_languages).collect()
    if not sizes:
        return model
    share = F.create_map(*(F.lit(x) for name, count in sizes for x in (name, min(1.0, per_language / count))))
    picked = known.where(F.pmod("turn", F.lit(1 << 30)) < share[F.col("lang")] * (1 << 30))

    def vectorise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, "text"):
            rows = [r for counts in gram_counts(one_array(pa.chunked_array([batch["text"]]))) for r in model.vectors(counts)]
            grams = [np.flatnonzero(r) for r in rows]
            yield pa.RecordBatch.from_arrays(
                [batch["lang"], pa.array([g.astype("<u2").tobytes() for g in grams]), pa.array([r[g].tobytes() for r, g in zip(rows, grams)])],
                names=["lang", "grams", "weights"],
            )

    def cluster(table: pa.Table) -> pa.Table:
        rows = np.zeros((len(table), _SIZE), np.float32)
        for row, grams, weights in zip(rows, table["grams"].to_pylist(), table["weights"].to_pylist()):
            row[np.frombuffer(grams, "<u2")] = np.frombuffer(weights, np.float32)
        centroids, cosines = _clusters(rows[rows.any(1)], clusters) if rows.any() else (rows[:0], rows[:, :0])
        nearest = cosines.argmax(1) if len(centroids) else None
        least = [float(np.quantile(cosines[nearest == c, c], outside)) if (nearest == c).any() else 0.0 for c in range(len(centroids))]
        return pa.table({
            "lang": pa.array([table["lang"][0].as_py()] * len(centroids), pa.string()),
            "centroid": pa.array([c.astype(np.float32).tobytes() for c in centroids], pa.binary()),
            "least": pa.array(least, pa.float64()),
        })

    learned = picked.mapInArrow(vectorise, "lang string, grams binary, weights binary").groupBy("lang").applyInArrow(
        cluster, "lang string, centroid binary, least double"
    ).orderBy("lang", "centroid").collect()  # at most most_languages * clusters rows
    if learned:
        model.languages = [r["lang"] for r in learned]
        model.centroids = np.stack([np.frombuffer(r["centroid"], np.float32) for r in learned])
        model.least = np.array([r["least"] for r in learned])
    return model


def has_letter(text: str) -> Column:
    return F.coalesce(F.regexp(text, F.lit(r"\p{L}")), F.lit(False))


def identify(docs: DataFrame, model: LanguageModel, text: str = "text") -> DataFrame:
    """Every row with ``lang_pred``, ``score`` and ``rejected``.

    ``lang_pred`` is the language of the centroid whose cosine with the text is
    highest, and ``score`` is that cosine (0 to 1).  ``rejected`` says that the
    text is farther from that centroid than nearly all it was made from: it is
    likely in another language, or no prose.

    A text that is null or has no letter is ``und`` with score 0, and rejected;
    so is every text if the model knows no language.  Columns of the input named like
    the new ones are replaced.
    """
    kept = docs.drop("lang_pred", "score", "rejected", "_letter")

    def nearest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = np.array([*model.languages, UNKNOWN], object)
        for batch in small_batches(batches, text):
            usable = batch["_letter"].to_numpy(zero_copy_only=False) & bool(model.languages)
            best, score = np.full(len(batch), -1), np.zeros(len(batch))
            if model.languages:
                cosines = np.concatenate([
                    model.vectors(counts) @ model.centroids.T for counts in gram_counts(one_array(pa.chunked_array([batch[text]])))
                ])
                best = np.where(usable, cosines.argmax(1), -1)
                score = np.where(usable, np.clip(cosines.max(1).astype(np.float64), 0, 1), 0)
            rejected = ~usable | (score < np.append(model.least, 0)[best])
            own = batch.drop_columns(["_letter"])
            yield pa.RecordBatch.from_arrays(
                [*own.columns, pa.array(names[best], pa.string()), pa.array(score), pa.array(rejected)],
                names=[*own.schema.names, "lang_pred", "score", "rejected"],
            )

    schema = T.StructType([
        *kept.schema, T.StructField("lang_pred", T.StringType()), T.StructField("score", T.DoubleType()),
        T.StructField("rejected", T.BooleanType()),
    ])
    return kept.withColumn("_letter", has_letter(text)).mapInArrow(nearest, schema)
