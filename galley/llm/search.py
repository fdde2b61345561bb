"""Ranked search for words through bit-sliced signatures of the documents.

Every document has a signature: a row of bits in which each of its terms sets
a few, chosen by hash.  Signatures of about equal size are stored together, turned
on their side: one slice holds the same bit of many documents.  The slices of
a term's bits, combined, show all documents that hold the term and a few that
don't.  Further bits tell whether a term occurs twice or more, and four times or
more.  So the slices give every document a score that it can't exceed, without
a look at its text; only texts that may reach the best ones are scored.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from galley.llm.exchange import one_array, summed
from galley.llm.storage import written
from galley.llm.words import mix, small_batches, word_hashes

# Terms are runs of ASCII letters and digits and of all bytes above ASCII.
_TERMS = np.zeros(256, bool)
for _first, _last in ((48, 57), (65, 90), (97, 122), (128, 255)):
    _TERMS[_first:_last + 1] = True

_LEVELS = (1, 2, 4)  # numbers of occurrences that a signature tells apart
_BITS = 3  # bits that a term sets
_ROOM = 8  # bits in a signature for each entry, at least
_STEP = np.uint64(0x9E3779B97F4A7C15)
_AT_ONCE = 1_024  # documents bounded together


def _places(terms: np.ndarray, level: int, width: int) -> np.ndarray:
    """The bits that terms set in signatures of ``width`` bits, one row for each of a term's bits."""
    seeds = np.arange(_BITS, dtype=np.uint64)[:, None] + np.uint64(_BITS * level + 1)
    return (mix(terms[None, :] + seeds * _STEP) >> np.uint64(65 - width.bit_length())).astype(np.int64)


def _sorted_terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each text's distinct terms with its row and their occurrences."""
    terms, bounds = word_hashes(texts, lower=True, kinds=_TERMS)
    for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
        terms[a:b].sort()
    fresh = np.ones(len(terms), bool)
    fresh[1:] = terms[1:] != terms[:-1]
    fresh[bounds[:-1][np.diff(bounds) > 0]] = True
    first = np.flatnonzero(fresh)
    return terms[first], np.searchsorted(bounds, first, "right") - 1, np.diff(np.append(first, len(terms)))


def build_index(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Index whole texts: a table of blocks, written to the shared folder.

    A block holds signatures of ``width`` bits (``slices``) for the documents in
    ``keys``, with their numbers of terms in ``sizes``.  One block of each batch also lists the batch's distinct
    ``terms`` with the numbers of documents that ``held`` them.  Documents without a
    term aren't in the index.
    """
    kind = docs.schema[key].dataType

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, "text", 12_000_000):
            terms, row, times = _sorted_terms(one_array(pa.chunked_array([batch["text"]])))
            sizes = np.bincount(row, times, len(batch)).astype(np.int64)
            entries = np.bincount(row, sum((times >= n).astype(np.int64) for n in _LEVELS), len(batch))
            width = np.where(entries > 0, 1 << np.ceil(np.log2(np.maximum(entries * _ROOM, 64))).astype(np.int64), 0)
            vocabulary, held = summed(terms)
            for bits in np.unique(width[width > 0]).tolist():
                own = np.flatnonzero(width == bits)
                place = np.full(len(batch), -1)
                place[own] = np.arange(len(own))
                slices = np.zeros((bits, len(own) + 7 >> 3), np.uint8)
                for level, least in enumerate(_LEVELS):
                    some = (width[row] == bits) & (times >= least)
                    at = place[row[some]]
                    for slice_ in _places(terms[some], level, bits):
                        np.bitwise_or.at(slices, (slice_, at >> 3), (1 << (at & 7)).astype(np.uint8))
                yield pa.RecordBatch.from_arrays([
                    pa.array([batch["key"].take(pa.array(own)).to_pylist()], pa.list_(batch["key"].type)),
                    pa.array([sizes[own].tolist()], pa.list_(pa.int64())), pa.array([bits], pa.int32()), pa.array([slices.tobytes()]),
                    pa.array([vocabulary.tobytes()]), pa.array([held.astype("<u4").tobytes()]),
                ], names=["keys", "sizes", "width", "slices", "terms", "held"])
                vocabulary, held = vocabulary[:0], held[:0]

    return written(
        docs.select(F.col(key).alias("key"), F.col(text).alias("text")).mapInArrow(
            build, f"keys array<{kind.simpleString()}>, sizes array<long>, width int, slices binary, terms binary, held binary"
        ), "signatures",
    )


class _Questions:
    """Some items' terms with their weights, and how a document scores for them."""

    def __init__(self, rows: list, k: int):
        texts = pa.array([r[1] for r in rows], pa.large_string())
        terms, row, _ = _sorted_terms(texts)
        self.k, self.ids = k, [r[0] for r in rows]
        self.terms, which = np.unique(terms, return_inverse=True)
        self.of = [which[row == i] for i in range(len(rows))]

    def weigh(self, documents: int, words: int, held: np.ndarray) -> None:
        self.documents, self.length = documents, max(words, 1)
        self.weights = np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * int(df) + 1))) for df in held], np.int64)

    def parts(self, times: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """What a term of weight one adds, by its occurrences and the document's number of terms."""
        m = 100 - 90 + (90 * sizes * self.documents) // self.length
        return (1_000_000_000 * times) // (1_000 * times + 8 * m)

    def bounds(self, width: int, slices: bytes, sizes: np.ndarray) -> Iterator[tuple[int, int, np.ndarray]]:
        """For some documents at a time: their first place, an item, and the scores they can't exceed."""
        table = np.frombuffer(slices, np.uint8).reshape(width, -1)
        at_most = [np.minimum(sizes, n) for n in (*(n - 1 for n in _LEVELS[1:]), np.iinfo(np.int64).max)]
        parts = np.stack([self.parts(n, sizes) for n in at_most])
        steps = np.diff(parts, axis=0, prepend=0).astype(np.float64)  # what each further level adds
        for at in range(0, len(sizes), _AT_ONCE):
            some, levels = table[:, at >> 3:at + _AT_ONCE >> 3], []
            for level in range(len(_LEVELS)):
                held = np.bitwise_and.reduce(some[_places(self.terms, level, width)], axis=0)
                levels.append(held & levels[-1] if levels else held)
            step = steps[:, at:at + _AT_ONCE]
            for item, own in enumerate(self.of):
                bits = np.unpackbits(np.stack([held[own] for held in levels]), axis=2, count=step.shape[1], bitorder="little")
                yield at, item, (np.einsum("t,ltd->ld", self.weights[own].astype(np.float64), bits) * step).sum(0)

    def scores(self, texts: pa.Array, wanted: list[list[int]]) -> Iterator[tuple[int, int, int]]:
        """Row, item and exact score of every text for the items it is wanted for."""
        terms, row, times = _sorted_terms(texts)
        sizes = np.bincount(row, times, len(texts)).astype(np.int64)
        place = np.minimum(np.searchsorted(self.terms, terms), max(len(self.terms) - 1, 0))
        known = self.terms[place] == terms if len(self.terms) else np.zeros(len(terms), bool)
        row, place, times = row[known], place[known], times[known]
        start = np.searchsorted(row, np.arange(len(texts) + 1))
        found = np.zeros(len(self.terms), np.int64)
        for i, items in enumerate(wanted):
            own = slice(start[i], start[i + 1])
            found[place[own]] = self.weights[place[own]] * self.parts(times[own], sizes[i])
            for item in items:
                yield i, item, int(found[self.of[item]].sum())
            found[place[own]] = 0


def _best(rows: DataFrame, score: str, k: int) -> DataFrame:
    order = Window.partitionBy("item").orderBy(F.desc(score), F.col("key").asc_nulls_last())
    return rows.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def _search(docs: DataFrame, index: DataFrame, asked: _Questions, most_broadcast: int) -> DataFrame:
    kind = docs.schema["key"].dataType.simpleString()
    pairs = f"item int, key {kind}, bound double"

    def promising(least: list[float] | None):
        """Documents that can reach ``least`` for an item; without it, those of each block with the highest bounds."""

        def pick(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for i in range(len(batch)):
                    keys, sizes = batch["keys"][i].as_py(), np.array(batch["sizes"][i].as_py(), np.int64)
                    out: list[list] = [[], [], []]
                    for at, item, bound in asked.bounds(batch["width"][i].as_py(), batch["slices"][i].as_buffer(), sizes):
                        if least is None:
                            near = np.argsort(-bound, kind="stable")[:asked.k]
                            near = near[bound[near] > 0]
                        else:
                            near = np.flatnonzero((bound > 0) & (bound >= least[item]))
                        out[0] += [item] * len(near)
                        out[1] += [keys[at + j] for j in near.tolist()]
                        out[2] += bound[near].tolist()
                    if out[0]:
                        yield pa.RecordBatch.from_arrays([
                            pa.array(values, kind) for values, kind in zip(out, (pa.int32(), batch["keys"].type.value_type, pa.float64()))
                        ], names=["item", "key", "bound"])

        return index.select("keys", "sizes", "width", "slices").mapInArrow(pick, pairs)

    def rescored(chosen: DataFrame) -> DataFrame:
        """The exact scores of the chosen documents, read from their texts."""
        wanted = written(chosen.groupBy(F.col("key").alias("wanted")).agg(F.collect_set("item").alias("items")), "promising")
        small = wanted.count() <= most_broadcast
        joined = docs.join(F.broadcast(wanted) if small else wanted, F.col("key").eqNullSafe(F.col("wanted"))).select("key", "text", "items")

        def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in small_batches(batches, "text"):
                found = list(asked.scores(one_array(pa.chunked_array([batch["text"]])), batch["items"].to_pylist()))
                row, item, total = (np.array(c, np.int64) for c in zip(*found)) if found else [np.zeros(0, np.int64)] * 3
                yield pa.RecordBatch.from_arrays(
                    [pa.array(item.astype(np.int32)), batch["key"].take(pa.array(row)), pa.array(total)], names=["item", "key", "score"]
                )

        return _best(joined.mapInArrow(score, f"item int, key {kind}, score long").where("score > 0"), "score", asked.k)

    first = written(rescored(_best(promising(None), "bound", asked.k)), "first-scores")
    least = [0.0] * len(asked.ids)
    for item, score in first.where(F.col("rank") == asked.k).select("item", "score").collect():  # at most one row for each item
        least[item] = float(score)
    return rescored(promising(least))


def search(
    docs: DataFrame, items: DataFrame, k: int = 10, key: str = "doc_id", text: str = "text", item: str = "item_id",
    item_text: str = "text", index: DataFrame | None = None, at_once: int = 1_000, most_broadcast: int = 100_000,
) -> DataFrame:
    """The ``k`` documents that score highest for each item: ``item, rank, key, score``.

    Terms are runs of letters, digits and bytes above ASCII, lower-cased in A-Z.
    A term of the item adds its weight, which falls with the share of documents
    that hold it, times a part that grows with its occurrences and falls with the
    document's length; all in whole numbers.  Only scores above 0 count, and equal
    ones go by the smaller key.

    Bounds from the signatures pick ``k`` documents for each item, whose exact scores
    set what a document must be able to reach.  All that can are scored from
    their texts, so the result is that of scoring every text.  ``index`` is
    what :func:`build_index` made of the same ``docs`` (default: made here).  Items are
    searched ``at_once`` at a time.

    A null text has no terms.  Repeated document rows each count and can each take a
    rank; a null key comes after others.  Repeated item rows count once, and items of one id with
    different texts are asked as one text.
    """
    index = build_index(docs, key, text) if index is None else index
    spark = docs.sparkSession
    texts = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    size = index.select(F.size("keys").alias("n"), F.aggregate("sizes", F.lit(0).cast("long"), lambda a, b: a + b).alias("words"))
    documents, words = size.agg(F.coalesce(F.sum("n"), F.lit(0)), F.coalesce(F.sum("words"), F.lit(0))).first()

    schema = T.StructType([
        T.StructField(item, items.schema[item].dataType), T.StructField("rank", T.IntegerType()),
        T.StructField(key, docs.schema[key].dataType), T.StructField("score", T.LongType()),
    ])
    found = spark.createDataFrame([], schema)
    rows = items.groupBy(F.col(item).alias("id")).agg(F.array_join(F.sort_array(F.collect_set(item_text)), " ").alias("text")).orderBy("id")
    waiting, asking = rows.toLocalIterator(), True
    while asking:
        block = [r for _, r in zip(range(at_once), waiting)]
        asking = len(block) == at_once
        if not block:
            break
        asked = _Questions(block, k)
        terms = asked.terms

        def held(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total = np.zeros(len(terms), np.int64)
            for batch in batches:
                for own, count in zip(batch["terms"].to_pylist(), batch["held"].to_pylist()):
                    own, count = np.frombuffer(own, np.uint64), np.frombuffer(count, "<u4")
                    if len(own):
                        at = np.minimum(np.searchsorted(own, terms), len(own) - 1)
                        total += np.where(own[at] == terms, count[at], 0)
            some = np.flatnonzero(total)
            yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(total[some])], names=["term", "held"])

        df = np.zeros(len(terms), np.int64)
        for term, count in index.select("terms", "held").mapInArrow(held, "term long, held long").groupBy("term").agg(F.sum("held")).collect():
            df[term] = count  # one row for each term asked for
        asked.weigh(documents, words, df)
        ids = spark.createDataFrame(list(enumerate(asked.ids)), T.StructType([T.StructField("item", T.IntegerType()), schema[0]]))
        best = _search(texts, index, asked, most_broadcast).join(F.broadcast(ids), "item")
        found = found.union(best.select(item, "rank", F.col("key").alias(key), "score"))
    return found
