"""Phrases whose words occur together more often than apart.

Texts are parsed into chunks that begin and end where three words in a row
hash to zero modulo a constant.  Where a chunk is cut depends on its words alone, so
a passage that many documents share falls into the same chunks in each of
them.  The distinct chunks with their frequencies are a dictionary of the
corpus, and phrases are counted in it, weighted.  Neighbouring chunks share three
words; a phrase counts in the chunk in which its first word isn't shared with
the next one, so it counts once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from galley.llm.exchange import QUESTION, frequent_keys, groups_for, one_array, questions, summed
from galley.llm.storage import written
from galley.llm.words import mix, small_batches, word_blocks

MOST_WORDS = 4
_SHARED = MOST_WORDS - 1  # words that neighbouring chunks share
_CHUNK = 64  # words in a chunk, on average
_BREAKS = np.zeros(256, bool)
_BREAKS[[10, 11, 12, 13, *b".,;:!?"]] = True
_WORDS = ~_BREAKS
_WORDS[[9, 32]] = False
_FILTER_BITS = 27
_PAGE_BITS = 15  # bits in one of Spark's bitmaps


def dictionary(docs: DataFrame, lang: str = "lang", text: str = "text") -> DataFrame:
    """The distinct chunks of all texts: ``lang, own, chunk, times``; phrases that begin in the first ``own`` words count."""

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, "text"):
            done = 0
            for data, bounds, starts, ends, words in word_blocks(one_array(pa.chunked_array([batch["text"]])), True, _WORDS):
                first = np.searchsorted(starts, bounds)  # of each text, and one more
                row = np.repeat(np.arange(len(first) - 1), np.diff(first))
                cut = np.zeros(len(words), bool)
                if len(words) > 2:
                    window = mix(words[:-2] + np.uint64(3) * words[1:-1] + np.uint64(5) * words[2:])
                    cut[:-2] = (window % np.uint64(_CHUNK) == 0) & (row[:-2] == row[2:])
                cut[first[:-1][np.diff(first) > 0]] = True
                at = np.flatnonzero(cut)
                following = np.append(at[1:], len(words))
                inner = np.append(row[at[1:]] == row[at[:-1]], False)[:len(at)]
                last = np.where(inner, following + _SHARED, following) - 1
                raw = data.tobytes()
                yield pa.RecordBatch.from_arrays([
                    batch["lang"].take(pa.array(done + row[at])), pa.array((following - at).astype(np.int32)),
                    pa.array([raw[a:b] for a, b in zip(starts[at].tolist(), ends[last].tolist())], pa.binary()).cast(pa.string()),
                ], names=["lang", "own", "chunk"])
                done += len(bounds) - 1

    texts = docs.select(F.coalesce(lang, F.lit("und")).alias("lang"), F.col(text).alias("text"))
    chunks = texts.mapInArrow(parse, "lang string, own int, chunk string")
    return chunks.groupBy("lang", "own", "chunk").agg(F.count("*").alias("times"))


def _some(batches: Iterator[pa.RecordBatch], most: int = 8_000_000) -> Iterator[pa.Table]:
    """The chunks in tables of some megabytes, so that their phrases are summed before they are sent."""
    held, size = [], 0
    for batch in small_batches(batches, "chunk"):
        held.append(batch)
        size += batch["chunk"].nbytes
        if size > most:
            yield pa.Table.from_batches(held)
            held, size = [], 0
    if held:
        yield pa.Table.from_batches(held)


class _Phrases:
    """The phrases of some chunks, by a hash of language and words."""

    def __init__(self, chunks: pa.Table):
        found, row, place, before, done, breaks, size = [], [], [], [], 0, 0, 0
        self.starts, self.ends, self.texts = [], [], []
        for data, bounds, starts, ends, words in word_blocks(one_array(chunks["chunk"]), False, _WORDS):
            first = np.searchsorted(starts, bounds)
            found.append(words)
            row.append(done + np.repeat(np.arange(len(first) - 1), np.diff(first)))
            before.append(np.repeat(first[:-1], np.diff(first)) + sum(map(len, found[:-1])))
            seen = np.cumsum(_BREAKS[data]) + breaks
            place.append(seen[starts])
            self.starts.append(starts + size)
            self.ends.append(ends + size)
            self.texts.append(data.tobytes())
            done, breaks, size = done + len(bounds) - 1, int(seen[-1]) if len(seen) else breaks, size + len(data)
        self.words, self.row = np.concatenate(found), np.concatenate(row)
        self.piece = np.concatenate(place) + self.row  # both only rise, so a sum stays the same only if both do
        self.own = np.arange(len(self.words)) - np.concatenate(before) < chunks["own"].to_numpy()[self.row]
        self.times = chunks["times"].to_numpy()[self.row]
        self.keys = {1: mix(self.words + chunks["salt"].to_numpy().view(np.uint64)[self.row])}
        self.whole = {1: np.ones(len(self.words), bool)}
        for n in range(2, MOST_WORDS + 1):
            later = max(len(self.words) - n + 1, 0)
            self.keys[n] = mix(self.keys[n - 1][:later] + np.uint64(2 * n + 1) * self.words[n - 1:])
            self.whole[n] = self.piece[:later] == self.piece[n - 1:]

    def text(self, n: int, at: np.ndarray) -> list[bytes]:
        """The words of the phrases of ``n`` words that begin at ``at``, with one space between them."""
        raw, starts, ends = b"".join(self.texts), np.concatenate(self.starts), np.concatenate(self.ends)
        return [b" ".join(raw[a:b].split()) for a, b in zip(starts[at].tolist(), ends[at + n - 1].tolist())]


def _passes(filter_: np.ndarray, keys: np.ndarray) -> np.ndarray:
    slot = keys >> np.uint64(64 - _FILTER_BITS)
    return (filter_[slot >> np.uint64(3)] >> (slot & np.uint64(7)).astype(np.uint8) & 1).astype(bool)


def _filter(keys: DataFrame) -> np.ndarray:
    """A bitmap of fixed size (16 MB) with a bit set for each key; others may share the bit."""
    slot = F.shiftrightunsigned("key", 64 - _FILTER_BITS) + 1
    pages = keys.groupBy(F.bitmap_bucket_number(slot).alias("page")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(slot)).alias("bits"))
    out = np.zeros((1 << _FILTER_BITS - _PAGE_BITS, 1 << _PAGE_BITS - 3), np.uint8)
    for page, bits in pages.collect():
        out[page - 1] = np.frombuffer(bits, np.uint8)
    return out.reshape(-1)


def phrase_counts(chunks: DataFrame, at_least: int) -> DataFrame:
    """How often each phrase of one to four words occurs, if at least ``at_least`` times: ``lang, words, phrase, f``.

    Phrases are first counted by hash.  A filter of the frequent ones then
    leaves few to be counted by their words: first those of one and two words,
    then longer ones that consist of frequent pairs.  The filter never holds
    back a frequent phrase, so the counts are exact.
    """
    buckets = groups_for(chunks, "chunk")
    salted = chunks.withColumn("salt", F.xxhash64("lang"))

    def counted(lengths: tuple[int, ...], pairs: np.ndarray | None) -> np.ndarray:
        def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for table in _some(batches):
                own = _Phrases(table)
                likely = None if pairs is None else _passes(pairs, own.keys[2])
                for n in lengths:
                    take = own.whole[n] & own.own[:len(own.whole[n])]
                    for k in range(n - 1 if likely is not None else 0):
                        take &= likely[k:k + len(take)]
                    keys, times = own.keys[n][take], own.times[:len(take)][take]
                    for part in (times == 1, times > 1):  # nearly all chunks occur once, and plain keys sort faster
                        one = summed(keys[part], None if times[part].max(initial=1) == 1 else times[part])
                        yield from questions(0, one[0], buckets, one[1]).to_batches()

        asked = salted.mapInArrow(count, QUESTION)
        return _filter(written(frequent_keys(asked, at_least), "frequent-phrases"))

    short = counted((1, 2), None)
    long = counted(tuple(range(3, MOST_WORDS + 1)), short)

    def spell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _some(batches):
            own = _Phrases(table)
            for n in range(1, MOST_WORDS + 1):
                take = own.whole[n] & own.own[:len(own.whole[n])]
                at = np.flatnonzero(take)
                at = at[_passes(short if n < 3 else long, own.keys[n][at])]
                _, first, which = np.unique(own.keys[n][at], return_index=True, return_inverse=True)
                yield pa.RecordBatch.from_arrays([
                    table["lang"].combine_chunks().take(pa.array(own.row[at[first]])), pa.array(np.full(len(first), n, np.int32)),
                    pa.array(own.text(n, at[first]), pa.binary()).cast(pa.string()),
                    pa.array(np.bincount(which, own.times[at], len(first)).astype(np.int64)),
                ], names=["lang", "words", "phrase", "f"])

    spelt = salted.mapInArrow(spell, "lang string, words int, phrase string, f long")
    return spelt.groupBy("lang", "words", "phrase").agg(F.sum("f").alias("f")).where(F.col("f") >= at_least)


def collocations(
    docs: DataFrame, lang: str = "lang", text: str = "text", at_least: int = 30, covered: int = 80, most: int = 2_000,
) -> DataFrame:
    """The ``most`` highest-scoring phrases of each language: ``lang, rank, phrase, a, l, r, n, score``.

    Texts are lower-cased in A-Z and end a phrase at ``.,;:!?`` and line ends;
    words are what blanks and tabs divide.  Candidates are phrases of two to four
    words that occur at least ``at_least`` times (``a``).  Cut in two, a phrase
    scores ``floor(2000000 * a / (l + r))``, where its parts occur ``l`` and ``r``
    times; the lowest-scoring cut counts, the first of equal ones.  A candidate
    goes if a longer one holds it and occurs at least ``covered`` percent as
    often.  ``n`` is the number of words in the language.  Equal scores go by
    larger ``a``, then by phrase.

    A null language is ``und``; a null or empty text has no words.  Repeated rows all
    count.
    """
    chunks = written(dictionary(docs, lang, text), "chunks")
    phrases = written(phrase_counts(chunks, at_least), "phrases")
    words = chunks.groupBy("lang").agg(F.sum(F.col("own") * F.col("times")).alias("n"))
    part = lambda start, length: F.array_join(F.slice(F.split("phrase", " "), start, length), " ")
    exact = lambda name: F.col(name).cast("decimal(20,0)")

    whole = phrases.where("words > 1").withColumnRenamed("f", "a")
    cuts = whole.withColumn("k", F.explode(F.sequence(F.lit(1), F.col("words") - 1)))
    cuts = cuts.withColumns({"left": part(F.lit(1), F.col("k")), "right": part(F.col("k") + 1, F.col("words") - F.col("k"))})
    for side, name in (("left", "l"), ("right", "r")):
        cuts = cuts.join(phrases.select("lang", F.col("phrase").alias(side), F.col("f").alias(name)), ["lang", side])
    cuts = cuts.withColumns({"total": exact("l") + exact("r"), "times": exact("a") * 2_000_000})
    scored = cuts.withColumn("score", F.expr("times div total")).groupBy("lang", "phrase", "a").agg(
        F.min(F.struct("score", "k", "l", "r")).alias("cut")
    )

    longer = whole.where("words > 2").withColumn("size", F.explode(F.sequence(F.lit(2), F.col("words") - 1)))
    longer = longer.withColumn("start", F.explode(F.sequence(F.lit(1), F.col("words") - F.col("size") + 1)))
    held = longer.groupBy("lang", part(F.col("start"), F.col("size")).alias("phrase")).agg(F.max("a").alias("longer"))
    kept = scored.join(held, ["lang", "phrase"], "left").where(
        F.col("longer").isNull() | (exact("longer") * 100 < exact("a") * covered)
    ).select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score")

    order = [F.desc("score"), F.desc("a"), "phrase"]
    share = Window.partitionBy("lang", F.pmod(F.xxhash64("phrase"), F.lit(64))).orderBy(*order)
    best = kept.withColumn("rank", F.row_number().over(share)).where(F.col("rank") <= most)
    ranked = best.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order))).where(F.col("rank") <= most)
    return ranked.join(words, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
