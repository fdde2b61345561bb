"""Removing passages that repeat an earlier passage word for word."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from galley.llm.exchange import QUESTION, answered, group_of, groups_for, lined_up, one_array, questions
from galley.llm.storage import written
from galley.llm.words import WORDS, blocks, runs, window_hashes, word_hashes

_PLACE = np.dtype([("doc", "<i8"), ("at", "<i4")])
_NO_KEY = np.iinfo(np.int64).min


class _Group:
    """The words of one group of documents, in the order of their keys."""

    def __init__(self, table: pa.Table, key: str, text: str, window: int):
        texts = one_array(table[text])
        keys = pc.fill_null(table[key].cast(pa.int64()), _NO_KEY).to_numpy()
        size = pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False)
        order = np.lexsort((size, keys))
        self.table, self.keys = table.take(order), keys[order]
        self.texts = texts.take(pa.array(order))
        self.words, self.bounds = word_hashes(self.texts)
        self.window, self.block = window, (window + 1) // 2

    def anchors(self) -> tuple[np.ndarray, np.ndarray]:
        """The distinct rolling blocks, and what is known of each here.

        Bit 0 of what is known: some document has the block at a multiple of
        its length, as an index entry.  Bit 1: it occurs more than once.
        """
        at, hashes = window_hashes(self.words, self.bounds, self.block)
        found, place, count = np.unique(hashes, return_inverse=True, return_counts=True)
        first = np.repeat(self.bounds[:-1], np.diff(self.bounds))[at]
        known = ((count > 1) << 1).astype(np.uint8)
        known[place[(at - first) % self.block == 0]] |= 1
        self.at, self.place = at, place
        return found, known

    def candidates(self, shared: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Windows around a shared anchor: position, distinct hashes, first position of each, hash number."""
        hit = np.zeros(len(self.words) + 1, np.int64)
        hit[self.at + 1] = shared[self.place]
        hits = np.cumsum(hit)
        at, hashes = window_hashes(self.words, self.bounds, self.window)
        near = hits[at + self.window - self.block + 1] > hits[at]
        at = at[near]
        found, first, place = np.unique(hashes[near], return_index=True, return_inverse=True)
        return at, found, at[first], place

    def place_of(self, at: np.ndarray) -> np.ndarray:
        doc = np.searchsorted(self.bounds, at, "right") - 1
        out = np.empty(len(at), _PLACE)
        out["doc"], out["at"] = self.keys[doc], at - self.bounds[doc]
        return out


def _shared(key: np.ndarray, known: np.ndarray, _: np.ndarray) -> np.ndarray:
    """Whether a block is an index entry somewhere and occurs more than once."""
    entry = np.bincount(key, known & 1) > 0
    repeated = (np.bincount(key) > 1) | (np.bincount(key, known >> 1) > 0)
    return (entry & repeated)[key].astype(np.uint8)


def _earliest(key: np.ndarray, place: np.ndarray, group: np.ndarray) -> np.ndarray:
    """Whether an entry is the first place of its window in the whole corpus."""
    order = np.lexsort((group, place["at"], place["doc"], key))
    first = np.ones(len(key), np.uint8)
    first[order[1:][key[order[1:]] == key[order[:-1]]]] = 0
    return first


def _cut(texts: pa.Array, removed: np.ndarray) -> pa.Array:
    """The texts without their removed words and the white space after those."""
    out, sizes, word = [], [np.zeros(1, np.int64)], 0
    for data, bounds in blocks(texts):
        starts, _ = runs(WORDS[data], bounds)
        gone = removed[word:word + len(starts)]
        word += len(starts)
        following = np.append(starts[1:], len(data))
        text_end = bounds[np.minimum(np.searchsorted(bounds, starts, "right"), len(bounds) - 1)]
        step = np.zeros(len(data) + 1, np.int64)
        np.add.at(step, starts[gone], 1)
        np.add.at(step, np.minimum(following, text_end)[gone], -1)
        kept = np.cumsum(step[:-1]) == 0
        out.append(data[kept])
        sizes.append(np.diff(np.concatenate([[0], np.cumsum(kept)])[bounds]))
    offsets = np.cumsum(np.concatenate(sizes)).astype(np.int64)
    data = np.concatenate(out) if out else np.zeros(0, np.uint8)
    made = pa.LargeStringArray.from_buffers(len(texts), pa.py_buffer(offsets), pa.py_buffer(data))
    return pc.if_else(texts.is_valid(), made, None)


def remove_repeats(docs: DataFrame, window: int = 20, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Cut every word that lies in a repeat of an earlier passage of ``window`` or more words.

    Words are runs without ASCII white space, compared as they are.  A passage
    is a repeat if the same words start earlier: in a document with a smaller
    ``key``, or sooner in the same document.  Passages are judged on the texts
    as given, not on what is left of them.  Rows keep their columns, with the
    removed words and the white space after them cut from ``text``, and get
    ``n_words`` (before) and ``n_removed``.

    Every document is cut into blocks of half a window as an index, and every
    rolling window of that length probes it: a repeat of a whole window always
    covers one block.  Around the hits, whole windows are compared to find
    the repeats in full length.  Windows are compared by a 64-bit hash.

    A null text has no words and stays null.  Null keys sort first.  Rows
    that share a key and differ count as one place for windows at the same
    position; of those one row keeps the words.
    """
    n_groups = groups_for(docs, text)
    extra = [c for c in docs.columns if c not in ("n_words", "n_removed")]
    grouped = docs.select(*extra, group_of(n_groups, key, text).alias("_grp"))
    texts = grouped.select("_grp", key, text)

    def probe(table: pa.Table) -> pa.Table:
        found, known = _Group(table, key, text, window).anchors()
        return questions(table["_grp"][0].as_py(), found, n_groups, known)

    def extend(table: pa.Table, answers: pa.Table) -> pa.Table:
        group = _Group(table, key, text, window)
        group.anchors()
        _, found, first, _ = group.candidates(lined_up(answers, np.uint8))
        return questions(table["_grp"][0].as_py(), found, n_groups, group.place_of(first))

    def cut(table: pa.Table, answers: pa.Table) -> pa.Table:
        group = _Group(table, key, text, window)
        group.anchors()
        shared, earliest = (answers.filter(pc.equal(answers["step"], k)) for k in (1, 2))
        at, _, first, place = group.candidates(lined_up(shared, np.uint8))
        repeat = (first[place] != at) | (lined_up(earliest, np.uint8)[place] == 0)
        cover = np.zeros(len(group.words) + 1, np.int64)
        cover[at[repeat]] += 1
        cover[at[repeat] + window] -= 1
        removed = np.cumsum(cover[:-1]) > 0
        per_text = np.diff(np.concatenate([[0], np.cumsum(removed)])[group.bounds])
        out = group.table.drop_columns(["_grp"])
        out = out.set_column(out.schema.get_field_index(text), text, _cut(group.texts, removed).cast(pa.string()))
        return out.append_column("n_words", pa.array(np.diff(group.bounds))).append_column("n_removed", pa.array(per_text))

    asked = texts.groupBy("_grp").applyInArrow(probe, QUESTION)
    shared = written(answered(asked, np.uint8, _shared), "shared-blocks")
    asked = texts.groupBy("_grp").cogroup(shared.groupBy("grp")).applyInArrow(extend, QUESTION)
    earliest = written(answered(asked, _PLACE, _earliest), "earliest-windows")
    answers = shared.withColumn("step", F.lit(1)).union(earliest.withColumn("step", F.lit(2)))
    schema = T.StructType([*docs.select(*extra).schema, T.StructField("n_words", T.LongType()), T.StructField("n_removed", T.LongType())])
    return grouped.groupBy("_grp").cogroup(answers.groupBy("grp")).applyInArrow(cut, schema)
