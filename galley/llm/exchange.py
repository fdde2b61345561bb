"""Questions about 64-bit keys between groups of documents.

Some operators must know, for every n-gram of every document, something about
the whole corpus (how often it occurs, where it occurs first).  One row per
n-gram would make the shuffle many times larger than the texts.  Instead
documents are dealt into groups of a few megabytes.  Each group sends its
distinct keys, sorted and packed, to the buckets that own them; a bucket
answers every group with one packed array in the order of the keys it got.
A key that very many documents share costs one entry per group, so no bucket
grows with a frequent key.

The keys of a group don't depend on the order of its rows, so a group can
work out the same keys again later and line them up with the answers.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

GROUP_BYTES = 8_000_000
QUESTION = "grp long, bucket int, head binary, low binary, extra binary"
ANSWER = "grp long, bucket int, answer binary, tally array<long>"


def groups_for(docs: DataFrame, text: str, group_bytes: int = GROUP_BYTES) -> int:
    """Number of groups that keeps each near ``group_bytes`` of text."""
    total = docs.agg(F.sum(F.octet_length(text).cast("long"))).first()[0] or 0
    return int(total // group_bytes) + 1


def group_of(n_groups: int, *columns: str) -> Column:
    return F.pmod(F.xxhash64(*columns), F.lit(n_groups))


def _pack(keys: np.ndarray) -> tuple[bytes, bytes]:
    """Sorted keys by byte planes: the upper planes repeat, and so compress well."""
    planes = keys.astype(">u8").view(np.uint8).reshape(-1, 8)
    return planes[:, :3].T.tobytes(), planes[:, 3:].tobytes()


def _unpack(head: bytes, low: bytes) -> np.ndarray:
    planes = np.empty((len(head) // 3, 8), np.uint8)
    planes[:, :3] = np.frombuffer(head, np.uint8).reshape(3, -1).T
    planes[:, 3:] = np.frombuffer(low, np.uint8).reshape(-1, 5)
    return planes.reshape(-1).view(">u8").astype(np.uint64)


def lowest_key(bucket: int, buckets: int) -> int:
    """The least key that ``bucket`` owns: buckets divide the keys into equal ranges."""
    return -(-(bucket << 64) // buckets)


def _edges(keys: np.ndarray, buckets: int) -> np.ndarray:
    """Where each bucket's share of the sorted keys starts (one more bound at the end)."""
    lowest = [lowest_key(b, buckets) for b in range(1, buckets)]
    return np.concatenate([[0], np.searchsorted(keys, np.array(lowest, np.uint64)), [len(keys)]])


def questions(group: int, keys: np.ndarray, buckets: int, extra: np.ndarray) -> pa.Table:
    """Rows that carry a group's sorted distinct ``keys`` with a fixed-size ``extra`` each."""
    edges = _edges(keys, buckets)
    full = [b for b in range(buckets) if edges[b] < edges[b + 1]]
    packed = [_pack(keys[edges[b]:edges[b + 1]]) for b in full]
    return pa.table({
        "grp": pa.array([group] * len(full), pa.int64()),
        "bucket": pa.array(full, pa.int32()),
        "head": pa.array([p[0] for p in packed], pa.binary()),
        "low": pa.array([p[1] for p in packed], pa.binary()),
        "extra": pa.array([extra[edges[b]:edges[b + 1]].tobytes() for b in full], pa.binary()),
    })


def answered(
    asked: DataFrame,
    kind: np.dtype,
    answer: Callable[[np.ndarray, np.ndarray, np.ndarray], np.ndarray],
    tally: Callable[[np.ndarray, np.ndarray, np.ndarray], list[int]] | None = None,
) -> DataFrame:
    """Answer every question.

    ``answer(key, extra, group)`` gets the number of each entry's key among the
    bucket's distinct keys, its extra value and its group, and returns one
    value per entry.  ``tally`` gets the same and returns totals over the
    bucket, which its first answer carries.
    """

    def one_bucket(table: pa.Table) -> pa.Table:
        rows = table.to_pydict()
        keys = [_unpack(h, low) for h, low in zip(rows["head"], rows["low"])]
        sizes = [len(k) for k in keys]
        extra = np.concatenate([np.frombuffer(x, kind) for x in rows["extra"]])
        groups = np.repeat(np.array(rows["grp"], np.int64), sizes)
        key = np.unique(np.concatenate(keys), return_inverse=True)[1]
        found = np.split(answer(key, extra, groups), np.cumsum(sizes)[:-1])
        return pa.table({
            "grp": table["grp"], "bucket": table["bucket"],
            "answer": pa.array([f.tobytes() for f in found], pa.binary()),
            "tally": pa.array([tally(key, extra, groups) if tally else None] + [None] * (len(found) - 1), pa.list_(pa.int64())),
        })

    return asked.groupBy("bucket").applyInArrow(one_bucket, ANSWER)


def frequent_keys(asked: DataFrame, at_least: int) -> DataFrame:
    """The keys (column ``key``, a signed long) whose counts, sent as 64-bit ``extra`` values, add up to ``at_least``."""

    def one_bucket(table: pa.Table) -> pa.Table:
        keys = np.concatenate([_unpack(h, low) for h, low in zip(table["head"].to_pylist(), table["low"].to_pylist())])
        counts = np.concatenate([np.frombuffer(x, "<u8") for x in table["extra"].to_pylist()])
        keys, total = summed(keys, counts)
        return pa.table({"key": pa.array(keys[total >= at_least].view(np.int64))})

    return asked.groupBy("bucket").applyInArrow(one_bucket, "key long")


def summed(keys: np.ndarray, counts: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """The sorted distinct keys with the sums of their counts (one each, if not given)."""
    if counts is None:
        keys = np.sort(keys)
    else:
        order = np.argsort(keys)
        keys, counts = keys[order], counts[order]
    first = np.flatnonzero(np.concatenate([np.ones(min(len(keys), 1), bool), keys[1:] != keys[:-1]]))
    if counts is None:
        return keys[first], np.diff(np.append(first, len(keys))).astype("<u8")
    return keys[first], np.add.reduceat(counts, first).astype("<u8") if len(first) else np.zeros(0, "<u8")


def lined_up(answers: pa.Table, kind: np.dtype) -> np.ndarray:
    """A group's answers in the order of its sorted distinct keys."""
    found = sorted(zip(answers["bucket"].to_pylist(), answers["answer"].to_pylist()))
    return np.frombuffer(b"".join(a for _, a in found), kind)


def one_array(column: pa.ChunkedArray) -> pa.Array:
    """The column as one array with 64-bit bounds."""
    return pa.concat_arrays([c.cast(pa.large_string()) for c in column.chunks] or [pa.array([], pa.large_string())])
