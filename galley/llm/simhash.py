"""Near-duplicate documents by 64-bit SimHash fingerprints."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from galley.llm.components import connected_components
from galley.llm.exchange import one_array
from galley.llm.storage import written
from galley.llm.words import blocks

MAX_DISTANCE = 4
SHINGLE_SEED = 42

# The 64 bits are cut into six blocks.  However four differing bits fall, one of
# these triples of blocks holds at most one of them.
_BLOCK_STARTS = (0, *accumulate((11, 11, 11, 11, 10, 10)))
_TRIPLES = ((0, 1, 2), (0, 1, 3), (2, 3, 4), (2, 3, 5), (0, 4, 5), (1, 4, 5))
# 31 bits, numbered from 1, form a Hamming code: a perfect covering code of radius 1.
_CODE_BITS = 31


def _code_positions(triple: tuple[int, ...]) -> list[int]:
    """The bits that a triple of blocks gives to its code; a code has no room for more than 31."""
    return [b for k in triple for b in range(_BLOCK_STARTS[k], _BLOCK_STARTS[k + 1])][:_CODE_BITS]


def _flips_by_syndrome() -> np.ndarray:
    """For each syndrome, the flips of at most two bits that lead to a code word (repeats fill the row)."""
    rows = [[0] * 16]
    for s in range(1, 32):
        pairs = [(1 << (a - 1)) | (1 << ((a ^ s) - 1)) for a in range(1, 32) if a < a ^ s]
        rows.append([1 << (s - 1), *pairs])
    return np.array(rows, np.uint64)


_FLIPS = _flips_by_syndrome()
_PARITY = [np.uint64(sum(1 << (i - 1) for i in range(1, 32) if i >> k & 1)) for k in range(5)]


def fingerprints(texts: pa.Array, shingle: int) -> np.ndarray:
    """SimHash of each text over its word shingles, lower-cased in A-Z, repeats included."""
    out, digest = np.zeros(len(texts), np.uint64), xxhash.xxh64_intdigest
    at = 0
    for data, bounds in blocks(texts):
        hashes, sizes = [], []
        for start, end in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
            words = data[start:end].tobytes().lower().split()
            joined = b" ".join(words)
            ends = list(accumulate(map(len, words), lambda a, b: a + b + 1))
            starts = [0, *(e + 1 for e in ends)]
            last = ends[shingle - 1:] or ends[-1:]
            hashes += [digest(joined[s:e], SHINGLE_SEED) for s, e in zip(starts, last)]
            sizes.append(len(last))
        sizes = np.array(sizes)
        full = np.flatnonzero(sizes)
        if len(full):
            bits = np.unpackbits(np.array(hashes, ">u8").view(np.uint8).reshape(-1, 8), axis=1)
            firsts = (np.cumsum(sizes) - sizes)[full]
            # Up to 255 rows add up in a byte, which is several times faster than in wider numbers.
            steps = np.unique(np.concatenate([firsts, np.arange(0, len(bits), 255)]))
            part = np.add.reduceat(bits, steps, axis=0, dtype=np.uint8).astype(np.int64)
            ones = np.add.reduceat(part, np.searchsorted(steps, firsts), axis=0)
            majority = (2 * ones > sizes[full][:, None]).astype(np.uint8)
            out[at + full] = np.packbits(majority, axis=1).view(">u8").ravel()
        at += len(sizes)
    return out


def postings(prints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Every anchor within covering radius plus one bit of a fingerprint, as (cell, fingerprint)."""
    cells, repeated = [], []
    for k, triple in enumerate(_TRIPLES):
        part = np.zeros(len(prints), np.uint64)
        for place, bit in enumerate(_code_positions(triple)):
            part |= (prints >> np.uint64(bit) & np.uint64(1)) << np.uint64(place)
        syndrome = np.zeros(len(prints), np.int64)
        for place, mask in enumerate(_PARITY):
            syndrome |= (np.bitwise_count(part & mask).astype(np.int64) & 1) << place
        flips = _FLIPS[syndrome]
        real = np.ones(flips.shape, bool)
        real[syndrome == 0, 1:] = False
        cells.append(((part[:, None] ^ flips) | np.uint64(k << _CODE_BITS))[real])
        repeated.append(np.repeat(prints, real.sum(1)))
    return np.concatenate(cells), np.concatenate(repeated)


def _cell_links(prints: np.ndarray, distance: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Links that connect the fingerprints of one cell as all close pairs would."""
    left = np.unique(prints)
    while len(left):
        reached, left = left[:1], left[1:]
        while len(reached) and len(left):
            centre, reached = reached[0], reached[1:]
            close = np.bitwise_count(left ^ centre) <= distance
            near, left = left[close], left[~close]
            if len(near):
                yield np.full(len(near), centre), near
                reached = np.concatenate([reached, near])


def _links(cells: np.ndarray, prints: np.ndarray, distance: int, most: int = 32) -> pa.Table:
    """Links within the cells of sorted postings.

    Small cells compare all their pairs at once.  In a larger one, what a
    fingerprint links to leaves the comparison, so a cell full of near copies
    takes about one look at each and gives one link for each.
    """
    starts = np.flatnonzero(np.concatenate([[True], cells[1:] != cells[:-1]]))
    sizes = np.diff(np.append(starts, len(cells)))
    found = [(np.zeros(0, np.uint64),) * 2]
    for start, size in zip(starts[sizes > most], sizes[sizes > most]):
        found += _cell_links(prints[start:start + size], distance)
    small = np.repeat((sizes > 1) & (sizes <= most), sizes)
    cells, prints = cells[small], prints[small]
    for step in range(1, min(most, len(cells))):
        same = cells[step:] == cells[:-step]
        if not same.any():
            break
        a, b = prints[step:][same], prints[:-step][same]
        close = np.bitwise_count(a ^ b) <= distance
        found.append((a[close], b[close]))
    pairs = np.unique(np.stack([np.concatenate([f[k] for f in found]) for k in (0, 1)], axis=1), axis=0)
    return pa.table({"a": pairs[:, 0].view(np.int64), "b": pairs[:, 1].view(np.int64)})


def close_fingerprints(prints: DataFrame, distance: int) -> DataFrame:
    """Links ``a``, ``b`` that join all of the distinct fingerprints ``fp`` within ``distance`` bits.

    Every triple of blocks has a perfect covering code as anchors.  A
    fingerprint goes to all anchors within the covering radius plus the one
    bit that may differ there, so two close fingerprints meet at the anchor
    next to either.  A pair may be linked through others instead of directly.
    """

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cells, repeated = postings(batch.column(0).to_numpy().view(np.uint64))
            yield pa.RecordBatch.from_arrays(
                [pa.array(cells.view(np.int64)), pa.array(repeated.view(np.int64))], names=["cell", "fp"]
            )

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cells, held = np.zeros(0, np.uint64), np.zeros(0, np.uint64)
        for batch in batches:
            cells = np.concatenate([cells, batch.column(0).to_numpy().view(np.uint64)])
            held = np.concatenate([held, batch.column(1).to_numpy().view(np.uint64)])
            whole = np.searchsorted(cells, cells[-1]) if len(cells) else 0  # the last cell may go on
            if whole:
                yield from _links(cells[:whole], held[:whole], distance).to_batches()
                cells, held = cells[whole:], held[whole:]
        if len(cells):
            yield from _links(cells, held, distance).to_batches()

    return (
        prints.select("fp").mapInArrow(spread, "cell long, fp long")
        .repartition("cell").sortWithinPartitions("cell")
        .mapInArrow(compare, "a long, b long").distinct()
    )


def _grouped(docs: DataFrame, shingle: int, distance: int, key: str, text: str) -> DataFrame:
    """Each row's key, hash of its text and fingerprint, with its group's root fingerprint and least key."""
    if not 0 <= distance <= MAX_DISTANCE:
        raise ValueError(f"distance must be 0 to {MAX_DISTANCE}")

    def one_print_each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = fingerprints(one_array(pa.chunked_array([batch.column(1)])), shingle)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(2), pa.array(found.view(np.int64))], names=["key", "text_hash", "fp"]
            )

    kind = docs.schema[key].dataType.simpleString()
    marked = written(docs.select(key, text, F.xxhash64(text)).mapInArrow(one_print_each, f"key {kind}, text_hash long, fp long"), "fingerprints")
    classes = written(marked.groupBy("fp").agg(F.min("key").alias("least")), "fingerprint-classes")
    roots = connected_components(close_fingerprints(classes, distance))
    grouped = classes.join(roots, classes.fp == roots.node, "left").select("fp", "least", F.coalesce("root", "fp").alias("root"))
    least = grouped.groupBy("root").agg(F.min("least").alias("component_id"))
    return marked.join(grouped.join(least, "root").select("fp", "root", "component_id"), "fp")


def simhash_groups(
    docs: DataFrame, shingle: int = 4, distance: int = MAX_DISTANCE, key: str = "doc_id", text: str = "text",
) -> DataFrame:
    """Each row's ``key``, its fingerprint (16 hex digits) and the least key of its group.

    Words are runs without ASCII white space, lower-cased in A-Z; a shingle is
    ``shingle`` words joined by a space, hashed with XXH64 (seed 42).  A bit is
    set if more than half of the shingles have it.  Documents whose fingerprints
    differ in at most ``distance`` (0 to 4) bits are linked, and linked documents
    form a group.

    A text with fewer words is one shingle.  Null, empty and blank texts have
    the fingerprint zero and are linked like any others.  Repeated rows stay,
    in one group.  Null keys are never a group's least key unless it has no other.
    """
    return _grouped(docs, shingle, distance, key, text).select(
        F.col("key").alias(key), F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id"
    )


def drop_near_copies(
    docs: DataFrame, shingle: int = 4, distance: int = MAX_DISTANCE, key: str = "doc_id", text: str = "text",
) -> DataFrame:
    """One row of each group of :func:`simhash_groups`: that with the group's least key.

    If several texts share that key, the text with the least hash stays, and
    of repeated rows any one.
    """
    rows = _grouped(docs, shingle, distance, key, text).where(F.col("key").eqNullSafe(F.col("component_id")))
    texts = rows.groupBy("root", "key", "text_hash").count()
    kept = written(
        texts.groupBy("root").agg(F.min(F.struct("text_hash", "key", "count")).alias("kept")).select(
            F.col("kept.key").alias("_key"), F.col("kept.text_hash").alias("_hash"), F.col("kept.count").alias("_rows")
        ),
        "kept-documents",
    )
    found = docs.withColumn("_text_hash", F.xxhash64(text)).join(
        kept, F.col(key).eqNullSafe(F.col("_key")) & (F.col("_text_hash") == F.col("_hash"))
    )
    if not kept.where("_rows > 1").isEmpty():
        repeated = found.where("_rows > 1").dropDuplicates([key, "_text_hash"])
        found = found.where("_rows = 1").union(repeated)
    return found.select(*docs.columns)
