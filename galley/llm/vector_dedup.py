"""Near-duplicate vectors by an exact range join on cosine similarity."""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from galley.llm.components import connected_components
from galley.llm.storage import written
from galley.llm.vectors import by_length, matrix, some_vectors, usable
from galley.llm.words import mix

_SLACK = 1e-9
_BLOCK = 512


def choose_pivots(sample: np.ndarray, number: int, rounds: int = 10) -> np.ndarray:
    """Centres of ``number`` clusters of unit vectors."""
    pivots = sample[:: max(1, len(sample) // number)][:number].copy()
    for _ in range(rounds):
        own = np.argmax(sample @ pivots.T - (pivots**2).sum(1) / 2, axis=1)
        for k in np.unique(own):
            pivots[k] = sample[own == k].mean(0)
    return np.unique(pivots, axis=0)


def _boundary(unit: np.ndarray, pivots: np.ndarray, reach: float) -> tuple[np.ndarray, np.ndarray]:
    """The nearest pivot of each vector, and the cells that a vector within ``reach`` of it can live in.

    If y lies in cell k, it is no farther from pivot k than from the pivot of
    x.  By the triangle inequality, x then lies within ``reach`` of the plane
    halfway between the two pivots, or beyond it.
    """
    squares = np.maximum(1 + (pivots**2).sum(1) - 2 * unit @ pivots.T, 0)
    own = squares.argmin(1)
    apart = np.sqrt(((pivots[:, None] - pivots) ** 2).sum(-1))
    beyond = squares - squares[np.arange(len(unit)), own][:, None]
    return own, beyond <= 2 * apart[own] * (reach + _SLACK) + _SLACK


def _join_blocks(
    unit: np.ndarray, home: np.ndarray, copied: np.ndarray, weight: np.ndarray, least: float
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Weight of the copied vectors close to each home vector, and pairs that connect them as all close pairs would."""
    homes, others = np.flatnonzero(home), np.flatnonzero(copied)
    rough, close = unit.astype(np.float32), np.empty((len(homes), len(others)), bool)
    for start in range(0, len(homes), _BLOCK):
        rows = homes[start:start + _BLOCK]
        near = rough[rows] @ rough[others].T
        sure = near >= least + 1e-5
        row, column = np.nonzero((near > least - 1e-5) & ~sure)  # too near the threshold for single precision
        for k in range(0, len(row), 1 << 16):
            a, b = row[k:k + (1 << 16)], column[k:k + (1 << 16)]
            sure[a, b] = np.einsum("ij,ij->i", unit[rows[a]], unit[others[b]]) >= least
        close[start:start + _BLOCK] = sure
    both = np.flatnonzero(home & copied)
    close[np.searchsorted(homes, both), np.searchsorted(others, both)] = True
    links = np.array([weight[others[c]].sum() for c in close], np.int64)

    left, free, shared = close.any(1), np.ones(len(others), bool), np.count_nonzero(close, axis=0) > 1
    pairs = [np.zeros((2, 0), np.int64)]
    for first in np.flatnonzero(left):
        reached = [first] if left[first] else []
        left[first] = False
        while reached:
            row = reached.pop()
            new = np.flatnonzero(close[row] & free)
            free[new] = False
            pairs.append(np.stack([np.full(len(new), row), new]))
            new = new[shared[new]]
            for k in range(0, len(new), _BLOCK):
                rest = np.flatnonzero(left)
                some = close[np.ix_(rest, new[k:k + _BLOCK])]
                met = some.any(1)
                pairs.append(np.stack([rest[met], new[k + some[met].argmax(1)]]))
                reached.extend(rest[met])
                left[rest[met]] = False
    row, column = np.concatenate(pairs, axis=1)
    return links, homes[row], others[column]


def vector_groups(
    vectors: DataFrame, least: float = 0.95, key: str = "vec_id", vector: str = "embedding",
    cell_size: int = 8_000, sample: int = 4_096,
) -> DataFrame:
    """Each row's ``key`` with ``n_links``, ``component_id`` and ``kept``.

    Vectors with a cosine of at least ``least`` (in double precision) are
    linked.  ``n_links`` counts the other rows a row is linked with directly,
    ``component_id`` is the least key reachable over links, and ``kept`` says
    whether that is the row's own.

    Equal vectors are joined once.  On the unit sphere a cosine is a distance,
    so the join is a range join: each vector lives in the cell of its nearest
    pivot and is copied to every cell that may hold a vector in range of it.
    Both the vectors that live in a cell and those copied to it are divided into
    blocks of about ``cell_size``, and each task compares one block with
    another, so its memory doesn't grow with the table.  Pivots come from at
    most ``sample`` vectors and only decide where vectors go, never which links
    are found.

    A vector that is null, empty, zero or has null or non-finite components
    has no links.  Only vectors of one length can be linked; each length is joined by itself.
    Repeated keys are rows like any others.
    """
    return reduce(DataFrame.union, [
        _groups(rows, length, least, key, vector, cell_size, sample) for length, rows in by_length(vectors, vector)
    ])


def _groups(vectors: DataFrame, length: int, least: float, key: str, vector: str, cell_size: int, sample: int) -> DataFrame:
    fit = usable(vector) & (F.size(vector) == length)
    classes = written(
        vectors.where(fit).groupBy(F.col(vector).cast("array<double>").alias("v")).agg(F.count("*").alias("weight"))
        .withColumn("node", F.monotonically_increasing_id()),
        "distinct-vectors",
    )
    total = classes.count()
    points = some_vectors(classes, "v", length, sample) if length else np.zeros((0, 1))
    points /= np.linalg.norm(points, axis=1, keepdims=True)
    pivots = choose_pivots(points, min(1 + total // cell_size, 1 + len(points) // 4)) if total else points
    reach = float(np.sqrt(max(0.0, 2 - 2 * least)))

    def cells(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        unit = matrix(batch["v"], length)
        return _boundary(unit / np.linalg.norm(unit, axis=1, keepdims=True), pivots, reach)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lives, copied = np.zeros(len(pivots), np.int64), np.zeros(len(pivots), np.int64)
        for batch in batches:
            own, near = cells(batch)
            lives += np.bincount(own, minlength=len(pivots))
            copied += near.sum(0)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(pivots))), pa.array(lives), pa.array(copied)], names=["cell", "lives", "copied"])

    sizes = classes.select("v").mapInArrow(measure, "cell long, lives long, copied long").groupBy("cell").agg(F.sum("lives"), F.sum("copied"))
    home_blocks, copy_blocks = np.ones((2, len(pivots)), np.int64)
    for cell, lives, copied in sizes.collect():
        home_blocks[cell], copy_blocks[cell] = 1 + lives // cell_size, 1 + copied // cell_size

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Send each vector to the pairs of blocks that compare it, as one that lives there, as a copy, or as both."""
        for batch in batches:
            own, near = cells(batch)
            place = mix(batch["node"].to_numpy().astype(np.uint64))
            for cell in np.flatnonzero(near.any(0)):
                home_of = (place % np.uint64(home_blocks[cell])).astype(np.int64)
                copy_of = (mix(place) % np.uint64(copy_blocks[cell])).astype(np.int64)
                lives = own == cell
                sent = [(near[:, cell], k, copy_of, lives & (home_of == k), True) for k in range(home_blocks[cell])]
                sent += [(lives & (copy_of != k), home_of, k, True, False) for k in range(copy_blocks[cell])]
                for which, home_block, copy_block, home, copied in sent:
                    row = np.flatnonzero(which)
                    if len(row):
                        marks = (np.broadcast_to(x, len(batch))[row] for x in (np.int64(cell), home_block, copy_block, home, copied))
                        yield pa.RecordBatch.from_arrays(
                            [*(pa.array(m) for m in marks), *(batch[c].take(pa.array(row)) for c in ("node", "weight", "v"))],
                            names=["cell", "home_block", "copy_block", "home", "copied", "node", "weight", "v"],
                        )

    def join(table: pa.Table) -> pa.Table:
        unit = matrix(table["v"], length)
        unit = unit / np.linalg.norm(unit, axis=1, keepdims=True)
        node, home, copied, weight = (table[c].to_numpy() for c in ("node", "home", "copied", "weight"))
        links, a, b = _join_blocks(unit, home, copied, weight, least)
        a, b = a[a != b], b[a != b]
        return pa.table({
            "a": pa.array(np.concatenate([node[home], node[a]])),
            "b": pa.array(np.concatenate([node[home], node[b]])),
            "links": pa.array(np.concatenate([links, np.zeros(len(a), np.int64)])),
        })

    dealt = classes.mapInArrow(
        deal, "cell long, home_block long, copy_block long, home boolean, copied boolean, node long, weight long, v array<double>"
    )
    found = written(dealt.groupBy("cell", "home_block", "copy_block").applyInArrow(join, "a long, b long, links long"), "vector-links")
    links = found.where("a = b").groupBy(F.col("a").alias("node")).agg(F.sum("links") - 1)
    roots = connected_components(found.select("a", "b"))
    nodes = classes.select("v", "node").join(links.toDF("node", "n_links"), "node").join(roots, "node", "left")
    nodes = nodes.select(F.col("v").alias("_v"), "n_links", F.coalesce("root", "node").alias("_root"))
    rows = vectors.select(F.col(key).alias("_key"), F.when(fit, F.col(vector).cast("array<double>")).alias("_v"))
    rows = written(rows.join(nodes, "_v", "left").select("_key", "n_links", "_root"), "vector-groups")
    least_key = rows.where("_root is not null").groupBy("_root").agg(F.min("_key").alias("_least"))
    component = F.coalesce("_least", "_key")
    return rows.join(least_key, "_root", "left").select(
        F.col("_key").alias(key), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        component.alias("component_id"), F.col("_key").eqNullSafe(component).alias("kept"),
    )
