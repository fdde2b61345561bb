"""Approximate nearest neighbours from balanced posting lists."""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from galley.llm.storage import written
from galley.llm.vectors import by_length, matrix, some_vectors, usable


def balanced_centres(sample: np.ndarray, lists: int) -> np.ndarray:
    """Centres of clusters of equal size, by halving the largest one at the median between two means."""
    clusters = [np.arange(len(sample))]
    while len(clusters) < lists and len(clusters[0]) > 1:
        own = clusters.pop(0)
        points = sample[own]
        spread = points - points.mean(0)
        axis = spread[np.argmax((spread**2).sum(1))]
        for _ in range(6):
            order = np.argsort(points @ axis, kind="stable")
            lower, upper = order[:len(order) // 2], order[len(order) // 2:]
            axis = points[upper].mean(0) - points[lower].mean(0)
        clusters += [own[lower], own[upper]]
    return np.stack([sample[c].mean(0) for c in clusters])


class CentreGraph:
    """The centres with links between near ones, searched from several entries toward the nearest.

    A search goes on from the nearest centre not yet left until it has left
    ``beam`` of them, so one that is nearer than all its neighbours doesn't end it.
    """

    def __init__(self, centres: np.ndarray, degree: int = 16, entries: int = 64, beam: int = 64):
        self.centres, self.beam = centres, beam
        squares = ((centres[:, None] - centres) ** 2).sum(-1)
        near = np.argsort(squares, axis=1)[:, 1:degree + 1]
        ring = (np.arange(len(centres)) + 1)[:, None] % len(centres)  # joins all centres
        self.links = np.concatenate([near, ring], axis=1)
        # Each entry is the centre farthest from those before it.
        self.entries, apart = [0], squares[0]
        while len(self.entries) < min(entries, len(centres)):
            self.entries.append(int(apart.argmax()))
            apart = np.minimum(apart, squares[self.entries[-1]])

    def search(self, points: np.ndarray, ratio: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Pairs (point, centre, distance) with distances up to ``ratio`` times the nearest found, nearest first."""
        every = np.arange(len(points))
        found = np.full((len(points), len(self.centres)), np.inf)
        ahead = found.copy()  # distances of the centres found but not yet left
        row, node = np.repeat(every, len(self.entries)), np.tile(self.entries, len(points))
        for _ in range(min(self.beam, len(self.centres)) + 1):
            found[row, node] = ahead[row, node] = np.sqrt(((points[row] - self.centres[node]) ** 2).sum(1))
            nearest = ahead.argmin(1)
            ahead[every, nearest] = np.inf
            row, node = np.repeat(every, self.links.shape[1]), self.links[nearest].ravel()
            new = np.isinf(found[row, node])
            row, node = row[new], node[new]
        row, node = np.nonzero(found <= found.min(1)[:, None] * ratio)
        order = np.lexsort((found[row, node], row))
        return row[order], node[order], found[row, node][order]


def nearest_neighbours(
    vectors: DataFrame, queries: Column, k: int = 10, key: str = "vec_id", vector: str = "embedding",
    list_size: int = 1_000, sample: int = 16_384, most_lists: int = 512,
    boundary: float = 1.04, copies: int = 8, reach: float = 1.17, part_size: int = 20_000,
) -> DataFrame:
    """The ``k`` nearest vectors found for every row that ``queries`` picks: ``query_id, rank, key, score``.

    The score is the Euclidean distance in double precision; equal distances
    go by the smaller key, and a row isn't its own neighbour.

    All vectors are indexed.  Clusters of equal size, from at most ``sample``
    vectors, give the posting lists.  A vector goes to the list of its nearest
    centre, and to those whose centres are at most ``boundary`` times as far, up
    to ``copies``.  A query reads the lists whose centres are at most ``reach``
    times as far as its nearest: a larger value finds more and reads more.
    Lists of more than ``part_size`` vectors are searched in parts.  A query whose lists
    hold fewer than ``k`` candidates reads all lists, and so gets ``k`` unless there are fewer in all.

    A vector that is null, empty, zero or has null or non-finite components
    takes no part.  Candidates have the query's length; each length has an index of its own.
    """
    return reduce(DataFrame.union, [
        _nearest(rows, length, queries, k, key, vector, list_size, sample, most_lists, boundary, copies, reach, part_size)
        for length, rows in by_length(vectors, vector)
    ])


def _nearest(
    vectors: DataFrame, length: int, queries: Column, k: int, key: str, vector: str, list_size: int, sample: int,
    most_lists: int, boundary: float, copies: int, reach: float, part_size: int,
) -> DataFrame:
    rows = written(
        vectors.where(usable(vector) & (F.size(vector) == length)).select(
            F.col(key).alias("id"), F.coalesce(queries, F.lit(False)).alias("asks"), F.col(vector).cast("array<double>").alias("v")
        ),
        "usable-vectors",
    )
    total = rows.count()
    points = some_vectors(rows, "v", length, sample) if length else np.zeros((1, 1))
    graph = CentreGraph(balanced_centres(points, min(most_lists, 1 + total // list_size)))

    def post(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), 2_000):
                some = batch.slice(at, 2_000)
                row, node, _ = graph.search(matrix(some["v"], length), boundary)
                nth = np.arange(len(row)) - np.searchsorted(row, row)
                row, node = row[nth < copies], node[nth < copies]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(node), some["id"].take(pa.array(row)), some["v"].take(pa.array(row))], names=["list", "id", "v"]
                )

    kind = vectors.schema[key].dataType.simpleString()
    index = written(rows.mapInArrow(post, f"list long, id {kind}, v array<double>"), "posting-lists")
    sizes = {r[0]: r[1] for r in index.groupBy("list").count().collect()}  # at most most_lists rows
    parts = np.array([1 + sizes.get(c, 0) // part_size for c in range(len(graph.centres))], np.int64)

    def asking(everywhere: bool):
        """Send queries to the parts of the lists near them, or of all lists."""

        def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for at in range(0, len(batch), 2_000):
                    some = batch.slice(at, 2_000)
                    if everywhere:
                        row, node = np.divmod(np.arange(len(some) * len(parts)), len(parts))
                    else:
                        row, node, _ = graph.search(matrix(some["v"], length), reach)
                    times = parts[node]
                    row, node = np.repeat(row, times), np.repeat(node, times)
                    part = np.arange(len(row)) - np.repeat(np.cumsum(times) - times, times)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(node), pa.array(part), some["id"].take(pa.array(row)), some["v"].take(pa.array(row))],
                        names=["list", "part", "id", "v"],
                    )

        return ask

    def compare(asked: pa.Table, held: pa.Table) -> pa.Table:
        ids, found = held["id"].to_numpy(), []
        points, centre = matrix(held["v"], length), matrix(asked["v"], length)
        for query, at in zip(asked["id"].to_pylist(), centre):
            distance = np.sqrt(((points - at) ** 2).sum(1))
            other = np.flatnonzero(ids != query)
            if len(other) > k:  # all that tie with the k-th stay for the order by key
                other = other[distance[other] <= np.partition(distance[other], k - 1)[k - 1]]
            best = other[np.lexsort((ids[other], distance[other]))[:k]]
            found.append((np.full(len(best), query), ids[best], distance[best]))
        columns = [np.concatenate(c) for c in zip(*found)] if found else [np.zeros(0, np.int64)] * 2 + [np.zeros(0)]
        return pa.table(dict(zip(("query_id", "id", "score"), columns)))

    part_of = F.element_at(F.lit(parts.tolist()), F.col("list").cast("int") + 1)
    held = index.withColumn("part", F.pmod(F.xxhash64("id"), part_of))
    order = Window.partitionBy("query_id").orderBy("score", "id")

    def searched(asked: DataFrame, everywhere: bool) -> DataFrame:
        sent = asked.mapInArrow(asking(everywhere), f"list long, part long, id {kind}, v array<double>")
        found = sent.groupBy("list", "part").cogroup(held.groupBy("list", "part")).applyInArrow(
            compare, f"query_id {kind}, id {kind}, score double"
        )
        return found.distinct().withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
            "query_id", "rank", F.col("id").alias(key), "score"
        )

    asked = rows.where("asks").select("id", "v")
    near = written(searched(asked, False), "near-vectors")
    full = near.where(F.col("rank") == min(k, total - 1)).select("query_id")
    short = written(asked.join(full, F.col("id") == F.col("query_id"), "left_anti"), "queries-with-few")
    if total < 2 or short.isEmpty():
        return near
    return near.join(full, "query_id", "left_semi").union(searched(short, True))
