"""The vector operators on small rows built here, against comparisons of all pairs."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from galley.llm import neighbours, vector_dedup
from galley.llm.components import connected_components


@pytest.fixture(scope="module")
def points() -> dict[int, np.ndarray]:
    rng = np.random.default_rng(4)
    centres = rng.normal(size=(12, 16))
    made = [c + rng.normal(scale=0.12, size=16) for c in centres for _ in range(25)] + list(rng.normal(size=(200, 16)))
    made += [made[0]] * 30 + [made[1] * 3]
    return {i: np.float32(v) for i, v in enumerate(made)}


@pytest.fixture(scope="module")
def vectors(spark, points):
    bad = [None, [], [0.0] * 16, [float("nan")] * 16, [None] * 16, [float("inf")] + [1.0] * 15, [1.0, 2.0]]
    rows = [(i, v.tolist(), "x") for i, v in points.items()] + [(1000 + i, v, "x") for i, v in enumerate(bad)]
    return spark.createDataFrame(rows, "vec_id long, embedding array<float>, kept string").repartition(3)


@pytest.mark.parametrize("cell_size", [40, 8_000])
def test_groups_match_a_comparison_of_all_pairs(vectors, points, cell_size):
    unit = np.stack([v.astype(float) for v in points.values()])
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    close = unit @ unit.T >= 0.95
    np.fill_diagonal(close, True)
    root = np.arange(len(unit))
    while (lower := np.array([root[c].min() for c in close])).tolist() != root.tolist():
        root = lower
    found = {r.vec_id: r for r in vector_dedup.vector_groups(vectors, cell_size=cell_size).collect()}
    assert [found[i].n_links for i in points] == (close.sum(1) - 1).tolist()
    assert [found[i].component_id for i in points] == root.tolist()
    assert all(r.kept == (r.vec_id == r.component_id) for r in found.values())
    assert all((found[i].n_links, found[i].component_id) == (0, i) for i in range(1000, 1007))
    assert vector_dedup.vector_groups(vectors.limit(0)).count() == 0


def test_no_task_compares_more_than_two_blocks(vectors, monkeypatch):
    def small_matrix(column, length, read=vector_dedup.matrix):
        if isinstance(column, pa.ChunkedArray) and len(column) > 160:  # twice the expected size of two blocks
            raise ValueError(f"one task got {len(column)} vectors")
        return read(column, length)

    monkeypatch.setattr(vector_dedup, "matrix", small_matrix)
    assert vector_dedup.vector_groups(vectors, least=0.5, cell_size=40).count() == vectors.count()


def test_neighbours_are_exact_in_score_and_mostly_found(vectors, points):
    every = np.stack([v.astype(float) for v in points.values()])
    found = neighbours.nearest_neighbours(vectors, F.col("vec_id") % 10 == 0, list_size=40, part_size=50).toPandas()
    hits = 0
    for query, rows in found.groupby("query_id"):
        distance = np.sqrt(((every - every[query]) ** 2).sum(1))
        rows = rows.sort_values("rank")
        assert rows["rank"].tolist() == list(range(1, 11)) and query not in set(rows.vec_id)
        assert np.allclose(rows.score, distance[rows.vec_id], rtol=0, atol=1e-12)
        assert rows[["score", "vec_id"]].apply(tuple, axis=1).is_monotonic_increasing
        best = [i for i in np.lexsort((np.arange(len(every)), distance)) if i != query][:10]
        hits += len(set(best) & set(rows.vec_id))
    assert hits >= 0.9 * len(found) and found.query_id.nunique() == len(range(0, len(points), 10))
    few = neighbours.nearest_neighbours(vectors.where("vec_id < 3"), F.lit(True))
    assert few.count() == 6
    assert neighbours.nearest_neighbours(vectors.limit(0), F.lit(True)).count() == 0


def test_neighbours_are_found_in_clusters_of_clusters(spark):
    rng = np.random.default_rng(1)
    middles = np.repeat(rng.normal(size=(40, 64)), 10, axis=0) + rng.normal(scale=0.3, size=(400, 64))
    made = np.repeat(middles, 20, axis=0) + rng.normal(scale=0.1, size=(8_000, 64))
    rows = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(made)], "vec_id long, embedding array<double>")
    found = neighbours.nearest_neighbours(rows, F.col("vec_id") % 40 == 0, list_size=20).toPandas()  # 401 lists
    hits = 0
    for query in range(0, len(made), 40):
        best = np.argsort(((made - made[query]) ** 2).sum(1), kind="stable")[1:11]
        hits += len(set(best) & set(found.vec_id[found.query_id == query]))
    assert hits >= 0.95 * 2_000, hits


def test_components_of_a_long_chain_and_a_star(spark):
    chain = [(i, i + 1) for i in range(100, 160)]
    star = [(7, i) for i in range(200, 230)] + [(7, 7), (None, 3), (230, 7), (230, 7)]
    found = connected_components(spark.createDataFrame(chain + star, "a long, b long"))
    assert {r.node: r.root for r in found.collect()} == {i: 100 for i in range(100, 161)} | {i: 7 for i in [7, *range(200, 231)]}
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_a_query_in_a_small_far_group_gets_all_its_neighbours(spark):
    rng = np.random.default_rng(3)
    made = np.concatenate([rng.normal(size=(1_500, 8)), 50 + rng.normal(scale=0.1, size=(5, 8))])
    rows = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(made)], "vec_id long, embedding array<double>")
    found = neighbours.nearest_neighbours(rows, F.col("vec_id") >= 1_498, list_size=20).toPandas()
    assert found.groupby("query_id")["rank"].max().tolist() == [10] * 7
    for query in range(1_500, 1_505):
        best = np.argsort(((made - made[query]) ** 2).sum(1), kind="stable")[1:11]
        assert found[found.query_id == query].sort_values("rank").vec_id.tolist() == best.tolist()


def test_vectors_of_each_length_are_compared_among_themselves(spark):
    rows = [(i, [1.0, i / 100]) for i in range(6)] + [(10, [1.0, 2.0, 3.0]), (11, [2.0, 4.0, 6.0]), (12, [3.0, -1.0, 0.0]), (13, None)]
    both = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    groups = {r.vec_id: (r.n_links, r.component_id) for r in vector_dedup.vector_groups(both).collect()}
    assert groups == {**{i: (5, 0) for i in range(6)}, 10: (1, 10), 11: (1, 10), 12: (0, 12), 13: (0, 13)}
    found = neighbours.nearest_neighbours(both, F.lit(True), k=2).collect()
    assert {(r.query_id, r.vec_id) for r in found if r.query_id > 9} == {(a, b) for a in (10, 11, 12) for b in (10, 11, 12) if a != b}
    assert len(found) == 2 * 9
