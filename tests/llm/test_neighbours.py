"""Approximate neighbours against brute force, and vectors that take no part."""
import numpy as np
import pytest
from pyspark.sql import functions as F

from plumeline.llm.neighbours import hadamard, nearest_neighbours


def _exact(ids, vectors, query, k=5):
    units = vectors / np.linalg.norm(vectors, axis=1)[:, None]
    scores = units @ units[query]
    others = [i for i in np.lexsort((ids, -np.round(scores, 12))) if i != query]
    return [(int(ids[i]), float(scores[i])) for i in others[:k]]


def test_hadamard_keeps_lengths_and_is_its_own_inverse():
    rows = np.random.default_rng(0).normal(size=(5, 16))
    assert np.allclose(hadamard(hadamard(rows)), rows)
    assert np.allclose(np.linalg.norm(hadamard(rows), axis=1), np.linalg.norm(rows, axis=1))


@pytest.mark.parametrize("limits", [{}, {"part_rows": 50, "part_queries": 3}])
def test_recall_on_stored_vectors(spark, data_root, limits):
    stored = spark.read.parquet(f"{data_root}/sf0.1/embeddings.parquet")
    rows = stored.where("embedding is not null").select("vec_id", "embedding").collect()
    ids, vectors = np.array([r.vec_id for r in rows]), np.array([r.embedding for r in rows], float)
    found = {}
    for r in nearest_neighbours(stored, F.col("vec_id") % 50 == 0, **limits).collect():
        found.setdefault(r.query_id, {})[r.vec_id] = (r["rank"], r.score)
    queries = np.flatnonzero(ids % 50 == 0)
    assert set(found) == set(ids[queries].tolist())
    hits = 0
    for query in queries:
        near, own = dict(_exact(ids, vectors, query, len(ids))), found[ids[query]]
        assert sorted(rank for rank, _ in own.values()) == [1, 2, 3, 4, 5]
        assert all(abs(score - near[i]) < 1e-12 for i, (_, score) in own.items())
        hits += len(own.keys() & [i for i, _ in _exact(ids, vectors, query)])
    assert hits / (5 * len(queries)) >= 0.9


def test_odd_vectors(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(0, [1.0, 0.0, 0.0]), (1, [2.0, 0.0, 0.0]), (2, [0.0, 3.0, 0.0]), (2, [0.0, 3.0, 0.0]),
            (3, None), (4, []), (5, [0.0, 0.0, 0.0]), (6, [1.0, None, 1.0]), (7, [nan, 1.0, 1.0]),
            (8, [inf, 1.0, 1.0]), (None, [1.0, 1.0, 1.0]), (9, [1.0, 0.0]), (10, [-1.0, 0.0, 0.0])]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>").withColumn("score", F.lit("x"))
    found = [tuple(r) for r in nearest_neighbours(vectors, F.col("vec_id").isin(0, 2, 9)).collect()]
    assert sorted(r for r in found if r[0] == 0) == [(0, 1, 1, 1.0), (0, 2, 2, 0.0), (0, 3, 2, 0.0), (0, 4, 10, -1.0)]
    assert sorted(r[2:] for r in found if r[0] == 2) == sorted(2 * [(2, 1.0), (0, 0.0), (1, 0.0), (10, 0.0)])
    assert not [r for r in found if r[0] == 9]
    assert nearest_neighbours(vectors.limit(0), F.lit(True)).count() == 0


def test_copies_give_way_to_smaller_ids(spark):
    """A third of the rows are one vector; each query finds its copies with the least ids."""
    rng = np.random.default_rng(3)
    rows = [(i, [1.0, 2.0, 3.0, 4.0] if i % 3 == 0 else rng.normal(size=4).tolist()) for i in range(600)]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = nearest_neighbours(vectors, F.col("vec_id").isin(0, 300), part_rows=40).collect()
    assert [r.vec_id for r in sorted(found) if r.query_id == 300] == [0, 3, 6, 9, 12]
    assert [r.vec_id for r in sorted(found) if r.query_id == 0] == [3, 6, 9, 12, 15]
