"""Recall against brute force, exact scores and ties, and odd vectors."""

import numpy as np
import pytest

from panelspark.llm import neighbours


def brute_force(vectors, queries, k):
    ids = np.array(sorted(vectors))
    matrix = np.array([vectors[i] for i in ids], float)
    lengths = np.sqrt((matrix**2).sum(axis=1))
    out = {}
    for q in queries:
        query = np.array(vectors[q], float)
        score = (matrix * query).sum(axis=1) / lengths / np.sqrt((query**2).sum())
        score[ids == q] = -2
        best = np.lexsort((ids, -score))[: min(k, len(ids) - 1)]
        out[q] = [(int(ids[b]), float(score[b])) for b in best]
    return out


@pytest.mark.parametrize("spread", [0.2, 100.0])
def test_recall(spark, spread):
    rng = np.random.default_rng(4)
    centres = rng.normal(size=(40, 24))
    vectors = {i: (centres[i % 40] + spread * rng.normal(size=24)).astype("float32").tolist() for i in range(3000)}
    vectors |= {i: vectors[7] for i in range(5000, 5400)}  # many equal vectors
    odd = [(9000, None), (9001, [0.0] * 24), (9002, [float("nan")] * 24), (9003, [1.0] * 23 + [None]), (9004, [float("inf")] * 24), (None, [1.0] * 24), (9005, [1.0])]
    rows = spark.createDataFrame([*vectors.items(), *odd], "vec_id long, embedding array<float>")
    found: dict = {}
    for r in neighbours.nearest_neighbours(rows, "vec_id % 25 = 0").orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append((r.vec_id, r.score))
    truth = brute_force(vectors, [i for i in vectors if i % 25 == 0], 5)
    assert found.keys() == truth.keys() and all(len(n) == 5 for n in found.values())
    hits = sum(len({i for i, _ in found[q]} & {i for i, _ in truth[q]}) for q in truth)
    assert hits >= 0.9 * 5 * len(truth)
    assert found[5000] == truth[5000]
    scores = {(q, i): s for q in truth for i, s in truth[q]}
    assert all(abs(s - scores.get((q, i), s)) < 1e-12 for q in found for i, s in found[q])


def test_small_tables_are_searched_whole(spark):
    rows = spark.createDataFrame([(i, [float(i), 1.0, -float(i * i)]) for i in range(4)], "vec_id long, embedding array<float>")
    found = neighbours.nearest_neighbours(rows, "vec_id = 0").orderBy("rank").collect()
    assert [(r.rank, r.vec_id) for r in found] == [(1, 1), (2, 2), (3, 3)]
    assert neighbours.nearest_neighbours(rows.limit(0), "true").count() == 0


def compared_and_found(count, axes):
    """Share of a clustered table that queries are compared with, and of nearest rows among it."""
    rng = np.random.default_rng(6)
    vectors = np.repeat(rng.normal(size=(count // 20, 32)), 20, axis=0) + 0.15 * rng.normal(size=(count, 32))
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    queries = np.arange(0, count, count // 100)
    distance = neighbours.neighbour_distance(vectors[rng.permutation(count)[:4000]], 1)
    compared = np.zeros((len(queries), count), bool)
    for table in neighbours.random_tables(32, axes):
        buckets, bucket_of, counts = np.unique(table.cells(vectors), axis=0, return_inverse=True, return_counts=True)
        table = table._replace(buckets=buckets, counts=counts)
        for row, visited in zip(compared, neighbours.visited_buckets(table, vectors[queries], distance, 0.83, 6), strict=True):
            row |= np.isin(bucket_of.ravel(), visited)
    cosines = vectors[queries] @ vectors.T
    cosines[np.arange(len(queries)), queries] = -2
    nearest = np.argsort(-cosines, axis=1)[:, :5]
    return compared.mean(), np.take_along_axis(compared, nearest, 1).mean()


def test_larger_tables_compare_a_smaller_share():
    assert [neighbours.axes_for(n) for n in (0, 2_000, 500_000, 4_000_000, 10**9)] == [3, 3, 3, 4, 5]
    few, many = compared_and_found(20_000, 3), compared_and_found(20_000, 5)
    assert many[0] < few[0] / 2 and min(few[1], many[1]) >= 0.9, (few, many)
