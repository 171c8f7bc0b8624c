import numpy as np
import pytest
from pyspark.sql import functions as F

from depotlens.llm.vector_search import ForestSettings, nearest_neighbours


def plain(vectors, queries, k):
    """Neighbours by comparing each query with every vector."""
    ids = np.array(sorted(vectors))
    matrix = np.array([vectors[i] for i in ids], float)
    result = {}
    for q in queries:
        scores = (matrix * matrix[np.searchsorted(ids, q)]).sum(1)
        order = [i for i in np.lexsort((ids, -scores)) if ids[i] != q][:k]
        result[q] = [(int(ids[i]), float(scores[i])) for i in order]
    return result


def search(table, k, **settings):
    rows = nearest_neighbours(table, F.col("vec_id") % 20 == 0, k, settings=ForestSettings(**settings)).collect()
    found = {}
    for r in sorted(rows, key=lambda r: (r.query_id, r.rank)):
        found.setdefault(r.query_id, []).append((r.vec_id, r.score))
        assert r.rank == len(found[r.query_id])
    return found


@pytest.mark.parametrize("spread", [0.3, 100.0])
def test_recall_on_clustered_and_shapeless_vectors(spark, spread):
    rng = np.random.default_rng(1)
    centres = rng.normal(size=(12, 24))
    vectors = {i: (centres[i % 12] + spread * rng.normal(size=24)).tolist() for i in range(6000)}
    table = spark.createDataFrame(list(vectors.items()), "vec_id long, embedding array<double>")
    found, true = search(table, 20, sample=2048, block=500), plain(vectors, range(0, 6000, 20), 20)
    assert found.keys() == true.keys()
    assert {len(f) for f in found.values()} == {20}
    hits = [len({i for i, _ in found[q]} & {i for i, _ in true[q]}) / 20 for q in true]
    assert np.mean(hits) >= 0.9
    exact = {(q, i): s for q in true for i, s in true[q]}
    assert all(abs(exact.get((q, i), s) - s) < 1e-9 * max(1, abs(s)) for q in found for i, s in found[q])


def test_small_tables_are_searched_whole_with_ties(spark):
    vectors = {i: [float(i % 3), 1.0] for i in range(60)}
    table = spark.createDataFrame(list(vectors.items()), "vec_id long, embedding array<float>")
    assert search(table.union(table), 7) == plain(vectors, (0, 20, 40), 7)


def test_unusable_vectors_take_no_part(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(0, [1.0, 0.0]), (1, None), (2, [0.0, 0.0]), (3, [nan, 1.0]), (4, [inf, 1.0]), (5, [None, 1.0]), (6, [1.0]), (7, []), (8, [2.0, 1.0]), (20, None)]
    table = spark.createDataFrame([(*r, 1) for r in rows], "vec_id long, embedding array<float>, rank int")
    assert search(table, 20) == {0: [(8, 2.0)]}
    assert search(table.limit(0), 20) == {}
