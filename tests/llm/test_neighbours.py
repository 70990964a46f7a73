import numpy as np
import pytest
from pyspark.sql import functions as F

from salesmart.llm import jobs, neighbours


def exact(rows, query, k=20):
    ids = np.array([i for i, _ in rows])
    vectors = np.array([v for _, v in rows], float)
    own = {i: v for i, v in rows}[query]
    score = vectors @ np.array(own, float)
    order = [j for j in np.lexsort((ids, -np.round(score, 12))) if ids[j] != query][:k]
    return [(int(ids[j]), float(score[j])) for j in order]


def test_recall_over_several_shards(spark, data_root, monkeypatch):
    folder = f"{data_root}/sf0.1"
    monkeypatch.setattr(neighbours.build_graphs, "__defaults__", (700,))
    rows = [(r.vec_id, r.embedding) for r in spark.read.parquet(f"{folder}/embeddings.parquet").collect()]
    got = {}
    for r in jobs.embedding_neighbours(spark, folder).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append((r.vec_id, r.score))
    assert got.keys() == {i for i, _ in rows if i % 20 == 0}
    hits = 0
    for query, found in got.items():
        best = exact(rows, query)
        assert len(found) == 20 and query not in {i for i, _ in found}
        hits += len({i for i, _ in found} & {i for i, _ in best})
    assert hits >= 0.97 * 20 * len(got)


def test_one_graph_finds_large_inner_products_of_uneven_lengths():
    rng = np.random.default_rng(3)
    vectors = rng.normal(size=(6000, 24)) * rng.uniform(0.2, 3, (6000, 1))
    graph = neighbours.Graph.build(np.arange(6000), vectors)
    queries = rng.normal(size=(50, 24))
    node, score = graph.search(queries, 10, beam=320)
    best = np.argsort(-(queries @ vectors.T), axis=1)[:, :10]
    assert np.mean([len(set(graph.ids[a]) & set(b)) / 10 for a, b in zip(node, best)]) > 0.9
    assert score == pytest.approx(np.einsum("qkd,qd->qk", graph.vectors[node], queries))


def test_recall_for_vectors_of_uneven_lengths(spark):
    rng = np.random.default_rng(3)
    vectors = rng.normal(size=(6000, 24)) * rng.uniform(0.2, 3, (6000, 1))
    frame = spark.createDataFrame([(k, v.tolist()) for k, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    got = {}
    for r in neighbours.nearest_neighbours(frame, F.col("vec_id") % 20 == 0).collect():
        got.setdefault(r.query_id, set()).add(r.vec_id)
    assert len(got) == 300
    hits = [len(found & {i for i, _ in exact(list(enumerate(vectors)), query)}) for query, found in list(got.items())[:100]]
    assert np.mean(hits) > 0.9 * 20


def test_odd_vectors_and_copies(spark):
    rows = [(k, [1.0, 0.0]) for k in range(50)] + [
        (60, [2.0, 1.0]), (61, [0.0, 0.0]), (62, None), (63, [float("nan"), 1.0]), (64, [None, 1.0]), (65, [1.0]),
        (66, [float("inf"), 1.0]), (67, []), (80, [0.5, 3.0]), (100, [1.0])]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<float>").selectExpr("*", "1 as node", "2 as score")
    got = {}
    for r in neighbours.nearest_neighbours(frame, F.col("vec_id") % 20 == 0, k=3).orderBy("rank").collect():
        got.setdefault(r.query_id, []).append((r.vec_id, r.score))
    assert got == {
        0: [(60, 2.0), (1, 1.0), (2, 1.0)], 20: [(60, 2.0), (0, 1.0), (1, 1.0)], 40: [(60, 2.0), (0, 1.0), (1, 1.0)],
        60: [(80, 4.0), (0, 2.0), (1, 2.0)], 80: [(60, 4.0), (0, 0.5), (1, 0.5)], 100: [(65, 1.0)]}
    assert neighbours.nearest_neighbours(frame.where("false"), F.lit(True)).collect() == []
