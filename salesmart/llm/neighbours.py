"""Approximate nearest neighbours by inner product, with one small-world graph per shard.

Equal vectors become one node that remembers its smallest ids. Nodes are dealt
into shards, and each shard gets a hierarchical navigable small-world graph: a
few nodes on the upper layers, all of them on the lowest, each linked with near
nodes in different directions. A graph is one row of flat arrays. Every query
walks down the layers of every shard, and the shards' best answers are merged.

Largest inner product is turned into nearest direction by an extra component
that gives all vectors of a shard the same length. Vectors of uneven length are
harder to find that way, so every graph is tried on some of its own vectors when
it is built, and remembers how wide a search has to be to find their neighbours.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesmart.session import scratch_dir

SHARD_NODES = 8192
LINKS = 16  # of a node on each layer when it is built; links back may double them
LAYER_SHARE = 16  # a layer holds one in so many nodes of the layer below
BEAM = 96  # the narrowest search
TRIED_QUERIES = 128
TRIED_RECALL = 0.97
QUERY_BLOCK = 256
QUERIES_PER_TASK = 50_000
GRAPH = "dims int, shard long, ids binary, vectors binary, layer_sizes array<int>, links binary, beam int"


@dataclass
class Graph:
    """Nodes 0..n-1 with their vectors; layer k holds the first ``len(layers[k])`` nodes, the last layer all."""

    ids: np.ndarray
    vectors: np.ndarray
    layers: list[np.ndarray]  # neighbours of each node, -1 where there are fewer
    beam: int = BEAM

    @staticmethod
    def build(ids: np.ndarray, vectors: np.ndarray) -> Graph:
        order = np.lexsort((ids, np.random.default_rng(5).permutation(len(ids))))
        ids, vectors = ids[order], vectors[order]
        points, sizes = _directions(vectors), [len(ids)]
        while sizes[0] > 4 * LAYER_SHARE:
            sizes.insert(0, sizes[0] // LAYER_SHARE)
        return Graph(ids, vectors, [_linked(points[:n]) for n in sizes])

    def fit_beam(self, k: int) -> None:
        """Widen the beam until a search finds TRIED_RECALL of the ``k`` best nodes for some of the vectors."""
        tried = self.vectors[np.random.default_rng(6).permutation(len(self.ids))[:TRIED_QUERIES]]
        k = min(k, len(self.ids))
        score = tried @ self.vectors.T
        least = np.partition(score, -k, axis=1)[:, -k]
        least -= 1e-9 * np.abs(least)  # sums in another order may differ in the last digits
        while self.beam < len(self.ids) and (self.search(tried, k)[1] >= least[:, None]).mean() < TRIED_RECALL:
            self.beam *= 2

    def search(self, queries: np.ndarray, k: int, beam: int | None = None) -> tuple[np.ndarray, np.ndarray]:
        """Nodes of the largest inner products with each query, and these; -1 if there are fewer than ``k``.

        A wider beam than the graph's own finds more and takes longer.
        """
        points = _directions(self.vectors)
        sought = np.zeros((len(queries), points.shape[1]), np.float32)
        sought[:, :-1] = queries / np.maximum(np.linalg.norm(queries, axis=1, keepdims=True), 1e-300)
        top = len(self.layers[0])
        entry = np.broadcast_to(np.arange(top), (len(queries), top))
        for layer in self.layers:
            entry = _walk(points, layer, sought, entry, max(beam or self.beam, 2 * k))
        score = np.einsum("qkd,qd->qk", self.vectors[entry], queries)
        score[entry < 0] = -np.inf
        best = np.lexsort((self.ids[entry], -score), axis=1)[:, :k]
        return np.take_along_axis(entry, best, 1), np.take_along_axis(score, best, 1)


def _directions(vectors: np.ndarray) -> np.ndarray:
    """Unit vectors with one more component, whose order by cosine to a query is that by inner product."""
    lengths = np.linalg.norm(vectors, axis=1)
    longest = lengths.max(initial=1e-300)
    rest = np.sqrt(np.clip(1 - (lengths / longest) ** 2, 0, 1))
    return np.c_[vectors / longest, rest].astype(np.float32)


def _linked(points: np.ndarray) -> np.ndarray:
    """Neighbours for every node of a layer: near ones, none of which is nearer to a nearer one."""
    n = len(points)
    near = np.empty((n, min(3 * LINKS, n - 1)), np.int64)
    for at in range(0, n if n > 1 else 0, 1024):
        close = points[at : at + 1024] @ points.T
        close[np.arange(len(close)), np.arange(at, at + len(close))] = -np.inf
        some = np.argpartition(-close, near.shape[1] - 1, axis=1)[:, : near.shape[1]]
        near[at : at + 1024] = np.take_along_axis(some, np.argsort(-np.take_along_axis(close, some, 1), axis=1), 1)
    kept, count = np.full((n, LINKS), -1), np.zeros(n, np.int64)
    for j in range(near.shape[1]):
        node = np.flatnonzero(count < LINKS)
        new, old = near[node, j], kept[node]
        to_node = np.einsum("nd,nd->n", points[new], points[node])
        to_kept = np.einsum("nkd,nd->nk", points[old], points[new])
        fits = ~((to_kept > to_node[:, None]) & (old >= 0)).any(axis=1)
        # The nearest few stay in any case, so that groups of close nodes hang together.
        fits |= j < LINKS // 4
        node, new = node[fits], new[fits]
        kept[node, count[node]] = new
        count[node] += 1
    a = np.repeat(np.arange(n), LINKS)[kept.ravel() >= 0]
    b = kept.ravel()[kept.ravel() >= 0]
    both = np.unique(np.r_[a * n + b, b * n + a])
    a, b = both // n, both % n
    order = np.lexsort((-np.einsum("nd,nd->n", points[a], points[b]), a))
    a, b = a[order], b[order]
    place = np.arange(len(a)) - np.searchsorted(a, a)
    links = np.full((n, 2 * LINKS), -1, np.int32)
    links[a[place < 2 * LINKS], place[place < 2 * LINKS]] = b[place < 2 * LINKS]
    return links


def _walk(points: np.ndarray, links: np.ndarray, queries: np.ndarray, entry: np.ndarray, beam: int) -> np.ndarray:
    """The ``beam`` nearest nodes found from the entry nodes, for all queries at once; -1 if fewer."""
    seen = np.zeros((len(queries), len(links) + 1), bool)  # the last column stands for "no node"
    seen[:, -1] = True
    nodes = np.full((len(queries), beam), -1)
    close = np.full((len(queries), beam), -np.inf, np.float32)
    open_ = np.zeros((len(queries), beam), bool)
    active, new = np.arange(len(queries)), np.sort(entry, axis=1)
    while len(active):
        new = np.where(seen[active[:, None], new] | (np.diff(new, axis=1, prepend=-2) == 0), -1, new)
        seen[active[:, None], new] = True
        found = np.einsum("qkd,qd->qk", points[new], queries[active])
        found[new < 0] = -np.inf
        all_close = np.concatenate([close[active], found], axis=1)
        best = np.argpartition(-all_close, beam - 1, axis=1)[:, :beam]
        best = np.take_along_axis(best, np.argsort(-np.take_along_axis(all_close, best, 1), axis=1, kind="stable"), 1)
        close[active] = np.take_along_axis(all_close, best, 1)
        nodes[active] = np.take_along_axis(np.concatenate([nodes[active], new], axis=1), best, 1)
        open_[active] = np.take_along_axis(np.concatenate([open_[active], new >= 0], axis=1), best, 1)
        active = active[open_[active].any(axis=1)]
        first = np.argsort(~open_[active], axis=1, kind="stable")[:, :4]
        step = np.where(np.take_along_axis(open_[active], first, 1), np.take_along_axis(nodes[active], first, 1), -1)
        open_[active[:, None], first] = False
        new = np.where(step[:, :, None] >= 0, links[step], -1).reshape(len(active), 4 * links.shape[1])
        new = np.sort(new, axis=1)
    return nodes


def is_searchable(vector: str) -> Column:
    """True for vectors that are not NULL or zero and hold only finite numbers."""
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    return F.coalesce(F.forall(vector, finite) & F.exists(vector, lambda x: x != 0), F.lit(False))


def build_graphs(nodes: DataFrame, k: int, shard_nodes: int = SHARD_NODES) -> DataFrame:
    """One row of flat arrays for each shard of nodes (node, dims, vector), to search for ``k`` nodes each."""
    shards = nodes.groupBy("dims").agg(F.ceil(F.count("*") / shard_nodes).alias("shards"))

    def build(group: pa.Table) -> pa.Table:
        dims = group.column("dims")[0].as_py()
        vectors = group.column("vector").combine_chunks().flatten().to_numpy().reshape(-1, dims)
        graph = Graph.build(group.column("node").to_numpy(), vectors)
        graph.fit_beam(k)
        return pa.table({
            "dims": group.column("dims")[:1], "shard": group.column("shard")[:1],
            "ids": [graph.ids.tobytes()], "vectors": [graph.vectors.tobytes()],
            "layer_sizes": pa.array([[len(x) for x in graph.layers]], pa.list_(pa.int32())),
            "links": [b"".join(x.tobytes() for x in graph.layers)], "beam": pa.array([graph.beam], pa.int32())})

    dealt = nodes.join(shards, "dims").select(
        "dims", F.pmod(F.xxhash64("node"), "shards").alias("shard"), "node", "vector")
    return dealt.groupBy("dims", "shard").applyInArrow(build, GRAPH)


def search_graphs(graphs: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """The ``k`` best nodes of every shard for each query (query, dims, vector): (query, node, score).

    Queries go to the graphs of their own dimension. A task reads a graph and
    then streams its queries, of which there are about QUERIES_PER_TASK.
    """
    blocks = 1 + queries.count() // QUERIES_PER_TASK
    block = F.pmod(F.xxhash64("query"), F.lit(blocks)).alias("block")
    asked = queries.join(graphs.select("dims", "shard"), "dims").select("dims", "shard", block, "query", "vector")
    every = F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long"))).alias("block")
    dealt = graphs.select("*", every).unionByName(asked, allowMissingColumns=True)
    dealt = dealt.select("ids", "vectors", "layer_sizes", "links", "beam", "query", "vector", "dims", "shard", "block")
    keys = ["dims", "shard", "block"]
    # The graph comes first, since it has no query.
    streams = dealt.repartition(*keys).sortWithinPartitions(*keys, F.col("query").asc_nulls_first())

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        graph = None
        for batch in batches:
            starts = [*np.flatnonzero(batch.column("query").is_null().to_numpy(zero_copy_only=False)), len(batch)]
            for at, end in zip([-1, *starts[:-1]], starts):
                if at >= 0:
                    graph = _read_graph(*(batch.column(c)[int(at)].as_py() for c in ("dims", "ids", "vectors", "layer_sizes", "links", "beam")))
                for start in range(at + 1, end, QUERY_BLOCK):
                    rows = batch.slice(start, min(QUERY_BLOCK, end - start))
                    vectors = rows.column("vector").flatten().to_numpy().reshape(len(rows), -1)
                    node, score = graph.search(vectors, k)
                    query = np.repeat(rows.column("query").to_numpy(), node.shape[1])
                    real = node.ravel() >= 0
                    yield pa.record_batch(
                        [pa.array(x[real]) for x in (query, graph.ids[node.ravel()], score.ravel())], ["query", "node", "score"])

    return streams.mapInArrow(search, "query long, node long, score double")


def _read_graph(dims: int, ids: bytes, vectors: bytes, layer_sizes: list[int], links: bytes, beam: int) -> Graph:
    flat = np.frombuffer(links, np.int32).reshape(-1, 2 * LINKS)
    layers = np.split(flat, np.cumsum(layer_sizes)[:-1])
    return Graph(np.frombuffer(ids, np.int64), np.frombuffer(vectors).reshape(-1, dims), layers, beam)


def nearest_neighbours(
    vectors: DataFrame, is_query: Column, k: int = 20, id: str = "vec_id", vector: str = "embedding"
) -> DataFrame:
    """The ``k`` rows with the largest inner product found for every query row, itself left out.

    Returns ``query_id``, ``rank`` (from 1; ties go to the smaller id), the
    neighbour's ``id`` and ``score`` (in double precision). All rows are indexed.
    Vectors that are NULL, zero or hold NULL or infinite components or NaN take
    no part, and vectors are only compared with those of their own dimension.
    ``id`` must be a unique integer; other columns are ignored.
    """
    folder = scratch_dir(vectors.sparkSession, "neighbours")
    rows = vectors.select(
        F.col(id).cast("long").alias("id"), F.coalesce(is_query, F.lit(False)).alias("asks"),
        F.col(vector).cast("array<double>").alias("vector")).where(is_searchable("vector"))
    # Only the k + 1 smallest ids of equal vectors can be among anyone's k neighbours.
    first = Window.partitionBy("vector").orderBy("id")
    few = rows.select("vector", "id").withColumn("place", F.row_number().over(first)).where(F.col("place") <= k + 1)
    few.groupBy("vector").agg(F.array_sort(F.collect_list("id")).alias("members")).select(
        F.element_at("members", 1).alias("node"), F.size("vector").alias("dims"), "vector", "members"
    ).write.parquet(f"{folder}/nodes")
    nodes = vectors.sparkSession.read.parquet(f"{folder}/nodes")
    build_graphs(nodes, k + 1).write.parquet(f"{folder}/graphs")
    graphs = vectors.sparkSession.read.parquet(f"{folder}/graphs")

    rows.where("asks").select("id", "vector").join(nodes, "vector").select(
        F.col("id").alias("query_id"), F.col("node").alias("query")).write.parquet(f"{folder}/queries")
    queries = vectors.sparkSession.read.parquet(f"{folder}/queries")
    sought = nodes.join(queries.select(F.col("query").alias("node")).distinct(), "node")
    found = search_graphs(graphs, sought.select(F.col("node").alias("query"), "dims", "vector"), k + 1)

    best = lambda *by: F.row_number().over(Window.partitionBy(*by).orderBy(F.desc("score"), "node"))
    found = found.withColumn("place", best("query")).where(F.col("place") <= k + 1).drop("place")
    found = found.join(nodes.select("node", "members"), "node").select("query", "score", F.explode("members").alias("node"))
    found = found.withColumn("place", best("query")).where(F.col("place") <= k + 1).drop("place")
    answers = queries.join(found, "query").where("node != query_id")
    return answers.withColumn("rank", best("query_id")).where(F.col("rank") <= k).select(
        "query_id", "rank", F.col("node").alias(id), "score")
