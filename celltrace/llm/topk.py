"""Exact search for the rows with the largest inner product, by branch and bound over ball trees.

Rows are dealt into shards of bounded size and each shard is built into a ball tree. A query visits
the tree's nodes from the highest upper bound of an inner product, ``q·centre + |q|·radius``, and
stops when no node can beat its k-th score. Each block of queries first searches one home shard;
the k-th scores found there go along to all other shards, which can then skip most of their nodes.
Queries meet shards block by block, so a task never holds more than one tree and one block.
"""

from __future__ import annotations

import heapq
import pickle
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from celltrace.llm.common import written

HIT_SCHEMA = "query_id long, vec_id long, score long"


def quantized(vector: Column, scale: int = 256) -> Column:
    """``floor(scale * x)`` of every component; null if the vector or a component is null or not finite."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    return F.when(finite, F.transform(vector, lambda x: F.floor(x.cast("double") * scale)))


class BallTree:
    """Balls over integer vectors. ``nodes`` holds first row, end row and the two children (0: a leaf)."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, leaf: int = 64):
        order, nodes, centres, radii = np.argsort(ids, kind="stable"), [], [], []
        points = vectors.astype(np.float64)
        todo = [(0, len(ids), -1, 0)]
        while todo:
            start, end, parent, side = todo.pop()
            rows = points[order[start:end]]
            centre = rows.mean(axis=0)
            nodes.append([start, end, 0, 0])
            centres.append(centre)
            radii.append(np.sqrt(((rows - centre) ** 2).sum(axis=1).max()))
            if parent >= 0:
                nodes[parent][2 + side] = len(nodes) - 1
            if end - start > leaf and radii[-1] > 0:
                widest = rows.var(axis=0).argmax()
                order[start:end] = order[start:end][np.argsort(rows[:, widest], kind="stable")]
                middle = (start + end) // 2
                todo += [(start, middle, len(nodes) - 1, 0), (middle, end, len(nodes) - 1, 1)]
        self.ids, self.vectors = ids[order], vectors[order]
        self.nodes, self.centres, self.radii = nodes, np.array(centres), np.array(radii)

    def bounds(self, queries: np.ndarray) -> np.ndarray:
        """Upper bound of each query's inner product with any row of each node, rounded upwards."""
        q = queries.astype(np.float64)
        sizes = np.linalg.norm(q, axis=1, keepdims=True)
        slack = 1e-9 * sizes * (np.linalg.norm(self.centres, axis=1) + self.radii) + 1e-6
        return q @ self.centres.T + sizes * self.radii + slack

    def search(self, query_id: int, query: np.ndarray, bounds: np.ndarray, k: int, floor: float) -> list[tuple[int, int]]:
        """The up to ``k`` best (score, -id) of at least ``floor``, ties to the smaller id, without the query's own row."""
        best: list[tuple[int, int]] = []  # a heap whose first entry is the worst
        waiting = [(-bounds[0], 0)]
        while waiting:
            bound, node = heapq.heappop(waiting)
            if -bound < floor:
                break
            start, end, left, right = self.nodes[node]
            if left:
                for child in (left, right):
                    heapq.heappush(waiting, (-bounds[child], child))
                continue
            scores = self.vectors[start:end] @ query
            for i in np.flatnonzero(scores >= floor):
                hit = (int(scores[i]), -int(self.ids[start + i]))
                if -hit[1] == query_id:
                    continue
                if len(best) < k:
                    heapq.heappush(best, hit)
                elif hit > best[0]:
                    heapq.heapreplace(best, hit)
            if len(best) == k:
                floor = max(floor, best[0][0])
        return best


def _stack(column: pd.Series) -> np.ndarray:
    return np.stack(column.to_numpy()).astype(np.int64)


def top_k(vectors: DataFrame, queries: DataFrame, k: int = 5, shard_rows: int = 4096, query_block: int = 2048) -> DataFrame:
    """For each row of ``queries`` the ``k`` rows of ``vectors`` with the highest inner product.

    Both have ``id`` (long, unique) and ``vector`` (array of long, see :func:`quantized`). Returns
    query_id, rank (from 1), vec_id and score; ties go to the smaller id, a query never finds its
    own id, and a query with fewer than ``k`` candidates gets them all. Rows with a null id or
    vector take no part. Vectors are compared only with vectors of the same length. Raise
    ``shard_rows`` and ``query_block`` with the memory of a task: their product is its work.
    """
    usable = F.col("id").isNotNull() & F.col("vector").isNotNull()
    vectors = vectors.where(usable).select("id", "vector", F.size("vector").alias("size"))
    queries = queries.where(usable).select("id", "vector", F.size("vector").alias("size"))
    shards, blocks = -(-vectors.count() // shard_rows) or 1, -(-queries.count() // query_block) or 1

    def build(rows: pd.DataFrame) -> pd.DataFrame:
        tree = BallTree(rows["id"].to_numpy(), _stack(rows["vector"]))
        return pd.DataFrame({"size": [rows["size"].iloc[0]], "shard": [rows["shard"].iloc[0]], "tree": [pickle.dumps(tree)]})

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for tree, ids, flat, floors in zip(batch["tree"], batch["ids"], batch["flat"], batch["floors"], strict=True):
                tree, hits, matrix = pickle.loads(tree), [], np.asarray(flat, np.int64).reshape(len(ids), -1)
                for query_id, query, bounds, floor in zip(ids.tolist(), matrix, tree.bounds(matrix), floors, strict=True):
                    hits += [(query_id, -i, s) for s, i in tree.search(query_id, query, bounds, k, floor)]
                yield pd.DataFrame(hits, columns=["query_id", "vec_id", "score"])

    sharded = vectors.withColumn("shard", F.pmod(F.xxhash64("id"), F.lit(shards)).cast("int"))
    trees = written(sharded.groupBy("size", "shard").applyInPandas(build, "size int, shard int, tree binary"), "ball-trees")
    queries = queries.withColumn("block", F.pmod(F.xxhash64(F.lit("block"), "id"), F.lit(blocks)).cast("int"))
    home = F.col("block") % shards

    def hits(rows: DataFrame, at_home: bool) -> DataFrame:
        """Search the home shard of every block, or all its other shards."""
        grouped = rows.groupBy("size", "block").agg(F.collect_list(F.struct("id", "vector", "floor")).alias("q"))
        packed = grouped.select("size", "block", F.col("q.id").alias("ids"), F.flatten("q.vector").alias("flat"), F.col("q.floor").alias("floors"))
        every = F.explode(F.sequence(F.lit(0), F.lit(shards - 1))).alias("shard")
        meets = packed.select("*", home.alias("shard")) if at_home else packed.select("*", every).where(F.col("shard") != home)
        # Both sides grow with the data, and Spark guesses the queries' size before they are copied to
        # every shard. So neither may be broadcast.
        pairs = trees.hint("merge").join(meets, ["size", "shard"])
        return pairs.select("tree", "ids", "flat", "floors").mapInPandas(search, HIT_SCHEMA)

    first = written(hits(queries.withColumn("floor", F.lit(float("-inf"))), at_home=True), "home-hits")
    floors = first.groupBy(F.col("query_id").alias("id")).agg(F.when(F.count("score") == k, F.min("score")).cast("double").alias("floor"))
    shared = queries.join(floors.hint("merge"), "id", "left").fillna(float("-inf"), ["floor"])
    found = first.unionByName(hits(shared, at_home=False))
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")
