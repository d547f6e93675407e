"""Exact search for the largest inner products, by branch and bound over ball trees.

The vectors are dealt into shards of bounded size, the queries into blocks, and every block
meets every shard once. A shard's vectors form a ball tree. For a query ``q`` no vector in a
ball with centre ``c`` and radius ``r`` scores above ``q.c + |q| r``, so balls are opened in
the order of that bound until it falls below the query's kth best score so far.

The kth score is shared between shards: each block first searches one shard, and the others
start from the score found there, so most of their balls are never opened.
"""

from __future__ import annotations

from functools import partial
from heapq import heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from plumeline.session import stage

_HITS = "_query long, query_id long, vec_id long, score long"


class BallTree:
    """Nodes as arrays. Node ``i`` covers ``order[start[i]:stop[i]]``; leaves have no child."""

    def __init__(self, points: np.ndarray, leaf: int = 128):
        self.order = np.arange(len(points))
        self.start, self.stop, self.child, centres, radii = [], [], [], [], []
        waiting = [(0, len(points))]
        self.start, self.stop = [0], [len(points)]
        for start, stop in waiting:  # grows while nodes split
            own = points[self.order[start:stop]]
            centre = own.mean(axis=0)
            away = np.linalg.norm(own - centre, axis=1)
            centres.append(centre)
            radii.append(away.max())
            if stop - start <= leaf or away.max() == 0:
                self.child.append(0)
                continue
            one = own[away.argmax()]
            other = own[np.linalg.norm(own - one, axis=1).argmax()]
            half = (stop - start) // 2
            split = np.argpartition(own @ (other - one), half)
            self.order[start:stop] = self.order[start:stop][split]
            self.child.append(len(self.start))
            for part in ((start, start + half), (start + half, stop)):
                waiting.append(part)
                self.start.append(part[0])
                self.stop.append(part[1])
        self.centres, self.radii = np.array(centres), np.array(radii)
        self.points = points[self.order]

    def bounds(self, queries: np.ndarray) -> np.ndarray:
        """Upper bound of each query's scores in each node, with room for rounding."""
        bounds = queries @ self.centres.T + np.linalg.norm(queries, axis=1)[:, None] * self.radii
        return bounds + 1e-6 * (1 + np.abs(bounds))

    def search(self, query: np.ndarray, bounds: np.ndarray, ids: np.ndarray, own: int, k: int, kth: float):
        """``(ids, scores)`` of the query's ``k`` best, none below ``kth``.

        ``ids`` holds, in tree order, the row number and the id of each vector; the row
        numbered ``own`` is left out. Ties go to the smaller id.
        """
        best_ids, best = np.empty(0, np.int64), np.empty(0)
        heap = [(-bounds[0], 0)]
        while heap:
            bound, node = heappop(heap)
            if -bound < kth:
                break
            if first := self.child[node]:
                for n in (first, first + 1):
                    if bounds[n] >= kth:
                        heappush(heap, (-bounds[n], n))
                continue
            span = slice(self.start[node], self.stop[node])
            scores = self.points[span] @ query
            take = (scores >= kth) & (ids[span, 0] != own)
            if take.any():
                best = np.concatenate([best, scores[take]])
                best_ids = np.concatenate([best_ids, ids[span, 1][take]])
                top = np.lexsort((best_ids, -best))[:k]
                best, best_ids = best[top], best_ids[top]
                if len(best) == k:
                    kth = max(kth, best[-1])
        return best_ids, best


def _matrix(values: pa.ChunkedArray, rows: int) -> np.ndarray:
    flat = values.combine_chunks()
    return np.asarray(flat.flatten(), np.float64).reshape(rows, -1)


def _search_shard(vectors: pa.Table, queries: pa.Table, k: int) -> pa.Table:
    found = [[], [], [], []]
    if vectors.num_rows and queries.num_rows:
        tree = BallTree(_matrix(vectors["values"], vectors.num_rows))
        ids = np.column_stack([vectors["row"].to_numpy(), vectors["vec_id"].to_numpy()])[tree.order]
        asked = _matrix(queries["values"], queries.num_rows)
        columns = (queries[c].to_pylist() for c in ("row", "vec_id", "kth"))
        for query, bounds, row, query_id, kth in zip(asked, tree.bounds(asked), *columns):
            best_ids, scores = tree.search(query, bounds, ids, row, k, kth)
            for column, values in zip(found, ([row] * len(scores), [query_id] * len(scores), best_ids, scores)):
                column.extend(values)
    return pa.table([pa.array(np.array(column, np.int64)) for column in found],
                    names=["_query", "query_id", "vec_id", "score"])


def _meet(vectors: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """Search the shards for the blocks of ``queries``, which name the shards to search."""
    keys = ["size", "shard", "block"]
    blocks = queries.select(*(F.col(c).alias(c) for c in keys)).distinct()
    # Both sides stem from one table; new names tell Spark their columns apart.
    queries = queries.select(*(F.col(c).alias(c) for c in queries.columns))
    return (vectors.join(blocks, ["size", "shard"]).groupBy(keys).cogroup(queries.groupBy(keys))
            .applyInArrow(partial(_search_shard, k=k), _HITS))


def top_k(vectors: DataFrame, is_query: F.Column, k: int = 20, scale: int = 64,
          shard_rows: int = 20_000, block_rows: int = 5_000) -> DataFrame:
    """``query_id, rank, vec_id, score``: the ``k`` best other rows for each query row.

    ``vectors`` has ``vec_id`` and ``embedding``. Components become ``floor(scale * x)``; the
    score is the integer inner product, exact while it stays below 2**53. Ties go to the
    smaller ``vec_id``. Rows without an id, and vectors that are null, empty or hold a null or
    non-finite component, take no part; vectors of different lengths never meet. A repeated
    row is a row of its own: it asks for itself and can be found by its twins.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x.cast("double")) < F.lit(float("inf"))))
    sound = vectors.where(F.col("vec_id").isNotNull() & (F.size("embedding") > 0) & finite).select(
        F.col("vec_id").cast("long").alias("vec_id"), F.size("embedding").alias("size"), is_query.alias("asks"),
        F.transform("embedding", lambda x: F.floor(scale * x.cast("double")).cast("double")).alias("values"))
    rows = stage(sound.withColumn("row", F.monotonically_increasing_id()), "vectors")
    # Row numbers hash evenly, so shards and blocks keep close to their size.
    sizes = rows.groupBy("size").agg(F.count(F.lit(1)).alias("n"), F.sum(F.col("asks").cast("long")).alias("q"))
    sized = rows.join(F.broadcast(sizes.select(
        "size", F.ceil(F.col("n") / shard_rows).alias("shards"), F.ceil(F.col("q") / block_rows).alias("blocks"))), "size")
    shards = sized.select("row", "vec_id", "size", "values",
                          F.pmod(F.xxhash64("row"), "shards").alias("shard"))
    asked = sized.where("asks").select(
        "row", "vec_id", "size", "values", "shards", F.pmod(F.xxhash64("row", F.lit(1)), "blocks").alias("block"))
    home = F.pmod("block", "shards")
    first = stage(_meet(shards, asked.select("*", home.alias("shard"), F.lit(float("-inf")).alias("kth")), k), "first-hits")
    reached = first.groupBy("_query").agg(
        F.when(F.count(F.lit(1)) >= k, F.min("score")).cast("double").alias("kth"))
    others = asked.join(reached, asked["row"] == reached["_query"], "left").withColumn(
        "shard", F.explode(F.sequence(F.lit(0).cast("long"), F.col("shards") - 1))).where(F.col("shard") != home)
    rest = _meet(shards, others.select(
        "row", "vec_id", "size", "values", "shard", "block", F.coalesce("kth", F.lit(float("-inf"))).alias("kth")), k)
    best = Window.partitionBy("_query").orderBy(F.desc("score"), "vec_id")
    return first.unionByName(rest).withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score")
