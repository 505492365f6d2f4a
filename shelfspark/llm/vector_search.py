"""Exact top-k search by inner product with two cover trees.

Queries and data are dealt into blocks of bounded size. For each pair of blocks
a task builds a cover tree over either side and walks both together. A pair of
nodes is left as soon as the inner product of their centres, widened by both
covering radii, can't beat the worst k-th score among the node's queries. The
best of all blocks are then merged.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfspark.session import stage

LEAF = 256
FANOUT = 8


class Node:
    """Rows of a block within `radius` of `center`. Children are centred on rows
    far from one another and cover at most half the radius where few centres suffice."""

    def __init__(self, vectors: np.ndarray, rows: np.ndarray, leaf: int = LEAF):
        points = vectors[rows]
        self.rows, self.children, self.worst = rows, [], -np.inf
        self.center = points.mean(axis=0)
        away = np.sqrt(((points - self.center) ** 2).sum(axis=1))
        self.radius, self.norm = float(away.max()), float(np.sqrt(self.center @ self.center))
        if len(rows) <= leaf or self.radius == 0:
            return
        nearest, owner = np.full(len(rows), np.inf), np.zeros(len(rows), np.int64)
        pick = int(away.argmax())
        for k in range(FANOUT):
            gap = np.sqrt(((points - points[pick]) ** 2).sum(axis=1))
            closer = gap < nearest
            nearest[closer], owner[closer] = gap[closer], k
            pick = int(nearest.argmax())
            if nearest[pick] <= self.radius / 2:
                break
        self.children = [Node(vectors, rows[owner == k], leaf) for k in np.unique(owner)]


def search_block(query_ids, queries, ids, data, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Scores and ids (both queries x k, best first, ties to the smaller id) of
    each query's best rows that don't carry its own id; -inf where there are fewer."""
    best = np.full((len(queries), k), -np.inf)
    found = np.full((len(queries), k), np.iinfo(np.int64).max)

    def bound(q: Node, d: Node) -> float:
        # A little more than the bound itself, for rounding.
        top = q.center @ d.center + q.norm * d.radius + d.norm * q.radius + q.radius * d.radius
        return top + 1e-9 * (q.norm + q.radius) * (d.norm + d.radius) + 1e-6

    def walk(q: Node, d: Node) -> None:
        if bound(q, d) < q.worst:
            return
        if q.children and (q.radius >= d.radius or not d.children):
            for child in q.children:
                walk(child, d)
            q.worst = min(c.worst for c in q.children)
        elif d.children:
            for child in sorted(d.children, key=lambda c: -bound(q, c)):
                walk(q, child)
        else:
            scores = queries[q.rows] @ data[d.rows].T
            scores[query_ids[q.rows][:, None] == ids[d.rows][None, :]] = -np.inf
            some = np.flatnonzero((scores >= best[q.rows, -1:]).any(axis=0))
            every = np.concatenate([best[q.rows], scores[:, some]], axis=1)
            names = np.concatenate([found[q.rows], np.broadcast_to(ids[d.rows][some], (len(q.rows), len(some)))], axis=1)
            order = np.lexsort((names, -every), axis=1)[:, :k]
            best[q.rows], found[q.rows] = np.take_along_axis(every, order, 1), np.take_along_axis(names, order, 1)
            q.worst = float(best[q.rows, -1].min())

    if len(queries) and len(data):
        walk(Node(queries, np.arange(len(queries)), 64), Node(data, np.arange(len(data))))
    return best, found


def top_inner_products(vectors: DataFrame, k: int = 5, every: int = 50, block: int = 16_384) -> DataFrame:
    """Exact best rows by inner product: query_id, rank (from 1), vec_id, score.

    `vectors` has vec_id and v, an array of whole numbers (as long). Queries are
    rows whose vec_id is divisible by `every`; each is held against all rows but
    those of its own id. Ties go to the smaller vec_id. A vector that is null,
    empty or holds nulls takes no part, nor does a null vec_id; vectors of other
    length are never compared; repeated rows count once. Scores are exact up to 2^53.
    """
    rows = vectors.filter("vec_id is not null and size(v) > 0 and forall(v, x -> x is not null)").select("vec_id", "v").distinct()
    rows = stage(rows.withColumns({"dim": F.size("v"), "h": F.abs(F.hash("vec_id", "v"))}), "vectors")
    asks = rows.filter(F.col("vec_id") % every == 0)
    blocks = max(1, -(-rows.count() // block))
    groups = max(1, -(-asks.count() // block))
    data = rows.select("dim", "vec_id", "v", (F.col("h") % blocks).alias("b"), F.explode(F.sequence(F.lit(0), F.lit(groups - 1))).alias("g"))
    asked = asks.select("dim", "vec_id", "v", "h", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("b"), (F.col("h") % groups).alias("g"))

    def search(q: pd.DataFrame, d: pd.DataFrame) -> Iterator[pd.DataFrame]:
        out = {"query_id": [], "h": [], "vec_id": [], "score": []}
        if len(q) and len(d):
            # One row of each id is enough against one query: its best.
            ids = q.vec_id.to_numpy(np.int64)
            best, found = search_block(ids, np.stack(q.v).astype(float), d.vec_id.to_numpy(np.int64), np.stack(d.v).astype(float), k)
            real = np.isfinite(best)
            out = {"query_id": np.repeat(ids, real.sum(1)), "h": np.repeat(q.h.to_numpy(), real.sum(1)), "vec_id": found[real], "score": best[real].astype(np.int64)}
        return pd.DataFrame(out)

    near = asked.groupBy("dim", "b", "g").cogroup(data.groupBy("dim", "b", "g")).applyInPandas(search, "query_id long, h int, vec_id long, score long")
    order = Window.partitionBy("query_id", "h").orderBy(F.desc("score"), "vec_id")
    return near.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every fiftieth embedding, the five with the greatest inner product, all in steps of 1/256."""
    table = spark.read.parquet(f"{tables_dir}/embeddings.parquet")
    whole = F.when(F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))), F.col("embedding"))
    return top_inner_products(table.select("vec_id", F.transform(whole, lambda x: F.floor(x.cast("double") * 256)).alias("v")))
