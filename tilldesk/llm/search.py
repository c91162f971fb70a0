"""Exact top-k search by inner product with two cover trees.

Vectors are scaled and rounded down to integers, so scores are exact. Data and queries are dealt into blocks; one task
takes a block of each, indexes both as cover trees and walks the two trees together. A pair of nodes is left out when
no point within their covering radii could reach the worst k-th score of the query node, and equal scores are never
left out, so ties go to the smaller id. The best of all blocks are then ranked per query.

Vectors that are null or hold a null, NaN or infinite component take no part, nor do rows without an id. Of rows that
share an id the smallest vector counts. Only vectors of equal length are compared. Extra columns are ignored.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SCALE = 256
DATA_BLOCK = 10_000
QUERY_BLOCK = 5_000
LEAF = 64
SHRINK = 0.7


@dataclass
class Node:
    """Points within ``radius`` of ``center``; a leaf keeps their row numbers."""

    center: np.ndarray
    radius: float
    rows: np.ndarray
    children: list[Node] = field(default_factory=list)


def cover_tree(points: np.ndarray, rows: np.ndarray | None = None) -> Node:
    """Each level covers its points by balls whose centres lie further apart than the balls' shrinking radius."""
    root = Node(points[0], 0.0, np.arange(len(points)) if rows is None else rows)
    open_nodes = [root]
    while open_nodes:
        node = open_nodes.pop()
        own = points[node.rows]
        away = np.sqrt(((own - node.center) ** 2).sum(axis=1))
        node.radius = float(away.max())
        if len(own) <= LEAF or node.radius == 0:
            continue
        limit, nearest, ball = node.radius * SHRINK, away, np.zeros(len(own), int)
        centers = [node.center]
        while nearest.max() > limit:
            centers.append(own[nearest.argmax()])
            away = np.sqrt(((own - centers[-1]) ** 2).sum(axis=1))
            closer = away < nearest
            ball[closer] = len(centers) - 1
            nearest = np.minimum(nearest, away)
        node.children = [Node(c, 0.0, node.rows[ball == i]) for i, c in enumerate(centers) if (ball == i).any()]
        open_nodes += node.children
    return root


def dual_search(queries: np.ndarray, query_ids: np.ndarray, data: np.ndarray, data_ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Scores and ids of the best ``k`` data rows per query, other than itself; -inf where there are fewer."""
    scores, ids = np.full((len(queries), k), -np.inf), np.full((len(queries), k), np.iinfo(np.int64).max)

    def bound(q: Node, d: Node) -> float:
        wide_q, wide_d = np.linalg.norm(q.center), np.linalg.norm(d.center)
        # Half a unit makes up for rounding in the norms; scores are whole numbers.
        return float(q.center @ d.center) + wide_q * d.radius + wide_d * q.radius + q.radius * d.radius + 0.5

    roots = cover_tree(queries), cover_tree(data)
    stack = [(bound(*roots), *roots)]
    while stack:
        most, q, d = stack.pop()
        if most < scores[q.rows, -1].min():
            continue
        if not q.children and not d.children:
            found = queries[q.rows] @ data[d.rows].T
            found[query_ids[q.rows][:, None] == data_ids[d.rows][None, :]] = -np.inf
            both = np.hstack([scores[q.rows], found])
            names = np.hstack([ids[q.rows], np.broadcast_to(data_ids[d.rows], found.shape)])
            best = np.lexsort((names, -both), axis=1)[:, :k]
            scores[q.rows], ids[q.rows] = np.take_along_axis(both, best, 1), np.take_along_axis(names, best, 1)
        else:
            split_q = q.children and (not d.children or q.radius > d.radius)
            pairs = [(c, d) for c in q.children] if split_q else [(q, c) for c in d.children]
            stack += sorted(((bound(*p), *p) for p in pairs), key=lambda x: x[0])
    return scores, ids


def _search_block(k: int):
    def search(data: pd.DataFrame, queries: pd.DataFrame) -> pd.DataFrame:
        columns = ["query_id", "vec_id", "score"]
        if not len(data) or not len(queries):
            return pd.DataFrame({c: pd.Series(dtype="int64") for c in columns})
        names = queries["id"].to_numpy()
        scores, ids = dual_search(np.stack(queries["v"]).astype(float), names, np.stack(data["v"]).astype(float), data["id"].to_numpy(), k)
        real = np.isfinite(scores)
        return pd.DataFrame(dict(zip(columns, (np.repeat(names, real.sum(axis=1)), ids[real], scores[real].astype(np.int64)))))

    return search


def top_k(vectors: DataFrame, is_query: Column, k: int = 5, id_column: str = "vec_id", vector_column: str = "embedding") -> DataFrame:
    """query_id, rank (from 1), vec_id and score of the ``k`` best other rows for every row where ``is_query`` holds."""
    finite = F.forall(vector_column, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    whole = (
        vectors.where(F.col(id_column).isNotNull() & F.coalesce(finite, F.lit(False)) & (F.size(vector_column) > 0))
        .select(
            F.col(id_column).cast("long").alias("id"), is_query.alias("asks"),
            F.transform(vector_column, lambda x: F.floor(x.cast("double") * SCALE)).alias("v"),
        )
        .groupBy("id").agg(F.min("v").alias("v"), F.max("asks").alias("asks"))
        .withColumn("width", F.size("v"))
    )
    n, asked = vectors.agg(F.count("*"), F.count_if(is_query)).first()
    n_data, n_query = n // DATA_BLOCK + 1, asked // QUERY_BLOCK + 1
    block = lambda blocks, seed: F.pmod(F.xxhash64("id", F.lit(seed)), F.lit(blocks)).cast("int")
    every = lambda blocks: F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))
    keys = ["width", "d", "q"]
    data = whole.select("id", "v", "width", block(n_data, 1).alias("d"), every(n_query).alias("q"))
    queries = whole.where("asks").select("id", "v", "width", block(n_query, 2).alias("q"), every(n_data).alias("d"))
    found = data.groupBy(*keys).cogroup(queries.groupBy(*keys)).applyInPandas(_search_block(k), "query_id long, vec_id long, score long")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
