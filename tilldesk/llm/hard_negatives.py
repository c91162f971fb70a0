"""Hard-negative mining: the rows of other labels that score just below an anchor's positives.

Vectors are scaled and rounded down to integers, so inner products are exact. An anchor's positives are its best rows of
the same label; a hard negative of a positive is a row of another label that scores at least a share of the positive's
score and at most as much. Both searches run over blocks of vectors. A task sorts its block by length into buckets and
keeps, for every coordinate, the bucket's values in order. A row of a bucket can only reach an anchor's least useful
score if its direction lies within a certain angle of the anchor's, which bounds each of its coordinates: the ranges
of the anchor's few largest coordinates are looked up in the sorted lists, their rows are intersected, and only what
is left is scored exactly. The least useful score rises as better rows are found.

Rows with a null id, label or vector, or with a null, NaN or infinite component, take no part. Of rows that share an id
the smallest vector counts. Only vectors of equal length are compared. Anchors without positives, and positives
without negatives, give no rows; equal scores go to the smaller id. Extra columns are ignored.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tilldesk.llm.common import bound_batches, by_size

SCALE = 256
DATA_BLOCK = 20_000
ANCHOR_BLOCK = 5_000
BUCKET = 4_096
FOCUS = 3


class Bucket:
    """Rows of similar length with one sorted list per coordinate of their directions."""

    def __init__(self, points: np.ndarray, lengths: np.ndarray, rows: np.ndarray):
        self.points, self.rows = points[rows], rows
        self.longest, self.shortest = lengths[rows].max(), lengths[rows].min()
        self.unit = self.points / np.maximum(lengths[rows], 1e-9)[:, None]
        self.order = self.unit.argsort(axis=0)
        self.sorted = np.take_along_axis(self.unit, self.order, axis=0)

    def candidates(self, anchor: np.ndarray, length: float, least: float) -> np.ndarray | None:
        """Positions of the rows that may score ``least`` or more with ``anchor``; None stands for all of them."""
        if least == -np.inf or length == 0 or (self.shortest == 0 and least <= 0):
            return None if least <= 0 else np.array([], int)
        cosine = least / (length * (self.longest if least > 0 else self.shortest)) - 1e-9
        if cosine > 1:
            return np.array([], int)
        if cosine <= -1:
            return None
        focus = np.abs(anchor).argsort()[::-1][:FOCUS]
        at = anchor[focus] / length
        spread = np.sqrt(np.maximum(0, 1 - at**2)) * np.sqrt(1 - cosine**2) + 1e-9
        low, high = np.where(-at >= cosine, -1.1, at * cosine - spread), np.where(at >= cosine, 1.1, at * cosine + spread)
        ends = [(self.sorted[:, f].searchsorted(a), self.sorted[:, f].searchsorted(b, "right")) for f, a, b in zip(focus, low, high)]
        narrowest = min(range(len(ends)), key=lambda i: ends[i][1] - ends[i][0])
        start, end = ends[narrowest]
        if end - start > len(self.rows) // 2:
            return None
        found = self.order[start:end, focus[narrowest]]
        values = self.unit[np.ix_(found, focus)]
        return found[((values >= low) & (values <= high)).all(axis=1)]


def buckets(points: np.ndarray) -> list[Bucket]:
    """All rows in buckets, the longest first."""
    lengths = np.sqrt((points**2).sum(axis=1))
    by_length = (-lengths).argsort(kind="stable")
    return [Bucket(points, lengths, by_length[i : i + BUCKET]) for i in range(0, len(points), BUCKET)]


def best_in_windows(
    index: list[Bucket], anchor: np.ndarray, windows: list[tuple[float, float]], allowed: np.ndarray, ids: np.ndarray, k: int
) -> tuple[list[tuple[np.ndarray, np.ndarray]], int]:
    """(scores, ids) of the first ``k`` allowed rows of each (low, high) window, and how many rows were scored."""
    length = float(np.sqrt((anchor**2).sum()))
    best = [(np.array([]), np.array([], np.int64)) for _ in windows]
    least, scored = [low for low, _ in windows], 0
    for bucket in index:
        some = bucket.candidates(anchor, length, min(least))
        rows = bucket.rows if some is None else bucket.rows[some]
        scores = (bucket.points if some is None else bucket.points[some]) @ anchor
        scored += len(rows)
        useful = allowed[rows] & (scores >= min(least))
        rows, scores = rows[useful], scores[useful]
        for w, (_, high) in enumerate(windows):
            fits = (scores >= least[w]) & (scores <= high)
            if fits.any():
                both, names = np.concatenate([best[w][0], scores[fits]]), np.concatenate([best[w][1], ids[rows[fits]]])
                first = np.lexsort((names, -both))[:k]
                best[w] = both[first], names[first]
                if len(first) == k:
                    least[w] = both[first[-1]]
    return best, scored


def _search(k: int, same_label: bool) -> Callable[[pd.DataFrame, pd.DataFrame], pd.DataFrame]:
    def search(data: pd.DataFrame, anchors: pd.DataFrame) -> pd.DataFrame:
        columns = ["anchor_id", "high", "vec_id", "score"]
        out = []
        if len(data) and len(anchors):
            points, ids, labels = np.stack(data["v"]).astype(float), data["id"].to_numpy(), data["label"].to_numpy()
            index = buckets(points)
            for name, label, v, windows in zip(anchors["id"], anchors["label"], anchors["v"], anchors["windows"]):
                allowed = ((labels == label) == same_label) & (ids != name)
                # Without an upper end (null) a window takes every score.
                ends = [(-np.inf if w["low"] is None else w["low"], np.inf if w["high"] is None else w["high"]) for w in windows]
                found, _ = best_in_windows(index, np.asarray(v, float), ends, allowed, ids, k)
                out += [(name, w["high"], i, int(s)) for w, (scores, near) in zip(windows, found) for s, i in zip(scores, near)]
        return pd.DataFrame(out, columns=columns).astype({"high": "Int64", "anchor_id": "int64", "vec_id": "int64", "score": "int64"})

    return search


def _first_per_window(data: DataFrame, anchors: DataFrame, k: int, same_label: bool) -> DataFrame:
    """anchor_id, high, rank, vec_id and score of the first ``k`` rows of each anchor's windows.

    Rows and anchors meet within the columns ``part``. A part is cut into as many blocks as its size asks for, so one
    that holds most rows is spread over many tasks.
    """
    parts = data.groupBy("part").agg(F.count("*").alias("_rows")).join(
        anchors.groupBy("part").agg(F.count("*").alias("_asked")), "part")
    parts = by_size(parts.select("part", (F.col("_rows") / DATA_BLOCK + 1).cast("int").alias("n_d"), (F.col("_asked") / ANCHOR_BLOCK + 1).cast("int").alias("n_a")))
    own = lambda blocks: F.pmod(F.xxhash64("id"), F.col(blocks)).cast("int")
    every = lambda blocks: F.explode(F.sequence(F.lit(0), F.col(blocks) - 1))
    keys = ["part", "d", "a"]
    data = data.join(parts, "part").withColumn("d", own("n_d")).select("*", every("n_a").alias("a")).select(*keys, "id", "label", "v")
    anchors = anchors.join(parts, "part").withColumn("a", own("n_a")).select("*", every("n_d").alias("d")).select(
        *[F.col(c).alias(c) for c in (*keys, "id", "label", "v", "windows")])
    found = data.groupBy(*keys).cogroup(anchors.groupBy(*keys)).applyInPandas(
        _search(k, same_label), "anchor_id long, high long, vec_id long, score long")
    rank = F.row_number().over(Window.partitionBy("anchor_id", "high").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k)


def mine(
    vectors: DataFrame,
    is_anchor: Column,
    positives: int = 5,
    negatives: int = 5,
    least_percent: int = 80,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    label_column: str = "label",
) -> DataFrame:
    """anchor_id, positive_id, rank (from 1), negative_id, positive_score and negative_score.

    A negative scores from ``least_percent`` of the positive's score up to that score.
    """
    bound_batches(vectors.sparkSession)
    finite = F.forall(vector_column, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    whole = (
        vectors.where(F.col(id_column).isNotNull() & F.col(label_column).isNotNull() & F.coalesce(finite, F.lit(False)) & (F.size(vector_column) > 0))
        .select(
            F.col(id_column).cast("long").alias("id"), is_anchor.alias("asks"),
            F.struct(F.transform(vector_column, lambda x: F.floor(x.cast("double") * SCALE).cast("int")).alias("v"), F.col(label_column).alias("label")).alias("r"),
        )
        .groupBy("id").agg(F.min("r").alias("r"), F.max("asks").alias("asks"))
        .select("id", "r.*", "asks", F.size("r.v").alias("width"))
    )
    nothing = F.lit(None).cast("long")
    open_window = F.array(F.struct(nothing.alias("low"), nothing.alias("high")))
    by_label = whole.withColumn("part", F.struct("width", "label"))
    best = _first_per_window(by_label, by_label.where("asks").withColumn("windows", open_window), positives, same_label=True)
    best = best.select("anchor_id", F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score"))
    # The smallest whole score that is at least the wanted share; below zero no score is between the share and the whole.
    low = F.ceil(F.col("positive_score") * least_percent / 100)
    asked = best.where("positive_score >= 0").groupBy(F.col("anchor_id").alias("id")).agg(
        F.collect_set(F.struct(low.alias("low"), F.col("positive_score").alias("high"))).alias("windows"))
    everyone = whole.withColumn("part", F.struct("width"))
    found = _first_per_window(everyone, everyone.where("asks").join(asked, "id"), negatives, same_label=False)
    return best.join(found.withColumnRenamed("high", "positive_score"), ["anchor_id", "positive_score"]).select(
        "anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))
