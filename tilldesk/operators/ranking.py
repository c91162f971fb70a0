"""Distributed global ranking.

A window without ``partitionBy`` ranks every row in one task. Instead the
rows are range-partitioned and sorted (``orderBy``), each row takes its index
inside its partition, and a per-partition count turns into start offsets. The
offsets table has one row per partition, so broadcasting it is bounded by the
partition count, not by the data. The sorted rows are written to the
checkpoint folder with their partition numbers before anything counts or joins
them: planned twice, the two sorts could cut their ranges differently.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tilldesk.session import checkpoint_dir


def global_position(df: DataFrame, order: list[Column], name: str = "position") -> DataFrame:
    """Add a 1-based ``name`` column ranking rows by ``order`` (which must be a total order)."""
    tagged = (
        df.orderBy(*order)
        .withColumn("_pid", F.spark_partition_id())
        .withColumn("_mid", F.monotonically_increasing_id())
    )
    tagged = tagged.withColumn("_idx", F.col("_mid") - F.shiftleft(F.col("_pid").cast("long"), 33))
    checkpoint_dir(df.sparkSession)
    tagged = tagged.drop("_mid").checkpoint()
    counts = tagged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_cnt"))
    offsets = counts.select(
        "_pid",
        (F.sum("_cnt").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1))).alias("_off"),
    )
    return (
        tagged.join(F.broadcast(offsets), "_pid")
        .withColumn(name, (F.coalesce(F.col("_off"), F.lit(0)) + F.col("_idx") + 1).cast("bigint"))
        .drop("_pid", "_idx", "_off")
    )


def segmented_position(df: DataFrame, keys: list[str], order: list[Column], name: str = "position") -> DataFrame:
    """1-based rank within each group of ``keys`` by ``order``, safe for very large groups.

    A window partitioned by the keys would put a hot group (a shop holding a
    third of all rows) into one task. Here rows get a global rank in
    (keys, order) order; each group's start is the minimum rank of the group,
    a partial aggregate with one row per group; the rank minus the start is
    the position within the group.
    """
    ranked = global_position(df, [F.col(k).asc() for k in keys] + order, "_g")
    starts = ranked.groupBy(*keys).agg(F.min("_g").alias("_g0"))
    return (
        ranked.join(starts, keys)
        .withColumn(name, (F.col("_g") - F.col("_g0") + 1).cast("int"))
        .drop("_g", "_g0")
    )
