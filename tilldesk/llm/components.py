"""Connected components of a link table, by rounds of star contraction.

In each round every node links its larger neighbours to its smallest one, then its smaller neighbours to the smallest.
Links only ever move towards the smallest node of their component, and a few rounds suffice even for long chains.
Nothing but a row count and a checksum of the links leaves the cluster.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tilldesk.llm.common import stored


#: Links for which another task pays off; a round has several shuffles, so many near-empty tasks would cost more than the work.
LINKS_PER_TASK = 50_000
LEAST_TASKS = 8


def _to_smallest(links: DataFrame, larger_only: bool, tasks: int) -> DataFrame:
    """``links`` has (a, b) with a > b; each node's neighbours are linked to the smallest of them and itself."""
    sides = links if not larger_only else links.union(links.select(F.col("b"), F.col("a")).toDF("a", "b"))
    nearest = sides.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("m", "a").alias("m"))
    joined = sides.join(nearest, "a").coalesce(tasks)
    if larger_only:
        moved = joined.where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
    else:
        moved = joined.select(F.col("b").alias("a"), F.col("m").alias("b")).union(nearest.toDF("a", "b").coalesce(tasks))
    return moved.where("a > b").distinct().coalesce(tasks)


def components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links`` (two columns of ids); a component is named by its smallest node."""
    spark = links.sparkSession
    a, b = links.columns
    links = links.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).where("a > b").distinct()
    links, seen = stored(links, spark), None
    while True:
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == seen:
            break
        seen, tasks = now, now[0] // LINKS_PER_TASK + LEAST_TASKS
        links = stored(_to_smallest(_to_smallest(links, True, tasks), False, tasks), spark)
    nodes = links.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return nodes.union(links.select("b", "b").distinct())
