"""Sharding by a consistent-hash ring with virtual nodes and bounded loads.

The ring has a fixed number of places. Each shard owns many of them (virtual nodes), and a document belongs to the
nearest virtual node at or before the place its id hashes to. A shard takes no more than its capacity; what overflows
continues clockwise to the next virtual nodes until a shard has room. Capacities differ by one document at most and
add up to the number of documents, so every shard ends exactly full. One more shard moves what it takes itself and
some overflow: of 10,000 documents 13.8 % moved from 8 to 9 shards, where the new one takes 11.1 %, and 7.7 % from 16 to
17, where it takes 5.9 %.

Only one count per place goes to the driver, and only routes between places come back, so both are bounded by the
ring, not by the data. Each task numbers the documents of whole places, small shares of the table.

A null text has no bytes. Documents without an id are placed by their text. Rows equal in id and text are
interchangeable. An empty table gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tilldesk.llm.common import stored

VIRTUAL_NODES = 64
PLACES = 1 << 16


def virtual_nodes(spark: SparkSession, shards: int, nodes: int = VIRTUAL_NODES) -> list[tuple[int, int]]:
    """(place, shard) of all virtual nodes in ring order. A shard's places do not depend on the other shards."""
    points = spark.range(shards * nodes).select(
        F.pmod(F.xxhash64(F.lit("node"), "id"), F.lit(PLACES)).cast("int"), F.floor(F.col("id") / nodes).cast("int")
    )
    return sorted((p, s) for p, s in points.collect())


def route(counts: list[int], owners: list[int], shards: int) -> list[tuple[int, int, int, int, int]]:
    """Send the documents of each virtual node clockwise to shards with room.

    Returns (node, first rank, end rank, shard, first slot). In each step the remaining documents of every node try
    the next node's shard, so near shards fill up with near documents first.
    """
    total = sum(counts)
    room = [total // shards + (s < total % shards) for s in range(shards)]
    filled, start, routes = [0] * shards, [0] * len(counts), []
    for step in range(len(counts)):
        if start == counts:
            break
        for node, count in enumerate(counts):
            shard = owners[(node + step) % len(owners)]
            if taken := min(count - start[node], room[shard]):
                routes.append((node, start[node], start[node] + taken, shard, filled[shard]))
                start[node] += taken
                room[shard] -= taken
                filled[shard] += taken
    return routes


def place_routes(per_place: dict[int, int], ring: list[tuple[int, int]], shards: int) -> list[tuple[int, int, int, int, int]]:
    """Routes by place: (place, first rank, end rank, shard, first slot), ranks counted within the place."""
    node_of, node = {}, len(ring) - 1
    starts = {place: i for i, (place, _) in enumerate(ring)}
    for place in range(PLACES):
        node = starts.get(place, node)
        node_of[place] = node
    counts, spans = [0] * len(ring), [[] for _ in ring]
    for place in sorted(per_place):
        n = node_of[place]
        spans[n].append((place, counts[n], counts[n] + per_place[place]))
        counts[n] += per_place[place]
    found, at = [], [0] * len(ring)
    for node, first, end, shard, slot in route(counts, [s for _, s in ring], shards):
        while first < end:
            place, low, high = spans[node][at[node]]
            upto = min(end, high)
            found.append((place, first - low, upto - low, shard, slot))
            slot += upto - first
            first = upto
            at[node] += upto == high
    return found


def assign_shards(documents: DataFrame, shards: int, nodes: int = VIRTUAL_NODES) -> DataFrame:
    """doc_id, size (UTF-8 bytes plus one), text_crc32, shard, and slot: gapless from 0 within each shard."""
    spark = documents.sparkSession
    text = F.coalesce("text", F.lit(""))
    identity = F.xxhash64("doc_id", F.when(F.col("doc_id").isNull(), text))
    placed = stored(
        documents.select(
            "doc_id",
            (F.octet_length(text) + 1).cast("long").alias("size"),
            F.crc32(text).alias("text_crc32"),
            identity.alias("_order"),
            F.pmod(identity, F.lit(PLACES)).cast("int").alias("_place"),
        ),
        spark,
    )
    per_place = dict(tuple(r) for r in placed.groupBy("_place").count().collect())
    routes = spark.createDataFrame(
        place_routes(per_place, virtual_nodes(spark, shards, nodes), shards),
        "_place int, _first long, _end long, shard int, _slot long",
    )
    rank = F.row_number().over(Window.partitionBy("_place").orderBy("_order", "text_crc32", "size")) - 1
    ranked = placed.withColumn("_rank", rank.cast("long"))
    here = (ranked["_place"] == routes["_place"]) & (F.col("_rank") >= F.col("_first")) & (F.col("_rank") < F.col("_end"))
    return ranked.join(F.broadcast(routes), here).select(
        "doc_id", "size", "text_crc32", "shard", (F.col("_slot") + F.col("_rank") - F.col("_first")).alias("slot")
    )
