"""Mixing sources to target weights by repeating documents.

Sizes are summed per source and give each source a repetition rate, target over size. A document appears floor(rate)
times plus one copy whose chance is the fraction, drawn from a hash of the document, so reruns agree and no source
is ever gathered in one place.

Targets share the total by weight, but no source may exceed ``max_repeat`` times its own size; what it cannot take is
shared again among the others. That is one water level: a source's target is the smaller of its ceiling and
weight * level, and the level is found from running sums over sources in order of ceiling per weight.

A null text has size 0 and is taken as often as its source's rate says. A null source is a source of its own, last in
order. Repeated rows are drawn alike. An empty table gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tilldesk.llm.common import free_names, stored, words

MAX_REPEAT = 3
#: Up to so many sources, their rates (a few dozen bytes each) go to every executor; beyond, rows are joined by source.
BROADCAST_SOURCES = 100_000


def count_words(text: Column) -> Column:
    """Runs of characters other than space, tab, line feed, vertical tab, form feed and carriage return."""
    return F.size(words(text)).cast("long")


def water_fill(sources: DataFrame, max_repeat: int = MAX_REPEAT) -> DataFrame:
    """Add ``target`` to rows of (source, source_size, weight): shares of the total by weight, none above its ceiling."""
    ceiling = F.col("source_size") * F.lit(float(max_repeat))
    order = Window.orderBy(ceiling / F.col("weight"), F.col("source").asc_nulls_last())
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    everyone = Window.partitionBy()
    # The level if all sources before this one stand at their ceiling; the lowest such level that binds holds for all.
    left = F.sum("source_size").over(everyone) - F.coalesce(F.sum(ceiling).over(before), F.lit(0.0))
    share = F.sum("weight").over(everyone) - F.coalesce(F.sum("weight").over(before), F.lit(0))
    levels = sources.select("*", (left / share).alias("_level"), F.row_number().over(order).alias("_place"))
    levels = levels.withColumn("_full", ceiling <= F.col("weight") * F.col("_level"))
    level = F.min(F.when(~F.col("_full"), F.struct("_place", "_level"))).over(everyone)["_level"]
    target = F.when(F.col("_full"), ceiling).otherwise(F.least(ceiling, F.col("weight") * level))
    return levels.withColumn("target", target).drop("_level", "_place", "_full")


def source_rates(documents: DataFrame, size: Column, weights: tuple[int, ...] = (1, 2, 3), max_repeat: int = MAX_REPEAT) -> DataFrame:
    """One row per source: source, source_size, target and rate. Weights repeat over the sources in code-point order."""
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    totals = documents.groupBy("source").agg(F.sum(size).alias("source_size"))
    weighted = totals.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), (place % len(weights) + 1).cast("int")))
    rate = F.when(F.col("source_size") > 0, F.least(F.col("target") / F.col("source_size"), F.lit(float(max_repeat)))).otherwise(0.0)
    return water_fill(weighted, max_repeat).select("source", "source_size", "target", rate.alias("rate"))


def copies(rate: Column, *identity: Column | str, seed: int = 0) -> Column:
    """floor(rate), plus one with the fraction as its chance, decided by a hash of ``identity``."""
    draw = F.pmod(F.xxhash64(F.lit(seed), *identity), F.lit(1 << 40)) / float(1 << 40)
    return (F.floor(rate) + (draw < rate - F.floor(rate)).cast("long")).cast("long")


def mix(
    documents: DataFrame, weights: tuple[int, ...] = (1, 2, 3), max_repeat: int = MAX_REPEAT, seed: int = 0, into: str = "mix"
) -> DataFrame:
    """Add a struct column: size, source_size, target (its source's) and n_copies, how often the mix takes the row.

    Documents need doc_id, source and text; a column that is already called ``into`` is replaced.
    """
    rates = source_rates(documents, count_words(F.col("text")), weights, max_repeat)
    name, of = free_names(documents, "_source", "_of")
    rates = stored(rates.select(F.col("source").alias(name), F.struct("source_size", "target", "rate").alias(of)), documents.sparkSession)
    small = rates.limit(BROADCAST_SOURCES + 1).count() <= BROADCAST_SOURCES
    joined = documents.join(F.broadcast(rates) if small else rates, F.col("source").eqNullSafe(F.col(name)))
    found = F.struct(
        count_words(F.col("text")).alias("size"), F.col(f"{of}.source_size"), F.col(f"{of}.target"),
        copies(F.col(f"{of}.rate"), "doc_id", "text", seed=seed).alias("n_copies"),
    )
    return joined.withColumn(into, found).drop(name, of)


def emit_copies(mixed: DataFrame, into: str = "mix") -> DataFrame:
    """Each row as often as the mix takes it, without the mix's own column."""
    times = F.explode(F.array_repeat(F.lit(0), F.col(f"{into}.n_copies").cast("int")))
    (copy,) = free_names(mixed, "_copy")
    return mixed.withColumn(copy, times).drop(copy, into)
