"""Language-model scoring by cross-entropy difference.

Two n-gram models of equal order and smoothing read text in lower case as UTF-16 units, so they share one vocabulary that
covers every script. The target model counts trusted documents, the background model all documents. A document's score is
its mean loss per unit under the target model minus that under the background model: the lower, the more it resembles
trusted text.

All counts cover every document. An n-gram of four units is one long, and the models are one distributed table with a row
for each n-gram of the corpus. Common n-grams, each at least ``COMMON`` of the corpus and so at most ``1 / COMMON`` in
number, are sent to every task and scored in place; all others are joined with the table by shuffle, where none is
frequent enough to burden one task.

Null and empty texts have no characters and score 0. Without trusted documents every score is relative to a uniform
model. Repeated rows score alike, and count as often as they appear; an empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tilldesk.llm.common import bound_batches, by_size, stored

ORDER = 4
UNIT_BITS = 16
#: Share of the corpus from which an n-gram counts as common.
COMMON = 1e-6
#: Weight of the next shorter context, in observations.
SMOOTHING = 2.0
#: Units that are held as n-grams at a time, however long a text is.
PIECE = 1 << 22


def ngrams(text: str | None) -> Iterator[np.ndarray]:
    """The n-gram that ends at each unit, earliest unit highest, in pieces; texts start after zeros."""
    units = np.frombuffer((text or "").lower().encode("utf-16-le", "surrogatepass"), np.uint16)
    units = np.concatenate([np.zeros(ORDER - 1, np.uint16), units])
    for start in range(0, len(units) - ORDER + 1, PIECE):
        part = units[start : start + PIECE + ORDER - 1].astype(np.int64)
        n = len(part) - ORDER + 1
        found = part[:n].copy()
        for i in range(1, ORDER):
            found = (found << UNIT_BITS) | part[i : i + n]
        yield found


def _count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Counts of n-grams, summed over as many texts as fit in a piece."""

    def summed(held: list[np.ndarray], trusted: bool) -> pd.DataFrame:
        which, n = np.unique(np.concatenate(held), return_counts=True)
        return pd.DataFrame({"ngram": which, "target": n * trusted, "background": n})

    held: dict[bool, list[np.ndarray]] = {False: [], True: []}
    size = {False: 0, True: 0}
    for batch in batches:
        for text, trusted in zip(batch["text"], batch["trusted"].astype(bool)):
            for found in ngrams(text):
                held[trusted].append(found)
                size[trusted] += len(found)
                if size[trusted] >= PIECE:
                    yield summed(held[trusted], trusted)
                    held[trusted], size[trusted] = [], 0
    for trusted, parts in held.items():
        if parts:
            yield summed(parts, trusted)


def count_ngrams(documents: DataFrame, trusted: DataFrame) -> DataFrame:
    """ngram, target and background: how often each n-gram stands in trusted and in all documents."""
    known = trusted.select("doc_id", F.lit(True).alias("trusted")).where("doc_id is not null").dropDuplicates(["doc_id"])
    marked = documents.select("doc_id", "text").join(by_size(known), "doc_id", "left")
    return (
        marked.select("text", F.coalesce("trusted", F.lit(False)).alias("trusted"))
        .mapInPandas(_count, "ngram long, target long, background long")
        .groupBy("ngram").agg(F.sum("target").alias("target"), F.sum("background").alias("background"))
    )


def _last(ngram: Column, units: int) -> Column:
    return ngram if units == ORDER else ngram.bitwiseAND(F.lit((1 << UNIT_BITS * units) - 1))


def losses(counts: DataFrame) -> DataFrame:
    """ngram, target_loss and background_loss: the loss of each n-gram's last unit given those before it.

    Shorter contexts fill in for rare ones. No join meets more rows for one key than there are different units.
    """
    models = ("target", "background")
    chances = None
    for order in range(1, ORDER + 1):
        ends = counts.groupBy(_last(F.col("ngram"), order).alias("ngram")).agg(*[F.sum(m).alias(m) for m in models])
        ends = ends.withColumn("context", F.shiftrightunsigned("ngram", UNIT_BITS))
        totals = ends.groupBy("context").agg(*[F.sum(m).alias(f"{m}_total") for m in models], F.count("*").alias("units"))
        ends = ends.join(totals, "context")
        if chances is None:
            shorter = {m: 1 / F.col("units") for m in models}
        else:
            ends = ends.withColumn("shorter", _last(F.col("ngram"), order - 1)).join(chances, "shorter")
            shorter = {m: F.col(f"{m}_chance") for m in models}
        chance = {m: (F.col(m) + SMOOTHING * shorter[m]) / (F.col(f"{m}_total") + SMOOTHING) for m in models}
        chances = ends.select(F.col("ngram").alias("shorter"), *[chance[m].alias(f"{m}_chance") for m in models])
    return chances.select(F.col("shorter").alias("ngram"), *[(-F.log(f"{m}_chance")).alias(f"{m}_loss") for m in models])


def score_documents(documents: DataFrame, trusted: DataFrame, common: float = COMMON) -> DataFrame:
    """doc_id, n_characters, target_loss, background_loss and score of every document; ``trusted`` names the target's."""
    spark = documents.sparkSession
    bound_batches(spark)
    counts = stored(count_ngrams(documents, trusted), spark)
    total = counts.agg(F.sum("background")).first()[0] or 0
    model = stored(losses(counts).join(counts.select("ngram", "background"), "ngram"), spark)
    is_common = F.col("background") >= common * total
    known = model.where(is_common).select("ngram", "target_loss", "background_loss").toPandas().sort_values("ngram")
    table = spark.sparkContext.broadcast((known["ngram"].to_numpy(np.int64), known[["target_loss", "background_loss"]].to_numpy(np.float64)))

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        keys, loss = table.value
        for batch in batches:
            rows = []
            for text in batch["text"]:
                n, sums, rare = 0, np.zeros(2), []
                for found in ngrams(text):
                    at = np.searchsorted(keys, found)
                    at[at == len(keys)] = 0
                    hit = keys[at] == found if len(keys) else np.zeros(len(found), bool)
                    n += len(found)
                    sums += loss[at[hit]].sum(axis=0)
                    rare.append(found[~hit])
                rows.append((n, *sums, np.concatenate(rare) if rare else np.zeros(0, np.int64)))
            scored = pd.DataFrame(rows, columns=["n_characters", "target", "background", "rare"])
            yield pd.concat([batch[["row", "doc_id"]].astype("Int64").reset_index(drop=True), scored], axis=1)

    numbered = documents.select(F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("long").alias("doc_id"), "text")
    parts = stored(numbered.mapInPandas(score, "row long, doc_id long, n_characters long, target double, background double, rare array<long>"), spark)
    rest = (
        parts.select("row", F.explode("rare").alias("ngram")).join(model.where(~is_common), "ngram")
        .groupBy("row").agg(F.sum("target_loss").alias("target_rest"), F.sum("background_loss").alias("background_rest"))
    )
    mean = lambda m: F.when(F.col("n_characters") > 0, (F.col(m) + F.coalesce(f"{m}_rest", F.lit(0.0))) / F.col("n_characters")).otherwise(0.0)
    return (
        parts.drop("rare").join(rest, "row", "left")
        .select("doc_id", "n_characters", mean("target").alias("target_loss"), mean("background").alias("background_loss"))
        .withColumn("score", F.col("target_loss") - F.col("background_loss"))
    )
