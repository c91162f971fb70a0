"""From raw documents to token ids: clean, deduplicate, mix and encode.

Each stage takes (spark, docs, folder) and returns a DataFrame that is written and read again as the next stage's
``docs``. All stages but the last return the columns they were given; ``folder`` holds the labels that two stages learn from.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tilldesk.llm import encoding, mixing, near_dups, quality, toxicity
from tilldesk.llm.common import bound_batches, free_names
from tilldesk.session import checkpoint_dir


def _labels(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/labels.parquet")


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Leaves out documents that are toxic more likely than not."""
    model = toxicity.train(docs, _labels(spark, folder))
    return docs.where(toxicity.toxicity(F.col("text"), model)["score"] < 0.5)


def drop_low_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Leaves out documents that fail the quality rules."""
    ratios = quality.bucket_ratios(docs, _labels(spark, folder).where("quality = 1"))
    return docs.where(quality.judgement(F.col("text"), ratios)["kept"])


def keep_one_of_each(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps one document of each group of near-duplicates, which link from a similarity of 0.8 on."""
    return near_dups.keep_first(docs, percent=80)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeats and leaves out documents so that each source comes near its share."""
    (mix,) = free_names(docs, "_mix")
    return mixing.emit_copies(mixing.mix(docs, into=mix), mix)


def encode_text(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of every document, and whether they decode to its exact text."""
    bound_batches(spark)
    coded = docs.select("doc_id", "source", "text", encoding.encode_checked(F.col("text")).alias("coded"))
    same = F.col("coded.decoded_sha256") == F.sha2(F.coalesce("text", F.lit("")).cast("binary"), 256)
    return coded.select("doc_id", "source", encoding.n_tokens(F.col("coded.ids")).alias("n_tokens"), "coded.ids", same.alias("decodes"))


STAGES = [
    ("toxicity", drop_toxic),
    ("quality rules", drop_low_quality),
    ("near-duplicates", keep_one_of_each),
    ("mixing", mix_sources),
    ("encoding", encode_text),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents below ``folder``; results between stages go to the shared checkpoint folder."""
    shared = f"{checkpoint_dir(spark)}/corpus-{uuid.uuid4().hex}"
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for i, (_, stage) in enumerate(STAGES[:-1]):
        stage(spark, docs, folder).write.parquet(f"{shared}/{i}")
        docs = spark.read.parquet(f"{shared}/{i}")
    return STAGES[-1][1](spark, docs, folder)
