"""Jobs over the stored tables: each reads whole tables below a folder, applies one operator and reports its result."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tilldesk.llm import credentials, domain_lm, encoding, extraction, mixing, near_dups, quality, search, sharding, toxicity
from tilldesk.llm.common import bound_batches

SHARDS = 16


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def rate_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Text statistics of every document and whether it passes the quality rules; trusted text is labelled good."""
    documents = _table(spark, folder, "documents")
    trusted = _table(spark, folder, "labels").where("quality = 1")
    judged = quality.judgement(F.col("text"), quality.bucket_ratios(documents, trusted))
    return documents.select("doc_id", judged.alias("judged")).select("doc_id", "judged.*")


def encode_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Token count of every document, with digests of its ids and of the bytes decoded from them."""
    bound_batches(spark)
    coded = _table(spark, folder, "documents").select("doc_id", encoding.encode_checked(F.col("text")).alias("coded"))
    return coded.select(
        "doc_id",
        encoding.n_tokens(F.col("coded.ids")).alias("n_tokens"),
        F.sha2("coded.ids", 256).alias("ids_sha256"),
        "coded.decoded_sha256",
    )


def mix_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document a mix takes whose sources weigh 1, 2, 3 and so on in turn."""
    mixed = mixing.mix(_table(spark, folder, "documents"))
    return mixed.select("doc_id", "source", "mix.*", (F.col("mix.size") * F.col("mix.n_copies")).alias("taken"))


def find_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near-duplicates each document belongs to; the smallest id of a group is kept."""
    found = near_dups.near_duplicates(_table(spark, folder, "documents"))
    return found.withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))


def shard_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Shard and slot of every document; the shards' row counts differ by one at most."""
    return sharding.assign_shards(_table(spark, folder, "documents"), SHARDS).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def held_out(doc_id: str = "doc_id"):
    """One document in five is kept from training, by a checksum of its id."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 5 == 0, F.lit(False))


def score_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document by a model trained on the labels of the documents that are not held out."""
    documents = _table(spark, folder, "documents")
    model = toxicity.train(documents, _table(spark, folder, "labels").where(~held_out()))
    scored = documents.select("doc_id", held_out().alias("held_out"), toxicity.toxicity(F.col("text"), model).alias("t"))
    return scored.select(
        "doc_id", "held_out", F.col("t.score").alias("score"), (F.col("t.score") >= 0.5).cast("int").alias("predicted"),
        F.col("t.start").alias("worst_start"), F.col("t.end").alias("worst_end"),
    )


def score_domain(spark: SparkSession, folder: str) -> DataFrame:
    """How much every document resembles the documents labelled good, by two language models."""
    return domain_lm.score_documents(_table(spark, folder, "documents"), _table(spark, folder, "labels").where("quality = 1"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five best other vectors for every fiftieth one."""
    return search.top_k(_table(spark, folder, "embeddings"), F.col("vec_id") % 50 == 0, k=5)


def extract_pages(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page."""
    pages = _table(spark, folder, "pages")
    found = pages.select("page_id", "url", extraction.extract(F.col("html"), extraction.train(pages)).alias("text"))
    return found.withColumn("n_chars", F.length("text").cast("long"))


def find_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Where every document holds credentials: all spans, and counts and a digest of those that stand alone."""
    alone = [kind.name for kind in credentials.KINDS if not kind.needs]
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")
    found = credentials.scan(_table(spark, folder, "documents").select("doc_id", "text"))
    return found.select(
        "doc_id", *[count(kind).alias(f"n_{kind}") for kind in alone],
        F.sha2(listed(F.filter("spans", lambda s: s["kind"].isin(*alone))), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"),
    )
