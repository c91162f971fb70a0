"""Spark session helpers.

Jobs never create their own session; callers pass one in. ``local_session``
is a convenience for tests and laptops. ``checkpoint_dir`` returns the shared
folder a cluster names in ``spark.checkpoint.dir``; only local sessions fall
back to a fresh scratch folder when the setting is absent.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings every job assumes: UTC session time zone (instants are rendered as
# UTC text), AQE for runtime re-planning and skew-join splitting.
BASE_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.variant.allowDuplicateKeys": "true",
}

# Session settings the jobs rely on at run time: request bodies whose JSON
# repeats a key keep the last value, as a JavaScript parser does.
JOB_SQL_CONF = {"spark.sql.variant.allowDuplicateKeys": "true"}


def prepare(spark: SparkSession) -> SparkSession:
    """Apply the SQL settings jobs rely on to an existing session."""
    for key, value in JOB_SQL_CONF.items():
        spark.conf.set(key, value)
    return spark


def local_session(cores: int | str = "*", shuffle_partitions: int = 8, app: str = "tilldesk") -> SparkSession:
    builder = SparkSession.builder.master(f"local[{cores}]").appName(app)
    for key, value in BASE_CONF.items():
        builder = builder.config(key, value)
    builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    builder = builder.config("spark.driver.memory", "8g")
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder; a new scratch folder only when unset."""
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        spark.sparkContext.setCheckpointDir(configured)
        return configured
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder that all executors share")
    local = tempfile.mkdtemp(prefix="tilldesk-ckpt-")
    spark.sparkContext.setCheckpointDir(local)
    return local


def saved(df: DataFrame) -> DataFrame:
    """``df``, written once below the shared checkpoint folder; later steps read only the columns they use, and Spark knows its size."""
    path = f"{checkpoint_dir(df.sparkSession)}/steps/{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
