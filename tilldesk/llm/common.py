"""Small helpers that several operators share."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tilldesk.session import checkpoint_dir

#: Runs of anything but space and tab to carriage return are words.
SPACES = r"[\x20\x09-\x0D]+"
#: Key sets up to this many rows (tens of bytes each) may be sent whole to every executor.
BROADCAST_ROWS = 1_000_000


#: Rows are handed to Python in batches of at most this many bytes, however long their texts are.
BATCH_BYTES = 16 << 20


def bound_batches(spark: SparkSession) -> None:
    """Limit the batches that Python functions of this session take by bytes, not only by rows."""
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", BATCH_BYTES)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and use it several times in ``body``, also inside lambdas."""
    return F.element_at(F.transform(F.array(value), body), 1)


def words(text: Column) -> Column:
    """The words of a text in order; none for null."""
    return F.coalesce(F.array_remove(F.split(text, SPACES), ""), F.array().cast("array<string>"))


def free_names(df: DataFrame, *names: str) -> list[str]:
    """``names``, each with underscores added until ``df`` has no such column, whatever its case."""
    taken, free = {c.lower() for c in df.columns}, []
    for name in names:
        while name.lower() in taken:
            name += "_"
        free.append(name)
        taken.add(name.lower())
    return free


def by_size(keys: DataFrame) -> DataFrame:
    """Mark ``keys`` for broadcast if it is small; otherwise it is joined by shuffle."""
    return F.broadcast(keys) if keys.limit(BROADCAST_ROWS + 1).count() <= BROADCAST_ROWS else keys


def stored(df: DataFrame, spark: SparkSession) -> DataFrame:
    """Compute ``df`` once and keep it in the shared checkpoint folder, so that lost executors cost no recomputation."""
    checkpoint_dir(spark)
    return df.checkpoint()
