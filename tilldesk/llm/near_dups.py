"""Near-duplicate documents by SetSketch registers, with every link confirmed on the full sets.

A document is its set of distinct word shingles. Steps:

1. Texts with equal sets form one class; copies cost nothing from here on.
2. A class gets ``REGISTERS`` registers: each holds the smallest exponential hash value of the set on a truncated,
   exponentially spaced scale. Registers of a union are the larger of both sides' registers, and two sets agree in a
   register about as often as their similarity says.
3. Bands of registers bring alike classes into one bucket. Within a bucket, the registers of both sides and their set
   sizes give the likelihood of each similarity; pairs whose best one comes near the wanted similarity connect.
4. Classes that connect, directly or not, meet once more with their full sets, and only exact links count.

``search_limits`` sets both by the wanted similarity: from 0.8 on, two sets that reach it share no band in fewer than
one of a million cases. A bucket or group never emits all
its pairs: a task walks from text to text and returns only links that connect something new. Groups above ``BLOCK``
are dealt out in pairs of blocks, so no task holds more than two blocks, and every pair still meets.

A text with fewer words than a shingle is one shingle; null and wordless texts have an empty set and link with
nothing. Documents are named by doc_id: rows that share an id count as one node, rows without one never become a
group's name. Extra columns are ignored.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import lru_cache
from hashlib import blake2b

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType

from tilldesk.llm.common import by_size, stored
from tilldesk.llm.components import components

REGISTERS = 120
BAND = 5
#: Scale of the registers: base, rate and largest value.
BASE, RATE, TOP = 1.001, 20.0, 65_535
LIKELY = 0.7
BLOCK = 3_000
CLASSES_PER_TASK = 10_000
SHINGLE = 5
PIECE_BYTES = 1 << 18

_U = np.uint64
_STEP = _U(0x9E3779B97F4A7C15)


def _mixed(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly."""
    x = (x ^ (x >> _U(30))) * _U(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> _U(27))) * _U(0x94D049BB133111EB)
    return x ^ (x >> _U(31))


@lru_cache(maxsize=1)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd number and of its inverse, modulo 2**64."""
    odd = 0xD6E8FEB86659FD93
    table = [np.full(size, value, _U) for value in (odd, pow(odd, -1, 1 << 64))]
    for powers in table:
        powers[0] = 1
        np.multiply.accumulate(powers, out=powers)
    return table[0], table[1]


def _pieces(data: bytes) -> Iterator[bytes]:
    """Cut at white space, so that no word is split."""
    start = 0
    while len(data) - start > PIECE_BYTES:
        end = max(data.rfind(c, start, start + PIECE_BYTES) for c in (b" ", b"\n"))
        end = end if end > start else len(data)
        yield data[start:end]
        start = end
    yield data[start:]


def word_hashes(text: str) -> np.ndarray:
    """A 64-bit hash of every word, ASCII letters in lower case."""
    found = []
    for piece in _pieces(text.encode("utf-8", "surrogatepass").lower()):
        data = np.frombuffer(piece, np.uint8)
        inside = np.zeros(len(data) + 2, bool)
        inside[1:-1] = (data != 32) & ((data < 9) | (data > 13))
        edges = np.flatnonzero(inside[1:] != inside[:-1])
        start, end = edges[::2], edges[1::2]
        powers, inverse = _powers(max(PIECE_BYTES, len(data)) + 1)
        sums = np.zeros(len(data) + 1, _U)
        np.cumsum((data.astype(_U) + _U(1)) * powers[: len(data)], out=sums[1:])
        found.append(_mixed((sums[end] - sums[start]) * inverse[start] + (end - start).astype(_U) * _STEP))
    return np.concatenate(found)


def shingles(text: str | None, size: int = SHINGLE) -> np.ndarray:
    """Sorted distinct hashes of all runs of ``size`` words; one for a shorter text with words."""
    words = word_hashes(text or "")
    if not len(words):
        return words
    width = min(size, len(words))
    total = np.full(len(words) - width + 1, width, _U)
    for i in range(width):
        total = _mixed(total + words[i : len(words) - width + 1 + i]) * _STEP
    return np.unique(total)


@lru_cache(maxsize=1)
def _families() -> tuple[np.ndarray, np.ndarray]:
    seeds = _mixed(np.arange(1, 2 * REGISTERS + 1, dtype=_U) * _STEP).astype(np.uint32)
    return seeds[:REGISTERS, None] | np.uint32(1), seeds[REGISTERS:, None]


def set_sketch(elements: np.ndarray) -> np.ndarray:
    """Registers of a set of hashes."""
    scale, shift = _families()
    short = (elements >> _U(32)).astype(np.uint32)
    low = np.full(REGISTERS, 0xFFFFFFFF, np.uint32)
    for i in range(0, len(short), 2048):
        np.minimum(low, (short[i : i + 2048] * scale + shift).min(axis=1), out=low)
    value = -np.log1p(-(low + 0.5) / 2.0**32) / RATE
    return np.clip(np.floor(1 - np.log(value) / np.log(BASE)), 0, TOP).astype(np.uint16)


def merge_sketches(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Registers of the union of two sets."""
    return np.maximum(a, b)


def likely_similar(one: np.ndarray, n_one: int, many: np.ndarray, n_many: np.ndarray, least: float = LIKELY) -> np.ndarray:
    """Whether the most likely similarity, given registers and set sizes, is at least ``least``.

    The likelihood of a similarity has a single peak, so its slope at ``least`` tells on which side the peak lies.
    """
    above, below = (one > many).sum(axis=1), (one < many).sum(axis=1)
    u = n_one / (n_one + n_many)
    v = 1 - u
    possible = (u > v * least) & (v > u * least)
    with np.errstate(divide="ignore", invalid="ignore"):
        slope = (REGISTERS - above - below) / least - v * above / (u - v * least) - u * below / (v - u * least)
    return possible & (slope >= 0)


def search_limits(percent: int) -> tuple[int, float]:
    """Registers per band, and the least likely similarity of a candidate, in a search for links of ``percent`` or more."""
    return (BAND, LIKELY) if percent >= 85 else (BAND - 1, max(percent / 100 - 0.2, 0.05))


def connect(size: int, linked: Callable[[int, np.ndarray], np.ndarray]) -> list[tuple[int, int]]:
    """Links that connect 0..size-1 as all links would. ``linked(i, others)`` says which of ``others`` i links with."""
    rest, found = np.arange(size), []
    while len(rest) > 1:
        queue, rest = [rest[0]], rest[1:]
        while queue and len(rest):
            i = queue.pop()
            hit = linked(i, rest)
            new = rest[hit]
            found += [(i, j) for j in new]
            queue.extend(new)
            rest = rest[~hit]
    return found


def whole_groups(batches: Iterator[pd.DataFrame], key: str) -> Iterator[tuple[pd.DataFrame, np.ndarray]]:
    """Regroup batches of rows sorted by ``key`` into frames of whole groups, with the groups' limits."""
    kept: list[pd.DataFrame] = []

    def limits(frame: pd.DataFrame) -> np.ndarray:
        keys = frame[key].to_numpy()
        return np.concatenate([[0], np.flatnonzero(keys[1:] != keys[:-1]) + 1, [len(keys)]])

    for batch in batches:
        if not len(batch):
            continue
        if kept and batch[key].iloc[-1] == kept[0][key].iloc[-1]:
            kept.append(batch)
            continue
        frame = pd.concat([*kept, batch], ignore_index=True) if kept else batch
        at = limits(frame)
        if len(at) > 2:
            yield frame.iloc[: at[-2]], at[:-1]
        kept = [frame.iloc[at[-2] :]]
    if kept:
        frame = pd.concat(kept, ignore_index=True)
        yield frame, limits(frame)


def dealt(rows: DataFrame, group: str, size: str, block: int = BLOCK) -> DataFrame:
    """Add ``task``: one for a group of up to ``block`` rows, else one for each pair of its blocks."""
    blocks = F.ceil(F.col(size) / block).cast("int")
    own = F.pmod(F.xxhash64("id", F.lit(11)), blocks).cast("int")
    pairs = F.transform(
        F.filter(F.sequence(F.lit(0), blocks - 1), lambda j: j != own),
        lambda j: F.xxhash64(F.col(group), F.least(own, j), F.greatest(own, j)),
    )
    return rows.withColumn("task", F.explode(F.when(blocks > 1, pairs).otherwise(F.array(F.xxhash64(group)))))


def _sketched(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        sets = [shingles(t) for t in batch["text"]]
        yield pd.DataFrame({
            "doc_id": batch["doc_id"].astype("Int64"),
            "n_shingles": [len(s) for s in sets],
            "class": [blake2b(s.tobytes(), digest_size=16).digest() if len(s) else None for s in sets],
            "sketch": [set_sketch(s).tobytes() if len(s) else None for s in sets],
        })


def band_keys(sketches: Column, band: int = BAND) -> Column:
    """A bucket number for every band of ``band`` registers."""

    @F.pandas_udf(ArrayType(LongType()))
    def keys(sketches: pd.Series) -> pd.Series:
        table = np.frombuffer(b"".join(sketches), np.uint16).reshape(len(sketches), -1, band).astype(_U)
        total = np.broadcast_to(np.arange(1, table.shape[1] + 1, dtype=_U), table.shape[:2])
        for i in range(band):
            total = _mixed(total + table[:, :, i]) * _STEP
        return pd.Series(list(total.astype(np.int64)))

    return keys(sketches)


def _likely_links(least: float) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    def links(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame, at in whole_groups(batches, "task"):
            ids, sizes = frame["id"].to_numpy(), frame["n_shingles"].to_numpy()
            table = np.frombuffer(b"".join(frame["sketch"]), np.uint16).reshape(len(frame), -1)
            pairs = at[:-1][np.diff(at) == 2]
            hit = pairs[likely_similar(table[pairs], sizes[pairs], table[pairs + 1], sizes[pairs + 1], least)] if len(pairs) else pairs
            found = [np.column_stack([ids[hit], ids[hit + 1]])]
            for start, end in zip(at[:-1], at[1:]):
                if end - start > 2:
                    t, n = table[start:end], sizes[start:end]
                    near = connect(end - start, lambda i, others: likely_similar(t[i], n[i], t[others], n[others], least))
                    found.append(ids[start + np.array(near, int).reshape(-1, 2)])
            yield pd.DataFrame(np.concatenate(found), columns=["a", "b"])

    return links


def _exact_links(percent: int) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    def links(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame, at in whole_groups(batches, "task"):
            ids, found = frame["id"].to_numpy(), [np.empty((0, 2), np.int64)]
            for start, end in zip(at[:-1], at[1:]):
                sets = [np.frombuffer(s, _U) for s in frame["elements"].iloc[start:end]]
                sizes = np.array([len(s) for s in sets])
                codes = np.unique(np.concatenate(sets), return_inverse=True)[1]
                first = np.concatenate([[0], np.cumsum(sizes)[:-1]])
                inside = np.zeros(codes.max() + 1, bool)

                def linked(i: int, others: np.ndarray) -> np.ndarray:
                    own = codes[first[i] : first[i] + sizes[i]]
                    inside[own] = True
                    shared = np.add.reduceat(inside[codes], first, dtype=np.int64)[others]
                    inside[own] = False
                    return 100 * shared >= percent * (sizes[i] + sizes[others] - shared)

                found.append(ids[start + np.array(connect(end - start, linked), int).reshape(-1, 2)])
            yield pd.DataFrame(np.concatenate(found), columns=["a", "b"])

    return links


def _with_shingles(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        yield batch[["id", "group", "n"]].assign(elements=[shingles(t).tobytes() for t in batch["text"]])


def near_duplicates(documents: DataFrame, percent: int = 85) -> DataFrame:
    """Per row: doc_id, n_shingles and component_id, the smallest doc_id that links of ``percent`` or more reach."""
    spark = documents.sparkSession
    band, least = search_limits(percent)
    sketched = stored(
        documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInPandas(
            _sketched, "doc_id long, n_shingles long, class binary, sketch binary"
        ),
        spark,
    )
    classes = sketched.where("class is not null and doc_id is not null").groupBy("class").agg(
        F.min("doc_id").alias("id"), F.first("n_shingles").alias("n_shingles"), F.first("sketch").alias("sketch")
    )
    classes = stored(classes.coalesce(sketched.count() // CLASSES_PER_TASK + 8), spark)
    keyed = stored(classes.select("id", F.explode(band_keys(F.col("sketch"), band)).alias("bucket")), spark)
    crowded = keyed.groupBy("bucket").agg(F.count("*").alias("n")).where("n > 1")
    meeting = dealt(keyed.join(crowded, "bucket"), "bucket", "n").select("task", "id")
    likely = (
        meeting.join(classes.select("id", "n_shingles", "sketch"), "id")
        .repartition("task").sortWithinPartitions("task")
        .mapInPandas(_likely_links(least), "a long, b long")
    )
    groups = components(likely)
    sizes = groups.groupBy("component").agg(F.count("*").alias("n"))
    members = stored(groups.join(sizes, "component").select(F.col("node").alias("id"), F.col("component").alias("group"), "n"), spark)
    exact = (
        dealt(
            documents.select(F.col("doc_id").cast("long").alias("id"), "text").join(by_size(members), "id")
            .mapInPandas(_with_shingles, "id long, group long, n long, elements binary").where("octet_length(elements) > 0"),
            "group", "n",
        )
        .select("task", "id", "elements")
        .repartition("task").sortWithinPartitions("task")
        .mapInPandas(_exact_links(percent), "a long, b long")
    )
    named = components(exact).select(F.col("node").alias("id"), "component")
    owners = classes.select("class", "id").join(named, "id", "left").select("class", F.coalesce("component", "id").alias("component_id"))
    return sketched.select("doc_id", "n_shingles", "class").join(owners, "class", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")
    )


def keep_first(documents: DataFrame, percent: int = 85) -> DataFrame:
    """The rows of ``documents`` without later near-duplicates: of each group the row with the smallest doc_id stays.

    Of rows that share that id, one stays; rows without an id stay unless their text belongs to a group with one.
    Only ids travel, unless ids repeat.
    """
    found = near_duplicates(documents, percent)
    rest = stored(found.where("doc_id is not null").groupBy("doc_id").agg(F.min("component_id").alias("_first"), F.count("*").alias("_rows")), documents.sparkSession)
    dropped = by_size(rest.where("doc_id <> _first").select("doc_id"))
    kept = documents.join(dropped, "doc_id", "left_anti")
    if rest.where("_rows > 1").isEmpty():
        return kept
    repeated = by_size(rest.where("_rows > 1").select("doc_id"))
    return kept.join(repeated, "doc_id", "left_anti").unionByName(kept.join(repeated, "doc_id", "left_semi").dropDuplicates(["doc_id"]))
