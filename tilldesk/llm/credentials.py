"""Finds credentials in texts, also those that only stand out because their parts lie together.

Some strings give themselves away: a value assigned to a word like "password", an access key id, a long hexadecimal run.
These are always reported. Others are weak evidence: a user name, a long mixed string or the address of a service is
harmless alone. Those are reported only if a part that completes them starts or ends within ``REACH`` characters: a user
name needs a secret, a service's address needs a secret, and a mixed string needs a user name, an access key id or an
address. Parts and the scopes of their complements meet in an interval join: a scope covers a few blocks of text, and
parts only meet others of the same block.

Everything is built from SQL functions. Only distinct texts that hold a part are shuffled, as positions, not text, so a
text with thousands of copies is worked on once. Positions count code points, and ends are exclusive.

Null and empty texts hold nothing; repeated rows each get their result; texts are searched whole. An empty table stays
empty. The input may have any other columns, and they are returned as they are.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: How far apart the parts of one credential may lie, in code points.
REACH = 400


ASSIGN = r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""


@dataclass(frozen=True)
class Kind:
    """A pattern, what its matches must also satisfy, and the kinds of which one must be near (none: it stands alone)."""

    name: str
    pattern: str
    holds: Callable[[Column], Column]
    needs: tuple[str, ...] = ()


def _any(hit: Column) -> Column:
    return hit.isNotNull()


KINDS = (
    Kind("assign", ASSIGN, lambda hit: F.length(F.regexp_extract(hit, ASSIGN, 2)) >= 8),
    Kind("access", r"AKIA[A-Z0-9]+", lambda hit: F.length(hit) >= 16),
    Kind("hex", r"[0-9a-f]{32,}+", _any),
    Kind(
        "identifier", r"""(?i:\b(?:user(?:_?name)?|login|client_?id|account(?:_?id)?))["']?\x20*[:=]\x20*["']?[A-Za-z0-9+/_.@-]{3,}+""",
        _any, needs=("assign", "hex", "string"),
    ),
    Kind(
        "string", r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{20,}+", lambda hit: hit.rlike("[0-9]") & hit.rlike("[a-z]") & hit.rlike("[A-Z]"),
        needs=("access", "identifier", "endpoint"),
    ),
    Kind("endpoint", r"""\b[a-z][a-z0-9+.-]{1,20}://[^\s"'<>]++""", _any, needs=("assign", "hex", "string")),
)
ORDER = {kind.name: i for i, kind in enumerate(KINDS)}


def _measured(text: Column, kind: Kind) -> Column:
    """Per match of a kind: the code points between it and the one before, its own, and whether it holds."""
    gaps, hits = F.split(text, kind.pattern, -1), F.regexp_extract_all(text, F.lit(kind.pattern), 0)
    return F.transform(F.arrays_zip(F.slice(gaps, 1, F.size(hits)).alias("gap"), hits.alias("hit")), lambda m: F.struct(
        F.length(m["gap"]).alias("gap"), F.length(m["hit"]).alias("length"), kind.holds(m["hit"]).alias("holds")))


def find_parts(texts: DataFrame) -> DataFrame:
    """digest, kind, start and end of every match that holds, weak ones included; ``texts`` has digest and text."""
    text = F.col("text")
    nothing = F.array().cast("array<struct<gap:int,length:int,holds:boolean>>")
    matched = F.array(*[
        F.struct(F.lit(kind.name).alias("kind"), F.when(text.rlike(kind.pattern), _measured(text, kind)).otherwise(nothing).alias("found"))
        for kind in KINDS
    ])
    held = texts.select("digest", F.filter(matched, lambda m: F.size(m["found"]) > 0).alias("matched")).where(F.size("matched") > 0)
    each = held.dropDuplicates(["digest"]).select("digest", F.explode("matched").alias("m")).select("digest", "m.kind", F.posexplode("m.found").alias("i", "f"))
    so_far = Window.partitionBy("digest", "kind").orderBy("i").rowsBetween(Window.unboundedPreceding, 0)
    end = F.sum(F.col("f.gap") + F.col("f.length")).over(so_far)
    return each.select("digest", "kind", end.alias("end"), "f.length", "f.holds").where("holds").select(
        "digest", "kind", (F.col("end") - F.col("length")).alias("start"), "end")


def link_parts(parts: DataFrame) -> DataFrame:
    """The parts that stand alone, and the weak ones whose complement is near."""
    weak = {kind.name: kind.needs for kind in KINDS if kind.needs}
    block = lambda position: F.floor(position / REACH)
    scopes = parts.select(
        "digest", F.col("kind").alias("_with"), (F.col("start") - REACH).alias("_from"), (F.col("end") + REACH).alias("_to"),
    ).select("*", F.explode(F.sequence(block(F.greatest("_from", F.lit(0))), block(F.col("_to")))).alias("block"))
    asking = parts.where(F.col("kind").isin(*weak)).withColumn("block", block(F.col("start"))).withColumn(
        "_needs", F.create_map(*[x for name, needs in weak.items() for x in (F.lit(name), F.array(*map(F.lit, needs)))])[F.col("kind")])
    near = (F.col("start") >= F.col("_from")) & (F.col("start") <= F.col("_to")) & F.array_contains("_needs", F.col("_with"))
    same = (asking["digest"] == scopes["digest"]) & (asking["block"] == scopes["block"])
    completed = asking.join(scopes, same & near, "left_semi")
    return parts.where(~F.col("kind").isin(*weak)).unionByName(completed.select(*parts.columns))


def scan(documents: DataFrame, text_column: str = "text") -> DataFrame:
    """``documents`` with ``spans``: array of (start, end, kind) by start, then by kind in the order of ``KINDS``."""
    digest, row = f"digest_{uuid.uuid4().hex}", f"row_{uuid.uuid4().hex}"
    key = F.sha2(F.coalesce(F.col(text_column), F.lit("")), 256)
    found = link_parts(find_parts(documents.select(key.alias("digest"), F.col(text_column).alias("text"))))
    order = F.create_map(*[x for name, i in ORDER.items() for x in (F.lit(name), F.lit(i))])[F.col("kind")]
    spans = found.groupBy(F.col("digest").alias(digest)).agg(F.sort_array(F.collect_list(F.struct("start", order.alias("order"), "end", "kind"))).alias("spans"))
    whole = documents.select(F.struct("*").alias(row), key.alias(digest))
    kept = F.transform(F.coalesce("spans", F.array()), lambda s: F.struct(s["start"], s["end"], s["kind"]))
    return whole.join(spans, digest, "left").select(f"{row}.*", kept.alias("spans"))
