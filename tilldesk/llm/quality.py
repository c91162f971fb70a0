"""Quality rules: text statistics, then a likelihood ratio between trusted and raw text.

Words and word pairs are hashed into buckets, so many that strings of poor text seldom share one with good text. Two
multinomials over the buckets, one of trusted documents and one of the whole corpus, give each bucket a log ratio, drawn
towards 0 where little was counted, so that words rare in any text weigh little; a document's score is the mean ratio over its
n-grams, so length does not matter. Every document is kept or rejected by comparing its score with one threshold:
there is no sampling, and reruns agree. Ordinary text scores near 0; text made of strings that trusted documents
avoid scores well below.

Everything runs as built-in column functions. Counting sends one row per bucket and task through the shuffle; scoring
needs no shuffle, as the ratios are one array of ``BUCKETS`` numbers.

Null and empty texts have no words and fail the base rules. Without any trusted document all ratios are 0, so the base
rules decide alone. Repeated rows are judged alike.
"""

from __future__ import annotations

import json
import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tilldesk.llm.common import by_size, let, words

BUCKETS = 1 << 18
#: What trusted and raw text are taken to have in common in every bucket, in trusted n-grams.
PRIOR = 3.0
#: Of good documents whose label was kept from the ratios, 99 in 100 score above this, also in a corpus of 1,000.
THRESHOLD = -0.22
MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50


def hashes(tokens: Column) -> Column:
    return F.transform(tokens, lambda w: F.xxhash64(w))


def ngram_buckets(h: Column, buckets: int = BUCKETS) -> Column:
    """Bucket numbers of all words and neighbouring pairs, given the words' hashes (bound by ``let``)."""
    mask = F.lit(buckets - 1).cast("long")
    pairs = F.transform(h, lambda x, i: F.xxhash64(x, F.get(h, i + 1)).bitwiseAND(mask).cast("int"))
    return F.concat(F.transform(h, lambda x: x.bitwiseAND(mask).cast("int")), F.slice(pairs, 1, F.greatest(F.size(h) - 1, F.lit(0))))


def repeated_window_words(h: Column) -> Column:
    """Words inside three-word windows that occur twice or more in the text.

    Each window's hash gives up its lowest bits for its position, so that sorting plain longs brings equal windows
    together. In texts of millions of words the remaining bits let some different windows look equal, so those found are
    sorted once more by another hash.
    """

    def covered(span: Column) -> Column:
        def repeated(keys: Column) -> Column:
            same = lambda a, b: F.coalesce(a.bitwiseXOR(b).bitwiseAND(-span) == 0, F.lit(False))
            twice = lambda k: F.filter(k, lambda x, i: same(x, F.get(k, i + 1)) | same(x, F.get(k, i - 1)))
            return F.transform(let(F.sort_array(keys), twice), lambda x: x.bitwiseAND(span - 1).cast("int"))

        at = lambda window, i: window.bitwiseAND(-span).bitwiseOR(i.cast("long"))
        likely = repeated(F.transform(
            F.slice(h, 1, F.size(h) - 2), lambda x, i: at(F.xxhash64(x, F.get(h, i + 1), F.get(h, i + 2)), i)))
        sure = repeated(F.transform(likely, lambda i: at(F.xxhash64(F.get(h, i + 2), F.get(h, i + 1), F.get(h, i)), i)))
        gaps = lambda p: F.aggregate(
            F.transform(p, lambda x, i: F.least(F.coalesce(F.get(p, i + 1) - x, F.lit(3)), F.lit(3)).cast("long")),
            F.lit(0).cast("long"), lambda total, gap: total + gap,
        )
        return let(F.sort_array(sure), gaps)

    power = F.call_function("shiftleft", F.lit(1).cast("long"), F.length(F.bin(F.size(h))))
    return F.when(F.size(h) >= 4, let(power, covered)).otherwise(F.lit(0).cast("long"))


def bucket_ratios(documents: DataFrame, trusted: DataFrame, buckets: int = BUCKETS) -> list[float]:
    """Log ratio of trusted to raw probability per bucket, counted over all documents."""
    marked = documents.select("doc_id", "text").join(
        by_size(trusted.select("doc_id", F.lit(1).alias("_trusted")).dropDuplicates(["doc_id"])), "doc_id", "left"
    )
    found = F.explode(let(hashes(words(F.col("text"))), lambda h: ngram_buckets(h, buckets)))
    counts = marked.select("_trusted", found.alias("bucket")).groupBy("bucket").agg(F.count("*").alias("raw"), F.count("_trusted").alias("good"))
    rows = counts.collect()  # one per bucket at most
    ratios, share = [0.0] * buckets, sum(row["good"] for row in rows) / max(sum(row["raw"] for row in rows), 1)
    for row in rows if share else []:
        ratios[row["bucket"]] = round(math.log((row["good"] + PRIOR) / (row["raw"] * share + PRIOR)), 4)
    return ratios


def judgement(text: Column, ratios: list[float], threshold: float = THRESHOLD) -> Column:
    """Struct column with the statistics of a text, base_failed, score and kept."""
    table = F.from_json(F.lit(json.dumps(ratios)), "array<double>")
    text = F.coalesce(text, F.lit(""))
    lines = F.filter(F.split(text, "\n", -1), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))

    def score(h: Column) -> Column:
        found = ngram_buckets(h, len(ratios))
        total = F.aggregate(found, F.lit(0.0), lambda s, b: s + F.get(table, b))
        return F.when(F.size(h) > 0, total / (2 * F.size(h) - 1)).otherwise(0.0)

    from_words = let(
        words(text),
        lambda w: let(
            hashes(w),
            lambda h: F.struct(
                F.size(w).cast("long").alias("n_words"),
                F.length(F.array_join(w, "")).cast("long").alias("word_chars"),
                repeated_window_words(h).alias("n_repeat_words"),
                score(h).alias("score"),
            ),
        ),
    )
    s = F.struct(
        from_words.alias("w"),
        F.regexp_count(text, F.lit(r"[#*$%&|<>]")).cast("long").alias("n_symbols"),
        let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
    )

    def verdict(s: Column) -> Column:
        w = s["w"]
        failed = (w["n_words"] < MIN_WORDS) | (100 * w["n_repeat_words"] > MAX_REPEAT_PERCENT * w["n_words"])
        return F.struct(
            w["n_words"].alias("n_words"), w["word_chars"].alias("word_chars"), s["n_symbols"].alias("n_symbols"),
            s["n_dup_lines"].alias("n_dup_lines"), w["n_repeat_words"].alias("n_repeat_words"),
            failed.alias("base_failed"), (~failed & (w["score"] >= threshold)).alias("kept"), w["score"].alias("score"),
        )

    return let(s, verdict)
