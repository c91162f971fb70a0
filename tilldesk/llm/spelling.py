"""Groups spelling variants: rare words that differ from a much commoner one by a single character.

Words are compared in a reduced alphabet. Each letter is hashed to one of a few symbols, so a word's neighbourhood (all
strings one edit away) is small whatever the real alphabet. The neighbourhoods of the reduced words are joined with the
reduced vocabulary; two words one edit apart always meet there, and the real words are compared to drop the others. Each
pair is generated from one side: a deletion stands for the other word's insertion, and of two symbols that replace each
other only the smaller is replaced. All of it runs as joins of distinct words; texts are read once, to count words.

Null texts have no words. A word that no other is near forms its own group. Case, repeated rows and long texts need no
care: A to Z are lower-cased, all occurrences count, and texts are read whole. An empty table gives no words.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tilldesk.llm.common import stored

#: Letters are the Latin ones without their extended sets.
LETTERS = "".join(map(chr, [*range(ord("A"), ord("Z") + 1), *range(ord("a"), ord("z") + 1), *range(0xC0, 0x100)]))
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
SYMBOLS = 6


def letter_runs(text: Column, least: int = 1) -> Column:
    """All runs of ``least`` letters or more, with A to Z in lower case."""
    return F.regexp_extract_all(F.translate(text, UPPER, LOWER), F.lit(f"[A-Za-z\\u00C0-\\u00FF]{{{least},}}"), 0)


def vocabulary(texts: DataFrame, text_column: str = "text", least_letters: int = 7, least_count: int = 2) -> DataFrame:
    """word and n, how often it occurs, for all long enough words that occur often enough."""
    words = texts.select(F.explode(letter_runs(F.col(text_column), least_letters)).alias("word"))
    return words.groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= least_count)


def reduced(word: Column) -> Column:
    """The word with each letter hashed to one of a few symbols."""
    return F.translate(word, LETTERS, "".join(str(ord(c) % SYMBOLS) for c in LETTERS))


def neighbourhood(code: Column) -> Column:
    """The reduced word, its deletions, and its replacements by a larger symbol."""
    places = F.sequence(F.lit(1), F.length(code))
    left, right = lambda i: F.substring(code, 1, i - 1), lambda i: F.substring(code, i + 1, F.length(code))
    deleted = F.transform(places, lambda i: F.concat(left(i), right(i)))
    larger = lambda i: F.filter(F.array(*[F.lit(str(s)) for s in range(SYMBOLS)]), lambda s: s > F.substring(code, i, F.lit(1)))
    replaced = F.flatten(F.transform(places, lambda i: F.transform(larger(i), lambda s: F.concat(left(i), s, right(i)))))
    return F.array_distinct(F.concat(F.array(code), deleted, replaced))


def near_words(words: DataFrame) -> DataFrame:
    """word, n, near and near_n for all pairs of words one edit apart, in both directions."""
    coded = words.select("word", "n", reduced(F.col("word")).alias("code"))
    asked = coded.select("word", "n", F.explode(neighbourhood(F.col("code"))).alias("code"))
    other = coded.select(F.col("word").alias("near"), F.col("n").alias("near_n"), "code")
    # Words of equal codes meet twice, in both orders; one of the two is enough.
    once = (reduced(F.col("word")) != reduced(F.col("near"))) | (F.col("word") < F.col("near"))
    pairs = asked.join(other, "code").where((F.levenshtein("word", "near", 1) == 1) & once)
    sides = lambda *columns: F.struct(*[F.col(c).alias(name) for c, name in zip(columns, ("word", "n", "near", "near_n"))])
    return pairs.select(F.explode(F.array(sides("word", "n", "near", "near_n"), sides("near", "near_n", "word", "n"))).alias("pair")).select("pair.*")


def group_variants(words: DataFrame, times: int = 10) -> DataFrame:
    """word, form, root, n, n_near and form_n for a vocabulary of word and n.

    A word's form is its commonest near word (the smallest of equals), if that is at least ``times`` as common. Its root
    is reached by following forms to the last.
    """
    words = stored(words.select("word", "n"), words.sparkSession)
    best = near_words(words).groupBy("word").agg(
        F.count("*").alias("n_near"), F.min(F.struct(-F.col("near_n"), F.col("near"))).alias("_best"))
    top_n = -F.col("_best.col1")
    formed = words.join(best, "word", "left").withColumn("_taken", F.coalesce(top_n >= times * F.col("n"), F.lit(False))).select(
        "word", F.when(F.col("_taken"), F.col("_best.near")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(F.col("_taken"), top_n).alias("form_n"))
    formed = stored(formed, words.sparkSession)
    # Counts grow tenfold with every step, so paths are short; each pass doubles the steps taken.
    path = formed.where("form is not null").select("word", F.col("form").alias("root"))
    while True:
        further = path.select(F.col("word").alias("root"), F.col("root").alias("_further"))
        path = stored(path.join(further, "root", "left").select("word", F.coalesce("_further", "root").alias("root"), F.col("_further").isNotNull().alias("_moved")), words.sparkSession)
        if path.where("_moved").isEmpty():
            break
        path = path.drop("_moved")
    return formed.join(path.drop("_moved"), "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
