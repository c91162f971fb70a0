"""Toxicity by multiple-instance learning.

Only whole documents carry labels, but it is single sentences that offend. A sentence has a probability from the sum
of its words' weights; a document is toxic if any sentence is, so its probability is the noisy-or of its sentences.
Training fits the weights to document labels through that formula and so learns which sentences are to blame;
``score`` also tells where the worst one stands.

A word is described by itself and by its beginnings, hashed into ``BUCKETS`` weights. Training uses at most
``max_documents`` labelled documents, chosen by a hash of their ids; scoring reads every text whole and needs no
shuffle.

Null and empty texts have no sentence and score 0. Repeated rows score alike. Without labelled documents every score
is 0.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BUCKETS = 1 << 18
MAX_DOCUMENTS = 5_000
PREFIXES = (3, 4, 5, 6, 7)
_WORD = re.compile(r"[^\W\d_]+")
_SENTENCE = re.compile(r"[^.!?\n|]+")
_CACHE_WORDS = 400_000


def word_buckets(word: str) -> list[int]:
    """Weights that a lower-case word adds up: its own and those of its beginnings."""
    return [crc32(word.encode()) % BUCKETS] + [crc32(f"{word[:n]}-".encode()) % BUCKETS for n in PREFIXES if len(word) >= n]


@dataclass
class Model:
    weights: np.ndarray
    bias: float


def noisy_or(logits: np.ndarray) -> float:
    """Probability that at least one sentence offends."""
    return float(-np.expm1(-np.logaddexp(0.0, logits).sum())) if len(logits) else 0.0


def fit(texts: list[str | None], toxic: list[int], epochs: int = 40, rate: float = 0.3, toxic_weight: float = 2.0, seed: int = 7) -> Model:
    """Fit sentence weights to document labels by stochastic gradient steps (Adagrad) on the noisy-or likelihood.

    ``toxic_weight`` makes up for toxic documents being rare.
    """
    bags = []
    cache: dict[str, np.ndarray] = {}
    for text, label in zip(texts, toxic):
        sentences = []
        for sentence in set(_SENTENCE.findall(lower(text))):
            words = set(_WORD.findall(sentence))
            for w in words:
                if w not in cache:
                    cache[w] = np.array(word_buckets(w), np.int32)
            if words:
                sentences.append(np.concatenate([cache[w] for w in sorted(words)]))
        if sentences:
            sentences.sort(key=lambda s: (len(s), s.tolist()))
            bags.append((np.concatenate(sentences), np.cumsum([0, *map(len, sentences[:-1])]), [len(s) for s in sentences], label))
    weights, seen, bias, bias_seen = np.zeros(BUCKETS), np.full(BUCKETS, 1e-2), -6.0, 1.0
    order = np.random.default_rng(seed)
    for _ in range(epochs if any(b[3] for b in bags) else 0):
        for i in order.permutation(len(bags)):
            found, starts, lengths, label = bags[i]
            z = np.add.reduceat(weights[found], starts) + bias
            single = 1 / (1 + np.exp(-z))
            total = np.logaddexp(0.0, z).sum()
            slope = -toxic_weight * single / np.expm1(max(total, 1e-9)) if label else single
            if np.abs(slope).max() < 1e-3:
                continue
            each = np.repeat(slope, lengths)
            np.add.at(seen, found, each * each)
            np.subtract.at(weights, found, rate * each / np.sqrt(seen[found]))
            bias_seen += slope.sum() ** 2
            bias -= rate * slope.sum() / np.sqrt(bias_seen)
    return Model(weights.astype(np.float32), bias if any(b[3] for b in bags) else -np.inf)


def train(documents: DataFrame, labels: DataFrame, max_documents: int = MAX_DOCUMENTS) -> Model:
    """Fit on ``documents`` whose doc_id has a ``toxic`` label; both labels keep their natural share."""
    chosen = labels.where("toxic is not null and doc_id is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    chosen = chosen.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_documents)
    rows = documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("doc_id", "text", "toxic")
    sample = rows.toPandas().sort_values(["doc_id", "text"])
    return fit(sample["text"].tolist(), sample["toxic"].tolist())


def lower(text: str | None) -> str:
    """Lower case with every character at its old place; only the dotted capital I would become two."""
    return (text or "").replace("\u0130", "i").lower()


def scorer(model: Model):
    """A function from a text to (score, start, end): its probability and where its worst sentence stands."""
    cache: dict[str, float] = {}

    def weight(word: str) -> float:
        if len(cache) > _CACHE_WORDS:
            cache.clear()
        total = cache[word] = float(sum(model.weights[b] for b in word_buckets(word)))
        return total

    def score(text: str | None) -> tuple[float, int | None, int | None]:
        logits, spans, seen = [], [], set()
        for m in _SENTENCE.finditer(lower(text)):
            sentence = m.group()
            if sentence in seen:
                continue
            seen.add(sentence)
            words = set(_WORD.findall(sentence))
            if words:
                logits.append(model.bias + sum(cache[w] if w in cache else weight(w) for w in words))
                spans.append(m.span())
        if not logits:
            return 0.0, None, None
        worst = max(range(len(logits)), key=logits.__getitem__)
        return noisy_or(np.array(logits)), *spans[worst]

    return score


def toxicity(text: Column, model: Model) -> Column:
    """Struct column: score (0 to 1), and start and end of the most offensive sentence, counted in characters."""

    @F.pandas_udf("score double, start int, end int")
    def scored(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        score = scorer(model)
        for texts in batches:
            found = pd.DataFrame([score(t) for t in texts], columns=["score", "start", "end"])
            yield found.astype({"score": "float64", "start": "Int32", "end": "Int32"})

    return scored(text)
