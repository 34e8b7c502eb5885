"""Text quality by a factorisation machine.

Inputs of a score are the hashed words of a text, statistics of its structure,
and its length. Every input has a weight and a short vector; each pair of
inputs adds the product of its vectors, which the sum-of-squares identity
computes in time linear in the number of inputs.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from operator import eq

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lossrun.llm.storage import in_small_batches

TRAINING_ROWS = 4000  # labelled documents a model is fitted on, chosen by hash
WORD_BUCKETS = 1 << 16
FACTORS = 8
EPOCHS = 6
FOLDS = 5  # one of them is held out
ACCEPTED = 0.3
KNOWN_WORDS = 300_000

CAPITALS = bytes(range(ord("A"), ord("Z") + 1))
DIGITS = b"0123456789"
MARKS = b"*#$%&|!{}<>[]^~=_\\/@+"
STOPS = b".,;:?\n"
STATISTICS = 11


def statistics(text: str, data: bytes, words: list[str], distinct: int) -> list[float]:
    """Structure of a text, each figure about 0 to 1."""
    size, n = max(len(data), 1), max(len(words), 1)
    share = lambda chars: (len(data) - len(data.translate(None, chars))) / size
    repeated = sum(map(eq, words, words[1:])) / n
    return [
        1.0,
        min(np.log1p(len(text)) / 12, 2.0),
        distinct / n,
        repeated,
        min(4 * share(CAPITALS), 2.0),
        min(8 * share(DIGITS), 2.0),
        min(8 * share(MARKS), 2.0),
        min(8 * share(STOPS), 2.0),
        float(share(MARKS) > 0.02),
        float(repeated > 0.1),
        min(len(text) / n / 12, 2.0),
    ]


class Inputs:
    """Turns texts into input numbers and values: first the statistics, then the
    distinct hashed words, scaled to unit length."""

    def __init__(self):
        self.known: dict[str, int] = {}

    def bucket(self, word: str) -> int:
        found = self.known.get(word)
        if found is None:
            if len(self.known) >= KNOWN_WORDS:
                self.known.clear()
            found = self.known[word] = STATISTICS + zlib.crc32(word.encode()) % WORD_BUCKETS
        return found

    def of(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        words = text.split()
        distinct = set(words)
        numbers = np.array([*range(STATISTICS), *map(self.bucket, distinct)], np.int32)
        values = np.full(len(numbers), 1 / np.sqrt(max(len(distinct), 1)), np.float32)
        values[:STATISTICS] = statistics(text, text.encode(), words, len(distinct))
        return numbers, values


@dataclass
class FactorisationMachine:
    weights: np.ndarray
    factors: np.ndarray

    @classmethod
    def blank(cls, seed: int = 5) -> FactorisationMachine:
        size = STATISTICS + WORD_BUCKETS
        factors = np.random.default_rng(seed).normal(0, 0.05, (size, FACTORS)).astype(np.float32)
        return cls(np.zeros(size, np.float32), factors)

    def margin(self, numbers: np.ndarray, values: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
        scaled = self.factors[numbers] * values[:, None]
        total = scaled.sum(axis=0)
        pairs = (total @ total - np.einsum("ij,ij->", scaled, scaled)) / 2
        return float(self.weights[numbers] @ values + pairs), scaled, total

    def score(self, numbers: np.ndarray, values: np.ndarray) -> float:
        """Probability of good quality."""
        return float(1 / (1 + np.exp(-np.clip(self.margin(numbers, values)[0], -30, 30))))

    def fit(self, rows: list[tuple[np.ndarray, np.ndarray]], labels: list[int], seed: int = 5) -> None:
        """Stochastic gradient steps with a rate for each parameter that shrinks
        with its past gradients; both labels weigh the same in total."""
        past_w, past_v = np.full_like(self.weights, 1e-3), np.full_like(self.factors, 1e-3)
        share = max(np.mean(labels), 1e-6) if labels else 1
        weight = {1: 0.5 / share, 0: 0.5 / max(1 - share, 1e-6)}
        random = np.random.default_rng(seed)
        for _ in range(EPOCHS):
            for k in random.permutation(len(rows)):
                numbers, values = rows[k]
                margin, scaled, total = self.margin(numbers, values)
                slope = weight[labels[k]] * (1 / (1 + np.exp(-np.clip(margin, -30, 30))) - labels[k])
                w = slope * values + 1e-5 * self.weights[numbers]
                v = slope * values[:, None] * (total - scaled) + 1e-5 * self.factors[numbers]
                # Words that share a bucket give it equal steps; one of them counts.
                past_w[numbers] += w * w
                past_v[numbers] += v * v
                self.weights[numbers] -= 0.1 * w / np.sqrt(past_w[numbers])
                self.factors[numbers] -= 0.05 * v / np.sqrt(past_v[numbers])


def fold(doc_id: str = "doc_id") -> F.Column:
    """Fold of a document, from the checksum of its id as text."""
    return F.pmod(F.crc32(F.col(doc_id).cast("string")), F.lit(FOLDS))


def train_quality(docs: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> FactorisationMachine:
    """Fit a model on at most ``rows`` labelled documents outside fold 0, those
    with the smallest hash. Without labelled documents, every text scores about
    one half."""
    labelled = labels.where((fold() != 0) & F.col("quality").isin(0, 1)).select("doc_id", "quality").dropDuplicates(["doc_id"])
    chosen = labelled.orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows)
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).join(F.broadcast(chosen), "doc_id")

    def describe(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        inputs = Inputs()
        for batch in batches:
            found = [inputs.of(text) for text in batch["text"]]
            yield pd.DataFrame(
                {"doc_id": batch["doc_id"], "quality": batch["quality"], "numbers": [n for n, _ in found], "values": [v for _, v in found]}
            )

    rows_of = in_small_batches(texts).mapInPandas(describe, "doc_id long, quality int, numbers array<int>, values array<float>").toPandas()
    rows_of = rows_of.sort_values("doc_id", kind="stable")
    model = FactorisationMachine.blank()
    pairs = [(np.asarray(n, np.int32), np.asarray(v, np.float32)) for n, v in zip(rows_of["numbers"], rows_of["values"])]
    model.fit(pairs, rows_of["quality"].tolist())
    return model


def score_quality(docs: DataFrame, model: FactorisationMachine) -> DataFrame:
    """``docs`` with column ``score``: how likely a text is of good quality, 0 to
    1. Null texts count as empty; an existing column of that name is replaced."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        inputs = Inputs()
        for batch in batches:
            yield pd.Series([shared.value.score(*inputs.of(text)) for text in batch], dtype="float64")

    return in_small_batches(docs).withColumn("score", score(F.coalesce("text", F.lit(""))))


def quality_report(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Score and verdict of every document; fold 0 was held out of training."""
    scored = score_quality(docs.select("doc_id", "text"), train_quality(docs, labels))
    return scored.select("doc_id", (fold() == 0).alias("held_out"), "score", (F.col("score") >= ACCEPTED).cast("int").alias("predicted"))
