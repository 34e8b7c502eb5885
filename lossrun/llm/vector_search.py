"""Exact top-k search by inner product over a bit-sliced index.

Vectors become integers. The index keeps, per block of rows, one bitmap for
each attribute and binary digit: the rows whose attribute has that digit. A
query multiplies and adds attributes with bitmap arithmetic only, which leaves
the scores of all rows of a block as slices, most significant first; the best
rows are picked by going down those slices, and rows tied at the boundary are
resolved by id.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import Any

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lossrun.llm.storage import saved

SCALE = 1024
BLOCK_ROWS = 8192
SHARD_ROWS = 250_000  # rows whose index one task holds, 100 bytes or so each

Slices = list[np.ndarray]  # bitmaps by binary digit, lowest first


def integers(embedding: str) -> F.Column:
    """floor(SCALE * x) of every component."""
    return F.transform(embedding, lambda x: F.floor(F.lit(float(SCALE)) * x.cast("double")))


def usable(embedding: str) -> F.Column:
    """Whether a vector is present and all its components are finite numbers."""
    finite = lambda x: x.isNotNull() & (F.abs(x.cast("double")) < F.lit(float("inf")))
    return F.coalesce(F.forall(embedding, finite), F.lit(False))


def as_matrix(vectors: pd.Series, width: int = 0) -> np.ndarray:
    """Vectors as rows; shorter ones are filled up with zeros."""
    width = max([width, *map(len, vectors)])
    matrix = np.zeros((len(vectors), width), np.int64)
    for row, vector in zip(matrix, vectors):
        row[: len(vector)] = vector
    return matrix


def slice_attributes(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Bitmaps [attribute, digit, word] of a block, and the smallest value of
    each attribute, which is subtracted so that all digits count positively."""
    low = matrix.min(axis=0)
    raised = (matrix - low).astype(np.uint64)
    digits = max(int(raised.max()).bit_length(), 1) if raised.size else 1
    words = -(-len(matrix) // 64)
    bits = np.zeros((matrix.shape[1], digits, words * 64), np.uint8)
    for digit in range(digits):
        bits[:, digit, : len(matrix)] = ((raised >> np.uint64(digit)) & np.uint64(1)).T
    return np.packbits(bits, axis=2, bitorder="little").view(np.uint64), low


def signed_digits(value: int) -> list[tuple[int, int]]:
    """``value`` as a sum of few signed powers of two: (exponent, sign)."""
    found, exponent = [], 0
    while value:
        if value & 1:
            sign = 2 - (value & 3)
            found.append((exponent, sign))
            value -= sign
        value >>= 1
        exponent += 1
    return found


def add_columns(columns: list[list[np.ndarray]]) -> Slices:
    """Add bitmaps given by weight: three of one weight become a sum of that
    weight and a carry of the next, until one bitmap per weight is left."""
    total, weight = [], 0
    while weight < len(columns):
        stacks = columns[weight]
        stack = np.concatenate(stacks) if stacks else None
        carries: list[np.ndarray] = []
        while stack is not None and len(stack) > 1:
            third = len(stack) // 3
            if third:
                a, b, c, rest = stack[:third], stack[third : 2 * third], stack[2 * third : 3 * third], stack[3 * third :]
                half = a ^ b
                carries.append((a & b) | (half & c))
                stack = np.concatenate([half ^ c, rest]) if len(rest) else half ^ c
            else:
                carries.append(stack[:1] & stack[1:2])
                stack = stack[:1] ^ stack[1:2]
        if carries:
            if weight + 1 == len(columns):
                columns.append([])
            columns[weight + 1].extend(carries)
        total.append(stack[0] if stack is not None else None)
        weight += 1
    return total


def score_slices(bitmaps: np.ndarray, low: np.ndarray, query: np.ndarray) -> tuple[Slices, int]:
    """The inner products of a query with all rows of a block: their slices, and
    what must be added to every score."""
    digits = bitmaps.shape[1]
    parts: dict[tuple[int, int], list[int]] = {}
    for attribute, value in enumerate(query.tolist()):
        for exponent, sign in signed_digits(value):
            parts.setdefault((exponent, sign), []).append(attribute)
    shift = int(sum(int(q) * int(m) for q, m in zip(query, low)))
    columns: list[list[np.ndarray]] = [[] for _ in range(max([e for e, _ in parts], default=0) + digits)]
    for (exponent, sign), attributes in parts.items():
        chosen = bitmaps[attributes]
        if sign < 0:  # -x is the complement of x less all ones
            chosen = ~chosen
            shift -= len(attributes) * ((1 << digits) - 1) << exponent
        for digit in range(digits):
            columns[exponent + digit].append(chosen[:, digit])
    empty = np.zeros(bitmaps.shape[2], np.uint64)
    return [empty if s is None else s for s in add_columns(columns)], shift


def best_rows(slices: Slices, valid: np.ndarray, k: int) -> np.ndarray:
    """Positions of the k highest rows and of all rows tied with the last."""
    sure, tied = np.zeros_like(valid), valid
    wanted = k
    for bits in reversed(slices):
        high = tied & bits
        count = int(np.bitwise_count(high).sum())
        if count >= wanted:
            tied = high
        else:
            sure, tied, wanted = sure | high, tied & ~bits, wanted - count
    return np.flatnonzero(np.unpackbits((sure | tied).view(np.uint8), bitorder="little"))


def scores_at(slices: Slices, rows: np.ndarray) -> list[int]:
    word, bit = rows // 64, (rows % 64).astype(np.uint64)
    values = [0] * len(rows)
    for digit, bits in enumerate(slices):
        for i, on in enumerate((bits[word] >> bit & np.uint64(1)).tolist()):
            values[i] += on << digit
    return values


class Block:
    """The index of a block of rows."""

    def __init__(self, ids: np.ndarray, matrix: np.ndarray):
        self.ids, self.width = ids, matrix.shape[1]
        self.bitmaps, self.low = slice_attributes(matrix)
        self.everyone = np.packbits(np.arange(self.bitmaps.shape[2] * 64) < len(ids), bitorder="little").view(np.uint64)
        self.places: dict[int, list[int]] = {}
        for position, vec_id in enumerate(ids.tolist()):
            self.places.setdefault(vec_id, []).append(position)

    def best(self, query_id: int, vector: np.ndarray, k: int) -> list[tuple[int, int]]:
        """(vec_id, score) of the k rows with the highest scores, but for the query's own."""
        query = np.zeros(self.width, np.int64)
        shared = min(len(vector), self.width)
        query[:shared] = vector[:shared]
        valid = self.everyone.copy()
        for own in self.places.get(query_id, []):
            valid[own // 64] &= ~(np.uint64(1) << np.uint64(own % 64))
        slices, shift = score_slices(self.bitmaps, self.low, query)
        rows = best_rows(slices, valid, k)
        found = sorted(zip((-s - shift for s in scores_at(slices, rows)), self.ids[rows].tolist()))[:k]
        return [(vec_id, -score) for score, vec_id in found]


def rows_before_queries(rows: DataFrame, queries: DataFrame) -> DataFrame:
    """Both tables in shards of up to SHARD_ROWS rows, one to a partition: first
    its part of the rows, then all queries, which ``asks`` marks. So a task indexes
    its rows once and takes the queries as they come; only the few queries are
    copied. Columns that the rows lack are null there."""
    n_rows, cores = rows.count(), rows.sparkSession.sparkContext.defaultParallelism
    shards = max(-(-n_rows // SHARD_ROWS), min(-(-n_rows // BLOCK_ROWS), 4 * cores), 1)
    dealt = rows.select("*", (F.monotonically_increasing_id() % shards).cast("int").alias("shard"), F.lit(False).alias("asks"))
    sent = queries.select("*", F.explode(F.sequence(F.lit(0), F.lit(shards - 1))).alias("shard"), F.lit(True).alias("asks"))
    return sent.unionByName(dealt, allowMissingColumns=True).repartitionById(shards, "shard").sortWithinPartitions("asks")


def blocks_and_queries(batches: Iterator[pd.DataFrame], index: Callable[[pd.DataFrame], Any], size: int) -> Iterator[tuple[list, pd.DataFrame]]:
    """From a partition of ``rows_before_queries``: the indexes of its blocks of
    about ``size`` rows, with each batch of queries."""
    held, blocks = [], []
    for batch in batches:
        for asks, part in batch.groupby("asks"):
            if not asks:
                held.append(part)
            if held and (asks or sum(map(len, held)) >= size):
                blocks.append(index(pd.concat(held)))
                held = []
            if asks:
                yield blocks, part


def search_top_k(rows: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """The k highest inner products of each query: query_id, rank (from 1),
    vec_id, score; ties go to the smaller vec_id.

    ``rows`` and ``queries`` hold vec_id and embedding. A row is no answer to
    the query of its own id. Vectors that are null, or hold null or infinite
    components or no number, take no part; of vectors of unequal length, the
    missing components count as zero; rows without id take no part. Repeated
    rows are answers of their own, but equal queries are asked once; queries
    that share an id but not the vector get k answers each. Every shard of rows is
    indexed once and returns k rows a query.
    """
    numbers = lambda df: df.where(usable("embedding") & F.col("vec_id").isNotNull()).select(
        F.col("vec_id").cast("long").alias("vec_id"), integers("embedding").alias("vector")
    )
    rows = saved(numbers(rows).withColumn("mark", F.lit(0).cast("long")))  # not null, as pandas would turn all marks into floats
    queries = numbers(queries).distinct().withColumn("mark", F.xxhash64("vector"))

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        index = lambda part: Block(part["vec_id"].to_numpy(np.int64), as_matrix(part["vector"]))
        for blocks, asked in blocks_and_queries(batches, index, BLOCK_ROWS):
            found = [
                (query_id, mark, *answer)
                for query_id, mark, vector in zip(asked["vec_id"].tolist(), asked["mark"].tolist(), asked["vector"])
                for block in blocks
                for answer in block.best(query_id, vector, k)
            ]
            yield pd.DataFrame(found, columns=["query_id", "mark", "vec_id", "score"])

    found = rows_before_queries(rows, queries).mapInPandas(search, "query_id long, mark long, vec_id long, score long")
    best = Window.partitionBy("query_id", "mark").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
