"""Mining hard negatives: rows of another label that an anchor likes almost as
much as its positives.

All anchors are scored against all rows, exactly, by tables of subset sums: for
every eight dimensions of an anchor, the sums of all 256 subsets of its values.
The rows are kept as bit planes, one byte per eight dimensions and binary digit,
so each byte looks up its part of the score, and digits are put together by
shifting and adding.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lossrun.llm.storage import saved
from lossrun.llm.vector_search import as_matrix, blocks_and_queries, rows_before_queries, usable

SCALE = 256
BLOCK_ROWS = 4096  # rows scored at a time
BLOCK_ANCHORS = 64

Pick = Callable[[np.ndarray, np.ndarray, np.ndarray, pd.Series], Iterator[tuple]]


def bit_planes(matrix: np.ndarray) -> np.ndarray:
    """Bytes [digit, group of eight columns, row] of a table of integers in two's
    complement; the last digit is the sign."""
    digits = int(max(matrix.max(initial=0), -1 - matrix.min(initial=0))).bit_length() + 1
    groups = -(-matrix.shape[1] // 8)
    filled = np.zeros((len(matrix), groups * 8), np.int64)
    filled[:, : matrix.shape[1]] = matrix
    planes = [np.packbits((filled >> digit & 1).astype(np.uint8), axis=1, bitorder="little").T for digit in range(digits)]
    return np.ascontiguousarray(planes)


def subset_sums(anchors: np.ndarray, groups: int) -> np.ndarray:
    """Sums [group, subset, anchor] of every subset of eight columns; the bits of
    the subset's number say which columns are in it."""
    filled = np.zeros((len(anchors), groups * 8), np.int64)
    shared = min(anchors.shape[1], groups * 8)
    filled[:, :shared] = anchors[:, :shared]
    values = filled.reshape(len(anchors), groups, 8).transpose(1, 2, 0)
    sums = np.zeros((groups, 256, len(anchors)), np.int64)
    for column in range(8):
        size = 1 << column
        sums[:, size : 2 * size] = sums[:, :size] + values[:, column : column + 1]
    return sums


def all_scores(planes: np.ndarray, sums: np.ndarray) -> np.ndarray:
    """Inner products [anchor, row], from the sign down to the lowest digit."""
    digits, groups, rows = planes.shape
    largest = int(np.abs(sums).max(axis=(1, 2), initial=0).sum()) << digits
    sums = sums.astype(np.int32) if largest < 2**31 else sums
    total = np.zeros((rows, sums.shape[2]), sums.dtype)
    part = np.empty_like(total)
    for digit in reversed(range(digits)):
        total <<= 1
        for group in range(groups):
            np.take(sums[group], planes[digit, group], axis=0, out=part, mode="clip")
            if digit == digits - 1:
                total -= part
            else:
                total += part
    return np.ascontiguousarray(total.T)


def highest(scores: np.ndarray, ids: np.ndarray, k: int) -> list[tuple[int, int]]:
    """The k highest (score, id), ties by smaller id, in order."""
    if len(scores) > k:
        enough = scores >= np.partition(scores, len(scores) - k)[len(scores) - k]
        scores, ids = scores[enough], ids[enough]
    order = np.lexsort((ids, -scores))[:k]
    return list(zip(scores[order].tolist(), ids[order].tolist()))


def score_everywhere(rows: DataFrame, anchors: DataFrame, pick: Pick, schema: str) -> DataFrame:
    """What ``pick`` makes of every anchor's scores with every block of rows.

    A task keeps the bit planes of its shard of rows and takes the anchors as they
    come. ``pick`` gets scores, ids and labels of a block and one anchor; it returns rows of ``schema`` but for the anchor's
    vec_id and mark, which come first.
    """
    def index(part: pd.DataFrame) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        return part["vec_id"].to_numpy(np.int64), part["label"].to_numpy(np.int64), bit_planes(as_matrix(part["vector"]))

    def meet(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for blocks, asked in blocks_and_queries(batches, index, BLOCK_ROWS):
            for at in range(0, len(asked), BLOCK_ANCHORS):
                yield pd.DataFrame(answers(blocks, asked.iloc[at : at + BLOCK_ANCHORS]), columns=names)

    def answers(blocks: list, asked: pd.DataFrame) -> Iterator[tuple]:
        matrix = as_matrix(asked["vector"])
        for ids, labels, planes in blocks:
            scores = all_scores(planes, subset_sums(matrix, planes.shape[1]))
            for of_anchor, anchor in zip(scores, asked.itertuples(index=False)):
                yield from ((anchor.vec_id, anchor.mark, *found) for found in pick(of_anchor, ids, labels, anchor))

    names = [field.split()[0] for field in schema.split(", ")]
    return rows_before_queries(rows, anchors).mapInPandas(meet, schema)


def mine_hard_negatives(rows: DataFrame, anchors: DataFrame, positives: int = 5, negatives: int = 5, percent: int = 80) -> DataFrame:
    """For each anchor and each of its positives, the best rows of another label
    that score at least ``percent`` of the positive and no more than it: anchor_id,
    positive_id, rank (from 1), negative_id, positive_score, negative_score.

    ``rows`` and ``anchors`` hold vec_id, embedding and label. Scores are inner
    products of floor(SCALE * x), as 64-bit integers; higher ones come first, ties
    go to the smaller vec_id. An anchor's positives are the ``positives`` best
    rows of its label with another vec_id. Rows without id or label, or whose
    vector is null or holds null or infinite components or no number, take no
    part; of vectors of unequal length, the missing components count as zero.
    Repeated rows count each; equal anchors are asked once.
    """
    whole = F.transform("embedding", lambda x: F.floor(F.lit(float(SCALE)) * x.cast("double")))
    numbers = lambda df: df.where(usable("embedding") & F.col("vec_id").isNotNull() & F.col("label").isNotNull()).select(
        F.col("vec_id").cast("long").alias("vec_id"), F.col("label").cast("long").alias("label"), whole.alias("vector")
    )
    rows = saved(numbers(rows).withColumn("mark", F.lit(0).cast("long")))  # not null, as pandas would turn all marks into floats
    anchors = numbers(anchors).distinct().withColumn("mark", F.xxhash64("label", "vector"))

    def of_same_label(scores, ids, labels, anchor):
        same = (labels == anchor.label) & (ids != anchor.vec_id)
        return highest(scores[same], ids[same], positives)

    def below_positives(scores, ids, labels, anchor):
        other = labels != anchor.label
        scores, ids = scores[other], ids[other]
        for top in anchor.tops:
            near = (scores <= top) & (scores >= -(-percent * int(top) // 100))
            yield from ((top, *found) for found in highest(scores[near], ids[near], negatives))

    def first(found: DataFrame, k: int, *of: str) -> DataFrame:
        best = Window.partitionBy("anchor_id", "mark", *of).orderBy(F.desc("score"), "vec_id")
        return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)

    liked = score_everywhere(rows, anchors, of_same_label, "anchor_id long, mark long, score long, vec_id long")
    liked = saved(first(liked, positives).select("anchor_id", "mark", F.col("vec_id").alias("positive_id"), F.col("score").alias("top"), F.col("rank").alias("place")))
    tops = liked.groupBy(F.col("anchor_id").alias("vec_id"), "mark").agg(F.collect_set("top").alias("tops"))
    found = score_everywhere(rows, anchors.join(tops, ["vec_id", "mark"]), below_positives, "anchor_id long, mark long, top long, score long, vec_id long")
    return first(found, negatives, "top").join(liked, ["anchor_id", "mark", "top"]).select(
        "anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), F.col("top").alias("positive_score"), F.col("score").alias("negative_score")
    )
