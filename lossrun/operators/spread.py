"""Sharing work among tasks where Spark cannot tell from the size of the input
how much there is: joins whose result is far larger than their inputs (a number
that many requests name and that many facts carry gives one row for each pair of
them), and groups that are nearly as many as their rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Pairs of one key that are made in one piece.
MOST_PAIRS = 5_000_000

# A shuffle into more parts holds its rows in memory to sort them.
MOST_PARTS = 200

# Rows that one task groups, if most of them are groups of their own.
ROWS_PER_TASK = 500_000


def parts_for(rows: int, rows_each: int) -> int:
    """In how many parts to deal ``rows`` so that each holds about ``rows_each``."""
    return min(MOST_PARTS, max(1, -(-rows // rows_each)))


def join_spread(few: DataFrame, many: DataFrame, keys: list[str], most_pairs: int | None = None) -> DataFrame:
    """``few`` and ``many`` joined on ``keys``.

    A plain join makes all pairs of a key in one task. Here the rows of ``many``
    with a busy key are dealt into pieces of at most ``most_pairs`` pairs each, and
    the rows of ``few`` go to every piece of their key, so that all tasks share the
    work. A key that no more than ``most_pairs`` rows share stays whole.
    """
    counts = lambda df, name: df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))
    pairs = F.col("n_few").cast("double") * F.col("n_many")
    limit = F.lit(float(most_pairs or MOST_PAIRS))
    pieces = F.least(F.ceil(pairs / limit), F.col("n_many")).cast("int")
    # One row per busy key: no more than the result has times ``most_pairs`` rows.
    busy = F.broadcast(counts(few, "n_few").join(counts(many, "n_many"), keys).where(pairs > limit).select(*keys, pieces.alias("pieces")))
    to_all = few.join(busy, keys, "left").withColumn("piece", F.explode(F.sequence(F.lit(0), F.coalesce("pieces", F.lit(1)) - 1)))
    dealt = many.join(busy, keys, "left").withColumn("piece", F.coalesce(F.monotonically_increasing_id() % F.col("pieces"), F.lit(0)).cast("int"))
    return to_all.drop("pieces").join(dealt.drop("pieces").hint("merge"), [*keys, "piece"]).drop("piece")
