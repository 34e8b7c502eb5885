"""Distributed order: running totals over a range sort, and range buckets."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lossrun.llm.storage import saved


def running_totals(rows: DataFrame, group: list[str], order: list[str], sums: dict[str, str]) -> DataFrame:
    """``rows`` with, for each ``sums`` item new -> column, the total of that
    column over all earlier rows of the same group (the row itself excluded),
    and ``total_<column>``, its total over the whole group.

    Rows are range-sorted by group and order, so one large group spreads over
    many partitions; only one total per partition and group is summed across
    partitions. Nulls sort last; ties in ``order`` take any fixed order.
    """
    sort = [F.col(c).asc_nulls_last() for c in [*group, *order]]
    ranged = saved(rows.repartitionByRange(*sort).withColumn("_segment", F.spark_partition_id()))
    totals = ranged.groupBy(*group, "_segment").agg(*[F.sum(c).alias(f"_{new}") for new, c in sums.items()])
    earlier = Window.partitionBy(*group).orderBy("_segment").rowsBetween(Window.unboundedPreceding, -1)
    before = totals.select(
        *[F.col(c).alias(f"_at_{c}") for c in [*group, "_segment"]],
        *[F.coalesce(F.sum(f"_{new}").over(earlier), F.lit(0)).alias(f"_{new}") for new in sums],
        *[F.sum(f"_{new}").over(Window.partitionBy(*group)).alias(f"total_{c}") for new, c in sums.items()],
    )
    same = reduce(Column.__and__, [F.col(c).eqNullSafe(F.col(f"_at_{c}")) for c in [*group, "_segment"]])
    within = Window.partitionBy(*group, "_segment").orderBy(*sort).rowsBetween(Window.unboundedPreceding, -1)
    return ranged.join(before, same).select(
        *rows.columns,
        *[f"total_{c}" for c in sums.values()],
        *[(F.col(f"_{new}") + F.coalesce(F.sum(c).over(within), F.lit(0))).alias(new) for new, c in sums.items()],
    )


def bucket_starts(df: DataFrame, key: str, buckets: int) -> list[int]:
    """Smallest keys of at most ``buckets`` ranges of ``key`` with about equally
    many rows each, ascending; every start is a key of the table."""
    cuts = df.approxQuantile(key, [i / buckets for i in range(1, buckets)], 0.25 / buckets) if buckets > 1 else []
    bucket = range_bucket(F.col(key), sorted({int(x) for x in cuts}))
    starts = df.where(F.col(key).isNotNull()).groupBy(bucket.alias("bucket")).agg(F.min(key).alias("start")).collect()
    return sorted(row["start"] for row in starts)


def range_bucket(key: Column, starts: list[int], offset: int = 0) -> Column:
    """How many of the ascending ``starts`` are at most ``key``, plus ``offset``,
    found by halving; a null key counts as larger than all."""
    if not starts:
        return F.lit(offset)
    middle = len(starts) // 2
    low, high = range_bucket(key, starts[:middle], offset), range_bucket(key, starts[middle + 1 :], offset + middle + 1)
    return F.when(key < starts[middle], low).otherwise(high)
