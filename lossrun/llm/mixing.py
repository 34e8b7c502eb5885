"""Mixing sources to target weights, with exact word budgets. Only built-in
functions."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lossrun.llm.ordering import running_totals

WORD = r"[^\x20\x09-\x0D]+"
WEIGHTS = (1, 2, 3)  # given to the sources in turn, by name
MOST_EPOCHS = 3
SEED = 17


def source_targets(sizes: DataFrame, most_epochs: int = MOST_EPOCHS) -> DataFrame:
    """One row per source: source_no, source_size, target.

    Targets share the words of all sources by weight, but stop at
    ``most_epochs`` times the source; the rest is shared again by weight. In
    order of what a source can give per unit of weight, the capped sources come
    first, so one pass finds them. Works on one row per source.
    """
    by_name, by_room = Window.orderBy(F.col("source").asc_nulls_last()), Window.orderBy("room", "source_no")
    weight = F.get(F.array(*[F.lit(w) for w in WEIGHTS]), ((F.col("source_no") - 1) % len(WEIGHTS)).cast("int"))
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    sources = sources.withColumn("source_no", F.row_number().over(by_name)).withColumn("weight", weight)
    most = most_epochs * F.col("source_size")
    sources = sources.withColumn("room", most / F.col("weight"))
    earlier = by_room.rowsBetween(Window.unboundedPreceding, -1)
    onward = by_room.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    everything = Window.partitionBy()
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum(most).over(earlier), F.lit(0))
    sources = sources.withColumn("level", left / F.sum("weight").over(onward))
    # The share per unit of weight of the sources that stay below their limit.
    open_level = F.min(F.when(F.col("level") <= F.col("room"), F.struct("room", "source_no", "level"))).over(everything)["level"]
    target = F.least(most.cast("double"), F.col("weight") * open_level)
    return sources.select("source", "source_no", "source_size", F.coalesce(target, F.lit(0.0)).alias("target"))


def mix_sources(docs: DataFrame, seed: int = SEED, keep: tuple[str, ...] = ()) -> DataFrame:
    """How many words of each document the mixture takes: doc_id, size, source,
    source_size, target, taken, copies, and the columns of ``docs`` named in ``keep``.

    Within a source the documents stand in a random order fixed by hashing;
    whole epochs are taken first and then, in that order, documents until the
    budget (the rounded target) is used up, of the last one only a part.
    ``copies`` rounds that part to a whole document. Rows of equal id and size
    are separate documents. Null texts have no words; rows without source form
    a source of their own.
    """
    sizes = docs.select("doc_id", "source", F.regexp_count(F.coalesce("text", F.lit("")), F.lit(WORD)).cast("long").alias("size"), *keep)
    targets = source_targets(sizes).withColumnRenamed("source", "_source")
    known = sizes.join(targets, F.col("source").eqNullSafe(F.col("_source"))).drop("_source")
    keyed = known.withColumn("key", F.xxhash64(F.lit(seed), "doc_id"))
    placed = running_totals(keyed, ["source_no"], ["key", "doc_id", "size"], {"before": "size"})
    budget = F.round("target").cast("long")
    epochs = F.when(F.col("source_size") > 0, F.floor(budget / F.col("source_size"))).otherwise(0)
    rest = budget - epochs * F.col("source_size") - F.col("before")
    part = F.least(F.greatest(rest, F.lit(0)), F.col("size"))
    once_more = (rest > 0) & (2 * part >= F.col("size"))
    return placed.select(
        "doc_id",
        "source",
        "size",
        "source_size",
        "target",
        (epochs * F.col("size") + part).cast("long").alias("taken"),
        (epochs + once_more.cast("int")).cast("int").alias("copies"),
        *keep,
    )
