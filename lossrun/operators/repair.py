"""Repair lists: what unlisted group numbers were probably meant to be."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _without(text: Column, at: Column, n: int = 1) -> Column:
    """``text`` without ``n`` characters from position ``at`` (from 1)."""
    return F.concat(F.substr(text, F.lit(1), at - 1), F.substr(text, at + n))


def _swapped(text: Column, at: Column) -> Column:
    """``text`` with the characters at ``at`` and after it swapped."""
    pair = F.concat(F.substr(text, at + 1, F.lit(1)), F.substr(text, at, F.lit(1)))
    return F.concat(F.substr(text, F.lit(1), at - 1), pair, F.substr(text, at + 2))


def _each(n: Column, make) -> Column:
    """``make(1)`` to ``make(n)``; none if ``n`` is under 1."""
    return F.when(n > 0, F.transform(F.sequence(F.lit(1), F.greatest(n, F.lit(1))), make)).otherwise(F.array().cast("array<string>"))


def suggest_numbers(xref: DataFrame, experience: DataFrame, utilization: DataFrame, groups: DataFrame) -> DataFrame:
    """For each group number of facts or requests that no cross-reference row
    carries, the nearest listed numbers: grpnum, suggested_grpnum, distance (0 or
    1), n_rows (facts under the number) and n_requests.

    A number is compared without outer spaces and, if that is up to nine digits,
    also padded to ten. Distance 1 is one character replaced, missing or extra, or
    two neighbours swapped. Texts one error apart share a key: the text itself, or
    the text with one character left out. So an equi-join finds all pairs, and a
    key has no more texts than one character can vary. Each number has dozens of
    keys, which Spark's size estimates leave out; so both sides are shuffled, and
    neither is gathered on the driver to be broadcast.
    """
    counts = lambda df: df.groupBy("grpnum").agg(F.count("*").alias("n"))
    rows = counts(experience).unionAll(counts(utilization)).select("grpnum", F.col("n").alias("n_rows"), F.lit(0).alias("n_requests"))
    asked = counts(groups).select("grpnum", F.lit(0).alias("n_rows"), F.col("n").alias("n_requests"))
    listed = xref.select("grpnum").distinct()
    numbers = rows.unionAll(asked).groupBy("grpnum").agg(F.sum("n_rows").alias("n_rows"), F.sum("n_requests").alias("n_requests"))
    # Not an anti-join: Spark would move that below the sums, to the single facts.
    unlisted = numbers.join(listed.withColumn("listed", F.lit(True)).hint("merge"), "grpnum", "left").where("listed IS NULL").drop("listed")

    mark = lambda kind, text: F.concat(F.lit(kind), text)
    replaced = lambda text: _each(F.length(text), lambda i: F.concat(i.cast("string"), F.lit(":"), _without(text, i)))
    number, form = F.col("grpnum"), F.col("form")
    shorter = _each(F.length(number), lambda i: mark("-", _without(number, i)))
    known = listed.select(number.alias("suggested_grpnum"), F.explode(F.array_distinct(F.concat(F.array(mark("=", number)), shorter, replaced(number)))).alias("key"))

    trimmed = F.trim(number)
    padded = F.when(trimmed.rlike(r"^[0-9]{1,9}\z"), F.lpad(trimmed, 10, "0"))
    forms = unlisted.select("*", F.explode(F.array_distinct(F.array(trimmed, F.coalesce(padded, trimmed)))).alias("form"))
    extra = _each(F.length(form), lambda i: mark("=", _without(form, i)))
    swaps = _each(F.length(form) - 1, lambda i: mark("=", _swapped(form, i)))
    keys = F.array_distinct(F.concat(F.array(mark("=", form), mark("-", form)), extra, swaps, replaced(form)))
    found = forms.withColumn("key", F.explode(keys)).join(known.hint("merge"), "key").groupBy(*unlisted.columns, "suggested_grpnum").agg(
        F.min(F.when(form == F.col("suggested_grpnum"), 0).otherwise(1)).alias("distance")
    )
    nearest = found.withColumn("least", F.min("distance").over(Window.partitionBy("grpnum"))).where("distance = least")
    return nearest.select("grpnum", "suggested_grpnum", "distance", "n_rows", "n_requests")
