"""Benefit utilization: usage counts per report, small-count folding, ordering,
and the prior-run check against the utilization log.

As with experience, usage rows are summed per (group number, line, description,
benefit) before they meet the report scopes, so the join carries totals and the
busiest number is collapsed first. Utilization ignores report dates.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lossrun.operators.spread import ROWS_PER_TASK, join_spread, parts_for
from lossrun.schemas import CONSOLIDATED, REPORT_KEY, REQUEST_KEY

UTIL_KEYS = ["lob", "lobdesc", "benefitdescription"]


def presum_utilization(utilization: DataFrame, n_rows: int | None = None) -> DataFrame:
    """Usage summed per (grpnum, lob, lobdesc, benefitdescription), rows with a
    NULL text key dropped; NULL counts skipped, 0 when all NULL.

    Most rows have a sum of their own, so summing them where they are read would
    hold nearly all of a task's rows, and a larger table gives larger tasks. They
    are first dealt into parts by their keys, as many as ``n_rows`` rows need
    (counted, if not given).
    """
    parts = parts_for(utilization.count() if n_rows is None else n_rows, ROWS_PER_TASK)
    return (
        utilization.where(
            F.col("lob").isNotNull() & F.col("lobdesc").isNotNull() & F.col("benefitdescription").isNotNull()
        )
        .repartition(parts, "grpnum", *UTIL_KEYS)
        .groupBy("grpnum", *UTIL_KEYS)
        .agg(
            F.coalesce(F.sum("utilization"), F.lit(0)).cast("bigint").alias("utilization"),
            F.count(F.lit(1)).alias("n_rows"),
        )
    )


def utilization_members(members: DataFrame, sections: DataFrame) -> DataFrame:
    """Member rows of reports whose request has a utilization section."""
    return members.join(sections.where("has_utilization").select(*REQUEST_KEY), REQUEST_KEY, "left_semi")


def scoped_utilization(util_members: DataFrame, utilization: DataFrame) -> DataFrame:
    """Raw usage rows in each report's scope, tagged with the member's customer."""
    return join_spread(util_members.select(*REPORT_KEY, "grpuid", "grpnum"), utilization, ["grpnum"]).select(
        *REPORT_KEY, "grpuid", "grpnum", *UTIL_KEYS, "utilization"
    )


def utilization_totals(util_members: DataFrame, presummed: DataFrame, parts: int) -> DataFrame:
    """Usage per report, line, description and benefit; grpuid is the customer
    of a per-customer report, NULL for consolidated ones.

    The reports are dealt into ``parts`` before they are summed. The task that
    pairs a busy number with all its reports then passes the pairs on, instead of
    holding a sum for nearly each of them.
    """
    joined = util_members.select(*REPORT_KEY, "grpuid", "grpnum").join(
        presummed.select("grpnum", *UTIL_KEYS, "utilization"), "grpnum"
    )
    return joined.repartition(parts, *REPORT_KEY).groupBy(*REPORT_KEY, *UTIL_KEYS).agg(
        F.when(F.col("report_id") != CONSOLIDATED, F.max("grpuid")).alias("grpuid"),
        F.coalesce(F.sum("utilization"), F.lit(0)).cast("bigint").alias("utilization"),
    )


def utilization_summary(totals: DataFrame) -> DataFrame:
    return totals.where(F.col("report_id") == CONSOLIDATED).select(*REPORT_KEY, *UTIL_KEYS, "utilization")


def utilization_by_uid(totals: DataFrame) -> DataFrame:
    return totals.where(F.col("report_id") != CONSOLIDATED).select(
        *REPORT_KEY, "lob", "lobdesc", "grpuid", "benefitdescription", "utilization"
    )


def bucket_small_counts(
    totals: DataFrame, keys: list[str], threshold: int = 5, other_label: str = "Other"
) -> DataFrame:
    """Fold benefits used fewer than ``threshold`` times into ``other_label``.

    Within each (keys, lob, lobdesc) a benefit whose summed count is under the
    threshold (strictly; zero and negative included) is relabelled, then rows
    are summed again by label; a real benefit of that name merges with the
    bucket. Each report buckets its own sums.
    """
    label = F.when(F.col("utilization") < threshold, F.lit(other_label)).otherwise(F.col("benefitdescription"))
    return (
        totals.withColumn("label", label)
        .groupBy(*keys, "lob", "lobdesc", "label")
        .agg(F.sum("utilization").cast("bigint").alias("utilization"))
        .withColumn("is_other", F.col("label") == other_label)
    )


def order_benefits(rows: DataFrame, report_key: list[str], tie: list[str] | None = None) -> DataFrame:
    """Number usage sections as printed: one per line code in ascending binary
    order, named by its smallest description; within a section by description,
    the folded line last, then by count descending and label."""
    tie = tie or []
    in_report = Window.partitionBy(*report_key).orderBy("lob")
    in_section = Window.partitionBy(*report_key, "lob")
    ordered = in_section.orderBy(
        F.col("lobdesc"), F.col("is_other"), F.col("utilization").desc(), F.col("label"), *tie
    )
    # The finest order comes first and the sections are counted by their first
    # rows, so one sort serves all three.
    return (
        rows.withColumn("position", F.row_number().over(ordered).cast("int"))
        .withColumn("section_name", F.min("lobdesc").over(in_section))
        .withColumn("section_no", F.count(F.when(F.col("position") == 1, 1)).over(in_report).cast("int"))
    )


def utilization_ranking(bucketed: DataFrame) -> DataFrame:
    return order_benefits(bucketed, REPORT_KEY).select(
        *REPORT_KEY, "section_no", "lob", "section_name", "position", "lobdesc", "label", "utilization"
    )


def lookback_cutoff(as_of: dt.datetime, lookback_days: int) -> dt.datetime:
    return as_of - dt.timedelta(days=lookback_days)


def recent_runs(util_groups: DataFrame, log: DataFrame, cutoff: dt.datetime) -> DataFrame:
    """Log rows at or after ``cutoff`` whose grplist equals a requested number.

    The time filter compares the bare column with a literal, so it is pushed
    into the Parquet scan.
    """
    recent = log.where(F.col("runts") >= F.lit(cutoff.isoformat(sep=" ")).cast("timestamp_ntz"))
    return join_spread(util_groups.withColumnRenamed("grpnum", "grplist"), recent, ["grplist"]).select(
        *REQUEST_KEY, "grplist", "runts", "username"
    )


def latest_per_list(log: DataFrame) -> DataFrame:
    """Per grplist, its newest run: (grplist, runts, username, n_runs).

    Ties on runts go to the smallest username, NULL last. Two aggregation
    levels, both with map-side partial aggregation, so a busy group list never
    gathers its rows in one task.
    """
    per_time = log.groupBy("grplist", "runts").agg(
        F.min("username").alias("username"), F.count(F.lit(1)).alias("n")
    )
    return per_time.groupBy("grplist").agg(
        F.max("runts").alias("runts"),
        F.max_by("username", "runts").alias("username"),
        F.sum("n").alias("n_runs"),
    )


def latest_run_warning(util_groups: DataFrame, log: DataFrame, cutoff: dt.datetime) -> DataFrame:
    """The newest recent run on any requested number of each utilization
    request, as the text of the 'lastRun' warning.

    The log is first reduced to its latest run per group list, then joined to
    the requested numbers; each request keeps at most one row per requested
    number, so the final pick is over a bounded partition.
    """
    recent = log.where(F.col("runts") >= F.lit(cutoff.isoformat(sep=" ")).cast("timestamp_ntz"))
    latest = latest_per_list(recent).drop("n_runs")
    pairs = util_groups.join(latest, util_groups["grpnum"] == latest["grplist"]).select(
        *REQUEST_KEY, "runts", "username"
    )
    pick = Window.partitionBy(*REQUEST_KEY).orderBy(F.col("runts").desc(), F.col("username").asc_nulls_last())
    return (
        pairs.withColumn("rn", F.row_number().over(pick))
        .where(F.col("rn") == 1)
        .select(
            *REQUEST_KEY,
            "runts",
            "username",
            F.concat(
                F.lit("Report run on "),
                F.date_format("runts", "yyyy-MM-dd HH:mm:ss"),
                F.lit(" by "),
                F.coalesce(F.col("username"), F.lit("None")),
            ).alias("warning"),
        )
    )


def single_numbers(log: DataFrame) -> DataFrame:
    """Log rows with one group number each: lists are split at commas, parts
    trimmed, and short digit-only numbers padded to ten characters."""
    part = F.trim("part")
    number = F.when(part.rlike(r"^[0-9]{1,9}\z"), F.lpad(part, 10, "0")).otherwise(part)
    parts = log.select(F.explode(F.split("grplist", ",")).alias("part"), "runts", "username")
    return parts.where(part != "").select(number.alias("grplist"), "runts", "username")


def book_utilization_totals(xref: DataFrame, presummed: DataFrame) -> DataFrame:
    """Every customer's usage by line, description and benefit, all time."""
    joined = xref.select("grpuid", "grpnum").join(presummed, "grpnum")
    return joined.groupBy("grpuid", *UTIL_KEYS).agg(
        F.coalesce(F.sum("utilization"), F.lit(0)).cast("bigint").alias("utilization")
    )


def book_utilization_by_uid(xref: DataFrame, presummed: DataFrame, threshold: int = 5, other_label: str = "Other") -> DataFrame:
    bucketed = bucket_small_counts(book_utilization_totals(xref, presummed), ["grpuid"], threshold, other_label)
    return bucketed.select("grpuid", "lob", "lobdesc", "label", "utilization")
