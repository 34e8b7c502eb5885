"""Data-quality audits of the source tables: findings that explain why report
figures look the way they do (double-counted numbers, customers without a
primary record, facts no report can reach, merged line sections, repeated
postings, log entries that never match)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lossrun.operators.spread import ROWS_PER_TASK, parts_for
from lossrun.operators.utilization import UTIL_KEYS
from lossrun.schemas import CONSOLIDATED, EXPERIENCE, REQUEST_KEY


def numbers_in_many_systems(xref: DataFrame) -> DataFrame:
    """Group numbers with more than one cross-reference row; a report counts
    their facts once per row."""
    return (
        xref.groupBy("grpnum")
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.array_sort(F.collect_set("system")).alias("systems"),
            F.count_distinct("grpuid").alias("n_customers"),
        )
        .where(F.col("n_rows") > 1)
    )


def customers_without_primary(xref: DataFrame) -> DataFrame:
    """Customers none of whose rows is a primary record; they count in
    consolidated totals but never reach a roster or an own report."""
    is_primary = F.coalesce(
        (F.col("grpnum") == F.col("prmgrpnum")) & (F.col("system") == F.col("prmsystem")), F.lit(False)
    )
    return (
        xref.groupBy("grpuid")
        .agg(F.max(is_primary).alias("has_primary"), F.count_distinct("grpnum").alias("n_numbers"))
        .where(~F.col("has_primary"))
        .select("grpuid", "n_numbers")
    )


def unmapped_fact_numbers(xref: DataFrame, experience: DataFrame, utilization: DataFrame) -> DataFrame:
    """Fact group numbers that equal no cross-reference number exactly.

    Listed numbers and those of both fact tables are counted in one grouping
    (map-side partial aggregation), so a task holds each of its numbers once and
    sorts none.
    """
    rows = xref.where(F.col("grpnum").isNotNull()).select("grpnum", F.lit("listed").alias("source"))
    facts = {"experience": experience, "utilization": utilization}
    for source, df in facts.items():
        rows = rows.unionByName(df.select("grpnum", F.lit(source).alias("source")))
    count = lambda source: F.count(F.when(F.col("source") == source, 1))
    numbers = rows.groupBy("grpnum").agg(count("listed").alias("listed"), *[count(source).alias(source) for source in facts])
    per_source = F.array(*[F.struct(F.lit(source).alias("source"), F.col(source).alias("n_rows")) for source in facts])
    return (
        numbers.where(F.col("listed") == 0)
        .select("grpnum", F.inline(per_source))
        .where(F.col("n_rows") > 0)
        .select("source", "grpnum", "n_rows")
    )


def lob_description_conflicts(experience: DataFrame, utilization: DataFrame) -> DataFrame:
    """Line codes carrying more than one description across both fact tables.

    Counted per (lob, lobdesc) first, so only distinct pairs are shuffled.
    """
    def pairs(df: DataFrame) -> DataFrame:
        return (
            df.where(F.col("lob").isNotNull() & F.col("lobdesc").isNotNull())
            .groupBy("lob", "lobdesc")
            .agg(F.count(F.lit(1)).alias("n"))
        )

    both = pairs(experience).unionByName(pairs(utilization))
    return (
        both.groupBy("lob")
        .agg(
            F.array_sort(F.collect_set("lobdesc")).alias("descriptions"),
            F.sum("n").cast("bigint").alias("n_rows"),
        )
        .where(F.size("descriptions") > 1)
    )


def duplicate_fact_rows(experience: DataFrame) -> DataFrame:
    """Experience rows stored more than once (NULL equal to NULL), with their
    number of copies.

    Most rows have no copy, so counting them where they are read would hold
    nearly all of a task's rows. They are first dealt into parts by their values.
    """
    cols = [f.name for f in EXPERIENCE.fields]
    return (
        experience.repartition(parts_for(experience.count(), ROWS_PER_TASK), *cols)
        .groupBy(*cols)
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") > 1)
    )


def unmatchable_log_entries(log: DataFrame, number_width: int = 10) -> DataFrame:
    """Utilization log group lists that can never equal one requested number:
    lists with a comma or white space, or not exactly ``number_width`` long."""
    bad = F.col("grplist").rlike(r"[,\s]") | (F.length("grplist") != number_width)
    return log.where(bad).groupBy("grplist").agg(F.count(F.lit(1)).alias("n_rows"))


def disclosed_small_counts(totals: DataFrame, uids: DataFrame, separate: DataFrame, threshold: int = 5, other_label: str = "Other") -> DataFrame:
    """Folded usage counts that follow from the named ones of other reports.

    If the consolidated report names a benefit, and so do the own reports of all
    its customers but one, subtracting gives the last customer's count. Returns
    those from 1 to ``threshold`` - 1 for the requests in ``separate``, with the
    customer. Its id is what is left when the ids of the customers with a named
    count cancel out of all the request's ids.
    """
    customers = uids.groupBy(*REQUEST_KEY).agg(F.count("*").alias("n_customers"), F.bit_xor("grpuid").alias("all_ids"))
    named = totals.where((F.col("utilization") >= threshold) & (F.col("benefitdescription") != other_label))
    consolidated = F.col("report_id") == CONSOLIDATED
    benefits = (
        named.join(separate.select(*REQUEST_KEY), REQUEST_KEY, "left_semi")
        .groupBy(*REQUEST_KEY, *UTIL_KEYS)
        .agg(
            F.max(F.when(consolidated, F.col("utilization"))).alias("shown"),
            F.count(F.when(~consolidated, 1)).alias("n_named"),
            F.sum(F.when(~consolidated, F.col("utilization"))).alias("named"),
            F.bit_xor(F.when(~consolidated, F.col("grpuid"))).alias("named_ids"),
        )
    )
    return (
        benefits.join(customers, REQUEST_KEY)
        .where((F.col("n_customers") > 1) & (F.col("n_named") == F.col("n_customers") - 1))
        .select(*REQUEST_KEY, *UTIL_KEYS, F.col("all_ids").bitwiseXOR(F.col("named_ids")).alias("grpuid"), (F.col("shown") - F.col("named")).alias("utilization"))
        .where(F.col("utilization").between(1, threshold - 1))
    )
