"""Experience: earned premium, incurred claims and loss ratios.

Scale plan. Postings are summed per (group number, line, description, year)
before they meet the report scopes: the partial aggregate runs map-side, so the
busiest group number collapses to a few hundred rows before any shuffle, and the
join to members then carries small totals instead of raw postings. Sums are
exact decimals and NULL-skipping, so pre-summing cannot change a figure; a
member row still multiplies its number's totals, which keeps the rule that a
number held twice counts twice. Consolidated and per-customer reports come out
of one join and one aggregate keyed by (manifest_id, set_id, report_id).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lossrun.functions.formats import loss_ratio as ratio_of
from lossrun.functions.formats import money_text, ratio_text
from lossrun.operators.spread import join_spread
from lossrun.schemas import CONSOLIDATED, REPORT_KEY, REQUEST_KEY

MONEY = "decimal(28,2)"
SUM_KEYS = ["lob", "lobdesc", "expyr"]


def _sum0(col: str, out: str, dtype: str = MONEY):
    return F.coalesce(F.sum(col), F.lit(0)).cast(dtype).alias(out)


def presum_experience(experience: DataFrame) -> DataFrame:
    """Experience summed per (grpnum, lob, lobdesc, expyr), with row counts.

    Rows with NULL lob, lobdesc or expyr never reach a report and are dropped.
    """
    return (
        experience.where(F.col("lob").isNotNull() & F.col("lobdesc").isNotNull() & F.col("expyr").isNotNull())
        .groupBy("grpnum", *SUM_KEYS)
        .agg(
            _sum0("earnedprem", "earned_premium"),
            _sum0("incclaims", "incurred_claims"),
            F.count(F.lit(1)).alias("n_rows"),
        )
    )


def experience_members(members: DataFrame, valid: DataFrame) -> DataFrame:
    """Member rows of reports whose request has an experience section, with
    the request's year range."""
    return members.join(valid.where("has_experience").select(*REQUEST_KEY, "from_year", "thru_year"), REQUEST_KEY)


def _in_years(df: DataFrame) -> DataFrame:
    return df.where(F.col("expyr").between(F.col("from_year"), F.col("thru_year")))


def _each_year(df: DataFrame) -> DataFrame:
    """A row per row and year of its range, so that joins on ``expyr`` make no
    pairs outside the range."""
    years = F.when(F.col("from_year") <= F.col("thru_year"), F.sequence("from_year", "thru_year"))
    return df.withColumn("expyr", F.explode(years))


def scoped_experience(exp_members: DataFrame, experience: DataFrame) -> DataFrame:
    """Raw postings in each report's scope and year range, tagged with the
    member's customer. One row per (member row, posting) pair."""
    facts = experience.select("grpnum", "lob", "lobdesc", "expyr", "earnedprem", "incclaims")
    members = _each_year(exp_members.select(*REPORT_KEY, "grpuid", "grpnum", "from_year", "thru_year"))
    return join_spread(members, facts, ["grpnum", "expyr"]).select(
        *REPORT_KEY, "grpuid", "grpnum", "lob", "lobdesc", "expyr", "earnedprem", "incclaims"
    )


def experience_totals(exp_members: DataFrame, presummed: DataFrame) -> DataFrame:
    """Premium and claims per report, line, description and year.

    Returns REPORT_KEY, lob, lobdesc, expyr, grpuid (the customer of a
    per-customer report, NULL for consolidated ones), earned_premium,
    incurred_claims.
    """
    joined = _in_years(
        exp_members.select(*REPORT_KEY, "grpuid", "grpnum", "from_year", "thru_year").join(
            presummed.select("grpnum", *SUM_KEYS, "earned_premium", "incurred_claims"), "grpnum"
        )
    )
    return joined.groupBy(*REPORT_KEY, *SUM_KEYS).agg(
        F.when(F.col("report_id") != CONSOLIDATED, F.max("grpuid")).alias("grpuid"),
        _sum0("earned_premium", "earned_premium"),
        _sum0("incurred_claims", "incurred_claims"),
    )


def experience_summary(totals: DataFrame) -> DataFrame:
    """Consolidated reports only."""
    return totals.where(F.col("report_id") == CONSOLIDATED).select(
        *REPORT_KEY, *SUM_KEYS, "earned_premium", "incurred_claims"
    )


def experience_by_uid(totals: DataFrame) -> DataFrame:
    """Per-customer reports only."""
    return totals.where(F.col("report_id") != CONSOLIDATED).select(
        *REPORT_KEY, *SUM_KEYS, "grpuid", "earned_premium", "incurred_claims"
    )


def with_loss_ratio(totals: DataFrame) -> DataFrame:
    """Add loss_ratio: summed claims over summed premium, NULL for zero premium."""
    return totals.withColumn("loss_ratio", ratio_of(F.col("earned_premium"), F.col("incurred_claims")))


def loss_ratio(totals: DataFrame) -> DataFrame:
    return with_loss_ratio(totals).select(
        *REPORT_KEY, *SUM_KEYS, "earned_premium", "incurred_claims", "loss_ratio"
    )


def experience_display(ratios: DataFrame) -> DataFrame:
    """Display strings of the yearly figures."""
    return ratios.select(
        *REPORT_KEY,
        *SUM_KEYS,
        money_text(F.col("earned_premium")).alias("premium_text"),
        money_text(F.col("incurred_claims")).alias("claims_text"),
        ratio_text(F.col("earned_premium"), F.col("incurred_claims"), F.col("loss_ratio")).alias("ratio_text"),
    )


def order_sections(rows: DataFrame, report_key: list[str], tie: list[str] | None = None) -> DataFrame:
    """Number experience sections and their years as a report prints them.

    Sections are per line code in ascending binary order (section_no); a
    section is named by the description of its earliest year (ties to the
    smallest description) and lists its rows by year then description
    (position), then by ``tie`` columns. Windows are partitioned by report, so
    each holds at most lines x years x descriptions rows.
    """
    tie = tie or []
    in_report = Window.partitionBy(*report_key).orderBy("lob")
    in_section = Window.partitionBy(*report_key, "lob")
    ordered = in_section.orderBy("expyr", "lobdesc", *tie)
    return (
        rows.withColumn("section_no", F.dense_rank().over(in_report).cast("int"))
        .withColumn("section_name", F.min_by("lobdesc", F.struct("expyr", "lobdesc")).over(in_section))
        .withColumn("position", F.row_number().over(ordered).cast("int"))
    )


def experience_series(display: DataFrame) -> DataFrame:
    return order_sections(display, REPORT_KEY).select(
        *REPORT_KEY,
        "section_no",
        "lob",
        "section_name",
        "position",
        "expyr",
        "lobdesc",
        "premium_text",
        "claims_text",
        "ratio_text",
    )


MEASURES = [
    ("Earned Premium", "premium_text"),
    ("Incurred Claims", "claims_text"),
    ("Loss Ratio", "ratio_text"),
]


def experience_matrix(series: DataFrame) -> DataFrame:
    """Cross-tab of each section: one row per measure, with one (year, text)
    cell per series row in position order."""
    cells = F.sort_array(
        F.collect_list(F.struct("position", "expyr", "premium_text", "claims_text", "ratio_text"))
    )
    sections = series.groupBy(*REPORT_KEY, "lob", "section_no", "section_name").agg(cells.alias("rows"))
    def cells_of(field: str):
        return F.transform("rows", lambda r: F.struct(r["expyr"].alias("expyr"), r[field].alias("value")))

    measures = F.array(
        *[F.struct(F.lit(name).alias("measure"), cells_of(field).alias("cells")) for name, field in MEASURES]
    )
    return sections.select(*REPORT_KEY, "lob", "section_no", "section_name", F.inline(measures)).select(
        *REPORT_KEY, "lob", "measure", "section_no", "section_name", "cells"
    )


def presum_by_group_date(experience: DataFrame) -> DataFrame:
    """Premium, claims and certificates per (grpnum, lobdesc, incurred_date, expyr)."""
    return (
        experience.where(F.col("lobdesc").isNotNull() & F.col("incurred_date").isNotNull())
        .groupBy("grpnum", "lobdesc", "incurred_date", "expyr")
        .agg(
            _sum0("earnedprem", "earned_premium"),
            _sum0("incclaims", "incurred_claims"),
            F.coalesce(F.sum("inforce_certs"), F.lit(0)).cast("bigint").alias("inforce_certs"),
        )
    )


def experience_by_group_date(exp_members: DataFrame, by_date: DataFrame) -> DataFrame:
    """Consolidated experience per request, fact group number, line description
    and incurred date.

    Requests that share a number and its years share its sums. So these are made
    once per number and range of years, and a request takes them as they are, times
    the member rows that carry the number.
    """
    window = ["grpnum", "from_year", "thru_year"]
    consolidated = exp_members.where(F.col("report_id") == CONSOLIDATED)
    listed = consolidated.groupBy(*REQUEST_KEY, *window).agg(F.count(F.lit(1)).alias("times"))
    ranges = listed.select(*window).distinct()
    sums = (
        _each_year(ranges)
        .join(by_date, ["grpnum", "expyr"])
        .groupBy(*window, "lobdesc", "incurred_date")
        .agg(*[F.sum(c).alias(c) for c in ("earned_premium", "incurred_claims", "inforce_certs")])
    )
    times = lambda name, dtype: (F.col(name) * F.col("times")).cast(dtype).alias(name)
    return join_spread(listed, sums, window).select(
        *REQUEST_KEY,
        "grpnum",
        "lobdesc",
        "incurred_date",
        times("earned_premium", MONEY),
        times("incurred_claims", MONEY),
        times("inforce_certs", "bigint"),
    )


def legacy_titles(valid: DataFrame, roster: DataFrame) -> DataFrame:
    """Requests with an experience section, with run_separate and their title.

    Title: the given one; else, for a one-number list, the smallest cleaned
    roster name whose primary number is that number ('Unknown Group' if none);
    else 'Multiple Groups'.
    """
    reqs = valid.where("has_experience").select(*REQUEST_KEY, "grpnums", "title", "run_separate")
    single = reqs.where(F.size("grpnums") == 1).select(*REQUEST_KEY, F.element_at("grpnums", 1).alias("prmgrpnum"))
    single_names = (
        single.join(roster.select(*REQUEST_KEY, "prmgrpnum", "prmgrpname"), [*REQUEST_KEY, "prmgrpnum"])
        .groupBy(*REQUEST_KEY)
        .agg(F.min("prmgrpname").alias("single_name"))
    )
    return reqs.join(single_names, REQUEST_KEY, "left").select(
        *REQUEST_KEY,
        "run_separate",
        F.coalesce(
            F.col("title"),
            F.when(F.size("grpnums") == 1, F.coalesce(F.col("single_name"), F.lit("Unknown Group"))).otherwise(
                F.lit("Multiple Groups")
            ),
        ).alias("title"),
    )


def legacy_experience_run(by_group_date: DataFrame, titles: DataFrame) -> DataFrame:
    """The command-line job's output: per request, experience by description
    and incurred date (grpnum NULL), plus the per-number rows when the request
    runs separately, each row carrying the request's title."""
    facts = by_group_date.join(titles, REQUEST_KEY)
    overall = facts.groupBy(*REQUEST_KEY, "lobdesc", "incurred_date").agg(
        F.sum("earned_premium").cast(MONEY).alias("earned_premium"),
        F.sum("incurred_claims").cast(MONEY).alias("incurred_claims"),
        F.sum("inforce_certs").cast("bigint").alias("inforce_certs"),
        F.first("title").alias("title"),
    )
    cols = ["manifest_id", "set_id", "grpnum", "lobdesc", "incurred_date", "earned_premium", "incurred_claims", "inforce_certs", "title"]
    per_number = facts.where("run_separate").select(*cols)
    return overall.withColumn("grpnum", F.lit(None).cast("string")).select(*cols).unionByName(per_number)


def book_experience_by_uid(xref: DataFrame, presummed: DataFrame) -> DataFrame:
    """Every customer's experience by line and year over all years, as if each
    were requested alone: every cross-reference row carries its number's totals."""
    joined = xref.select("grpuid", "grpnum").join(presummed, "grpnum")
    totals = joined.groupBy("grpuid", *SUM_KEYS).agg(
        _sum0("earned_premium", "earned_premium"), _sum0("incurred_claims", "incurred_claims")
    )
    return with_loss_ratio(totals)


def consolidation_gap(totals: DataFrame, valid: DataFrame, sections: DataFrame) -> DataFrame:
    """Per request run separately, consolidated figures against the sum of its
    per-customer reports, by line, description and year."""
    reqs = valid.where("run_separate").join(
        sections.where("has_experience").select(*REQUEST_KEY), REQUEST_KEY, "left_semi"
    ).select(*REQUEST_KEY)
    wide = "decimal(38,2)"
    scoped = totals.join(reqs, REQUEST_KEY, "left_semi")
    is_cons = F.col("report_id") == CONSOLIDATED
    agg = scoped.groupBy(*REQUEST_KEY, *SUM_KEYS).agg(
        F.coalesce(F.sum(F.when(is_cons, F.col("earned_premium"))), F.lit(0)).cast(wide).alias("consolidated_premium"),
        F.coalesce(F.sum(F.when(~is_cons, F.col("earned_premium"))), F.lit(0)).cast(wide).alias("uid_premium"),
        F.coalesce(F.sum(F.when(is_cons, F.col("incurred_claims"))), F.lit(0)).cast(wide).alias("consolidated_claims"),
        F.coalesce(F.sum(F.when(~is_cons, F.col("incurred_claims"))), F.lit(0)).cast(wide).alias("uid_claims"),
    )
    return agg.select(
        *REQUEST_KEY,
        *SUM_KEYS,
        "consolidated_premium",
        "uid_premium",
        (F.col("consolidated_premium") - F.col("uid_premium")).cast(wide).alias("premium_gap"),
        "consolidated_claims",
        "uid_claims",
        (F.col("consolidated_claims") - F.col("uid_claims")).cast(wide).alias("claims_gap"),
    )


def loss_ratio_trend(book: DataFrame) -> DataFrame:
    """Per customer and line code, each year's loss ratio beside the previous
    experience year's, to flag accounts whose results are deteriorating.

    ``book`` is the whole-book experience by customer; it is summed over
    descriptions per (grpuid, lob, expyr). prior_expyr is the customer's
    previous year with experience in that line (not necessarily adjacent);
    ratio_change is NULL when either ratio is. The window is partitioned by
    customer and line, so it holds at most one row per year.
    """
    per_year = (
        book.groupBy("grpuid", "lob", "expyr")
        .agg(
            F.sum("earned_premium").cast(MONEY).alias("earned_premium"),
            F.sum("incurred_claims").cast(MONEY).alias("incurred_claims"),
        )
        .withColumn("loss_ratio", ratio_of(F.col("earned_premium"), F.col("incurred_claims")))
    )
    prior = Window.partitionBy("grpuid", "lob").orderBy("expyr")
    return per_year.select(
        "grpuid",
        "lob",
        "expyr",
        "earned_premium",
        "incurred_claims",
        "loss_ratio",
        F.lag("expyr").over(prior).alias("prior_expyr"),
        F.lag("loss_ratio").over(prior).alias("prior_loss_ratio"),
    ).withColumn("ratio_change", F.col("loss_ratio") - F.col("prior_loss_ratio"))
