"""Request validation, reporting windows, requested numbers and sections.

Every function works on a DataFrame holding all requests of all manifests, so
validation is one projection, not a loop over requests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lossrun.functions.dates import default_from_date, default_thru_date, is_valid_date, parse_date
from lossrun.schemas import REQUEST_KEY
from lossrun.settings import ReportSettings

UNKNOWN_GROUPS = "Unknown Groups"
COULD_NOT_RUN = "Could not run REPORTSET"


def validate_requests(requests: DataFrame, settings: ReportSettings) -> DataFrame:
    """Apply defaults and checks to parsed requests.

    Adds ``report_type`` (upper-cased, default B, untrimmed), ``valid``,
    ``failure`` (the failure class, NULL when valid) and ``error`` (the cause).
    Checks run in order and the first failing decides:

    1. no group list                                   -> Unknown Groups
    2. report type not one of B, E, U                  -> Unknown Groups
    3. thru date invalid and no from date              -> Unknown Groups
    4. thru date invalid                               -> Could not run REPORTSET
    5. thru date valid, from date given but invalid    -> Could not run REPORTSET

    A from date is not checked without a thru date, since it is then discarded.
    """
    checked = requests.select(
        "*",
        F.upper(F.coalesce(F.col("report_type"), F.lit("B"))).alias("_rtype"),
        is_valid_date(F.col("thrudate")).alias("_thru_ok"),
        is_valid_date(F.col("fromdate")).alias("_from_ok"),
    )
    rtype = F.col("_rtype")
    thru_given = F.col("thrudate").isNotNull()
    thru_ok = F.col("_thru_ok")
    from_given = F.col("fromdate").isNotNull()
    from_ok = F.col("_from_ok")
    # (condition, failure class, cause) in the order they are checked
    checks = [
        (F.col("grpnums").isNull(), UNKNOWN_GROUPS, "group list missing or not a list of strings"),
        (~rtype.isin(*settings.report_types), UNKNOWN_GROUPS, "unknown report type"),
        (thru_given & ~thru_ok & ~from_given, UNKNOWN_GROUPS, "invalid thru date without from date"),
        (thru_given & ~thru_ok, COULD_NOT_RUN, "invalid thru date"),
        (thru_given & from_given & ~from_ok, COULD_NOT_RUN, "invalid from date"),
    ]
    code = F.lit(None).cast("int")
    for i, (cond, _, _) in reversed(list(enumerate(checks))):
        code = F.when(cond, F.lit(i)).otherwise(code)
    failures = F.array(*[F.lit(klass) for _, klass, _ in checks])
    causes = F.array(*[F.lit(cause) for _, _, cause in checks])
    return (
        checked.withColumn("_code", code)
        .withColumn("report_type", rtype)
        .withColumn("failure", F.try_element_at(failures, F.col("_code") + 1))
        .withColumn("error", F.try_element_at(causes, F.col("_code") + 1))
        .withColumn("valid", F.col("_code").isNull())
        .drop("_rtype", "_thru_ok", "_from_ok", "_code")
    )


def reporting_window(valid: DataFrame, settings: ReportSettings) -> DataFrame:
    """Resolve from and thru dates of valid requests.

    Without a thru date, the window is the default one ending at the last
    quarter end with a full month elapsed before ``as_of`` and starting on
    1 January two years earlier; a given from date is then discarded. With a
    thru date, a missing from date defaults the same way from the thru year.
    """
    as_of = F.lit(settings.as_of_date)
    thru = F.when(F.col("thrudate").isNull(), default_thru_date(as_of)).otherwise(
        parse_date(F.col("thrudate"))
    )
    with_thru = valid.withColumn("thru_date", thru)
    from_date = F.when(
        F.col("thrudate").isNull() | F.col("fromdate").isNull(), default_from_date(F.col("thru_date"))
    ).otherwise(parse_date(F.col("fromdate")))
    return (
        with_thru.withColumn("from_date", from_date)
        .withColumn("from_year", F.year("from_date"))
        .withColumn("thru_year", F.year("thru_date"))
    )


def requested_groups(valid: DataFrame) -> DataFrame:
    """Distinct group numbers named by each valid request, kept exactly as given."""
    return (
        valid.select(*REQUEST_KEY, F.explode(F.array_distinct("grpnums")).alias("grpnum"))
        .where(F.col("grpnum").isNotNull())
    )


def select_sections(valid: DataFrame) -> DataFrame:
    """Which sections each valid request builds: experience for B and E,
    utilization (with the prior-run check) for B and U."""
    return valid.select(
        *REQUEST_KEY,
        "report_type",
        F.col("report_type").isin("B", "E").alias("has_experience"),
        F.col("report_type").isin("B", "U").alias("has_utilization"),
    )
