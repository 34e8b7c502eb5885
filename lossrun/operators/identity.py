"""Customer identity: from requested group numbers to customers, rosters,
report scopes, member numbers and titles.

A customer (``grpuid``) holds group numbers in several administration systems.
Every join here is an equi-join on exact text: case, spaces and leading zeros
matter. The identity map is one hop (number -> customer -> all its numbers),
never a transitive closure.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lossrun.functions.text import clean_group_name
from lossrun.schemas import CONSOLIDATED, REPORT_KEY, REQUEST_KEY

ROSTER_COLUMNS = ["system", "grpnum", "grpuid", "prmsystem", "prmgrpnum", "prmgrpname"]


def resolve_uids(groups: DataFrame, xref: DataFrame, systems: Sequence[str] | None = None) -> DataFrame:
    """Customers behind each request's numbers: (manifest_id, set_id, grpuid).

    With ``systems``, only cross-reference rows of those systems count.
    """
    rows = xref.select("system", "grpnum", "grpuid")
    if systems is not None:
        rows = rows.where(F.col("system").isin(*systems))
    return groups.join(rows, "grpnum").select(*REQUEST_KEY, "grpuid").distinct()


def resolve_customers(groups: DataFrame, xref: DataFrame, roster_systems: Sequence[str]) -> DataFrame:
    """Customers behind each request's numbers, and whether a roster system is
    among the systems that name them: (manifest_id, set_id, grpuid, on_roster)."""
    named = groups.join(xref.select("system", "grpnum", "grpuid"), "grpnum")
    return named.groupBy(*REQUEST_KEY, "grpuid").agg(F.max(F.coalesce(F.col("system").isin(*roster_systems), F.lit(False))).alias("on_roster"))


def primary_records(xref: DataFrame) -> DataFrame:
    """Rows that are their customer's primary record."""
    return xref.where((F.col("grpnum") == F.col("prmgrpnum")) & (F.col("system") == F.col("prmsystem")))


def primary_roster(roster_uids: DataFrame, xref: DataFrame) -> DataFrame:
    """Primary records of each request's roster customers, names cleaned.

    Repeated primary rows stay repeated; customers without a primary record
    have no roster rows; aliases are not listed.
    """
    primaries = primary_records(xref).withColumn("prmgrpname", clean_group_name("prmgrpname"))
    return roster_uids.join(primaries, "grpuid").select(*REQUEST_KEY, *ROSTER_COLUMNS)


def report_scope(valid: DataFrame, customers: DataFrame, xref: DataFrame) -> DataFrame:
    """Which customers each report covers: (manifest_id, set_id, report_id, grpuid).

    The consolidated report (report_id -1) covers every resolved customer; a
    request resolving nothing keeps its report with grpuid NULL. Requests run
    separately add one report per roster customer with a primary record,
    numbered 0, 1, ... in ascending grpuid. ``customers`` has one row per
    request and customer, so a running count gives the numbers.
    """
    recorded = primary_records(xref).groupBy("grpuid").agg(F.lit(True).alias("recorded"))
    covered = valid.select(*REQUEST_KEY, "run_separate").join(customers, REQUEST_KEY, "left").join(recorded, "grpuid", "left")
    own_report = F.coalesce(F.col("run_separate") & F.col("on_roster") & F.col("recorded"), F.lit(False))
    so_far = Window.partitionBy(*REQUEST_KEY).orderBy("grpuid").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    number = F.count(F.when(own_report, 1)).over(so_far).cast("int") - 1
    reports = F.when(own_report, F.array(F.lit(CONSOLIDATED), number)).otherwise(F.array(F.lit(CONSOLIDATED)))
    return covered.withColumn("reports", reports).select(*REQUEST_KEY, F.explode("reports").alias("report_id"), "grpuid")


def expand_members(scope: DataFrame, xref: DataFrame) -> DataFrame:
    """Every cross-reference row of every customer in each report's scope.

    Repeated rows and numbers held in two systems stay repeated: facts are
    counted once per member row.
    """
    return scope.join(xref.select("grpuid", "system", "grpnum"), "grpuid").select(
        *REPORT_KEY, "grpuid", "system", "grpnum"
    )


def roster_names(roster: DataFrame) -> DataFrame:
    """Per request and roster customer, the smallest cleaned name."""
    return roster.groupBy(*REQUEST_KEY, "grpuid").agg(F.min("prmgrpname").alias("name"))


def resolve_title(requests: DataFrame, scope: DataFrame, roster: DataFrame) -> DataFrame:
    """Title of every report, and of every failed request.

    A consolidated report whose roster holds exactly one customer takes that
    customer's name, even over a given title; otherwise the given title; else
    'Multiple Groups' for a list of more than one entry, else 'Single Group'.
    A per-customer report takes its customer's name. A NULL name titles as
    'Unknown Group'. A failed request gets 'Unknown Groups' for that failure
    class, otherwise the given title or the default by list length.
    """
    names = roster_names(roster)
    per_request = names.groupBy(*REQUEST_KEY).agg(
        F.count("*").alias("n_uids"), F.min("name").alias("only_name")
    )
    length_default = F.when(F.size("grpnums") > 1, "Multiple Groups").otherwise("Single Group")
    given_or_default = F.coalesce(F.col("title"), length_default)
    req = requests.select(*REQUEST_KEY, "grpnums", "title", "failure", "valid")
    consolidated_title = F.when(
        F.col("n_uids") == 1, F.coalesce(F.col("only_name"), F.lit("Unknown Group"))
    ).otherwise(given_or_default)
    reports = (
        scope.select(
            *REPORT_KEY, F.when(F.col("report_id") != CONSOLIDATED, F.col("grpuid")).alias("grpuid")
        )
        .distinct()
        .join(req.where("valid"), REQUEST_KEY)
        .join(per_request, REQUEST_KEY, "left")
        .join(names, [*REQUEST_KEY, "grpuid"], "left")
        .select(
            *REPORT_KEY,
            F.when(F.col("report_id") == CONSOLIDATED, consolidated_title)
            .otherwise(F.coalesce(F.col("name"), F.lit("Unknown Group")))
            .alias("title"),
        )
    )
    failed = req.where(~F.col("valid")).select(
        *REQUEST_KEY,
        F.lit(CONSOLIDATED).alias("report_id"),
        F.when(F.col("failure") == "Unknown Groups", "Unknown Groups")
        .otherwise(given_or_default)
        .alias("title"),
    )
    return reports.unionByName(failed)


def group_directory(roster: DataFrame) -> DataFrame:
    """Per request and primary number, its roster records sorted by all fields."""
    record = F.struct(*[F.col(c) for c in ROSTER_COLUMNS])
    return (
        roster.groupBy(*REQUEST_KEY, "prmgrpnum")
        .agg(F.sort_array(F.collect_list(record)).alias("records"))
        .withColumn("n_records", F.size("records"))
    )


def customer_numbers(xref: DataFrame) -> DataFrame:
    """Directory of every customer: its (system, number) pairs and primary record."""
    is_primary = (F.col("grpnum") == F.col("prmgrpnum")) & (F.col("system") == F.col("prmsystem"))
    primary_key = F.when(
        is_primary,
        F.struct(
            F.col("system"),
            F.col("grpnum"),
            F.col("prmgrpname").isNull().alias("no_name"),
            clean_group_name("prmgrpname").alias("name"),
        ),
    )
    return (
        xref.groupBy("grpuid")
        .agg(
            F.array_sort(F.collect_set(F.struct("system", "grpnum"))).alias("numbers"),
            F.min(primary_key).alias("p"),
        )
        .select(
            "grpuid",
            "numbers",
            F.col("p.system").alias("primary_system"),
            F.col("p.grpnum").alias("primary_grpnum"),
            F.col("p.name").alias("name"),
        )
    )


def roster_gap(uids: DataFrame, roster: DataFrame) -> DataFrame:
    """Customers counted in a request's consolidated totals without a roster row."""
    return uids.join(roster.select(*REQUEST_KEY, "grpuid"), [*REQUEST_KEY, "grpuid"], "left_anti")
