"""The batch run: every request of every manifest, as one set of DataFrames.

``ReportBatch`` wires the operators together lazily. Each property is a
DataFrame over all requests at once, so the number of Spark jobs does not grow
with the number of requests; outputs that share a sub-plan (scope, members,
titles) reuse its definition, and Spark's exchange reuse shares the shuffles
within one plan.

Flow: manifests -> requests -> validation -> windows and sections ->
requested numbers -> customers (any system) and roster customers (roster
systems) -> primary roster -> report scope -> member numbers -> experience
and utilization totals -> display, ordering and documents; beside it, the
prior-run warning, titles, report names and the run log.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from lossrun.functions.text import abbreviate_keys, slugify
from lossrun.operators import experience as ex
from lossrun.operators import identity as ident
from lossrun.operators import requests as rq
from lossrun.operators import utilization as ut
from lossrun.operators.spread import parts_for
from lossrun.schemas import CONSOLIDATED, REPORT_KEY, REQUEST_KEY
from lossrun.session import shared_dir
from lossrun.settings import DEFAULT_SETTINGS, ReportSettings
from lossrun.sources.manifests import read_requests
from lossrun.sources.tables import Sources, read_table

SUCCESS = "Success"
FAILURE = "Failure"

# Up to this many group numbers (about 20 bytes each) are sent to every executor
# to filter the facts there.
MOST_SENT_NUMBERS = 500_000

# Customers of reports whose benefits one task sums.
SCOPE_ROWS_PER_TASK = 5_000

RUN_LOG_COLUMNS = [
    "manifest_id",
    "set_id",
    "report_id",
    "log_id",
    "report_key",
    "report_key_type",
    "title",
    "report_link",
    "status",
    "reason",
    "warning",
]


class ReportBatch:
    """All report work for a set of manifests against one set of sources."""

    def __init__(
        self,
        manifests: DataFrame,
        sources: Sources,
        settings: ReportSettings = DEFAULT_SETTINGS,
        presummed_experience: DataFrame | None = None,
        presummed_utilization: DataFrame | None = None,
    ):
        self.manifests = manifests
        self.sources = sources
        self.settings = settings
        self._presummed_experience = presummed_experience
        self._presummed_utilization = presummed_utilization
        self._years = Observation()

    @classmethod
    def from_dir(cls, spark: SparkSession, source_dir: str, settings: ReportSettings = DEFAULT_SETTINGS) -> "ReportBatch":
        return cls(read_table(spark, source_dir, "manifests"), Sources.from_dir(spark, source_dir), settings)

    # ---- requests -----------------------------------------------------------

    @cached_property
    def requests(self) -> DataFrame:
        return read_requests(self.manifests)

    @cached_property
    def checked(self) -> DataFrame:
        """Every request with its validation, and for valid ones the window and
        sections. Materialized once (one row per request) and cut from its
        lineage, so the many plans that start from the requests reuse it
        instead of re-parsing the manifests."""
        validated = rq.validate_requests(self.requests, self.settings)
        windowed = rq.reporting_window(validated, self.settings)
        window_cols = ["from_date", "thru_date", "from_year", "thru_year"]
        rows = windowed.select(
            *validated.columns,
            *[F.when(F.col("valid"), F.col(c)).alias(c) for c in window_cols],
            (F.col("valid") & F.col("report_type").isin("B", "E")).alias("has_experience"),
            (F.col("valid") & F.col("report_type").isin("B", "U")).alias("has_utilization"),
        )
        return self._store_requests(rows)

    def _store_requests(self, rows: DataFrame) -> DataFrame:
        """Materialize the requests and note the years that their experience
        sections span."""
        first, last = [F.when(F.col("has_experience"), F.col(c)) for c in ("from_year", "thru_year")]
        return self._materialize(rows.observe(self._years, F.min(first).alias("first"), F.max(last).alias("last")))

    @cached_property
    def validated(self) -> DataFrame:
        return self.checked

    @cached_property
    def valid(self) -> DataFrame:
        """Valid requests with their reporting window."""
        return self.checked.where("valid")

    @cached_property
    def sections(self) -> DataFrame:
        return self.valid.select(*REQUEST_KEY, "report_type", "has_experience", "has_utilization")

    def _materialize(self, df: DataFrame) -> DataFrame:
        """Compute ``df`` now and cut its lineage into the shared checkpoint
        folder (reliable: it survives the loss of an executor)."""
        shared_dir(df.sparkSession)
        return df.checkpoint(eager=True)

    @cached_property
    def groups(self) -> DataFrame:
        return rq.requested_groups(self.valid)

    # ---- identity -----------------------------------------------------------

    @cached_property
    def customers(self) -> DataFrame:
        """Customers of every request, and whether a roster system names them.
        The roster, scope and titles that follow from it are stored: they are
        small, and every output starts from them."""
        return ident.resolve_customers(self.groups, self.sources.group_xref, self.settings.roster_systems)

    @cached_property
    def uids(self) -> DataFrame:
        return self.customers.select(*REQUEST_KEY, "grpuid")

    @cached_property
    def roster_uids(self) -> DataFrame:
        return self.customers.where("on_roster").select(*REQUEST_KEY, "grpuid")

    @cached_property
    def roster(self) -> DataFrame:
        return self._materialize(ident.primary_roster(self.roster_uids, self.sources.group_xref))

    @cached_property
    def scope(self) -> DataFrame:
        return self._materialize(ident.report_scope(self.valid, self.customers, self.sources.group_xref))

    @cached_property
    def members(self) -> DataFrame:
        return ident.expand_members(self.scope, self.sources.group_xref)

    @cached_property
    def titles(self) -> DataFrame:
        return self._materialize(ident.resolve_title(self.validated, self.scope, self.roster))

    @cached_property
    def member_numbers(self) -> DataFrame | None:
        """Group numbers that any report of the batch covers; None if there are
        too many to send to every executor."""
        seen = Observation()
        numbers = self._materialize(self.members.select("grpnum").distinct().observe(seen, F.count(F.lit(1)).alias("n")))
        return F.broadcast(numbers) if seen.get["n"] <= MOST_SENT_NUMBERS else None

    def _of_members(self, facts: DataFrame) -> DataFrame:
        """Facts of the batch's numbers, before they are summed. With too many
        numbers the facts stay whole: summing first then moves less."""
        return facts if self.member_numbers is None else facts.join(self.member_numbers, "grpnum", "left_semi")

    @cached_property
    def reports(self) -> DataFrame:
        """One row per report of a valid request: REPORT_KEY and grpuid (NULL
        for consolidated reports)."""
        return self.scope.select(
            *REPORT_KEY, F.when(F.col("report_id") != CONSOLIDATED, F.col("grpuid")).alias("grpuid")
        ).distinct()

    # ---- experience ---------------------------------------------------------

    @cached_property
    def year_range(self) -> Column:
        """Years any experience request of the batch can use, as a predicate on
        ``expyr``. Read from the small materialized request table, it reaches
        the fact scan as literal bounds: row groups (or year partitions of a
        materialized pre-summed table) outside the batch's years are skipped."""
        self.checked  # stores the requests, if they are not yet
        years = self._years.get
        if years["first"] is None:
            return F.lit(False)
        return F.col("expyr").between(F.lit(years["first"]), F.lit(years["last"]))

    @cached_property
    def experience_facts(self) -> DataFrame:
        return self.sources.experience.where(self.year_range)

    @cached_property
    def presummed_experience(self) -> DataFrame:
        if self._presummed_experience is not None:
            return self._presummed_experience.where(self.year_range)
        return ex.presum_experience(self._of_members(self.experience_facts))

    @cached_property
    def experience_members(self) -> DataFrame:
        return ex.experience_members(self.members, self.valid)

    @cached_property
    def scoped_experience(self) -> DataFrame:
        return ex.scoped_experience(self.experience_members, self.experience_facts)

    @cached_property
    def experience_totals(self) -> DataFrame:
        return ex.experience_totals(self.experience_members, self.presummed_experience)

    @cached_property
    def loss_ratio(self) -> DataFrame:
        return ex.loss_ratio(self.experience_totals)

    @cached_property
    def experience_display(self) -> DataFrame:
        return ex.experience_display(self.loss_ratio)

    @cached_property
    def experience_series(self) -> DataFrame:
        return ex.experience_series(self.experience_display)

    @cached_property
    def experience_by_group_date(self) -> DataFrame:
        return ex.experience_by_group_date(
            self.experience_members, ex.presum_by_group_date(self._of_members(self.experience_facts))
        )

    # ---- utilization --------------------------------------------------------

    @cached_property
    def presummed_utilization(self) -> DataFrame:
        if self._presummed_utilization is not None:
            return self._presummed_utilization
        usage = self.sources.utilization
        return ut.presum_utilization(self._of_members(usage), usage.count())

    @cached_property
    def utilization_members(self) -> DataFrame:
        return ut.utilization_members(self.members, self.sections)

    @cached_property
    def scoped_utilization(self) -> DataFrame:
        return ut.scoped_utilization(self.utilization_members, self.sources.utilization)

    @cached_property
    def utilization_totals(self) -> DataFrame:
        parts = parts_for(self.scope.count(), SCOPE_ROWS_PER_TASK)
        return ut.utilization_totals(self.utilization_members, self.presummed_utilization, parts)

    @cached_property
    def bucketed(self) -> DataFrame:
        s = self.settings
        return ut.bucket_small_counts(self.utilization_totals, REPORT_KEY, s.threshold, s.other_label).select(
            *REPORT_KEY, "lob", "lobdesc", "label", "utilization", "is_other"
        )

    @cached_property
    def utilization_ranking(self) -> DataFrame:
        return ut.utilization_ranking(self.bucketed)

    @cached_property
    def utilization_groups(self) -> DataFrame:
        """Requested numbers of requests that run the prior-run check."""
        return self.groups.join(
            self.sections.where("has_utilization").select(*REQUEST_KEY), REQUEST_KEY, "left_semi"
        )

    @cached_property
    def cutoff(self):
        return ut.lookback_cutoff(self.settings.as_of, self.settings.lookback_days)

    @cached_property
    def recent_runs(self) -> DataFrame:
        return ut.recent_runs(self.utilization_groups, self.sources.utilization_log, self.cutoff)

    @cached_property
    def warnings(self) -> DataFrame:
        return ut.latest_run_warning(self.utilization_groups, self.sources.utilization_log, self.cutoff)

    # ---- names, log and documents -------------------------------------------

    @cached_property
    def report_names(self) -> DataFrame:
        """Stored name and link of every successful report:
        ``{yyMMdd-HHmmss}-{set_id}-{report_id + 1}-{slug of title}``."""
        stamps = self.manifests.select(
            "manifest_id", F.date_format("received_at", "yyMMdd-HHmmss").alias("stamp")
        )
        named = (
            self.reports.select(*REPORT_KEY)
            .join(self.titles, REPORT_KEY)
            .join(stamps, "manifest_id")
            .withColumn(
                "report_name",
                F.concat_ws(
                    "-",
                    F.col("stamp"),
                    F.col("set_id").cast("string"),
                    (F.col("report_id") + 1).cast("string"),
                    slugify(F.col("title")),
                ),
            )
        )
        return named.select(
            *REPORT_KEY,
            "report_name",
            F.concat("report_name", F.lit(".html")).alias("file_name"),
            F.concat(F.lit("/reports/"), F.col("report_name")).alias("report_link"),
        )

    @cached_property
    def failures(self) -> DataFrame:
        """Failed requests with their class, logged title and cause."""
        titles = self.titles.where(F.col("report_id") == CONSOLIDATED)
        return (
            self.validated.where(~F.col("valid"))
            .select(*REQUEST_KEY, "failure", "error")
            .join(titles, REQUEST_KEY)
            .select(*REQUEST_KEY, "report_id", "failure", "title", "error")
        )

    @cached_property
    def run_log(self) -> DataFrame:
        """One outcome row per report of a valid request (Success) and per
        failed request (Failure)."""
        keys = self.checked.select(
            *REQUEST_KEY, F.coalesce(abbreviate_keys("grpnums"), F.lit("")).alias("list_key")
        )
        log_id = F.concat_ws("-", (F.col("set_id") + 1).cast("string"), (F.col("report_id") + 1).cast("string"))
        is_cons = F.col("report_id") == CONSOLIDATED
        successes = (
            self.reports.join(self.titles, REPORT_KEY)
            .join(self.report_names.select(*REPORT_KEY, "report_link"), REPORT_KEY)
            .join(keys, REQUEST_KEY)
            .join(self.warnings.select(*REQUEST_KEY, "warning"), REQUEST_KEY, "left")
            .select(
                *REPORT_KEY,
                log_id.alias("log_id"),
                F.when(is_cons, F.col("list_key")).otherwise(F.col("grpuid").cast("string")).alias("report_key"),
                F.when(is_cons, F.lit("Group Numbers")).otherwise(F.lit("Group UID")).alias("report_key_type"),
                "title",
                "report_link",
                F.lit(SUCCESS).alias("status"),
                F.lit("").alias("reason"),
                "warning",
            )
        )
        failures = self.failures.join(keys, REQUEST_KEY).select(
            *REPORT_KEY,
            log_id.alias("log_id"),
            F.col("list_key").alias("report_key"),
            F.lit("Group Numbers").alias("report_key_type"),
            "title",
            F.lit("").alias("report_link"),
            F.lit(FAILURE).alias("status"),
            F.when(F.col("failure") == rq.UNKNOWN_GROUPS, F.lit("")).otherwise(F.lit(rq.COULD_NOT_RUN)).alias("reason"),
            F.lit(None).cast("string").alias("warning"),
        )
        return successes.unionByName(failures).select(*RUN_LOG_COLUMNS)

    @cached_property
    def run_log_view(self) -> DataFrame:
        """The log as shown: batch order, customer keys prefixed, warnings as text."""
        order = Window.partitionBy("manifest_id").orderBy("set_id", "report_id")
        return self.run_log.select(
            "manifest_id",
            F.row_number().over(order).cast("int").alias("position"),
            "log_id",
            "status",
            F.when(F.col("report_key_type") == "Group UID", F.concat(F.lit("GUID: "), F.col("report_key")))
            .otherwise(F.col("report_key"))
            .alias("shown_key"),
            "title",
            "report_link",
            "reason",
            F.coalesce(F.col("warning"), F.lit("")).alias("warnings_text"),
        )

    @cached_property
    def history(self) -> DataFrame:
        """Every stored report of every group number it covered."""
        covered = self.members.select(*REPORT_KEY, "grpnum").distinct()
        uploads = self.manifests.select("manifest_id", "received_at", "uploaded_by")
        return (
            covered.join(self.titles, REPORT_KEY)
            .join(self.report_names.select(*REPORT_KEY, "report_link"), REPORT_KEY)
            .join(self.valid.select(*REQUEST_KEY, "report_type", "from_date", "thru_date"), REQUEST_KEY)
            .join(uploads, "manifest_id")
            .join(self.groups.withColumn("requested", F.lit(True)), [*REQUEST_KEY, "grpnum"], "left")
            .select(
                "grpnum",
                *REPORT_KEY,
                "received_at",
                "uploaded_by",
                "report_type",
                "from_date",
                "thru_date",
                "title",
                "report_link",
                F.coalesce("requested", F.lit(False)).alias("requested"),
            )
        )

    @cached_property
    def updated_log(self) -> DataFrame:
        """The utilization log with one number per row, and this batch's
        utilization runs added; every run of a number once."""
        uploads = self.manifests.select("manifest_id", F.col("received_at").alias("runts"), F.col("uploaded_by").alias("username"))
        new = self.utilization_groups.join(uploads, "manifest_id").select(F.col("grpnum").alias("grplist"), "runts", "username")
        return ut.single_numbers(self.sources.utilization_log).union(new).distinct()

    @cached_property
    def assembled(self) -> DataFrame:
        """One document row per successful report: header, roster and the
        requested sections in print order."""
        return assemble_documents(self)


def _sorted_roster(rows: DataFrame, keys: list[str]) -> DataFrame:
    record = F.struct(*[F.col(c) for c in ident.ROSTER_COLUMNS])
    return rows.groupBy(*keys).agg(F.sort_array(F.collect_list(record)).alias("roster"))


def experience_sections(series: DataFrame, keys: list[str]) -> DataFrame:
    """Nest experience series rows into one array of sections per report."""
    years = series.groupBy(*keys, "section_no", "lob", "section_name").agg(
        F.sort_array(
            F.collect_list(F.struct("position", "expyr", "premium_text", "claims_text", "ratio_text"))
        ).alias("rows")
    )
    section = F.struct(
        F.col("section_no"),
        F.struct(
            F.col("lob"),
            F.col("section_name").alias("name"),
            F.transform(
                "rows",
                lambda r: F.struct(
                    r["expyr"].alias("expyr"),
                    r["premium_text"].alias("premium_text"),
                    r["claims_text"].alias("claims_text"),
                    r["ratio_text"].alias("ratio_text"),
                ),
            ).alias("years"),
        ).alias("s"),
    )
    return years.groupBy(*keys).agg(
        F.transform(F.sort_array(F.collect_list(section)), lambda x: x["s"]).alias("experience")
    )


def utilization_sections(ranking: DataFrame, keys: list[str]) -> DataFrame:
    """Nest utilization ranking rows into one array of sections per report."""
    records = ranking.groupBy(*keys, "section_no", "lob", "section_name").agg(
        F.sort_array(F.collect_list(F.struct("position", "label", "utilization"))).alias("rows")
    )
    section = F.struct(
        F.col("section_no"),
        F.struct(
            F.col("lob"),
            F.col("section_name").alias("name"),
            F.transform(
                "rows", lambda r: F.struct(r["label"].alias("label"), r["utilization"].alias("utilization"))
            ).alias("records"),
        ).alias("s"),
    )
    return records.groupBy(*keys).agg(
        F.transform(F.sort_array(F.collect_list(section)), lambda x: x["s"]).alias("utilization")
    )


EXPERIENCE_TYPE = "array<struct<lob:string,name:string,years:array<struct<expyr:int,premium_text:string,claims_text:string,ratio_text:string>>>>"
UTILIZATION_TYPE = "array<struct<lob:string,name:string,records:array<struct<label:string,utilization:bigint>>>>"
ROSTER_TYPE = "array<struct<system:string,grpnum:string,grpuid:bigint,prmsystem:string,prmgrpnum:string,prmgrpname:string>>"


def assemble_documents(batch: ReportBatch) -> DataFrame:
    reports = batch.reports
    roster = batch.roster
    consolidated_roster = _sorted_roster(roster, REQUEST_KEY).withColumn("report_id", F.lit(CONSOLIDATED))
    customer_roster = _sorted_roster(roster, [*REQUEST_KEY, "grpuid"])
    exp = experience_sections(batch.experience_series, REPORT_KEY)
    util = utilization_sections(batch.utilization_ranking, REPORT_KEY)
    header = batch.valid.select(*REQUEST_KEY, "from_date", "thru_date")
    sections = batch.sections.select(*REQUEST_KEY, "has_experience", "has_utilization")
    joined = (
        reports.join(batch.titles, REPORT_KEY)
        .join(header, REQUEST_KEY)
        .join(sections, REQUEST_KEY)
        .join(consolidated_roster, REPORT_KEY, "left")
        .join(customer_roster.withColumnRenamed("roster", "own_roster"), [*REQUEST_KEY, "grpuid"], "left")
        .join(exp, REPORT_KEY, "left")
        .join(util, REPORT_KEY, "left")
        .join(batch.warnings.select(*REQUEST_KEY, "warning"), REQUEST_KEY, "left")
    )
    empty_roster = F.array().cast(ROSTER_TYPE)
    return joined.select(
        *REPORT_KEY,
        "title",
        "from_date",
        "thru_date",
        F.when(F.col("report_id") == CONSOLIDATED, F.coalesce("roster", empty_roster))
        .otherwise(F.coalesce("own_roster", empty_roster))
        .alias("roster"),
        F.when(F.col("has_experience"), F.coalesce(F.col("experience"), F.array().cast(EXPERIENCE_TYPE)))
        .cast(EXPERIENCE_TYPE)
        .alias("experience"),
        F.when(F.col("has_utilization"), F.coalesce(F.col("utilization"), F.array().cast(UTILIZATION_TYPE)))
        .cast(UTILIZATION_TYPE)
        .alias("utilization"),
        "warning",
    )
