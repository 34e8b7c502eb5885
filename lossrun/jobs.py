"""Named jobs: one function per report query, each taking a Spark session and
the folder holding the source tables (one Parquet file per table), and
returning a DataFrame. Jobs that store output (documents, logs, totals) write
under ``settings.output_dir`` or the session's shared checkpoint folder.

All jobs use ``ReportSettings`` (valuation date, roster systems, threshold,
look-back); pass another instance to change them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lossrun.operators import audits
from lossrun.operators import book as bk
from lossrun.operators import experience as ex
from lossrun.operators import identity as ident
from lossrun.operators import quantiles as qt
from lossrun.operators import rating, repair
from lossrun.operators import requests as rq
from lossrun.operators import utilization as ut
from lossrun.plans import inline as inline_plan
from lossrun.plans.batch import ReportBatch
from lossrun.plans.renewals import BookReports, book_of, refresh_book, write_book
from lossrun.plans.run import rendered_reports, stamped_run_log, write_legacy_documents
from lossrun.plans.run import run_batch as run_batch_plan
from lossrun.schemas import REPORT_KEY, REQUEST_KEY
from lossrun.settings import DEFAULT_SETTINGS, ReportSettings
from lossrun.sources import manifests as mf
from lossrun.session import output_root, shared_dir, source_tag
from lossrun.sinks.writers import store_rows, write_documents, write_whole_table
from lossrun.sinks.writers import write_run_log as store_run_log
from lossrun.sources import inline as inline_src
from lossrun.sources.tables import Sources, read_table, stage_sources
from lossrun.streaming.alerts import keep_run_alerts
from lossrun.streaming.keyed import file_stream
from lossrun.streaming.manifests import process_manifest_stream
from lossrun.streaming.totals import keep_experience_totals, keep_latest_runs


def _batch(spark: SparkSession, source_dir: str, settings: ReportSettings) -> ReportBatch:
    return ReportBatch.from_dir(spark, source_dir, settings)


# ---- requests ------------------------------------------------------------------


def read_requests(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every request of every readable manifest, fields as given; the other
    manifests go to the quarantine table."""
    quarantine_manifests(spark, source_dir)
    return mf.read_requests(read_table(spark, source_dir, "manifests"))


def quarantine_manifests(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store the manifests whose body cannot be read as a batch in a table of
    their own, in place of the former one, and return it."""
    folder = _out(spark, source_dir, DEFAULT_SETTINGS, "quarantine")
    write_whole_table(mf.quarantine_manifests(read_table(spark, source_dir, "manifests")), folder)
    return spark.read.parquet(folder)


def duplicate_manifests(spark: SparkSession, source_dir: str) -> DataFrame:
    """Manifests uploaded again with a byte-identical body."""
    return mf.duplicate_manifests(read_table(spark, source_dir, "manifests"))


def validate_requests(spark: SparkSession, source_dir: str, settings: ReportSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Each request marked valid or given its failure class and cause."""
    return _batch(spark, source_dir, settings).validated.select(
        *REQUEST_KEY, "report_type", "valid", "failure", "error"
    )


def reporting_window(spark: SparkSession, source_dir: str, settings: ReportSettings = DEFAULT_SETTINGS) -> DataFrame:
    """From and thru dates of each valid request."""
    return _batch(spark, source_dir, settings).valid.select(
        *REQUEST_KEY, "from_date", "thru_date", "from_year", "thru_year"
    )


def requested_groups(spark: SparkSession, source_dir: str, settings: ReportSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Distinct group numbers of each valid request."""
    return _batch(spark, source_dir, settings).groups


def select_sections(spark: SparkSession, source_dir: str, settings: ReportSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Which sections each valid request builds."""
    return _batch(spark, source_dir, settings).sections


def abbreviate_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Short display key of each request's group list."""
    from lossrun.functions.text import abbreviate_keys as abbreviate

    reqs = mf.read_requests(read_table(spark, source_dir, "manifests"))
    return reqs.where(F.col("grpnums").isNotNull()).select(
        *REQUEST_KEY, abbreviate("grpnums").alias("report_key")
    )


# ---- identity ------------------------------------------------------------------


def resolve_uids(spark: SparkSession, source_dir: str, settings: ReportSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Customers behind each valid request's numbers, through any system."""
    return _batch(spark, source_dir, settings).uids


def resolve_roster_uids(spark: SparkSession, source_dir: str, settings: ReportSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Customers behind each valid request's numbers, through roster systems only."""
    return _batch(spark, source_dir, settings).roster_uids


def primary_roster(spark: SparkSession, source_dir: str, settings: ReportSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Primary records of each request's roster customers, names cleaned."""
    return _batch(spark, source_dir, settings).roster


def report_scope(spark: SparkSession, source_dir: str, settings: ReportSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Customers covered by each consolidated and per-customer report."""
    return _batch(spark, source_dir, settings).scope


def expand_members(spark: SparkSession, source_dir: str, settings: ReportSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Every cross-reference row of every customer in each report's scope."""
    return _batch(spark, source_dir, settings).members


def resolve_title(spark: SparkSession, source_dir: str, settings: ReportSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Title of every report and of every failed request."""
    return _batch(spark, source_dir, settings).titles


def group_directory(spark: SparkSession, source_dir: str, settings: ReportSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Per request and primary number, its roster records."""
    return ident.group_directory(_batch(spark, source_dir, settings).roster)


def roster_gap(spark: SparkSession, source_dir: str, settings: ReportSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Customers in a request's totals that have no roster row."""
    b = _batch(spark, source_dir, settings)
    return ident.roster_gap(b.uids, b.roster)


def clean_group_name(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each distinct customer name with its cleaned form."""
    from lossrun.functions.text import clean_group_name as clean

    xref = read_table(spark, source_dir, "group_xref")
    names = xref.select("prmgrpname").where(F.col("prmgrpname").isNotNull()).distinct()
    return names.select("prmgrpname", clean("prmgrpname").alias("clean_name"))


def customer_numbers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Directory of every customer's numbers and primary record."""
    return ident.customer_numbers(read_table(spark, source_dir, "group_xref"))


# ---- experience ----------------------------------------------------------------


def scoped_experience(spark: SparkSession, source_dir: str, settings: ReportSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Raw postings in each report's scope and years."""
    return _batch(spark, source_dir, settings).scoped_experience


def experience_summary(spark: SparkSession, source_dir: str, settings: ReportSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Consolidated premium and claims by line and year."""
    return ex.experience_summary(_batch(spark, source_dir, settings).experience_totals)


def experience_by_uid(spark: SparkSession, source_dir: str, settings: ReportSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Per-customer premium and claims by line and year."""
    return ex.experience_by_uid(_batch(spark, source_dir, settings).experience_totals)


def loss_ratio(spark: SparkSession, source_dir: str, settings: ReportSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Premium, claims and loss ratio per report, line and year."""
    return _batch(spark, source_dir, settings).loss_ratio


def experience_display(spark: SparkSession, source_dir: str, settings: ReportSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Display strings of each report's yearly figures."""
    return _batch(spark, source_dir, settings).experience_display


def experience_series(spark: SparkSession, source_dir: str, settings: ReportSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Experience ordered into sections per line code, as printed."""
    return _batch(spark, source_dir, settings).experience_series


def experience_matrix(spark: SparkSession, source_dir: str, settings: ReportSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Each section as a cross-tab: years across, measures down."""
    return ex.experience_matrix(_batch(spark, source_dir, settings).experience_series)


def experience_by_group_date(spark: SparkSession, source_dir: str, settings: ReportSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Consolidated experience by fact number, description and incurred date."""
    return _batch(spark, source_dir, settings).experience_by_group_date


def _legacy_run(spark: SparkSession, source_dir: str, settings: ReportSettings) -> tuple[DataFrame, DataFrame]:
    """Rows of the command-line job, and the listing of the documents it stores."""
    b = _batch(spark, source_dir, settings)
    folder = _out(spark, source_dir, settings, "legacy")
    titles = ex.legacy_titles(b.valid, b.roster)
    rows = store_rows(ex.legacy_experience_run(b.experience_by_group_date, titles), f"{folder}/rows")
    return rows, write_legacy_documents(b, rows, titles, folder)


def legacy_experience_run(spark: SparkSession, source_dir: str, settings: ReportSettings = DEFAULT_SETTINGS) -> DataFrame:
    """The command-line job: per request, experience by description and date,
    and per number when run separately, with the request title; stores one
    HTML document per request and returns the rows."""
    return _legacy_run(spark, source_dir, settings)[0]


def legacy_documents(spark: SparkSession, source_dir: str, settings: ReportSettings = DEFAULT_SETTINGS) -> DataFrame:
    """The documents that the command-line job stores, one per request."""
    return _legacy_run(spark, source_dir, settings)[1]


def book_experience_by_uid(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every customer's experience by line and year over all years."""
    xref = read_table(spark, source_dir, "group_xref")
    return ex.book_experience_by_uid(xref, ex.presum_experience(read_table(spark, source_dir, "experience")))


def consolidation_gap(spark: SparkSession, source_dir: str, settings: ReportSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Consolidated experience against the sum of per-customer reports."""
    b = _batch(spark, source_dir, settings)
    return ex.consolidation_gap(b.experience_totals, b.valid, b.sections)


def loss_ratio_trend(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each customer's yearly loss ratio per line beside its previous year's."""
    return ex.loss_ratio_trend(book_experience_by_uid(spark, source_dir))


def credible_loss_ratio(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each customer's loss ratio per line, weighed against the whole book's."""
    return bk.credible_loss_ratio(book_experience_by_uid(spark, source_dir))


def book_tie_out(spark: SparkSession, source_dir: str) -> DataFrame:
    """The whole-book figures tied back to the source postings."""
    xref, experience = (read_table(spark, source_dir, t) for t in ("group_xref", "experience"))
    return bk.book_tie_out(xref, experience, book_experience_by_uid(spark, source_dir))


def rating_relativities(spark: SparkSession, source_dir: str) -> DataFrame:
    """Relativities of every customer, line and year, balanced over the whole
    book; one posting's claims count as 250,000 at most."""
    shared_dir(spark)
    postings = rating.capped_postings(read_table(spark, source_dir, "experience"))
    return rating.rating_relativities(ex.book_experience_by_uid(read_table(spark, source_dir, "group_xref"), ex.presum_experience(postings)))


def loss_ratio_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quantiles of customer loss ratios per line and year across the book."""
    return qt.loss_ratio_quantiles(book_experience_by_uid(spark, source_dir))


# ---- utilization ---------------------------------------------------------------


def scoped_utilization(spark: SparkSession, source_dir: str, settings: ReportSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Raw usage rows in each report's scope."""
    return _batch(spark, source_dir, settings).scoped_utilization


def utilization_summary(spark: SparkSession, source_dir: str, settings: ReportSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Consolidated usage by line and benefit."""
    return ut.utilization_summary(_batch(spark, source_dir, settings).utilization_totals)


def utilization_by_uid(spark: SparkSession, source_dir: str, settings: ReportSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Per-customer usage by line and benefit."""
    return ut.utilization_by_uid(_batch(spark, source_dir, settings).utilization_totals)


def bucket_small_counts(spark: SparkSession, source_dir: str, settings: ReportSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Each report's usage with small counts folded into 'Other'."""
    return _batch(spark, source_dir, settings).bucketed


def utilization_ranking(spark: SparkSession, source_dir: str, settings: ReportSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Folded usage ordered into sections per line code, as printed."""
    return _batch(spark, source_dir, settings).utilization_ranking


def recent_runs(spark: SparkSession, source_dir: str, settings: ReportSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Utilization runs within the look-back on any requested number."""
    return _batch(spark, source_dir, settings).recent_runs


def latest_run_warning(spark: SparkSession, source_dir: str, settings: ReportSettings = DEFAULT_SETTINGS) -> DataFrame:
    """The prior-run warning of each utilization request."""
    return _batch(spark, source_dir, settings).warnings


def book_utilization_by_uid(spark: SparkSession, source_dir: str, settings: ReportSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Every customer's folded usage by line, all time."""
    xref = read_table(spark, source_dir, "group_xref")
    presummed = ut.presum_utilization(read_table(spark, source_dir, "utilization"))
    return ut.book_utilization_by_uid(xref, presummed, settings.threshold, settings.other_label)


def benefit_usage_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quantiles of customer usage totals per line across the book."""
    xref = read_table(spark, source_dir, "group_xref")
    presummed = ut.presum_utilization(read_table(spark, source_dir, "utilization"))
    return qt.benefit_usage_quantiles(ut.book_utilization_totals(xref, presummed))


def benefit_use_vs_book(spark: SparkSession, source_dir: str, settings: ReportSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Each customer's benefit counts against the rest of the book's."""
    presummed = ut.presum_utilization(read_table(spark, source_dir, "utilization"))
    totals = ut.book_utilization_totals(read_table(spark, source_dir, "group_xref"), presummed)
    return bk.benefit_use_vs_book(totals, settings.threshold, settings.other_label)


# ---- audits --------------------------------------------------------------------


def numbers_in_many_systems(spark: SparkSession, source_dir: str) -> DataFrame:
    """Group numbers with more than one cross-reference row."""
    return audits.numbers_in_many_systems(read_table(spark, source_dir, "group_xref"))


def customers_without_primary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customers with no primary record."""
    return audits.customers_without_primary(read_table(spark, source_dir, "group_xref"))


def unmapped_fact_numbers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fact group numbers that no cross-reference row carries."""
    return audits.unmapped_fact_numbers(
        read_table(spark, source_dir, "group_xref"),
        read_table(spark, source_dir, "experience"),
        read_table(spark, source_dir, "utilization"),
    )


def suggest_numbers(spark: SparkSession, source_dir: str, settings: ReportSettings = DEFAULT_SETTINGS) -> DataFrame:
    """The listed numbers that unlisted ones in facts or requests may have meant."""
    b = _batch(spark, source_dir, settings)
    return repair.suggest_numbers(b.sources.group_xref, b.sources.experience, b.sources.utilization, b.groups)


def lob_description_conflicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Line codes with more than one description."""
    return audits.lob_description_conflicts(
        read_table(spark, source_dir, "experience"), read_table(spark, source_dir, "utilization")
    )


def duplicate_fact_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Experience postings stored more than once."""
    return audits.duplicate_fact_rows(read_table(spark, source_dir, "experience"))


def unmatchable_log_entries(spark: SparkSession, source_dir: str) -> DataFrame:
    """Utilization log entries that can never match a requested number."""
    return audits.unmatchable_log_entries(read_table(spark, source_dir, "utilization_log"))


def disclosed_small_counts(spark: SparkSession, source_dir: str, settings: ReportSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Small usage counts that a reader of all of a request's reports can work out."""
    b = _batch(spark, source_dir, settings)
    separate = b.valid.where("has_utilization and run_separate")
    return audits.disclosed_small_counts(b.utilization_totals, b.uids, separate, settings.threshold, settings.other_label)


# ---- batch outputs -------------------------------------------------------------


def classify_failures(spark: SparkSession, source_dir: str, settings: ReportSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Failed requests with their class, logged title and cause."""
    return _batch(spark, source_dir, settings).failures


def run_log(spark: SparkSession, source_dir: str, settings: ReportSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Every report outcome of every manifest."""
    return _batch(spark, source_dir, settings).run_log


def run_log_view(spark: SparkSession, source_dir: str, settings: ReportSettings = DEFAULT_SETTINGS) -> DataFrame:
    """The run log as shown to users."""
    return _batch(spark, source_dir, settings).run_log_view


def report_history(spark: SparkSession, source_dir: str, settings: ReportSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Per group number, every stored report that covered it."""
    return _batch(spark, source_dir, settings).history


def report_name(spark: SparkSession, source_dir: str, settings: ReportSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Stored name, file name and link of every successful report."""
    return _batch(spark, source_dir, settings).report_names.select(*REPORT_KEY, "report_name", "file_name", "report_link")


def assemble_reports(spark: SparkSession, source_dir: str, settings: ReportSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Each successful report as one nested document row."""
    return _batch(spark, source_dir, settings).assembled


# ---- stored outputs ------------------------------------------------------------


def _out(spark: SparkSession, source_dir: str, settings: ReportSettings, name: str) -> str:
    """Output folder of one job for one source folder (and register the
    shared checkpoint folder that writers cut lineage into)."""
    shared_dir(spark)
    return f"{output_root(spark, settings.output_dir)}/{name}/{source_tag(source_dir)}"


def render_reports(spark: SparkSession, source_dir: str, settings: ReportSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Each successful report rendered as an HTML document."""
    return rendered_reports(_batch(spark, source_dir, settings))


def write_reports(spark: SparkSession, source_dir: str, settings: ReportSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Store one HTML document per successful report; returns the listing."""
    folder = _out(spark, source_dir, settings, "reports")
    batch = _batch(spark, source_dir, settings)
    listing = write_documents(rendered_reports(batch), folder, batch.manifests)
    return listing.select(*REPORT_KEY, "file_name", "n_bytes")


def write_run_log(spark: SparkSession, source_dir: str, settings: ReportSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Store each batch's run log under its batch stamp; returns the stored rows."""
    folder = _out(spark, source_dir, settings, "run_log")
    batch = _batch(spark, source_dir, settings)
    return store_run_log(stamped_run_log(batch), folder, batch.manifests)


def update_utilization_log(spark: SparkSession, source_dir: str, settings: ReportSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Store the utilization log with this source's new runs added and old lists
    split, as a table of its own; returns the table."""
    folder = _out(spark, source_dir, settings, "utilization_log")
    write_whole_table(_batch(spark, source_dir, settings).updated_log, folder)
    return spark.read.parquet(folder)


def run_batch(spark: SparkSession, source_dir: str, settings: ReportSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Main job: all manifests -> stored documents, quarantine and run log."""
    folder = _out(spark, source_dir, settings, "batch")
    return run_batch_plan(_batch(spark, source_dir, settings), folder)


def stream_manifests(spark: SparkSession, source_dir: str, settings: ReportSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Run batches as manifests arrive; resumes from its checkpoint."""
    folder = _out(spark, source_dir, settings, "stream_manifests")
    manifests = file_stream(spark, source_dir, "manifests", max_files=100)
    return process_manifest_stream(
        spark, manifests, Sources.from_dir(spark, source_dir), settings, f"{folder}/out", f"{folder}/checkpoint"
    )


def conform_sources(spark: SparkSession, source_dir: str, settings: ReportSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Check the four sources against their schemas and stage conformed copies."""
    return stage_sources(spark, source_dir, _out(spark, source_dir, settings, "staged"))


def presum_experience(spark: SparkSession, source_dir: str, settings: ReportSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Materialize experience totals per number, line and year, partitioned by year."""
    folder = _out(spark, source_dir, settings, "presum_experience")
    write_whole_table(ex.presum_experience(read_table(spark, source_dir, "experience")), folder, ["expyr"])
    return spark.read.parquet(folder).select("grpnum", "lob", "lobdesc", "expyr", "earned_premium", "incurred_claims", "n_rows")


def presum_utilization(spark: SparkSession, source_dir: str, settings: ReportSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Materialize usage totals per number, line and benefit."""
    folder = _out(spark, source_dir, settings, "presum_utilization")
    write_whole_table(ut.presum_utilization(read_table(spark, source_dir, "utilization")), folder)
    return spark.read.parquet(folder)


def book_reports(spark: SparkSession, source_dir: str, settings: ReportSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Renewal run: store fresh totals per number, then one report document for
    every customer of the book; returns the documents' contents."""
    totals = presum_experience(spark, source_dir, settings), presum_utilization(spark, source_dir, settings)
    book = BookReports(Sources.from_dir(spark, source_dir), settings, *totals)
    return write_book(book, _out(spark, source_dir, settings, "book_reports"))


def refresh_book_reports(spark: SparkSession, source_dir: str, settings: ReportSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Monthly refresh of the renewal run: rewrite the documents of ``book_reports``
    whose contents changed since, and list them."""
    return refresh_book(book_of(Sources.from_dir(spark, source_dir), settings), _out(spark, source_dir, settings, "book_reports"))


def stream_experience_totals(spark: SparkSession, source_dir: str, settings: ReportSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Keep per-number experience totals current as postings stream in."""
    folder = _out(spark, source_dir, settings, "stream_experience_totals")
    postings = file_stream(spark, source_dir, "experience")
    return keep_experience_totals(spark, postings, f"{folder}/table", f"{folder}/checkpoint")


def stream_latest_runs(spark: SparkSession, source_dir: str, settings: ReportSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Keep each group list's latest utilization run as log rows stream in."""
    folder = _out(spark, source_dir, settings, "stream_latest_runs")
    log = file_stream(spark, source_dir, "utilization_log")
    return keep_latest_runs(spark, log, f"{folder}/table", f"{folder}/checkpoint")


def stream_run_alerts(spark: SparkSession, source_dir: str, settings: ReportSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Runs of a number's utilization report within the look-back after another
    one, kept current as log rows stream in."""
    folder = _out(spark, source_dir, settings, "stream_run_alerts")
    log = file_stream(spark, source_dir, "utilization_log")
    return keep_run_alerts(spark, log, f"{folder}/tables", f"{folder}/checkpoint", settings.lookback_days)


# ---- inline documents ----------------------------------------------------------


def _docs(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, "inline_reports")


def read_inline_data(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows of every section of every readable inline document."""
    return inline_src.read_inline_data(_docs(spark, source_dir))


def quarantine_inline_reports(spark: SparkSession, source_dir: str) -> DataFrame:
    """Inline documents that cannot make a report, with the reason."""
    return inline_src.quarantine_inline_reports(_docs(spark, source_dir))


def inline_roster(spark: SparkSession, source_dir: str) -> DataFrame:
    """Roster rows supplied with each readable inline document."""
    return inline_src.inline_roster(_docs(spark, source_dir))


def inline_experience_series(spark: SparkSession, source_dir: str) -> DataFrame:
    """Experience of each inline document, formatted and ordered."""
    return inline_plan.inline_experience_series(_docs(spark, source_dir)).drop("lobdesc")


def inline_utilization_ranking(spark: SparkSession, source_dir: str, settings: ReportSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Usage of each inline document, folded and ordered."""
    return inline_plan.inline_utilization_ranking(_docs(spark, source_dir), settings)


def render_inline_reports(spark: SparkSession, source_dir: str, settings: ReportSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Each readable inline document rendered as one HTML report."""
    return inline_plan.render_inline_reports(_docs(spark, source_dir), settings)
