"""The renewal run: one report document for every customer of the book.

Every customer is treated as a request of its own that names all its group
numbers, so the report rules are those of a batch; the request's
``manifest_id`` is the customer's ``grpuid``.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lossrun.operators import identity as ident
from lossrun.operators import requests as rq
from lossrun.operators.experience import presum_experience
from lossrun.operators.utilization import presum_utilization
from lossrun.plans.batch import ReportBatch
from lossrun.plans.render import report_page
from lossrun.schemas import REPORT_KEY
from lossrun.settings import ReportSettings
from lossrun.sinks.writers import new_run, write_files, write_whole_table
from lossrun.sources.tables import Sources


def _as_request(customers: DataFrame, *columns: str) -> DataFrame:
    return customers.select(F.col("grpuid").alias("manifest_id"), F.lit(0).alias("set_id"), *columns)


class BookReports(ReportBatch):
    """Own reports of all customers that have a primary record and a roster system."""

    def __init__(self, sources: Sources, settings: ReportSettings, experience_totals: DataFrame, utilization_totals: DataFrame):
        super().__init__(None, sources, settings, experience_totals, utilization_totals)

    @cached_property
    def roster(self) -> DataFrame:
        xref = self.sources.group_xref
        listed = xref.where(F.col("system").isin(*self.settings.roster_systems)).select("grpuid").distinct()
        return self._materialize(ident.primary_roster(_as_request(listed, "grpuid"), xref))

    @cached_property
    def checked(self) -> DataFrame:
        undated = self.roster.select("manifest_id", "set_id").distinct().select(
            "*",
            F.lit(None).cast("array<string>").alias("grpnums"),
            *[F.lit(None).cast("string").alias(c) for c in ("fromdate", "thrudate", "title", "failure", "error")],
            F.lit("B").alias("report_type"),
            *[F.lit(True).alias(c) for c in ("valid", "run_separate", "has_experience", "has_utilization")],
        )
        return self._store_requests(rq.reporting_window(undated, self.settings))

    @cached_property
    def groups(self) -> DataFrame:
        return _as_request(self.sources.group_xref, "grpnum").distinct().join(self.checked, ["manifest_id", "set_id"], "left_semi")

    @cached_property
    def scope(self) -> DataFrame:
        return self.checked.select("manifest_id", "set_id", F.lit(0).alias("report_id"), F.col("manifest_id").alias("grpuid"))


CONTENTS = ("title", "roster", "experience", "utilization", "warning")


def book_of(sources: Sources, settings: ReportSettings) -> BookReports:
    """The renewal run over source tables as they are now."""
    return BookReports(sources, settings, presum_experience(sources.experience), presum_utilization(sources.utilization))


def _checksums() -> list[Column]:
    """A checksum for each part of a document's contents; NULL equals NULL."""
    return [F.sha2(F.to_json(F.struct(part)), 256).alias(f"{part}_sum") for part in CONTENTS]


def _store_documents(reports: DataFrame, folder: str) -> DataFrame:
    """Store one document per row as ``<folder>/run=<run>/<part>/<grpuid>.html``."""
    part = F.pmod("manifest_id", F.lit(1000)).cast("string")
    files = reports.select(
        F.col("manifest_id").alias("grpuid"),
        F.concat(F.lit(f"run={new_run()}/"), part).alias("directory"),
        F.concat(F.col("manifest_id").cast("string"), F.lit(".html")).alias("name"),
        report_page().alias("text"),
        *_checksums(),
    )
    keep = ["grpuid", "path", *[f"{part}_sum" for part in CONTENTS]]
    return write_files(files.withColumn("path", F.concat_ws("/", "directory", "name")), folder, keep, ["grpuid"])


def write_book(book: BookReports, folder: str) -> DataFrame:
    """Store one document per customer and list them, with checksums of their
    contents, in ``<folder>/listing``, which each run replaces once all its
    documents are stored. Returns the contents of the documents."""
    reports = book.assembled.checkpoint()
    write_whole_table(_store_documents(reports, folder), f"{folder}/listing")
    return reports.withColumnRenamed("manifest_id", "grpuid").drop(*REPORT_KEY)


def refresh_book(book: BookReports, folder: str) -> DataFrame:
    """Bring the documents that ``write_book`` stored up to date and return those
    that were not: grpuid, and ``changed``, the parts that differ or just 'new'.

    Only these are written; the files of the others stay as they are. The listing
    then names one document for every customer of ``book``.
    """
    reports = book.assembled.checkpoint()
    stored = book.sources.group_xref.sparkSession.read.parquet(f"{folder}/listing").checkpoint()
    differs = [F.when(~F.col(f"now.{part}_sum").eqNullSafe(F.col(f"was.{part}_sum")), F.lit(part)) for part in CONTENTS]
    changed = F.when(F.col("was.grpuid").isNull(), F.array(F.lit("new"))).otherwise(F.array_compact(F.array(*differs)))
    now = reports.select(F.col("manifest_id").alias("grpuid"), *_checksums()).alias("now")
    compared = now.join(stored.alias("was"), F.col("now.grpuid") == F.col("was.grpuid"), "left").select("now.grpuid", changed.alias("changed")).checkpoint()
    outdated = compared.where(F.size("changed") > 0)
    written = _store_documents(reports.join(outdated.select(F.col("grpuid").alias("manifest_id")), "manifest_id", "left_semi"), folder)
    same = stored.join(compared.where(F.size("changed") == 0), "grpuid", "left_semi")
    write_whole_table(same.unionByName(written), f"{folder}/listing")
    return outdated
