"""Stored outputs: documents and run logs are rerun-safe and read back whole."""

import os

from pyspark.sql import functions as F

from lossrun import jobs
from lossrun.plans.batch import ReportBatch
from lossrun.settings import ReportSettings
from lossrun.sinks.writers import read_documents, read_quarantine, read_run_log, stored_path, write_documents, write_quarantine, write_run_log
from lossrun.sources.manifests import mark_unreadable
from lossrun.sources.tables import Sources, read_table
from lossrun.streaming.manifests import LOG_SCHEMA


def files_under(folder):
    out = {}
    for root, _, names in os.walk(folder):
        for name in names:
            if name.endswith(".html"):
                path = os.path.join(root, name)
                out[os.path.relpath(path, folder)] = os.path.getmtime(path)
    return out


def test_a_repaired_manifest_leaves_the_quarantine(spark, tables, tmp_path):
    folder = str(tmp_path / "quarantine")
    for bodies in (["{", "[]", {"batchdata": []}], [{"batchdata": []}]):
        source = tables.write(manifests=bodies)
        write_quarantine(mark_unreadable(read_table(spark, source, "manifests")), folder)
    assert [r["manifest_id"] for r in read_quarantine(spark, folder).collect()] == [2]


def test_one_manifest_alone_equals_its_rows_in_batch(spark, data_dir):
    source = f"{data_dir}/sf0.01"
    manifests = read_table(spark, source, "manifests")
    sources = Sources.from_dir(spark, source)
    full = ReportBatch(manifests, sources).run_log
    for mid in [r[0] for r in manifests.select("manifest_id").orderBy("manifest_id").limit(3).collect()]:
        alone = ReportBatch(manifests.where(F.col("manifest_id") == mid), sources).run_log
        assert sorted(alone.collect()) == sorted(full.where(F.col("manifest_id") == mid).collect())


def test_jobs_write_under_output_dir(spark, data_dir, tmp_path):
    settings = ReportSettings(output_dir=str(tmp_path / "out"))
    listing = jobs.write_reports(spark, f"{data_dir}/sf0.001", settings)
    assert listing.count() > 0
    assert os.path.isdir(tmp_path / "out" / "reports")


def test_legacy_job_stores_one_document_per_request(spark, data_dir, tmp_path):
    settings = ReportSettings(output_dir=str(tmp_path / "out"))
    jobs.legacy_experience_run(spark, f"{data_dir}/sf0.001", settings)
    valid = ReportBatch.from_dir(spark, f"{data_dir}/sf0.001").valid
    requests = valid.where("has_experience").collect()
    stored = []
    for root, _, names in os.walk(tmp_path / "out" / "legacy"):
        stored += [n for n in names if n.startswith("legacy-") and n.endswith(".html")]
    assert len(stored) == len(requests) > 0


def test_long_and_changed_titles(spark, tmp_path):
    schema = "manifest_id long, set_id int, report_id int, file_name string, html string"
    long = "1-" + "a_" * 99 + "." + "b" * 400 + ".html"
    for docs in ([(1, 0, -1, long, "x"), (2, 0, -1, "old.html", "y")], [(2, 0, -1, "new.html", "z")]):
        table = spark.createDataFrame(docs, schema)
        write_documents(table, str(tmp_path), table)
    stored = {r["file_name"]: r["html"] for r in read_documents(spark, str(tmp_path)).collect()}
    assert stored == {long: "x", "new.html": "z"}
    path = spark.range(1).select(stored_path(F.lit(long))).first()[0]
    assert path.replace("/", "") == long and all(len(p) <= 255 and p[0] not in "._" for p in path.split("/"))


def test_totals_forget_years_that_left_the_source(spark, tables, tmp_path):
    settings = ReportSettings(output_dir=str(tmp_path / "out"))
    row = lambda year: ("0000000001", "VI", "Vision", year, None, None, None, None)
    for years in ([2020, 2021], [2021]):
        source = tables.write(experience=[row(y) for y in years])
        assert sorted(r["expyr"] for r in jobs.presum_experience(spark, source, settings).collect()) == years


def test_nothing_stored_yet(spark, tmp_path):
    assert read_documents(spark, str(tmp_path)).count() == read_run_log(spark, str(tmp_path), LOG_SCHEMA).count() == 0
