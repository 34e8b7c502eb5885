"""The renewal run, the legacy documents and the disclosure audit."""

import json
import os
from decimal import Decimal

from pyspark.sql import functions as F

from lossrun import jobs
from lossrun.plans.batch import ReportBatch
from lossrun.settings import ReportSettings
from lossrun.sources.tables import Sources
from tests.conftest import batch


def test_book_equals_requesting_every_customer(spark, data_dir, tmp_path):
    source = f"{data_dir}/sf0.001"
    sources = Sources.from_dir(spark, source)
    numbers = sources.group_xref.groupBy("grpuid").agg(F.collect_set("grpnum").alias("n")).orderBy("grpuid").collect()
    body = json.dumps({"batchdata": [{"grpnums": r.n, "reportType": "B", "runSeparate": True} for r in numbers]})
    manifests = spark.createDataFrame([(1, None, "tester", body)], "manifest_id long, received_at timestamp_ntz, uploaded_by string, body string")
    requested = ReportBatch(manifests, sources)
    own = requested.scope.where("report_id >= 0")
    asked = spark.createDataFrame([(i, r.grpuid) for i, r in enumerate(numbers)], "set_id int, grpuid long")
    expected = requested.assembled.join(own, ["manifest_id", "set_id", "report_id"]).join(asked, ["set_id", "grpuid"])

    settings = ReportSettings(output_dir=str(tmp_path))
    for _ in range(2):
        book = jobs.book_reports(spark, source, settings)
    assert sorted(map(str, book.collect())) == sorted(map(str, expected.select(*book.columns).collect()))
    (listing,) = (p for p, _, _ in os.walk(tmp_path / "book_reports") if p.endswith("listing"))
    stored = spark.read.parquet(listing).collect()
    assert sorted(r.grpuid for r in stored) == sorted(r.grpuid for r in book.collect())
    assert all(os.path.getsize(f"{listing}/../{r.path}") == r.n_bytes for r in stored)


def test_refresh_writes_only_what_changed(spark, tables, tmp_path):
    number = lambda n: f"000000000{n}"
    xref = [("WYN", number(n), n, "WYN", number(n), f"Customer {n}") for n in (1, 2, 3, 4)]
    fact = lambda n, premium: (number(n), "VI", "Vision", 2025, Decimal(premium), Decimal(50), None, None)
    settings = ReportSettings(output_dir=str(tmp_path))
    source = tables.write(xref=xref[:3], experience=[fact(n, 100) for n in (1, 2, 3)])
    jobs.book_reports(spark, source, settings)
    files = lambda: {p.name: (p.parent, p.stat().st_mtime_ns) for p in sorted(tmp_path.glob("book_reports/**/*.html"))}
    before = files()
    renamed = ("WYN", number(2), 2, "WYN", number(2), "Renamed")
    unprinted = (number(1), "VI", "Vision", 2025, Decimal(0), Decimal(0), None, None)
    source = tables.write(xref=[xref[0], renamed, *xref[2:]], experience=[fact(1, 100), unprinted, fact(2, 100), fact(3, 70)])
    changed = {r.grpuid: r.changed for r in jobs.refresh_book_reports(spark, source, settings).collect()}
    assert changed == {2: ["title", "roster"], 3: ["experience"], 4: ["new"]}
    after = files()
    assert after["1.html"] == before["1.html"] and all(after[f"{n}.html"] != before.get(f"{n}.html") for n in (2, 3, 4))
    (listing,) = (p for p in tmp_path.glob("book_reports/*/listing"))
    stored = {r.grpuid: (listing.parent / r.path).read_text() for r in spark.read.parquet(str(listing)).collect()}
    assert sorted(stored) == [1, 2, 3, 4] and "Renamed" in stored[2] and "$70.00" in stored[3]
    assert jobs.refresh_book_reports(spark, source, settings).count() == 0


def test_legacy_documents(spark, tables, tmp_path):
    xref = [("WYN", "0000000001", 7, "WYN", "0000000001", "Harbour Bakers")]
    facts = [("0000000001", "VI", "Vision", 2025, Decimal(100), Decimal(50), None, None)]
    requests = [{"grpnums": ["0000000001"], "title": "A < B & C"}, {"grpnums": ["5"], "reportType": "E"}, {"grpnums": ["5"], "reportType": "U"}]
    source = tables.write(xref=xref, experience=facts, manifests=[batch(*requests)])
    listed = jobs.legacy_documents(spark, source, ReportSettings(output_dir=str(tmp_path / "out"))).orderBy("set_id").collect()
    assert [(r.set_id, r.title, r.n_sections, r.n_lines) for r in listed] == [(0, "A < B & C", 1, 0), (1, "Unknown Group", 0, 0)]
    (folder,) = (tmp_path / "out" / "legacy").iterdir()
    text = (folder / listed[0].file_name).read_text()
    assert "<h1>A &lt; B &amp; C</h1><p>2024-01-01 through 2026-03-31</p>" in text and "$100.00" in text
    assert (folder / listed[1].file_name).exists()


def test_disclosed_small_counts(spark, tables):
    xref = [("WYN", str(n), n, "WYN", str(n), f"Customer {n}") for n in (1, 2, 3)] + [("LEG", "4", 4, "WYN", "9", "No primary")]
    counts = {"Lenses": (10, 7, 3, None), "Frames": (10, 2, 3, 9), "Exams": (8, 8, 0, None), "Other": (9, 9, 2, None), "Visits": (6, 6, 6, 4), "Repairs": (6, 6, 6, 5)}
    usage = [(str(i + 1), "VI", "Vision", name, c) for name, row in counts.items() for i, c in enumerate(row) if c is not None]
    three, four = {"grpnums": ["1", "2", "3"], "runSeparate": True}, {"grpnums": ["1", "2", "3", "4"], "runSeparate": True}
    source = tables.write(xref=xref, utilization=usage, manifests=[batch(three, four, three | {"runSeparate": False}, {"grpnums": ["3"], "runSeparate": True})])
    found = {(r.set_id, r.benefitdescription, r.grpuid, r.utilization) for r in jobs.disclosed_small_counts(spark, source).collect()}
    assert found == {(0, "Lenses", 3, 3), (1, "Visits", 4, 4)}
