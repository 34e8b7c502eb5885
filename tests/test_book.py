"""Directories, cross-tabs and whole-book figures on small invented tables."""

import datetime as dt
import re
from collections import defaultdict
from decimal import Decimal

import pytest

from lossrun import jobs
from lossrun.operators.experience import book_experience_by_uid, presum_experience
from lossrun.operators.rating import capped_postings
from lossrun.operators.utilization import recent_runs
from lossrun.plans import batch as batch_plan
from lossrun.sources.tables import read_table
from tests.conftest import batch

XREF = [
    ("WYN", "0000000001", 7, "WYN", "0000000001", "Harbour Bakers (OH)"),
    ("LEG", "0000000002", 7, "WYN", "0000000001", "Harbour Bakers"),
    ("GEN", "0000000003", 8, "GEN", "0000000003", "Mill / Co"),
    ("LEG", "0000000003", 8, "GEN", "0000000003", "Mill / Co"),
]


def posting(number, lob, year, premium, claims, lobdesc="Vision"):
    return (number, lob, lobdesc, year, Decimal(premium), Decimal(claims), None, None)


EXPERIENCE = [
    posting("0000000001", "VI", 2022, 100, 50),
    posting("0000000002", "VI", 2023, 300, 60),
    posting("0000000003", "VI", 2022, 200, 180),
    posting("0000000003", "VI", 2023, 200, 140),
    posting("0000000003", "VI", 2023, 40, 4, None),
    posting("9999999999", "VI", 2023, 10, 1),
]
REQUESTS = batch({"grpnums": ["0000000001", "0000000003"], "runSeparate": True, "reportType": "B", "fromdate": "2022-01-01", "thrudate": "2023-12-31"})


@pytest.fixture
def source(tables):
    usage = [("0000000001", "VI", "Vision", "Lenses", 4), ("0000000003", "VI", "Vision", "Lenses", 10)]
    log = [("1, 0000000003", dt.datetime(2026, 2, 1), "ann"), ("0000000003", dt.datetime(2026, 2, 1), "ann")]
    return tables.write(xref=XREF, experience=EXPERIENCE, utilization=usage, log=log, manifests=[REQUESTS])


def test_experience_matrix(spark, source):
    """Number 3 is listed twice, so its postings count twice."""
    figures = {
        -1: [("$500.00", "$410.00", "82.00%"), ("$700.00", "$340.00", "48.57%")],
        0: [("$100.00", "$50.00", "50.00%"), ("$300.00", "$60.00", "20.00%")],
        1: [("$400.00", "$360.00", "90.00%"), ("$400.00", "$280.00", "70.00%")],
    }
    measures = ("Earned Premium", "Incurred Claims", "Loss Ratio")
    expected = [(1, 0, report, "VI", name, 1, "Vision", [(2022, old[i]), (2023, new[i])]) for report, (old, new) in figures.items() for i, name in enumerate(measures)]
    found = [(*r[:7], [tuple(cell) for cell in r["cells"]]) for r in jobs.experience_matrix(spark, source).collect()]
    assert sorted(found) == sorted(expected)


def test_facts_in_scope_count_once_per_copy_and_listing(spark, tables):
    """A posting and a usage row stored twice, on a number listed twice."""
    fact, usage = posting("0000000003", "VI", 2023, 200, 140), ("0000000003", "VI", "Vision", "Lenses", 10)
    others = [posting("0000000003", "VI", 2021, 1, 1), posting("0000000004", "VI", 2023, 1, 1)]
    source = tables.write(xref=XREF, experience=[fact, fact, *others], utilization=[usage, usage], manifests=[REQUESTS])
    experience = [tuple(r) for r in jobs.scoped_experience(spark, source).collect()]
    assert sorted(experience) == sorted([(1, 0, report, 8, *fact[:6]) for report in (-1, 1)] * 4)
    utilization = [tuple(r) for r in jobs.scoped_utilization(spark, source).collect()]
    assert sorted(utilization) == sorted([(1, 0, report, 8, *usage) for report in (-1, 1)] * 4)


def test_group_directory(spark, tables):
    unnamed = ("WYN", "0000000001", 7, "WYN", "0000000001", None)
    source = tables.write(xref=[*XREF, unnamed, XREF[0]], manifests=[REQUESTS])
    found = {r["prmgrpnum"]: (r["manifest_id"], r["set_id"], [tuple(x) for x in r["records"]], r["n_records"]) for r in jobs.group_directory(spark, source).collect()}
    baker, mill = (*XREF[0][:5], "Harbour Bakers "), (*XREF[2][:5], "Mill   Co")
    assert found == {"0000000001": (1, 0, [unnamed, baker, baker], 3), "0000000003": (1, 0, [mill], 1)}


def test_customer_directory(spark, source):
    customers = {r["grpuid"]: r for r in jobs.customer_numbers(spark, source).collect()}
    assert [tuple(n) for n in customers[7]["numbers"]] == [("LEG", "0000000002"), ("WYN", "0000000001")]
    assert (customers[8]["primary_system"], customers[8]["primary_grpnum"]) == ("GEN", "0000000003")


def test_run_log_view(spark, source):
    rows = sorted(jobs.run_log_view(spark, source).collect(), key=lambda r: r["position"])
    assert [r["shown_key"] for r in rows] == ["0000000001, 0000000003", "GUID: 7", "GUID: 8"]
    assert "by ann" in rows[0]["warnings_text"]


def test_quantiles(spark, source):
    ratios = {(r["expyr"], r["q"]): (r["lob"], r["value"], r["n_customers"]) for r in jobs.loss_ratio_quantiles(spark, source).collect()}
    values = {2022: (0.5, 0.9), 2023: (0.2, 0.7)}
    assert ratios == {(year, q): ("VI", pair[q > 0.5], 2) for year, pair in values.items() for q in (0.25, 0.5, 0.75, 0.95)}
    usage = {r["q"]: (r["lob"], r["value"], r["n_customers"]) for r in jobs.benefit_usage_quantiles(spark, source).collect()}
    assert usage == {0.5: ("VI", 4, 2), 0.9: ("VI", 20, 2), 0.99: ("VI", 20, 2)}


def test_report_history(spark, source):
    rows = {(r["grpnum"], r["report_id"]): r["requested"] for r in jobs.report_history(spark, source).collect()}
    one, two, three = "0000000001", "0000000002", "0000000003"
    assert rows == {(one, -1): True, (two, -1): False, (three, -1): True, (one, 0): True, (two, 0): False, (three, 1): True}


def test_updated_utilization_log(spark, source):
    upload = dt.datetime(2026, 7, 1, 9, 15)
    expected = {(n, t, u) for n in ("0000000001", "0000000003") for t, u in ((dt.datetime(2026, 2, 1), "ann"), (upload, "tester"))}
    for _ in range(2):
        rows = [tuple(r) for r in jobs.update_utilization_log(spark, source).collect()]
        assert set(rows) == expected and len(rows) == 4


def test_book_ties_out(spark, source):
    rows = {(r["expyr"], r["measure"]): tuple(map(int, r[3:])) for r in jobs.book_tie_out(spark, source).collect()}
    assert rows == {
        (2022, "premium"): (300, 0, 0, 200, 500),
        (2022, "claims"): (230, 0, 0, 180, 410),
        (2023, "premium"): (550, 10, 40, 200, 700),
        (2023, "claims"): (205, 1, 4, 140, 340),
    }


def test_credible_loss_ratio(spark, source):
    """Against the formulas worked out over plain lists."""
    cells = {7: [(100, 50), (300, 60)], 8: [(400, 360), (400, 280)]}
    w = {g: sum(p for p, _ in c) for g, c in cells.items()}
    x = {g: sum(c for _, c in cs) / w[g] for g, cs in cells.items()}
    total = sum(w.values())
    mean = sum(w[g] * x[g] for g in w) / total
    v = sum(p * (c / p - x[g]) ** 2 for g, cs in cells.items() for p, c in cs) / 2
    a = (sum(w[g] * (x[g] - mean) ** 2 for g in w) - v) / (total - sum(k * k for k in w.values()) / total)
    z = {g: a * w[g] / (a * w[g] + v) for g in w}
    line = sum(z[g] * x[g] for g in z) / sum(z.values())
    for r in jobs.credible_loss_ratio(spark, source).collect():
        g = r["grpuid"]
        assert (r["loss_ratio"], r["credibility"], r["line_ratio"]) == pytest.approx((x[g], z[g], line))
        assert r["credible_ratio"] == pytest.approx(z[g] * x[g] + (1 - z[g]) * line)


def test_look_back_does_not_depend_on_the_host(spark, monkeypatch):
    import time

    monkeypatch.setenv("TZ", "America/New_York")
    time.tzset()
    try:
        cutoff = dt.datetime(2026, 1, 26)
        log = spark.sql("select '1' grplist, timestamp_ntz'2026-01-26 00:00:00' runts, 'ann' username")
        groups = spark.sql("select 1L manifest_id, 0 set_id, '1' grpnum")
        assert recent_runs(groups, log, cutoff).count() == 1
    finally:
        monkeypatch.undo()
        time.tzset()


def test_json_bodies_are_judged_exactly(spark, tables):
    whole = '{"batchdata": [{"grpnums": ["1"]}]}'
    bodies = [whole, whole + " x", whole + whole, '{"a": 1, "a": 2, ' + whole[1:], '{"batchdata": [{"grpnums": ["1", null]}, {"grpnums": [null]}]}', ""]
    source = tables.write(manifests=bodies)
    assert {r["manifest_id"] for r in jobs.quarantine_manifests(spark, source).collect()} == {2, 3, 6}
    lists = {(r["manifest_id"], r["set_id"]): r["grpnums"] for r in jobs.read_requests(spark, source).collect()}
    assert lists == {(1, 0): ["1"], (4, 0): ["1"], (5, 0): None, (5, 1): None}


def test_customers_are_looked_up_once(spark, source):
    for job in (jobs.run_log, jobs.render_reports):
        plan = job(spark, source)._jdf.queryExecution().optimizedPlan().toString()
        assert len(re.findall(r"Relation \[system", plan)) <= 3


def test_facts_are_filtered_before_they_are_summed(spark, source):
    plan = jobs.loss_ratio(spark, source)._jdf.queryExecution().optimizedPlan().toString()
    assert re.search(r"Aggregate \[grpnum.*\n(.*Project.*\n)*.*Join LeftSemi", plan)


def test_many_numbers_give_the_same_figures(spark, data_dir, monkeypatch):
    """Facts are filtered by the batch's numbers only while these are few."""
    jobs_over_facts = (jobs.loss_ratio, jobs.bucket_small_counts, jobs.experience_by_group_date)
    results = lambda: [sorted(job(spark, f"{data_dir}/sf0.001").collect()) for job in jobs_over_facts]
    few = results()
    monkeypatch.setattr(batch_plan, "MOST_SENT_NUMBERS", 0)
    assert results() == few and all(few)


def test_suggested_numbers(spark, tables):
    """One typing error of each kind, invented for the test."""
    listed = ["0000012345", "0000012354", "0000099999", "AB12", "é1"]
    typed = {
        " 12345 ": [("0000012345", 0)],
        "0000012346": [("0000012345", 1)],
        "000012345": [("0000012345", 0)],
        "00000912345": [("0000012345", 1)],
        "0000021345": [("0000012345", 1)],
        "0000012344": [("0000012345", 1), ("0000012354", 1)],
        "AB1": [("AB12", 1)],
        "BA12": [("AB12", 1)],
        "e1": [("é1", 1)],
        "ab12": [],
        "": [],
    }
    facts = [posting(n, "VI", 2023, 1, 1) for n in [*typed, *listed, "AB1"]]
    source = tables.write(xref=[("WYN", n, 1, "WYN", n, "X") for n in listed], experience=facts, utilization=[("AB1", "VI", "Vision", "Lenses", 1)], manifests=[batch({"grpnums": ["AB1", "AB1"]}, {"grpnums": ["AB1"]}, {"grpnums": ["AB1"], "reportType": "X"})])
    found = jobs.suggest_numbers(spark, source).collect()
    assert sorted((r["grpnum"], r["suggested_grpnum"], r["distance"]) for r in found) == sorted((n, *s) for n, near in typed.items() for s in near)
    assert {(r["n_rows"], r["n_requests"]) for r in found if r["grpnum"] == "AB1"} == {(3, 2)}


def test_benefit_use_against_the_rest_of_the_book(spark, tables):
    usage = [("0000000001", "VI", "Vision", "Lenses", 6), ("0000000001", "VI", "Eyes", "Lenses", 2), ("0000000001", "VI", "Vision", "Other", 12)]
    usage += [("0000000003", "VI", "Vision", "Lenses", 2), ("0000000003", "VI", "Vision", "Frames", 6), ("0000000001", "DT", "Dental", "Crown", 5)]
    found = {tuple(r[:3]): tuple(r[3:]) for r in jobs.benefit_use_vs_book(spark, tables.write(xref=XREF, utilization=usage)).collect()}
    assert found == {(7, "VI", "Lenses"): (8, 0.25, 5.0, 1.6), (8, "VI", "Frames"): (12, 0.0, 0.0, None), (7, "DT", "Crown"): (5, None, None, None)}


def test_relativities_balance_every_level(spark, data_dir):
    source = f"{data_dir}/sf0.001"
    rows = jobs.rating_relativities(spark, source).collect()
    relativity = {(r["kind"], r["level"]): r["relativity"] for r in rows}
    postings = capped_postings(read_table(spark, source, "experience"))
    book = book_experience_by_uid(read_table(spark, source, "group_xref"), presum_experience(postings))
    cells = book.groupBy("grpuid", "lob", "expyr").agg({"earned_premium": "sum", "incurred_claims": "sum"}).collect()
    cells = [(str(u), lob, str(y), float(p), float(c)) for u, lob, y, p, c in cells if p > 0 and c >= 0]
    ratio = sum(c[4] for c in cells) / sum(c[3] for c in cells)
    for at, kind in enumerate(("customer", "line", "year")):
        actual, expected, premium = defaultdict(float), defaultdict(float), defaultdict(float)
        for cell in cells:
            premium[cell[at]] += cell[3]
            actual[cell[at]] += cell[4]
            expected[cell[at]] += cell[3] * ratio * relativity["customer", cell[0]] * relativity["line", cell[1]] * relativity["year", cell[2]]
        assert dict(expected) == pytest.approx(actual, rel=1e-3)
        assert {(r["level"], float(r["earned_premium"]), float(r["incurred_claims"])) for r in rows if r["kind"] == kind} == {(k, round(premium[k], 2), round(actual[k], 2)) for k in actual}
        if kind != "customer":
            assert sum(premium[k] * relativity[kind, k] for k in premium) == pytest.approx(sum(premium.values()))


def test_relativities_without_claims_and_without_facts(spark, tables):
    source = tables.write(xref=XREF, experience=[posting("0000000001", "VI", 2022, 100, 0), posting("0000000003", "VI", 2022, 50, 300_000), posting("0000000003", "DT", 2022, 5, 0)])
    found = {(r["kind"], r["level"]): (int(r["incurred_claims"]), round(r["relativity"], 3)) for r in jobs.rating_relativities(spark, source).collect()}
    assert {k: v[0] for k, v in found.items()} == {("customer", "7"): 0, ("customer", "8"): 500_000, ("line", "VI"): 500_000, ("line", "DT"): 0, ("year", "2022"): 500_000}
    assert found["customer", "7"][1] == found["line", "DT"][1] == 0 and found["year", "2022"][1] == 1
    assert jobs.rating_relativities(spark, tables.write(xref=XREF)).count() == 0
