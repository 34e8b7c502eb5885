"""Edge cases of the report rules, each on small tables built by the test.

All customer names, numbers and users below are made up for the tests.
"""

import datetime as dt
from decimal import Decimal

from lossrun import jobs
from lossrun.settings import ReportSettings
from tests.conftest import batch

D = Decimal
N1, N2, N3 = "0000000001", "0000000002", "0000000003"


def xrow(system, grpnum, uid, prm=None, prmsys=None, name="ACME"):
    return (system, grpnum, uid, prmsys or system, prm or grpnum, name)


def exp(grpnum, year, prem, claims, lob="AC", desc="Accident", date=None, certs=None):
    p = None if prem is None else D(str(prem))
    c = None if claims is None else D(str(claims))
    return (grpnum, lob, desc, year, p, c, date, certs)


def rows(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_number_in_two_systems_counts_twice(spark, tables):
    src = tables.write(
        xref=[xrow("WYN", N1, 1), xrow("GEN", N1, 1, prm=N1, prmsys="WYN")],
        experience=[exp(N1, 2025, 100, 10)],
        manifests=[batch({"grpnums": [N1], "thrudate": "2025-12-31"})],
    )
    got = rows(jobs.experience_summary(spark, src), "expyr", "earned_premium", "incurred_claims")
    assert got == [(2025, D("200.00"), D("20.00"))]


def test_legacy_system_number_in_totals_not_on_roster(spark, tables):
    src = tables.write(
        xref=[xrow("WYN", N1, 1), xrow("LEG", N2, 2)],
        experience=[exp(N1, 2025, 100, 0), exp(N2, 2025, 50, 0)],
        manifests=[batch({"grpnums": [N1, N2], "thrudate": "2025-12-31", "runSeparate": True})],
    )
    assert rows(jobs.experience_summary(spark, src), "earned_premium") == [(D("150.00"),)]
    assert rows(jobs.report_scope(spark, src), "report_id", "grpuid") == [(-1, 1), (-1, 2), (0, 1)]
    assert rows(jobs.primary_roster(spark, src), "grpuid") == [(1,)]
    assert rows(jobs.roster_gap(spark, src), "grpuid") == [(2,)]
    gap = rows(jobs.consolidation_gap(spark, src), "premium_gap")
    assert gap == [(D("50.00"),)]


def test_years_of_window_and_utilization_ignores_dates(spark, tables):
    src = tables.write(
        xref=[xrow("WYN", N1, 1)],
        experience=[exp(N1, y, 10, 1) for y in (2018, 2019, 2020, 2021)],
        utilization=[(N1, "AC", "Accident", "Fracture", 7)],
        manifests=[batch({"grpnums": [N1], "fromdate": "2019-07-01", "thrudate": "2020-01-01"})],
    )
    assert rows(jobs.experience_summary(spark, src), "expyr") == [(2019,), (2020,)]
    assert rows(jobs.utilization_summary(spark, src), "utilization") == [(7,)]


def test_default_window_discards_from_date(spark, tables):
    src = tables.write(
        xref=[xrow("WYN", N1, 1)],
        manifests=[batch({"grpnums": [N1], "fromdate": "2010-01-01"})],
    )
    settings = ReportSettings(as_of=dt.datetime(2020, 1, 15))
    got = rows(jobs.reporting_window(spark, src, settings), "from_date", "thru_date")
    assert got == [(dt.date(2017, 1, 1), dt.date(2019, 9, 30))]


def test_single_customer_name_overrides_title(spark, tables):
    src = tables.write(
        xref=[xrow("WYN", N1, 1, name="O'HARA/X (GA)"), xrow("GEN", N2, 1, prm=N1, prmsys="WYN", name="OHARA")],
        manifests=[batch({"grpnums": [N1, N2], "title": "Given"}), batch({"grpnums": [N3, "x"]}), batch({"grpnums": [N3]})],
    )
    got = rows(jobs.resolve_title(spark, src), "manifest_id", "title")
    assert got == [(1, "O HARA X "), (2, "Multiple Groups"), (3, "Single Group")]


def test_bucketing_is_per_report(spark, tables):
    src = tables.write(
        xref=[xrow("WYN", N1, 1), xrow("WYN", N2, 2)],
        utilization=[(N1, "DT", "Dental", "Crown", 3), (N2, "DT", "Dental", "Crown", 3), (N1, "DT", "Dental", "Other", 1)],
        manifests=[batch({"grpnums": [N1, N2], "runSeparate": True, "reportType": "U"})],
    )
    got = rows(jobs.bucket_small_counts(spark, src), "report_id", "label", "utilization", "is_other")
    assert got == [(-1, "Crown", 6, False), (-1, "Other", 1, True), (0, "Other", 4, True), (1, "Other", 3, True)]


def test_threshold_is_strict_and_keeps_totals(spark, tables):
    src = tables.write(
        xref=[xrow("WYN", N1, 1)],
        utilization=[
            (N1, "DT", "Dental", "Five", 5),
            (N1, "DT", "Dental", "Four", 4),
            (N1, "DT", "Dental", "Neg", -2),
            (N1, "DT", "Dental", "Zero", 0),
            (N1, "DT", "Dental", "Big", 9),
        ],
        manifests=[batch({"grpnums": [N1], "reportType": "U"})],
    )
    got = rows(jobs.utilization_ranking(spark, src), "position", "label", "utilization")
    assert got == [(1, "Big", 9), (2, "Five", 5), (3, "Other", 2)]


def test_null_keys_dropped_and_all_null_sums_zero(spark, tables):
    src = tables.write(
        xref=[xrow("WYN", N1, 1)],
        experience=[exp(N1, 2025, 10, None), exp(N1, 2025, 5, None), exp(N1, 2025, 7, 7, lob=None)],
        manifests=[batch({"grpnums": [N1], "thrudate": "2025-12-31"})],
    )
    got = rows(jobs.experience_summary(spark, src), "lob", "earned_premium", "incurred_claims")
    assert got == [("AC", D("15.00"), D("0.00"))]


def test_zero_premium_display(spark, tables):
    src = tables.write(
        xref=[xrow("WYN", N1, 1)],
        experience=[exp(N1, 2023, 0, 5), exp(N1, 2024, 0, -5), exp(N1, 2025, 0, 0)],
        manifests=[batch({"grpnums": [N1], "thrudate": "2025-12-31"})],
    )
    got = rows(jobs.experience_display(spark, src), "expyr", "premium_text", "claims_text", "ratio_text")
    assert got == [
        (2023, "$0.00", "$5.00", "inf%"),
        (2024, "$0.00", "$-5.00", "-inf%"),
        (2025, "$0.00", "$0.00", "nan%"),
    ]
    assert all(r["loss_ratio"] is None for r in jobs.loss_ratio(spark, src).collect())


def test_recent_run_cutoff_is_inclusive_and_exact(spark, tables):
    as_of = dt.datetime(2026, 7, 28)
    cutoff = as_of - dt.timedelta(days=183)
    src = tables.write(
        xref=[xrow("WYN", N1, 1)],
        log=[
            (N1, cutoff, "ann"),
            (N1, cutoff - dt.timedelta(seconds=1), "bob"),
            (" " + N1, as_of, "cat"),
            (N1 + "," + N2, as_of, "dan"),
        ],
        manifests=[batch({"grpnums": [N1]}), batch({"grpnums": [N1], "reportType": "E"})],
    )
    got = rows(jobs.latest_run_warning(spark, src), "manifest_id", "warning")
    assert got == [(1, "Report run on 2026-01-26 00:00:00 by ann")]


def test_latest_run_ties_go_to_smallest_user_null_last(spark, tables):
    ts = dt.datetime(2026, 5, 1, 8, 30, 15, 250000)
    src = tables.write(
        xref=[xrow("WYN", N1, 1)],
        log=[(N1, ts, None), (N1, ts, "zed"), (N2, ts, "amy")],
        manifests=[batch({"grpnums": [N1]}), batch({"grpnums": [N1, N2]})],
    )
    got = rows(jobs.latest_run_warning(spark, src), "manifest_id", "warning")
    assert got == [(1, "Report run on 2026-05-01 08:30:15 by zed"), (2, "Report run on 2026-05-01 08:30:15 by amy")]


def test_per_customer_reports_in_ascending_uid(spark, tables):
    src = tables.write(
        xref=[xrow("WYN", N1, 9), xrow("GEN", N2, 4)],
        manifests=[batch({"grpnums": [N1, N2], "runSeparate": True})],
    )
    got = rows(jobs.report_scope(spark, src), "report_id", "grpuid")
    assert got == [(-1, 4), (-1, 9), (0, 4), (1, 9)]


def test_lower_case_type_and_bare_string_list(spark, tables):
    odd = "00'01"
    src = tables.write(
        xref=[xrow("WYN", odd, 1)],
        manifests=[batch({"grpnums": odd, "reportType": "e"}, {"grpnums": [N1], "reportType": " B"})],
    )
    req = rows(jobs.read_requests(spark, src), "set_id", "grpnums", "report_type")
    assert req == [(0, [odd], "e"), (1, [N1], " B")]
    val = rows(jobs.validate_requests(spark, src), "set_id", "report_type", "valid", "failure")
    assert val == [(0, "E", True, None), (1, " B", False, "Unknown Groups")]
    assert rows(jobs.requested_groups(spark, src), "grpnum") == [(odd,)]


def test_validation_order(spark, tables):
    src = tables.write(
        manifests=[
            batch(
                {"title": "no list"},
                {"grpnums": [N1], "reportType": "X"},
                {"grpnums": [N1], "thrudate": "2019-13-01"},
                {"grpnums": [N1], "thrudate": "01/31/2020", "fromdate": "2019-01-01"},
                {"grpnums": [N1], "thrudate": "2020-12-31", "fromdate": "2020"},
                {"grpnums": [N1], "fromdate": "garbage"},
                {"grpnums": []},
            )
        ]
    )
    got = rows(jobs.validate_requests(spark, src), "set_id", "valid", "failure")
    assert got == [
        (0, False, "Unknown Groups"),
        (1, False, "Unknown Groups"),
        (2, False, "Unknown Groups"),
        (3, False, "Could not run REPORTSET"),
        (4, False, "Could not run REPORTSET"),
        (5, True, None),
        (6, True, None),
    ]
    log = rows(jobs.run_log(spark, src), "set_id", "status", "title", "reason")
    assert log[0] == (0, "Failure", "Unknown Groups", "")
    assert log[3] == (3, "Failure", "Single Group", "Could not run REPORTSET")
    assert log[5] == (5, "Success", "Single Group", "")


def test_one_lob_code_two_descriptions_is_one_section(spark, tables):
    src = tables.write(
        xref=[xrow("WYN", N1, 1)],
        experience=[exp(N1, 2025, 10, 1, lob="TL", desc="Term Life "), exp(N1, 2024, 10, 1, lob="TL", desc="Term Life")],
        utilization=[(N1, "TL", "Term Life", "B", 6), (N1, "TL", "Term Life", "A", 6), (N1, "TL", "Term Life ", "C", 9)],
        manifests=[batch({"grpnums": [N1], "thrudate": "2025-12-31"})],
    )
    series = rows(jobs.experience_series(spark, src), "section_no", "section_name", "position", "expyr", "lobdesc")
    assert series == [(1, "Term Life", 1, 2024, "Term Life"), (1, "Term Life", 2, 2025, "Term Life ")]
    ranking = rows(jobs.utilization_ranking(spark, src), "position", "label", "lobdesc")
    assert ranking == [(1, "A", "Term Life"), (2, "B", "Term Life"), (3, "C", "Term Life ")]


def test_single_customer_run_separately_gets_distinct_names(spark, tables):
    src = tables.write(
        xref=[xrow("WYN", N1, 1, name="Café Nórdico")],
        manifests=[batch({"grpnums": [N1], "runSeparate": True})],
    )
    got = rows(jobs.report_name(spark, src), "report_id", "report_name", "report_link")
    assert got == [
        (-1, "260701-091500-0-0-cafe-nordico", "/reports/260701-091500-0-0-cafe-nordico"),
        (0, "260701-091500-0-1-cafe-nordico", "/reports/260701-091500-0-1-cafe-nordico"),
    ]


def test_unknown_number_succeeds_with_empty_sections(spark, tables):
    src = tables.write(xref=[xrow("WYN", N1, 1)], manifests=[batch({"grpnums": ["9999999999"]})])
    docs = jobs.assemble_reports(spark, src).collect()
    assert len(docs) == 1
    assert docs[0]["experience"] == [] and docs[0]["utilization"] == [] and docs[0]["roster"] == []
    assert docs[0]["title"] == "Single Group"
    log = jobs.run_log(spark, src).collect()
    assert [(r["status"], r["report_key"], r["log_id"]) for r in log] == [("Success", "9999999999", "1-0")]


def test_legacy_aggregate_sums_same_number_and_date(spark, tables):
    day = dt.date(2025, 3, 1)
    src = tables.write(
        xref=[xrow("WYN", N1, 1, name="ACME (OH)")],
        experience=[exp(N1, 2025, 10, 1, date=day, certs=3), exp(N1, 2025, 5, None, date=day, certs=None)],
        manifests=[batch({"grpnums": [N1], "thrudate": "2025-12-31", "runSeparate": True})],
    )
    got = rows(jobs.experience_by_group_date(spark, src), "grpnum", "earned_premium", "incurred_claims", "inforce_certs")
    assert got == [(N1, D("15.00"), D("1.00"), 3)]
    legacy = jobs.legacy_experience_run(spark, src).collect()
    assert sorted((r["grpnum"] or "", r["title"]) for r in legacy) == [("", "ACME "), (N1, "ACME ")]


def test_failed_request_has_no_scope_and_one_log_row(spark, tables):
    src = tables.write(
        xref=[xrow("WYN", N1, 1), xrow("WYN", N2, 2)],
        manifests=[batch({"grpnums": [N1, N2], "runSeparate": True, "thrudate": "bad", "fromdate": "2020-01-01"})],
    )
    assert jobs.report_scope(spark, src).count() == 0
    log = jobs.run_log(spark, src).collect()
    assert [(r["report_id"], r["status"], r["reason"], r["report_key"]) for r in log] == [
        (-1, "Failure", "Could not run REPORTSET", f"{N1}, {N2}")
    ]


def test_duplicate_manifests_are_exact_copies(spark, tables):
    body = batch({"grpnums": [N1]})
    src = tables.write(manifests=[body, body, batch({"grpnums": [N1]}) | {"DSN": "x"}, body])
    got = rows(jobs.duplicate_manifests(spark, src), "manifest_id", "first_manifest_id")
    assert got == [(2, 1), (4, 1)]
