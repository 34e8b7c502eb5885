"""Inline report documents: invented ones, with results worked out by hand."""

import json

from lossrun import jobs

GOLDEN = {
    "data": {
        "experience": {
            "LOB": ["VI", "DT", "VI"],
            "LOBDESC": ["Vision", "Dental", "Vision"],
            "EXPYR": [2023, 2022, 2021],
            "EARNEDPREM": [2500, 80.4, 0],
            "INCCLAIMS": [625.5, 120.6, 15],
        },
        "utilization": {
            "LOB": ["DT", "DT", "DT", "DT"],
            "LOBDESC": ["Dental", "Dental", "Dental", "Dental"],
            "BENEFITDESCRIPTION": ["Filling", "Crown", "Bridge", "Filling"],
            "UTILIZATION": [5, 12, 2, 1],
        },
    },
    "title": "Harbour Bakers",
    "fromdate": "2021-03-01",
    "thrudate": "2023-10-31",
    "groupData": {
        "GRPUID": [52, 52],
        "PRMSYSTEM": ["GEN", "GEN"],
        "PRMGRPNUM": ["0000004711", "0000004711"],
        "PRMGRPNAME": ["Harbour Bakers", "Harbour Bakers"],
    },
}

LOWER = {
    "data": {"utilization": {"lob": ["DT"], "lobdesc": ["Dental"], "benefitdescription": ["Crown"], "utilization": [2]}},
    "title": None,
    "groupData": {"grpuid": [7], "prmsystem": ["GEN"], "prmgrpnum": ["7"], "prmgrpname": ["X"], "system": ["GEN"], "grpnum": ["7"]},
}
RAGGED = {"data": {"experience": {"LOB": ["AC", "AC"], "LOBDESC": ["Accident"], "EXPYR": [1, 2], "EARNEDPREM": [1, 2], "INCCLAIMS": [1, 2]}}}
NO_DATA = {"data": {}, "title": "empty"}
NOT_JSON = '{"data": {"experience": '


def test_golden_experience(spark, tables):
    src = tables.write(inline=[GOLDEN])
    got = sorted(
        (r["section_no"], r["lob"], r["section_name"], r["position"], r["expyr"], r["premium_text"], r["claims_text"], r["ratio_text"])
        for r in jobs.inline_experience_series(spark, src).collect()
    )
    assert got == [
        (1, "DT", "Dental", 1, 2022, "$80.40", "$120.60", "150.00%"),
        (2, "VI", "Vision", 1, 2021, "$0.00", "$15.00", "inf%"),
        (2, "VI", "Vision", 2, 2023, "$2,500.00", "$625.50", "25.02%"),
    ]


def test_golden_utilization(spark, tables):
    src = tables.write(inline=[GOLDEN])
    got = sorted(
        (r["section_no"], r["position"], r["label"], r["utilization"])
        for r in jobs.inline_utilization_ranking(spark, src).collect()
    )
    assert got == [(1, 1, "Crown", 12), (1, 2, "Filling", 6), (1, 3, "Other", 2)]


def test_roster_without_system_columns_passes_repeats(spark, tables):
    src = tables.write(inline=[GOLDEN, LOWER])
    got = sorted(
        (r["doc_id"], r["position"], r["system"], r["grpnum"], r["grpuid"], r["prmgrpname"])
        for r in jobs.inline_roster(spark, src).collect()
    )
    assert got == [(1, 0, None, None, 52, "Harbour Bakers"), (1, 1, None, None, 52, "Harbour Bakers"), (2, 0, "GEN", "7", 7, "X")]


def test_quarantine_reasons_and_partition(spark, tables):
    src = tables.write(inline=[GOLDEN, RAGGED, NO_DATA, NOT_JSON, LOWER, "[1, 2]"])
    bad = sorted((r["doc_id"], r["reason"]) for r in jobs.quarantine_inline_reports(spark, src).collect())
    assert bad == [(2, "ragged"), (3, "no data"), (4, "invalid"), (6, "invalid")]
    read = {r["doc_id"] for r in jobs.read_inline_data(spark, src).collect()}
    assert read == {1, 5}
    rows = jobs.read_inline_data(spark, src).where("doc_id = 5").collect()
    assert [(r["section"], r["position"], r["benefitdescription"], r["utilization"], r["expyr"]) for r in rows] == [
        ("utilization", 0, "Crown", 2, None)
    ]


def test_render_inline_report(spark, tables):
    src = tables.write(inline=[GOLDEN, LOWER])
    docs = {r["doc_id"]: r["html"] for r in jobs.render_inline_reports(spark, src).collect()}
    assert set(docs) == {1, 2}
    assert "Harbour Bakers" in docs[1] and "$2,500.00" in docs[1] and "Crown" in docs[1]
    assert docs[1].index("Dental") < docs[1].index("Vision")
    assert "Crown" not in docs[2] and "Other" in docs[2]


def test_every_document_is_read_or_set_aside(spark, tables):
    good = {"LOB": ["VI"], "LOBDESC": ["Vision"], "EXPYR": [2023], "EARNEDPREM": [1], "INCCLAIMS": [1]}
    bodies = [
        {"data": {"experience": {"LOB": "a"}}},
        {"data": {"experience": good, "utilization": [1]}},
        json.dumps({"data": {"experience": good}}) + " trailing",
        {"data": {"experience": good, "utilization": None}},
    ]
    src = tables.write(inline=bodies)
    aside = {r["doc_id"]: r["reason"] for r in jobs.quarantine_inline_reports(spark, src).collect()}
    assert aside == {1: "ragged", 2: "ragged", 3: "invalid"}
    assert {r["doc_id"] for r in jobs.read_inline_data(spark, src).collect()} == {4}
    assert "lobdesc" not in jobs.inline_experience_series(spark, src).columns


def test_only_whole_json_objects_are_read(spark, tables):
    body = json.dumps(LOWER)
    bad = [body + after for after in ("]", "] x", "], [1", "}", " {}", ",1")] + [body.replace('"', "'"), "", "null", f"[{body}]", body.replace("2]", "02]")]
    src = tables.write(inline=[f" \n{body}\t", *bad])
    aside = {r["doc_id"]: r["reason"] for r in jobs.quarantine_inline_reports(spark, src).collect()}
    assert aside == {i: "invalid" for i in range(2, len(bad) + 2)}
