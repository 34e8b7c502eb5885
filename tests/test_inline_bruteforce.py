"""Inline-document queries against a plain-Python reading of the same tables."""

import json
import math
import os

import pyarrow.parquet as pq
import pytest

from lossrun import jobs

FOLDERS = ["sf0.01", "odd"]


def documents(folder):
    table = pq.read_table(f"{folder}/inline_reports.parquet").to_pylist()
    return [(r["doc_id"], r["body"]) for r in table]


def section_columns(section):
    return {k.lower(): v for k, v in section.items()}


def classify(body):
    try:
        doc = json.loads(body)
    except ValueError:
        return "invalid", None
    if not isinstance(doc, dict):
        return "invalid", None
    data = doc.get("data") if isinstance(doc.get("data"), dict) else {}
    sections = {name: data.get(name) for name in ("experience", "utilization") if isinstance(data.get(name), dict)}
    if not sections:
        return "no data", None
    for section in sections.values():
        if len({len(v) if isinstance(v, list) else None for v in section.values()}) > 1:
            return "ragged", None
    return None, (doc, sections)


@pytest.fixture(params=FOLDERS)
def folder(request, data_dir):
    path = f"{data_dir}/{request.param}"
    if not os.path.isdir(path):
        pytest.skip(f"{path} not present")
    return path


def test_quarantine_and_rows_match_python(spark, folder):
    expected_bad, expected_rows = [], []
    for doc_id, body in documents(folder):
        reason, parsed = classify(body)
        if reason:
            expected_bad.append((doc_id, reason))
            continue
        for name, section in parsed[1].items():
            cols = section_columns(section)
            n = max((len(v) for v in cols.values()), default=0)
            for i in range(n):
                expected_rows.append((doc_id, name, i, cols.get("lob", [None] * n)[i], cols.get("lobdesc", [None] * n)[i]))
    got_bad = sorted((r["doc_id"], r["reason"]) for r in jobs.quarantine_inline_reports(spark, folder).collect())
    assert got_bad == sorted(expected_bad)
    got_rows = sorted(
        (r["doc_id"], r["section"], r["position"], r["lob"], r["lobdesc"]) for r in jobs.read_inline_data(spark, folder).collect()
    )
    assert got_rows == sorted(expected_rows)


def money(x):
    return "$nan" if x is None or (isinstance(x, float) and math.isnan(x)) else "${:,.2f}".format(x)


def ratio(p, c):
    if p is None or c is None:
        return "nan%"
    if p == 0:
        return "inf%" if c > 0 else "-inf%" if c < 0 else "nan%"
    return "{:,.2%}".format(c / p)


def test_experience_text_matches_python_formatting(spark, folder):
    expected = []
    for doc_id, body in documents(folder):
        reason, parsed = classify(body)
        if reason or "experience" not in parsed[1]:
            continue
        cols = section_columns(parsed[1]["experience"])
        n = len(cols.get("lob", []))
        for i in range(n):
            p = cols.get("earnedprem", [None] * n)[i]
            c = cols.get("incclaims", [None] * n)[i]
            p = None if p is None else float(p)
            c = None if c is None else float(c)
            expected.append((doc_id, cols["lob"][i], cols["expyr"][i], money(p), money(c), ratio(p, c)))
    got = [
        (r["doc_id"], r["lob"], r["expyr"], r["premium_text"], r["claims_text"], r["ratio_text"])
        for r in jobs.inline_experience_series(spark, folder).collect()
    ]
    assert sorted(got) == sorted(expected)
