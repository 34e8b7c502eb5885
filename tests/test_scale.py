"""Work that grows with busy numbers and long documents is shared and stored once."""

import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from lossrun import jobs
from lossrun.operators import audits
from lossrun.operators.spread import ROWS_PER_TASK, join_spread, parts_for
from lossrun.operators.utilization import presum_utilization
from lossrun.sinks.writers import _file_writer


@pytest.mark.parametrize("most_pairs", [1, 7, 10**6])
def test_pairs_of_a_busy_number_are_shared_and_complete(spark, most_pairs):
    few = spark.createDataFrame([("A", i % 5) for i in range(20)] + [("B", 1), ("C", 2), (None, 3)], "grpnum string, request int")
    many = spark.createDataFrame([("A", i % 30) for i in range(60)] + [("B", 1), ("B", 1), ("D", 2), (None, 3)], "grpnum string, fact int")
    found = join_spread(few, many, ["grpnum"], most_pairs)
    assert found.columns == ["grpnum", "request", "fact"]
    assert Counter(map(tuple, found.collect())) == Counter(map(tuple, few.join(many, "grpnum").collect()))
    if most_pairs == 7:
        plan = found._jdf.queryExecution().executedPlan().toString()
        assert re.search(r"SortMergeJoin \[grpnum#\d+, piece", plan)


@pytest.mark.parametrize("job, key", [(jobs.scoped_experience, "grpnum#\\d+, expyr"), (jobs.scoped_utilization, "grpnum"), (jobs.recent_runs, "grplist")])
def test_rows_of_busy_numbers_are_made_in_pieces(spark, data_dir, job, key):
    plan = job(spark, f"{data_dir}/sf0.001")._jdf.queryExecution().executedPlan().toString()
    assert re.search(rf"SortMergeJoin \[{key}#\d+, piece", plan)


@pytest.mark.parametrize("job", [jobs.bucket_small_counts, jobs.disclosed_small_counts, jobs.utilization_ranking, jobs.utilization_summary])
def test_reports_are_dealt_before_their_usage_is_summed(spark, data_dir, job):
    plan = job(spark, f"{data_dir}/sf0.001")._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"Exchange .*REPARTITION_BY_NUM.*\n\W*Project .*\n\W*\w*Join", plan)


@pytest.mark.parametrize("job", [jobs.disclosed_small_counts, jobs.utilization_ranking, jobs.utilization_summary])
def test_usage_is_dealt_before_it_is_summed_per_number(spark, data_dir, job):
    plan = job(spark, f"{data_dir}/sf0.001")._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"HashAggregate.*\n\W*Exchange .*REPARTITION_BY_NUM.*\n\W*BroadcastHashJoin \[grpnum.*LeftSemi", plan)


def test_parts_of_the_usage_grow_with_its_rows(spark):
    usage = spark.createDataFrame([("A", "L", "l", "b", 2), ("A", "L", "l", "b", None), ("A", "L", "l", "c", None), ("B", "L", None, "b", 1)], "grpnum string, lob string, lobdesc string, benefitdescription string, utilization bigint")
    summed = presum_utilization(usage, 2 * ROWS_PER_TASK)
    assert {tuple(r) for r in summed.collect()} == {("A", "L", "l", "b", 2, 2), ("A", "L", "l", "c", 0, 1)}
    assert re.search(r"Exchange hashpartitioning\(grpnum#\d+, lob.*, 2\), REPARTITION_BY_NUM", summed._jdf.queryExecution().executedPlan().toString())


def test_printed_benefits_are_sorted_once(spark, data_dir):
    plan = jobs.utilization_ranking(spark, f"{data_dir}/sf0.001")._jdf.queryExecution().executedPlan().toString()
    assert len(re.findall(r"\bSort \[manifest_id#\d+L? ASC[^,]*, set_id[^,]*, report_id[^,]*, lob", plan)) == 1


def test_unmapped_numbers_are_found_without_sorting_them(spark):
    xref = spark.createDataFrame([("A",), ("A",), (None,)], "grpnum string")
    experience = spark.createDataFrame([("A",), ("B",), ("B",), ("A ",), (None,)], "grpnum string")
    utilization = spark.createDataFrame([("B",), ("C",), ("A",)], "grpnum string")
    found = audits.unmapped_fact_numbers(xref, experience, utilization)
    rows = {("experience", "B", 2), ("experience", "A ", 1), ("experience", None, 1), ("utilization", "B", 1), ("utilization", "C", 1)}
    assert Counter(map(tuple, found.collect())) == Counter(rows)
    assert not re.search(r"Join|Sort", found._jdf.queryExecution().executedPlan().toString())


def test_postings_are_dealt_before_their_copies_are_counted(spark):
    columns = "grpnum string, lob string, lobdesc string, expyr int, earnedprem decimal(18,2), incclaims decimal(18,2), incurred_date date, inforce_certs bigint"
    row = lambda number, certs: (number, "L", None, 2024, None, None, None, certs)
    experience = spark.createDataFrame([row("A", 1), row("A", 1), row("A", 2), row("B", None), row("B", None), row("B", None)], columns)
    found = audits.duplicate_fact_rows(experience)
    assert {(r.grpnum, r.inforce_certs, r.copies) for r in found.collect()} == {("A", 1, 2), ("B", None, 3)}
    assert re.search(r"HashAggregate.*\n\W*Exchange .*REPARTITION_BY_NUM", found._jdf.queryExecution().executedPlan().toString())


def test_parts_grow_with_the_rows_up_to_a_limit():
    assert [parts_for(rows, 10) for rows in (0, 10, 11, 1990, 10**9)] == [1, 1, 2, 199, 200]


def test_requests_share_the_sums_of_a_number(spark, data_dir):
    """The sums are made before the requests take them, and not once per request."""
    plan = jobs.experience_by_group_date(spark, f"{data_dir}/sf0.001")._jdf.queryExecution().optimizedPlan().toString()
    assert plan.startswith("Project")


def test_rates_go_to_the_cells(spark, data_dir):
    plan = jobs.rating_relativities(spark, f"{data_dir}/sf0.001")._jdf.queryExecution().executedPlan().toString()
    assert not re.search(r"SortMergeJoin \[lob#\d+, expyr", plan)


def test_legacy_rows_and_documents_are_stored_once(spark, data_dir, monkeypatch):
    stored, frame = [], type(spark.range(1))
    checkpoint = frame.checkpoint
    monkeypatch.setattr(frame, "checkpoint", lambda df, *args, **named: stored.append(df.columns) or checkpoint(df, *args, **named))
    rows = jobs.legacy_experience_run(spark, f"{data_dir}/sf0.001")
    assert rows.inputFiles() and rows.where(F.col("grpnum").isNull()).count()
    assert stored and not any("html" in columns for columns in stored)


def test_documents_are_written_one_by_one(tmp_path):
    taken = []

    def rows():
        for name in "ab":
            taken.append(name)
            yield {"directory": "d", "name": name, "text": "é", "k": 1}

    written = _file_writer(str(tmp_path), ["k"])(rows())
    assert next(written) == (1, 2) and taken == ["a"]
    assert (tmp_path / "d" / "a").read_text("utf-8") == "é"
    assert list(written) == [(1, 2)]
