"""Plan shape: no Cartesian products, no row-at-a-time Python, filters pushed
into scans, and a plan that does not grow with the number of requests."""

import re

from pyspark.sql import functions as F
from hypothesis import given, settings
from hypothesis import strategies as st

from lossrun import jobs
from lossrun.operators.utilization import bucket_small_counts
from lossrun.plans.batch import ReportBatch
from lossrun.sources.tables import Sources, read_table


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_flagship_plan_has_no_cartesian_or_row_udf(spark, data_dir):
    text = plan_text(jobs.loss_ratio(spark, f"{data_dir}/sf0.001"))
    assert "CartesianProduct" not in text and "BroadcastNestedLoopJoin" not in text
    assert "BatchEvalPython" not in text


def test_lookback_filter_is_pushed_to_the_scan(spark, data_dir):
    text = plan_text(jobs.latest_run_warning(spark, f"{data_dir}/sf0.001"))
    assert re.search(r"PushedFilters: \[[^\]]*GreaterThanOrEqual\(runts", text)


def test_plan_shape_does_not_depend_on_request_count(spark, data_dir):
    source = f"{data_dir}/sf0.01"
    manifests = read_table(spark, source, "manifests")
    sources = Sources.from_dir(spark, source)
    few = ReportBatch(manifests.limit(1), sources).loss_ratio
    many = ReportBatch(manifests, sources).loss_ratio

    def operators(df):
        plan = df._jdf.queryExecution().optimizedPlan().toString()
        return sorted(re.findall(r"(Join|Aggregate|Window)", plan))

    assert operators(few) == operators(many)


def test_keys_of_similar_numbers_are_not_gathered_on_the_driver(spark, data_dir):
    text = plan_text(jobs.suggest_numbers(spark, f"{data_dir}/sf0.001"))
    assert re.search(r"SortMergeJoin \[key", text) and "BroadcastExchange" not in text


def test_experience_scan_reads_only_needed_columns(spark, data_dir):
    text = plan_text(jobs.loss_ratio(spark, f"{data_dir}/sf0.001"))
    assert "earnedprem" in text
    assert "inforce_certs" not in text and "incurred_date" not in text


@settings(max_examples=15, deadline=None)
@given(
    st.lists(
        st.tuples(st.sampled_from(["A", "B"]), st.sampled_from(["x", "y", "Other", ""]), st.integers(-3, 12)),
        min_size=1,
        max_size=12,
    )
)
def test_bucketing_keeps_line_totals(spark, rows):
    totals = spark.createDataFrame(
        [(1, lob, lob + "desc", benefit, n) for lob, benefit, n in rows],
        "k int, lob string, lobdesc string, benefitdescription string, utilization bigint",
    ).groupBy("k", "lob", "lobdesc", "benefitdescription").agg(F.sum("utilization").alias("utilization"))
    bucketed = bucket_small_counts(totals, ["k"])
    before = {r["lob"]: r["t"] for r in totals.groupBy("lob").agg(F.sum("utilization").alias("t")).collect()}
    after = {r["lob"]: r["t"] for r in bucketed.groupBy("lob").agg(F.sum("utilization").alias("t")).collect()}
    assert before == after
    labels = bucketed.collect()
    assert all(r["utilization"] >= 5 or r["label"] == "Other" for r in labels)
    assert len({(r["lob"], r["label"]) for r in labels}) == len(labels)
