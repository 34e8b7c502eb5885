"""Streams resume after a stop without losing or double-counting input."""

import datetime as dt
import re

from pyspark.sql import functions as F

from lossrun import jobs
from lossrun.operators.experience import presum_experience
from lossrun.settings import ReportSettings
from lossrun.sources.tables import Sources, conform, read_table
from lossrun.streaming.alerts import keep_run_alerts
from lossrun.streaming.keyed import file_stream, read_keyed, upsert_into
from lossrun.streaming.manifests import process_manifest_stream
from lossrun.streaming.totals import keep_experience_totals, keep_latest_runs


def split_copy(spark, df, folder, parts):
    """Write ``df`` as ``parts`` separate appends, returning the writers so a
    test can add them one at a time."""
    pieces = df.withColumn("_part", F.abs(F.xxhash64(*df.columns)) % parts)
    return [
        (lambda k=k: pieces.where(F.col("_part") == k).drop("_part").coalesce(1).write.mode("append").parquet(folder))
        for k in range(parts)
    ]


def test_experience_totals_resume_equals_batch(spark, data_dir, tmp_path):
    source = f"{data_dir}/sf0.001"
    raw = spark.read.parquet(f"{source}/experience.parquet")
    stream_src = tmp_path / "src"
    adds = split_copy(spark, raw, f"{stream_src}/experience.parquet", 3)
    table, checkpoint = str(tmp_path / "table"), str(tmp_path / "ck")
    adds[0]()
    keep_experience_totals(spark, file_stream(spark, str(stream_src), "experience"), table, checkpoint)
    adds[1]()
    adds[2]()
    got = keep_experience_totals(spark, file_stream(spark, str(stream_src), "experience"), table, checkpoint)
    # a third start with no new files changes nothing
    got = keep_experience_totals(spark, file_stream(spark, str(stream_src), "experience"), table, checkpoint)
    expected = presum_experience(read_table(spark, source, "experience"))
    assert sorted(got.collect()) == sorted(expected.collect())


def test_latest_runs_resume_with_late_rows(spark, data_dir, tmp_path):
    source = f"{data_dir}/sf0.001"
    log = spark.read.parquet(f"{source}/utilization_log.parquet")
    threshold = log.orderBy(F.col("runts").desc()).limit(20).agg(F.min("runts")).first()[0]
    newest = log.where(F.col("runts") >= threshold)
    older = log.where(F.col("runts") < threshold)
    stream_src = tmp_path / "src"
    folder = f"{stream_src}/utilization_log.parquet"
    table, checkpoint = str(tmp_path / "table"), str(tmp_path / "ck")
    newest.coalesce(1).write.mode("append").parquet(folder)
    keep_latest_runs(spark, file_stream(spark, str(stream_src), "utilization_log"), table, checkpoint)
    # older rows arrive late, after newer ones were processed
    older.coalesce(1).write.mode("append").parquet(folder)
    got = keep_latest_runs(spark, file_stream(spark, str(stream_src), "utilization_log"), table, checkpoint)
    full = log
    assert newest.count() + older.count() == full.count()
    expected_counts = {r["grplist"]: r["n"] for r in full.groupBy("grplist").agg(F.count("*").alias("n")).collect()}
    expected_last = {r["grplist"]: r["m"] for r in full.groupBy("grplist").agg(F.max("runts").alias("m")).collect()}
    rows = got.collect()
    assert len(rows) == len(expected_counts)
    assert sum(r["n_runs"] for r in rows) == full.count()
    for r in rows:
        assert r["n_runs"] == expected_counts[r["grplist"]]
        assert r["last_runts"] == expected_last[r["grplist"]]


def test_manifest_stream_resume_equals_batch(spark, data_dir, tmp_path):
    source = f"{data_dir}/sf0.001"
    manifests = spark.read.parquet(f"{source}/manifests.parquet")
    stream_src = tmp_path / "src"
    adds = split_copy(spark, manifests, f"{stream_src}/manifests.parquet", 2)
    out, ck = str(tmp_path / "out"), str(tmp_path / "ck")
    settings = ReportSettings(output_dir=str(tmp_path / "unused"))
    sources = Sources.from_dir(spark, source)
    adds[0]()
    process_manifest_stream(spark, file_stream(spark, str(stream_src), "manifests", 1), sources, settings, out, ck)
    adds[1]()
    got = process_manifest_stream(spark, file_stream(spark, str(stream_src), "manifests", 1), sources, settings, out, ck)
    expected = jobs.run_log(spark, source)
    assert sorted(got.collect()) == sorted(expected.select(*got.columns).collect())


def test_conform_reads_any_column_case(spark, tmp_path):
    df = spark.createDataFrame([("a", "B", 1, 2)], "GRPLIST string, RunTs string, UserName int, extra int")
    out = conform(df.withColumn("RunTs", F.lit("2026-01-01 00:00:00")), "utilization_log")
    assert out.columns == ["grplist", "runts", "username"]
    assert dict(out.dtypes) == {"grplist": "string", "runts": "timestamp_ntz", "username": "string"}


def test_snapshots_replace_older_batches(spark, tmp_path):
    folder = str(tmp_path / "table")
    write = upsert_into(folder, ["k"], ["v"], compact_every=2)
    for batch_id, rows in enumerate([[("a", 1), ("b", 1)], [("a", 2)], [("c", 3)], [("b", None)], [("a", 5)]]):
        write(spark.createDataFrame(rows, "k string, v int"), batch_id)
    write(spark.createDataFrame([("a", 5)], "k string, v int"), 4)  # a batch replayed after a failure
    now = read_keyed(spark, folder, ["k"], ["v"])
    assert sorted(now.collect()) == [("a", 5), ("b", None), ("c", 3)]
    plan = now._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"PartitionFilters: \[[^\]]*> 3", plan) and re.search(r"PartitionFilters: \[[^\]]*= 3", plan)


def test_alerts_for_late_rows_and_after_a_stop(spark, tmp_path):
    day = lambda n: dt.datetime(2026, 1, 1) + dt.timedelta(days=n)
    first = [("0000000001", day(0), "ann"), ("2,0000000001", day(183), "bob"), ("2", day(400), None), ("3", day(0), "ann")]
    late = [("1", day(100), "cy"), ("1", day(100), "al"), (" 2", day(217), None), ("2", day(216), "dan"), ("3", day(184), "ann"), ("1", day(183), "abe")]
    folder, found = f"{tmp_path}/src/utilization_log.parquet", []
    for rows in (first, late, late[:1]):
        spark.createDataFrame(rows, "grplist string, runts timestamp_ntz, username string").coalesce(1).write.mode("append").parquet(folder)
        log = file_stream(spark, f"{tmp_path}/src", "utilization_log")
        found.append(sorted((int(r[0]), (r[1] - day(0)).days, r[2], (r[3] - day(0)).days, r[4]) for r in keep_run_alerts(spark, log, f"{tmp_path}/tables", f"{tmp_path}/ck").collect()))
    assert found[0] == [(1, 183, "bob", 0, "ann")]
    assert found[1] == found[2] == [(1, 100, "al", 0, "ann"), (1, 183, "abe", 100, "al"), (2, 216, "dan", 183, "bob"), (2, 217, None, 216, "dan"), (2, 400, None, 217, None)]
