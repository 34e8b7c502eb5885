"""Streaming upkeep of small tables the report runs read.

* experience totals per (grpnum, lob, lobdesc, expyr): a posting for an
  earlier year, however late, still updates its total, so there is no
  watermark; the state holds one row per key.
* the latest utilization run per group list, for the prior-run check.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lossrun.sources.tables import conform
from lossrun.streaming.keyed import read_keyed, run_to_end, upsert_into

EXPERIENCE_KEYS = ["grpnum", "lob", "lobdesc", "expyr"]
EXPERIENCE_VALUES = ["earned_premium", "incurred_claims", "n_rows"]
RUN_KEYS = ["grplist"]
RUN_VALUES = ["last_runts", "last_username", "n_runs"]


def experience_totals_stream(postings: DataFrame) -> DataFrame:
    """Running totals of a stream of experience postings (update mode)."""
    rows = conform(postings, "experience")
    return (
        rows.where(F.col("lob").isNotNull() & F.col("lobdesc").isNotNull() & F.col("expyr").isNotNull())
        .groupBy(*EXPERIENCE_KEYS)
        .agg(
            F.coalesce(F.sum("earnedprem"), F.lit(0)).cast("decimal(28,2)").alias("earned_premium"),
            F.coalesce(F.sum("incclaims"), F.lit(0)).cast("decimal(28,2)").alias("incurred_claims"),
            F.count(F.lit(1)).alias("n_rows"),
        )
    )


def latest_runs_stream(log: DataFrame) -> DataFrame:
    """Per group list, its newest run so far (ties: smallest username, NULL
    last) and its number of runs (update mode)."""
    rows = conform(log, "utilization_log")
    micros = F.expr("timestampdiff(MICROSECOND, TIMESTAMP_NTZ'1970-01-01 00:00:00', runts)")
    order = F.struct((-micros).alias("newest"), F.col("username").isNull().alias("no_user"), F.col("username").alias("user"))
    return rows.groupBy("grplist").agg(
        F.max("runts").alias("last_runts"),
        F.min_by("username", order).alias("last_username"),
        F.count(F.lit(1)).alias("n_runs"),
    )


def keep_experience_totals(spark: SparkSession, postings: DataFrame, table: str, checkpoint: str) -> DataFrame:
    """Run the totals stream to the end of its input and return the table."""
    writer = experience_totals_stream(postings).writeStream.outputMode("update").foreachBatch(upsert_into(table, EXPERIENCE_KEYS, EXPERIENCE_VALUES))
    run_to_end(writer, checkpoint)
    return read_keyed(spark, table, EXPERIENCE_KEYS, EXPERIENCE_VALUES)


def keep_latest_runs(spark: SparkSession, log: DataFrame, table: str, checkpoint: str) -> DataFrame:
    """Run the latest-run stream to the end of its input and return the table."""
    writer = latest_runs_stream(log).writeStream.outputMode("update").foreachBatch(upsert_into(table, RUN_KEYS, RUN_VALUES))
    run_to_end(writer, checkpoint)
    return read_keyed(spark, table, RUN_KEYS, RUN_VALUES)
