"""Alerts for group numbers whose utilization report ran again too soon, kept
current while log rows stream in, however late."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lossrun.operators.utilization import single_numbers
from lossrun.sources.tables import conform
from lossrun.streaming.keyed import read_keyed, run_to_end, upsert_into

KEYS = ["grpnum", "runts"]
ALERT_VALUES = ["username", "previous_runts", "previous_username"]


def runs_of(log: DataFrame) -> DataFrame:
    """One row per group number and time of a run, with its smallest username."""
    return single_numbers(conform(log, "utilization_log")).groupBy(F.col("grplist").alias("grpnum"), "runts").agg(F.min("username").alias("username"))


def in_periods(runs: DataFrame, days: int) -> DataFrame:
    """Every run twice, in its own period of ``days`` days and as an ``earlier`` one
    in the next: a run and the last one before it meet in the run's period, and a
    busy number spreads over its periods."""
    period = F.floor(F.datediff("runts", F.lit("1970-01-01")) / days)
    places = F.array(F.struct(period.alias("period"), F.lit(False).alias("earlier")), F.struct((period + 1).alias("period"), F.lit(True).alias("earlier")))
    return runs.select("*", F.inline(places))


def repeated_runs(placed: DataFrame, days: int) -> DataFrame:
    """Runs with another one at most ``days`` days before, and the latest such run."""
    last = F.lag(F.struct("runts", "username")).over(Window.partitionBy("grpnum", "period").orderBy("runts"))
    soon = F.col("runts") - F.col("last.runts") <= F.make_dt_interval(F.lit(days))
    alerts = placed.withColumn("last", last).where(~F.col("earlier") & soon)
    return alerts.select(*KEYS, "username", F.col("last.runts").alias("previous_runts"), F.col("last.username").alias("previous_username"))


def keep_run_alerts(spark: SparkSession, log: DataFrame, folder: str, checkpoint: str, days: int = 183) -> DataFrame:
    """Run the log stream to the end of its input and return the alerts: grpnum,
    runts, username, previous_runts, previous_username.

    Runs and alerts are keyed tables of their own. A micro-batch stores the runs it
    adds or changes, then works out the alerts of their periods and the next ones
    again, so a late row also corrects the alert after it. A replayed micro-batch
    stores the same rows in place of the former ones.
    """
    runs, alerts = f"{folder}/runs", f"{folder}/alerts"
    store_runs, store_alerts = upsert_into(runs, KEYS, ["username"]), upsert_into(alerts, KEYS, ALERT_VALUES)

    def one_batch(batch: DataFrame, batch_id: int) -> None:
        store_runs(batch, batch_id)
        stored = batch.sparkSession.read.parquet(runs).where(F.col("batch_id") == batch_id)
        touched = in_periods(stored.select(*KEYS), days).select("grpnum", "period").distinct()
        known = in_periods(read_keyed(batch.sparkSession, runs, KEYS, ["username"]), days)
        store_alerts(repeated_runs(known.join(touched, ["grpnum", "period"], "left_semi"), days), batch_id)

    run_to_end(runs_of(log).writeStream.outputMode("update").foreachBatch(one_batch), checkpoint)
    return read_keyed(spark, alerts, KEYS, ALERT_VALUES)
