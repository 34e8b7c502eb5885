"""Rerun-safe writers of the report outputs."""

from __future__ import annotations

import datetime as dt
import re
import uuid
from collections.abc import Sequence

from pyarrow import fs as pafs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lossrun.schemas import REPORT_KEY
from lossrun.session import qualified


def _dynamic(df: DataFrame):
    return df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")


def new_run() -> str:
    """A name for one run of a writer; later runs sort after earlier ones."""
    return f"{dt.datetime.now(dt.UTC):%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex[:6]}"


def stored_path(file_name: Column) -> Column:
    """Path of a document under its manifest: its name, a slash after every 200
    characters, as file systems limit the length of one part. Removing the
    slashes gives the name back. No part starts with '.' or '_', which would
    hide it from Spark."""
    return F.regexp_replace(file_name, r"(.{200}[._]{0,50})(?=[^._])", "$1/")


def latest_runs(rows: DataFrame) -> DataFrame:
    """Rows of each manifest's latest run only."""
    latest = rows.groupBy("manifest_id").agg(F.max("run").alias("run"))
    return rows.join(latest, ["manifest_id", "run"], "left_semi")


def record_run(manifests: DataFrame, stored: DataFrame, run: str, folder: str) -> None:
    """Make ``run`` the latest one of all its ``manifests``, whether or not it
    stored anything for them; ``stored`` holds those it did. Written last, so an
    interrupted run changes nothing for readers."""
    marks = stored.select("manifest_id").distinct().withColumn("stored", F.lit(True))
    rows = manifests.select("manifest_id").distinct().join(marks, "manifest_id", "left")
    rows.select("manifest_id", F.lit(run).alias("run"), F.coalesce("stored", F.lit(False)).alias("stored")).write.mode("append").parquet(f"{folder}/runs")


def current_runs(spark: SparkSession, folder: str) -> tuple[DataFrame, list[str]]:
    """Manifests whose latest run stored something, with that run, and the folders
    of these runs, so that readers open no others. There is at most one name per run."""
    if not exists(spark, f"{folder}/runs"):
        return spark.createDataFrame([], "manifest_id bigint, run string"), []
    current = latest_runs(spark.read.parquet(f"{folder}/runs")).where("stored").select("manifest_id", "run")
    return current, [f"{folder}/run={r.run}" for r in current.select("run").distinct().collect()]


def _file_writer(folder: str, keep: list[str]):
    """A function storing each row's ``text`` as the file
    ``<folder>/<directory>/<name>``; yields the ``keep`` columns and n_bytes. It
    takes single rows, so a worker holds few texts at once, whatever their length.

    Each file is written under a hidden temporary name and then moved into
    place, so readers never see a partial file and a retried task simply
    rewrites the same files.
    """

    def write(rows):
        filesystem, root = pafs.FileSystem.from_uri(re.sub("^s3a:", "s3:", re.sub("^file:/+", "file:///", folder)))
        made: set[str] = set()
        for row in rows:
            directory, _, name = f"{root}/{row['directory']}/{row['name']}".rpartition("/")
            if directory not in made:
                filesystem.create_dir(directory, recursive=True)
                made.add(directory)
            data = row["text"].encode("utf-8")
            temporary = f"{directory}/.{uuid.uuid4().hex}.tmp"
            with filesystem.open_output_stream(temporary) as out:
                out.write(data)
            filesystem.move(temporary, f"{directory}/{name}")
            yield (*[row[c] for c in keep], len(data))

    return write


def write_files(files: DataFrame, folder: str, keep: list[str], spread_by: list[str]) -> DataFrame:
    """Store one file per row of ``files`` (columns directory, name, text and
    ``keep``), written by the executors directly, with no per-file commit step
    on the driver. Returns the ``keep`` columns with each file's size, computed
    once (checkpointed)."""
    schema = T.StructType([files.schema[c] for c in keep] + [T.StructField("n_bytes", T.LongType())])
    spread = files.select("directory", "name", "text", *keep).repartition(*spread_by)
    written = spread.rdd.mapPartitions(_file_writer(qualified(files.sparkSession, folder), keep))
    return files.sparkSession.createDataFrame(written, schema).checkpoint()


def store_rows(rows: DataFrame, folder: str) -> DataFrame:
    """Compute ``rows`` once, into a new Parquet table below ``folder``. Many rows
    take a small part of the disk there that a checkpoint of them would."""
    target = f"{folder}/run={new_run()}"
    rows.write.parquet(target)
    return rows.sparkSession.read.schema(rows.schema).parquet(target)


def write_documents(docs: DataFrame, folder: str, manifests: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Store one HTML document file per report, as
    ``<folder>/run=<run>/manifest_id=<id>/<file name>`` (see ``stored_path``).

    ``docs`` holds REPORT_KEY, file_name and html; ``manifests`` are all that the
    run covers, also those without documents. Readers take the latest run of each
    manifest, so a rerun replaces its manifests' documents, even by none, and an
    interrupted run changes nothing. Files of earlier runs stay on disk for the
    storage's own retention rules. Returns this run's listing: REPORT_KEY,
    file_name, path, the size in bytes and the columns of ``docs`` named in ``keep``.
    """
    run = new_run()
    directory = F.concat(F.lit(f"run={run}/manifest_id="), F.col("manifest_id").cast("string"))
    name = stored_path(F.col("file_name"))
    files = docs.select(
        *REPORT_KEY,
        "file_name",
        F.concat_ws("/", directory, name).alias("path"),
        directory.alias("directory"),
        name.alias("name"),
        F.col("html").alias("text"),
        *keep,
    )
    listing = write_files(files, folder, [*REPORT_KEY, "file_name", "path", *keep], ["manifest_id", "file_name"])
    listing.drop(*keep).withColumn("run", F.lit(run)).write.mode("append").parquet(f"{folder}/listing")
    record_run(manifests, listing, run, folder)
    return listing


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Current documents: REPORT_KEY, file_name and html."""
    current, run_folders = current_runs(spark, folder)
    if not run_folders:
        return spark.createDataFrame([], "manifest_id bigint, set_id int, report_id int, file_name string, html string")
    texts = spark.read.option("recursiveFileLookup", True).text(run_folders, wholetext=True).select(
        F.regexp_extract(F.input_file_name(), r"/(run=[^/]*/manifest_id=.*)$", 1).alias("path"), F.col("value").alias("html")
    )
    listed = spark.read.parquet(f"{folder}/listing").join(current, ["manifest_id", "run"], "left_semi")
    return listed.join(texts, "path").select(*REPORT_KEY, "file_name", "html")


def write_quarantine(manifests: DataFrame, folder: str) -> None:
    """Record which manifests of a run are ``unreadable``. The readable ones are
    recorded too, so that a repaired upload leaves the quarantine."""
    manifests.withColumn("run", F.lit(new_run())).write.mode("append").parquet(folder)


def read_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Manifests that were unreadable when they last ran."""
    return latest_runs(spark.read.parquet(folder)).where("unreadable").drop("unreadable", "run")


# Requests per run-log file: a manifest's log is split into files of at most
# this many requests, so even a very large upload is never one group.
REQUESTS_PER_LOG_FILE = 1000


def write_run_log(log: DataFrame, folder: str, manifests: DataFrame) -> DataFrame:
    """Store run-log rows as JSON Lines under their batch stamp:
    ``<folder>/run=<run>/batch_stamp=<stamp>/manifest_id=<id>.part-<k>.json``,
    part k holding requests k*1000 to k*1000+999 of the manifest.

    ``manifests`` are all that the run covers. Readers take each manifest's latest
    run, so a rerun replaces its rows, even by none, and no others. Returns the
    stored rows.
    """
    run = new_run()
    rows = log.checkpoint()
    payload = [c for c in rows.columns if c != "batch_stamp"]
    part = F.floor(F.col("set_id") / REQUESTS_PER_LOG_FILE).cast("int")
    lines = rows.select(
        "batch_stamp", "manifest_id", part.alias("part"), F.to_json(F.struct(*payload)).alias("line")
    )
    files = lines.groupBy("batch_stamp", "manifest_id", "part").agg(
        F.concat(F.array_join(F.sort_array(F.collect_list("line")), "\n"), F.lit("\n")).alias("text")
    )
    write_files(
        files.select(
            "batch_stamp",
            "manifest_id",
            "part",
            F.concat(F.lit(f"run={run}/batch_stamp="), F.col("batch_stamp")).alias("directory"),
            F.concat(
                F.lit("manifest_id="), F.col("manifest_id").cast("string"), F.lit(".part-"), F.col("part").cast("string"), F.lit(".json")
            ).alias("name"),
            "text",
        ),
        folder,
        ["batch_stamp", "manifest_id", "part"],
        ["batch_stamp", "manifest_id", "part"],
    )
    record_run(manifests, rows, run, folder)
    return rows


def exists(spark: SparkSession, folder: str) -> bool:
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    return path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(path)


def read_run_log(spark: SparkSession, folder: str, schema: str) -> DataFrame:
    """Current run-log rows; ``schema`` names the stored columns. None if no run
    has stored any."""
    columns = f"{schema}, run string"
    current, run_folders = current_runs(spark, folder)
    stored = spark.read.schema(columns).option("basePath", folder)
    rows = stored.json(run_folders) if run_folders else spark.createDataFrame([], columns)
    return rows.join(current, ["manifest_id", "run"], "left_semi").drop("run")


def write_whole_table(df: DataFrame, folder: str, partition_by: list[str] | None = None) -> None:
    """Store a Parquet table in place of the former one, all partitions included."""
    writer = df.write.mode("overwrite").option("partitionOverwriteMode", "static")
    (writer.partitionBy(*partition_by) if partition_by else writer).parquet(folder)


def write_table(df: DataFrame, folder: str, partition_by: list[str] | None = None) -> None:
    """Store a Parquet table; with partition columns, only the partitions
    present in ``df`` are replaced."""
    writer = _dynamic(df)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(folder)
