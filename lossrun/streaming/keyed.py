"""A keyed table maintained by upserts from a streaming aggregation.

A streaming aggregation in update mode emits, per micro-batch, the new state
of every key that changed. Each micro-batch's rows are written to their own
``batch_id`` partition (overwritten if the micro-batch is replayed after a
failure); reading the table takes, per key, the row of the latest batch. Every
COMPACT_EVERY batches the current rows are also stored as a snapshot, so a read
covers the latest snapshot and the batches after it. The aggregation state
itself lives in the stream's checkpoint.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lossrun.sinks.writers import exists, write_table


COMPACT_EVERY = 50
STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def _store(rows: DataFrame, folder: str, batch_id: int) -> None:
    write_table(rows.withColumn("batch_id", F.lit(batch_id).cast("bigint")), folder, ["batch_id"])


def upsert_into(folder: str, keys: list[str], columns: list[str], compact_every: int = COMPACT_EVERY) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function writing changed keys into ``folder``."""

    def write(batch: DataFrame, batch_id: int) -> None:
        _store(batch, folder, batch_id)
        if batch_id % compact_every == compact_every - 1:
            _store(read_keyed(batch.sparkSession, folder, keys, columns), f"{folder}-snapshots", batch_id)

    return write


def read_keyed(spark: SparkSession, folder: str, keys: list[str], columns: list[str]) -> DataFrame:
    """Current rows of the keyed table: per key, its latest written version."""
    log = spark.read.parquet(folder)
    if exists(spark, f"{folder}-snapshots"):
        snapshots = spark.read.parquet(f"{folder}-snapshots")
        last = snapshots.agg(F.max("batch_id")).first()[0]
        if last is not None:
            log = log.where(F.col("batch_id") > last).unionByName(snapshots.where(F.col("batch_id") == last))
    latest = log.groupBy(*keys).agg(F.max_by(F.struct(*columns), "batch_id").alias("row"))
    return latest.select(*keys, *[F.col(f"row.{c}").alias(c) for c in columns])


def _is_dir(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.getFileStatus(hpath).isDirectory()


def file_stream(spark: SparkSession, source_dir: str, table: str, max_files: int | None = None) -> DataFrame:
    """Stream the Parquet files of one source table, in arrival order.

    A table stored as a folder of files is streamed file by file; a table
    stored as one file is picked out of its folder by name.
    """
    path = f"{source_dir.rstrip('/')}/{table}.parquet"
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    if _is_dir(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{table}.parquet").parquet(source_dir)


def run_to_end(writer, checkpoint: str) -> None:
    """Process everything available now, then stop; resumes from ``checkpoint``.
    State is kept in RocksDB, on disk, since it holds a row for every key."""
    SparkSession.active().conf.set(STATE_STORE, ROCKSDB)
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
