"""Reading the corpus tables and cutting lineage in the shared folder."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from lossrun.session import shared_dir


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir.rstrip('/')}/{name}.parquet")


def saved(df: DataFrame) -> DataFrame:
    """``df`` computed once and written to the folder all executors share, so
    that a lost executor costs no recomputation of what led to it."""
    shared_dir(df.sparkSession)
    return df.checkpoint()


def stored(df: DataFrame) -> DataFrame:
    """The same for large tables of numbers, which Parquet stores in less space."""
    folder = f"{shared_dir(df.sparkSession)}/table-{uuid.uuid4().hex}"
    df.write.parquet(folder)
    return df.sparkSession.read.parquet(folder)


TEXT_BATCH = 500
BATCH_SETTING = "spark.sql.execution.arrow.maxRecordsPerBatch"


def in_small_batches(df: DataFrame) -> DataFrame:
    """``df``, whose texts are about to pass through Python: lowers the session's
    number of rows a batch to TEXT_BATCH, so that long texts fit in a worker."""
    spark = df.sparkSession
    if not 0 < int(spark.conf.get(BATCH_SETTING)) <= TEXT_BATCH:
        spark.conf.set(BATCH_SETTING, str(TEXT_BATCH))
    return df
