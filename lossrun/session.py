"""Session helpers: a tuned local session for tests and tools, and the shared
folder that jobs write to."""

from __future__ import annotations

import hashlib
import os
import tempfile

from pyspark.sql import SparkSession

# Settings every job relies on: AQE for runtime re-planning (broadcast only when
# a side is measured small, skew splitting, partition coalescing), UTC so that
# timestamp text never depends on the host, and dynamic partition overwrite so
# rerunning one manifest or batch replaces only its own partitions.
JOB_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
}


def local_session(cores: int = 8, shuffle_partitions: int = 8, app: str = "lossrun") -> SparkSession:
    """A local session for tests and command-line runs (no web UI)."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.driver.memory", "8g")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
    )
    for key, value in JOB_CONF.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def apply_job_conf(spark: SparkSession) -> None:
    """Set the session options the jobs depend on (idempotent)."""
    for key, value in JOB_CONF.items():
        spark.conf.set(key, value)


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder for checkpoints and written tables.

    It is read from ``spark.checkpoint.dir``. Only a local session without that
    setting gets a fresh temporary folder, which is then registered as the
    checkpoint directory; a cluster session must name a shared folder.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir():
        return sc.getCheckpointDir().rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir().rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    folder = tempfile.mkdtemp(prefix="lossrun-")
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir().rstrip("/")


def qualified(spark: SparkSession, path: str) -> str:
    """``path`` as a full URI on the file system Spark would use for it."""
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.makeQualified(hadoop_path).toString().rstrip("/")


def output_root(spark: SparkSession, output_dir: str | None) -> str:
    """Root folder of written outputs, the same in every session: the given one,
    else a folder under the configured ``spark.checkpoint.dir``."""
    if output_dir:
        return qualified(spark, output_dir)
    session_folder = shared_dir(spark)
    return qualified(spark, spark.conf.get("spark.checkpoint.dir", None) or session_folder) + "/lossrun-output"


def source_tag(source_dir: str) -> str:
    """A short stable name for a source folder, to keep outputs of different
    sources apart."""
    place = source_dir.rstrip("/") if "://" in source_dir else os.path.abspath(source_dir)
    return hashlib.sha1(place.encode()).hexdigest()[:12]
