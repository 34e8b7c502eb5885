"""Reading the source tables under fixed schemas.

Source systems name columns in any case (the report tables come from several
databases); every reader folds names to lower case, keeps the columns of the
fixed schema with their fixed types and fails fast when a required column is
missing. Nothing is trimmed, deduplicated or dropped.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lossrun.schemas import SOURCE_SCHEMAS


class SchemaMismatch(ValueError):
    """A source lacks a column the reports need."""


def conform(df: DataFrame, table: str) -> DataFrame:
    """Project ``df`` onto the fixed schema of ``table``.

    Column names match ignoring case; extra columns are dropped; optional
    columns that are absent become typed NULLs; types are cast when they differ.
    """
    schema, required = SOURCE_SCHEMAS[table]
    by_lower: dict[str, str] = {}
    for name in df.columns:
        by_lower.setdefault(name.lower(), name)
    missing = [c for c in required if c not in by_lower]
    if missing:
        raise SchemaMismatch(f"{table}: missing column(s) {', '.join(missing)}")
    current = dict(df.dtypes)
    cols = []
    for field in schema.fields:
        src = by_lower.get(field.name)
        if src is None:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
        elif current[src] == field.dataType.simpleString():
            cols.append(F.col(f"`{src}`").alias(field.name))
        else:
            cols.append(F.col(f"`{src}`").cast(field.dataType).alias(field.name))
    return df.select(*cols)


def table_path(source_dir: str, table: str) -> str:
    return f"{source_dir.rstrip('/')}/{table}.parquet"


def read_table(spark: SparkSession, source_dir: str, table: str) -> DataFrame:
    """Read one Parquet source table and conform it."""
    return conform(spark.read.parquet(table_path(source_dir, table)), table)


def read_jdbc_table(
    spark: SparkSession,
    url: str,
    dbtable: str,
    table: str,
    properties: dict[str, str] | None = None,
    partition_column: str | None = None,
    lower_bound: int | None = None,
    upper_bound: int | None = None,
    num_partitions: int | None = None,
) -> DataFrame:
    """Read a relational source table over JDBC and conform it.

    With ``partition_column`` and bounds, the scan is split into
    ``num_partitions`` range queries that run in parallel on the executors.
    """
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", dbtable)
    for key, value in (properties or {}).items():
        reader = reader.option(key, value)
    if partition_column is not None:
        reader = (
            reader.option("partitionColumn", partition_column)
            .option("lowerBound", str(lower_bound))
            .option("upperBound", str(upper_bound))
            .option("numPartitions", str(num_partitions or 8))
        )
    return conform(reader.load(), table)


@dataclass
class Sources:
    """The source tables of one report run, conformed."""

    group_xref: DataFrame
    experience: DataFrame
    utilization: DataFrame
    utilization_log: DataFrame

    @classmethod
    def from_dir(cls, spark: SparkSession, source_dir: str) -> "Sources":
        return StoredSources(spark, source_dir)


class StoredSources(Sources):
    """The source tables of a folder, each opened when it is first used."""

    def __init__(self, spark: SparkSession, source_dir: str):
        self._spark = spark
        self._source_dir = source_dir

    @cached_property
    def group_xref(self) -> DataFrame:
        return read_table(self._spark, self._source_dir, "group_xref")

    @cached_property
    def experience(self) -> DataFrame:
        return read_table(self._spark, self._source_dir, "experience")

    @cached_property
    def utilization(self) -> DataFrame:
        return read_table(self._spark, self._source_dir, "utilization")

    @cached_property
    def utilization_log(self) -> DataFrame:
        return read_table(self._spark, self._source_dir, "utilization_log")


def stage_sources(spark: SparkSession, source_dir: str, staged_dir: str) -> DataFrame:
    """Conform the four report sources and write staged Parquet copies.

    Returns one row per table with the number of rows staged, counted from the
    staged copy's metadata.
    """
    counts = []
    for table in ("group_xref", "experience", "utilization", "utilization_log"):
        target = f"{staged_dir.rstrip('/')}/{table}"
        read_table(spark, source_dir, table).write.mode("overwrite").parquet(target)
        counts.append((table, spark.read.parquet(target).count()))
    return spark.createDataFrame(counts, "table_name string, rows_read bigint")
