"""From raw documents to token ids of a clean, mixed training corpus.

Each stage takes (spark, docs, source_dir), works on all documents that the
stage before it kept, and returns a table with the columns of ``documents``;
the last one returns the encoded corpus. Between stages the documents are
written as Parquet to the folder named in ``spark.checkpoint.dir``, so a lost
executor costs one stage at most.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lossrun.llm.line_dedup import remove_repeated_passages
from lossrun.llm.mixing import mix_sources
from lossrun.llm.near_duplicates import group_near_duplicates
from lossrun.llm.quality import ACCEPTED, score_quality, train_quality
from lossrun.llm.storage import read_table
from lossrun.llm.tokens import encode_texts
from lossrun.session import shared_dir

COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def good_documents(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    model = train_quality(docs, read_table(spark, source_dir, "labels"))
    return score_quality(docs.select(*COLUMNS), model).where(F.col("score") >= ACCEPTED).select(*COLUMNS)


def without_repeated_passages(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents without passages that an earlier one has; n_chars follows."""
    cleaned = remove_repeated_passages(docs.select(*COLUMNS))
    return cleaned.withColumn("n_chars", F.when(F.col("removed_lines") > 0, F.length("text")).otherwise(F.col("n_chars"))).select(*COLUMNS)


def numbered(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """``docs`` with a number of its own for every row, ``row``; written, so that
    the numbers stay the same however often the rows are read."""
    folder = f"{shared_dir(spark)}/rows-{uuid.uuid4().hex}"
    docs.select(*COLUMNS, F.monotonically_increasing_id().alias("row")).write.parquet(folder)
    return spark.read.parquet(folder)


def one_of_each_group(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """The document with the smallest id of each group of near-duplicates. Of rows
    that share this id one stays; rows without id stay only if no other has one."""
    rows = numbered(spark, docs)
    groups = group_near_duplicates(rows.select(F.col("row").alias("doc_id"), "text"))
    members = groups.select(F.col("doc_id").alias("row"), "component_id").join(rows.select("row", "doc_id"), "row")
    first = F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "row"))["row"]
    return rows.join(members.groupBy("component_id").agg(first.alias("row")), "row", "left_semi").select(*COLUMNS)


def mixed_sources(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Each document as often as the mixture of sources takes it; rows without id
    and rows that share one are documents of their own."""
    rows = numbered(spark, docs)
    copies = mix_sources(rows, keep=("row",)).where("copies > 0").select("row", "copies")
    repeated = rows.join(copies, "row").withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies"))))
    return repeated.select(*COLUMNS)


def encoded_corpus(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Token ids of every document, and whether decoding them gives the text."""
    encoded = encode_texts(docs.select("doc_id", "source", "text"), "text", "tokens", "decoded")
    return encoded.select(
        "doc_id",
        "source",
        "tokens",
        F.size("tokens").alias("n_tokens"),
        (F.col("decoded") == F.coalesce("text", F.lit(""))).alias("reversible"),
    )


STAGES = [
    ("quality classifier", good_documents),
    ("line dedup", without_repeated_passages),
    ("near-duplicates", one_of_each_group),
    ("source mixture", mixed_sources),
    ("token encoding", encoded_corpus),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder."""
    folder = f"{shared_dir(spark)}/corpus-{uuid.uuid4().hex}"
    docs = read_table(spark, source_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, source_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
