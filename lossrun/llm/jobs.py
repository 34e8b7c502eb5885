"""One function per job over a folder of corpus tables; each takes (spark,
source_dir) and returns a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lossrun.llm.fingerprints import fingerprint_documents
from lossrun.llm.line_dedup import remove_repeated_passages
from lossrun.llm.mixing import mix_sources
from lossrun.llm.near_duplicates import near_duplicate_report
from lossrun.llm.packing import pack_documents
from lossrun.llm.page_text import page_text_report
from lossrun.llm.personal_data import personal_data_report
from lossrun.llm.quality import quality_report
from lossrun.llm.sharding import shard_documents
from lossrun.llm.source_audit import audit_sources
from lossrun.llm.storage import read_table
from lossrun.llm.tokens import token_report
from lossrun.llm.vector_search import search_top_k

QUERY_STEP = 100  # every so many vector ids is a query


def personal_data(spark: SparkSession, source_dir: str) -> DataFrame:
    """Counts and places of personal data in every document."""
    return personal_data_report(read_table(spark, source_dir, "documents"))


def nearest_vectors(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten highest inner products for every hundredth vector."""
    rows = read_table(spark, source_dir, "embeddings")
    return search_top_k(rows, rows.where(F.col("vec_id") % QUERY_STEP == 0), k=10)


def repeated_passages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document without the passages that an earlier document has too."""
    cleaned = remove_repeated_passages(read_table(spark, source_dir, "documents"))
    return cleaned.select("doc_id", "text", "removed_lines")


def document_fingerprints(spark: SparkSession, source_dir: str) -> DataFrame:
    """MinHash fingerprints of every document and of an edited version of it."""
    return fingerprint_documents(read_table(spark, source_dir, "documents"))


def token_round_trip(spark: SparkSession, source_dir: str) -> DataFrame:
    """Token counts and checksums of every document, encoded and decoded."""
    return token_report(read_table(spark, source_dir, "documents"))


def near_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Groups of documents with nearly equal SimHash fingerprints."""
    return near_duplicate_report(read_table(spark, source_dir, "documents"))


def text_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quality score and verdict of every document."""
    return quality_report(read_table(spark, source_dir, "documents"), read_table(spark, source_dir, "labels"))


def balanced_shards(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document's place in 24 shards of nearly equal bytes. Growing to one
    more shard moves documents, so grown_shard is null."""
    return shard_documents(read_table(spark, source_dir, "documents")).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def source_mixture(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many words of every document a mixture of weighted sources takes."""
    return mix_sources(read_table(spark, source_dir, "documents")).select("doc_id", "size", "source_size", "target", "taken")


def main_texts(spark: SparkSession, source_dir: str) -> DataFrame:
    """The main text of every web page."""
    return page_text_report(read_table(spark, source_dir, "pages"))


def source_divergence(spark: SparkSession, source_dir: str) -> DataFrame:
    """How each source's words differ from its language's and other sources'."""
    return audit_sources(read_table(spark, source_dir, "documents"))


def packed_sequences(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document, in pieces, packed into sequences of at most 1024 tokens."""
    return pack_documents(read_table(spark, source_dir, "documents"))
