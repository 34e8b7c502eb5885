"""Contiguous shards of nearly equal byte size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lossrun.llm.ordering import running_totals

ROW_BYTES = 8  # counted for each document besides its text


def shard_documents(docs: DataFrame, shards: int = 24) -> DataFrame:
    """Deal the documents, in order of doc_id, to ``shards`` shards of nearly
    equal size: a document goes to the shard in whose share of all bytes its
    middle byte falls.

    Returns doc_id, size, text_crc32, shard and slot, the place in the shard
    from 0. Null texts have no bytes and their own checksum, that of the empty
    text; null ids come last. Only ids, sizes and checksums are shuffled.
    """
    text = F.coalesce("text", F.lit(""))
    sized = docs.select(
        "doc_id",
        (F.octet_length(text) + ROW_BYTES).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.lit(1).cast("long").alias("one"),
    )
    placed = running_totals(sized, [], ["doc_id", "text_crc32"], {"bytes_before": "size", "rows_before": "one"})
    middle = F.col("bytes_before") + F.col("size") / 2
    placed = placed.withColumn("shard", F.least(F.floor(middle / F.col("total_size") * shards), F.lit(shards - 1)).cast("int"))
    first = placed.groupBy("shard").agg(F.min("rows_before").alias("first_row"))
    return placed.join(first, "shard").select(
        "doc_id", "size", "text_crc32", "shard", (F.col("rows_before") - F.col("first_row")).alias("slot")
    )
