"""Packing tokenized documents into sequences of limited length by best fit.

Every partition packs its own pieces first: largest first, each into the fullest
sequence that still has room for it. Nearly full sequences are done. The others
are merged as items of their own, in ever fewer partitions, until one partition
holds what is left or merging no longer saves anything.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from functools import lru_cache, reduce

import numpy as np
import pandas as pd
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lossrun.llm.storage import in_small_batches, saved
from lossrun.llm.tokens import Vocabulary, read_vocabulary

SEQUENCE_TOKENS = 1024
END_OF_TEXT = 2  # id put after every document
SPARE_TOKENS = 4  # a sequence with no more room than this is done
TASK_ITEMS = 100_000  # items that one task packs at a time

# How byte-level BPE splits a text into words, as patterns that never go back.
WORD = r"'(?:[sdmt]|ll|ve|re)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s++$|\s+(?!\S)|\s"


@lru_cache(maxsize=1)
def encoding(text: str) -> tiktoken.Encoding:
    """An encoder for a tokenizer file whose ids ascend in the order of merges."""
    vocabulary = Vocabulary(text)
    if vocabulary.merged != sorted(vocabulary.merged):
        raise ValueError("the ids of this vocabulary do not follow its merges")
    special = set(vocabulary.special.values())
    ranks = {token: i for i, token in vocabulary.bytes.items() if i not in special}
    return tiktoken.Encoding("corpus", pat_str=WORD, mergeable_ranks=ranks, special_tokens=vocabulary.special)


def cut(n_tokens: int, limit: int) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the pieces of a document: whole ones of ``limit`` tokens,
    before them what is left over."""
    ends = np.arange(n_tokens, 0, -limit, dtype=np.int64)[::-1]
    return np.concatenate([[0], ends[:-1]]), ends


def cut_documents(docs: DataFrame, limit: int = SEQUENCE_TOKENS, vocabulary: str | None = None) -> DataFrame:
    """Every document as pieces of at most ``limit`` tokens: doc_id, piece (from 0),
    start, length and ids_crc32 of the little-endian 32-bit ids.

    A document's tokens are those of its text, a null text having none, and
    END_OF_TEXT. ``vocabulary`` is the path of a tokenizer file. Rows that repeat
    or share an id are documents of their own.
    """
    shared = docs.sparkSession.sparkContext.broadcast(read_vocabulary(vocabulary))

    def pieces(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        coder = encoding(shared.value)
        for batch in batches:
            found = []
            for doc_id, text in zip(batch["doc_id"].tolist(), batch["text"]):
                ids = np.append(coder.encode_to_numpy(text, allowed_special="all"), END_OF_TEXT).astype("<u4")
                for piece, (start, end) in enumerate(zip(*map(np.ndarray.tolist, cut(len(ids), limit)))):
                    found.append((doc_id, piece, start, end - start, zlib.crc32(ids[start:end])))
            yield pd.DataFrame(found, columns=["doc_id", "piece", "start", "length", "ids_crc32"])

    texts = docs.select(F.col("doc_id").cast("string").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    cut_up = in_small_batches(texts).mapInPandas(pieces, "doc_id string, piece int, start long, length long, ids_crc32 long")
    return cut_up.withColumn("doc_id", F.col("doc_id").cast("long"))


def best_fit(sizes: np.ndarray, limit: int) -> np.ndarray:
    """The bin of each item, bins numbered from 0; no bin holds more than ``limit``.

    ``room`` has a bit for every amount of free space that some bin has, so the
    fullest bin with room for an item is found at once.
    """
    bins, room, n_bins = [[] for _ in range(limit + 1)], 0, 0
    placed = np.empty(len(sizes), np.int64)
    order = np.argsort(-sizes, kind="stable")
    for item, size in zip(order.tolist(), sizes[order].tolist()):
        fits = room >> size
        if fits:
            free = size + (fits & -fits).bit_length() - 1
            chosen = bins[free].pop()
            if not bins[free]:
                room ^= 1 << free
        else:
            free, chosen, n_bins = limit, n_bins, n_bins + 1
        placed[item] = chosen
        if free > size:
            bins[free - size].append(chosen)
            room |= 1 << (free - size)
    return placed


def pack_partition(limit: int, width: int):
    """A mapInPandas function that packs rows (size, items) into fewer such rows.
    ``items`` holds the packed items as rows of ``width`` 64-bit integers."""

    def packed(held: list[pd.DataFrame]) -> pd.DataFrame:
        rows = pd.concat(held)
        sizes = rows["size"].to_numpy(np.int64)
        bins = best_fit(sizes, limit)
        order = np.argsort(bins, kind="stable")
        starts = np.flatnonzero(np.diff(bins[order], prepend=-1))
        parts = rows["items"].to_numpy()[order]
        items = [b"".join(parts[a:b]) for a, b in zip(starts.tolist(), [*starts[1:].tolist(), len(parts)])]
        return pd.DataFrame({"size": np.add.reduceat(sizes[order], starts), "items": items})

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held, count = [], 0
        for batch in batches:
            held.append(batch)
            count += len(batch)
            if count >= TASK_ITEMS:
                yield packed(held)
                held, count = [], 0
        if count:
            yield packed(held)

    return pack


def pack_items(items: DataFrame, length: str = "length", limit: int = SEQUENCE_TOKENS) -> DataFrame:
    """``items``, whose columns are all whole numbers, with sequence_id and offset:
    each item's sequence and its place there. Lengths are from 1 to ``limit``; no
    sequence is longer than ``limit``, and the places in it leave no gaps.

    Ids may be null. An item is a few numbers, and a task packs TASK_ITEMS rows at
    a time, so memory stays bounded however many items there are.
    """
    columns = items.columns
    at, width = columns.index(length), len(columns)

    def as_rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            table = np.ascontiguousarray(batch.to_numpy(np.int64))
            data, step = table.tobytes(), table.itemsize * width
            yield pd.DataFrame({"size": table[:, at], "items": [data[i : i + step] for i in range(0, len(data), step)]})

    def unpack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            table = np.frombuffer(b"".join(batch["items"]), np.int64).reshape(-1, width)
            counts = batch["items"].map(len).to_numpy() // (8 * width)
            before = np.cumsum(table[:, at]) - table[:, at]
            firsts = np.repeat(before[np.cumsum(counts) - counts], counts) if len(batch) else before
            found = pd.DataFrame(table, columns=columns)
            yield found.assign(sequence_id=np.repeat(batch["sequence_id"].to_numpy(), counts), offset=before - firsts)

    schema, pack = "size long, items binary", pack_partition(limit, width)
    numbers = items.select(*[F.coalesce(F.col(c).cast("long"), F.lit(NO_NUMBER)).alias(c) for c in columns])
    packed = saved(numbers.mapInPandas(as_rows, schema).mapInPandas(pack, schema))
    done, full = [], F.col("size") >= limit - SPARE_TOKENS
    left = packed.where(~full).count()
    while left:
        done.append(packed.where(full))
        tasks = -(-left // TASK_ITEMS)
        packed = saved(packed.where(~full).repartition(tasks).mapInPandas(pack, schema))
        before, left = left, packed.where(~full).count()
        if tasks == 1 or left > 0.99 * before:
            break
    sequences = reduce(DataFrame.unionAll, [*done, packed]).withColumn("sequence_id", F.monotonically_increasing_id())
    placed = sequences.mapInPandas(unpack, ", ".join(f"`{c}` long" for c in [*columns, "sequence_id", "offset"]))
    return placed.select(*[F.nullif(c, F.lit(NO_NUMBER)).alias(c) for c in columns], "sequence_id", "offset")


NO_NUMBER = -(2**63)  # stands for null while items are packed


def pack_documents(docs: DataFrame, limit: int = SEQUENCE_TOKENS, vocabulary: str | None = None) -> DataFrame:
    """All documents as pieces (see ``cut_documents``) packed into as few sequences
    of at most ``limit`` tokens as best fit needs; an empty table gives no rows."""
    placed = pack_items(cut_documents(docs, limit, vocabulary), "length", limit)
    return placed.withColumn("piece", F.col("piece").cast("int"))
