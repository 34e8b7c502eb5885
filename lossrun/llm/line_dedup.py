"""Removing passages that an earlier document already has, word by word.

A passage is repeated if each run of PASSAGE_WORDS words in it stands in an
earlier document too, wherever lines begin or end. To compare few hashes, each
run is named after the lowest hash of the shorter runs inside it, so equal runs
have equal names. Neighbouring runs of one name form a stretch. A stretch that an
earlier document has too is settled as a whole; only where stretches of one name
differ, the first document with each of them is compared run by run.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lossrun.llm.storage import in_small_batches, saved, stored

PASSAGE_WORDS = 50
WORD = re.compile(rb"\s*\S+")


def word_hashes(text: str) -> np.ndarray:
    """One hash per word; words are split at ASCII white space."""
    return np.fromiter(map(xxhash.xxh64_intdigest, text.encode().split()), np.uint64)


def joined(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Hashes of neighbours from the hashes of both."""
    both = left[: len(right)] * np.uint64(0x9E3779B97F4A7C15) + right[: len(left)]
    both ^= both >> np.uint64(29)
    both *= np.uint64(0xBF58476D1CE4E5B9)
    return both ^ (both >> np.uint64(32))


def run_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """A hash of every run of ``length`` words, put together from runs whose
    lengths are powers of two."""
    runs, held, part, size = None, 0, words, 1
    while True:
        if length & size:
            runs = part if runs is None else joined(runs, part[held:])
            held += size
        if held == length:
            return runs
        part = joined(part, part[size:])
        size *= 2


def lowest(values: np.ndarray, width: int) -> np.ndarray:
    """The lowest of every ``width`` neighbouring values."""
    size = 1
    while size < width:
        step = min(size, width - size)
        values = np.minimum(values[:-step], values[step:])
        size += step
    return values


def stretches(text: str, least: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Name, hash of all words, first run and number of runs of each stretch."""
    words = word_hashes(text)
    if len(words) < least:
        return np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, np.int64)
    short = least // 4 + 1
    names = lowest(run_hashes(words, short), least - short + 1)
    starts = np.concatenate([[0], np.flatnonzero(names[1:] != names[:-1]) + 1])
    counts = np.diff(starts, append=len(names))
    ends = starts + counts + least - 1
    hashes = np.fromiter((xxhash.xxh64_intdigest(words[a:b]) for a, b in zip(starts.tolist(), ends.tolist())), np.uint64, len(starts))
    return names[starts].view(np.int64), hashes.view(np.int64), starts, counts


def without_words(text: str, starts: np.ndarray, ends: np.ndarray) -> tuple[str, int]:
    """``text`` less the words in the given spans, and how many lines that changed.
    Lines left without words go, and so do blank lines among words that go."""
    lines = text.encode().split(b"\n")
    change = np.zeros(sum(len(line.split()) for line in lines) + 1, np.int64)
    np.add.at(change, starts, 1)
    np.add.at(change, ends, -1)
    gone = [True, *(np.cumsum(change[:-1]) > 0).tolist(), True]
    kept, changed, at = [], 0, 1
    for line in lines:
        words = WORD.findall(line)
        here = gone[at : at + len(words)] if words else gone[at - 1 : at + 1]
        at += len(words)
        if all(here):
            changed += 1
        elif words and any(here):
            changed += 1
            left = b"".join(word for word, out in zip(words, here) if not out)
            kept.append(left.lstrip() if here[0] else left)
        else:
            kept.append(line)
    return b"\n".join(kept).decode(), changed


def remove_repeated_passages(docs: DataFrame, least: int = PASSAGE_WORDS) -> DataFrame:
    """``docs`` with the same columns plus ``removed_lines`` (how many lines went
    or lost words); ``text`` has lost every passage of ``least`` words or more
    that a document of smaller doc_id has too, whatever white space is between
    the words.

    The earliest document keeps each passage. A text that is a whole copy
    becomes empty. Null texts, and rows without id, stay as they are. Rows that
    share one id count as one document and lose nothing to each other.
    """
    mark = F.xxhash64("text")  # tells apart texts that share one id
    texts = docs.where(F.col("doc_id").isNotNull() & F.col("text").isNotNull())
    texts = in_small_batches(texts.select(F.col("doc_id").cast("long").alias("doc_id"), mark.alias("mark"), "text"))

    def stretch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [stretches(text, least) for text in batch["text"]]
            yield rows(batch, found, ["name", "words", "start", "runs"])

    def open_runs(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found, unpacked = [], zstandard.ZstdDecompressor().decompress
            for text, starts, counts in zip(batch["text"].map(lambda data: unpacked(data).decode()), batch["starts"], batch["counts"]):
                at = np.concatenate([np.arange(start, start + count) for start, count in zip(starts, counts)])
                found.append((run_hashes(word_hashes(text), least)[at].view(np.int64), at))
            yield rows(batch, found, ["run", "start"])

    def rows(batch: pd.DataFrame, found: list[tuple[np.ndarray, ...]], names: list[str]) -> pd.DataFrame:
        sizes = [len(columns[0]) for columns in found]
        ids = {name: np.repeat(batch[name].to_numpy(), sizes) for name in ("doc_id", "mark")}
        return pd.DataFrame(ids | {name: np.concatenate(column) for name, column in zip(names, zip(*found))})

    def shared(table: DataFrame, keys: list[str], *more: F.Column) -> DataFrame:
        """Rows of ``table`` whose keys occur in several documents, with the first.
        The owners are saved first, as Spark then splits very common keys."""
        owners = table.groupBy(*keys).agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last"), *more)
        return table.join(saved(owners.where("first < last").drop("last")), keys)

    @F.pandas_udf("binary")
    def packed(texts: pd.Series) -> pd.Series:
        pack = zstandard.ZstdCompressor(level=1).compress
        return texts.map(lambda text: pack(text.encode()))

    found = stored(texts.mapInPandas(stretch, "doc_id long, mark long, name long, words long, start int, runs int"))
    alike = (F.min("words") == F.max("words")).alias("alike")
    found = stored(shared(found, ["name"], alike))
    differing = found.where("not alike").drop("first", "alike")
    copies = saved(shared(differing, ["name", "words"]).where("first < doc_id").select("doc_id", "mark", "start", "runs", "first"))
    originals = differing.join(copies, ["doc_id", "mark", "start"], "left_anti")
    unsettled = originals.groupBy("doc_id", "mark").agg(F.collect_list(F.struct("start", "runs")).alias("parts"))
    unsettled = texts.withColumn("text", packed("text")).join(unsettled, ["doc_id", "mark"]).select(
        "doc_id", "mark", "text", F.col("parts.start").alias("starts"), F.col("parts.runs").alias("counts")
    )
    single = stored(unsettled.mapInPandas(open_runs, "doc_id long, mark long, run long, start int"))
    span = lambda table, runs: table.where("first < doc_id").select(
        "doc_id", "mark", F.struct("start", (F.col("start") + runs + (least - 1)).alias("end")).alias("span")
    )
    spans = span(found.where("alike").unionByName(copies, allowMissingColumns=True), F.col("runs"))
    spans = spans.unionAll(span(shared(single, ["run"]), F.lit(1)))
    return without_spans(docs, spans.groupBy("doc_id", "mark").agg(F.collect_list("span").alias("spans")))


def without_spans(docs: DataFrame, gone: DataFrame) -> DataFrame:
    """``docs`` less the words in the spans of ``gone`` (doc_id, mark, spans)."""

    @F.pandas_udf("text string, lines int")
    def cut(texts: pd.Series, starts: pd.Series, ends: pd.Series) -> pd.DataFrame:
        left = [(None, 0) if text is None else without_words(text, a, b) for text, a, b in zip(texts, starts, ends)]
        return pd.DataFrame(left, columns=["text", "lines"])

    spans = gone["spans"]
    left = cut(F.when(spans.isNotNull(), docs["text"]), spans["start"], spans["end"])
    return docs.join(gone, (docs["doc_id"] == gone["doc_id"]) & (F.xxhash64(docs["text"]) == gone["mark"]), "left").select(
        *[F.when(spans.isNotNull(), left["text"]).otherwise(docs["text"]).alias(c) if c == "text" else docs[c] for c in docs.columns if c != "removed_lines"],
        F.coalesce(left["lines"], F.lit(0)).alias("removed_lines"),
    )
