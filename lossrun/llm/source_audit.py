"""How the words of each source differ from those of its language and of the
language's other sources.

The texts are read once. Each task counts terms in memory and puts out its counts
as a run sorted by term whenever they fill it. The runs go to shards by the hash
of the term, where Spark's sort merges them, so a shard adds up one term after
another. Sources are known by a 64-bit hash until their names are joined on. Two sources differ by a fixed amount in every term that neither has, so
comparing them takes only corrections for the terms that one of them has.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import count

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lossrun.llm.storage import in_small_batches, saved

LEAST_DOCUMENTS = 30  # a language keeps the terms that so many of its documents have
TOP_TERMS = 50
SMOOTHING = 5  # added to every count
SCALE = 1_000_000_000
BLOCK_ENTRIES = 3_000_000  # terms of documents that a task holds before it puts out a run
BLOCK_SUMS = 10_000_000  # the same for sums over pairs of sources, and for the numbers compared at a time
MERGED_ROWS = 50_000  # rows of runs that are added up at a time

# A term is a run of ASCII letters and other characters above ASCII; only A-Z are lowered.
TERM_BYTES = bytes(b if chr(b).isalpha() or b > 127 else 32 for b in range(256)).lower()
POSTING = np.dtype([("key", np.int64), ("count", np.int64)])  # a source, by its key, and occurrences there


def add_up(owners: np.ndarray, postings: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """One posting for each owner and source, in the order of owners."""
    order = np.lexsort((postings["key"], owners))
    owners, postings = owners[order], postings[order]
    new = np.ones(len(owners), bool)
    new[1:] = (owners[1:] != owners[:-1]) | (postings["key"][1:] != postings["key"][:-1])
    starts = np.flatnonzero(new)
    sums = postings[starts]
    if len(starts):
        sums["count"] = np.add.reduceat(postings["count"], starts)
    return owners[starts], sums


class TermBlock:
    """Terms of the documents of one language, counted in memory."""

    def __init__(self):
        self.numbers: defaultdict[bytes, int] = defaultdict(count().__next__)
        self.terms, self.counts, self.keys = [], [], []

    def add(self, text: str, key: int) -> int:
        """Count a document; returns how many terms it has."""
        found = text.encode().translate(TERM_BYTES).split()
        numbers = np.fromiter(map(self.numbers.__getitem__, found), np.int64, len(found))
        terms, counts = np.unique(numbers, return_counts=True)
        self.terms.append(terms)
        self.counts.append(counts)
        self.keys.append(key)
        return len(terms)

    def run(self, lang: str) -> pd.DataFrame:
        """The block's terms in order, each with its documents and postings."""
        names = sorted(self.numbers)
        rank = np.empty(len(names), np.int64)
        rank[[self.numbers[name] for name in names]] = np.arange(len(names))
        terms = rank[np.concatenate(self.terms)]
        postings = np.empty(len(terms), POSTING)
        postings["key"], postings["count"] = np.repeat(self.keys, list(map(len, self.terms))), np.concatenate(self.counts)
        owners, postings = add_up(terms, postings)
        texts = b" ".join(names).decode().split(" ") if names else []
        documents = np.bincount(terms, minlength=len(names))
        return pd.DataFrame({"lang": [lang] * len(texts), "term": texts, "documents": documents, "postings": split_postings(owners, postings)})


def split_postings(owners: np.ndarray, postings: np.ndarray) -> list[bytes]:
    """The postings of each owner as bytes."""
    data, ends = postings.tobytes(), (np.flatnonzero(np.diff(owners, append=-1)) + 1) * POSTING.itemsize
    return [data[a:b] for a, b in zip([0, *ends.tolist()], ends.tolist())]


def count_terms(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Runs of counts, sorted by term, from documents (lang, key of the source, text)."""
    blocks, held = defaultdict(TermBlock), 0
    for batch in batches:
        for lang, key, text in zip(batch["lang"], batch["key"].tolist(), batch["text"]):
            held += blocks[lang].add(text, key)
        if held >= BLOCK_ENTRIES:
            yield from (block.run(lang) for lang, block in blocks.items() if block.numbers)
            blocks, held = defaultdict(TermBlock), 0
    yield from (block.run(lang) for lang, block in blocks.items() if block.numbers)


def merge_runs(least: int):
    """A mapInPandas function over runs sorted by lang and term: for the terms in at
    least ``least`` documents of a language, the count in each source and the
    ``total``; ``leads`` marks one row per term."""

    def term_starts(rows: pd.DataFrame) -> np.ndarray:
        lang, term = rows["lang"].to_numpy(object), rows["term"].to_numpy(object)
        new = np.ones(len(rows), bool)
        new[1:] = (term[1:] != term[:-1]) | (lang[1:] != lang[:-1])
        return np.flatnonzero(new)

    def added(rows: pd.DataFrame) -> pd.DataFrame:
        """One row per lang and term."""
        starts = term_starts(rows)
        row_terms = np.repeat(np.arange(len(starts)), np.diff(starts, append=len(rows)))
        postings = np.frombuffer(b"".join(rows["postings"]), POSTING)
        sizes = rows["postings"].map(len).to_numpy() // POSTING.itemsize
        parts = split_postings(*add_up(np.repeat(row_terms, sizes), postings))
        return rows.iloc[starts].assign(documents=np.add.reduceat(rows["documents"].to_numpy(), starts), postings=parts)

    def kept(rows: pd.DataFrame) -> Iterator[pd.DataFrame]:
        rows = rows[rows["documents"] >= least]
        if not len(rows):
            return
        postings = np.frombuffer(b"".join(rows["postings"]), POSTING)
        sizes = rows["postings"].map(len).to_numpy() // POSTING.itemsize
        starts = np.cumsum(sizes) - sizes
        leads = np.zeros(len(postings), bool)
        leads[starts] = True
        totals = np.add.reduceat(postings["count"], starts)
        spread = {name: np.repeat(values, sizes) for name, values in (("lang", rows["lang"].to_numpy(object)), ("term", rows["term"].to_numpy(object)), ("total", totals))}
        yield pd.DataFrame(spread | {"key": postings["key"], "count": postings["count"], "leads": leads})

    def merge(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held, size = [], 0
        for batch in batches:
            held.append(batch)
            size += len(batch)
            if size >= MERGED_ROWS:
                rows = added(pd.concat(held))
                yield from kept(rows.iloc[:-1])
                held, size = [rows.iloc[-1:]], 1  # the last term may go on in the next batch
        if size:
            yield from kept(added(pd.concat(held)))

    return merge


def pair_corrections(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """For pairs of sources (a, b) of a language, by how much the terms that one of
    them has change the sum of differences, against terms that neither has. Rows
    hold a term's sources as places in ``bases`` and their shares."""
    sums: dict[tuple[str, int], np.ndarray] = {}

    def found() -> pd.DataFrame:
        rows = [(lang, a, b, value) for (lang, a), row in sums.items() for b, value in enumerate(row.tolist()) if value]
        return pd.DataFrame(rows, columns=["lang", "a", "b", "value"])

    def compare(lang: str, bases: np.ndarray, part: pd.DataFrame) -> None:
        sizes = part["places"].map(len).to_numpy()
        terms, places = np.repeat(np.arange(len(part)), sizes), np.concatenate(part["places"].to_numpy())
        shares, has = np.tile(bases, (len(part), 1)), np.zeros((len(part), len(bases)), bool)
        shares[terms, places], has[terms, places] = np.concatenate(part["shares"].to_numpy()), True
        for a in np.unique(places).tolist():
            own = has[:, a]
            change = np.abs(shares[own] - shares[own, a : a + 1]) - np.abs(bases - bases[a])
            change[:, :a][has[own, :a]] = 0  # counted when the other source's turn was
            sums[lang, a] = sums.get((lang, a), 0) + change.sum(axis=0)

    for batch in batches:
        for lang, part in batch.groupby("lang"):
            bases = np.array(part["bases"].iloc[0], np.int64)
            step = max(BLOCK_SUMS // len(bases), 1)
            for at in range(0, len(part), step):
                compare(lang, bases, part.iloc[at : at + step])
                if sum(map(len, sums.values())) >= BLOCK_SUMS:
                    yield found()
                    sums.clear()
    yield found()


def share(occurrences: Column, total: str, terms: str) -> Column:
    """1 + floor(SCALE * smoothed count / smoothed total), in whole numbers."""
    exact = lambda c: c.cast("decimal(38,0)")
    above, below = exact(F.lit(SCALE)) * exact(occurrences + SMOOTHING), exact(F.col(total) + SMOOTHING * F.col(terms))
    return F.when(below > 0, 1 + F.call_function("div", above.cast("decimal(38,0)"), below)).otherwise(0)


def audit_sources(docs: DataFrame, least: int = LEAST_DOCUMENTS, top: int = TOP_TERMS) -> DataFrame:
    """For each lang and source: how far its term shares are from those of each
    other source of the lang (part 'pair'), and its ``top`` most overused terms
    against the lang (part 'term'), as lang, source, part, item, value, rank.

    ``docs`` hold text, lang and source; null ones count as empty. Repeated rows
    count each. A share is 1 + floor(SCALE * (count + 5) / (N + 5 * V)), V being
    the terms that ``least`` documents of the lang have and N their occurrences.
    Sources without terms take part, and so do langs without: all their
    differences are 0. An empty table gives no rows.
    """
    named = docs.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source", "text")])
    keyed = named.withColumn("key", F.xxhash64("source"))
    runs = in_small_batches(keyed.select("lang", "key", "text")).mapInPandas(count_terms, "lang string, term string, documents long, postings binary")
    merged = runs.repartition("lang", "term").sortWithinPartitions("lang", "term")
    kept = saved(merged.mapInPandas(merge_runs(least), "lang string, term string, total long, key long, count long, leads boolean"))

    langs = kept.groupBy("lang").agg(F.count_if("leads").alias("terms"), F.sum("count").alias("lang_size"))
    sizes = kept.groupBy("lang", "key").agg(F.sum("count").alias("size"))
    sources = keyed.select("lang", "source", "key").distinct().join(sizes, ["lang", "key"], "left").join(langs, "lang", "left")
    sizes = sources.fillna(0, ["size", "terms", "lang_size"])
    place = F.row_number().over(Window.partitionBy("lang").orderBy("source")) - 1
    groups = saved(sizes.select("*", place.alias("place"), share(F.lit(0), "size", "terms").alias("base")))

    shares = kept.join(groups, ["lang", "key"]).withColumn("share", share(F.col("count"), "size", "terms"))
    over = shares.withColumn("value", F.col("share") - share(F.col("total"), "lang_size", "terms")).where("value > 0")

    bases = groups.groupBy("lang").agg(F.transform(F.sort_array(F.collect_list(F.struct("place", "base"))), lambda g: g["base"]).alias("bases"))
    by_term = shares.groupBy("lang", "term").agg(F.collect_list(F.struct("place", "share")).alias("has"))
    listed = by_term.join(bases, "lang").select("lang", "bases", F.col("has.place").alias("places"), F.col("has.share").alias("shares"))
    changes = in_small_batches(listed).mapInPandas(pair_corrections, "lang string, a int, b int, value long")
    changes = changes.select("lang", F.explode(F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b")))).alias("pair"), "value")
    changes = changes.groupBy("lang", F.col("pair.a").alias("place"), F.col("pair.b").alias("other")).agg(F.sum("value").alias("change"))
    others = groups.select("lang", F.col("source").alias("item"), F.col("place").alias("other"), F.col("base").alias("other_base"))
    pairs = groups.join(others, "lang").where("place <> other").join(changes, ["lang", "place", "other"], "left")
    pairs = pairs.withColumn("value", F.col("terms") * F.abs(F.col("base") - F.col("other_base")) + F.coalesce("change", F.lit(0)))

    def ranked(rows: DataFrame, part: str, item: str) -> DataFrame:
        order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), item)
        return rows.select("lang", "source", F.lit(part).alias("part"), F.col(item).alias("item"), "value", F.row_number().over(order).alias("rank"))

    return ranked(pairs, "pair", "item").unionAll(ranked(over, "term", "term").where(F.col("rank") <= top))
