"""Near-duplicate documents by SimHash fingerprints and BK-trees.

Two fingerprints that differ in at most two bits agree fully in at least two of
four 16-bit blocks. So the fingerprints are dealt to shards by each pair of
blocks, and each shard with more than one builds a BK-tree of its own and
searches it. Shards hold only fingerprints that share 32 bits, and are neither
collected nor broadcast.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lossrun.llm.components import smallest_reachable
from lossrun.llm.storage import in_small_batches, saved

SHINGLE_WORDS = 3
MOST_BITS = 2
BLOCKS = 4
SEED = 42


def simhash(text: str, shingle_words: int = SHINGLE_WORDS) -> int:
    """64 bits, each set if it is set in over half of the shingle hashes.

    Words are split at ASCII white space, A to Z lower-cased; repeated shingles
    count each time. A text of fewer words is one shingle; one without words
    has fingerprint zero.
    """
    words = text.encode().lower().split()
    if not words:
        return 0
    shingles = zip(*(words[i:] for i in range(shingle_words))) if len(words) > shingle_words else [words]
    hashes = np.array([xxhash.xxh64_intdigest(b" ".join(s), SEED) for s in shingles], "<u8")
    counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), 1 << 16):
        part = hashes[start : start + (1 << 16)]
        counts += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * counts > len(hashes)).view("<u8")[0])


class BKTree:
    """Children hang at their bit distance to the parent; by the triangle
    inequality, only edges within the radius of a query's distance can lead to
    a match."""

    def __init__(self, value: int, label: int):
        self.root = (value, label, {})

    def near(self, value: int, radius: int) -> Iterator[int]:
        """Labels of all values within ``radius`` bits."""
        stack = [self.root]
        while stack:
            here, label, children = stack.pop()
            distance = (here ^ value).bit_count()
            if distance <= radius:
                yield label
            for edge in range(max(distance - radius, 1), distance + radius + 1):
                if edge in children:
                    stack.append(children[edge])

    def add(self, value: int, label: int) -> None:
        here = self.root
        while distance := (here[0] ^ value).bit_count():
            if distance not in here[2]:
                here[2][distance] = (value, label, {})
                return
            here = here[2][distance]


def shard_links(values: list[int], ids: list[int], radius: int) -> Iterator[tuple[int, int]]:
    """(id, smallest id of its group) for the members of one shard that link up."""
    parent = list(range(len(values)))

    def root(i: int) -> int:
        while parent[i] != i:
            parent[i] = i = parent[parent[i]]
        return i

    tree = BKTree(values[0], 0)
    for i in range(1, len(values)):
        for j in tree.near(values[i], radius):
            a, b = root(i), root(j)
            if a != b:
                a, b = (a, b) if ids[a] < ids[b] else (b, a)
                parent[b] = a
        tree.add(values[i], i)
    return ((ids[i], ids[root(i)]) for i in range(len(values)) if root(i) != i)


def shard_searcher(radius: int):
    """Search every shard of a partition sorted by shard; a shard may span
    batches."""

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = None
        for batch in batches:
            batch = batch if held is None else pd.concat([held, batch], ignore_index=True)
            cuts = np.flatnonzero(np.diff(batch["shard"].to_numpy())) + 1
            yield links(batch, np.concatenate([[0], cuts]))
            held = batch.iloc[cuts[-1] if len(cuts) else 0 :]
        if held is not None:
            yield links(held, np.array([0, len(held)]))

    def links(batch: pd.DataFrame, cuts: np.ndarray) -> pd.DataFrame:
        values, ids = batch["fingerprint"].to_numpy().view(np.uint64), batch["id"].to_numpy()
        found = []
        for k in np.flatnonzero(np.diff(cuts) > 1):
            part = slice(cuts[k], cuts[k + 1])
            found.extend(shard_links(values[part].tolist(), ids[part].tolist(), radius))
        return pd.DataFrame(found, columns=["a", "b"], dtype="int64")

    return search


def shards(radius: int) -> F.Column:
    """One key for each choice of blocks that fingerprints within ``radius`` bits
    can agree in."""
    width = 64 // BLOCKS
    block = lambda i: F.shiftrightunsigned("fingerprint", width * i).bitwiseAND((1 << width) - 1)
    keys = [F.xxhash64(F.lit(str(chosen)), *map(block, chosen)) for chosen in combinations(range(BLOCKS), BLOCKS - radius)]
    return F.explode(F.array(*keys))


def group_near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, most_bits: int = MOST_BITS) -> DataFrame:
    """doc_id, fingerprint (a signed 64-bit number) and component_id, the smallest
    doc_id reachable over links of at most ``most_bits`` (0 to 3) bits.

    Equal fingerprints are one node of the graph. Null texts count as empty, and
    texts without words are linked like any others. Rows without id get a
    component if a row with id is linked to them, else null.
    """

    def fingerprints(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            values = np.array([simhash(text, shingle_words) for text in batch["text"]], np.uint64)
            yield pd.DataFrame({"doc_id": batch["doc_id"].astype("Int64"), "fingerprint": values.view(np.int64)})

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    marked = saved(in_small_batches(texts).mapInPandas(fingerprints, "doc_id long, fingerprint long"))
    nodes = marked.groupBy("fingerprint").agg(F.min("doc_id").alias("id"))
    dealt = nodes.where("id is not null").select(shards(most_bits).alias("shard"), "fingerprint", "id")
    dealt = dealt.repartition("shard").sortWithinPartitions("shard")
    links = dealt.mapInPandas(shard_searcher(most_bits), "a long, b long")
    smallest = smallest_reachable(links)
    nodes = nodes.join(smallest, nodes["id"] == smallest["a"], "left").select("fingerprint", F.coalesce("b", "id").alias("component_id"))
    return marked.join(nodes, "fingerprint").select("doc_id", "fingerprint", "component_id")


def near_duplicate_report(docs: DataFrame) -> DataFrame:
    """Groups with fingerprints as 16 hexadecimal digits."""
    digits = F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    return group_near_duplicates(docs).select("doc_id", digits.alias("fingerprint"), "component_id")
