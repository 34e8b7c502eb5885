"""Document fingerprints by one-permutation MinHash over five-word shingles.

Each shingle is hashed once; the upper bits of the hash choose a bin and every
bin keeps its smallest hash. An empty bin borrows from a filled one that a
fixed random probe sequence of that bin reaches first, so two texts with the
same filled bins borrow alike. Only the low bits of each bin are stored.
Only built-in functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lossrun.llm.ordering import bucket_starts, range_bucket

SHINGLE_WORDS = 5
BIN_BITS = 8
BINS = 1 << BIN_BITS
LOW_BITS = 4  # stored per bin: one hexadecimal digit
PROBES = 16
_SHIFT = 64 - BIN_BITS
_REST = (1 << _SHIFT) - 1
# The largest value of every bin, in signed order: marks where a bin ends.
_ENDS = [((b + 1 - BINS // 2) << _SHIFT) - 1 for b in range(BINS)]


def with_fingerprint(df: DataFrame, text: str, name: str) -> DataFrame:
    """``df`` with array ``name``: the stored bits of each bin of column ``text``.

    A text of fewer words than a shingle is one shingle as a whole, the empty
    text included. Equal texts have equal fingerprints.
    """
    keep = df.columns
    words, hashes, low, filled = "_words", "_hashes", "_low", "_filled"
    at = lambda i, k: F.get(F.col(words), i + k)
    df = df.select(*keep, F.split(F.regexp_replace(text, r"^\s+|\s+$", ""), r"\s+").alias(words))
    shingles = F.transform(
        F.sequence(F.lit(0), F.greatest(F.size(words) - SHINGLE_WORDS, F.lit(0))),
        lambda i: F.xxhash64(*[at(i, k) for k in range(SHINGLE_WORDS)]),
    )
    ends = F.array(*[F.lit(e).cast("long") for e in _ENDS])
    df = df.select(*keep, F.sort_array(F.concat(shingles, ends)).alias(hashes))
    # The first hash of each bin: its smallest, or its end mark if it is empty.
    bin_of = lambda h: F.shiftright(h, _SHIFT)
    first = F.filter(hashes, lambda h, i: (i == 0) | (bin_of(h) != bin_of(F.get(F.col(hashes), i - 1))))
    df = df.select(*keep, F.transform(first, lambda h: F.when(h.bitwiseAND(_REST) != _REST, h)).alias(low))
    numbered = F.transform(low, lambda h, i: F.struct(i.alias("bin"), h.alias("hash")))
    df = df.select(*keep, low, F.filter(numbered, lambda b: b["hash"].isNotNull()).alias(filled))

    def borrowed(i: Column) -> Column:
        probes = [F.get(F.col(low), F.pmod(F.xxhash64(i, F.lit(p)), F.lit(BINS)).cast("int")) for p in range(PROBES)]
        ranked = F.transform(filled, lambda b: F.struct(F.xxhash64(i, b["bin"]).alias("rank"), b["hash"].alias("hash")))
        # Hashed with the bin, so that copies of one hash store independent bits.
        return F.xxhash64(i, F.coalesce(*probes, F.array_min(ranked)["hash"]))

    stored = F.transform(low, lambda h, i: F.coalesce(h, borrowed(i)).bitwiseAND((1 << LOW_BITS) - 1).cast("int"))
    return df.select(*keep, stored.alias(name))


def packed(bins: str) -> Column:
    """The fingerprint as text, one hexadecimal digit per bin."""
    return F.lower(F.array_join(F.transform(bins, lambda b: F.hex(b)), ""))


def likeness(a: str, b: str) -> Column:
    """Estimated share of common shingles (0 to 1), corrected for the bins whose
    low bits agree by chance."""
    same = F.aggregate(F.zip_with(a, b, lambda x, y: (x == y).cast("int")), F.lit(0), lambda n, x: n + x)
    chance = 2.0**-LOW_BITS
    return F.greatest(F.lit(0.0), (same / BINS - chance) / (1 - chance))


def with_next(docs: DataFrame) -> DataFrame:
    """doc_id, text, bins and the next document's text and bins, by ascending
    doc_id; the first follows the last.

    Null ids come last. The order is cut into ranges; each range also gets a
    copy of the first row of the next one, so the texts move once.
    """
    partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    starts = bucket_starts(docs.select("doc_id"), "doc_id", 4 * partitions)
    bucket = range_bucket(F.col("doc_id"), starts[1:])
    last = max(len(starts), 1) - 1
    is_start = F.array_contains(F.array(*[F.lit(s).cast("long") for s in starts]), F.col("doc_id")) if starts else F.lit(False)
    own = F.struct(bucket.alias("bucket"), F.lit(False).alias("copy"))
    copy = F.struct(F.when(bucket == 0, last).otherwise(bucket - 1).alias("bucket"), F.lit(True).alias("copy"))
    placed = docs.withColumn("_place", F.explode(F.when(is_start, F.array(own, copy)).otherwise(F.array(own))))
    order = Window.partitionBy("_bucket").orderBy("_copy", F.col("doc_id").asc_nulls_last(), "text")
    placed = placed.select("doc_id", "text", "bins", F.col("_place.bucket").alias("_bucket"), F.col("_place.copy").alias("_copy"))
    following = F.lead(F.struct("text", "bins")).over(order)
    return placed.withColumn("_next", following).where(~F.col("_copy")).select(
        "doc_id",
        "text",
        "bins",
        F.coalesce("_next.text", "text").alias("next_text"),
        F.coalesce("_next.bins", "bins").alias("next_bins"),
    )


def fingerprint_documents(docs: DataFrame) -> DataFrame:
    """Fingerprint every text, and compare it with an edited version of itself
    and with the next document.

    The edited text ends in the beginning of the next document: the last half
    of its code points is replaced by as many of the next text, or all of it if
    it is shorter. Null texts count as empty.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    pairs = with_next(with_fingerprint(texts, "text", "bins"))
    n, half = F.length("text"), F.floor(F.length("text") / 2).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), n - half), F.substring("next_text", F.lit(1), half))
    pairs = pairs.select("doc_id", n.cast("long").alias("n_chars"), edited.alias("edited"), "bins", "next_bins")
    return with_fingerprint(pairs, "edited", "edited_bins").select(
        "doc_id",
        "n_chars",
        F.sha2("edited", 256).alias("edited_sha256"),
        packed("bins").alias("fingerprint"),
        packed("edited_bins").alias("edited_fingerprint"),
        likeness("bins", "edited_bins").alias("near_edited"),
        likeness("bins", "next_bins").alias("near_next"),
    )
