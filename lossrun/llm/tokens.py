"""Byte-level BPE encoding and decoding with a given vocabulary.

The distinct words of a batch of documents are encoded together: an index maps
each pair of neighbouring symbols to all its positions, the pairs are merged in
ascending rank, and each merge updates the lists of the pairs around it.
"""

from __future__ import annotations

import heapq
import json
import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lossrun.llm.storage import in_small_batches

# How byte-level BPE splits a text into words; the second pattern is a faster one
# that does the same to ASCII texts.
WORD = r" ?\p{L}+| ?\p{N}+|'(?:[stmd]|re|ve|ll)| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
ASCII_WORD = r" ?[A-Za-z]+| ?[0-9]+|'(?:[stmd]|re|ve|ll)| ?[^\t-\r A-Za-z0-9]+|[\t-\r ]+(?![^\t-\r ])|[\t-\r ]+"
VOCABULARY = "byte_bpe_50k.json"
KNOWN_WORDS = 400_000  # encoded words a Python worker remembers before it starts afresh
PORTION_CHARS = 300_000  # texts whose new words are encoded together


def byte_letters() -> dict[str, int]:
    """The letters that stand for bytes in the vocabulary: printable bytes stand
    for themselves, the others for the characters from 256 on."""
    own = [*range(33, 127), *range(161, 173), *range(174, 256)]
    other = [b for b in range(256) if b not in own]
    return {chr(b): b for b in own} | {chr(256 + i): b for i, b in enumerate(other)}


BETWEEN = 255  # a byte that UTF-8 never uses; keeps words apart
GAP, TAKEN = -1, -2  # what stands in a list of symbols between words and where a merge took a symbol


class Vocabulary:
    """Merges, ids and bytes of a tokenizer file. A merge is known by its rank:
    ``left[rank]`` and ``right[rank]`` become ``merged[rank]``."""

    def __init__(self, text: str):
        spec = json.loads(text)
        letters = byte_letters()
        model = spec["model"]
        ids: dict[str, int] = model["vocab"]
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.bytes = {i: bytes(letters[c] for c in token) for token, i in ids.items() if all(c in letters for c in token)}
        self.width = {i: len(token) for i, token in self.bytes.items()}
        self.bytes |= {i: token.encode() for token, i in self.special.items()}
        self.byte_ids = np.empty(256, np.int64)
        for letter, byte in letters.items():
            self.byte_ids[byte] = ids[letter]
        pairs = [m if isinstance(m, list) else m.split(" ") for m in model["merges"]]
        self.left, self.right = [ids[a] for a, _ in pairs], [ids[b] for _, b in pairs]
        self.merged = [ids[a + b] for a, b in pairs]
        self.ranks = {pair_key(a, b): rank for rank, (a, b) in enumerate(zip(self.left, self.right))}
        self.byte_ranks = np.array([[self.ranks.get(pair_key(a, b), -1) for b in self.byte_ids.tolist()] for a in self.byte_ids.tolist()])
        self.byte_ids[BETWEEN] = GAP
        self.byte_ranks[BETWEEN, :] = self.byte_ranks[:, BETWEEN] = -1
        marks = "|".join(map(regex.escape, sorted(self.special, key=len, reverse=True)))
        self.split_special = regex.compile(f"({marks})").split if marks else lambda text: [text]
        self.any_words, self.ascii_words = regex.compile(WORD).findall, re.compile(ASCII_WORD).findall

    def words(self, text: str) -> list[str]:
        return self.ascii_words(text) if text.isascii() else self.any_words(text)


def pair_key(left: int, right: int) -> int:
    """One number for a pair of symbols; no merge has that of a pair with a gap."""
    return left << 32 | right


def encode_words(words: list[str], vocabulary: Vocabulary) -> list[bytes]:
    """Token ids of each word, as the bytes of 32-bit integers.

    All words lie in one list of symbols, kept apart by gaps that no pair spans.
    A symbol stands where its first byte was, so its width leads to the next one;
    ``begins`` leads from a symbol's last byte to its first. A pair made by a
    merge always has a higher rank than that merge, so taking the active ranks in
    ascending order merges each word as if it were alone.
    """
    left, right, merged = vocabulary.left, vocabulary.right, vocabulary.merged
    width, rank_of = vocabulary.width, vocabulary.ranks.get
    apart = bytes([BETWEEN])
    data = np.frombuffer(apart + b"".join([word.encode() + apart for word in words]), np.uint8)
    symbols, begins = vocabulary.byte_ids[data].tolist(), list(range(len(data)))
    positions = positions_by_rank(vocabulary.byte_ranks[data[:-1], data[1:]])
    active = sorted(positions)

    def enter(pair: int, i: int) -> None:
        rank = rank_of(pair)
        if rank is None:
            return
        if rank in positions:
            positions[rank].append(i)
        else:
            positions[rank] = [i]
            heapq.heappush(active, rank)

    while active:
        rank = heapq.heappop(active)
        first, second, new = left[rank], right[rank], merged[rank]
        step, new_step = width[first], width[new]
        for i in sorted(positions.pop(rank)):
            if symbols[i] != first or symbols[i + step] != second:
                continue  # a neighbouring merge took one of the two
            symbols[i], symbols[i + step] = new, TAKEN
            before, after = begins[i - 1], i + new_step
            begins[after - 1] = i
            enter(symbols[before] << 32 | new, before)
            enter(new << 32 | symbols[after], i)

    left_over = np.array(symbols, np.int32)
    ids = left_over >= 0
    ends = (np.cumsum(ids)[left_over == GAP] * left_over.itemsize).tolist()
    encoded = left_over[ids].tobytes()
    return [encoded[start:end] for start, end in zip(ends, ends[1:])]


def positions_by_rank(ranks: np.ndarray) -> dict[int, list[int]]:
    """Where each rank stands in ``ranks``, in ascending order; -1 is no rank."""
    at = np.flatnonzero(ranks >= 0)
    at = at[np.argsort(ranks[at], kind="stable")]
    found, starts = np.unique(ranks[at], return_index=True)
    return {rank: part.tolist() for rank, part in zip(found.tolist(), np.split(at, starts[1:]))}


class Codec:
    """Encodes and decodes texts; remembers the words it has met, up to a limit."""

    def __init__(self, text: str):
        self.vocabulary = Vocabulary(text)
        self.known: dict[str, bytes] = {}

    def words(self, text: str) -> list[str]:
        """Words of a text; the name of a special token is a word of its own."""
        special, words = self.vocabulary.special, self.vocabulary.words
        parts = self.vocabulary.split_special(text)
        return words(text) if len(parts) == 1 else [w for p in parts for w in ([p] if p in special else words(p))]

    def encode(self, texts: list[str]) -> Iterator[np.ndarray]:
        """Token ids of each text; the names of special tokens in a text give
        those tokens."""
        split = [self.words(text) for text in texts]
        met = set().union(*split)
        new = met.difference(self.known)
        if len(self.known) + len(new) > KNOWN_WORDS:
            self.known, new = {}, met
        special = self.vocabulary.special
        new = list(new.difference(special))
        self.known.update(zip(new, encode_words(new, self.vocabulary)))
        self.known.update((name, np.int32(i).tobytes()) for name, i in special.items())
        for words in split:
            yield np.frombuffer(b"".join(map(self.known.__getitem__, words)), np.int32)

    def decode(self, ids: list[int]) -> str:
        """The text of token ids; unknown ids are left out, bytes that are no text
        become replacement characters."""
        known = self.vocabulary.bytes
        try:
            data = b"".join(map(known.__getitem__, ids))
        except KeyError:
            data = b"".join(known.get(i, b"") for i in ids)
        return data.decode("utf-8", "replace")


@lru_cache(maxsize=1)
def codec(text: str) -> Codec:
    return Codec(text)


def portions(texts: pd.Series) -> Iterator[list[str]]:
    """Texts in lists of about PORTION_CHARS characters."""
    held, size = [], 0
    for text in texts:
        held.append(text)
        size += len(text)
        if size >= PORTION_CHARS:
            yield held
            held, size = [], 0
    yield held


def read_vocabulary(path: str | None = None) -> str:
    """A tokenizer file, by default the 50k byte-level one in TOKENIZER_DIR."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY), encoding="utf-8") as file:
        return file.read()


def encode_texts(df: DataFrame, text: str, tokens: str, decoded: str | None = None, vocabulary: str | None = None) -> DataFrame:
    """``df`` with array ``tokens``: the token ids of column ``text``; a null or
    empty text has none. With ``decoded``, also a column of that name: the text
    that the ids give back. ``vocabulary`` is the path of a tokenizer file."""
    shared = df.sparkSession.sparkContext.broadcast(read_vocabulary(vocabulary))

    @F.pandas_udf("tokens array<int>, decoded string")
    def encode(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            coder = codec(shared.value)
            rows = [
                (ids, coder.decode(ids.tolist()) if decoded else None)
                for texts in portions(batch)
                for ids in coder.encode(texts)
            ]
            yield pd.DataFrame({"tokens": pd.Series([t for t, _ in rows], dtype=object), "decoded": pd.Series([d for _, d in rows], dtype=object)})

    coded = in_small_batches(df).withColumn("_coded", encode(F.coalesce(text, F.lit("")))).withColumn(tokens, F.col("_coded.tokens"))
    return (coded.withColumn(decoded, F.col("_coded.decoded")) if decoded else coded).drop("_coded")


def decode_tokens(df: DataFrame, tokens: str, text: str, vocabulary: str | None = None) -> DataFrame:
    """``df`` with column ``text``: what the ids in array ``tokens`` stand for; a
    null array gives an empty text."""
    shared = df.sparkSession.sparkContext.broadcast(read_vocabulary(vocabulary))

    @F.pandas_udf("string")
    def decode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield pd.Series([codec(shared.value).decode(ids.tolist()) for ids in batch], dtype=object)

    return in_small_batches(df).withColumn(text, decode(F.coalesce(tokens, F.array().cast("array<int>"))))


def token_report(docs: DataFrame) -> DataFrame:
    """Token counts and checksums of the ids and of the decoded text."""
    return encode_texts(docs.select("doc_id", "text"), "text", "tokens", "decoded").select(
        "doc_id",
        F.size("tokens").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("tokens").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
