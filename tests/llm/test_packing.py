import os
import random
import zlib
from collections import defaultdict

import numpy as np
from tokenizers import Tokenizer

from lossrun.llm import packing
from lossrun.llm.packing import best_fit, pack_documents, pack_items
from lossrun.llm.tokens import VOCABULARY

SCHEMA = "doc_id long, text string, length string"


def check_sequences(rows, limit):
    sequences = defaultdict(list)
    for r in rows:
        sequences[r.sequence_id].append((r.offset, r.length))
    for places in sequences.values():
        at = 0
        for offset, length in sorted(places):
            assert offset == at
            at += length
        assert 0 < at <= limit
    return len(sequences)


def test_pieces_hold_the_tokens_of_every_document(spark):
    random.seed(3)
    odd = [None, "", " " * 2_000_000, "a" * 300_000, "a<|endoftext|>b <|endoftext|> <|endoftext", "é日本 \u0000\r\n\t x  ", "I'll 'LL 12³"]
    texts = odd + [" ".join(random.choices(["one", "Zwei", "trois,", "4", "\n"], k=random.randint(1, 3000))) for _ in range(150)]
    docs = spark.createDataFrame([*enumerate(texts)], "doc_id long, text string").selectExpr("*", "'x' AS length")
    rows = pack_documents(docs).collect()
    known = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY))
    pieces = defaultdict(dict)
    for r in rows:
        pieces[r.doc_id][r.piece] = r
    assert sorted(pieces) == list(range(len(texts)))
    for doc_id, text in enumerate(texts):
        ids = np.array([*known.encode(text or "", add_special_tokens=False).ids, 2], "<u4")
        at = 0
        for number, r in sorted(pieces[doc_id].items()):
            assert r.start == at and r.ids_crc32 == zlib.crc32(ids[at : at + r.length])
            assert r.length == 1024 or number == 0
            at += r.length
        assert at == len(ids) and max(pieces[doc_id]) == len(pieces[doc_id]) - 1
    sequences = check_sequences(rows, 1024)
    assert sequences <= 1.02 * sum(r.length for r in rows) / 1024 + 1


def test_merging_what_partitions_leave_over(spark, monkeypatch):
    monkeypatch.setattr(packing, "TASK_ITEMS", 40)
    random.seed(4)
    items = [(None if i % 50 == 0 else i % 300, random.choice([3, 10, 35, 60])) for i in range(1000)]
    table = spark.createDataFrame(items, "id long, length int")
    rows = pack_items(table.repartition(90), "length", 100).collect()
    assert sorted((r.id or -1, r.length) for r in rows) == sorted((i or -1, n) for i, n in items)
    assert check_sequences(rows, 100) <= 1.1 * sum(n for _, n in items) / 100


def test_no_items_and_items_that_never_share(spark):
    assert pack_documents(spark.createDataFrame([], SCHEMA)).count() == 0
    same = spark.range(500).selectExpr("id", "60 AS length").repartition(7)
    assert check_sequences(pack_items(same, "length", 100).collect(), 100) == 500


def test_best_fit_takes_the_fullest_bin():
    assert best_fit(np.array([50, 70, 30, 20, 100]), 100).tolist() == [2, 1, 1, 2, 0]
