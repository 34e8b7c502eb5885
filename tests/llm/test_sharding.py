import random
import zlib

from lossrun.llm.sharding import shard_documents

SCHEMA = "doc_id long, text string, shard string"


def test_contiguous_balanced_and_gapless(spark):
    r = random.Random(3)
    texts = {r.randrange(10**12): "é" * r.choice([0, 1, 10, 500, 3000]) for _ in range(3000)}
    docs = spark.createDataFrame([(i, t, "x") for i, t in texts.items()], SCHEMA).repartition(6)
    rows = sorted(shard_documents(docs, 7).collect())
    assert [x.doc_id for x in rows] == sorted(texts)
    assert [(x.shard, x.slot) for x in rows] == sorted((x.shard, x.slot) for x in rows)
    assert all((x.size, x.text_crc32) == (len(texts[x.doc_id].encode()) + 8, zlib.crc32(texts[x.doc_id].encode())) for x in rows)
    total = sum(x.size for x in rows)
    for shard in range(7):
        own = [x for x in rows if x.shard == shard]
        assert [x.slot for x in own] == list(range(len(own)))
        assert abs(sum(x.size for x in own) - total / 7) <= 6008


def test_odd_rows(spark):
    docs = spark.createDataFrame([(1, None, "x"), (1, None, "x"), (None, "a" * 9000, "x")], SCHEMA)
    rows = shard_documents(docs, 4).collect()
    assert sorted((x.shard, x.slot) for x in rows) == [(0, 0), (0, 1), (2, 0)]
    assert shard_documents(docs.limit(0)).count() == 0
