import numpy as np

from lossrun.llm import vector_search
from lossrun.llm.vector_search import search_top_k

SCHEMA = "vec_id long, embedding array<float>, score string"


def brute(rows, queries, k):
    whole = lambda v: np.floor(1024 * np.array(v, np.float32).astype(np.float64)).astype(np.int64)
    good = [(i, whole(v)) for i, v, *_ in rows if v is not None and None not in v and np.isfinite(np.array(v, np.float32)).all()]
    asked = {i for i, *_ in queries}
    found = set()
    for q, vector in good:
        if q in asked:
            best = sorted((-int(vector @ w), i) for i, w in good if i != q)[:k]
            found |= {(q, rank, i, -s) for rank, (s, i) in enumerate(best, 1)}
    return found


def test_equals_all_inner_products(spark, monkeypatch):
    monkeypatch.setattr(vector_search, "BLOCK_ROWS", 100)
    random = np.random.default_rng(1)
    vectors = random.normal(0, 0.3, (430, 12)).round(2)
    vectors[50:90] = vectors[50]  # ties
    vectors[7] = 0
    rows = [(i, v.tolist(), "x") for i, v in enumerate(vectors)]
    rows += [(1000, None, "x"), (1010, [None] * 12, "x"), (1020, [float("nan")] * 12, "x"), (1030, [float("inf")] * 12, "x"), (1040, [900.5] * 12, "x")]
    queries = [r for r in rows if r[0] % 10 == 0]
    found = search_top_k(spark.createDataFrame(rows, SCHEMA), spark.createDataFrame(queries, SCHEMA), 10)
    assert {tuple(r) for r in found.select("query_id", "rank", "vec_id", "score").collect()} == brute(rows, queries, 10)


def test_fewer_rows_than_asked_and_none(spark):
    rows = spark.createDataFrame([(1, [1.0], "a"), (2, [-0.5], "a")], SCHEMA)
    assert [tuple(r) for r in search_top_k(rows, rows.where("vec_id = 1")).collect()] == [(1, 1, 2, -512 * 1024)]
    assert search_top_k(rows.limit(0), rows).count() == 0
    assert search_top_k(rows, rows.limit(0)).count() == 0


def test_repeated_queries(spark):
    rows = [(0, [1.0, 0.0], "a")] * 2 + [(0, [0.0, 1.0], "a")] + [(i, [i / 8, -i / 8], "a") for i in range(1, 6)]
    table = spark.createDataFrame(rows, SCHEMA)
    found = sorted((r.rank, r.vec_id) for r in search_top_k(table, table.where("vec_id = 0"), 3).collect())
    assert found == [(1, 1), (1, 5), (2, 2), (2, 4), (3, 3), (3, 3)]
