import numpy as np
import pytest

from lossrun.llm import hard_negatives
from lossrun.llm.hard_negatives import all_scores, bit_planes, mine_hard_negatives, subset_sums

SCHEMA = "vec_id long, embedding array<float>, label int, rank string"
COLUMNS = ["anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"]


def plain(rows, asked):
    """Every anchor against every row, one score at a time."""
    whole = lambda v: np.floor(256 * np.array(v, np.float32).astype(np.float64)).astype(np.int64)
    good = [(i, whole(v), label) for i, v, label, _ in rows if None not in (i, v, label) and None not in v and np.isfinite(np.array(v, np.float32)).all()]
    found = []
    for anchor, vector, label in good:
        if anchor not in asked:
            continue
        scored = sorted((-int(vector @ w), i, other) for i, w, other in good)
        for top, positive, _ in [s for s in scored if s[2] == label and s[1] != anchor][:5]:
            near = [s for s in scored if s[2] != label and 80 * -top <= 100 * -s[0] <= 100 * -top][:5]
            found += [(anchor, positive, rank, i, -top, -score) for rank, (score, i, _) in enumerate(near, 1)]
    return sorted(found)


@pytest.mark.parametrize("block, width", [(50, 12), (4096, 8), (33, 1)])
def test_equals_scoring_everything(spark, monkeypatch, block, width):
    monkeypatch.setattr(hard_negatives, "BLOCK_ROWS", block)
    random = np.random.default_rng(width)
    vectors = (random.normal(0, 0.2, (400, width)) + 0.1).round(2)
    vectors[50:90] = vectors[50]  # ties
    vectors[7] = 0
    rows = [(i, v.tolist(), int(random.integers(3)), "x") for i, v in enumerate(vectors)]
    good = [0.5] * width
    rows += [(1000, None, 1, "x"), (1010, [None] * width, 1, "x"), (1020, [float("nan")] * width, 1, "x"), (1030, [float("-inf")] * width, 1, "x")]
    rows += [(1040, good, None, "x"), (None, good, 1, "x"), (1050, [90000.5] * width, 2, "x"), (1060, [-0.5] * width, 7, "x")]
    table = spark.createDataFrame(rows, SCHEMA)
    found = mine_hard_negatives(table, table.where("vec_id % 10 = 0")).select(*COLUMNS).collect()
    expected = plain(rows, {i for i, *_ in rows if i is not None and i % 10 == 0})
    assert sorted(map(tuple, found)) == expected and expected


def test_repeated_rows_and_empty_tables(spark):
    rows = [(0, [1.0], 1, "x")] * 2 + [(1, [1.0], 1, "x")] * 2 + [(2, [0.9], 0, "x")] * 2
    table = spark.createDataFrame(rows, SCHEMA)
    found = mine_hard_negatives(table, table.where("vec_id = 0")).collect()
    assert sorted((r.positive_id, r["rank"], r.negative_id) for r in found) == sorted([(1, 1, 2), (1, 2, 2)] * 2)
    assert mine_hard_negatives(table.limit(0), table).count() == mine_hard_negatives(table, table.limit(0)).count() == 0


def test_scores_of_large_and_negative_numbers():
    random = np.random.default_rng(2)
    for size in (1, 200, 2**24):
        rows, anchors = random.integers(-size, size, (70, 19)), random.integers(-size, size, (5, 19))
        assert (all_scores(bit_planes(rows), subset_sums(anchors, 3)) == anchors @ rows.T).all()
