import random

import pytest

from lossrun.llm.mixing import mix_sources

SCHEMA = "doc_id long, text string, source string, target string"


def plain_targets(sizes):
    """Share by weight; whatever lies over three times a source is shared again."""
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weights = {s: i % 3 + 1 for i, s in enumerate(names)}
    total, full = sum(sizes.values()), set()
    while True:
        left = total - sum(3 * sizes[s] for s in full)
        share = {s: left * weights[s] / sum(weights[x] for x in names if x not in full) for s in names if s not in full}
        over = {s for s, t in share.items() if t > 3 * sizes[s]}
        if not over:
            return share | {s: 3 * sizes[s] for s in full}
        full |= over


def test_budgets_are_met_exactly(spark):
    r = random.Random(9)
    rows = []
    for i in range(3000):
        source = r.choice([None, "a", "b", "c", "é", "zz", "", *["hot"] * 8])
        rows.append((i, " \n".join(["w x"] * r.choice([0, 1, 50, 900])), source))
    rows += [(9001, "one", "tiny"), (9002, None, "tiny"), (9003, None, "empty")]
    docs = spark.createDataFrame([(*x, "x") for x in rows], SCHEMA).repartition(7)
    sizes = {}
    for _, text, source in rows:
        sizes[source] = sizes.get(source, 0) + (text or "").count("x") + (text == "one")
    targets = plain_targets(sizes)
    taken = dict.fromkeys(sizes, 0)
    copied = dict.fromkeys(sizes, 0)
    found = mix_sources(docs).collect()
    assert len(found) == len(rows)
    for x in found:
        assert x.source_size == sizes[x.source] and x.target == pytest.approx(targets[x.source])
        assert 0 <= x.taken <= 3 * x.size
        taken[x.source] += x.taken
        copied[x.source] += x.copies * x.size
    assert all(abs(taken[s] - targets[s]) <= 0.5 for s in sizes)
    assert all(abs(copied[s] - targets[s]) <= 451 for s in sizes)
    again = mix_sources(docs.repartition(3)).collect()
    assert sorted((x.doc_id, x.taken) for x in again) == sorted((x.doc_id, x.taken) for x in found)


def test_repeated_rows_and_none(spark):
    docs = spark.createDataFrame([(1, "a b", "s", "x"), (1, "a b", "s", "x"), (None, "a", None, "x")], SCHEMA)
    assert sum(x.taken for x in mix_sources(docs).collect()) == 5
    assert mix_sources(docs.limit(0)).count() == 0
