import random

import numpy as np

from lossrun.llm.quality import STATISTICS, FactorisationMachine, quality_report

SCHEMA = "doc_id long, text string, score string"


def made_up(good, r):
    """An invented text: plain sentences, or junk of one of three kinds."""
    words = ["".join(r.choices("aeinorst", k=r.randint(2, 8))) for _ in range(r.randint(5, 200))]
    if good:
        return " ".join(words).capitalize() + "."
    return r.choice([lambda: " ".join(w + "***" for w in words), lambda: " | ".join(words), lambda: " ".join(w for w in words[:9] for _ in range(20))])()


def test_held_out_accuracy(spark):
    r = random.Random(5)
    truth = {i: int(r.random() < 0.7) for i in range(900)}
    docs = spark.createDataFrame([(i, made_up(good, r), "x") for i, good in truth.items()] + [(5000, None, "x"), (5001, "", "x")], SCHEMA)
    labels = spark.createDataFrame([*truth.items(), (5000, None), (7777, 1)], "doc_id long, quality int")
    rows = [x for x in quality_report(docs, labels).collect()]
    held = [x for x in rows if x.held_out and x.doc_id in truth]
    assert len(rows) == 902 and 120 < len(held) < 240
    assert np.mean([x.predicted == truth[x.doc_id] for x in held]) > 0.95
    assert all(0 <= x.score <= 1 for x in rows)


def test_pairs_by_sums_of_squares_equal_pairs_one_by_one():
    random_ = np.random.default_rng(0)
    model = FactorisationMachine.blank()
    numbers, values = np.arange(STATISTICS + 5), random_.normal(size=STATISTICS + 5).astype(np.float32)
    plain = sum(model.factors[i] @ model.factors[j] * values[i] * values[j] for i in numbers for j in numbers if i < j)
    assert abs(model.margin(numbers, values)[0] - plain) < 1e-4


def test_without_labels_or_documents(spark):
    docs, labels = spark.createDataFrame([(1, "a b", "x")], SCHEMA), spark.createDataFrame([], "doc_id long, quality int")
    assert abs(quality_report(docs, labels).first().score - 0.5) < 0.1
    assert quality_report(docs.limit(0), labels).count() == 0
