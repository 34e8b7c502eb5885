from collections import Counter

import corpus_pipeline
from lossrun.llm.mixing import mix_sources

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def test_stages_hand_on_documents(spark, data_dir):
    source = f"{data_dir}/sf0.001"
    docs = spark.read.parquet(f"{source}/documents.parquet")
    counts = [docs.count()]
    for _, stage in corpus_pipeline.STAGES[:-1]:
        before, docs = docs, stage(spark, docs, source).checkpoint()
        assert docs.columns == before.columns
        counts.append(docs.count())
    assert counts[0] > counts[1] == counts[2] > counts[3] > 0
    assert docs.select("doc_id").distinct().count() < counts[4]
    final = corpus_pipeline.STAGES[-1][1](spark, docs, source)
    assert final.where("reversible").count() == counts[4]


def test_no_documents(spark, tmp_path, data_dir):
    for table in ("documents", "labels"):
        spark.read.parquet(f"{data_dir}/sf0.001/{table}.parquet").limit(0).write.parquet(f"{tmp_path}/{table}.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0


def test_rows_without_id_or_with_a_shared_one(spark):
    story = lambda name: " ".join(f"{name}{i}" for i in range(40))
    texts = [(None, "a"), (None, "b"), (None, "b"), (1, "c"), (1, "c"), (1, "d"), (2, "c"), (None, "d")]
    docs = spark.createDataFrame([(i, story(name), "en", "web", 100) for i, name in texts], SCHEMA)
    kept = corpus_pipeline.one_of_each_group(spark, docs, "")
    assert Counter((r.doc_id, r.text[0]) for r in kept.collect()) == Counter([(None, "a"), (None, "b"), (1, "c"), (1, "d")])
    copies = Counter()
    for row in mix_sources(docs).collect():
        copies[row.doc_id] += row.copies
    mixed = corpus_pipeline.mixed_sources(spark, docs, "")
    assert Counter(r.doc_id for r in mixed.collect()) == copies == Counter({None: 4, 1: 3, 2: 1})
