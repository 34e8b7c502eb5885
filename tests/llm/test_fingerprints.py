import hashlib
import random

from lossrun.llm.fingerprints import fingerprint_documents

SCHEMA = "doc_id long, text string, bins string"


def shingles(text):
    words = (text or "").split()
    return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))}


def overlap(a, b):
    a, b = shingles(a), shingles(b)
    return len(a & b) / len(a | b)


def test_likeness_follows_the_share_of_common_shingles(spark):
    random.seed(2)
    words = [f"w{i}é" for i in range(5000)]
    texts = [" ".join(random.choices(words, k=random.choice([1, 3, 8, 60, 400, 3000]))) for _ in range(150)]
    for i in range(0, 150, 5):  # near copies of the next document
        parts = texts[(i + 1) % 150].split()
        texts[i] = " ".join(parts[: int(len(parts) * random.random())] + random.choices(words, k=5))
    texts[10], texts[11], texts[12] = None, "", texts[13]
    ids = [i * 1_000_003 for i in range(150)]
    docs = spark.createDataFrame([(i, t, "x") for i, t in zip(ids, texts)], SCHEMA).repartition(5)
    rows = {r.doc_id: r for r in fingerprint_documents(docs).collect()}
    errors = []
    for k, i in enumerate(ids):
        text, following, row = texts[k] or "", texts[(k + 1) % 150] or "", rows[i]
        half = len(text) // 2
        edited = text[: len(text) - half] + following[:half]
        assert (row.n_chars, row.edited_sha256) == (len(text), hashlib.sha256(edited.encode()).hexdigest())
        errors += [abs(row.near_edited - overlap(text, edited)), abs(row.near_next - overlap(text, following))]
    assert sum(errors) / len(errors) < 0.03 and max(errors) < 0.25
    assert rows[ids[12]].fingerprint == rows[ids[13]].fingerprint and rows[ids[12]].near_next == 1
    assert rows[ids[10]].fingerprint == rows[ids[11]].fingerprint


def test_one_row_repeated_rows_null_ids_and_none(spark):
    one = spark.createDataFrame([(5, "a b c", "x")], SCHEMA)
    assert fingerprint_documents(one).first().near_next == 1
    odd = spark.createDataFrame([(5, "a b c", "x"), (5, "a b c", "x"), (None, "d", "x")], SCHEMA)
    assert fingerprint_documents(odd).count() == 3
    assert fingerprint_documents(one.limit(0)).count() == 0
