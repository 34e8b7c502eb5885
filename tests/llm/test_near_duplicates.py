import random

import xxhash

from lossrun.llm.components import smallest_reachable
from lossrun.llm.near_duplicates import group_near_duplicates, near_duplicate_report, shard_links

SCHEMA = "doc_id long, text string, fingerprint string"


def plain_fingerprint(text):
    lower = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    words = [w for w in "".join(" " if c in " \t\n\v\f\r" else c for c in lower).split(" ") if w]
    shingles = [" ".join(words[i : i + 3]) for i in range(max(len(words) - 2, 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_components(prints):
    """prints: id -> fingerprint"""
    parent = {i: i for i in prints}
    root = lambda i: i if parent[i] == i else root(parent[i])
    for i in prints:
        for j in prints:
            if j < i and (prints[i] ^ prints[j]).bit_count() <= 2:
                a, b = sorted((root(i), root(j)))
                parent[b] = a
    return {i: root(i) for i in prints}


def test_groups_equal_all_comparisons(spark):
    random.seed(6)
    words = [f"W{i}É" for i in range(900)]
    texts = [None, "", " \n ", "one", "One", "one two", "A b C d", "a b"]
    for _ in range(60):
        text = random.choices(words, k=random.choice([5, 80, 300]))
        for _ in range(random.choice([1, 1, 2, 6])):
            copy = list(text)
            for _ in range(random.choice([0, 1, 3])):
                copy[random.randrange(len(copy))] = random.choice(words)
            texts.append(" ".join(copy))
    random.shuffle(texts)
    docs = spark.createDataFrame([(i * 7, t, "x") for i, t in enumerate(texts)], SCHEMA)
    rows = near_duplicate_report(docs).collect()
    prints = {i * 7: plain_fingerprint(t) for i, t in enumerate(texts)}
    assert {r.doc_id: int(r.fingerprint, 16) for r in rows} == prints
    assert {r.doc_id: r.component_id for r in rows} == plain_components(prints)
    assert len({r.component_id for r in rows}) < len(texts) - 20


def test_shards_link_what_lies_within_the_radius():
    random.seed(8)
    centre = random.getrandbits(64)
    prints = {i: centre ^ sum({1 << random.randrange(20) for _ in range(random.randint(0, 6))}) for i in range(400)}
    links = dict(shard_links(list(prints.values()), list(prints), 2))
    assert {i: links.get(i, i) for i in prints} == plain_components(prints)


def test_long_chains_end_in_one_star(spark):
    order = random.Random(1).sample(range(300), 300)
    links = spark.createDataFrame(list(zip(order, order[1:])) + [(1000, 1001), (1001, 1001)], "a long, b long")
    assert {tuple(r) for r in smallest_reachable(links).collect()} == {(i, 0) for i in range(1, 300)} | {(1001, 1000)}


def test_repeated_rows_null_ids_and_none(spark):
    docs = spark.createDataFrame([(3, "a b c d", "x"), (3, "a b c d", "x"), (None, "a b c d", "x"), (None, "other", "x")], SCHEMA)
    rows = sorted((r.doc_id or 0, r.component_id or 0) for r in group_near_duplicates(docs).collect())
    assert rows == [(0, 0), (0, 3), (3, 3), (3, 3)]
    assert group_near_duplicates(docs.limit(0)).count() == 0
