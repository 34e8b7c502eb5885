import random
import re
from collections import Counter, defaultdict

import pytest

from lossrun.llm import source_audit
from lossrun.llm.source_audit import audit_sources

SCHEMA = "text string, lang string, source string, count string"
TERM = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")


def plain(docs, least, top):
    lower = lambda word: "".join(c.lower() if "A" <= c <= "Z" else c for c in word)
    counts, documents = defaultdict(Counter), defaultdict(Counter)
    for text, lang, source, _ in docs:
        words = [lower(w) for w in TERM.findall(text or "")]
        counts[lang or "", source or ""].update(words)
        documents[lang or ""].update(set(words))
    rows = set()
    for lang in documents:
        kept = [t for t, n in documents[lang].items() if n >= least]
        groups = {s: c for (l, s), c in counts.items() if l == lang}

        def shares(count):
            below = sum(count[t] for t in kept) + 5 * len(kept)
            return {t: 1 + 10**9 * (count[t] + 5) // below for t in kept}

        whole = shares(sum(groups.values(), Counter()))
        for source, count in groups.items():
            own = shares(count)
            pairs = sorted((-sum(abs(own[t] - p) for t, p in shares(c).items()), s) for s, c in groups.items() if s != source)
            terms = sorted((whole[t] - own[t], t.encode()) for t in kept if count[t] and own[t] > whole[t])[:top]
            rows |= {(lang, source, "pair", s, -v, rank) for rank, (v, s) in enumerate(pairs, 1)}
            rows |= {(lang, source, "term", t.decode(), -v, rank) for rank, (v, t) in enumerate(terms, 1)}
    return rows


@pytest.mark.parametrize("block", [5, 500_000])
def test_equals_counting_everything(spark, monkeypatch, block):
    for limit in ("BLOCK_ENTRIES", "BLOCK_SUMS", "MERGED_ROWS"):
        monkeypatch.setattr(source_audit, limit, block)
    random.seed(block)
    words = "The the THE Éa éa ÉA ß x1y a_b don't 日本   İ über Über 12 @ [z] KK 𝄞 \u0085".split(" ") + [f"w{chr(97 + i)}" for i in range(20)]
    docs = [
        (" ".join(random.choices(words, k=random.randint(0, 60))), random.choice(["en", "en", "de", None]), f"s{int(random.expovariate(0.5))}", "x")
        for _ in range(300)
    ]
    docs += [(None, "en", None, "x"), ("", "xx", "empty", "x"), ("", "xx", "s1", "x"), ("only once", "yy", "s1", "x"), (" a\n" * 50_000, "de", "long", "x")] + docs[:40]
    found = audit_sources(spark.createDataFrame(docs, SCHEMA).repartition(5), least=10, top=7).collect()
    assert len(found) == len(set(found)) and set(map(tuple, found)) == plain(docs, 10, 7)


def test_empty_table(spark):
    assert audit_sources(spark.createDataFrame([], SCHEMA)).count() == 0
