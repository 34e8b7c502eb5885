import hashlib
import random
import re
import time

from pyspark.sql import functions as F

from lossrun.llm.personal_data import find_personal_data, personal_data_report

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def luhn(digits):
    doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(d - 9 if d > 9 else d for d in doubled) % 10 == 0


def holds(kind, match):
    digits = re.sub("[^0-9]", "", match)
    return {
        "email": lambda: True,
        "ip": lambda: all(int(p) <= 255 for p in match.split(".")),
        "card": lambda: 13 <= len(digits) <= 19 and luhn(digits),
        "phone": lambda: 9 <= len(digits) <= 15,
    }[kind]()


def expected(text):
    return [f"{k}:{m.start()}:{m.end()}" for k, p in PATTERNS.items() for m in re.finditer(p, text or "") if holds(k, m[0])]


# All addresses and numbers below are made up for the test.
TEXTS = [
    None,
    "",
    "é𝄞 write to ann.b@mail.example.com or bob@x.org.",
    "a@b.c_x@d.e foo@bar@baz.com @a.b a@b",
    "1.2.3.4.5.6.7.8 256.1.1.1 0255.0.0.1 1.2.3 999.1.2.3.4",
    "4111 1111 1111 1111 and 4111-1111-1111-1112, 4012888888881881",
    "+1 (988) 555-2485 +49 30 1234567 +12 +1 ((((2",
    "x" * 50_000 + "1" * 30_000 + "a@b." * 3,
    "p@q.r " * 3000,
    "line\n+44 20 7946 0958\n\t10.0.0.1",
]


def test_base_spans_match_plain_search(spark):
    random.seed(3)
    pieces = ["@", ".", "a", "b.c", "1", "23", "255", "+", " ", "-", "(", ")", "é", "\n", "4111111111111111", "+1 988 555 2485", "x@y.z"]
    texts = TEXTS + ["".join(random.choices(pieces, k=random.randint(1, 60))) for _ in range(400)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumnRenamed("doc_id", "doc_id")
    for row in personal_data_report(docs).collect():
        spans = expected(texts[row.doc_id])
        assert row.base_sha256 == hashlib.sha256(",".join(spans).encode()).hexdigest(), repr(texts[row.doc_id])
        assert [row.n_email, row.n_ip, row.n_card, row.n_phone] == [sum(s.startswith(k) for s in spans) for k in PATTERNS]
        assert row.spans.startswith(",".join(spans))


def test_further_kinds_need_a_checksum_or_context(spark):
    texts = ["IBAN GB82 WEST 1234 5698 7654 32.", "IBAN GB83 WEST 1234 5698 7654 32.", "my ssn is 078-05-1120", "part 078-05-1120"]
    rows = find_personal_data(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).orderBy("doc_id").collect()
    assert [len(r.iban) for r in rows] == [1, 0, 0, 0]
    assert [len(r.national_id) for r in rows] == [0, 0, 1, 0]


def test_account_numbers_before_capitals_and_digits(spark):
    # Sample account numbers in made-up sentences.
    numbers = ["DE89 3704 0044 0532 0130 00", "DE89370400440532013000", "GB82WEST12345698765432"]
    texts = [f"{numbers[0]} BIC COBADEFF", f"{numbers[1]} EUR 500", f"{numbers[1]} {numbers[2]} 7", f"{numbers[1]}X", f"AB12 {numbers[0]}"]
    rows = find_personal_data(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    found = {r.doc_id: [texts[r.doc_id][s.start : s.end] for s in r.iban] for r in rows}
    assert found == {0: numbers[:1], 1: numbers[1:2], 2: numbers[1:], 3: [], 4: numbers[:1]}


def test_repeated_rows_empty_table_and_clashing_columns(spark):
    docs = spark.createDataFrame([(1, "a@b.c", "x"), (1, "a@b.c", "x"), (None, "a@b.c", None)], "doc_id long, text string, email string")
    assert [r.n_email for r in personal_data_report(docs).collect()] == [1, 1, 1]
    assert personal_data_report(docs.limit(0)).count() == 0


def test_time_grows_with_the_matches(spark):
    """Invented addresses; twice as many may not take four times as long."""
    def seconds(n):
        text = F.array_join(F.transform(F.sequence(F.lit(1), F.lit(n) + F.col("id") * 0), lambda i: F.concat(F.lit("a"), i.cast("string"), F.lit("@b.cd"))), " ")
        begun = time.monotonic()
        assert find_personal_data(spark.range(1).select(F.col("id").alias("doc_id"), text.alias("text"))).select(F.size("email")).first()[0] == n
        return time.monotonic() - begun

    seconds(20_000)
    assert seconds(80_000) < 6 * seconds(40_000) + 5 and seconds(80_000) < 60
