import datetime as dt

import pytest
from pyspark.sql import functions as F

from lossrun.functions.dates import default_from_date, default_thru_date, is_valid_date
from lossrun.functions.formats import loss_ratio, money_text, ratio_text
from lossrun.functions.json_text import is_json_object
from lossrun.functions.text import abbreviate_keys, clean_group_name, html_escape, slugify


def one(spark, expr, schema, value):
    return spark.createDataFrame([(value,)], schema).select(expr.alias("out")).first()["out"]


@pytest.mark.parametrize(
    "name, cleaned",
    [
        ("Ab's Co/Ltd (OH)", "Ab s Co Ltd "),
        ("O'HARA/X (GA)", "O HARA X "),
        ("A\\B (USA)", "A\\B (USA)"),
        ("Café (Va) Ltd", "Café  Ltd"),
        ("Acme ", "Acme "),
        (None, None),
    ],
)
def test_clean_group_name(spark, name, cleaned):
    assert one(spark, clean_group_name("s"), "s string", name) == cleaned


def test_clean_group_name_is_idempotent_on_names(spark):
    names = ["Ab's Co/Ltd (OH)", "X (USA) (ny)", "Plain"]
    df = spark.createDataFrame([(n,) for n in names], "s string").select(clean_group_name("s").alias("c"))
    once = df.select(clean_group_name("c").alias("twice"), "c").collect()
    assert all(r["twice"] == r["c"] for r in once)


@pytest.mark.parametrize(
    "amount, text",
    [("1234.5", "$1,234.50"), ("-20", "$-20.00"), ("0", "$0.00"), ("1000000", "$1,000,000.00")],
)
def test_money_text_on_decimals(spark, amount, text):
    assert one(spark, money_text(F.col("a").cast("decimal(28,2)")), "a string", amount) == text


@pytest.mark.parametrize(
    "premium, claims, text",
    [
        (1000.0, 500.0, "50.00%"),
        (3.0, 1.0, "33.33%"),
        (1.0, 123.456, "12,345.60%"),
        (0.0, 5.0, "inf%"),
        (0.0, -5.0, "-inf%"),
        (0.0, 0.0, "nan%"),
        (2500.0, 625.5, "25.02%"),
        (8.0, 0.001, "0.01%"),
    ],
)
def test_ratio_text(spark, premium, claims, text):
    df = spark.createDataFrame([(premium, claims)], "p double, c double")
    out = df.select(ratio_text(F.col("p"), F.col("c"), loss_ratio(F.col("p"), F.col("c"))).alias("t")).first()["t"]
    assert out == text


def test_ratio_rounds_half_even_on_binary_value(spark):
    # 0.125 is exact in binary and rounds to even; 2.675 lies just below 2.675.
    df = spark.createDataFrame([(0.00125,), (0.02675,)], "r double")
    got = [r["t"] for r in df.select(F.format_number(F.col("r") * 100.0, 2).alias("t")).collect()]
    assert got == ["0.12", "2.67"]


def test_loss_ratio_null_for_zero_premium(spark):
    df = spark.createDataFrame([(0.0, 5.0), (4.0, -1.0)], "p double, c double")
    got = [r["r"] for r in df.select(loss_ratio(F.col("p"), F.col("c")).alias("r")).collect()]
    assert got == [None, -0.25]


@pytest.mark.parametrize(
    "as_of, thru",
    [
        (dt.date(2026, 1, 15), dt.date(2025, 9, 30)),
        (dt.date(2026, 2, 1), dt.date(2025, 12, 31)),
        (dt.date(2026, 3, 31), dt.date(2025, 12, 31)),
        (dt.date(2026, 4, 30), dt.date(2025, 12, 31)),
        (dt.date(2026, 5, 1), dt.date(2026, 3, 31)),
        (dt.date(2026, 6, 15), dt.date(2026, 3, 31)),
        (dt.date(2026, 7, 28), dt.date(2026, 3, 31)),
        (dt.date(2026, 8, 1), dt.date(2026, 6, 30)),
        (dt.date(2026, 9, 9), dt.date(2026, 6, 30)),
        (dt.date(2026, 10, 31), dt.date(2026, 6, 30)),
        (dt.date(2026, 11, 1), dt.date(2026, 9, 30)),
        (dt.date(2026, 12, 31), dt.date(2026, 9, 30)),
    ],
)
def test_default_thru_date_every_month(spark, as_of, thru):
    got = one(spark, default_thru_date(F.col("d")), "d date", as_of)
    assert got == thru
    assert one(spark, default_from_date(F.col("d")), "d date", thru) == dt.date(thru.year - 2, 1, 1)


@pytest.mark.parametrize(
    "text, ok",
    [
        ("2020-01-31", True),
        ("2020-1-5", True),
        ("2019-13-01", False),
        ("2019-02-29", False),
        ("2020-02-29", True),
        ("01/31/2020", False),
        ("2020", False),
        ("", False),
        ("31.12.2021", False),
        (" 2020-01-01", False),
        (None, False),
    ],
)
def test_is_valid_date(spark, text, ok):
    assert one(spark, is_valid_date(F.col("s")), "s string", text) is ok


@pytest.mark.parametrize(
    "keys, text",
    [
        ([], ""),
        (["a"], "a"),
        (["a", "b", "c", "d"], "a, b, c, d"),
        (["a", "b", "c", "d", "e"], "a, b, c,..., e"),
        (["a", "a", "b", "c", "d", "z"], "a, a, b,..., z"),
    ],
)
def test_abbreviate_keys(spark, keys, text):
    assert one(spark, abbreviate_keys("k"), "k array<string>", keys) == text


@pytest.mark.parametrize(
    "title, slug",
    [
        ("Acme Co", "acme-co"),
        ("Café Nórdico Employees", "cafe-nordico-employees"),
        ("  Q3 étude / \"draft\" <v2> & notes ", "q3-etude-draft-v2-notes"),
        ("Straßenbahn Services", "straenbahn-services"),
        ("a -- b__c", "a-b__c"),
        ("-lead", "-lead"),
    ],
)
def test_slugify(spark, title, slug):
    assert one(spark, slugify("t"), "t string", title) == slug


def test_html_escape(spark):
    assert one(spark, html_escape(F.col("s")), "s string", "<a href=\"x\">O'H & Co</a>") == (
        "&lt;a href=&quot;x&quot;&gt;O&#x27;H &amp; Co&lt;/a&gt;"
    )


def test_only_one_whole_json_object_passes(spark):
    good = ["{}", ' {"a":[1,{"b":null}]}\n', '{"a":"é\\u00e9","a":2}']
    after = ["]", "] x", "], [1", "}", "} x", ',"x":1', ",2", " x", "]}"]
    bad = ['{"a":1}' + text for text in after] + ["", "5", "null", "[{}]", '"{}"', "{'a':1}", '{"a":NaN}', '{"a":[1}', '{"a":{"b":01}}', '{"a":1,}', None]
    texts = spark.createDataFrame([(t, t in good) for t in good + bad], "text string, good boolean")
    assert texts.where(is_json_object("text") != F.col("good")).collect() == []
