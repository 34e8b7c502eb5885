import random

from lossrun.llm.line_dedup import remove_repeated_passages

SCHEMA = "doc_id long, text string, _gone string"


def line(name, words=30):
    return " ".join(f"{name}{i}" for i in range(words))


def cleaned(spark, texts):
    docs = spark.createDataFrame([(i, t, "kept") for i, t in texts], SCHEMA)
    return {r.doc_id: r.text for r in remove_repeated_passages(docs).collect()}


def test_later_documents_lose_shared_passages(spark):
    a, b, c, d, own = line("a"), line("b"), line("c"), line("d"), line("own", 80)
    texts = [
        (1, "\n".join([own, a, b])),
        (2, "\n".join(["first", a, b, "last"])),  # a block of 60 words
        (3, "\n".join([a, "between", b])),  # 30 words at a time: no passage
        (4, "\n".join([c, d, a, b])),
        (5, "\n".join([a, b, "x", c, d, a, b])),  # moved and repeated blocks
        (6, "\n".join([b, c])),
        (7, None),
        (8, ""),
        (9, own),  # a whole copy
    ]
    result = cleaned(spark, texts)
    expected = dict(texts) | {2: "first\nlast", 4: "\n".join([c, d]), 5: "x", 9: ""}
    assert result == expected


def test_a_block_is_found_where_parts_of_it_stand_elsewhere(spark):
    a, b = line("a"), line("b")
    result = cleaned(spark, [(1, a), (2, b), (3, f"{a}\n{b}"), (4, f"{a}\n{b}\nend")])
    assert result == {1: a, 2: b, 3: f"{a}\n{b}", 4: "end"}


def test_many_repeats_go_quickly(spark):
    pair = f"{line('a')}\n{line('b')}"
    assert cleaned(spark, [(1, pair), (2, "\n".join([pair] * 20_000))]) == {1: pair, 2: ""}


def test_passages_inside_lines(spark):
    a, b = line("a", 60), line("b", 49)
    texts = [(1, f"one {a} two {b} three"), (2, f"four  {a}\tfive {b}"), (3, a.replace(" ", "\n") + " six\n\nseven")]
    assert cleaned(spark, texts) == {1: texts[0][1], 2: f"four\tfive {b}", 3: "six\n\nseven"}


def test_short_shared_lines_hide_nothing(spark):
    p, footer = line("p", 60), "All rights reserved."
    pairs = [(f"{footer}\n{p}", f"{p}\n{footer}", footer), (p, f"{p}\n{footer}\n{p}", footer), (f"old\n\n{p}", f"{p}\n\nnew", "\nnew")]
    for earlier, later, left in pairs:
        assert cleaned(spark, [(1, earlier), (2, later)]) == {1: earlier, 2: left}


def test_the_end_of_a_passage_goes_with_it(spark):
    a, b = line("a", 55), line("b", 40)
    texts = [(0, a), (1, f"{a}\n{b}"), (2, f"{a}\n{b}")]
    assert cleaned(spark, texts) == {0: a, 1: b, 2: ""}


def test_every_shared_run_of_words_goes(spark):
    """Against a plain search, on texts put together from few parts."""
    random.seed(5)
    parts = [line(name, words) for name, words in zip("abcdefgh", (1, 3, 10, 20, 30, 45, 55, 70))]
    texts = [(i, " ".join(random.choices(parts, k=random.randint(1, 8)))) for i in range(120)]
    seen, expected = set(), {}
    for i, text in texts:
        words = text.split()
        runs = [tuple(words[at : at + 50]) for at in range(len(words) - 49)]
        gone = {at + k for at, run in enumerate(runs) if run in seen for k in range(50)}
        expected[i] = " ".join(w for at, w in enumerate(words) if at not in gone)
        seen.update(runs)
    assert cleaned(spark, texts) == expected


def test_empty_table(spark):
    assert cleaned(spark, []) == {}
