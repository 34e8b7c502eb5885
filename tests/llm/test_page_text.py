import time

from lossrun.llm.page_text import Page, extract_main_text

SCHEMA = "page_id long, url string, html string, text string"
LONG = "Some words of a story, told at length and with care. " * 6
# Invented pages.
PAGES = {
    "unclosed tags": (
        '<!DOCTYPE html><html><head><title>T</title><script>var t="</p>";</script></head><body><nav><ul><li><a href="/a">Home</a></li></ul></nav>'
        '<!-- ad --><div class="ad">Buy now.</div><article><h1>Head &amp; line</h1><p><b>Bold\n start.<br><p>Next&nbsp;one  &lt;3.</p></article>'
        "<footer>&copy; site</footer></body></html>",
        "Head & line\nBold start.\nNext one <3.",
    ),
    "reader comments": (
        f'<body><header><h1>Site</h1></header><main><h1>Title</h1><p>{LONG}</p><aside><p>Related things</p></aside><p>{LONG}</p>'
        f'<section id="comments"><h2>Comments</h2><div class="comment"><p>{LONG}</p></div></section></main></body>',
        f"Title\n{LONG.strip()}\n{LONG.strip()}",
    ),
    "classes only": (
        f'<body><div class="cookie-notice"><p>We use cookies.</p><button>OK</button></div><div class="post-body"><h2>Title</h2><p>{LONG}</p></div>'
        '<div class="sidebar"><p>Other posts</p><ul><li><a href="/">One</a></li></ul></div><form><input><p>Join us</p></form></body>',
        f"Title\n{LONG.strip()}",
    ),
    "head left open": (
        f"<html><head><title>T</title><noscript><img></noscript><meta><body><nav><a href='/a'>Home</a></nav><article><h1>Title</h1><p>{LONG}</p></article></body></html>",
        f"Title\n{LONG.strip()}",
    ),
    "neither head nor body closed": (f"<head><title>T</title><article><h1>Title</h1><p>{LONG}</p></article>", f"Title\n{LONG.strip()}"),
    "formulas and drawings": (
        f"<body><nav><a href='/a'><svg><title>Logo</title><text>Home</text></svg></a></nav><article><h1>Title</h1><p>{LONG}</p>"
        "<p>So <math><mi>x</mi><mo>=</mo><mn>2</mn><annotation>x=2</annotation></math> holds, as "
        "<svg><desc>A line.</desc><path d=''/><text>drawn</text></svg> and <object data='a.pdf'>told</object> here.</p></article></body>",
        f"Title\n{LONG.strip()}\nSo x=2 holds, as drawn and told here.",
    ),
    "none": (None, ""),
    "empty": ("", ""),
    "menu only": ('<body><nav><ul><li><a href="/">One</a></li><li><a href="/">Two</a></li></ul></nav></body>', ""),
}


def test_main_text_of_pages(spark):
    deep = "<div>" * 3000 + "<p>x</p>"
    rows = [(i, name, html, "x") for i, (name, (html, _)) in enumerate(PAGES.items())] + [(99, "deep", deep, "x")]
    found = {r.url: r.text for r in extract_main_text(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert {name: found[name] for name in PAGES} == {name: text for name, (_, text) in PAGES.items()}
    assert len(found) == len(rows)


def test_articles_of_the_sample_pages(spark, data_dir):
    """In the sample tables, the text of a page is what stands in its article."""
    import html
    import re

    pages = spark.read.parquet(f"{data_dir}/sf0.001/pages.parquet")
    source = {r.page_id: r.html for r in pages.collect()}
    for row in extract_main_text(pages).collect():
        article = re.search("<article>(.*)</article>", source[row.page_id], re.S)[1]
        blocks = (" ".join(html.unescape(re.sub("<[^>]*>", " ", b)).split()) for b in re.split("</?(?:p|h1|h2)>", article))
        assert " ".join(row.text.split()) == " ".join(" ".join(b for b in blocks if b).split())


def test_many_open_tags():
    """Every tag looks for the elements that it ends, however many are open."""
    for html in ("<b>" * 40_000, "<p><div>" + "<b>" * 40_000 + "<hr></i>" * 40_000):
        begun = time.monotonic()
        assert len(Page(html).tags) > 40_000
        assert time.monotonic() - begun < 10
