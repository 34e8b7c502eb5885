"""The main text of web pages, by gradient-boosted trees over their elements.

Every element of a page gets features: depth, text and link density of its
subtree, words in its attributes, its standing among its siblings. The trees
say how likely each belongs to the article. Decoding then picks the likeliest
choice for the whole page in which nothing inside a dropped element is kept.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from html.parser import HTMLParser

import numpy as np
import pandas as pd
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lossrun.llm.page_layouts import END, OTHER, PAGES, Layouts
from lossrun.llm.storage import in_small_batches

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
UNSEEN = frozenset("head title script style noscript template iframe textarea select desc metadata annotation annotation-xml".split())
BLOCKS = frozenset(
    "address article aside blockquote body center dd details dialog div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 header html li main menu nav ol p pre section summary table tbody td tfoot th thead tr ul".split()
)
# A start tag ends an open element of the same row, up to an element of the last column.
ENDS_P = BLOCKS - {"html", "body", "li", "td", "th", "tr", "tbody", "thead", "tfoot", "dd", "dt", "summary", "figcaption"} | {"hr"}
ENDED = {
    "li": ({"li"}, {"ul", "ol", "menu"}),
    "dt": ({"dt", "dd"}, {"dl"}),
    "dd": ({"dt", "dd"}, {"dl"}),
    "tr": ({"tr", "td", "th"}, {"table"}),
    "td": ({"td", "th"}, {"tr", "table"}),
    "th": ({"td", "th"}, {"tr", "table"}),
    "option": ({"option"}, {"select"}),
}
# Anything else ends an open head, whose end tag may be left out.
IN_HEAD = frozenset("html head base basefont bgsound link meta title noscript noframes style script template".split())
# Words in class names, ids and roles that tell what an element is for.
CONTENT_WORDS = frozenset("article body content entry main post story text".split())
OTHER_WORDS = frozenset(
    "ad ads advert advertisement alert banner breadcrumb breadcrumbs byline comment comments consent cookie cookies discussion "
    "disqus footer form header login menu modal nav navbar navigation newsletter notice pager pagination popup privacy promo "
    "promoted related replies reply respond search share sharing sidebar signup social sponsor sponsored subscribe tags toolbar "
    "widget".split()
)
OTHER_TAGS = frozenset("aside button dialog footer form header input menu nav".split())
ATTRIBUTE_WORD = re.compile(r"[A-Z]?[a-z]+")
WHITE = re.compile(r"[ \t\n\r\f\v]+")


class Page(HTMLParser):
    """Elements of a page in document order, with their parents, and its text
    pieces with the element each lies in."""

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.tags, self.parents, self.attributes = ["#page"], [-1], [{}]
        self.pieces: list[tuple[int, str]] = []
        self.open = [0]
        self.depths: defaultdict[str, list[int]] = defaultdict(list)  # places in ``open`` by tag
        self.feed(html)
        self.close()

    def pop_to(self, tags: set[str] | frozenset[str], limits: set[str] | frozenset[str]) -> None:
        """Close the innermost open element of ``tags``, unless one of ``limits``
        lies further in."""
        depth = self.innermost(tags)
        if depth and (depth == len(self.open) - 1 or depth >= self.innermost(limits)):
            for element in self.open[depth:]:
                self.depths[self.tags[element]].pop()
            del self.open[depth:]

    def innermost(self, tags: set[str] | frozenset[str]) -> int:
        """Place in ``open`` of the innermost element of ``tags``, 0 if none is open."""
        return max((self.depths[tag][-1] for tag in tags if self.depths.get(tag)), default=0)

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag not in IN_HEAD:
            self.pop_to({"head"}, {"body", "noscript", "template"})
        if tag in ENDS_P:
            self.pop_to({"p"}, {"td", "th", "table", "button", "div", "article", "section", "li", "blockquote"})
        if tag in ENDED:
            self.pop_to(*ENDED[tag])
        self.tags.append(tag)
        self.parents.append(self.open[-1])
        self.attributes.append({k: v or "" for k, v in attrs if k in ("class", "id", "role")})
        if tag not in VOID:
            self.depths[tag].append(len(self.open))
            self.open.append(len(self.tags) - 1)
        elif tag == "br":
            self.pieces.append((self.open[-1], " "))

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag: str) -> None:
        if tag not in VOID:
            self.pop_to({tag}, frozenset() if tag in BLOCKS else BLOCKS)

    def handle_data(self, data: str) -> None:
        if self.tags[self.open[-1]] == "head" and WHITE.sub("", data):
            self.pop_to({"head"}, frozenset())
        self.pieces.append((self.open[-1], data))


class MarkedPage(Page):
    """A training page; ``labels`` tells which elements belong to the article."""

    def __init__(self, html: str):
        self.labels, self.other = [1], 0
        super().__init__(html)

    def handle_comment(self, data: str) -> None:
        self.other += {OTHER: 1, END: -1}.get(data, 0)

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        super().handle_starttag(tag, attrs)
        self.labels.append(int(not self.other and tag not in UNSEEN))


def features(page: Page) -> np.ndarray:
    """One row of figures for each element."""
    n = len(page.tags)
    parents = page.parents
    chars, linked, stops, size, inputs, headings = (np.zeros(n) for _ in range(6))
    depth, unseen, children = [0] * n, [False] * n, np.zeros(n)
    inside = np.zeros((n, 2))  # below an element named as article, as something else
    words = np.zeros((n, 2))
    in_link = [False] * n
    order = np.zeros(n)
    for i in range(1, n):
        parent, tag = parents[i], page.tags[i]
        depth[i], unseen[i], in_link[i] = depth[parent] + 1, unseen[parent] or tag in UNSEEN, in_link[parent] or tag == "a"
        order[i] = children[parent]
        children[parent] += 1
        named = set(w.lower() for v in page.attributes[i].values() for w in ATTRIBUTE_WORD.findall(v)) if page.attributes[i] else ()
        words[i] = len(CONTENT_WORDS.intersection(named)), len(OTHER_WORDS.intersection(named))
        inside[i] = inside[parent] + (tag in ("article", "main") or words[i, 0] > 0, tag in OTHER_TAGS or words[i, 1] > 0)
        size[i], inputs[i], headings[i] = 1, tag in ("input", "button", "select", "textarea"), re.fullmatch("h[1-6]", tag) is not None
    for i, piece in page.pieces:
        if not unseen[i] and (piece := piece.strip()):
            chars[i] += len(piece)
            linked[i] += len(piece) * in_link[i]
            stops[i] += piece.count(",") + piece.count(".")
    for i in range(n - 1, 0, -1):
        for figure in (chars, linked, stops, size, inputs, headings):
            figure[parents[i]] += figure[i]
    up = np.array([0, *parents[1:]])
    tags = page.tags
    return np.column_stack(
        [
            depth,
            np.log1p(chars),
            np.log1p(chars / np.maximum(size, 1)),
            linked / np.maximum(chars, 1),
            np.log1p(1000 * stops / np.maximum(chars, 1)),
            chars / max(chars[0], 1),
            chars / np.maximum(chars[up], 1),
            children[up],
            order / np.maximum(children[up], 1),
            np.log1p(size),
            words[:, 0],
            words[:, 1],
            words[up, 1],
            inside[:, 0],
            inside[:, 1],
            inputs / np.maximum(size, 1),
            headings / np.maximum(size, 1),
            [t in OTHER_TAGS for t in tags],
            [t in ("article", "main") for t in tags],
            [t in BLOCKS and t not in OTHER_TAGS for t in tags],
        ]
    ).astype(np.float64)


def decode(parents: list[int], margins: np.ndarray) -> list[bool]:
    """The likeliest choice of kept elements in which every kept one has a kept
    parent. ``margins`` holds the log odds of keeping."""
    n = len(parents)
    keep, drop = -np.logaddexp(0, -margins), -np.logaddexp(0, margins)
    keep, drop = keep.tolist(), drop.tolist()
    for i in range(n - 1, 0, -1):  # children come after their parents
        keep[parents[i]] += max(keep[i], drop[i])
        drop[parents[i]] += drop[i]
    kept = [True] * n
    for i in range(1, n):
        kept[i] = kept[parents[i]] and keep[i] >= drop[i]
    return kept


class Trees:
    """Boosted regression trees as arrays: the sum of their leaves times two is
    the log odds."""

    def __init__(self, model: GBTClassificationModel):
        self.trees = []
        for weight, tree in zip(model.treeWeights, model.trees):
            nodes: list[tuple[int, float, int, int, float]] = []
            waiting = [(tree._call_java("rootNode"), -1, False)]
            while waiting:
                node, parent, right = waiting.pop()
                if parent >= 0:
                    feature, threshold, low, high, value = nodes[parent]
                    nodes[parent] = (feature, threshold, low, len(nodes), value) if right else (feature, threshold, len(nodes), high, value)
                here = len(nodes)
                if node.subtreeDepth():
                    nodes.append((node.split().featureIndex(), node.split().threshold(), 0, 0, 0.0))
                    waiting += [(node.leftChild(), here, False), (node.rightChild(), here, True)]
                else:
                    nodes.append((0, np.inf, here, here, weight * node.prediction()))
            self.trees.append((tree.depth, *map(np.array, zip(*nodes))))

    def margins(self, rows: np.ndarray) -> np.ndarray:
        total, every = np.zeros(len(rows)), np.arange(len(rows))
        for depth, feature, threshold, low, high, value in self.trees:
            at = np.zeros(len(rows), np.int64)
            for _ in range(depth):
                at = np.where(rows[every, feature[at]] <= threshold[at], low[at], high[at])
            total += value[at]
        return 2 * total


def main_text(html: str, trees: Trees) -> str:
    """The kept text of a page: character references decoded, white space inside
    a block made one space, blocks joined by line breaks."""
    page = Page(html)
    kept = decode(page.parents, trees.margins(features(page)))
    block, seen = [0] * len(page.tags), [True] * len(page.tags)
    for i in range(1, len(page.tags)):
        parent = page.parents[i]
        block[i] = i if page.tags[i] in BLOCKS else block[parent]
        seen[i] = seen[parent] and kept[i] and page.tags[i] not in UNSEEN
    lines: list[tuple[int, list[str]]] = []
    for i, piece in page.pieces:
        if seen[i]:
            if not lines or lines[-1][0] != block[i]:
                lines.append((block[i], []))
            lines[-1][1].append(piece)
    texts = (WHITE.sub(" ", "".join(pieces)).strip() for _, pieces in lines)
    return "\n".join(text for text in texts if text)


def train_layouts(spark: SparkSession, pages: int = PAGES) -> Trees:
    """Trees fitted on the elements of ``pages`` invented pages."""
    layouts, rows = Layouts(), []
    for _ in range(pages):
        page = MarkedPage(layouts.page())
        rows += [(float(label), row) for label, row in zip(page.labels[1:], features(page)[1:].tolist())]
    table = spark.createDataFrame(pd.DataFrame(rows, columns=["label", "row"]), "label double, row array<double>")
    table = table.select("label", array_to_vector("row").alias("features")).coalesce(4)
    return Trees(GBTClassifier(maxIter=20, maxDepth=4, stepSize=0.3, seed=3).fit(table))


def extract_main_text(pages: DataFrame) -> DataFrame:
    """page_id, url and text, the main text of each page; empty if there is none,
    or if html is null. One output row per input row."""
    shared = pages.sparkSession.sparkContext.broadcast(train_layouts(pages.sparkSession))

    @F.pandas_udf("string")
    def extract(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield pd.Series([main_text(html, shared.value) for html in batch], dtype=object)

    return in_small_batches(pages).select("page_id", "url", extract(F.coalesce("html", F.lit(""))).alias("text"))


def page_text_report(pages: DataFrame) -> DataFrame:
    return extract_main_text(pages).withColumn("n_chars", F.length("text").cast("long"))
