"""Labelled pages to learn page layouts from: invented words in the layouts that
sites use, with every element marked as part of the article or not."""

from __future__ import annotations

import random

PAGES = 500  # pages a model is trained on
OTHER, END = "other", "end"


class Layouts:
    def __init__(self, seed: int = 11):
        self.random = random.Random(seed)

    def words(self, low: int, high: int) -> str:
        r = self.random
        said = ["".join(r.choices("aeinorstlu", k=r.randint(2, 9))) + r.choice(["", "", "", "", "", ",", "."]) for _ in range(r.randint(low, high))]
        return " ".join(said).capitalize() + r.choice([".", ".", "", " ..."])

    def element(self, tag: str, inner: str, names: tuple[str, ...] = ()) -> str:
        name = self.random.choice(names) if names and self.random.random() < 0.8 else ""
        attribute = f' {self.random.choice(["class", "class", "id"])}="{name}"' if name else ""
        return f"<{tag}{attribute}>{inner}</{tag}>"

    def links(self, low: int = 3, high: int = 9) -> str:
        items = [f'<a href="/">{self.words(1, 4)}</a>' for _ in range(self.random.randint(low, high))]
        return "<ul>" + "".join(f"<li>{x}</li>" for x in items) + "</ul>" if self.random.random() < 0.7 else " | ".join(items)

    def other(self) -> str:
        """A part of a page that is not the article."""
        r, e = self.random, self.element
        return r.choice(
            [
                lambda: e("nav", self.links(), ("menu", "navbar", "")),
                lambda: e("div", self.links(), ("nav", "menu", "breadcrumbs", "pagination", "related", "share", "social", "tags")),
                lambda: f'<div class="{r.choice(["ad", "ads", "advert", "banner", "sponsored", "promo"])}">{self.words(2, 40)}</div>',
                lambda: e("aside", f"<h3>{self.words(1, 4)}</h3>" + r.choice([self.links(), f"<p>{self.words(5, 60)}</p>"]), ("sidebar", "widget")),
                lambda: f'<div class="{r.choice(["sidebar", "widget", "side-bar"])}"><p>{self.words(5, 60)}</p>{self.links()}</div>',
                lambda: f'<div class="{r.choice(["cookie-notice", "consent", "notice", "popup", "alert"])}"><p>{self.words(5, 40)}</p><button>{self.words(1, 2)}</button></div>',
                lambda: e("form", f"<label>{self.words(1, 5)}</label><input><p>{self.words(2, 12)}</p><button>{self.words(1, 2)}</button>", ("search", "newsletter", "login")),
                lambda: self.comments(),
            ]
        )()

    def comments(self) -> str:
        name = self.random.choice(["comment", "reply", "user-comment"])
        inner = "".join(f'<{t} class="{name}"><p>{self.words(3, 80)}</p></{t}>' for t in self.random.choices(["div", "li", "article"], k=self.random.randint(1, 5)))
        tag = self.random.choice(["section", "div"])
        return f'<{tag} {self.random.choice(["id", "class"])}="{self.random.choice(["comments", "discussion", "replies"])}"><h2>{self.words(1, 3)}</h2>{inner}</{tag}>'

    def paragraph(self) -> str:
        r = self.random
        plain = self.words(1, r.choice([8, 60, 200]))
        return r.choice(
            [
                f"<p>{plain}</p>",
                f"<p>{plain}</p>",
                f"<p>{plain}</p>",
                f'<p>{plain} <a href="/">{self.words(1, 4)}</a> <em>{self.words(1, 9)}</em></p>',
                f"<p><b>{plain}<br>",
                f"<h2>{self.words(1, 8)}</h2>",
                f"<blockquote><p>{plain}</p></blockquote>",
                f"<ul><li>{self.words(1, 15)}</li><li>{self.words(1, 15)}</li></ul>",
                f"<figure><img><figcaption>{self.words(2, 12)}</figcaption></figure>",
                f"<table><tr><td>{self.words(1, 4)}</td><td>{self.words(1, 4)}</td></tr></table>",
                f"<div>{plain}</div>",
            ]
        )

    def marked(self, html: str) -> str:
        """``html`` between comments that mark it as no part of the article."""
        return f"<!--{OTHER}-->{html}<!--{END}-->"

    def page(self) -> str:
        r = self.random
        article = f"<h1>{self.words(1, 12)}</h1>" if r.random() < 0.9 else ""
        for _ in range(r.choice([0, 1, 2, 5, 10, 20])):
            article += self.paragraph() if r.random() < 0.93 else self.marked(self.other())
        if r.random() < 0.2:
            article += self.marked(self.comments())
        article = r.choice(
            [
                f"<article>{article}</article>",
                f"<article>{article}</article>",
                f"<main>{article}</main>",
                f"<main><article>{article}</article></main>",
                f'<div class="{r.choice(["content", "post-body", "entry-content", "article-text", "story"])}">{article}</div>',
                f'<div id="{r.choice(["content", "main"])}"><div>{article}</div></div>',
            ]
        )
        before = "".join(self.marked(self.other()) for _ in range(r.randint(0, 3)))
        after = "".join(self.marked(self.other()) for _ in range(r.randint(0, 3)))
        if r.random() < 0.6:
            before = self.marked(self.element("header", r.choice([self.words(1, 6), self.links(), f"<h1>{self.words(1, 4)}</h1>"]), ("header", "site-header"))) + before
        if r.random() < 0.8:
            after += self.marked(self.element(r.choice(["footer", "footer", "div"]), self.words(2, 20) + r.choice(["", self.links()]), ("footer",)))
        body = before + article + after
        return f"<html><head><title>{self.words(1, 9)}</title></head><body>{f'<div>{body}</div>' if r.random() < 0.3 else body}</body></html>"
