"""Invented web pages with known main text, for training the extraction model.

Each page draws its layout at random: where the article stands, how its
container is named, and which menus, notices, adverts, forms, sidebars and
reader comments surround or interrupt it. Elements of the main text carry the
attribute ``data-main``, which the model never sees.
"""

from __future__ import annotations

import random

MAIN = "data-main"


class _Page:
    def __init__(self, seed: int):
        self.random = random.Random(seed)

    def words(self, low: int, high: int) -> str:
        pick = self.random
        text = " ".join("".join(pick.choices("etaoinshrdlu", k=pick.randint(2, 9))) for _ in range(pick.randint(low, high)))
        return text.capitalize() + pick.choice(["", ".", "."])

    def prose(self, low: int = 3, high: int = 90) -> str:
        return " ".join(self.words(1, 14) for _ in range(self.random.randint(1, max(1, high // 12)))) if self.random.random() < 0.8 else self.words(1, low)

    def links(self, attributes: str = "") -> str:
        items = "".join(f'<li><a href="/{k}">{self.words(1, 5)}</a></li>' for k in range(self.random.choice([1, 1, 2, 3, 4, 5, 6, 8])))
        return f"<ul {attributes}>{items}</ul>"

    def boilerplate(self, tags: str, names: str, body: str) -> str:
        tag, name = self.random.choice(tags.split()), self.random.choice(names.split())
        mark = self.random.choice(["class", "id"])
        return f'<{tag} {mark}="{name}">{body}</{tag}>' if tag not in ("nav", "footer", "aside", "header") or self.random.random() < 0.5 else f"<{tag}>{body}</{tag}>"

    def noise(self) -> str:
        pick = self.random.randrange(8)
        paragraph = f"<p>{self.prose()}</p>"
        return [
            lambda: self.boilerplate("nav div header", "menu navbar navigation breadcrumb site-nav", self.links()),
            lambda: self.boilerplate("div aside section", "ad ads advert sponsored promo banner", self.random.choice([self.prose(), paragraph])),
            lambda: self.boilerplate("div section", "cookie-notice notice alert gdpr consent", paragraph + "<button>OK</button>"),
            lambda: self.boilerplate("aside div", "sidebar widget related recommended more-stories", f"<h3>{self.words(1, 4)}</h3>" + self.random.choice([self.links(), paragraph])),
            lambda: f'<form class="{self.random.choice(["newsletter", "search", "login"])}"><label>{self.words(1, 8)}</label><input><p>{self.words(2, 12)}</p></form>',
            lambda: self.boilerplate("div section ul", "share social tags tools", self.links()),
            lambda: self.boilerplate("footer div", "footer copyright legal site-footer", self.random.choice([self.prose(), paragraph, self.links()])),
            self.comments,
        ][pick]()

    def comments(self) -> str:
        one = "".join(f'<div class="{self.random.choice(["comment", "reply", "comment-body"])}"><b>{self.words(1, 2)}</b><p>{self.prose()}</p></div>' for _ in range(self.random.randint(1, 5)))
        return self.boilerplate("div section", "comments discussion responses disqus", f"<h3>{self.words(1, 3)}</h3>{one}")

    def figure(self) -> str:
        caption = f"<figcaption {MAIN}>{self.words(1, 14)}</figcaption>"
        return f'<figure {MAIN}><img src="/picture.jpg">{caption}</figure>'

    def data_table(self) -> str:
        columns = self.random.randint(2, 4)
        rows = [[f"<{tag} {MAIN}>{self.words(1, 3)}</{tag}>" for _ in range(columns)] for tag in ["th", *["td"] * self.random.randint(1, 5)]]
        return f"<table {MAIN}>" + "".join(f"<tr {MAIN}>{''.join(row)}</tr>" for row in rows) + "</table>"

    def title(self) -> str:
        title = f"<h1 {MAIN}>{self.words(2, 12)}</h1>"
        if self.random.random() < 0.7:
            return title
        lead = f"<p {MAIN}>{self.words(3, 14)}</p>" if self.random.random() < 0.4 else ""
        return f"<header {MAIN}>{title}{lead}</header>"

    def article(self) -> str:
        body = [self.title()] if self.random.random() < 0.9 else []
        for _ in range(self.random.randint(1, 14)):
            kind = self.random.random()
            if kind < 0.72:
                body.append(f"<p {MAIN}>{self.prose()}</p>")
            elif kind < 0.8:
                body.append(f"<h2 {MAIN}>{self.words(1, 7)}</h2>")
            elif kind < 0.84:
                body.append(self.links(MAIN).replace("<li", f"<li {MAIN}").replace("<a", f"<a {MAIN}"))
            elif kind < 0.88:
                body.append(f"<blockquote {MAIN}><p {MAIN}>{self.prose()}</p></blockquote>")
            elif kind < 0.9:
                body.append(f"<p {MAIN}><b {MAIN}>{self.prose()}<br>")
            elif kind < 0.94:
                body.append(self.random.choice([self.figure, self.data_table])())
            else:
                body.append(self.noise())
        tag = self.random.choice(["article", "article", "main", "div", "section"])
        name = "" if tag in ("article", "main") and self.random.random() < 0.6 else f' class="{self.random.choice("content post entry article-body story text main-content".split())}"'
        return f"<{tag}{name} {MAIN}>{''.join(body)}</{tag}>"

    def html(self) -> str:
        before, after = ("".join(self.noise() for _ in range(self.random.randint(0, 4))) for _ in range(2))
        middle = before + self.article() + after
        if self.random.random() < 0.4:
            middle = f'<div class="{self.random.choice(["wrapper", "container", "page", "row"])}" {MAIN}>{middle}</div>'
        return f"<html {MAIN}><head><title>{self.words(2, 8)}</title></head><body {MAIN}>{middle}</body></html>"


def training_pages(pages: int) -> list[str]:
    """The first ``pages`` invented pages; always the same ones."""
    return [_Page(seed).html() for seed in range(pages)]
