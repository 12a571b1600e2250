"""Main text of web pages: boosted trees over the elements, decoded from the top down.

Every element gets features of its tag, its name and class tokens, its depth,
the text and link density below it, and its siblings. Boosted trees turn them
into log odds of belonging to the main text, and decoding picks the best set of
elements in which none is kept below a dropped one.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newsdesk.llm.boosting import Trees, fit_trees
from newsdesk.llm.page_layouts import MAIN, training_pages

TRAINING_PAGES = 500
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
HIDDEN = frozenset("head script style template noscript title svg iframe textarea select button object".split())
INLINE = frozenset("a abbr b bdi bdo cite code data del dfn em font i img ins kbd label mark q s samp small span strong sub sup time u var wbr".split())
CLOSED_BY_BLOCKS = frozenset(["p"])
CLOSED_BY_LIKE = {"li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "tr": ("tr", "td", "th"), "td": ("td", "th"), "th": ("td", "th"), "option": ("option",)}
TAG_GROUPS = ("article main", "nav menu", "header", "footer", "aside", "form fieldset label input", "div section", "p blockquote pre", "ul ol dl",
              "li dt dd", "a", "h1", "h2 h3 h4 h5 h6", "table tbody thead tr td th", "figure figcaption", "html body")
TOKEN_GROUPS = ("article content post entry story text body main", "comment comments reply discussion responses disqus",
                "nav navbar navigation menu breadcrumb breadcrumbs", "ad ads advert advertisement sponsored sponsor promo banner",
                "cookie notice alert gdpr consent popup modal", "sidebar widget related recommended more",
                "footer copyright legal", "share social tags tools newsletter search login subscribe")
_TAG_GROUP = {tag: k for k, group in enumerate(TAG_GROUPS) for tag in group.split()}
_TOKEN_GROUP = {token: k for k, group in enumerate(TOKEN_GROUPS) for token in group.split()}
_TOKENS = re.compile(r"[a-z]+")


class Page(HTMLParser):
    """The elements of a page in order, and its visible text in pieces."""

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.tags, self.parents, self.tokens, self.main = ["#page"], [0], [frozenset()], [True]
        self.pieces: list[tuple[int, str]] = []
        self._open, self._hidden = [0], 0
        self.feed(html)
        self.close()

    def parse_marked_section(self, i, report=1):
        """Marked sections have no meaning in web pages and are skipped like comments."""
        end = self.rawdata.find(">", i)
        return end + 1 if end >= 0 else -1

    def handle_starttag(self, tag, attrs):
        if tag not in INLINE:
            self.pieces.append((0, " "))
            self._close_implied(tag)
        if tag in VOID:
            return
        given = dict(attrs)
        names = " ".join(given.get(key) or "" for key in ("class", "id", "role")).lower()
        self._open.append(len(self.tags))
        self.tags.append(tag)
        self.parents.append(self._open[-2])
        self.tokens.append(frozenset(_TOKEN_GROUP[token] for token in _TOKENS.findall(names) if token in _TOKEN_GROUP))
        self.main.append(MAIN in given)
        self._hidden += tag in HIDDEN

    def _close_implied(self, tag):
        closed = CLOSED_BY_LIKE.get(tag, ()) or CLOSED_BY_BLOCKS
        for at in range(len(self._open) - 1, 0, -1):
            own = self.tags[self._open[at]]
            if own in closed:
                self._close(at)
                return
            if own not in INLINE and own != "p":
                return

    def _close(self, at):
        self._hidden -= sum(self.tags[node] in HIDDEN for node in self._open[at:])
        del self._open[at:]

    def handle_endtag(self, tag):
        if tag not in INLINE:
            self.pieces.append((0, " "))
        for at in range(len(self._open) - 1, 0, -1):
            if self.tags[self._open[at]] == tag:
                self._close(at)
                return

    def handle_data(self, data):
        if not self._hidden:
            self.pieces.append((self._open[-1], data))

    def features(self) -> np.ndarray:
        """One row for each element."""
        size, parents = len(self.tags), self.parents
        own, sentences = [0] * size, [0] * size
        for node, text in self.pieces:
            length = len(text.strip())
            own[node] += length
            sentences[node] += text.count(".") + text.count(",") if length else 0
        chars, elements = own.copy(), [1] * size
        linked = [count if tag == "a" else 0 for count, tag in zip(own, self.tags)]
        for node in range(size - 1, 0, -1):
            up = parents[node]
            if self.tags[node] == "a":
                linked[node] = chars[node]
            chars[up] += chars[node]
            linked[up] += linked[node]
            elements[up] += elements[node]
            sentences[up] += sentences[node]
        depth, children, alike, place = [0] * size, [0] * size, {}, [0] * size
        above = [frozenset()] * size
        for node in range(1, size):
            up = parents[node]
            depth[node], above[node] = depth[up] + 1, above[up] | self.tokens[up]
            place[node] = children[up]
            children[up] += 1
            alike[up, self.tags[node]] = alike.get((up, self.tags[node]), 0) + 1
        rows = np.zeros((size, len(TAG_GROUPS) * 2 + len(TOKEN_GROUPS) * 2 + 11), np.float32)
        for node in range(size):
            up, row = parents[node], rows[node]
            group, outer = _TAG_GROUP.get(self.tags[node]), _TAG_GROUP.get(self.tags[up])
            if group is not None:
                row[group] = 1
            if outer is not None:
                row[len(TAG_GROUPS) + outer] = 1
            at = 2 * len(TAG_GROUPS)
            for token in self.tokens[node]:
                row[at + token] = 1
            for token in above[node]:
                row[at + len(TOKEN_GROUPS) + token] = 1
            row[-11:] = (depth[node], np.log1p(chars[node]), linked[node] / (chars[node] + 1), chars[node] / elements[node], elements[node],
                         sentences[node] / (chars[node] + 1), children[up], alike.get((up, self.tags[node]), 0), place[node],
                         chars[node] / (chars[0] + 1), linked[up] / (chars[up] + 1))
        return rows

    def text(self, log_odds: np.ndarray) -> str:
        """The text of the best choice of elements, in page order, with single spaces."""
        gain = log_odds.tolist()
        gain[0] = 0.0
        for node in range(len(gain) - 1, 0, -1):
            if gain[node] > 0:
                gain[self.parents[node]] += gain[node]
        kept = [True] * len(gain)
        for node in range(1, len(gain)):
            kept[node] = kept[self.parents[node]] and gain[node] > 0
        return " ".join("".join(text for node, text in self.pieces if kept[node]).split())


@lru_cache(maxsize=1)
def trained_model() -> Trees:
    """Trees fitted to invented pages; the same in every process."""
    pages = [Page(html) for html in training_pages(TRAINING_PAGES)]
    return fit_trees(np.concatenate([page.features()[1:] for page in pages]), np.concatenate([page.main[1:] for page in pages]).astype(float))


def extract_main_text(pages: DataFrame) -> DataFrame:
    """The main text of every row of ``pages`` (page_id, url, html).

    Character references are decoded, white space becomes one space, and blocks
    are joined in page order by one space. A page without main text, an empty and
    a null one give an empty text. Returns page_id, url, text, n_chars.
    """
    model = trained_model()

    def extract(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in columns:
            texts = []
            for first in range(0, len(column), 200):
                parsed = [Page(html or "") for html in column.slice(first, 200).to_pylist()]
                rows = [page.features() for page in parsed]
                odds = np.split(model.log_odds(np.concatenate(rows)), np.cumsum([len(own) for own in rows])[:-1])
                texts.extend(page.text(own) for page, own in zip(parsed, odds))
            yield pa.array(texts, pa.string())

    extract.__annotations__ = {"columns": Iterator[pa.Array], "return": Iterator[pa.Array]}
    text = F.arrow_udf(extract, "string")(F.col("html"))
    return pages.select("page_id", "url", text.alias("text")).withColumn("n_chars", F.length("text").cast("long"))
