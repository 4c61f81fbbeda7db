"""The main text of web pages, from parser events and the density of text among tags.

The parser turns a page into lines, one for each block of text, and knows for each line how many tags
it took and which containers it lies in.  Lines with much text for their tags, smoothed over their
neighbours, mark where the article is; the container that holds nearly all of them gives the text,
short paragraphs included.  A headline or lead that stands beside that container belongs to it.  What an
element says of itself (a menu, a form, an advert, comments) is left out before that, but a name with such
a word in it may also describe the layout around an article; then the share of the page's text decides.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from honeytrail.sources import read_table

# Elements that hold no main text.
LEFT_OUT = {"aside", "audio", "button", "canvas", "datalist", "dialog", "footer", "head", "iframe", "menu", "nav",
            "noscript", "object", "script", "select", "style", "svg", "template", "textarea", "video"}
# Elements whose borders end a line.
BLOCKS = {"address", "article", "blockquote", "body", "caption", "center", "dd", "details", "div", "dl", "dt", "fieldset",
          "figcaption", "figure", "h1", "h2", "h3", "h4", "h5", "h6", "header", "hgroup", "hr", "html", "li", "main", "ol", "p",
          "pre", "section", "summary", "table", "tbody", "td", "tfoot", "th", "thead", "tr", "ul", "form"} | LEFT_OUT
# Blocks that may hold an article, rather than be a paragraph of one.
CONTAINERS = {"article", "body", "center", "div", "html", "main", "section", "table", "tbody", "td", "tr"}
EMPTY = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
# Words in a class or id that name something other than the article.
OTHER_NAMES = {"ad", "ads", "advert", "advertisement", "adverts", "banner", "breadcrumb", "breadcrumbs", "comment", "commentlist",
               "comments", "consent", "cookie", "cookies", "disqus", "footer", "gdpr", "masthead", "menu", "modal", "nav", "navbar",
               "navigation", "newsletter", "notice", "notices", "pagination", "popup", "promo", "related", "replies", "respond",
               "share", "sharing", "sidebar", "signup", "social", "sponsor", "sponsored", "subscribe", "toolbar"}
# Page builders call every block some kind of widget; only these whole names mean one beside the article.
WIDGETS = {"widget", "widget-area", "widgets"}
# What readers or lawyers wrote may be longer than the article, so its length proves nothing.
LONG_TEXTS = {"comment", "commentlist", "comments", "consent", "cookie", "cookies", "disqus", "gdpr", "notice", "notices", "replies", "respond"}
OTHER_ROLES = {"alert", "alertdialog", "banner", "complementary", "contentinfo", "dialog", "form", "menu", "menubar", "navigation",
               "search", "toolbar"}
NAME = re.compile(r"[a-z]+")
# Names such as has-sidebar and page-no-comments tell what is around an element, not what it is.
LAYOUT = re.compile(r"(?:(?<=[\s_-])|^)(?:has|no|with|without)[_-][\w-]+")
# Names such as comments-open and comment-count-3 tell in what state or place comments are.
STATE = re.compile(r"comments?[_-]+(?:open|closed|enabled|disabled|on|off|left|right|top|bottom|count)\b[\w-]*")
ARTICLES = {"article", "entry", "hentry", "post", "story"}
HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
# Spread, in lines, of the smoothing, and the share of the dense text that the article's container holds.
SPREAD, SHARE = 1.5, 0.9


class Lines(HTMLParser):
    """The lines of a page: text, number of tags, the innermost container around each, and the heading it is in.

    Containers are numbered as they open, from 1; ``parents`` has the one around each, and 0 is the page itself.

    Elements whose name leaves doubt are numbered and left out, except those in ``kept``; ``sizes`` has
    the length of text in each, and ``seen`` that of all text that may belong to an article.
    """

    def __init__(self, kept: frozenset[int] = frozenset()) -> None:
        super().__init__(convert_charrefs=True)
        self.lines: list[tuple[str, int, int, str]] = []
        self.open: list[tuple[str, bool, bool]] = []
        self.times_open: Counter[str] = Counter()
        self.headings: list[str] = []
        self.kept, self.sizes, self.seen = kept, {}, 0
        self.doubtful: list[tuple[int, int, int]] = []
        self.around = [0]
        self.containers, self.parents = ["page"], [0]
        self.left_out = self.surely_out = 0
        self.text: list[str] = []
        self.tags = 0

    def _end_line(self) -> None:
        if text := " ".join("".join(self.text).split()):
            self.lines.append((text, self.tags, self.around[-1], self.headings[-1] if self.headings else ""))
            self.tags = 0
        self.text = []

    def _is_other(self, tag: str, attrs: list[tuple[str, str | None]]) -> bool | None:
        """Whether an element is something other than the article; None if only a part of its name says so."""
        if tag in LEFT_OUT or tag == "header" and not (self.times_open["article"] or self.times_open["main"]):
            return True
        if tag in ("html", "body", "article", "main"):
            return False
        given = {k: v or "" for k, v in attrs}
        names = f"{given.get('class', '')} {given.get('id', '')}".lower()
        whole, told = set(names.split()), LAYOUT.sub(" ", names)
        words, sure = OTHER_NAMES.intersection(NAME.findall(told)), LONG_TEXTS.intersection(NAME.findall(STATE.sub(" ", told)))
        if (bool(whole & (OTHER_NAMES | WIDGETS) or sure) or given.get("role", "").lower() in OTHER_ROLES or "hidden" in given
                or given.get("aria-hidden") == "true" or "display:none" in given.get("style", "").replace(" ", "").lower()):
            return True
        return None if tag == "form" or words and not whole & ARTICLES else False

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.tags += 1
        if tag == "br":
            self.text.append("\n")
        if tag in EMPTY - {"hr"}:
            return
        if tag in BLOCKS:
            self._end_line()
            if tag == "body":  # a head that was never closed ends here
                self.open, self.doubtful, self.left_out, self.surely_out = [], [], 0, 0
                self.times_open, self.headings, self.around = Counter(), [], [0]
        if tag == "hr" or tag not in BLOCKS and not attrs:
            return
        if tag == "p" or tag == "li":
            self._close(tag, within=CONTAINERS | {"ul", "ol", "blockquote"})
        sure = other = self._is_other(tag, attrs)
        if other is None:
            number = len(self.sizes)
            self.sizes[number] = 0
            self.doubtful.append((len(self.open), number, self.seen))
            sure, other = False, number not in self.kept
        self.open.append((tag, other, sure))
        self.times_open[tag] += 1
        self.left_out += other
        self.surely_out += sure
        if tag in HEADINGS:
            self.headings.append(tag)
        if tag in CONTAINERS:
            self.parents.append(self.around[-1])
            self.around.append(len(self.containers))
            self.containers.append(tag)

    def _close(self, tag: str, within: set[str] = frozenset()) -> None:
        """Close the innermost open ``tag`` and what was left open in it, but not beyond ``within``."""
        for i in range(len(self.open) - 1 if self.times_open[tag] else -1, -1, -1):
            if self.open[i][0] == tag:
                self._measure(i)
                for name, other, sure in self.open[i:]:
                    self.left_out -= other
                    self.surely_out -= sure
                    self.times_open[name] -= 1
                    if name in CONTAINERS:
                        self.around.pop()
                    if name in HEADINGS:
                        self.headings.pop()
                del self.open[i:]
                return
            if self.open[i][0] in within:
                return

    def _measure(self, depth: int) -> None:
        """Note the length of text in the doubtful elements that end with the one at ``depth``."""
        while self.doubtful and self.doubtful[-1][0] >= depth:
            _, number, before = self.doubtful.pop()
            self.sizes[number] = self.seen - before

    def handle_endtag(self, tag: str) -> None:
        self.tags += 1
        if tag in BLOCKS:
            self._end_line()
        # The end of an inline element closes no block around it.
        self._close(tag, within=frozenset() if tag in BLOCKS else BLOCKS)

    def handle_data(self, data: str) -> None:
        if not self.surely_out:
            self.seen += len(data.strip())
        if not self.left_out:
            self.text.append(data)

    def close(self) -> None:
        super().close()
        self._end_line()
        self._measure(0)


def _dense(lines: list[tuple[str, int, int, str]]) -> tuple[np.ndarray, np.ndarray]:
    """Which lines have much text for their tags: the upper of two clusters of the smoothed ratio.

    Also which of them have it by themselves, without their neighbours.
    """
    ratio = np.array([len(text) / max(tags, 1) for text, tags, *_ in lines])
    reach = np.arange(-4, 5)
    weight = np.exp(-0.5 * (reach / SPREAD) ** 2)
    smooth = np.convolve(ratio, weight, "full")[4:-4] / np.convolve(np.ones(len(ratio)), weight, "full")[4:-4]
    limit = smooth.mean()
    for _ in range(50):
        upper = smooth >= limit
        if upper.all():
            break
        new = (smooth[upper].mean() + smooth[~upper].mean()) / 2
        if new == limit:
            break
        limit = new
    return smooth >= limit, ratio >= limit


def _inside(page: Lines, container: int) -> list[int]:
    """The lines within a container."""
    within = [False] * len(page.containers)
    for n in range(container, len(within)):
        within[n] = n == container or within[page.parents[n]]
    return [i for i, line in enumerate(page.lines) if within[line[2]]]


def _widened(page: Lines, dense: np.ndarray, chosen: int) -> set[int]:
    """The lines of the container ``chosen`` and those of the article that stand beside it.

    From the inside out, blocks that are mostly dense text are taken where the first of them are found, and
    headings before the container up to the page's title.  So are single lines between these and the container,
    and dense lines right in the elements around it, as in a page that never closes its elements.
    """
    lines, taken = page.lines, set(_inside(page, chosen))
    start = min(taken)
    path = [chosen]
    while path[-1]:
        path.append(page.parents[path[-1]])
    # For each container, the one on the path in which it lies, and the block there that it belongs to.
    on_path, places = set(path), [(0, 0)] * len(page.containers)
    for n in range(1, len(places)):
        parent = page.parents[n]
        places[n] = (n, 0) if n in on_path else (parent, n) if parent in on_path else places[parent]
    beside: dict[int, dict[tuple[bool, int], list[int]]] = {}
    for i, line in enumerate(lines):
        at, block = places[line[2]]
        beside.setdefault(at, {}).setdefault((True, block) if block else (False, i), []).append(i)
    dense_found, titled = False, any(lines[i][3] == "h1" for i in taken)
    for around in path[1:]:
        if titled:
            break
        blocks, new = beside.get(around, {}), set()
        for (nested, _), block in blocks.items():
            size = sum(len(lines[i][0]) for i in block)
            wanted = not (dense_found and nested)
            if 2 * sum(len(lines[i][0]) for i in block if dense[i] and wanted or lines[i][3] and i < start) >= size:
                new.update(block)
        first = min(new, default=start)
        new.update(block[0] for block in blocks.values() if len(block) == 1 and first < block[0] < start)
        dense_found = dense_found or any(dense[i] for i in new)
        titled = any(lines[i][3] == "h1" for i in new)
        taken |= new
    return taken


def _parsed(html: str, kept: frozenset[int] = frozenset()) -> Lines:
    page = Lines(kept)
    page.feed(html)
    page.close()
    return page


def main_text(html: str) -> str:
    """The article of a page, its blocks joined by line feeds; empty if there is none."""
    page = _parsed(html)
    if around := frozenset(n for n, size in page.sizes.items() if 2 * size > page.seen):
        page = _parsed(html, around)
    if not page.lines:
        return ""
    held = [0] * len(page.containers)
    smooth, alone = _dense(page.lines)
    for (text, _, container, _), dense in zip(page.lines, smooth, strict=True):
        held[container] += len(text) * bool(dense)
    for container in range(len(held) - 1, 0, -1):
        held[page.parents[container]] += held[container]
    # Containers are numbered as they open, so the last with enough of the dense text is the innermost.
    chosen = max(c for c, n in enumerate(held) if n >= SHARE * held[0])
    named = chosen
    while named and page.containers[named] not in ("article", "main"):
        named = page.parents[named]
    taken = _inside(page, named) if named or not chosen else sorted(_widened(page, alone, chosen))
    return "\n".join(page.lines[i][0] for i in taken)


def extract_text(pages: DataFrame) -> DataFrame:
    """``page_id, url, text, n_chars`` for every row of ``pages`` (``page_id, url, html``).

    A NULL or empty page has an empty text.  ``n_chars`` counts code points.
    """

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(html.as_py() or "") for html in batch.column(2)]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())],
                                             names=["page_id", "url", "text", "n_chars"])

    return pages.select(F.col("page_id").cast("bigint"), "url", "html").mapInArrow(extract, "page_id bigint, url string, text string, n_chars bigint")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page."""
    return extract_text(read_table(spark, folder, "pages"))
