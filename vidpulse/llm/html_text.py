"""The main text of web pages, by containers that a host's pages agree on.

Pages of one host share a layout. Every page scores its containers and names
the one that holds its article; Spark adds up those votes per host, and each
page is read again with the host's winning container, unless its own holds
more of its text.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html import unescape

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vidpulse.llm.tables import landed, lookup_side, runs_on_executors
from vidpulse.llm.url_templates import url_host

runs_on_executors(__name__)

TOKEN = re.compile(r"""<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/<>]*)((?:[^<>"']|"[^"]*"|'[^']*')*+)>|<[!?][^>]*>""", re.S)
ATTRIBUTE = re.compile(r"""(?:^|\s)(class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", re.I)
RAW = {"script", "style", "textarea", "title", "noscript", "template", "svg", "iframe"}
SKIP = {"nav", "footer", "aside", "form", "button", "select", "dialog", "menu"}
CONTAINER = {"body", "main", "article", "section", "div", "td", "header"} | SKIP
BLOCK = CONTAINER | set("p h1 h2 h3 h4 h5 h6 ul ol li dl dt dd table tr th blockquote pre figure figcaption hr address".split())
HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
# Elements that end where one of these begins, as their end tags may be left out.
ENDED_BY = {"li": {"li"}, "td": {"td", "th", "tr"}, "th": {"td", "th", "tr"}, "tr": {"tr"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "p": BLOCK}
# Names that mark an element as not the article.
MARKS = set("""nav navbar navigation menu sidebar footer masthead breadcrumb breadcrumbs cookie cookies consent gdpr notice
    banner popup modal ad ads advert adverts advertisement sponsor sponsored promo newsletter subscribe login search share
    sharing social related recommended comment comments respond disqus pagination pager widget complementary""".split())
# Names such as has-sidebar or share-enabled say what a page has, not what the element is.
STATE = re.compile("^(has|with|no|is|show|hide)[-_]|[-_](enabled|disabled|open|closed|visible|hidden|on|off)$")


class Element:
    """A block element: its place in the page, how much text it holds, and
    whether its name says that it is something else than the article."""

    __slots__ = ("parent", "tag", "name", "named", "hinted", "in_main", "holds_main", "size", "hidden", "path")

    def __init__(self, parent: Element | None, tag: str, attributes: str):
        self.parent, self.tag, self.size, self.hidden, self.path = parent, tag, 0, False, None
        values = {k.lower(): v.strip("\"'").lower() for k, v in ATTRIBUTE.findall(attributes)} if attributes else {}
        self.name = ".".join([tag, *re.findall("[a-z]+", values.get("class", ""))[:3]])
        names = " ".join(values.values()).split()
        main = tag in ("article", "main")
        self.in_main = bool(parent and (parent.in_main or parent.tag in ("article", "main")))
        self.named = tag in SKIP or not MARKS.isdisjoint(names) or tag == "header" and not self.in_main
        self.hinted = any(not MARKS.isdisjoint(re.findall("[a-z]+", n)) for n in names if not STATE.search(n)) and not self.in_main
        if main or tag == "body":
            self.named, self.hinted = tag == "article" and "comment" in re.findall("[a-z]+", " ".join(names)), False
        self.holds_main = main and not self.named


class Path:
    """The general names of a block's containers, shared by all blocks in them."""

    __slots__ = ("above", "name", "depth", "below")

    def __init__(self, above: Path | None, name: str):
        self.above, self.name, self.depth = above, name, above.depth + 1 if above else 0
        self.below: dict[str, Path] = {}

    def container(self, name: str) -> Path:
        if name not in self.below:
            self.below[name] = Path(self, name)
        return self.below[name]

    def names(self) -> tuple[str, ...]:
        at, found = self, []
        while at.above:
            found.append(at.name)
            at = at.above
        return tuple(reversed(found))


def parse(html: str) -> tuple[list[Element], list[tuple[Element, str]]]:
    """A page's block elements, outer ones first, and its texts in order, each
    with the element around it. Unclosed and stray tags are tolerated."""
    root = Element(None, "", "")
    elements, texts, stack, parts, opened, at = [root], [], [root], [], Counter(), 0

    def close() -> None:
        text = " ".join(unescape("".join(parts)).split())
        parts.clear()
        # Of an article's own header, the heading is its title; the rest goes.
        if text and (not opened["header"] or any(opened[t] for t in HEADINGS)):
            texts.append((stack[-1], text))

    def leave() -> None:
        opened[stack.pop().tag] -= 1

    while m := TOKEN.search(html, at):
        parts.append(html[at:m.start()])
        at, tag, attributes = m.end(), (m[2] or "").lower(), m[3] or ""
        if tag in BLOCK:
            close()
            if m[1]:
                while opened[tag] and stack[-1].tag != tag:
                    leave()
                if opened[tag]:
                    leave()
            else:
                while tag in ENDED_BY.get(stack[-1].tag, ()):
                    leave()
                if tag != "hr":
                    stack.append(Element(stack[-1], tag, attributes))
                    elements.append(stack[-1])
                    opened[tag] += 1
        elif tag == "br":
            parts.append(" ")
        elif tag in RAW and not m[1]:
            end = re.compile(f"</{tag}[^>]*>", re.I).search(html, at)
            at = end.end() if end else len(html)
    parts.append(html[at:])
    close()
    return elements, texts


def text_blocks(html: str) -> list[tuple[Path, str, str]]:
    """``(path of containers, tag, text)`` of every block outside menus,
    adverts and the like, in page order.

    An element is left out for its name, but never when it holds an article or
    most of the page's text, unless an article or main element lies elsewhere.
    Inside an article only a whole name counts: a section ``related-work`` stays.
    """
    elements, texts = parse(html)
    for element, text in texts:
        element.size += len(text)
    for element in reversed(elements[1:]):
        element.parent.size += element.size
        element.parent.holds_main |= element.holds_main
    root = elements[0]
    root.path = Path(None, "")
    for element in elements[1:]:
        most = not root.holds_main and 2 * element.size > root.size
        element.hidden = element.parent.hidden or (element.named or element.hinted) and not element.holds_main and not most
        above = element.parent.path
        element.path = above.container(element.name) if element.tag in CONTAINER else above
    return [(element.path, element.tag, text) for element, text in texts if not element.hidden]


def best_container(blocks: list[tuple[Path, str, str]]) -> tuple[tuple[str, ...], int]:
    """The page's vote and its weight: the outermost article or main element
    with half of the text, else the deepest container with all of it."""
    seen: dict[Path, int] = {}
    for path, _, text in blocks:
        seen[path] = seen.get(path, 0) + len(text)
    held, waiting = dict(seen), {}
    for path in seen:
        while path and path not in waiting:
            waiting[path] = True
            path = path.above
    for path in sorted(waiting, key=lambda p: -p.depth):
        if path.above:
            held[path.above] = held.get(path.above, 0) + held.get(path, 0)
    total = sum(seen.values())
    named = [p for p, n in held.items() if p.name.split(".")[0] in ("article", "main") and 2 * n >= total]
    if named:
        best = min(named, key=lambda p: p.depth)
    else:
        best = max((p for p, n in held.items() if n == total), key=lambda p: p.depth, default=None)
    return (best.names(), held[best]) if best else ((), 0)


def inside(blocks: list[tuple[Path, str, str]], names: tuple[str, ...]) -> list[str]:
    """The texts of the containers on the path ``names``, with a heading that
    stands directly before an article without one."""
    known: dict[Path, bool] = {}

    def within(path: Path) -> bool:
        steps = []
        while path not in known and path.depth > len(names):
            steps.append(path)
            path = path.above
        if path not in known:
            known[path] = path.depth == len(names) and path.names() == names
        for step in steps:
            known[step] = known[path]
        return known[path]

    kept = [i for i, (path, _, _) in enumerate(blocks) if within(path)]
    if kept and kept[0] and names and blocks[kept[0]][1] not in HEADINGS:
        path, tag, _ = blocks[kept[0] - 1]
        if tag in HEADINGS and path.names() == names[:-1]:
            kept.insert(0, kept[0] - 1)
    return [blocks[i][2] for i in kept]


def main_text(html: str | None, winner: str | None) -> str:
    """The text of the containers on the ``winner`` path, or of the page's own
    best container where that one holds more. Blocks are joined by a newline."""
    blocks = text_blocks(html or "")
    own, least = best_container(blocks)
    path = tuple(winner.split(">")) if winner else own
    found = inside(blocks, path)
    return "\n".join(found if path == own or sum(map(len, found)) >= least else inside(blocks, own))


def host_containers(pages: DataFrame) -> DataFrame:
    """``(host, winner)``: the container path that most of a host's pages
    name, whatever their length; ties go to the path with more text, then to
    the smaller path."""
    def vote(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            best = [best_container(text_blocks(h or "")) for h in batch["html"]]
            yield pd.DataFrame({"host": batch["host"], "path": [">".join(p) for p, _ in best], "weight": [w for _, w in best]})

    votes = (pages.select("host", "html").mapInPandas(vote, "host string, path string, weight long")
             .filter("path <> ''").groupBy("host", "path").agg(F.count("*").alias("pages"), F.sum("weight").alias("weight")))
    order = Window.partitionBy("host").orderBy(F.desc("pages"), F.desc("weight"), "path")
    return votes.withColumn("n", F.row_number().over(order)).filter("n = 1").select("host", F.col("path").alias("winner"))


def extract_pages(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """``(page_id, url, text)`` for every page.

    Character references are decoded, white space in a block is one space,
    and blocks are joined by one newline; nothing else is dropped. A null or
    empty page has an empty text; pages without url are one host; repeated
    rows stay repeated; an empty table gives no rows.
    """
    known = pages.select(F.col(id_col).alias("page_id"), F.col(url_col).alias("url"), F.col(html_col).alias("html"),
                         url_host(F.col(url_col)).alias("host"))
    winners = lookup_side(landed(host_containers(known), "host-containers"))

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            text = [main_text(h, w) for h, w in zip(batch["html"], batch["winner"])]
            yield batch[["page_id", "url"]].assign(text=text)

    kind = pages.schema[id_col].dataType.simpleString()
    return known.join(winners, "host", "left").select("page_id", "url", "html", "winner").mapInPandas(
        read, f"page_id {kind}, url string, text string")
