"""A page's block elements as a tree, with the text that each one holds itself."""

from __future__ import annotations

import math
import re
from collections import Counter
from dataclasses import dataclass, field
from html.parser import HTMLParser

# Elements that run along with the text around them; all others start a block.
INLINE = set("a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span strike strong sub sup time tt u var".split())
BREAKS = {"br", "hr", "wbr", "img"}
VOID = BREAKS | set("area base col embed input link meta param source track".split())
# Their content is never text of the page.
HIDDEN = set("head title script style noscript noframes template svg math iframe object select option textarea button canvas audio video".split())
# All that can stand in a head; anything else begins the body, also without </head> and <body>.
IN_HEAD = set("html head title script style noscript noframes template base basefont bgsound link meta".split())
# A new one ends an open one of the same kind, as in pages without closing tags.
SIBLINGS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}}

TAGS = "article main section div p heading li list table quote pre nav header footer aside form figure body other".split()
KINDS = {
    **{t: t for t in TAGS},
    **{f"h{i}": "heading" for i in range(1, 7)},
    **dict.fromkeys(["ul", "ol", "dl"], "list"),
    **dict.fromkeys(["dt", "dd"], "li"),
    **dict.fromkeys(["tr", "td", "th", "tbody", "thead"], "table"),
    "blockquote": "quote",
    "figcaption": "figure",
    "fieldset": "form",
}
# Parts of class, id and role values that tell what a block is for.
HINTS = {
    "content": "article|content|main|post|entry|story|body|text|prose",
    "head": "header|banner|masthead",
    "menu": r"nav|menu|breadcrumb|toolbar|pagination|toc\b",
    "footer": "footer|copyright|legal|imprint",
    "side": "side|aside|widget|related|recommend|popular|trending|tags",
    "advert": r"\bads?\b|advert|sponsor|promo|commercial",
    "notice": "cookie|consent|notice|alert|popup|modal|newsletter|subscri|paywall|disclaimer",
    "talk": "comment|discuss|respon|repl|disqus|feedback",
    "form": "form|search|login|signup|share|social",
}
_HINTS = [re.compile(pattern) for pattern in HINTS.values()]
_LEGAL = re.compile(r"©|\bcopyright\b|\ball rights reserved\b", re.IGNORECASE)
# Where a block is: in an article or main element, in something framed off there or elsewhere
# (a menu, a sidebar, comments), beside an article, or on a page that has none.
PLACES = "article framed_in_article framed beside open".split()
FRAMES = {"nav", "aside", "footer", "form", "fieldset"}
FEATURES = [*TAGS, *HINTS, *PLACES, "length", "links", "sentences", "all_links", "share", "bias"]


@dataclass
class Block:
    tag: str
    parent: int
    names: str
    label: int | None
    length: int = 0
    linked: int = 0
    marks: int = 0
    all_length: int = 0
    all_linked: int = 0
    legal: bool = False
    hints: list[str] = field(default_factory=list)
    place: str = ""


@dataclass
class Page:
    """Blocks, parents first, and (block, text) runs in page order."""

    blocks: list[Block] = field(default_factory=list)
    runs: list[tuple[int, str]] = field(default_factory=list)


class _Reader(HTMLParser):
    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.page = Page([Block("body", -1, "", None)])
        self.open, self.run, self.in_link, self.linked, self.hidden = [0], [], False, 0, []
        self.open_tags = Counter()

    def _end_run(self) -> None:
        if self.run and (text := " ".join("".join(self.run).split())):
            block = self.page.blocks[self.open[-1]]
            block.length += len(text)
            block.linked += min(self.linked, len(text))
            block.marks += sum(map(text.count, ".,;!?"))
            block.legal = block.legal or (len(text) < 300 and bool(_LEGAL.search(text)))
            self.page.runs.append((self.open[-1], text))
        self.run, self.linked = [], 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if self.hidden == ["head"] and tag not in IN_HEAD:
            self.hidden = []
        if tag in HIDDEN and not (self.hidden and tag == "body"):
            self.hidden.append(tag)
        elif tag == "body":
            self.hidden = []
        if self.hidden:
            return
        if tag in VOID:
            self.run.append(" ")
        elif tag in INLINE:
            self.in_link = self.in_link or tag == "a"
        elif tag in ("html", "body"):
            # Every page has one body, the first block, whether it is written out or not.
            self._end_run()
            self.page.blocks[0].label = int(dict(attrs).get("data-main") or 0)
        else:
            self._end_run()
            blocks, top = self.page.blocks, self.open[-1]
            if blocks[top].tag == "p" or blocks[top].tag in SIBLINGS.get(tag, ()):
                self.open_tags[blocks[self.open.pop()].tag] -= 1
            values = {k: v or "" for k, v in attrs}
            names = " ".join(values.get(k, "") for k in ("class", "id", "role")).strip().lower().replace("_", "-")
            label = int(values["data-main"]) if "data-main" in values else blocks[self.open[-1]].label
            blocks.append(Block(tag, self.open[-1], names, label))
            self.open.append(len(blocks) - 1)
            self.open_tags[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if self.hidden:
            if tag in self.hidden:
                del self.hidden[self.hidden.index(tag) :]
            return
        if tag == "a":
            self.in_link = False
        if tag in INLINE or tag in VOID:
            return
        self._end_run()
        self.in_link = False
        while self.open_tags[tag]:
            ended = self.page.blocks[self.open.pop()].tag
            self.open_tags[ended] -= 1
            if ended == tag:
                break

    def handle_data(self, data: str) -> None:
        if self.hidden == ["head"] and data.strip():
            self.hidden = []
        if not self.hidden:
            self.run.append(data)
            if self.in_link:
                self.linked += len(data)


def _hints(block: Block) -> list[str]:
    """What the names of a block say; "article-comments" are comments, and no article."""
    found = [hint for hint, pattern in zip(HINTS, _HINTS) if pattern.search(block.names)] if block.names else []
    return [hint for hint in found if hint != "content"] if set(found) - {"content", "head"} else found


def _set_places(blocks: list[Block]) -> None:
    """Give each block its hints and its place; a name like "with-sidebar" on half the page or more frames nothing off."""
    for b in blocks[1:]:
        b.hints = _hints(b)
        above = blocks[b.parent].place
        in_article = above == "article" or b.tag == "main" or (b.tag == "article" and not above.startswith("framed"))
        if b.legal and not in_article:
            b.hints = ["footer"]
        named = set(b.hints) - {"content", "head"}
        framed = b.tag in FRAMES or "talk" in named or (bool(named) and 2 * b.all_length < blocks[0].all_length)
        if not in_article:
            framed = framed or (b.tag == "header" and b.parent == 0) or b.hints == ["head"]
        if above.startswith("framed") and b.tag != "main":
            b.place = above
        elif framed:
            b.place = "framed_in_article" if above == "article" else "framed"
        else:
            b.place = "article" if in_article else ""
    has_article = any(b.place == "article" and b.length for b in blocks)
    for b in blocks:
        b.place = b.place or ("beside" if has_article else "open")


def read_page(html: str) -> Page:
    """Parse a page, however broken; an attribute data-main (1 or 0) labels a block and what it holds."""
    reader = _Reader()
    reader.feed(html)
    reader.close()
    reader._end_run()
    for block in reversed(reader.page.blocks):
        block.all_length += block.length
        block.all_linked += block.linked
        if block.parent >= 0:
            above = reader.page.blocks[block.parent]
            above.all_length += block.all_length
            above.all_linked += block.all_linked
    _set_places(reader.page.blocks)
    return reader.page


def block_features(block: Block, page_length: int) -> list[tuple[int, float]]:
    """The features of a block that are not zero, as (place in FEATURES, value)."""
    found = [(TAGS.index(KINDS.get(block.tag, "other")), 1.0), (len(FEATURES) - 1, 1.0)]
    found += [(FEATURES.index(name, len(TAGS)), 1.0) for name in (*block.hints, block.place)]
    first = len(TAGS) + len(HINTS) + len(PLACES)
    if block.length:
        found += [(first, math.log1p(block.length) / 6), (first + 1, block.linked / block.length), (first + 2, min(1.0, 20 * block.marks / block.length))]
    if block.all_length:
        found += [(first + 3, block.all_linked / block.all_length), (first + 4, block.all_length / page_length)]
    return found
