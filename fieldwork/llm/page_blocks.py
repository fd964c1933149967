"""Leaf text blocks of HTML pages, with what their ancestors and their text tell about them."""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from html.parser import HTMLParser
from typing import NamedTuple

VOID = set("area base br col embed hr img input link meta param source track wbr".split())
INLINE = set("a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split())
# Formulas stand in running text.
INLINE |= set("annotation annotation-xml math menclose merror mfrac mi mn mo mover mpadded mphantom mroot mrow ms mspace msqrt mstyle msub msubsup msup mtable mtd mtext mtr munder munderover semantics".split())
# Their text is never shown as running text.
UNSHOWN = set("annotation annotation-xml button datalist head iframe noscript object option script select style svg template textarea title".split())
# A new one of these ends an open paragraph.
CLOSES_PARAGRAPH = set("address article aside blockquote div dl fieldset footer form h1 h2 h3 h4 h5 h6 header hr main nav ol p pre section table ul".split())
# What else a new element ends: open elements of the first tags, unless one of the second was opened inside them.
_CELL, _TERM = (("td", "th"), ("table", "tr")), (("dd", "dt"), ("dl",))
CLOSES = {tag: (("p",), tuple(CLOSES_PARAGRAPH - {"p"})) for tag in CLOSES_PARAGRAPH} | {
    "dd": _TERM,
    "dt": _TERM,
    "li": (("li",), ("ol", "ul")),
    "option": (("option",), ("datalist", "select")),
    "td": _CELL,
    "th": _CELL,
    "tr": (("tr",), ("table",)),
}
ANCESTOR_TAGS = "a article aside blockquote body dd details div dl figure footer form h1 h2 h3 header li main nav p pre section table ul".split()
# Words in class, id or role attributes, by what they say about an element.
HINTS = {
    "advert": "ad ads advert advertisement adverts adsense banner promo promoted promotion sponsor sponsored",
    "comment": "comment comments commentlist discussion disqus replies reply respond responses",
    "content": "article articlebody body content entry main post story text",
    "footer": "bottom colophon copyright footer imprint legal",
    "header": "brand header logo masthead top topbar",
    "menu": "breadcrumb breadcrumbs menu menubar nav navbar navigation pager pagination tabs toc",
    "notice": "alert consent cookie cookies dialog gdpr hidden modal newsletter notice overlay popup signup subscribe toast",
    "share": "follow share sharing social",
    "sidebar": "aside complementary popular recommended related sidebar trending widget",
}
_HINT_OF = {word: f"hint {kind}" for kind, words in HINTS.items() for word in words.split()}
_FEATURES = ["any"] + [f"in {t}" for t in ANCESTOR_TAGS] + [f"hint {k}" for k in HINTS] + [f"words {k}" for k in range(8)] + [f"linked {k}" for k in range(4)] + ["ends a sentence", "copyright sign"]
FEATURE = {name: k for k, name in enumerate(_FEATURES)}
_LINK = FEATURE["in a"]


class Block(NamedTuple):
    """The text of one leaf block, white space normalised, and the numbers of its features.

    An element around the text counts if most of the text is inside it, so a few words in a
    span say nothing about the whole paragraph.
    """

    text: str
    features: list[int]


class _Blocks(HTMLParser):
    """Collects blocks. An open element carries the features of all elements around it, so depth costs nothing."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.blocks: list[Block] = []
        self.open: list[tuple[str, frozenset[int], bool]] = []
        self.places: defaultdict[str, list[int]] = defaultdict(list)  # where each tag stands in open
        self.parts: list[str] = []
        self.within: Counter[frozenset[int]] = Counter()  # characters of the block by the features around them

    def _end_block(self) -> None:
        text = " ".join("".join(self.parts).split())
        if text:
            words = text.count(" ") + 1
            total, shares = sum(self.within.values()), Counter()
            for features, size in self.within.items():
                shares.update(dict.fromkeys(features, size))
            share = shares.pop(_LINK, 0) / total
            extra = [0, FEATURE[f"words {min(7, words.bit_length() - 1)}"], FEATURE[f"linked {min(3, int(share * 4))}"]]
            if text[-1] in ".!?:…":
                extra.append(FEATURE["ends a sentence"])
            if "©" in text:
                extra.append(FEATURE["copyright sign"])
            self.blocks.append(Block(text, [*(f for f, size in shares.items() if 2 * size > total), *extra]))
        self.parts, self.within = [], Counter()

    def _close_from(self, at: int) -> None:
        for tag, _, _ in self.open[at:]:
            self.places[tag].pop()
        del self.open[at:]

    def _innermost(self, tags: tuple[str, ...]) -> int:
        """Where the innermost open element of ``tags`` stands, or -1."""
        return max((self.places[tag][-1] for tag in tags if self.places[tag]), default=-1)

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag not in INLINE:
            self._end_block()
        if tag in VOID:
            return
        if tag in CLOSES:
            ended, within = CLOSES[tag]
            if (at := self._innermost(ended)) >= 0 and at > self._innermost(within):
                self._close_from(at)
        around, unshown = self.open[-1][1:] if self.open else (frozenset(), False)
        own = {FEATURE[f"in {tag}"]} if f"in {tag}" in FEATURE else set()
        for name, value in attrs:
            if name in ("class", "id", "role") and value:
                own |= {FEATURE[_HINT_OF[w]] for w in re.split(r"[^a-z]+", value.lower()) if w in _HINT_OF}
            elif name == "hidden" or name == "style" and value and re.search(r"display\s*:\s*none", value):
                own.add(FEATURE["hint notice"])
        self.places[tag].append(len(self.open))
        self.open.append((tag, around | own if own - around else around, unshown or tag in UNSHOWN))

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag: str) -> None:
        if tag not in INLINE:
            self._end_block()
        if (at := self._innermost((tag,))) >= 0:
            self._close_from(at)

    def handle_data(self, data: str) -> None:
        if self.open and self.open[-1][2]:
            return
        self.parts.append(data)
        if not data.isspace():
            self.within[self.open[-1][1] if self.open else frozenset()] += len(data)

    def close(self) -> None:
        super().close()
        self._end_block()


def page_blocks(html: str) -> list[Block]:
    """The leaf text blocks of a page in order; scripts, styles, controls and comments have none."""
    parser = _Blocks()
    parser.feed(html)
    parser.close()
    return parser.blocks
