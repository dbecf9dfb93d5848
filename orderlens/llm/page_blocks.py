"""Leaf blocks of HTML pages: runs of text without a block boundary inside, and the elements around them.

Works on whole pages of any size in one pass and accepts broken markup:
elements left open end with the page, and end tags without a start are ignored.
"""

from __future__ import annotations

import re
from collections import Counter
from html import unescape
from typing import NamedTuple

#: Comments, elements whose content is no page text, and tags.  A quoted attribute value may hold ``>``.
MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(?P<raw>script|style|noscript|template|svg|iframe|object|canvas|select|button|textarea|title|head(?=[\s>]))\b[^>]*>"
    r"(?:.*?</(?P=raw)\s*>|(?=<body\b)|.*\Z)"
    r"|<(?P<end>/?)(?P<tag>[a-z][^\s/>]*)(?P<attributes>(?:[^>\"']++|\"[^\"]{0,65536}+\"|'[^']{0,65536}+')*+|[^>]*)>"
    r"|<[!?/][^>]*(?:>|\Z)"
    r"|<[a-z][^>]*\Z",
    re.DOTALL | re.IGNORECASE,
)
ATTRIBUTE = re.compile(r"(class|id|role|itemprop|hidden|style)\b(?:\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+)))?", re.IGNORECASE)
NAME_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")

#: Elements that stand inside a line of text; the tags of all others end a block.
INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp "
    "small span strike strong sub sup time tt u var wbr".split()
)
#: Elements without content.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: A start tag of the first kind ends an open element of the second, up to the nearest element of the third.
IMPLIED_ENDS = {
    "li": ({"li"}, {"ul", "ol"}),
    "dt": ({"dt", "dd"}, {"dl"}),
    "dd": ({"dt", "dd"}, {"dl"}),
    "tr": ({"tr"}, {"table"}),
    "td": ({"td", "th"}, {"tr", "table"}),
    "th": ({"td", "th"}, {"tr", "table"}),
}
OPEN_PARAGRAPH = ({"p"}, {"td", "th", "table", "button", "object"})


class Element(NamedTuple):
    """A tag with the words of its class, id and role."""

    tag: str
    words: tuple[str, ...]


class Block(NamedTuple):
    """One leaf block: the elements around it from the outside in, its text, and the share of it inside links."""

    path: tuple[Element, ...]
    text: str
    linked: float


def describe(tag: str, attributes: str) -> Element:
    words: list[str] = []
    for found in ATTRIBUTE.finditer(attributes):
        name, value = found[1].lower(), found[2] or found[3] or found[4] or ""
        if name == "hidden" or (name == "style" and re.search(r"display\s*:\s*none", value)):
            words.append("hidden")
        elif name != "style":
            words.extend(part.lower() for part in NAME_PART.findall(value))
    return Element(tag, tuple(dict.fromkeys(words)))


def leaf_blocks(html: str) -> list[Block]:
    """The blocks of a page that hold text, in page order.

    Character references are decoded, and each run of white space is one space.
    """
    blocks: list[Block] = []
    stack: list[Element] = []
    opened: Counter[str] = Counter()
    parts: list[str] = []
    linked, links = 0, 0

    def finish() -> None:
        nonlocal linked
        text = " ".join("".join(parts).split())
        if text:
            blocks.append(Block(tuple(stack), text, min(1.0, linked / len(text))))
        parts.clear()
        linked = 0

    def close(kinds: set[str], limits: set[str]) -> None:
        if not any(opened[kind] for kind in kinds):
            return
        for depth in range(len(stack) - 1, -1, -1):
            if stack[depth].tag in kinds:
                opened.subtract(e.tag for e in stack[depth:])
                del stack[depth:]
                return
            if stack[depth].tag in limits:
                return

    at = 0
    for found in MARKUP.finditer(html):
        if found.start() > at:
            run = unescape(html[at : found.start()])
            parts.append(run)
            linked += len(run) if links else 0
        at = found.end()
        tag = found["tag"]
        if tag is None:
            continue
        tag = tag.lower()
        if tag == "br":
            parts.append(" ")
        elif tag == "a":
            links = 0 if found["end"] else 1
        elif tag not in INLINE:
            finish()
            links = 0
            if found["end"]:
                close({tag}, set())
            else:
                close(*IMPLIED_ENDS.get(tag, OPEN_PARAGRAPH))
                if tag not in VOID and tag not in ("html", "body"):
                    stack.append(describe(tag, found["attributes"]))
                    opened[tag] += 1
    parts.append(unescape(html[at:]))
    finish()
    return blocks
