"""Blocks of text in an HTML page, each with the elements that it stands in."""

from __future__ import annotations

import html
import re
from collections.abc import Iterator
from dataclasses import dataclass, field

_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<svg\b[^>]*/>"
    r"|<(?P<raw>script|style|noscript|template|svg|iframe|object|select|textarea|title)\b[^>]*>.*?(?:</(?P=raw)\s*>|\Z)"
    r"|<(?P<end>/?)(?P<tag>[a-zA-Z][\w:-]*)(?P<attributes>(?:[^>\"']++|\"[^\"]*+\"|'[^']*+')*+|[^>]*+)>"
    r"|<[!?/][^>]*>", re.S | re.I)
_NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
_NAME_WORDS = re.compile(r"[a-z]{2,}")
_CAMEL = re.compile(r"(?<=[a-z])(?=[A-Z])")
#: Elements that don't interrupt a block of text.
_INLINE = set("a abbr b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span strike strong "
              "sub sup time tt u var wbr".split())
_VOID = set("area base br col embed hr img input link meta source track wbr".split())
#: Elements that end when another of the group begins.
_SIBLINGS = {name: group for group in ({"p"}, {"li"}, {"dt", "dd"}, {"td", "th"}, {"tr"}, {"option"}) for name in group}


@dataclass
class Block:
    """``path`` has, from the outside in, the elements around the text, each with the words of its class, id and role."""

    path: tuple[tuple[str, ...], ...]
    parts: list[str] = field(default_factory=list)
    linked: int = 0

    @property
    def text(self) -> str:
        return " ".join(html.unescape("".join(self.parts)).split())


def blocks(page: str | None) -> Iterator[Block]:
    """The page's blocks that have text, in page order; comments, scripts, styles and the like are left out."""
    stack: list[tuple[str, ...]] = []
    block, links, at = Block(()), 0, 0
    for token in _TOKEN.finditer(page or ""):
        if token.start() > at:
            block.parts.append(page[at:token.start()])
            block.linked += (token.start() - at) * (links > 0)
        at = token.end()
        tag = (token["tag"] or "").lower()
        if tag == "br":
            block.parts.append(" ")
        if tag == "a":
            links = 0 if token["end"] else 1
        if not tag or tag in _INLINE or tag in _VOID and tag != "hr":
            continue
        if block.parts and not "".join(block.parts).isspace():
            yield block
        links = 0
        if token["end"]:
            place = next((i for i in range(len(stack) - 1, -1, -1) if stack[i][0] == tag), None)
            if place is not None:
                del stack[place:]
        elif tag != "hr":
            if stack and (stack[-1][0] in _SIBLINGS.get(tag, ()) or stack[-1][0] == "p"):
                stack.pop()
            names = " ".join("".join(x) for x in _NAMES.findall(token["attributes"]))
            if not token["attributes"].endswith("/"):
                stack.append((tag, *_NAME_WORDS.findall(_CAMEL.sub(" ", names).lower())))
        block = Block(tuple(stack))
    if page and at < len(page):
        block.parts.append(page[at:])
    if block.parts and not "".join(block.parts).isspace():
        yield block
