"""A lenient HTML parser that builds an element tree in linear time, without recursion."""

from __future__ import annotations

import re
from collections import defaultdict
from dataclasses import dataclass, field
from html import unescape

# Element categories, using tag names from the HTML standard.
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
PARAGRAPH_TAGS = HEADING_TAGS | {
    "p",
    "pre",
    "address",
    "figcaption",
    "caption",
    "summary",
    "dt",
}
STRUCTURE_TAGS = frozenset(
    "ul ol li dl dd table thead tbody tfoot tr td th blockquote figure".split()
)
_SECTION_TAGS = """div section article main header footer nav aside form fieldset details dialog center
    hgroup menu hr""".split()
BLOCK_TAGS = PARAGRAPH_TAGS | STRUCTURE_TAGS | frozenset(_SECTION_TAGS)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}

_MARKUP_PATTERN = re.compile(
    r"""<(?: !--.*?(?:(?<=--)>|\Z)
          | (?:[!?]|/(?![a-z]))[^>]*>?
          | (script|style|title|textarea|noscript|iframe)(?=[\s/>]).*?(?:</\1(?=[\s/>])[^>]*>?|\Z)
          | (/?)([a-z][^\s/>]*)((?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*)>? )""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?"""
)
_OVERLONG_CHAR_REF_PATTERN = re.compile(r"&#(?=\d{9})0*(\d{1,8})\d*")


@dataclass(eq=False)
class Element:
    """An HTML element. ``block`` is the depth of the nearest block element, which may be this one."""

    tag: str
    attributes: dict[str, str]
    parent: Element | None
    block: int
    children: list[Element] = field(default_factory=list)


class Page:
    """A parsed HTML page.

    ``elements`` is in document order, starting with the body. ``runs`` pairs each text run with its
    element; a run with no element is the space inserted at a block boundary or line break.
    Scripts, styles, comments and the title are skipped, and character references are decoded.
    """

    def __init__(self, html: str):
        self.elements = [Element("body", {}, None, 0)]
        self.runs: list[tuple[Element | None, str]] = []
        self._open = self.elements[:1]
        self._depths: dict[str, list[int]] = defaultdict(list)
        position = 1 if html.startswith("\ufeff") else 0
        for markup in _MARKUP_PATTERN.finditer(html):
            self._add_text(html[position : markup.start()])
            position = markup.end()
            _, closing_slash, tag, raw_attributes = markup.groups()
            if tag is None or (tag := tag.lower()) in ("html", "head", "body"):
                continue
            if tag in BLOCK_TAGS or tag == "br":
                self.runs.append((None, " "))
            if closing_slash:
                self._end(tag)
            else:
                self._start(tag, raw_attributes)
        self._add_text(html[position:])

    def _add_text(self, text: str) -> None:
        if "&" in text:
            text = unescape(_OVERLONG_CHAR_REF_PATTERN.sub(r"&#\1", text))
        if text:
            self.runs.append((self._open[-1], text))

    def _start(self, tag: str, raw_attributes: str) -> None:
        if tag in BLOCK_TAGS:
            implied_end_tags = _IMPLIED_END_TAGS.get(tag, ())
            while (
                block := self._open[self._open[-1].block]
            ).tag == "p" or block.tag in implied_end_tags:
                self._close_from(block.block)
        elif tag == "a":
            self._end(tag)
        attributes = {
            name.lower(): "".join(value)
            for name, *value in _ATTRIBUTE_PATTERN.findall(raw_attributes)
        }
        parent, depth = self._open[-1], len(self._open)
        element = Element(
            tag, attributes, parent, depth if tag in BLOCK_TAGS else parent.block
        )
        parent.children.append(element)
        self.elements.append(element)
        if tag not in _VOID_TAGS and not (
            tag in ("svg", "math") and raw_attributes.endswith("/")
        ):
            self._open.append(element)
            self._depths[tag].append(depth)

    def _end(self, tag: str) -> None:
        """Handle an end tag. Unmatched tags are ignored, and inline tags don't close the enclosing paragraph."""
        depths = self._depths[tag]
        block_depth = self._open[-1].block
        if depths and (
            tag in BLOCK_TAGS
            or depths[-1] > block_depth
            or self._open[block_depth].tag != "p"
        ):
            self._close_from(depths[-1])

    def _close_from(self, depth: int) -> None:
        while len(self._open) > depth:
            self._depths[self._open.pop().tag].pop()
