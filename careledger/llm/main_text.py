"""Extract the main text of web pages using composite text density.

Article content has many characters per tag and little link text. Each element gets a link-adjusted
density, and the element with the highest sum of child densities is taken to contain the article
(Sun, Song and Liao, "DOM based content extraction via text density", 2011). The minimum density on
its path to the body is the threshold: link lists below it are dropped, and structurally similar
siblings that meet it are included in the article.

Density alone cannot distinguish a long notice or comment from a paragraph. Text that the markup
identifies as boilerplate is therefore counted as link text and is never returned.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from dataclasses import dataclass
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import DataFrame

from careledger.llm.batches import text_or_empty, with_kernel_columns
from careledger.llm.html_tree import (
    BLOCK_TAGS,
    HEADING_TAGS,
    PARAGRAPH_TAGS,
    STRUCTURE_TAGS,
    Element,
    Page,
)

# Tags, ARIA roles and class/id tokens that indicate boilerplate.
BOILERPLATE_TAGS = frozenset(
    """nav aside footer menu dialog button select label svg template object video audio
    canvas""".split()
)
BOILERPLATE_ROLES = frozenset(
    "navigation banner contentinfo complementary search form menu menubar dialog alert".split()
)
BOILERPLATE_WORDS = frozenset(
    """ad ads advert adverts advertisement advertising sponsor sponsored promo banner nav navbar
    navigation menu topbar toolbar breadcrumb breadcrumbs pagination pager sidebar aside footer
    foot copyright cookie cookies consent gdpr notice popup modal newsletter subscribe signup login
    share sharing social related recommended comment comments reply replies respond
    disqus""".split()
)
HEADER_WORDS = frozenset(["header", "masthead"])

# Score multiplier for text next to the headline, so that a short article outranks long comments.
HEADLINE_WEIGHT = 4

_NAME_TOKEN_PATTERN = re.compile("[A-Z]?[a-z]+|[A-Z]+")
# Class names that describe a layout or a topic, such as "has-sidebar" or "tag-cookies".
_DESCRIPTIVE_NAME_PATTERN = re.compile(
    r"(?<![a-z])(?:has|with|without|no|tag|category)[-_]\S*"
)
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
_WHITESPACE_PATTERN = re.compile(r"[^\S\x1c-\x1f]{2,}|[^\S\x1c-\x20]")


def extract_main_text(
    pages: DataFrame, html_column: str = "html", text_column: str = "text"
) -> DataFrame:
    """Add a column with each page's :func:`main_text`, without a shuffle.

    Pages are parsed in full regardless of size or nesting depth. Null, empty and boilerplate-only
    pages yield an empty string. Density ties go to the first element. Each input row produces one
    output row, including duplicates, and empty input returns an empty DataFrame. Other columns pass
    through unchanged, including nulls, except that an existing ``text_column`` is overwritten.
    """

    def extract_batch(batch: pa.Array) -> list[list[str]]:
        return [[main_text(html) for html in batch.to_pylist()]]

    output_schema = f"`{text_column}` string"
    return with_kernel_columns(
        pages, text_or_empty(html_column), lambda: extract_batch, output_schema
    )


def main_text(html: str) -> str:
    """Return the article text, including the headline, in page order with whitespace collapsed."""
    page = Page(html)
    boilerplate = _find_boilerplate(page)
    stats = compute_element_stats(page, boilerplate)
    path = _path_to_densest(page, stats)
    threshold = min(stats[element].density for element in path)

    content_elements = _find_content_regions(path, stats, threshold)
    for element in page.elements:
        elem_stats = stats[element]
        is_link_list = (
            elem_stats.is_container
            and elem_stats.is_mostly_links
            and elem_stats.density < threshold
        )
        if element.parent in content_elements and not (
            is_link_list and element.tag not in ("li", "td", "th")
        ):
            content_elements.add(element)
    content_elements = content_elements - boilerplate | {None}
    text = "".join(run for element, run in page.runs if element in content_elements)
    return _WHITESPACE_PATTERN.sub(" ", text).strip(" ")


@dataclass
class ElementStats:
    """Counts aggregated over an element's subtree, and the densities derived from them."""

    chars: int = 0
    link_chars: int = 0
    furniture_chars: int = 0
    loose_chars: int = 0
    tags: int = 0
    links: int = 0
    holds_blocks: bool = False
    is_container: bool = False
    density: float = 0.0
    density_sum: float = 0.0

    @property
    def is_mostly_links(self) -> bool:
        return 2 * self.link_chars > self.chars - self.furniture_chars


def composite_density(
    chars: int, tags: int, link_chars: int, links: int, link_ratio: float
) -> float:
    """Return link-penalized characters per tag. ``link_ratio`` is the page's share of link text."""
    if chars == link_chars:
        return 0.0
    non_link_chars = chars - link_chars
    tags = tags or 1
    links = links or 1
    link_chars = link_chars or 1
    base = math.log(chars / non_link_chars * link_chars + link_ratio * chars + math.e)
    return chars / tags * math.log(chars / link_chars * tags / links, base)


def compute_element_stats(
    page: Page, boilerplate: set[Element]
) -> dict[Element, ElementStats]:
    """Compute stats for every element. Inline text directly in a container counts as a paragraph."""
    stats = {element: ElementStats() for element in page.elements}
    link_elements = _with_descendants(
        page, {element for element in page.elements if _is_link(element)}
    )
    for element, run in page.runs:
        if element is not None:
            elem_stats, length = stats[element], len(run.strip())
            elem_stats.chars += length
            if element in boilerplate:
                elem_stats.furniture_chars += length
            elif element in link_elements:
                elem_stats.link_chars += length
            else:
                elem_stats.loose_chars += length
    total_chars = sum(elem_stats.chars for elem_stats in stats.values())
    link_ratio = 1 - sum(elem_stats.loose_chars for elem_stats in stats.values()) / (
        total_chars or 1
    )

    for element in reversed(page.elements):
        elem_stats = stats[element]
        noise_chars = elem_stats.link_chars + elem_stats.furniture_chars
        elem_stats.density = composite_density(
            elem_stats.chars, elem_stats.tags, noise_chars, elem_stats.links, link_ratio
        )
        is_block = (
            elem_stats.holds_blocks
            or element.tag in BLOCK_TAGS
            or element.parent is None
        )
        elem_stats.is_container = is_block and (
            elem_stats.holds_blocks or element.tag not in PARAGRAPH_TAGS
        )
        if elem_stats.is_container:
            elem_stats.density_sum += composite_density(
                elem_stats.loose_chars, 1, 0, 0, link_ratio
            )
        if element.parent is not None:
            parent_stats = stats[element.parent]
            parent_stats.chars += elem_stats.chars
            parent_stats.link_chars += elem_stats.link_chars
            parent_stats.furniture_chars += elem_stats.furniture_chars
            parent_stats.tags += elem_stats.tags + 1
            parent_stats.links += elem_stats.links + _is_link(element)
            if is_block:
                parent_stats.holds_blocks = True
                parent_stats.density_sum += elem_stats.density
            else:
                parent_stats.loose_chars += elem_stats.loose_chars
    return stats


def _path_to_densest(page: Page, stats: dict[Element, ElementStats]) -> list[Element]:
    """Return the path from the text container with the highest density sum up to the page body.

    If the markup identifies a main content landmark, the search is restricted to it.
    """
    text_elements = [element for element in page.elements if stats[element].density]
    in_landmark = _with_descendants(
        page, {e for e in _find_main_landmarks(page) if stats[e].density}
    )
    near_headline = _with_descendants(
        page, {element.parent for element in text_elements if element.tag == "h1"}
    )

    def rank_key(element: Element) -> tuple:
        score = stats[element].density_sum * (
            HEADLINE_WEIGHT if element in near_headline else 1
        )
        return (
            score > 0,
            element in in_landmark,
            score > 0 and _is_text_container(element, stats),
            score,
        )

    path = [max(page.elements, key=rank_key)]
    while path[-1].parent is not None:
        path.append(path[-1].parent)
    return path


def _is_text_container(element: Element, stats: dict[Element, ElementStats]) -> bool:
    """Return whether the element holds prose or mostly similar children, unlike a layout wrapper."""
    if stats[element].loose_chars or _get_prose_children(element, stats):
        return True
    signatures = [
        _element_signature(child, stats)
        for child in element.children
        if stats[child].density
    ]
    return len(signatures) > 1 and 3 * max(Counter(signatures).values()) > 2 * len(
        signatures
    )


def _find_content_regions(
    path: list[Element], stats: dict[Element, ElementStats], threshold: float
) -> set[Element]:
    """Return the enclosing ``article``, if any, else the densest element and its continuations."""
    for element in path:
        if (
            element.tag == "article"
            or element.attributes.get("itemprop") == "articleBody"
        ):
            return {element}
    regions = {path[0]}
    needs_intro = not any(child.tag == "h1" for child in path[0].children)
    for node, parent in pairwise(path):
        signature = _element_signature(node, stats)
        for sibling in parent.children:
            sibling_stats = stats[sibling]
            is_dense = (
                sibling_stats.density >= threshold
                and 5 * sibling_stats.density_sum >= stats[node].density_sum
            )
            if sibling.tag == node.tag == "section" or (
                is_dense and _element_signature(sibling, stats) == signature
            ):
                regions.add(sibling)
        if needs_intro and (prose_blocks := _get_prose_children(parent, stats)):
            needs_intro = False
            include_prose = parent.parent is not None or node.tag in STRUCTURE_TAGS
            regions.update(
                block for block in prose_blocks if include_prose or block.tag == "h1"
            )
    return regions


def _get_prose_children(
    element: Element, stats: dict[Element, ElementStats]
) -> list[Element]:
    """Return child paragraphs, lists and tables, or an empty list if there is no paragraph."""
    blocks = [
        child
        for child in element.children
        if (child.tag in PARAGRAPH_TAGS or child.tag in STRUCTURE_TAGS)
        and stats[child].density
        and not stats[child].is_mostly_links
    ]
    return blocks if any(block.tag in PARAGRAPH_TAGS for block in blocks) else []


def _element_signature(element: Element, stats: dict[Element, ElementStats]) -> tuple:
    structure = stats[element].holds_blocks, any(
        child.tag == "p" for child in element.children
    )
    return (
        element.tag,
        element.attributes.get("class"),
        "id" in element.attributes,
        *structure,
    )


def _is_link(element: Element) -> bool:
    return element.tag == "a" and "href" in element.attributes


def _with_descendants(page: Page, roots: set[Element]) -> set[Element]:
    members = set(roots)
    for element in page.elements:
        if element.parent in members:
            members.add(element)
    return members


def _with_ancestors(elements: list[Element]) -> set[Element]:
    members: set[Element] = set()
    for element in elements:
        while element is not None and element not in members:
            members.add(element)
            element = element.parent
    return members


def _find_headline_ancestors(page: Page) -> set[Element]:
    return _with_ancestors(
        [element for element in page.elements if element.tag == "h1"]
    )


def _find_main_landmarks(page: Page) -> list[Element]:
    """Return ``main`` elements, and ``article`` elements that contain a headline."""
    headline_ancestors = _find_headline_ancestors(page)
    return [
        e
        for e in page.elements
        if e.tag == "main" or (e.tag == "article" and e in headline_ancestors)
    ]


def _find_boilerplate(page: Page) -> set[Element]:
    """Return the elements whose direct text is boilerplate.

    Elements containing the main article are never flagged, because an unclosed boilerplate tag can
    end up wrapping it. Class names and ``form`` tags are also ignored on elements containing the
    headline and most of the text. In an article's own header, only the headings are kept. Nested
    articles are treated as comments.
    """
    headline_ancestors = _find_headline_ancestors(page)
    protected = _with_ancestors(_find_main_landmarks(page))
    landmarks = [
        element for element in page.elements if element.tag in ("article", "main")
    ]
    in_landmark = _with_descendants(page, set(landmarks))
    in_article = _with_descendants(
        page, {landmark for landmark in landmarks if landmark.tag == "article"}
    )
    char_counts: Counter[Element | None] = Counter()
    for element, run in page.runs:
        char_counts[element] += len(run.strip())
    for element in reversed(page.elements):
        char_counts[element.parent] += char_counts[element]

    boilerplate, article_headers = set(), set()
    for element in page.elements:
        if element in protected:
            continue
        name_tokens = _get_name_tokens(element)
        is_header = element.tag == "header" or not name_tokens.isdisjoint(HEADER_WORDS)
        is_likely_boilerplate = (
            element.tag == "form"
            or not name_tokens.isdisjoint(BOILERPLATE_WORDS)
            or (is_header and element not in in_landmark)
            or (element.tag == "article" and element.parent in in_article)
        )
        if (
            element.tag != "header"
            and element in headline_ancestors
            and 2 * char_counts[element] > char_counts[None]
        ):
            is_likely_boilerplate = is_header = False
        if (
            element.parent in boilerplate
            or is_likely_boilerplate
            or _has_boilerplate_markup(element)
        ):
            boilerplate.add(element)
        elif element.tag not in HEADING_TAGS and (
            is_header or element.parent in article_headers
        ):
            article_headers.add(element)
    return boilerplate | article_headers


def _get_name_tokens(element: Element) -> set[str]:
    """Return the lowercase tokens in an element's class and id.

    Skips elements directly inside code, whose names are for syntax highlighting, and headings,
    whose names repeat their topic.
    """
    if (
        not element.attributes
        or element.tag in HEADING_TAGS
        or element.parent.tag in ("pre", "code")
    ):
        return set()
    names = f"{element.attributes.get('class', '')} {element.attributes.get('id', '')}"
    return set(
        map(
            str.lower,
            _NAME_TOKEN_PATTERN.findall(_DESCRIPTIVE_NAME_PATTERN.sub("", names)),
        )
    )


def _has_boilerplate_markup(element: Element) -> bool:
    attributes = element.attributes
    return element.tag in BOILERPLATE_TAGS or bool(
        attributes
        and (
            "hidden" in attributes
            or attributes.get("aria-hidden") == "true"
            or attributes.get("role", "").lower() in BOILERPLATE_ROLES
            or _HIDDEN_STYLE_PATTERN.search(attributes.get("style", ""))
        )
    )
