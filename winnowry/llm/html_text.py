"""Extract the main text of web pages by scoring the element tree.

Boilerplate identified by its tag or attributes is removed first. Each remaining paragraph is scored
by length and comma count, and the score propagates to its container in full and to its ancestors
with decreasing weight. Container scores are discounted by link density. The top-scoring container
is kept, along with siblings that have a comparable score or look like prose.
"""

import re
from collections import defaultdict
from dataclasses import dataclass
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from winnowry.llm.columns import restore_passthrough_columns, alias_passthrough_columns
from winnowry.llm.html_tree import BLOCK_TAGS, HEADING_TAGS, Element, Page
from winnowry.llm.texts import make_text_udf

# Tags, ARIA roles and class or id keywords that indicate boilerplate.
_BOILERPLATE_TAGS = frozenset(
    """aside audio button canvas dialog footer label menu nav object select svg template
    video""".split()
)
_SUSPECT_TAGS = frozenset(("form", "header"))
_BOILERPLATE_ROLES = frozenset(
    """alert alertdialog banner complementary contentinfo dialog menu menubar navigation
    search""".split()
)
_COMMENT_WORDS = frozenset(
    "comment commentlist comments discussion disqus replies reply respond responses".split()
)
_SUSPECT_WORDS = _COMMENT_WORDS | frozenset(
    """ad ads advert advertisement advertising adverts aside banner breadcrumb breadcrumbs consent
    cookie cookies copyright foot footer gdpr header login masthead menu modal nav navbar navigation
    newsletter notice pager pagination popup promo recommended related share sharing side sidebar
    signup social sponsor sponsored subscribe toolbar topbar widget""".split()
)
_CONTENT_WORDS = frozenset("article body content entry main post story text".split())

_PARAGRAPH_TAGS = HEADING_TAGS | {"address", "blockquote", "dd", "dt", "li", "p", "pre"}
_PROSE_TAGS = _PARAGRAPH_TAGS | {"dl", "ol", "ul"}
_NAME_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_COMMAS = ",،、，"

_FULL_PARAGRAPH_CHARS = 25
_CHARS_PER_POINT = 100
_ANCESTOR_WEIGHTS = (1, 1 / 2, 1 / 6, 1 / 9, 1 / 12)

# A sibling must exceed a fraction of the top score, and either the minimum score or the peer ratio.
_SIBLING_SCORE_RATIO = 0.2
_MIN_SIBLING_SCORE = 10
_PEER_SCORE_RATIO = 0.7

_PROSE_LINK_DENSITY = 0.25
_MENU_LINK_DENSITY = 0.6


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Add or replace the ``text`` column by applying `main_text` to each row's ``html``.

    Null HTML and pages without an article yield an empty string. There is no limit on page length
    or nesting depth. Malformed markup is parsed roughly as in a browser, and invalid UTF-8 is
    replaced with U+FFFD. All rows, including duplicates, and all other columns are preserved.
    Empty input produces empty output.
    """

    def extract_batch(html_batch: pa.Array) -> pa.Array:
        return pa.array(map(main_text, html_batch.to_pylist()), pa.string())

    text = make_text_udf(extract_batch, "string")(F.make_valid_utf8("html"))
    return restore_passthrough_columns(
        pages, alias_passthrough_columns(pages, text=text), "text"
    )


def main_text(html: str) -> str:
    """Return a page's article text in document order, with whitespace collapsed to single spaces.

    Ties between containers are broken by document order.
    """
    page = Page(html)
    paragraphs = _extract_paragraphs(page, _flag_boilerplate(page))
    if not paragraphs:
        return ""
    is_content = _ContainerScores(page.elements, paragraphs).kept_elements()
    return " ".join(
        paragraph.text for paragraph in paragraphs if is_content[paragraph.element]
    )


@dataclass(slots=True)
class _Paragraph:
    element: int
    text: str
    link_chars: int

    def points(self) -> float:
        commas = sum(map(self.text.count, _COMMAS))
        length = len(self.text)
        return (
            min(length / _FULL_PARAGRAPH_CHARS, 1) * (1 + commas)
            + length / _CHARS_PER_POINT
        )


def _name_words(element: Element) -> set[str]:
    names = " ".join(
        element.attributes.get(name, "") for name in ("class", "id", "itemprop")
    )
    return {word.lower() for word in _NAME_WORD_PATTERN.findall(names)}


def _is_landmark(element: Element) -> bool:
    return (
        element.tag in ("article", "main") or element.attributes.get("role") == "main"
    )


def _is_never_content(element: Element) -> bool:
    attributes = element.attributes
    style = attributes.get("style", "").replace(" ", "").lower()
    return (
        element.tag in _BOILERPLATE_TAGS
        or attributes.get("role") in _BOILERPLATE_ROLES
        or "hidden" in attributes
        or attributes.get("aria-hidden") == "true"
        or "display:none" in style
        or "visibility:hidden" in style
    )


def _subtree_sums(elements: list[Element], values: list) -> list:
    for index in range(len(elements) - 1, 0, -1):
        values[elements[index].parent] += values[index]
    return values


def _propagate_to_descendants(elements: list[Element], flags: list[bool]) -> list[bool]:
    for index, element in enumerate(elements):
        flags[index] = flags[index] or flags[element.parent]
    return flags


def _flag_boilerplate(page: Page) -> list[bool]:
    """Return a mask of boilerplate elements and their descendants.

    Some sites wrap the whole page in a form or a class such as "has-sidebar", so a suspected
    element is kept if it contains much of the text and most of the content markers.
    """
    elements = page.elements
    is_boilerplate = _propagate_to_descendants(
        elements, [_is_never_content(element) for element in elements]
    )
    name_words = [
        _name_words(element) if element.attributes else set() for element in elements
    ]
    char_counts = [0] * len(elements)
    for run in page.runs:
        char_counts[run.element] += (
            0 if is_boilerplate[run.element] else len(run.text.strip())
        )
    _subtree_sums(elements, char_counts)
    marker_counts = [
        int(
            _is_landmark(element)
            or element.tag == "h1"
            or bool(words and words <= _CONTENT_WORDS)
        )
        for element, words in zip(elements, name_words)
    ]
    _subtree_sums(elements, marker_counts)
    for index, (element, words) in enumerate(zip(elements, name_words)):
        if element.tag in _SUSPECT_TAGS or words & _SUSPECT_WORDS:
            wraps_article = (
                2 * marker_counts[index] > marker_counts[0]
                and 4 * char_counts[index] > char_counts[0]
            )
            if element.tag == "header":
                wraps_article &= any(map(_is_landmark, elements[index : element.end]))
            is_boilerplate[index] |= not wraps_article or bool(
                words and words <= _COMMENT_WORDS
            )
    return _propagate_to_descendants(elements, is_boilerplate)


def _extract_paragraphs(page: Page, is_boilerplate: list[bool]) -> list[_Paragraph]:
    """Return the non-boilerplate text blocks, each with its innermost block element."""
    elements = page.elements
    in_link = _propagate_to_descendants(
        elements, [e.tag == "a" and "href" in e.attributes for e in elements]
    )
    nearest_block = [0] * len(elements)
    for index, element in enumerate(elements):
        nearest_block[index] = (
            index if element.tag in BLOCK_TAGS else nearest_block[element.parent]
        )
    paragraphs = []
    for _, group in groupby(
        (r for r in page.runs if not is_boilerplate[r.element]), lambda r: r.block
    ):
        runs = list(group)
        if text := " ".join("".join(run.text for run in runs).split()):
            link_text = " ".join(
                " ".join(run.text for run in runs if in_link[run.element]).split()
            )
            paragraphs.append(
                _Paragraph(
                    nearest_block[runs[0].element], text, min(len(link_text), len(text))
                )
            )
    return paragraphs


class _ContainerScores:
    """Content scores for the container elements of a page."""

    def __init__(self, elements: list[Element], paragraphs: list[_Paragraph]):
        self._elements = elements
        self._chars = [0] * len(elements)
        self._link_chars = [0] * len(elements)
        self._own = [0.0] * len(elements)
        self._passed_up = defaultdict(float)
        self._headlined = set()
        container = [0] * len(elements)
        for index, element in enumerate(elements):
            is_container = element.tag in BLOCK_TAGS and element.tag not in _PROSE_TAGS
            container[index] = index if is_container else container[element.parent]
        for paragraph in paragraphs:
            self._chars[paragraph.element] += len(paragraph.text)
            self._link_chars[paragraph.element] += paragraph.link_chars
            ancestor = container[paragraph.element]
            score = paragraph.points()
            self._own[ancestor] += score
            if ancestor and elements[paragraph.element].tag == "h1":
                self._headlined.add(ancestor)
            for weight in _ANCESTOR_WEIGHTS:
                self._passed_up[ancestor] += weight * score
                if not ancestor:
                    break
                ancestor = container[elements[ancestor].parent]
        _subtree_sums(elements, self._chars)
        _subtree_sums(elements, self._link_chars)

    def kept_elements(self) -> list[bool]:
        """Return a mask of article elements, excluding nested link-heavy lists and containers."""
        article_roots = self._article()
        is_content = [False] * len(self._elements)
        for index, element in enumerate(self._elements):
            is_wrapper = (
                element.tag in BLOCK_TAGS and element.tag not in _PARAGRAPH_TAGS
            )
            is_menu = is_wrapper and self._link_density(index) > _MENU_LINK_DENSITY
            is_content[index] = index in article_roots or (
                is_content[element.parent] and not is_menu
            )
        return is_content

    def _article(self) -> set[int]:
        """Return the indices of the best container and its siblings that are part of the article."""
        best = self._whole(
            min(self._passed_up, key=lambda index: (-self._score(index), index))
        )
        if not best or _is_landmark(self._elements[best]):
            return {best}
        parent = self._elements[best].parent
        top_score = self._densest_part(best)
        threshold = max(
            _SIBLING_SCORE_RATIO * top_score,
            min(_MIN_SIBLING_SCORE, _PEER_SCORE_RATIO * top_score),
        )
        article_roots, sibling = {best}, parent + 1
        while sibling < self._elements[parent].end:
            if (
                self._continues(sibling, best)
                or self._densest_part(sibling) > threshold
            ):
                article_roots.add(sibling)
            sibling = self._elements[sibling].end
        return article_roots

    def _link_density(self, index: int) -> float:
        return self._link_chars[index] / max(self._chars[index], 1)

    def _score(self, index: int) -> float:
        """Score a container; its own paragraphs count twice if it has a content marker or an h1."""
        element = self._elements[index]
        has_content_marker = (
            _is_landmark(element) or _name_words(element) & _CONTENT_WORDS
        )
        bonus = (
            self._own[index] if has_content_marker or index in self._headlined else 0
        )
        return (self._passed_up[index] + bonus) * (1 - self._link_density(index))

    def _densest_part(self, index: int) -> float:
        """Return the highest direct container score in a subtree, discounted by link density.

        Propagated scores are excluded, so a thread of short comments scores low.
        """
        return max(self._own[index : self._elements[index].end]) * (
            1 - self._link_density(index)
        )

    def _whole(self, best: int) -> int:
        """Return a container's enclosing article element, falling back to its outermost wrapper."""
        ancestor = best
        while ancestor and self._elements[ancestor].tag != "article":
            ancestor = self._elements[ancestor].parent
        if ancestor:
            return ancestor
        while best and not _is_landmark(self._elements[best]):
            parent = self._elements[best].parent
            if self._chars[parent] > self._chars[best]:
                break
            best = parent
        return best

    def _continues(self, sibling: int, best: int) -> bool:
        """Check if a sibling has low link density and is prose or has ``best``'s tag and class."""
        element = self._elements[sibling]
        best_element = self._elements[best]
        css_class = best_element.attributes.get("class")
        is_match = (
            element.tag == best_element.tag
            and element.attributes.get("class") == css_class
        )
        is_section = is_match and (
            css_class is not None or best_element.tag == "section"
        )
        is_prose = element.tag in _PROSE_TAGS
        return (is_section or is_prose) and self._link_density(
            sibling
        ) < _PROSE_LINK_DENSITY
