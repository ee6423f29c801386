"""A lenient HTML parser that produces a flattened element tree and a list of text runs."""

import re
from collections import defaultdict
from dataclasses import dataclass
from html import unescape

# Element categories from the HTML standard.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_RAW_TEXT_TAGS = frozenset(
    "iframe noembed noframes noscript script style textarea title".split()
)
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
BLOCK_TAGS = HEADING_TAGS | frozenset(
    """address article aside blockquote br caption center dd details dialog div dl dt fieldset
    figcaption figure footer form header hgroup hr legend li main menu nav ol p pre section summary
    table tbody td tfoot th thead tr ul""".split()
)
_IMPLIED_TAGS = frozenset("body head html".split())

# Start tag -> (open tags it implicitly closes, scope boundary tags that stop the search).
_IMPLICIT_CLOSE_RULES = {
    "a": (("a",), ("td", "th")),
    "dd": (("dd", "dt"), ("dl",)),
    "dt": (("dd", "dt"), ("dl",)),
    "li": (("li",), ("menu", "ol", "ul")),
    "td": (("td", "th"), ("table",)),
    "th": (("td", "th"), ("table",)),
    "tr": (("tr",), ("table",)),
}

# Each alternative can match to the end of the input, so unterminated markup is never rescanned.
_MARKUP_PATTERN = re.compile(
    r"""<!--(?:-?>|.*?(?:--!?>|\Z))
      | <(/?)([a-zA-Z][^\s/>]*+)((?:=\s*+"[^"]*+"|=\s*+'[^']*+'|[^>=]++|=)*+)(?:>|\Z)
      | <[!?/][^>]*+(?:>|\Z)""",
    re.DOTALL | re.VERBOSE,
)
_RAW_TEXT_END_PATTERNS = {
    tag: re.compile(rf"</{tag}(?=[\s/>])", re.IGNORECASE) for tag in _RAW_TEXT_TAGS
}
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)
_LONG_CHAR_REF_PATTERN = re.compile(r"&#(?=[0-9]{9})0*+([0-9]{0,8})[0-9]*+")


@dataclass(slots=True)
class Element:
    """An HTML element. Its descendants follow it in the list, up to index ``end`` (exclusive)."""

    tag: str
    attributes: dict[str, str]
    parent: int
    end: int = 0


@dataclass(slots=True)
class TextRun:
    """Text between two tags. Runs with the same ``block`` have no block boundary between them."""

    element: int
    block: int
    text: str


class Page:
    """A parsed page's elements and text runs in document order. Element 0 is the root."""

    def __init__(self, html: str):
        self.elements = [Element("body", {}, 0)]
        self.runs: list[TextRun] = []
        self._open = [0]
        self._open_by_tag = defaultdict(list)
        self._block = 0
        position = 0
        while markup := _MARKUP_PATTERN.search(html, position):
            self._add_text(html[position : markup.start()])
            position = markup.end()
            is_end_tag, tag, attributes = markup.groups()
            if not tag or (tag := tag.lower()) in _IMPLIED_TAGS:
                continue
            self._block += tag in BLOCK_TAGS
            if is_end_tag:
                self._end(tag)
            elif tag in _RAW_TEXT_TAGS:
                end_match = _RAW_TEXT_END_PATTERNS[tag].search(html, position)
                position = end_match.start() if end_match else len(html)
            elif tag not in _VOID_TAGS and (
                tag in BLOCK_TAGS or not _is_self_closing(attributes)
            ):
                self._start(tag, attributes)
        self._add_text(html[position:])
        self._close_from(0)

    def _add_text(self, text: str) -> None:
        if text:
            # Truncate long numeric character references to avoid Python's int parsing limit.
            # Eight significant digits are already outside the Unicode range.
            decoded = (
                unescape(_LONG_CHAR_REF_PATTERN.sub(r"&#0\1", text))
                if "&" in text
                else text
            )
            self.runs.append(TextRun(self._open[-1], self._block, decoded))

    def _start(self, tag: str, attributes: str) -> None:
        if tag in BLOCK_TAGS and (paragraph := self._innermost("p")):
            self._close_from(paragraph)
        if tag in _IMPLICIT_CLOSE_RULES:
            tags_to_close, scope_tags = _IMPLICIT_CLOSE_RULES[tag]
            if (sibling := self._innermost(*tags_to_close)) > self._innermost(
                *scope_tags
            ):
                self._close_from(sibling)
        values = {
            name.lower(): "".join(value)
            for name, *value in _ATTRIBUTE_PATTERN.findall(attributes)
        }
        self.elements.append(Element(tag, values, self._open[-1]))
        self._open.append(len(self.elements) - 1)
        self._open_by_tag[tag].append(len(self.elements) - 1)

    def _end(self, tag: str) -> None:
        if element := self._innermost(*HEADING_TAGS if tag in HEADING_TAGS else (tag,)):
            self._close_from(element)

    def _innermost(self, *tags: str) -> int:
        """Return the index of the innermost open element matching any of ``tags``, or 0 if none."""
        return max(
            (stack[-1] for tag in tags if (stack := self._open_by_tag[tag])), default=0
        )

    def _close_from(self, outermost: int) -> None:
        while self._open and self._open[-1] >= outermost:
            element = self.elements[self._open.pop()]
            element.end = len(self.elements)
            del self._open_by_tag[element.tag][-1:]


def _is_self_closing(attributes: str) -> bool:
    return attributes == "/" or attributes.endswith((" /", '"/', "'/"))
