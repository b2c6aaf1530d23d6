"""Parse HTML into leaf blocks: runs of visible text between block-level tags.

Crawled markup is often malformed, so the parser never raises: unmatched end tags are ignored and
unclosed elements are closed with their parent. Parsing time is linear in the page length.
"""

import re
from collections import Counter
from dataclasses import dataclass, field
from html import unescape

# HTML elements grouped by their effect on text layout.
_INLINE_TAGS = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark nobr "
    "picture q rb ruby s samp small source span strike strong sub sup time tt u var wbr".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_EMBEDDED_TAGS = frozenset(
    "audio button canvas iframe input link meta noscript object select svg template video".split()
)
# Maps a start tag to the open elements it implicitly closes, in addition to <p>.
_IMPLICITLY_CLOSED_BY = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
    "body": {"head"},
}

_MARKUP_PATTERN = re.compile(
    r"""<(?: !--.*?(?:-->|\Z)
           | (?P<raw>script|style|title|textarea)(?=[\s/>]) [^>]*+>?
             (?P<content>.*?) (?:</(?P=raw)\b[^>]*+>?|\Z)
           | (?P<slash>/?) (?P<tag>[a-z][^\s/>]*+)
             (?P<attributes>(?:=\s*+"[^"]*+"|=\s*+'[^']*+'|[^>])*+) >?
           | [!?/][^>]*+>? )""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE_PATTERN = re.compile(r"""([^\s=]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?""")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
_OVERLONG_CHAR_REF_PATTERN = re.compile(r"&#[0-9]{100,};?")


@dataclass(slots=True, eq=False)
class Element:
    """A block-level element spanning the page's blocks in the index range ``[first, end)``."""

    tag: str
    names: str
    parent: "Element | None"
    first: int
    end: int = 0

    def holds(self, block_idx: int) -> bool:
        return self.first <= block_idx < self.end


@dataclass(slots=True)
class Block:
    """A run of visible text.

    ``climb`` is the number of DOM levels from the deeper of this block and the previous one up to
    their lowest common ancestor.
    """

    text: str
    element: Element
    link_share: float
    climb: int


@dataclass(slots=True)
class Page:
    """A parsed page: its title, text blocks and block-level elements in document order."""

    title: str = ""
    blocks: list[Block] = field(default_factory=list)
    elements: list[Element] = field(default_factory=list)


@dataclass(slots=True)
class _OpenTag:
    """A parser stack entry: an open tag of any kind and the state inherited by its content."""

    tag: str
    element: Element
    depth: int
    in_link: bool = False
    is_embedded: bool = False
    is_unread: bool = False


def parse_page(html: str) -> Page:
    """Split a page into blocks, decoding entities and collapsing and trimming whitespace."""
    parser, position = _PageParser(), 0
    for match in _MARKUP_PATTERN.finditer(html):
        if match.start() > position:
            parser.add_text(html[position : match.start()])
        position = match.end()
        raw_tag, content, slash, tag, attributes = match.groups()
        if slash:
            parser.close(tag.lower())
        elif tag:
            parser.open(tag.lower(), attributes)
        elif raw_tag and raw_tag.lower() == "title":
            parser.page.title = parser.page.title or " ".join(
                _decode_entities(content).split()
            )
    parser.add_text(html[position:])
    parser.close("")
    return parser.page


class _PageParser:
    def __init__(self):
        root = Element("", "", None, 0)
        self.page = Page(elements=[root])
        self._stack = [_OpenTag("", root, 0)]
        self._nb_open = Counter([""])
        self._texts: list[str] = []
        self._linked = self._last_depth = self._least_depth = 0

    def add_text(self, text: str) -> None:
        if not self._stack[-1].is_unread:
            self._texts.append(_decode_entities(text))
            self._linked += self._stack[-1].in_link and len(self._texts[-1].strip())

    def open(self, tag: str, raw_attrs: str) -> None:
        if tag == "br":
            self.add_text(" ")
            return
        attrs = {
            key.lower(): value.strip("\"'")
            for key, value in _ATTRIBUTE_PATTERN.findall(raw_attrs)
        }
        is_block = tag not in _INLINE_TAGS and tag not in _EMBEDDED_TAGS
        if is_block and not self._stack[-1].is_embedded:
            while self._stack[-1].element.tag in (
                "p",
                *_IMPLICITLY_CLOSED_BY.get(tag, ()),
            ):
                self.close(self._stack[-1].element.tag)
        parent = self._stack[-1]
        element, depth = parent.element, parent.depth
        if is_block and not parent.is_unread:
            self._end_block()
        if (
            tag in _VOID_TAGS
            or raw_attrs.endswith(('"/', "'/", " /"))
            or raw_attrs == "/"
        ):
            return
        if is_block:
            names = " ".join(
                attrs.get(key, "") for key in ("class", "id", "role", "itemprop")
            )
            element = Element(tag, names, element, len(self.page.blocks))
            depth = depth + 1
            self.page.elements.append(element)
        in_link = parent.in_link or tag == "a" and "href" in attrs
        is_embedded = parent.is_embedded or tag in _EMBEDDED_TAGS
        skip_text = parent.is_unread or is_embedded or _is_hidden(attrs)
        self._stack.append(
            _OpenTag(tag, element, depth, in_link, is_embedded, skip_text)
        )
        self._nb_open[tag] += 1

    def close(self, tag: str) -> None:
        open_count = self._nb_open[tag]
        while open_count and self._nb_open[tag] == open_count:
            current = self._stack[-1]
            if current.tag == current.element.tag:
                if not current.is_unread:
                    self._end_block()
                    self._least_depth = min(self._least_depth, current.depth - 1)
                current.element.end = len(self.page.blocks)
            self._nb_open[self._stack.pop().tag] -= 1

    def _end_block(self) -> None:
        if text := " ".join("".join(self._texts).split()):
            current = self._stack[-1]
            levels_up = max(self._last_depth, current.depth) - self._least_depth
            self.page.blocks.append(
                Block(text, current.element, self._linked / len(text), levels_up)
            )
            self._last_depth = self._least_depth = current.depth
        self._texts, self._linked = [], 0


def _decode_entities(text: str) -> str:
    return (
        unescape(_OVERLONG_CHAR_REF_PATTERN.sub("\ufffd", text))
        if "&" in text
        else text
    )


def _is_hidden(attrs: dict[str, str]) -> bool:
    if "hidden" in attrs or attrs.get("aria-hidden") == "true":
        return True
    return "style" in attrs and bool(_HIDDEN_STYLE_PATTERN.search(attrs["style"]))
