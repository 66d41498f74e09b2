"""Parse possibly malformed HTML into text blocks linked to their position in the element tree.

The parser makes a single pass with a stack of open elements, as a browser does: an end tag closes
any unclosed descendants, unmatched end tags are ignored, and paragraphs, list items and cells are
implicitly closed by the next one. There is no recursion or backtracking, so parsing takes linear
time at any nesting depth.
"""

from __future__ import annotations

import html
import re
from collections import defaultdict
from dataclasses import dataclass, field


def _tag_set(names: str) -> frozenset[str]:
    return frozenset(names.split())


HEADING_TAGS = _tag_set("h1 h2 h3 h4 h5 h6")
# Block-level elements start a new text block. So do custom elements, whose names contain a hyphen.
_BLOCK_TAGS = HEADING_TAGS | _tag_set(
    "address article aside blockquote caption center dd details dialog dir div dl dt fieldset "
    "figcaption figure footer form header hgroup hr legend li main menu nav ol p pre search "
    "section summary table tbody td tfoot th thead tr ul"
)
# Void elements, plus html, head and body, which are implicit in every page.
_NON_NESTING_TAGS = _tag_set(
    "area base br col embed hr img input link meta param source track wbr html head body"
)
# Raw text elements are not parsed as markup; skipped elements contain no readable text.
_RAW_TEXT_TAGS = _tag_set(
    "iframe noembed noframes noscript script style textarea title"
)
_SKIPPED_TAGS = _tag_set(
    "audio button canvas datalist label object select svg template video"
)
# Start tag -> (open tags it implicitly closes, scope boundary tags that prevent this).
_IMPLIED_END_TAGS = {
    "a": (("a",), ()),
    "li": (("li",), ("ul", "ol", "menu")),
    **dict.fromkeys(("dd", "dt"), (("dd", "dt"), ("dl",))),
    **dict.fromkeys(("td", "th"), (("td", "th"), ("table",))),
    "tr": (("tr",), ("table",)),
}

_MARKUP = re.compile(
    r"""<(?:(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+)>?"""
    r"|!--(?:-?>|.*?(?:--!?>|\Z))|!\[CDATA\[.*?(?:\]\]>|\Z)|[!?/][^>]*+>?)",
    re.DOTALL,
)
_ATTRIBUTE = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)
_RAW_TEXT_ENDS = {
    tag: re.compile(rf"</{tag}(?![^\s/>])[^>]*+>?|\Z", re.I) for tag in _RAW_TEXT_TAGS
}
_INVISIBLE_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.I)
# Python rejects integers with thousands of digits; eight already exceed the maximum code point.
_NUMERIC_CHAR_REF = re.compile(r"&#0*([0-9]{1,8})[0-9]*")


@dataclass(eq=False, slots=True, repr=False)
class Element:
    """An HTML element that contains the blocks ``page.blocks[first:end]``."""

    tag: str
    attributes: dict[str, str]
    parent: Element | None = None
    # The nearest block-level ancestor, and the number of block-level ancestors.
    box: Element | None = None
    depth: int = 0
    is_block: bool = True
    is_unread: bool = False
    first: int = 0
    end: int = 0


@dataclass(slots=True)
class Block:
    """A run of text in the block-level ``box``, enclosed by ``element``, which may be inline."""

    text: str
    link_share: float
    box: Element
    element: Element


@dataclass
class Page:
    """A parsed page: its ``elements`` in document order, root first, and its text ``blocks``."""

    title: str = ""
    elements: list[Element] = field(default_factory=lambda: [Element("body", {})])
    blocks: list[Block] = field(default_factory=list)


def parse_page(markup: str) -> Page:
    """Parse a page's visible text, decoding HTML entities and collapsing whitespace."""
    parser = _PageParser()
    position = int(markup.startswith("\N{BYTE ORDER MARK}"))
    while match := _MARKUP.search(markup, position):
        if match.start() > position:
            parser.add_text(markup[position : match.start()])
        position, (is_end_tag, tag, raw_attrs) = match.end(), match.groups("")
        tag = tag.lower()
        if is_end_tag:
            parser.end_tag(tag)
        elif tag in _RAW_TEXT_TAGS and not raw_attrs.endswith("/"):
            end = _RAW_TEXT_ENDS[tag].search(markup, position)
            if tag == "title" and not parser.page.title:
                parser.page.title = " ".join(
                    _decode_entities(markup[position : end.start()]).split()
                )
            position = end.end()
        elif tag:
            parser.start_tag(tag, raw_attrs)
    parser.add_text(markup[position:])
    return parser.finish()


class _PageParser:
    def __init__(self) -> None:
        self.page = Page()
        self._stack = self.page.elements[:1]
        self._heights: dict[str, list[int]] = defaultdict(list)
        # The current block's buffered text, and the stack index of its enclosing element.
        self._pieces: list[str] = []
        self._link_chars, self._lowest, self._holder = 0, 0, self._stack[0]

    def add_text(self, text: str) -> None:
        if self._stack[-1].is_unread:
            return
        text = _decode_entities(text)
        if text.strip():
            if not self._pieces:
                self._lowest = len(self._stack) - 1
            self._holder = self._stack[self._lowest]
            anchor_indices = self._heights["a"]
            if anchor_indices and "href" in self._stack[anchor_indices[-1]].attributes:
                self._link_chars += len(text.strip())
        elif not self._pieces:
            return
        self._pieces.append(text)

    def start_tag(self, tag: str, raw_attrs: str) -> None:
        is_block = tag in _BLOCK_TAGS or "-" in tag and not self._heights["p"]
        if is_block:
            self._end_implied(("p",), ("button", "object", "template"))
            if not self._stack[-1].is_unread:
                self._end_block()
        if tag in _IMPLIED_END_TAGS:
            self._end_implied(*_IMPLIED_END_TAGS[tag])
        if tag == "br":
            self.add_text(" ")
        if (
            tag not in _NON_NESTING_TAGS
            and not raw_attrs.endswith((" /", '"/', "'/"))
            and raw_attrs != "/"
        ):
            self._open(tag, _parse_attributes(raw_attrs), is_block)

    def end_tag(self, tag: str) -> None:
        stack_index = self._innermost(HEADING_TAGS if tag in HEADING_TAGS else (tag,))
        if tag == "br":
            self.add_text(" ")
        elif tag == "p" and not stack_index:
            self._end_block()
        elif stack_index:
            self._close_from(stack_index)

    def finish(self) -> Page:
        self._close_from(1)
        self._end_block()
        self._stack[0].end = len(self.page.blocks)
        return self.page

    def _open(self, tag: str, attributes: dict[str, str], is_block: bool) -> None:
        parent = self._stack[-1]
        container = parent if parent.is_block else parent.box
        is_skipped = parent.is_unread or tag in _SKIPPED_TAGS or _is_hidden(attributes)
        first = len(self.page.blocks)
        element = Element(
            tag,
            attributes,
            parent,
            container,
            container.depth + 1,
            is_block,
            is_skipped,
            first,
        )
        self._heights[tag].append(len(self._stack))
        self._stack.append(element)
        self.page.elements.append(element)

    def _innermost(self, tags: tuple[str, ...] | frozenset[str]) -> int:
        """Return the stack index of the innermost open element matching ``tags``, or 0 if none."""
        return max(
            [indices[-1] for tag in tags if (indices := self._heights.get(tag))],
            default=0,
        )

    def _end_implied(
        self, tags_to_close: tuple[str, ...], scope_tags: tuple[str, ...]
    ) -> None:
        stack_index = self._innermost(tags_to_close)
        if stack_index and stack_index > self._innermost(scope_tags):
            self._close_from(stack_index)

    def _close_from(self, stack_index: int) -> None:
        while len(self._stack) > stack_index:
            element = self._stack.pop()
            if element.is_block and not element.is_unread:
                self._end_block()
            element.end = len(self.page.blocks)
            self._heights[element.tag].pop()
        self._lowest = min(self._lowest, stack_index - 1)

    def _end_block(self) -> None:
        if self._pieces:
            text = " ".join("".join(self._pieces).split())
            element = self._holder
            container = element if element.is_block else element.box
            self.page.blocks.append(
                Block(text, min(self._link_chars / len(text), 1), container, element)
            )
            self._pieces, self._link_chars = [], 0


def _parse_attributes(raw_attrs: str) -> dict[str, str]:
    return {
        name.lower(): "".join(value) for name, *value in _ATTRIBUTE.findall(raw_attrs)
    }


def _is_hidden(attributes: dict[str, str]) -> bool:
    style = attributes.get("style")
    return "hidden" in attributes or bool(style and _INVISIBLE_STYLE.search(style))


def _decode_entities(text: str) -> str:
    return html.unescape(_NUMERIC_CHAR_REF.sub(r"&#\1", text) if "&#" in text else text)
