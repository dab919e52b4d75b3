"""Parse an HTML page into a sequence of leaf text blocks, each with its DOM path."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from html.parser import HTMLParser

# Standard HTML tags, grouped by how they affect text extraction.
_INLINE_TAGS = frozenset(
    "a abbr b bdi bdo big cite code data del dfn em font i img ins kbd mark nobr q rb rp rt ruby s samp small span "
    "strike strong sub sup time tt u var wbr".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_NON_TEXT_TAGS = frozenset(
    "audio button canvas datalist iframe noembed noframes noscript object script select style svg template textarea "
    "title video".split()
)
# Open elements that each start tag implicitly closes. Any block-level tag also closes an open <p> or <head>.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}

_NAMING_ATTRIBUTES = ("class", "id", "role", "itemprop")
_NAME_TOKEN_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_MODIFIER_PATTERN = re.compile(r"\b(has|with|without|no|and|tag|category)[-_]\S*")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)


@dataclass(eq=False, slots=True)
class Element:
    """An HTML element with its tag, its parent, and lowercase tokens from its class, id, role and itemprop."""

    tag: str
    names: tuple[str, ...] = ()
    parent: Element | None = None
    is_hidden: bool = False

    def path(self) -> Iterator[Element]:
        """Yield this element, then its ancestors up to the root."""
        element = self
        while element is not None:
            yield element
            element = element.parent


@dataclass(slots=True)
class Block:
    """The text between two block-level tags, with its containing element and link density."""

    text: str
    element: Element
    link_share: float


class _BlockParser(HTMLParser):
    """Collects text blocks from `HTMLParser` events, tolerating unclosed tags."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.blocks: list[Block] = []
        # Stack of (open element, nearest block-level ancestor or self) pairs.
        self._open = [(root := Element(""), root)]
        self._open_tags: Counter[str] = Counter()
        self._pieces: list[str] = []
        self._linked = 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "br":
            self.handle_data(" ")
            return
        attr_map = {name: value or "" for name, value in attrs}
        is_hidden = (
            tag in _NON_TEXT_TAGS
            or "hidden" in attr_map
            or bool(_HIDDEN_STYLE_PATTERN.search(attr_map.get("style", "")))
        )
        is_block = (
            tag not in _INLINE_TAGS
            and tag not in _NON_TEXT_TAGS
            and (tag == "hr" or tag not in _VOID_TAGS)
        )
        while is_block and (container := self._open[-1][1].tag) in (
            "p",
            "head",
            *_IMPLIED_END_TAGS.get(tag, ()),
        ):
            self.handle_endtag(container)
        parent, container = self._open[-1]
        element = Element(
            tag,
            _extract_name_tokens(tag, attr_map),
            container,
            is_hidden or parent.is_hidden,
        )
        if is_block and not element.is_hidden:
            self.end_block()
        if tag not in _VOID_TAGS:
            self._open.append((element, element if is_block else container))
            self._open_tags[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if tag in ("br", "p") and not self._open_tags[tag]:
            self.handle_data(" ")
        while self._open_tags[tag]:
            element, container = self._open[-1]
            if element is container and not element.is_hidden:
                self.end_block()
            self._open.pop()
            self._open_tags[element.tag] -= 1
            if element.tag == tag:
                return

    def handle_data(self, data: str) -> None:
        if not self._open[-1][0].is_hidden:
            self._pieces.append(data)
            self._linked += len(data.strip()) if self._open_tags["a"] else 0

    def parse_marked_section(self, i: int, report: bool = True) -> int:
        """Skip `<![...>` sections as browsers do. Older versions of `HTMLParser` raise an error on them."""
        return self.parse_bogus_comment(i, report)

    def end_block(self) -> None:
        """Flush the buffered text to a new block, discarding it if it is only whitespace."""
        if text := " ".join("".join(self._pieces).split()):
            self.blocks.append(
                Block(text, self._open[-1][1], min(1.0, self._linked / len(text)))
            )
        self._pieces, self._linked = [], 0


def _extract_name_tokens(tag: str, attributes: dict[str, str]) -> tuple[str, ...]:
    """Return lowercase tokens from an element's naming attributes, ignoring modifiers such as `with-sidebar`."""
    if not attributes or tag in ("html", "body"):
        return ()
    values = _MODIFIER_PATTERN.sub(
        "", " ".join(attributes.get(name, "") for name in _NAMING_ATTRIBUTES)
    )
    return tuple(token.lower() for token in _NAME_TOKEN_PATTERN.findall(values))


def extract_text_blocks(html: str) -> list[Block]:
    """Return all visible blocks in document order, with character references decoded and whitespace collapsed."""
    parser = _BlockParser()
    parser.feed(html.removeprefix("\ufeff"))
    parser.close()
    parser.end_block()
    return parser.blocks
