"""A lenient HTML parser that builds a tree of block elements and their text.

Inline markup is flattened into the surrounding text. Missing end tags are implied and unmatched ones ignored.
Elements that a page marks as boilerplate, by tag, role or class, are dropped.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from typing import NamedTuple

# Element categories, based on the HTML standard.
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
PROSE_TAGS = HEADING_TAGS | frozenset(
    "p ul ol li dl dt dd blockquote pre figure figcaption caption address hr".split()
)
_BLOCK_TAGS = PROSE_TAGS | frozenset(
    "article aside center details dialog div fieldset footer form header hgroup main menu nav section summary "
    "table tbody td tfoot th thead tr".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_RAW_TEXT_TAGS = "script style title textarea noscript iframe noembed noframes".split()
_DOCUMENT_TAGS = frozenset("html head body".split())
# The open blocks that each start tag implicitly closes, in addition to a paragraph.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
    **dict.fromkeys(HEADING_TAGS, HEADING_TAGS),
}

# Tags, ARIA roles and words in class names or ids that mark an element as boilerplate.
_BOILERPLATE_TAGS = frozenset(
    "aside audio button canvas dialog footer form menu nav select svg template video".split()
)
_BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog menu navigation search".split()
)
_BOILERPLATE_WORDS = frozenset(
    "ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments consent cookie "
    "cookies footer masthead menu modal nav navbar navigation newsletter notice pagination popup promo related "
    "replies share sharing sidebar social sponsor sponsored subscribe".split()
)
_CONTENT_WORDS = frozenset("article content entry post story".split())
# A class with one of these prefixes is a modifier, not the element's role, as in "has-sidebar" or "tag-cookies".
_MODIFIER_WORDS = frozenset("category has no tag with".split())

# Deeper blocks are flattened into their ancestor at this depth, as in browsers.
_MAX_DEPTH = 64

_MARKUP_PATTERN = re.compile(
    r"""<!--.*?(?:-->|\Z)|<[!?][^>]*>?|<(/?)([A-Za-z][^\s/>]*)((?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*+)>?""",
    re.DOTALL,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?"""
)
_RAW_TEXT_END_PATTERNS = {
    tag: re.compile(rf"</{tag}(?=[\s/>])[^>]*>?|\Z", re.IGNORECASE)
    for tag in _RAW_TEXT_TAGS
}
_NAME_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_GENERATED_NAME_PATTERN = re.compile(r"[A-Za-z]*[0-9]+[A-Za-z]\w*")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
# Eight digits already exceed the Unicode range, and Python refuses to parse integers with thousands of digits.
_LONG_CHAR_REF_PATTERN = re.compile(r"&#0*([0-9]{1,8})[0-9]*")


class Block(NamedTuple):
    """A text block, with its index in the page (``place``) and its number of link characters (``linked``)."""

    place: int
    text: str
    linked: int


@dataclass(eq=False)
class Node:
    """A block element. Trees are matched on ``label``: the tag plus the first class or id."""

    tag: str
    label: str
    furniture: bool = False
    depth: int = 0
    children: list[Node] = field(default_factory=list)
    blocks: list[Block] = field(default_factory=list)

    def walk(self) -> Iterator[Node]:
        yield self
        for child in self.children:
            yield from child.walk()

    def chars(self) -> int:
        return sum(len(block.text) for node in self.walk() for block in node.blocks)


def parse_html(source: str) -> Node:
    """Parse a page into a tree, dropping boilerplate and elements that contain no text."""
    builder, pos = _TreeBuilder(), 0
    while match := _MARKUP_PATTERN.search(source, pos):
        if match.start() > pos:
            builder.text(source[pos : match.start()])
        pos = match.end()
        closing_slash, tag, attributes = match.groups()
        if tag is None or (tag := tag.lower()) in _DOCUMENT_TAGS:
            continue
        if closing_slash:
            builder.end(tag)
        elif tag in _RAW_TEXT_END_PATTERNS and not attributes.endswith("/"):
            pos = _RAW_TEXT_END_PATTERNS[tag].search(source, pos).end()
        else:
            builder.start(tag, attributes)
    builder.text(source[pos:])
    builder.end_block()
    _prune(builder.root, builder.root.chars())
    return builder.root


def _prune(node: Node, page_chars: int) -> None:
    node.children = [
        child
        for child in node.children
        if not child.furniture or _is_page_wrapper(child, page_chars)
    ]
    for child in node.children:
        _prune(child, page_chars)
    node.children = [child for child in node.children if child.children or child.blocks]


def _is_page_wrapper(node: Node, page_chars: int) -> bool:
    """Return whether ``node`` wraps the whole page, as some sites do with a form or a sidebar-named container."""
    if node.tag == "form" and node.chars() > 0.9 * page_chars and node.children:
        return True
    return (
        any(descendant.tag in ("h1", "main") for descendant in node.walk())
        and 2 * node.chars() > page_chars
    )


class _OpenElement(NamedTuple):
    """An open element, the block ``node`` that receives its text, and whether that text is a link or suppressed."""

    tag: str
    node: Node
    linked: bool
    muted: bool


class _TreeBuilder:
    def __init__(self) -> None:
        self.root = Node("body", "body")
        self._open = [_OpenElement("", self.root, False, False)]
        self._open_tags: Counter[str] = Counter()
        self._parts: list[str] = []
        self._linked = self._blocks = 0

    def text(self, raw: str) -> None:
        if not self._open[-1].muted:
            text = (
                html.unescape(_LONG_CHAR_REF_PATTERN.sub(r"&#\1", raw))
                if "&" in raw
                else raw
            )
            self._parts.append(text)
            if self._open[-1].linked:
                self._linked += len(text.strip())

    def start(self, tag: str, attributes: str) -> None:
        if tag in _BLOCK_TAGS:
            self.end_block()
            implied_end_tags = _IMPLIED_END_TAGS.get(tag, ())
            while (
                current_tag := self._open[-1].node.tag
            ) == "p" or current_tag in implied_end_tags:
                self.end(current_tag)
        elif tag == "br":
            self._parts.append(" ")
        if tag in _VOID_TAGS or (
            attributes.endswith("/") and tag not in _BLOCK_TAGS and tag != "a"
        ):
            return
        _, node, in_link, is_suppressed = self._open[-1]
        label, is_boilerplate = self._describe(tag, attributes)
        if tag in _BLOCK_TAGS and node.depth < _MAX_DEPTH:
            node.children.append(Node(tag, label, is_boilerplate, node.depth + 1))
            self._open.append(
                _OpenElement(tag, node.children[-1], in_link, is_suppressed)
            )
        else:
            self._open.append(
                _OpenElement(
                    tag,
                    node,
                    in_link or (tag == "a" and "href" in attributes),
                    is_suppressed or is_boilerplate,
                )
            )
        self._open_tags[tag] += 1

    def end(self, tag: str) -> None:
        """Close an open element and its descendants. An inline end tag never closes a block."""
        if tag in _BLOCK_TAGS:
            self.end_block()
        while self._open_tags[tag] and (
            tag in _BLOCK_TAGS or self._open[-1].tag not in _BLOCK_TAGS
        ):
            closed_tag = self._open.pop().tag
            self._open_tags[closed_tag] -= 1
            if closed_tag == tag:
                return

    def end_block(self) -> None:
        if self._parts:
            if text := " ".join("".join(self._parts).split()):
                self._open[-1].node.blocks.append(
                    Block(self._blocks, text, min(self._linked, len(text)))
                )
                self._blocks += 1
            self._parts, self._linked = [], 0

    def _describe(self, tag: str, attributes: str) -> tuple[str, bool]:
        """Return an element's label and whether it is boilerplate."""
        # The HTML standard uses nested articles for user comments.
        is_boilerplate = tag in _BOILERPLATE_TAGS or (
            tag == "article" and self._open_tags[tag] > 0
        )
        attrs = {
            name.lower(): "".join(value)
            for name, *value in _ATTRIBUTE_PATTERN.findall(attributes)
        }
        if attrs.keys() <= {"href"} and tag != "header":
            return tag, is_boilerplate
        names = _GENERATED_NAME_PATTERN.sub(
            "", f"{attrs.get('class', '')} {attrs.get('id', '')}"
        ).split()
        names = [
            parts
            for name in names
            if (parts := [word.lower() for word in _NAME_WORD_PATTERN.findall(name)])
        ]
        # Ignore names on headings and highlighted code: they describe topic or syntax, as in "related-work" or "comment".
        relevant_names = (
            []
            if tag in HEADING_TAGS or self._open_tags["pre"] or self._open_tags["code"]
            else names
        )
        words = {
            word
            for parts in relevant_names
            if parts[0] not in _MODIFIER_WORDS
            for word in parts
        }
        in_content = (
            self._open_tags["article"]
            or self._open_tags["main"]
            or words & _CONTENT_WORDS
        )
        return ".".join([tag, *(names[0] if names else ())]), bool(
            is_boilerplate
            or words & _BOILERPLATE_WORDS
            or ((tag == "header" or "header" in words) and not in_content)
            or attrs.get("role") in _BOILERPLATE_ROLES
            or "hidden" in attrs
            or attrs.get("aria-hidden") == "true"
            or _HIDDEN_STYLE_PATTERN.search(attrs.get("style", ""))
        )
