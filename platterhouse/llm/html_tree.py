"""Parse HTML, even if malformed, into a tree of block elements with text nodes as leaves."""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

TEXT_TAG = "#text"

# HTML element categories. All other elements are treated as inline and produce no node.
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
PARAGRAPH_TAGS = HEADING_TAGS | frozenset(
    "p pre blockquote address ul ol dl li dt dd tr caption figure figcaption".split()
)
BOILERPLATE_TAGS = frozenset("nav header footer aside form menu dialog".split())
CONTAINER_TAGS = frozenset(
    "div section article main center hgroup details summary table thead tbody tfoot td th".split()
)
BLOCK_TAGS = PARAGRAPH_TAGS | BOILERPLATE_TAGS | CONTAINER_TAGS
BREAK_TAGS = frozenset("br hr".split())
RAW_TEXT_TAGS = frozenset("script style title textarea".split())
IGNORED_TAGS = RAW_TEXT_TAGS | frozenset(
    "noscript template svg iframe object select button video audio canvas".split()
)

# Open elements that each start tag implicitly closes, in addition to <p>.
IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}

# Keywords in a class, id or role that identify boilerplate, even when its content varies between pages.
BOILERPLATE_NAMES = frozenset(
    """ad ads advert adverts advertisement advertising sponsor sponsored promo banner
    comment comments reply replies discussion
    nav navbar navigation menu breadcrumb breadcrumbs pagination toolbar
    header masthead footer contentinfo sidebar complementary widget related recommended
    cookie cookies consent notice alert popup modal newsletter subscribe share social""".split()
)

_MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z)|<[!?][^>]*+>?|<(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+)>?""",
    re.S,
)
_ATTRIBUTE = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.I)


@dataclass(eq=False)
class Node:
    """An element or text node. For a text node, `linked` is the number of characters inside links.

    `names` holds the words in an element's class, id and role, without digits, which may vary between pages.
    `classes` is the raw class attribute. `chars` is the total text length of the node and its descendants.
    """

    tag: str
    names: tuple[str, ...] = ()
    classes: str = ""
    children: list[Node] = field(default_factory=list)
    text: str = ""
    linked: int = 0
    chars: int = 0


@dataclass
class Page:
    title: str
    root: Node


def parse(source: str) -> Page:
    """Parse HTML into a `Page`, dropping scripts, styles, controls, comments and hidden elements.

    Character references are decoded, and whitespace within a text node is collapsed to single spaces.
    Elements may be nested to any depth.
    """
    builder = _TreeBuilder()
    title = ""
    pos = 0
    unclosed_tags = set()
    while match := _MARKUP.search(source, pos):
        builder.add_text(source[pos : match.start()])
        pos, tag = match.end(), (match[2] or "").lower()
        if match[1] or not tag:
            builder.close(tag)
            continue
        attributes = {
            name.lower(): "".join(value)
            for name, *value in _ATTRIBUTE.findall(match[3])
        }
        is_hidden = "hidden" in attributes or _HIDDEN_STYLE.search(
            attributes.get("style", "")
        )
        if (
            (tag in IGNORED_TAGS or is_hidden)
            and tag not in unclosed_tags
            and not match[3].endswith("/")
        ):
            if end_tag := _find_end_tag(source, tag, pos):
                title = title or (
                    source[pos : end_tag.start()] if tag == "title" else ""
                )
                pos = end_tag.end()
                continue
            unclosed_tags.add(tag)
            pos = len(source) if tag in ("script", "style") else pos
        builder.open(tag, attributes)
    builder.add_text(source[pos:])
    builder.end_text()
    root = builder.open_nodes[0]
    for node in reversed(list(walk_preorder(root))):
        node.chars = len(node.text) + sum(child.chars for child in node.children)
    return Page(" ".join(html.unescape(title).split()), root)


def walk_preorder[Tree](root: Tree) -> Iterator[Tree]:
    """Yield `root` and its descendants in document order. A node's `children` are read after it is yielded."""
    stack = [root]
    while stack:
        yield (node := stack.pop())
        stack += reversed(node.children)


def _find_end_tag(source: str, tag: str, start: int) -> re.Match | None:
    depth = 1
    slash_pattern = "(/)" if tag in RAW_TEXT_TAGS else "(/?)"
    for match in re.compile(
        rf"<{slash_pattern}{re.escape(tag)}(?:[\s/][^<>]*+)?>", re.I
    ).finditer(source, start):
        depth += -1 if match[1] else 1
        if not depth:
            return match
    return None


class _TreeBuilder:
    def __init__(self) -> None:
        self.open_nodes = [Node("body")]
        self.open_tags = Counter()
        self.pieces: list[str] = []
        self.linked, self.in_link = 0, False

    def add_text(self, text: str) -> None:
        if text:
            self.pieces.append(html.unescape(text))
            self.linked += len(self.pieces[-1].strip()) if self.in_link else 0

    def end_text(self) -> None:
        if text := " ".join("".join(self.pieces).split()):
            self.open_nodes[-1].children.append(
                Node(TEXT_TAG, text=text, linked=self.linked)
            )
        self.pieces, self.linked = [], 0

    def open(self, tag: str, attributes: dict[str, str]) -> None:
        if tag == "a":
            self.in_link = "href" in attributes
        elif tag in BREAK_TAGS:
            self.end_text()
        elif tag in BLOCK_TAGS:
            self.end_text()
            tags_to_close = IMPLIED_END_TAGS.get(
                tag, HEADING_TAGS if tag in PARAGRAPH_TAGS else ()
            )
            while (
                self.open_nodes[-1].tag == "p"
                or self.open_nodes[-1].tag in tags_to_close
            ):
                self.close_innermost()
            words = _NAME_WORD.findall(
                " ".join(attributes.get(name, "") for name in ("class", "id", "role"))
            )
            node = Node(tag, tuple(map(str.lower, words)), attributes.get("class", ""))
            self.open_nodes[-1].children.append(node)
            self.open_nodes.append(node)
            self.open_tags[tag] += 1

    def close(self, tag: str) -> None:
        if tag == "a" or tag in BLOCK_TAGS:
            self.in_link = False
        if tag in BLOCK_TAGS:
            self.end_text()
            while self.open_tags[tag]:
                if self.close_innermost() == tag:
                    break

    def close_innermost(self) -> str:
        tag = self.open_nodes.pop().tag
        self.open_tags[tag] -= 1
        return tag
