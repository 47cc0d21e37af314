"""Parse HTML into a tree of block-level elements and a list of visible text blocks that reference its nodes."""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass, field
from html.parser import HTMLParser
from typing import NamedTuple

# As in browsers, elements nested deeper than this are flattened into siblings. Their flags still apply to their content.
MAX_DEPTH = 120

# HTML tag categories: inline elements, void elements, elements whose content is not rendered as text, elements that
# are implicitly closed by another start tag of the same name, and elements that hold boilerplate.
INLINE_TAGS = frozenset(
    "a abbr b bdi bdo big cite code data del dfn em font i img ins kbd mark q s samp small span strike strong sub sup "
    "time tt u var wbr".split()
)
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
NON_TEXT_TAGS = frozenset(
    "audio canvas iframe noscript object script select style svg template textarea title video".split()
)
OPTIONAL_END_TAGS = frozenset("dd dt li option p td th tr".split())
BOILERPLATE_TAGS = frozenset("aside button dialog footer form header menu nav".split())

# Keywords in a class, id or role attribute that indicate boilerplate.
BOILERPLATE_KEYWORDS = frozenset(
    "ad ads advert advertisement alert banner breadcrumb breadcrumbs comment comments complementary consent "
    "contentinfo cookie cookies footer header masthead menu modal nav navbar navigation newsletter notice pager "
    "pagination popup promo related replies search share sharing sidebar social sponsor sponsored subscribe".split()
)

_ATTRIBUTE_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_HIDING_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)


@dataclass(eq=False, slots=True)
class Node:
    """A block-level element. Nodes from different pages can only match if they have the same ``label``."""

    tag: str
    label: str
    furniture: bool = False
    unseen: bool = False
    in_article: bool = False
    children: list[Node] = field(default_factory=list)


class Block(NamedTuple):
    """A text block with its ``node``, the ``path`` from the root to that node, and its non-link character count."""

    node: Node
    path: tuple[Node, ...]
    text: str
    plain_chars: int


class Page(NamedTuple):
    """A page's element tree and its text blocks in document order, excluding those marked up as boilerplate."""

    root: Node
    blocks: list[Block]


def parse_page(html: str) -> Page:
    """Parse any string as HTML, tolerating unclosed and unmatched tags."""
    builder = _TreeBuilder()
    # HTML treats marked sections as comments, but some HTMLParser versions raise on unknown ones.
    builder.feed(html.replace("<![", "<! ["))
    builder.close()
    builder.end_block()
    boilerplate: set[Node] = set()
    for node, parent in builder.parents.items():
        if node.furniture or parent in boilerplate:
            boilerplate.add(node)
    return Page(
        builder.open[0],
        [block for block in builder.blocks if block.node not in boilerplate],
    )


class _TreeBuilder(HTMLParser):
    def __init__(self) -> None:
        super().__init__()
        self.open = [Node("", "")]
        self.blocks: list[Block] = []
        # Maps each element to its parent in the source markup, in document order.
        self.parents: dict[Node, Node] = {}
        # Open element state: tree paths, counts by tag, and boilerplate candidates that may wrap the main content.
        self._paths = [tuple(self.open)]
        self._open_tags: Counter[str] = Counter()
        self._doubtful: list[Node] = []
        self._pieces: list[str] = []
        self._plain_chars = 0
        self._in_link = False
        # The tag of the hidden inline element being skipped, pushed again for each nested element with the same tag.
        self._skipping: list[str] = []

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        attributes = {name: value or "" for name, value in attrs}
        if tag in INLINE_TAGS:
            self._in_link |= tag == "a" and "href" in attributes
            if (
                tag in self._skipping
                or not self._skipping
                and tag not in VOID_TAGS
                and _is_hidden(attributes)
            ):
                self._skipping.append(tag)
        elif tag == "br":
            self._pieces.append(" ")
        else:
            self.end_block()
            if tag not in VOID_TAGS and tag not in ("html", "head", "body"):
                self._open(tag, attributes)

    def handle_endtag(self, tag: str) -> None:
        if tag in INLINE_TAGS:
            self._in_link &= tag != "a"
            if tag in self._skipping:
                self._skipping.pop()
            return
        self.end_block()
        self._in_link = False
        self._skipping.clear()
        if self._open_tags[tag]:
            while self.open[-1].tag != tag:
                self._close()
            self._close()

    def handle_data(self, data: str) -> None:
        if not self._skipping and not self.open[-1].unseen:
            self._pieces.append(data)
            self._plain_chars += 0 if self._in_link else len(data.strip())

    def end_block(self) -> None:
        if self._pieces:
            if text := " ".join("".join(self._pieces).split()):
                self.blocks.append(
                    Block(
                        self.open[-1],
                        self._paths[-1],
                        text,
                        min(self._plain_chars, len(text)),
                    )
                )
            self._pieces, self._plain_chars = [], 0

    def _open(self, tag: str, attributes: dict[str, str]) -> None:
        if self.open[-1].tag == "p" and tag not in NON_TEXT_TAGS:
            self._close()
        if self.open[-1].tag == tag and tag in OPTIONAL_END_TAGS:
            self._close()
        parent = self.open[-1]

        classes = _get_attribute_words(attributes, "class")
        boilerplate_hints = (
            {tag} & BOILERPLATE_TAGS
        ) | BOILERPLATE_KEYWORDS.intersection(
            classes + _get_attribute_words(attributes, "id", "role")
        )
        if parent.in_article:
            boilerplate_hints.discard("header")
        hidden = parent.unseen or tag in NON_TEXT_TAGS or _is_hidden(attributes)
        node = Node(
            tag,
            ".".join([tag, *classes[:1]]),
            bool(boilerplate_hints),
            hidden,
            parent.in_article or tag == "article",
        )
        self._attach(node)
        self.parents[node] = parent
        self.open.append(node)
        self._open_tags[tag] += 1
        if boilerplate_hints and tag not in BOILERPLATE_TAGS - {"form"}:
            self._doubtful.append(node)

        # A wrapper such as <div class="with-sidebar"> or a page-wide form is not boilerplate if it holds the main content.
        if tag == "main" or tag == "h1" and parent.in_article:
            while self._doubtful:
                self._doubtful.pop().furniture = False

    def _attach(self, node: Node) -> None:
        """Add a node to the tree. Beyond ``MAX_DEPTH``, only the outermost <main> and <article> can have children."""
        path = self._paths[-1]
        if len(path) > MAX_DEPTH + 1:
            *outer_tags, innermost_tag = (
                ancestor.tag for ancestor in path[MAX_DEPTH + 1 :]
            )
            if innermost_tag not in ("article", "main") or innermost_tag in outer_tags:
                path = path[:-1]
        path[-1].children.append(node)
        self._paths.append((*path, node))

    def _close(self) -> None:
        node = self.open.pop()
        self._paths.pop()
        self._open_tags[node.tag] -= 1
        if self._doubtful and self._doubtful[-1] is node:
            self._doubtful.pop()


def _get_attribute_words(attributes: dict[str, str], *names: str) -> list[str]:
    return [
        word.lower()
        for name in names
        if name in attributes
        for word in _ATTRIBUTE_WORD_PATTERN.findall(attributes[name])
    ]


def _is_hidden(attributes: dict[str, str]) -> bool:
    return (
        "hidden" in attributes
        or "style" in attributes
        and bool(_HIDING_STYLE.search(attributes["style"]))
    )
