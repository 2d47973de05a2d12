"""Parse a web page into layout nodes and text blocks, annotated with metadata from the markup."""

import re
from collections import Counter
from dataclasses import dataclass, field
from hashlib import blake2b

from carrel.llm.html_tags import END, START, tokenize_html

# HTML tags grouped by their role in text extraction.
CONTAINER_TAGS = frozenset(
    "article aside center details dialog div dl fieldset figure footer form header main menu nav ol section table td "
    "ul".split()
)
BLOCK_TAGS = CONTAINER_TAGS | frozenset(
    "address blockquote br caption dd dt figcaption h1 h2 h3 h4 h5 h6 hr legend li p pre summary th tr".split()
)
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
NON_TEXT_TAGS = frozenset(
    "button canvas iframe noscript object script select style svg template textarea title".split()
)
PAGE_LEVEL_TAGS = frozenset(("html", "head", "body"))
# Open elements that each start tag implicitly closes, in addition to <p>.
IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}

# Tags, ARIA roles and class/id keywords that indicate boilerplate around an article.
BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog menu navigation search".split()
)
BOILERPLATE_WORDS = frozenset(
    "ad ads advert advertisement advertising adverts aside banner breadcrumb breadcrumbs comment comments consent "
    "cookie cookies copyright foot footer header login masthead menu modal nav navbar navigation newsletter notice "
    "pagination popup promo recommended related replies reply share sidebar signup social sponsor sponsored subscribe "
    "topbar".split()
)
# A header with one of these in its class or id contains the headline, as does a header inside an article.
ARTICLE_WORDS = frozenset("article entry post story".split())
# Modifier classes such as 'has-sidebar' or 'tag-social' do not identify the element itself as boilerplate.
MODIFIER_WORDS = frozenset("category has no tag with without".split())
# Containers nested deeper than this are merged into their ancestor's node.
MAX_DEPTH = 64


@dataclass
class Node:
    """A layout container. Its `key` is stable across all pages of a site that have it at the same path."""

    key: int
    parent: "Node | None" = None
    depth: int = 0
    is_article: bool = False
    layout: list[str] = field(default_factory=list)
    children: dict[str, int] = field(default_factory=dict)


@dataclass
class BoilerplateMark:
    """Flags an element as boilerplate. `holds` is cleared if the element turns out to wrap the main content."""

    tag: str
    holds: bool = True


@dataclass
class Element:
    """An element and its inherited state. `frames` holds its own and its ancestors' boilerplate marks."""

    tag: str
    node: Node
    block_depth: int = 0
    frames: tuple[BoilerplateMark, ...] = ()
    hidden: bool = False
    in_link: bool = False
    in_article: bool = False


@dataclass
class Block:
    """A paragraph, heading or other line of the page, stored as text runs paired with their innermost elements."""

    element: Element
    runs: list[tuple[str, Element]]

    def text(self, skip_frames: bool = False) -> str:
        """Return the block's text with whitespace collapsed, excluding boilerplate if `skip_frames` is set."""
        runs = (
            run
            for run, element in self.runs
            if not (skip_frames and any(mark.holds for mark in element.frames))
        )
        return " ".join("".join(runs).split())

    def link_share(self) -> float:
        """Return the link density: the fraction of the block's characters that are inside links."""
        lengths = [(len(run.strip()), element.in_link) for run, element in self.runs]
        return sum(length for length, in_link in lengths if in_link) / sum(
            length for length, _ in lengths
        )


class Page:
    """A parsed page: its `nodes`, parents first, and its non-empty `blocks` in document order. Accepts any string."""

    def __init__(self, html: str):
        self.nodes, self.blocks = [Node(0)], []
        self._open = [Element("", self.nodes[0])]
        self._open_tags = Counter()
        self._runs = []
        self._around_article: tuple[BoilerplateMark, ...] | None = None
        for token_type, value, attributes in tokenize_html(html):
            if token_type == START:
                self._start_tag(value, attributes)
            elif token_type == END:
                self._end_tag(value)
            else:
                self._add_text(value)
        self._end_block()
        if self._around_article and not any(
            block.text(skip_frames=True) for block in self.blocks
        ):
            for mark in self._around_article:
                mark.holds = False

    def _start_tag(self, tag: str, attributes: dict[str, str]) -> None:
        if tag in BLOCK_TAGS:
            self._end_block()
            while tag != "br" and (
                (open_tag := self._block().tag) == "p"
                or open_tag in IMPLIED_END_TAGS.get(tag, ())
            ):
                self._end_tag(open_tag)
        if tag not in VOID_TAGS and tag not in PAGE_LEVEL_TAGS:
            self._open.append(self._element(tag, attributes))
            self._open_tags[tag] += 1

    def _end_tag(self, tag: str) -> None:
        if tag in BLOCK_TAGS:
            self._end_block()
        # An unmatched inline end tag must not close a block element.
        min_depth = (
            1
            if tag in BLOCK_TAGS or tag in NON_TEXT_TAGS or tag == "a"
            else self._open[-1].block_depth + 1
        )
        while self._open_tags[tag] and len(self._open) > min_depth:
            if self._open[-1].tag in BLOCK_TAGS:
                self._end_block()
            closed_tag = self._open.pop().tag
            self._open_tags[closed_tag] -= 1
            if closed_tag == tag:
                break

    def _add_text(self, data: str) -> None:
        if not self._open[-1].hidden and (self._runs or data.strip()):
            self._runs.append((data, self._open[-1]))

    def _block(self) -> Element:
        return self._open[self._open[-1].block_depth]

    def _end_block(self) -> None:
        if self._runs:
            self.blocks.append(Block(self._block(), self._runs))
            self._runs = []

    def _element(self, tag: str, attributes: dict[str, str]) -> Element:
        parent = self._open[-1]
        names = f"{attributes.get('class', '')} {attributes.get('id', '')}".split()
        is_main = tag == "main" or attributes.get("role") == "main"
        is_article = (
            is_main or tag == "article" or attributes.get("itemprop") == "articleBody"
        )
        if is_article and self._around_article is None:
            self._around_article = parent.frames
        for mark in parent.frames:
            mark.holds &= not (
                is_main or (mark.tag == "form" and (is_article or tag == "h1"))
            )
        indicators = _boilerplate_marks(tag, attributes.get("role"), names) - (
            {"header"} if parent.in_article else set()
        )
        is_boilerplate = indicators and not is_main and len(parent.frames) < MAX_DEPTH
        is_hidden = "hidden" in attributes or "display:none" in attributes.get(
            "style", ""
        ).replace(" ", "")
        return Element(
            tag,
            (
                self._node(parent.node, tag, names, is_article)
                if tag in BLOCK_TAGS
                else parent.node
            ),
            len(self._open) if tag in BLOCK_TAGS else parent.block_depth,
            (*parent.frames, BoilerplateMark(tag)) if is_boilerplate else parent.frames,
            parent.hidden or is_hidden or tag in NON_TEXT_TAGS,
            parent.in_link or (tag == "a" and "href" in attributes),
            parent.in_article or is_article,
        )

    def _node(self, parent: Node, tag: str, names: list[str], is_article: bool) -> Node:
        """Add a block element to its parent's layout and return the node that its text belongs to."""
        label = f"{tag}.{re.sub('[0-9]+', '', names[0])}" if names else tag
        if label not in parent.layout[-1:]:
            parent.layout.append(label)
        if (tag not in CONTAINER_TAGS and not names) or parent.depth == MAX_DEPTH:
            return parent
        sibling_idx = parent.children[label] = parent.children.get(label, 0) + 1
        # A 64-bit hash makes collisions unlikely among the millions of nodes that a large host can have.
        key = blake2b(
            f"{parent.key}/{label}[{sibling_idx}]".encode(), digest_size=8
        ).digest()
        self.nodes.append(
            Node(int.from_bytes(key, signed=True), parent, parent.depth + 1, is_article)
        )
        return self.nodes[-1]


def _boilerplate_marks(tag: str, role: str | None, names: list[str]) -> set[str]:
    indicators = {tag} & BOILERPLATE_TAGS | {role} & BOILERPLATE_ROLES
    for name in names:
        words = {word.lower() for word in re.findall("[A-Z]?[a-z]+|[A-Z]+", name)}
        if not words & MODIFIER_WORDS:
            indicators |= words & BOILERPLATE_WORDS
        if words & ARTICLE_WORDS:
            indicators -= {"header"}
    return indicators
