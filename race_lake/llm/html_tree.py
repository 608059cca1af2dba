"""Parse HTML into a tree of block elements, removing boilerplate identified by its markup."""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

TEXT_TAG = "#text"
_MAX_DEPTH = 120

# HTML elements grouped by how they are parsed.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_RAW_TEXT_TAGS = frozenset(
    "iframe noembed noframes noscript script style textarea title".split()
)
_INLINE_TAGS = frozenset(
    """a abbr acronym area audio b base bdi bdo big button canvas cite code data del dfn em embed font i img input
    ins kbd label link mark math meta mi mn mo mrow nobr object output picture q rp rt ruby s samp select small source
    span strike strong sub sup svg template time tt u var video wbr""".split()
)
_HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
    **dict.fromkeys(_HEADING_TAGS, _HEADING_TAGS),
}
_PROSE_TAGS = frozenset("blockquote h2 h3 h4 h5 h6 p pre".split())
_LANDMARK_TAGS = frozenset("article h1 main".split())

# Tags, ARIA roles and class or id keywords that indicate non-article content.
_SKIPPED_TAGS = frozenset(
    "audio button canvas object select svg template video".split()
)
_BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
_BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog form menu navigation search".split()
)
_ADVERT_WORDS = frozenset(
    "ad ads adsense advert adverts advertisement advertising promo sponsor sponsored".split()
)
_BOILERPLATE_WORDS = _ADVERT_WORDS | frozenset(
    """aside banner breadcrumb breadcrumbs comment comments consent cookie cookies copyright footer gdpr header masthead
    menu modal nav navbar navigation newsletter notice pager pagination popup related replies share sharing sidebar
    signup social subscribe toolbar topbar widget""".split()
)
_ARTICLE_WORDS = frozenset("article entry post story".split())
# Modifier classes such as has-sidebar or tag-social do not identify the element's own purpose.
_MODIFIER = re.compile(r"(?<!\S)(?:category|has|is|no|tag|with)[-_]\S*")
_NAME_WORD = re.compile("[A-Z]?[a-z]+|[A-Z]+(?![a-z])")

_MARKUP = re.compile(
    r"""<(?:!--.*?(?:-->|\Z)|[!?][^>]*+>?|(/?)([A-Za-z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+)>?)""",
    re.S,
)
_ATTRIBUTE = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)
_NUMERIC_CHAR_REF = re.compile("&#0*([0-9]{1,8})[0-9]*")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.I)
_RAW_TEXT_ENDS = {
    tag: re.compile(rf"</{tag}(?![^\s/>])[^>]*+>?|\Z", re.I) for tag in _RAW_TEXT_TAGS
}


@dataclass(eq=False)
class Node:
    """A block element. A leaf holds the text ``blocks`` of one or more adjacent siblings with the same ``label``."""

    tag: str
    label: str
    chrome: bool = False
    children: list[Node] = field(default_factory=list)
    blocks: list[str] = field(default_factory=list)
    link_chars: int = 0

    def walk(self) -> Iterator[Node]:
        """Yield this node and its descendants in document order."""
        stack = [self]
        while stack:
            yield (node := stack.pop())
            stack.extend(reversed(node.children))


@dataclass(frozen=True)
class Page:
    """A parsed page."""

    title: str
    root: Node


def parse_page(source: str) -> Page:
    """Parse any text as HTML in linear time, handling missing and unmatched end tags much as browsers do.

    Boilerplate and hidden elements are removed at any depth. Containers nested more than 120 levels deep
    are then flattened, except for the outermost ``main``, ``article`` and ``h1`` elements.
    """
    builder, title, position = _TreeBuilder(), "", 0
    while markup := _MARKUP.search(source, position):
        builder.text(source[position : markup.start()])
        position = markup.end()
        closing_slash, tag, attributes = markup.groups("")
        tag = tag.lower()
        if tag in _RAW_TEXT_TAGS and not closing_slash and not attributes.endswith("/"):
            end_match = _RAW_TEXT_ENDS[tag].search(source, position)
            if tag == "title" and not title:
                title = source[position : end_match.start()]
            position = end_match.end()
        elif tag == "br":
            builder.text(" ")
        elif tag in _RAW_TEXT_TAGS or tag in ("", "html", "head", "body"):
            continue
        elif closing_slash:
            builder.end(tag)
        else:
            builder.start(tag, attributes)
    builder.text(source[position:])
    builder.end_block()
    _simplify(builder.root)
    _flatten_below(builder.root, _MAX_DEPTH)
    return Page(title, builder.root)


@dataclass(frozen=True)
class _OpenElement:
    """An entry on the open-element stack, with the block that receives its text and the parser state inside it."""

    tag: str
    block: Node
    linked: bool = False
    unread: bool = False
    in_article: bool = False
    embedded: bool = False


class _TreeBuilder:
    def __init__(self) -> None:
        self.root = Node("body", "body")
        self.open = [_OpenElement("body", self.root)]
        self.open_tags: Counter[str] = Counter()
        self.pieces: list[str] = []
        self.link_chars = 0

    def text(self, raw_text: str) -> None:
        if raw_text and not self.open[-1].unread:
            self.pieces.append(_unescape_html(raw_text))
            if self.open[-1].linked:
                self.link_chars += len(self.pieces[-1].strip())

    def end_block(self) -> None:
        if self.pieces:
            if text := " ".join("".join(self.pieces).split()):
                leaf = Node(
                    TEXT_TAG,
                    TEXT_TAG,
                    blocks=[text],
                    link_chars=min(self.link_chars, len(text)),
                )
                self.open[-1].block.children.append(leaf)
            self.pieces, self.link_chars = [], 0

    def start(self, tag: str, raw_attrs: str) -> None:
        attributes = (
            {
                name.lower(): "".join(values)
                for name, *values in _ATTRIBUTE.findall(raw_attrs)
            }
            if raw_attrs
            else {}
        )
        if tag not in _INLINE_TAGS and not self.open[-1].embedded:
            self.end_block()
            while (
                block := self.open[-1].block
            ).tag == "p" or block.tag in _IMPLIED_END_TAGS.get(tag, ()):
                while self.open[-1].block is block:
                    self._pop()
        if tag in _VOID_TAGS or (raw_attrs.endswith("/") and tag != "a"):
            return

        parent = self.open[-1]
        class_and_id = (
            _MODIFIER.sub(
                "", f"{attributes.get('class', '')} {attributes.get('id', '')}"
            )
            if attributes
            else ""
        )
        keywords = [word.lower() for word in _NAME_WORD.findall(class_and_id)]
        hidden = "hidden" in attributes or (
            "style" in attributes and bool(_HIDDEN_STYLE.search(attributes["style"]))
        )
        embedded = parent.embedded or tag in _SKIPPED_TAGS
        skip_text = parent.unread or hidden or embedded
        if tag in _INLINE_TAGS or parent.unread:
            skip_text = skip_text or not _ADVERT_WORDS.isdisjoint(keywords)
            if skip_text or "href" in attributes:
                self._push(
                    _OpenElement(
                        tag,
                        parent.block,
                        "href" in attributes,
                        skip_text,
                        parent.in_article,
                        embedded,
                    )
                )
            return

        role = attributes.get("role", "").lower()
        semantic_tag = (
            role if role in ("article", "main") and tag in ("div", "section") else tag
        )
        node = Node(
            semantic_tag,
            ".".join([tag, *keywords[:1]]),
            _is_boilerplate(tag, role, keywords, parent.in_article),
        )
        parent.block.children.append(node)
        self._push(
            _OpenElement(
                tag,
                node,
                parent.linked,
                skip_text,
                parent.in_article or semantic_tag in ("article", "main"),
                embedded,
            )
        )

    def end(self, tag: str) -> None:
        matching_tags = _HEADING_TAGS if tag in _HEADING_TAGS else (tag,)
        if not any(map(self.open_tags.get, matching_tags)):
            if tag == "p":
                self.end_block()
            return
        depth = len(self.open) - 1
        while self.open[depth].tag not in matching_tags:
            depth -= 1
        if self.open[depth - 1].block is not self.open[-1].block:
            self.end_block()
        while len(self.open) > depth:
            self._pop()

    def _push(self, element: _OpenElement) -> None:
        self.open.append(element)
        self.open_tags[element.tag] += 1

    def _pop(self) -> None:
        self.open_tags[self.open.pop().tag] -= 1


def _unescape_html(text: str) -> str:
    """Decode character references, truncating long numeric ones to stay within Python's integer parsing limit."""
    return html.unescape(_NUMERIC_CHAR_REF.sub(r"&#\1", text)) if "&" in text else text


def _is_boilerplate(tag: str, role: str, keywords: list[str], in_article: bool) -> bool:
    """Return whether an element's tag, role or class and id keywords indicate boilerplate.

    An article's own header is exempt because it holds the headline. Keywords on headings are ignored
    because a heading's id only repeats its text.
    """
    signals = (
        set()
        if tag in _HEADING_TAGS
        else set(_BOILERPLATE_WORDS.intersection(keywords))
    )
    if tag in _BOILERPLATE_TAGS:
        signals.add(tag)
    if in_article or not _ARTICLE_WORDS.isdisjoint(keywords):
        signals.discard("header")
    return bool(signals) or role in _BOILERPLATE_ROLES


def _wraps_article(
    node: Node, landmarks: frozenset[str], node_chars: int, page_chars: int
) -> bool:
    """Return whether a node flagged as boilerplate contains the article, e.g. a page-wide form or an unclosed menu."""
    if (
        "main" in landmarks
        or landmarks >= {"article", "h1"}
        or ("h1" in landmarks and node.tag not in ("header", "footer", "aside"))
    ):
        return 2 * node_chars > page_chars
    return False


def _simplify(root: Node) -> None:
    """Remove boilerplate and merge the remaining nodes. Iterates bottom-up, as the tree may be too deep for recursion."""
    bottom_up_nodes = list(root.walk())[::-1]
    char_counts: dict[Node, int] = {}
    landmarks: dict[Node, frozenset[str]] = {}
    for node in bottom_up_nodes:
        char_counts[node], landmarks[node] = sum(
            map(len, node.blocks)
        ) - node.link_chars, _LANDMARK_TAGS & {node.tag}
        for child in node.children:
            char_counts[node] += char_counts[child]
            landmarks[node] |= landmarks[child]

    def should_keep(node: Node) -> bool:
        return not node.chrome or _wraps_article(
            node, landmarks[node], char_counts[node], char_counts[root]
        )

    for node in bottom_up_nodes:
        if node.children:
            _merge_children(node, filter(should_keep, node.children))


def _flatten_below(
    node: Node, max_depth: int, landmarks: frozenset[str] = _LANDMARK_TAGS
) -> None:
    """Unwrap containers more than ``max_depth`` levels below the node, except for the outermost ``landmarks``."""
    if max_depth:
        for child in node.children:
            _flatten_below(child, max_depth - 1)
        return
    flattened, stack = [], node.children[::-1]
    while stack:
        if (child := stack.pop()).tag in landmarks:
            _flatten_below(child, 0, landmarks - {child.tag})
        if child.blocks or child.tag in landmarks:
            flattened.append(child)
        else:
            stack.extend(reversed(child.children))
    node.children = flattened


def _merge_children(node: Node, children: Iterable[Node]) -> None:
    """Set the node's children, dropping empty ones and merging consecutive paragraphs or list items into one leaf."""
    merged: list[Node] = []
    for child in children:
        if (
            merged
            and child.blocks
            and merged[-1].blocks
            and merged[-1].label == child.label
            and child.tag in (TEXT_TAG, "li")
        ):
            merged[-1].blocks += child.blocks
            merged[-1].link_chars += child.link_chars
        elif child.blocks or child.children:
            merged.append(child)
    node.children = merged
    if (
        len(merged) == 1
        and merged[0].label == TEXT_TAG
        and (node.tag in _PROSE_TAGS or node.tag in ("h1", "li"))
    ):
        node.children, node.blocks, node.link_chars = (
            [],
            merged[0].blocks,
            merged[0].link_chars,
        )
        if node.label in _PROSE_TAGS:
            node.tag = node.label = TEXT_TAG
