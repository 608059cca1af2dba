"""Wrapper induction: learn the layout shared by a site's pages by aligning their DOM trees.

Each page is aligned with the wrapper using simple tree matching (Yang, 1991) and merged into it. Text
that appears at the same node on most pages is classified as template, and text that varies as content.
The article is extracted from the region of the layout where the site's content is concentrated.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field
from itertools import groupby
from typing import NamedTuple

import numpy as np

from race_lake.llm.html_tree import Node, Page

_CONSTANT_SHARE = 0.8
_MIN_SITE_SHARE = 0.25
# A paragraph within variable content may recur by chance, so require this many pages to classify it as template.
_MIN_PAGES_AMONG_CONTENT = 4
_DUPLICATE_SHARE = 0.9
_DOMINANT_SHARE = 0.6
_MAX_LINK_SHARE = 0.5
_GENERIC_CONTAINER_TAGS = ("div", "td", "tr")
# A matched node outweighs any number of matched texts, which only break ties between matches of equal size.
_NODE_SCORE = 1 << 32
# Bounds memory without affecting results: evicted scores are recomputed.
_SCORE_CACHE_SIZE = 1 << 19


@dataclass(eq=False)
class Slot:
    """A wrapper node with text statistics aggregated over the pages that contain it."""

    label: str
    children: list[Slot] = field(default_factory=list)
    recurring: frozenset[str] = frozenset()
    pages: int = 0
    texts: Counter[str] = field(default_factory=Counter)
    link_chars: int = 0
    template: frozenset[str] = frozenset()
    navigation: bool = False
    content_chars: int = 0


class _Shape(NamedTuple):
    """A tree signature that ignores variable text: the node's label, recurring texts and child shape IDs."""

    label: str
    recurring: frozenset[str]
    children: tuple[int, ...]


def match_trees(first: Slot | Node, second: Node) -> tuple[int, dict[int, int]]:
    """Return the size of the largest order-preserving match and a child index mapping from ``second`` to ``first``."""
    if first.label != second.label:
        return 0, {}
    matcher = _TreeMatcher(frozenset())
    return matcher.score(
        matcher.number(first), matcher.number(second)
    ) // _NODE_SCORE, matcher.partners(first, second)


class _TreeMatcher:
    """Exact simple tree matching over full child lists, using memory linear in their length.

    Trees with the same shape share an ID, so scores are memoized per pair of shapes. Common prefixes and
    suffixes are paired without a search. Ties between matches of equal size go to the one that aligns the most
    ``recurring`` texts, so a boilerplate block matches its counterpart among structurally identical paragraphs.
    """

    def __init__(self, recurring: frozenset[str]) -> None:
        self.recurring = recurring
        self.shapes: list[_Shape] = []
        self.by_shape: dict[_Shape, int] = {}
        self.by_tree: dict[Slot | Node, int] = {}
        self.scores: dict[tuple[int, int], int] = {}

    def number(self, tree: Slot | Node) -> int:
        """Register the current shape of a tree and its descendants, and return its shape ID."""
        recurring = (
            tree.recurring
            if isinstance(tree, Slot)
            else self.recurring.intersection(tree.blocks)
        )
        shape = _Shape(tree.label, recurring, tuple(map(self.number, tree.children)))
        shape_id = self.by_tree[tree] = self.by_shape.setdefault(
            shape, len(self.shapes)
        )
        if shape_id == len(self.shapes):
            self.shapes.append(shape)
        return shape_id

    def score(self, first_id: int, second_id: int) -> int:
        """Return the best match score for two shapes with the same label."""
        if (first_id, second_id) not in self.scores:
            first_shape = self.shapes[first_id]
            second_shape = self.shapes[second_id]
            prefix_len, rows, columns = _trim_common_affixes(
                first_shape.children, second_shape.children
            )
            score = _NODE_SCORE + len(first_shape.recurring & second_shape.recurring)
            for child_id in (
                first_shape.children[:prefix_len]
                + first_shape.children[prefix_len + len(rows) :]
            ):
                score += self.score(child_id, child_id)
            if rows and columns:
                score += int(self._prefix_scores(*sorted((rows, columns), key=len))[-1])
            if len(self.scores) >= _SCORE_CACHE_SIZE:
                self.scores.clear()
            self.scores[first_id, second_id] = score
        return self.scores[first_id, second_id]

    def partners(self, first: Slot | Node, second: Node) -> dict[int, int]:
        """Map matched child indices from ``second`` to ``first``. Call ``number`` on both trees beforehand."""
        return dict(
            self._pairs(
                *(self.shapes[self.by_tree[tree]].children for tree in (first, second)),
                0,
                0,
            )
        )

    def _pairs(
        self, rows: Sequence[int], columns: Sequence[int], top: int, left: int
    ) -> Iterator[tuple[int, int]]:
        """Yield the (column, row) index pairs of the best match by recursively halving the rows (Hirschberg, 1975)."""
        bottom = top + len(rows)
        right = left + len(columns)
        prefix_len, rows, columns = _trim_common_affixes(rows, columns)
        yield from zip(range(left, left + prefix_len), range(top, top + prefix_len))
        top, left = top + prefix_len, left + prefix_len
        yield from zip(
            range(left + len(columns), right), range(top + len(rows), bottom)
        )
        if len(rows) == 1 and columns:
            if split_col := int(self._prefix_scores(rows, columns).argmax()):
                yield left + split_col - 1, top
        elif rows and columns:
            mid_row = len(rows) // 2
            suffix_scores = self._prefix_scores(rows[mid_row:][::-1], columns[::-1])
            split_col = len(columns) - int(
                (
                    self._prefix_scores(rows[:mid_row], columns)[::-1] + suffix_scores
                ).argmax()
            )
            yield from self._pairs(rows[:mid_row], columns[:split_col], top, left)
            yield from self._pairs(
                rows[mid_row:], columns[split_col:], top + mid_row, left + split_col
            )

    def _prefix_scores(self, rows: Sequence[int], columns: Sequence[int]) -> np.ndarray:
        """Return the best match score of ``rows`` against each prefix of ``columns``, starting with the empty prefix."""
        shape_ids, inverse_indices = np.unique(columns, return_inverse=True)
        shapes_by_label = defaultdict(list)
        for index, shape_id in enumerate(shape_ids.tolist()):
            shapes_by_label[self.shapes[shape_id].label].append((index, shape_id))
        best_scores = np.zeros(len(columns) + 1, np.int64)
        for row, run in groupby(rows):
            match_scores = np.zeros(len(shape_ids), np.int64)
            for index, shape_id in shapes_by_label[self.shapes[row].label]:
                match_scores[index] = self.score(row, shape_id)
            match_scores = match_scores[inverse_indices]
            # A run of identical rows cannot have more matches than there are compatible columns.
            for _ in zip(run, range(np.count_nonzero(match_scores))):
                np.maximum.accumulate(
                    np.maximum(best_scores[1:], best_scores[:-1] + match_scores),
                    out=best_scores[1:],
                )
        return best_scores


def _trim_common_affixes(
    rows: Sequence[int], columns: Sequence[int]
) -> tuple[int, Sequence[int], Sequence[int]]:
    """Return the common prefix length and both sequences with their common prefix and suffix removed."""
    prefix_len = 0
    suffix_len = 0
    min_len = min(len(rows), len(columns))
    while prefix_len < min_len and rows[prefix_len] == columns[prefix_len]:
        prefix_len += 1
    while (
        prefix_len + suffix_len < min_len
        and rows[-1 - suffix_len] == columns[-1 - suffix_len]
    ):
        suffix_len += 1
    return (
        prefix_len,
        rows[prefix_len : len(rows) - suffix_len],
        columns[prefix_len : len(columns) - suffix_len],
    )


class Wrapper:
    """An article extraction wrapper learned from pages of a single site."""

    def __init__(self, pages: Sequence[Page]) -> None:
        self.root = Slot("body")
        self.slots: dict[Node, Slot] = {}
        unique_pages = list(_deduplicate_pages(pages))
        matcher = _TreeMatcher(_find_recurring_texts(unique_pages))
        slots_by_shape: dict[int, list[Slot]] = {}
        for page in pages:
            if (shape_id := matcher.number(page.root)) not in slots_by_shape:
                matcher.number(self.root)
                slots_by_shape[shape_id] = list(
                    _merge_tree(self.root, page.root, matcher)
                )
            self.slots.update(zip(page.root.walk(), slots_by_shape[shape_id]))
        for page in unique_pages:
            for node in page.root.walk():
                slot = self.slots[node]
                slot.pages += 1
                slot.link_chars += node.link_chars
                slot.texts.update(set(node.blocks))
        _classify_slot(self.root, self.root.pages)

    def article(self, page: Page) -> list[str]:
        """Return the article's text blocks in document order. ``page`` must be one the wrapper was built from."""
        blocks = []
        for part in self._parts(page.root):
            for node in part.walk():
                slot = self.slots[node]
                if node.tag == "h1" and part.tag == "article":
                    blocks += node.blocks
                elif node.tag == "h1" or part.tag == "article" or not slot.navigation:
                    blocks += [
                        block for block in node.blocks if block not in slot.template
                    ]
        return blocks

    def _weight(self, node: Node) -> float:
        """Return the average number of content characters per page in this node's slot and its descendants."""
        slot = self.slots[node]
        return slot.content_chars / max(slot.pages, 1)

    def _longest_run(self, node: Node) -> float:
        """Return the maximum leaf weight. Articles have long runs of paragraphs, whereas comments are fragmented."""
        return max(
            (
                self._weight(leaf)
                for leaf in node.walk()
                if leaf.blocks and leaf.tag != "h1"
            ),
            default=0,
        )

    def _has_headline(self, node: Node) -> bool:
        return any(
            descendant.tag == "h1" and not self.slots[descendant].template
            for descendant in node.walk()
        )

    def _marked(self, root: Node) -> Node:
        """Return the best ``<article>`` or ``<main>`` element with a headline or enough content, otherwise ``root``."""
        node = root
        for tag in ("main", "article"):
            if candidates := [
                descendant for descendant in node.walk() if descendant.tag == tag
            ]:
                best = max(
                    candidates,
                    key=lambda candidate: (
                        self._has_headline(candidate),
                        self._weight(candidate),
                    ),
                )
                if self._has_headline(best) or self._weight(best) >= (
                    1 - _DOMINANT_SHARE
                ) * self._weight(node):
                    node = best
        return node

    def _parts(self, root: Node) -> list[Node]:
        """Return the sibling nodes that form the article, descending while there is a single candidate."""
        parts = [self._marked(root)]
        while len(parts) == 1 and parts[0].tag != "article" and parts[0].children:
            parts = self._article_among(parts[0].children)
        if any(map(self._has_headline, parts)):
            return parts
        siblings = next(
            (node.children for node in root.walk() if parts[0] in node.children), parts
        )
        preceding_siblings = siblings[: siblings.index(parts[0])]
        return [
            node
            for node in preceding_siblings
            if node.tag == "h1" and self._has_headline(node)
        ] + parts

    def _article_among(self, siblings: list[Node]) -> list[Node]:
        """Return the siblings from the headline to the end of the text, excluding surrounding layout containers."""
        *others, body = sorted(siblings, key=self._longest_run)
        if not (
            others
            and self._has_headline(body)
            and self._longest_run(body) > 2 * self._longest_run(others[-1])
        ):
            body = max(
                siblings, key=lambda node: self._weight(node) * (node.tag != "h1")
            )
        body_has_headline = bool(body.children) and self._has_headline(body)
        body_is_dominant = bool(body.children) and self._weight(
            body
        ) > _DOMINANT_SHARE * sum(map(self._weight, siblings))

        def is_article_part(sibling: Node) -> bool:
            if sibling is body or (
                not body_has_headline and self._has_headline(sibling)
            ):
                return True
            if body_has_headline:
                is_separate = (
                    sibling.label != body.label
                    or sibling.label in _GENERIC_CONTAINER_TAGS
                )
            else:
                is_separate = sibling.label != body.label and sibling.tag in (
                    *_GENERIC_CONTAINER_TAGS,
                    "section",
                )
            on_most_pages = self.slots[sibling].pages >= max(
                2, _CONSTANT_SHARE * self.root.pages
            )
            return self._weight(sibling) > 0 and not (
                is_separate and (body_is_dominant or on_most_pages)
            )

        indices = [
            index for index, node in enumerate(siblings) if is_article_part(node)
        ]
        return siblings[indices[0] : indices[-1] + 1]


def _find_recurring_texts(pages: Sequence[Page]) -> frozenset[str]:
    """Return texts that appear on enough pages to be template candidates, regardless of their position."""
    counts = Counter(
        text
        for page in pages
        for text in {block for node in page.root.walk() for block in node.blocks}
    )
    min_pages = max(2, _MIN_SITE_SHARE * len(pages))
    return frozenset(text for text, count in counts.items() if count >= min_pages)


def _merge_tree(slot: Slot, node: Node, matcher: _TreeMatcher) -> Iterator[Slot]:
    """Merge a page's tree into the wrapper and yield each node's slot in document order."""
    yield slot
    slot.recurring |= matcher.recurring.intersection(node.blocks)
    matches = (
        matcher.partners(slot, node) if (existing_children := slot.children) else {}
    )
    slot.children, next_index = [], 0
    for index, child in enumerate(node.children):
        if index in matches:
            slot.children += existing_children[next_index : matches[index] + 1]
            next_index = matches[index] + 1
        else:
            slot.children.append(Slot(child.label))
        yield from _merge_tree(slot.children[-1], child, matcher)
    slot.children += existing_children[next_index:]


def _deduplicate_pages(pages: Sequence[Page]) -> Iterator[Page]:
    """Skip exact and near-duplicate pages, whose article text would otherwise be classified as template."""

    def get_blocks(page: Page, tag: str | None = None) -> tuple[str, ...]:
        return tuple(
            block
            for node in page.root.walk()
            if tag in (None, node.tag)
            for block in node.blocks
        )

    def get_trigrams(page: Page) -> set[tuple[str, ...]]:
        words = " ".join(get_blocks(page)).split()
        return set(zip(words, words[1:], words[2:]))

    seen_texts = set()
    first_by_heading = {}
    trigrams_by_heading = {}
    for page in pages:
        if (text := get_blocks(page)) in seen_texts:
            continue
        seen_texts.add(text)
        heading = get_blocks(page, "h1") or page.title
        if (
            heading
            and (first_page := first_by_heading.setdefault(heading, page)) is not page
        ):
            if heading not in trigrams_by_heading:
                trigrams_by_heading[heading] = get_trigrams(first_page)
            trigrams = get_trigrams(page)
            seen_trigrams = trigrams_by_heading[heading]
            if trigrams and len(trigrams & seen_trigrams) >= _DUPLICATE_SHARE * len(
                trigrams
            ):
                continue
            seen_trigrams |= trigrams
        yield page


def _classify_slot(slot: Slot, site_page_count: int) -> None:
    """Classify the text in a slot and its descendants as template, navigation or content."""
    min_pages = max(2, _CONSTANT_SHARE * slot.pages, _MIN_SITE_SHARE * site_page_count)
    char_counts = {text: len(text) * count for text, count in slot.texts.items()}
    total_chars = sum(char_counts.values())
    if (
        sum(
            char_counts[text]
            for text, count in slot.texts.items()
            if count >= min_pages
        )
        < _CONSTANT_SHARE * total_chars
    ):
        min_pages = max(min_pages, _MIN_PAGES_AMONG_CONTENT)
    slot.template = frozenset(
        text for text, count in slot.texts.items() if count >= min_pages
    )
    slot.navigation = slot.link_chars > _MAX_LINK_SHARE * total_chars
    slot.content_chars = (
        0
        if slot.navigation
        else total_chars - sum(char_counts[text] for text in slot.template)
    )
    for child in slot.children:
        _classify_slot(child, site_page_count)
        slot.content_chars += child.content_chars
