"""Prune low-importance subtrees from the part of a style tree used by a single page layout."""

from dataclasses import dataclass

from voltyard.llm.markup import DOUBTFUL, LISTING, MAIN, PARAGRAPH

# With no article element or title, the main subtree expands until it covers this fraction of the important text.
MAIN_CONTENT_RATIO = 0.6
# Minimum weight, even for constant text, so the longest text wins when all of a site's pages are near-duplicates.
MIN_WEIGHT = 0.05
# A title's subtree with this much important text across multiple paragraphs is a full article, not just its lead.
ARTICLE_CHARS = 500
# A mean count per page above this threshold is treated as more than one.
REPETITION_THRESHOLD = 1.5


@dataclass(eq=False)
class LayoutNode:
    """A node with site-level statistics. Counts are means per page; the last three fields cover the node's subtree."""

    place: int
    path: int
    parent: int | None
    hint: int
    prior: float
    titled: bool
    presentation: float
    content: float
    blocks: float
    headings: float
    chars: float
    fixtures: list[int] | None
    trust: float = 1.0
    total: float = 0.0
    important: float = 0.0
    importance: float = 0.0

    @property
    def weight(self) -> float:
        """The amount of important text directly in this node, scaled by its markup-based trust."""
        return self.chars * max(self.content, MIN_WEIGHT) * self.trust


class Layout:
    """The nodes of a layout, with parents ordered before their children.

    A subtree's composite importance is its length-weighted mean content importance, boosted by its presentation
    diversity. Subtrees that are almost entirely boilerplate get no boost. The score is scaled by the node's *trust*,
    the minimum prior on the path from the root.
    """

    def __init__(self, nodes: list[LayoutNode], threshold: float):
        self._threshold = threshold
        self._nodes = {node.path: node for node in nodes}
        self._weigh()

    def verdict(self) -> dict:
        """Return the rules for selecting the article's blocks.

        Blocks in ``paths`` are kept, except for boilerplate (``fixtures``) at the start or end of the article, as is
        the title at the ``title`` path. Blocks in ``asides`` are kept only between article paragraphs, and headings in
        ``others`` only directly before one.
        """
        rules = {"paths": [], "fixtures": [], "title": None, "asides": [], "others": []}
        self._cut_comments()
        if not (anchor := self._heart()):
            return rules
        main_root = self._main_branch(anchor)
        candidates = [
            node for node in self._trusted if main_root in self._lineage(node)
        ]
        # If even the anchor node barely varies, the site's pages are near-duplicates and entropy is uninformative.
        if anchor.content < self._threshold:
            return rules | {"paths": [node.path for node in candidates]}

        title = (
            None
            if any(node.titled for node in candidates)
            else self._title_before(main_root)
        )
        if title and main_root.hint != MAIN:
            candidates += [
                node
                for node in self._trusted
                if title.place <= node.place < main_root.place
            ]
        selected = {
            node.path: node
            for node in candidates
            if node is anchor or node.hint == LISTING or self._matters(node)
        }
        pruned = [
            node for node in candidates if node.path not in selected and node.trust == 1
        ]
        paragraphs = (node for node in selected.values() if node.hint != LISTING)
        return {
            "paths": list(selected),
            "fixtures": [
                feature for node in paragraphs for feature in node.fixtures or ()
            ],
            "title": title and title.path,
            "asides": [
                node.path
                for node in pruned
                if node.hint == PARAGRAPH and self._matters(self._holder(node))
            ],
            "others": [node.path for node in pruned],
        }

    def _weigh(self) -> None:
        for node in self._nodes.values():
            node.trust = (
                node.prior
                if node.parent is None
                else min(node.prior, self._nodes[node.parent].trust)
            )
            node.total, node.important = node.chars * node.trust, node.weight
        for node in reversed(self._nodes.values()):
            content_score = node.important / node.total if node.total else 0.0
            presentation_boost = (
                (1 - content_score)
                * node.presentation
                * (content_score > self._threshold / 2)
            )
            node.importance = (content_score + presentation_boost) * node.trust
            if node.parent is not None:
                self._nodes[node.parent].total += node.total
                self._nodes[node.parent].important += node.important
        self._trusted = [
            node
            for node in self._nodes.values()
            if node.blocks and node.trust >= DOUBTFUL
        ]

    def _cut_comments(self) -> None:
        """Prune comment sections, which vary as much as articles and can only be detected by position.

        Everything after the title's smallest enclosing subtree that qualifies as a full article is pruned. Explicit
        main-content markup takes precedence, since a series of comments looks the same as a series of sections.
        """
        titles = [
            node
            for node in self._trusted
            if node.titled and node.content >= self._threshold
        ]
        if not titles or any(map(self._is_marked, self._trusted)):
            return
        if article := next(filter(self._is_article, self._lineage(titles[0])), None):
            for node in self._nodes.values():
                if node.place > article.place and article not in self._lineage(node):
                    node.prior = 0.0
            self._weigh()

    def _heart(self) -> LayoutNode | None:
        """Return the anchor node, which has the most important text, and override any low priors on its path."""
        untrusted = (
            node
            for node in self._nodes.values()
            if node.trust < DOUBTFUL and node.blocks > REPETITION_THRESHOLD
        )
        candidates = [node for node in (*self._trusted, *untrusted) if node.weight]
        main_candidates = list(filter(self._is_marked, candidates))
        anchor = max(main_candidates or candidates, key=self._claim, default=None)
        if anchor and anchor.trust < 1:
            for node in self._lineage(anchor):
                node.prior = 1.0
            self._weigh()
        return anchor

    @staticmethod
    def _claim(node: LayoutNode) -> float:
        return node.weight * (
            2 if node.titled and node.blocks > REPETITION_THRESHOLD else 1
        )

    def _main_branch(self, anchor: LayoutNode) -> LayoutNode:
        """Return the root of the article subtree that contains the anchor node."""
        ancestors = self._lineage(anchor)
        if self._is_marked(anchor):
            return next(node for node in ancestors if node.hint == MAIN)
        # A single paragraph is only part of an article, whereas a title with its paragraphs is a complete one.
        has_multiple_blocks = anchor.blocks > REPETITION_THRESHOLD
        if has_multiple_blocks and anchor.titled:
            return anchor
        required_weight = MAIN_CONTENT_RATIO * sum(
            node.weight for node in self._trusted if self._matters(node)
        )
        candidates = ancestors if has_multiple_blocks else ancestors[1:]
        return next(
            (node for node in candidates if node.important >= required_weight),
            ancestors[-1],
        )

    def _title_before(self, main_root: LayoutNode) -> LayoutNode | None:
        titles = (
            node
            for node in reversed(self._trusted)
            if node.titled and node.place < main_root.place
        )
        return next((node for node in titles if node.content >= self._threshold), None)

    def _matters(self, node: LayoutNode) -> bool:
        return node.importance >= self._threshold

    def _is_marked(self, node: LayoutNode) -> bool:
        return any(
            ancestor.hint == MAIN and ancestor.trust >= DOUBTFUL
            for ancestor in self._lineage(node)
        )

    def _is_article(self, root: LayoutNode) -> bool:
        paragraph_counts = (
            node.blocks - node.headings
            for node in self._trusted
            if root in self._lineage(node)
        )
        return (
            root.important >= ARTICLE_CHARS
            and sum(paragraph_counts) > REPETITION_THRESHOLD
        )

    def _holder(self, node: LayoutNode) -> LayoutNode:
        """Return the nearest enclosing container that is not itself a paragraph or a list."""
        return next(
            ancestor
            for ancestor in self._lineage(node)
            if ancestor.hint not in (LISTING, PARAGRAPH)
        )

    def _lineage(self, node: LayoutNode) -> list[LayoutNode]:
        ancestors = [node]
        while ancestors[-1].parent is not None:
            ancestors.append(self._nodes[ancestors[-1].parent])
        return ancestors
