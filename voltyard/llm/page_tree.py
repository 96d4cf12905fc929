"""Convert a parsed page to its site style tree representation: nodes keyed by path, and blocks that reference them."""

import re
from collections import Counter

import pyarrow as pa
from xxhash import xxh3_64_intdigest

from voltyard.llm.markup import (
    LIST_AND_TABLE_TAGS,
    NOISE,
    PARAGRAPH,
    PLAIN,
    Container,
    Page,
)

# A node's structure fields are shared by all pages with the same layout; its stat fields are specific to each page.
STRUCTURE_FIELDS = {
    "path": pa.int64(),
    "parent": pa.int64(),
    "hint": pa.int64(),
    "prior": pa.float64(),
    "titled": pa.bool_(),
}
COUNT_COLUMNS = ("blocks", "headings", "chars", "link_chars")
STAT_FIELDS = dict.fromkeys(("style", *COUNT_COLUMNS), pa.int64())
BLOCK_FIELDS = {
    **dict.fromkeys(("path", "feature", "chars"), pa.int64()),
    **dict.fromkeys(("is_title", "is_heading"), pa.bool_()),
    "text": pa.string(),
}
# ``wording`` is a content hash that matches for pages differing only in numbers and in content marked as noise.
PAGE_TREE_TYPE = pa.struct(
    {
        "nodes": pa.list_(pa.struct(STRUCTURE_FIELDS | STAT_FIELDS)),
        "blocks": pa.list_(pa.struct(BLOCK_FIELDS)),
        "wording": pa.int64(),
    }
)

# Without a class or id, these elements are identified by position among same-name siblings, up to the limit below.
POSITION_INDEXED_TAGS = LIST_AND_TABLE_TAGS | {"center", "div"}
MAX_SIBLING_POSITIONS = 8
# Blocks with at least this link density are treated as link-only.
MENU_LINK_RATIO = 0.8
# The low bits of a block's feature hash distinguish blocks that differ only in a few digits, such as dates.
DIGIT_BITS = 15

_DIGITS_PATTERN = re.compile(r"[0-9]+")


def page_trees(htmls: pa.Array) -> pa.Array:
    return pa.array(
        [build_page_tree(Page(html)) for html in htmls.to_pylist()], PAGE_TREE_TYPE
    )


def build_page_tree(page: Page) -> tuple[list[dict], list[tuple], int]:
    """Build a page's tree, merging containers with the same path and moving link-only blocks into a child node."""
    nodes: dict[int, dict] = {}

    def get_or_create_node(
        parent: int | None, name: str, hint: int, prior: float
    ) -> dict:
        path = _hash(f"{hint} {prior} {name}", parent or 0)
        if path not in nodes:
            nodes[path] = {
                "path": path,
                "parent": parent,
                "hint": hint,
                "prior": prior,
                "titled": False,
            }
            nodes[path] |= dict.fromkeys(STAT_FIELDS, 0)
        return nodes[path]

    container_nodes, is_noise = [], []
    for container, name, hint_and_prior in zip(
        page.containers, _build_container_names(page.containers), _marks(page)
    ):
        node = get_or_create_node(
            container_nodes[container.parent]["path"] if container_nodes else None,
            name,
            *hint_and_prior,
        )
        node["style"] = _hash("<".join(container.children), node["style"])
        node["titled"] |= container.has_title
        is_noise.append(
            node["hint"] == NOISE
            or bool(container_nodes)
            and is_noise[container.parent]
        )
        container_nodes.append(node)
    blocks, content_hash = [], 0
    for container, text, link_chars, heading_level in page.blocks:
        node = container_nodes[container]
        is_title = heading_level == 1
        if not is_title and link_chars >= MENU_LINK_RATIO * len(text):
            node = get_or_create_node(node["path"], "a", PARAGRAPH, 1.0)
        node["blocks"] += 1
        node["headings"] += heading_level > 0
        node["chars"] += len(text)
        node["link_chars"] += 0 if is_title else link_chars
        feature = _hash_block_feature(text, node["path"])
        blocks.append(
            (node["path"], feature, len(text), is_title, heading_level > 1, text)
        )
        content_hash += 0 if is_noise[container] else feature >> DIGIT_BITS
    return list(nodes.values()), blocks, content_hash % 2**63


def _hash(text: str, seed: int = 0) -> int:
    return xxh3_64_intdigest(text.encode(), seed) >> 1


def _hash_block_feature(text: str, path: int) -> int:
    without_digits = _DIGITS_PATTERN.sub("", text)
    if len(without_digits) == len(text) or 2 * len(without_digits) <= len(text):
        return _hash(text, path) >> DIGIT_BITS << DIGIT_BITS
    return (
        _hash(without_digits, path) >> DIGIT_BITS << DIGIT_BITS
        | _hash(text) % 2**DIGIT_BITS
    )


def _build_container_names(containers: list[Container]) -> list[str]:
    sibling_counts = Counter((c.parent, c.name) for c in containers)
    seen = Counter()
    names = []
    for container in containers:
        key = container.parent, container.name
        seen[key] += 1
        suffix = f" {min(seen[key], MAX_SIBLING_POSITIONS)} of {min(sibling_counts[key], MAX_SIBLING_POSITIONS)}"
        names.append(
            container.name + suffix * (container.name in POSITION_INDEXED_TAGS)
        )
    return names


def _marks(page: Page) -> list[tuple[int, float]]:
    """Return the hint and prior of each container.

    Noise hints are ignored on page wrappers, such as a form enclosing the whole page. A wrapper contains most of the
    text and either the title or the ``main`` element.
    """
    chars = [0] * len(page.containers)
    has_title_or_main = [
        container.has_title or container.name.partition(" ")[0] == "main"
        for container in page.containers
    ]
    for block in page.blocks:
        chars[block.container] += (
            0 if block.heading == 1 else len(block.text) - block.link_chars
        )
    for index in range(len(chars) - 1, 0, -1):
        parent = page.containers[index].parent
        chars[parent] += chars[index]
        has_title_or_main[parent] |= has_title_or_main[index]
    return [
        (
            (PLAIN, 1.0)
            if container.hint == NOISE and may_wrap and 2 * n_chars > chars[0]
            else (container.hint, container.prior)
        )
        for container, may_wrap, n_chars in zip(
            page.containers, has_title_or_main, chars
        )
    ]
