"""One step of the metric similarity join: partition a region of shingle sets into Voronoi cells around pivots.

The Jaccard distance ``1 - intersection / union`` satisfies the triangle inequality. Two sets are *linked* if they are
within ``max_distance = 1 - similarity``. A region contains *hosts* (the members it owns) and replicas (members included
only for comparison), and is responsible for every link with at least one host endpoint.
"""

from fractions import Fraction
from typing import NamedTuple

import numpy as np
import pandas as pd

from voltyard.llm.arrays import (
    lengths_to_offsets,
    concat_ranges,
    offsets_to_row_indices,
)
from voltyard.llm.connections import UnionFind

PIVOTS = 16
# Tolerance that widens the distance bounds, so that rounding errors can only add replicas.
SLACK = 1e-9


class Sets(NamedTuple):
    """Non-empty sets of hashes, stored as flat values and offsets."""

    values: np.ndarray
    offsets: np.ndarray

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.offsets)

    def take(self, rows: np.ndarray) -> "Sets":
        sizes = self.offsets[rows + 1] - self.offsets[rows]
        return Sets(
            self.values[concat_ranges(self.offsets[rows], sizes)],
            lengths_to_offsets(sizes),
        )


class Region(NamedTuple):
    """The row indices of a region's sets, and a mask of which are hosts."""

    members: np.ndarray
    hosts: np.ndarray


class Cell(NamedTuple):
    """A region produced by a split. ``number`` is its pivot's index, or -1 for the outliers outside all cells."""

    number: int
    members: np.ndarray
    hosts: np.ndarray


def compute_intersection_sizes(sets: Sets, pivots: Sets) -> np.ndarray:
    """Return the matrix of intersection sizes between each set (rows) and each pivot (columns)."""
    codes, uniques = pd.factorize(np.concatenate([pivots.values, sets.values]))
    membership = np.zeros((len(pivots.sizes), len(uniques)), np.uint8)
    membership[offsets_to_row_indices(pivots.offsets), codes[: len(pivots.values)]] = 1
    codes = codes[len(pivots.values) :]
    return np.column_stack(
        [
            np.add.reduceat(row[codes], sets.offsets[:-1], dtype=np.int64)
            for row in membership
        ]
    )


def compare_to_pivots(
    sets: Sets, pivots: np.ndarray, similarity: Fraction
) -> tuple[np.ndarray, np.ndarray]:
    """Return the (member, pivot) links and the member-to-pivot distance matrix. ``pivots`` holds row indices."""
    intersection = compute_intersection_sizes(sets, sets.take(pivots))
    union = sets.sizes[:, None] + sets.sizes[pivots] - intersection
    member_idx, pivot_idx = np.nonzero(
        intersection * similarity.denominator >= union * similarity.numerator
    )
    return (
        np.column_stack([member_idx, pivots[pivot_idx]])[
            member_idx != pivots[pivot_idx]
        ],
        1 - intersection / union,
    )


def split(
    distances: np.ndarray,
    hosts: np.ndarray,
    pivots: np.ndarray,
    similarity: Fraction,
    spanning: bool,
) -> list[Cell]:
    """Split a region into cells that cover all links of its hosts, except those of the pivots.

    Pivots are dropped because they have already been compared with every member. A member's assignment depends only
    on its own distances, so a region can be processed in any number of chunks. With ``spanning``, exact duplicates of
    a pivot are dropped too, since they have the same links as the pivot.
    """
    remaining = distances.min(axis=1) > 0 if spanning else np.ones(len(hosts), bool)
    remaining[pivots] = False
    max_distance = float(1 - similarity)
    radius = 2 * max_distance
    centres = _select_separated_pivots(distances[pivots], radius)
    nearest_distance = distances[:, centres].min(axis=1)
    nearest_centre = centres[distances[:, centres].argmin(axis=1)]
    is_outlier = nearest_distance > radius
    # If a set is within the radius of a centre, its neighbours are within radius + max_distance of that centre, and at
    # most 2 * max_distance further from it than from their own nearest centre. An outlier's neighbours are more than
    # radius - max_distance from every centre.
    replication_bound = (
        np.minimum(radius + max_distance, nearest_distance + 2 * max_distance) + SLACK
    )
    cell_masks = [
        (
            int(centre),
            distances[:, centre] <= replication_bound,
            (nearest_centre == centre) & ~is_outlier,
        )
        for centre in centres
    ]
    cell_masks.append(
        (-1, nearest_distance > radius - max_distance - SLACK, is_outlier)
    )
    cells = []
    for cell_id, in_range, is_assigned in cell_masks:
        members = np.flatnonzero(in_range & remaining)
        cells.append(Cell(cell_id, members, (hosts & is_assigned)[members]))
    return cells


def _select_separated_pivots(distances: np.ndarray, radius: float) -> np.ndarray:
    """Greedily select pivots more than ``radius`` apart as cell centres. Closer pivots would yield redundant cells."""
    centres: list[int] = []
    for pivot in range(len(distances)):
        if (distances[pivot, centres] > radius).all():
            centres.append(pivot)
    return np.array(centres)


def all_links(sets: Sets, regions: list[Region], similarity: Fraction) -> np.ndarray:
    """Return all links of the regions' hosts as pairs of row indices into ``sets``, splitting until no hosts remain."""
    link_batches = [np.empty((0, 2), int)]
    pending = list(regions)
    while pending:
        links, cells = _split_region(sets, pending.pop(), similarity, spanning=False)
        link_batches.append(links)
        pending += cells
    return np.concatenate(link_batches)


def spanning_links(
    sets: Sets, regions: list[Region], similarity: Fraction
) -> np.ndarray:
    """Return a spanning forest of the connected components of ``all_links``, skipping redundant comparisons.

    Links within a cell's largest connected component are not needed. Every other link has an endpoint outside that
    component, so the members outside it become the hosts whenever there are fewer of them.
    """
    union_find = UnionFind(len(sets.sizes))
    pending = list(regions)
    while pending:
        links, cells = _split_region(sets, pending.pop(), similarity, spanning=True)
        union_find.add(links)
        for members, hosts in cells:
            roots = union_find.roots(members)
            outside_largest = roots != np.bincount(roots).argmax()
            pending.append(
                Region(
                    members,
                    outside_largest if outside_largest.sum() < hosts.sum() else hosts,
                )
            )
    return union_find.forest()


def _split_region(
    sets: Sets, region: Region, similarity: Fraction, spanning: bool
) -> tuple[np.ndarray, list[Region]]:
    members, hosts = region
    if not hosts.any():
        return np.empty((0, 2), int), []
    pivots = np.flatnonzero(hosts)[:PIVOTS]
    links, distances = compare_to_pivots(sets.take(members), pivots, similarity)
    cells = (
        split(distances, hosts, pivots, similarity, spanning)
        if hosts.sum() > len(pivots)
        else []
    )
    return members[links], [
        Region(members[cell.members], cell.hosts)
        for cell in cells
        if len(cell.members) > 1
    ]
