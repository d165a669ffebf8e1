"""Per-task routines for the metric similarity join: Jaccard distances, Voronoi partitioning and pair generation."""

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from itertools import combinations_with_replacement

import numpy as np
import pyarrow as pa

from mealgrid.llm.arrays import (
    Ragged,
    bounded_slices,
    find_in_sorted,
    lengths_to_offsets,
    is_run_start,
)

NUM_PIVOTS = 16
# Split a region only if at most this fraction of its pairwise comparisons remains afterwards.
MAX_SPLIT_COST_RATIO = 0.7
_ROUNDING_TOLERANCE = 1e-9
_LEAF_ROWS = 64
_BLOCK_ROWS = 1024
_MAX_CELLS_PER_BATCH = 1 << 20


def _build_inverted_index(sets: Ragged) -> tuple[np.ndarray, Ragged]:
    """Return the distinct items and, for each, a posting list of the sets that contain it."""
    order = np.argsort(sets.values)
    run_starts = np.flatnonzero(is_run_start(sets.values[order]))
    return sets.values[order[run_starts]], Ragged(
        sets.rows[order], np.append(run_starts, len(order))
    )


def _build_incidence_matrix(holders: Ragged, sets: int) -> np.ndarray:
    matrix = np.zeros((len(holders), sets), np.float32)
    matrix[holders.rows, holders.values] = 1
    return matrix


def overlaps(left: Ragged, right: Ragged) -> np.ndarray:
    """Return the intersection size of each left set with each right set.

    Frequent items are counted by matrix multiplication, and rare items by enumerating pairs.
    """
    counts = np.zeros((len(left), len(right)), np.int64)
    if not (len(left.values) and len(right.values)):
        return counts
    left_items, left_postings = _build_inverted_index(left)
    right_items, right_postings = (
        (left_items, left_postings) if right is left else _build_inverted_index(right)
    )
    _, left_idx, right_idx = np.intersect1d(
        left_items, right_items, assume_unique=True, return_indices=True
    )
    pair_counts = left_postings.lengths[left_idx] * right_postings.lengths[right_idx]
    is_frequent = pair_counts * 512 >= counts.size
    frequent = np.flatnonzero(is_frequent)
    rare = np.flatnonzero(~is_frequent)
    for batch in bounded_slices(
        np.full(len(frequent), max(counts.shape)), _MAX_CELLS_PER_BATCH
    ):
        rows = left_postings.take(left_idx[frequent[batch]])
        columns = right_postings.take(right_idx[frequent[batch]])
        counts += (
            _build_incidence_matrix(rows, len(left)).T
            @ _build_incidence_matrix(columns, len(right))
        ).astype(np.int64)
    for batch in bounded_slices(pair_counts[rare], _MAX_CELLS_PER_BATCH):
        rows = left_postings.take(left_idx[rare[batch]])
        columns = right_postings.take(right_idx[rare[batch]][rows.rows])
        np.add.at(
            counts.ravel(),
            np.repeat(rows.values, columns.lengths) * len(right) + columns.values,
            1,
        )
    return counts


@dataclass(frozen=True)
class Members:
    """The sets in a region. ``items`` may omit items unique to one set, but ``sizes`` still counts them.

    Pairs that share a value in ``tags`` are handled elsewhere and skipped here.
    """

    rows: np.ndarray
    sizes: np.ndarray
    items: Ragged
    tags: Ragged

    @classmethod
    def of(cls, table: pa.Table) -> "Members":
        """Build from a table with ``size``, ``items`` and ``tags`` columns."""
        items = Ragged.from_lists(table["items"])
        tags = Ragged.from_lists(table["tags"])
        return cls(np.arange(len(table)), table["size"].to_numpy(), items, tags)

    def __len__(self) -> int:
        return len(self.rows)

    def take(self, indices: np.ndarray | slice) -> "Members":
        """Return the members selected by ``indices``."""
        return Members(
            self.rows[indices],
            self.sizes[indices],
            self.items.take(indices),
            self.tags.take(indices),
        )

    def with_guests(self, is_replica: np.ndarray) -> "Members":
        """Return a copy in which replicas from other regions share a new tag, so no two of them are paired."""
        tag = self.tags.values.min(initial=0) - 1
        values = np.insert(self.tags.values, self.tags.offsets[1:][is_replica], tag)
        return Members(
            self.rows,
            self.sizes,
            self.items,
            Ragged(values, lengths_to_offsets(self.tags.lengths + is_replica)),
        )

    def common_and_united(self, other: "Members") -> tuple[np.ndarray, np.ndarray]:
        """Return the pairwise intersection and union sizes between these members and ``other``."""
        intersection = overlaps(self.items, other.items)
        return intersection, self.sizes[:, None] + other.sizes - intersection


def regions(
    members: Members, pivots: Members, threshold: Fraction
) -> tuple[np.ndarray, np.ndarray]:
    """Return each member's home region and a mask of the other regions it is replicated to.

    Region ``j`` holds the members nearest to pivot ``j``; an outlier region holds those farther than
    ``cutoff`` from every pivot. Suppose x has a neighbour within ``radius`` whose home region is ``j``. By
    the triangle inequality, pivot ``j`` is at most ``2 * radius`` farther from x than x's nearest pivot, and
    within ``cutoff + radius`` of x. Replicating from higher-numbered to lower-numbered regions is sufficient.
    """
    # Keep cutoff + radius below 1, otherwise unrelated sets would fall in every replication window.
    radius = float(1 - threshold)
    cutoff = float(2 * threshold / 3)
    distances = 1 - np.divide(*members.common_and_united(pivots))
    min_distances = distances.min(axis=1)
    home_regions = np.where(
        min_distances <= cutoff, distances.argmin(axis=1), len(pivots)
    )
    in_window = (
        distances
        <= np.minimum(min_distances + 2 * radius, cutoff + radius)[:, None]
        + _ROUNDING_TOLERANCE
    )
    is_replica = in_window & (np.arange(len(pivots)) < home_regions[:, None])
    return home_regions, np.pad(is_replica, ((0, 0), (0, 1)))


def in_core(members: Members, pivots: Members, threshold: Fraction) -> np.ndarray:
    """Return a mask of the members within half the join radius of the centre, the items found in most pivots.

    By the triangle inequality, these members are all similar to each other and need no pairwise comparison.
    """
    items, pivot_counts = np.unique(pivots.items.values, return_counts=True)
    centre = items[2 * pivot_counts > len(pivots)]
    intersection = Ragged(
        find_in_sorted(centre, members.items.values) >= 0, members.items.offsets
    ).sums()
    min_similarity = (1 + threshold) / 2
    return (
        intersection * min_similarity.denominator
        >= (members.sizes + len(centre) - intersection) * min_similarity.numerator
    )


def _links_by_blocks(
    members: Members, threshold: Fraction
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    blocks = [
        members.take(slice(start, start + _BLOCK_ROWS))
        for start in range(0, len(members), _BLOCK_ROWS)
    ]
    for left, right in combinations_with_replacement(blocks, 2):
        is_candidate = (overlaps(left.tags, right.tags) == 0) & (
            left.rows[:, None] < right.rows
        )
        if is_candidate.any():
            intersection, union = left.common_and_united(right)
            left_idx, right_idx = np.nonzero(
                is_candidate
                & (intersection * threshold.denominator >= union * threshold.numerator)
            )
            yield left.rows[left_idx], right.rows[right_idx]


def links(
    members: Members, threshold: Fraction
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the row indices of every similar pair exactly once, in batches of bounded size.

    The region is recursively partitioned around pivots until the subregions are small, or so dense
    that most members would be replicated to every subregion.
    """
    if len(members) > _LEAF_ROWS:
        pivots = members.take(np.linspace(0, len(members) - 1, NUM_PIVOTS, dtype=int))
        home_regions, is_replica = regions(members, pivots, threshold)
        in_region = is_replica | (home_regions[:, None] == np.arange(NUM_PIVOTS + 1))
        if (in_region.sum(axis=0) ** 2).sum() <= MAX_SPLIT_COST_RATIO * len(
            members
        ) ** 2:
            for region in np.unique(home_regions):
                member_idx = np.flatnonzero(in_region[:, region])
                yield from links(
                    members.take(member_idx).with_guests(
                        is_replica[member_idx, region]
                    ),
                    threshold,
                )
            return
    if len(members) > 1:
        yield from _links_by_blocks(members, threshold)


def merge_components(roots: np.ndarray, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Merge components along the new ``(src, dst)`` edges and return each row's root, its lowest connected row."""
    while (roots_differ := roots[src] != roots[dst]).any():
        src = roots[src[roots_differ]]
        dst = roots[dst[roots_differ]]
        roots = roots.copy()
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while (roots != roots[roots]).any():
            roots = roots[roots]
    return roots
