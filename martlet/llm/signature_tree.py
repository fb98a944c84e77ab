"""Signature trees: finding the similar pairs within a collection of sets.

A node covers a run of sets. It holds the OR of their token bitmaps, their
smallest and largest size, and the most tokens that any of them has beyond one
per bit. Two nodes can hold a similar pair only if the largest overlap that
these figures allow reaches what the similarity needs, so a traversal of two
trees at once drops most pairs of nodes without looking at a set.

Only links between sets that are not yet connected matter to the callers, so a
pair of nodes whose sets are all connected is dropped as well. A group of
thousands of near copies then costs about one comparison each.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

LEAF = 16
MAX_BITS = 1 << 14


def similar(a: np.ndarray, b: np.ndarray, percent: int) -> bool:
    """Whether 100 * intersection >= percent * union, for sorted distinct arrays."""
    if len(a) > len(b):
        a, b = b, a
    if len(a) == 0 or 100 * len(a) < percent * len(b):
        return False
    at = np.searchsorted(b, a)
    at[at == len(b)] = 0
    common = int(np.count_nonzero(b[at] == a))
    return 100 * common >= percent * (len(a) + len(b) - common)


class SignatureTree:
    """A binary tree over ``sets``, ordered so that likely partners are close."""

    def __init__(self, sets: list[np.ndarray], bits: int) -> None:
        self.order = sorted(range(len(sets)), key=lambda i: (int(sets[i][0]), len(sets[i])))
        self.sizes = np.array([len(sets[i]) for i in self.order], dtype=np.int64)
        self.maps = np.zeros((len(sets), bits // 64), dtype=np.uint64)
        for row, i in enumerate(self.order):
            flags = np.zeros(bits, dtype=bool)
            flags[(sets[i] & np.uint64(bits - 1)).astype(np.int64)] = True
            self.maps[row] = np.packbits(flags, bitorder="little").view(np.uint64)
        self.spare = self.sizes - np.bitwise_count(self.maps).sum(axis=1, dtype=np.int64)
        self._nodes: dict[tuple[int, int], tuple] = {}
        self._build(0, len(sets))

    def _build(self, a: int, b: int) -> tuple:
        if b - a <= LEAF:
            node = (np.bitwise_or.reduce(self.maps[a:b]), self.sizes[a:b].min(), self.sizes[a:b].max(), self.spare[a:b].max())
        else:
            m = (a + b) // 2
            left, right = self._build(a, m), self._build(m, b)
            node = (left[0] | right[0], min(left[1], right[1]), max(left[2], right[2]), max(left[3], right[3]))
        self._nodes[a, b] = node
        return node

    def node(self, span: tuple[int, int]) -> tuple:
        return self._nodes[span]


def tree_bits(sets: list[np.ndarray]) -> int:
    """Bitmap width for trees over these sets: a power of two, twice the largest set."""
    largest = max(len(s) for s in sets)
    return min(MAX_BITS, max(64, 1 << (2 * largest - 1).bit_length()))


def _halves(span: tuple[int, int]) -> list[tuple[int, int]]:
    a, b = span
    return [span] if b - a <= LEAF else [(a, (a + b) // 2), ((a + b) // 2, b)]


def new_links(
    left: SignatureTree,
    left_sets: list[np.ndarray],
    right: SignatureTree,
    right_sets: list[np.ndarray],
    left_labels: np.ndarray,
    right_labels: np.ndarray,
    percent: int,
) -> Iterator[tuple[int, int]]:
    """Links (i, j) between similar sets that connect all that can be connected.

    Sets with equal labels count as connected already. Labels are updated in
    place as links are found; pass the same tree and labels twice to link a
    collection with itself.
    """
    here, there = left_labels[left.order], right_labels[right.order]
    if right is left:
        there = here
    stack = [((0, len(left.order)), (0, len(right.order)))]
    while stack:
        p, q = stack.pop()
        la, lb = here[p[0] : p[1]], there[q[0] : q[1]]
        if la[0] == lb[0] and (la == la[0]).all() and (lb == la[0]).all():
            continue
        (map_a, low_a, high_a, spare_a), (map_b, low_b, high_b, spare_b) = left.node(p), right.node(q)
        if 100 * high_a < percent * low_b or 100 * high_b < percent * low_a:
            continue
        most = int(np.bitwise_count(map_a & map_b).sum()) + min(spare_a, spare_b)
        if (100 + percent) * most < percent * (low_a + low_b):
            continue
        split_a, split_b = _halves(p), _halves(q)
        if len(split_a) > 1 or len(split_b) > 1:
            # Nearest pairs last, so that they are taken first and connect the rest.
            pairs = [(x, y) for x in split_a for y in split_b if right is not left or x <= y]
            stack.extend(sorted(pairs, key=lambda xy: -abs(xy[0][0] - xy[1][0])))
            continue
        for i in range(*p):
            for j in range(max(i + 1, q[0]) if right is left else q[0], q[1]):
                if here[i] == there[j]:
                    continue
                most = int(np.bitwise_count(left.maps[i] & right.maps[j]).sum()) + min(left.spare[i], right.spare[j])
                if (100 + percent) * most < percent * (left.sizes[i] + right.sizes[j]):
                    continue
                a, b = left.order[i], right.order[j]
                if similar(left_sets[a], right_sets[b], percent):
                    keep, gone = sorted((here[i], there[j]))
                    here[here == gone] = keep
                    there[there == gone] = keep
                    yield a, b
    left_labels[left.order] = here
    right_labels[right.order] = there


def link_within(sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Links between similar sets of one collection, enough to connect each
    group of sets that similarity connects. Empty sets take no part."""
    if len(sets) == 2:
        return [(0, 1)] if similar(sets[0], sets[1], percent) else []
    full = [i for i, s in enumerate(sets) if len(s)]
    if len(full) < 2:
        return []
    own = [sets[i] for i in full]
    tree = SignatureTree(own, tree_bits(own))
    labels = np.arange(len(own))
    return [(full[a], full[b]) for a, b in new_links(tree, own, tree, own, labels, labels, percent)]
