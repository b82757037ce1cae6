"""Pairs of similar sets by a joint descent of two signature trees.

A leaf holds one set as a bitmap of its hashed members.  An inner node holds
the bitwise OR of its children's bitmaps and the range of their sizes.  No
set below one node can share more members with a set below another than the
two bitmaps have bits in common (plus the members that fell on a taken bit), so
a pair of nodes whose sizes or bitmaps cannot reach the threshold is dropped
with everything below it.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

FANOUT = 8
CHUNK = 1 << 15


class Level(NamedTuple):
    bits: np.ndarray
    least: np.ndarray
    most: np.ndarray
    hidden: np.ndarray


class Tree(NamedTuple):
    """``levels[0]`` are the sets ``values[first[i]:first[i + 1]]``, each sorted; the last level is the root."""

    levels: list[Level]
    values: np.ndarray
    first: np.ndarray


def bitmap_width(sizes: np.ndarray) -> int:
    """Bits for sets of these sizes: about four per member, from 256 to 16,384."""
    typical = int(np.quantile(sizes, 0.9)) if len(sizes) else 1
    return 1 << min(max((4 * typical).bit_length(), 8), 14)


def build_tree(values: np.ndarray, first: np.ndarray, width: int) -> Tree:
    sizes = np.diff(first)
    bits = np.zeros((len(sizes), width // 8), dtype=np.uint8)
    place = (values % np.uint64(width)).astype(np.int64)
    np.bitwise_or.at(bits, (np.repeat(np.arange(len(sizes)), sizes), place >> 3), (1 << (place & 7)).astype(np.uint8))
    bits = bits.view(np.uint64)
    levels = [Level(bits, sizes, sizes, sizes - np.bitwise_count(bits).sum(axis=1, dtype=np.int64))]
    while len(levels[-1].least) > 1:
        below, starts = levels[-1], np.arange(0, len(levels[-1].least), FANOUT)
        levels.append(
            Level(
                np.bitwise_or.reduceat(below.bits, starts),
                np.minimum.reduceat(below.least, starts),
                np.maximum.reduceat(below.most, starts),
                np.maximum.reduceat(below.hidden, starts),
            )
        )
    return Tree(levels, values, first)


def _possible(a: Level, i: np.ndarray, b: Level, j: np.ndarray, per_cent: int) -> np.ndarray:
    """Whether a set below ``i`` and one below ``j`` could be similar enough."""
    fits = (100 * a.most[i] >= per_cent * b.least[j]) & (100 * b.most[j] >= per_cent * a.least[i])
    common = np.bitwise_count(a.bits[i] & b.bits[j]).sum(axis=1, dtype=np.int64) + np.minimum(a.hidden[i], b.hidden[j])
    return fits & ((100 + per_cent) * common >= per_cent * (a.least[i] + b.least[j]))


def _children(i: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Child numbers below nodes ``i``, with the position of their parent in ``i``."""
    child = (i[:, None] * FANOUT + np.arange(FANOUT)).ravel()
    parent = np.repeat(np.arange(len(i)), FANOUT)
    return child[child < n], parent[child < n]


class Groups:
    """Union-find over numbered sets."""

    def __init__(self, n: int) -> None:
        self.parent = np.arange(n)

    def roots(self, i: np.ndarray) -> np.ndarray:
        root = self.parent[i]
        while True:
            above = self.parent[root]
            if np.array_equal(above, root):
                self.parent[i] = root
                return root
            root = above

    def join(self, i: int, j: int) -> None:
        a, b = self.roots(np.array([i, j]))
        self.parent[max(a, b)] = min(a, b)


def similar_pairs(left: Tree, right: Tree | None, per_cent: int) -> list[tuple[int, int]]:
    """Pairs of sets whose Jaccard similarity is at least ``per_cent`` / 100.

    Pairs lie within ``left``, or between it and ``right``.  Sets that are
    already connected through earlier pairs are not compared again: the pairs
    returned connect exactly the sets that all similar pairs would connect.
    """
    other, n = right or left, len(left.levels[0].least)
    if not n or not len(other.levels[0].least):
        return []
    groups, shift, found = Groups(n + (len(other.levels[0].least) if right else 0)), n if right else 0, []
    stack = [(len(left.levels) - 1, len(other.levels) - 1, np.zeros(1, np.int64), np.zeros(1, np.int64))]
    while stack:
        x, y, i, j = stack.pop()
        keep = _possible(left.levels[x], i, other.levels[y], j, per_cent)
        i, j = i[keep], j[keep]
        if not x and not y:
            found += _compare(left, other, i, j, shift, groups, per_cent)
            continue
        if x >= y:
            child, parent = _children(i, len(left.levels[x - 1].least))
            i, j, x = child, j[parent], x - 1
        else:
            child, parent = _children(j, len(other.levels[y - 1].least))
            i, j, y = i[parent], child, y - 1
        if right is None and x == y:
            i, j = i[i <= j], j[i <= j]
        stack += [(x, y, i[k : k + CHUNK], j[k : k + CHUNK]) for k in range(0, len(i), CHUNK)]
    return found


def _compare(
    left: Tree, right: Tree, i: np.ndarray, j: np.ndarray, shift: int, groups: Groups, per_cent: int
) -> list[tuple[int, int]]:
    """Count the common members of the remaining pairs and join the groups of similar ones."""
    found, order = [], np.lexsort((j, i))
    i, j = i[order], j[order]
    starts = np.flatnonzero(np.r_[True, i[1:] != i[:-1]]) if len(i) else []
    for a, others in zip(i[starts] if len(i) else [], np.split(j, starts[1:]) if len(i) else []):
        roots = groups.roots(np.r_[a, others + shift])
        others = others[roots[1:] != roots[0]]
        if not len(others):
            continue
        mine = left.values[left.first[a] : left.first[a + 1]]
        sizes = right.first[others + 1] - right.first[others]
        begin = np.cumsum(sizes) - sizes
        theirs = right.values[np.arange(sizes.sum()) + np.repeat(right.first[others] - begin, sizes)]
        at = np.minimum(np.searchsorted(mine, theirs), len(mine) - 1)
        common = np.add.reduceat((mine[at] == theirs).astype(np.int64), begin)
        for b in others[100 * common >= per_cent * (len(mine) + sizes - common)]:
            groups.join(int(a), int(b) + shift)
            found.append((int(a), int(b)))
    return found
