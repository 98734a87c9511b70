"""Find similar sets in a prefix tree of globally ordered members.

Sets are sorted arrays of 64-bit members.  Sets that begin alike share a path,
so the overlap with a searched set is counted once for all of them, and a
subtree is left as soon as the members that remain could not lift the overlap to
what its smallest set needs.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np


class _Node:
    __slots__ = ("segment", "children", "items", "smallest", "largest", "only")

    def __init__(self, segment: np.ndarray, size: int, item: int):
        self.segment, self.children, self.items = segment, {}, [item]
        self.smallest = self.largest = size
        self.only = item  # the item of a node that holds just one, else -1


def overlap(a: np.ndarray, b: np.ndarray) -> int:
    """Members that two sorted sets share."""
    if not len(a) or not len(b):
        return 0
    at = np.searchsorted(a, b)
    at[at == len(a)] = 0
    return int(np.count_nonzero(a[at] == b))


class PrefixTree:
    """Sets with ``percent`` * union <= 100 * intersection count as similar."""

    def __init__(self, percent: int):
        self._percent = percent
        self._root: dict[int, _Node] = {}

    def _needed(self, a: int, b: int) -> float:
        """Shared members that sets of ``a`` and ``b`` members need."""
        return self._percent * (a + b) / (100 + self._percent)

    def add(self, members: np.ndarray, item: int) -> None:
        size, children = len(members), self._root
        while True:
            key = int(members[0])
            node = children.get(key)
            if node is None:
                children[key] = _Node(members, size, item)
                return
            reach = min(len(members), len(node.segment))
            differs = np.flatnonzero(node.segment[:reach] != members[:reach])
            same = int(differs[0]) if len(differs) else reach
            if same < len(node.segment):
                lower = _Node(node.segment[same:], 0, -1)
                lower.children, lower.items, lower.only = node.children, node.items, node.only
                lower.smallest, lower.largest = node.smallest, node.largest
                node.segment, node.items = node.segment[:same], []
                node.children = {int(lower.segment[0]): lower}
            node.smallest, node.largest = min(node.smallest, size), max(node.largest, size)
            node.only = -1
            members, children = members[same:], node.children
            if not len(members):
                node.items.append(item)
                return

    def similar(self, members: np.ndarray, skip: Callable[[int], bool]) -> Iterator[int]:
        """Items whose set is similar to ``members``, leaving out those that ``skip`` names."""
        size, stack = len(members), [(node, 0, 0, 0) for node in self._root.values()]
        while stack:
            node, depth, place, shared = stack.pop()
            if node.only >= 0 and skip(node.only):
                continue
            if shared + min(size - place, node.largest - depth) < self._needed(size, node.smallest):
                continue
            shared += overlap(members[place:], node.segment)
            place += int(np.searchsorted(members[place:], node.segment[-1], side="right"))
            depth += len(node.segment)
            for item in node.items:
                if shared >= self._needed(size, depth) and not skip(item):
                    yield item
            stack += [(child, depth, place, shared) for child in node.children.values()]
