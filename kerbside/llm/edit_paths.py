"""Find the minimum-cost edit sequence through a small state machine, with lexicographic tie-breaks.

Each state's best path is a linked list that shares its prefix with the other paths, so a step never
copies a path, however long it is. Tied paths are ordered by the first edit after their longest
common prefix, which is found by binary lifting on rolling hashes.
"""

from __future__ import annotations

from collections.abc import Iterable
from typing import NamedTuple

HASH_BASE, HASH_MODULUS = 1_000_003, 2**61 - 1


class Move(NamedTuple):
    """A state transition. Within a step, the ``edits`` from one state must be prefix-free."""

    source: int
    target: int
    cost: int
    edits: str


class Prefix:
    """An edit sequence, stored as its last edit and its ``ancestors`` 1, 2, 4, ... edits back."""

    __slots__ = ("ancestors", "digest", "edit", "length")

    def __init__(self, parent: Prefix | None = None, edit: str = "") -> None:
        self.edit = edit
        self.length = 0
        self.digest = 0
        self.ancestors = []
        if parent:
            self.length = parent.length + 1
            self.digest = (parent.digest * HASH_BASE + ord(edit)) % HASH_MODULUS
            self.ancestors.append(parent)
            for level in range(self.length.bit_length() - 1):
                self.ancestors.append(self.ancestors[level].ancestors[level])

    def extended(self, edits: str) -> Prefix:
        node = self
        for edit in edits:
            node = Prefix(node, edit)
        return node

    def shortened(self, length: int) -> Prefix:
        node = self
        while node.length > length:
            node = node.ancestors[(node.length - length).bit_length() - 1]
        return node

    def __str__(self) -> str:
        edits, node = [], self
        while node.length:
            edits.append(node.edit)
            node = node.ancestors[0]
        return "".join(reversed(edits))

    def __lt__(self, other: Prefix) -> bool:
        left = self.shortened(other.length)
        right = other.shortened(self.length)
        if left._spells(right):
            return self.length < other.length
        for level in reversed(range(len(left.ancestors))):
            if level < len(left.ancestors):
                ancestor_pair = left.ancestors[level], right.ancestors[level]
                if not Prefix._spells(*ancestor_pair):
                    left, right = ancestor_pair
        return left.edit < right.edit

    def _spells(self, other: Prefix) -> bool:
        """Return whether ``other``, which must be the same length, holds the same edits.

        To rule out collisions, equal hashes are verified edit by edit back to a shared node.
        """
        node = self
        while node is not other and node.length:
            if node.digest != other.digest or node.edit != other.edit:
                return False
            node = node.ancestors[0]
            other = other.ancestors[0]
        return True


Paths = dict[int, tuple[int, Prefix]]


def init_paths(state: int) -> Paths:
    return {state: (0, Prefix())}


def advance_paths(paths: Paths, steps: Iterable[Iterable[Move]]) -> Paths:
    """Return the cost and edits of the best path to each state after taking one move per step."""
    for moves in steps:
        candidates = sorted(
            (paths[m.source][0] + m.cost, m) for m in moves if m.source in paths
        )
        best_paths: Paths = {}
        for cost, move in candidates:
            current_best = best_paths.get(move.target)
            if current_best is None or cost == current_best[0]:
                edits = paths[move.source][1].extended(move.edits)
                if current_best is None or edits < current_best[1]:
                    best_paths[move.target] = cost, edits
        paths = best_paths
    return paths
