"""Simple tree matching (Yang, 1991) and incremental merging of matched trees into a template."""

from __future__ import annotations

from dataclasses import dataclass, field
from itertools import accumulate, groupby, islice
from math import isqrt
from operator import attrgetter

import numpy as np

from tillbook.llm.dom import Node


@dataclass(eq=False, slots=True)
class Slot:
    """A position in an element tree and the ``nodes`` at it. Consecutive siblings with the same label share a slot."""

    label: str
    nodes: list[Node]
    children: list[Slot] = field(default_factory=list)

    @classmethod
    def of(cls, nodes: list[Node]) -> Slot:
        """Recursively build a slot tree from sibling elements that share a label."""
        children = [
            child for node in nodes for child in node.children if not child.unseen
        ]
        return cls(
            nodes[0].label,
            nodes,
            [
                cls.of(list(group))
                for _, group in groupby(children, attrgetter("label"))
            ],
        )

    def walk(self) -> list[Slot]:
        """Return this slot and its descendants in breadth-first order."""
        slots = [self]
        for slot in slots:
            slots += slot.children
        return slots


# (matching size, {matched child in the second tree: (its counterpart in the first tree, their subtree matching)})
Matching = tuple[int, dict[Slot, tuple[Slot, "Matching"]]]


def match_trees(left: Slot, right: Slot) -> Matching:
    """Return the maximum matching that pairs only equal labels and preserves ancestry and sibling order."""
    return (
        _TreeMatcher(left, right).match(left, right)
        if left.label == right.label
        else (0, {})
    )


def merge_into_template(template: Slot, page: Slot, matching: Matching) -> None:
    """Merge a page into the template in place, adding nodes to matched slots and inserting unmatched slots in order."""
    template.nodes += page.nodes
    merged = []
    remaining = iter(template.children)
    child_matches = matching[1]
    for child in page.children:
        if child in child_matches:
            template_child, subtree_matching = child_matches[child]
            merge_into_template(template_child, child, subtree_matching)
            merged += [*iter(remaining.__next__, template_child), template_child]
        else:
            merged.append(child)
    template.children = [*merged, *remaining]


class _TreeMatcher:
    """Memoised tree matcher. Identical subtrees share an id, and each pair of same-label ids is solved once."""

    def __init__(self, *trees: Slot):
        self._kind: dict[Slot, int] = {}
        self._solved: dict[tuple[int, int], tuple[int, list[tuple[int, int]]]] = {}
        subtree_ids: dict[tuple, int] = {}
        for tree in trees:
            for slot in reversed(tree.walk()):
                self._kind[slot] = subtree_ids.setdefault(
                    (slot.label, *map(self._kind.get, slot.children)), len(subtree_ids)
                )

    def match(self, left: Slot, right: Slot) -> Matching:
        size, index_pairs = self._solve(left, right)
        pairs = [(left.children[i], right.children[j]) for i, j in index_pairs]
        return size, {
            right_child: (left_child, self.match(left_child, right_child))
            for left_child, right_child in pairs
        }

    def _solve(self, left: Slot, right: Slot) -> tuple[int, list[tuple[int, int]]]:
        key = (self._kind[left], self._kind[right])
        left_slots = left.children
        right_slots = right.children
        if key not in self._solved:
            # Identical subtrees are always an optimal match, so the common prefix needs no search.
            prefix_len = 0
            while (
                prefix_len < min(len(left_slots), len(right_slots))
                and self._kind[left_slots[prefix_len]]
                == self._kind[right_slots[prefix_len]]
            ):
                prefix_len += 1
            index_pairs = [(i, i) for i in range(prefix_len)]
            index_pairs += [
                (prefix_len + i, prefix_len + j)
                for i, j in self._search(
                    left_slots[prefix_len:], right_slots[prefix_len:]
                )
            ]
            self._solved[key] = (
                1
                + sum(
                    self._solve(left_slots[i], right_slots[j])[0]
                    for i, j in index_pairs
                ),
                index_pairs,
            )
        return self._solved[key]

    def _search(
        self, left_slots: list[Slot], right_slots: list[Slot]
    ) -> list[tuple[int, int]]:
        """Return the index pairs of the optimal alignment, using dynamic programming with one row per left slot."""
        if not left_slots or not right_slots:
            return []
        _, unique_indices, inverse_indices = np.unique(
            [self._kind[slot] for slot in right_slots],
            return_index=True,
            return_inverse=True,
        )
        by_label: dict[str, list[tuple[int, Slot]]] = {}
        for column, index in enumerate(unique_indices):
            by_label.setdefault(right_slots[index].label, []).append(
                (column, right_slots[index])
            )

        def compute_next_row(row: np.ndarray, left: Slot) -> np.ndarray:
            if left.label not in by_label:
                return row
            match_sizes = np.zeros(len(unique_indices), np.int32)
            candidate_row = row.copy()
            for column, right in by_label[left.label]:
                match_sizes[column] = self._solve(left, right)[0]
            np.maximum(
                row[1:], row[:-1] + match_sizes[inverse_indices], out=candidate_row[1:]
            )
            return np.maximum.accumulate(candidate_row)

        # To save memory, store only the first row of each block and recompute the others during traceback.
        block_size = max(isqrt(len(left_slots)), 64)
        block_starts = range(0, len(left_slots), block_size)
        rows = accumulate(
            left_slots[: block_starts[-1]],
            compute_next_row,
            initial=np.zeros(len(right_slots) + 1, np.int32),
        )
        index_pairs = []
        i = len(left_slots)
        j = len(right_slots)
        for start, first_row in reversed(
            list(zip(block_starts, islice(rows, 0, None, block_size)))
        ):
            scores = list(
                accumulate(
                    left_slots[start : start + block_size],
                    compute_next_row,
                    initial=first_row,
                )
            )
            while i > start and j:
                if scores[i - start][j] == scores[i - start - 1][j]:
                    i -= 1
                elif scores[i - start][j] == scores[i - start][j - 1]:
                    j -= 1
                else:
                    i, j = i - 1, j - 1
                    index_pairs.append((i, j))
        return index_pairs
