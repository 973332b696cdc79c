"""Signature trees for finding similar pairs of token sets within a single task.

Each leaf stores one set as a bitmap. Each internal node stores the bitwise OR of its descendants'
bitmaps and the range of their set sizes. This bounds the overlap of any two sets under a pair of
nodes, so a traversal can prune a whole pair of subtrees at once.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from typing import Self

import numpy as np


@dataclass(slots=True)
class Node:
    """A tree node covering ``count`` consecutive sets, starting at index ``first``."""

    bitmap: int
    smallest: int
    largest: int
    first: int
    count: int = 1
    children: tuple[Self, ...] = ()
    is_connected: bool = False


def build_tree(token_sets: Sequence[np.ndarray], sizes: Sequence[int]) -> Node:
    """Build a tree over the sets in input order, which should place similar sets next to each other.

    Every token that occurs in at least two sets gets its own bit, so the overlap of two leaves is
    exact. A set may omit tokens that occur in no other set, as long as its size includes them.
    """
    _, codes, frequencies = np.unique(
        np.concatenate(token_sets), return_inverse=True, return_counts=True
    )
    bit_positions = np.cumsum(frequencies > 1) * (frequencies > 1)
    width = bit_positions.max() + 1
    level = []
    for index, token_bits in enumerate(
        np.split(
            bit_positions[codes], np.cumsum([len(tokens) for tokens in token_sets[:-1]])
        )
    ):
        flags = np.zeros(width, bool)
        flags[token_bits] = True
        level.append(
            Node(
                int.from_bytes(np.packbits(flags[1:]).tobytes()),
                sizes[index],
                sizes[index],
                index,
            )
        )
    while len(level) > 1:
        unpaired = level[-1:] if len(level) % 2 else []
        level = [*map(_merge_nodes, level[::2], level[1::2]), *unpaired]
    return level[0]


def similar_leaves(
    root: Node,
    percent: int,
    should_skip: Callable[[Node, Node], bool] = lambda left, right: False,
) -> Iterator[tuple[int, int, int]]:
    """Yield the indices and overlap of each pair of sets with a Jaccard similarity of at least ``percent``.

    The tree is traversed as a self-join. Node pairs for which ``should_skip`` returns true are pruned.
    """
    stack = [(root, root)]
    while stack:
        left, right = stack.pop()
        overlap = min(
            (left.bitmap & right.bitmap).bit_count(), left.largest, right.largest
        )
        union = max(left.smallest, overlap) + max(right.smallest, overlap) - overlap
        if 100 * overlap < percent * union or should_skip(left, right):
            continue
        if left is right:
            if left.children:
                stack += [left.children, *zip(left.children, left.children)]
        elif left.count == right.count == 1:
            yield left.first, right.first, overlap
        else:
            larger, smaller = (
                (left, right) if left.count >= right.count else (right, left)
            )
            stack += [(child, smaller) for child in larger.children]


def merge_connected_labels(
    root: Node, labels: Sequence[int], percent: int
) -> dict[int, int]:
    """Merge the labels of similar sets with union-find, mapping each changed label to its component's minimum.

    Sets with the same label are treated as already connected. Node pairs whose sets are all in one
    component are skipped, so the cost of a near-duplicate group is linear in its size, not quadratic.
    """
    parents = {label: label for label in labels}

    def find_root(label: int) -> int:
        while parents[label] != label:
            parents[label] = label = parents[parents[label]]
        return label

    def is_connected(node: Node) -> bool:
        node.is_connected = (
            node.is_connected or not node.children or in_same_component(*node.children)
        )
        return node.is_connected

    def in_same_component(left: Node, right: Node) -> bool:
        return (
            find_root(labels[left.first]) == find_root(labels[right.first])
            and is_connected(left)
            and is_connected(right)
        )

    for left_index, right_index, _ in similar_leaves(root, percent, in_same_component):
        low, high = sorted(
            (find_root(labels[left_index]), find_root(labels[right_index]))
        )
        parents[high] = low
    return {label: find_root(label) for label in parents if parents[label] != label}


def _merge_nodes(left: Node, right: Node) -> Node:
    min_size = min(left.smallest, right.smallest)
    max_size = max(left.largest, right.largest)
    return Node(
        left.bitmap | right.bitmap,
        min_size,
        max_size,
        left.first,
        left.count + right.count,
        (left, right),
    )
