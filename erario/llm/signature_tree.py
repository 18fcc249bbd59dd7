"""Signature trees for set similarity joins within a single task.

A set's signature is a bitmap with a bit set for each of its tokens. Each node stores the bitwise OR of the
signatures in its subtree and the range of their set sizes. Two trees are traversed together, and a node pair
is pruned when its overlap upper bound is too low or all of its sets are already known to be connected.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np


class Member(NamedTuple):
    """A set in a tree. Members of a ``group`` are already connected. Without ``tokens``, exact verification is skipped."""

    group: int
    size: int
    signature: bytes
    tokens: bytes | None


def compute_signature(tokens: np.ndarray) -> bytes:
    """Build the bitmap for a set of 64-bit hashes. Its width is a power of two, four to eight bits per token."""
    bits = np.zeros(4 << len(tokens).bit_length(), bool)
    bits[tokens & (len(bits) - 1)] = True
    return np.packbits(bits).tobytes()


@dataclass(slots=True)
class _Node:
    """A subtree. ``hidden`` is the most tokens any of its sets loses to bit collisions; ``member`` is a representative."""

    bits: int
    hidden: int
    smallest: int
    largest: int
    member: Member
    children: tuple["_Node", ...] = ()
    connected: bool = True


def _build_tree(members: Sequence[Member], width: int) -> _Node:
    """Build a balanced tree from members sorted by size, folding signatures to ``width`` bytes."""
    if len(members) == 1:
        member = members[0]
        folded = np.bitwise_or.reduce(
            np.frombuffer(member.signature, np.uint8).reshape(-1, width)
        )
        bits = int.from_bytes(folded.tobytes())
        return _Node(
            bits, member.size - bits.bit_count(), member.size, member.size, member
        )
    left = _build_tree(members[: len(members) // 2], width)
    right = _build_tree(members[len(members) // 2 :], width)
    max_collisions = max(left.hidden, right.hidden)
    return _Node(
        left.bits | right.bits,
        max_collisions,
        left.smallest,
        right.largest,
        left.member,
        (left, right),
        False,
    )


def _overlap(one: bytes, other: bytes) -> int:
    left = np.frombuffer(one, np.int64)
    right = np.frombuffer(other, np.int64)
    return np.count_nonzero(
        right.take(np.searchsorted(right, left), mode="clip") == left
    )


class _Traversal:
    def __init__(self, percent: int) -> None:
        self._percent = percent
        self._merged_into: dict[int, int] = {}

    def _root(self, node: _Node) -> int:
        group = node.member.group
        parents = self._merged_into
        while group in parents:
            parents[group] = parents.get(parents[group], parents[group])
            group = parents[group]
        return group

    def _together(self, one: _Node, other: _Node) -> bool:
        return (
            one.connected and other.connected and self._root(one) == self._root(other)
        )

    def _suffices(self, overlap: int, one: _Node, other: _Node) -> bool:
        return 100 * overlap >= self._percent * (
            one.smallest + other.smallest - overlap
        )

    def within(self, node: _Node) -> Iterator[tuple[int, int]]:
        """Yield spanning edges between similar sets within one subtree."""
        if node.children:
            for child in node.children:
                yield from self.within(child)
            yield from self.between(*node.children)
            node.connected = self._together(*node.children)

    def between(self, one: _Node, other: _Node) -> Iterator[tuple[int, int]]:
        """Yield spanning edges between similar sets across two subtrees."""
        if self._together(one, other):
            return
        overlap_bound = (one.bits & other.bits).bit_count() + min(
            one.hidden, other.hidden
        )
        if not self._suffices(
            min(overlap_bound, one.largest, other.largest), one, other
        ):
            return
        if one.children or other.children:
            expanded, unexpanded = (one, other) if one.children else (other, one)
            for child in expanded.children:
                yield from self.between(unexpanded, child)
            expanded.connected = self._together(*expanded.children)
        elif not one.member.tokens or self._suffices(
            _overlap(one.member.tokens, other.member.tokens), one, other
        ):
            self._merged_into[self._root(one)] = self._root(other)
            yield one.member.group, other.member.group


def find_spanning_edges(
    shards: Sequence[Sequence[Member]], percent: int
) -> Iterator[tuple[int, int]]:
    """Return edges between groups that connect all members with a Jaccard similarity of at least ``percent``.

    A single shard is self-joined; two shards are joined with each other. There are fewer edges than members.
    """
    width = min(len(member.signature) for shard in shards for member in shard)
    trees = [
        _build_tree(
            sorted(shard, key=lambda member: (member.size, member.signature)), width
        )
        for shard in shards
    ]
    traversal = _Traversal(percent)
    return traversal.within(*trees) if len(trees) == 1 else traversal.between(*trees)
