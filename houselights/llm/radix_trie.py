"""A compressed radix trie over byte strings that spills subtrees to stay within a memory budget."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import Any

import numpy as np


class _Node:
    """A node and its incoming edge. `children` maps the next byte to a node, or None if spilled."""

    __slots__ = ("label", "children", "value", "weight")

    def __init__(self, label: bytes, weight: int = 0):
        self.label = label
        self.children: dict[int, _Node | None] = {}
        self.value = None
        self.weight = weight


class RadixTrie:
    """Maps byte-string keys to values, combining the values of duplicate keys with `merge`.

    Once a subtree is spilled, every later key that belongs in it is spilled too. All occurrences of
    a key are therefore either merged in the trie or returned to the caller, never a mix of both.
    """

    # Memory overhead per entry, excluding the key's bytes: a leaf, a branch node and a value.
    ENTRY_BYTES = 700

    def __init__(self, merge: Callable[[Any, Any], Any], max_bytes: int):
        self._merge = merge
        self._max_bytes = max_bytes
        self._root = _Node(b"")

    def insert(self, key: bytes, value: Any) -> list[tuple[bytes, Any]]:
        """Insert or merge an entry, and return any entries spilled as a result."""
        path = self._path_to(key)
        if path is None:
            return [(key, value)]
        terminal = path[-1]
        if terminal.value is not None:
            terminal.value = self._merge(terminal.value, value)
            return []
        terminal.value = value
        for node in path:
            node.weight += len(key) + self.ENTRY_BYTES
        spilled = []
        while self._root.weight > self._max_bytes and (
            subtree := self._spill_subtree()
        ):
            spilled += subtree
        return spilled

    def items(self) -> Iterator[tuple[bytes, Any]]:
        """Iterate over the entries that have not been spilled."""
        return _entries(self._root, b"")

    def _path_to(self, key: bytes) -> list[_Node] | None:
        """Return the path from the root to `key`, creating nodes as needed, or None if spilled."""
        path, depth = [self._root], 0
        while depth < len(key):
            children, byte = path[-1].children, key[depth]
            if byte not in children:
                children[byte] = _Node(key[depth:])
            child = children[byte]
            if child is None:
                return None
            if not key.startswith(child.label, depth):
                prefix_length = _common_prefix_length(child.label, key, depth)
                children[byte] = _Node(child.label[:prefix_length], child.weight)
                children[byte].children[child.label[prefix_length]] = child
                child.label = child.label[prefix_length:]
            path.append(children[byte])
            depth += len(children[byte].label)
        return path

    def _spill_subtree(self) -> list[tuple[bytes, Any]]:
        """Spill the largest subtree at the first branching node, never the only remaining entry."""
        node, prefix = self._root, b""
        while branches := [child for child in node.children.values() if child]:
            largest = max(branches, key=lambda child: child.weight)
            if largest.weight < node.weight:
                for ancestor in self._path_to(prefix):
                    ancestor.weight -= largest.weight
                node.children[largest.label[0]] = None
                return list(_entries(largest, prefix))
            node, prefix = largest, prefix + largest.label
        return []


def _common_prefix_length(label: bytes, key: bytes, depth: int) -> int:
    size = min(len(label), len(key) - depth)
    mismatches = np.frombuffer(label, np.uint8, size) != np.frombuffer(
        key, np.uint8, size, depth
    )
    first_mismatch = int(mismatches.argmax())
    return first_mismatch if mismatches[first_mismatch] else size


def _entries(root: _Node, prefix: bytes) -> Iterator[tuple[bytes, Any]]:
    stack = [(root, prefix)]
    while stack:
        node, prefix = stack.pop()
        key = prefix + node.label
        if node.value is not None:
            yield key, node.value
        stack += [(child, key) for child in node.children.values() if child]
