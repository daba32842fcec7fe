"""A double-array trie over byte strings.

See Aoe, "An Efficient Digital Search Algorithm by Using a Double-Array Structure" (1989).
"""

from __future__ import annotations

from collections import deque
from collections.abc import Mapping
from itertools import groupby
from typing import NamedTuple

ROOT, NONE = 0, -1
ALPHABET = 256


class DoubleArray(NamedTuple):
    """A trie where node n transitions on byte b to node `base[n] + b` if `check[base[n] + b] == n`.

    `value` holds the value of the key that ends at a node, or NONE. The arrays are padded so that
    every transition from every node stays in bounds.
    """

    base: list[int]
    check: list[int]
    value: list[int]

    @classmethod
    def of(cls, values: Mapping[bytes, int]) -> DoubleArray:
        trie = cls([0], [NONE], [NONE])
        occupied = bytearray([True])
        first_free = 1
        queue = deque([(ROOT, 0, sorted(values))])
        while queue:
            node, depth, keys = queue.popleft()
            if keys and len(keys[0]) == depth:
                trie.value[node] = values[keys.pop(0)]
            children = {
                byte: list(group)
                for byte, group in groupby(keys, key=lambda key: key[depth])
            }
            base = trie.base[node] = _find_base(occupied, list(children), first_free)
            padding = max(base + 2 * ALPHABET - len(occupied), 0)
            occupied += bytes(padding)
            for array, fill_value in zip(trie, (0, NONE, NONE)):
                array += [fill_value] * padding
            for byte, group in children.items():
                occupied[base + byte], trie.check[base + byte] = True, node
                queue.append((base + byte, depth + 1, group))
            first_free = occupied.index(False, max(first_free, ALPHABET))
        return trie

    def prefixes(self, data: bytes, start: int) -> list[tuple[int, int]]:
        """Return (end offset, value) for every key that matches `data` at `start`, shortest first."""
        base, check, value = self
        matches, node = [], ROOT
        for position in range(start, len(data)):
            child = base[node] + data[position]
            if check[child] != node:
                break
            node = child
            if value[node] != NONE:
                matches.append((position + 1, value[node]))
        return matches


def _find_base(occupied: bytearray, labels: list[int], first_free: int) -> int:
    """Find the first base that maps every label to a free slot. Single-child nodes fill earlier gaps."""
    if not labels:
        return 0
    slot = max(
        first_free if len(labels) == 1 else len(occupied) - 4 * ALPHABET, labels[0] + 1
    )
    while (slot := occupied.find(False, slot)) >= 0:
        base = slot - labels[0]
        if not any(
            base + label < len(occupied) and occupied[base + label] for label in labels
        ):
            return base
        slot += 1
    return len(occupied)
