"""A double-array trie (Aoe, "An Efficient Digital Search Algorithm", 1989)."""

from array import array
from collections import defaultdict
from collections.abc import Iterator, Sequence

ROOT = 0
_FREE, _NO_PARENT = -1, -2


class DoubleArray:
    """A trie over sequences of small integers. A node's *state* is its index in both arrays.

    `symbol` transitions from `state` to `child = base[state] + symbol` if `check[child] == state`.
    """

    def __init__(self, paths: Sequence[Sequence[int]]) -> None:
        self.base = array("q", [0])
        self.check = array("q", [_NO_PARENT])
        # Free-slot search cursors: one for sibling groups and one for single children, which fit
        # any gap the groups leave. Both only move forward, so packing takes linear time.
        self._cursors = {True: 1, False: 1}
        stack = [(ROOT, 0, paths)]
        while stack:
            state, depth, node_paths = stack.pop()
            branches = defaultdict(list)
            for path in node_paths:
                if len(path) > depth:
                    branches[path[depth]].append(path)
            if branches:
                base = self._place(state, sorted(branches))
                stack += [
                    (base + symbol, depth + 1, group)
                    for symbol, group in branches.items()
                ]

    def walk(self, path: Sequence[int]) -> Iterator[int]:
        """Yield the states along `path` from the root, stopping at the first missing transition."""
        yield (state := ROOT)
        for symbol in path:
            child = self.base[state] + symbol
            if not (0 <= child < len(self.check) and self.check[child] == state):
                return
            yield (state := child)

    def _place(self, state: int, symbols: list[int]) -> int:
        """Allocate free slots for `symbols`, given in ascending order, and return their base."""
        check, has_siblings = self.check, len(symbols) > 1
        base = self._cursors[has_siblings] - symbols[0]
        while any(base + s < len(check) and check[base + s] != _FREE for s in symbols):
            base += 1
        self._cursors[has_siblings] = base + symbols[0] + 1
        extra_slots = base + symbols[-1] + 1 - len(check)
        self.base.extend([0] * extra_slots)
        check.extend([_FREE] * extra_slots)
        self.base[state] = base
        for symbol in symbols:
            check[base + symbol] = state
        return base
