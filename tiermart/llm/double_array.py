"""A trie of byte strings in two arrays, matched at many positions of a text at once.

State ``s`` moves on byte ``b`` to ``base[s] + b``, provided that ``check`` names ``s`` there. Each
state's successors have a stretch of the arrays to themselves, from its lowest byte to its
highest, so the trie is built level by level without a search for free places.
"""

from __future__ import annotations

import numpy as np


class DoubleArray:
    """The distinct byte strings laid end to end in ``data``, in ascending order, each with its place as value."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray):
        at, ends = offsets[:-1].astype(np.int64), offsets[1:]
        rows = np.flatnonzero(at < ends)
        state = np.zeros(len(at), dtype=np.int64)
        # States of each level: their own places, the bases of their parents, and the strings ending there.
        size, places, parents, bases, finals = 256, [], [], [], [np.zeros((2, 0), np.int64)]
        while len(rows):
            label, parent = data[at[rows]].astype(np.int64), state[rows]
            first = np.ones(len(rows), dtype=bool)
            first[1:] = parent[1:] != parent[:-1]
            begins = np.flatnonzero(first)
            lowest, highest = label[begins], label[np.append(begins[1:], len(rows)) - 1]
            ends_at = size + np.cumsum(highest - lowest + 1)
            base = ends_at - highest - 1
            size = int(ends_at[-1])
            bases.append(np.stack([parent[begins], base]))
            child = base[np.cumsum(first) - 1] + label
            places.append(child)
            parents.append(parent)
            state[rows] = child
            at[rows] += 1
            done = at[rows] == ends[rows]
            finals.append(np.stack([child[done], rows[done]]))
            rows = rows[~done]
        self.base = np.zeros(size + 256, dtype=np.int32)
        self.check = np.full(size + 256, -1, dtype=np.int32)
        for child, parent in zip(places, parents):
            self.check[child] = parent
        for state, base in bases:
            self.base[state] = base
        # Each level's states have higher numbers than those before, and follow the order of the strings.
        self.finals, self.values = np.concatenate(finals, axis=1).astype(np.int32)

    def match(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Value of each span of ``data``, -1 for those that the trie lacks.

        All spans move on by one byte per step, and those without a successor drop out.
        """
        found = np.full(len(starts), -1, dtype=np.int64)
        span = np.flatnonzero(starts < ends)
        at, end, states = starts[span], ends[span], np.zeros(len(span), dtype=np.int32)
        while len(span):
            after = self.base[states] + data[at]
            on = np.flatnonzero(self.check[after] == states)
            span, states, at, end = span[on], after[on], at[on] + 1, end[on]
            done = at == end
            if done.any():
                found[span[done]] = self._value(states[done])
                on = np.flatnonzero(~done)
                span, states, at, end = span[on], states[on], at[on], end[on]
        return found

    def _value(self, states: np.ndarray) -> np.ndarray:
        """Values of the strings that end in ``states``, -1 where none does."""
        at = np.minimum(np.searchsorted(self.finals, states), len(self.finals) - 1)
        return np.where(self.finals[at] == states, self.values[at], -1)
