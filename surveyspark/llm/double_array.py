"""A trie of byte strings in two arrays, which many readers walk at once."""

from __future__ import annotations

import numpy as np

FEW = 8  # children that are placed between others
TRIES = 30


class DoubleArray:
    """The child of state s for byte b is t = base[s] + b, if check[t] == s; accept[t] numbers the key that ends there, else -1."""

    def __init__(self, keys: list[bytes]) -> None:
        """``keys`` must be sorted and distinct; they are numbered in this order."""
        self.base, self.check, self.accept = (np.full(1024, x, np.int32) for x in (0, -1, -1))
        self.check[0], self.used, self.end, self.draws = 0, 1, 1, np.random.default_rng(0)
        data, lengths = np.frombuffer(b"".join(keys), np.uint8), np.fromiter(map(len, keys), np.int64, len(keys))
        starts, state, left, depth = np.cumsum(lengths) - lengths, np.zeros(len(keys), np.int64), np.arange(len(keys)), 0
        while len(left):
            done = lengths[left] == depth
            self.accept[state[left[done]]] = left[done]
            left = left[~done]
            byte, parent = data[starts[left] + depth].astype(np.int64), state[left]
            new = np.ones(len(left), bool)
            new[1:] = (np.diff(parent) != 0) | (np.diff(byte) != 0)
            state[left] = self._place(parent[new], byte[new])[np.cumsum(new) - 1]
            depth += 1
        self.base, self.check, self.accept = (x[:self.end + 256] for x in (self.base, self.check, self.accept))

    def _place(self, parents: np.ndarray, bytes_: np.ndarray) -> np.ndarray:
        """States for the children of some states, given in runs of the same parent."""
        first = np.flatnonzero(np.diff(parents, prepend=-1))
        sizes = np.diff(np.append(first, len(parents)))
        states = np.zeros(len(parents), np.int64)
        self.used += len(parents)
        self._grow(2 * self.used + 256)
        left = np.flatnonzero(sizes <= FEW)
        for _ in range(TRIES):
            kids = np.repeat(first[left] - np.cumsum(sizes[left]) + sizes[left], sizes[left]) + np.arange(sizes[left].sum())
            of = np.repeat(np.arange(len(left)), sizes[left])
            at = self.draws.integers(1, self.end - 255, len(left))[of] + bytes_[kids]
            clash = np.ones(len(at), bool)
            clash[np.unique(at, return_index=True)[1]] = False
            clash |= self.check[at] >= 0
            bad = np.bincount(of[clash], minlength=len(left)) > 0
            good = ~bad[of]
            self._set(parents[kids[good]], at[good], bytes_[kids[good]])
            states[kids[good]] = at[good]
            left = left[bad]
            if not len(left):
                break
        for k in np.concatenate([np.flatnonzero(sizes > FEW), left]):  # these get room of their own
            run = slice(first[k], first[k] + sizes[k])
            states[run] = self.end + bytes_[run]
            self._grow(self.end + 256)
            self._set(parents[run], states[run], bytes_[run])
        return states

    def _set(self, parents: np.ndarray, states: np.ndarray, bytes_: np.ndarray) -> None:
        self.check[states], self.base[parents] = parents, states - bytes_

    def _grow(self, end: int) -> None:
        self.end = max(self.end, end)
        if self.end + 512 > len(self.check):
            more = self.end + 512
            self.base, self.check, self.accept = (np.concatenate([x, np.full(more, y, np.int32)])
                                                  for x, y in ((self.base, 0), (self.check, -1), (self.accept, -1)))


def find(base: np.ndarray, check: np.ndarray, key: bytes) -> int | None:
    """The state that a string leads to."""
    state = 0
    for byte in key:
        parent, state = state, int(base[state]) + byte
        if check[state] != parent:
            return None
    return state
