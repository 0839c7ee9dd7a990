"""A minimal acyclic transducer from byte strings to lists of token ids.

Words share prefixes and suffixes in one automaton. Every edge carries the
number of words that sort before those reached through it, so the sum along a
path is the word's rank, and the rank points to the word's ids. The whole
structure is one flat file of 64-bit integers that each worker memory-maps.
"""

from __future__ import annotations

import mmap
from array import array
from collections.abc import Iterable, Sequence

import numpy as np


def write_lexicon(path: str, entries: Iterable[tuple[bytes, Sequence[int]]]) -> None:
    """Compile ``(word, ids)`` entries, sorted by word without repeats, into ``path``."""
    nodes: list[tuple[bool, dict[int, int]]] = []
    register: dict[tuple, int] = {}
    # The unfinished path: for each letter of the last word a state that may still grow.
    open_states: list[list] = [[False, {}]]
    last = b""
    starts, ids = [0], []

    def close(depth: int) -> None:
        while len(open_states) > depth + 1:
            final, edges = open_states.pop()
            key = (final, *edges.items())
            if key not in register:
                register[key] = len(nodes)
                nodes.append((final, edges))
            open_states[-1][1][last[len(open_states) - 1]] = register[key]

    for word, word_ids in entries:
        shared = next((i for i, (a, b) in enumerate(zip(last, word)) if a != b), min(len(last), len(word)))
        close(shared)
        open_states.extend([False, {}] for _ in range(len(word) - shared))
        open_states[-1][0] = True
        last = word
        ids.extend(word_ids)
        starts.append(len(ids))
    close(0)
    nodes.append((open_states[0][0], open_states[0][1]))

    below = [0] * len(nodes)  # targets are registered before the states that point to them
    keys, targets, skips = array("q"), array("q"), array("q")
    for state, (final, edges) in enumerate(nodes):
        count = int(final)
        for letter in sorted(edges):
            keys.append(state << 8 | letter)
            targets.append(edges[letter])
            skips.append(count)
            count += below[edges[letter]]
        below[state] = count
    finals = array("q", (int(final) for final, _ in nodes))
    with open(path, "wb") as out:
        parts = [keys, targets, skips, finals, array("q", starts), array("q", ids)]
        array("q", map(len, parts)).tofile(out)
        for part in parts:
            part.tofile(out)


class Lexicon:
    """Read side of a compiled lexicon; pages are shared by all workers of a machine."""

    def __init__(self, path: str):
        with open(path, "rb") as file:
            cells = np.frombuffer(mmap.mmap(file.fileno(), 0, access=mmap.ACCESS_READ), np.int64)
        ends = 6 + np.cumsum(cells[:6])
        self._keys, self._targets, self._skips, self._finals, self.starts, self.ids = np.split(cells[6:], ends[:5] - 6)

    def ranks(self, data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Ranks of the words ``data[start:start + length]``, -1 for those not in the lexicon.

        All words advance through the automaton together, one letter a step.
        """
        found = np.full(len(starts), -1, np.int64)
        if not len(self._keys):
            return found
        words = np.arange(len(starts))
        state, rank = np.full(len(starts), len(self._finals) - 1), np.zeros(len(starts), np.int64)
        step = 0
        while len(words):
            over = lengths[words] == step
            done = over & (self._finals[state] == 1)
            found[words[done]] = rank[done]
            words, state, rank = words[~over], state[~over], rank[~over]
            key = state << 8 | data[starts[words] + step]
            edge = np.minimum(np.searchsorted(self._keys, key), len(self._keys) - 1)
            on = self._keys[edge] == key
            words, edge = words[on], edge[on]
            state, rank = self._targets[edge], rank[on] + self._skips[edge]
            step += 1
        return found
