"""Wu-Manber search for many byte patterns, run on many stretches of a text at once.

A shift table says for each block of bytes how far the search may jump
because no pattern ends sooner. Where it may not jump, the block's bucket
names the patterns that could end there, and their bytes are compared.
"""

from __future__ import annotations

import numpy as np

#: Bytes of text that one cursor searches.
STRETCH = 2048
#: Log2 of the entries of a shift table.
SLOTS = 20
_MIX = np.uint64(0x9E3779B97F4A7C15)


class _Table:
    """Patterns of at least ``least`` bytes, found by the last block of their first ``least`` bytes."""

    def __init__(self, patterns: list[bytes], numbers: np.ndarray):
        self.numbers = numbers
        self.lengths = np.array([*map(len, patterns)], np.int64)
        self.least = int(self.lengths.min())
        self.block = min(8, self.least)
        self.mask = np.uint64((1 << 8 * self.block) - 1)
        self.data = np.frombuffer(b"".join(patterns) + bytes(8), np.uint8)
        self.starts = np.cumsum(self.lengths) - self.lengths
        reach = self.least - self.block
        self.shift = np.full(1 << SLOTS, reach + 1, np.int32)
        blocks = _blocks(self.data)
        for at in range(reach + 1):  # later blocks allow shorter jumps and overwrite the rest
            self.shift[self._slot(blocks[self.starts + at] & self.mask)] = reach - at
        ends = blocks[self.starts + reach] & self.mask
        self.bucket = np.argsort(ends, kind="stable")
        self.ends = ends[self.bucket]

    @staticmethod
    def _slot(blocks: np.ndarray) -> np.ndarray:
        return (blocks * _MIX >> np.uint64(64 - SLOTS)).astype(np.int64)

    def search(self, text: np.ndarray, blocks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Start and pattern number of every occurrence; ``text`` has eight more bytes than it counts."""
        size, reach = len(text) - 8, self.least - self.block
        at = np.arange(reach, size - self.block + 1, STRETCH)
        limit = np.minimum(at + STRETCH, size - self.block + 1)
        stops = []
        while len(at):
            jump = self.shift[self._slot(blocks[at] & self.mask)]
            stops.append(at[jump == 0])
            at = at + np.maximum(jump, 1)
            on = at < limit
            at, limit = at[on], limit[on]
        stop = np.concatenate(stops) if stops else np.zeros(0, np.int64)
        ending = blocks[stop] & self.mask
        low, high = np.searchsorted(self.ends, ending), np.searchsorted(self.ends, ending, "right")
        counts = high - low
        first = np.repeat(low - np.cumsum(counts) + counts, counts)
        which = self.bucket[first + np.arange(counts.sum())]
        start = np.repeat(stop - reach, counts)
        fits = start + self.lengths[which] <= size
        return self._confirm(text, start[fits], which[fits])

    def _confirm(self, text: np.ndarray, start: np.ndarray, which: np.ndarray):
        """Compare whole patterns, those of one length together."""
        right = np.zeros(len(start), bool)
        lengths = self.lengths[which]
        order = np.argsort(lengths, kind="stable")
        for group in np.split(order, np.flatnonzero(np.diff(lengths[order])) + 1):
            if len(group):
                length = int(lengths[group[0]])
                for part in np.array_split(group, 1 + len(group) * length // (4 << 20)):
                    column = np.arange(length)
                    right[part] = (text[start[part][:, None] + column]
                                   == self.data[self.starts[which[part]][:, None] + column]).all(axis=1)
        return start[right], self.numbers[which[right]]


def _blocks(data: np.ndarray) -> np.ndarray:
    """The eight bytes from each position on as one number."""
    return np.ndarray((len(data) - 7,), "<u8", data, strides=(1,))


class MultiSearch:
    """Finds all occurrences of all patterns; short patterns have tables of their own, so that long jumps stay."""

    def __init__(self, patterns: list[bytes]):
        lengths = np.array([*map(len, patterns)], np.int64)
        self.tables = []
        for low, high in ((1, 12), (12, 32), (32, 1 << 62)):
            numbers = np.flatnonzero((lengths >= low) & (lengths < high))
            if len(numbers):
                self.tables.append(_Table([patterns[i] for i in numbers], numbers))

    def search(self, text: bytes) -> tuple[np.ndarray, np.ndarray]:
        """Starts and pattern numbers of all occurrences, overlapping ones included."""
        data = np.frombuffer(text + bytes(8), np.uint8)
        found = [table.search(data, _blocks(data)) for table in self.tables]
        if not found:
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        return np.concatenate([s for s, _ in found]), np.concatenate([n for _, n in found])
