"""Splitting texts into the words of byte-level BPE vocabularies, for many texts at once.

The rule is the public one of such vocabularies: contractions ('s 't 're 've
'm 'll 'd), runs of letters, of numbers or of other characters, each with one
space before it, and white space. It is stated here on arrays of character
classes instead of a regular expression, which takes a tenth of the time.
"""

from __future__ import annotations

import unicodedata
from functools import lru_cache

import numpy as np

SPACE, LETTER, NUMBER, OTHER = range(4)
#: Contractions by their second and third letter.
SHORT = [ord(c) for c in "stmd"]
LONG = [(ord(a), ord(b)) for a, b in ("re", "ve", "ll")]
#: Words of more characters than this are never put into a lexicon.
LONGEST = 64


@lru_cache(1)
def character_classes() -> np.ndarray:
    """The class of every code point."""
    table = np.full(0x110000, OTHER, np.uint8)
    for start in range(0, 0x110000, 0x10000):
        names = "".join(unicodedata.category(chr(c))[0] for c in range(start, start + 0x10000))
        major = np.frombuffer(names.encode(), np.uint8)
        for letter, kind in (("L", LETTER), ("N", NUMBER), ("Z", SPACE)):
            table[start:start + 0x10000][major == ord(letter)] = kind
    table[9:14], table[0x85] = SPACE, SPACE  # tab to carriage return, next line
    return table


@lru_cache(1)
def _weights() -> np.ndarray:
    return np.random.default_rng(7).integers(1, 1 << 63, LONGEST, np.uint64) * np.uint64(2) + np.uint64(1)


def _far_weights(place: np.ndarray) -> np.ndarray:
    """Odd weights of places from LONGEST on, a different one for each."""
    x = place.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    x = (x ^ x >> np.uint64(30)) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ x >> np.uint64(27)) * np.uint64(0x94D049BB133111EB)
    return (x ^ x >> np.uint64(31)) | np.uint64(1)


class Words:
    """The words of some texts, in order: starts and lengths in ``text``, a 64-bit hash of each."""

    def __init__(self, texts: list[str]):
        self.text = "".join(texts)
        points = np.frombuffer(self.text.encode("utf-32-le", "surrogatepass"), np.uint32)
        ends = np.cumsum([0, *map(len, texts)])
        self.starts = self._split(points, ends)
        self.lengths = np.diff(self.starts, append=len(points))
        #: Index of each text's first word, and the number of words.
        self.bounds = np.searchsorted(self.starts, ends)
        self.hashes = self._hash(points)

    @staticmethod
    def _split(points: np.ndarray, ends: np.ndarray) -> np.ndarray:
        if not len(points):
            return np.zeros(0, np.int64)
        kind = character_classes()[points]
        last = np.zeros(len(points) + 1, bool)  # last[i]: the text ends before i
        last[ends] = True
        space = kind == SPACE
        start = np.ones(len(points), bool)
        start[1:] = kind[1:] != kind[:-1]
        # The last white space before a word stands alone, and a plain space joins the word.
        alone = np.zeros(len(points), bool)
        alone[:-1] = space[:-1] & ~space[1:] & ~last[1:-1]
        joins = np.zeros(len(points), bool)
        joins[1:] = alone[:-1] & (points[:-1] == 32)
        start = (start | alone) & ~joins | last[:-1]
        mark = np.flatnonzero((points == 39) & start)
        if len(mark):
            after = np.append(points, [0, 0, 0])
            after_end = np.append(last, [True, True])
            first, second = after[mark + 1], after[mark + 2]
            short = np.isin(first, SHORT) & ~after_end[mark + 1]
            long = np.zeros(len(mark), bool)
            for a, b in LONG:
                long |= (first == a) & (second == b)
            long &= ~after_end[mark + 1] & ~after_end[mark + 2]
            start[mark[short | long] + 1] = False
            rest = np.concatenate([mark[short] + 2, mark[long] + 3])
            start[rest[rest < len(start)]] = True
        return np.flatnonzero(start)

    def _hash(self, points: np.ndarray) -> np.ndarray:
        if not len(self.starts):
            return np.zeros(0, np.uint64)
        place = np.arange(len(points), dtype=np.int32)
        place -= np.repeat(self.starts.astype(np.int32), self.lengths)
        far = np.flatnonzero(place >= LONGEST)
        mixed = _weights()[place % LONGEST]
        mixed[far] = _far_weights(place[far])
        mixed *= points + np.uint64(1)
        mixed ^= mixed >> np.uint64(31)
        return np.add.reduceat(mixed, self.starts) + self.lengths.astype(np.uint64)

    def word(self, i: int) -> bytes:
        at = self.starts[i]
        return self.text[at:at + self.lengths[i]].encode("utf-8", "replace")
