"""Byte-level BPE encoding and decoding with a compiled lexicon of frequent words.

Spark counts the words of all texts. The frequent ones are encoded once and
compiled into a memory-mapped transducer (``lexicon.py``); workers look words
up there and merge all others exactly, by the vocabulary's merge ranks. The
ids equal those of the public ``tokenizers`` library for the same file.
"""

from __future__ import annotations

import heapq
import json
import os
import tempfile
import uuid
from collections import Counter

import numpy as np
import pyarrow as pa
import regex
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.llm.lexicon import Lexicon, write_lexicon
from starloom.llm.pretokens import LONGEST, Words
from starloom.llm.texts import add_columns, read_documents, slices

#: Words in the compiled lexicon, and so an upper bound of what reaches the driver.
LEXICON_WORDS = 65_536
#: Words that a worker remembers before it starts anew.
REMEMBERED_WORDS = 400_000
NO_MERGE = np.int64(1) << 40


def _letters() -> dict[str, int]:
    """Byte values of the printable letters that vocabulary files write them with."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    other = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(other)}


class Vocabulary:
    """Tokens, merge ranks and special strings of a byte-level BPE file (JSON text)."""

    def __init__(self, text: str):
        spec, letters = json.loads(text), _letters()
        ids = spec["model"]["vocab"]
        self.special = {t["content"]: t["id"] for t in spec.get("added_tokens", [])}
        self.tokens = [b""] * (1 + max([*ids.values(), *self.special.values()]))
        for token, number in ids.items():
            if all(c in letters for c in token):
                self.tokens[number] = bytes(letters[c] for c in token)
        for token, number in self.special.items():
            self.tokens[number] = token.encode()
        self.first = np.zeros(256, np.int64)
        for letter, value in letters.items():
            self.first[value] = ids[letter]
        self.merges: dict[tuple[int, int], tuple[int, int]] = {}
        for rank, pair in enumerate(spec["model"]["merges"]):
            a, b = pair.split(" ") if isinstance(pair, str) else pair
            self.merges.setdefault((ids[a], ids[b]), (rank, ids[a + b]))
        pairs = np.array([a << 32 | b for a, b in self.merges], np.int64)
        order = np.argsort(pairs)
        self._pairs = pairs[order]
        self._ranks, self._joined = np.array([*self.merges.values()], np.int64)[order].T.copy()
        # Where each first token's pairs begin, and one bit for each hashed pair: most pairs have no merge.
        self._known = np.zeros(1 << 22, bool)
        self._known[self._slot(self._pairs)] = True
        self.special_split = (regex.compile("(" + "|".join(map(regex.escape, sorted(
            self.special, key=len, reverse=True))) + ")") if self.special else None)

    @staticmethod
    def _slot(pairs: np.ndarray) -> np.ndarray:
        return ((pairs >> 32) * 40_503 ^ pairs * 69_069) & ((1 << 22) - 1)

    def merge(self, word: bytes) -> list[int]:
        """Token ids of one word: the pair of lowest rank is joined first, the leftmost of equals.

        A heap over a linked list, so that very long words take n log n steps.
        """
        parts = self.first[np.frombuffer(word, np.uint8)].tolist()
        after, before = [*range(1, len(parts)), -1], [*range(-1, len(parts) - 1)]
        alive, heap = [True] * len(parts), []

        def offer(i: int, j: int) -> None:
            if i >= 0 and j >= 0 and (found := self.merges.get((parts[i], parts[j]))):
                heapq.heappush(heap, (*found, i, parts[i], parts[j]))

        for i in range(len(parts) - 1):
            offer(i, i + 1)
        while heap:
            _, joined, i, a, b = heapq.heappop(heap)
            j = after[i]
            if not alive[i] or parts[i] != a or j < 0 or parts[j] != b:
                continue
            parts[i], alive[j], after[i] = joined, False, after[j]
            if after[j] >= 0:
                before[after[j]] = i
            offer(before[i], i)
            offer(i, after[i])
        return [p for p, a in zip(parts, alive) if a]

    def merge_all(self, data: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of many words that stand in ``data`` one after another, and the number for each.

        Every round joins one pair in each word that still has one, by the same rule as ``merge``.
        """
        parts, word = self.first[data], np.repeat(np.arange(len(lengths)), lengths)
        done_parts, done_words = [], []
        while len(parts):
            starts = np.flatnonzero(np.diff(word, prepend=-1))
            rank = np.full(len(parts), NO_MERGE)
            pair = parts[:-1] << 32 | parts[1:]
            maybe = np.flatnonzero(self._known[self._slot(pair)] & (word[1:] == word[:-1]))
            at = np.minimum(np.searchsorted(self._pairs, pair[maybe]), len(self._pairs) - 1)
            hit = self._pairs[at] == pair[maybe]
            rank[maybe[hit]] = self._ranks[at[hit]] << 20 | at[hit]
            best = np.repeat(np.minimum.reduceat(rank, starts), np.diff(starts, append=len(parts)))
            over = best == NO_MERGE
            if over.any():
                done_parts.append(parts[over])
                done_words.append(word[over])
            join = np.flatnonzero((rank == best) & ~over)
            join = join[np.diff(word[join], prepend=-1) != 0]
            parts[join] = self._joined[rank[join] & ((1 << 20) - 1)]
            over[join + 1] = True
            parts, word = parts[~over], word[~over]
        if not done_parts:
            return np.zeros(0, np.int64), np.zeros(len(lengths), np.int64)
        words = np.concatenate(done_words)
        return (np.concatenate(done_parts)[np.argsort(words, kind="stable")],
                np.bincount(words, minlength=len(lengths)))


def _ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Indices start, start + 1, ... of every range, one after another."""
    shift = starts - np.cumsum(lengths) + lengths
    return np.repeat(shift, lengths) + np.arange(lengths.sum())


class Encoder:
    """Encodes texts into token ids; remembers words by their 64-bit hash."""

    def __init__(self, vocabulary: Vocabulary, lexicon: Lexicon | None = None):
        self.vocabulary, self.lexicon = vocabulary, lexicon
        self._forget()

    def _forget(self) -> None:
        self.known = np.zeros(0, np.uint64)
        self.starts = self.lengths = np.zeros(0, np.int64)
        self.pool = np.zeros(0, np.uint32)

    def _learn(self, words: Words, new: np.ndarray) -> None:
        """Add the ids of the words with the indices ``new``."""
        spelt = [words.word(i) for i in new]
        data, lengths = np.frombuffer(b"".join(spelt), np.uint8), np.array([*map(len, spelt)], np.int64)
        starts = np.cumsum(lengths) - lengths
        ids, counts = [], np.zeros(len(new), np.int64)
        rank = self.lexicon.ranks(data, starts, lengths) if self.lexicon else np.full(len(new), -1)
        listed, long = np.flatnonzero(rank >= 0), np.flatnonzero((rank < 0) & (lengths > 4 * LONGEST))
        if len(listed):
            first = self.lexicon.starts[rank[listed]]
            counts[listed] = self.lexicon.starts[rank[listed] + 1] - first
            ids.append(self.lexicon.ids[_ranges(first, counts[listed])])
        for i in long:
            ids.append(np.array(self.vocabulary.merge(spelt[i]), np.int64))
            counts[i] = len(ids[-1])
        rest = np.flatnonzero((rank < 0) & (lengths <= 4 * LONGEST))
        merged, counts[rest] = self.vocabulary.merge_all(data[_ranges(starts[rest], lengths[rest])], lengths[rest])
        order = np.concatenate([listed, long, rest])
        begin = np.zeros(len(new), np.int64)
        begin[order] = len(self.pool) + np.cumsum(counts[order]) - counts[order]
        self.pool = np.concatenate([self.pool, *ids, merged]).astype(np.uint32)
        known = np.concatenate([self.known, words.hashes[new]])
        by = np.argsort(known, kind="stable")
        self.known = known[by]
        self.starts = np.concatenate([self.starts, begin])[by]
        self.lengths = np.concatenate([self.lengths, counts])[by]

    def encode(self, texts: list[str]) -> pa.Array:
        """Packed little-endian 32-bit ids of each text."""
        words = Words(texts)
        distinct, first, inverse = np.unique(words.hashes, return_index=True, return_inverse=True)
        if len(self.known) > REMEMBERED_WORDS:
            self._forget()
        new = first[~np.isin(distinct, self.known, assume_unique=True)]
        if len(new):
            self._learn(words, new)
        at = np.searchsorted(self.known, distinct)[inverse] if len(distinct) else np.zeros(0, np.int64)
        counts = self.lengths[at]
        ids = self.pool[_ranges(self.starts[at], counts)].astype("<u4")
        ends = 4 * np.append(0, np.cumsum(counts))[words.bounds]
        return pa.Array.from_buffers(pa.large_binary(), len(texts), [
            None, pa.py_buffer(ends.astype(np.int64)), pa.py_buffer(ids)]).cast(pa.binary())

    def __call__(self, texts: list[str | None]) -> pa.Array:
        """The same, with special strings inside the texts as their special tokens."""
        texts, split = [text or "" for text in texts], self.vocabulary.special_split
        marked = [i for i, text in enumerate(texts) if split and split.search(text)]
        if not marked:
            return self.encode(texts)
        packed = self.encode([text if i not in {*marked} else "" for i, text in enumerate(texts)]).to_pylist()
        for i in marked:
            parts = split.split(texts[i])  # every second one is a special string
            plain = iter(self.encode(parts[::2]).to_pylist())
            packed[i] = b"".join(np.array(self.vocabulary.special[part], "<u4").tobytes() if k % 2 else next(plain)
                                 for k, part in enumerate(parts))
        return pa.array(packed, pa.binary())


def frequent_words(df: DataFrame, text: str, limit: int = LEXICON_WORDS) -> DataFrame:
    """The most frequent words of all texts, as ``(word, n)``, at most ``limit`` rows.

    A word with a share of 1/limit of all words has that share in at least
    one run of texts, so only words that are rarer in each run are left out.
    """
    def count(batches):
        seen: Counter = Counter()
        for batch in batches:
            for part in slices(batch, 0):
                words = Words([value or "" for value in part.column(0).to_pylist()])
                _, first, counts = np.unique(words.hashes, return_index=True, return_counts=True)
                often = (counts >= max(2, len(words.hashes) / limit)) & (words.lengths[first] <= LONGEST)
                for i, n in zip(first[often].tolist(), counts[often].tolist()):
                    seen[words.word(i)] += n
        yield pa.RecordBatch.from_arrays([pa.array(seen.keys(), pa.binary()),
                                          pa.array(seen.values(), pa.int64())], names=["word", "n"])

    counted = df.select(F.col(f"`{text}`").alias("_value")).mapInArrow(count, "word binary, n bigint")
    return counted.groupBy("word").agg(F.sum("n").alias("n")).orderBy(F.desc("n"), "word").limit(limit)


def encode(df: DataFrame, text: str, tokenizer_file: str, out: str = "token_ids",
           drop: tuple[str, ...] = ()) -> DataFrame:
    """Add ``out``: the text's token ids, packed as little-endian unsigned 32-bit integers.

    Special strings of the vocabulary inside a text become their special
    token. Null and empty texts have no ids (an empty binary). All other
    columns stay, but for those in ``drop`` and one already named ``out``.
    """
    context = df.sparkSession.sparkContext
    with open(tokenizer_file, encoding="utf-8") as file:
        spec = file.read()
    vocabulary = Vocabulary(spec)
    words = sorted(bytes(row.word) for row in frequent_words(df, text).collect())
    name = f"lexicon-{uuid.uuid4().hex}"
    path = os.path.join(tempfile.mkdtemp(prefix="starloom-lexicon-"), name)
    ids, counts = vocabulary.merge_all(np.frombuffer(b"".join(words), np.uint8), np.array([*map(len, words)], np.int64))
    write_lexicon(path, zip(words, np.split(ids, np.cumsum(counts)[:-1]) if words else []))
    context.addFile(path)  # executors fetch a copy, and their workers share its pages
    shared = context.broadcast(spec)

    def prepare():
        encoder = Encoder(Vocabulary(shared.value), Lexicon(SparkFiles.get(name)))
        return lambda values: [encoder(values.to_pylist())]

    return add_columns(df, text, prepare, f"{out} binary", drop)


def decode(df: DataFrame, ids: str, tokenizer_file: str, out: str = "decoded",
           drop: tuple[str, ...] = ()) -> DataFrame:
    """Add ``out``: the text that packed token ids stand for, special tokens included.

    Null gives an empty text; bytes that aren't UTF-8 become replacement characters.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        shared = df.sparkSession.sparkContext.broadcast(file.read())

    def prepare():
        tokens = Vocabulary(shared.value).tokens
        lengths = np.array([*map(len, tokens)], np.int64)
        starts, letters = np.cumsum(lengths) - lengths, np.frombuffer(b"".join(tokens), np.uint8)

        def texts(values):
            packed = [value or b"" for value in values.to_pylist()]
            numbers = np.frombuffer(b"".join(packed), "<u4")
            data = letters[_ranges(starts[numbers], lengths[numbers])].tobytes()
            ends = np.append(0, np.cumsum(lengths[numbers]))[np.cumsum([0, *map(len, packed)]) // 4].tolist()
            return [[data[a:b].decode("utf-8", "replace") for a, b in zip(ends, ends[1:])]]
        return texts

    return add_columns(df, ids, prepare, f"{out} string", drop)


def token_digests(spark: SparkSession, folder: str, tokenizer_file: str | None = None) -> DataFrame:
    """Encode and decode every document: token count, digest of the ids, digest of the decoded text."""
    path = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    documents = read_documents(spark, folder).select("doc_id", "text")
    decoded = decode(encode(documents, "text", path, drop=("text",)), "token_ids", path)
    return decoded.select("doc_id", (F.octet_length("token_ids") / 4).cast("bigint").alias("n_tokens"),
                          F.sha2("token_ids", 256).alias("ids_sha256"),
                          F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))
