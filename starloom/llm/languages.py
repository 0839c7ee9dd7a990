"""Naming a text's language by prediction by partial matching.

For every language a tree of byte contexts of up to four bytes says how often
each byte followed. A byte is coded by its share in the longest context that it
was seen in; for every longer one in which it wasn't, an escape is paid, and
what that context would have led to is excluded from the shorter one. So each
tree gives a proper distribution over the next byte, and a text's code length
in bits. The statistics are gathered from all labelled texts and then frozen;
a text belongs to the language that codes it in the fewest bits.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starloom.llm.texts import add_columns, read_documents, slices

CONTEXT = 4  # bytes
#: Languages that are learnt (those with most texts), and entries of each length that their trees hold together.
LANGUAGES = 32
ENTRIES = 1 << 18
#: ASCII letters in lower case; other ASCII characters part words.
FOLDED = bytes(b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b >= 128 else 32 for b in range(256))


def read_bytes(texts: list[bytes | None]) -> tuple[np.ndarray, np.ndarray]:
    """Every byte of the folded texts with the four before it, as one number, and each text's number of bytes."""
    folded = [b" ".join(text.translate(FOLDED).split()) if text else b"" for text in texts]
    sizes = np.array([*map(len, folded)], np.int64)
    data = np.frombuffer(b" " * 7 + (b" " * CONTEXT).join(folded), np.uint8)
    at = np.arange(sizes.sum()) + np.repeat(np.arange(len(folded)) * CONTEXT, sizes)
    return np.ndarray((max(0, len(data) - 7),), ">u8", data, strides=(1,))[at] & np.uint64((1 << 8 * CONTEXT + 8) - 1), sizes


def _shorter(grams: np.ndarray, size: int) -> np.ndarray:
    return grams & np.uint64((1 << 8 * size) - 1)


def _find(keys: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each value stands in the sorted keys, and whether it is there."""
    if not len(keys):
        return np.zeros(len(wanted), np.int64), np.zeros(len(wanted), bool)
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return at, keys[at] == wanted


class ContextTree:
    """The frozen statistics of one language: probabilities of bytes seen in each context, and of escapes."""

    def __init__(self, counts: dict[int, tuple[np.ndarray, np.ndarray]]):
        """``counts`` holds for each length, from 1 up, the sorted byte strings seen and how often."""
        self.seen, self.escapes = {}, {}
        for size in sorted(counts):
            grams, count = counts[size]
            contexts, first, kinds = np.unique(grams >> np.uint64(8), return_index=True, return_counts=True)
            if not len(grams):
                continue
            total = np.add.reduceat(count, first)
            # What the shorter context gives to bytes that were never seen in this one.
            rest = np.maximum(1 - np.add.reduceat(self.probability(_shorter(grams, size - 1), size - 1), first), 1e-12)
            self.seen[size] = grams, count / np.repeat(total + kinds, kinds)
            self.escapes[size] = contexts, kinds / (total + kinds) / rest

    def probability(self, grams: np.ndarray, size: int) -> np.ndarray:
        """How likely the last byte of each string is after those before it."""
        if not size:
            return np.full(len(grams), 1 / 256)
        found = self.escape(grams >> np.uint64(8), size)
        if size in self.seen:
            at, there = _find(self.seen[size][0], grams)
            found[there] = self.seen[size][1][at[there]]
            found[~there] *= self.probability(_shorter(grams[~there], size - 1), size - 1)
            return found
        return found * self.probability(_shorter(grams, size - 1), size - 1)

    def escape(self, contexts: np.ndarray, size: int) -> np.ndarray:
        """The factor that leads from each context to the next shorter one; 1 for contexts never seen."""
        factor = np.ones(len(contexts))
        if size in self.escapes:
            at, there = _find(self.escapes[size][0], contexts)
            factor[there] = self.escapes[size][1][at[there]]
        return factor


@dataclass
class Languages:
    """Code lengths under all languages at once, so that a text is looked up only once."""

    names: list[str]
    #: For each length the strings seen in any language, and the bits of their last byte by language.
    bits: dict[int, tuple[np.ndarray, np.ndarray]] = field(default_factory=dict)
    #: For each length the contexts of these strings, and the bits of their escapes by language.
    escapes: dict[int, tuple[np.ndarray, np.ndarray]] = field(default_factory=dict)

    @classmethod
    def of(cls, trees: dict[str, ContextTree]) -> Languages:
        made = cls(sorted(trees))
        for size in range(1, CONTEXT + 2):
            grams = [trees[name].seen[size][0] for name in made.names if size in trees[name].seen]
            if grams:
                grams = np.unique(np.concatenate(grams))
                contexts = np.unique(grams >> np.uint64(8))
                made.bits[size] = grams, np.stack([-np.log2(trees[n].probability(grams, size)) for n in made.names]).astype(np.float32)
                made.escapes[size] = contexts, np.stack([-np.log2(trees[n].escape(contexts, size)) for n in made.names]).astype(np.float32)
        return made

    def code_lengths(self, texts: list[bytes | None]) -> np.ndarray:
        """Bits of every text (columns) under every language (rows)."""
        grams, sizes = read_bytes(texts)
        owner = np.repeat(np.arange(len(texts)), sizes)
        total = np.zeros((len(self.names), len(texts)))
        for size in range(CONTEXT + 1, 0, -1):
            if size in self.bits:
                at, there = _find(self.bits[size][0], grams)
                for bits, row in zip(self.bits[size][1], total):
                    row += np.bincount(owner[there], bits[at[there]], len(texts))
                grams, owner = grams[~there], owner[~there]
                at, there = _find(self.escapes[size][0], grams >> np.uint64(8))
                for bits, row in zip(self.escapes[size][1], total):
                    row += np.bincount(owner[there], bits[at[there]], len(texts))
            grams = _shorter(grams, size - 1)
        return total + 8 * np.bincount(owner, minlength=len(texts))


def byte_counts(df: DataFrame, text: str, language: str) -> DataFrame:
    """How often each string of one to five bytes occurs in each language: ``(language, size, gram, n)``."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, 1):
                names = np.array(part.column(0).to_pylist(), object)
                raw = part.column(1).cast(pa.binary()).to_pylist()
                for name in sorted(set(names)):
                    grams, counts = np.unique(read_bytes([raw[i] for i in np.flatnonzero(names == name)])[0], return_counts=True)
                    yield pa.RecordBatch.from_arrays([pa.array([name] * len(grams), pa.string()), pa.array(grams.astype(np.int64)),
                                                      pa.array(counts.astype(np.int64))], names=["language", "gram", "n"])

    longest = (df.select(F.col(language).alias("language"), F.col(text).alias("text")).where("language is not null and text is not null")
               .mapInArrow(count, "language string, gram bigint, n bigint").groupBy("language", "gram").agg(F.sum("n").alias("n")))
    return (longest.select("language", "n", "gram", F.explode(F.sequence(F.lit(1), F.lit(CONTEXT + 1))).alias("size"))
            .groupBy("language", "size", F.expr("gram & (shiftleft(1L, 8 * size) - 1)").alias("gram")).agg(F.sum("n").alias("n")))


def learn(df: DataFrame, text: str, language: str, languages: int = LANGUAGES, entries: int = ENTRIES) -> Languages:
    """Learn from all texts with a language; null texts and languages are left out.

    The model's size is bounded: of more than ``languages`` languages, those
    with most texts are learnt, and each gets an equal part of ``entries``
    strings of each length, the most frequent ones. Rarer strings are coded by
    shorter contexts. Without labelled texts no language is known.
    """
    texts = df.where(F.col(language).isNotNull() & F.col(text).isNotNull()).groupBy(F.col(language).alias("language")).count()
    names = [row.language for row in texts.orderBy(F.desc("count"), "language").limit(languages).collect()]
    if not names:
        return Languages([])
    order = Window.partitionBy("language", "size").orderBy(F.desc("n"), "gram")
    kept = (byte_counts(df.where(F.col(language).isin(names)), text, language)
            .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= entries // len(names)).drop("rank").toArrow())
    name, size, gram, n = (kept[c].to_numpy() for c in ("language", "size", "gram", "n"))
    trees = {}
    for one in names:
        counts = {}
        for k in range(1, CONTEXT + 2):
            rows = np.flatnonzero((name == one) & (size == k))
            rows = rows[np.argsort(gram[rows])]
            counts[k] = gram[rows].astype(np.uint64), n[rows]
        trees[one] = ContextTree(counts)
    return Languages.of(trees)


def identify(df: DataFrame, text: str, model: Languages, out: str = "lang_pred", score: str = "score") -> DataFrame:
    """Add ``out``, the most likely language of each whole text, and ``score``, its probability among those learnt.

    Null texts, texts without any letter and all texts of a model without
    languages are ``und``, with score 0. Of equally likely languages the first by name is taken.
    """
    shared = df.sparkSession.sparkContext.broadcast(model)

    def work(texts: pa.Array, lettered: pa.Array) -> list:
        names = shared.value.names
        if not names:
            return [["und"] * len(texts), [0.0] * len(texts)]
        lengths = shared.value.code_lengths(texts.cast(pa.binary()).to_pylist())
        best = lengths.argmin(axis=0)
        sure = 1 / np.exp2(np.maximum(lengths.min(axis=0) - lengths, -1000)).sum(axis=0)
        some = lettered.to_pylist()
        return [[names[b] if s else "und" for b, s in zip(best, some)], np.where(some, sure, 0.0)]

    return add_columns(df, text, lambda: work, f"`{out}` string, `{score}` double",
                       beside=(F.coalesce(F.col(f"`{text}`").rlike(r"\p{L}"), F.lit(False)),))


def held_out() -> F.Column:
    """Whether a document is kept from training: one in three, by the checksum of its id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1, F.lit(False))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Name the language of every document with a model that never saw the held-out third."""
    documents = read_documents(spark, folder)
    model = learn(documents.where(~held_out()), "text", "lang")
    return (identify(documents.select("doc_id", "text"), "text", model)
            .select("doc_id", held_out().alias("held_out"), "lang_pred", "score"))
