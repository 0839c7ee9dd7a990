"""Rearranging texts for fill-in-the-middle training.

A text is cut after two of its units (a word with the white space before it),
and the piece between the cuts moves to the end, so that a model learns to
fill gaps. Where the cuts fall in a text is looked up in a Fenwick tree over
blocks of fixed size: it holds how many units end in a block and how many
characters begin there, binary lifting descends to the block in which a unit
ends, and only this block is searched for the place.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.llm.texts import add_columns, read_documents

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
BLOCK = 4096  # bytes
_SPACE = np.isin(np.arange(256), [32, *range(9, 14)])


class CutIndex:
    """Finds the place after any number of a text's units; the text is given as UTF-8."""

    def __init__(self, raw: bytes, block: int = BLOCK):
        data, self.block = np.frombuffer(raw, np.uint8), block
        space = _SPACE[data]
        # A unit ends where white space follows, and at the end of the text.
        self.ends = np.append(~space[:-1] & space[1:], [True] * (len(data) > 0))
        self.begins = data & 0xC0 != 0x80
        starts = np.arange(0, len(data), block)
        self.tree = np.zeros((len(starts) + 1, 2), np.int64)
        if len(starts):
            self.tree[1:] = np.stack([np.add.reduceat(x, starts, dtype=np.int64) for x in (self.ends, self.begins)], 1)
        self.units = int(self.ends.sum())
        step = 1
        while 2 * step < len(self.tree):  # every node adds the one that covers the first half of its blocks
            whole = self.tree[2 * step::2 * step]
            whole += self.tree[step::2 * step][:len(whole)]
            step *= 2

    def after(self, units: int) -> tuple[int, int]:
        """Where the text's first ``units`` units end, in bytes and in characters."""
        if not units:
            return 0, 0
        at, characters, step = 0, 0, 1 << len(self.tree).bit_length()
        while step:
            if at + step < len(self.tree) and self.tree[at + step, 0] < units:
                at += step
                units -= int(self.tree[at, 0])
                characters += int(self.tree[at, 1])
            step >>= 1
        start = at * self.block
        stop = start + int(np.flatnonzero(self.ends[start:start + self.block])[units - 1]) + 1
        return stop, characters + int(self.begins[start:stop].sum())


def rearrange(raw: bytes, draws: list[int] | None, rate: int, suffix_first: int) -> tuple:
    """Units, form, characters of prefix and middle, and the rearranged text; see ``fill_in_middle``."""
    index = CutIndex(raw)
    if not raw or draws is None or draws[2] % 100 >= rate or any(mark.encode() in raw for mark in (PREFIX, SUFFIX, MIDDLE)):
        return index.units, "plain", None, None, raw
    (one, first), (two, second) = (index.after(k) for k in sorted(draw % (index.units + 1) for draw in draws[:2]))
    pieces = [(PREFIX, raw[:one]), (SUFFIX, raw[two:])]
    form = "spm" if draws[3] % 100 < suffix_first else "psm"
    pieces = [*(reversed(pieces) if form == "spm" else pieces), (MIDDLE, raw[one:two])]
    return index.units, form, first, second - first, b"".join(mark.encode() + piece for mark, piece in pieces)


def fill_in_middle(df: DataFrame, row_id: str, text: str, out: str = "rearranged", seed: int = 42,
                   rate: int = 50, suffix_first: int = 80) -> DataFrame:
    """Add ``out`` with ``rate`` percent of the texts rearranged; also ``n``, ``form``, ``prefix_chars`` and ``middle_chars``.

    ``form`` is ``psm`` (prefix, suffix, middle), ``spm`` (suffix, prefix,
    middle; ``suffix_first`` percent of the rearranged texts) or ``plain``.
    Cuts and form are drawn from a hash of seed and row id, so they don't
    depend on how the rows are dealt out, and repeated rows get the same ones.
    Plain stay: empty texts, null texts (which become empty), texts that hold
    a mark themselves, and rows without id. Columns of these names are replaced.
    """
    def work(texts: pa.Array, digests: pa.Array) -> list:
        made = []
        for raw, digest in zip(texts.cast(pa.binary()).to_pylist(), digests.to_pylist()):
            draws = [int(digest[i:i + 8], 16) for i in range(0, 32, 8)] if digest else None
            made.append(rearrange(raw or b"", draws, rate, suffix_first))
        *columns, results = map(list, zip(*made))
        return [*columns, pa.array(results, pa.binary())]

    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.col(f"`{row_id}`").cast("string")).cast("binary"), 256)
    return add_columns(df, text, lambda: work, f"n bigint, form string, prefix_chars bigint, middle_chars bigint, `{out}` string",
                       beside=(digest,))


def restored(rearranged: str, form: str) -> Column:
    """The original text, from a rearranged one and its form alone."""
    moved, kind = F.col(rearranged), F.col(form)
    body, middle = (F.split_part(moved, F.lit(MIDDLE), F.lit(i)) for i in (1, 2))
    first, second = (F.split_part(F.substring(body, len(PREFIX) + 1, 2**31 - 1), F.when(kind == "psm", SUFFIX).otherwise(PREFIX), F.lit(i))
                     for i in (1, 2))
    return (F.when(kind == "psm", F.concat(first, middle, second))
            .when(kind == "spm", F.concat(second, middle, first)).otherwise(moved))


def document_infilling(spark: SparkSession, folder: str) -> DataFrame:
    """Every document prepared for fill-in-the-middle training, as digests, with the text read back from the result."""
    made = fill_in_middle(read_documents(spark, folder).select("doc_id", "text"), "doc_id", "text")
    digest = lambda text: F.sha2(text.cast("binary"), 256)
    return made.select("doc_id", "n", "form", "prefix_chars", "middle_chars", digest(F.col("rearranged")).alias("output_sha256"),
                       digest(restored("rearranged", "form")).alias("restored_sha256"))
