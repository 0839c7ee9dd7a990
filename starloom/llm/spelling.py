"""Grouping spelling variants: words that differ in a single character.

Two words are one edit apart exactly if their common prefix and common suffix
together reach the longer one's length minus one. Each word is cut into a few
stretches, and words that agree outside one of these meet there. They stand in
padded matrices of code points, of which blocks of rows are compared with each
other, every row of one with every row of the other.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.operators.keys import reliable_checkpoint

WORD = r"[A-Za-zÀ-ÿ]+"
LEAST_LETTERS, LEAST_COUNT = 7, 2
#: How much more frequent the usual form of a word must be.
RATIO = 10
#: Stretches of a word, rows of a block, and characters that are compared at once.
STRETCHES, BLOCK, AT_ONCE = 4, 16, 1 << 22
#: Groups of more words are split further, by stretches a quarter as long.
CROWDED = 2000


def running_words(df: DataFrame, row_id: str, text: str) -> DataFrame:
    """Every run of letters in the texts as ``(id, word)``, with A-Z in lower case; null texts have none."""
    return (df.select(F.col(row_id).alias("id"), F.explode(F.regexp_extract_all(F.col(text), F.lit(WORD), F.lit(0))).alias("word"))
            .withColumn("word", F.translate("word", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")))


def count_words(words: DataFrame) -> DataFrame:
    """Words that are long and frequent enough to have variants, with their counts ``n``."""
    return words.where(F.length("word") >= LEAST_LETTERS).groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= LEAST_COUNT)


def _keyed(rows: DataFrame) -> DataFrame:
    """Add ``key``, which words share that agree outside the stretch from ``start`` to ``stop`` of the longer one."""
    behind = F.length("word") - F.col("longer") + F.col("stop") + 1
    return rows.withColumn("key", F.xxhash64("longer", "start", F.substring("word", F.lit(1), F.col("start")),
                                             F.substring("word", behind, F.length("word"))))


def stretches(words: DataFrame) -> DataFrame:
    """Each word once for each of its stretches, as the longer word of a pair and as one that lacks a character."""
    whole = words.select("word", "n", F.explode(F.array(F.length("word"), F.length("word") + 1)).alias("longer"))
    cut = whole.select("*", F.explode(F.sequence(F.lit(0), F.lit(STRETCHES - 1))).alias("i"))
    bound = lambda i: F.floor(i * F.col("longer") / STRETCHES).cast("int")
    return _keyed(cut.select("word", "n", "longer", bound(F.col("i")).alias("start"), bound(F.col("i") + 1).alias("stop")))


def split_crowded(rows: DataFrame, crowded: DataFrame) -> DataFrame:
    """Cut the stretches of crowded groups in four. A group then can't grow with the data, as few letters vary in it."""
    part = F.greatest(F.lit(1), F.ceil((F.col("stop") - F.col("start")) / 4)).cast("int")
    finer = (rows.join(crowded, "key", "left_semi")
             .select("word", "n", "longer", "stop", part.alias("part"), F.explode(F.sequence("start", F.col("stop") - 1, part)).alias("start")))
    return (rows.join(crowded, "key", "left_anti")
            .unionByName(_keyed(finer.withColumn("stop", F.least("stop", F.col("start") + F.col("part"))).drop("part"))))


def common_prefix(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Length of the common prefix of every row of each left block with every row of its right block, which differ."""
    return (left[:, :, None, :] == right[:, None, :, :]).argmin(axis=3)


def compare_blocks(words: np.ndarray, keys: np.ndarray, longer: np.ndarray, start: np.ndarray, stop: np.ndarray) -> Iterator[tuple]:
    """Pairs of rows, sorted by key, that share their key and are one edit apart, the edit lying in the key's stretch."""
    width = words.dtype.itemsize // 4
    rows = int(max(1, min(BLOCK, (AT_ONCE // width) ** 0.5)))
    blocks = -(-len(words) // rows)
    padded = lambda x, fill: np.append(x, np.full(blocks * rows - len(x), fill, x.dtype)).reshape(blocks, rows)
    points = lambda x: padded(x, "").reshape(-1).view(np.uint32).reshape(blocks, rows, width)
    ahead, back = points(words), points(np.array([word[::-1] for word in words.tolist()]))
    group, number = padded(np.cumsum(np.diff(keys, prepend=keys[0]) != 0), -1), padded(np.arange(len(words)), -1)
    size, low, high, most = (padded(x, 0) for x in (np.char.str_len(words), start, stop, longer))
    last = group.max(axis=1)
    for offset in range(blocks):
        pairs = np.flatnonzero(group[offset:, 0] == last[:blocks - offset]) if offset else np.arange(blocks)
        if not len(pairs):
            break
        for one in np.array_split(pairs, 1 + len(pairs) * rows * rows * width // AT_ONCE):
            left, right = (lambda x: x[one][:, :, None]), (lambda x: x[one + offset][:, None, :])
            prefix = common_prefix(ahead[one], ahead[one + offset])
            near = prefix + common_prefix(back[one], back[one + offset]) >= left(most) - 1
            near &= (left(group) == right(group)) & (left(number) < right(number))
            near &= np.maximum(left(size), right(size)) == left(most)
            near &= (left(low) <= prefix) & (prefix < left(high))  # a pair can meet in several groups, but counts in one
            block, i, j = np.nonzero(near)
            yield number[one[block], i], number[one[block] + offset, j]


def _chunks(keys: np.ndarray, longer: np.ndarray) -> Iterator[tuple[int, int]]:
    """Whole groups of words of similar length, as many as fit in memory; rows are sorted by length and key."""
    ends, at = np.append(np.flatnonzero(np.diff(keys)) + 1, len(keys)), 0
    while at < len(keys):
        stop = min(at + max(1, AT_ONCE // int(longer[at])), int(np.searchsorted(longer, 2 * longer[at], "right")))
        stop = int(ends[np.searchsorted(ends, stop)])
        yield at, stop
        at = stop


def near_words(rows: DataFrame) -> DataFrame:
    """Every word with each word that is one edit away, as ``(word, near, n)`` with the near word's count."""
    def compare(table: pa.Table) -> Iterator[pa.RecordBatch]:
        keys, longer, start, stop = (table[name].to_numpy() for name in ("key", "longer", "start", "stop"))
        same = keys[1:] == keys[:-1]
        some = np.flatnonzero(np.append(same, False) | np.append(False, same))  # the others met nobody
        table, keys, longer, start, stop = table.take(some), keys[some], longer[some], start[some], stop[some]
        for low, high in _chunks(keys, longer):
            words, counts = np.array(table["word"][low:high].to_pylist()), table["n"][low:high].to_numpy()
            for i, j in compare_blocks(words, keys[low:high], longer[low:high], start[low:high], stop[low:high]):
                one, two = np.append(i, j), np.append(j, i)
                yield pa.RecordBatch.from_arrays([pa.array(words[one].tolist(), pa.string()), pa.array(words[two].tolist(), pa.string()),
                                                  pa.array(counts[two])], names=["word", "near", "n"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in batches:
            table = pa.Table.from_batches([batch])
            table = pa.concat_tables([held, table]) if held else table
            keys = table["key"].to_numpy()
            whole = len(keys) - int((keys[::-1] != keys[-1]).argmax()) if len(keys) and keys[0] != keys[-1] else 0
            yield from compare(table[:whole])
            held = table[whole:]  # the last group may go on in the next batch
        if held:
            yield from compare(held)

    return (rows.select("word", "n", "longer", "start", "stop", "key").repartition("key").sortWithinPartitions("longer", "key")
            .mapInArrow(run, "word string, near string, n bigint"))


def last_forms(forms: DataFrame, materialize: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Follow ``(word, form)`` to the end of each chain, as ``(word, root)``; every step doubles the way gone."""
    found, changed = materialize(forms.select("word", F.col("form").alias("root"))), True
    while changed:
        further = found.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = materialize(found.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"),
                                                                       F.col("next").isNotNull().alias("moved")))
        changed, found = not moved.where("moved").isEmpty(), moved.select("word", "root")
    return found


def group_variants(words: DataFrame, ratio: int = RATIO,
                   materialize: Callable[[DataFrame], DataFrame] = reliable_checkpoint) -> DataFrame:
    """For every word its number of near words, its usual form, and the root of its group.

    ``words`` holds distinct words and their counts ``n``. Near words differ by
    one inserted, deleted or replaced character. A word's ``form`` is its most
    frequent near word (of equals the first in code-point order), if that is
    at least ``ratio`` times as frequent; otherwise null. ``root`` is where
    following the forms ends, the word itself if it has none.
    """
    words = materialize(words.select("word", "n"))
    rows = stretches(words)
    crowded = materialize(rows.groupBy("key").agg(F.count("*").alias("size")).where(F.col("size") > CROWDED).select("key"))
    if not crowded.isEmpty():
        rows = split_crowded(rows, crowded)
    best = near_words(rows).groupBy("word").agg(F.count("*").alias("n_near"), F.min(F.struct((-F.col("n")).alias("less"), "near")).alias("best"))
    usual = -F.col("best.less") >= ratio * F.col("n")
    found = materialize(words.join(best, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(usual, F.col("best.near")).alias("form"),
        F.when(usual, -F.col("best.less")).alias("form_n")))
    roots = last_forms(found.where("form is not null"), materialize)
    return found.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
