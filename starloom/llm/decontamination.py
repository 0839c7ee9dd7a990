"""Finding passages of benchmark items inside documents, by Wu-Manber search.

A window is a run of ten words of an item; an item with fewer words is one
window. All windows are searched in every document at once (``multisearch``),
and every word inside an occurrence counts as hit.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.llm.multisearch import MultiSearch
from starloom.llm.texts import add_columns, read_documents, words_of

WINDOW_WORDS = 10
#: Bytes of windows that are searched together; more items are searched in further blocks.
BLOCK_BYTES = 16 << 20

FIELDS = "n_words bigint, hit_words array<int>, leaked_items array<string>"


def window_blocks(items: DataFrame, item_id: str, text: str, words: int = WINDOW_WORDS,
                  block_bytes: int = BLOCK_BYTES) -> Iterator[dict[bytes, set[str]]]:
    """The items' windows with the ids of their items, in blocks of bounded size.

    Items stream through the driver one partition at a time; only one block is held.
    """
    block: dict[bytes, set[str]] = {}
    size = 0
    for name, value in items.select(F.coalesce(F.col(item_id).cast("string"), F.lit("")), text).toLocalIterator():
        found = words_of(value)
        for i in range(max(1, len(found) - words + 1) if found else 0):
            window = b" " + b" ".join(found[i:i + words]) + b" "
            block.setdefault(window, set()).add(name)
            size += len(window) + 64
        if size >= block_bytes:
            yield block
            block, size = {}, 0
    if block:
        yield block


def _searcher(windows: list[bytes], items: list[list[str]]):
    """Maps texts to the columns of FIELDS for one block of windows."""
    search = MultiSearch(windows)
    lengths = np.array([w.count(b" ") - 1 for w in windows], np.int64)

    def work(values):
        words = [words_of(value) for value in values.to_pylist()]
        # A space on both sides of every word; a zero byte that no window holds between texts.
        joined = b"\0".join(b" " + b" ".join(w) + b" " if w else b"" for w in words)
        starts, which = search.search(joined)
        counts = np.array([*map(len, words)], np.int64)
        hits, leaked = [[] for _ in words], [set() for _ in words]
        if len(starts):
            gaps = np.flatnonzero(np.frombuffer(joined, np.uint8) == 32)
            # A text of n words has n + 1 spaces, so words and spaces are numbered alike but for one a text.
            first = np.searchsorted(gaps, starts)
            spaces = np.cumsum(np.where(counts > 0, counts + 1, 0))
            owner = np.searchsorted(spaces, first, "right")
            change = np.zeros(len(gaps) + 1, np.int64)
            np.add.at(change, first, 1)
            np.add.at(change, first + lengths[which], -1)
            hit = np.flatnonzero(np.cumsum(change) > 0)
            hit_owner = np.searchsorted(spaces, hit, "right")
            base = spaces - np.where(counts > 0, counts + 1, 0)
            for text, word in zip(hit_owner.tolist(), (hit - base[hit_owner]).tolist()):
                hits[text].append(word)
            for pair in np.unique(owner * len(windows) + which).tolist():
                leaked[pair // len(windows)].update(items[pair % len(windows)])
        return [counts, hits, [sorted(x) for x in leaked]]

    return work


def find_leaks(df: DataFrame, text: str, items: DataFrame, item_id: str = "item_id", item_text: str = "text",
               words: int = WINDOW_WORDS, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Add the number of words, the positions of hit words and the ids of leaked items.

    Words are runs of ASCII letters and digits and non-ASCII characters, with
    A-Z lower-cased. Null and empty texts have no words and no hits; items
    without words are never found; an item without id has the id ''. Documents
    never move between machines, however many items there are.
    """
    context = df.sparkSession.sparkContext
    plain = df.drop("n_words", "hit_words", "leaked_items")
    result = None
    for block in window_blocks(items, item_id, item_text, words, block_bytes):
        shared = context.broadcast((list(block), [sorted(names) for names in block.values()]))
        if result is None:
            result = add_columns(plain, text, lambda b=shared: _searcher(*b.value), FIELDS)
            continue
        before = result.withColumnsRenamed({"hit_words": "_hit_words", "leaked_items": "_leaked_items"})
        result = (add_columns(before, text, lambda b=shared: _searcher(*b.value), FIELDS)
                  .withColumns({"hit_words": F.array_sort(F.array_union("hit_words", "_hit_words")),
                                "leaked_items": F.array_sort(F.array_union("leaked_items", "_leaked_items"))})
                  .drop("_hit_words", "_leaked_items"))
    if result is None:  # no item has a word
        return add_columns(plain, text, lambda: lambda values: [
            [len(words_of(v)) for v in values.to_pylist()], [[]] * len(values), [[]] * len(values)], FIELDS)
    return result


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """For every document, how many of its words stand in passages of which benchmark items."""
    found = find_leaks(read_documents(spark, folder).select("doc_id", "text"), "text",
                       read_documents(spark, folder, "benchmark"))
    return found.select("doc_id", "n_words", F.size("hit_words").cast("bigint").alias("n_hit"),
                        F.size("leaked_items").cast("bigint").alias("n_items"),
                        F.sha2(F.array_join("leaked_items", ",").cast("binary"), 256).alias("items_sha256"),
                        (F.size("hit_words") > 0).alias("contaminated"))
