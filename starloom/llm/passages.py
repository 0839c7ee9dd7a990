"""Removing passages of a given length or more that stand anywhere else in a collection.

The windows of this length are grouped by an anchor: the position with the
smallest hash in the first half or so of a window (256 of 400 bytes). Equal
windows have equal anchors, so a window can only repeat if the bytes after its
anchor that any window with it must hold, its core, repeat.

1. Neighbouring windows with one anchor are a run. Cores that occur once are done.
2. Runs that repeat as a whole are repeated throughout.
3. Where different runs share a core, one of each kind gives all its windows,
   and windows that meet an equal one are repeated. A core of very many kinds
   is split: its windows are counted by their own hashes.

Every step moves hashes or short pieces, keyed by content, so that no task ever
sees a whole text collection and hot passages are counted before they move.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from starloom.llm.texts import add_columns, read_documents, slices
from starloom.session import new_run_folder

#: Bytes from which on a repeated passage goes.
LENGTH = 400
#: Cores with more kinds of runs than this deal out single windows instead of whole runs.
CROWDED = 1000
#: Runs that one task compares.
TASK_RUNS = 30_000

_A, _B = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xD6E8FEB86659FD93)


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ x >> np.uint64(32)) * _B
    return x ^ x >> np.uint64(29)


def _padded(raw: list[bytes]) -> np.ndarray:
    """The eight bytes from each position of the joined texts on, as one number."""
    data = np.frombuffer(b"".join(raw) + bytes(8), np.uint8)
    return np.ndarray((len(data) - 7,), "<u8", data, strides=(1,))


def _hash(blocks: np.ndarray, at: np.ndarray, size: int) -> np.ndarray:
    """Hash of the ``size`` bytes from each position on, eight at least."""
    value = np.full(len(at), size, np.uint64)
    for step in [*range(0, size - 8, 8), size - 8]:
        value = _mix((value + blocks[at + step]) * _A)
    return value


def reach(length: int) -> int:
    """Among how many positions a window's anchor is chosen; the rest of the window is the core."""
    return 1 << (length * 2 // 3).bit_length() - 1


def find_runs(raw: list[bytes], length: int = LENGTH) -> tuple[np.ndarray, ...]:
    """Core, whole hash, text number, first window and number of further windows of every run."""
    blocks, sizes = _padded(raw), np.array([*map(len, raw)], np.int64)
    least = _mix(blocks * _A) & np.uint64(0xFFFFFFFF00000000) | np.arange(len(blocks), dtype=np.uint64)
    width = 1
    while width < reach(length):  # smallest of the next 2, 4, ... positions; the first of equals
        least[:-width] = np.minimum(least[:-width], least[width:])
        width *= 2
    windows = np.maximum(sizes - length + 1, 0)
    begin = np.cumsum(sizes) - sizes
    owner = np.repeat(np.arange(len(raw)), windows)
    start = np.repeat(begin - np.cumsum(windows) + windows, windows) + np.arange(windows.sum())
    anchor = (least[start] & np.uint64(0xFFFFFFFF)).astype(np.int64)
    first = np.flatnonzero((np.diff(anchor, prepend=-1) != 0) | (np.diff(owner, prepend=-1) != 0))
    low, high = start[first], start[np.append(first[1:], len(start))[:len(first)] - 1]
    core = _hash(blocks, anchor[first], length - reach(length))
    # The first and the last window cover the whole run.
    whole = _mix(_hash(blocks, low, length) * _A + _hash(blocks, high, length)) + (high - low).astype(np.uint64)
    return core.view(np.int64), whole.view(np.int64), owner[first], low - begin[owner[first]], high - low


def runs(texts: DataFrame, length: int = LENGTH) -> DataFrame:
    """All runs of all texts; ``texts`` holds ``key`` and ``text``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, 1):
                core, whole, owner, low, more = find_runs([t.encode() for t in part.column(1).to_pylist()], length)
                keys = part.column(0).to_numpy()[owner]
                yield pa.RecordBatch.from_arrays([pa.array(core), pa.array(whole), pa.array(keys), pa.array(low, pa.int64()).cast(pa.int32()),
                                                  pa.array(more, pa.int64()).cast(pa.int32())], names=["core", "whole", "key", "low", "more"])

    return (texts.where(F.octet_length("text") >= length).select("key", "text")
            .mapInArrow(run, "core bigint, whole bigint, key bigint, low int, more int"))


def _pack(texts: DataFrame, text: str) -> DataFrame:
    """Replace ``text`` by ``_packed``, its compressed bytes: it has to be moved to meet what is found for it."""
    def work(values):
        press = zstandard.ZstdCompressor(level=1).compress
        return [[press(value.encode()) if value is not None else None for value in values.to_pylist()]]

    return add_columns(texts, text, lambda: work, "_packed binary", drop=(text,))


def _cut_pieces(found: DataFrame, length: int) -> DataFrame:
    """The text of each run; runs of crowded cores as single windows, under their own hash."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        unpack = zstandard.ZstdDecompressor().decompress
        for batch in batches:
            for part in slices(batch, 1, 1 << 20):
                rows: list[tuple] = []
                for key, packed, wanted in zip(*(part.column(i).to_pylist() for i in range(3))):
                    text = unpack(packed)
                    for run in wanted:
                        piece = text[run["low"]:run["low"] + run["more"] + length]
                        if run["crowded"]:
                            hashes = _hash(_padded([piece]), np.arange(run["more"] + 1), length).view(np.int64).tolist()
                            rows += [(h, key, run["low"] + i, run["known"], None) for i, h in enumerate(hashes)]
                        else:
                            rows.append((run["core"], key, run["low"], run["known"], piece))
                kinds = (pa.int64(), pa.int64(), pa.int32(), pa.bool_(), pa.binary())
                yield pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], kind) for i, kind in enumerate(kinds)],
                                                 names=["core", "key", "low", "known", "piece"])

    return found.mapInArrow(run, "core bigint, key bigint, low int, known boolean, piece binary")


def _compare_windows(pieces: DataFrame, length: int) -> DataFrame:
    """Spans of windows that occur in several of a task's pieces, but for pieces known to repeat."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes, keys, starts, known = [], [], [], []
        for batch in batches:
            for part in slices(batch, 4):
                key, low, sure = (part.column(i).to_numpy(zero_copy_only=False) for i in (1, 2, 3))
                raw = part.column(4).to_pylist()
                sizes = np.array([*map(len, raw)], np.int64)
                counts = sizes - length + 1
                place = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
                hashes.append(_hash(_padded(raw), np.repeat(np.cumsum(sizes) - sizes, counts) + place, length))
                keys.append(np.repeat(key, counts)), known.append(np.repeat(sure, counts))
                starts.append(np.repeat(low.astype(np.int64), counts) + place)
        if not hashes:
            return
        hashes, keys, starts, known = map(np.concatenate, (hashes, keys, starts, known))
        _, inverse, counts = np.unique(hashes, return_inverse=True, return_counts=True)
        found = np.flatnonzero((counts[inverse] > 1) & ~known.astype(bool))
        found = found[np.lexsort((starts[found], keys[found]))]
        key, start = keys[found], starts[found]
        first = np.flatnonzero((np.diff(start, prepend=-2) != 1) | np.append(True, key[1:] != key[:-1])[:len(key)])
        last = np.append(first[1:], len(key))[:len(first)] - 1
        yield pa.RecordBatch.from_arrays([pa.array(key[first], pa.int64()), pa.array(start[first].astype(np.int32)),
                                          pa.array((start[last] + length).astype(np.int32))], names=["key", "low", "high"])

    return pieces.mapInArrow(run, "key bigint, low int, high int")


def _store(df: DataFrame) -> DataFrame:
    """Write a table into the shared folder and read it back, which cuts its lineage."""
    path = new_run_folder(df.sparkSession, "passages")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def repeated_spans(texts: DataFrame, packed: DataFrame, length: int = LENGTH,
                   store: Callable[[DataFrame], DataFrame] = _store) -> DataFrame:
    """Spans ``(key, low, high)`` of repeated windows, which may overlap; in bytes."""
    every = runs(texts, length)
    # Stored, so that the joins read both sides from plain exchanges, where a hot core can be split.
    again = store(every.groupBy("core").agg(F.count("*").alias("n")).where("n > 1").select("core"))
    # Dealt out evenly, so that a run that stands in very many texts isn't in one file, which later joins couldn't split.
    live = store(every.join(again, "core").hint("rebalance"))
    kinds = store(live.groupBy("core", "whole").agg(F.count("*").alias("n"), F.min(F.struct("key", "low", "more")).alias("one")))
    whole = (live.join(kinds.where("n > 1").select("core", "whole"), ["core", "whole"])
             .select("key", "low", (F.col("low") + F.col("more") + length).alias("high")))
    shared = store(kinds.groupBy("core").agg(F.count("*").alias("kinds")).where("kinds > 1"))
    wanted = (kinds.join(shared, "core")
              .select("one.key", F.struct("core", "one.low", "one.more", (F.col("n") > 1).alias("known"),
                                          (F.col("kinds") > CROWDED).alias("crowded")).alias("run")))
    lists = wanted.groupBy("key").agg(F.collect_list("run").alias("runs"))  # bounded by the text's length
    pieces = store(_cut_pieces(packed.dropDuplicates(["key"]).join(lists, "key").select("key", "_packed", "runs"), length))
    tasks = max(1, kinds.count() // TASK_RUNS)
    partly = _compare_windows(pieces.where("piece is not null").repartition(tasks, "core"), length)
    # Windows of crowded cores are counted before they move, and the join can split a window that is itself very frequent.
    single = pieces.where("piece is null").select("core", "key", "low", "known")
    twice = store(single.groupBy("core").agg(F.count("*").alias("n")).where("n > 1").select("core"))
    crowded = single.where("not known").join(twice, "core").select("key", "low", (F.col("low") + length).alias("high"))
    return whole.union(partly).union(crowded)


def remove_repeats(df: DataFrame, row_id: str, text: str, out: str = "kept", length: int = LENGTH,
                   store: Callable[[DataFrame], DataFrame] = _store, whole_characters: bool = False) -> DataFrame:
    """Replace ``text`` by ``out``, its UTF-8 bytes outside all repeated passages; also count bytes and runs.

    Every byte covered by ``length`` bytes (16 at least) that also start anywhere
    else, in the same text or another, goes, and so does the first occurrence.
    Null texts count as empty. Repeated rows are repeats of each other. Columns
    called ``n_bytes``, ``n_removed`` and ``n_spans`` are replaced by the counts,
    and all others stay. With ``whole_characters``, a character that is cut
    through goes as a whole.
    """
    keyed = df.withColumn("_key", F.xxhash64(row_id, text))
    texts = keyed.select(F.col("_key").alias("key"), F.col(text).alias("text"))
    spans = (repeated_spans(texts, _pack(texts, "text"), length, store).groupBy("key")
             .agg(F.array_distinct(F.collect_list(F.struct("low", "high"))).alias("spans")))
    moved = _pack(keyed, text)
    joined = moved.join(spans.select(F.col("key").alias("_key"), F.col("spans").alias("_spans")), "_key", "left").drop("_key")
    kept = [f for f in joined.schema.fields if f.name not in ("_packed", "_spans", out, "n_bytes", "n_removed", "n_spans")]
    result = joined.select("_packed", "_spans", *[f"`{f.name}`" for f in kept])
    schema = StructType([*kept, *StructType.fromDDL(f"{out} binary, n_bytes bigint, n_removed bigint, n_spans bigint").fields])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        unpack = zstandard.ZstdDecompressor().decompress
        for batch in batches:
            for part in slices(batch, 0, 2 << 20):
                made: list[list] = [[], [], [], []]
                for packed, spans in zip(part.column(0).to_pylist(), part.column(1).to_pylist()):
                    raw = unpack(packed) if packed else b""
                    parts, at, count = [], 0, 0
                    for low, high in sorted((s["low"], s["high"]) for s in spans or ()):
                        while whole_characters and raw[low] & 0xC0 == 0x80:
                            low -= 1
                        while whole_characters and high < len(raw) and raw[high] & 0xC0 == 0x80:
                            high += 1
                        if low > at or not count:
                            parts.append(raw[at:low])
                            count += 1
                        at = max(at, high)
                    parts.append(raw[at:])
                    left = b"".join(parts)
                    for column, value in zip(made, (left, len(raw), len(raw) - len(left), count)):
                        column.append(value)
                yield pa.RecordBatch.from_arrays([*part.columns[2:], pa.array(made[0], pa.binary()),
                                                  *(pa.array(m, pa.int64()) for m in made[1:])], names=schema.names)

    return result.mapInArrow(cut, schema)


def document_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document repeats elsewhere, and a digest of what is left."""
    kept = remove_repeats(read_documents(spark, folder).select("doc_id", "text"), "doc_id", "text")
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
