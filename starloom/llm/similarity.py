"""Near-duplicate texts: a Jaccard join on word shingles with Bayesian pruning.

1. Every text becomes a set of hashed five-word shingles, and the set a MinHash
   signature. Texts with equal sets are copies and go on as one.
2. Signatures that agree in a band of values are candidates. Small buckets give
   all their pairs.
3. These compare their MinHash values a few at a time, and are dropped when
   the chance that they reach the threshold falls below a tolerance.
4. The rest is decided on the whole texts, exactly.
5. Crowded buckets are dealt into parts of limited size, and every two parts meet
   and decide their pairs, exactly. Only each text's number of links and one text
   of its group leave a meeting, so that rows don't grow with the number of pairs.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starloom.llm.texts import add_columns, read_documents, slices, words_of
from starloom.operators.graph import connected_components
from starloom.operators.keys import reliable_checkpoint

SHINGLE_WORDS = 5
THRESHOLD = 0.8
BANDS, BAND_VALUES = 24, 4
#: Buckets up to this size give their pairs as rows; larger ones are crowded.
SMALL = 16
#: About how many texts of a crowded bucket form a part.
PART = 512
#: Shingles that are counted at a time when parts meet.
WIDTH = 1 << 12
#: Values compared at a time, and the chance of a true pair at which candidates are dropped.
STEP, TOLERANCE = 16, 1e-6

_RNG = np.random.default_rng(5)
_LETTER = _RNG.integers(1, 1 << 63, 64, np.uint64) | np.uint64(1)
_PLACE = _RNG.integers(1, 1 << 63, SHINGLE_WORDS, np.uint64) | np.uint64(1)
_A = _RNG.integers(1, 1 << 32, BANDS * BAND_VALUES, np.uint32) | np.uint32(1)
_B = _RNG.integers(0, 1 << 32, BANDS * BAND_VALUES, np.uint32)


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ x >> np.uint64(32)) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ x >> np.uint64(32)


def shingle_sets(texts: list[str | None]) -> list[np.ndarray]:
    """The distinct hashed shingles of each text; a text of fewer words, but not none, is one shingle."""
    words = [words_of(text) for text in texts]
    joined = b"".join(b" ".join(w) + b" " for w in words if w)
    data = np.frombuffer(joined, np.uint8)
    if not len(data):
        return [np.zeros(0, np.uint64)] * len(texts)
    ends = np.flatnonzero(data == 32)
    starts = np.append(0, ends[:-1] + 1)
    place = np.arange(len(data), dtype=np.int32) - np.repeat(starts, ends - starts + 1).astype(np.int32)
    hashes = _mix(np.add.reduceat((data + np.uint64(1)) * _mix(_LETTER[place & 63] + place.astype(np.uint64)), starts))
    rolled = hashes * _PLACE[0]
    for i in range(1, min(SHINGLE_WORDS, len(hashes))):
        rolled[:-i] += hashes[i:] * _PLACE[i]
    rolled = _mix(rolled)
    sets, at = [], 0
    for w in words:
        if len(w) >= SHINGLE_WORDS:
            sets.append(np.unique(rolled[at:at + len(w) - SHINGLE_WORDS + 1]))
        else:
            sets.append(np.array([int(np.sum(hashes[at:at + len(w)] * _PLACE[:len(w)])) + len(w)], np.uint64)
                        if w else np.zeros(0, np.uint64))
        at += len(w)
    return sets


def signature(shingles: np.ndarray) -> np.ndarray:
    """The smallest of all shingles under each of many hash functions."""
    folded, best = (shingles >> np.uint64(32)).astype(np.uint32), np.full(len(_A), 0xFFFFFFFF, np.uint32)
    for part in np.array_split(folded, 1 + len(folded) // 4096):
        values = part[:, None] * _A + _B
        best = np.minimum(best, (values ^ values >> np.uint32(15)).min(axis=0)) if len(part) else best
    return best


def signatures(df: DataFrame, text: str) -> DataFrame:
    """Add a fingerprint of each text's shingle set (null without words), its signature and band keys."""
    def work(values):
        marks, packed, keys = [], [], []
        for shingles in shingle_sets(values.to_pylist()):
            if not len(shingles):
                marks.append(None), packed.append(None), keys.append([])
                continue
            mixed = _mix(shingles + np.uint64(len(shingles)))
            marks.append(np.array([shingles.sum(), mixed.sum()], np.uint64).tobytes())
            values = signature(shingles)
            packed.append((values & np.uint32(0xFFFF)).astype(np.uint16).tobytes())
            band = values.reshape(BANDS, BAND_VALUES).astype(np.uint64)
            rows = band[:, 0] + np.arange(BANDS, dtype=np.uint64)
            for i in range(1, BAND_VALUES):
                rows = _mix(rows) + band[:, i]
            keys.append(_mix(rows).view(np.int64))
        return [marks, packed, keys]

    return add_columns(df, text, lambda: work, "fingerprint binary, signature binary, bands array<bigint>", drop=(text,))


def bucket_members(texts: DataFrame) -> DataFrame:
    """Rows ``(band, key, n, first, last)`` of buckets of several texts; ``texts`` holds ``key`` and ``bands``."""
    rows = texts.select("key", F.explode("bands").alias("band"))
    buckets = (rows.groupBy("band").agg(F.count("*").alias("n"), F.min("key").alias("first"), F.max("key").alias("last"))
               .where("n > 1"))
    return rows.join(buckets, "band")


def candidates(members: DataFrame) -> DataFrame:
    """Distinct pairs ``(a, b)``, a < b, of texts that share a bucket that isn't crowded."""
    small = members.where((F.col("n") <= SMALL) & (F.col("n") > 3)).select("band", "key")
    inside = small.join(small.withColumnRenamed("key", "other"), "band").where("key < other").select("key", "other")
    three = members.where(F.col("n") <= 3).select("key", F.explode(F.array("first", "last")).alias("other"))
    return (inside.union(three).where("key != other")
            .select(F.least("key", "other").alias("a"), F.greatest("key", "other").alias("b")).distinct())


def crowded_texts(members: DataFrame) -> DataFrame:
    """The texts of crowded buckets as ``(key, crowds)``, with all their crowded buckets."""
    return members.where(F.col("n") > SMALL).groupBy("key").agg(F.collect_set("band").alias("crowds"))


def without_crowded(pairs: DataFrame, crowded: DataFrame) -> DataFrame:
    """Drop the pairs that share a crowded bucket, as they are compared there."""
    crowds = crowded.select("key", "crowds")
    both = pairs.join(crowds.toDF("a", "left"), "a", "left").join(crowds.toDF("b", "right"), "b", "left")
    return both.where(~F.coalesce(F.arrays_overlap("left", "right"), F.lit(False))).select("a", "b")


def common_counts(sets: list[np.ndarray]) -> np.ndarray:
    """How many values every two of the sets have in common."""
    owner = np.repeat(np.arange(len(sets)), [*map(len, sets)])
    _, value, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = counts[value] > 1
    owner, column = owner[shared], (np.cumsum(counts > 1) - 1)[value[shared]]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    found = np.zeros((len(sets), len(sets)))
    for start in range(0, int(column[-1]) + 1 if len(column) else 0, WIDTH):
        low, high = np.searchsorted(column, [start, start + WIDTH])
        holds = np.zeros((len(sets), column[high - 1] - start + 1), np.float32)
        holds[owner[low:high], column[low:high] - start] = 1
        found += holds @ holds.T
    np.fill_diagonal(found, [*map(len, sets)])
    return found


def meet(members: DataFrame, crowded: DataFrame, texts: DataFrame, text: str, threshold: float = THRESHOLD) -> DataFrame:
    """Decide all pairs that share a crowded bucket; ``texts`` holds one row for each ``key``.

    Returns ``(key, near, links)`` for every text and meeting in which it has
    links: their number, and the smallest key of the texts linked there,
    directly or through others. A pair counts in the first bucket that it shares.
    """
    def compare(table: pa.Table) -> pa.Table:
        keys, part, one, two = (table[name].to_numpy() for name in ("key", "part", "one", "two"))
        sets = [np.frombuffer(value, np.uint64) for value in table["shingles"].to_pylist()]
        sizes = np.array([*map(len, sets)])
        both = common_counts(sets)
        linked = both >= threshold * (sizes[:, None] + sizes - both) - 1e-9
        across = (part == one)[:, None] & (part == two)
        linked &= across | across.T
        np.fill_diagonal(linked, False)
        if linked.any():
            band = table["band"][0].as_py()
            linked &= common_counts([np.array([c for c in crowds if c < band], np.int64) for crowds in table["crowds"].to_pylist()]) == 0
        some = np.flatnonzero(linked.any(axis=1))
        linked, keys = linked[np.ix_(some, some)], keys[some]
        near, before = keys, None
        while len(keys) and not np.array_equal(near, before):
            before, near = near, np.minimum(near, np.where(linked, near, np.iinfo(np.int64).max).min(axis=1))
        return pa.table({"key": keys, "near": near, "links": linked.sum(axis=1).astype(np.int64)})

    parts = F.ceil(F.col("n") / PART)
    guests = (members.where(F.col("n") > SMALL).select("key", "band", F.pmod("key", parts).alias("part"), parts.alias("parts"))
              .select("key", "band", "part", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("parts") - 1)).alias("other"))
              .select("key", "band", "part", F.least("part", "other").alias("one"), F.greatest("part", "other").alias("two")))
    hashed = add_columns(texts.select("key", text), text, lambda: lambda values: [[x.tobytes() for x in shingle_sets(values.to_pylist())]],
                         "shingles binary", drop=(text,))
    return (guests.join(crowded.join(hashed, "key"), "key").groupBy("band", "one", "two")
            .applyInArrow(compare, "key bigint, near bigint, links bigint"))


def least_matches(threshold: float = THRESHOLD, tolerance: float = TOLERANCE) -> dict[int, int]:
    """How many of the first n values must agree for a pair to stay, for n = STEP, 2 STEP, ...

    With every similarity equally likely beforehand, the similarity after m of
    n agreements follows a beta distribution with parameters m + 1 and n - m + 1.
    """
    def chance(m: int, n: int) -> float:  # that the similarity reaches the threshold
        return sum(comb(n + 1, i) * threshold ** i * (1 - threshold) ** (n + 1 - i) for i in range(m + 1))

    return {n: next(m for m in range(n + 1) if chance(m, n) >= tolerance) for n in range(STEP, len(_A) + 1, STEP)}


def prune(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """Drop pairs whose signatures make the threshold implausible; ``texts`` holds ``key`` and ``signature``."""
    least = least_matches()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            left, right = (np.frombuffer(b"".join(batch.column(i).to_pylist()), np.uint16).reshape(-1, len(_A)) for i in (2, 3))
            alive, matches = np.arange(batch.num_rows), np.zeros(batch.num_rows, np.int64)
            for n, enough in least.items():
                matches[alive] += (left[alive, n - STEP:n] == right[alive, n - STEP:n]).sum(axis=1)
                alive = alive[matches[alive] >= enough]
            yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(alive)), batch.column(1).take(pa.array(alive))], ["a", "b"])

    marks = texts.select("key", "signature")
    both = (pairs.join(marks.toDF("a", "left"), "a").join(marks.toDF("b", "right"), "b").select("a", "b", "left", "right"))
    return both.mapInArrow(run, "a bigint, b bigint")


def verify(pairs: DataFrame, texts: DataFrame, text: str, threshold: float = THRESHOLD) -> DataFrame:
    """Keep the pairs whose shingle sets have the threshold's similarity; ``texts`` holds one row for each ``key``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, 2):
                sets = zip(shingle_sets(part.column(2).to_pylist()), shingle_sets(part.column(3).to_pylist()))
                shared = [(len(np.intersect1d(a, b, assume_unique=True)), len(a) + len(b)) for a, b in sets]
                right = pa.array([both >= threshold * (all_ - both) - 1e-9 for both, all_ in shared], pa.bool_())
                yield pa.RecordBatch.from_arrays([part.column(0).filter(right), part.column(1).filter(right)], ["a", "b"])

    whole = texts.select("key", text)
    both = pairs.join(whole.toDF("a", "left"), "a").join(whole.toDF("b", "right"), "b").select("a", "b", "left", "right")
    return both.mapInArrow(run, "a bigint, b bigint")


def row_key(df: DataFrame, row_id: str, text: str) -> DataFrame:
    """Add ``key``, a hash of id and text: repeated rows share it, and so share what is found for them."""
    return df.withColumn("key", F.xxhash64(row_id, text))


def near_duplicates(df: DataFrame, row_id: str, text: str,
                    materialize: Callable[[DataFrame], DataFrame] = reliable_checkpoint) -> DataFrame:
    """One row for each distinct ``(id, text)``: ``key``, ``id``, ``class_id``, ``copies`` and ``links``.

    Texts whose shingle sets are at least 0.8 similar are linked, and linked
    texts form a class, named by its smallest id. ``links`` counts the
    verified links of the text's shingle set to other sets.
    ``copies`` counts rows with an equal set. Texts without words (null, empty)
    are classes of their own. Ids may be null or repeated.
    """
    keyed = row_key(df.select(F.col(row_id).alias("id"), F.col(text).alias("text")), "id", "text")
    marked = materialize(signatures(keyed, "text"))
    sets = marked.where("fingerprint is not null").groupBy("fingerprint").agg(
        F.min("key").alias("set_key"), F.count("*").alias("copies"))
    owners = marked.join(sets.select(F.col("set_key").alias("key"), "copies"), "key").dropDuplicates(["key"])
    owners = materialize(owners.select("key", "signature", "bands"))
    members = materialize(bucket_members(owners))
    crowded = materialize(crowded_texts(members))
    likely = materialize(without_crowded(prune(candidates(members), owners), crowded))
    texts = lambda keys: keyed.join(keys, "key", "left_semi").select("key", "text").dropDuplicates(["key"])
    links = materialize(verify(likely, texts(likely.select(F.explode(F.array("a", "b")).alias("key")).distinct()), "text"))
    met = materialize(meet(members, crowded, texts(crowded.select("key")), "text"))
    degree = (links.select(F.explode(F.array("a", "b")).alias("set_key"), F.lit(1).alias("links"))
              .union(met.select("key", "links")).groupBy("set_key").agg(F.sum("links").alias("links")))
    edges = links.union(met.where("key != near").select("near", "key").distinct())
    found = connected_components(edges, "a", "b", materialize=materialize).select(F.col("vertex").alias("set_key"), "component")
    # Joined for each set first: rows of one text that is copied very often would all meet at its key.
    facts = materialize(sets.join(found, "set_key", "left").join(degree, "set_key", "left"))
    rows = (marked.select("key", "id", "fingerprint").distinct().join(facts, "fingerprint", "left")
            .select("key", "id", F.coalesce("component", "set_key", "key").alias("component"),
                    F.coalesce("copies", F.lit(1)).alias("copies"), F.coalesce("links", F.lit(0)).alias("links")))
    # Written first, so that the join below can split a very large class.
    names = materialize(rows.groupBy("component").agg(
        F.min("id").alias("class_id"), F.min(F.struct(F.col("id").isNull(), "id", "key")).alias("_first")))
    return (rows.join(names, "component")
            .select("key", "id", "class_id", "copies", "links", (F.col("_first.key") == F.col("key")).alias("first")))


def drop_near_duplicates(df: DataFrame, row_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Keep one row of each class of near duplicates, the one with the smallest id, with all its columns."""
    kept = near_duplicates(df, row_id, text).where("first").select(F.col("key").alias("_key"))
    rows = df.withColumn("_key", F.xxhash64(row_id, text)).join(kept, "_key", "left_semi")
    return (rows.withColumn("_copy", F.row_number().over(Window.partitionBy("_key").orderBy("_key")))
            .where("_copy = 1").drop("_key", "_copy"))


def document_classes(spark: SparkSession, folder: str) -> DataFrame:
    """For every document its class of near duplicates and its number of links."""
    rows = read_documents(spark, folder).select("doc_id", "text")
    classes = near_duplicates(rows, "doc_id", "text")
    keyed = rows.select("doc_id", F.xxhash64("doc_id", "text").alias("key"))
    return keyed.join(classes, "key").select("doc_id", "class_id", "copies", "links")
