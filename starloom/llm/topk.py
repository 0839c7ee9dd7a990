"""Exact nearest vectors by inner product, with Fagin's threshold algorithm.

Candidates are dealt into blocks. In each block every dimension has a list of
the rows sorted by their component. A query reads all lists from the end that
helps it, scores each row it meets, and stops when the sum of the lists'
current contributions, which no unseen row can exceed, is below its k-th best
score. Spark then merges the best of all blocks.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starloom.llm.texts import read_documents

BLOCK_ROWS = 8192
BLOCK_QUERIES = 1024


class SortedLists:
    """The sorted lists of a block of integer vectors."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        by = np.argsort(ids, kind="stable")
        self.ids, self.vectors = ids[by], vectors[by].astype(np.float64)  # whole numbers below 2**53 stay exact
        self.order = np.argsort(self.vectors, axis=0, kind="stable")
        self.sorted = np.take_along_axis(self.vectors, self.order, axis=0)

    def best(self, own: int, query: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of the k best rows without those named ``own``; ties go to the smaller id."""
        rows, size = len(self.ids), len(query)
        up, dimensions = query >= 0, np.arange(size)
        seen = np.zeros(rows, bool)
        top_rows, top_scores = np.zeros(0, np.int64), np.zeros(0)
        read, depth = 0, max(4, k)
        while read < rows:
            depth = min(depth, rows)
            steps = np.arange(read, depth)[:, None]
            met = np.zeros(rows, bool)
            met[self.order[np.where(up, rows - 1 - steps, steps), dimensions]] = True
            new = np.flatnonzero(met & ~seen)
            seen |= met
            new = new[self.ids[new] != own]
            top_rows = np.concatenate([top_rows, new])
            top_scores = np.concatenate([top_scores, self.vectors[new] @ query])
            keep = np.lexsort((top_rows, -top_scores))[:k]  # rows are in the order of their ids
            top_rows, top_scores = top_rows[keep], top_scores[keep]
            bound = self.sorted[np.where(up, rows - depth, depth - 1), dimensions] @ query
            if len(keep) == k and top_scores[-1] > bound:
                break
            read, depth = depth, depth * 4
        return self.ids[top_rows], top_scores.astype(np.int64)


def nearest(vectors: DataFrame, queries: DataFrame, vector_id: str, vector: str, k: int = 5,
            block_rows: int = BLOCK_ROWS, block_queries: int = BLOCK_QUERIES) -> DataFrame:
    """The ``k`` rows of highest inner product for each query: ``(query_id, rank, vec_id, score)``.

    Both tables hold an integer id and an array of whole numbers; all arrays
    should have one length, and rows of another length than a query's are no
    candidates for it. A query's own id is no candidate. Null ids or arrays
    take no part, repeated candidates count each time, repeated queries once.
    Queries and candidates meet in blocks of bounded size.
    """
    columns = [F.col(vector_id).cast("bigint").alias("id"), F.col(vector).cast("array<bigint>").alias("vector")]
    rows = vectors.select(*columns).where("id is not null and vector is not null")
    asked = queries.select(*columns).where("id is not null and vector is not null").distinct()
    shares, groups = (-(-max(1, df.count()) // size) for df, size in ((rows, block_rows), (asked, block_queries)))

    def dealt(df: DataFrame, own: str, blocks: int, other: str, copies: int) -> DataFrame:
        mixed = F.xxhash64("id", F.monotonically_increasing_id()) if own == "share" else F.xxhash64("id")
        return (df.withColumn(own, F.pmod(mixed, F.lit(blocks)).cast("int"))
                .withColumn(other, F.explode(F.sequence(F.lit(0), F.lit(copies - 1)))))

    def search(left: pa.Table, right: pa.Table) -> pa.Table:
        found: dict[str, list] = {"query_id": [], "query": [], "vec_id": [], "score": []}
        lengths = left.column("vector").combine_chunks().value_lengths().to_numpy(zero_copy_only=False)
        lists = {}
        for length in np.unique(lengths).tolist():
            part = left.filter(pa.array(lengths == length))
            flat = part.column("vector").combine_chunks().flatten().to_numpy(zero_copy_only=False)
            lists[length] = SortedLists(part.column("id").to_numpy(), flat.reshape(len(part), length))
        for own, query in zip(right.column("id").to_pylist(), right.column("vector").to_pylist()):
            if query and len(query) in lists:
                ids, scores = lists[len(query)].best(own, np.array(query, np.float64), k)
                found["query_id"] += [own] * len(ids)
                found["query"] += [hash(tuple(query))] * len(ids)
                found["vec_id"] += ids.tolist()
                found["score"] += scores.tolist()
        return pa.table({name: pa.array(values, pa.int64()) for name, values in found.items()})

    met = (dealt(rows, "share", shares, "group", groups).groupBy("share", "group")
           .cogroup(dealt(asked, "group", groups, "share", shares).groupBy("share", "group"))
           .applyInArrow(search, "query_id bigint, query bigint, vec_id bigint, score bigint"))
    order = Window.partitionBy("query_id", "query").orderBy(F.desc("score"), "vec_id")
    return (met.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def whole_numbers(vector: str, scale: int = 256) -> F.Column:
    """An array as whole numbers, floor(scale * x); null if any component is null or not finite."""
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.when(~bad, F.transform(vector, lambda x: F.floor(F.lit(float(scale)) * x.cast("double"))))


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """For every fiftieth embedding the five others of highest inner product."""
    rows = read_documents(spark, folder, "embeddings").select("vec_id", whole_numbers("embedding").alias("numbers"))
    return nearest(rows, rows.where("vec_id % 50 = 0"), "vec_id", "numbers")
