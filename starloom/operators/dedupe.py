"""Deterministic deduplication: one row per key, chosen by an explicit ordering."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def first_per_key(df: DataFrame, keys: list[str], order: list[Column]) -> DataFrame:
    """Keep the first row of each key under ``order``; NULL keys form one group.

    Implemented as ``row_number() = 1``, which Spark plans with a partial
    group-limit before the shuffle: every map task forwards at most one row
    per key, so a key holding a large share of the rows costs no more
    shuffle than any other key.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return (df.withColumn("_rn", F.row_number().over(w))
            .where(F.col("_rn") == 1).drop("_rn"))


def all_first_per_key(df: DataFrame, keys: list[str], order: list[Column]) -> DataFrame:
    """Like :func:`first_per_key`, but rows that tie for the first place all stay."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rank", F.rank().over(w)).where(F.col("_rank") == 1).drop("_rank")


def latest_documents(docs: DataFrame, group: Column | str, name: str = "group_id") -> DataFrame:
    """The latest document of each group: greatest fetched_at, ties by larger fetch_id.

    Returns ``(name, fetch_id)`` pairs, one per non-NULL group. The maximum
    is a plain aggregation with map-side partial maxima, so a group holding
    many documents is reduced before the shuffle. Join the result back to
    select the documents' rows.
    """
    g = F.col(group) if isinstance(group, str) else group
    return (docs.where(g.isNotNull())
            .groupBy(g.alias(name))
            .agg(F.max(F.struct("fetched_at", "fetch_id")).alias("_latest"))
            .select(name, F.col("_latest.fetch_id").alias("fetch_id")))
