"""Attaching dimension surrogate keys to fact rows.

Joins are plain equi-joins; Spark chooses the strategy from runtime sizes
(adaptive execution broadcasts a side only when its measured size is under
the session's threshold and falls back to a sort-merge join otherwise), so a
dimension that grows with history is never forced into memory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def lookup_surrogate_key(fact: DataFrame, dim: DataFrame, key: str, sk: str,
                         current_only: bool = False, extra: dict[str, str] | None = None) -> DataFrame:
    """Inner-join a fact to a dimension on a business key and prepend ``sk``.

    Every version matches unless ``current_only``; unmatched facts and NULL
    keys vanish. ``extra`` maps dimension columns to output names to carry.
    """
    d = dim.where(F.col("is_current")) if current_only else dim
    extra = extra or {}
    d = d.where(F.col(key).isNotNull()).select(
        F.col(key).cast(dict(fact.dtypes)[key]).alias("_dk"), F.col(sk),
        *[F.col(c).alias(a) for c, a in extra.items()])
    joined = fact.join(d, fact[key] == d["_dk"], "inner")
    return joined.select(F.col(sk), *[fact[c] for c in fact.columns], *[F.col(a) for a in extra.values()])


def star_join(fact: DataFrame, dims: list[tuple[DataFrame, str, str]]) -> DataFrame:
    """Inner-join a fact to several dimensions on one shared attribute.

    ``dims`` is a list of ``(dimension, attribute, surrogate key)``. The
    attribute is not unique in the dimensions, so each fact row fans out to
    every combination of matching versions; keys are prepended in order.
    """
    out = fact
    sks = []
    for i, (dim, attr, sk) in enumerate(dims):
        alias = f"_k{i}"
        d = dim.where(F.col(attr).isNotNull()).select(
            F.col(attr).cast(dict(fact.dtypes)[attr]).alias(alias), F.col(sk))
        out = out.join(d, out[attr] == d[alias], "inner").drop(alias)
        sks.append(sk)
    return out.select(*sks, *fact.columns)
