"""Flattening nested documents and regrouping them into arrays."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def project_nested(df: DataFrame, mapping: dict[str, str | Column]) -> DataFrame:
    """Lift nested fields to top-level columns: ``{output name: path or column}``."""
    return df.select(*[(F.col(p) if isinstance(p, str) else p).alias(name)
                       for name, p in mapping.items()])


def explode_nested(df: DataFrame, levels: list[tuple[str, str]], keep: list[str] | None = None,
                   outer: bool = False) -> DataFrame:
    """Unnest arrays level by level, carrying ancestor fields down.

    ``levels`` is a list of ``(array path, alias)``; each path may refer to
    the alias of an earlier level. ``keep`` names document-level columns to
    carry along. A NULL or empty array drops its parent row unless ``outer``.
    """
    explode = F.explode_outer if outer else F.explode
    keep = list(keep or [])
    out = df
    carried = list(keep)
    for path, alias in levels:
        out = out.select(*carried, explode(F.col(path)).alias(alias))
        carried = carried + [alias]
    return out


def collect_sorted(value) -> Column:
    """All non-NULL values of a group, repeats kept, in ascending binary order."""
    return F.array_sort(F.collect_list(value))


def collect_distinct_sorted(value) -> Column:
    """Distinct non-NULL values of a group in ascending order.

    ``collect_set`` removes repeats during the partial (map-side)
    aggregation, so duplicates never cross the shuffle.
    """
    return F.array_sort(F.collect_set(value))
