"""Counting rows by their place in one or two orders, without pairing them.

Work grows with the rows, not with the pairs that are counted, and no key's
rows are ever in a single task: counts are taken in spans of the order first,
and then added up over the much shorter list of spans.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starloom.operators.keys import reliable_checkpoint

SPAN = 86_400_000_000  # a day, for orders in microseconds


def count_before(rows: DataFrame, keys: list[str], at: Column, out: str, counted: Column | None = None,
                 ties: bool = False, span: int = SPAN) -> DataFrame:
    """Add ``out``: how many rows of the same keys have a smaller whole number ``at``, or with ``ties`` an equal one.

    Only rows for which ``counted`` is true are counted. Keys must not be null. ``span``
    is the length of the stretches of ``at`` that one task looks at.
    """
    marked = (rows.withColumn("_at", at).withColumn("_one", (F.lit(True) if counted is None else counted).cast("bigint"))
              .withColumn("_span", F.floor(F.col("_at") / span)))
    earlier = Window.partitionBy(*keys).orderBy("_span").rowsBetween(Window.unboundedPreceding, -1)
    spans = (marked.groupBy(*keys, "_span").agg(F.sum("_one").alias("_n"))
             .select(*keys, "_span", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before")))
    inside = Window.partitionBy(*keys, "_span").orderBy("_at").rangeBetween(Window.unboundedPreceding, 0 if ties else -1)
    return (marked.withColumn("_inside", F.coalesce(F.sum("_one").over(inside), F.lit(0))).join(spans, [*keys, "_span"])
            .withColumn(out, F.col("_before") + F.col("_inside")).drop("_at", "_one", "_span", "_before", "_inside"))


def count_enclosing(rows: DataFrame, keys: list[str], row_id: str, start: str, end: str, span: int = SPAN,
                    materialize: Callable[[DataFrame], DataFrame] = reliable_checkpoint) -> DataFrame:
    """For every row, as ``(keys, row_id, enclosing)``, how many have no later start and no earlier end, itself included.

    Rows get their place in the order of starts. Of two different places one
    is in the left and one in the right half of exactly one stretch of 2, 4,
    8, ... places, and there each row in the right half counts those in the left half.
    """
    placed = materialize(count_before(rows.select(*keys, row_id, start, end), keys, F.col(start), "place", span=span))
    backwards = -F.col(end)
    equal = count_before(placed, [*keys, "place"], backwards, "enclosing", ties=True, span=span)
    levels = placed.groupBy(*keys).agg(F.length(F.bin(F.max("place"))).alias("levels"))
    halves = (placed.join(levels, keys).withColumn("level", F.explode(F.sequence(F.lit(1), F.col("levels"))))
              .withColumn("stretch", F.expr("shiftright(place, level)"))
              .withColumn("right", F.expr("shiftright(place, level - 1) & 1") == 1))
    across = count_before(materialize(halves), [*keys, "level", "stretch"], backwards, "enclosing", ~F.col("right"), ties=True, span=span)
    columns = [*keys, row_id, "enclosing"]
    return (equal.select(*columns).union(across.where("right").select(*columns))
            .groupBy(*keys, row_id).agg(F.sum("enclosing").alias("enclosing")))
