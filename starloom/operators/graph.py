"""Connected components of an undirected graph given as an edge table."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.operators.keys import reliable_checkpoint


def connected_components(edges: DataFrame, src: str = "src", dst: str = "dst",
                         materialize: Callable[[DataFrame], DataFrame] = reliable_checkpoint
                         ) -> DataFrame:
    """Label every vertex with the smallest vertex id of its component.

    Minimum-label propagation: each round every vertex takes the smallest
    label among itself and its neighbours. All work is joins and
    aggregations with map-side partial minima (a hub vertex with many edges
    is reduced before the shuffle); labels are checkpointed every round so
    the plan does not grow. Each round also replaces every label by its
    label's label, which shortens long chains quickly. Rounds go on until no
    label changes. ``edges`` is evaluated once, as it may come from a much
    larger table. Returns ``(vertex, component)``.
    """
    both = materialize(edges.where(F.col(src).isNotNull() & F.col(dst).isNotNull())
                       .select(F.col(src).alias("a"), F.col(dst).alias("b")).distinct())
    adj = materialize(both.unionByName(both.select(F.col("b").alias("a"), F.col("a").alias("b")))
                      .where(F.col("a") != F.col("b")).distinct())
    vertices = both.select(F.col("a").alias("v")).union(both.select(F.col("b").alias("v"))).distinct()
    labels = materialize(vertices.select("v", F.col("v").alias("label")))
    changed = 1
    while changed:
        offered = (adj.join(labels.withColumnRenamed("v", "a"), "a")
                   .select(F.col("b").alias("v"), F.col("label").alias("offer")))
        best = offered.groupBy("v").agg(F.min("offer").alias("offer"))
        new = (labels.join(best, "v", "left")
               .select("v", F.least(F.col("label"), F.coalesce(F.col("offer"), F.col("label"))).alias("label"),
                       (F.col("offer") < F.col("label")).alias("_changed")))
        new = materialize(new)
        changed = new.where(F.col("_changed")).limit(1).count()
        labels = new.drop("_changed")
        if changed:
            further = labels.select(F.col("v").alias("label"), F.col("label").alias("_next"))
            labels = materialize(labels.join(further, "label").select("v", F.col("_next").alias("label")))
    return labels.select(F.col("v").alias("vertex"), F.col("label").alias("component"))
