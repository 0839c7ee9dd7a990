"""Dealing rows to shards on a consistent-hash ring with bounded loads.

The ring has a fixed number of places. Every shard stands at many of them (its
virtual nodes), and a row belongs to the first shard clockwise from the place
that its key hashes to. Shards have capacities that differ by one row at most
and together hold exactly all rows; what finds its shard full goes on
clockwise to the next one with room. Only counts by place reach the driver.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starloom.llm.texts import read_documents
from starloom.operators.keys import reliable_checkpoint

PLACES = 4096
NODES = 64  # virtual nodes of a shard


def ring(shards: int, places: int = PLACES, nodes: int = NODES) -> list[int]:
    """The shard that stands at each place, or the next one clockwise.

    Another shard only takes places over; all others keep their shard.
    """
    standing: dict[int, tuple[int, int]] = {}
    for shard in range(shards):
        for node in range(nodes):
            mixed = (shard * 1_000_003 + node + 1) * 0x9E3779B97F4A7C15 & (1 << 64) - 1
            mixed = (mixed ^ mixed >> 32) * 0xD6E8FEB86659FD93 & (1 << 64) - 1
            place = (mixed ^ mixed >> 32) % places
            standing[place] = min(standing.get(place, (mixed, shard)), (mixed, shard))
    owners, owner = [0] * places, standing[min(standing)][1]
    for place in reversed(range(places)):
        owner = standing[place][1] if place in standing else owner
        owners[place] = owner
    return owners


def fill(counts: dict[int, int], shards: int, owners: list[int]) -> list[tuple[int, int, int, int, int]]:
    """Plan ``(place, from rank, to rank, shard, first slot)`` for the rows of every place."""
    total = sum(counts.values())
    room = [total // shards + (shard < total % shards) for shard in range(shards)]
    used, plan = [0] * shards, []
    for place in sorted(counts):
        rank, at = 0, place
        while rank < counts[place]:
            shard = owners[at % len(owners)]
            take = min(counts[place] - rank, room[shard] - used[shard])
            if take:
                plan.append((place, rank, rank + take, shard, used[shard]))
                used[shard] += take
                rank += take
            at += 1
    return plan


def assign_shards(df: DataFrame, key: list[str], shards: int = 8, places: int = PLACES, nodes: int = NODES,
                  materialize: Callable[[DataFrame], DataFrame] = reliable_checkpoint) -> DataFrame:
    """Add ``shard`` and ``slot``, the row's gapless number from 0 within its shard.

    Shards differ by one row at most. Rows with equal or null keys share a
    place but are counted by input partition, so that a key with very many rows is
    never in one task. ``df`` should hold narrow rows; it is written once to the
    checkpoint folder, which fixes its partitions. An empty table stays empty.
    """
    placed = materialize(df.drop("shard", "slot").withColumn("_place", F.pmod(F.xxhash64(*key), F.lit(places)).cast("int")))
    placed = placed.withColumn("_part", F.spark_partition_id())
    counted = placed.groupBy("_place", "_part").agg(F.count("*").alias("_n"))
    counts = {row._place: row.n for row in counted.groupBy("_place").agg(F.sum("_n").alias("n")).collect()}
    # One row for each place and for each change of shard within a place.
    plan = df.sparkSession.createDataFrame(fill(counts, shards, ring(shards, places, nodes)),
                                           "_place int, _from bigint, _to bigint, shard int, _slot bigint")
    earlier = Window.partitionBy("_place").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counted.select("_place", "_part", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"))
    order = Window.partitionBy("_place", "_part").orderBy(*key)
    ranked = (placed.withColumn("_rank", F.row_number().over(order) - 1)
              .join(offsets, ["_place", "_part"]).withColumn("_rank", F.col("_rank") + F.col("_before")))
    return (ranked.join(F.broadcast(plan), "_place")
            .where((F.col("_rank") >= F.col("_from")) & (F.col("_rank") < F.col("_to")))
            .withColumn("slot", F.col("_slot") + F.col("_rank") - F.col("_from"))
            .drop("_place", "_part", "_rank", "_before", "_from", "_to", "_slot"))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Put every document into one of eight shards whose row counts differ by one at most."""
    text = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    rows = read_documents(spark, folder).select(
        "doc_id", (F.octet_length(text) + 1).cast("bigint").alias("size"), F.crc32(text).alias("text_crc32"))
    return assign_shards(rows, ["doc_id", "text_crc32", "size"]).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))
