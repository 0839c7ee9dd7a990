"""Repairing a stored player dimension that stray spaces and tabs have filled with false versions."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starloom.functions import record_hash, trim_blanks
from starloom.plans.common import scratch_store
from starloom.plans.gold import Warehouse
from starloom.plans.silver import PLAYER_HASH_INPUTS
from starloom.plans.warehouse import replay_players
from starloom.sources.tables import TableStore

TRIMMED = ("player_name", "position", "player_nationality")
STATE = (*TRIMMED, "club_id", "date_of_birth")


def clean_versions(dim: DataFrame) -> DataFrame:
    """Versions with trimmed texts and the record hash of the trimmed values; those without a player id stay as they are."""
    keyed = F.col("player_id").isNotNull()
    trimmed = dim.withColumns({c: F.when(keyed, trim_blanks(c)).otherwise(F.col(c)) for c in TRIMMED})
    return trimmed.withColumn("record_hash", F.when(keyed, record_hash(*PLAYER_HASH_INPUTS)).otherwise(F.col("record_hash")))


def false_versions(cleaned: DataFrame) -> DataFrame:
    """Surrogate keys of versions that only repeat the one before, and the key of the version that stands for them."""
    w = Window.partitionBy("player_id").orderBy("valid_from", "player_sk")
    same = reduce(Column.__and__, [F.col(c).eqNullSafe(F.lag(c).over(w)) for c in STATE], F.row_number().over(w) > 1)
    return (cleaned.where("player_id is not null").select("player_id", "valid_from", "player_sk", F.when(~same, F.col("player_sk")).alias("first"))
            .select("player_sk", F.last("first", ignorenulls=True).over(w).alias("kept_sk")).where("player_sk <> kept_sk"))


def repair_players(store: TableStore) -> DataFrame:
    """Merge false versions in the stored player dimension, and point the scorer fact to those that remain.

    The dimension, its published copy, the fact and the table
    ``player_sk_changes`` (removed and remaining keys, for facts kept
    elsewhere) become current together. A repeated repair changes nothing.
    Returns the dimension with the number of versions each one stands for.
    """
    cleaned = clean_versions(store.read("dim_players"))
    columns = cleaned.columns
    last = ("valid_to", "is_current", "ingestion_ts")
    with store.transaction():
        changes = store.overwrite("player_sk_changes", false_versions(cleaned))
        grouped = (cleaned.join(changes, "player_sk", "left").withColumn("_sk", F.coalesce("kept_sk", "player_sk")).groupBy("_sk")
                   .agg(F.min_by(F.struct(*columns), F.struct("valid_from", "player_sk")).alias("first"),
                        F.max_by(F.struct(*last), F.struct("valid_from", "player_sk")).alias("last")))
        repaired = grouped.select(*[F.col(f"{'last' if c in last else 'first'}.{c}").alias(c) for c in columns])
        store.commit([store.stage_history("dim_players", repaired, "player_id")])
        fact = store.read("gold_fact_top_scorers")
        moved = (fact.join(changes, "player_sk", "left").withColumn("player_sk", F.coalesce("kept_sk", "player_sk"))
                 .select(*fact.columns).distinct())
        store.overwrite("gold_fact_top_scorers", moved)
        store.copy("dim_players", "gold/dim_players")
    merged = changes.groupBy(F.col("kept_sk").alias("player_sk")).agg(F.count("*").alias("removed"))
    return (store.read("dim_players").join(merged, "player_sk", "left")
            .select(*columns, (F.coalesce("removed", F.lit(0)) + 1).cast("bigint").alias("merged")))


def player_history_repair(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Repair the player dimension of the daily loads and the scorer fact that belongs to it."""
    store = scratch_store(spark, "repair")
    replay_players(spark, feeds_dir, store)
    Warehouse(spark, feeds_dir, store).fact_scorers()
    return repair_players(store)
