"""Silver jobs: rename, clean, type and stamp bronze rows.

Every load stamps its rows with one ``as_of`` instant and a source label, so
all tables of one load agree on their load time. Staging tables of the Type 2
dimensions keep the latest listing per business key, chosen by fetch time
with explicit tie-breakers so the survivor never depends on partitioning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.functions import (clean_position, clean_venue, normalize, parse_loose_date,
                                record_hash, trim_spaces)
from starloom.operators.dedupe import all_first_per_key, first_per_key
from starloom.operators.scd import fill_nulls
from starloom.plans import bronze
from starloom.plans.common import PROVIDER_LABEL, SECOND_LOAD, scratch_store
from starloom.sources.feeds import read_feed
from starloom.sources.tables import TableStore

PLAYER_HASH_INPUTS = ["player_id", "club_id", "player_name", "position", "date_of_birth",
                      "player_nationality"]
MANAGER_HASH_INPUTS = ["manager_id", "manager_name", "manager_nationality", "date_of_birth",
                       "contract_start_date", "contract_end_date", "club_id"]


def _version_stamps(as_of, label: str) -> list:
    now = F.lit(as_of).cast("timestamp")
    return [now.alias("valid_from"), F.lit(None).cast("timestamp").alias("valid_to"),
            F.lit(True).alias("is_current"), now.alias("ingestion_ts"),
            F.lit(label).alias("source")]


def build_clubs(bronze_clubs: DataFrame, as_of, label: str = PROVIDER_LABEL) -> DataFrame:
    """Club staging rows: renamed, trimmed, lower-cased, venue punctuation removed."""
    return bronze_clubs.select(
        F.col("id").alias("club_id"), normalize("shortName").alias("football_club"),
        trim_spaces("TLA").alias("club_abbreviation"), trim_spaces("crest").alias("club_logo"),
        normalize("address").alias("club_address"), trim_spaces("website").alias("club_website"),
        "founded", clean_venue("venue").alias("venue"), "last_fetched_at",
        F.lit(as_of).cast("timestamp").alias("ingestion_ts"), F.lit(label).alias("data_source"))


def clean_players(bronze_players: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """Cleaned squad listings with their record hash and document lineage."""
    cleaned = bronze_players.select(*extra,
        "player_id", "club_id", normalize("player_name").alias("player_name"),
        clean_position("position").alias("position"),
        parse_loose_date("date_of_birth").alias("date_of_birth"),
        normalize("nationality").alias("player_nationality"), "fetch_id", "fetched_at")
    return cleaned.withColumn("record_hash", record_hash(*PLAYER_HASH_INPUTS))


def build_players(bronze_players: DataFrame, as_of, label: str = PROVIDER_LABEL) -> DataFrame:
    """Player staging: latest listing per player_id (NULL ids form one group)."""
    order = [F.col("fetched_at").desc(), F.col("fetch_id").desc(), F.col("club_id").asc_nulls_last()]
    # Hashes hardly compress, so they are made after listings have moved, for those that only they can tell apart.
    latest = all_first_per_key(clean_players(bronze_players).drop("record_hash"), ["player_id"], order)
    latest = first_per_key(latest.withColumn("record_hash", record_hash(*PLAYER_HASH_INPUTS)), ["player_id"], [F.col("record_hash").asc()])
    return latest.select("player_id", "club_id", "player_name", "position", "date_of_birth",
                         "player_nationality", *_version_stamps(as_of, label), "record_hash")


def clean_managers(bronze_managers: DataFrame) -> DataFrame:
    """Cleaned coach rows with their record hash and document lineage."""
    cleaned = bronze_managers.select(
        "manager_id", "club_id", normalize("manager_name").alias("manager_name"),
        parse_loose_date("date_of_birth").alias("date_of_birth"),
        normalize("nationality").alias("manager_nationality"),
        parse_loose_date("contract_start_date").alias("contract_start_date"),
        parse_loose_date("contract_end_date").alias("contract_end_date"), "fetch_id", "fetched_at")
    return cleaned.withColumn("record_hash", record_hash(*MANAGER_HASH_INPUTS))


def build_managers(bronze_managers: DataFrame, as_of, label: str = PROVIDER_LABEL) -> DataFrame:
    """Manager staging: latest row per manager_id (NULL ids form one group)."""
    latest = first_per_key(
        clean_managers(bronze_managers), ["manager_id"],
        [F.col("fetched_at").desc(), F.col("fetch_id").desc(),
         F.col("club_id").asc_nulls_last(), F.col("record_hash").asc()])
    return latest.select("manager_id", "club_id", "manager_name", "date_of_birth",
                         "manager_nationality", "contract_start_date", "contract_end_date",
                         *_version_stamps(as_of, label), "record_hash")


def build_season(bronze_season: DataFrame, as_of, label: str = PROVIDER_LABEL) -> DataFrame:
    """Season rows stamped with load time and source; dates stay text."""
    return bronze_season.select("*", F.lit(as_of).cast("timestamp").alias("ingestion_ts"),
                                F.lit(label).alias("source"))


def build_standings(bronze_standings: DataFrame) -> DataFrame:
    """Club id and eight renamed measures of every bronze standings row."""
    return bronze_standings.select(
        F.col("id").alias("club_id"), F.col("playedGames").alias("total_games_played"),
        "won", "draw", "lost", F.col("goalsFor").alias("total_goals_scored"),
        F.col("goalsAgainst").alias("total_goals_conceded"),
        F.col("goalDifference").alias("goal_difference"), "points")


def build_scorers(bronze_scorers: DataFrame, as_of) -> DataFrame:
    """One scorer row per player_id (latest document), assists and penalties zero-filled."""
    latest = first_per_key(
        bronze_scorers, ["player_id"],
        [F.col("fetched_at").desc(), F.col("fetch_id").desc(),
         F.col("goals").desc_nulls_last(), F.col("club_id").asc_nulls_last()])
    return fill_nulls(latest.select(
        "player_id", "club_id", F.col("playedMatches").alias("total_matches_played"), "goals",
        "assists", "penalties", F.lit(as_of).cast("timestamp").alias("ingestion_ts")),
        ["assists", "penalties"], 0)


# Silver table: (bronze table, builder, appends?)
SILVER_TABLES = {
    "dim_football_clubs": ("clubs_info", False),
    "dim_players": ("players_details", False),
    "dim_managers": ("managers_info", False),
    "dim_season": ("season_info", True),
    "fact_league_standing": ("league_standing", True),
    "fact_top_scorers": ("top_scorers", True),
}


def silver_rows(table: str, bronze_rows: DataFrame, as_of, label: str = PROVIDER_LABEL) -> DataFrame:
    if table == "dim_football_clubs":
        return build_clubs(bronze_rows, as_of, label)
    if table == "dim_players":
        return build_players(bronze_rows, as_of, label)
    if table == "dim_managers":
        return build_managers(bronze_rows, as_of, label)
    if table == "dim_season":
        return build_season(bronze_rows, as_of, label)
    if table == "fact_league_standing":
        return build_standings(bronze_rows)
    if table == "fact_top_scorers":
        return build_scorers(bronze_rows, as_of)
    raise KeyError(table)


def write_silver(store: TableStore, table: str, bronze_rows: DataFrame, as_of,
                 label: str = PROVIDER_LABEL) -> DataFrame:
    """Build one silver table from its bronze rows and store it (append or overwrite)."""
    rows = silver_rows(table, bronze_rows, as_of, label)
    appends = SILVER_TABLES[table][1]
    name = f"silver_{table}"
    return store.append(name, rows) if appends else store.overwrite(name, rows)


def _job(spark: SparkSession, feeds_dir: str, table: str, as_of=SECOND_LOAD,
         label: str = PROVIDER_LABEL) -> DataFrame:
    bronze_table = SILVER_TABLES[table][0]
    feed = bronze.BRONZE_TABLES[bronze_table][0]
    store = scratch_store(spark, "silver")
    bronze_rows = bronze.write_bronze(store, bronze_table, read_feed(spark, feeds_dir, feed))
    return write_silver(store, table, bronze_rows, as_of, label)


def silver_clubs(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Clean bronze clubs into the silver club staging table."""
    return _job(spark, feeds_dir, "dim_football_clubs")


def silver_players(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Clean, hash and deduplicate squad listings into the silver player staging table."""
    return _job(spark, feeds_dir, "dim_players")


def silver_managers(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Clean, hash and deduplicate coach rows into the silver manager staging table."""
    return _job(spark, feeds_dir, "dim_managers")


def silver_season(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Stamp bronze season rows and append them to the silver season table."""
    return _job(spark, feeds_dir, "dim_season")


def silver_standings(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Append renamed standings measures to the silver standings fact."""
    return _job(spark, feeds_dir, "fact_league_standing")


def silver_scorers(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Append one zero-filled scorer row per player to the silver scorer fact."""
    return _job(spark, feeds_dir, "fact_top_scorers")
