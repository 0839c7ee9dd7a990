"""Player and coach histories from the documents themselves, with fetch-time validity.

Unlike the Type 2 dimension, whose validity comes from load times, this
history places every state at the time it was fetched: a version starts at
the first document showing a new record hash and ends when the next version
starts. Out-of-order arrival therefore changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starloom.functions import clean_venue, normalize, record_hash, trim_spaces, utc
from starloom.operators.graph import connected_components
from starloom.operators.runs import runs_in_order
from starloom.plans import bronze, silver
from starloom.sources.feeds import parts_for, read_feed

STATE = ["club_id", "player_name", "position", "date_of_birth", "player_nationality"]

# Instants used by the history reports: the point-in-time snapshot and the
# end of the season (closes open spans).
AS_OF_SNAPSHOT = utc(2025, 3, 1)
SEASON_END = utc(2025, 7, 1)


MANAGER_STATE = ["club_id", "manager_name", "date_of_birth", "manager_nationality",
                 "contract_start_date", "contract_end_date"]


def states_by_document(cleaned: DataFrame, key: str, state: list[str], hashed: list[str],
                       parts: int | None = None) -> DataFrame:
    """One state per (key, document), with the record hash of the columns ``hashed``; NULL keys are ignored.

    A key listed several times in one document takes the listing with the
    smaller club id (NULL last), then the smaller record hash. Listings move
    once, by key and without their hashes, which hardly compress; a key has at
    most one state per document, so no key is too large for a task. They go to
    ``parts`` partitions (see ``parts_for``), by default as many as Spark finds fit.
    """
    pick = F.struct(F.col("club_id").isNull().alias("_nc"), F.col("club_id").alias("_c"),
                    F.col("record_hash").alias("_h"))
    return (cleaned.where(F.col(key).isNotNull())
            .select(*dict.fromkeys([key, "fetched_at", "fetch_id", "club_id", *state]))
            .repartition(*([parts] if parts else []), key).sortWithinPartitions(key, "fetched_at", "fetch_id")
            .withColumn("record_hash", record_hash(*hashed))
            .groupBy(key, "fetched_at", "fetch_id")
            .agg(F.min_by(F.struct(*state, "record_hash"), pick).alias("s"))
            .select(key, "fetch_id", "fetched_at", "s.*"))


def versions_by_fetch_time(states: DataFrame, key: str, state: list[str]) -> DataFrame:
    """Versions per key: a new version whenever the record hash changes, valid from its first document."""
    runs = runs_in_order(states, [key], "fetched_at", "fetch_id", "record_hash", carry=state)
    w = Window.partitionBy(key).orderBy("first_ts", "first_tb")
    return runs.select(
        key, F.col("run_no").alias("version_no"), *state, "record_hash",
        F.col("first_ts").alias("valid_from"),
        F.lead("first_ts").over(w).alias("valid_to"),
        F.lead("first_ts").over(w).isNull().alias("is_current"),
        F.col("observations").alias("documents"))


def document_states(bronze_players: DataFrame, parts: int | None = None) -> DataFrame:
    """One cleaned player state per (player, document)."""
    return states_by_document(silver.clean_players(bronze_players), "player_id", STATE, silver.PLAYER_HASH_INPUTS, parts)


def build_history(bronze_players: DataFrame, parts: int | None = None) -> DataFrame:
    """Version history per player: a new version whenever the record hash changes."""
    return versions_by_fetch_time(document_states(bronze_players, parts), "player_id", STATE)


def manager_history_by_fetch_time(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Each coach's versions with validity taken from teams document fetch times.

    The coach counterpart of the player history: listings are cleaned as in
    the silver manager table (names, three dates, record hash), and a version
    starts whenever a coach's record hash changes between successive
    documents listing them, so late arrivals never reorder the history.
    """
    cleaned = silver.clean_managers(bronze.build_managers(read_feed(spark, feeds_dir, "teams")))
    states = states_by_document(cleaned, "manager_id", MANAGER_STATE, silver.MANAGER_HASH_INPUTS)
    return versions_by_fetch_time(states, "manager_id", MANAGER_STATE)


CLUB_STATE = ["football_club", "club_abbreviation", "club_logo", "club_address", "club_website",
              "founded", "venue"]


def club_listings(club_info: DataFrame) -> DataFrame:
    """Every club listing of every club_info document, cleaned as in the silver club table."""
    listed = club_info.select("fetch_id", "fetched_at", F.explode("teams").alias("t"))
    cleaned = listed.select(
        F.col("t.id").alias("club_id"), normalize(F.col("t.shortName")).alias("football_club"),
        trim_spaces(F.col("t.tla")).alias("club_abbreviation"), trim_spaces(F.col("t.crest")).alias("club_logo"),
        normalize(F.col("t.address")).alias("club_address"), trim_spaces(F.col("t.website")).alias("club_website"),
        F.col("t.founded").alias("founded"), clean_venue(F.col("t.venue")).alias("venue"), "fetch_id", "fetched_at")
    return cleaned


def club_history_by_fetch_time(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Each club's attribute versions with validity taken from club_info fetch times.

    Listings are cleaned as in the silver club table (short name, code, crest,
    address, website, founding year, venue) and hashed; a version starts
    whenever a club's hash changes between successive documents listing it,
    so the history tells which name or venue a club had at any instant.
    """
    states = states_by_document(club_listings(read_feed(spark, feeds_dir, "club_info")), "club_id",
                                CLUB_STATE, CLUB_STATE)
    return versions_by_fetch_time(states, "club_id", CLUB_STATE)


def history(spark: SparkSession, feeds_dir: str) -> DataFrame:
    docs = read_feed(spark, feeds_dir, "player_details")
    return build_history(bronze.build_players(docs), parts_for(docs))


def player_history_by_fetch_time(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Each player's versions with validity taken from document fetch times."""
    return history(spark, feeds_dir)


def versions_as_of(hist: DataFrame, instant) -> DataFrame:
    """The version of each player valid at ``instant`` (half-open intervals)."""
    t = F.lit(instant).cast("timestamp")
    return (hist.where((F.col("valid_from") <= t) & (F.col("valid_to").isNull() | (F.col("valid_to") > t)))
            .select("player_id", "version_no", *STATE, "valid_from"))


def dim_players_as_of(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Point-in-time player dimension on 1 March 2025, by fetch-time history."""
    return versions_as_of(history(spark, feeds_dir), AS_OF_SNAPSHOT)


def transfers(hist: DataFrame) -> DataFrame:
    """Club changes between consecutive versions (both clubs known and different)."""
    w = Window.partitionBy("player_id").orderBy("version_no")
    prev = hist.select("player_id", "version_no", "club_id", "valid_from",
                       F.lag("club_id").over(w).alias("from_club"))
    return (prev.where(F.col("from_club").isNotNull() & F.col("club_id").isNotNull()
                       & (F.col("from_club") != F.col("club_id")))
            .select("player_id", "from_club", F.col("club_id").alias("to_club"),
                    F.col("valid_from").alias("seen_at"), "version_no"))


def player_transfers(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Every club change of every player, with when it was first seen."""
    return transfers(history(spark, feeds_dir))


def club_transfer_components(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Clubs grouped into connected components of the transfer network."""
    edges = transfers(history(spark, feeds_dir)).select(F.col("from_club").alias("src"),
                                                        F.col("to_club").alias("dst"))
    labels = connected_components(edges)
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("component_size"))
    return (labels.join(sizes, "component")
            .select(F.col("vertex").alias("club_id"), F.col("component").alias("component_id"),
                    F.col("component_size").cast("bigint").alias("component_size")))


def player_club_days(spark: SparkSession, feeds_dir: str, season_end=SEASON_END) -> DataFrame:
    """Days each player spent at each club (summed over spells), by fetch-time history."""
    hist = history(spark, feeds_dir)
    w = Window.partitionBy("player_id").orderBy("version_no")
    end = F.coalesce(F.col("valid_to"), F.lit(season_end).cast("timestamp"))
    spans = hist.select(
        "player_id", "club_id",
        (~F.lag("club_id").over(w).eqNullSafe(F.col("club_id"))
         | F.lag(F.lit(1)).over(w).isNull()).alias("starts_spell"),
        ((F.unix_micros(end) - F.unix_micros("valid_from")) / 1e6 / 86400.0).alias("days"))
    return (spans.where(F.col("club_id").isNotNull())
            .groupBy("player_id", "club_id")
            .agg(F.count(F.when(F.col("starts_spell"), 1)).cast("bigint").alias("spells"),
                 F.sum("days").cast("double").alias("days")))


def record_hash_collisions(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Record hashes shared by different states (possible because NULLs are skipped)."""
    hist = history(spark, feeds_dir)
    state = F.struct("player_id", *STATE)
    return (hist.groupBy("record_hash")
            .agg(F.count_distinct(state).alias("states"), F.count(F.lit(1)).alias("versions"))
            .where(F.col("states") >= 2)
            .select("record_hash", F.col("states").cast("bigint"), F.col("versions").cast("bigint")))
