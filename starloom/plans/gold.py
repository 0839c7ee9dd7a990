"""Gold jobs: Type 1 and Type 2 dimensions and surrogate-keyed facts.

A :class:`Warehouse` runs loads into one :class:`TableStore`. Each load
rebuilds the bronze and silver tables from the documents in scope, stamps
them with one ``as_of`` instant, merges the silver staging tables into the
gold dimensions, and writes every new dimension state to a new version
folder. The default scenario is two loads: one at mid-season over the
documents fetched before it, one at season end over all documents.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (BooleanType, DateType, IntegerType, LongType, StringType,
                               StructField, StructType, TimestampType)

from starloom.operators.dedupe import first_per_key
from starloom.operators.facts import lookup_surrogate_key, star_join
from starloom.operators.keys import next_key, reliable_checkpoint
from starloom.operators.scd import scd1_merge, scd2_merge
from starloom.plans import bronze, silver
from starloom.plans.common import (FIRST_LOAD, MANAGERS_LABEL, PLAYERS_LABEL, PROVIDER_LABEL,
                                   SECOND_LOAD, scratch_store)
from starloom.session import remove_checkpoint
from starloom.sources.feeds import before, read_feed
from starloom.sources.tables import TableStore, conform, replace_table


def _schema(*fields) -> StructType:
    return StructType([StructField(n, t, True) for n, t in fields])


S, I, L, D, T, B = StringType(), IntegerType(), LongType(), DateType(), TimestampType(), BooleanType()
VERSION_FIELDS = [("valid_from", T), ("valid_to", T), ("is_current", B), ("ingestion_ts", T),
                  ("source", S), ("record_hash", S)]

DIM_CLUBS = _schema(("club_id", S), ("football_club", S), ("club_abbreviation", S),
                    ("club_logo", S), ("club_address", S), ("club_website", S), ("founded", I),
                    ("venue", S), ("data_source", S), ("created_at", T), ("updated_at", T))
DIM_SEASON = _schema(("season_id", I), ("season_name", S), ("season", S),
                     ("season_start_date", S), ("season_end_date", S), ("current_matchday", L),
                     ("winner", S), ("source", S), ("created_at", T), ("updated_at", T))
DIM_PLAYERS = _schema(("player_sk", L), ("player_id", I), ("club_id", I), ("player_name", S),
                      ("position", S), ("date_of_birth", D), ("player_nationality", S),
                      *VERSION_FIELDS)
DIM_MANAGERS = _schema(("manager_sk", L), ("manager_id", I), ("club_id", I), ("manager_name", S),
                       ("date_of_birth", D), ("manager_nationality", S),
                       ("contract_start_date", D), ("contract_end_date", D), *VERSION_FIELDS)

CLUB_COLUMNS = ["football_club", "club_abbreviation", "club_logo", "club_address",
                "club_website", "founded", "venue", "data_source"]
SEASON_COLUMNS = ["season_name", "season", "season_start_date", "season_end_date",
                  "current_matchday", "winner", "source"]
PLAYER_TRACKED = ["club_id", "player_name", "position", "date_of_birth", "player_nationality",
                  "record_hash"]
MANAGER_TRACKED = ["club_id", "manager_name", "date_of_birth", "manager_nationality",
                   "contract_start_date", "contract_end_date", "record_hash"]

GOLD_DIMENSIONS = {"dim_clubs": DIM_CLUBS, "dim_season": DIM_SEASON,
                   "dim_players": DIM_PLAYERS, "dim_managers": DIM_MANAGERS}
#: Business keys of the dimensions that keep versions; their files are clustered by them.
VERSIONED = {"dim_players": "player_id", "dim_managers": "manager_id"}

#: Layer and name of all 19 tables and the four published copies, with their names in the store.
STORED_TABLES = ([("bronze", t, t) for t in bronze.BRONZE_TABLES] + [("silver", t, f"silver_{t}") for t in silver.SILVER_TABLES]
                 + [("gold", t, t) for t in GOLD_DIMENSIONS]
                 + [("gold", t, f"gold_{t}") for t in ("fact_top_scorers", "fact_league_standing")]
                 + [("published", t, f"gold/{t}") for t in GOLD_DIMENSIONS])


class GoldTargetNotEmpty(RuntimeError):
    """A full load was asked to start on a gold table that already holds rows."""


def latest_clubs(staged: DataFrame) -> DataFrame:
    """The latest of each club's staged attribute sets."""
    return first_per_key(staged, ["club_id"], [F.col("last_fetched_at").desc_nulls_last(),
                                               F.col("football_club").asc(), F.col("venue").asc()])


class Warehouse:
    """Bronze, silver and gold tables of one warehouse in one store."""

    def __init__(self, spark: SparkSession, feeds_dir: str, store: TableStore | None = None,
                 label: str = PROVIDER_LABEL):
        self.spark = spark
        self.feeds_dir = feeds_dir
        self.store = store or scratch_store(spark, "warehouse")
        self.label = label
        #: Current folder of each staging table.
        self.staged: dict[str, str] = {}

    # -- inputs -----------------------------------------------------------
    def documents(self, feed: str, upto=None, arrived: tuple = (None, None)) -> DataFrame:
        """A feed's documents, optionally only those fetched before ``upto``.

        ``arrived`` limits them to those received from its first instant on and before its second.
        """
        docs = read_feed(self.spark, self.feeds_dir, feed)
        if arrived[0] is not None:
            docs = docs.where(F.col("received_at") >= F.lit(arrived[0]))
        if arrived[1] is not None:
            docs = docs.where(F.col("received_at") < F.lit(arrived[1]))
        return docs if upto is None else before(docs, upto)

    # -- layers -----------------------------------------------------------
    def load_bronze(self, tables=None, upto=None, arrived: tuple = (None, None)) -> dict[str, DataFrame]:
        out = {}
        for table in tables or bronze.BRONZE_TABLES:
            feed = bronze.BRONZE_TABLES[table][0]
            out[table] = bronze.write_bronze(self.store, table, self.documents(feed, upto, arrived))
        return out

    def load_silver(self, table: str, as_of, upto=None) -> DataFrame:
        """Rebuild the bronze input of one silver table and write the silver table."""
        bronze_table = silver.SILVER_TABLES[table][0]
        feed = bronze.BRONZE_TABLES[bronze_table][0]
        rows = bronze.write_bronze(self.store, bronze_table, self.documents(feed, upto=upto))
        return silver.write_silver(self.store, table, rows, as_of, self.label)

    def _this_load(self, silver_table: DataFrame, as_of) -> DataFrame:
        """Rows an appending silver table received in the load at ``as_of``."""
        return silver_table.where(F.col("ingestion_ts") == F.lit(as_of).cast("timestamp"))

    # -- dimensions -------------------------------------------------------
    def dimension(self, name: str) -> DataFrame:
        return self.store.create_if_absent(name, GOLD_DIMENSIONS[name])

    def load_clubs(self, as_of, upto=None, staged: DataFrame | None = None) -> DataFrame:
        if staged is None:
            staged = self.load_silver("dim_football_clubs", as_of, upto)
        src = latest_clubs(staged)
        target = self.dimension("dim_clubs")
        merged = scd1_merge(target, src.withColumn("founded", F.col("founded").cast("int")),
                            "club_id", CLUB_COLUMNS, as_of, key_type="string")
        return self.store.overwrite("dim_clubs", conform(merged, DIM_CLUBS))

    def load_season(self, as_of, upto=None, staged: DataFrame | None = None) -> DataFrame:
        if staged is None:
            staged = self.load_silver("dim_season", as_of, upto)
        src = first_per_key(staged, ["season_id"], [F.col("fetched_at").desc(),
                                                    F.col("fetch_id").desc()])
        target = self.dimension("dim_season")
        merged = scd1_merge(target, src, "season_id", SEASON_COLUMNS, as_of, key_type="int")
        return self.store.overwrite("dim_season", conform(merged, DIM_SEASON))

    def load_players(self, as_of, upto=None, staged: DataFrame | None = None) -> DataFrame:
        if staged is None:
            staged = self.load_silver("dim_players", as_of, upto)
        return self._load_versions("dim_players", staged, PLAYER_TRACKED, as_of, "player_sk", PLAYERS_LABEL)

    def load_managers(self, as_of, upto=None, staged: DataFrame | None = None) -> DataFrame:
        if staged is None:
            staged = self.load_silver("dim_managers", as_of, upto)
        return self._load_versions("dim_managers", staged, MANAGER_TRACKED, as_of, "manager_sk", MANAGERS_LABEL)

    def _load_versions(self, name: str, staged: DataFrame, tracked: list[str], as_of, sk: str, label: str) -> DataFrame:
        """Merge staged rows into a dimension; only its open versions are compared and written again."""
        start, scratch = next_key(self.dimension(name), sk), []

        def materialize(rows: DataFrame) -> DataFrame:
            scratch.append(reliable_checkpoint(rows))
            return scratch[-1]

        merged = scd2_merge(self.store.read_open(name), staged, VERSIONED[name], tracked, as_of, sk, label, materialize, start)
        dim = self.store.update_history(name, conform(merged, GOLD_DIMENSIONS[name]), VERSIONED[name])
        for rows in scratch:  # they hold people, who can be erased from tables alone
            remove_checkpoint(rows)
        return dim

    def two_loads(self, dimension: str, first=FIRST_LOAD, second=SECOND_LOAD) -> DataFrame:
        """Load 1 at ``first`` from documents fetched before it, load 2 at ``second`` from all."""
        loader = {"dim_clubs": self.load_clubs, "dim_season": self.load_season,
                  "dim_players": self.load_players, "dim_managers": self.load_managers}[dimension]
        loader(first, upto=first)
        return loader(second)

    def publish(self, name: str, folder: str) -> DataFrame:
        """Bring the copy of a dimension in the store's gold area up to date, history included.

        Versions that were closed before are in the copy already and aren't copied again.
        """
        return self.store.copy(name, f"gold/{folder}")

    @property
    def database(self) -> str:
        """Database of the session's catalog that holds this warehouse's names."""
        return "starloom_" + self.store.root.rsplit("/", 1)[-1].replace("-", "_")

    def name_dimensions(self) -> None:
        """Make the current dimensions readable in SQL as ``<database>.<dimension>``."""
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS {self.database} LOCATION '{self.store.root}/catalog/_database'")
        for name in GOLD_DIMENSIONS:
            parts = " UNION ALL ".join(f"SELECT * FROM parquet.`{path}`" for path in self.store.paths(name))
            self.spark.sql(f"CREATE OR REPLACE VIEW {self.database}.{name} AS {parts}")

    # -- facts ------------------------------------------------------------
    def _staging(self, name: str, rows: DataFrame) -> DataFrame:
        location = self.staging_folder(name)
        self.staged[name] = f"{location}/{uuid.uuid4().hex}"
        self.store.made.add(self.staged[name])
        return replace_table(self.spark, self.database, name, rows, location, self.staged[name])

    def staging_folder(self, name: str) -> str:
        return f"{self.store.root}/catalog/{name}"

    def stage_scorers(self, rows: DataFrame) -> DataFrame:
        """Replace the staging table that the scorer fact is built from."""
        return self._staging("fact_top_scorers_table", rows)

    def fact_scorers(self, as_of=SECOND_LOAD, current_only: bool = False,
                     staged: DataFrame | None = None) -> DataFrame:
        """Scorer fact with player surrogate keys (every version matches unless ``current_only``).

        All rows of ``staged`` take part; without it, those of a new load do.
        """
        if staged is None:
            staged = self._this_load(self.load_silver("fact_top_scorers", as_of), as_of)
        staged = self.stage_scorers(staged)
        dim = self.store.read("dim_players")
        extra = {"club_id": "dim_club_id", "player_name": "player_name",
                 "player_nationality": "player_nationality", "position": "position"} if current_only else None
        joined = lookup_surrogate_key(staged, dim, "player_id", "player_sk",
                                      current_only=current_only, extra=extra)
        fact = joined.drop("ingestion_ts").withColumn("updated_at", F.lit(as_of).cast("timestamp"))
        if current_only:
            return fact
        return self.store.overwrite("gold_fact_top_scorers", fact)

    def fact_standings(self, as_of=SECOND_LOAD, staged: DataFrame | None = None) -> DataFrame:
        """Standings fact with manager and player keys: one row per club row and version pair."""
        standings = staged if staged is not None else self.load_silver("fact_league_standing", as_of)
        staged = self._staging("fact_league_table", standings)
        fact = star_join(staged, [(self.store.read("dim_managers"), "club_id", "manager_sk"),
                                  (self.store.read("dim_players"), "club_id", "player_sk")])
        fact = fact.withColumn("updated_at", F.lit(as_of).cast("timestamp"))
        return self.store.overwrite("gold_fact_league_standing", fact)


def two_load_dimension(spark: SparkSession, feeds_dir: str, name: str,
                       warehouse: Warehouse | None = None) -> DataFrame:
    wh = warehouse or Warehouse(spark, feeds_dir)
    wh.two_loads(name)
    published = {"dim_clubs": "dim_football_clubs"}.get(name, name)
    return wh.publish(name, published)


def gold_dim_clubs(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Type 1 club dimension after two loads, published to the gold folder."""
    return two_load_dimension(spark, feeds_dir, "dim_clubs")


def gold_dim_season(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Type 1 season dimension after two loads, published to the gold folder."""
    return two_load_dimension(spark, feeds_dir, "dim_season")


def gold_dim_players(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Type 2 player dimension after two loads, clustered by player_id and published."""
    return two_load_dimension(spark, feeds_dir, "dim_players")


def gold_dim_managers(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Type 2 manager dimension after two loads, published to the gold folder."""
    return two_load_dimension(spark, feeds_dir, "dim_managers")


def players_after_two_loads(spark: SparkSession, feeds_dir: str) -> tuple[Warehouse, DataFrame]:
    wh = Warehouse(spark, feeds_dir)
    return wh, wh.two_loads("dim_players")


def managers_after_two_loads(spark: SparkSession, feeds_dir: str) -> tuple[Warehouse, DataFrame]:
    wh = Warehouse(spark, feeds_dir)
    return wh, wh.two_loads("dim_managers")


def gold_fact_scorers(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Scorer fact keyed to every version of the player dimension."""
    wh, _ = players_after_two_loads(spark, feeds_dir)
    return wh.fact_scorers()


def gold_fact_standings(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Standings fact keyed to every manager and player version of the club."""
    wh = Warehouse(spark, feeds_dir)
    wh.two_loads("dim_managers")
    wh.two_loads("dim_players")
    return wh.fact_standings()


def fact_scorers_current_only(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Scorer fact keyed to current player versions only (at most one row per scorer)."""
    wh, _ = players_after_two_loads(spark, feeds_dir)
    fact = wh.fact_scorers(current_only=True)
    return fact.select("player_sk", "player_id", "club_id",
                       F.col("dim_club_id").cast("int").alias("dim_club_id"), "player_name",
                       "total_matches_played", "goals", "assists", "penalties", "updated_at")
