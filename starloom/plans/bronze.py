"""Bronze jobs: flatten each landed feed into a table, values untouched.

Every builder takes the landed documents as a DataFrame and returns the
bronze rows; the ``*_job`` functions read the feed from a folder, write the
table to a :class:`~starloom.sources.tables.TableStore` and return the stored
table. Each bronze row carries the ``fetch_id`` and ``fetched_at`` of its
document as lineage, which later layers use to order and deduplicate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.operators.nested import (collect_distinct_sorted, collect_sorted, explode_nested,
                                       project_nested)
from starloom.plans.common import scratch_store
from starloom.sources.feeds import parts_for, read_feed
from starloom.sources.tables import TableStore

LINEAGE = ["fetch_id", "fetched_at"]


STANDING_MEASURES = ("playedGames", "won", "draw", "lost", "points", "goalsFor", "goalsAgainst",
                     "goalDifference")


def build_standings(standings: DataFrame) -> DataFrame:
    """One row per entry of every standings table of every document."""
    e = explode_nested(standings, [("standings", "st"), ("st.table", "e")], keep=LINEAGE)
    return project_nested(e, {
        "position": "e.position", "id": "e.team.id", "name": "e.team.name",
        "shortName": "e.team.shortName", "tla": "e.team.tla", "crest": "e.team.crest",
        **{m: f"e.{m}" for m in STANDING_MEASURES},
        **{c: c for c in LINEAGE}})


TEAM_GROUP = ["id", "name", "shortName", "tla", "crest", "founded", "venue", "address", "website"]


def build_team_rosters(teams: DataFrame) -> DataFrame:
    """One row per distinct team attribute set and coach, with all squad names listed under it.

    Whole squads move, once: a row for each name would repeat the team's
    attributes. Names are counted before they are collected, in partitions that fit in memory.
    """
    listed = (teams.select(F.explode("teams").alias("t"))
              .select(*[F.col(f"t.{c}").alias(c) for c in TEAM_GROUP], F.col("t.coach.name").alias("coach"),
                      F.col("t.coach.nationality").alias("nationality"), F.col("t.squad.name").alias("squad")))
    group = [*TEAM_GROUP, "coach", "nationality"]
    counted = (listed.repartition(parts_for(teams), *group).select(*group, F.explode("squad").alias("player"))
               .groupBy(*group, "player").agg(F.count(F.lit(1)).cast("int").alias("times")))
    names = collect_sorted(F.when(F.col("player").isNotNull(), F.struct("player", "times")))
    return (counted.groupBy(*group).agg(names.alias("names"))
            .select(*group, F.flatten(F.transform("names", lambda n: F.array_repeat(n["player"], n["times"])))
                    .alias("players")))


CLUB_GROUP = [("id", "id"), ("name", "name"), ("shortName", "shortName"), ("tla", "TLA"),
              ("crest", "crest"), ("address", "address"), ("website", "website"),
              ("founded", "founded"), ("clubColors", "clubColors"), ("venue", "venue")]


def build_clubs(club_info: DataFrame) -> DataFrame:
    """One row per distinct club attribute set with the competitions it runs in."""
    listed = (club_info.select("fetched_at", F.explode("teams").alias("t"))
              .select("fetched_at", "t", F.explode("t.runningCompetitions").alias("c")))
    return (listed.groupBy(*[F.col(f"t.{src}").alias(out) for src, out in CLUB_GROUP])
            .agg(collect_distinct_sorted(F.col("c.name")).alias("runningCompetitions"),
                 F.max("fetched_at").alias("last_fetched_at")))


def build_players(player_details: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """One row per squad listing, with the club it is listed under.

    ``extra`` names further document columns to carry (such as received_at).
    """
    lineage = [*LINEAGE, *extra]
    e = (player_details.select(*lineage, F.explode("teams").alias("t"))
         .select(*lineage, F.col("t.id").alias("club_id"), F.col("t.name").alias("club_name"),
                 F.explode("t.squad").alias("p")))
    return e.select(
        F.col("p.id").alias("player_id"), F.col("p.name").alias("player_name"),
        F.col("p.position").alias("position"), F.col("p.dateOfBirth").alias("date_of_birth"),
        F.col("p.nationality").alias("nationality"), "club_id", "club_name", *lineage)


def build_scorers(scorers: DataFrame) -> DataFrame:
    """One row per scorer entry of every scorers document."""
    e = explode_nested(scorers, [("scorers", "s")], keep=LINEAGE)
    return project_nested(e, {
        "club_id": "s.team.id", "football_club": "s.team.name", "playedMatches": "s.playedMatches",
        "goals": "s.goals", "assists": "s.assists", "penalties": "s.penalties",
        "player_id": "s.player.id", "player_name": "s.player.name", "section": "s.player.section",
        **{c: c for c in LINEAGE}})


def build_managers(teams: DataFrame) -> DataFrame:
    """One row per team listing: its coach (NULL fields when absent) and contract dates."""
    e = explode_nested(teams, [("teams", "t")], keep=LINEAGE)
    return project_nested(e, {
        "manager_id": "t.coach.id", "club_id": "t.id", "manager_name": "t.coach.name",
        "date_of_birth": "t.coach.dateOfBirth", "nationality": "t.coach.nationality",
        "contract_start_date": "t.coach.contract.start", "contract_end_date": "t.coach.contract.until",
        **{c: c for c in LINEAGE}})


def build_season(teams: DataFrame) -> DataFrame:
    """One row per teams document describing its season."""
    return teams.select(
        F.col("season.id").alias("season_id"), F.col("competition.name").alias("season_name"),
        F.col("filters.season").alias("season"),
        F.col("season.startDate").alias("season_start_date"),
        F.col("season.endDate").alias("season_end_date"),
        F.col("season.currentMatchday").alias("current_matchday"),
        F.col("season.winner").alias("winner"), *LINEAGE)


# Bronze table name and whether the job appends (True) or overwrites.
BRONZE_TABLES = {
    "league_standing": ("standings", build_standings, False),
    "teams_info": ("teams", build_team_rosters, False),
    "clubs_info": ("club_info", build_clubs, False),
    "players_details": ("player_details", build_players, False),
    "top_scorers": ("scorers", build_scorers, False),
    "managers_info": ("teams", build_managers, True),
    "season_info": ("teams", build_season, False),
}


def write_bronze(store: TableStore, table: str, docs: DataFrame) -> DataFrame:
    """Build one bronze table from its feed's documents and store it."""
    _, build, appends = BRONZE_TABLES[table]
    rows = build(docs)
    return store.append(table, rows) if appends else store.overwrite(table, rows)


def _job(spark: SparkSession, feeds_dir: str, table: str) -> DataFrame:
    feed = BRONZE_TABLES[table][0]
    return write_bronze(scratch_store(spark, "bronze"), table, read_feed(spark, feeds_dir, feed))


def bronze_standings(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Flatten standings documents into the bronze league_standing table."""
    return _job(spark, feeds_dir, "league_standing")


def bronze_team_rosters(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Regroup teams documents into the bronze teams_info table."""
    return _job(spark, feeds_dir, "teams_info")


def bronze_clubs(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Regroup club_info documents into the bronze clubs_info table."""
    return _job(spark, feeds_dir, "clubs_info")


def bronze_players(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Flatten player_details documents into the bronze players_details table."""
    return _job(spark, feeds_dir, "players_details")


def bronze_scorers(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Flatten scorers documents into the bronze top_scorers table."""
    return _job(spark, feeds_dir, "top_scorers")


def bronze_managers(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Append coach rows of teams documents to the bronze managers_info table."""
    return _job(spark, feeds_dir, "managers_info")


def bronze_season(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Project teams documents into the bronze season_info table."""
    return _job(spark, feeds_dir, "season_info")
