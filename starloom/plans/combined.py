"""Queries that put together what several feeds say about clubs and scorers."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.functions import clean_venue, normalize, trim_spaces
from starloom.operators.dedupe import first_per_key
from starloom.operators.runs import as_of_join, previous_values
from starloom.plans.analytics import table_entries, table_fields
from starloom.plans.gold import players_after_two_loads
from starloom.sources.feeds import read_feed

#: Attributes of a club: the payload field and how it is cleaned.
CLUB_ATTRIBUTES = {
    "football_club": ("shortName", normalize), "club_abbreviation": ("tla", trim_spaces),
    "club_address": ("address", normalize), "club_website": ("website", trim_spaces),
    "founded": ("founded", F.col), "venue": ("venue", clean_venue)}

GAINS = {"playedGames": "games", "points": "points", "goalsFor": "goals_for", "goalsAgainst": "goals_against"}
#: A table and the club listing of the same poll are fetched within this time.
POLL_SECONDS = 300


def _club_listings(spark: SparkSession, feeds_dir: str, feed: str) -> DataFrame:
    """Each listing of a club in one feed with its cleaned attributes, NULL where unknown or empty."""
    where = "standings.table.team" if feed == "standings" else "teams"
    known = ("shortName", "tla") if feed == "standings" else [field for field, _ in CLUB_ATTRIBUTES.values()]
    docs = read_feed(spark, feeds_dir, feed, tuple(f"{where}.{f}" for f in ("id", *known)))
    teams = (docs.select("fetched_at", "fetch_id", F.explode("standings.table").alias("t"))
             .select("fetched_at", "fetch_id", F.explode("t.team").alias("t")) if feed == "standings"
             else docs.select("fetched_at", "fetch_id", F.explode("teams").alias("t")))

    def value(name: str) -> Column:
        field, clean = CLUB_ATTRIBUTES[name]
        if field not in known:
            return F.lit(None).cast("string").alias(name)
        cleaned = clean(F.col(f"t.{field}")) if clean is not F.col else F.col(f"t.{field}")
        return (cleaned if name == "founded" else F.nullif(cleaned, F.lit(""))).alias(name)

    return (teams.where(F.col("t.id").isNotNull())
            .select(F.lit(feed).alias("feed"), F.col("t.id").alias("club_id"), "fetched_at", "fetch_id",
                    *[value(name) for name in CLUB_ATTRIBUTES]))


def club_master_record(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """One record per club with the latest known value of each attribute over three feeds.

    A later gap never wipes a known value, and values of one row may come
    from different feeds. ``disagreements`` counts attributes on which the
    feeds' own latest values differ. Everything is a minimum over the order
    newest, larger fetch_id, smaller value, so a busy club is reduced before
    the shuffle.
    """
    listed = reduce(DataFrame.unionByName, [
        _club_listings(spark, feeds_dir, feed).withColumn("founded", F.col("founded").cast("bigint"))
        for feed in ("standings", "teams", "club_info")])

    def newest(name: str) -> Column:
        return F.min(F.when(F.col(name).isNotNull(), F.struct(
            F.negative(F.unix_micros("fetched_at")).alias("age"), F.negative("fetch_id").alias("id"),
            F.col(name).alias("value")))).alias(name)

    by_feed = listed.groupBy("club_id", "feed").agg(F.max("fetched_at").alias("last_seen"),
                                                    *[newest(name) for name in CLUB_ATTRIBUTES])
    differ = [F.when(F.count_distinct(f"{name}.value") > 1, 1).otherwise(0) for name in CLUB_ATTRIBUTES]
    return by_feed.groupBy("club_id").agg(
        *[F.min(name)["value"].alias(name) for name in CLUB_ATTRIBUTES], F.max("last_seen").alias("last_seen"),
        reduce(Column.__add__, differ).cast("int").alias("disagreements"))


def points_by_manager(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Games, points and goals that each club gained under each of its managers.

    A gain is the difference between successive overall tables, and belongs
    to the coach of the club's latest listing at that time. Corrections can
    make it negative; a club's gains add up to its last entry.
    """
    entry = [F.col(f"e.{m}") for m in GAINS]
    complete = reduce(Column.__and__, [c.isNotNull() for c in (F.col("e.team.id"), *entry)])
    entries = (table_entries(read_feed(spark, feeds_dir, "standings", table_fields(*GAINS)))
               .where((F.col("table_type") == "TOTAL") & complete)
               .groupBy("competition_id", F.col("e.team.id").alias("club_id"), "fetch_id", "fetched_at")
               .agg(F.max(F.struct(*[c.alias(GAINS[m]) for m, c in zip(GAINS, entry)])).alias("total")))
    gained = previous_values(entries, ["competition_id", "club_id"], "fetched_at", "fetch_id", ["total"]).select(
        "competition_id", "club_id", "fetch_id", (F.col("fetched_at") + F.expr(f"interval {POLL_SECONDS} seconds")).alias("fetched_at"),
        *[(F.col(f"total.{g}") - F.coalesce(f"prev_total.{g}", F.lit(0))).alias(g) for g in GAINS.values()])
    listings = (read_feed(spark, feeds_dir, "teams", ("teams.id", "teams.coach.id"))
                .select("fetch_id", "fetched_at", F.posexplode("teams").alias("pos", "t")).where("t.id is not null")
                .select(F.col("t.id").alias("club_id"), "fetched_at", "fetch_id", "pos", F.col("t.coach.id").alias("manager_id")))
    coaches = (first_per_key(listings, ["club_id", "fetched_at"], [F.col("fetch_id").desc(), F.col("pos").asc()])
               .select("club_id", "fetched_at", "manager_id"))
    return (as_of_join(gained, coaches, ["club_id"], "fetched_at", ["manager_id"])
            .groupBy("competition_id", "club_id", "manager_id").agg(*[F.sum(g).alias(g) for g in GAINS.values()])
            .withColumn("points_per_game", F.when(F.col("games") != 0, F.col("points") / F.col("games"))))


def scorer_goals_cube(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Scorers' goals, assists and penalties by club, nationality and position, with every subtotal.

    ``level`` names the columns that a row is grouped by, as NULL is also a
    value of its own inside a group.
    """
    warehouse, _ = players_after_two_loads(spark, feeds_dir)
    clubs = warehouse.two_loads("dim_clubs").select(F.col("club_id").cast("bigint").alias("id"), "football_club").where("id is not null")
    facts = warehouse.fact_scorers(current_only=True).withColumn("club_id", F.col("club_id").cast("bigint"))
    group = ["club_id", "player_nationality", "position"]
    level = F.concat_ws(",", *[F.when(F.grouping(c) == 0, F.lit(c)) for c in group])
    cube = facts.cube(*group).agg(
        level.alias("level"), F.count(F.lit(1)).alias("scorers"),
        *[F.sum(c).cast("bigint").alias(c) for c in ("goals", "assists", "penalties")],
        F.sum("total_matches_played").cast("bigint").alias("matches"))
    return (cube.join(clubs, F.col("club_id") == F.col("id"), "left")
            .select("level", "club_id", "football_club", "player_nationality", "position", "scorers", "goals",
                    "assists", "penalties", "matches"))
