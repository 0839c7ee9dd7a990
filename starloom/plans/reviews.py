"""Current state of clubs and competitions, put together from several feeds for readers outside the warehouse."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.functions import trim_blanks
from starloom.plans.analytics import (latest_per_competition, scorer_fields, scorer_totals, squad_fields, squad_listings,
                                      table_entries, table_fields)
from starloom.plans.history import player_transfers
from starloom.session import new_run_folder
from starloom.sources.feeds import read_feed

CLUB = ["competition_id", "club_id"]


def final_entries(standings: DataFrame) -> DataFrame:
    """Each club's entry in its competition's latest overall table, with its points in the home table beside it.

    Of several entries the one of best position counts, then the first group by name.
    """
    e = table_entries(latest_per_competition(standings)).withColumn("club_id", F.col("e.team.id")).where("club_id is not null")
    entry = F.struct(F.col("e.position").isNull().alias("unplaced"), F.col("e.position").alias("position"),
                     F.col("group_name").isNull().alias("ungrouped"), "group_name", F.col("e.playedGames").alias("played_games"),
                     F.col("e.points").alias("points"), F.col("e.goalDifference").alias("goal_difference"))
    return (e.groupBy(*CLUB).agg(F.min(F.when(F.col("table_type") == "TOTAL", entry)).alias("final"),
                                 F.max(F.when(F.col("table_type") == "HOME", F.col("e.points"))).alias("home_points"))
            .where("final is not null")
            .select(*CLUB, *[f"final.{c}" for c in ("position", "played_games", "points", "goal_difference")], "home_points"))


def club_season_review(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Each club's season in one row: final standing, people used, transfers and best scorer.

    People are counted per competition, transfers over all of them. Every
    part is reduced to one row per club before it is joined.
    """
    coaches = (read_feed(spark, feeds_dir, "teams", ("competition.id", "teams.id", "teams.coach.id"))
               .select(F.col("competition.id").alias("competition_id"), F.explode("teams").alias("t"))
               .groupBy("competition_id", F.col("t.id").alias("club_id")).agg(F.count_distinct("t.coach.id").alias("managers")))
    players = (squad_listings(read_feed(spark, feeds_dir, "player_details", squad_fields()))
               .groupBy(*CLUB).agg(F.count_distinct("p.id").alias("players")))
    moves = (player_transfers(spark, feeds_dir)
             .select(F.explode(F.array(F.struct(F.col("to_club").alias("club_id"), F.lit(1).alias("arrived")),
                                       F.struct(F.col("from_club").alias("club_id"), F.lit(0).alias("arrived")))).alias("m"))
             .groupBy("m.club_id").agg(F.sum("m.arrived").alias("arrivals"), F.sum(1 - F.col("m.arrived")).alias("departures")))
    best = F.struct(F.negative("goals").alias("order"), F.col("played_matches").isNull().alias("unknown"), "played_matches",
                    "player_id", "goals")
    scorers = (scorer_totals(read_feed(spark, feeds_dir, "scorers", scorer_fields())).where("goals is not null")
               .groupBy(*CLUB).agg(F.min(best).alias("top"))
               .select(*CLUB, F.col("top.player_id").alias("top_scorer_id"), F.col("top.goals").alias("top_scorer_goals")))
    review = (final_entries(read_feed(spark, feeds_dir, "standings", table_fields("playedGames", "points", "goalDifference")))
              .join(coaches, CLUB, "left").join(players, CLUB, "left").join(moves, "club_id", "left").join(scorers, CLUB, "left"))
    counts = ("managers", "players", "arrivals", "departures")
    return (review.fillna(0, list(counts))
            .select(*CLUB, "position", "played_games", "points", "goal_difference", "home_points", *counts, "top_scorer_id", "top_scorer_goals"))


def _each(items: Column | str, **fields) -> Column:
    """A list of objects with the given fields of each item, in order."""
    return F.transform(items, lambda x: F.struct(*[read(x).alias(name) for name, read in fields.items()]))


def _or_empty(items: Column) -> Column:
    return F.coalesce(items, F.array())


def competition_states(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """The latest league table, clubs and scorers of each competition as one nested ``content``, and its time.

    Every feed gives its own latest document; a competition that a feed
    doesn't know has an empty list there. Names lose outer spaces and tabs.
    """
    totals = F.flatten(F.transform(F.filter("standings", lambda s: s["type"] == "TOTAL"), lambda s: F.transform(
        _or_empty(s["table"]), lambda e: F.struct(s["group"].alias("group"), e.alias("e")))))
    parts = {
        "standings": ("table", ("standings.type", "standings.group", *[f"standings.table.{f}" for f in ("position", "team.id", "playedGames", "points")]),
                      _each(totals, group=lambda x: x["group"], position=lambda x: x["e"]["position"], club_id=lambda x: x["e"]["team"]["id"],
                            played_games=lambda x: x["e"]["playedGames"], points=lambda x: x["e"]["points"])),
        "teams": ("clubs", ("teams.id", "teams.name", "teams.coach.name", "teams.squad.name"),
                  _each("teams", club_id=lambda t: t["id"], name=lambda t: trim_blanks(t["name"]), coach=lambda t: trim_blanks(t["coach"]["name"]),
                        players=lambda t: _or_empty(F.transform(t["squad"], lambda p: trim_blanks(p["name"]))))),
        "scorers": ("scorers", ("scorers.player.id", "scorers.player.name", "scorers.team.id", "scorers.goals"),
                    _each("scorers", player_id=lambda s: s["player"]["id"], name=lambda s: trim_blanks(s["player"]["name"]),
                          club_id=lambda s: s["team"]["id"], goals=lambda s: s["goals"])),
    }
    latest = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), [
        latest_per_competition(read_feed(spark, feeds_dir, feed, ("competition.id", "competition.name", *fields)))
        .select(F.col("competition.id").alias("competition_id"), F.struct("fetched_at", "fetch_id", F.col("competition.name").alias("name")).alias("seen"),
                items.alias(name)) for feed, (name, fields, items) in parts.items()])
    merged = latest.groupBy("competition_id").agg(F.max("seen").alias("seen"), *[F.first(name, ignorenulls=True).alias(name) for name, _, _ in parts.values()])
    return merged.select("competition_id", F.col("seen.fetched_at").alias("updated_at"), F.struct(
        "competition_id", trim_blanks("seen.name").alias("name"), *[_or_empty(F.col(name)).alias(name) for name, _, _ in parts.values()]).alias("content"))


def publish_competitions(spark: SparkSession, feeds_dir: str, folder: str) -> DataFrame:
    """Write one JSON file per competition into the new folder ``folder``/documents and return the documents.

    A competition's file lies in the folder ``competition=<id>``. Unknown values are written as null.
    """
    competition_states(spark, feeds_dir).write.parquet(f"{folder}/index")
    index = spark.read.parquet(f"{folder}/index")
    with_nulls = {"ignoreNullFields": "false"}
    (index.select(F.col("competition_id").alias("competition"), "content.*").write.partitionBy("competition")
     .options(**with_nulls).json(f"{folder}/documents"))
    return index.select("competition_id", "updated_at", F.to_json("content", with_nulls).alias("document"))


def competition_documents(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Publish the current state of every competition as nested JSON documents."""
    return publish_competitions(spark, feeds_dir, new_run_folder(spark, "competitions"))
