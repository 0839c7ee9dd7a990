"""Forecasts learned from the season's own documents.

Everything before the cutoff is all that a forecast knows: the models learn how
the time from an earlier day to the cutoff went, and are applied to the time
from the cutoff to the end of the season. Both models are fitted with distributed aggregates only: least squares via
the normal equations (sums of products computed by one aggregation, a tiny
system solved on the driver), so training cost grows linearly with the data
and nothing but a handful of numbers reaches the driver.
"""

from __future__ import annotations

from datetime import timedelta

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.operators.dedupe import latest_documents
from starloom.plans.analytics import table_entries, table_fields
from starloom.plans.common import FIRST_LOAD
from starloom.sources.feeds import before, distinct_documents, read_feed

MID_SEASON = FIRST_LOAD
#: The models learn from what happened in this time before the cutoff.
LEARNT_TIME = timedelta(days=75)


def fit_least_squares(rows: DataFrame, features: list[str], target: str) -> list[float]:
    """Coefficients (intercept first) minimizing squared error, from one aggregation."""
    cols = ["_one", *features]
    x = rows.select(F.lit(1.0).alias("_one"), *[F.col(f).cast("double") for f in features],
                    F.col(target).cast("double").alias("_y")).dropna()
    sums = [F.sum(F.col(a) * F.col(b)).alias(f"xx_{i}_{j}")
            for i, a in enumerate(cols) for j, b in enumerate(cols) if j >= i]
    sums += [F.sum(F.col(a) * F.col("_y")).alias(f"xy_{i}") for i, a in enumerate(cols)]
    row = x.agg(*sums).first().asDict()
    k = len(cols)
    xtx = np.zeros((k, k))
    xty = np.zeros(k)
    for i in range(k):
        xty[i] = row[f"xy_{i}"] or 0.0
        for j in range(i, k):
            xtx[i, j] = xtx[j, i] = row[f"xx_{i}_{j}"] or 0.0
    coef, *_ = np.linalg.lstsq(xtx + 1e-9 * np.eye(k), xty, rcond=None)
    return [float(c) for c in coef]


def _league_tables(standings: DataFrame, upto=None) -> DataFrame:
    """The latest overall table of every league, of those fetched before ``upto``, with rates per game."""
    docs = standings.where(F.col("competition.type") == "LEAGUE")
    latest = latest_documents(docs if upto is None else before(docs, upto), F.col("competition.id"), "competition_id")
    rows = (table_entries(docs, distinct=True).join(latest, ["competition_id", "fetch_id"], "left_semi")
            .where((F.col("table_type") == "TOTAL") & F.col("group_name").isNull()
                   & F.col("e.team.id").isNotNull() & (F.col("e.playedGames") > 0))
            .select("competition_id", F.col("e.team.id").alias("team_id"), "fetched_at",
                    F.col("e.position").alias("position"), F.col("e.playedGames").alias("played"),
                    F.col("e.points").alias("points"), (F.col("e.points") / F.col("e.playedGames")).alias("ppg"),
                    ((F.col("e.goalsFor") - F.col("e.goalsAgainst")) / F.col("e.playedGames")).alias("gdpg")))
    clubs = rows.groupBy("competition_id").agg(F.count_distinct("team_id").alias("clubs"))
    return rows.join(clubs, "competition_id").withColumn("rel_position", F.col("position") / F.col("clubs"))


def final_points_forecast(spark: SparkSession, feeds_dir: str, cutoff=MID_SEASON) -> DataFrame:
    """Forecast each league club's final points from the tables fetched before ``cutoff``.

    A linear model of the points per game that clubs went on to gain, on
    their points and goal difference per game and relative position, gives
    the rate for the games left; every club meets every other one twice.
    ``steady_points`` extends the current rate instead. ``final_points`` and
    ``error`` are NULL until a later table shows all games played.
    """
    standings = read_feed(spark, feeds_dir, "standings", (
        "competition.type", *table_fields("playedGames", "points", "goalsFor", "goalsAgainst")))
    early, now = _league_tables(standings, cutoff - LEARNT_TIME), _league_tables(standings, cutoff)
    later = now.select("competition_id", "team_id", F.col("played").alias("p2"), F.col("points").alias("pts2"))
    seen = (early.join(later, ["competition_id", "team_id"]).where("p2 > played")
            .withColumn("next_ppg", (F.col("pts2") - F.col("points")) / (F.col("p2") - F.col("played"))))
    features = ["ppg", "gdpg", "rel_position"]
    coef = fit_least_squares(seen, features, "next_ppg")
    if not any(coef):  # no earlier tables to learn from
        coef = [0.0, 1.0, 0.0, 0.0]
    rate = F.lit(coef[0])
    for c, name in zip(coef[1:], features):
        rate = rate + F.lit(c) * F.coalesce(name, F.lit(0.0))
    games = 2 * (F.col("clubs") - 1)
    left = F.greatest(games - F.col("played"), F.lit(0))
    forecast = F.col("points") + F.least(F.greatest(rate, F.lit(0.0)), F.lit(3.0)) * left
    final = (_league_tables(standings).where(F.col("played") >= games)
             .select("competition_id", "team_id", F.col("points").alias("final_points")))
    return (now.join(final, ["competition_id", "team_id"], "left")
            .select("competition_id", "team_id", F.col("position").alias("mid_position"),
                    F.col("played").alias("mid_played"), F.col("points").alias("mid_points"),
                    forecast.alias("forecast_points"), (F.col("points") + F.col("ppg") * left).alias("steady_points"),
                    "final_points", (forecast - F.col("final_points")).alias("error")))


def top_scorer_forecast(spark: SparkSession, feeds_dir: str, cutoff=MID_SEASON) -> DataFrame:
    """Forecast each competition's final top scorer from documents fetched before ``cutoff``.

    A least-squares model of a player's later goals, on the goals so far and
    those that the player's rate would add until then, learns from the time
    before the cutoff. Leagues last twice the number of clubs minus one
    matchdays; cups have none left. ``leader_player_id`` is the cutoff's
    leader, the naive forecast. The actual top scorer comes from the
    competition's latest document.
    """
    scorers = read_feed(spark, feeds_dir, "scorers")

    def state(docs: DataFrame) -> DataFrame:
        latest = latest_documents(docs, F.col("competition.id"), "competition_id")
        chosen = scorers.join(latest, (scorers["competition.id"] == latest["competition_id"])
                              & (scorers["fetch_id"] == latest["fetch_id"]), "left_semi")
        rows = (distinct_documents(chosen)
                .select(F.col("competition.id").alias("competition_id"), F.col("competition.type").alias("ctype"),
                        F.coalesce("season.currentMatchday", F.lit(0)).alias("matchday"), F.explode("scorers").alias("s"))
                .where(F.col("s.player.id").isNotNull() & F.col("s.goals").isNotNull()))
        return (rows.groupBy("competition_id", "ctype", "matchday", F.col("s.player.id").alias("player_id"))
                .agg(F.max(F.struct("s.goals", "s.playedMatches", "s.player.name")).alias("s"))
                .select("competition_id", "ctype", "matchday", "player_id", F.col("s.name").alias("player_name"),
                        F.col("s.goals").cast("double").alias("goals"),
                        F.when(F.col("s.playedMatches") > 0, F.col("s.goals") / F.col("s.playedMatches"))
                        .otherwise(0.0).alias("rate")))

    early, now = state(before(scorers, cutoff - LEARNT_TIME)), state(before(scorers, cutoff))
    later = now.select("competition_id", "player_id", F.col("goals").alias("later_goals"), F.col("matchday").alias("later_day"))
    seen = (early.join(later, ["competition_id", "player_id"])
            .withColumn("extra", F.col("rate") * F.greatest(F.col("later_day") - F.col("matchday"), F.lit(0))))
    coef = fit_least_squares(seen, ["goals", "extra"], "later_goals")
    if not any(coef):  # no earlier documents to learn from
        coef = [0.0, 1.0, 1.0]
    squads = before(read_feed(spark, feeds_dir, "player_details", ("competition.id", "teams.id")), cutoff)
    squad_doc = latest_documents(squads, F.col("competition.id"), "competition_id")
    clubs = (squads.join(squad_doc, (squads["competition.id"] == squad_doc["competition_id"])
                         & (squads["fetch_id"] == squad_doc["fetch_id"]), "left_semi")
             .select(F.col("competition.id").alias("competition_id"), F.explode("teams.id").alias("club"))
             .groupBy("competition_id").agg(F.count_distinct("club").alias("clubs")))
    last_day = F.when(F.col("ctype") == "LEAGUE", 2 * (F.col("clubs") - 1))
    left = F.greatest(F.coalesce(last_day - F.col("matchday"), F.lit(0)), F.lit(0))
    predicted = now.join(clubs, "competition_id", "left").withColumn(
        "predicted_goals", F.lit(coef[0]) + F.lit(coef[1]) * F.col("goals") + F.lit(coef[2]) * F.col("rate") * left)
    pick = predicted.groupBy("competition_id").agg(
        F.max_by("player_id", F.struct("goals", F.negative("player_id"))).alias("leader"),
        F.max_by(F.struct("player_id", "player_name", "goals", "predicted_goals"),
                 F.struct("predicted_goals", "goals", F.negative("player_id"))).alias("f"))
    actual = state(scorers).groupBy("competition_id").agg(
        F.max_by(F.struct("player_id", "goals"), F.struct("goals", F.negative("player_id"))).alias("a"))
    return (pick.join(actual, "competition_id", "left")
            .select("competition_id", F.col("f.player_id").alias("forecast_player_id"),
                    F.col("f.player_name").alias("forecast_player_name"),
                    F.col("f.goals").cast("bigint").alias("goals_at_cutoff"), F.col("f.predicted_goals").alias("predicted_goals"),
                    F.col("leader").alias("leader_player_id"), F.col("a.player_id").alias("actual_player_id"),
                    F.col("a.goals").cast("bigint").alias("actual_goals"),
                    (F.col("f.player_id") == F.col("a.player_id")).alias("correct"),
                    (F.col("leader") == F.col("a.player_id")).alias("leader_correct")))
