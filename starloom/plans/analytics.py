"""Analytic queries over the landed documents: tables, scorers, squads, seasons.

"Latest document" always means the greatest ``fetched_at``, ties broken by
the larger ``fetch_id``. Latest documents are found with a grouped maximum
and selected with a join on ``(group, fetch_id)`` before any array is
exploded, so only the chosen documents are flattened. Copies of a document
are identical, so they are dropped by ``fetch_id`` after that selection.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starloom.functions import normalize, parse_loose_date
from starloom.operators.dedupe import first_per_key, latest_documents
from starloom.operators.runs import as_of_join, collapse_runs, previous_values
from starloom.sources.feeds import distinct_documents, read_feed

MEASURES = {"playedGames": "played_games", "won": "won", "draw": "draw", "lost": "lost",
            "points": "points", "goalsFor": "goals_for", "goalsAgainst": "goals_against",
            "goalDifference": "goal_difference"}


def table_fields(*measures: str) -> tuple[str, ...]:
    """The fields of standings documents that ``table_entries`` needs, with some of each entry's."""
    return ("competition.id", "standings.type", "standings.group",
            *[f"standings.table.{m}" for m in ("position", "team.id", *measures)])


def squad_fields(*fields: str) -> tuple[str, ...]:
    """The fields of player_details documents that ``squad_listings`` needs, with some of each player's."""
    return ("competition.id", "teams.id", *[f"teams.squad.{f}" for f in ("id", *fields)])


def latest_per_competition(docs: DataFrame) -> DataFrame:
    """The latest document of every non-NULL competition, each document once."""
    latest = latest_documents(docs, F.col("competition.id"), "competition_id")
    chosen = docs.join(latest, (docs["competition.id"] == latest["competition_id"])
                       & (docs["fetch_id"] == latest["fetch_id"]), "left_semi")
    return distinct_documents(chosen)


def table_entries(standings: DataFrame, distinct: bool = False) -> DataFrame:
    """One row per entry of every table: document, table type and group, entry fields.

    With ``distinct`` each document counts once: copies are dropped on the
    flattened rows by (fetch_id, table position, entry position), so only
    single entries, with the fields that were read, are shuffled (and copies meeting in one task are
    dropped before the shuffle), never whole documents.
    """
    entries = (standings.select("fetch_id", "fetched_at", F.col("competition.id").alias("competition_id"),
                                F.posexplode("standings").alias("st_pos", "st"))
               .select("fetch_id", "fetched_at", "competition_id", "st_pos",
                       F.col("st.type").alias("table_type"), F.col("st.group").alias("group_name"),
                       F.posexplode("st.table").alias("e_pos", "e")))
    if distinct:
        entries = entries.dropDuplicates(["fetch_id", "st_pos", "e_pos"])
    return entries


# -- standings ---------------------------------------------------------------

def build_latest_standings(standings: DataFrame) -> DataFrame:
    e = table_entries(latest_per_competition(standings)).where(F.col("table_type") == "TOTAL")
    return e.select("competition_id", "fetch_id", "fetched_at", "group_name",
                    F.col("e.position").alias("position"), F.col("e.team.id").alias("team_id"),
                    normalize(F.col("e.team.shortName")).alias("short_name"),
                    *[F.col(f"e.{k}").alias(v) for k, v in MEASURES.items()])


def latest_standings(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Current overall table of every competition from its latest standings document."""
    return build_latest_standings(read_feed(spark, feeds_dir, "standings", table_fields("team.shortName", *MEASURES)))


def league_position_movement(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Each club's position in successive overall tables and how far it moved."""
    e = (table_entries(read_feed(spark, feeds_dir, "standings", table_fields()), distinct=True)
         .where((F.col("table_type") == "TOTAL") & F.col("group_name").isNull()
                & F.col("e.team.id").isNotNull())
         .select("competition_id", F.col("e.team.id").alias("team_id"), "fetch_id", "fetched_at",
                 F.col("e.position").alias("position")))
    prev = previous_values(e, ["competition_id", "team_id"], "fetched_at", "fetch_id", ["position"])
    return prev.select("competition_id", "team_id", "fetch_id", "fetched_at", "position",
                       F.col("prev_position"),
                       (F.col("prev_position") - F.col("position")).alias("moved"))


def standings_rank_recheck(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Entries of overall tables whose delivered position disagrees with the recomputed rank."""
    e = table_entries(read_feed(spark, feeds_dir, "standings", table_fields("points", "goalsFor", "goalsAgainst")), distinct=True).where(
        F.col("table_type") == "TOTAL")
    w = Window.partitionBy("fetch_id", "group_name").orderBy(
        F.col("e.points").desc_nulls_last(),
        (F.col("e.goalsFor") - F.col("e.goalsAgainst")).desc_nulls_last(),
        F.col("e.goalsFor").desc_nulls_last(), F.col("e.team.id").asc_nulls_last())
    ranked = e.select("fetch_id", "group_name", F.col("e.team.id").alias("team_id"),
                      F.col("e.position").alias("position"),
                      F.row_number().over(w).cast("bigint").alias("computed_position"))
    return ranked.where(F.col("position").isNull()
                        | (F.col("position") != F.col("computed_position")))


def home_away_consistency(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Whether each club's overall record equals home plus away, per document."""
    e = (table_entries(read_feed(spark, feeds_dir, "standings", table_fields("won", "draw", "lost", "goalsFor", "goalsAgainst", "points")), distinct=True)
         .where(F.col("group_name").isNull() & F.col("table_type").isin("TOTAL", "HOME", "AWAY")
                & F.col("e.team.id").isNotNull()))
    fields = ["won", "draw", "lost", "goalsFor", "goalsAgainst", "points"]
    rec = F.struct(*[F.col(f"e.{f}").alias(f) for f in fields])
    by_type = e.groupBy("fetch_id", F.col("e.team.id").alias("team_id")).agg(
        *[F.first(F.when(F.col("table_type") == t, rec), ignorenulls=True).alias(t)
          for t in ("TOTAL", "HOME", "AWAY")])
    complete = by_type.where(F.col("TOTAL").isNotNull() & F.col("HOME").isNotNull()
                             & F.col("AWAY").isNotNull())
    consistent = None
    for f in fields:
        c = F.col(f"TOTAL.{f}") == F.col(f"HOME.{f}") + F.col(f"AWAY.{f}")
        consistent = c if consistent is None else consistent & c
    return complete.select("fetch_id", "team_id", F.col("TOTAL.points").alias("points_total"),
                           F.col("HOME.points").alias("points_home"),
                           F.col("AWAY.points").alias("points_away"),
                           consistent.alias("consistent"))


def standings_arithmetic_check(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Table entries whose games, points or goal difference do not add up."""
    e = table_entries(read_feed(spark, feeds_dir, "standings", table_fields(*MEASURES)), distinct=True)

    def g(field: str):
        return F.col(f"e.{field}")

    rules = F.array(
        F.struct(F.lit("games").alias("rule"), g("playedGames").alias("delivered"),
                 (g("won") + g("draw") + g("lost")).alias("expected")),
        F.struct(F.lit("points").alias("rule"), g("points").alias("delivered"),
                 (F.lit(3) * g("won") + g("draw")).alias("expected")),
        F.struct(F.lit("goal_difference").alias("rule"), g("goalDifference").alias("delivered"),
                 (g("goalsFor") - g("goalsAgainst")).alias("expected")))
    checked = e.select("fetch_id", "table_type", "group_name", F.col("e.team.id").alias("team_id"),
                       F.col("e.position").alias("position"), F.explode(rules).alias("r"))
    return (checked.where(F.col("r.delivered") != F.col("r.expected"))
            .select("fetch_id", "table_type", "group_name", "team_id", "position",
                    F.col("r.rule").alias("rule"), F.col("r.delivered").alias("delivered"),
                    F.col("r.expected").alias("expected")))


# -- scorers -----------------------------------------------------------------

def latest_scorer_entries(scorers: DataFrame) -> DataFrame:
    docs = latest_per_competition(scorers)
    return docs.select(F.col("competition.id").alias("competition_id"), "fetch_id",
                       F.explode("scorers").alias("s"))


def scorer_fields() -> tuple[str, ...]:
    """The fields of scorers documents that ``scorer_totals`` needs."""
    return ("competition.id", "scorers.player.id", "scorers.team.id",
            *[f"scorers.{m}" for m in ("goals", "assists", "penalties", "playedMatches")])


def scorer_totals(scorers: DataFrame) -> DataFrame:
    """Per competition and player the entry of the most recently fetched document, of a table or a stream."""
    entries = (scorers.select(F.col("competition.id").alias("competition_id"), "fetched_at", "fetch_id",
                              F.explode("scorers").alias("s"))
               .where(F.col("competition_id").isNotNull() & F.col("s.player.id").isNotNull()))
    return (entries.groupBy("competition_id", F.col("s.player.id").alias("player_id"))
            .agg(F.max(F.struct("fetched_at", "fetch_id", F.col("s.team.id").alias("club_id"),
                                F.col("s.goals").alias("goals"), F.col("s.assists").alias("assists"),
                                F.col("s.penalties").alias("penalties"),
                                F.col("s.playedMatches").alias("played_matches"))).alias("e"))
            .select("competition_id", "player_id", "e.club_id", "e.goals", "e.assists", "e.penalties",
                    "e.played_matches", "e.fetched_at"))


def top_scorers_latest(spark: SparkSession, feeds_dir: str, top: int = 10) -> DataFrame:
    """Top scorers (ten by default) of every competition from its latest scorers document."""
    e = latest_scorer_entries(read_feed(spark, feeds_dir, "scorers", ("competition.id", "scorers.player.id", "scorers.team.id", "scorers.goals", "scorers.playedMatches", "scorers.player.name", "scorers.assists"))).where(F.col("s.goals").isNotNull())
    w = Window.partitionBy("competition_id").orderBy(
        F.col("s.goals").desc(), F.col("s.playedMatches").asc_nulls_last(),
        F.col("s.player.id").asc_nulls_last())
    ranked = e.select("competition_id", F.row_number().over(w).alias("rank"), "s")
    return ranked.where(F.col("rank") <= top).select(
        "competition_id", F.col("rank").cast("int").alias("rank"),
        F.col("s.player.id").alias("player_id"), normalize(F.col("s.player.name")).alias("player_name"),
        F.col("s.team.id").alias("club_id"), F.col("s.goals").alias("goals"),
        F.coalesce(F.col("s.assists"), F.lit(0).cast("bigint")).alias("assists"),
        F.col("s.playedMatches").alias("played_matches"))


def scorer_goal_share(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Each leading scorer's share of their club's goals in the latest documents."""
    e = (latest_scorer_entries(read_feed(spark, feeds_dir, "scorers", ("competition.id", "scorers.player.id", "scorers.team.id", "scorers.goals", "scorers.playedMatches")))
         .where(F.col("s.player.id").isNotNull())
         .select("competition_id", F.col("s.player.id").alias("player_id"),
                 F.col("s.team.id").alias("club_id"), F.col("s.goals").alias("goals"),
                 F.col("s.playedMatches").alias("played")))
    club_goals = (build_latest_standings(read_feed(spark, feeds_dir, "standings", table_fields("team.shortName", *MEASURES)))
                  .where(F.col("team_id").isNotNull())
                  .groupBy("competition_id", "team_id").agg(F.max("goals_for").alias("club_goals")))
    joined = e.join(club_goals, (e["competition_id"] == club_goals["competition_id"])
                    & (e["club_id"] == club_goals["team_id"]), "left")
    return joined.select(
        e["competition_id"], "player_id", "club_id", "goals", "club_goals",
        F.when(F.col("played") != 0, F.col("goals") / F.col("played")).alias("goals_per_match"),
        F.when(F.col("club_goals") != 0, F.col("goals") / F.col("club_goals")).alias("share"))


# -- squads and clubs ----------------------------------------------------------

def squad_listings(player_details: DataFrame, distinct: bool = False, named: bool = False) -> DataFrame:
    """Squad listings with document, club and array positions.

    A club with a NULL or empty squad gives one row with NULL ``p``; ``named``
    adds the club's name. With
    ``distinct`` each document counts once (copies dropped on the flattened
    rows by their array positions, never by shuffling whole documents).
    """
    teams = player_details.select(F.col("competition.id").alias("competition_id"), "fetch_id",
                                  "fetched_at", F.posexplode("teams").alias("team_pos", "t"))
    rows = teams.select("competition_id", "fetch_id", "fetched_at", "team_pos",
                        F.col("t.id").alias("club_id"), *([F.col("t.name").alias("club_name")] if named else []),
                        F.posexplode_outer("t.squad").alias("squad_pos", "p"))
    if distinct:
        rows = rows.dropDuplicates(["fetch_id", "team_pos", "squad_pos"])
    return rows


def whole_years(born, on_year: int, on_month: int, on_day: int):
    """Age in completed years on a fixed day."""
    before_birthday = ((F.month(born) > on_month)
                       | ((F.month(born) == on_month) & (F.dayofmonth(born) > on_day)))
    return F.lit(on_year) - F.year(born) - F.when(before_birthday, 1).otherwise(0)


def squad_profile_by_club(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Squad size and average age per club from its competition's latest squad document."""
    docs = latest_per_competition(read_feed(spark, feeds_dir, "player_details", squad_fields("dateOfBirth")))
    rows = squad_listings(docs).where(F.col("club_id").isNotNull())
    first_seen = (rows.where(F.col("p.id").isNotNull())
                  .groupBy("fetch_id", F.col("p.id").alias("pid"))
                  .agg(F.min_by(F.col("p.dateOfBirth"), F.struct("team_pos", "squad_pos")).alias("dob")))
    ages = first_seen.select("fetch_id", "pid",
                             whole_years(parse_loose_date("dob"), 2024, 7, 1).alias("age"))
    players = (rows.where(F.col("p.id").isNotNull())
               .select("competition_id", "club_id", "fetch_id", F.col("p.id").alias("pid")).distinct()
               .join(ages, ["fetch_id", "pid"], "left"))
    per_club = players.groupBy("competition_id", "club_id").agg(
        F.count("pid").alias("players"), F.count("age").alias("dated"),
        F.avg("age").alias("avg_age"))
    listings = rows.groupBy("competition_id", "club_id").agg(F.count("p").alias("listings"))
    return (listings.join(per_club, ["competition_id", "club_id"], "left")
            .select("competition_id", "club_id", "listings",
                    F.coalesce("players", F.lit(0)).cast("bigint").alias("players"),
                    F.coalesce("dated", F.lit(0)).cast("bigint").alias("dated"),
                    F.col("avg_age").cast("double").alias("avg_age")))


def nationality_mix(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Distinct players per nationality in each competition's latest squad listings."""
    docs = latest_per_competition(read_feed(spark, feeds_dir, "player_details", squad_fields("nationality")))
    rows = (squad_listings(docs).where(F.col("p.id").isNotNull())
            .select("competition_id", F.col("p.id").alias("pid"),
                    normalize(F.col("p.nationality")).alias("nationality")))
    per_nat = rows.groupBy("competition_id", "nationality").agg(F.countDistinct("pid").alias("players"))
    totals = rows.groupBy("competition_id").agg(F.countDistinct("pid").alias("_all"))
    return (per_nat.join(totals, "competition_id")
            .select("competition_id", "nationality", "players",
                    (F.col("players") / F.col("_all")).alias("share")))


def squad_roster_changes(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Players added to and removed from each club's listing between its documents."""
    rosters = (squad_listings(read_feed(spark, feeds_dir, "player_details", squad_fields()), distinct=True)
               .where(F.col("club_id").isNotNull())
               .groupBy("club_id", "fetch_id", "fetched_at")
               .agg(F.array_sort(F.collect_set(F.col("p.id"))).alias("roster")))
    prev = previous_values(rosters, ["club_id"], "fetched_at", "fetch_id", ["roster"])
    changed = prev.where(F.col("has_prev")).select(
        "club_id", "fetch_id", "fetched_at",
        F.size(F.array_except("roster", "prev_roster")).cast("bigint").alias("added"),
        F.size(F.array_except("prev_roster", "roster")).cast("bigint").alias("removed"))
    return changed.where((F.col("added") > 0) | (F.col("removed") > 0))


def manager_tenures(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Runs of the same coach at each club across successive teams documents."""
    listings = (read_feed(spark, feeds_dir, "teams")
                .select("fetch_id", "fetched_at", F.posexplode("teams").alias("pos", "t"))
                .where(F.col("t.id").isNotNull())
                .select(F.col("t.id").alias("club_id"), "fetched_at", "fetch_id", "pos",
                        F.col("t.coach.id").alias("manager_id"),
                        normalize(F.col("t.coach.name")).alias("manager_name"))
                .dropDuplicates(["fetch_id", "pos"])
                .withColumn("order_in_time", F.struct("fetch_id", "pos")))
    runs = collapse_runs(listings, ["club_id"], "fetched_at", "order_in_time", "manager_id",
                         carry=["manager_name"])
    return runs.select("club_id", "manager_id", "manager_name",
                       F.col("first_ts").alias("first_seen"), F.col("last_ts").alias("last_seen"),
                       F.col("observations").alias("documents"))


def season_progress(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Per season: documents, fetch span, latest matchday and winner from teams documents."""
    docs = (read_feed(spark, feeds_dir, "teams")
            .where(F.col("season.id").isNotNull())
            .select(F.col("season.id").alias("season_id"), "fetch_id", "fetched_at",
                    F.col("competition.id").alias("competition_id"),
                    F.col("season.currentMatchday").alias("matchday"),
                    F.col("season.winner").alias("winner"))
            .dropDuplicates(["fetch_id"]))
    at = F.struct("fetched_at", "fetch_id")
    return docs.groupBy("season_id").agg(
        F.max_by("competition_id", at).alias("competition_id"),
        F.count(F.lit(1)).alias("documents"), F.min("fetched_at").alias("first_fetch"),
        F.max("fetched_at").alias("last_fetch"), F.max("matchday").alias("max_matchday"),
        F.max_by(F.col("winner"), F.when(F.col("winner").isNotNull(), at)).alias("winner"))


def club_competitions(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Competitions each club runs in, from the latest club_info document listing it."""
    listings = (read_feed(spark, feeds_dir, "club_info")
                .select("fetch_id", "fetched_at", F.explode("teams").alias("t"))
                .where(F.col("t.id").isNotNull())
                .select(F.col("t.id").alias("club_id"), "fetch_id", "fetched_at",
                        F.col("t.runningCompetitions").alias("rc")))
    latest = (listings.groupBy("club_id")
              .agg(F.max(F.struct("fetched_at", "fetch_id")).alias("_l"))
              .select("club_id", F.col("_l.fetch_id").alias("fetch_id")))
    chosen = listings.join(latest, ["club_id", "fetch_id"], "left_semi")
    ids = (chosen.select("club_id", F.explode_outer("rc.id").alias("cid"))
           .groupBy("club_id").agg(F.array_sort(F.collect_set("cid")).alias("competition_ids")))
    return ids.select("club_id", F.size("competition_ids").cast("bigint").alias("competitions"),
                      "competition_ids")


def standings_snapshot_fact(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Additive standings fact: one row per overall-table entry of every document, with its coach.

    Each club's entry in a document's overall (TOTAL) tables is one row keyed
    by (competition, fetch_id, club), so points can be summed or averaged per
    snapshot without the fan-out of the version-keyed fact. The coach is the
    one listed for the club in the latest teams document fetched at or
    before the standings document (an as-of join on fetch time).
    """
    entries = (table_entries(read_feed(spark, feeds_dir, "standings", table_fields("playedGames", "points", "goalDifference")), distinct=True)
               .where((F.col("table_type") == "TOTAL") & F.col("e.team.id").isNotNull()
                      & F.col("competition_id").isNotNull())
               .select("competition_id", "fetch_id", "fetched_at", "group_name",
                       F.col("e.team.id").alias("club_id"), F.col("e.position").alias("position"),
                       F.col("e.playedGames").alias("played_games"), F.col("e.points").alias("points"),
                       F.col("e.goalDifference").alias("goal_difference")))
    entries = first_per_key(entries, ["fetch_id", "club_id"], [F.col("position").asc_nulls_last()])
    coaches = (read_feed(spark, feeds_dir, "teams")
               .select("fetch_id", "fetched_at", F.posexplode("teams").alias("pos", "t"))
               .where(F.col("t.id").isNotNull())
               .select(F.col("t.id").alias("club_id"), "fetched_at", "fetch_id", "pos",
                       F.col("t.coach.id").alias("manager_id"),
                       normalize(F.col("t.coach.name")).alias("manager_name")))
    coaches = first_per_key(coaches, ["club_id", "fetched_at"],
                            [F.col("fetch_id").desc(), F.col("pos").asc()])
    coaches = coaches.select("club_id", "fetched_at", "manager_id", "manager_name",
                             F.col("fetched_at").alias("coach_seen_at"))
    return as_of_join(entries, coaches, ["club_id"], "fetched_at",
                      ["manager_id", "manager_name", "coach_seen_at"]).select(
        "competition_id", "fetch_id", "fetched_at", "club_id", "group_name", "position", "played_games",
        "points", "goal_difference", "manager_id", "manager_name", "coach_seen_at")
