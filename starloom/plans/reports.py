"""Reports over the gold dimensions and facts of the two-load scenario."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.functions import utc
from starloom.operators.dedupe import first_per_key
from starloom.operators.keys import next_key
from starloom.operators.scd import current_versions, version_history
from starloom.plans import bronze, silver
from starloom.plans.analytics import table_entries
from starloom.plans.common import FIRST_LOAD, SECOND_LOAD
from starloom.plans.gold import Warehouse, managers_after_two_loads, players_after_two_loads
from starloom.sources.feeds import read_feed
from starloom.sources.tables import conform

# End of the season and the window in which expiring contracts are reported.
SEASON_END_DAY = date(2025, 7, 1)
EXPIRY_WINDOW_END = date(2025, 12, 31)


def player_version_history(spark: SparkSession, feeds_dir: str, pid: int | None = None) -> DataFrame:
    """One player's versions, oldest first (default: smallest id with two versions)."""
    _, dim = players_after_two_loads(spark, feeds_dir)
    if pid is None:
        row = (dim.where(F.col("player_id").isNotNull()).groupBy("player_id").count()
               .where(F.col("count") >= 2).agg(F.min("player_id")).first())
        pid = row[0] if row and row[0] is not None else -1
    return version_history(dim, "player_id", pid,
                           ["player_id", "player_name", "valid_from", "valid_to", "is_current"],
                           "player_sk")


def manager_point_lookup(spark: SparkSession, feeds_dir: str, mid: int | None = None,
                         name: str | None = None) -> DataFrame:
    """All versions of one manager by id or by exact stored name.

    Defaults: the largest manager id, and the stored name of the smallest
    manager id (its latest version).
    """
    _, dim = managers_after_two_loads(spark, feeds_dir)
    keyed = dim.where(F.col("manager_id").isNotNull())
    if mid is None:
        mid = keyed.agg(F.max("manager_id")).first()[0]
    if name is None:
        smallest = keyed.agg(F.min("manager_id")).first()[0]
        latest = (keyed.where(F.col("manager_id") == smallest)
                  .orderBy(F.col("valid_from").desc(), F.col("manager_sk").desc()).first())
        name = latest.manager_name if latest else None
    cond = (F.col("manager_id") == F.lit(mid)) | (F.col("manager_name") == F.lit(name))
    return dim.where(F.coalesce(cond, F.lit(False))).drop("manager_sk", "source", "record_hash")


def current_squads(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Open player versions per club: count, distinct players and sorted names."""
    _, dim = players_after_two_loads(spark, feeds_dir)
    cur = current_versions(dim).where(F.col("club_id").isNotNull())
    return cur.groupBy("club_id").agg(
        F.count(F.lit(1)).alias("players"), F.count_distinct("player_id").alias("distinct_players"),
        F.array_sort(F.collect_list("player_name")).alias("names"))


def contracts_expiring(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Current managers whose contract ends within the half year after the season."""
    _, dim = managers_after_two_loads(spark, feeds_dir)
    start, end = F.lit(SEASON_END_DAY), F.lit(EXPIRY_WINDOW_END)
    return (current_versions(dim).where(F.col("contract_end_date").between(start, end))
            .select("manager_id", "club_id", "manager_name", "contract_end_date",
                    F.datediff("contract_end_date", start).cast("int").alias("days_left")))


def clubs_with_several_current_managers(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Clubs ending with more than one open manager version."""
    _, dim = managers_after_two_loads(spark, feeds_dir)
    cur = current_versions(dim).where(F.col("club_id").isNotNull())
    # NULL ids sort after every id: encode them as the largest long, sort, decode.
    top = F.lit(9223372036854775807)
    grouped = cur.groupBy("club_id").agg(
        F.count(F.lit(1)).alias("current_versions"),
        F.array_sort(F.collect_list(F.coalesce(F.col("manager_id").cast("bigint"), top))).alias("_ids"))
    return (grouped.where(F.col("current_versions") >= 2)
            .select("club_id", F.col("current_versions").cast("bigint"),
                    F.transform("_ids", lambda x: F.when(x != top, x.cast("int"))).alias("manager_ids")))


def scd2_load_summary(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """What each of the two player loads did: opened, closed and untouched versions."""
    _, dim = players_after_two_loads(spark, feeds_dir)
    first_seen = (dim.where(F.col("player_id").isNotNull()).groupBy("player_id")
                  .agg(F.min("valid_from").alias("_first")))
    d = dim.join(first_seen, "player_id", "left")
    parts = []
    for n, at in ((1, FIRST_LOAD), (2, SECOND_LOAD)):
        t = F.lit(at).cast("timestamp")
        opened_here = F.col("valid_from") == t
        is_new = F.col("player_id").isNull() | (F.col("_first") == t)
        parts.append(d.agg(
            F.count(F.when(opened_here & is_new, 1)).alias("opened_new"),
            F.count(F.when(opened_here & ~is_new, 1)).alias("opened_changed"),
            F.count(F.when(F.col("valid_to") == t, 1)).alias("closed"),
            F.count(F.when((F.col("valid_from") < t)
                           & (F.col("valid_to").isNull() | (F.col("valid_to") > t)), 1)).alias("untouched"))
            .select(F.lit(n).alias("load_no"), t.alias("load_time"),
                    *[F.col(c).cast("bigint") for c in ("opened_new", "opened_changed", "closed", "untouched")]))
    return parts[0].unionByName(parts[1])


def orphan_scorer_facts(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Silver scorer rows the fact join drops: NULL ids and players with no version."""
    _, dim = players_after_two_loads(spark, feeds_dir)
    scorers = silver.build_scorers(bronze.build_scorers(read_feed(spark, feeds_dir, "scorers")), SECOND_LOAD)
    known = dim.where(F.col("player_id").isNotNull()).select(F.col("player_id").cast("bigint").alias("player_id")).distinct()
    unknown = scorers.where(F.col("player_id").isNotNull()).join(known, "player_id", "left_anti")
    nulls = scorers.where(F.col("player_id").isNull())
    return (nulls.select("player_id", "club_id", "goals", F.lit("null_key").alias("reason"))
            .unionByName(unknown.select("player_id", "club_id", "goals",
                                        F.lit("unknown_player").alias("reason"))))


def standings_fact_fanout(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Per club: standings rows, manager versions, player versions and their product."""
    wh = Warehouse(spark, feeds_dir)
    managers = wh.two_loads("dim_managers")
    players = wh.two_loads("dim_players")
    standings = silver.build_standings(bronze.build_standings(read_feed(spark, feeds_dir, "standings")))
    s = standings.where(F.col("club_id").isNotNull()).groupBy("club_id").agg(F.count(F.lit(1)).alias("standings_rows"))
    m = (managers.where(F.col("club_id").isNotNull()).groupBy(F.col("club_id").cast("bigint").alias("club_id"))
         .agg(F.count(F.lit(1)).alias("manager_versions")))
    p = (players.where(F.col("club_id").isNotNull()).groupBy(F.col("club_id").cast("bigint").alias("club_id"))
         .agg(F.count(F.lit(1)).alias("player_versions")))
    out = s.join(m, "club_id", "left").join(p, "club_id", "left").select(
        "club_id", F.col("standings_rows").cast("bigint"),
        F.coalesce("manager_versions", F.lit(0)).cast("bigint").alias("manager_versions"),
        F.coalesce("player_versions", F.lit(0)).cast("bigint").alias("player_versions"))
    return out.withColumn("fact_rows", F.col("standings_rows") * F.col("manager_versions") * F.col("player_versions"))


def latest_standings_with_staff(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Each club's latest overall table entry with its current managers and squad size."""
    wh = Warehouse(spark, feeds_dir)
    managers = wh.two_loads("dim_managers")
    players = wh.two_loads("dim_players")
    entries = (table_entries(read_feed(spark, feeds_dir, "standings"))
               .where((F.col("table_type") == "TOTAL") & F.col("e.team.id").isNotNull())
               .select(F.col("e.team.id").alias("club_id"), "competition_id", "fetch_id", "fetched_at",
                       F.col("e.position").alias("position"), F.col("e.points").alias("points"),
                       F.col("e.goalDifference").alias("goal_difference")))
    latest = first_per_key(entries, ["club_id"], [F.col("fetched_at").desc(), F.col("fetch_id").desc(),
                                                  F.col("position").asc_nulls_last()])
    cur_m = (current_versions(managers).where(F.col("club_id").isNotNull())
             .select(F.col("club_id").cast("bigint").alias("club_id"), "manager_sk", "manager_name"))
    squad = (current_versions(players).where(F.col("club_id").isNotNull())
             .groupBy(F.col("club_id").cast("bigint").alias("club_id"))
             .agg(F.count(F.lit(1)).alias("current_players")))
    return (latest.join(cur_m, "club_id", "left").join(squad, "club_id", "left")
            .select("club_id", "competition_id", "fetched_at", "position", "points", "goal_difference",
                    "manager_sk", "manager_name",
                    F.coalesce("current_players", F.lit(0)).cast("bigint").alias("current_players")))


# The literal row of the direct-insert check, as a data steward would type it.
DIRECT_INSERT_ROW = {
    "player_id": 445, "club_id": 57, "player_name": "Ardo Velm", "position": "midfielder",
    "date_of_birth": date(2000, 12, 30), "player_nationality": "germany",
    "valid_from": utc(2025, 12, 27, 18, 19, 49), "valid_to": None, "is_current": True,
    "ingestion_ts": utc(2025, 12, 27, 18, 19, 49), "source": "manual", "record_hash": "sljkhshbs8979",
}


def insert_rows(wh: Warehouse, name: str, rows: list[dict], sk: str) -> DataFrame:
    """Append literal rows to a stored Type 2 dimension, bypassing change logic.

    Each row gets a new surrogate key above every existing one; no other row
    changes, even when the key already has a current version.
    """
    target = wh.store.read(name)
    start = next_key(target, sk)
    schema = target.schema
    values = [tuple([start + i] + [r.get(f.name) for f in schema.fields[1:]]) for i, r in enumerate(rows)]
    literal = wh.spark.createDataFrame(values, schema)
    return wh.store.append(name, conform(literal, schema))


def dim_players_direct_insert(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Insert one literal player row into the stored dimension, then find it by exact name."""
    wh, _ = players_after_two_loads(spark, feeds_dir)
    dim = insert_rows(wh, "dim_players", [DIRECT_INSERT_ROW], "player_sk")
    return dim.where(F.col("player_name") == F.lit(DIRECT_INSERT_ROW["player_name"]))

