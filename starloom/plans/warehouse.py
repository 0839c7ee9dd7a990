"""Whole-warehouse jobs: the full load, and the daily replay of the player dimension."""

from __future__ import annotations

from datetime import date, datetime, time, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from starloom.functions import record_hash, utc_date
from starloom.operators.dedupe import first_per_key
from starloom.operators.keys import assign_surrogate_keys, next_key, reliable_checkpoint
from starloom.plans import bronze, silver
from starloom.plans.common import PLAYERS_LABEL, SECOND_LOAD, scratch_store
from starloom.plans.gold import (DIM_PLAYERS, GOLD_DIMENSIONS, STORED_TABLES, GoldTargetNotEmpty,
                                 Warehouse)
from starloom.sources.feeds import parts_for, read_feed
from starloom.sources.tables import TableStore, conform

SILVER_ORDER = ["dim_football_clubs", "dim_players", "dim_managers", "dim_season",
                "fact_league_standing", "fact_top_scorers"]


def full_load(wh: Warehouse, as_of=SECOND_LOAD) -> DataFrame:
    """Run every bronze, silver and gold job once at one ``as_of``; report row counts."""
    for name in (*GOLD_DIMENSIONS, "gold_fact_top_scorers", "gold_fact_league_standing"):
        if wh.store.exists(name) and wh.store.read(name).limit(1).count():
            raise GoldTargetNotEmpty(f"gold table {name!r} already holds rows")
    counts = [row for row in load_all(wh, as_of) if row[0] != "published"]
    return wh.spark.createDataFrame(counts, "layer string, table_name string, row_count bigint")


def load_all(wh: Warehouse, as_of, upto=None, arrived: tuple = (None, None), **properties) -> list[tuple[str, str, int]]:
    """Run every job once, into empty or filled tables; returns layer, name and row count of each table and copy.

    ``upto`` and ``arrived`` limit the documents that take part, as in :meth:`Warehouse.documents`.
    All tables and the published copies of the dimensions become current in
    one commit, which also records the load by its time and stores ``properties``:
    a load that stopped leaves nothing behind when it runs again, and a
    finished one isn't applied twice.
    """
    load, done = as_of.isoformat(), wh.store.properties.get("loads", [])
    if load not in done:
        with wh.store.transaction(loads=[*done, load], **properties):
            b = wh.load_bronze(upto=upto, arrived=arrived)
            s = {t: silver.write_silver(wh.store, t, b[silver.SILVER_TABLES[t][0]], as_of, wh.label) for t in SILVER_ORDER}
            wh.load_clubs(as_of, staged=s["dim_football_clubs"])
            wh.load_season(as_of, staged=s["dim_season"])
            wh.load_players(as_of, staged=s["dim_players"])
            wh.load_managers(as_of, staged=s["dim_managers"])
            wh.fact_scorers(as_of, staged=s["fact_top_scorers"])
            wh.fact_standings(as_of, staged=s["fact_league_standing"])
            for name in GOLD_DIMENSIONS:
                wh.publish(name, name)
    wh.name_dimensions()
    return [(layer, table, wh.store.read(name).count()) for layer, table, name in STORED_TABLES]


def warehouse_full_load(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Load all five feeds once into empty storage and report each table's row count."""
    return full_load(Warehouse(spark, feeds_dir))


# -- daily replay of the player dimension --------------------------------------

def _midnight(d: date) -> datetime:
    return datetime.combine(d, time(0), tzinfo=timezone.utc)


def arrival_days(player_details: DataFrame) -> list[date]:
    """Distinct UTC arrival dates, ascending (one per day of the season at most)."""
    days = player_details.select(utc_date("received_at").alias("d")).distinct().orderBy("d")
    return [r.d for r in days.collect()]


def state_changes(best: DataFrame, commits: list[date]) -> DataFrame:
    """Each player's newest listing so far, on days when it says something new and on the last day before a commit.

    ``commits`` are the last days of the commits. Other days change neither the dimension nor what a commit
    stores, so most listings needn't be stored and ordered again. ``best`` is partitioned by player.
    """
    w = Window.partitionBy("player_id").orderBy("day")
    state = F.struct("fetched_at", "fetch_id", *ATTRS[1:])
    commit = F.size(F.filter(F.array(*[F.lit(d) for d in commits]), lambda last: last < F.col("day")))
    running = best.select("player_id", "day", commit.alias("commit"),
                          F.max(state).over(w.rowsBetween(Window.unboundedPreceding, 0)).alias("s"))
    attrs = F.struct(*[F.col(f"s.{c}") for c in ATTRS[1:]])
    marked = running.select("*", (F.row_number().over(w) == 1).alias("first"), attrs.eqNullSafe(F.lag(attrs).over(w)).alias("same"),
                            F.col("commit").eqNullSafe(F.lead("commit").over(w)).alias("goes_on"))
    return marked.where("first or not same or not goes_on").select(*[F.col(c) if c in ("player_id", "day") else F.col(f"s.{c}") for c in best.columns])


def daily_candidates(player_details: DataFrame, commits: list[date] | None = None) -> DataFrame:
    """Per (player, arrival day): the day's best cleaned listing.

    Best means latest fetched_at, then larger fetch_id, then smaller club_id
    (NULL last), then smaller record hash: the silver rule. Copies of a
    document arrive together, so across days the (fetched_at, fetch_id)
    pair alone decides which listing is newer.

    The record hash follows from the other columns. It hardly compresses, so
    it is made where listings are compared and isn't kept. Listings move once, by
    player; those without an id, which may be many, move by player and day.
    Partitions are small enough to be sorted in memory.

    With ``commits``, players with an id keep only the days that :func:`state_changes`
    needs; that takes a replay from the first day on.
    """
    rows = (bronze.build_players(player_details, extra=("received_at",))
            .withColumn("day", utc_date("received_at")))
    cleaned = silver.clean_players(rows, extra=("day",)).drop("record_hash")
    order = [F.col("fetched_at").desc(), F.col("fetch_id").desc(), F.col("club_id").asc_nulls_last(), F.col("record_hash").asc()]

    def best(listings: DataFrame) -> DataFrame:
        hashed = listings.withColumn("record_hash", record_hash(*silver.PLAYER_HASH_INPUTS))
        return first_per_key(hashed, ["player_id", "day"], order).drop("record_hash")

    keyed = best(cleaned.where("player_id is not null").repartition(parts_for(player_details), "player_id"))
    return (state_changes(keyed, commits) if commits else keyed).unionByName(best(cleaned.where("player_id is null")))


ATTRS = ["player_id", "club_id", "player_name", "position", "date_of_birth", "player_nationality"]


def apply_load_chunk(dim: DataFrame, best: DataFrame, cands: DataFrame, days: list[date],
                     start_key: int | None = None) -> tuple[DataFrame, DataFrame]:
    """Apply consecutive daily loads to the player dimension in one pass.

    ``best`` holds, per player id (NULL included), the newest listing seen
    so far. For each load the silver row of a player is the newest listing
    received up to that load, so a player's state can only change on days a
    newer listing of theirs arrives. Running maxima over the chunk's days
    give every state; a state differing from the previous one (NULL-safe)
    closes the previous version and opens one at that load. The NULL id
    never matches, so it opens a version at every load once it has a row.
    The result equals applying the loads one at a time.
    """
    spark = dim.sparkSession
    load_times = spark.createDataFrame(
        [(i + 1, d, _midnight(d + timedelta(days=1))) for i, d in enumerate(days)],
        "ord int, day date, load_time timestamp")
    payload = F.struct("fetched_at", "fetch_id", *[F.col(c) for c in ATTRS[1:]])
    prior = best.select("player_id", F.lit(0).alias("ord"), payload.alias("cand"))
    fresh = (cands.join(F.broadcast(load_times.select("ord", "day")), "day")
             .select("player_id", "ord", payload.alias("cand")))
    seq = prior.unionByName(fresh)
    w = Window.partitionBy("player_id").orderBy("ord").rowsBetween(Window.unboundedPreceding, 0)
    # Every output of the chunk reads the running states, so they are
    # materialized once (reliable checkpoint in the shared folder).
    running = reliable_checkpoint(seq.withColumn("state", F.max("cand").over(w)))

    # Keyed players: a version opens where the state differs from the one before.
    keyed = running.where(F.col("player_id").isNotNull())
    wk = Window.partitionBy("player_id").orderBy("ord")
    differs = F.lit(False)
    for c in ATTRS[1:]:
        differs = differs | ~F.col(f"state.{c}").eqNullSafe(F.lag(f"state.{c}").over(wk))
    first_row = F.lag(F.lit(1)).over(wk).isNull()
    marked = keyed.withColumn("opens", (F.col("ord") > 0) & (first_row | differs))
    openings = (marked.where("opens").join(F.broadcast(load_times.select("ord", "load_time")), "ord")
                .select("player_id", "ord", "load_time", "state"))
    wo = Window.partitionBy("player_id").orderBy("ord")
    opened = openings.select(
        *[F.col(f"state.{c}").alias(c) for c in ATTRS if c != "player_id"], "player_id",
        F.col("load_time").alias("valid_from"), F.lead("load_time").over(wo).alias("valid_to"))
    # The current version of each changed player closes at its first opening.
    first_open = openings.groupBy("player_id").agg(F.min("load_time").alias("closes_at"))

    # NULL id: one version per load once any NULL-id listing has arrived.
    # Every load row takes the running maximum of the NULL-id listings up to
    # it; the sequence holds one row per load of the chunk plus at most one
    # NULL-id row per load, so it is bounded by the chunk size.
    null_seq = (load_times.select("ord", "load_time", F.lit(None).cast(running.schema["state"].dataType)
                                  .alias("state"), F.lit(1).alias("is_load"))
                .unionByName(running.where(F.col("player_id").isNull())
                             .select("ord", F.lit(None).cast("timestamp").alias("load_time"), "state",
                                     F.lit(0).alias("is_load"))))
    wn = Window.orderBy("ord", "is_load").rowsBetween(Window.unboundedPreceding, 0)
    null_best = (null_seq.withColumn("state", F.max("state").over(wn))
                 .where((F.col("is_load") == 1) & F.col("state").isNotNull()))
    null_opened = null_best.select(
        *[F.col(f"state.{c}").alias(c) for c in ATTRS if c != "player_id"],
        F.lit(None).cast("bigint").alias("player_id"), F.col("load_time").alias("valid_from"),
        F.lit(None).cast("timestamp").alias("valid_to"))

    new_versions = opened.unionByName(null_opened).select(
        *ATTRS, record_hash(*silver.PLAYER_HASH_INPUTS).alias("record_hash"), "valid_from", "valid_to", F.col("valid_to").isNull().alias("is_current"),
        F.coalesce("valid_to", "valid_from").alias("ingestion_ts"),
        F.lit(PLAYERS_LABEL).alias("source"))
    ordered = conform(new_versions, StructType(DIM_PLAYERS.fields[1:])).orderBy(
        "valid_from", F.col("player_id").asc_nulls_first())
    start = next_key(dim, "player_sk") if start_key is None else start_key
    keyed_new = assign_surrogate_keys(ordered, "player_sk", start)

    closes = F.col("closes_at").isNotNull()
    cur = dim.where("is_current").join(first_open.withColumn("player_id", F.col("player_id").cast("int")), "player_id", "left")
    closed = cur.select(*[
        (F.when(closes, F.col("closes_at")).otherwise(F.col(c)).alias(c) if c in ("valid_to", "ingestion_ts")
         else F.when(closes, F.lit(False)).otherwise(F.col(c)).alias(c) if c == "is_current"
         else F.col(c)) for c in dim.columns])
    new_dim = conform(dim.where("not is_current").unionByName(closed).unionByName(conform(keyed_new, DIM_PLAYERS)), DIM_PLAYERS)

    latest = (running.groupBy("player_id").agg(F.max("state").alias("state"))
              .select("player_id", *[F.col(f"state.{c}").alias(c)
                                     for c in ["fetched_at", "fetch_id", *ATTRS[1:]]]))
    return new_dim, latest


def replay_players(spark: SparkSession, feeds_dir: str, store: TableStore | None = None,
                   loads_per_commit: int = 92, stop_after_commits: int | None = None,
                   today: date | None = None) -> DataFrame:
    """Replay the player dimension one load per arrival day, resumable.

    Loads are the distinct UTC arrival dates; the load for day d runs at
    d + 1 day 00:00 UTC over every document received before then. Loads are
    applied in chunks; after each chunk the dimension and the newest-listing
    table are written as new versions and committed in one manifest write
    together with the last applied load, so a stopped run resumes after the
    last committed load and never applies a load twice. ``loads_per_commit``
    trades resume granularity against the fixed cost of a commit (a quarter
    of daily loads by default); results do not depend on it. A later run
    applies the days that landed since; ``today`` (UTC) isn't over and waits.
    """
    store = store or scratch_store(spark, "replay")
    docs = read_feed(spark, feeds_dir, "player_details")
    days = arrival_days(docs)
    done = store.properties.get("last_load")
    today = today or datetime.now(timezone.utc).date()
    pending = [d for d in days if (done is None or d.isoformat() > done) and d < today]
    if not store.exists("dim_players"):
        store.create_if_absent("dim_players", DIM_PLAYERS)
    if not store.exists("replay_best"):
        empty = daily_candidates(docs).limit(0).select(
            "player_id", "fetched_at", "fetch_id", *ATTRS[1:])
        store.overwrite("replay_best", empty)
    # Candidates are stored where they were found, sorted by arrival day, so
    # Parquet statistics let each chunk skip the pages of other days.
    if pending:
        # A later run has states of earlier days to compare with, so it takes all candidates of its days.
        commits_end = [pending[min(i + loads_per_commit, len(pending)) - 1] for i in range(0, len(pending), loads_per_commit)]
        new = daily_candidates(docs, commits_end if done is None else None).where(F.col("day") >= F.lit(pending[0]))
        cands = store.overwrite("replay_candidates", new.sortWithinPartitions("day"))
    commits = 0
    for start in range(0, len(pending), loads_per_commit):
        if stop_after_commits is not None and commits >= stop_after_commits:
            break
        chunk = pending[start:start + loads_per_commit]
        in_chunk = cands.where(F.col("day").between(F.lit(chunk[0]), F.lit(chunk[-1])))
        dim = store.read("dim_players")
        start_key = store.properties.get("next_key")
        new_dim, latest = apply_load_chunk(dim, store.read("replay_best"), in_chunk, chunk,
                                           None if start_key is None else int(start_key))
        staged = [store.stage("dim_players", new_dim), store.stage("replay_best", latest)]
        after = next_key(store.read_staged(staged[0]), "player_sk")
        applied = list(store.properties.get("committed_loads", [])) + [d.isoformat() for d in chunk]
        store.commit(staged, last_load=chunk[-1].isoformat(), committed_loads=applied, next_key=after)
        commits += 1
    return store.read("dim_players")


def warehouse_load_replay(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Player dimension after replaying one load per arrival day."""
    return replay_players(spark, feeds_dir)


def integrity_problems(dim: DataFrame, key: str = "player_id") -> DataFrame:
    """Type 2 invariant violations per key (NULL keys form one group)."""
    per_key = dim.groupBy(key).agg(
        F.count(F.lit(1)).alias("versions"),
        F.count(F.when(F.col("is_current"), 1)).alias("current"),
        F.count(F.when(F.col("valid_to") < F.col("valid_from"), 1)).alias("inverted"),
        F.count(F.when((F.col("is_current") & F.col("valid_to").isNotNull())
                       | (~F.col("is_current") & F.col("valid_to").isNull()), 1)).alias("bad_flag"))
    # Overlap: after ordering a key's versions by start, a version overlaps
    # an earlier one exactly when it starts before the latest end so far.
    w = Window.partitionBy(key).orderBy("valid_from", "valid_to").rowsBetween(Window.unboundedPreceding, -1)
    far = F.lit("9999-12-31 00:00:00").cast("timestamp")
    ends = dim.select(key, "valid_from", F.max(F.coalesce("valid_to", far)).over(w).alias("_end"),
                      F.count(F.lit(1)).over(w).alias("_before"))
    overlaps = (ends.where((F.col("_before") > 0) & (F.col("valid_from") < F.col("_end")))
                .groupBy(key).agg(F.count(F.lit(1)).alias("overlap")))
    joined = per_key.join(overlaps, per_key[key].eqNullSafe(overlaps[key]), "left").select(
        per_key[key].alias(key), "versions", "current", "inverted", "bad_flag",
        F.coalesce("overlap", F.lit(0)).alias("overlap"))
    checks = F.array(
        F.when(F.col("current") > 1, F.lit("several_current")),
        F.when(F.col("current") == 0, F.lit("no_current")),
        F.when(F.col("inverted") > 0, F.lit("inverted")),
        F.when(F.col("overlap") > 0, F.lit("overlap")),
        F.when(F.col("bad_flag") > 0, F.lit("bad_flag")))
    return (joined.select(key, F.explode(F.filter(checks, lambda x: x.isNotNull())).alias("problem"),
                          F.col("versions").cast("bigint")))


def scd2_integrity_check(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Type 2 invariant violations in the replayed player dimension."""
    return integrity_problems(replay_players(spark, feeds_dir))
