"""Replay and streaming jobs checked against their batch definitions."""

import os
import tempfile
from datetime import datetime, timedelta, timezone

from pyspark.sql import functions as F

from starloom.functions import utc_date
from starloom.plans import bronze, history, silver
from starloom.plans.gold import Warehouse
from starloom.plans.warehouse import _midnight, arrival_days, replay_players
from starloom.sources.feeds import FEED_SCHEMAS, feed_path
from starloom.sources.tables import TableStore
from starloom.streaming import jobs

COLUMNS = ["player_id", "club_id", "player_name", "position", "date_of_birth", "player_nationality",
           "valid_from", "valid_to", "is_current", "ingestion_ts", "source", "record_hash"]


def small_feed(spark, sample_dir, days: int) -> str:
    """A feeds folder holding the player_details documents of the first arrival days."""
    docs = spark.read.schema(FEED_SCHEMAS["player_details"]).parquet(feed_path(sample_dir, "player_details"))
    first = arrival_days(docs)[:days]
    folder = tempfile.mkdtemp(prefix="feeds-")
    (docs.where(utc_date("received_at") <= F.lit(first[-1]))
     .write.parquet(os.path.join(folder, "player_details.parquet")))
    return folder


def as_text(df):
    return sorted(tuple(str(v) for v in r) for r in df.collect())


def rows(df):
    return sorted(tuple(str(v) for v in r) for r in df.select(*COLUMNS).collect())


def test_replay_equals_sequential_loads_and_resumes(spark, sample_dir):
    folder = small_feed(spark, sample_dir, days=5)
    docs = spark.read.schema(FEED_SCHEMAS["player_details"]).parquet(feed_path(folder, "player_details"))
    # Sequential baseline: one real Type 2 load per arrival day.
    wh = Warehouse(spark, folder)
    for d in arrival_days(docs):
        as_of = _midnight(d + timedelta(days=1))
        received = docs.where(F.col("received_at") < F.lit(as_of))
        staged = silver.build_players(bronze.build_players(received), as_of, wh.label)
        wh.load_players(as_of, staged=staged)
    sequential = wh.store.read("dim_players")

    whole = replay_players(spark, folder, loads_per_commit=2)
    assert rows(whole) == rows(sequential)
    # Stop after the first commit, then resume on the same store.
    store = TableStore(spark, tempfile.mkdtemp(prefix="replay-"))
    replay_players(spark, folder, store=store, loads_per_commit=2, stop_after_commits=1)
    resumed = replay_players(spark, folder, store=TableStore(spark, store.root), loads_per_commit=2)
    assert rows(resumed) == rows(whole)
    assert sorted(r.player_sk for r in resumed.collect()) == sorted(r.player_sk for r in whole.collect())


def test_replay_stores_only_days_that_change_a_player(spark):
    # Made up for the test: player 1 is listed unchanged for 30 days, but for a new club from day 20 on; on day 25 a late
    # document still shows the old one.
    def listing(day, club, fetched):
        at = datetime(2024, 8, 1, tzinfo=timezone.utc)
        return (day, at + timedelta(days=fetched), at + timedelta(days=day, hours=1),
                [(club, "club", [(1, "Ada Lund", "Goalkeeper", "1999-01-02", "Norway")])])

    folder = tempfile.mkdtemp(prefix="feeds-")
    documents = [listing(day, 7 if day < 20 else 8, day) for day in range(30) if day != 25] + [listing(25, 7, 10.5)]
    schema = "fetch_id long, fetched_at timestamp, received_at timestamp, teams array<struct<id: long, name: string, squad: " \
             "array<struct<id: long, name: string, position: string, dateOfBirth: string, nationality: string>>>>"
    spark.createDataFrame(documents, schema).write.parquet(f"{folder}/player_details.parquet")
    store = TableStore(spark, tempfile.mkdtemp(prefix="replay-"))
    dim = replay_players(spark, folder, store, loads_per_commit=15)
    assert [(r.club_id, r.valid_from.day, r.is_current) for r in dim.orderBy("valid_from").collect()] == [(7, 2, False), (8, 22, True)]
    # The first day, the change on day 20, and the last days of both commits.
    assert [r.day.day for r in store.read("replay_candidates").orderBy("day").collect()] == [1, 15, 21, 30]
    assert [r.fetch_id for r in store.read("replay_best").collect()] == [29]


def land_in_arrival_order(spark, sample_dir, feed: str, parts: int) -> tuple[str, list[str]]:
    """Split a feed into arrival-ordered files (a landing folder) for a stream to pick up."""
    docs = spark.read.schema(FEED_SCHEMAS[feed]).parquet(feed_path(sample_dir, feed))
    days = arrival_days(docs)
    cut = [days[int(len(days) * i / parts)] for i in range(1, parts)]
    bounds = [None, *cut, None]
    staging = tempfile.mkdtemp(prefix="arrivals-")
    chunks = []
    for i in range(parts):
        part = docs
        if bounds[i] is not None:
            part = part.where(utc_date("received_at") >= F.lit(bounds[i]))
        if bounds[i + 1] is not None:
            part = part.where(utc_date("received_at") < F.lit(bounds[i + 1]))
        path = os.path.join(staging, f"part{i}")
        part.coalesce(1).write.parquet(path)
        chunks.append(path)
    return staging, chunks


def move_into(chunk: str, landing: str, name: str) -> None:
    os.makedirs(landing, exist_ok=True)
    data = [f for f in os.listdir(chunk) if f.endswith(".parquet")][0]
    os.link(os.path.join(chunk, data), os.path.join(landing, name))


def test_stream_restart_matches_batch(spark, sample_dir):
    _, chunks = land_in_arrival_order(spark, sample_dir, "player_details", 3)
    root = tempfile.mkdtemp(prefix="stream-")
    landing = os.path.join(root, "landing")
    move_into(chunks[0], landing, "a.parquet")
    jobs.run_bronze_players(spark, landing, f"{root}/bronze", f"{root}/bronze_ckpt", files_per_batch=1)
    jobs.run_player_change_feed(spark, landing, f"{root}/feed", files_per_batch=1)
    # The job stops; more documents land; a restart on the same checkpoints resumes.
    move_into(chunks[1], landing, "b.parquet")
    move_into(chunks[2], landing, "c.parquet")
    got_bronze = jobs.run_bronze_players(spark, landing, f"{root}/bronze", f"{root}/bronze_ckpt", files_per_batch=1)
    got_feed = jobs.run_player_change_feed(spark, landing, f"{root}/feed", files_per_batch=1)

    docs = spark.read.schema(FEED_SCHEMAS["player_details"]).parquet(feed_path(sample_dir, "player_details"))
    expected_bronze = bronze.build_players(docs.dropDuplicates(["fetch_id"]))
    assert as_text(got_bronze) == as_text(expected_bronze)
    expected_feed = history.build_history(bronze.build_players(docs))
    cols = expected_feed.columns
    assert as_text(got_feed.select(*cols)) == as_text(expected_feed)


def test_keyed_streams_survive_restarts(spark, sample_dir):
    from starloom.plans import landing
    from starloom.sources.feeds import FEEDS

    root = tempfile.mkdtemp(prefix="streams-")
    landings = {f: os.path.join(root, "landing", f) for f in FEEDS}
    parts = {f: land_in_arrival_order(spark, sample_dir, f, 2)[1] for f in FEEDS}

    def run():
        alerts = jobs.run_late_document_alerts(spark, landings, f"{root}/alerts", f"{root}/alerts_ckpt",
                                               files_per_batch=1)
        daily = jobs.run_daily_poll_counts(spark, landings, f"{root}/daily", f"{root}/daily_ckpt",
                                           files_per_batch=1)
        totals = jobs.run_latest_scorer_totals(spark, landings["scorers"], f"{root}/totals",
                                               f"{root}/totals_ckpt", files_per_batch=1)
        return alerts, daily, totals

    for f in FEEDS:
        move_into(parts[f][0], landings[f], "a.parquet")
    run()
    for f in FEEDS:
        move_into(parts[f][1], landings[f], "b.parquet")
    alerts, daily, totals = run()
    # A third run with nothing new changes nothing.
    again = run()

    expected_alerts = landing.late_documents(spark, sample_dir)
    assert as_text(alerts) == as_text(expected_alerts.select(*alerts.columns))
    docs = landing.landing_rows(spark, sample_dir)
    day = utc_date("fetched_at")
    expected_daily = docs.groupBy("feed", "competition_id", day.alias("day")).agg(
        F.countDistinct("fetch_id").alias("documents"), F.count(F.lit(1)).alias("copies"))
    assert as_text(daily) == as_text(expected_daily)
    assert as_text(again[1]) == as_text(daily)
    scorers = spark.read.schema(FEED_SCHEMAS["scorers"]).parquet(feed_path(sample_dir, "scorers"))
    entries = (scorers.select(F.col("competition.id").alias("competition_id"), "fetched_at", "fetch_id",
                              F.explode("scorers").alias("s"))
               .where(F.col("competition_id").isNotNull() & F.col("s.player.id").isNotNull()))
    newest = (entries.groupBy("competition_id", F.col("s.player.id").alias("player_id"))
              .agg(F.max(F.struct("fetched_at", "fetch_id", F.col("s.team.id").alias("club_id"),
                                  F.col("s.goals").alias("goals"), F.col("s.assists").alias("assists"),
                                  F.col("s.penalties").alias("penalties"),
                                  F.col("s.playedMatches").alias("played_matches"))).alias("e"))
              .select("competition_id", "player_id", "e.club_id", "e.goals", "e.assists", "e.penalties",
                      "e.played_matches", "e.fetched_at"))
    assert as_text(totals) == as_text(newest)


def test_batch_merge_skips_replayed_batches(spark, sample_dir):
    from starloom.functions import utc
    from starloom.streaming.jobs import BatchPlayerMerge

    docs = spark.read.schema(FEED_SCHEMAS["player_details"]).parquet(feed_path(sample_dir, "player_details"))
    store = TableStore(spark, tempfile.mkdtemp(prefix="merge-"))
    ticks = iter([utc(2025, 1, 1), utc(2025, 2, 1), utc(2025, 3, 1)])
    merge = BatchPlayerMerge(spark, store, clock=lambda: next(ticks))
    early = docs.where(F.col("fetched_at") < F.lit(utc(2024, 12, 1)))
    merge.apply(early, 0)
    first = as_text(store.read("dim_players"))
    merge.apply(early, 0)
    assert as_text(store.read("dim_players")) == first
    merge.apply(docs, 1)
    dim = store.read("dim_players")
    assert dim.where(F.col("player_id").isNotNull() & F.col("is_current")).groupBy("player_id").count() \
        .where(F.col("count") > 1).count() == 0
    assert dim.select("player_sk").distinct().count() == dim.count()
