"""Structured Streaming jobs over the landing zone.

Every job reads landed documents with the file source (declared schema,
files taken in arrival order), keeps its progress in a checkpoint folder and
runs with an ``availableNow`` trigger, so a stopped job restarted on the
same checkpoint resumes where it stopped and processes each file once.
Outputs are either append-only Parquet sinks (exactly once through the
checkpoint) or keyed tables maintained by idempotent ``foreachBatch`` writes.

The ``*(spark, feeds_dir)`` functions run a job to completion over a folder
of landed feeds and return its final output; the ``run_*`` functions take
explicit source, output and checkpoint locations for scheduled use.
"""

from __future__ import annotations

from datetime import datetime, timezone
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.functions import seconds_between
from starloom.plans import bronze, silver
from starloom.plans.analytics import scorer_totals
from starloom.plans.common import PLAYERS_LABEL
from starloom.plans.gold import DIM_PLAYERS, PLAYER_TRACKED
from starloom.plans.history import STATE, document_states, versions_by_fetch_time
from starloom.operators.keys import next_key
from starloom.operators.scd import scd2_merge
from starloom.session import is_folder, new_run_folder
from starloom.sources.feeds import FEED_SCHEMAS, FEEDS
from starloom.sources.tables import TableStore, conform
from starloom.streaming.sinks import KeyedBatchLog

LATE_AFTER_SECONDS = 24 * 3600


def read_landed(spark: SparkSession, source: str, feed: str, files_per_batch: int | None = None) -> DataFrame:
    """A stream of landed documents of one feed.

    ``source`` is a landing folder of Parquet files, optionally followed by
    ``::`` and a file-name pattern selecting the feed's files in a shared
    folder (for example ``/landing::scorers*.parquet``). Where the pattern is
    the name of a folder, as Spark writes a table, its part files are read.
    """
    folder, _, pattern = source.partition("::")
    if pattern and is_folder(spark, f"{folder}/{pattern}"):
        folder, pattern = f"{folder}/{pattern}", ""
    reader = spark.readStream.schema(FEED_SCHEMAS[feed])
    if pattern:
        reader = reader.option("pathGlobFilter", pattern)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folder)


def feed_source(feeds_dir: str, feed: str) -> str:
    """The stream source of one feed kept as ``<feed>.parquet`` in a shared folder."""
    return f"{feeds_dir.rstrip('/')}::{feed}.parquet"


def _run(query_builder, checkpoint: str):
    query = query_builder.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    return query


def _sources(feeds_dir: str) -> dict[str, str]:
    return {f: feed_source(feeds_dir, f) for f in FEEDS}


# -- bronze players from a stream -------------------------------------------------

def run_bronze_players(spark: SparkSession, source: str, output: str, checkpoint: str,
                       files_per_batch: int | None = None) -> DataFrame:
    """Flatten landed player_details documents, each fetch_id once, into an append sink.

    The ids already seen are kept without a time limit: files may land in
    any order, such as a backfill of an old one, and lose nothing.
    """
    docs = read_landed(spark, source, "player_details", files_per_batch).dropDuplicates(["fetch_id"])
    rows = bronze.build_players(docs)
    _run(rows.writeStream.format("parquet").option("path", output).outputMode("append"), checkpoint)
    return spark.read.schema(rows.schema).parquet(output)


def stream_bronze_players(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Bronze player rows from player_details documents as they land, each document once."""
    root = new_run_folder(spark, "stream-bronze-players")
    return run_bronze_players(spark, feed_source(feeds_dir, "player_details"), f"{root}/out", f"{root}/ckpt")


# -- late document alerts --------------------------------------------------------

def landed_documents(spark: SparkSession, sources: dict[str, str], files_per_batch: int | None = None,
                     late_by: str | None = None) -> DataFrame:
    """Landing columns of all feeds as one stream.

    ``late_by`` bounds how late documents may be by fetch time. Every feed has
    its own watermark, and the slowest feed's holds, so that a feed whose
    files land faster doesn't make the others' documents late.
    """
    parts = []
    for feed, path in sources.items():
        docs = read_landed(spark, path, feed, files_per_batch)
        docs = docs.withWatermark("fetched_at", late_by) if late_by else docs
        parts.append(docs.select(F.lit(feed).alias("feed"), "fetch_id", F.col("competition.id").alias("competition_id"),
                                 "fetched_at", "received_at"))
    return reduce(DataFrame.unionByName, parts)


def run_late_document_alerts(spark: SparkSession, sources: dict[str, str], output: str, checkpoint: str,
                             files_per_batch: int | None = None) -> DataFrame:
    """One alert per document landing more than a day after it was fetched."""
    delay = seconds_between("received_at", "fetched_at")
    alerts = (landed_documents(spark, sources, files_per_batch)
              .where(delay > LATE_AFTER_SECONDS)
              .dropDuplicates(["feed", "fetch_id"])  # only late documents are remembered
              .select("feed", "fetch_id", "competition_id", "fetched_at", "received_at",
                      (delay / 3600.0).alias("delay_hours")))
    _run(alerts.writeStream.format("parquet").option("path", output).outputMode("append"), checkpoint)
    return spark.read.schema(alerts.schema).parquet(output)


def stream_late_document_alerts(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Alerts for documents landing more than a day late, once per document."""
    root = new_run_folder(spark, "stream-late-alerts")
    return run_late_document_alerts(spark, _sources(feeds_dir), f"{root}/out", f"{root}/ckpt")


# -- daily poll counts -------------------------------------------------------------

DAILY_DOC_KEYS = ["feed", "competition_id", "day_start", "fetch_id"]


def run_daily_poll_counts(spark: SparkSession, sources: dict[str, str], output: str, checkpoint: str,
                          files_per_batch: int | None = None) -> DataFrame:
    """Documents and copies per (feed, competition, UTC day of fetch).

    An event-time aggregation over one-day tumbling windows of fetched_at
    (windows are aligned to UTC midnight) counts copies per document; the
    30-day watermark bounds its state while accepting documents up to 30
    days late. Updated counts are upserted into a keyed log; the daily
    report aggregates it.
    """
    per_doc = (landed_documents(spark, sources, files_per_batch, late_by="30 days")
               .groupBy("feed", "competition_id", F.window("fetched_at", "1 day").alias("w"), "fetch_id")
               .agg(F.count(F.lit(1)).alias("copies"))
               .select("feed", "competition_id", F.col("w.start").alias("day_start"), "fetch_id", "copies"))
    log = KeyedBatchLog(spark, output, DAILY_DOC_KEYS)
    _run(per_doc.writeStream.outputMode("update").foreachBatch(lambda df, bid: log.write(df, bid)), checkpoint)
    docs = log.read(per_doc.schema)
    day = F.date_from_unix_date(F.floor(F.unix_seconds("day_start") / 86400).cast("int"))
    return (docs.groupBy("feed", "competition_id", day.alias("day"))
            .agg(F.count(F.lit(1)).alias("documents"), F.sum("copies").cast("bigint").alias("copies")))


def stream_daily_poll_counts(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Documents per competition, feed and UTC fetch day, counted as they land."""
    root = new_run_folder(spark, "stream-daily-polls")
    return run_daily_poll_counts(spark, _sources(feeds_dir), f"{root}/out", f"{root}/ckpt")


# -- latest scorer totals -----------------------------------------------------------

def run_latest_scorer_totals(spark: SparkSession, source: str, output: str, checkpoint: str,
                             files_per_batch: int | None = None) -> DataFrame:
    """Per (competition, player): the entry of the most recently fetched document.

    A streaming maximum over (fetched_at, fetch_id, entry) per key keeps the
    newest entry; a late document only wins when it is newer. Changed keys
    are upserted into a keyed log every micro-batch.
    """
    newest = scorer_totals(read_landed(spark, source, "scorers", files_per_batch))
    log = KeyedBatchLog(spark, output, ["competition_id", "player_id"])
    _run(newest.writeStream.outputMode("update").foreachBatch(lambda df, bid: log.write(df, bid)), checkpoint)
    return log.read(newest.schema)


def stream_latest_scorer_totals(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Latest scorer totals per competition and player, kept up to date as documents land."""
    root = new_run_folder(spark, "stream-scorer-totals")
    return run_latest_scorer_totals(spark, feed_source(feeds_dir, "scorers"), f"{root}/out", f"{root}/ckpt")


# -- player change feed --------------------------------------------------------------

#: Length of the ranges of player ids that stay in one part.
PLAYERS_TOGETHER = 1000


class PlayerChangeFeed:
    """Fetch-time version history maintained batch by batch.

    Each micro-batch appends its documents' player states to an observation
    table (the per-player state), then reads back only the touched players'
    observations, recomputes their histories and upserts all their versions;
    a late document can therefore split, merge or shorten versions already
    emitted.

    The observations are split into ``parts`` by ranges of player ids. Providers
    number the players of a competition one after another, so a batch of a
    few competitions opens few parts; other ids only cost more reading.
    """

    def __init__(self, spark: SparkSession, root: str, parts: int = 64):
        self.spark = spark
        part = F.pmod(F.xxhash64(F.floor(F.col("player_id") / PLAYERS_TOGETHER)), F.lit(parts))
        self.observations = KeyedBatchLog(spark, f"{root}/observations", ["player_id", "fetch_id"], part=part)
        self.versions = KeyedBatchLog(spark, f"{root}/versions", ["player_id"])

    def apply(self, docs: DataFrame, batch_id: int) -> None:
        listed = bronze.build_players(docs)
        states = document_states(listed)
        self.observations.write(states, batch_id)
        touched = listed.select("player_id").where("player_id is not null").distinct()
        seen = self.observations.read(states.schema, only=touched)
        versions = versions_by_fetch_time(seen, "player_id", STATE)
        self.versions.write(versions, batch_id)

    def read(self) -> DataFrame:
        return self.versions.read()


def run_player_change_feed(spark: SparkSession, source: str, root: str,
                           files_per_batch: int | None = None) -> DataFrame:
    feed = PlayerChangeFeed(spark, f"{root}/out")
    docs = read_landed(spark, source, "player_details", files_per_batch)
    _run(docs.writeStream.foreachBatch(feed.apply), f"{root}/ckpt")
    return feed.read()


def stream_player_change_feed(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Player versions by fetch time, maintained as player_details documents land."""
    root = new_run_folder(spark, "stream-change-feed")
    return run_player_change_feed(spark, feed_source(feeds_dir, "player_details"), root)


# -- Type 2 merge per micro-batch -----------------------------------------------------

class BatchPlayerMerge:
    """Apply the Type 2 player merge to every micro-batch, stamped with its processing time.

    The dimension and the id of the last applied batch are committed
    together, so a replayed batch is recognised and skipped.
    """

    def __init__(self, spark: SparkSession, store: TableStore, clock=None):
        self.spark = spark
        self.store = store
        self.clock = clock or (lambda: datetime.now(timezone.utc).replace(microsecond=0))
        store.create_if_absent("dim_players", DIM_PLAYERS)

    def apply(self, docs: DataFrame, batch_id: int) -> None:
        last = self.store.properties.get("last_batch")
        if last is not None and batch_id <= int(last):
            return
        as_of = self.clock()
        staged = silver.build_players(bronze.build_players(docs), as_of)
        merged = scd2_merge(self.store.read_open("dim_players"), staged, "player_id", PLAYER_TRACKED, as_of,
                            "player_sk", PLAYERS_LABEL, start=next_key(self.store.read("dim_players"), "player_sk"))
        with self.store.transaction(last_batch=batch_id):
            self.store.update_history("dim_players", conform(merged, DIM_PLAYERS), "player_id")


def run_scd2_players_by_batch(spark: SparkSession, source: str, root: str,
                              files_per_batch: int | None = None, clock=None) -> DataFrame:
    store = TableStore(spark, f"{root}/out")
    merge = BatchPlayerMerge(spark, store, clock)
    docs = read_landed(spark, source, "player_details", files_per_batch)
    _run(docs.writeStream.foreachBatch(merge.apply), f"{root}/ckpt")
    return store.read("dim_players")


def stream_scd2_players_by_batch(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Type 2 player dimension merged micro-batch by micro-batch as documents land."""
    root = new_run_folder(spark, "stream-scd2")
    return run_scd2_players_by_batch(spark, feed_source(feeds_dir, "player_details"), root)
