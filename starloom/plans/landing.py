"""Landing-zone jobs: validation, arrival delays, poll coverage and audit samples.

A document is a distinct ``(feed, fetch_id)``. All five feeds share the
landing columns, so the jobs work on their union, projected to the few
columns they need (the nested payload is never read unless required).
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.functions import seconds_between, sha256_first_hex
from starloom.operators.keys import reliable_checkpoint
from starloom.operators.ranks import count_before, count_enclosing
from starloom.operators.runs import gap_sessions
from starloom.plans.analytics import squad_listings
from starloom.plans.common import scratch_store
from starloom.sources.feeds import FEEDS, MAIN_ARRAY, read_feed

POLL_GAP_SECONDS = 300


def landing_rows(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Every landed row of the five feeds: feed, fetch_id, times and competition id."""
    parts = [read_feed(spark, feeds_dir, f).select(
        F.lit(f).alias("feed"), "fetch_id", "fetched_at", "received_at",
        F.col("competition.id").alias("competition_id")) for f in FEEDS]
    return reduce(DataFrame.unionByName, parts)


def documents(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Each (feed, fetch_id) once, with the number of copies that landed."""
    return (landing_rows(spark, feeds_dir)
            .groupBy("feed", "fetch_id")
            .agg(F.first("fetched_at").alias("fetched_at"),
                 F.first("received_at").alias("received_at"),
                 F.first("competition_id").alias("competition_id"),
                 F.count(F.lit(1)).alias("copies")))


def feed_ingest_validation(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Validate every document; store valid ones once per feed and quarantine the rest.

    A document is quarantined when its competition or competition id is
    missing ('no_competition') or its payload array is NULL ('no_payload').
    """
    store = scratch_store(spark, "landing")
    reports = []
    for feed in FEEDS:
        docs = read_feed(spark, feeds_dir, feed)
        reason = (F.when(F.col("competition").isNull() | F.col("competition.id").isNull(), "no_competition")
                  .when(F.col(MAIN_ARRAY[feed]).isNull(), "no_payload"))
        # Repeated ids are found from the id column alone. Only their documents
        # (identical copies) are shuffled; all others go straight to the write.
        repeated = store.overwrite(f"repeated_{feed}", docs.groupBy(F.col("fetch_id").alias("id"))
                                   .agg(F.count(F.lit(1)).alias("copies")).where("copies > 1"))
        same = F.col("fetch_id").eqNullSafe(F.col("id"))
        checked = (docs.join(repeated, same, "left_anti")
                   .unionByName(docs.join(repeated, same, "left_semi").dropDuplicates(["fetch_id"]))
                   .withColumn("reason", reason))
        valid = store.overwrite(f"landing_{feed}", checked.where(F.col("reason").isNull()))
        bad = store.overwrite(f"quarantine_{feed}", checked.where(F.col("reason").isNotNull()))
        reports.append(valid.unionByName(bad).join(repeated, same, "left").select(
            F.lit(feed).alias("feed"), "fetch_id", "fetched_at",
            F.col("competition.id").alias("competition_id"), F.coalesce("copies", F.lit(1)).cast("bigint").alias("copies"),
            F.when(F.col("reason").isNull(), "ok").otherwise("quarantined").alias("status"), "reason"))
    return reduce(DataFrame.unionByName, reports)


def late_documents(spark: SparkSession, feeds_dir: str, hours: float = 24.0) -> DataFrame:
    """Documents that landed more than ``hours`` after they were fetched."""
    docs = documents(spark, feeds_dir)
    delay = seconds_between("received_at", "fetched_at")
    return (docs.where(delay > hours * 3600)
            .select("feed", "fetch_id", "competition_id", "fetched_at", "received_at",
                    (delay / 3600.0).alias("delay_hours")))


def late_document_report(spark: SparkSession, feeds_dir: str, hours: float = 24.0) -> DataFrame:
    """Late documents and how many newer documents of the same competition overtook them.

    A document overtakes a late one of the same feed and competition when it
    was fetched after it but received before it. These are all that were
    received before, less those fetched no later, plus those fetched no later
    but received no earlier. The last are late themselves, at least as much,
    so they are looked for among the late documents alone; no pairs are formed.
    """
    keys = ["feed", "competition_id"]
    known = (documents(spark, feeds_dir).where(F.col("competition_id").isNotNull())
             .select(*keys, "fetch_id", "fetched_at", "received_at",
                     F.unix_micros("fetched_at").alias("fetched"), F.unix_micros("received_at").alias("received")))
    known = reliable_checkpoint(known)
    ranked = count_before(count_before(known, keys, F.col("received"), "n_received"), keys, F.col("fetched"), "n_fetched", ties=True)
    late = known.where(seconds_between("received_at", "fetched_at") > hours * 3600)
    overtaken = (ranked.join(count_enclosing(late, keys, "fetch_id", "fetched", "received"), [*keys, "fetch_id"])
                 .select("feed", "fetch_id", (F.col("n_received") - F.col("n_fetched") + F.col("enclosing")).alias("overtaken")))
    return (late_documents(spark, feeds_dir, hours).join(overtaken, ["feed", "fetch_id"], "left")
            .select("feed", "fetch_id", "competition_id", "fetched_at", "received_at", "delay_hours",
                    F.coalesce("overtaken", F.lit(0)).cast("bigint").alias("overtaken")))


def poll_coverage(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Per competition and feed: polls, documents, and polls the feed missed.

    A poll is a maximal run of a competition's documents (all feeds) whose
    sorted fetch times are each at most five minutes after the previous one.
    Polls are found with the two-stage gap-session operator, so the busiest
    competition is spread over its days instead of sorted in one task.
    """
    docs = (documents(spark, feeds_dir).where(F.col("competition_id").isNotNull())
            .withColumn("_order", F.struct("feed", "fetch_id")))
    polled = gap_sessions(docs, ["competition_id"], "fetched_at", "_order", POLL_GAP_SECONDS, name="poll")
    per_competition = polled.groupBy("competition_id").agg(F.count_distinct("poll").alias("polls"))
    per_feed = polled.groupBy("competition_id", "feed").agg(
        F.count(F.lit(1)).alias("documents"), F.count_distinct("poll").alias("covered"))
    grid = per_competition.select("competition_id", "polls",
                                  F.explode(F.array(*[F.lit(f) for f in FEEDS])).alias("feed"))
    return (grid.join(per_feed, ["competition_id", "feed"], "left")
            .select("competition_id", "feed", F.col("polls").cast("bigint").alias("polls"),
                    F.coalesce("documents", F.lit(0)).cast("bigint").alias("documents"),
                    (F.col("polls") - F.coalesce("covered", F.lit(0))).cast("bigint").alias("missed")))


def approx_arrival_delay_quantiles(spark: SparkSession, feeds_dir: str,
                                   accuracy: int = 10_000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of landing delay per feed.

    ``percentile_approx`` keeps a mergeable quantile sketch per feed (rank
    error about 1/accuracy) and returns values that occur in the data.
    """
    docs = documents(spark, feeds_dir)
    delay = seconds_between("received_at", "fetched_at")
    q = F.percentile_approx(delay, [0.5, 0.9, 0.99], accuracy)
    return (docs.groupBy("feed").agg(F.count(F.lit(1)).alias("documents"), q.alias("q"))
            .select("feed", "documents", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"),
                    F.col("q")[2].alias("p99")))


def document_audit_sample(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """A reproducible one-in-sixteen sample of player_details documents, flattened.

    A document is sampled when the SHA-256 of its fetch id's decimal text
    starts with the hex digit 0, so the sample depends only on the id.
    """
    docs = read_feed(spark, feeds_dir, "player_details")
    sampled = docs.where(sha256_first_hex(F.col("fetch_id")) == "0")
    rows = (squad_listings(sampled, distinct=True, named=True)
            .where(F.col("p").isNotNull()))
    return rows.select(
        F.col("p.id").alias("player_id"), F.col("p.name").alias("player_name"),
        F.col("p.position").alias("position"), F.col("p.dateOfBirth").alias("date_of_birth"),
        F.col("p.nationality").alias("nationality"), "club_id", "club_name", "fetch_id", "fetched_at")
