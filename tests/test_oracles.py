"""Spark queries compared with DuckDB statements of the same result."""

import datetime
import decimal
import os

import duckdb
import pytest
from pyspark.sql import functions as F

from starloom.plans import (analytics, bronze, combined, gold, history, landing, people, quality, reports, reviews,
                            silver, warehouse)
from starloom.plans.oracles import ORACLE_SQL
from starloom.streaming import jobs as streaming
from starloom.session import new_run_folder
from starloom.sources.feeds import FEEDS, read_feed

MODULES = (bronze, silver, gold, analytics, combined, history, landing, quality, reports, warehouse, people, reviews, streaming)


def query(name):
    for module in MODULES:
        fn = getattr(module, name, None)
        if callable(fn):
            return fn
    raise LookupError(name)


def as_text(v):
    if v is None:
        return ""
    if isinstance(v, datetime.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
        return v.isoformat(sep=" ")
    if isinstance(v, (float, decimal.Decimal)):
        return f"{float(v):.9g}"
    if isinstance(v, (list, tuple)):
        return "[" + ",".join(as_text(x) for x in v) + "]"
    return str(v)


def connect(folder):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for feed in FEEDS:
        con.execute(f"CREATE VIEW {feed} AS SELECT * FROM read_parquet('{folder}/{feed}.parquet')")
    return con


@pytest.fixture(scope="module")
def duck(sample_dir):
    return connect(sample_dir)


def expected(con, name):
    return sorted(tuple(as_text(v) for v in r) for r in con.execute(ORACLE_SQL[name]).fetchall())


def results(spark, folder, name):
    return sorted(tuple(as_text(v) for v in r) for r in query(name)(spark, folder).collect())


@pytest.mark.parametrize("name", sorted(ORACLE_SQL))
def test_query_matches_duckdb(spark, sample_dir, duck, name):
    assert results(spark, sample_dir, name) == expected(duck, name)


# The smallest sample fetches every competition once, so nothing changes in it.
@pytest.mark.parametrize("name", [
    "player_transfers", "player_version_history", "squad_roster_changes",
    "clubs_with_several_current_managers", "league_position_movement", "feed_ingest_validation",
    "bronze_team_rosters", "club_master_record", "points_by_manager", "club_season_review",
    "missing_person_ids"])
def test_query_matches_duckdb_where_data_change(spark, odd_dir, name):
    found = expected(connect(odd_dir), name)
    assert found and results(spark, odd_dir, name) == found


def test_wrong_positions_are_found(spark, odd_dir):
    # Made up for the test: every delivered position is one too high.
    folder = new_run_folder(spark, "positions")
    shifted = F.transform("standings", lambda s: s.withField("table", F.transform(
        s["table"], lambda e: e.withField("position", e["position"] + 1))))
    read_feed(spark, odd_dir, "standings").withColumn("standings", shifted).write.parquet(f"{folder}/standings.parquet")
    con = duckdb.connect()
    con.execute(f"CREATE VIEW standings AS SELECT * FROM read_parquet('{folder}/standings.parquet/*.parquet')")
    found = expected(con, "standings_rank_recheck")
    assert found and results(spark, folder, "standings_rank_recheck") == found
