"""Plan shape checks and Type 2 invariants over random load sequences."""

import re
from datetime import date

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from starloom.functions import utc
from starloom.operators.scd import (fill_nulls, match_changed_rows, match_new_rows, patch_where,
                                    scd2_merge)
from starloom.plans import analytics, bronze, history, landing, reviews, warehouse
from starloom.plans.gold import DIM_PLAYERS
from starloom.sources import feeds
from starloom.sources.feeds import read_feed
from starloom.sources.tables import TableStore, conform

TRACKED = ["club_id", "player_name", "position", "date_of_birth", "player_nationality", "record_hash"]


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_plans_have_no_cartesian_products_or_python(spark, sample_dir):
    for fn in (analytics.latest_standings, analytics.league_position_movement,
               analytics.squad_roster_changes, landing.late_document_report, landing.poll_coverage,
               history.player_history_by_fetch_time, analytics.manager_tenures,
               analytics.standings_snapshot_fact, history.club_history_by_fetch_time):
        text = plan_text(fn(spark, sample_dir))
        for banned in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython",
                       "ArrowEvalPython"):
            assert banned not in text, (fn.__name__, banned)


@pytest.mark.parametrize("report", [history.player_history_by_fetch_time, history.record_hash_collisions, reviews.club_season_review,
                                    history.dim_players_as_of, history.player_club_days, history.player_transfers])
def test_histories_move_listings_once(spark, sample_dir, report):
    assert plan_text(report(spark, sample_dir)).count("Exchange hashpartitioning(player_id") == 1


def test_daily_candidates_move_listings_once_without_hashes(spark, sample_dir):
    candidates = warehouse.daily_candidates(read_feed(spark, sample_dir, "player_details"))
    above, below = plan_text(candidates).split("REPARTITION_BY_NUM")
    assert "sha2" in above and "sha2" not in below.split("FileScan")[0]
    assert "hashpartitioning(player_id" in above.splitlines()[-1]


def sorts_in_parts(plan: str, parts: int) -> bool:
    """Whether players' listings are dealt out to so many partitions."""
    return bool(re.search(rf"hashpartitioning\(player_id[^,)]*, {parts}\), REPARTITION_BY_NUM", plan))


@pytest.mark.parametrize("report", [history.player_history_by_fetch_time, history.record_hash_collisions, reviews.club_season_review, history.dim_players_as_of, history.player_club_days, history.player_transfers])
def test_histories_sort_more_documents_in_more_partitions(spark, sample_dir, report, monkeypatch):
    monkeypatch.setattr(feeds, "DOCUMENTS_A_PART", 1)
    assert sorts_in_parts(plan_text(report(spark, sample_dir)), read_feed(spark, sample_dir, "player_details").count())


@pytest.mark.parametrize("job", [warehouse.warehouse_load_replay, warehouse.scd2_integrity_check])
def test_replays_sort_more_documents_in_more_partitions(spark, sample_dir, job, monkeypatch):
    plans, overwrite = {}, TableStore.overwrite
    monkeypatch.setattr(feeds, "DOCUMENTS_A_PART", 1)
    monkeypatch.setattr(TableStore, "overwrite", lambda store, name, df: (plans.update({name: plan_text(df)}), overwrite(store, name, df))[1])
    job(spark, sample_dir)
    assert sorts_in_parts(plans["replay_candidates"], read_feed(spark, sample_dir, "player_details").count())


@pytest.mark.parametrize("job", [warehouse.warehouse_load_replay, warehouse.scd2_integrity_check])
def test_replays_store_candidates_without_hashes(spark, sample_dir, job, monkeypatch):
    stored, overwrite = {}, TableStore.overwrite
    monkeypatch.setattr(TableStore, "overwrite", lambda store, name, df: stored.setdefault(name, overwrite(store, name, df)))
    job(spark, sample_dir)
    assert "player_name" in stored["replay_candidates"].columns and "record_hash" not in stored["replay_candidates"].columns


def test_team_rosters_move_whole_squads_once(spark, sample_dir):
    text = plan_text(bronze.build_team_rosters(read_feed(spark, sample_dir, "teams")))
    above, below = text.split("Exchange")
    assert "explode(squad" in above and "explode(squad" not in below


def test_team_rosters_collect_more_documents_in_more_partitions(spark, sample_dir, monkeypatch):
    monkeypatch.setattr(feeds, "DOCUMENTS_A_PART", 1)
    teams = read_feed(spark, sample_dir, "teams")
    assert f", {teams.count()}), REPARTITION_BY_NUM" in plan_text(bronze.build_team_rosters(teams))


def test_dedupe_limits_rows_before_the_shuffle(spark, sample_dir):
    from starloom.plans import silver

    df = silver.build_players(bronze.build_players(read_feed(spark, sample_dir, "player_details")),
                              utc(2025, 7, 1))
    text = plan_text(df)
    assert text.count("WindowGroupLimit") >= 2


def test_small_helpers(spark):
    df = spark.createDataFrame([(1, None, "a"), (2, 3, None)], "k int, n bigint, s string")
    filled = fill_nulls(df, ["n"]).collect()
    assert [r.n for r in filled] == [0, 3]
    patched = patch_where(df, F.col("k") == 2, {"s": F.lit("z")}).collect()
    assert [r.s for r in patched] == ["a", "z"]


def batch(spark, rows):
    return spark.createDataFrame(
        [(pid, club, f"n{name}", None, date(2000, 1, 1), "x", f"h{pid}-{club}-{name}") for pid, club, name in rows],
        "player_id bigint, club_id bigint, player_name string, position string, date_of_birth date, "
        "player_nationality string, record_hash string")


loads = st.lists(
    st.dictionaries(st.integers(1, 6), st.tuples(st.integers(1, 2), st.integers(1, 2)), max_size=6),
    min_size=1, max_size=3)


@settings(max_examples=6, deadline=None)
@given(loads)
def test_type2_invariants(spark, sequence):
    dim = spark.createDataFrame([], DIM_PLAYERS)
    for i, load in enumerate(sequence):
        src = batch(spark, [(pid, club, name) for pid, (club, name) in load.items()])
        changed = match_changed_rows(dim, src, "player_id", TRACKED).count()
        new = match_new_rows(src, dim, "player_id").count()
        before = dim.count()
        dim = conform(scd2_merge(dim, src, "player_id", TRACKED, utc(2025, 1, 1 + i), "player_sk", "t"),
                      DIM_PLAYERS).checkpoint()
        # Every changed key closes one version and opens one; every new key opens one.
        assert dim.count() == before + changed + new
        rows = dim.collect()
        sks = [r.player_sk for r in rows]
        assert len(sks) == len(set(sks))
        open_per_key = {}
        for r in rows:
            if r.is_current:
                open_per_key[r.player_id] = open_per_key.get(r.player_id, 0) + 1
            else:
                assert r.valid_to is not None and r.valid_to > r.valid_from
        assert all(v == 1 for v in open_per_key.values())
    # Replaying the last load changes nothing.
    last = batch(spark, [(pid, club, name) for pid, (club, name) in sequence[-1].items()])
    again = conform(scd2_merge(dim, last, "player_id", TRACKED, utc(2025, 2, 1), "player_sk", "t"),
                    DIM_PLAYERS)
    assert sorted(map(str, again.collect())) == sorted(map(str, dim.collect()))


def test_results_do_not_depend_on_partitioning(spark, sample_dir):
    from starloom.plans import gold

    def snapshot():
        out = []
        for fn in (gold.gold_dim_players, history.player_history_by_fetch_time, landing.poll_coverage):
            out.append(sorted(tuple(str(v) for v in r) for r in fn(spark, sample_dir).collect()))
        return out

    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "1")
        one = snapshot()
        spark.conf.set("spark.sql.shuffle.partitions", "7")
        seven = snapshot()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert one == seven
