"""Type 1 and Type 2 merges on small, hand-built dimensions."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from starloom.functions import utc
from starloom.operators.facts import lookup_surrogate_key, star_join
from starloom.operators.scd import scd1_merge, scd2_merge
from starloom.plans.gold import DIM_PLAYERS
from starloom.sources.tables import DuplicateKeys, conform

T1, T2 = utc(2025, 1, 1), utc(2025, 2, 1)
TRACKED = ["club_id", "player_name", "position", "date_of_birth", "player_nationality", "record_hash"]
CLUB_SCHEMA = ("club_id string, venue string, data_source string, created_at timestamp, "
               "updated_at timestamp")


def keep(df):
    return df


def empty_players(spark):
    return spark.createDataFrame([], DIM_PLAYERS)


def source(spark, rows):
    return spark.createDataFrame(
        [(pid, 1, name, pos, date(2000, 1, 1), "x", f"h-{pid}-{name}-{pos}") for pid, name, pos in rows],
        "player_id bigint, club_id bigint, player_name string, position string, date_of_birth date, "
        "player_nationality string, record_hash string")


def load(dim, src, at):
    return conform(scd2_merge(dim, src, "player_id", TRACKED, at, "player_sk", "test", keep), DIM_PLAYERS)


def test_type1_update_insert_and_null(spark):
    target = spark.createDataFrame([], CLUB_SCHEMA)
    s1 = spark.createDataFrame([(1, "a", "src"), (2, "x", "src")], "club_id bigint, venue string, data_source string")
    d1 = scd1_merge(target, s1, "club_id", ["venue", "data_source"], T1, key_type="string")
    s2 = spark.createDataFrame([(1, "b", "src"), (2, None, "src"), (3, "c", "src"), (None, "n", "src")],
                               "club_id bigint, venue string, data_source string")
    d2 = {(r.club_id, r.created_at): r for r in
          scd1_merge(d1, s2, "club_id", ["venue", "data_source"], T2, key_type="string").collect()}
    t1, t2 = T1.replace(tzinfo=None), T2.replace(tzinfo=None)
    assert d2[("1", t1)].venue == "b" and d2[("1", t1)].updated_at == t2
    assert d2[("2", t1)].venue is None
    assert d2[("3", t2)].updated_at is None
    assert d2[(None, t2)].venue == "n"
    assert len(d2) == 4


def test_type1_rejects_duplicate_keys(spark):
    target = spark.createDataFrame([], CLUB_SCHEMA)
    s = spark.createDataFrame([(1, "a", "s"), (1, "b", "s")], "club_id bigint, venue string, data_source string")
    with pytest.raises(DuplicateKeys):
        scd1_merge(target, s, "club_id", ["venue", "data_source"], T1, key_type="string")


def test_type2_change_absent_and_replay(spark):
    d1 = load(empty_players(spark), source(spark, [(1, "a", "p"), (2, "b", "p")]), T1)
    d2 = load(d1, source(spark, [(1, "z", "p")]), T2)
    rows = {(r.player_id, r.player_name): r for r in d2.collect()}
    assert len(rows) == 3
    old, new, absent = rows[(1, "a")], rows[(1, "z")], rows[(2, "b")]
    assert not old.is_current and old.valid_to == T2.replace(tzinfo=None)
    assert new.is_current and new.valid_from == T2.replace(tzinfo=None) and new.valid_to is None
    assert absent.is_current
    assert len({r.player_sk for r in d2.collect()}) == 3
    # Replaying an unchanged batch changes nothing.
    d3 = load(d2, source(spark, [(1, "z", "p")]), utc(2025, 3, 1))
    assert sorted(map(tuple, d3.collect())) == sorted(map(tuple, d2.collect()))


def test_type2_null_changes_and_null_keys(spark):
    d1 = load(empty_players(spark), source(spark, [(1, "a", None), (2, "a", "x"), (3, "a", None), (None, "n", "p")]), T1)
    d2 = load(d1, source(spark, [(1, "a", "x"), (2, "a", None), (3, "a", None), (None, "n", "p")]), T2)
    versions = d2.groupBy("player_id").count().collect()
    counts = {r.player_id: r["count"] for r in versions}
    assert counts == {1: 2, 2: 2, 3: 1, None: 2}
    assert d2.where(F.col("player_id").isNull() & F.col("is_current")).count() == 2


def test_fact_fanout(spark):
    d1 = load(empty_players(spark), source(spark, [(1, "a", "p")]), T1)
    d2 = load(d1, source(spark, [(1, "b", "p")]), T2)
    fact = spark.createDataFrame([(1, 5), (9, 1), (None, 2)], "player_id bigint, goals bigint")
    joined = lookup_surrogate_key(fact, d2, "player_id", "player_sk")
    assert joined.count() == 2
    current = lookup_surrogate_key(fact, d2, "player_id", "player_sk", current_only=True)
    assert current.count() == 1


def test_star_join_multiplies(spark):
    fact = spark.createDataFrame([(7, 3)], "club_id bigint, points bigint")
    managers = spark.createDataFrame([(1, 7), (2, 7)], "manager_sk bigint, club_id int")
    players = spark.createDataFrame([(1, 7), (2, 7), (3, 7), (4, None)], "player_sk bigint, club_id int")
    out = star_join(fact, [(managers, "club_id", "manager_sk"), (players, "club_id", "player_sk")])
    assert out.count() == 6
    assert out.columns == ["manager_sk", "player_sk", "club_id", "points"]


def test_a_full_load_publishes_the_dimensions_and_runs_once(spark, sample_dir):
    from starloom.plans.common import SECOND_LOAD
    from starloom.plans.gold import GOLD_DIMENSIONS, Warehouse
    from starloom.plans.warehouse import full_load, load_all

    warehouse = Warehouse(spark, sample_dir)
    counts = {(r.layer, r.table_name): r.row_count for r in full_load(warehouse).collect()}
    assert len(counts) == 19
    for name in GOLD_DIMENSIONS:
        assert warehouse.store.read(f"gold/{name}").count() == counts["gold", name] > 0
    assert {(layer, table): n for layer, table, n in load_all(warehouse, SECOND_LOAD) if layer != "published"} == counts


def test_full_load_refuses_a_filled_gold_table(spark, sample_dir):
    import tempfile

    from starloom.plans.gold import DIM_SEASON, GoldTargetNotEmpty, Warehouse
    from starloom.plans.warehouse import full_load
    from starloom.sources.tables import TableStore

    store = TableStore(spark, tempfile.mkdtemp(prefix="wh-"))
    row = spark.createDataFrame([(1, "x", "2024", None, None, 1, None, "s", None, None)], DIM_SEASON)
    store.overwrite("dim_season", row)
    with pytest.raises(GoldTargetNotEmpty):
        full_load(Warehouse(spark, sample_dir, store=store))
