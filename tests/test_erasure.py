"""Erasing people from a warehouse that was loaded twice."""

import os
import time

import pyarrow.parquet as pq

from starloom.plans.erasure import erase_people
from starloom.plans.gold import Warehouse
from starloom.plans.reload import load_twice
from starloom.session import list_folder
from starloom.sources.tables import TableStore


def test_erased_people_leave_every_table(spark, sample_dir):
    began, warehouse = time.time(), Warehouse(spark, sample_dir)
    load_twice(warehouse)
    store = warehouse.store
    plain = lambda name: name.strip(" \t").lower() if name is not None else None
    wanted = lambda i: i is not None and i % 10 == 0
    held = store.read("players_details").select("player_id").union(store.read("managers_info").select("manager_id")).distinct()
    ids = spark.createDataFrame([(r[0],) for r in held.collect() if wanted(r[0])] + [(None,)], "id bigint")
    names = {plain(r[1]) for t, who in (("players_details", "player"), ("top_scorers", "player"), ("managers_info", "manager"))
             for r in store.read(t).select(f"{who}_id", f"{who}_name").collect() if wanted(r[0])} - {None}
    expected = []
    for r in store.read("teams_info").collect():
        gone = plain(r.coach) in names
        expected.append((r.id, None if gone else r.coach, None if gone else r.nationality, [p for p in r.players or [] if plain(p) not in names]))
    versions = {r.player_sk for r in store.read("dim_players").collect() if wanted(r.player_id)}
    people = store.read("dim_players").count()

    report = {(r.layer, r.table_name): r for r in erase_people(warehouse, ids).collect()}
    assert len(report) == 23 and names and versions
    key = lambda row: tuple(map(str, row))
    found = [(r.id, r.coach, r.nationality, list(r.players or [])) for r in store.read("teams_info").collect()]
    assert sorted(found, key=key) == sorted(expected, key=key) and report["bronze", "teams_info"].changed > 0
    assert report["gold", "dim_players"].deleted == report["published", "dim_players"].deleted == len(versions)
    assert store.read("dim_players").count() == people - len(versions)
    assert not versions & {r.player_sk for r in store.read("gold_fact_league_standing").select("player_sk").distinct().collect()}
    for table in ("dim_players", "silver_dim_players", "players_details", "teams_info"):
        assert list_folder(spark, f"{store.root}/{table}") == [store.paths(table)[0].split("/_rows=")[0]]
    assert len(list_folder(spark, f"{store.root}/gold/dim_players")) == len(store.paths("gold/dim_players"))

    # No file of the warehouse holds an erased person any more, replaced tables, copies and checkpoints included.
    for folder, _, files in os.walk(store.root.removeprefix("file:")):
        for name in files:
            if name.endswith(".parquet"):
                table = pq.read_table(os.path.join(folder, name), partitioning=None)
                for column in {"player_id", "manager_id"} & {*table.column_names}:
                    assert not any(map(wanted, table[column].to_pylist())), (folder, column)
    unique = [n.encode() for n in names if len(n) > 8]
    for folder, _, files in os.walk(spark.sparkContext.getCheckpointDir().removeprefix("file:")):
        for name in files:
            path = os.path.join(folder, name)
            if os.path.getmtime(path) >= began:
                with open(path, "rb") as file:
                    content = file.read().lower()
                assert not any(n in content for n in unique), path

    again = erase_people(warehouse, ids).collect()
    assert all(r.deleted == r.changed == 0 for r in again)


def test_erasing_few_people_moves_no_table(spark, sample_dir, monkeypatch):
    warehouse, plans, stage = Warehouse(spark, sample_dir), {}, TableStore.stage
    load_twice(warehouse)
    monkeypatch.setattr(TableStore, "stage", lambda store, name, df: (
        plans.update({name: df._jdf.queryExecution().executedPlan().toString()}), stage(store, name, df))[1])
    erase_people(warehouse, spark.createDataFrame([(1000,)], "id bigint"))
    for table in ("players_details", "top_scorers", "managers_info", "gold_fact_league_standing"):
        assert "BroadcastHashJoin" in plans[table] and "Exchange hashpartitioning" not in plans[table], table
