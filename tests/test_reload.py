"""JSON input, loads into a filled warehouse, profiles and cubes."""

import os

import duckdb
from pyspark.sql import functions as F

from starloom.plans import combined, profile, reload
from starloom.sources.feeds import read_feed


def test_second_load_merges_and_appends(spark, sample_dir):
    counts = {(r.load_no, r.layer, r.table_name): r.row_count for r in reload.warehouse_repeat_load(spark, sample_dir).collect()}
    assert len(counts) == 46
    for layer, table, source in (("silver", "dim_season", "season_info"), ("silver", "fact_league_standing", "league_standing")):
        assert counts[2, layer, table] == counts[1, layer, table] + counts[2, "bronze", source] > counts[1, layer, table]
    for name in ("dim_clubs", "dim_season", "dim_players", "dim_managers"):
        assert counts[2, "gold", name] == counts[2, "published", name] >= counts[1, "gold", name]


def test_quarterly_loads_read_each_document_once(spark, odd_dir):
    rows = {(r.load_no, r.layer, r.table_name): r for r in reload.warehouse_incremental_loads(spark, odd_dir).collect()}
    assert len(rows) == 32
    for (number, layer, table), row in rows.items():
        assert row.row_count == row.inserted + (rows[number - 1, layer, table].row_count if number > 1 else 0)
    listed = read_feed(spark, odd_dir, "teams").select(F.explode("teams")).count()
    assert sum(rows[n, "bronze", "managers_info"].inserted for n in range(1, 5)) == listed > rows[1, "bronze", "managers_info"].inserted > 0
    assert sum(rows[n, "gold", "dim_clubs"].changed for n in range(1, 5)) > 0


def test_a_correction_closes_one_version_and_opens_one(spark, sample_dir):
    rows = reload.dimension_corrections(spark, sample_dir).where("business_key is not null").toPandas()
    for name in ("players", "managers"):
        people = rows[rows.dimension == name]
        assert len(people) == 2 and people.inserted.sum() == 1 and people.valid_to.notna().sum() == 1
    assert (rows.value == "upton park").sum() == 1 and (rows.value == "2026").sum() == 1


def test_profile_of_nested_fields(spark, odd_dir):
    rows = {(r.feed, r.field): r for r in profile.feed_field_profile(spark, odd_dir).collect()}
    found = rows["scorers", "scorers.player.name"]
    con = duckdb.connect()
    expected = con.execute(f"""SELECT count(*), count(*) - count(s.player.name), count(DISTINCT s.player.name),
        count(*) FILTER (regexp_matches(s.player.name, '^[ \t]|[ \t]$')), min(s.player.name), max(s.player.name)
        FROM (SELECT unnest(scorers) s FROM read_parquet('{odd_dir}/scorers.parquet'))""").fetchone()
    assert tuple(found)[2:] == expected and found.padded > 0
    first = con.execute(f"SELECT strftime(min(fetched_at), '%Y-%m-%d %H:%M:%S.%f') FROM '{odd_dir}/teams.parquet'").fetchone()[0]
    assert rows["teams", "fetched_at"].min_value == first


def test_every_level_of_the_cube_adds_up(spark, sample_dir):
    cube = combined.scorer_goals_cube(spark, sample_dir)
    totals = cube.groupBy("level").agg(F.sum("scorers").alias("n"), F.sum("goals").alias("goals")).collect()
    assert len(totals) == 8 and len({(r.n, r.goals) for r in totals}) == 1
