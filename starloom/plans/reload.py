"""Loading a filled warehouse again: the next load of all tables, deliveries of new documents, and corrected values."""

from __future__ import annotations

from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.functions import record_hash, utc
from starloom.operators.scd import patch_where
from starloom.plans.common import FIRST_LOAD, SECOND_LOAD
from starloom.plans.gold import STORED_TABLES, Warehouse, latest_clubs
from starloom.plans.silver import MANAGER_HASH_INPUTS, PLAYER_HASH_INPUTS
from starloom.plans.warehouse import load_all

THIRD_LOAD = utc(2025, 8, 1)

#: Per dimension: staging table, key, column reported, and the corrections of its smallest id.
CORRECTIONS = {
    "clubs": ("dim_football_clubs", "club_id", "venue", {"venue": "upton park"}),
    "season": ("dim_season", "season_id", "season", {"season": "2026"}),
    "players": ("dim_players", "player_id", "player_name", {"player_name": "ardo velm"}),
    "managers": ("dim_managers", "manager_id", "manager_name",
                 {"manager_name": "tomi braske", "manager_nationality": "spain"}),
}


def warehouse_repeat_load(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Load all 19 tables at mid-season and again at season end, into one store; report row counts.

    Each load ends by publishing the four dimensions and naming them in SQL.
    """
    return spark.createDataFrame(load_twice(Warehouse(spark, feeds_dir)),
                                 "load_no int, load_time timestamp, layer string, table_name string, row_count bigint")


def load_twice(warehouse: Warehouse) -> list[tuple]:
    """Run both loads; returns load number, load time, layer, name and row count of each table."""
    counts = []
    for number, (as_of, upto) in enumerate(((FIRST_LOAD, FIRST_LOAD), (SECOND_LOAD, None)), 1):
        counts += [(number, as_of, *row) for row in load_all(warehouse, as_of, upto)]
    return counts


#: When the quarters' deliveries are loaded.
QUARTERS = (utc(2024, 10, 1), utc(2025, 1, 1), utc(2025, 4, 1), SECOND_LOAD)
#: Tables that a load adds to, and for the merged ones the columns that tell the time of an inserted and of a changed row.
GROWING = {"managers_info": None, "silver_dim_season": None, "silver_fact_league_standing": None, "silver_fact_top_scorers": None,
           "dim_clubs": ("created_at", "updated_at"), "dim_season": ("created_at", "updated_at"),
           "dim_players": ("valid_from", "valid_to"), "dim_managers": ("valid_from", "valid_to")}


def load_arrivals(warehouse: Warehouse, as_of, last: bool = False) -> list[tuple]:
    """Load what was received since the load before and, but for the ``last`` one, before ``as_of``.

    Documents of earlier loads aren't read again: their rows are in the tables
    that grow. Returns layer, name, inserted rows, changed rows and row count of these.
    """
    store = warehouse.store
    before = {name: store.read(name).count() if store.exists(name) else 0 for name in GROWING}
    since = store.properties.get("received_before")
    arrived = (None if since is None else datetime.fromisoformat(since), None if last else as_of)
    counts = {(layer, table): n for layer, table, n in load_all(warehouse, as_of, arrived=arrived, received_before=as_of.isoformat())}
    report = []
    for layer, table, name in STORED_TABLES:
        if name in GROWING:
            changed, now = 0, F.lit(as_of).cast("timestamp")
            if GROWING[name]:
                changed = store.read(name).where(F.col(GROWING[name][1]) == now).count()
            report.append((layer, table, counts[layer, table] - before[name], changed, counts[layer, table]))
    return report


def warehouse_incremental_loads(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Load a season in four quarterly deliveries, each with new documents alone, and report what each load added and changed."""
    warehouse, rows = Warehouse(spark, feeds_dir), []
    for number, as_of in enumerate(QUARTERS, 1):
        rows += [(number, as_of, *row) for row in load_arrivals(warehouse, as_of, last=as_of == QUARTERS[-1])]
    return spark.createDataFrame(rows, "load_no int, load_time timestamp, layer string, table_name string, "
                                       "inserted bigint, changed bigint, row_count bigint")


def correct(staged: DataFrame, key: str, identity, values: dict, hashed: list[str] | None = None) -> DataFrame:
    """Override values of one key's staged rows, and renew their record hash."""
    chosen = F.col(key).cast("bigint") == F.lit(identity)
    patched = patch_where(staged, chosen, {c: F.lit(v) for c, v in values.items()})
    return patch_where(patched, chosen, {"record_hash": record_hash(*hashed)}) if hashed else patched


def dimension_corrections(spark: SparkSession, feeds_dir: str, as_of=THIRD_LOAD) -> DataFrame:
    """Correct staged values, load the four dimensions again, and list every row that this load wrote."""
    warehouse, written = Warehouse(spark, feeds_dir), []
    loads = {"clubs": warehouse.load_clubs, "season": warehouse.load_season,
             "players": warehouse.load_players, "managers": warehouse.load_managers}
    hashed = {"players": PLAYER_HASH_INPUTS, "managers": MANAGER_HASH_INPUTS}
    now = F.lit(as_of).cast("timestamp")
    for name, (table, key, shown, values) in CORRECTIONS.items():
        warehouse.two_loads(f"dim_{name}")
        staged = warehouse.store.read(f"silver_{table}")
        staged = staged.where(F.col("ingestion_ts") == F.lit(SECOND_LOAD).cast("timestamp")).withColumn("ingestion_ts", now)
        if name == "clubs":
            staged = latest_clubs(staged)
        smallest = staged.agg(F.min(F.col(key).cast("bigint"))).first()[0]
        dim = loads[name](as_of, staged=correct(staged, key, smallest, values, hashed.get(name)))
        warehouse.publish(f"dim_{name}", f"dim_{name}")
        versioned = name in hashed
        start, end = ("valid_from", "valid_to") if versioned else ("created_at", "updated_at")
        written.append(dim.where((F.col(start) == now) | (F.col(end) == now)).select(
            F.lit(name).alias("dimension"), F.col(key).cast("bigint").alias("business_key"), F.col(shown).alias("value"),
            F.col(start).alias("valid_from"), (F.col(end) if versioned else F.lit(None).cast("timestamp")).alias("valid_to"),
            (F.col(start) == now).alias("inserted")))
    return reduce(DataFrame.unionByName, written)
