"""Erasing people from a loaded warehouse, stored history and published copies included."""

from __future__ import annotations

import warnings
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.operators.keys import reliable_checkpoint
from starloom.plans.bronze import BRONZE_TABLES
from starloom.plans.gold import GOLD_DIMENSIONS, STORED_TABLES, VERSIONED, Warehouse
from starloom.session import remove_checkpoint

ID_COLUMNS = ("player_id", "manager_id")
NAME_COLUMNS = ("player_name", "manager_name")
#: So many keys are sent to all tasks, so that the tables they are looked up in needn't move.
KEYS_SENT = 1_000_000


def plain(name: str | Column) -> Column:
    """A name without outer spaces and tabs, in lower case."""
    return F.lower(F.btrim(name, F.lit(" \t")))


def match(rows: DataFrame, keys: DataFrame, columns: tuple[str, ...], how: str) -> DataFrame:
    """Semi- or anti-join of each listed column that ``rows`` has with the one column of ``keys``; NULL matches nothing."""
    present = [c for c in columns if c in rows.columns]
    key = F.col(keys.columns[0])
    return reduce(lambda df, c: df.join(keys, F.col(c).cast("bigint") == key, how), present, rows)


def erase_names(rosters: DataFrame, names: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Take ``names`` (one column, ``_name``, plain) out of coaches and player lists; also returns the rows it changes.

    Rows are told apart by a hash of all their values: equal rows lose the same names.
    """
    marked = rosters.withColumn("_row", F.xxhash64(*rosters.columns))
    people = F.concat(F.coalesce("players", F.array().cast("array<string>")), F.array("coach"))
    found = (marked.select("_row", F.explode(people).alias("_name")).select("_row", plain("_name").alias("_name"))
             .join(names, "_name", "left_semi").groupBy("_row").agg(F.collect_set("_name").alias("_names")))
    erased = lambda name: F.coalesce(F.array_contains("_names", plain(name)), F.lit(False))
    replaced = {"coach": F.when(~erased("coach"), F.col("coach")),
                "nationality": F.when(~erased("coach"), F.col("nationality")),
                "players": F.filter("players", lambda p: ~erased(p))}
    rows = marked.join(found, "_row", "left").select(*[replaced.get(c, F.col(c)).alias(c) for c in rosters.columns])
    return rows, marked.join(found, "_row", "left_semi")


def erase_people(warehouse: Warehouse, ids: DataFrame) -> DataFrame:
    """Erase the people whose ids are in the first column of ``ids``; one row of counts for each table and copy.

    Rows that carry such an id as player or manager go from every table, and
    so do standings facts that point to a deleted version. Rosters hold names
    alone, so the names of the deleted bronze rows leave them, namesakes
    included. Ids and names are few, so they go to all tasks, and tables are
    filtered where they are read. All tables and the published copies change in
    one commit; then the folders that they used before are removed. Only folders
    that this warehouse object wrote are removed: a warning names those of other runs.
    """
    store, scratch = warehouse.store, []

    def stored(keys: DataFrame) -> DataFrame:
        scratch.append(reliable_checkpoint(keys.distinct()))
        return F.broadcast(scratch[-1]) if scratch[-1].count() <= KEYS_SENT else scratch[-1]

    ids = stored(ids.select(F.col(ids.columns[0]).cast("bigint").alias("_erased")).where("_erased is not null"))
    tables = [row for row in STORED_TABLES if row[0] != "published"]
    before = {name: store.read(name) for _, _, name in tables}
    after = {name: match(df, ids, ID_COLUMNS, "left_anti") for name, df in before.items() if {*ID_COLUMNS} & {*df.columns}}

    for dimension, key in (("dim_players", "player_sk"), ("dim_managers", "manager_sk")):
        versions = stored(match(before[dimension], ids, ID_COLUMNS, "left_semi").select(F.col(key).alias("_version")))
        facts = after.get("gold_fact_league_standing", before["gold_fact_league_standing"])
        after["gold_fact_league_standing"] = match(facts, versions, (key,), "left_anti")
    named = [match(before[t], ids, ID_COLUMNS, "left_semi").select(plain(c).alias("_name"))
             for t in BRONZE_TABLES if t in after for c in NAME_COLUMNS if c in before[t].columns]
    after["teams_info"], changed = erase_names(before["teams_info"], stored(reduce(DataFrame.union, named)))

    try:
        counts = {name: store.read(name).count() for _, _, name in STORED_TABLES}
        n_changed = changed.count()
        with store.transaction():
            store.commit([store.stage_history(name, df, VERSIONED[name]) if name in VERSIONED else store.stage(name, df)
                          for name, df in after.items()])
            for name in GOLD_DIMENSIONS:
                warehouse.publish(name, name)
        report = [(layer, table, counts[name], counts[name] - store.read(name).count(), n_changed if name == "teams_info" else 0)
                  for layer, table, name in STORED_TABLES]
    finally:  # they hold ids and names of erased people
        for keys in scratch:
            remove_checkpoint(keys)
    warehouse.name_dimensions()
    warehouse.stage_scorers(store.read("silver_fact_top_scorers"))

    used = [*after, *[name for layer, _, name in STORED_TABLES if layer == "published"]]
    left = [folder for name in used for folder in store.remove_earlier(f"{store.root}/{name}", store.paths(name))]
    left += store.remove_earlier(warehouse.staging_folder("fact_top_scorers_table"), [warehouse.staged["fact_top_scorers_table"]])
    if left:
        warnings.warn(f"folders of earlier runs may still hold erased people: {', '.join(left)}", stacklevel=2)
    return warehouse.spark.createDataFrame(
        report, "layer string, table_name string, rows_before bigint, deleted bigint, changed bigint")
