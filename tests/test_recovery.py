"""Jobs that go on: feeds landing unevenly, old files landing last, stopped writes, later replays."""

import os
from datetime import date

from pyspark.sql import functions as F

from starloom.plans.gold import Warehouse
from starloom.plans.warehouse import replay_players
from starloom.session import new_run_folder
from starloom.sources.feeds import FEEDS, read_feed
from starloom.sources.tables import TableStore
from starloom.streaming import jobs


def land(df, folder, files, newest_first=False):
    """Store a feed as files that land one after another."""
    order = sorted({r[0] for r in df.select("received_at").distinct().collect()}, reverse=newest_first)
    for i in range(files):
        part = [r for r in order[i * len(order) // files:(i + 1) * len(order) // files]]
        df.where(F.col("received_at").isin(part)).coalesce(1).write.mode("append").parquet(folder)
    return folder


def test_streams_keep_every_row_however_files_land(spark, data_root):
    folder, root = os.path.join(data_root, "odd"), new_run_folder(spark, "landing")
    players = read_feed(spark, folder, "player_details")
    land(players, f"{root}/player_details.parquet", 3, newest_first=True)
    found = jobs.run_bronze_players(spark, f"{root}::player_details.parquet", f"{root}/out", f"{root}/ckpt", 1)
    expected = players.dropDuplicates(["fetch_id"])
    assert found.select("fetch_id").distinct().count() == expected.where(
        "exists(teams, t -> size(t.squad) > 0)").count() > 0
    sources = {feed: land(read_feed(spark, folder, feed), f"{root}/{feed}", 1 if feed == "scorers" else 2) for feed in FEEDS}
    daily = jobs.run_daily_poll_counts(spark, sources, f"{root}/daily", f"{root}/daily_ckpt", 1)
    landed = sum(read_feed(spark, folder, feed).where("fetched_at is not null").count() for feed in FEEDS)
    assert daily.agg(F.sum("copies")).first()[0] == landed


def test_a_stopped_write_does_not_block_the_next(spark):
    store = TableStore(spark, new_run_folder(spark, "stopped"))
    store.overwrite("t", spark.range(1))
    store.stage("t", spark.range(2))  # stops before its commit
    again = TableStore(spark, store.root)
    assert again.read("t").count() == 1
    assert again.overwrite("t", spark.range(3)).count() == 3


def test_a_transaction_shows_all_or_nothing(spark):
    store = TableStore(spark, new_run_folder(spark, "transaction"))
    store.overwrite("a", spark.range(1))
    reader = lambda: TableStore(spark, store.root)
    try:
        with store.transaction(load="one"):
            store.append("a", spark.range(5))
            store.overwrite("b", spark.range(3))
            assert store.read("a").count() == 6 and reader().read("a").count() == 1
            raise ValueError("stops here")
    except ValueError:
        pass
    assert store.read("a").count() == 1 and not store.exists("b") and "load" not in store.properties
    with store.transaction(load="one"):
        store.append("a", spark.range(5))
        store.overwrite("b", spark.range(3))
    assert reader().read("a").count() == 6 and reader().properties["load"] == "one"
    store.undo()
    assert reader().read("a").count() == 1 and not reader().exists("b")


def test_closed_versions_stay_in_their_files(spark):
    store = TableStore(spark, new_run_folder(spark, "history"))
    rows = lambda *r: spark.createDataFrame(list(r), "id int, v string, is_current boolean")
    store.overwrite("d", rows())
    store.update_history("d", rows((1, "a", True), (2, "a", True)), "id")
    store.update_history("d", rows((1, "a", False), (1, "b", True), (2, "a", True)), "id")
    closed = [path for path in store.paths("d") if path.endswith("closed")]
    copied = store.copy("d", "published/d")
    first = store.paths("published/d")
    assert {tuple(r) for r in store.read_open("d").collect()} == {(1, "b", True), (2, "a", True)} and copied.count() == 3
    store.update_history("d", rows((1, "b", False), (1, "c", True), (2, "a", True)), "id")
    assert store.read("d").count() == store.copy("d", "published/d").count() == 4
    assert set(closed) < set(store.paths("d")) and len(set(first) & set(store.paths("published/d"))) == 1


def test_a_later_replay_adds_the_new_days(spark, data_root):
    folder, root = os.path.join(data_root, "odd"), new_run_folder(spark, "replay")
    docs = read_feed(spark, folder, "player_details")
    days = [r[0] for r in docs.select(F.to_date("received_at")).distinct().orderBy(F.to_date("received_at")).limit(9).collect()]
    for name, last in (("four", days[3]), ("nine", days[8])):
        docs.where(F.to_date("received_at") <= F.lit(last)).write.parquet(f"{root}/{name}/player_details.parquet")
    store = TableStore(spark, f"{root}/store")
    first = replay_players(spark, f"{root}/four", store).count()
    grown = replay_players(spark, f"{root}/nine", store)
    fresh = replay_players(spark, f"{root}/nine", TableStore(spark, f"{root}/fresh"))
    columns = ["player_id", "valid_from", "valid_to", "record_hash"]
    columns = [c for c in columns if c in fresh.columns]
    assert first < grown.count() == fresh.count()
    assert grown.select(columns).exceptAll(fresh.select(columns)).isEmpty()
    waiting = replay_players(spark, f"{root}/nine", TableStore(spark, f"{root}/waiting"), today=days[4])
    assert waiting.count() < fresh.count() and isinstance(days[4], date)


def test_a_dimension_can_be_published_again(spark, data_root):
    store = TableStore(spark, new_run_folder(spark, "publish"))
    store.overwrite("dim_clubs", spark.range(2))
    warehouse = Warehouse(spark, data_root, store)
    assert warehouse.publish("dim_clubs", "clubs").count() == 2
    store.overwrite("dim_clubs", spark.range(3))
    assert warehouse.publish("dim_clubs", "clubs").count() == 3
