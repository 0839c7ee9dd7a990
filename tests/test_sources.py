"""Feed readers and table sinks."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from starloom.sources.feeds import FEED_SCHEMAS, read_feed, read_json_feed
from starloom.sources.tables import SchemaMismatch, TableStore, replace_table


def rows(df):
    return sorted(tuple(str(v) for v in r) for r in df.collect())


@pytest.mark.parametrize("feed", ["standings", "teams", "club_info", "player_details", "scorers"])
def test_json_documents_round_trip(spark, sample_dir, feed):
    docs = read_feed(spark, sample_dir, feed)
    folder = tempfile.mkdtemp(prefix="json-")
    (docs.write.mode("overwrite").option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX")
     .json(os.path.join(folder, feed)))
    back = read_json_feed(spark, os.path.join(folder, feed), feed)
    assert back.schema == FEED_SCHEMAS[feed]
    assert rows(back) == rows(docs)


def test_pretty_printed_json_needs_multiline(spark):
    folder = tempfile.mkdtemp(prefix="json-")
    # A made-up scorers document, pretty-printed over several lines.
    with open(os.path.join(folder, "doc.json"), "w") as fh:
        fh.write('{\n "fetch_id": 7,\n "competition": {"id": 1, "name": "x"},\n'
                 ' "scorers": [{"player": {"id": 3, "name": "a"}, "goals": 2}]\n}\n')
    doc = read_json_feed(spark, folder, "scorers", multiline=True).first()
    assert doc.fetch_id == 7 and doc.scorers[0].goals == 2 and doc.filters is None


def test_append_checks_schema_and_stage_commit(spark):
    store = TableStore(spark, tempfile.mkdtemp(prefix="store-"))
    store.append("t", spark.createDataFrame([(1, "a")], "k int, v string"))
    store.append("t", spark.createDataFrame([(2, "b")], "k int, v string"))
    assert store.read("t").count() == 2
    with pytest.raises(SchemaMismatch):
        store.append("t", spark.createDataFrame([("x", 1)], "v string, k int"))
    staged = store.stage("t", spark.createDataFrame([(9, "z")], "k int, v string"))
    assert store.read("t").count() == 2
    store.commit([staged], marker="done")
    reopened = TableStore(spark, store.root)
    assert rows(reopened.read("t")) == [("9", "z")] and reopened.properties["marker"] == "done"


def test_publish_never_replaces_a_folder(spark):
    store = TableStore(spark, tempfile.mkdtemp(prefix="store-"))
    store.overwrite("t", spark.range(3))
    target = os.path.join(tempfile.mkdtemp(prefix="gold-"), "t")
    assert store.publish("t", target).count() == 3
    with pytest.raises(Exception):
        store.publish("t", target)


def test_cluster_by_key_keeps_rows_and_splits_ranges(spark):
    store = TableStore(spark, tempfile.mkdtemp(prefix="store-"))
    store.overwrite("t", spark.range(0, 2000).repartition(5).withColumn("v", F.col("id") % 7))
    before = rows(store.read("t"))
    clustered = store.cluster_by_key("t", "id", files=4)
    assert rows(clustered) == before
    bounds = (clustered.groupBy(F.spark_partition_id().alias("p"))
              .agg(F.min("id").alias("lo"), F.max("id").alias("hi")).orderBy("lo").collect())
    for a, b in zip(bounds, bounds[1:]):
        assert a.hi < b.lo


def test_replace_table_replaces_rows_and_schema(spark):
    root = tempfile.mkdtemp(prefix="catalog-")
    db = "starloom_test_" + os.path.basename(root).replace("-", "_")
    replace_table(spark, db, "staging", spark.createDataFrame([(1,)], "a int"), f"{root}/staging")
    t = replace_table(spark, db, "staging", spark.createDataFrame([("x", 2)], "b string, c int"),
                      f"{root}/staging")
    assert t.columns == ["b", "c"] and t.count() == 1
