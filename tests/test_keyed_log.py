"""The keyed log of stream outputs over many batches."""

from pathlib import Path

from pyspark.sql import functions as F

from starloom.session import new_run_folder
from starloom.streaming.sinks import KeyedBatchLog


def test_old_batches_are_merged(spark):
    log, expected = KeyedBatchLog(spark, new_run_folder(spark, "log"), ["key"], merged=3), {}
    for batch in range(20):
        # A key can have several rows; a batch replaces them all.
        rows = {key: [batch * 10 + i for i in range(1 + (key + batch) % 2)] for key in (batch % 5, 7 + batch % 3)}
        expected |= rows
        frame = spark.createDataFrame([(k, v) for k, values in rows.items() for v in values], "key int, value int").coalesce(1)
        if batch == 8:  # stands for an attempt that stopped while it merged
            frame.limit(0).withColumn("_batch", frame.key.cast("bigint")).write.option(
                "mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(f"{log.root}/merged-{6:012d}-{8:012d}-0")
        log.write(frame, batch)
        if batch in (4, 8):  # a batch that is run again changes nothing
            log.write(frame.limit(0), batch)
    assert [run[:2] for run in log.runs()] == [(0, 8), (9, 17), (18, 18), (19, 19)]
    found = {}
    for row in log.read().collect():
        found.setdefault(row.key, []).append(row.value)
    assert {k: sorted(v) for k, v in found.items()} == expected
    only = spark.createDataFrame([(3,)], "key int")
    assert {r.key for r in log.read(only=only).collect()} == {3}


def test_a_log_with_parts_opens_only_those_of_its_keys(spark):
    log = KeyedBatchLog(spark, new_run_folder(spark, "parts"), ["key"], merged=3, part=F.col("key") % 4)
    frame = lambda rows: spark.createDataFrame(rows, "key int, value int")
    for batch in range(5):
        log.write(frame([(key, batch) for key in range(8) if key % 5 != batch]), batch)
    log.write(frame([]), 5)  # a batch without rows
    newest = {key: 3 if key % 5 == 4 else 4 for key in range(8)}
    schema = frame([]).schema
    assert {r.key: r.value for r in log.read(schema).collect()} == newest
    only = log.read(schema, only=frame([(1, 0), (5, 0)]).select("key"))
    assert {r.key: r.value for r in only.collect()} == {1: newest[1], 5: newest[5]}
    # Files of other parts are not read: the others can be damaged without an effect.
    damaged = [path for path in Path(log.root.removeprefix("file:")).glob("*/_part=*/*.parquet") if "_part=1" not in str(path)]
    assert damaged
    for path in damaged:
        path.write_bytes(b"not Parquet")
        path.with_name(f".{path.name}.crc").write_bytes(b"")
    assert {r.key: r.value for r in log.read(schema, only=frame([(1, 0), (5, 0)]).select("key")).collect()} == {1: newest[1], 5: newest[5]}


def test_a_large_part_is_written_by_several_tasks(spark):
    log = KeyedBatchLog(spark, new_run_folder(spark, "large-part"), ["k"], part=F.lit(0))
    rows = spark.range(0, 40_000, numPartitions=8).select(F.col("id").alias("k"), F.sha2(F.col("id").cast("string"), 256).alias("v"))
    size = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    before = spark.conf.get(size)
    try:
        spark.conf.set(size, "256k")
        log.write(rows, 0)
    finally:
        spark.conf.set(size, before)
    stored = log._load([path for _, _, path in log.runs()], rows.schema)
    assert len(stored.inputFiles()) > 1 and stored.count() == 40_000
