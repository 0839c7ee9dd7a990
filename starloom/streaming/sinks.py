"""Idempotent micro-batch sinks for keyed streaming outputs.

Structured Streaming may replay a micro-batch after a failure. A
:class:`KeyedBatchLog` writes every batch to its own folder named by batch
id; a replayed batch whose folder already holds a committed write
(``_SUCCESS``) is skipped, and an unfinished earlier attempt is ignored by
readers. Reading the log keeps, per key, the rows of the newest batch that
wrote the key, which makes the log behave like a keyed table updated in
place.

Every ten batches are merged into one folder, ten of those into a larger one,
and so on. So a log of any age is read from a few folders, and each row is
written again only once per level.

A log can also be split into parts by its keys. Then a read that needs certain
keys opens the files of their parts alone.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StructField, StructType

from starloom.session import path_exists


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p, jvm


class KeyedBatchLog:
    """Per-batch folders of upserted rows, read back as a keyed table.

    ``part`` names the part of a row, as an integer made from key columns. It
    should take a few hundred values at most, as every batch writes a file for each of its parts,
    and several for a part that is too large for one task.
    """

    def __init__(self, spark: SparkSession, root: str, keys: list[str], merged: int = 10, part: Column | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.keys = keys
        #: How many folders of one level are merged.
        self.merged = merged
        self.part = part

    def runs(self) -> list[tuple[int, int, str]]:
        """First and last batch and path of the fewest complete folders that hold all committed batches."""
        fs, base, jvm = _fs(self.spark, self.root)
        if not fs.exists(base):
            return []
        found = []
        for status in fs.listStatus(base):
            kind, *numbers = status.getPath().getName().split("-")
            if kind in ("batch", "merged"):
                found.append((int(numbers[0]), int(numbers[-2]), f"{self.root}/{status.getPath().getName()}"))
        chosen, end = [], -1
        # Ranges are nested or apart, so the longest complete one from each start on comes first.
        for first, last, path in sorted(found, key=lambda run: (run[0], -run[1], run[2])):
            if last > end and fs.exists(jvm.org.apache.hadoop.fs.Path(path, "_SUCCESS")):
                chosen.append((first, last, path))
                end = last
        return chosen

    def _write(self, rows: DataFrame, name: str) -> None:
        """Write a folder under a name that no stopped attempt has used."""
        attempt = 0
        while path_exists(self.spark, f"{self.root}/{name}-{attempt}"):
            attempt += 1
        writer = rows.write
        if self.part is not None:
            writer = rows.withColumn("_part", self.part.cast("int")).hint("rebalance", "_part").write.partitionBy("_part")
        writer.parquet(f"{self.root}/{name}-{attempt}")

    def _load(self, paths: list[str], schema: StructType | None = None) -> DataFrame:
        """Rows of some folders, with ``_batch`` and, in a log with parts, ``_part``."""
        reader = self.spark.read
        if schema is not None:
            added = [StructField("_batch", LongType())] + [StructField("_part", IntegerType())] * (self.part is not None)
            reader = reader.schema(StructType(schema.fields + added))
        if self.part is None:
            return reader.parquet(*paths)
        if schema is None:
            raise ValueError("a log with parts is read with a schema, as a batch without rows leaves no file")
        return reduce(DataFrame.unionByName, [reader.parquet(path) for path in paths])

    def write(self, rows: DataFrame, batch_id: int) -> None:
        """Record one micro-batch's rows unless that batch is already committed."""
        if not any(first <= batch_id <= last for first, last, _ in self.runs()):
            self._write(rows.withColumn("_batch", F.lit(batch_id).cast("bigint")), f"batch-{batch_id:012d}")
        size = self.merged
        while (batch_id + 1) % size == 0:
            start = batch_id + 1 - size
            inside = [path for first, last, path in self.runs() if start <= first and last <= batch_id]
            if len(inside) > 1:
                self._write(self._newest(self._load(inside, rows.schema).drop("_part")), f"merged-{start:012d}-{batch_id:012d}")
            size *= self.merged

    def _newest(self, rows: DataFrame) -> DataFrame:
        """Of each key the rows of the newest batch."""
        newest = F.max("_batch").over(Window.partitionBy(*self.keys))
        return rows.withColumn("_newest", newest).where(F.col("_batch") == F.col("_newest")).drop("_newest")

    def read(self, schema=None, only: DataFrame | None = None) -> DataFrame:
        """Latest rows per key over all committed batches.

        ``only`` restricts the read to rows whose key columns it contains
        (a semi-join applied before the per-key window, so only those keys'
        rows are shuffled). In a log with parts, it must hold the columns that
        make up the part, and other parts aren't opened.
        """
        paths = [path for _, _, path in self.runs()]
        if not paths:
            if schema is None:
                raise ValueError("no committed batches and no schema given")
            return self.spark.createDataFrame([], schema)
        rows = self._load(paths, schema)
        if only is not None and self.part is not None:
            parts = [row[0] for row in only.select(self.part.cast("int")).distinct().collect()]
            rows = rows.where(F.col("_part").isin(parts))
        if only is not None:
            shared = [c for c in only.columns if c in rows.columns]
            rows = rows.join(only.select(*shared).distinct(), shared, "left_semi")
        return self._newest(rows).drop("_batch", "_part")
