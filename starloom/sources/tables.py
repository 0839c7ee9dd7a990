"""Table sinks and table operations on Parquet folders.

A :class:`TableStore` is a folder of named tables. A table is a list of
folders that were each written once: a rewrite puts a new folder in place of
all earlier ones, an append adds one. So a job never overwrites the folder it
is reading from, and rows that didn't change are never written again. The
current lists are recorded in a small manifest inside the store. What a job
writes inside :meth:`TableStore.transaction` becomes current in one step, for
all tables together, or not at all.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from starloom.session import list_folder, path_exists


class SchemaMismatch(ValueError):
    """An append whose columns or types differ from the stored table."""


class DuplicateKeys(ValueError):
    """A merge source that lists one business key more than once."""


class TableStore:
    """Named Parquet tables under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        #: The folders of each table, below the root.
        self._parts: dict[str, list[str]] = {}
        #: Their schemas, so that reading a table needs no look into its files first.
        self._schemas: dict[str, dict] = {}
        self.properties: dict[str, object] = {}
        self._open = False
        #: Schemas of the folders that this object wrote.
        self._staged: dict[str, dict] = {}
        #: Folders that this object wrote, the only ones it may remove.
        self.made: set[str] = set()
        self._load_manifest()

    # -- manifest ---------------------------------------------------------
    # The manifest is a sequence of numbered JSON files; the highest number
    # is current. An update writes the next number (through a temporary
    # name and a rename) and never deletes or rewrites an earlier file.
    def _manifest_dir(self) -> str:
        return f"{self.root}/_manifest"

    def _fs(self):
        jvm = self.spark.sparkContext._jvm
        conf = self.spark.sparkContext._jsc.hadoopConfiguration()
        path = jvm.org.apache.hadoop.fs.Path(self._manifest_dir())
        return path.getFileSystem(conf), path, jvm

    def _manifest_numbers(self) -> list[int]:
        fs, folder, _ = self._fs()
        if not fs.exists(folder):
            return []
        numbers = []
        for status in fs.listStatus(folder):
            name = status.getPath().getName()
            if name.endswith(".json") and name[:-5].isdigit():
                numbers.append(int(name[:-5]))
        return sorted(numbers)

    def _load_manifest(self, number: int | None = None) -> None:
        """Take over the state of a manifest, the current one by default."""
        numbers = self._manifest_numbers()
        if not numbers:
            return
        fs, _, jvm = self._fs()
        stream = fs.open(jvm.org.apache.hadoop.fs.Path(f"{self._manifest_dir()}/{number or numbers[-1]:08d}.json"))
        try:
            reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(stream, "UTF-8"))
            text = "".join(iter(reader.readLine, None))
        finally:
            stream.close()
        data = json.loads(text)
        self._parts, self._schemas = data["tables"], data["schemas"]
        self.properties = dict(data.get("properties", {}))

    def _save_manifest(self) -> None:
        if self._open:  # the transaction saves once, at its end
            return
        fs, _, jvm = self._fs()
        numbers = self._manifest_numbers()
        number = (numbers[-1] + 1) if numbers else 1
        final = jvm.org.apache.hadoop.fs.Path(f"{self._manifest_dir()}/{number:08d}.json")
        tmp = jvm.org.apache.hadoop.fs.Path(f"{self._manifest_dir()}/.{number:08d}.json.{uuid.uuid4().hex}")
        out = fs.create(tmp, False)
        try:
            body = {"tables": self._parts, "schemas": self._schemas, "properties": self.properties}
            out.write(bytearray(json.dumps(body, sort_keys=True).encode("utf-8")))
        finally:
            out.close()
        if not fs.rename(tmp, final):
            raise RuntimeError(f"could not commit manifest {number} of {self.root}")

    @contextmanager
    def transaction(self, **properties) -> Iterator[None]:
        """Make all that is written inside current in one step, together with ``properties``.

        Until then other readers of the store see its former state, while this
        object reads its own writes. If anything fails, nothing changes.
        """
        if self._open:
            raise RuntimeError("a transaction is already open")
        before = dict(self._parts), dict(self._schemas), dict(self.properties)
        self._open = True
        try:
            yield
            self.properties.update(properties)
            self._open = False
            self._save_manifest()
        except BaseException:
            self._open = False
            self._parts, self._schemas, self.properties = before
            raise

    def undo(self) -> None:
        """Take back the last commit: all tables and properties are as they were before it.

        No data moves, as folders stay when they are replaced. Undoing is a commit of its own.
        """
        numbers = self._manifest_numbers()
        if not numbers:
            raise RuntimeError(f"nothing was committed to {self.root}")
        if len(numbers) == 1:
            self._parts, self._schemas, self.properties = {}, {}, {}
        else:
            self._load_manifest(numbers[-2])
        self._save_manifest()

    # -- locations --------------------------------------------------------
    def paths(self, name: str) -> list[str]:
        """The folders that hold a table's rows; none if it does not exist."""
        return [f"{self.root}/{part}" for part in self._parts.get(name, [])]

    def exists(self, name: str) -> bool:
        return name in self._parts

    def read(self, name: str) -> DataFrame:
        if not self.exists(name):
            raise KeyError(f"table {name!r} does not exist in {self.root}")
        return self._read_parts(name, self._parts[name])

    def _read_parts(self, name: str, parts: list[str]) -> DataFrame:
        schema = StructType.fromJson(self._schemas[name])
        return self.spark.read.schema(schema).parquet(*[f"{self.root}/{part}" for part in parts])

    def _new_part(self, name: str) -> str:
        """A folder no write has used: one that stopped before its commit leaves its folder behind."""
        number = max([int(part[len(name) + 2:][:5]) for part in self._parts.get(name, [])], default=0) + 1
        while path_exists(self.spark, f"{self.root}/{name}/v{number:05d}"):
            number += 1
        self.made.add(f"{self.root}/{name}/v{number:05d}")
        return f"{name}/v{number:05d}"

    def stage(self, name: str, df: DataFrame) -> tuple[str, list[str]]:
        """Write new rows for a table without making them current yet."""
        part = self._new_part(name)
        df.write.mode("errorifexists").parquet(f"{self.root}/{part}")
        self._staged[part] = df.schema.jsonValue()
        return name, [part]

    def stage_history(self, name: str, df: DataFrame, key: str, current: str = "is_current") -> tuple[str, list[str]]:
        """Like :meth:`stage`, with rows whose flag ``current`` is false in a folder of their own.

        Both are clustered by ``key``: files cover disjoint ranges, so a lookup skips most of them.
        """
        part = self._new_part(name)
        (df.withColumn("_rows", F.when(F.col(current), "open").otherwise("closed"))
         .repartitionByRange(key).sortWithinPartitions("_rows", key)
         .write.mode("errorifexists").partitionBy("_rows").parquet(f"{self.root}/{part}"))
        self._staged |= {f"{part}/_rows={rows}": df.schema.jsonValue() for rows in ("closed", "open")}
        parts = [f"{part}/_rows={rows}" for rows in ("closed", "open") if path_exists(self.spark, f"{self.root}/{part}/_rows={rows}")]
        return (name, parts) if parts else self.stage(name, df.limit(0))

    def read_staged(self, staged: tuple[str, list[str]]) -> DataFrame:
        """Rows that were staged but not yet committed."""
        return self.spark.read.parquet(*[f"{self.root}/{part}" for part in staged[1]])

    def commit(self, staged: list[tuple[str, list[str]]], **properties) -> None:
        """Make staged rows current and record properties in one manifest write.

        Either every staged table of a step becomes current together with
        its properties (for example the last load applied), or none does.
        """
        self._parts.update(dict(staged))
        self._schemas.update({name: self._staged[parts[-1]] for name, parts in staged if parts[-1] in self._staged})
        self.properties.update(properties)
        self._save_manifest()

    # -- sinks ------------------------------------------------------------
    def overwrite(self, name: str, df: DataFrame) -> DataFrame:
        """Replace all rows (and the schema) of a table; ``df`` may read the table itself."""
        self.commit([self.stage(name, df)])
        return self.read(name)

    def append(self, name: str, df: DataFrame) -> DataFrame:
        """Add rows to a table, creating it on first use; earlier rows stay where they are.

        Parquet accepts an append of unrelated columns, so the incoming
        schema is compared (names, order and types) with the stored one first.
        """
        if not self.exists(name):
            return self.overwrite(name, df)
        stored = self.read(name).schema
        if not same_columns(stored, df.schema):
            raise SchemaMismatch(
                f"cannot append to {name!r}: stored {stored.simpleString()} "
                f"but got {df.schema.simpleString()}")
        _, added = self.stage(name, df)
        self.commit([(name, self._parts[name] + added)])
        return self.read(name)

    def create_if_absent(self, name: str, schema: StructType) -> DataFrame:
        """Create an empty typed table unless the name already exists."""
        if not self.exists(name):
            self.overwrite(name, self.spark.createDataFrame([], schema))
        return self.read(name)

    def fingerprint(self, name: str) -> tuple[int, int]:
        """Number of rows and a sum of row hashes; equal for two states of a table with the same rows, in any order."""
        rows = self.read(name)
        total = rows.agg(F.count("*"), F.sum(F.xxhash64(*rows.columns).cast("decimal(38,0)"))).first()
        return total[0], int(total[1] or 0)

    def _closed_parts(self, name: str) -> list[str]:
        return [part for part in self._parts[name] if part.endswith("/_rows=closed")]

    def read_open(self, name: str) -> DataFrame:
        """A table of versions without the closed ones that :meth:`update_history` has put aside."""
        closed = self._closed_parts(name)
        left = [part for part in self._parts[name] if part not in closed]
        return self._read_parts(name, left) if left else self.read(name).limit(0)

    def update_history(self, name: str, df: DataFrame, key: str) -> DataFrame:
        """Replace what :meth:`read_open` gives by ``df``; closed versions among it are put aside for good."""
        _, parts = self.stage_history(name, df, key)
        self.commit([(name, self._closed_parts(name) + parts)])
        return self.read(name)

    def copy(self, name: str, target: str) -> DataFrame:
        """Make table ``target`` a copy of table ``name``; folders that an earlier copy has already aren't copied again."""
        held, copies = self._parts.get(target, []), []
        for part in self._parts[name]:
            # The part's own name goes along, as it tells an earlier copy of the same rows.
            number, _, below = part[len(name) + 1:].partition("/")
            found = [c for c in held if f"/from-{number}" in c and c.endswith(f"/{below}" if below else f"/from-{number}")]
            if not found:
                found = [f"{self._new_part(target)}/from-{number}" + (f"/{below}" if below else "")]
                self._read_parts(name, [part]).write.mode("errorifexists").parquet(f"{self.root}/{found[0]}")
                self._staged[found[0]] = self._schemas[name]
            copies += found
        self.commit([(target, copies)])
        return self.read(target)

    def publish(self, name: str, target_path: str) -> DataFrame:
        """Copy a whole table, history included, to a new outside folder.

        The folder must not exist yet: an existing folder is never replaced.
        """
        self.read(name).write.mode("errorifexists").parquet(target_path)
        self.made.add(target_path)
        return self.spark.read.parquet(target_path)

    def remove_earlier(self, folder: str, current: list[str]) -> list[str]:
        """Remove what this object wrote into a table's folder, except the folders that lead to ``current`` ones.

        Returns the folders that other runs wrote; they stay.
        """
        fs, _, jvm = self._fs()
        earlier = [path for path in list_folder(self.spark, folder)
                   if not path.rsplit("/", 1)[1].startswith("_") and not any(f"{c}/".startswith(f"{path}/") for c in current)]
        for path in self.made.intersection(earlier):
            fs.delete(jvm.org.apache.hadoop.fs.Path(path), True)
        return [path for path in earlier if path not in self.made]

    def cluster_by_key(self, name: str, key: str, files: int | None = None) -> DataFrame:
        """Rewrite a table range-clustered on one lookup key.

        Rows are range-partitioned on the key and sorted inside each file, so
        files get disjoint key ranges and Parquet min/max statistics let point
        lookups skip most files. The rows themselves are unchanged.
        """
        current = self.read(name)
        files = files or max(1, current.rdd.getNumPartitions())
        return self.overwrite(name, current.repartitionByRange(files, key).sortWithinPartitions(key))


def same_columns(left: StructType, right: StructType) -> bool:
    """Equal column names (case-insensitive), order and types."""
    if len(left.fields) != len(right.fields):
        return False
    return all(a.name.lower() == b.name.lower() and a.dataType == b.dataType
               for a, b in zip(left.fields, right.fields))


def conform(df: DataFrame, schema: StructType) -> DataFrame:
    """Project onto a declared schema: cast listed columns, NULL for absent ones.

    Source columns not in the schema are dropped. Casts follow the session's
    rules, so an overflowing cast raises under ANSI mode.
    """
    present = {c.lower(): c for c in df.columns}
    cols = []
    for field in schema.fields:
        source = present.get(field.name.lower())
        value = F.col(source) if source is not None else F.lit(None)
        cols.append(value.cast(field.dataType).alias(field.name))
    return df.select(*cols)


def replace_table(spark: SparkSession, database: str, name: str, df: DataFrame,
                  location: str, folder: str | None = None) -> DataFrame:
    """Replace a catalog table's rows and schema (staging tables of facts).

    Each replacement writes to a new folder under ``location`` (``folder``, if given) and points the
    external table at it, so no earlier data folder is removed.
    """
    # The database lives beside its tables, never in the process's working folder.
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database} LOCATION '{location.rstrip('/')}/_database'")
    folder = folder or f"{location.rstrip('/')}/{uuid.uuid4().hex}"
    (df.write.mode("overwrite").format("parquet").option("path", folder)
     .saveAsTable(f"{database}.{name}"))
    return spark.table(f"{database}.{name}")


def check_unique_keys(df: DataFrame, keys: list[str], what: str) -> None:
    """Raise :class:`DuplicateKeys` if a non-NULL key occurs twice.

    Runs one aggregation with partial (map-side) counting and stops at the
    first offending key.
    """
    cond = None
    for k in keys:
        c = F.col(k).isNotNull()
        cond = c if cond is None else cond & c
    dupes = (df.where(cond).groupBy(*keys).count().where(F.col("count") > 1).limit(1).collect())
    if dupes:
        raise DuplicateKeys(f"{what}: key {dupes[0].asDict()} occurs more than once")
