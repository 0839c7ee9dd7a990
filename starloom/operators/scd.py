"""Slowly changing dimensions on plain Parquet.

Merges are computed as joins that produce the whole new dimension, which the
caller then writes to a new version folder. A match is always detected with
a presence flag from the joined side, never with a nullable attribute.

Type 1 (:func:`scd1_merge`): matched rows are overwritten in place (NULLs
too) and stamped ``updated_at``; new keys are inserted with ``created_at``.

Type 2 (:func:`scd2_merge`): a current version whose tracked columns differ
NULL-safely from the source row is closed at the load time; every source row
whose key then has no open version opens a new one with a new surrogate key.
Keys absent from the source stay current; a NULL key never matches, so it
opens a version on every load.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.functions import any_differs
from starloom.operators.keys import assign_surrogate_keys, next_key, reliable_checkpoint
from starloom.sources.tables import check_unique_keys

VERSION_COLUMNS = ("valid_from", "valid_to", "is_current", "ingestion_ts", "source")


def change_predicate(tracked: list[str], left: str = "t", right: str = "s"):
    """True if any tracked column differs between two aliases, NULL-safely."""
    return any_differs((F.col(f"{left}.{c}"), F.col(f"{right}.{c}")) for c in tracked)


def scd1_merge(target: DataFrame, source: DataFrame, key: str, columns: list[str], as_of,
               key_type: str | None = None, created: str = "created_at",
               updated: str = "updated_at") -> DataFrame:
    """Type 1 upsert of ``source`` into ``target``; returns the new dimension.

    ``columns`` are overwritten on matched rows (even with NULL, even when
    nothing changed, which still sets ``updated``). Unmatched source rows are
    inserted with ``created`` = ``as_of`` and ``updated`` NULL; target-only
    rows are kept. Keys are compared after casting the source key to
    ``key_type`` (the target's declared type). A source that repeats a
    non-NULL key is rejected.
    """
    key_type = key_type or dict(target.dtypes)[key]
    src = source.withColumn(key, F.col(key).cast(key_type))
    check_unique_keys(src, [key], "type 1 merge source")
    now = F.lit(as_of).cast("timestamp")
    out_cols = target.columns

    t = target.withColumn("_t", F.lit(True)).alias("t")
    s = (src.select(key, *columns).where(F.col(key).isNotNull())
         .withColumn("_s", F.lit(True)).alias("s"))
    joined = t.join(s, F.col(f"t.{key}") == F.col(f"s.{key}"), "full_outer")
    matched = F.col("t._t").isNotNull() & F.col("s._s").isNotNull()
    source_only = F.col("t._t").isNull()

    def pick(c: str):
        if c == key:
            return F.coalesce(F.col(f"t.{key}"), F.col(f"s.{key}")).alias(key)
        if c in columns:
            return F.when(F.col("t._t").isNull() | matched, F.col(f"s.{c}")).otherwise(F.col(f"t.{c}")).alias(c)
        if c == created:
            return F.when(source_only, now).otherwise(F.col(f"t.{c}")).alias(c)
        if c == updated:
            return (F.when(matched, now).when(source_only, F.lit(None).cast("timestamp"))
                    .otherwise(F.col(f"t.{c}")).alias(c))
        return F.when(source_only, F.lit(None)).otherwise(F.col(f"t.{c}")).cast(dict(target.dtypes)[c]).alias(c)

    merged = joined.select(*[pick(c) for c in out_cols])
    # A NULL key never matches: each such source row is inserted.
    null_keys = src.where(F.col(key).isNull()).select(
        *[(F.col(c) if c in columns or c == key else
           (now.alias(c) if c == created else F.lit(None))).cast(dict(target.dtypes)[c]).alias(c)
          for c in out_cols])
    return merged.unionByName(null_keys)


def scd2_merge(target: DataFrame, source: DataFrame, key: str, tracked: list[str], as_of,
               sk: str, label: str,
               materialize: Callable[[DataFrame], DataFrame] = reliable_checkpoint,
               start: int | None = None) -> DataFrame:
    """Type 2 load of ``source`` into ``target``; returns the new dimension.

    ``source`` carries the dimension's attribute columns (one row per
    non-NULL key). Closed versions keep their attributes and get
    ``valid_to`` = ``ingestion_ts`` = ``as_of`` and ``is_current`` false.
    New versions get ``valid_from`` = ``ingestion_ts`` = ``as_of``,
    ``valid_to`` NULL, ``is_current`` true, ``source`` = ``label`` and a
    surrogate key from ``start`` on, by default above every existing one; a
    ``target`` without its closed versions needs it. Replaying an unchanged
    source is a no-op for non-NULL keys.
    """
    check_unique_keys(source, [key], "type 2 merge source")
    now = F.lit(as_of).cast("timestamp")
    dim_cols = target.columns
    types = dict(target.dtypes)
    attr_cols = [c for c in dim_cols if c != sk and c not in VERSION_COLUMNS]

    # History and NULL-key versions never take part in matching.
    passive = target.where(~F.col("is_current") | F.col(key).isNull())
    current = target.where(F.col("is_current") & F.col(key).isNotNull())

    src = source.select(*[F.col(c).cast(types[c]).alias(c) for c in attr_cols])
    s_cmp = (src.where(F.col(key).isNotNull())
             .select(key, *[F.col(c).alias(f"_s_{c}") for c in tracked])
             .withColumn("_s", F.lit(True)))
    tagged = current.join(s_cmp, key, "left")
    closes = F.col("_s").isNotNull() & any_differs((F.col(c), F.col(f"_s_{c}")) for c in tracked)
    tagged = tagged.withColumn("_close", F.coalesce(closes, F.lit(False)))

    def versioned(c: str):
        if c in ("valid_to", "ingestion_ts"):
            return F.when(F.col("_close"), now).otherwise(F.col(c)).alias(c)
        if c == "is_current":
            return F.when(F.col("_close"), F.lit(False)).otherwise(F.col(c)).alias(c)
        return F.col(c)

    updated = tagged.select(*[versioned(c) for c in dim_cols])
    still_open = tagged.where(~F.col("_close")).select(key).distinct()
    opening = src.join(still_open, key, "left_anti")
    stamped = opening.select(
        *attr_cols,
        now.alias("valid_from"), F.lit(None).cast("timestamp").alias("valid_to"),
        F.lit(True).alias("is_current"), now.alias("ingestion_ts"),
        F.lit(label).cast("string").alias("source"))
    # Keys follow the business-key order, so they do not depend on partitioning.
    ordered = stamped.orderBy(F.col(key).asc_nulls_first(), *[F.col(c).asc_nulls_first() for c in tracked])
    keyed = assign_surrogate_keys(ordered, sk, next_key(target, sk) if start is None else start, materialize)
    return (passive.unionByName(updated)
            .unionByName(keyed.select(*[F.col(c).cast(types[c]).alias(c) for c in dim_cols])))


def match_changed_rows(target: DataFrame, source: DataFrame, key: str, tracked: list[str]) -> DataFrame:
    """Current target rows whose source row (same key) differs on a tracked column."""
    t, s = target.alias("t"), source.alias("s")
    cond = ((F.col(f"t.{key}") == F.col(f"s.{key}")) & F.col("t.is_current")
            & change_predicate(tracked))
    return t.join(s, cond, "left_semi")


def match_new_rows(source: DataFrame, target: DataFrame, key: str) -> DataFrame:
    """Source rows with no current target row of the same key (NULL keys never match)."""
    current = target.where(F.col("is_current")).select(key)
    return source.join(current, source[key] == current[key], "left_anti")


def patch_where(df: DataFrame, predicate, values: dict) -> DataFrame:
    """Override column values on rows matching ``predicate``; false or NULL keeps the old value."""
    return df.withColumns({c: F.when(predicate, v).otherwise(F.col(c)) for c, v in values.items()})


def fill_nulls(df: DataFrame, columns: list[str], default=0) -> DataFrame:
    """Replace NULL by ``default`` in the listed columns (keeping each column's type)."""
    types = dict(df.dtypes)
    return df.withColumns({c: F.coalesce(F.col(c), F.lit(default).cast(types[c])) for c in columns})


def current_versions(dim: DataFrame) -> DataFrame:
    """Open versions of a Type 2 dimension."""
    return dim.where(F.col("is_current"))


def version_history(dim: DataFrame, key: str, value, columns: list[str], sk: str) -> DataFrame:
    """One key's versions, oldest first (ties by surrogate key).

    The filter on the key is pushed down to the Parquet scan; with the
    dimension clustered on the key it reads only the files covering it.
    """
    return (dim.where(F.col(key) == F.lit(value))
            .orderBy(F.col("valid_from").asc(), F.col(sk).asc())
            .select(*columns))
