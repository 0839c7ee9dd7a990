"""A profile of every field of the landed feeds, at any depth."""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType, TimestampType

from starloom.sources.feeds import FEED_SCHEMAS, FEEDS, read_feed


def _leaves(kind: StructType, path: str = "") -> Iterator[tuple[str, object]]:
    """Dotted paths and types of a struct's fields, through structs but not into lists."""
    for field in kind.fields:
        if isinstance(field.dataType, StructType):
            yield from _leaves(field.dataType, f"{path}{field.name}.")
        else:
            yield path + field.name, field.dataType


def _utc_text(value: Column) -> Column:
    """A timestamp as UTC text to the microsecond, whatever the session's time zone."""
    micros = F.unix_micros(value)
    second = F.pmod(F.floor(micros / 1_000_000), F.lit(86_400))
    day = F.date_from_unix_date(F.floor(micros / 86_400_000_000).cast("int")).cast("string")
    return F.concat(day, F.format_string(" %02d:%02d:%02d.%06d", F.floor(second / 3600), F.floor(second / 60) % 60,
                                         second % 60, F.pmod(micros, F.lit(1_000_000))))


def _profile(rows: DataFrame, element: str, kind: StructType, path: str) -> Iterator[DataFrame]:
    """Profiles of the fields of ``element``, a struct column of ``rows``, and of all lists below it."""
    leaves = list(_leaves(kind))
    values = [F.struct(F.lit(path + name).alias("field"), F.lit(t.typeName()).alias("kind"),
                       (_utc_text(F.col(f"{element}.{name}")) if isinstance(t, TimestampType)
                        else F.col(f"{element}.{name}").cast("string")).alias("value"))
              for name, t in leaves if not isinstance(t, ArrayType)]
    if values:
        # Counted per value first: common values are reduced before the shuffle.
        yield (rows.select(F.explode(F.array(*values)).alias("v")).select("v.*")
               .groupBy("field", "kind", "value").agg(F.count(F.lit(1)).alias("n")))
    for name, t in leaves:
        if isinstance(t, ArrayType):
            below = rows.select(F.explode(f"{element}.{name}").alias("e"))
            yield from _profile(below, "e", t.elementType, f"{path}{name}.")


def feed_field_profile(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Places, gaps, distinct and padded values, smallest and greatest value of every field.

    A field inside a list has one place per element of that list. Numbers
    are ordered by size, text in binary order.
    """
    parts = []
    for feed in FEEDS:
        rows = read_feed(spark, feeds_dir, feed).select(F.struct("*").alias("row"))
        parts += [p.withColumn("feed", F.lit(feed)) for p in _profile(rows, "row", FEED_SCHEMAS[feed], "")]
    number = F.when(F.col("kind") == "long", F.col("value").try_cast("bigint"))
    padded = (F.col("kind") == "string") & F.col("value").rlike(r"^[ \t]|[ \t]\z")
    return (reduce(DataFrame.unionByName, parts).groupBy("feed", "field").agg(
        F.sum("n").alias("places"), F.coalesce(F.sum(F.when(F.col("value").isNull(), F.col("n"))), F.lit(0)).alias("nulls"),
        F.count("value").alias("distinct_values"), F.coalesce(F.sum(F.when(padded, F.col("n"))), F.lit(0)).alias("padded"),
        F.coalesce(F.min(number).cast("string"), F.min("value")).alias("min_value"),
        F.coalesce(F.max(number).cast("string"), F.max("value")).alias("max_value")))
