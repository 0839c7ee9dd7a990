"""Runs of equal state along a key's ordered observations.

Given one observation per (key, document), a *run* is a maximal sequence of
consecutive observations (ordered by time, then a tie-breaker) with equal
state. Versions, tenures and spells are all runs.

A single key may carry a large share of all observations (a busy
competition's players are listed in every one of its polls), so runs are
found in two stages instead of one window over the whole key:

1. observations are split into (key, time bucket) partitions and runs are
   found inside each bucket with a window;
2. the much smaller list of bucket runs is ordered per key and adjacent runs
   with equal state across a bucket boundary are merged.

The result equals a single ordered pass over each key. That pass itself is
:func:`runs_in_order`, for keys that hold few observations each, such as people.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DAY_SECONDS = 86400


def collapse_runs(obs: DataFrame, keys: list[str], ts: str, tiebreak: str, state: str,
                  carry: list[str] | None = None, bucket_seconds: int = DAY_SECONDS) -> DataFrame:
    """One row per run: ``keys``, ``run_no`` (1-based), ``state``, carried columns
    of the run's first observation, ``first_ts``, ``first_tb``, ``last_ts``,
    ``last_tb`` and ``observations``.

    ``state`` is compared NULL-safely. ``carry`` columns are taken from the
    first observation of each run.
    """
    carry = list(carry or [])
    order = [F.col(ts), F.col(tiebreak)]
    bucketed = obs.withColumn("_b", F.floor(F.unix_seconds(F.col(ts)) / bucket_seconds))
    w1 = Window.partitionBy(*keys, "_b").orderBy(*order)
    starts = bucketed.withColumn(
        "_start", F.when(F.lag(F.col(state)).over(w1).eqNullSafe(F.col(state))
                         & F.lag(F.lit(1)).over(w1).isNotNull(), 0).otherwise(1))
    starts = starts.withColumn("_r", F.sum("_start").over(
        w1.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    first = F.struct(F.col(ts), F.col(tiebreak))
    bucket_runs = (starts.groupBy(*keys, "_b", "_r").agg(
        F.min_by(F.struct(F.col(state).alias("state"), *[F.col(c) for c in carry]), first).alias("_first"),
        F.min(first).alias("_lo"), F.max(first).alias("_hi"), F.count(F.lit(1)).alias("_n")))

    w2 = Window.partitionBy(*keys).orderBy(F.col("_lo"))
    merged = bucket_runs.withColumn(
        "_start", F.when(F.lag(F.col("_first.state")).over(w2).eqNullSafe(F.col("_first.state"))
                         & F.lag(F.lit(1)).over(w2).isNotNull(), 0).otherwise(1))
    merged = merged.withColumn("run_no", F.sum("_start").over(
        w2.rowsBetween(Window.unboundedPreceding, Window.currentRow)).cast("int"))
    runs = merged.groupBy(*keys, "run_no").agg(
        F.min_by(F.col("_first"), F.col("_lo")).alias("_first"),
        F.min("_lo").alias("_lo"), F.max("_hi").alias("_hi"), F.sum("_n").alias("observations"))
    return runs.select(
        *keys, "run_no", F.col("_first.state").alias(state),
        *[F.col(f"_first.{c}").alias(c) for c in carry],
        F.col(f"_lo.{ts}").alias("first_ts"), F.col(f"_lo.{tiebreak}").alias("first_tb"),
        F.col(f"_hi.{ts}").alias("last_ts"), F.col(f"_hi.{tiebreak}").alias("last_tb"),
        F.col("observations").cast("bigint").alias("observations"))


def runs_in_order(obs: DataFrame, keys: list[str], ts: str, tiebreak: str, state: str,
                  carry: list[str] | None = None) -> DataFrame:
    """The rows of :func:`collapse_runs`, found in one ordered pass over each key.

    All steps share one partitioning and one order, so observations that are
    partitioned by ``keys`` already don't move again.
    """
    w = Window.partitionBy(*keys).orderBy(ts, tiebreak)
    here = F.struct(F.col(ts).alias("ts"), F.col(tiebreak).alias("tb"), F.col("_n").alias("n"))

    def differs(neighbour) -> Column:
        return ~(neighbour(F.lit(1)).over(w).isNotNull() & neighbour(state).over(w).eqNullSafe(F.col(state)))

    edges = obs.select(*keys, ts, tiebreak, state, *(carry or []), F.row_number().over(w).alias("_n"),
                       differs(F.lag).alias("_starts"), differs(F.lead).alias("_ends")).where("_starts or _ends")
    # A run that goes on after its first observation has its last one in the next row.
    runs = (edges.withColumn("_last", F.when(F.col("_ends"), here).otherwise(F.lead(here).over(w))).where("_starts"))
    return runs.select(
        *keys, F.row_number().over(w).alias("run_no"), state, *(carry or []),
        F.col(ts).alias("first_ts"), F.col(tiebreak).alias("first_tb"),
        F.col("_last.ts").alias("last_ts"), F.col("_last.tb").alias("last_tb"),
        (F.col("_last.n") - F.col("_n") + 1).cast("bigint").alias("observations"))


def previous_values(obs: DataFrame, keys: list[str], ts: str, tiebreak: str, values: list[str],
                    bucket_seconds: int = DAY_SECONDS, prefix: str = "prev_") -> DataFrame:
    """Add ``prev_<value>`` columns: the values of the key's previous observation.

    ``has_prev`` tells the first observation of each key apart from one whose
    previous values are NULL. Like :func:`collapse_runs` this works in two
    stages, so one key's observations are spread over its time buckets: a
    ``lag`` inside each (key, bucket), then the last observation of the
    previous non-empty bucket fills the first row of every bucket.
    """
    order = [F.col(ts), F.col(tiebreak)]
    b = obs.withColumn("_b", F.floor(F.unix_seconds(F.col(ts)) / bucket_seconds))
    w = Window.partitionBy(*keys, "_b").orderBy(*order)
    inner = b.select("*", F.lag(F.struct(*[F.col(v) for v in values])).over(w).alias("_lag"),
                     F.lag(F.lit(True)).over(w).alias("_in"))
    last = (b.groupBy(*keys, "_b")
            .agg(F.max_by(F.struct(*[F.col(v) for v in values]), F.struct(*order)).alias("_last")))
    wb = Window.partitionBy(*keys).orderBy("_b")
    carried = last.select(*keys, "_b", F.lag("_last").over(wb).alias("_carry"),
                          F.lag(F.lit(True)).over(wb).alias("_cin"))
    carried = carried.select([F.col(c).alias(f"_k_{c}") if c in (*keys, "_b") else F.col(c) for c in carried.columns])
    same = reduce(Column.__and__, [F.col(c).eqNullSafe(F.col(f"_k_{c}")) for c in (*keys, "_b")])
    joined = inner.join(carried, same, "left")
    prev = F.when(F.col("_in").isNotNull(), F.col("_lag")).otherwise(F.col("_carry"))
    has_prev = F.col("_in").isNotNull() | F.col("_cin").isNotNull()
    return joined.select(*obs.columns, *[prev.getField(v).alias(prefix + v) for v in values],
                         has_prev.alias("has_prev"))


def gap_sessions(obs: DataFrame, keys: list[str], ts: str, tiebreak: str, gap_seconds: float,
                 bucket_seconds: int = DAY_SECONDS, name: str = "session_start") -> DataFrame:
    """Assign each observation the start time of its gap-based session.

    A session is a maximal run of a key's observations, sorted by time, in
    which each is at most ``gap_seconds`` after the previous one. Like the
    other operators here it runs in two stages: session starts come from
    :func:`previous_values`, then each observation takes the latest start at
    or before it, first inside its (key, time bucket) and otherwise carried
    from the key's earlier buckets, so a busy key is spread over its buckets.
    """
    prev = previous_values(obs, keys, ts, tiebreak, [ts], bucket_seconds, prefix="_prev_")
    gap = F.unix_micros(F.col(ts)) - F.unix_micros(F.col(f"_prev_{ts}"))
    starts = prev.withColumn(
        "_start", F.when(~F.col("has_prev") | (gap > F.lit(int(gap_seconds * 1_000_000))), F.col(ts)))
    bucketed = starts.withColumn("_b", F.floor(F.unix_seconds(F.col(ts)) / bucket_seconds))
    inside = Window.partitionBy(*keys, "_b").orderBy(F.col(ts), F.col(tiebreak)).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    within = bucketed.withColumn("_within", F.max("_start").over(inside))
    per_bucket = (bucketed.groupBy(*keys, "_b").agg(F.max("_start").alias("_m"))
                  .withColumn("_carry", F.max("_m").over(
                      Window.partitionBy(*keys).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)))
                  .drop("_m"))
    joined = within.join(per_bucket, [*keys, "_b"], "left")
    return joined.select(*obs.columns, F.coalesce("_within", "_carry").alias(name))


def as_of_join(left: DataFrame, right: DataFrame, keys: list[str], ts: str, right_cols: list[str],
               bucket_seconds: int = DAY_SECONDS) -> DataFrame:
    """Attach to each left row the right row of the same key with the latest time at or before it.

    ``right`` must hold at most one row per (key, ``ts``). Both sides are
    unioned and ordered by time per key (right rows first on ties); each left
    row takes the last right row before it. As elsewhere this runs in two
    stages: a running "last value" inside each (key, time bucket), and, for
    left rows with no right row earlier in their bucket, the last right row of
    the key's earlier buckets. Left rows with no such right row get NULLs.
    """
    lcols = [c for c in left.columns if c not in keys and c != ts]
    payload = F.struct(*[F.col(c) for c in right_cols])
    r = right.select(*keys, ts, F.lit(0).alias("_side"), payload.alias("_r"),
                     *[F.lit(None).cast(left.schema[c].dataType).alias(c) for c in lcols])
    lft = left.select(*keys, ts, F.lit(1).alias("_side"), F.lit(None).cast(r.schema["_r"].dataType).alias("_r"),
                      *lcols)
    both = r.unionByName(lft).withColumn("_b", F.floor(F.unix_seconds(F.col(ts)) / bucket_seconds))
    inside = Window.partitionBy(*keys, "_b").orderBy(F.col(ts), F.col("_side")).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    within = both.withColumn("_within", F.last("_r", ignorenulls=True).over(inside))
    # Every bucket of the key (left-only ones included, with no right row)
    # so that each can receive the carry from earlier buckets.
    last_per_bucket = (both.groupBy(*keys, "_b")
                       .agg(F.max_by("_r", F.when(F.col("_side") == 0, F.col(ts))).alias("_m")))
    carried = last_per_bucket.withColumn("_carry", F.last("_m", ignorenulls=True).over(
        Window.partitionBy(*keys).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1))).drop("_m")
    joined = (within.where(F.col("_side") == 1)
              .join(carried, [*keys, "_b"], "left"))
    match = F.coalesce(F.col("_within"), F.col("_carry"))
    return joined.select(*keys, ts, *lcols, *[match.getField(c).alias(c) for c in right_cols])
