"""Surrogate keys for dimension rows.

Identity columns are a table-format feature that plain Parquet lacks, a
global ``row_number()`` runs in a single task, and
``monotonically_increasing_id()`` alone leaves gaps that depend on the
partitioning. Instead the new rows are checkpointed (so their partitions are
fixed), each partition is counted, and every row gets
``start + rows in earlier partitions + its index in its partition``: dense,
unique keys computed in parallel with only one small aggregate.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.session import shared_root


def reliable_checkpoint(df: DataFrame) -> DataFrame:
    """Materialize to the shared checkpoint folder, cutting lineage."""
    shared_root(df.sparkSession)
    return df.checkpoint(eager=True)


def next_key(table: DataFrame, sk: str) -> int:
    """One past the largest surrogate key in a table (1 for an empty table)."""
    current = table.agg(F.max(sk)).first()[0]
    return 1 if current is None else int(current) + 1


def assign_surrogate_keys(rows: DataFrame, sk: str, start: int,
                          materialize: Callable[[DataFrame], DataFrame] = reliable_checkpoint
                          ) -> DataFrame:
    """Prepend ``sk`` with consecutive values from ``start`` to every row."""
    fixed = materialize(rows)
    tagged = (fixed.withColumn("_pid", F.spark_partition_id())
              .withColumn("_mid", F.monotonically_increasing_id()))
    # One row per partition: the size of this list is bounded by the
    # partition count, not by the data.
    counts = sorted(tuple(r) for r in tagged.groupBy("_pid").count().collect())
    offsets, running = [], 0
    for pid, n in counts:
        offsets.append((pid, running))
        running += n
    if not offsets:
        return fixed.select(F.lit(None).cast("bigint").alias(sk), *fixed.columns)
    offset_df = fixed.sparkSession.createDataFrame(offsets, "_pid int, _off bigint")
    index_in_partition = F.col("_mid") - F.shiftleft(F.col("_pid").cast("bigint"), 33)
    return (tagged.join(F.broadcast(offset_df), "_pid")
            .select((F.lit(start).cast("bigint") + F.col("_off") + index_in_partition).alias(sk),
                    *fixed.columns))
