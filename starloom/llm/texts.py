"""Running byte-level text code over Arrow batches, with bounded memory per step."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

#: Bytes of text that are worked on at once; numpy scratch arrays are a small multiple of this.
SLICE_BYTES = 2 << 20

#: Words are runs of digits, lower-case ASCII letters and non-ASCII characters once A-Z is
#: lower-cased. Every byte of a non-ASCII character is above 0x7F, so bytes decide alone.
WORD_BYTES = bytes(
    b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32
    for b in range(256))


def words_of(text: str | None) -> list[bytes]:
    """The lower-cased words of a text as UTF-8; none for null."""
    return text.encode("utf-8", "surrogatepass").translate(WORD_BYTES).split() if text else []


def slices(batch: pa.RecordBatch, column: int, max_bytes: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows whose values hold about ``max_bytes`` together, one row at least."""
    if not batch.num_rows:
        return
    lengths = pc.fill_null(pc.binary_length(batch.column(column)), 0)
    group = np.cumsum(np.asarray(lengths, dtype=np.int64)) // max_bytes
    starts = np.flatnonzero(np.diff(group, prepend=-1))
    for start, end in zip(starts, [*starts[1:], batch.num_rows]):
        yield batch.slice(start, end - start)


def add_columns(df: DataFrame, column: str, prepare: Callable[[], Callable], fields: str,
                drop: tuple[str, ...] = (), beside: tuple[Column, ...] = ()) -> DataFrame:
    """Add columns computed from one string or binary column, in Arrow batches.

    ``prepare()`` runs once per task and returns the function that maps an
    Arrow array of values, and one of each expression in ``beside``, to a list
    of Arrow-convertible columns, one for each of ``fields`` (DDL). Existing
    columns with the names of new ones are replaced; those in ``drop`` are left out.
    """
    new = StructType.fromDDL(fields)
    gone = {name.lower() for name in (*new.names, *drop)}
    kept = [f for f in df.schema.fields if f.name.lower() not in gone]
    source = df.select(F.col(f"`{column}`").alias("_value"), *[x.alias(f"_beside{i}") for i, x in enumerate(beside)],
                       *[F.col(f"`{f.name}`") for f in kept])
    schema = StructType([*(StructField(f.name, f.dataType, True) for f in kept), *new.fields])
    types, given = [_arrow_type(f.dataType) for f in new.fields], 1 + len(beside)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        work = prepare()
        for batch in batches:
            for part in slices(batch, 0):
                made = [pa.array(x, t) if not isinstance(x, pa.Array) else x.cast(t)
                        for x, t in zip(work(*part.columns[:given]), types)]
                yield pa.RecordBatch.from_arrays([*part.columns[given:], *made], names=schema.names)

    return source.mapInArrow(run, schema)


def _arrow_type(kind) -> pa.DataType:
    from pyspark.sql.pandas.types import to_arrow_type

    return to_arrow_type(kind)


def read_documents(spark: SparkSession, folder: str, table: str = "documents") -> DataFrame:
    """A table of the collection, kept as ``<folder>/<table>.parquet``."""
    return spark.read.parquet(f"{folder}/{table}.parquet")
