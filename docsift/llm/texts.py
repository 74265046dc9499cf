"""Shared pieces of the document operators: column choice and Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import chain

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from docsift.sources.tables import table_path


def documents(spark: SparkSession, root: str) -> DataFrame:
    """The documents table of a folder of tables."""
    return spark.read.parquet(table_path(root, "documents"))


def plain_rows(docs: DataFrame, **columns: str | Column) -> DataFrame:
    """Only the named columns, under the operator's own names.

    Every operator starts here, so other columns of its input, whatever their
    names, neither clash with columns it adds nor travel through its shuffles.
    """
    return docs.select([(F.col(f"`{c}`") if isinstance(c, str) else c).alias(name)
                        for name, c in columns.items()])


BATCH_BYTES = 8 << 20


def _parts(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """The rows of ``batch`` in parts of about ``BATCH_BYTES``, at least one row each."""
    rows = max(1, batch.num_rows * BATCH_BYTES // max(BATCH_BYTES, batch.nbytes))
    return (batch.slice(at, rows) for at in range(0, batch.num_rows, rows))


def map_batches(df: DataFrame, make: Callable[[int], Callable[[pa.RecordBatch], dict | None]],
                schema: str, finish: bool = False) -> DataFrame:
    """Runs ``make(partition)`` once per task, then its result on every Arrow batch.

    The inner function returns columns by name (lists or arrays).  Batches of long texts are
    divided, so that what it makes of them stays within a worker's memory.  With ``finish`` it
    is called once more with None at the end of the partition.
    """
    names = [f.split()[0] for f in _top_level(schema)]

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        arrow = _arrow_schema(schema)
        step = make(TaskContext.get().partitionId())
        parts = (part for batch in batches for part in _parts(batch))
        for batch in chain(parts, [None] if finish else []):
            out = step(batch)
            if out is not None:
                yield pa.record_batch([_array(out[n], arrow.field(n).type) for n in names],
                                      schema=arrow)

    return df.mapInArrow(run, schema)


def _array(values, kind: pa.DataType) -> pa.Array:
    return values.cast(kind) if isinstance(values, pa.Array) else pa.array(values, type=kind)


def _top_level(schema: str) -> list[str]:
    parts, depth, start = [], 0, 0
    for i, ch in enumerate(schema):
        depth += (ch in "<(") - (ch in ">)")
        if ch == "," and depth == 0:
            parts.append(schema[start:i].strip())
            start = i + 1
    return [*parts, schema[start:].strip()]


_PLAIN = {"long": pa.int64(), "int": pa.int32(), "string": pa.string(), "binary": pa.binary(),
          "boolean": pa.bool_(), "double": pa.float64(), "float": pa.float32()}


def _arrow_schema(schema: str) -> pa.Schema:
    fields = []
    for part in _top_level(schema):
        name, kind = part.split(None, 1)
        inner = kind[6:-1] if kind.startswith("array<") else None
        fields.append((name, pa.list_(_PLAIN[inner]) if inner else _PLAIN[kind]))
    return pa.schema(fields)


def as_bytes(column: pa.Array) -> list[bytes | None]:
    """A string column as UTF-8 bytes, null kept."""
    return column.cast(pa.binary()).to_pylist()
