"""Blocks of questions and chunks, so that a search meets them in pairs of bounded size."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docsift.sources.storage import cut_lineage


def with_blocks(q: DataFrame, c: DataFrame, keys: list[str], chunk_block: int,
                query_block: int) -> tuple[DataFrame, DataFrame]:
    """Assign hash blocks within each key group and replicate across the other side's blocks.

    Blocks hold about ``query_block`` rows of ``q`` and ``chunk_block`` rows of ``c``; rows of one
    ``query_id`` or ``chunk_id`` stay together.  Every row is copied once for each block of the
    other side, so large blocks keep the copies few.
    """
    nq = q.groupBy(*keys).agg(F.count(F.lit(1)).alias("_nq"))
    nc = c.groupBy(*keys).agg(F.count(F.lit(1)).alias("_nc"))
    sizes = nq.join(nc, keys, "inner").select(
        *keys,
        F.ceil(F.col("_nq") / F.lit(query_block)).cast("int").alias("_qb"),
        F.ceil(F.col("_nc") / F.lit(chunk_block)).cast("int").alias("_cb"))
    qb = (q.join(sizes, keys, "inner")
          .withColumn("_qblock", F.pmod(F.xxhash64("query_id"), F.col("_qb")).cast("int"))
          .withColumn("_cblock", F.explode(F.sequence(F.lit(0), F.col("_cb") - 1)))
          .drop("_qb", "_cb"))
    cb = (c.join(sizes, keys, "inner")
          .withColumn("_cblock", F.pmod(F.xxhash64("chunk_id"), F.col("_cb")).cast("int"))
          .withColumn("_qblock", F.explode(F.sequence(F.lit(0), F.col("_qb") - 1)))
          .drop("_qb", "_cb"))
    return qb, cb


def _packed(df: DataFrame, key: str, block: int, name: str, near: str | None) -> DataFrame:
    """One row ``name`` for about ``block`` rows of ``df``, alone in its partition; rows of one ``key`` stay together.

    Rows with neighbouring values of ``near`` share a block if it is given.
    """
    parts = max(1, math.ceil(df.count() / block))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [b for b in batches if b.num_rows]
        if held:
            sink = pa.BufferOutputStream()
            with pa.ipc.new_stream(sink, held[0].schema, options=pa.ipc.IpcWriteOptions(compression="lz4")) as out:
                for batch in held:
                    out.write_batch(batch)
            yield pa.record_batch({name: pa.array([sink.getvalue().to_pybytes()], pa.binary())})

    if near is None:
        dealt = df.repartitionById(parts, F.pmod(F.xxhash64(key), F.lit(parts)).cast("int"))
    else:
        dealt = df.repartitionByRange(parts, near, key)
    return cut_lineage(dealt.mapInArrow(pack, f"{name} binary"))


def search_all_blocks(q: DataFrame, c: DataFrame, chunk_block: int, query_block: int,
                      search: Callable[[pd.DataFrame, pd.DataFrame], pd.DataFrame], schema: str,
                      near: str | None = None) -> DataFrame:
    """``search`` of every block of questions ``q`` in every block of chunks ``c``.

    Both are written once, in blocks, and each task reads the two that it compares.  So the space
    that a search takes grows with its tables, not with the number of pairs of blocks.  ``near`` names
    a column of both whose neighbouring values are put in the same blocks.
    """
    pairs = _packed(q, "query_id", query_block, "asked", near).crossJoin(
        _packed(c, "chunk_id", chunk_block, "held", near).hint("shuffle_replicate_nl"))

    def rows(block: pa.BinaryScalar) -> pd.DataFrame:
        return pa.ipc.open_stream(block.as_buffer()).read_all().to_pandas()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for asked, held in zip(batch.column("asked"), batch.column("held")):
                yield pa.RecordBatch.from_pandas(search(rows(asked), rows(held)), preserve_index=False)

    return pairs.mapInArrow(run, schema)


def kth_smallest_bound(values: np.ndarray, k: int, group: int = 32) -> np.ndarray:
    """For every row, a value that at least ``k`` of its entries do not exceed, and few more.

    It is the ``k``-th smallest of the least entries of groups, which is found much faster than that of all.
    """
    rows, n = values.shape
    whole = n - n % group
    if whole < k * group:
        return np.partition(values, k - 1, axis=1)[:, k - 1]
    least = np.fmin.reduce(values[:, :whole].reshape(rows, group, -1), axis=1)
    return np.partition(least, k - 1, axis=1)[:, k - 1]
