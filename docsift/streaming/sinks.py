"""Exactly-once streaming sinks: per-batch update logs merged when read.

Each micro-batch writes its rows to its own ``batch_id=N`` folder with overwrite,
so a batch replayed after a restart replaces its own output instead of adding
to it.  Readers merge the log to one row per key: the row from the latest batch
(for running aggregates), or the row that wins a commutative order (for
"latest answer" tables, where merge order and replays cannot matter).
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def write_batch(df: DataFrame, table: str, batch_id: int) -> None:
    """Store one micro-batch's rows as the table's ``batch_id`` folder, replacing a replay."""
    df.write.mode("overwrite").parquet(f"{table.rstrip('/')}/batch_id={int(batch_id)}")


SNAPSHOT = "_snapshot"


def _read_or_empty(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException:
        return spark.createDataFrame([], schema)


def latest_snapshot(spark: SparkSession, table: str) -> int | None:
    """The newest batch id covered by a snapshot of ``table``, or None before any compaction."""
    try:
        marks = spark.read.schema(T.StructType([T.StructField("upto", T.LongType())])).parquet(
            f"{table.rstrip('/')}/{SNAPSHOT}")
    except AnalysisException:
        return None
    return marks.agg(F.max("upto")).first()[0]


def read_log(spark: SparkSession, table: str, schema: T.StructType) -> DataFrame:
    """Every logged row with its ``batch_id``; an empty table if nothing was written yet.

    After :func:`compact`, the newest snapshot stands for all batches up to its
    ``upto`` (its rows carry that batch id), and only later batch folders are read;
    the filter on the ``batch_id`` partition prunes the older folders unread.
    """
    full = T.StructType(schema.fields + [T.StructField("batch_id", T.LongType())])
    log = _read_or_empty(spark, table, full)
    upto = latest_snapshot(spark, table)
    if upto is None:
        return log
    snap = spark.read.schema(schema).parquet(f"{table.rstrip('/')}/{SNAPSHOT}/upto={int(upto)}")
    return (log.where(F.col("batch_id") > F.lit(int(upto)))
            .unionByName(snap.withColumn("batch_id", F.lit(int(upto)).cast("long"))))


def compact(spark: SparkSession, table: str, schema: T.StructType,
            merge: Callable[[DataFrame], DataFrame], keys: Sequence[str]) -> int | None:
    """Write ``merge(log)`` as a snapshot covering every batch logged so far; return its batch id.

    ``merge`` is the table's reader merge (:func:`latest_by_batch` or a
    :func:`winner_by` call) taking the log and returning one row per key.  Reads
    afterwards start from the snapshot, so their cost follows the keys and the
    batches since, not the whole history.  Batches logged while compaction runs
    are newer than the snapshot and stay in the read.
    """
    log = read_log(spark, table, schema)
    upto = log.agg(F.max("batch_id")).first()[0]
    if upto is None:
        return None
    merged = merge(log.where(F.col("batch_id") <= F.lit(int(upto))))
    merged.select(*keys, *[f.name for f in schema.fields if f.name not in keys]).write.mode(
        "overwrite").parquet(f"{table.rstrip('/')}/{SNAPSHOT}/upto={int(upto)}")
    return int(upto)


def latest_by_batch(log: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One row per key: the values written by the most recent batch."""
    values = [c for c in log.columns if c not in keys and c != "batch_id"]
    agg = log.groupBy(*keys).agg(F.max_by(F.struct(*values), F.col("batch_id")).alias("_v"))
    return agg.select(*keys, *[F.col(f"_v.{c}").alias(c) for c in values])


def winner_by(log: DataFrame, keys: Sequence[str], order: Column) -> DataFrame:
    """One row per key: the row with the greatest ``order`` over all batches."""
    values = [c for c in log.columns if c not in keys and c != "batch_id"]
    agg = log.groupBy(*keys).agg(F.max_by(F.struct(*values), order).alias("_v"))
    return agg.select(*keys, *[F.col(f"_v.{c}").alias(c) for c in values])
