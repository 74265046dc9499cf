"""Shared working storage: where jobs cut lineage and keep intermediate tables.

Jobs write intermediate tables and streaming checkpoints under the folder that
the cluster names in ``spark.checkpoint.dir``; every executor can reach it, so a
lost executor never loses a written intermediate.  On a local master with no
checkpoint folder configured, a fresh folder is made for the session.
"""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def checkpoint_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder, set for local sessions when missing."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a folder shared by all executors")
        configured = tempfile.mkdtemp(prefix="docsift-")
    sc.setCheckpointDir(configured)
    return (sc.getCheckpointDir() or configured).rstrip("/")


def scratch_path(spark: SparkSession, purpose: str) -> str:
    """A new, unused folder under the shared checkpoint folder for one run of a job."""
    return f"{checkpoint_root(spark)}/docsift/{purpose}/{uuid.uuid4().hex}"


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written to a new folder and read back, so that Spark knows its size."""
    path = scratch_path(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def with_row_key(df: DataFrame, name: str) -> DataFrame:
    """``df`` with a column ``name``: a whole number for each row, the same whenever it is read.

    Rows that come straight from Parquet files are known by their file and their place in it.
    Any others, which Spark may deal out otherwise the next time, are numbered and written first.
    """
    plan = df._jdf.queryExecution().analyzed().toString().strip()
    if not re.fullmatch(r"Relation \[[^\n]*\] parquet", plan):
        return stored(df.withColumn(name, F.monotonically_increasing_id()), "numbered_rows")
    source = df.metadataColumn("_metadata")
    paths = sorted(r[0] for r in df.select(source["file_path"]).distinct().collect())
    files = df.sparkSession.createDataFrame(list(enumerate(paths)), "file_number long, file_path string")
    # 40 bits for the place in a file leave 23 for the number of the file
    return df.join(F.broadcast(files), source["file_path"] == files["file_path"]).select(
        *[df[f"`{c}`"] for c in df.columns],
        (F.shiftleft("file_number", 40) + source["row_index"]).alias(name))


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` as a reliable checkpoint in the shared folder.

    Used where an expensive intermediate (chunking, inference) feeds several
    branches of a plan, so that it runs once and survives lost executors.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)
