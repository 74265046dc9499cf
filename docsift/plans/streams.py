"""Table-level streaming jobs: the answer log of a table folder read as a stream.

Each job runs its query to completion (``availableNow``) with a checkpoint and
result table in the shared folder, then returns the merged result table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from docsift.sources import tables as tb
from docsift.sources.storage import scratch_path
from docsift.streaming import answers as sa


def _answer_stream(spark: SparkSession, root: str) -> DataFrame:
    """The answer log as a stream, whether the table is one file or a folder of files.

    A file stream takes a single file only by a pattern; reading the table once as a batch
    source first raises an error where it is missing.
    """
    tb.answers(spark, root)
    return sa.read_answer_stream(spark, tb.table_path(root, "model_answers")[:-1] + "[t]")


def _paths(spark: SparkSession, purpose: str, table: str | None, checkpoint: str | None):
    base = scratch_path(spark, purpose) if table is None or checkpoint is None else None
    return (table or f"{base}/table", checkpoint or f"{base}/checkpoint")


def answer_stream_scores_job(spark: SparkSession, root: str, table: str | None = None,
                             checkpoint: str | None = None) -> DataFrame:
    """Running score totals per run and variable over the answer log read as a stream."""
    table, checkpoint = _paths(spark, "answer_stream_scores", table, checkpoint)
    stream = _answer_stream(spark, root)
    sa.run_score_totals(stream, tb.variable_kinds(spark, root), table, checkpoint)
    return sa.read_score_totals(spark, table)


def answer_daily_windows_job(spark: SparkSession, root: str, table: str | None = None,
                             checkpoint: str | None = None) -> DataFrame:
    """Daily windows of answers, mean score and late arrivals per run, as a stream."""
    table, checkpoint = _paths(spark, "answer_daily_windows", table, checkpoint)
    stream = _answer_stream(spark, root)
    sa.run_daily_windows(stream, tb.variable_kinds(spark, root), table, checkpoint)
    return sa.read_daily_windows(spark, table)


def upsert_latest_answers_job(spark: SparkSession, root: str, table: str | None = None,
                              checkpoint: str | None = None) -> DataFrame:
    """Latest answer per run and question, merged batch by batch from the answer stream."""
    table, checkpoint = _paths(spark, "latest_answers", table, checkpoint)
    stream = _answer_stream(spark, root)
    sa.run_latest_answers(stream, table, checkpoint)
    return sa.read_latest_answers(spark, table)
