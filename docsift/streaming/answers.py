"""Structured Streaming jobs over the model-answer log.

The log is read as a file stream with its declared schema.  Redelivered answers
are dropped by :func:`drop_redelivered`, whose state holds the ids seen.  Results go to update-log sinks
(:mod:`docsift.streaming.sinks`) through ``foreachBatch``; with the checkpoint
in the shared folder a restarted query neither loses nor double-counts a batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from docsift.operators.evaluation import lag_seconds, score_extractions
from docsift.sources.tables import ANSWERS_SCHEMA
from docsift.streaming import sinks

LATE_AFTER_SECONDS = 3600.0

RUN_TOTALS_SCHEMA = T.StructType([
    T.StructField("run_id", T.StringType()), T.StructField("variable", T.StringType()),
    T.StructField("answers", T.LongType()), T.StructField("score_sum", T.DoubleType()),
    T.StructField("last_extracted_at", T.TimestampType()),
])
DAILY_SCHEMA = T.StructType([
    T.StructField("run_id", T.StringType()), T.StructField("window_start", T.TimestampType()),
    T.StructField("answers", T.LongType()), T.StructField("mean_score", T.DoubleType()),
    T.StructField("late_answers", T.LongType()),
])
LATEST_SCHEMA = T.StructType([
    T.StructField("run_id", T.StringType()), T.StructField("query_id", T.LongType()),
    T.StructField("answer_id", T.LongType()), T.StructField("extracted_value", T.StringType()),
    T.StructField("section", T.StringType()), T.StructField("extracted_at", T.TimestampType()),
])


def read_answer_stream(spark: SparkSession, source: str, file_glob: str | None = None,
                       max_files_per_trigger: int | None = None) -> DataFrame:
    """The answer log arriving as Parquet files in ``source`` (optionally matching a glob)."""
    reader = spark.readStream.schema(ANSWERS_SCHEMA)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.parquet(source)


def drop_redelivered(stream: DataFrame, within: str | None = None) -> DataFrame:
    """Drop copies of answers already seen, keyed by ``answer_id``.

    By default every id stays in the state store (use RocksDB for long logs), so an answer
    counts once however late its file arrives.  ``within`` bounds the state to that much
    receipt time, for logs known to arrive in order: an answer received longer than that
    before the newest one read is dropped as late.
    """
    if within is None:
        return stream.dropDuplicates(["answer_id"])
    return stream.withWatermark("received_at", within).dropDuplicatesWithinWatermark(["answer_id"])


def _run(query_df: DataFrame, mode: str, table: str, checkpoint: str) -> None:
    def sink(batch: DataFrame, batch_id: int) -> None:
        sinks.write_batch(batch, table, batch_id)

    q = (query_df.writeStream.outputMode(mode).foreachBatch(sink)
         .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    q.awaitTermination()


def run_score_totals(stream: DataFrame, kinds: DataFrame, table: str, checkpoint: str,
                     redelivery_window: str | None = None) -> None:
    """Score each new answer once and keep per run and variable running totals.

    Totals have no event-time key, so late answers always count.
    """
    scored = score_extractions(drop_redelivered(stream, redelivery_window), kinds, dedupe=False)
    totals = scored.groupBy("run_id", "variable").agg(
        F.count(F.lit(1)).alias("answers"),
        F.sum("score").alias("score_sum"),
        F.max("extracted_at").alias("last_extracted_at"))
    _run(totals, "update", table, checkpoint)


def read_score_totals(spark: SparkSession, table: str) -> DataFrame:
    latest = sinks.latest_by_batch(sinks.read_log(spark, table, RUN_TOTALS_SCHEMA), ["run_id", "variable"])
    return latest.select("run_id", "variable", "answers", "score_sum",
                         (F.col("score_sum") / F.col("answers")).alias("mean_score"),
                         "last_extracted_at")


def run_daily_windows(stream: DataFrame, kinds: DataFrame, table: str, checkpoint: str,
                      allowed_lateness: str | None = None,
                      redelivery_window: str | None = None) -> None:
    """Daily tumbling windows on ``extracted_at`` per run, updated as late rows arrive.

    With ``allowed_lateness=None`` no watermark is set: no row is ever dropped for
    lateness, and state holds one entry per (run, day) window.  A watermark delay
    bounds the windows and ids in state for logs whose lateness is known; copies share
    ``extracted_at``, so it takes the place of ``redelivery_window``.
    """
    if allowed_lateness:
        src = (stream.withWatermark("extracted_at", allowed_lateness)
               .dropDuplicates(["answer_id", "extracted_at"]))
    else:
        src = drop_redelivered(stream, redelivery_window)
    scored = score_extractions(src, kinds, dedupe=False)
    late = lag_seconds() > F.lit(LATE_AFTER_SECONDS)
    daily = scored.groupBy("run_id", F.window("extracted_at", "1 day").alias("w")).agg(
        F.count(F.lit(1)).alias("answers"),
        F.avg("score").alias("mean_score"),
        F.count_if(late).alias("late_answers"))
    out = daily.select("run_id", F.col("w.start").alias("window_start"), "answers",
                       "mean_score", "late_answers")
    _run(out, "update", table, checkpoint)


def read_daily_windows(spark: SparkSession, table: str) -> DataFrame:
    return sinks.latest_by_batch(sinks.read_log(spark, table, DAILY_SCHEMA), ["run_id", "window_start"])


def compact_score_totals(spark: SparkSession, table: str) -> int | None:
    """Snapshot the running totals so later reads skip the batches logged so far."""
    keys = ["run_id", "variable"]
    return sinks.compact(spark, table, RUN_TOTALS_SCHEMA, lambda log: sinks.latest_by_batch(log, keys), keys)


def compact_daily_windows(spark: SparkSession, table: str) -> int | None:
    """Snapshot the daily windows so later reads skip the batches logged so far."""
    keys = ["run_id", "window_start"]
    return sinks.compact(spark, table, DAILY_SCHEMA, lambda log: sinks.latest_by_batch(log, keys), keys)


def latest_of_batch(answers: DataFrame) -> DataFrame:
    """Each run's latest answer per question within one batch of the log."""
    payload = F.struct("answer_id", "extracted_value", "section", "extracted_at")
    order = F.struct("extracted_at", "answer_id")
    agg = answers.groupBy("run_id", "query_id").agg(F.max_by(payload, order).alias("_w"))
    return agg.select("run_id", "query_id", "_w.answer_id", "_w.extracted_value",
                      "_w.section", "_w.extracted_at")


def merge_latest_answers(batch: DataFrame, table: str, batch_id: int) -> None:
    """Upsert one batch into the latest-answer table keyed by ``(run_id, query_id)``.

    The batch's winners are logged under its id; reading keeps, per key, the answer
    with the greatest ``extracted_at`` then ``answer_id`` over all batches, so
    matched keys are updated, new keys inserted, and replaying or reordering
    batches changes nothing.
    """
    sinks.write_batch(latest_of_batch(batch), table, batch_id)


def read_latest_answers(spark: SparkSession, table: str) -> DataFrame:
    log = sinks.read_log(spark, table, LATEST_SCHEMA)
    order = F.struct("extracted_at", "answer_id")
    return sinks.winner_by(log, ["run_id", "query_id"], order).select(
        "run_id", "query_id", "answer_id", "extracted_value", "section", "extracted_at")


def compact_latest_answers(spark: SparkSession, table: str) -> int | None:
    """Snapshot the latest-answer table so later reads skip the batches logged so far."""
    keys = ["run_id", "query_id"]
    order = F.struct("extracted_at", "answer_id")
    return sinks.compact(spark, table, LATEST_SCHEMA, lambda log: sinks.winner_by(log, keys, order), keys)


def run_latest_answers(stream: DataFrame, table: str, checkpoint: str) -> None:
    """Merge every micro-batch of the answer log into the latest-answer table."""
    def sink(batch: DataFrame, batch_id: int) -> None:
        merge_latest_answers(batch, table, batch_id)

    q = (stream.writeStream.foreachBatch(sink).option("checkpointLocation", checkpoint)
         .trigger(availableNow=True).start())
    q.awaitTermination()
