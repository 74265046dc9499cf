"""Streaming jobs: results equal batch computations, across several files and restarts."""

from __future__ import annotations

import os
import tempfile

import pandas as pd
import pytest
from pyspark.sql import functions as F

from docsift.operators import evaluation as ev
from docsift.plans import scoring as sc
from docsift.plans import streams as st
from docsift.sources import tables as tb
from docsift.streaming import answers as sa
from tests.conftest import assert_same, sf_dir


def _split_log(root, parts):
    """Write the answer log as several files in arrival order, for a multi-batch stream."""
    df = pd.read_parquet(f"{root}/model_answers.parquet").sort_values("received_at", kind="stable")
    folder = tempfile.mkdtemp(prefix="answer-log-")
    size = -(-len(df) // parts)
    for i in range(parts):
        df.iloc[i * size:(i + 1) * size].to_parquet(f"{folder}/part-{i:03d}.parquet", index=False)
    return folder


def _rows(df, cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_score_totals_match_batch_and_survive_restart(spark):
    root = sf_dir("odd")
    kinds = tb.variable_kinds(spark, root)
    src = _split_log(root, 4)
    work = tempfile.mkdtemp(prefix="stream-")
    table, ckpt = f"{work}/t", f"{work}/c"
    sa.run_score_totals(sa.read_answer_stream(spark, src, max_files_per_trigger=2), kinds, table, ckpt)
    first = _rows(sa.read_score_totals(spark, table), ["run_id", "variable", "answers"])
    sa.run_score_totals(sa.read_answer_stream(spark, src, max_files_per_trigger=2), kinds, table, ckpt)
    got = sa.read_score_totals(spark, table)
    assert _rows(got, ["run_id", "variable", "answers"]) == first
    scored = sc.score_extractions(spark, root)
    want = scored.groupBy("run_id", "variable").agg(
        F.count("*").alias("answers"), F.sum("score").alias("score_sum"))
    assert _rows(got, ["run_id", "variable", "answers"]) == _rows(want, ["run_id", "variable", "answers"])
    g = {(r.run_id, r.variable): r.score_sum for r in got.collect()}
    for r in want.collect():
        assert abs(g[(r.run_id, r.variable)] - r.score_sum) < 1e-9


def test_daily_windows_match_batch(spark):
    root = sf_dir("sf0.01")
    src = _split_log(root, 5)
    work = tempfile.mkdtemp(prefix="stream-")
    stream = sa.read_answer_stream(spark, src, max_files_per_trigger=1)
    sa.run_daily_windows(stream, tb.variable_kinds(spark, root), f"{work}/t", f"{work}/c")
    got = sa.read_daily_windows(spark, f"{work}/t")
    scored = ev.score_extractions(tb.answers(spark, root), tb.variable_kinds(spark, root))
    want = scored.groupBy("run_id", F.window("extracted_at", "1 day").start.alias("window_start")).agg(
        F.count("*").alias("answers"),
        F.count_if(ev.lag_seconds() > 3600).alias("late_answers"))
    cols = ["run_id", "window_start", "answers", "late_answers"]
    assert _rows(got, cols) == _rows(want, cols)


@pytest.mark.parametrize("within", ["0 seconds", None])
def test_redelivered_copies_dropped_with_bounded_state(spark, within):
    root = sf_dir("odd")
    src = _split_log(root, 6)
    work = tempfile.mkdtemp(prefix="stream-")
    stream = sa.read_answer_stream(spark, src, max_files_per_trigger=1)
    sa.run_score_totals(stream, tb.variable_kinds(spark, root), f"{work}/t", f"{work}/c",
                        redelivery_window=within)
    got = sa.read_score_totals(spark, f"{work}/t")
    want = sc.score_extractions(spark, root).groupBy("run_id", "variable").agg(
        F.count("*").alias("answers"))
    assert _rows(got, ["run_id", "variable", "answers"]) == _rows(want, ["run_id", "variable", "answers"])


@pytest.mark.parametrize("lateness", [None, "400 days"])
def test_folder_table_fed_newest_first_matches_batch(spark, lateness):
    root = sf_dir("odd")
    folder = tempfile.mkdtemp(prefix="tables-")
    table = f"{folder}/model_answers.parquet"
    kinds = tb.variable_kinds(spark, root)
    kinds.write.parquet(f"{folder}/variable_kinds.parquet")
    df = pd.read_parquet(f"{root}/model_answers.parquet").sort_values("received_at")
    os.mkdir(table)
    scored = ev.score_extractions(tb.answers(spark, root), kinds)
    work = tempfile.mkdtemp(prefix="stream-")
    for i, part in enumerate((df.iloc[len(df) // 2:], df.iloc[: len(df) // 2])):
        part.to_parquet(f"{table}/part-{i}.parquet", index=False)
        sa.run_daily_windows(sa.read_answer_stream(spark, table), kinds, f"{work}/t", f"{work}/c",
                             allowed_lateness=lateness)
    want = scored.groupBy("run_id", F.window("extracted_at", "1 day").start.alias("window_start")).agg(
        F.count("*").alias("answers"), F.round(F.avg("score"), 9).alias("mean_score"))
    cols = ["run_id", "window_start", "answers", "mean_score"]
    got = sa.read_daily_windows(spark, f"{work}/t").withColumn("mean_score", F.round("mean_score", 9))
    assert _rows(got, cols) == _rows(want, cols)
    totals = st.answer_stream_scores_job(spark, folder)
    assert totals.agg(F.sum("answers")).first()[0] == scored.count()


def test_latest_answers_idempotent(spark):
    root = sf_dir("odd")
    got = st.upsert_latest_answers_job(spark, root)
    assert_same(got, root, sc.UPSERT_LATEST_ANSWERS_SQL)
    table = tempfile.mkdtemp(prefix="latest-")
    answers = tb.answers(spark, root)
    halves = answers.randomSplit([0.5, 0.5], seed=3)
    sa.merge_latest_answers(halves[1], table, 0)
    sa.merge_latest_answers(halves[0], table, 1)
    sa.merge_latest_answers(halves[0], table, 2)
    assert_same(sa.read_latest_answers(spark, table), root, sc.UPSERT_LATEST_ANSWERS_SQL)


def test_registered_stream_jobs_run(spark):
    root = sf_dir("sf0.01")
    assert st.answer_stream_scores_job(spark, root).count() > 0
    assert st.answer_daily_windows_job(spark, root).count() > 0


def test_compaction_keeps_results_and_later_batches(spark):
    root = sf_dir("odd")
    kinds = tb.variable_kinds(spark, root)
    src = _split_log(root, 4)
    work = tempfile.mkdtemp(prefix="stream-")
    totals, windows = f"{work}/totals", f"{work}/windows"
    for name in ("part-000.parquet", "part-001.parquet"):
        stream = sa.read_answer_stream(spark, src, name, max_files_per_trigger=1)
        sa.run_score_totals(stream, kinds, totals, f"{work}/c1")
        sa.run_daily_windows(sa.read_answer_stream(spark, src, name, max_files_per_trigger=1),
                             kinds, windows, f"{work}/c2")
    cols_t = ["run_id", "variable", "answers", "score_sum"]
    cols_w = ["run_id", "window_start", "answers", "late_answers"]
    before = (_rows(sa.read_score_totals(spark, totals), cols_t),
              _rows(sa.read_daily_windows(spark, windows), cols_w))
    assert sa.compact_score_totals(spark, totals) is not None
    assert sa.compact_daily_windows(spark, windows) is not None
    assert (_rows(sa.read_score_totals(spark, totals), cols_t),
            _rows(sa.read_daily_windows(spark, windows), cols_w)) == before
    sa.run_score_totals(sa.read_answer_stream(spark, src, max_files_per_trigger=1), kinds, totals, f"{work}/c1")
    sa.compact_score_totals(spark, totals)
    want = sc.score_extractions(spark, root).groupBy("run_id", "variable").agg(F.count("*").alias("answers"))
    got = sa.read_score_totals(spark, totals)
    assert _rows(got, ["run_id", "variable", "answers"]) == _rows(want, ["run_id", "variable", "answers"])


def test_latest_answers_compaction(spark):
    root = sf_dir("odd")
    table = tempfile.mkdtemp(prefix="latest-")
    halves = tb.answers(spark, root).randomSplit([0.5, 0.5], seed=3)
    sa.merge_latest_answers(halves[1], table, 0)
    assert sa.compact_latest_answers(spark, table) == 0
    sa.merge_latest_answers(halves[0], table, 1)
    assert sa.compact_latest_answers(spark, table) == 1
    sa.merge_latest_answers(halves[0], table, 2)
    assert_same(sa.read_latest_answers(spark, table), root, sc.UPSERT_LATEST_ANSWERS_SQL)
