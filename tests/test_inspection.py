"""Scans, profiles, contexts and answers against plain Python over the same rows."""

from __future__ import annotations

import json
import math
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from docsift.functions.chunker import split_text
from docsift.functions.text import py_tokenize
from docsift.operators import evaluation as ev
from docsift.plans import ingest as ig
from docsift.plans import lexical as pl
from docsift.plans import retrieval as rt
from docsift.sources import tables as tb
from docsift.operators.sketches import approx_distinct
from tests.conftest import sf_dir


def test_filters_of_a_scan_reach_the_files(spark, odd):
    filings = spark.read.parquet(tb.table_path(odd, "annual_filings")).collect()
    one = next(r for r in filings if r.split == "train")
    got = ig.filings_scan_job(spark, odd, years=[one.year], cik=one.cik)
    want = [r for r in filings if (r.year, r.split, r.cik) == (one.year, "train", one.cik)]
    assert sorted(r.filename for r in got.collect()) == sorted(r.filename for r in want)
    pushed = next(line for line in got._jdf.queryExecution().executedPlan().treeString().splitlines()
                  if "PushedFilters" in line)
    for name in ("year", "split", "cik"):
        assert f"IsNotNull({name})" in pushed or f"EqualTo({name}" in pushed
    assert ig.filings_scan_job(spark, odd, split=None).count() == len(filings)


def test_column_profile(spark, odd):
    filings = {r.filename: r.asDict() for r in spark.read.parquet(tb.table_path(odd, "annual_filings")).collect()}
    got = {(r.filename, r.field): (r.length, r.preview) for r in ig.column_profile_job(spark, odd).collect()}
    assert got == {(name, field): (None, None) if v is None else (len(v), v[:349])
                   for name, row in filings.items() for field, v in row.items()}


def test_chunk_size_profile(spark, odd):
    lengths = {}
    filings = {r.filename: r.asDict() for r in spark.read.parquet(tb.table_path(odd, "annual_filings")).collect()}
    for name, row in filings.items():
        for field, text in row.items():
            if field.startswith("section_") and split_text(text):
                lengths[name, field] = [len(c) for c in split_text(text)]
    got = {(r.filename, r.section): (r.n_chunks, r.max_len, r.total_len)
           for r in ig.chunk_size_profile_job(spark, odd).collect()}
    assert got == {k: (len(v), max(v), sum(v)) for k, v in lengths.items()}


def test_sketches_are_near_the_exact_figures(spark, sf001):
    chunks = {r.chunk_id: r for r in tb.chunks(spark, sf001).collect()}.values()
    terms = {tuple(r[:2]): r[2] for r in pl.term_frequency_job(spark, sf001).join(
        tb.chunks(spark, sf001).select("chunk_id", "cik", "year").distinct(), "chunk_id")
        .groupBy("cik", "year").agg(F.countDistinct("term")).collect()}
    for r in pl.approx_distinct_terms_job(spark, sf001).collect():
        assert r.approx_terms == pytest.approx(terms[r.cik, r.year], rel=0.05, abs=1)
    lengths = defaultdict(list)
    for r in chunks:
        lengths[r.section].append(len(py_tokenize(r.chunk_text)))
    got = pl.approx_chunk_length_quantiles_job(spark, sf001).collect()
    assert {r.section: r.n_chunks for r in got} == {k: len(v) for k, v in lengths.items()}
    for r in got:
        held = sorted(lengths[r.section])
        assert (r.p50, r.p90) == tuple(held[math.ceil(q * len(held)) - 1] for q in (0.5, 0.9))


def test_contexts_hold_the_texts_of_winners_in_order(spark, odd):
    chunks = {r.chunk_id: r for r in tb.chunks(spark, odd).collect()}
    winners = defaultdict(list)
    for r in rt.fused_topk_job(spark, odd, top_k=10).collect():
        if r.chunk_id in chunks:
            winners[r.query_id].append((r["rank"], r.chunk_id))
    questions = [r.query_id for r in tb.questions(spark, odd).collect()]
    held = {q: [chunks[c] for _, c in sorted(winners[q])] for q in questions}
    assert {r.query_id: (r.context, r.n_chunks) for r in rt.context_concat_job(spark, odd).collect()} == {
        q: ("\n\n".join(r.chunk_text for r in rows), len(rows)) for q, rows in held.items()}
    assert {r.query_id: r.section for r in rt.source_section_job(spark, odd).collect()} == {
        q: rows[0].section if rows else "unknown" for q, rows in held.items()}


class Echo:
    """A stand-in model that answers with its prompt and refuses batches of very unlike lengths."""

    def generate(self, prompts, max_new_tokens):
        assert len(prompts) <= 4 and len(prompts[-1]) - len(prompts[0]) <= 4
        return [f" {p}! " for p in prompts]


def test_sketches_are_made_where_their_group_is(spark):
    rows = spark.range(1000).selectExpr("id % 50 AS part", "id AS term")
    counts = approx_distinct(rows, ["part"], "term", "n")
    plan = counts._jdf.queryExecution().executedPlan().toString()
    assert plan.index("partial_approx_count_distinct") < plan.index("Exchange")
    assert {r.n for r in counts.collect()} <= {19, 20, 21}
