"""Fusion, context, prompts and hybrid search: worked cases, SQL checks and invariants."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from docsift.operators import fusion as fu
from docsift.plans import retrieval as rt
from tests.conftest import assert_same, sf_dir

RUNS = "query_id long, ranker string, chunk_id long, rank int"


def _runs(spark):
    rows = [(1, "dense", c, r) for r, c in enumerate([7, 3, 9], 1)]
    rows += [(1, "bm25", c, r) for r, c in enumerate([3, 7, 1], 1)]
    return spark.createDataFrame(rows, RUNS)


@pytest.mark.parametrize("weights,want", [
    ({"dense": 1.0, "bm25": 1.0}, [(7, 0.032522), (3, 0.032522), (9, 0.015873), (1, 0.015873)]),
    ({"dense": 1.0, "bm25": 2.0}, [(3, 0.048916), (7, 0.048652), (1, 0.031746), (9, 0.015873)]),
])
def test_fusion_worked_cases(spark, weights, want):
    top = fu.fused_topk(fu.rank_fusion(_runs(spark), weights), 10).collect()
    got = [(r.chunk_id, round(r.fused_score, 6)) for r in sorted(top, key=lambda r: r.rank)]
    assert got == want


def test_missing_weight_raises(spark):
    with pytest.raises(Exception, match="no fusion weight"):
        fu.rank_fusion(_runs(spark), {"dense": 1.0}).collect()


def test_repeated_chunk_counts_twice(spark):
    runs = spark.createDataFrame([(1, "bm25", 5, 1), (1, "bm25", 5, 2)], RUNS)
    row = fu.rank_fusion(runs).first()
    assert abs(row.fused_score - (1 / 61 + 1 / 62)) < 1e-15 and row.first_rank == 1


CHECKS = [
    (rt.candidate_union_job, rt.CANDIDATE_UNION_SQL),
    (rt.rank_fusion_job, rt.RANK_FUSION_SQL),
    (rt.fused_topk_job, rt.FUSED_TOPK_SQL),
    (rt.section_hit_rate_job, rt.SECTION_HIT_RATE_SQL),
]


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CHECKS, ids=[c[0].__name__ for c in CHECKS])
def test_fusion_jobs_match_sql(spark, sf, job, sql):
    root = sf_dir(sf)
    assert_same(job(spark, root), root, sql)


def test_context_and_sections(spark):
    root = sf_dir("odd")
    q = rt.tb.questions(spark, root)
    n = q.count()
    ctx = rt.context_concat_job(spark, root)
    sec = rt.source_section_job(spark, root)
    assert ctx.count() == n and sec.count() == n
    assert sec.where(F.col("section").isNull()).count() == 0
    budget = rt.prompt_budget_job(spark, root).collect()
    assert len(budget) == n and all(r.n_tokens > 0 for r in budget)


def test_hybrid_search_shape(spark):
    root = sf_dir("sf0.01")
    rows = rt.hybrid_search_job(spark, root).collect()
    per_q = {}
    for r in rows:
        per_q.setdefault(r.query_id, []).append(r.rank)
    assert per_q and all(sorted(v) == list(range(1, len(v) + 1)) and len(v) <= 5
                         for v in per_q.values())
    scored = rt.extract_and_score_job(spark, root).collect()
    assert len(scored) == rt.tb.questions(spark, root).count()


def test_weight_sweep(spark):
    root = sf_dir("sf0.01")
    rows = rt.fusion_weight_sweep_job(spark, root).collect()
    assert len(rows) == 9 and sum(r.best for r in rows) == 1
    hit = {(r.list, r.variable): r for r in rt.context_hit_rate_job(spark, root).collect()}
    one = [r for r in rows if r.dense_weight == 1.0][0]
    fused = [r for (lst, _), r in hit.items() if lst == "fused"]
    assert sum(r.hits for r in fused) == one.hits
    assert sum(r.questions for r in fused) == one.questions


def _ranked(df):
    return sorted((r.query_id, r.rank, r.chunk_id, round(r.fused_score, 12), r.section)
                  for r in df.collect())


def test_section_filtered_search_equals_one_search_per_variable(spark):
    root = sf_dir("odd")
    questions = rt.tb.questions(spark, root)
    vectors = rt.tb.query_vectors(spark, root)
    chunks = rt.tb.chunks(spark, root)
    kinds = rt.tb.variable_kinds(spark, root)
    registry = rt.section_registry(spark, root)
    got = rt.section_filtered_search(questions, vectors, chunks, kinds, registry)
    listed = {}
    for r in registry.collect():
        listed.setdefault(r.variable, []).append(r.section)
    canon = fu.canonical_variable(questions, kinds)
    want = []
    for variable, sections in listed.items():
        q = canon.where(F.col("variable") == variable)
        c = chunks.where(F.col("section").isin(sections))
        want += _ranked(rt.hybrid_search(q, vectors, c))
    assert _ranked(got) == sorted(want) and want


def test_search_where_chunk_ids_restart_in_every_filing(spark):
    from pyspark.sql import Window

    from docsift.operators import lexical as lx
    root = sf_dir("odd")
    chunks = rt.tb.chunks(spark, root)
    questions = rt.tb.questions(spark, root)
    vectors = rt.tb.query_vectors(spark, root)
    ids = chunks.select("cik", "year", "chunk_id").distinct()
    ids = ids.withColumn("local_id", F.dense_rank().over(
        Window.partitionBy("cik", "year").orderBy("chunk_id")).cast("long") - 1)
    local = (chunks.join(ids, ["cik", "year", "chunk_id"])
             .drop("chunk_id").withColumnRenamed("local_id", "chunk_id"))
    assert local.select("chunk_id").distinct().count() < ids.count()
    back = {(r.cik, r.year, r.local_id): r.chunk_id for r in ids.collect()}
    scope_of = {r.query_id: (r.cik, r.year) for r in questions.collect()}

    def mapped(df, score):
        return sorted((r.query_id, r.rank, back[(*scope_of[r.query_id], r.chunk_id)],
                       round(r[score], 9)) for r in df.collect())

    def plain(df, score):
        return sorted((r.query_id, r.rank, r.chunk_id, round(r[score], 9)) for r in df.collect())

    assert (mapped(rt.hybrid_search(questions, vectors, local), "fused_score")
            == plain(rt.hybrid_search(questions, vectors, chunks), "fused_score"))
    for prune in (True, False):
        assert (mapped(lx.bm25_search(questions, local, 5, prune=prune), "score")
                == plain(lx.bm25_search(questions, chunks, 5, prune=prune), "score"))


def test_corpus_hybrid_search_with_every_cell_probed_equals_exact(spark):
    root = sf_dir("odd")
    args = (rt.tb.questions(spark, root), rt.tb.query_vectors(spark, root), rt.tb.chunks(spark, root))
    exact = rt.hybrid_search(*args, scope=())
    approx = rt.hybrid_search(*args, scope=(), dense="approx", dense_options={"nprobe": 1 << 20})
    assert _ranked(approx) == _ranked(exact)
    with pytest.raises(ValueError):
        rt.hybrid_search(*args, dense="approx")


def test_marked_distinct_chunks_skip_deduplication(spark):
    root = sf_dir("odd")
    questions = rt.tb.questions(spark, root)
    vectors = rt.tb.query_vectors(spark, root)
    raw = rt.tb.chunks(spark, root)
    marked = rt.tb.mark_distinct(raw.dropDuplicates(["chunk_id"]))
    assert rt.tb.is_marked_distinct(marked.select("chunk_id", "cik").where("cik is not null"))
    assert not rt.tb.is_marked_distinct(raw)
    assert _ranked(rt.hybrid_search(questions, vectors, marked)) == _ranked(
        rt.hybrid_search(questions, vectors, raw))

    def aggregates(df):
        return df._jdf.queryExecution().optimizedPlan().toString().count("Aggregate")

    one = rt.tb.distinct_chunks(marked)
    assert one is marked and aggregates(rt.tb.distinct_chunks(raw)) == 1


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_hit_rate_by_depth_agrees_with_context_hit_rate(spark, sf):
    root = sf_dir(sf)
    curve = rt.hit_rate_by_depth_job(spark, root).collect()
    at10 = {(r.list, r.variable): (r.questions, r.hits) for r in curve if r.depth == 10}
    flat = {(r.list, r.variable): (r.questions, r.hits)
            for r in rt.context_hit_rate_job(spark, root, top_k=10).collect()}
    assert at10 == flat
    by_key = {}
    for r in curve:
        by_key.setdefault((r.list, r.variable), []).append((r.depth, r.hits))
    for points in by_key.values():
        hits = [h for _, h in sorted(points)]
        assert len(hits) == 20 and hits == sorted(hits)


def test_searches_run_once_for_winners_and_their_texts(spark):
    root = sf_dir("odd")
    plan = rt.hybrid_search_job(spark, root)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("FlatMapCoGroupsInPandas") == 1
