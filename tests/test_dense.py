"""Dense search: exact kNN against brute force, approximate recall, encoder and vector checks."""

from __future__ import annotations

import inspect

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from docsift.operators import dense as dn
from docsift.operators.blocks import kth_smallest_bound, with_blocks
from docsift.plans import dense as pdn
from tests.conftest import sf_dir


def _brute(root, scope, n):
    ch = pd.read_parquet(f"{root}/filing_chunks.parquet").drop_duplicates("chunk_id")
    ch = ch[ch.embedding.notna()]
    qv = pd.read_parquet(f"{root}/query_vectors.parquet").drop_duplicates("query_id")
    if scope:
        qv = qv.merge(pd.read_parquet(f"{root}/ground_truth.parquet")[["query_id", "cik", "year"]],
                      on="query_id")
    out = {}
    for q in qv.itertuples():
        cand = ch[(ch.cik == q.cik) & (ch.year == q.year)] if scope else ch
        if cand.empty:
            continue
        qvec = np.asarray(q.embedding, dtype=np.float64)
        d = np.array([((np.asarray(v, dtype=np.float64) - qvec) ** 2).sum() for v in cand.embedding])
        order = np.lexsort((cand.chunk_id.to_numpy(), np.round(d, 9)))[:n]
        out[q.query_id] = [(int(cand.chunk_id.iloc[i]), d[i]) for i in order]
    return out


def _collect(df):
    got = {}
    for r in df.collect():
        got.setdefault(r.query_id, []).append((r.rank, r.chunk_id, r.distance))
    return {k: sorted(v) for k, v in got.items()}


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
@pytest.mark.parametrize("scoped", [True, False])
def test_exact_knn_matches_brute_force(spark, sf, scoped):
    root = sf_dir(sf)
    job = pdn.dense_knn_job if scoped else pdn.corpus_dense_knn_job
    got = _collect(job(spark, root))
    want = _brute(root, scoped, 10)
    assert set(got) == set(want)
    for qid, rows in got.items():
        assert [r[0] for r in rows] == list(range(1, len(rows) + 1))
        assert [r[1] for r in rows] == [c for c, _ in want[qid]]
        assert all(abs(r[2] - d) < 1e-9 for r, (_, d) in zip(rows, want[qid]))


def test_small_blocks_give_same_result(spark):
    root = sf_dir("sf0.01")
    qv = pdn._question_vectors(spark, root)
    chunks = pdn.tb.chunks(spark, root)
    a = _collect(dn.exact_knn(qv, chunks, 5, ("cik", "year")))
    b = _collect(dn.exact_knn(qv, chunks, 5, ("cik", "year"), chunk_block=3, query_block=2))
    assert a == b


def test_a_task_holds_few_vectors_of_a_large_filing(spark, monkeypatch):
    rows, search = [], dn.with_blocks

    def counted(*args):
        q, c = search(*args)
        rows.append(c.groupBy("filing", "_qblock", "_cblock").count().agg(F.max("count")).first()[0])
        return q, c
    monkeypatch.setattr(dn, "with_blocks", counted)
    one = F.lit(1).alias("filing")
    vector = F.array(F.col("id").cast("float")).alias("embedding")
    chunks = spark.range(12_000).select(F.col("id").alias("chunk_id"), one, vector)
    asked = spark.range(3).select(F.col("id").alias("query_id"), one, vector)
    found = _collect(dn.exact_knn(asked, chunks, 1, ["filing"]))
    assert {q: r[0][1] for q, r in found.items()} == {0: 0, 1: 1, 2: 2}
    assert rows[0] < 5_000


def test_approx_knn_recall(spark):
    root = sf_dir("sf0.01")
    exact = _collect(pdn.corpus_dense_knn_job(spark, root))
    approx = _collect(pdn.approx_dense_knn_job(spark, root))
    assert set(approx) == set(exact)
    recall = np.mean([len({r[1] for r in approx[q]} & {r[1] for r in exact[q]}) / len(exact[q])
                      for q in exact])
    assert recall >= 0.9
    for rows in approx.values():
        assert len({r[1] for r in rows}) == len(rows)


def test_hashing_encoder(spark):
    df = spark.createDataFrame([(1, "Net income rose"), (2, ""), (3, None), (4, "net INCOME rose")],
                               "id long, t string")
    rows = {r.id: r.embedding for r in dn.embed(df, "t").collect()}
    assert len(rows[1]) == 384 and abs(np.linalg.norm(rows[1]) - 1) < 1e-6
    assert not any(rows[2]) and not any(rows[3])
    assert rows[1] == rows[4]


def test_vector_validation(spark):
    root = sf_dir("odd")
    got = {(r.source, r.id): r.problem for r in pdn.vector_validation_job(spark, root).collect()}
    ch = pd.read_parquet(f"{root}/filing_chunks.parquet").drop_duplicates("chunk_id")
    for r in ch.itertuples():
        v = r.embedding
        if v is None:
            want = "null"
        elif len(v) != 384:
            want = "length"
        elif not np.all(np.isfinite(np.asarray(v, dtype=np.float64))):
            want = "not_finite"
        elif not np.any(v):
            want = "zero"
        elif abs(np.linalg.norm(np.asarray(v, dtype=np.float64)) - 1) > 1e-3:
            want = "norm"
        else:
            want = None
        assert got[("chunk", r.chunk_id)] == want


def test_cells_keep_growing_with_the_corpus():
    assert [dn.centres_per_level(n) for n in (1, 3, 500, 10**4, 10**8, 10**12)] == [1, 3, 6, 10, 100, 1000]


def test_nearest_cells_are_those_with_the_nearest_centres(spark):
    rng = np.random.default_rng(3)
    coarse, fine, vectors = rng.normal(size=(4, 8)), rng.normal(size=(3, 8)) / 4, rng.normal(size=(20, 8))
    df = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "i int, v array<double>")
    centres = (coarse[:, None] + fine[None]).reshape(-1, 8)
    for nprobe in (1, 5, 12):
        for r in df.select("i", dn._nearest_cells(coarse, fine, nprobe)("v").alias("cells")).collect():
            assert r.cells == np.argsort(((centres - vectors[r.i]) ** 2).sum(1))[:nprobe].tolist()


def test_calibrate_nprobe_reaches_the_mean_recall():
    ranks = {1: [1, 1, 2, 5], 2: [1, 3, 3, 3]}
    assert dn.calibrate_nprobe(ranks, 8, 0.375) == 1
    assert dn.calibrate_nprobe(ranks, 8, 0.5) == 2
    assert dn.calibrate_nprobe(ranks, 8, 0.75) == 3
    assert dn.calibrate_nprobe(ranks, 8, 0.9) == 5
    assert dn.calibrate_nprobe({}, 8, 0.9) == 1


def test_approx_knn_moves_a_question_once_however_many_cells_it_visits(spark, monkeypatch):
    root, moved = sf_dir("sf0.01"), []
    search = dn.search_all_blocks

    def counted(q, *rest):
        moved.append(q.count())
        return search(q, *rest)
    monkeypatch.setattr(dn, "search_all_blocks", counted)
    qv = pdn.tb.distinct_query_vectors(pdn.tb.query_vectors(spark, root)).select("query_id", "embedding")
    chunks = pdn.tb.chunks(spark, root)
    found = _collect(dn.approx_knn(qv, chunks, 10, nprobe=1 << 20, chunk_block=50, query_block=20))
    assert moved == [qv.where("embedding IS NOT NULL").count()]
    assert found == _collect(dn.exact_knn(qv, chunks, 10, ()))


def test_approx_knn_recall_on_held_out_questions(spark):
    # Calibration samples 64 questions; recall is measured over all of them.
    root = sf_dir("sf0.1")
    qv = pdn.tb.distinct_query_vectors(pdn.tb.query_vectors(spark, root)).select("query_id", "embedding")
    chunks = pdn.tb.chunks(spark, root)
    exact = _collect(dn.exact_knn(qv, chunks, 10, ()))
    approx = _collect(dn.approx_knn(qv, chunks, 10, calibration_rows=64))
    recall = np.mean([len({r[1] for r in approx.get(q, [])} & {r[1] for r in exact[q]}) / len(exact[q])
                      for q in exact])
    assert recall >= 0.9


def test_corpus_search_moves_each_vector_once_per_large_block(spark):
    blocks = inspect.signature(dn.exact_knn).parameters
    q = spark.range(3000).select(F.col("id").alias("query_id"), F.lit(0).alias("all"))
    c = spark.range(9000).select(F.col("id").alias("chunk_id"), F.lit(0).alias("all"))
    q, c = with_blocks(q, c, ["all"], blocks["chunk_block"].default, blocks["query_block"].default)
    assert (q.count(), c.count()) == (3000, 9000)


def test_bound_of_the_smallest_entries():
    values = np.random.default_rng(5).integers(0, 1000, (20, 1000)).astype(float)
    for k in (1, 10, 40, 1000):
        bound = kth_smallest_bound(values, k)
        assert (bound >= np.sort(values, axis=1)[:, k - 1]).all() and (bound <= values.max(axis=1)).all()


def test_encoder_gets_few_texts_at_a_time(spark):
    class Counting:
        def encode(self, texts):
            return np.full((len(texts), 2), len(texts), dtype=np.float32)

    rows = spark.range(0, 5000, 1, 1).select("id", F.when(F.col("id") % 7 > 0, F.lit("text")).alias("t"))
    got = dn.embed(rows, "t", encoder_factory=Counting).select("id", F.col("embedding")[0].alias("n")).collect()
    assert [r.id for r in got] == list(range(5000)) and max(r.n for r in got) <= 1024


def test_corpus_search_in_small_blocks_copies_no_vectors(spark):
    root = sf_dir("sf0.01")
    qv = pdn.tb.distinct_query_vectors(pdn.tb.query_vectors(spark, root))
    chunks = pdn.tb.chunks(spark, root)
    small = dn.exact_knn(qv, chunks, 5, (), chunk_block=60, query_block=20)
    plan = small._jdf.queryExecution().executedPlan().toString()
    assert "explode" not in plan and "FlatMapCoGroups" not in plan
    assert _collect(small) == _collect(dn.exact_knn(qv, chunks, 5, ()))


def test_small_groups_are_searched_in_one_call():
    rng = np.random.default_rng(3)
    q = pd.DataFrame({"k": ["a", "b", "c"], "query_id": [1, 2, 3], "qv": list(rng.random((3, 4), np.float32))})
    c = pd.DataFrame({"k": list("aabb"), "chunk_id": [5, 6, 7, 8], "cv": list(rng.random((4, 4), np.float32))})
    got = dn._block_topn(["k"], 5)(q, c)
    assert sorted(zip(got.query_id, got.chunk_id)) == [(1, 5), (1, 6), (2, 7), (2, 8)]


def test_nearest_vectors_far_from_the_origin():
    # differences here are smaller than the rounding of single-precision matrix products
    rng = np.random.default_rng(4)
    v, asked = (1000 + rng.random((n, 8), np.float32) for n in (500, 20))
    for i, (_, chunks, _) in enumerate(dn._nearest(np.arange(20), asked, np.arange(500), v, 5)):
        exact = ((v.astype(float) - asked[i].astype(float)) ** 2).sum(1)
        assert chunks.tolist() == np.lexsort((np.arange(500), exact.round(9)))[:5].tolist()
