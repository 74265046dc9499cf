"""Keyword index and BM25: worked cases, SQL checks and an exhaustive Python ranking."""

from __future__ import annotations

import math
from collections import Counter

import pandas as pd
import pytest
from pyspark.sql import functions as F

from docsift.functions.stemmer import stem
from docsift.functions.text import py_tokenize
from docsift.operators import lexical as lx
from docsift.plans import lexical as pl
from docsift.sources.tables import mark_distinct
from tests.conftest import assert_same, sf_dir


def _chunks(spark, texts, cik="1", year="2020"):
    rows = [(i, cik, f"{cik}_{year}.txt", year, "section_7", t, None) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "chunk_id long, cik string, filename string, year string, "
                                       "section string, chunk_text string, embedding array<float>")


def _questions(spark, texts, cik="1", year="2020"):
    rows = [(100 + i, cik, year, q, "v", "x") for i, q in enumerate(texts)]
    return spark.createDataFrame(rows, "query_id long, cik string, year string, query string, "
                                       "variable string, expected_value string")


@pytest.mark.parametrize("query,want", [
    ("net", [(0, 0.930399), (1, 0.761700), (2, 0.0)]),
    ("net net", [(0, 1.860798), (1, 1.523400), (2, 0.0)]),
    ("net loss", [(0, 2.034961), (1, 0.761700), (2, 0.0)]),
    ("cash", [(3, 1.649278), (0, 0.0), (1, 0.0)]),
    ("cash?", [(0, 0.0), (1, 0.0), (2, 0.0)]),
])
def test_bm25_worked_cases(spark, query, want):
    chunks = _chunks(spark, ["net loss net", "net gain", "stock fund list bond", "cash"])
    got = lx.bm25_search(_questions(spark, [query]), chunks, top_k=3, stemmer=None)
    rows = sorted(got.collect(), key=lambda r: r.rank)
    assert [(r.chunk_id, round(r.score, 6)) for r in rows] == want
    assert [r.rank for r in rows] == [1, 2, 3]


def test_empty_and_null_chunks_count_in_stats(spark):
    chunks = _chunks(spark, ["net gain", "", None, "net"])
    stats = lx.corpus_stats(chunks).first()
    assert stats.n_chunks == 4 and stats.avg_dl == 0.75


def test_stemmed_terms_share_counts(spark):
    chunks = _chunks(spark, ["Revenues revenue REVENUE, revenues"])
    post = {r.term: r.tf for r in lx.postings(chunks).collect()}
    assert post == {"revenu": 3, "revenue,": 1}


def _brute_force(root, scope, top_k):
    ch = pd.read_parquet(f"{root}/filing_chunks.parquet").drop_duplicates("chunk_id")
    qs = pd.read_parquet(f"{root}/ground_truth.parquet")
    ch["terms"] = [[stem(w) for w in py_tokenize(t)] for t in ch.chunk_text]
    groups = {}
    for r in ch.itertuples():
        key = tuple(getattr(r, c) for c in scope)
        groups.setdefault(key, []).append(r)
    stats = {}
    for key, rows in groups.items():
        n = len(rows)
        avg = sum(len(r.terms) for r in rows) / n
        df = Counter(t for r in rows for t in set(r.terms))
        stats[key] = (n, avg, df)
    out = {}
    for q in qs.itertuples():
        key = tuple(getattr(q, c) for c in scope)
        if key not in groups:
            continue
        n, avg, df = stats[key]
        qt = [stem(w) for w in py_tokenize(q.query)]
        scored = []
        for r in groups[key]:
            tfc = Counter(r.terms)
            s = 0.0
            for t in qt:
                tf = tfc.get(t, 0)
                if tf == 0:
                    continue
                idf = math.log((n - df[t] + 0.5) / (df[t] + 0.5) + 1)
                s += idf * tf * 2.5 / (tf + 1.5 * (0.25 + 0.75 * len(r.terms) / avg))
            scored.append((round(s, 9), r.chunk_id, s))
        scored.sort(key=lambda x: (-x[0], x[1]))
        out[q.query_id] = [(cid, s) for _, cid, s in scored[:top_k]]
    return out


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
@pytest.mark.parametrize("scope", [("cik", "year"), ()])
def test_bm25_topk_matches_exhaustive_ranking(spark, sf, scope):
    root = sf_dir(sf)
    job = pl.bm25_topk_job if scope else pl.corpus_bm25_search_job
    got = {}
    for r in job(spark, root).collect():
        got.setdefault(r.query_id, []).append((r.rank, r.chunk_id, r.score))
    want = _brute_force(root, scope, 10)
    assert set(got) == set(want)
    for qid, rows in got.items():
        rows.sort()
        assert [r[0] for r in rows] == list(range(1, len(rows) + 1))
        assert [r[1] for r in rows] == [c for c, _ in want[qid]], qid
        for (_, _, s), (_, ws) in zip(rows, want[qid]):
            assert abs(s - ws) < 1e-9


def test_sql_checks(spark):
    root = sf_dir("odd")
    assert_same(pl.tokenize_job(spark, root), root, pl.TOKENIZE_SQL)
    assert_same(pl.corpus_stats_job(spark, root), root, pl.CORPUS_STATS_SQL)


def test_index_tables_agree(spark):
    root = sf_dir("sf0.01")
    rows = pl.index_collection_job(spark, root).collect()
    ch = pd.read_parquet(f"{root}/filing_chunks.parquet").drop_duplicates("chunk_id")
    for r in rows[:200]:
        text = ch[ch.chunk_id == r.chunk_id].chunk_text.iloc[0]
        terms = [stem(w) for w in py_tokenize(text)]
        assert r.tf == terms.count(r.term) and r.dl == len(terms)
    tm = pl.term_match_job(spark, root)
    assert tm.where("tf < 1 or df < 1").count() == 0
    vocab = {r.word: r.term for r in pl.stem_vocabulary_job(spark, root).collect()}
    assert vocab.get("revenues", "revenu") == "revenu"
    assert all(vocab[w] == stem(w) for w in list(vocab)[:500])


@pytest.mark.parametrize("scope", [("cik", "year"), ()])
@pytest.mark.parametrize("k", [1, 3, 10])
def test_pruned_topk_equals_full_scoring(spark, scope, k):
    root = sf_dir("odd")
    chunks = pl.tb.chunks(spark, root)
    questions = pl.tb.questions(spark, root)
    pruned = lx.bm25_search(questions, chunks, k, scope, prune=True)
    full = lx.bm25_search(questions, chunks, k, scope, prune=False)
    a = sorted((r.query_id, r.rank, r.chunk_id, round(r.score, 9)) for r in pruned.collect())
    b = sorted((r.query_id, r.rank, r.chunk_id, round(r.score, 9)) for r in full.collect())
    assert a == b


@pytest.mark.parametrize("words,term", [
    ("consign consigned consigning consignment", "consign"),
    ("consist consisted consistency consistent consistently consisting consists", "consist"),
    ("consolation consolations consolatory", "consol consol consolatori"),
    ("conspicuous conspicuously conspiracy conspirator", "conspicu conspicu conspiraci conspir"),
    ("knackeries knaves kneaded knees knightly knitted knives knockers",
     "knackeri knave knead knee knight knit knive knocker"),
    ("generate generously communism arsenal", "generat generous communism arsenal"),
    ("organization universal", "organ univers"),
])
def test_published_stems(words, term):
    words, terms = words.split(), term.split()
    assert [stem(w) for w in words] == (terms if len(terms) > 1 else terms * len(words))


@pytest.mark.parametrize("sf", ["odd", "sf0.01"])
@pytest.mark.parametrize("scope", [("cik", "year"), ("section",), ()])
def test_corpus_stats_from_postings_equal_tokenised_stats(spark, sf, scope):
    chunks = pl.tb.chunks(spark, sf_dir(sf))
    post = lx.postings(chunks, scope)
    key = lambda r: tuple(r[c] for c in scope)
    got = {key(r): (r.n_chunks, r.avg_dl) for r in lx.corpus_stats_of_postings(post, chunks, scope).collect()}
    want = {key(r): (r.n_chunks, r.avg_dl) for r in lx.corpus_stats(chunks, scope).collect()}
    assert got == want and got


def test_corpus_stats_of_an_empty_corpus(spark):
    empty = _chunks(spark, [])
    for scope in (("cik", "year"), ()):
        post = lx.postings(empty, scope)
        got = [tuple(r) for r in lx.corpus_stats_of_postings(post, empty, scope).collect()]
        assert got == [tuple(r) for r in lx.corpus_stats(empty, scope).collect()]


def test_corpus_search_keeps_only_the_best_of_each_block(spark):
    # made-up texts: one word is in every chunk, so every question meets all of them
    chunks = _chunks(spark, ["common " * (1 + i % 7) + f"w{i % 13}" for i in range(300)])
    questions = spark.createDataFrame([(q, f"common w{q} w{q} unknown") for q in range(20)], "query_id long, query string")
    index = lx.build_index(chunks, ())
    qterms = lx.question_terms(questions, ())
    assert lx.bm25_best_scores(qterms, index, 5).count() == 20 * 5
    small = lx.bm25_best_scores(qterms, index, 5, posting_block=100, term_block=9)
    order = [F.round("score", 9).desc(), F.col("chunk_id").asc()]
    want = lx.top_k_by(lx.bm25_scores(qterms, index), 5, order)
    rows = lambda df: sorted((r.query_id, r.rank, r.chunk_id, round(r.score, 9)) for r in df.collect())
    assert rows(lx.top_k_by(small, 5, order)) == rows(want)


def test_large_scopes_are_not_paired_with_their_questions_as_rows(spark):
    root = sf_dir("sf0.01")
    index = lx.build_index(pl.tb.chunks(spark, root))
    qterms = lx.question_terms(pl.tb.questions(spark, root))
    sizes = index.postings.groupBy("cik", "year").count()
    asked = sizes.join(pl.tb.questions(spark, root), ["cik", "year"]).agg(F.min("count"), F.max("count")).first()
    order = [F.round("score", lx.RANK_PLACES).desc(), F.col("chunk_id").asc()]

    def best(scores):
        rows = lx.top_k_by(scores, 2, order).collect()
        return sorted((r.query_id, r["rank"], r.chunk_id, round(r.score, 9)) for r in rows)
    want = best(lx.bm25_scores(qterms, index))
    for large in (asked[0], asked[1], asked[1] + 1):  # all scopes, one of them, none
        assert best(lx.bm25_scores_within(qterms, index, 2, large=large)) == want
    few = lx.bm25_scores_within(qterms, index, 2, large=1).groupBy("query_id").count().agg(F.max("count")).first()[0]
    assert few == 2 < lx.bm25_scores(qterms, index).groupBy("query_id").count().agg(F.max("count")).first()[0]


def test_words_of_a_chunk_are_counted_without_a_shuffle(spark):
    rows = [(1, "Sales sale SALES of goods"), (2, ""), (3, None), (4, "goods " * 3000), (5, "한국")]
    chunks = mark_distinct(spark.createDataFrame(rows, "chunk_id long, chunk_text string"))
    post = lx.postings(chunks, ())
    assert "Exchange" not in post._jdf.queryExecution().executedPlan().toString()
    assert sorted(map(tuple, post.collect())) == [
        (1, "good", 1, 5), (1, "of", 1, 5), (1, "sale", 3, 5), (4, "good", 3000, 3000), (5, "한국", 1, 1)]
    assert ("sales", 2) in {(r.term, r.tf) for r in lx.postings(chunks, (), stemmer=None).collect()}
