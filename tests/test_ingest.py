"""Sections, chunking, ids, ingest, validation and storage round trips."""

from __future__ import annotations

import os
import tempfile

import pandas as pd
import pytest
from pyspark.sql import functions as F

from docsift.functions.chunker import split_text
from docsift.operators import sections as sx
from docsift.operators import validation as va
from docsift.plans import ingest as ig
from docsift.sources import tables as tb
from tests.conftest import assert_same, sf_dir


@pytest.mark.parametrize("text,want", [
    (None, []), ("", []), (" \n ", []),
    ("aa\n\nbb", ["aa\n\nbb"]),
    ("aaa bbb ccc ddd", ["aaa bbb", "bbb ccc", "ccc ddd"]),
    ("aaaaaa\nbbbbbb", ["aaaaaa", "bbbbbb"]),
    ("abcdefghijklmno", ["abcdefghij", "ghijklmno"]),
    ("hi\naaa bbb ccc\nyo", ["hi", "aaa bbb", "bbb ccc", "yo"]),
    ("p1 aa\n\np2 bb\tcc\r\nend", ["p1 aa", "p2 bb\tcc", "end"]),
])
def test_chunk_cases(text, want):
    assert split_text(text, 10, 4) == want


def test_overlap_larger_than_size_fails():
    with pytest.raises(ValueError):
        split_text("abc", 5, 6)


def test_chunk_properties():
    root = sf_dir("sf0.01")
    df = pd.read_parquet(f"{root}/annual_filings.parquet")
    for text in df.section_7.dropna().head(5):
        chunks = split_text(text, 500, 100)
        assert all(0 < len(c) <= 500 for c in chunks)
        covered = set().union(*(c.split() for c in chunks))
        assert set(text.split()) <= covered


def test_section_select(spark):
    df = ig._filings(spark, sf_dir("odd"))
    assert sx.section_select(df, ["section_7", "section_99"]).columns == [
        "cik", "filename", "year", "section_7"]
    with pytest.raises(ValueError):
        sx.section_select(df, ["section_99"])


SQL = [
    (ig.section_unpivot_job, ig.SECTION_UNPIVOT_SQL),
    (ig.nonempty_sections_job, ig.NONEMPTY_SECTIONS_SQL),
    (ig.preview_rows_job, ig.PREVIEW_ROWS_SQL),
    (ig.line_explode_job, ig.LINE_EXPLODE_SQL),
    (ig.keyword_search_job, ig.KEYWORD_SEARCH_SQL),
    (ig.company_filter_job, ig.COMPANY_FILTER_SQL),
    (ig.ground_truth_validation_job, ig.GROUND_TRUTH_VALIDATION_SQL),
    (ig.extraction_record_job, ig.EXTRACTION_RECORD_SQL),
    (ig.duplicate_chunk_texts_job, ig.DUPLICATE_CHUNK_TEXTS_SQL),
    (ig.question_readiness_job, ig.QUESTION_READINESS_SQL),
]


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", SQL, ids=[s[0].__name__ for s in SQL])
def test_jobs_match_sql(spark, sf, job, sql):
    root = sf_dir(sf)
    assert_same(job(spark, root), root, sql)


def _python_chunk_ids(root, scope):
    df = pd.read_parquet(f"{root}/annual_filings.parquet").drop_duplicates("filename")
    return _python_chunk_ids_of(df, scope)


def _python_chunk_ids_of(df, scope=("cik", "year")):
    rows = []
    for f in df.itertuples():
        for s in [c for c in df.columns if c.startswith("section_")]:
            for pos, _ in enumerate(split_text(getattr(f, s), 500, 100)):
                rows.append((f.cik, f.year, f.filename, s, pos))
    rows.sort(key=lambda r: (r[2], r[3], r[4]))
    out, counters = {}, {}
    for r in rows:
        key = tuple(r[:2]) if scope else ()
        out[(r[2], r[3], r[4])] = counters.get(key, 0)
        counters[key] = counters.get(key, 0) + 1
    return out


@pytest.mark.parametrize("scope", [("cik", "year"), ()])
def test_chunk_ids_are_gapless_in_section_order(spark, scope):
    root = sf_dir("odd")
    got = {(r.filename, r.section, r.chunk_pos): r.chunk_id
           for r in ig.chunk_ids_job(spark, root, scope).collect()}
    assert got == _python_chunk_ids(root, scope)


def test_chunk_ids_survive_other_scopes(spark):
    root = sf_dir("odd")
    filings = ig._filings(spark, root)
    first = filings.select("cik").orderBy("cik").first().cik
    chunks = ig._unique_chunks(filings)
    alone = ig._unique_chunks(filings.where(F.col("cik") == first))
    a = {(r.filename, r.section, r.chunk_pos): r.chunk_id
         for r in sx.chunk_ids(chunks).where(F.col("cik") == first).collect()}
    b = {(r.filename, r.section, r.chunk_pos): r.chunk_id for r in sx.chunk_ids(alone).collect()}
    assert a == b


def test_ingest_writes_partitioned_collection(spark):
    root = sf_dir("odd")
    path = tempfile.mkdtemp(prefix="ingest-")
    first = sorted(map(tuple, ig.ingest_filings_job(spark, root, path).drop("embedding").collect()))
    again = ig.ingest_filings_job(spark, root, path)
    assert sorted(map(tuple, again.drop("embedding").collect())) == first
    assert any(p.startswith("year=") for p in os.listdir(path))
    assert again.where(F.col("embedding").isNull()).count() == 0
    train = pd.read_parquet(f"{root}/annual_filings.parquet")
    train = train[train.split == "train"].drop_duplicates("filename")
    assert {r[1] for r in first} <= set(train.filename)
    want = {k: v for k, v in _python_chunk_ids_of(train).items()}
    assert {(r[1], r[3], r[4]): r[5] for r in first} == want


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_filings_validation(spark, sf, tmp_path):
    root = sf_dir(sf)
    assert_same(ig.filings_validation_job(spark, root, str(tmp_path / "checked")), root, ig.FILINGS_VALIDATION_SQL)
    accepted = spark.read.parquet(f"{tmp_path}/checked/accepted=true")
    assert accepted.where("reason IS NOT NULL").count() == 0 and "section_7" in accepted.columns


def test_filings_validation_names_the_first_reason(spark):
    # Filings made up for this test.
    rows = [(0, "1", "1_2020.txt", "2020", "text"), (1, "1", "1_2020.txt", "2020", "text"),
            (2, "1", "1_2020.txt", "2020", "other"), (3, None, "1_2020.txt", "2020", "text"),
            (4, "1", "x.txt", "2020", ""), (5, "1", "1_2021.txt", "2021", ""), (6, "1", "1_2021.txt", "2021", None)]
    filings = spark.createDataFrame(rows, "n long, cik string, filename string, year string, section_1 string")
    got = {r.n: r.reason for r in va.filings_validation(filings, F.col("n")).collect()}
    assert got == {0: None, 1: "repeat", 2: None, 3: "missing_key", 4: "bad_filename",
                   5: "no_sections", 6: "no_sections"}


def test_duplicate_chunk_texts_counts_ids_filings_and_companies(spark):
    from docsift.operators import explore as xp
    # Companies, filings and texts made up for this test.
    rows = [
        (1, "10", "10_2020.txt", "2020", "section_7", "Shares trade on the exchange."),
        (1, "10", "10_2020.txt", "2020", "section_7", "Shares trade on the exchange."),
        (2, "10", "10_2020.txt", "2020", "section_8", "Shares trade on the exchange."),
        (7, "10", "10_2021.txt", "2021", "section_5", "Shares trade on the exchange."),
        (9, "20", "20_2021.txt", "2021", "section_5", "Shares trade on the exchange."),
        (3, "10", "10_2020.txt", "2020", "section_7", ""),
        (4, "10", "10_2020.txt", "2020", "section_7", ""),
        (5, "10", "10_2020.txt", "2020", "section_1", "Only once."),
        (6, "20", "20_2021.txt", "2021", "section_1", "shares trade on the exchange."),
    ]
    chunks = spark.createDataFrame(rows, "chunk_id long, cik string, filename string, year string, "
                                         "section string, chunk_text string")
    got = [r.asDict() for r in xp.duplicate_chunk_texts(chunks).collect()]
    assert got == [{"first_chunk_id": 1, "n_ids": 4, "n_filings": 3, "n_companies": 2,
                    "sections": ["section_5", "section_7", "section_8"], "text_len": 29,
                    "snippet": "Shares trade on the exchange."}]
    per_filing = xp.duplicate_chunk_texts(chunks, ("filename",)).collect()
    assert [(r.filename, r.n_ids, r.first_chunk_id) for r in per_filing] == [("10_2020.txt", 2, 1)]


def test_question_readiness_flags(spark):
    from docsift.operators import validation as va
    # Questions, filings and vectors made up for this test.
    questions = spark.createDataFrame(
        [(1, "10", "2020", "q", "Net Income", "5"), (2, "10", "2020", "q", " net income", " "),
         (3, "10", "2021", "q", "NET INCOME", "7"), (4, "30", "2020", "q", "Other", "x")],
        "query_id long, cik string, year string, query string, variable string, expected_value string")
    filings = spark.createDataFrame([("10", "2020"), ("10", "2020"), ("10", "2021")], "cik string, year string")
    chunks = spark.createDataFrame([("10", "2020"), ("10", "2020")], "cik string, year string")
    vectors = spark.createDataFrame([(1, [0.0]), (1, [0.0]), (2, [0.0]), (4, None)],
                                    "query_id long, embedding array<float>")
    runs = spark.createDataFrame([(1,), (1,), (3,)], "query_id long")
    kinds = spark.createDataFrame([("Net Income", "numeric")], "variable string, kind string")
    got = {r.variable: tuple(r)[1:] for r in
           va.question_readiness(questions, filings, chunks, vectors, runs, kinds).collect()}
    assert got == {"Net Income": (3, 3, 2, 2, 2, 2, 1), "other": (1, 0, 0, 0, 0, 1, 0)}


def test_search_over_an_ingested_collection(spark):
    from docsift.operators import dense as dn
    from docsift.plans import retrieval as rt
    root = sf_dir("odd")
    out = tempfile.mkdtemp(prefix="collection-")
    chunks = ig.ingest_filings_job(spark, root, path=f"{out}/chunks")
    assert ig.tb.is_marked_distinct(chunks)
    ids = chunks.groupBy("cik", "year").agg(F.min("chunk_id").alias("lo")).collect()
    assert ids and all(r.lo == 0 for r in ids)
    # Questions made up for this test, two per ingested filing.
    scopes = [(r.cik, r.year) for r in chunks.select("cik", "year").distinct().collect()]
    made_up = [(i * 2 + j, cik, year, text, "Net Income", "1")
            for i, (cik, year) in enumerate(scopes)
            for j, text in enumerate(["What was the net income for the year?", "Which exchange lists the stock?"])]
    questions = spark.createDataFrame(made_up, "query_id long, cik string, year string, query string, "
                                            "variable string, expected_value string")
    vectors = dn.embed(questions, "query").select("query_id", F.lit("hashing").alias("model"), "embedding")
    hits = rt.hybrid_search(questions, vectors, chunks, top_k=5)
    rows = hits.join(questions.select("query_id", "cik", "year"), "query_id").collect()
    stored = {(r.cik, r.year, r.chunk_id): r.chunk_text for r in chunks.collect()}
    per_q = {}
    for r in rows:
        assert stored[(r.cik, r.year, r.chunk_id)] == r.chunk_text
        per_q.setdefault(r.query_id, []).append((r.rank, r.chunk_id))
    assert len(per_q) == len(made_up)
    for hits_of_q in per_q.values():
        ranks = sorted(rank for rank, _ in hits_of_q)
        assert ranks == list(range(1, len(ranks) + 1))
        assert len({c for _, c in hits_of_q}) == len(hits_of_q)


def test_registered_section_select_returns_all_sections(spark):
    columns = ig.section_select_job(spark, sf_dir("odd")).columns
    assert len(columns) == 23 and columns[:3] == ["cik", "filename", "year"]


def _shuffled_columns(df):
    """Columns that travel through exchanges in the executed plan of ``df``."""
    df.collect()
    text = df._jdf.queryExecution().executedPlan().toString()
    final = text.split("== Initial Plan ==")[0]
    return [line for line in final.splitlines() if "Exchange" in line and "Broadcast" not in line], final


def test_unrepeated_filings_are_not_shuffled(spark):
    rows = [(f"f{i}", "text " * 50) for i in range(40)]
    table = spark.createDataFrame([*rows, rows[3], rows[3], (None, "x"), (None, "x")], "filename string, section_7 string")
    kept = tb.one_row_per_key(table, "filename")
    exchanges, _ = _shuffled_columns(kept)
    assert len(exchanges) == 1  # only the branch of repeated filings
    assert sorted(map(tuple, kept.collect()), key=repr) == sorted([*rows, (None, "x")], key=repr)


def test_tokens_are_lower_cased_letter_by_letter(spark):
    from docsift.functions.text import py_tokenize, tokenize
    got = spark.createDataFrame([("ΟΔΟΣ ς",)], "t string").select(tokenize("t")).first()[0]
    assert got == ["οδοσ", "ς"] == py_tokenize("ΟΔΟΣ ς")


def test_sections_are_cut_a_few_at_a_time():
    batches = [pd.Series(["text"] * n) for n in (150, 0, 3)]
    assert [len(texts) for texts in sx._few_texts(iter(batches))] == [64, 64, 22, 3]


def test_sections_of_one_file_are_cut_by_several_tasks(spark):
    rows = [("1", f"f{i}", "2020", "section_1", f"text {i}") for i in range(40)]
    long = spark.createDataFrame(rows, "cik string, filename string, year string, section string, section_text string")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    try:
        for cut in (sx.chunk_sections, sx.table_aware_chunks):
            chunks = cut(long.coalesce(1)).select("chunk_text", F.spark_partition_id().alias("task")).collect()
            assert len({c.task for c in chunks}) > 1
            assert sorted(c.chunk_text for c in chunks) == sorted(r[-1] for r in rows)
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def test_tokens_are_cut_at_every_white_space_of_python(spark):
    from docsift.functions.text import PY_WS_CHARS, py_tokenize, tokenize
    texts = ["", " ", None, PY_WS_CHARS, f"{PY_WS_CHARS}A.b{PY_WS_CHARS}c", *[f"{w}A{w}{w}b" for w in PY_WS_CHARS]]
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select("t", tokenize("t").alias("tokens")).collect()
    assert [r.tokens for r in rows] == [py_tokenize(t) for t in texts]
