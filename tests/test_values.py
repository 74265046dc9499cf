"""Values per filing and company, the evaluation report, vector repair and table-aware chunks."""

from __future__ import annotations

import pandas as pd
import pytest
from pyspark.sql import functions as F

from docsift.functions.chunker import split_text, split_text_and_tables
from docsift.operators import values as vl
from docsift.plans import ingest as ig
from docsift.plans import retrieval as rt
from docsift.plans import values as pv
from docsift.sources import tables as tb
from tests.conftest import assert_same, rows_of, sf_dir


@pytest.mark.parametrize("sf", ["odd", "sf0.01"])
def test_drafts_and_history_match_sql(spark, sf):
    root = sf_dir(sf)
    assert_same(pv.draft_expected_values_job(spark, root), root, pv.DRAFT_EXPECTED_VALUES_SQL)
    assert_same(pv.company_value_history_job(spark, root), root, pv.COMPANY_VALUE_HISTORY_SQL)


def test_drafts_count_lines_and_leave_ties_open(spark):
    # Filings made up for this test.
    filings = spark.createDataFrame([
        ("1", "1_2020.txt", "2020", "net income $5\nNET INCOME 5 then 9\n7 net income", "Net Income was (1,200)"),
        ("1", "1_2020.txt", "2020", "net income $5\nNET INCOME 5 then 9\n7 net income", "Net Income was (1,200)"),
        ("2", "2_2020.txt", "2020", "net income 3\nnet income 4", None),
        ("3", "3_2020.txt", "2020", None, ""),
    ], "cik string, filename string, year string, section_1 string, section_2 string")
    kinds = spark.createDataFrame([("Net Income", "numeric"), ("Exchange", "categorical")], "variable string, kind string")
    got = {r.cik: (r.mentions, r.amounts, r.expected_num)
           for r in vl.draft_expected_values(filings, kinds).collect()}
    assert got == {"1": (3, [5.0, 1200.0], 5.0), "2": (2, [3.0, 4.0], None), "3": (0, [], None)}


def test_every_filing_gets_every_variable_from_its_own_text(spark):
    root = sf_dir("odd")
    filings, kinds = tb.filings(spark, root), tb.variable_kinds(spark, root)
    rows = rows_of(pv.extract_filing_values_job(spark, root))
    train = filings.where("split = 'train'")
    assert len(rows) == train.select("filename").distinct().count() * kinds.count()
    assert all(r[5] is not None and (r[6] is None or r[4] == "numeric") for r in rows)
    one = train.agg(F.min("filename")).first()[0]
    alone = rows_of(pv.extract_filing_values(train.where(F.col("filename") == one), kinds))
    assert alone == [r for r in rows if r[2] == one]


def test_evaluation_report_adds_up(spark, tmp_path):
    root = sf_dir("odd")
    report = rt.evaluation_report_job(spark, root, str(tmp_path)).toPandas()
    scores = spark.read.parquet(f"{tmp_path}/scores").toPandas()
    questions = tb.questions(spark, root).toPandas()
    assert sorted(scores.query_id) == sorted(questions.query_id)
    assert spark.read.parquet(f"{tmp_path}/records").count() == len(questions)
    unlabelled = set(questions.query_id[questions.expected_value.isna()])
    assert unlabelled and (scores.score[scores.query_id.isin(unlabelled)] == 0).all()
    total, parts = report[report.is_total].iloc[0], report[~report.is_total]
    assert (total.questions, total.matches) == (parts.questions.sum(), parts.matches.sum())
    assert total.questions == len(questions) and total.matches == (scores.score == 1).sum()
    assert abs(total.average_score - scores.score.mean()) <= 0.0005
    nothing = rt.ev.evaluation_report(spark.createDataFrame([], "variable string, score double"))
    assert rows_of(nothing) == [(None, True, 0, 0, 0.0, 0.0)]


@pytest.mark.parametrize("text,want", [
    (None, []), ("", []), ("\t", []),
    ("h\tx\na\t1", [(True, "h\tx\na\t1")]),
    ("h\tx\naaa\t1\nbbb\t2\nccc\t3", [(True, "h\tx\naaa\t1"), (True, "h\tx\nbbb\t2"), (True, "h\tx\nccc\t3")]),
    ("intro\nhead\tover ten\nrow\tlonger than ten\nend", [
        (False, "intro"), (True, "head\tover ten\nrow\tlonger than ten"), (False, "end")]),
    ("only\theader row", [(True, "only\theader row")]),
])
def test_table_lines_stay_whole_under_their_header(text, want):
    assert split_text_and_tables(text, 11, 4) == want


def test_table_aware_chunks_of_filings(spark):
    root = sf_dir("odd")
    got = ig.table_aware_chunks_job(spark, root).toPandas()
    filings = pd.read_parquet(f"{root}/annual_filings.parquet").drop_duplicates("filename")
    texts = filings.set_index("filename").filter(like="section_").stack()
    plain = {k for k, t in texts.items() if t and "\t" not in t}
    chunks = {k: g.sort_values("chunk_pos") for k, g in got.groupby(["filename", "section"])}
    assert plain
    for key in plain:
        want = split_text(texts[key])
        assert (chunks[key].chunk_text.tolist() if key in chunks else []) == want
    for key, g in chunks.items():
        assert g.chunk_pos.tolist() == list(range(len(g))) and g.is_table.any() <= ("\t" in texts[key])


@pytest.mark.parametrize("eol", ["\n", "\r\n"])
def test_question_files_keep_line_breaks_inside_fields(spark, tmp_path, eol):
    rows = [("query_id", "cik", "year", "query", "variable", "expected_value"),
            ("1", "7", "2020", 'a\r\nb, ""c""\nd', " v ", "x\r\n"), ("2", "7", "2020", "", "v", "")]
    path = tmp_path / "questions.csv"
    path.write_text("".join(",".join(f'"{v}"' for v in r) + eol for r in rows), newline="")
    assert rows_of(ig.questions_csv_scan(spark, str(path))) == [
        (1, "7", "2020", 'a\r\nb, "c"\nd', " v ", "x\r\n"), (2, "7", "2020", "", "v", "")]
