"""Scoring: the published golden pairs, edge cases, and SQL checks on the answer log."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from docsift.functions.scoring import normalize_numeric, score_categorical, score_numeric
from docsift.operators import evaluation as ev
from docsift.plans import scoring as sc
from tests.conftest import assert_same, sf_dir

KINDS = [("Total Revenues", "numeric"), ("Net Income", "numeric"), ("Stock Exchange", "categorical")]

# The fifteen stored answers of the original evaluation and their scores.
GOLDEN = (
    [("Total Revenues", "49,746", "13,090", 0.0)] * 3
    + [("Total Revenues", "2,925", "2,925", 1.0),
       ("Total Revenues", "3,003", "1,234", 0.0),
       ("Net Income", "-5,973", "-1,234", 0.0),
       ("Net Income", "-5,973", "6,88", 0.0),
       ("Net Income", "-5,833", "5,833", 0.0),
       ("Net Income", "1,901", "1,901 $ 3,533", 1.0),
       ("Net Income", "3,531", "1,901 $ 3,533", 0.0)]
    + [("Stock Exchange", "New York Stock Exchange", "New York Stock Exchange", 1.0)] * 5
)


def _answers(spark, rows):
    data = [(i, "r1", i, f"q{i}", v, e, x, "section_7") for i, (v, e, x, *_rest) in enumerate(rows)]
    return spark.createDataFrame(
        data, "answer_id long, run_id string, query_id long, query string, variable string, "
              "expected_value string, extracted_value string, section string")


def test_golden_pairs(spark):
    kinds = spark.createDataFrame(KINDS, "variable string, kind string")
    scored = ev.score_extractions(_answers(spark, GOLDEN), kinds)
    got = {r.answer_id: r.score for r in scored.collect()}
    assert [got[i] for i in range(15)] == [g[3] for g in GOLDEN]
    summary = ev.score_summary(scored).first()
    assert summary.total_queries == 15 and summary.average_score == 0.467
    roll = {(r.variable, r.is_total): (r.matches, r.answers, r.accuracy_pct)
            for r in ev.accuracy_rollup(scored).collect()}
    assert roll[("Total Revenues", False)] == (1, 5, 20.0)
    assert roll[("Net Income", False)] == (1, 5, 20.0)
    assert roll[("Stock Exchange", False)] == (5, 5, 100.0)
    assert roll[(None, True)] == (7, 15, 46.7)


@pytest.mark.parametrize("text,value", [
    ("$1,234.50", 1234.5), ("-$5,973", -5973.0), ("(5,973)", 5973.0), ("−5,973", 5973.0),
    ("- 5", 5.0), ("12%", 12.0), ("6,88", 688.0), ("n/a", None), (".7", 7.0), ("1e5", 1.0),
    ("12.", 12.0), ("$43.7 billion", 43.7), ("In 2020 it was 49,746", 2020.0),
    ("COVID-19", -19.0), ("1,901$3,533", 19013533.0), ("", None), (None, None),
])
def test_normalize_numeric(spark, text, value):
    df = spark.createDataFrame([(text,)], "v string")
    assert df.select(normalize_numeric("v")).first()[0] == value


@pytest.mark.parametrize("e,x,s", [
    ("100", "105", 0.5), ("100", "106", 0.0), ("95", "100", 0.0), ("1", "1.05", 0.0),
    ("0", "0.0", 1.0), ("0", "1", 0.0), ("100", "n/a", 0.0), (None, "1", 0.0),
])
def test_score_numeric(spark, e, x, s):
    df = spark.createDataFrame([(e, x)], "e string, x string")
    assert df.select(score_numeric("e", "x")).first()[0] == s


@pytest.mark.parametrize("x,s", [
    ("\t asia STOCK exchange\n", 1.0), ("Asia", 0.5), ("the Asia Stock Exchange.", 0.5),
    ("", 0.5), ("ASE", 0.0), (None, 0.0), (" Asia Stock Exchange　", 1.0),
])
def test_score_categorical(spark, x, s):
    df = spark.createDataFrame([("Asia Stock Exchange", x)], "e string, x string")
    assert df.select(score_categorical("e", "x")).first()[0] == s


CHECKS = [
    (sc.score_extractions, sc.SCORE_EXTRACTIONS_SQL),
    (sc.score_status_job, sc.SCORE_STATUS_SQL),
    (sc.score_summary_job, sc.SCORE_SUMMARY_SQL),
    (sc.normalize_numeric_job, sc.NORMALIZE_NUMERIC_SQL),
    (sc.score_numeric_job, sc.SCORE_NUMERIC_SQL),
    (sc.score_categorical_job, sc.SCORE_CATEGORICAL_SQL),
    (sc.accuracy_rollup_job, sc.ACCURACY_ROLLUP_SQL),
    (sc.run_leaderboard_job, sc.RUN_LEADERBOARD_SQL),
    (sc.company_accuracy_job, sc.COMPANY_ACCURACY_SQL),
    (sc.answer_type_job, sc.ANSWER_TYPE_SQL),
    (sc.answer_section_counts_job, sc.ANSWER_SECTION_COUNTS_SQL),
    (sc.answer_consistency_job, sc.ANSWER_CONSISTENCY_SQL),
    (sc.repeated_questions_job, sc.REPEATED_QUESTIONS_SQL),
    (sc.run_regressions_job, sc.RUN_REGRESSIONS_SQL),
    (sc.amount_scale_slips_job, sc.AMOUNT_SCALE_SLIPS_SQL),
    (sc.failure_reasons_job, sc.FAILURE_REASONS_SQL),
]


def test_amount_scale_slips_cases(spark):
    kinds = spark.createDataFrame(KINDS, "variable string, kind string")
    rows = [("Net Income", "5,973", "5,973,000", 1e3), ("Net Income", "$5,973 million", "5.973", 1e-3),
            ("Net Income", "5,973", "5,974", None), ("Stock Exchange", "1", "1000", None),
            ("Net Income", "0", "0", None), ("Net Income", "12", "12,000,000", 1e6)]
    got = {r.answer_id: r.factor for r in ev.amount_scale_slips(_answers(spark, rows), kinds).collect()}
    assert got == {i: f for i, (*_x, f) in enumerate(rows) if f is not None}


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CHECKS, ids=[c[0].__name__ for c in CHECKS])
def test_jobs_match_sql(spark, sf, job, sql):
    root = sf_dir(sf)
    assert_same(job(spark, root), root, sql)


def test_report_roundtrip(spark):
    root = sf_dir("odd")
    report = sc.score_report_job(spark, root)
    scored = sc.score_extractions(spark, root)
    per_run = {r.run_id: r.n for r in scored.groupBy("run_id").agg(F.count("*").alias("n")).collect()}
    rows = report.collect()
    assert {r.run_id: r.total_queries for r in rows} == per_run
    for r in rows:
        assert len(r.scores) == r.total_queries


def test_arrival_lag_quantiles_within_rank_error(spark):
    root = sf_dir("sf0.01")
    got = {r.run_id: r for r in sc.arrival_lag_quantiles_job(spark, root).collect()}
    a = ev.distinct_answers(sc.tb.answers(spark, root)).withColumn("lag", ev.lag_seconds())
    lags = {}
    for r in a.select("run_id", "lag").collect():
        lags.setdefault(r.run_id, []).append(r.lag)
    for run, values in lags.items():
        values.sort()
        n = len(values)
        g = got[run]
        assert g.answers == n and g.max_lag == values[-1]
        for q, v in ((0.5, g.p50), (0.99, g.p99)):
            lo = sum(1 for x in values if x < v)
            hi = sum(1 for x in values if x <= v)
            target = q * n
            assert lo - 0.01 * n - 1 <= target <= hi + 0.01 * n + 1


def test_failure_reason_of_each_kind_of_miss(spark):
    kinds = spark.createDataFrame(KINDS, "variable string, kind string")
    # Expected and extracted values made up for this test, one per kind of miss.
    rows = [("Net Income", "5,973", "$5,973", "match"),
            ("Net Income", None, "5,973", "unlabelled"),
            ("Stock Exchange", " ", "NYSE", "unlabelled"),
            ("Net Income", "5,973", None, "no_answer"),
            ("Net Income", "5,973", " N/A ", "no_answer"),
            ("Stock Exchange", "New York Stock Exchange", "", "no_answer"),
            ("Net Income", "about five", "5,973", "unparsable_expected"),
            ("Net Income", "5,973", "not reported", "no_number"),
            ("Net Income", "5,973", "6,100", "near_miss"),
            ("Net Income", "5,973", "5,973,000", "unit_slip"),
            ("Net Income", "$5,973 million", "5.973", "unit_slip"),
            ("Net Income", "5,973", "-5,973", "sign_flip"),
            ("Net Income", "0", "-0", "match"),
            ("Net Income", "5,973", "1,234", "wrong_number"),
            ("Stock Exchange", "New York Stock Exchange", "the New York Stock Exchange", "partial_text"),
            ("Stock Exchange", "New York Stock Exchange", "Nasdaq", "wrong_text"),
            ("net income", "5,973", "5,973,000", "partial_text")]
    answers = _answers(spark, rows)
    flagged = ev.with_numeric_flag(answers, kinds).withColumn(
        "_score", ev.score_column("expected_value", "extracted_value", "is_numeric"))
    got = {r.answer_id: r.reason for r in flagged.select(
        "answer_id", ev.failure_reason("expected_value", "extracted_value", "is_numeric", "_score")
        .alias("reason")).collect()}
    assert got == {i: row[3] for i, row in enumerate(rows)}
    totals = ev.failure_reasons(answers, kinds).collect()
    assert sum(r.answers for r in totals) == len(rows)
    for variable in {r.variable for r in totals}:
        assert abs(sum(r.share for r in totals if r.variable == variable) - 1.0) < 1e-9
