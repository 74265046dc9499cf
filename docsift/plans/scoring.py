"""Table-level scoring jobs over an answer log and the variable registry.

Each job takes a Spark session and the folder holding the tables and returns a
DataFrame.  Reference SQL constants beside the jobs state the same results over
the same tables (registered as views under their table names) and are used by
the tests as independent checks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docsift.functions.scoring import normalize_numeric, score_categorical, score_numeric
from docsift.operators import evaluation as ev
from docsift.sources import jsonio
from docsift.sources import tables as tb
from docsift.sources.storage import scratch_path

# White space of Python's str.strip(), as an RE2 character class for the SQL below.
_WS = (r"[\t\n\x{0B}\f\r \x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}"
       r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]")


def sql_num(v: str) -> str:
    return (f"TRY_CAST(NULLIF(regexp_extract(translate({v}, ',$%', ''), "
            f"'-?[0-9]+\\.?[0-9]*', 0), '') AS DOUBLE)")


def sql_norm(v: str) -> str:
    return f"lower(regexp_replace({v}, '^{_WS}+|{_WS}+$', '', 'g'))"


def _sql_num_score(e: str, x: str) -> str:
    return (f"CASE WHEN {e} IS NULL OR {x} IS NULL THEN 0.0 WHEN {e} = {x} THEN 1.0 "
            f"WHEN {e} <> 0 AND abs({e} - {x}) / abs({e}) <= 0.05 THEN 0.5 ELSE 0.0 END")


def _sql_cat_score(e: str, x: str) -> str:
    return (f"CASE WHEN {e} IS NULL OR {x} IS NULL THEN 0.0 WHEN {e} = {x} THEN 1.0 "
            f"WHEN contains({e}, {x}) OR contains({x}, {e}) THEN 0.5 ELSE 0.0 END")


# Distinct answers with parsed and normalised values and the numeric flag.
_SCORED_SQL = f"""
WITH a AS (SELECT DISTINCT * FROM model_answers),
nv AS (SELECT DISTINCT variable FROM variable_kinds WHERE kind = 'numeric'),
p AS (
  SELECT a.*, (a.variable IN (SELECT variable FROM nv)) AS is_numeric,
         {sql_num('a.expected_value')} AS e_num, {sql_num('a.extracted_value')} AS x_num,
         {sql_norm('a.expected_value')} AS e_txt, {sql_norm('a.extracted_value')} AS x_txt
  FROM a
),
scored AS (
  SELECT answer_id, run_id, query_id, query, variable, expected_value AS expected,
         extracted_value AS extracted,
         CASE WHEN is_numeric THEN {_sql_num_score('e_num', 'x_num')}
              ELSE {_sql_cat_score('e_txt', 'x_txt')} END AS score
  FROM p
)"""

SCORE_EXTRACTIONS_SQL = _SCORED_SQL + """
SELECT answer_id, run_id, query_id, variable, expected, extracted, score,
       CASE WHEN score = 1.0 THEN 'PASS' WHEN score > 0 THEN 'PARTIAL' ELSE 'FAIL' END AS status
FROM scored"""

SCORE_STATUS_SQL = _SCORED_SQL + """
SELECT answer_id,
       CASE WHEN score = 1.0 THEN 'PASS' WHEN score > 0 THEN 'PARTIAL' ELSE 'FAIL' END AS status
FROM scored"""

SCORE_SUMMARY_SQL = _SCORED_SQL + """
SELECT count(*)::BIGINT AS total_queries, round(coalesce(avg(score), 0.0), 3) AS average_score
FROM scored"""

NORMALIZE_NUMERIC_SQL = f"""
SELECT DISTINCT answer_id, {sql_num('expected_value')} AS expected_num,
       {sql_num('extracted_value')} AS extracted_num
FROM model_answers"""

SCORE_NUMERIC_SQL = f"""
WITH a AS (SELECT DISTINCT answer_id, {sql_num('expected_value')} AS e,
           {sql_num('extracted_value')} AS x FROM model_answers)
SELECT answer_id, {_sql_num_score('e', 'x')} AS score FROM a"""

SCORE_CATEGORICAL_SQL = f"""
WITH a AS (SELECT DISTINCT answer_id, {sql_norm('expected_value')} AS e,
           {sql_norm('extracted_value')} AS x FROM model_answers)
SELECT answer_id, {_sql_cat_score('e', 'x')} AS score FROM a"""

ACCURACY_ROLLUP_SQL = _SCORED_SQL + """
SELECT variable, false AS is_total, count(*) FILTER (WHERE score = 1.0)::BIGINT AS matches,
       count(*)::BIGINT AS answers,
       round(100.0 * count(*) FILTER (WHERE score = 1.0) / count(*), 1) AS accuracy_pct
FROM scored GROUP BY variable
UNION ALL
SELECT NULL, true, count(*) FILTER (WHERE score = 1.0)::BIGINT, count(*)::BIGINT,
       round(100.0 * count(*) FILTER (WHERE score = 1.0) / count(*), 1)
FROM scored"""

RUN_LEADERBOARD_SQL = _SCORED_SQL + """,
r AS (
  SELECT run_id, count(*)::BIGINT AS answers,
         count(*) FILTER (WHERE score = 1.0)::BIGINT AS passes,
         count(*) FILTER (WHERE score > 0 AND score < 1.0)::BIGINT AS partials,
         count(*) FILTER (WHERE score = 0)::BIGINT AS fails,
         avg(score) AS mean_score
  FROM scored GROUP BY run_id
)
SELECT r.*, (1 + (SELECT count(*) FROM r r2 WHERE r2.mean_score > r.mean_score))::INT AS position
FROM r"""

COMPANY_ACCURACY_SQL = _SCORED_SQL + """
SELECT g.cik, count(*)::BIGINT AS answers,
       count(*) FILTER (WHERE s.score = 1.0)::BIGINT AS matches, avg(s.score) AS mean_score
FROM scored s JOIN ground_truth g USING (query_id)
GROUP BY g.cik"""

ANSWER_TYPE_SQL = """
SELECT query_id,
       CASE WHEN variable IN (SELECT variable FROM variable_kinds WHERE kind = 'numeric')
            THEN 'numeric' ELSE 'string' END AS answer_type
FROM ground_truth"""

ANSWER_SECTION_COUNTS_SQL = """
WITH a AS (SELECT DISTINCT answer_id, variable, coalesce(section, 'unknown') AS section
           FROM model_answers),
c AS (SELECT variable, section, count(*)::BIGINT AS answers FROM a GROUP BY variable, section)
SELECT variable, section, answers, answers / sum(answers) OVER (PARTITION BY variable) AS share
FROM c"""

ANSWER_CONSISTENCY_SQL = f"""
WITH a AS (SELECT DISTINCT answer_id, run_id, query_id, {sql_norm('extracted_value')} AS v
           FROM model_answers),
g AS (SELECT run_id, query_id, count(*)::BIGINT AS answers,
             (count(DISTINCT v) + max(CASE WHEN v IS NULL THEN 1 ELSE 0 END))::BIGINT
               AS distinct_values
      FROM a GROUP BY run_id, query_id)
SELECT run_id, query_id, answers, distinct_values, distinct_values = 1 AS consistent
FROM g WHERE answers >= 2"""

REPEATED_QUESTIONS_SQL = f"""
WITH q AS (SELECT *, {sql_norm('query')} AS norm_query FROM ground_truth)
SELECT cik, year, variable, norm_query, count(*)::BIGINT AS n_questions,
       list(query_id ORDER BY query_id) AS query_ids,
       (count(DISTINCT expected_value) + max(CASE WHEN expected_value IS NULL THEN 1 ELSE 0 END))
         <= 1 AS expected_values_agree
FROM q GROUP BY cik, year, variable, norm_query HAVING count(*) >= 2"""

UPSERT_LATEST_ANSWERS_SQL = """
SELECT run_id, query_id, answer_id, extracted_value, section, extracted_at
FROM (SELECT DISTINCT * FROM model_answers)
QUALIFY row_number() OVER (PARTITION BY run_id, query_id
                           ORDER BY extracted_at DESC, answer_id DESC) = 1"""

RUN_REGRESSIONS_SQL = _SCORED_SQL + """,
latest AS (
  SELECT * FROM (SELECT DISTINCT * FROM model_answers)
  QUALIFY row_number() OVER (PARTITION BY run_id, query_id
                             ORDER BY extracted_at DESC, answer_id DESC) = 1
),
ls AS (SELECT l.run_id, l.query_id, s.score FROM latest l JOIN scored s USING (answer_id)),
runs AS (SELECT run_id, row_number() OVER (ORDER BY run_id) AS n FROM (SELECT DISTINCT run_id FROM ls)),
ra AS (SELECT query_id, score AS score_a FROM ls JOIN runs USING (run_id) WHERE n = 1),
rb AS (SELECT query_id, score AS score_b FROM ls JOIN runs USING (run_id) WHERE n = 2)
SELECT query_id, score_a, score_b, score_b - score_a AS delta
FROM ra JOIN rb USING (query_id) WHERE score_a <> score_b"""

AMOUNT_SCALE_SLIPS_SQL = f"""
WITH a AS (SELECT DISTINCT * FROM model_answers
           WHERE variable IN (SELECT variable FROM variable_kinds WHERE kind = 'numeric')),
p AS (SELECT *, {sql_num('extracted_value')} / NULLIF({sql_num('expected_value')}, 0) AS r FROM a),
f AS (SELECT *, CASE WHEN abs(r / 1e-6 - 1) <= 0.005 THEN 1e-6 WHEN abs(r / 1e-3 - 1) <= 0.005 THEN 1e-3
                     WHEN abs(r / 1e3 - 1) <= 0.005 THEN 1e3 WHEN abs(r / 1e6 - 1) <= 0.005 THEN 1e6 END AS factor
      FROM p)
SELECT answer_id, run_id, query_id, variable, expected_value AS expected, extracted_value AS extracted,
       factor FROM f WHERE factor IS NOT NULL"""

FAILURE_REASONS_SQL = f"""
WITH a AS (SELECT DISTINCT * FROM model_answers),
nv AS (SELECT DISTINCT variable FROM variable_kinds WHERE kind = 'numeric'),
p AS (
  SELECT a.run_id, a.variable, (a.variable IN (SELECT variable FROM nv)) AS is_numeric,
         {sql_num('a.expected_value')} AS e, {sql_num('a.extracted_value')} AS x,
         {sql_norm('a.expected_value')} AS et, {sql_norm('a.extracted_value')} AS xt
  FROM a
),
s AS (
  SELECT *, CASE WHEN is_numeric THEN {_sql_num_score('e', 'x')} ELSE {_sql_cat_score('et', 'xt')} END AS score,
         x / NULLIF(e, 0) AS r
  FROM p
),
c AS (
  SELECT run_id, variable, CASE
    WHEN score = 1 THEN 'match'
    WHEN et IS NULL OR et = '' THEN 'unlabelled'
    WHEN xt IS NULL OR xt IN ('', 'n/a') THEN 'no_answer'
    WHEN is_numeric THEN CASE
      WHEN e IS NULL THEN 'unparsable_expected'
      WHEN x IS NULL THEN 'no_number'
      WHEN score > 0 THEN 'near_miss'
      WHEN coalesce(abs(r / 1e-6 - 1) <= 0.005 OR abs(r / 1e-3 - 1) <= 0.005
                    OR abs(r / 1e3 - 1) <= 0.005 OR abs(r / 1e6 - 1) <= 0.005, false) THEN 'unit_slip'
      WHEN e <> 0 AND x = -e THEN 'sign_flip'
      ELSE 'wrong_number' END
    WHEN score > 0 THEN 'partial_text'
    ELSE 'wrong_text' END AS reason
  FROM s
)
SELECT run_id, variable, reason, count(*)::BIGINT AS answers,
       count(*) / sum(count(*)) OVER (PARTITION BY run_id, variable) AS share
FROM c GROUP BY run_id, variable, reason"""


def _scored(spark: SparkSession, root: str) -> DataFrame:
    return ev.score_extractions(tb.answers(spark, root), tb.variable_kinds(spark, root))


def score_extractions(spark: SparkSession, root: str) -> DataFrame:
    """Score every distinct logged extraction against its expected value."""
    return _scored(spark, root).select(
        "answer_id", "run_id", "query_id", "variable", "expected", "extracted", "score", "status")


def normalize_numeric_job(spark: SparkSession, root: str) -> DataFrame:
    """Parsed expected and extracted amounts of every distinct answer."""
    a = tb.distinct_answers(tb.answers(spark, root))
    return a.select("answer_id",
                    normalize_numeric("expected_value").alias("expected_num"),
                    normalize_numeric("extracted_value").alias("extracted_num"))


def score_numeric_job(spark: SparkSession, root: str) -> DataFrame:
    """Numeric score of every distinct answer, whatever its variable."""
    a = tb.distinct_answers(tb.answers(spark, root))
    return a.select("answer_id", score_numeric("expected_value", "extracted_value").alias("score"))


def score_categorical_job(spark: SparkSession, root: str) -> DataFrame:
    """Text score of every distinct answer, whatever its variable."""
    a = tb.distinct_answers(tb.answers(spark, root))
    return a.select("answer_id", score_categorical("expected_value", "extracted_value").alias("score"))


def score_status_job(spark: SparkSession, root: str) -> DataFrame:
    """PASS, PARTIAL or FAIL for every distinct scored answer."""
    return _scored(spark, root).select("answer_id", "status")


def score_summary_job(spark: SparkSession, root: str) -> DataFrame:
    """Count and mean score of the whole answer log."""
    return ev.score_summary(_scored(spark, root))


def score_report_job(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """Write one JSON report object per run and read the reports back."""
    report = ev.score_report(_scored(spark, root))
    out = path or scratch_path(spark, "score_report")
    jsonio.write_report(report, out)
    return jsonio.read_report(spark, out)


def score_report_files_job(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """Write every run's report as JSON files of any length and read their scores back."""
    out = path or scratch_path(spark, "score_report_files")
    jsonio.write_report_files(_scored(spark, root), out)
    return jsonio.read_report_files(spark, out)


def accuracy_rollup_job(spark: SparkSession, root: str, run_id: str | None = None) -> DataFrame:
    """Full matches per variable and in total, optionally for one run."""
    scored = _scored(spark, root)
    if run_id is not None:
        scored = scored.where(F.col("run_id") == run_id)
    return ev.accuracy_rollup(scored)


def run_leaderboard_job(spark: SparkSession, root: str) -> DataFrame:
    """Model runs ranked by mean answer score."""
    return ev.run_leaderboard(_scored(spark, root))


def company_accuracy_job(spark: SparkSession, root: str) -> DataFrame:
    """Accuracy per asked company."""
    return ev.company_accuracy(_scored(spark, root), tb.questions(spark, root))


def answer_type_job(spark: SparkSession, root: str) -> DataFrame:
    """Expected answer type of every labelled question."""
    return ev.answer_type(tb.questions(spark, root), tb.variable_kinds(spark, root))


def answer_section_counts_job(spark: SparkSession, root: str) -> DataFrame:
    """Answers per variable and source section."""
    return ev.answer_section_counts(tb.answers(spark, root))


def answer_consistency_job(spark: SparkSession, root: str) -> DataFrame:
    """Distinct answers per run and repeatedly answered question."""
    return ev.answer_consistency(tb.answers(spark, root))


def arrival_lag_quantiles_job(spark: SparkSession, root: str) -> DataFrame:
    """Approximate delivery-lag quantiles per run."""
    return ev.arrival_lag_quantiles(tb.answers(spark, root))


def repeated_questions_job(spark: SparkSession, root: str) -> DataFrame:
    """Questions asked more than once about the same filing and variable."""
    return ev.repeated_questions(tb.questions(spark, root))


def run_regressions_job(spark: SparkSession, root: str, run_a: str | None = None,
                        run_b: str | None = None) -> DataFrame:
    """Questions whose latest-answer score changed between two runs."""
    answers = tb.distinct_answers(tb.answers(spark, root))
    latest = ev.latest_answers(answers).select("answer_id")
    scored = _scored(spark, root).join(latest, "answer_id", "inner")
    return ev.run_regressions(scored, run_a, run_b)


def failure_reasons_job(spark: SparkSession, root: str) -> DataFrame:
    """Why answers miss, per run and variable: no answer, unit slip, near miss, wrong value, ..."""
    return ev.failure_reasons(tb.answers(spark, root), tb.variable_kinds(spark, root))


def amount_scale_slips_job(spark: SparkSession, root: str) -> DataFrame:
    """Numeric answers that read the right figure in the wrong unit."""
    return ev.amount_scale_slips(tb.answers(spark, root), tb.variable_kinds(spark, root))
