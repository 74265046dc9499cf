"""Scoring of extracted answers and the reports built on the scores.

Answers are scored against their expected values with built-in expressions
(:mod:`docsift.functions.scoring`).  A variable is numeric when it equals, exactly,
a variable registered as numeric; everything else is scored as text.  All reports
aggregate with partial (map-side) aggregation, so a run, variable or company
that holds a large share of the answers never lands whole in one task before
its partial sums are combined.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from docsift.functions.scoring import (
    normalize_numeric,
    numeric_score_of,
    score_categorical,
    score_status,
)
from docsift.functions.text import norm_text
from docsift.sources.tables import distinct_answers


def numeric_variables(kinds: DataFrame) -> DataFrame:
    """Registry rows whose kind is numeric, as ``(variable, is_numeric)``."""
    return (kinds.where(F.col("kind") == "numeric")
            .select("variable").distinct()
            .withColumn("is_numeric", F.lit(True)))


def with_numeric_flag(df: DataFrame, kinds: DataFrame, variable: str = "variable") -> DataFrame:
    """Add ``is_numeric``: whether ``variable`` is exactly a registered numeric variable."""
    reg = numeric_variables(kinds).withColumnRenamed("variable", "_registered")
    joined = df.join(reg, df[variable] == reg["_registered"], "left")
    return joined.withColumn("is_numeric", F.coalesce(F.col("is_numeric"), F.lit(False))).drop("_registered")


def answer_type(questions: DataFrame, kinds: DataFrame) -> DataFrame:
    """``numeric`` for registered numeric variables, ``string`` for every other variable."""
    flagged = with_numeric_flag(questions, kinds)
    return flagged.select(
        "query_id",
        F.when(F.col("is_numeric"), "numeric").otherwise("string").alias("answer_type"))


def score_column(expected: str | Column, extracted: str | Column, is_numeric: str | Column,
                 tolerance: float = 0.05) -> Column:
    """Numeric score where ``is_numeric`` holds, categorical score otherwise."""
    flag = F.col(is_numeric) if isinstance(is_numeric, str) else is_numeric
    numeric = numeric_score_of(normalize_numeric(expected), normalize_numeric(extracted), tolerance)
    return F.when(flag, numeric).otherwise(score_categorical(expected, extracted))


def score_extractions(answers: DataFrame, kinds: DataFrame, dedupe: bool = True,
                      tolerance: float = 0.05) -> DataFrame:
    """Score every extraction; one row per distinct ``answer_id``.

    Columns: answer_id, run_id, query_id, variable, expected, extracted, score, status.
    """
    base = distinct_answers(answers) if dedupe else answers
    flagged = with_numeric_flag(base, kinds)
    scored = flagged.select(
        "answer_id", "run_id", "query_id", "variable",
        F.col("expected_value").alias("expected"),
        F.col("extracted_value").alias("extracted"),
        score_column("expected_value", "extracted_value", "is_numeric", tolerance).alias("score"),
        *[c for c in ("query", "section", "extracted_at", "received_at") if c in base.columns],
    )
    return scored.withColumn("status", score_status("score"))


def score_summary(scored: DataFrame) -> DataFrame:
    """One row: the number of scored answers and their mean score to three places."""
    return scored.agg(
        F.count(F.lit(1)).alias("total_queries"),
        F.round(F.coalesce(F.avg("score"), F.lit(0.0)), 3).alias("average_score"),
    )


def score_report(scored: DataFrame, by: Sequence[str] = ("run_id",)) -> DataFrame:
    """One report row per run: its scores in ``answer_id`` order, count and mean score.

    The nested ``scores`` list is the report's own shape (one object per run).
    """
    item = F.struct("answer_id", "query", "variable", "expected", "extracted", "score")
    grouped = scored.groupBy(*by).agg(
        F.array_sort(F.collect_list(item)).alias("_items"),
        F.count(F.lit(1)).alias("total_queries"),
        F.round(F.coalesce(F.avg("score"), F.lit(0.0)), 3).alias("average_score"),
    )
    scores = F.transform("_items", lambda x: F.struct(
        x["query"].alias("query"), x["variable"].alias("variable"),
        x["expected"].alias("expected"), x["extracted"].alias("extracted"),
        x["score"].alias("score")))
    return grouped.select(*by, scores.alias("scores"), "total_queries", "average_score")


def accuracy_rollup(scored: DataFrame) -> DataFrame:
    """Full matches and their percentage per variable as written, plus a total row."""
    agg = scored.rollup("variable").agg(
        F.grouping("variable").alias("_g"),
        F.count_if(F.col("score") == 1.0).alias("matches"),
        F.count(F.lit(1)).alias("answers"),
    )
    return agg.select(
        "variable",
        (F.col("_g") == 1).alias("is_total"),
        "matches", "answers",
        F.round(F.lit(100.0) * F.col("matches") / F.col("answers"), 1).alias("accuracy_pct"),
    )


def evaluation_report(scored: DataFrame) -> DataFrame:
    """Questions, full matches and mean score per variable as written, and a total row.

    The total row is there even without questions, all zeros.
    """
    sums = [F.count(F.lit(1)).alias("questions"), F.count_if(F.col("score") == 1.0).alias("matches"),
            F.coalesce(F.sum("score"), F.lit(0.0)).alias("_score")]
    rows = (scored.groupBy("variable").agg(*sums).withColumn("is_total", F.lit(False))
            .unionByName(scored.agg(*sums).withColumns({"variable": F.lit(None).cast("string"),
                                                        "is_total": F.lit(True)})))
    n = F.greatest("questions", F.lit(1))
    return rows.select("variable", "is_total", "questions", "matches",
                       F.round(F.lit(100.0) * F.col("matches") / n, 1).alias("match_pct"),
                       F.round(F.col("_score") / n, 3).alias("average_score"))


def run_leaderboard(scored: DataFrame) -> DataFrame:
    """Runs by mean score with counts per status; ``position`` is 1 + runs strictly better.

    The ranking window runs over the aggregated table, one row per run.
    """
    per_run = scored.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("answers"),
        F.count_if(F.col("status") == "PASS").alias("passes"),
        F.count_if(F.col("status") == "PARTIAL").alias("partials"),
        F.count_if(F.col("status") == "FAIL").alias("fails"),
        F.avg("score").alias("mean_score"),
    )
    pos = F.rank().over(Window.orderBy(F.col("mean_score").desc()))
    return per_run.withColumn("position", pos.cast("int"))


def company_accuracy(scored: DataFrame, questions: DataFrame) -> DataFrame:
    """Answers, full matches and mean score per asked company.

    Answers whose question is not labelled are left out.  The join is keyed by
    ``query_id`` (one labelled row each), so a company with many questions does
    not concentrate the join; the per-company aggregate is combined map-side.
    """
    q = questions.select("query_id", "cik")
    joined = scored.select("query_id", "score").join(q, "query_id", "inner")
    return joined.groupBy("cik").agg(
        F.count(F.lit(1)).alias("answers"),
        F.count_if(F.col("score") == 1.0).alias("matches"),
        F.avg("score").alias("mean_score"),
    )


def answer_section_counts(answers: DataFrame) -> DataFrame:
    """Answers per variable and source section, with the section's share of the variable."""
    base = distinct_answers(answers).select(
        "variable", F.coalesce(F.col("section"), F.lit("unknown")).alias("section"))
    counts = base.groupBy("variable", "section").agg(F.count(F.lit(1)).alias("answers"))
    total = F.sum("answers").over(Window.partitionBy("variable"))
    return counts.withColumn("share", F.col("answers") / total)


def answer_consistency(answers: DataFrame) -> DataFrame:
    """Per run and question answered at least twice: answers and distinct normalised values."""
    base = distinct_answers(answers).withColumn("_v", norm_text("extracted_value"))
    agg = base.groupBy("run_id", "query_id").agg(
        F.count(F.lit(1)).alias("answers"),
        (F.count_distinct("_v") + F.max(F.col("_v").isNull().cast("long"))).alias("distinct_values"),
    )
    return (agg.where(F.col("answers") >= 2)
            .withColumn("consistent", F.col("distinct_values") == 1))


def lag_seconds(received: str = "received_at", extracted: str = "extracted_at") -> Column:
    """Delivery lag in seconds, as a double with microsecond precision."""
    return (F.unix_micros(F.col(received)) - F.unix_micros(F.col(extracted))).cast("double") / 1e6


def arrival_lag_quantiles(answers: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per run: answers, exact maximum lag and approximate median and 99th percentile.

    ``percentile_approx`` keeps a fixed-size sketch per run, with rank error at most
    ``1 / accuracy`` of the run's answers.
    """
    base = distinct_answers(answers).withColumn("lag", lag_seconds())
    q = F.percentile_approx("lag", [0.5, 0.99], accuracy)
    agg = base.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("answers"),
        F.max("lag").alias("max_lag"),
        q.alias("_q"),
    )
    return agg.select("run_id", "answers", "max_lag",
                      F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p99"))


def repeated_questions(questions: DataFrame) -> DataFrame:
    """Questions asked more than once about the same filing and variable.

    Two questions repeat when their texts are equal after stripping and
    lower-casing.  ``expected_values_agree`` compares expected values with nulls
    equal to each other.
    """
    base = questions.withColumn("norm_query", norm_text("query"))
    agg = base.groupBy("cik", "year", "variable", "norm_query").agg(
        F.count(F.lit(1)).alias("n_questions"),
        F.array_sort(F.collect_list("query_id")).alias("query_ids"),
        (F.count_distinct("expected_value")
         + F.max(F.col("expected_value").isNull().cast("long"))).alias("_n_values"),
    )
    return (agg.where(F.col("n_questions") >= 2)
            .withColumn("expected_values_agree", F.col("_n_values") <= 1)
            .drop("_n_values"))


def latest_answers(answers: DataFrame) -> DataFrame:
    """Each run's latest answer per question: greatest ``extracted_at``, then ``answer_id``.

    ``max_by`` is associative and commutative, so repeats and merge order do not
    change the result and the aggregate is combined map-side.
    """
    payload = F.struct("answer_id", "extracted_value", "section", "extracted_at")
    order = F.struct("extracted_at", "answer_id")
    agg = answers.groupBy("run_id", "query_id").agg(F.max_by(payload, order).alias("_w"))
    return agg.select("run_id", "query_id", "_w.answer_id", "_w.extracted_value",
                      "_w.section", "_w.extracted_at")


def run_regressions(scored_latest: DataFrame, run_a: str | None = None,
                    run_b: str | None = None) -> DataFrame:
    """Questions whose score differs between two runs' latest answers.

    With no run ids given, the first two runs in ``run_id`` order are compared.
    """
    df = scored_latest.select("run_id", "query_id", "score")
    if run_a is None or run_b is None:
        runs = df.select("run_id").distinct()
        ordered = runs.withColumn("_n", F.row_number().over(Window.orderBy("run_id")))
        pick = ordered.where(F.col("_n") <= 2)
        df = df.join(pick, "run_id", "inner")
        a = df.where(F.col("_n") == 1)
        b = df.where(F.col("_n") == 2)
    else:
        a = df.where(F.col("run_id") == run_a)
        b = df.where(F.col("run_id") == run_b)
    a = a.select("query_id", F.col("score").alias("score_a"))
    b = b.select("query_id", F.col("score").alias("score_b"))
    both = a.join(b, "query_id", "inner")
    return (both.where(F.col("score_a") != F.col("score_b"))
            .withColumn("delta", F.col("score_b") - F.col("score_a")))


# Unit slips between thousands and millions: factors checked, and the relative
# tolerance around each.
SCALE_FACTORS = (1e-6, 1e-3, 1e3, 1e6)
SCALE_TOLERANCE = 0.005


def amount_scale_slips(answers: DataFrame, kinds: DataFrame) -> DataFrame:
    """Numeric answers off from the expected amount by a factor of 1,000 or 1,000,000.

    Both amounts are parsed as for scoring; ``factor`` is extracted / expected
    rounded to the matching power of ten.  Such answers usually read the right
    figure in the wrong unit (thousands against millions).
    """
    base = with_numeric_flag(distinct_answers(answers), kinds).where(F.col("is_numeric"))
    e = normalize_numeric("expected_value")
    x = normalize_numeric("extracted_value")
    ratio = F.try_divide(x, e)
    factor = None
    for f in SCALE_FACTORS:
        hit = F.abs(ratio / F.lit(f) - F.lit(1.0)) <= F.lit(SCALE_TOLERANCE)
        factor = F.when(hit, F.lit(f)) if factor is None else factor.when(hit, F.lit(f))
    out = base.select("answer_id", "run_id", "query_id", "variable",
                      F.col("expected_value").alias("expected"),
                      F.col("extracted_value").alias("extracted"), factor.alias("factor"))
    return out.where(F.col("factor").isNotNull())


# Extracted values that say the model found nothing, after stripping and lower-casing.
NO_ANSWER_TEXTS = ("", "n/a")


def _scale_slip(e: Column, x: Column) -> Column:
    ratio = F.try_divide(x, e)
    hits = [F.abs(ratio / F.lit(f) - F.lit(1.0)) <= F.lit(SCALE_TOLERANCE) for f in SCALE_FACTORS]
    out = hits[0]
    for h in hits[1:]:
        out = out | h
    return F.coalesce(out, F.lit(False))


def failure_reason(expected: str, extracted: str, is_numeric: str, score: str) -> Column:
    """Why an answer earned its score, tested in this order.

    ``match`` (score 1); ``unlabelled`` (expected value null or blank);
    ``no_answer`` (extracted value null, blank or ``n/a``); for numeric variables
    ``unparsable_expected``, ``no_number`` (nothing to parse in the answer),
    ``near_miss`` (within the tolerance), ``unit_slip`` (off by a factor of 1,000
    or 1,000,000), ``sign_flip`` (the negated amount) and ``wrong_number``; for
    other variables ``partial_text`` (one contains the other) and ``wrong_text``.
    """
    e_txt, x_txt = norm_text(expected), norm_text(extracted)
    e, x = normalize_numeric(expected), normalize_numeric(extracted)
    numeric = (F.when(e.isNull(), "unparsable_expected")
               .when(x.isNull(), "no_number")
               .when(F.col(score) > 0, "near_miss")
               .when(_scale_slip(e, x), "unit_slip")
               .when((e != 0) & (x == -e), "sign_flip")
               .otherwise("wrong_number"))
    text = F.when(F.col(score) > 0, "partial_text").otherwise("wrong_text")
    return (F.when(F.col(score) == 1.0, "match")
            .when(e_txt.isNull() | (e_txt == ""), "unlabelled")
            .when(x_txt.isNull() | x_txt.isin(*NO_ANSWER_TEXTS), "no_answer")
            .when(F.col(is_numeric), numeric)
            .otherwise(text))


def failure_reasons(answers: DataFrame, kinds: DataFrame, tolerance: float = 0.05) -> DataFrame:
    """Per run, variable (as written) and :func:`failure_reason`: answers and their share.

    Answers are the distinct logged answers scored as by :func:`score_extractions`;
    ``share`` is the reason's part of the run and variable's answers.
    """
    flagged = with_numeric_flag(distinct_answers(answers), kinds).withColumn(
        "_score", score_column("expected_value", "extracted_value", "is_numeric", tolerance))
    reasons = flagged.select(
        "run_id", "variable",
        failure_reason("expected_value", "extracted_value", "is_numeric", "_score").alias("reason"))
    counts = reasons.groupBy("run_id", "variable", "reason").agg(F.count(F.lit(1)).alias("answers"))
    total = F.sum("answers").over(Window.partitionBy("run_id", "variable"))
    return counts.withColumn("share", F.col("answers") / total)
