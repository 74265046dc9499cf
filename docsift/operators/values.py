"""Amounts per company and filing: stated in texts, or given by most logged answers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from docsift.functions.scoring import normalize_numeric
from docsift.functions.text import norm_text
from docsift.operators.sections import section_columns
from docsift.sources.tables import distinct_answers


def each_variable(df: DataFrame, kinds: DataFrame) -> DataFrame:
    """Every row of ``df`` once per registered variable, with ``variable`` and ``kind``.

    The registry travels as one row, whose size is that of the registry.
    """
    registry = kinds.agg(F.collect_set(F.struct("variable", "kind")).alias("_registry"))
    return df.join(F.broadcast(registry)).select(*df.columns, F.inline("_registry"))


def top_amount(n: str = "n", amount: str = "amount") -> Column:
    """Aggregate: the amount with the highest count, or null if several share it.

    The greatest and the least amount of the highest count are the same unless there is a tie.
    """
    greatest = F.max(F.struct(F.col(n), F.col(amount).alias("a")))["a"]
    least = -F.max(F.struct(F.col(n), (-F.col(amount)).alias("a")))["a"]
    return F.when(greatest == least, greatest)


def amount_after(line: Column, name: Column) -> Column:
    """First number after the first occurrence of ``name`` in ``line``, or null without either."""
    at = F.position(name, line)
    return F.when(at > 0, normalize_numeric(F.substr(line, at + F.length(name))))


def draft_expected_values(filings: DataFrame, kinds: DataFrame) -> DataFrame:
    """Per filing and numeric variable, the amounts that its lines state after the variable's name.

    Case is ignored.  ``mentions`` counts such lines, ``amounts`` lists their distinct amounts in
    ascending order, and ``expected_num`` is the one most of them state, null if several tie.
    Amounts are read before repeated filings are dropped, so no text is shuffled.
    """
    keys = ["cik", "year", "filename"]
    texts = F.array_compact(F.array(*section_columns(filings)))
    lines = F.flatten(F.transform(texts, lambda t: F.split(F.lower(t), "\n", -1)))
    stated = (each_variable(filings.select(*keys, lines.alias("_lines")), kinds.where("kind = 'numeric'"))
              .select(*keys, "variable", F.array_compact(F.transform(
                  "_lines", lambda line: amount_after(line, F.lower("variable")))).alias("_stated"))
              .dropDuplicates(["filename", "variable"]))
    counts = (stated.select(*keys, "variable", F.explode_outer("_stated").alias("amount"))
              .groupBy(*keys, "variable", "amount").agg(F.count("amount").alias("n")))
    return counts.groupBy(*keys, "variable").agg(
        F.sum("n").alias("mentions"),
        F.array_sort(F.collect_list("amount")).alias("amounts"),
        top_amount().alias("expected_num"))


def company_value_history(answers: DataFrame, questions: DataFrame, kinds: DataFrame) -> DataFrame:
    """Per company, numeric variable and year, the amount most answers give and its change.

    Variables are compared ignoring case and outer white space.  ``votes`` is how many of the
    ``answers`` give the most frequent amount; ``amount`` is null if several tie.  ``change_pct``
    is relative to the year before that has answers.
    """
    numeric = kinds.where("kind = 'numeric'").select(norm_text("variable").alias("variable")).distinct()
    asked = questions.select("query_id", "cik", "year").dropDuplicates(["query_id"])
    keys = ["cik", "variable", "year"]
    amounts = (distinct_answers(answers)
               .select("query_id", norm_text("variable").alias("variable"),
                       normalize_numeric("extracted_value").alias("amount"))
               .where("amount IS NOT NULL")
               .join(numeric, "variable").join(asked, "query_id")
               .groupBy(*keys, "amount").agg(F.count(F.lit(1)).alias("n")))
    per_year = amounts.groupBy(*keys).agg(
        F.sum("n").alias("answers"), F.max("n").alias("votes"), top_amount().alias("amount"))
    years = Window.partitionBy("cik", "variable").orderBy("year")
    before = F.lag("amount").over(years)
    return per_year.select(
        *keys, "answers", "votes", "amount", F.lag("year").over(years).alias("previous_year"),
        F.when(before != 0, 100 * (F.col("amount") - before) / F.abs(before)).alias("change_pct"))
