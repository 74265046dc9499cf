"""Jobs that turn filings and answer logs into tables of values per company and variable."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docsift.functions.scoring import normalize_numeric
from docsift.operators import dense as dn
from docsift.operators import values as vl
from docsift.plans.ingest import ingest_filings
from docsift.plans.retrieval import extract_values
from docsift.plans.scoring import sql_norm, sql_num
from docsift.sources import tables as tb
from docsift.sources.filings import restrict_filings
from docsift.sources.storage import cut_lineage, scratch_path, stored

DRAFT_EXPECTED_VALUES_SQL = f"""
WITH s AS (SELECT DISTINCT cik, year, filename, section, t
           FROM annual_filings UNPIVOT (t FOR section IN (COLUMNS('^section_')))),
l AS (SELECT filename, unnest(string_split(lower(t), chr(10))) AS line FROM s),
v AS (SELECT variable, lower(variable) AS name FROM variable_kinds WHERE kind = 'numeric'),
m AS (SELECT filename, variable, {sql_num("substr(line, strpos(line, name) + length(name))")} AS amount
      FROM l JOIN v ON contains(line, name)),
c AS (SELECT filename, variable, amount, count(*) AS n FROM m WHERE amount IS NOT NULL GROUP BY ALL),
r AS (SELECT *, rank() OVER (PARTITION BY filename, variable ORDER BY n DESC) AS place FROM c),
a AS (SELECT filename, variable, sum(n) AS mentions, list(amount ORDER BY amount) AS amounts,
             CASE WHEN count_if(place = 1) = 1 THEN min(amount) FILTER (place = 1) END AS expected_num
      FROM r GROUP BY ALL)
SELECT f.cik, f.year, f.filename, v.variable, coalesce(mentions, 0)::BIGINT AS mentions,
       coalesce(amounts, []) AS amounts, expected_num
FROM (SELECT DISTINCT cik, year, filename FROM annual_filings) f CROSS JOIN v
LEFT JOIN a ON a.filename = f.filename AND a.variable = v.variable"""

COMPANY_VALUE_HISTORY_SQL = f"""
WITH a AS (SELECT DISTINCT answer_id, query_id, {sql_norm("variable")} AS variable,
                  {sql_num("extracted_value")} AS amount FROM model_answers),
c AS (SELECT g.cik, a.variable, g.year, a.amount, count(*) AS n
      FROM a JOIN (SELECT DISTINCT query_id, cik, year FROM ground_truth) g USING (query_id)
      WHERE amount IS NOT NULL
        AND a.variable IN (SELECT {sql_norm("variable")} FROM variable_kinds WHERE kind = 'numeric')
      GROUP BY ALL),
r AS (SELECT *, rank() OVER (PARTITION BY cik, variable, year ORDER BY n DESC) AS place FROM c),
y AS (SELECT cik, variable, year, sum(n)::BIGINT AS answers, max(n) AS votes,
             CASE WHEN count_if(place = 1) = 1 THEN min(amount) FILTER (place = 1) END AS amount
      FROM r GROUP BY ALL)
SELECT y.*, p.year AS previous_year,
       CASE WHEN p.amount <> 0 THEN 100 * (y.amount - p.amount) / abs(p.amount) END AS change_pct
FROM y LEFT JOIN y p ON p.cik = y.cik AND p.variable = y.variable
  AND p.year = (SELECT max(z.year) FROM y z
                WHERE z.cik = y.cik AND z.variable = y.variable AND z.year < y.year)"""

QUESTION = "What was the company's {variable}?"


def draft_expected_values_job(spark: SparkSession, root: str) -> DataFrame:
    """Amounts that each filing states for the numeric variables, for a person to confirm as labels."""
    return vl.draft_expected_values(tb.filings(spark, root), tb.variable_kinds(spark, root))


def company_value_history_job(spark: SparkSession, root: str) -> DataFrame:
    """Each company's amounts over the years by majority of the logged answers."""
    return vl.company_value_history(tb.answers(spark, root), tb.questions(spark, root),
                                    tb.variable_kinds(spark, root))


def extract_filing_values(filings: DataFrame, kinds: DataFrame, split: str | None = "train", top_k: int = 10,
                          questions: Mapping[str, str] | None = None,
                          encoder_factory=None, model_factory=None) -> DataFrame:
    """A value of every registered variable for every filing, found in the filing's own text.

    ``questions`` maps variables to question texts; others are asked with ``QUESTION``.  A
    filing without text gets the model's answer to an empty context and section ``unknown``.
    """
    scope = ["filename"]
    kept = restrict_filings(filings, None, split, None)
    chunks = tb.mark_distinct(stored(ingest_filings(kept, None, scope=scope, encoder_factory=encoder_factory),
                                     "filing_chunks"))
    text = F.replace(F.lit(QUESTION), F.lit("{variable}"), F.col("variable"))
    for variable, asked in (questions or {}).items():
        text = F.when(F.col("variable") == variable, F.lit(asked)).otherwise(text)
    keys = kept.select("cik", "year", "filename").dropDuplicates(scope)
    asked = cut_lineage(vl.each_variable(keys, kinds).select(
        F.monotonically_increasing_id().alias("query_id"), "*", text.alias("query"),
        F.lit("").alias("expected_value")))
    vectors = dn.embed(asked, "query", encoder_factory=encoder_factory).select("query_id", "embedding")
    values = extract_values(asked, vectors, chunks, kinds, model_factory, top_k, scope=scope)
    return (asked.select("query_id", "cik", "year", "filename", "variable", "kind")
            .join(values.select("query_id", "extracted_value", "section"), "query_id")
            .select("cik", "year", "filename", "variable", "kind", "extracted_value",
                    F.when(F.col("kind") == "numeric", normalize_numeric("extracted_value")).alias("amount"),
                    "section"))


def extract_filing_values_job(spark: SparkSession, root: str, path: str | None = None,
                              encoder_factory=None, model_factory=None) -> DataFrame:
    """Extract every variable from every filing of the train split; a rerun replaces the table at ``path``."""
    out = path or scratch_path(spark, "filing_values")
    values = extract_filing_values(tb.filings(spark, root), tb.variable_kinds(spark, root),
                                   encoder_factory=encoder_factory, model_factory=model_factory)
    values.write.mode("overwrite").parquet(out)
    return spark.read.schema(values.schema).parquet(out)
