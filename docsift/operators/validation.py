"""Quality gates before ingest, search and scoring, each with a reason per rejected row.

Every check adds ``reason`` (the first rule a row breaks, or null) and a boolean
flag, by which jobs store accepted and quarantined rows apart.  Repeated rows are found by aggregating a digest of the whole row, which
combines map-side, so a row delivered very many times never gathers in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docsift.functions.scoring import normalize_numeric
from docsift.functions.text import norm_text, strip_ws
from docsift.operators.evaluation import with_numeric_flag
from docsift.sources.storage import stored
from docsift.sources.tables import FILINGS_SCHEMA, distinct_answers, distinct_chunks

EMBEDDING_DIM = 384
NORM_TOLERANCE = 1e-3
EXTRACTION_FIELDS = ("query", "variable", "expected_value", "extracted_value", "section")


def _blank(c: Column) -> Column:
    return c.isNull() | (c == "")


def first_reason(*rules: tuple[Column, str]) -> Column:
    """The label of the first rule whose condition holds, else null."""
    expr = None
    for cond, label in rules:
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr


def row_digest(cols: Sequence[str]) -> Column:
    """SHA-256 of an injective JSON encoding of ``cols`` (null and empty stay distinct)."""
    return F.sha2(F.to_json(F.struct(*[F.col(c) for c in cols])), 256)


def mark_repeats(df: DataFrame, cols: Sequence[str], row_id: Column) -> DataFrame:
    """Add ``is_repeat``: true for every copy of an identical row but the one with lowest id.

    ``row_id`` must identify input rows stably (for files, path and row index).  The digests
    that occur more than once are written first: Spark then knows how few they are, and can
    join them without shuffling the rows themselves.
    """
    marked = df.withColumn("_digest", row_digest(cols)).withColumn("_rid", row_id)
    repeated = stored(marked.groupBy("_digest").agg(F.min("_rid").alias("_first"), F.count(F.lit(1)).alias("_n"))
                      .where("_n > 1").drop("_n"), "repeated_rows")
    return (marked.join(repeated, "_digest", "left")
            .withColumn("is_repeat", F.coalesce(F.col("_rid") != F.col("_first"), F.lit(False)))
            .drop("_digest", "_first", "_rid"))


def file_row_id() -> Column:
    """Stable identity of a row read from files: its file path and row index."""
    return F.struct(F.col("_metadata.file_path"), F.col("_metadata.row_index"))


def filings_validation(filings: DataFrame, row_id: Column | None = None) -> DataFrame:
    """Flag filings that break the record rules; ``accepted`` is true for good rows.

    Reasons, first that applies: ``missing_key`` (cik, filename or year null or
    empty), ``bad_filename`` (not ``<cik>_<year>.txt``), ``no_sections`` (every
    section null or empty), ``repeat`` (an identical row occurs earlier).
    """
    cols = [f.name for f in FILINGS_SCHEMA.fields if f.name in filings.columns]
    sections = [c for c in cols if c.startswith("section_")]
    marked = mark_repeats(filings, cols, row_id if row_id is not None else file_row_id())
    missing = _blank(F.col("cik")) | _blank(F.col("filename")) | _blank(F.col("year"))
    bad_name = F.col("filename") != F.concat(F.col("cik"), F.lit("_"), F.col("year"), F.lit(".txt"))
    no_sections = F.lit(True)
    for s in sections:
        no_sections = no_sections & _blank(F.col(s))
    reason = first_reason((missing, "missing_key"), (bad_name, "bad_filename"),
                          (no_sections, "no_sections"), (F.col("is_repeat"), "repeat"))
    return (marked.withColumn("reason", reason)
            .withColumn("accepted", F.col("reason").isNull())
            .drop("is_repeat"))


def ground_truth_validation(questions: DataFrame, kinds: DataFrame) -> DataFrame:
    """Flag labelled questions that cannot be scored; ``valid`` is true for good rows.

    Reasons: ``no_expected`` (null or blank expected value), ``unknown_variable``
    (not exactly a registered variable), ``unparsable`` (numeric variable whose
    expected value has no number).
    """
    known = kinds.select(F.col("variable").alias("_known")).distinct()
    flagged = with_numeric_flag(questions, kinds)
    flagged = flagged.join(known, flagged["variable"] == known["_known"], "left")
    reason = first_reason(
        (_blank(strip_ws("expected_value")), "no_expected"),
        (F.col("_known").isNull(), "unknown_variable"),
        (F.col("is_numeric") & normalize_numeric("expected_value").isNull(), "unparsable"),
    )
    return (flagged.withColumn("reason", reason)
            .withColumn("valid", F.col("reason").isNull())
            .drop("_known", "is_numeric"))


def vector_problem(v: Column, dim: int = EMBEDDING_DIM, tol: float = NORM_TOLERANCE) -> Column:
    """First problem of a vector: null, length, not_finite, zero or norm; null if none."""
    bad_value = F.exists(v, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == F.lit(float("inf"))))
    all_zero = F.forall(v, lambda x: x == 0)
    norm = F.sqrt(F.aggregate(v, F.lit(0.0), lambda acc, x: acc + x.cast("double") * x.cast("double")))
    return first_reason(
        (v.isNull(), "null"),
        (F.size(v) != dim, "length"),
        (bad_value, "not_finite"),
        (all_zero, "zero"),
        (F.abs(norm - F.lit(1.0)) > F.lit(tol), "norm"),
    )


def vector_validation(chunks: DataFrame, query_vectors: DataFrame,
                      dim: int = EMBEDDING_DIM) -> DataFrame:
    """One row per distinct chunk and stored question vector: ``(source, id, problem)``."""
    c = chunks.dropDuplicates(["chunk_id"]).select(
        F.lit("chunk").alias("source"), F.col("chunk_id").alias("id"),
        vector_problem(F.col("embedding"), dim).alias("problem"))
    q = query_vectors.dropDuplicates(["query_id"]).select(
        F.lit("query").alias("source"), F.col("query_id").alias("id"),
        vector_problem(F.col("embedding"), dim).alias("problem"))
    return c.unionByName(q)


def extraction_record(answers: DataFrame, fields: Sequence[str] = EXTRACTION_FIELDS) -> DataFrame:
    """Per distinct answer: ``missing`` (null fields, in field order) and ``valid``."""
    base = distinct_answers(answers)
    missing = F.filter(F.array(*[F.when(F.col(f).isNull(), F.lit(f)) for f in fields]),
                       lambda x: x.isNotNull())
    return base.select("answer_id", missing.alias("missing")).select(
        "answer_id", (F.size("missing") == 0).alias("valid"), "missing")


def section_registry_validation(entries: DataFrame, kinds: DataFrame, sections: DataFrame) -> DataFrame:
    """Check a list of form sections per variable; ``valid`` pairs make up the search registry.

    Reasons: ``unknown_variable``, ``unknown_section`` (no exact match in the registries), and
    ``no_section``, with a null section, for each registered variable without a valid entry.
    """
    variables = kinds.select("variable").where("variable IS NOT NULL").distinct()
    items = sections.select("section").where("section IS NOT NULL").distinct()
    reason = first_reason((F.col("_variable").isNull(), "unknown_variable"),
                          (F.col("_section").isNull(), "unknown_section"))
    checked = (entries.select("variable", "section")
               .join(variables.withColumn("_variable", F.lit(True)), "variable", "left")
               .join(items.withColumn("_section", F.lit(True)), "section", "left")
               .select("variable", "section", reason.alias("reason")))
    covered = checked.where("reason IS NULL").select("variable").distinct()
    missing = variables.join(covered, "variable", "left_anti").select(
        "variable", F.lit(None).cast("string").alias("section"), F.lit("no_section").alias("reason"))
    return checked.unionByName(missing).select(
        "variable", "section", F.col("reason").isNull().alias("valid"), "reason")


def answer_grounding(answers: DataFrame, questions: DataFrame, chunks: DataFrame) -> DataFrame:
    """Where the filing asked about states each answer, to find values made up or cited wrongly.

    ``support`` is ``no_answer``, ``no_filing``, ``cited_section``, ``other_section`` or ``none``;
    ``n_chunks`` counts the filing's chunks that hold the value, ignoring case.  Equal values asked
    of one filing are looked up once, and only counts per section leave that join.
    """
    keys = ["cik", "year"]
    asked = (distinct_answers(answers)
             .select("answer_id", "query_id", "section", norm_text("extracted_value").alias("value"))
             .join(questions.select("query_id", *keys).dropDuplicates(["query_id"]), "query_id", "left"))
    texts = distinct_chunks(chunks, keys).select(
        *keys, F.col("section").alias("_held_in"), F.lower("chunk_text").alias("_text"))
    found = (asked.where("value <> ''").select(*keys, "value").distinct()
             .join(texts, keys).where(F.contains("_text", "value"))
             .groupBy(*keys, "value").agg(F.count(F.lit(1)).alias("_n"),
                                          F.collect_set("_held_in").alias("_sections")))
    filings = chunks.select(*keys).distinct().withColumn("_filing", F.lit(True))
    joined = asked.join(filings, keys, "left").join(found, [*keys, "value"], "left")
    support = first_reason(
        (_blank(F.col("value")), "no_answer"), (F.col("_filing").isNull(), "no_filing"),
        (F.array_contains("_sections", F.col("section")), "cited_section"),
        (F.col("_n") > 0, "other_section"), (F.lit(True), "none"))
    return joined.select("answer_id", support.alias("support"),
                         F.coalesce("_n", F.lit(0)).cast("long").alias("n_chunks"))


def question_readiness(questions: DataFrame, filings: DataFrame, chunks: DataFrame,
                       vectors: DataFrame, runs: DataFrame, kinds: DataFrame) -> DataFrame:
    """Per variable: how many questions each input of search and scoring covers.

    ``with_filing`` / ``with_chunks``: a filing / a chunk with the question's cik and
    year; ``with_vector``: a stored question vector; ``with_runs``: a stored
    retriever list; ``with_label``: an expected value that is not blank.  ``ready``
    counts questions with chunks, a vector and a label.  Variables take their
    registry spelling where one matches ignoring case and outer white space.
    Every lookup is a deduplicated key table joined on equality (filing keys and
    question ids), so a company asked about very often meets one key row.
    """
    from docsift.operators.fusion import canonical_variable

    q = canonical_variable(questions, kinds).select(
        "query_id", "cik", "year", "variable",
        (~_blank(strip_ws(F.col("expected_value")))).alias("_label"))
    filing_keys = filings.select("cik", "year").distinct().withColumn("_filing", F.lit(True))
    chunk_keys = chunks.select("cik", "year").distinct().withColumn("_chunks", F.lit(True))
    vector_ids = (vectors.where(F.col("embedding").isNotNull()).select("query_id").distinct()
                  .withColumn("_vector", F.lit(True)))
    run_ids = runs.select("query_id").distinct().withColumn("_runs", F.lit(True))
    joined = (q.join(filing_keys, ["cik", "year"], "left")
              .join(chunk_keys, ["cik", "year"], "left")
              .join(vector_ids, "query_id", "left")
              .join(run_ids, "query_id", "left"))
    flag = {c: F.coalesce(F.col(c), F.lit(False)) for c in ("_filing", "_chunks", "_vector", "_runs", "_label")}
    ready = flag["_chunks"] & flag["_vector"] & flag["_label"]
    return joined.groupBy("variable").agg(
        F.count(F.lit(1)).alias("questions"),
        F.count_if(flag["_filing"]).alias("with_filing"),
        F.count_if(flag["_chunks"]).alias("with_chunks"),
        F.count_if(flag["_vector"]).alias("with_vector"),
        F.count_if(flag["_runs"]).alias("with_runs"),
        F.count_if(flag["_label"]).alias("with_label"),
        F.count_if(ready).alias("ready"))
