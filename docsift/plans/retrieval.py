"""Table-level fusion, hybrid search, prompt and extraction jobs."""

from __future__ import annotations

import os
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docsift.operators import dense as dn
from docsift.operators import evaluation as ev
from docsift.operators import extraction as ex
from docsift.operators import fusion as fu
from docsift.operators import lexical as lx
from docsift.operators import validation as va
from docsift.plans.scoring import sql_norm
from docsift.sources import tables as tb
from docsift.sources.storage import scratch_path, stored

SCOPE = ("cik", "year")

CANDIDATE_UNION_SQL = """
SELECT query_id, chunk_id, count(DISTINCT ranker)::INT AS n_lists
FROM retriever_runs GROUP BY query_id, chunk_id"""

RANK_FUSION_SQL = """
WITH r AS (SELECT *, CASE ranker WHEN 'dense' THEN 0 ELSE 1 END AS o FROM retriever_runs)
SELECT query_id, chunk_id, sum(1.0 / (60.0 + rank)) AS fused_score,
       arg_min(ranker, o * 100000 + rank) AS first_ranker,
       min(o * 100000 + rank) % 100000 AS first_rank
FROM r GROUP BY query_id, chunk_id"""

FUSED_TOPK_SQL = """
WITH r AS (SELECT *, CASE ranker WHEN 'dense' THEN 0 ELSE 1 END AS o FROM retriever_runs),
f AS (SELECT query_id, chunk_id, sum(1.0 / (60.0 + rank)) AS fused_score,
             min(o * 100000 + rank) AS first_key
      FROM r GROUP BY query_id, chunk_id)
SELECT query_id, rank::INT AS rank, chunk_id, fused_score FROM (
  SELECT *, row_number() OVER (PARTITION BY query_id
         ORDER BY round(fused_score, 12) DESC, first_key, chunk_id) AS rank FROM f)
WHERE rank <= 5"""

SECTION_HIT_RATE_SQL = f"""
WITH r AS (SELECT *, CASE ranker WHEN 'dense' THEN 0 ELSE 1 END AS o FROM retriever_runs),
f AS (SELECT query_id, chunk_id, sum(1.0 / (60.0 + rank)) AS fused_score,
             min(o * 100000 + rank) AS first_key
      FROM r GROUP BY query_id, chunk_id),
best AS (SELECT query_id, chunk_id FROM (
  SELECT *, row_number() OVER (PARTITION BY query_id
         ORDER BY round(fused_score, 12) DESC, first_key, chunk_id) AS rn FROM f) WHERE rn = 1),
q AS (SELECT g.query_id, coalesce(k.variable, {sql_norm("g.variable")}) AS variable,
             {sql_norm("g.expected_value")} AS needle
      FROM ground_truth g LEFT JOIN variable_kinds k
        ON {sql_norm("k.variable")} = {sql_norm("g.variable")}
      WHERE g.query_id IN (SELECT query_id FROM retriever_runs)),
c AS (SELECT DISTINCT chunk_id, section, lower(chunk_text) AS t FROM filing_chunks),
j AS (SELECT q.variable, c.section, contains(c.t, q.needle)::BIGINT AS hit
      FROM q JOIN best USING (query_id) JOIN c USING (chunk_id)
      WHERE q.needle IS NOT NULL AND q.needle <> ''),
a AS (SELECT variable, section, count(*)::BIGINT AS questions, sum(hit)::BIGINT AS hits
      FROM j GROUP BY variable, section)
SELECT a.variable, a.section, s.item, s.title, a.questions, a.hits,
       a.hits / a.questions AS hit_rate,
       a.questions / sum(a.questions) OVER (PARTITION BY a.variable) AS share
FROM a LEFT JOIN form_sections s USING (section)"""

HIT_RATE_BY_DEPTH_SQL = f"""
WITH r AS (SELECT *, CASE ranker WHEN 'dense' THEN 0 ELSE 1 END AS o FROM retriever_runs),
f AS (SELECT query_id, chunk_id, sum(1.0 / (60.0 + rank)) AS fused_score,
             min(o * 100000 + rank) AS first_key
      FROM r GROUP BY query_id, chunk_id),
fr AS (SELECT 'fused' AS list, query_id, chunk_id, rn AS rank FROM (
  SELECT *, row_number() OVER (PARTITION BY query_id
         ORDER BY round(fused_score, 12) DESC, first_key, chunk_id) AS rn FROM f) WHERE rn <= 20),
l AS (SELECT ranker AS list, query_id, chunk_id, rank FROM retriever_runs
      WHERE rank <= 20 AND ranker IN ('dense', 'bm25') UNION ALL SELECT * FROM fr),
q AS (SELECT query_id, variable, {sql_norm("expected_value")} AS needle FROM ground_truth
      WHERE query_id IN (SELECT query_id FROM retriever_runs)),
e AS (SELECT * FROM q WHERE needle IS NOT NULL AND needle <> ''),
c AS (SELECT DISTINCT chunk_id, lower(chunk_text) AS t FROM filing_chunks),
firsts AS (SELECT l.list, e.variable, l.query_id, min(l.rank) AS first_hit
           FROM l JOIN e USING (query_id) JOIN c USING (chunk_id)
           WHERE contains(c.t, e.needle) GROUP BY l.list, e.variable, l.query_id),
grid AS (SELECT n.list, v.variable, v.questions, d.depth
         FROM (SELECT variable, count(*)::BIGINT AS questions FROM e GROUP BY variable) v,
              (VALUES ('dense'), ('bm25'), ('fused')) n(list), range(1, 21) d(depth))
SELECT g.list, g.variable, g.depth::INT AS depth, g.questions,
       count(f.query_id)::BIGINT AS hits, count(f.query_id) / g.questions AS hit_rate
FROM grid g LEFT JOIN firsts f ON f.list = g.list AND f.variable = g.variable AND f.first_hit <= g.depth
GROUP BY g.list, g.variable, g.depth, g.questions"""


def _runs(spark: SparkSession, root: str) -> DataFrame:
    return tb.retriever_runs(spark, root)


def candidate_union_job(spark: SparkSession, root: str) -> DataFrame:
    """Distinct chunks proposed for each question by any stored retriever run."""
    return fu.candidate_union(_runs(spark, root))


def rank_fusion_job(spark: SparkSession, root: str,
                    weights: Mapping[str, float] | None = None, k: int = fu.RRF_K) -> DataFrame:
    """Reciprocal rank fusion of the stored dense and BM25 lists."""
    return fu.rank_fusion(_runs(spark, root), weights, k).drop("_first_order")


def fused_topk_job(spark: SparkSession, root: str, top_k: int = 5) -> DataFrame:
    """Best fused chunks per question from the stored lists."""
    return fu.fused_topk(fu.rank_fusion(_runs(spark, root)), top_k)


def fetch_context_job(spark: SparkSession, root: str, top_k: int = 10) -> DataFrame:
    """Winning chunks of the stored lists with their section and text."""
    top = fu.fused_topk(fu.rank_fusion(_runs(spark, root)), top_k)
    ctx = fu.fetch_context(top, tb.chunks(spark, root))
    return ctx.select("query_id", "rank", "chunk_id", "section", "chunk_text")


def _context(spark: SparkSession, root: str, top_k: int = 10) -> DataFrame:
    return fetch_context_job(spark, root, top_k)


def context_concat_job(spark: SparkSession, root: str, top_k: int = 10) -> DataFrame:
    """Each labelled question's retrieved texts joined into one context."""
    return ex.context_concat(_context(spark, root, top_k), tb.questions(spark, root))


def source_section_job(spark: SparkSession, root: str, top_k: int = 10) -> DataFrame:
    """Section of each question's first context chunk, or ``unknown``."""
    return ex.source_section(_context(spark, root, top_k), tb.questions(spark, root))


def _prompts(spark: SparkSession, root: str, template: str, top_k: int = 10) -> DataFrame:
    questions = tb.questions(spark, root)
    ctx = ex.context_concat(_context(spark, root, top_k), questions)
    types = ev.answer_type(questions, tb.variable_kinds(spark, root))
    base = questions.select("query_id", "query").join(ctx, "query_id").join(types, "query_id")
    return ex.render_prompt(base, template)


def render_prompt_job(spark: SparkSession, root: str, template: str = ex.DEFAULT_TEMPLATE) -> DataFrame:
    """The extraction prompt of every labelled question."""
    return _prompts(spark, root, template).select("query_id", "prompt")


def prompt_budget_job(spark: SparkSession, root: str, max_tokens: int = ex.MAX_PROMPT_TOKENS) -> DataFrame:
    """Every prompt cut to the token budget, with its token count before cutting."""
    budgeted = ex.prompt_budget(_prompts(spark, root, ex.DEFAULT_TEMPLATE), "prompt", max_tokens)
    return budgeted.select("query_id", "truncated", "n_tokens")


def generate_answers_job(spark: SparkSession, root: str, model_factory=None) -> DataFrame:
    """An answer for every budgeted prompt from the supplied model (stand-in by default)."""
    budgeted = ex.prompt_budget(_prompts(spark, root, ex.DEFAULT_TEMPLATE))
    return ex.generate_answers(budgeted, "truncated", "answer", model_factory).select(
        "query_id", "answer", "n_tokens")


def hybrid_search(questions: DataFrame, query_vectors: DataFrame, chunks: DataFrame,
                  top_k: int = 5, weights: Mapping[str, float] | None = None, k: int = fu.RRF_K,
                  scope: Sequence[str] = SCOPE, stemmer: str | None = "english",
                  dense: str = "exact", dense_options: Mapping[str, object] | None = None,
                  index: lx.LexicalIndex | None = None, prune: bool = False) -> DataFrame:
    """Fuse dense and BM25 lists of ``2 * top_k`` chunks each and keep the best ``top_k``.

    Every question is searched at once within its scope.  Questions without a
    vector use the BM25 list alone; questions whose scope has no chunks get no rows.
    ``dense="approx"`` takes the dense list from the inverted-file search
    (:func:`docsift.operators.dense.approx_knn`, options in ``dense_options``)
    instead of exact search; it searches the whole corpus, so the scope must be empty.
    A stored keyword ``index`` of the same chunks and scope saves building one;
    ``prune`` is that of :func:`docsift.operators.lexical.bm25_topk`.
    """
    if index is not None and index.scope != tuple(scope):
        raise ValueError(f"the index covers scope {index.scope}, not {tuple(scope)}")
    depth = 2 * top_k
    qv = dn.question_vectors(questions, query_vectors, scope)
    if dense == "exact":
        dense_list = dn.exact_knn(qv, chunks, depth, scope)
    elif dense == "approx":
        if scope:
            raise ValueError("approximate dense search covers the whole corpus; use scope=()")
        dense_list = dn.approx_knn(qv, chunks, depth, **dict(dense_options or {}))
    else:
        raise ValueError(f"unknown dense search {dense!r}; use 'exact' or 'approx'")
    dense = dense_list.select("query_id", F.lit("dense").alias("ranker"), "chunk_id", "rank")
    index = index or lx.build_index(chunks, scope, stemmer)
    bm25 = lx.bm25_topk(questions, chunks, index, depth, prune=prune).select(
        "query_id", F.lit("bm25").alias("ranker"), "chunk_id", "rank")
    fused = fu.rank_fusion(dense.unionByName(bm25), weights, k)
    top = fu.fused_topk(fused, top_k)
    ctx = fu.fetch_context(top, chunks, questions, scope)
    return ctx.select("query_id", "rank", "chunk_id", "fused_score", "section", "chunk_text")


def hybrid_search_job(spark: SparkSession, root: str, top_k: int = 5) -> DataFrame:
    """Hybrid search of every question within its own filing."""
    return hybrid_search(tb.questions(spark, root), tb.query_vectors(spark, root),
                         tb.chunks(spark, root), top_k)


def corpus_hybrid_search_job(spark: SparkSession, root: str, top_k: int = 5) -> DataFrame:
    """Hybrid search of every question over the whole corpus."""
    return hybrid_search(tb.questions(spark, root), tb.query_vectors(spark, root),
                         tb.chunks(spark, root), top_k, scope=(), prune=True)


def section_registry(spark: SparkSession, root: str) -> DataFrame:
    """Valid pairs ``(variable, section)`` of the list of form sections per variable."""
    return (va.section_registry_validation(tb.read_table(spark, root, "variable_sections"),
                                           tb.variable_kinds(spark, root),
                                           tb.read_table(spark, root, "form_sections"))
            .where("valid").select("variable", "section"))


def section_filtered_search(questions: DataFrame, query_vectors: DataFrame, chunks: DataFrame,
                            kinds: DataFrame, registry: DataFrame, top_k: int = 5,
                            weights: Mapping[str, float] | None = None, k: int = fu.RRF_K,
                            scope: Sequence[str] = SCOPE, stemmer: str | None = "english") -> DataFrame:
    """Hybrid search of every question over only the sections its variable maps to.

    Each chunk is joined to the variables whose ``registry`` rows name its section
    (so it is copied at most once per registered variable), and the variable joins
    the search scope: BM25 statistics, vector blocks and the zero-score fill are
    those of the restricted collection.  Spellings of a variable are merged by
    :func:`canonical_variable`; questions whose variable has no registry row get
    no rows.  The registry is configuration of a fixed size and is broadcast.
    """
    q = fu.canonical_variable(questions, kinds)
    reg = F.broadcast(registry.select("variable", "section").distinct())
    restricted = chunks.join(reg, "section", "inner")
    return hybrid_search(q, query_vectors, restricted, top_k, weights, k, (*scope, "variable"), stemmer)


def section_filtered_search_job(spark: SparkSession, root: str, top_k: int = 5) -> DataFrame:
    """Hybrid search of every question within its filing's sections that carry its variable."""
    return section_filtered_search(tb.questions(spark, root), tb.query_vectors(spark, root),
                                   tb.chunks(spark, root), tb.variable_kinds(spark, root),
                                   section_registry(spark, root), top_k)


def extract_values(questions: DataFrame, query_vectors: DataFrame, chunks: DataFrame,
                   kinds: DataFrame, model_factory=None, top_k: int = 10,
                   template: str = ex.DEFAULT_TEMPLATE,
                   max_tokens: int = ex.MAX_PROMPT_TOKENS, scope: Sequence[str] = SCOPE,
                   tokenizer_factory=None) -> DataFrame:
    """One extraction record per question: retrieve, prompt, budget and generate.

    With the model's tokenizer (``tokenizer_factory``), prompts are cut to ``max_tokens`` of its own tokens,
    otherwise to as many words.

    Questions without context still get a record, with an empty context and
    section ``unknown``.
    """
    ctx = hybrid_search(questions, query_vectors, chunks, top_k, scope=scope)
    concat = ex.context_and_section(ctx, questions)
    types = ev.answer_type(questions, kinds)
    base = (questions.select("query_id", "query", "variable", "expected_value")
            .join(concat, "query_id").join(types, "query_id"))
    prompts = ex.render_prompt(base, template)
    if tokenizer_factory is None:
        prompts = ex.prompt_budget(prompts, "prompt", max_tokens)
    else:
        prompts = ex.model_inputs(prompts, tokenizer_factory, "prompt", max_tokens).withColumnRenamed(
            "kept_text", "truncated")
    answers = ex.generate_answers(prompts, "truncated", "extracted_value", model_factory)
    return answers.select("query_id", "query", "variable",
                          F.coalesce("expected_value", F.lit("")).alias("expected_value"),
                          "extracted_value", "section")


def extract_values_job(spark: SparkSession, root: str, model_factory=None) -> DataFrame:
    """Extraction records for every labelled question with the supplied model."""
    return extract_values(tb.questions(spark, root), tb.query_vectors(spark, root),
                          tb.chunks(spark, root), tb.variable_kinds(spark, root), model_factory)


def model_inputs_job(spark: SparkSession, root: str, tokenizer_path: str | None = None, out: str | None = None,
                     template: str = ex.DEFAULT_TEMPLATE, top_k: int = 10,
                     max_tokens: int = ex.MAX_PROMPT_TOKENS) -> DataFrame:
    """Every question's prompt in the model's own tokens, written as a table for batch inference.

    ``tokenizer_path`` names a ``tokenizer.json`` file; by default ``byte_bpe_50k.json`` in ``TOKENIZER_DIR``.
    """
    path = tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    questions = tb.questions(spark, root)
    found = hybrid_search(questions, tb.query_vectors(spark, root), tb.chunks(spark, root), top_k)
    types = ev.answer_type(questions, tb.variable_kinds(spark, root))
    base = (questions.select("query_id", "query").join(ex.context_concat(found, questions), "query_id")
            .join(types, "query_id"))
    inputs = ex.model_inputs(ex.render_prompt(base, template), ex.tokenizer_from_file(path), "prompt", max_tokens)
    table = out or scratch_path(spark, "model_inputs")
    (inputs.select("query_id", "prompt", "n_tokens", "input_ids", "kept_text")
     .write.parquet(table))
    return spark.read.parquet(table)


def score_records(records: DataFrame, questions: DataFrame, kinds: DataFrame) -> DataFrame:
    """Extraction records scored against the labels; a question without a label scores 0."""
    labels = questions.select("query_id", "expected_value")
    answers = records.drop("expected_value").join(labels, "query_id").select(
        F.col("query_id").alias("answer_id"), F.lit("local").alias("run_id"), "query_id", "query",
        "variable", "expected_value", "extracted_value", "section")
    return ev.score_extractions(answers, kinds, dedupe=False).select(
        "query_id", "query", "variable", "expected", "extracted", "section", "score", "status")


def extract_and_score_job(spark: SparkSession, root: str, model_factory=None) -> DataFrame:
    """Extract a value for every labelled question, then score it against the label."""
    return score_records(extract_values_job(spark, root, model_factory), tb.questions(spark, root),
                         tb.variable_kinds(spark, root))


def evaluation_report_job(spark: SparkSession, root: str, out: str | None = None, top_k: int = 10,
                          encoder_factory=None, model_factory=None,
                          template: str = ex.DEFAULT_TEMPLATE) -> DataFrame:
    """The whole evaluation from question texts: embed, search, extract, score and report.

    ``out`` receives three tables: ``records`` and ``scores`` with a row per question, and
    ``report`` with matches and mean score per variable and in total.
    """
    base = out or scratch_path(spark, "evaluation")
    questions, kinds = tb.questions(spark, root), tb.variable_kinds(spark, root)
    chunks = tb.mark_distinct(stored(
        dn.embed(tb.distinct_chunks(tb.chunks(spark, root)).drop("embedding"), "chunk_text",
                 encoder_factory=encoder_factory), "evaluated_chunks"))
    vectors = dn.embed(questions, "query", encoder_factory=encoder_factory).select("query_id", "embedding")

    def keep(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{base}/{name}")
        return spark.read.schema(df.schema).parquet(f"{base}/{name}")

    records = keep(extract_values(questions, vectors, chunks, kinds, model_factory, top_k, template), "records")
    scores = keep(score_records(records, questions, kinds), "scores")
    return keep(ev.evaluation_report(scores), "report")


def context_hit_rate_job(spark: SparkSession, root: str, top_k: int = 10) -> DataFrame:
    """How often each stored list and the fused list contain the expected value."""
    return fu.context_hit_rate(tb.questions(spark, root), _runs(spark, root),
                               tb.chunks(spark, root), top_k)


def section_hit_rate_job(spark: SparkSession, root: str) -> DataFrame:
    """Which form sections hold each variable's best fused chunk, and how often it carries the value."""
    return fu.section_hit_rate(tb.questions(spark, root), _runs(spark, root), tb.chunks(spark, root),
                               tb.variable_kinds(spark, root),
                               tb.read_table(spark, root, "form_sections"))


def hit_rate_by_depth_job(spark: SparkSession, root: str, max_depth: int = 20) -> DataFrame:
    """Hit rate of each stored list and the fused list at every depth up to ``max_depth``."""
    return fu.hit_rate_by_depth(tb.questions(spark, root), _runs(spark, root), tb.chunks(spark, root),
                                max_depth)


def fusion_weight_sweep_job(spark: SparkSession, root: str) -> DataFrame:
    """Fused-list hit rate over a grid of dense weights."""
    return fu.fusion_weight_sweep(tb.questions(spark, root), _runs(spark, root),
                                  tb.chunks(spark, root))
