"""Reciprocal rank fusion of ranked candidate lists, top-k cuts and late text fetch.

Candidate lists are rows ``(query_id, ranker, chunk_id, rank)``.  Fusion is one
aggregate per ``(query_id, chunk_id)``: the weighted sum of ``1 / (k + rank)``
and the first appearance (ranker order, then rank), which breaks the frequent
ties between equal fused scores.  Chunk texts are joined only to the winners.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from docsift.functions.text import norm_text
from docsift.operators.lexical import top_k_by
from docsift.sources.tables import is_marked_distinct

DEFAULT_WEIGHTS = {"dense": 1.0, "bm25": 1.0}
RRF_K = 60
# Fused scores are compared after rounding to this many places, so that the order
# in which a chunk's contributions were summed never splits a tie.
FUSED_PLACES = 12


def _ranker_lookup(weights: Mapping[str, float]) -> tuple[Column, Column]:
    if not weights:
        raise ValueError("weights must name at least one ranker")
    weight = None
    order = None
    for i, (name, w) in enumerate(weights.items()):
        cond = F.col("ranker") == F.lit(name)
        weight = F.when(cond, F.lit(float(w))) if weight is None else weight.when(cond, F.lit(float(w)))
        order = F.when(cond, F.lit(i)) if order is None else order.when(cond, F.lit(i))
    missing = F.raise_error(F.concat(F.lit("no fusion weight for ranker "),
                                     F.coalesce(F.col("ranker"), F.lit("null"))))
    return weight.otherwise(missing.cast("double")), order.otherwise(missing.cast("int"))


def candidate_union(runs: DataFrame) -> DataFrame:
    """Distinct ``(query_id, chunk_id)`` proposed by any ranker, with the number of lists."""
    return runs.groupBy("query_id", "chunk_id").agg(
        F.count_distinct("ranker").cast("int").alias("n_lists"))


def rank_fusion(runs: DataFrame, weights: Mapping[str, float] | None = None,
                k: int = RRF_K) -> DataFrame:
    """Weighted reciprocal rank fusion of every question's lists.

    ``fused_score`` sums ``weight(ranker) / (k + rank)`` over all rows of a chunk,
    so a chunk listed twice by one ranker counts twice and a zero weight still
    proposes candidates.  Weights are not normalised; a ranker without a weight
    raises an error.  ``first_ranker``/``first_rank`` give the earliest appearance,
    rankers ordered as in ``weights``.
    """
    weights = dict(weights or DEFAULT_WEIGHTS)
    weight, order = _ranker_lookup(weights)
    scored = runs.select("query_id", "chunk_id", "ranker", "rank",
                         (weight / (F.lit(float(k)) + F.col("rank"))).alias("_w"),
                         order.alias("_order"))
    agg = scored.groupBy("query_id", "chunk_id").agg(
        F.sum("_w").alias("fused_score"),
        F.min(F.struct("_order", "rank", "ranker")).alias("_first"),
    )
    return agg.select("query_id", "chunk_id", "fused_score",
                      F.col("_first.ranker").alias("first_ranker"),
                      F.col("_first.rank").cast("int").alias("first_rank"),
                      F.col("_first._order").alias("_first_order"))


def fused_order() -> list[Column]:
    return [F.round("fused_score", FUSED_PLACES).desc(), F.col("_first_order").asc(),
            F.col("first_rank").asc(), F.col("chunk_id").asc()]


def fused_topk(fused: DataFrame, top_k: int = 5, part: str = "query_id") -> DataFrame:
    """Each question's best ``top_k`` fused chunks; ties go to the chunk seen first."""
    ranked = top_k_by(fused, top_k, fused_order(), part=part)
    return ranked.select(part, "rank", "chunk_id", "fused_score")


def fetch_context(top: DataFrame, chunks: DataFrame, questions: DataFrame | None = None,
                  scope: Sequence[str] = ()) -> DataFrame:
    """Attach ``section`` and ``chunk_text`` to winning chunk ids (absent ids give no row).

    ``top`` is read once, so the searches behind it run once.  Copies of repeated chunk rows are
    dropped after the join, where only winners are left.

    With a ``scope``, ids are looked up within each question's scope (taken from
    ``questions``), for collections whose ids restart in every filing.
    """
    scope = list(scope)
    texts = chunks.select(*scope, "chunk_id", "section", "chunk_text")
    winners = top.columns
    if scope:
        top = top.join(questions.select("query_id", *scope), "query_id", "inner")
    found = top.join(texts, [*scope, "chunk_id"], "inner").drop(*scope)
    return found if is_marked_distinct(chunks) else found.dropDuplicates(winners)


def context_hits(lists: DataFrame, questions: DataFrame, chunks: DataFrame,
                 by: Sequence[str] = ("list",)) -> DataFrame:
    """Which questions' lists hold a chunk containing the expected value, ignoring case.

    ``lists`` has ``(*by, query_id, chunk_id)``; ``questions`` has ``query_id`` and
    ``needle`` (the stripped, lower-cased expected value).  Returns ``(*by, query_id)``
    for every hit.  ``lists`` is read once; repeated chunk rows only repeat a hit.
    """
    texts = chunks.select("chunk_id", F.lower("chunk_text").alias("_t"))
    joined = (lists.join(questions.select("query_id", "needle"), "query_id", "inner")
              .join(texts, "chunk_id", "inner"))
    return joined.where(F.contains(F.col("_t"), F.col("needle"))).select(*by, "query_id").distinct()


def eligible_questions(questions: DataFrame, runs: DataFrame) -> DataFrame:
    """Questions with a candidate list and a non-blank expected value, with their ``needle``."""
    listed = runs.select("query_id").distinct()
    q = questions.join(listed, "query_id", "left_semi")
    return (q.withColumn("needle", norm_text("expected_value"))
            .where(F.col("needle").isNotNull() & (F.col("needle") != ""))
            .select("query_id", "variable", "needle"))


def context_hit_rate(questions: DataFrame, runs: DataFrame, chunks: DataFrame,
                     top_k: int = 10, weights: Mapping[str, float] | None = None) -> DataFrame:
    """Per list (``dense``, ``bm25``, ``fused``) and variable: questions, hits, hit rate."""
    eligible = eligible_questions(questions, runs)
    own = (runs.where(F.col("rank") <= top_k)
           .select(F.col("ranker").alias("list"), "query_id", "chunk_id"))
    fused = fused_topk(rank_fusion(runs, weights), top_k).select(
        F.lit("fused").alias("list"), "query_id", "chunk_id")
    hits = context_hits(own.unionByName(fused), eligible, chunks).withColumn("_hit", F.lit(1))
    names = F.array(*[F.lit(n) for n in ("dense", "bm25", "fused")])
    grid = eligible.select("query_id", "variable", F.explode(names).alias("list"))
    scored = grid.join(hits, ["list", "query_id"], "left")
    agg = scored.groupBy("list", "variable").agg(
        F.count(F.lit(1)).alias("questions"),
        F.count("_hit").alias("hits"))
    return agg.withColumn("hit_rate", F.col("hits") / F.col("questions"))


def fusion_weight_sweep(questions: DataFrame, runs: DataFrame, chunks: DataFrame,
                        dense_weights: Sequence[float] = tuple(i * 0.25 for i in range(9)),
                        bm25_weight: float = 1.0, top_k: int = 10, k: int = RRF_K) -> DataFrame:
    """Context hit rate of the fused list for each dense weight of a grid, in one job.

    The grid is exploded onto the candidate rows (a fixed factor), so every weight
    is fused, cut and checked by the same aggregates instead of one job per weight.
    """
    eligible = eligible_questions(questions, runs)
    grid = F.array(*[F.lit(float(w)) for w in dense_weights])
    swept = runs.select("*", F.explode(grid).alias("dense_weight"))
    weight = (F.when(F.col("ranker") == "dense", F.col("dense_weight"))
              .when(F.col("ranker") == "bm25", F.lit(float(bm25_weight)))
              .otherwise(F.raise_error(F.concat(F.lit("no fusion weight for ranker "),
                                                F.coalesce(F.col("ranker"), F.lit("null"))))
                         .cast("double")))
    order = F.when(F.col("ranker") == "dense", F.lit(0)).otherwise(F.lit(1))
    scored = swept.select("dense_weight", "query_id", "chunk_id", "rank",
                          (weight / (F.lit(float(k)) + F.col("rank"))).alias("_w"),
                          order.alias("_order"))
    fused = scored.groupBy("dense_weight", "query_id", "chunk_id").agg(
        F.sum("_w").alias("fused_score"), F.min(F.struct("_order", "rank")).alias("_first"))
    fused = fused.select("dense_weight", "query_id", "chunk_id", "fused_score",
                         F.col("_first._order").alias("_first_order"),
                         F.col("_first.rank").alias("first_rank"))
    fused = fused.withColumn("_part", F.struct("dense_weight", "query_id"))
    top = top_k_by(fused, top_k, fused_order(), part="_part").select("dense_weight", "query_id", "chunk_id")
    hits = context_hits(top, eligible, chunks, by=("dense_weight",)).withColumn("_hit", F.lit(1))
    n_questions = eligible.select("query_id").withColumn("dense_weight", F.explode(grid))
    joined = n_questions.join(hits, ["dense_weight", "query_id"], "left")
    agg = joined.groupBy("dense_weight").agg(F.count(F.lit(1)).alias("questions"),
                                             F.count("_hit").alias("hits"))
    agg = agg.withColumn("hit_rate", F.col("hits") / F.col("questions"))
    best = F.row_number().over(Window.orderBy(F.col("hit_rate").desc(), F.col("dense_weight").asc()))
    return agg.withColumn("best", best == 1)


def canonical_variable(questions: DataFrame, kinds: DataFrame) -> DataFrame:
    """Replace ``variable`` by its registry spelling when it matches one ignoring case and outer
    white space; other names are kept stripped and lower-cased."""
    reg = kinds.select(F.col("variable").alias("_canon"), norm_text("variable").alias("_key")).distinct()
    keyed = questions.withColumn("_key", norm_text("variable"))
    joined = keyed.join(F.broadcast(reg), "_key", "left")
    return joined.withColumn("variable", F.coalesce("_canon", "_key")).drop("_canon", "_key")


def section_hit_rate(questions: DataFrame, runs: DataFrame, chunks: DataFrame, kinds: DataFrame,
                     sections: DataFrame, weights: Mapping[str, float] | None = None) -> DataFrame:
    """Per variable and form section: where each question's best fused chunk lies, and how often
    that chunk holds the expected value.

    Questions are those of :func:`eligible_questions`; the best chunk is the
    first of :func:`fused_topk`; a hit is the expected value (stripped) inside the
    chunk text, ignoring case.  ``questions`` counts the variable's questions whose
    best chunk is in the section, ``share`` their part of the variable's questions,
    ``hits`` and ``hit_rate`` how many of them hold the value.  Spellings of a
    variable are merged by :func:`canonical_variable`.  ``kinds`` (the variable
    registry) and ``sections`` (the form items) have a fixed size and are broadcast.
    """
    eligible = canonical_variable(eligible_questions(questions, runs), kinds)
    best = fused_topk(rank_fusion(runs, weights), 1).select("query_id", "chunk_id")
    texts = chunks.select("chunk_id", "section", "chunk_text")
    hit = F.contains(F.lower("chunk_text"), F.col("needle")).cast("long")
    joined = (eligible.join(best, "query_id", "inner").join(texts, "chunk_id", "inner")
              .select("query_id", "variable", "section", hit.alias("_hit")).dropDuplicates(["query_id"]))
    agg = joined.groupBy("variable", "section").agg(F.count(F.lit(1)).alias("questions"),
                                                     F.sum("_hit").alias("hits"))
    share = F.col("questions") / F.sum("questions").over(Window.partitionBy("variable"))
    items = F.broadcast(sections.select("section", "item", "title"))
    return (agg.join(items, "section", "left")
            .select("variable", "section", "item", "title", "questions", "hits",
                    (F.col("hits") / F.col("questions")).alias("hit_rate"), share.alias("share")))


def hit_rate_by_depth(questions: DataFrame, runs: DataFrame, chunks: DataFrame,
                      max_depth: int = 20, weights: Mapping[str, float] | None = None) -> DataFrame:
    """Context hit rate at every depth ``1..max_depth``, per list and variable (as written).

    Lists and questions are those of :func:`context_hit_rate`; at depth ``d`` a
    question hits when one of its first ``d`` chunks contains the expected value.
    Each question's first hitting rank is found once; the small histogram of those
    ranks per list and variable is then accumulated over depths, so the curve
    costs one pass over the lists whatever ``max_depth`` is.
    """
    names = ("dense", "bm25", "fused")
    eligible = eligible_questions(questions, runs)
    own = (runs.where(F.col("rank") <= max_depth)
           .select(F.col("ranker").alias("list"), "query_id", "chunk_id", "rank"))
    fused = fused_topk(rank_fusion(runs, weights), max_depth).select(
        F.lit("fused").alias("list"), "query_id", "chunk_id", "rank")
    texts = chunks.select("chunk_id", F.lower("chunk_text").alias("_t"))
    hits = (own.unionByName(fused).where(F.col("list").isin(*names))
            .join(eligible.select("query_id", "variable", "needle"), "query_id", "inner")
            .join(texts, "chunk_id", "inner")
            .where(F.contains(F.col("_t"), F.col("needle"))))
    first = hits.groupBy("list", "variable", "query_id").agg(F.min("rank").alias("_first"))
    hist = first.groupBy("list", "variable", "_first").agg(F.count(F.lit(1)).alias("_n"))
    reached = (hist.select("list", "variable", "_n",
                           F.explode(F.sequence(F.col("_first"), F.lit(max_depth))).alias("depth"))
               .groupBy("list", "variable", "depth").agg(F.sum("_n").alias("hits")))
    counts = eligible.groupBy("variable").agg(F.count(F.lit(1)).alias("questions"))
    grid = (counts.select("variable", "questions", F.explode(F.array(*[F.lit(n) for n in names])).alias("list"))
            .select("list", "variable", "questions",
                    F.explode(F.sequence(F.lit(1), F.lit(max_depth))).alias("depth")))
    out = grid.join(reached, ["list", "variable", "depth"], "left")
    return out.select("list", "variable", F.col("depth").cast("int").alias("depth"), "questions",
                      F.coalesce("hits", F.lit(0)).cast("long").alias("hits"),
                      (F.coalesce("hits", F.lit(0)) / F.col("questions")).alias("hit_rate"))
