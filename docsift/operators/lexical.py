"""Keyword index and Okapi BM25 search for whole tables of questions.

The index is three DataFrames, all keyed by a *scope* (columns shared by chunks
and questions, by default ``cik`` and ``year``, so that each filing is searched
on its own; an empty scope searches the whole corpus as one collection):

* ``postings``     -- per chunk and term: ``tf`` and the chunk's token count ``dl``
* ``term_stats``   -- per scope and term: document frequency ``df`` and ``idf``
* ``corpus_stats`` -- per scope: ``n_chunks`` and mean token count ``avg_dl``

Search is a distributed equi-join of question terms with postings on
``(scope, term)`` followed by a per-question aggregate; no question is compared
with a chunk that shares none of its terms.  Over a whole corpus, blocks of questions meet
blocks of postings instead, and only each block's best chunks become rows.  Chunks are stemmed and counted where
their rows are; the vocabulary job and questions stem each distinct word once and join it back.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from docsift.functions.stemmer import stem
from docsift.functions.text import tokenize
from docsift.operators.blocks import kth_smallest_bound, search_all_blocks, with_blocks
from docsift.sources.storage import cut_lineage, stored
from docsift.sources.tables import distinct_chunks

K1 = 1.5
B = 0.75
DEFAULT_SCOPE = ("cik", "year")
# Scores and distances are rounded to this many places before ranking, so that
# float summation order never decides between equal scores.
RANK_PLACES = 9
BLOCK_IDS = 1024  # neighbouring chunk ids in one block of postings
# Postings and question terms that one task scores at a time.
POSTING_BLOCK = 1 << 18
TERM_BLOCK = 1 << 17
# Postings from which a scope is large: its questions and chunks are too many to be paired as rows.
LARGE_SCOPE = 1 << 15
# Chunks whose words are counted at a time, and words whose stem a task remembers.
COUNTED_CHUNKS = 1 << 11
KEPT_STEMS = 200_000


@F.pandas_udf(T.StringType())
def _stem_words(words: pd.Series) -> pd.Series:
    return words.map(stem)


# Marked non-deterministic only so that Catalyst never copies the call into a
# pushed-down filter below the distinct, which would stem every token occurrence
# instead of every distinct word once.
_stem_words = _stem_words.asNondeterministic()


def _check_stemmer(stemmer: str | None) -> None:
    if stemmer not in ("english", None):
        raise ValueError(f"unknown stemmer {stemmer!r}; use 'english' or None")


def chunk_tokens(chunks: DataFrame, scope: Sequence[str] = DEFAULT_SCOPE,
                 text: str = "chunk_text") -> DataFrame:
    """Distinct chunks with their ``tokens`` and token count ``dl`` (0 for empty text)."""
    toks = distinct_chunks(chunks, scope).select(*scope, "chunk_id", tokenize(text).alias("tokens"))
    return toks.withColumn("dl", F.size("tokens").cast("long"))


def stem_vocabulary(words: DataFrame, word: str = "word") -> DataFrame:
    """Map each distinct word to its Porter2 stem, once per word: ``(word, term)``."""
    distinct = words.select(F.col(word).alias("word")).where(F.col("word").isNotNull()).distinct()
    return distinct.select("word", _stem_words("word").alias("term"))


def words_of(df: DataFrame, text: str) -> DataFrame:
    """One row per token occurrence of a text column, as ``word``."""
    return df.select(F.explode(tokenize(text)).alias("word"))


def postings(chunks: DataFrame, scope: Sequence[str] = DEFAULT_SCOPE,
             stemmer: str | None = "english", text: str = "chunk_text") -> DataFrame:
    """Per chunk and distinct term: ``tf`` (occurrences, all words of a stem together) and ``dl``.

    A chunk's words are counted where its row is, so that no row per word is shuffled.
    """
    _check_stemmer(stemmer)
    scope = list(scope)
    toks = chunk_tokens(chunks, scope, text).select(*scope, "chunk_id", "dl", "tokens")
    keys = toks.select(*scope, "chunk_id").schema.fields
    schema = T.StructType([*keys, T.StructField("term", T.StringType()), T.StructField("tf", T.LongType()),
                           T.StructField("dl", T.LongType())])
    return toks.mapInArrow(_count_terms(stemmer), schema)


def _count_terms(stemmer: str | None):
    """Rows with ``tokens`` to one row per row and distinct term, with ``tf``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        stems: dict[str, str] = {}
        for whole in batches:
            for at in range(0, whole.num_rows, COUNTED_CHUNKS):
                batch = whole.slice(at, COUNTED_CHUNKS)
                tokens = batch.column("tokens")
                words = tokens.flatten().dictionary_encode()
                terms, number = words.dictionary, words.indices.to_numpy()
                if stemmer is not None:
                    if len(stems) > KEPT_STEMS:
                        stems.clear()
                    found = terms.to_pylist()
                    for word in found:
                        if word not in stems:
                            stems[word] = stem(word)
                    stemmed = pa.array([stems[w] for w in found], pa.string()).dictionary_encode()
                    terms, number = stemmed.dictionary, stemmed.indices.to_numpy()[number]
                row = np.repeat(np.arange(len(batch)), pc.list_value_length(tokens).to_numpy())
                pairs, tf = np.unique(row * max(1, len(terms)) + number, return_counts=True)
                row, number = np.divmod(pairs, max(1, len(terms)))
                kept = batch.drop_columns(["tokens", "dl"]).take(pa.array(row))
                yield pa.RecordBatch.from_arrays(
                    [*kept.columns, terms.take(pa.array(number)), pa.array(tf, pa.int64()),
                     batch.column("dl").take(pa.array(row))], [*kept.schema.names, "term", "tf", "dl"])

    return run


def corpus_stats(chunks: DataFrame, scope: Sequence[str] = DEFAULT_SCOPE,
                 text: str = "chunk_text") -> DataFrame:
    """Per scope: ``n_chunks`` and ``avg_dl``, counting chunks without tokens as length 0."""
    toks = chunk_tokens(chunks, scope, text)
    return toks.groupBy(*scope).agg(
        F.count(F.lit(1)).alias("n_chunks"),
        F.avg("dl").alias("avg_dl"),
    )


def corpus_stats_of_postings(post: DataFrame, chunks: DataFrame,
                             scope: Sequence[str] = DEFAULT_SCOPE) -> DataFrame:
    """:func:`corpus_stats` from built postings, without tokenising the texts again.

    A scope's tokens are the sum of ``tf`` over its postings; its chunks, empty
    ones included, are counted from the distinct chunk ids alone.
    """
    scope = list(scope)
    n = distinct_chunks(chunks, scope).groupBy(*scope).agg(F.count(F.lit(1)).alias("n_chunks"))
    tokens = post.groupBy(*scope).agg(F.sum("tf").alias("_tokens"))
    joined = n.join(tokens, scope, "left") if scope else _join_scope(n, tokens, scope)
    tokens_per_chunk = F.try_divide(F.coalesce(F.col("_tokens"), F.lit(0)).cast("double"), F.col("n_chunks"))
    return joined.select(*scope, "n_chunks", tokens_per_chunk.alias("avg_dl"))


def doc_frequency(post: DataFrame, scope: Sequence[str] = DEFAULT_SCOPE) -> DataFrame:
    """Per scope and term, the number of distinct chunks that hold the term."""
    return post.groupBy(*scope, "term").agg(F.count(F.lit(1)).alias("df"))


def idf_of(n: Column, df: Column) -> Column:
    """BM25 inverse document frequency ``ln((N - df + 0.5) / (df + 0.5) + 1)``, always > 0."""
    return F.log((n - df + F.lit(0.5)) / (df + F.lit(0.5)) + F.lit(1.0))


def _join_scope(left: DataFrame, right: DataFrame, scope: Sequence[str]) -> DataFrame:
    """Join a per-scope table on the scope columns.

    With an empty scope the right side holds one row (or a fixed number of rows),
    so it is broadcast and attached to every left row by a constant key.
    """
    if scope:
        return left.join(right, list(scope), "inner")
    key = "_whole_corpus"
    return (left.withColumn(key, F.lit(0))
            .join(F.broadcast(right.withColumn(key, F.lit(0))), key, "inner")
            .drop(key))


def term_idf(df_table: DataFrame, stats: DataFrame, scope: Sequence[str] = DEFAULT_SCOPE) -> DataFrame:
    """Per scope and term: ``df`` and ``idf``."""
    joined = _join_scope(df_table, stats.select(*scope, "n_chunks"), scope)
    return joined.select(*scope, "term", "df", idf_of(F.col("n_chunks"), F.col("df")).alias("idf"))


@dataclass
class LexicalIndex:
    """The three tables of a keyword index over one chunk collection.

    A stored index also has its postings in ``blocks`` (:func:`posting_blocks`).
    """

    postings: DataFrame
    term_stats: DataFrame
    corpus_stats: DataFrame
    scope: tuple[str, ...]
    stemmer: str | None
    blocks: DataFrame | None = None


def build_index(chunks: DataFrame, scope: Sequence[str] = DEFAULT_SCOPE,
                stemmer: str | None = "english", text: str = "chunk_text",
                materialize: bool = True) -> LexicalIndex:
    """Build postings, term statistics and corpus statistics for ``chunks``.

    The postings feed the document frequencies, the corpus statistics and the
    search join; with ``materialize`` they are checkpointed once instead of being
    tokenised and stemmed for each branch.
    """
    scope = tuple(scope)
    post = postings(chunks, scope, stemmer, text)
    if materialize:
        post = cut_lineage(post)
    stats = corpus_stats_of_postings(post, chunks, scope)
    terms = term_idf(doc_frequency(post, scope), stats, scope)
    return LexicalIndex(post, terms, stats, scope, stemmer)


def merge_indexes(parts: Sequence[LexicalIndex]) -> LexicalIndex:
    """One index over the chunks of several, without reading their texts or rewriting their postings.

    Document frequencies and sizes add up, so scores are those of an index built anew.  A part
    with negative counts takes chunks away (:func:`negative_index`).
    """
    first = parts[0]
    if len(parts) == 1:
        return first
    scope = list(first.scope)

    def together(tables: Sequence[DataFrame]) -> DataFrame:
        return reduce(DataFrame.unionByName, tables)

    tokens = F.round(F.col("avg_dl") * F.col("n_chunks")).cast("long")
    stats = (together([p.corpus_stats for p in parts]).groupBy(*scope)
             .agg(F.sum("n_chunks").alias("n_chunks"), F.sum(tokens).alias("_tokens")).where("n_chunks > 0")
             .select(*scope, "n_chunks", (F.col("_tokens").cast("double") / F.col("n_chunks")).alias("avg_dl")))
    terms = (together([p.term_stats for p in parts]).groupBy(*scope, "term")
             .agg(F.sum("df").alias("df")).where("df > 0"))
    blocks = None if any(p.blocks is None for p in parts) else together([p.blocks for p in parts])
    return LexicalIndex(together([p.postings for p in parts]), term_idf(terms, stats, scope), stats,
                        first.scope, first.stemmer, blocks)


def whole_collection(index: LexicalIndex) -> LexicalIndex:
    """The same index with an empty scope: one collection of all chunks, whose ids must be unique."""
    tokens = F.sum(F.round(F.col("avg_dl") * F.col("n_chunks")))
    stats = index.corpus_stats.agg(F.sum("n_chunks").alias("n_chunks"),
                                   F.try_divide(tokens, F.sum("n_chunks")).alias("avg_dl"))
    terms = index.term_stats.groupBy("term").agg(F.sum("df").alias("df"))
    return LexicalIndex(index.postings.drop(*index.scope), term_idf(terms, stats, ()), stats, (), index.stemmer,
                        None if index.blocks is None else index.blocks.drop(*index.scope))


def posting_blocks(post: DataFrame, scope: Sequence[str] = DEFAULT_SCOPE, size: int = BLOCK_IDS) -> DataFrame:
    """Postings in blocks: the chunks of ``size`` neighbouring ids that hold a term, in one row.

    ``max_tf`` and ``min_dl`` bound what the term can add to the score of any of them, so a search can
    pass over a block without reading its ``chunks``.
    """
    # most groups are small, so gathering them before they are shuffled would take time and save nothing
    keys = [*scope, "term", "block"]
    return (post.withColumn("block", F.expr(f"chunk_id div {int(size)}")).repartition(*keys).groupBy(*keys)
            .agg(F.max("tf").alias("max_tf"), F.min("dl").alias("min_dl"),
                 F.collect_list(F.struct("chunk_id", "tf", "dl")).alias("chunks")))


def postings_of_blocks(blocks: DataFrame, scope: Sequence[str] = DEFAULT_SCOPE) -> DataFrame:
    """The postings that :func:`posting_blocks` put together."""
    return blocks.select(*scope, "term", F.inline("chunks")).select(*scope, "chunk_id", "term", "tf", "dl")


def negative_index(index: LexicalIndex, removed: DataFrame) -> LexicalIndex:
    """What to merge with ``index`` so that the ``removed`` chunks (scope, chunk_id, dl) no longer count.

    It holds no postings; the caller leaves those of removed chunks out.
    """
    scope = list(index.scope)
    gone = index.postings.join(removed.select(*scope, "chunk_id"), [*scope, "chunk_id"], "left_semi")
    terms = gone.groupBy(*scope, "term").agg((-F.count("*")).alias("df")).withColumn("idf", F.lit(0.0))
    stats = removed.groupBy(*scope).agg((-F.count("*")).alias("n_chunks"), F.avg("dl").alias("avg_dl"))
    return LexicalIndex(index.postings.limit(0), terms, stats, index.scope, index.stemmer)


def question_terms(questions: DataFrame, scope: Sequence[str] = DEFAULT_SCOPE,
                   stemmer: str | None = "english", text: str = "query") -> DataFrame:
    """One row per question token, repeats included: ``(query_id, *scope, token_pos, term)``."""
    _check_stemmer(stemmer)
    toks = questions.select("query_id", *scope,
                            F.posexplode(tokenize(text)).alias("token_pos", "word"))
    if stemmer is None:
        return toks.withColumnRenamed("word", "term")
    vocab = stem_vocabulary(toks)
    return toks.join(vocab, "word", "inner").drop("word")


def term_match(qterms: DataFrame, index: LexicalIndex) -> DataFrame:
    """Question tokens paired with the chunks of their scope whose postings hold the term."""
    scope = list(index.scope)
    with_df = qterms.join(index.term_stats.select(*scope, "term", "df"), scope + ["term"], "inner")
    joined = with_df.join(index.postings, scope + ["term"], "inner")
    return joined.select("query_id", F.col("token_pos").cast("int").alias("token_pos"), "term",
                         "chunk_id", "tf", "dl", "df")


def bm25_scores(qterms: DataFrame, index: LexicalIndex, k1: float = K1, b: float = B) -> DataFrame:
    """BM25 score of every question and chunk that share at least one term.

    ``score = sum over question tokens of idf * tf*(k1+1) / (tf + k1*(1 - b + b*dl/avg_dl))``.
    IDF and the scope's mean length are attached to the (small) question side
    before it meets the postings.
    """
    scope = list(index.scope)
    q = qterms.join(index.term_stats.select(*scope, "term", "idf"), scope + ["term"], "inner")
    q = _join_scope(q, index.corpus_stats.select(*scope, "avg_dl"), scope)
    pairs = q.join(index.postings.select(*scope, "term", "chunk_id", "tf", "dl"),
                   scope + ["term"], "inner")
    tf = F.col("tf").cast("double")
    norm = F.lit(k1) * (F.lit(1.0 - b) + F.lit(b) * F.try_divide(F.col("dl"), F.col("avg_dl")))
    weight = F.col("idf") * tf * F.lit(k1 + 1.0) / (tf + norm)
    return pairs.groupBy("query_id", "chunk_id").agg(F.sum(weight).alias("score"))


def first_chunks(chunks: DataFrame, k: int, scope: Sequence[str] = DEFAULT_SCOPE) -> DataFrame:
    """The ``k`` lowest chunk ids of each scope (the zero-score fill of a short ranking)."""
    ids = distinct_chunks(chunks, scope).select(*scope, "chunk_id")
    w = Window.partitionBy(*scope).orderBy("chunk_id") if scope else Window.orderBy("chunk_id")
    return ids.withColumn("_n", F.row_number().over(w)).where(F.col("_n") <= k).drop("_n")


def top_k_by(df: DataFrame, k: int, order: Sequence[Column], part: str = "query_id",
             rank: str = "rank") -> DataFrame:
    """Keep the first ``k`` rows per ``part`` by ``order`` and number them from 1."""
    w = Window.partitionBy(part).orderBy(*order)
    return df.withColumn(rank, F.row_number().over(w).cast("int")).where(F.col(rank) <= k)


def _question_term_bounds(qterms: DataFrame, index: LexicalIndex, k1: float) -> DataFrame:
    """Per question and distinct term: multiplicity, idf, the scope's avg_dl and an upper bound.

    A token's BM25 weight is below ``idf * (k1 + 1)``, so ``ub = m * idf * (k1 + 1)``
    bounds what a term repeated ``m`` times in the question can add to any chunk.
    """
    scope = list(index.scope)
    per_term = qterms.groupBy("query_id", *scope, "term").agg(F.count(F.lit(1)).alias("m"))
    with_idf = per_term.join(index.term_stats.select(*scope, "term", "idf", "df"),
                             scope + ["term"], "inner")
    with_avg = _join_scope(with_idf, index.corpus_stats.select(*scope, "avg_dl"), scope)
    return with_avg.withColumn("ub", F.col("m") * F.col("idf") * F.lit(k1 + 1.0))


def _block_best(top_k: int):
    """Scores the questions of a block against the postings of a block, keeping the ``top_k`` best of each."""
    def run(asked: pd.DataFrame, post: pd.DataFrame) -> pd.DataFrame:
        nothing = pd.DataFrame({"query_id": [], "chunk_id": [], "score": []}).astype(
            {"query_id": "int64", "chunk_id": "int64", "score": "float64"})
        if asked.empty or post.empty:
            return nothing
        ids, place = np.unique(post["chunk_id"].to_numpy(), return_inverse=True)
        number, terms = pd.factorize(post["term"])
        order = np.argsort(number, kind="stable")
        starts = np.searchsorted(number[order], np.arange(len(terms) + 1))
        place, weight = place[order], post["weight"].to_numpy()[order]
        asked = (asked.assign(number=pd.Index(terms).get_indexer(asked["term"])).query("number >= 0")
                 .sort_values(["query_id", "number"]))
        if asked.empty:
            return nothing
        questions, first = np.unique(asked["query_id"].to_numpy(), return_index=True)
        held, times = asked["number"].to_numpy(), asked["m"].to_numpy()
        found, scores = [], []
        for a, z in zip(first, [*first[1:], len(asked)]):
            score = np.zeros(len(ids))
            for t, m in zip(held[a:z], times[a:z]):
                some = slice(starts[t], starts[t + 1])
                score[place[some]] += m * weight[some]  # a chunk holds a term once
            least = -kth_smallest_bound(-score[None], min(top_k, len(ids)))[0]
            near = np.flatnonzero((score > 0) & (score >= least - 1e-8))
            best = near[np.lexsort((near, -np.round(score[near], RANK_PLACES)))[:top_k]]
            found.append(best)
            scores.append(score[best])
        return pd.DataFrame({"query_id": np.repeat(questions, [len(x) for x in found]),
                             "chunk_id": ids[np.concatenate(found)], "score": np.concatenate(scores)})

    return run


def bm25_best_scores(qterms: DataFrame, index: LexicalIndex, top_k: int, k1: float = K1, b: float = B,
                     posting_block: int = POSTING_BLOCK, term_block: int = TERM_BLOCK) -> DataFrame:
    """Exact scores of the chunks that can be among a question's ``top_k`` best.

    Common words meet most chunks of a collection, so pairs of question and chunk are never rows here.
    Questions and postings are cut into blocks of bounded size; each pair of blocks
    is scored in one task, which gives only its ``top_k`` best chunks of every question.
    """
    scope = list(index.scope)
    # The question side is written once so that tokenising, stemming and the statistics
    # joins are not repeated for each branch.
    asked = cut_lineage(_question_term_bounds(qterms, index, k1))
    terms = asked.select(*scope, "term", "idf", "avg_dl").distinct().withColumn("m", F.lit(1))
    weight = _token_weight(F.col("tf").cast("double"), F.col("dl"), k1, b)
    post = index.postings.join(terms, [*scope, "term"], "inner").select(
        *scope, "chunk_id", "term", weight.alias("weight"))
    asked = asked.select(*scope, "query_id", "term", "m")
    schema = "query_id long, chunk_id long, score double"
    if not scope:
        return search_all_blocks(asked, post, posting_block, term_block, _block_best(top_k), schema)
    q, c = with_blocks(asked, post, scope, posting_block, term_block)
    keys = [*scope, "_qblock", "_cblock"]
    return q.groupBy(*keys).cogroup(c.groupBy(*keys)).applyInPandas(_block_best(top_k), schema)


def bm25_scores_within(qterms: DataFrame, index: LexicalIndex, top_k: int, k1: float = K1, b: float = B,
                       large: int = LARGE_SCOPE) -> DataFrame:
    """Exact scores of the chunks that can be among a question's ``top_k`` best, for scopes of very different size.

    Most filings are short, and a join scores them all at once.  In scopes of ``large`` or more postings the pairs of
    question and chunk would grow with the square of their size, so these are scored in blocks.
    """
    scope = list(index.scope)
    sizes = index.postings.groupBy(*scope).agg(F.count("*").alias("_n"))
    wide = stored(sizes.where(F.col("_n") >= large).select(*scope), "large_scopes")
    if wide.isEmpty():
        return bm25_scores(qterms, index, k1, b)
    return bm25_scores(qterms.join(wide, scope, "left_anti"), index, k1, b).unionByName(
        bm25_best_scores(qterms.join(wide, scope, "left_semi"), index, top_k, k1, b))


def _token_weight(tf: Column, dl: Column, k1: float, b: float) -> Column:
    """What ``m`` occurrences of a term in the question add to the score of a chunk."""
    norm = F.lit(k1) * (F.lit(1.0 - b) + F.lit(b) * F.try_divide(dl, F.col("avg_dl")))
    return F.col("m") * F.col("idf") * tf * F.lit(k1 + 1.0) / (tf + norm)


def promising_blocks(bounds: DataFrame, index: LexicalIndex, top_k: int, k1: float = K1,
                     b: float = B) -> tuple[DataFrame, DataFrame]:
    """Blocks of ids that may hold a question's best chunks: (those scored first with their scores, the rest).

    The bounds of a question's terms in a block add up to what its chunks can reach.  The chunks of
    the ``top_k`` highest blocks are scored, and their ``top_k``-th best score is a threshold that
    rules out most of the others unread.
    """
    scope = list(index.scope)
    heads = index.blocks.select(*scope, "term", "block", "max_tf", "min_dl")
    most = _token_weight(F.col("max_tf").cast("double"), F.col("min_dl"), k1, b)
    # a chunk is in one of several blocks with the same number, so the highest of them counts
    reach = stored(bounds.join(heads, [*scope, "term"], "inner").groupBy("query_id", "term", "block")
                   .agg(F.max(most).alias("_most")).groupBy("query_id", "block")
                   .agg(F.sum("_most").alias("reach")), "block_bounds")
    first = top_k_by(reach, top_k, [F.col("reach").desc(), F.col("block").asc()], rank="_n")
    first = stored(first.select("query_id", "block"), "first_blocks")
    scores = stored(_score_blocks(first, bounds, index, k1, b), "first_scores")
    kth = top_k_by(scores, top_k, [F.col("score").desc()], rank="_n").where(F.col("_n") == top_k)
    rest = (reach.join(first, ["query_id", "block"], "left_anti")
            .join(kth.select("query_id", F.col("score").alias("_kth")), "query_id", "left")
            .where(F.col("reach") >= F.coalesce(F.col("_kth"), F.lit(0.0)) - F.lit(1e-6)))
    return scores, rest.select("query_id", "block")


def _score_blocks(wanted: DataFrame, bounds: DataFrame, index: LexicalIndex, k1: float, b: float) -> DataFrame:
    """BM25 of the chunks in the ``wanted`` blocks (query_id, block) that hold a term of the question."""
    scope = list(index.scope)
    hits = (wanted.join(bounds, "query_id", "inner")
            .join(index.blocks.select(*scope, "term", "block", "chunks"), [*scope, "term", "block"], "inner")
            .select("query_id", "m", "idf", "avg_dl", F.inline("chunks")))
    return hits.groupBy("query_id", "chunk_id").agg(
        F.sum(_token_weight(F.col("tf").cast("double"), F.col("dl"), k1, b)).alias("score"))


def bm25_scores_by_block(qterms: DataFrame, index: LexicalIndex, top_k: int, k1: float = K1,
                         b: float = B) -> DataFrame:
    """Exact scores of every chunk that can reach a question's top ``top_k``, from a stored index."""
    bounds = cut_lineage(_question_term_bounds(qterms, index, k1))
    scores, rest = promising_blocks(bounds, index, top_k, k1, b)
    return scores.unionByName(_score_blocks(rest, bounds, index, k1, b))


def bm25_topk(questions: DataFrame, chunks: DataFrame, index: LexicalIndex, top_k: int = 10,
              k1: float = K1, b: float = B, text: str = "query", prune: bool = False) -> DataFrame:
    """Each question's ``top_k`` chunks of its scope by BM25, filled with zero-score chunks.

    Ranking is by score rounded to 9 places (descending), then chunk id.  When
    fewer than ``top_k`` chunks match, the scope's lowest-id chunks follow at
    score 0.  Only the matches' own top ``top_k`` and ``top_k`` fill candidates per
    question take part in the final ranking, which equals ranking every chunk.

    With ``prune`` the matches come from :func:`bm25_scores_by_block` if the index is a stored one
    and from :func:`bm25_best_scores` if not, otherwise from :func:`bm25_scores_within`, or the single
    join of :func:`bm25_scores` without a scope; all give the same ranking.
    Prune corpus-wide searches, where common words meet most chunks.
    """
    scope = list(index.scope)
    qterms = question_terms(questions, scope, index.stemmer, text)
    if prune:
        pruned = bm25_best_scores if index.blocks is None else bm25_scores_by_block
        scores = pruned(qterms, index, top_k, k1, b)
    else:
        scores = bm25_scores_within(qterms, index, top_k, k1, b) if scope else bm25_scores(qterms, index, k1, b)
    order = [F.round("score", RANK_PLACES).desc(), F.col("chunk_id").asc()]
    matched = top_k_by(scores, top_k, order).drop("rank")
    fill = first_chunks(chunks, top_k, scope)
    qs = questions.select("query_id", *scope)
    padded = _join_scope(qs, fill, scope).select("query_id", "chunk_id", F.lit(0.0).alias("score"))
    cand = (matched.unionByName(padded)
            .groupBy("query_id", "chunk_id").agg(F.max("score").alias("score")))
    return top_k_by(cand, top_k, order).select("query_id", "rank", "chunk_id", "score")


def bm25_search(questions: DataFrame, chunks: DataFrame, top_k: int = 10,
                scope: Sequence[str] = DEFAULT_SCOPE, stemmer: str | None = "english",
                k1: float = K1, b: float = B, prune: bool = False) -> DataFrame:
    """Build the index of ``chunks`` and return :func:`bm25_topk` for ``questions``."""
    index = build_index(chunks, scope, stemmer)
    return bm25_topk(questions, chunks, index, top_k, k1, b, prune=prune)
