"""Table-level keyword-index and BM25 jobs over a chunk collection and its questions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docsift.operators import lexical as lx
from docsift.operators import sketches
from docsift.sources import tables as tb
from docsift.sources.storage import scratch_path

SCOPE = ("cik", "year")

# Tokens and per-scope statistics without stemming, written for DuckDB: the token
# pattern is the complement of Python's 29 white-space characters.
_NON_WS = (r"[^\t\n\x{0B}\f\r \x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}"
           r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+")

TOKENIZE_SQL = f"""
SELECT chunk_id, regexp_extract_all(lower(coalesce(chunk_text, '')), '{_NON_WS}') AS tokens
FROM (SELECT DISTINCT chunk_id, chunk_text FROM filing_chunks)"""

CORPUS_STATS_SQL = f"""
WITH c AS (SELECT DISTINCT chunk_id, cik, year, chunk_text FROM filing_chunks)
SELECT cik, year, count(*)::BIGINT AS n_chunks,
       avg(len(regexp_extract_all(lower(coalesce(chunk_text, '')), '{_NON_WS}'))) AS avg_dl
FROM c GROUP BY cik, year"""


def _chunks(spark: SparkSession, root: str) -> DataFrame:
    return tb.chunks(spark, root)


def tokenize_job(spark: SparkSession, root: str) -> DataFrame:
    """Lower-cased, white-space-separated tokens of every distinct chunk."""
    return lx.chunk_tokens(_chunks(spark, root), ()).select("chunk_id", "tokens")


def stem_vocabulary_job(spark: SparkSession, root: str) -> DataFrame:
    """Porter2 stem of every distinct token of chunk texts and questions."""
    words = (lx.words_of(tb.distinct_chunks(_chunks(spark, root)), "chunk_text")
             .unionByName(lx.words_of(tb.questions(spark, root), "query")))
    return lx.stem_vocabulary(words)


def term_frequency_job(spark: SparkSession, root: str, stemmer: str | None = "english") -> DataFrame:
    """Keyword postings: per chunk and term, its count and the chunk's token count."""
    return lx.postings(_chunks(spark, root), (), stemmer).select("chunk_id", "term", "tf", "dl")


def doc_frequency_job(spark: SparkSession, root: str) -> DataFrame:
    """Distinct chunks holding each term, per filing scope."""
    return lx.doc_frequency(lx.postings(_chunks(spark, root), SCOPE), SCOPE)


def corpus_stats_job(spark: SparkSession, root: str) -> DataFrame:
    """Chunk count and mean token count per filing scope."""
    return lx.corpus_stats(_chunks(spark, root), SCOPE)


def term_idf_job(spark: SparkSession, root: str) -> DataFrame:
    """BM25 inverse document frequency of every term per filing scope."""
    index = lx.build_index(_chunks(spark, root), SCOPE)
    return index.term_stats.select(*SCOPE, "term", "idf")


def term_match_job(spark: SparkSession, root: str) -> DataFrame:
    """Question tokens paired with the chunks of their filing that hold the same term."""
    index = lx.build_index(_chunks(spark, root), SCOPE)
    qterms = lx.question_terms(tb.questions(spark, root), SCOPE)
    return lx.term_match(qterms, index)


def bm25_score_job(spark: SparkSession, root: str) -> DataFrame:
    """BM25 score of every question and chunk of its filing sharing a term."""
    index = lx.build_index(_chunks(spark, root), SCOPE)
    qterms = lx.question_terms(tb.questions(spark, root), SCOPE)
    return lx.bm25_scores(qterms, index)


def bm25_topk_job(spark: SparkSession, root: str, top_k: int = 10) -> DataFrame:
    """Top chunks of each question's own filing by BM25, zero-score filled."""
    chunks = _chunks(spark, root)
    return lx.bm25_search(tb.questions(spark, root), chunks, top_k, SCOPE)


def corpus_bm25_search_job(spark: SparkSession, root: str, top_k: int = 10) -> DataFrame:
    """Top chunks of the whole corpus for every question by BM25."""
    chunks = _chunks(spark, root)
    return lx.bm25_search(tb.questions(spark, root), chunks, top_k, (), prune=True)


def write_index(index: lx.LexicalIndex, path: str) -> None:
    """Store the index under ``path``, its postings in blocks, replacing an earlier index there."""
    blocks = lx.posting_blocks(index.postings, index.scope)
    blocks.write.mode("overwrite").parquet(f"{path}/blocks")
    index.term_stats.write.mode("overwrite").parquet(f"{path}/term_stats")
    index.corpus_stats.write.mode("overwrite").parquet(f"{path}/corpus_stats")


def read_index(spark: SparkSession, path: str, scope=SCOPE, stemmer="english") -> lx.LexicalIndex:
    blocks = spark.read.parquet(f"{path}/blocks")
    return lx.LexicalIndex(lx.postings_of_blocks(blocks, scope),
                           spark.read.parquet(f"{path}/term_stats"),
                           spark.read.parquet(f"{path}/corpus_stats"), tuple(scope), stemmer, blocks)


def index_rows(index: lx.LexicalIndex) -> DataFrame:
    """One row per chunk and term, with the term's document frequency and its scope's figures."""
    joined = (index.postings
              .join(index.term_stats.select(*SCOPE, "term", "df"), [*SCOPE, "term"], "inner")
              .join(index.corpus_stats, list(SCOPE), "inner"))
    return joined.select(*SCOPE, "chunk_id", "term", "tf", "dl", "df", "n_chunks", "avg_dl")


def index_collection_job(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """Build and store the keyword index of the chunk collection; return its postings view.

    One row per chunk and term with the term's document frequency and the scope's
    chunk count and mean length, read back from the stored tables.
    """
    out = path or scratch_path(spark, "keyword_index")
    write_index(lx.build_index(_chunks(spark, root), SCOPE), out)
    return index_rows(read_index(spark, out))


def approx_distinct_terms_job(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct terms per filing scope from a fixed-memory sketch."""
    post = lx.postings(_chunks(spark, root), SCOPE)
    return sketches.approx_distinct(post, list(SCOPE), "term", "approx_terms")


def approx_chunk_length_quantiles_job(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median and 90th percentile of chunk token counts per section."""
    toks = lx.chunk_tokens(_chunks(spark, root), ("section",))
    q = sketches.approx_quantiles(toks, ["section"], "dl", [0.5, 0.9])
    return q.select("section", "n",
                    F.col("q")[0].cast("long").alias("p50"),
                    F.col("q")[1].cast("long").alias("p90")).withColumnRenamed("n", "n_chunks")
