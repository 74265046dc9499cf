"""Table-level embedding, vector-check and nearest-neighbour jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from docsift.operators import dense as dn
from docsift.operators import validation as va
from docsift.sources import tables as tb

SCOPE = ("cik", "year")


def _question_vectors(spark: SparkSession, root: str, scope=SCOPE) -> DataFrame:
    return dn.question_vectors(tb.questions(spark, root), tb.query_vectors(spark, root), scope)


def dense_knn_job(spark: SparkSession, root: str, n: int = 10) -> DataFrame:
    """Exact nearest chunks of each question's own filing by its stored vector."""
    return dn.exact_knn(_question_vectors(spark, root), tb.chunks(spark, root), n, SCOPE)


def corpus_dense_knn_job(spark: SparkSession, root: str, n: int = 10) -> DataFrame:
    """Exact nearest chunks of the whole corpus for every stored question vector."""
    qv = tb.distinct_query_vectors(tb.query_vectors(spark, root)).select("query_id", "embedding")
    return dn.exact_knn(qv, tb.chunks(spark, root), n, ())


def approx_dense_knn_job(spark: SparkSession, root: str, n: int = 10) -> DataFrame:
    """Approximate corpus-wide nearest chunks through an inverted-file index."""
    qv = tb.distinct_query_vectors(tb.query_vectors(spark, root)).select("query_id", "embedding")
    return dn.approx_knn(qv, tb.chunks(spark, root), n)


def embed_chunks_job(spark: SparkSession, root: str) -> DataFrame:
    """Every distinct chunk with a fresh vector from the encoder (stand-in by default)."""
    chunks = tb.distinct_chunks(tb.chunks(spark, root)).drop("embedding")
    return dn.embed(chunks, "chunk_text")


def embed_questions_job(spark: SparkSession, root: str) -> DataFrame:
    """Every labelled question with a vector from the same encoder as the chunks."""
    return dn.embed(tb.questions(spark, root), "query")


def vector_validation_job(spark: SparkSession, root: str) -> DataFrame:
    """First problem, if any, of every stored chunk and question vector."""
    return va.vector_validation(tb.chunks(spark, root), tb.query_vectors(spark, root))
