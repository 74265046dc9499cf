"""Declared schemas of the tables docsift reads, and a loader for a folder of tables.

Identifiers such as ``cik`` and ``year`` are strings in the source system and are
never inferred or converted to numbers.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from docsift.sources.storage import stored

# Suffixes of the 20 form items of an annual report, in the lexicographic order in
# which the section columns are stored: 1 10 11 12 13 14 15 1A 1B 2 3 4 5 6 7 7A 8 9 9A 9B.
SECTION_SUFFIXES = [
    "1", "10", "11", "12", "13", "14", "15", "1A", "1B", "2",
    "3", "4", "5", "6", "7", "7A", "8", "9", "9A", "9B",
]
SECTION_COLUMNS = [f"section_{s}" for s in SECTION_SUFFIXES]
FILING_KEYS = ["cik", "filename", "year"]

S = T.StringType()
FILINGS_SCHEMA = T.StructType(
    [T.StructField(c, S) for c in ["cik", "filename", "year", "split"]]
    + [T.StructField(c, S) for c in SECTION_COLUMNS]
)
EMBEDDING = T.ArrayType(T.FloatType())
CHUNKS_SCHEMA = T.StructType([
    T.StructField("chunk_id", T.LongType()),
    T.StructField("cik", S),
    T.StructField("filename", S),
    T.StructField("year", S),
    T.StructField("section", S),
    T.StructField("chunk_text", S),
    T.StructField("embedding", EMBEDDING),
])
QUESTIONS_SCHEMA = T.StructType([
    T.StructField("query_id", T.LongType()),
    T.StructField("cik", S),
    T.StructField("year", S),
    T.StructField("query", S),
    T.StructField("variable", S),
    T.StructField("expected_value", S),
])
QUERY_VECTORS_SCHEMA = T.StructType([
    T.StructField("query_id", T.LongType()),
    T.StructField("model", S),
    T.StructField("embedding", EMBEDDING),
])
RETRIEVER_RUNS_SCHEMA = T.StructType([
    T.StructField("query_id", T.LongType()),
    T.StructField("ranker", S),
    T.StructField("chunk_id", T.LongType()),
    T.StructField("rank", T.IntegerType()),
    T.StructField("score", T.DoubleType()),
])
ANSWERS_SCHEMA = T.StructType([
    T.StructField("answer_id", T.LongType()),
    T.StructField("run_id", S),
    T.StructField("query_id", T.LongType()),
    T.StructField("query", S),
    T.StructField("variable", S),
    T.StructField("expected_value", S),
    T.StructField("extracted_value", S),
    T.StructField("section", S),
    T.StructField("extracted_at", T.TimestampType()),
    T.StructField("received_at", T.TimestampType()),
])
VARIABLE_KINDS_SCHEMA = T.StructType([
    T.StructField("variable", S),
    T.StructField("kind", S),
])
FORM_SECTIONS_SCHEMA = T.StructType([
    T.StructField("section", S),
    T.StructField("item", S),
    T.StructField("title", S),
    T.StructField("stored_order", T.IntegerType()),
])
VARIABLE_SECTIONS_SCHEMA = T.StructType([
    T.StructField("variable", S),
    T.StructField("section", S),
])
EXTRACTIONS_SCHEMA = T.StructType([
    T.StructField("answer_id", T.LongType()),
    T.StructField("query", S),
    T.StructField("variable", S),
    T.StructField("expected_value", S),
    T.StructField("extracted_value", S),
    T.StructField("section", S),
])

SCHEMAS = {
    "annual_filings": FILINGS_SCHEMA,
    "filing_chunks": CHUNKS_SCHEMA,
    "ground_truth": QUESTIONS_SCHEMA,
    "query_vectors": QUERY_VECTORS_SCHEMA,
    "retriever_runs": RETRIEVER_RUNS_SCHEMA,
    "model_answers": ANSWERS_SCHEMA,
    "variable_kinds": VARIABLE_KINDS_SCHEMA,
    "form_sections": FORM_SECTIONS_SCHEMA,
    "variable_sections": VARIABLE_SECTIONS_SCHEMA,
}


def table_path(root: str, name: str) -> str:
    """Location of table ``name`` in a folder of Parquet tables."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one table of a folder with its declared schema (never inferred)."""
    reader = spark.read
    schema = SCHEMAS.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(root, name))


def filings(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "annual_filings")


def chunks(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "filing_chunks")


def questions(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "ground_truth")


def query_vectors(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "query_vectors")


def retriever_runs(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "retriever_runs")


def answers(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "model_answers")


def variable_kinds(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "variable_kinds")


# Column-metadata key on ``chunk_id`` declaring one row per chunk (see mark_distinct).
DISTINCT_MARK = "docsift.one_row_per_chunk"


def mark_distinct(chunks: DataFrame) -> DataFrame:
    """Declare that ``chunks`` already hold one row per chunk (per scope and ``chunk_id``).

    A stored collection written by the ingest jobs is such a table.  Searches and
    reports then skip the deduplicating shuffle they otherwise run on every branch
    that reads chunks.  The mark is column metadata on ``chunk_id``, so it follows
    the column through selections, filters and joins; marking a table with
    repeated rows would count those rows twice.
    """
    return chunks.withMetadata("chunk_id", {DISTINCT_MARK: True})


def is_marked_distinct(chunks: DataFrame) -> bool:
    """Whether ``chunks`` carry the mark of :func:`mark_distinct`."""
    fields = {f.name: f for f in chunks.schema.fields}
    return "chunk_id" in fields and bool(fields["chunk_id"].metadata.get(DISTINCT_MARK))


def distinct_chunks(df: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """One row per chunk; repeated rows of a chunk are exact copies.

    A chunk is ``chunk_id`` within its ``scope``: collections numbered per filing
    reuse ids across filings, so searches pass their scope here.  Tables marked
    by :func:`mark_distinct` are returned as they are.
    """
    if is_marked_distinct(df):
        return df
    return df.dropDuplicates(["chunk_id", *[c for c in scope if c != "chunk_id"]])


def one_row_per_key(df: DataFrame, key: str) -> DataFrame:
    """``df`` with the copies of repeated rows dropped, moving only rows whose key repeats.

    A first pass over the key column alone finds the keys that occur more than once.  They are
    written first, so that Spark knows how few they are and need not shuffle the others.
    """
    repeated = stored(df.groupBy(key).count().where("count > 1").select(key), "repeated_keys")
    same = df[key].eqNullSafe(repeated[key])
    return df.join(repeated, same, "left_anti").unionAll(
        df.join(repeated, same, "left_semi").dropDuplicates([key]))


def distinct_answers(df: DataFrame) -> DataFrame:
    """One row per ``answer_id``; redelivered answers are exact copies."""
    return df.dropDuplicates(["answer_id"])


def distinct_query_vectors(df: DataFrame) -> DataFrame:
    """One vector per ``query_id``; repeated rows are exact copies."""
    return df.dropDuplicates(["query_id"])
