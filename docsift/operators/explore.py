"""Inspection operators: lines of a section, literal keyword search, field profiles, previews."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PREVIEW_CHARS = 349
SNIPPET_CHARS = 200


def line_explode(filings: DataFrame, section: str = "section_7") -> DataFrame:
    """One row per line of ``section``: ``(filename, line_pos, line_text)``.

    The text is split at every ``\\n`` (a ``\\r`` stays at the end of its line),
    empty lines included; ``line_pos`` is the 0-based position, independent of
    partitioning.  An empty text gives one empty line, a null text none.
    """
    if section not in filings.columns:
        raise ValueError(f"unknown section column {section!r}")
    lines = F.split(F.col(section), "\n", -1)
    return filings.select("filename", F.posexplode(lines).alias("line_pos", "line_text")).withColumn(
        "line_pos", F.col("line_pos").cast("int"))


def keyword_search(lines: DataFrame, keyword: str) -> DataFrame:
    """Lines containing ``keyword`` as a literal, case-sensitive substring."""
    return lines.where(F.instr(F.col("line_text"), keyword) > 0)


def column_profile(df: DataFrame, key: str = "filename") -> DataFrame:
    """Per ``key`` and field: the field name, its length and a 349-character preview.

    Rows of one key are copies and count once; they are dropped when only previews are left.
    """
    cols = df.columns
    long = df.select(F.col(key).alias("_key"), *[F.col(c).cast("string").alias(c) for c in cols])
    long = long.unpivot(["_key"], cols, "field", "value")
    return long.select(
        F.col("_key").alias(key), "field",
        F.length("value").cast("int").alias("length"),
        F.substring("value", 1, PREVIEW_CHARS).alias("preview"),
    ).dropDuplicates([key, "field"])


def preview_rows(chunks: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` chunks with the lowest ids, with 200-character snippets.

    The ids are chosen first; only the chosen chunks' snippets are read and moved.
    """
    lowest = chunks.select("chunk_id").distinct().orderBy("chunk_id").limit(n)
    snippets = chunks.select("chunk_id", "section", F.substring("chunk_text", 1, SNIPPET_CHARS).alias("snippet"))
    return snippets.join(F.broadcast(lowest), "chunk_id", "left_semi").dropDuplicates(["chunk_id"])


def duplicate_chunk_texts(chunks: DataFrame, keys: tuple[str, ...] = ()) -> DataFrame:
    """Non-empty chunk texts stored under more than one ``chunk_id``, per ``keys`` group.

    With no keys the whole collection is one group (boilerplate repeated across
    filings); with ``("filename",)`` only repeats within a filing count.  One row
    per repeated text: ids, filings and companies holding it, its lowest id (which
    identifies the text), the sections it appears in, its length and a
    200-character snippet.  Repeated rows of one chunk count once.  Only counts
    and a bounded section set are kept per text, so a line repeated in every
    filing never gathers its ids in one place; the aggregates combine map-side.
    Texts are told apart by their SHA-256 digests, so no shuffle carries whole texts.
    """
    narrow = chunks.where(F.length("chunk_text") > 0).select(
        "chunk_id", "filename", "cik", "section", *[k for k in keys if k not in ("filename", "cik", "section")],
        F.sha2("chunk_text", 256).alias("_digest"), F.length("chunk_text").cast("int").alias("text_len"),
        F.substring("chunk_text", 1, SNIPPET_CHARS).alias("snippet"))
    groups = narrow.dropDuplicates(["chunk_id"]).groupBy(*keys, "_digest", "text_len", "snippet").agg(
        F.count(F.lit(1)).alias("n_ids"),
        F.countDistinct("filename").alias("n_filings"),
        F.countDistinct("cik").alias("n_companies"),
        F.min("chunk_id").alias("first_chunk_id"),
        F.array_sort(F.collect_set("section")).alias("sections"))
    return groups.where(F.col("n_ids") > 1).select(
        *keys, "first_chunk_id", "n_ids", "n_filings", "n_companies", "sections",
        "text_len", "snippet")
