"""Sections and chunks: select, unpivot, filter, chunk and number filing sections.

Wide filings become one row per section with ``unpivot`` (a single ``Expand``,
not a union of per-section scans); non-empty texts are cut into overlapping
chunks by a vectorised UDF exploded inline; chunks get gapless ids per scope from
a distributed prefix sum over per-section chunk counts, so no window ever holds a
whole scope or corpus.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from docsift.functions.chunker import split_text, split_text_and_tables
from docsift.sources.storage import cut_lineage
from docsift.sources.tables import FILING_KEYS, one_row_per_key

SECTION_PREFIX = "section_"


def section_columns(df: DataFrame, sections: Sequence[str] | None = None) -> list[str]:
    """Requested section columns present in ``df``, in the table's column order.

    ``None`` selects every column whose name starts with ``section_``.  Unknown
    names are skipped; if none remain a ``ValueError`` is raised.
    """
    if sections is None:
        chosen = [c for c in df.columns if c.startswith(SECTION_PREFIX)]
    else:
        wanted = set(sections)
        chosen = [c for c in df.columns if c in wanted]
    if not chosen:
        raise ValueError(f"no section columns found among {list(sections or [])!r}")
    return chosen


def section_select(df: DataFrame, sections: Sequence[str] | None = None,
                   keys: Sequence[str] = FILING_KEYS) -> DataFrame:
    """Keys and the selected section columns, values unchanged."""
    return df.select(*keys, *section_columns(df, sections))


def section_unpivot(df: DataFrame, sections: Sequence[str] | None = None,
                    keys: Sequence[str] = FILING_KEYS) -> DataFrame:
    """One row per filing and section: ``(*keys, section, section_text)``, nulls included."""
    cols = section_columns(df, sections)
    return df.unpivot(list(keys), cols, "section", "section_text")


def nonempty_sections(long: DataFrame) -> DataFrame:
    """Sections whose text is neither null nor empty (white-space-only texts are kept)."""
    return long.where(F.col("section_text").isNotNull() & (F.length("section_text") > 0))


def _few_texts(batches: Iterator[pd.Series], size: int = 64) -> Iterator[pd.Series]:
    """``size`` texts at a time: sections are long, and their chunks take several times their memory."""
    for batch in batches:
        for at in range(0, len(batch), size):
            yield batch.iloc[at:at + size]


def _chunker_udf(chunk_size: int, chunk_overlap: int):
    if chunk_overlap > chunk_size:
        raise ValueError(f"chunk_overlap {chunk_overlap} is larger than chunk_size {chunk_size}")

    @F.pandas_udf(T.ArrayType(T.StringType()))
    def chunk_texts(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in _few_texts(batches):
            yield texts.map(lambda t: split_text(t, chunk_size, chunk_overlap))

    return chunk_texts


def _dealt(long: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Sections dealt out to all tasks.  One task often reads a whole file of filings, and cutting their texts,
    like embedding the chunks afterwards, takes far longer than reading or moving them."""
    return long.repartition(*keys, "section")


def chunk_sections(long: DataFrame, chunk_size: int = 500, chunk_overlap: int = 100,
                   keys: Sequence[str] = FILING_KEYS) -> DataFrame:
    """Cut every section text into chunks: ``(*keys, section, chunk_pos, chunk_text)``.

    ``chunk_pos`` is the 0-based position within the section; duplicates are kept.
    The UDF is applied inside ``posexplode`` so that it runs once per section.
    """
    chunker = _chunker_udf(chunk_size, chunk_overlap)
    return _dealt(long, keys).select(
        *keys, "section",
        F.posexplode(chunker(F.col("section_text"))).alias("chunk_pos", "chunk_text"),
    ).withColumn("chunk_pos", F.col("chunk_pos").cast("int"))


def table_aware_chunks(long: DataFrame, chunk_size: int = 500, chunk_overlap: int = 100,
                       keys: Sequence[str] = FILING_KEYS) -> DataFrame:
    """Like :func:`chunk_sections`, but table rows are never cut and each piece of a table keeps
    its header line: ``(*keys, section, chunk_pos, is_table, chunk_text)``."""
    if chunk_overlap > chunk_size:
        raise ValueError(f"chunk_overlap {chunk_overlap} is larger than chunk_size {chunk_size}")

    @F.pandas_udf("array<struct<is_table: boolean, chunk_text: string>>")
    def chunk_texts(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in _few_texts(batches):
            yield texts.map(lambda t: [{"is_table": table, "chunk_text": chunk} for table, chunk
                                       in split_text_and_tables(t, chunk_size, chunk_overlap)])

    return (_dealt(long, keys)
            .select(*keys, "section",
                    F.posexplode(chunk_texts("section_text")).alias("chunk_pos", "_chunk"))
            .select(*keys, "section", F.col("chunk_pos").cast("int").alias("chunk_pos"), "_chunk.*"))


def filing_chunks(filings: DataFrame, chunk_size: int = 500, chunk_overlap: int = 100) -> DataFrame:
    """Chunks of every non-empty section of each distinct filing (a repeated filing once)."""
    return chunk_sections(nonempty_sections(section_unpivot(one_row_per_key(filings, "filename"))),
                          chunk_size, chunk_overlap)


def exclusive_prefix_sum(df: DataFrame, order: Sequence[str], value: str, out: str,
                         partitions: int | None = None) -> DataFrame:
    """Add ``out``: the sum of ``value`` over all rows before each row in ``order``.

    Distributed scan: range-partition by ``order``, take running sums within each
    partition, and add the totals of earlier partitions (one row per partition,
    broadcast).  ``order`` must identify rows uniquely.  The ranges are written once, since
    both the sums and the totals must see the same ones.
    """
    n = partitions or max(1, df.sparkSession.sparkContext.defaultParallelism)
    ranged = cut_lineage(df.repartitionByRange(n, *order).withColumn("_pid", F.spark_partition_id()))
    before = Window.partitionBy("_pid").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    local = ranged.withColumn("_local", F.coalesce(F.sum(value).over(before), F.lit(0)))
    totals = ranged.groupBy("_pid").agg(F.sum(value).alias("_total"))
    earlier = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    bases = totals.select("_pid", F.coalesce(F.sum("_total").over(earlier), F.lit(0)).alias("_base"))
    joined = local.join(F.broadcast(bases), "_pid", "inner")
    return joined.withColumn(out, (F.col("_base") + F.col("_local")).cast("long")).drop(
        "_pid", "_local", "_base")


def chunk_ids(chunks: DataFrame, scope: Sequence[str] = ("cik", "year")) -> DataFrame:
    """Add ``chunk_id``: 0-based and gapless within each scope.

    Order is filename, then section name as a string (``section_1`` <
    ``section_10`` < ``section_1A`` < ``section_2``), then ``chunk_pos``.  Ids depend
    only on the scope's own chunks, so adding other scopes leaves them unchanged.
    """
    scope = list(scope)
    keys = scope + [k for k in ("filename", "section") if k not in scope]
    per_section = chunks.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
    offsets = exclusive_prefix_sum(per_section, keys, "_n", "_start")
    if scope:
        first = offsets.groupBy(*scope).agg(F.min("_start").alias("_scope_start"))
        offsets = offsets.join(first, scope, "inner").withColumn(
            "_start", F.col("_start") - F.col("_scope_start"))
    offsets = offsets.select(*keys, "_start")
    joined = chunks.join(offsets, keys, "inner")
    return joined.withColumn("chunk_id", (F.col("_start") + F.col("chunk_pos")).cast("long")).drop("_start")


def chunk_size_profile(chunks: DataFrame) -> DataFrame:
    """Per filing and section: number of chunks, longest chunk and total length."""
    return chunks.groupBy("filename", "section").agg(
        F.count(F.lit(1)).alias("n_chunks"),
        F.max(F.length("chunk_text")).cast("int").alias("max_len"),
        F.sum(F.length("chunk_text")).cast("long").alias("total_len"),
    )
