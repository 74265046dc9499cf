"""Scans of the raw filing corpus.

Filings are wide records: ``cik``, ``filename``, ``year``, ``split`` and the 20
``section_*`` texts, all strings.  Filters compare strings exactly and are
plain column predicates, so Catalyst pushes them into the Parquet scan (and
prunes ``year=``/``split=`` directories when the corpus is laid out that way).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docsift.sources.tables import FILINGS_SCHEMA


def scan_filings(spark: SparkSession, path: str, years: Sequence[str] | None = None,
                 split: str | None = "train", cik: str | None = None,
                 fmt: str = "parquet") -> DataFrame:
    """Load filings with the declared all-string schema, filtered by year, split and company.

    ``years=None`` keeps every year, ``split=None`` every split and ``cik=None``
    every company.  Values are returned unchanged: nulls stay null and nothing is
    trimmed or converted.  ``fmt`` may be ``parquet`` or ``json`` (JSON Lines).
    """
    reader = spark.read.schema(FILINGS_SCHEMA)
    df = reader.parquet(path) if fmt == "parquet" else reader.json(path)
    return restrict_filings(df, years, split, cik)


def restrict_filings(df: DataFrame, years: Sequence[str] | None = None,
                     split: str | None = "train", cik: str | None = None) -> DataFrame:
    """Apply the year, split and company filters of :func:`scan_filings` to a DataFrame."""
    if years is not None:
        df = df.where(F.col("year").isin([str(y) for y in years]))
    if split is not None:
        df = df.where(F.col("split") == F.lit(split))
    if cik is not None:
        df = company_filter(df, cik)
    return df


def company_filter(df: DataFrame, cik: str) -> DataFrame:
    """Filings of one company, matching its id string exactly (no trimming or numbers)."""
    return df.where(F.col("cik") == F.lit(str(cik)))
