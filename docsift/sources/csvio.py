"""Question files written as quoted CSV with a header row."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from docsift.sources.tables import QUESTIONS_SCHEMA


def read_questions_csv(spark: SparkSession, path: str,
                       schema: T.StructType = QUESTIONS_SCHEMA) -> DataFrame:
    """Read questions from quoted CSV, keeping commas, quotes and line breaks in fields.

    Inner quotes are doubled (``escape='"'``) and quoted fields may span lines
    (``multiLine``).  Line breaks inside fields stay as written, whether rows end in LF or
    CR LF.  An empty field reads as the empty string, never as null.
    """
    df = (spark.read.schema(schema)
          .option("header", True)
          .option("quote", '"')
          .option("escape", '"')
          .option("multiLine", True)
          .option("lineSep", "\n")
          .option("mode", "FAILFAST")
          .csv(path))
    strings = [f.name for f in schema.fields if isinstance(f.dataType, T.StringType)]
    return df.select(*[F.coalesce(F.col(c), F.lit("")).alias(c) if c in strings else F.col(c)
                       for c in df.columns])
