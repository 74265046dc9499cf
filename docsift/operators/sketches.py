"""Fixed-memory sketches: distinct counts (HyperLogLog++) and quantiles (Greenwald-Khanna).

Both are Spark's built-in aggregates, which never hold a group's values.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def approx_distinct(df: DataFrame, by: Sequence[str], value: str, name: str,
                    rsd: float = 0.01) -> DataFrame:
    """Estimated number of distinct ``value`` per group, relative standard error ``rsd``.

    A sketch takes about 10 KB, so rows are brought to their group first: a task then holds the sketches
    of its own groups instead of one for every group it meets.
    """
    return df.select(*by, value).repartition(*by).groupBy(*by).agg(F.approx_count_distinct(value, rsd).cast("long").alias(name))


def approx_quantiles(df: DataFrame, by: Sequence[str], value: str, probs: Sequence[float],
                     accuracy: int = 10000) -> DataFrame:
    """Per group: row count ``n`` and approximate quantiles ``q`` (rank error 1/accuracy)."""
    return df.groupBy(*by).agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx(value, list(probs), accuracy).alias("q"),
    )
