"""Column expressions for parsing amounts and scoring extracted answers.

All of them are built-in Spark expressions, so scoring stays inside whole-stage
code generation and never leaves the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from docsift.functions.text import norm_text

# Characters removed before an amount is parsed: comma, dollar sign, percent sign.
AMOUNT_NOISE = ",$%"
# The first number of an amount: optional ASCII minus, ASCII digits, optional point,
# then any ASCII digits.
FIRST_NUMBER = r"-?[0-9]+\.?[0-9]*"
# Relative tolerance that earns half credit for a numeric answer.
NUMERIC_TOLERANCE = 0.05


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def normalize_numeric(value: str | Column) -> Column:
    """First number of an amount string as a double, or null if it has none.

    Commas, ``$`` and ``%`` are deleted first; words such as ``million`` do not
    scale the value, and accounting parentheses or a U+2212 minus do not negate it.
    """
    cleaned = F.translate(_col(value), AMOUNT_NOISE, "")
    number = F.regexp_extract(cleaned, FIRST_NUMBER, 0)
    return F.when(number != "", number.try_cast("double"))


def score_numeric(expected: str | Column, extracted: str | Column,
                  tolerance: float = NUMERIC_TOLERANCE) -> Column:
    """1.0 for equal amounts, 0.5 within ``tolerance`` of the expected amount, else 0.0.

    The error is relative to the expected amount and the bound is inclusive; an
    expected 0 needs an exact 0, and an unparsable side scores 0.
    """
    e = normalize_numeric(expected)
    x = normalize_numeric(extracted)
    return numeric_score_of(e, x, tolerance)


def numeric_score_of(e: Column, x: Column, tolerance: float = NUMERIC_TOLERANCE) -> Column:
    """Numeric score of two already parsed amounts."""
    return (
        F.when(e.isNull() | x.isNull(), F.lit(0.0))
        .when(e == x, F.lit(1.0))
        .when((e != 0) & (F.abs(e - x) / F.abs(e) <= F.lit(float(tolerance))), F.lit(0.5))
        .otherwise(F.lit(0.0))
    )


def score_categorical(expected: str | Column, extracted: str | Column) -> Column:
    """1.0 when equal after stripping and lower-casing, 0.5 if either contains the other.

    An empty answer is contained in every expected value and so earns 0.5; a null
    side scores 0.
    """
    e = norm_text(expected)
    x = norm_text(extracted)
    return (
        F.when(e.isNull() | x.isNull(), F.lit(0.0))
        .when(e == x, F.lit(1.0))
        .when(F.contains(e, x) | F.contains(x, e), F.lit(0.5))
        .otherwise(F.lit(0.0))
    )


def score_status(score: str | Column) -> Column:
    """``PASS`` for a full match, ``PARTIAL`` for partial credit, otherwise ``FAIL``."""
    s = _col(score)
    return F.when(s == 1.0, "PASS").when(s > 0.0, "PARTIAL").otherwise("FAIL")


def round_half_away(x: str | Column, places: int) -> Column:
    """Round to ``places`` decimals, halves away from zero (Spark's ``round``)."""
    return F.round(_col(x), places)
