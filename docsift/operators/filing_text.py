"""Texts of raw filings: cleaning before chunking, and line-by-line changes between years."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from docsift.functions.text import WS_CLASS_BODY, strip_ws
from docsift.operators.sections import section_unpivot
from docsift.sources.storage import stored
from docsift.sources.tables import one_row_per_key

# White space other than tabs and line ends.
BLANK = "[" + WS_CLASS_BODY.removeprefix(r"\t\n") + "]"
# Lines that say that a section has nothing to report.
FILLERS = ("none", "not applicable")


def _replace(text: Column, pattern: str, by: str) -> Column:
    return F.regexp_replace(text, F.lit(pattern), F.lit(by))


def clean_text(text: str | Column) -> Column:
    """One kind of line end, minus sign and space; no space around lines, no repeated empty lines.

    Tabs stay, as they divide the cells of tables.  Cleaning a cleaned text changes nothing.
    """
    t = F.col(text) if isinstance(text, str) else text
    t = F.translate(_replace(t, "\r\n?", "\n"), "−", "-")
    t = _replace(_replace(t, BLANK + "+", " "), r"(?<![^\t\n]) | (?![^\t\n])", "")
    t = _replace(t, r"(?<![^\n])\t++(?![^\n])", "")
    return _replace(_replace(t, r"\n{3,}", "\n\n"), r"\A\n+|\n+\z", "")


def clean_filings(filings: DataFrame, form_sections: DataFrame) -> DataFrame:
    """Every filing's cleaned sections that say something, one row each; repeated filings count once.

    A section says nothing if all it holds is its own heading (``ITEM 1A. TITLE`` as registered in
    ``form_sections``), empty lines and lines such as ``None.``
    """
    headings = form_sections.groupBy("section").agg(F.collect_set(
        F.lower(F.concat(F.lit("ITEM "), "item", F.lit(". "), _replace(F.col("title"), r"[.:]\z", "")))
    ).alias("headings"))
    sections = (section_unpivot(one_row_per_key(filings, "filename"))
                .withColumn("section_text", clean_text("section_text"))
                .join(F.broadcast(headings), "section", "left"))  # one row per form item
    lines = F.split("section_text", "\n")
    headed = F.coalesce(F.array_contains("headings", F.lower(_replace(lines[0], r"[.:]\z", ""))), F.lit(False))
    body = F.slice(lines, F.when(headed, 2).otherwise(1), F.size(lines))
    says = F.exists(body, lambda line: (line != "") & ~F.lower(_replace(line, r"\.\z", "")).isin(*FILLERS))
    return sections.where(says).select("cik", "filename", "year", "section", "section_text")


def filing_changes(filings: DataFrame) -> DataFrame:
    """Lines whose number in a section differs from the company's filing of the year before.

    The year before is the latest earlier one with a filing.  Every line is counted for its own
    year and, as the number before, for the next one, so that one aggregate compares the two.
    """
    by_year = Window.partitionBy("cik").orderBy("year")
    years = stored(filings.where("cik IS NOT NULL AND year IS NOT NULL").select("cik", "year").distinct()
                   .withColumn("previous_year", F.lag("year").over(by_year))
                   .withColumn("next_year", F.lead("year").over(by_year)), "filing_years")
    lines = (section_unpivot(one_row_per_key(filings, "filename"))
             .select("cik", "year", "section", F.explode(F.split("section_text", "\n")).alias("line"))
             .withColumn("line", strip_ws("line")).where("line <> ''"))
    roles = F.array(F.struct(F.col("year").alias("year"), F.col("previous_year").alias("previous_year"),
                             F.lit(0).alias("before"), F.lit(1).alias("now")),
                    F.struct(F.col("next_year").alias("year"), F.col("year").alias("previous_year"),
                             F.lit(1).alias("before"), F.lit(0).alias("now")))
    counted = (lines.join(years, ["cik", "year"])
               .select("cik", "section", "line", F.inline(roles))
               .where("year IS NOT NULL AND previous_year IS NOT NULL")
               .groupBy("cik", "year", "previous_year", "section", "line")
               .agg(F.sum("before").alias("count_before"), F.sum("now").alias("count_now")))
    return counted.where("count_before <> count_now")
