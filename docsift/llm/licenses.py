"""Recognises licences by the digest of their normalised text."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from docsift.llm.license_texts import LICENSE_NOTICES, LICENSE_TEXTS, RESERVED, published_forms
from docsift.llm.texts import documents, plain_rows
from docsift.sources.storage import stored

# Spellings that mean the same in a licence, after punctuation has become spaces.
SAME_WORDS = [("licence", "license"), ("sub license", "sublicense"), ("non commercial", "noncommercial"),
              ("merchantibility", "merchantability"), ("favour", "favor"), ("organisation", "organization"),
              ("acknowledgement", "acknowledgment"), ("per cent", "percent"), ("https", "http")]
# Lines that only say who holds the rights, such as "Copyright (c) 2020 Someone", with an "All rights
# reserved" under them, and lines that are only a licence's title, such as "The MIT License (MIT)".
_BREAK = r"[^\p{L}\p{N}\n]*"
_TITLES = (r"(the )?(mit|isc|zlib|(new |modified |simplified )?bsd|bsd[ -][023][ -]clause|bsd zero[ -]clause)"
           r"( [\"'(\u201C](new|revised|simplified|modified)[^\n]{0,30})? licen[cs]e( \((mit|isc|expat|bsd|0bsd)\))?"
           r"|(the )?[023][ -]clause bsd licen[cs]e|(the )?unlicense|creative commons legal code|cc0 1\.0 universal"
           r"|boost software license - version 1\.0 - august 17th, 2003")
OUTER_LINES = (rf"(?im)^{_BREAK}((copyright|\(c\)|©)\s*(©|\(c\)|[0-9]|:|by\b|[\[{{<])[^\n]*"
               rf"(\n[^\p{{L}}\p{{N}}]*all rights reserved{_BREAK})?|({_TITLES}){_BREAK})$")
# The place of the holder's name in BSD licences, once punctuation is gone.
NAMED = r"neither the names? of .{1,200}? nor the names? of (its|the|their|any|other) contributors"


def canonical(text: Column) -> Column:
    """A text in the form in which licences are compared.

    Copyright and title lines go; case, punctuation, white space, equivalent spellings and the
    holder's name do not count.
    """
    plain = F.lower(F.regexp_replace(text, OUTER_LINES, " "))
    plain = F.trim(F.regexp_replace(plain, r"[^\p{L}\p{N}]+", " "))
    for spelling, usual in SAME_WORDS:
        plain = F.replace(plain, F.lit(spelling), F.lit(usual))
    return F.regexp_replace(plain, NAMED, "neither the holder nor its contributors")


def digest(text: Column) -> Column:
    return F.sha2(canonical(text).cast("binary"), 256)


def known_licenses(spark: SparkSession) -> DataFrame:
    """The built-in licences and notices as rows of license_id and text."""
    rows = [*((i, form) for i, text in LICENSE_TEXTS.items() for form in published_forms(text)),
            *LICENSE_NOTICES]
    return spark.createDataFrame(rows, "license_id string, text string")


def scan_licenses(docs: DataFrame, licenses: DataFrame, id_col: str = "doc_id",
                  text_col: str = "text") -> DataFrame:
    """Licences that documents are or state.

    Two kinds of entire text are looked up among the digests of ``licenses`` (license_id, text):
    the document as a whole, and each of its lines, where notices stand.  Licences with equal
    canonical text are one, the first by name; those without words are ignored.

    Returns for every row doc_id, license_id (of the whole text, or null), notices (sorted
    distinct licences that lines name), n_notices (lines that name one) and licensed.  Null and
    empty texts have none.  In a document that is a licence, "All rights reserved" belongs to the
    copyright lines and is no notice.  Rows that repeat are reported as often.
    """
    known = stored(plain_rows(licenses, license_id="license_id", text="text")
                   .filter(F.length(canonical(F.col("text"))) > 0)
                   .groupBy(digest(F.col("text")).alias("digest"))
                   .agg(F.min("license_id").alias("found")), "license_digests")
    rows = plain_rows(docs, doc_id=id_col, text=text_col).withColumn(
        "row", F.monotonically_increasing_id())
    # Each document's lines stay in its task up to the partial aggregate, so one row is shuffled.
    units = rows.select("row", "doc_id", F.explode(F.concat(
        F.array(F.struct(F.lit(True).alias("whole"), F.coalesce("text", F.lit("")).alias("unit"))),
        F.transform(F.split(F.coalesce("text", F.lit("")), "\n"),
                    lambda u: F.struct(F.lit(False).alias("whole"), u.alias("unit"))))).alias("u"))
    matched = units.select("row", "doc_id", "u.whole", digest(F.col("u.unit")).alias("digest")).join(
        known, "digest", "left")
    notice = F.when(~F.col("whole"), F.col("found"))
    by_row = matched.groupBy("row", "doc_id").agg(
        F.max(F.when(F.col("whole"), F.col("found"))).alias("license_id"),
        F.sort_array(F.collect_set(notice)).alias("notices"),
        F.count(notice).alias("n_notices"), F.count_if(notice == RESERVED).alias("reserved"))
    is_license = F.col("license_id").isNotNull() & (F.col("license_id") != RESERVED)
    by_row = by_row.withColumns({
        "notices": F.when(is_license, F.array_remove("notices", RESERVED)).otherwise(F.col("notices")),
        "n_notices": F.col("n_notices") - F.when(is_license, F.col("reserved")).otherwise(0)})
    return by_row.select("doc_id", "license_id", "notices", "n_notices",
                         (F.col("license_id").isNotNull() | (F.col("n_notices") > 0)).alias("licensed"))


def document_licenses(spark: SparkSession, root: str) -> DataFrame:
    """Licences stated in every document, by the built-in list."""
    return scan_licenses(documents(spark, root), known_licenses(spark))
