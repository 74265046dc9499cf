"""From raw documents to packed training sequences, in five stages.

Each stage takes (spark, docs, root), where ``root`` is the folder of tables, and works on all
that its predecessor kept.  All but the last return documents with their columns unchanged.
Every row is a document of its own and is judged as one, also where rows share an id or have none.
An empty table passes through as an empty table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docsift.llm.decontamination import contamination_report
from docsift.llm.exact_dedup import mark_copies
from docsift.llm.language import predict_languages, train
from docsift.llm.packing import pack_documents
from docsift.llm.simhash import near_duplicates
from docsift.llm.texts import documents
from docsift.llm.tokens import tokenizer_file
from docsift.sources.storage import scratch_path, stored, with_row_key
from docsift.sources.tables import table_path


ROW = "docsift_row"


def texts_by_row(rows: DataFrame) -> DataFrame:
    """The texts of ``rows``, each known by its row key where operators expect a document's id."""
    return rows.select(F.col(ROW).alias("doc_id"), "text")


def without(rows: DataFrame, rejected: DataFrame) -> DataFrame:
    """``rows`` without those whose keys are the doc_id of ``rejected``, and without the key.

    The rejected keys are written first, so that Spark knows their size when it picks the join
    and need not shuffle the texts to drop a few documents.
    """
    out = stored(rejected.select(F.col("doc_id").alias(ROW)), "rejected")
    return rows.join(out, ROW, "left_anti").select([c for c in rows.columns if c != ROW])


def first_of_each(rows: DataFrame, groups: DataFrame) -> DataFrame:
    """``rows`` with one row of each group, that of the smallest doc_id, and without the key.

    ``groups`` has the row key as doc_id, and group.  A row without an id stays only where its
    group has no other.
    """
    members = stored(groups.withColumnRenamed("doc_id", ROW).join(rows.select(ROW, "doc_id"), ROW),
                     "groups")
    first = members.groupBy("group").agg(
        F.min(F.struct(F.col("doc_id").isNull(), "doc_id", ROW))[ROW].alias(ROW))
    return without(rows, members.join(first, ROW, "left_anti").select(F.col(ROW).alias("doc_id")))


def identify_language(spark: SparkSession, docs: DataFrame, root: str,
                      languages: Sequence[str] | None = None) -> DataFrame:
    """Keeps documents whose text is in one of ``languages``, by default in any language.

    Null, empty and letterless texts are in none.  By default others stay, also where no document
    says its language, so that none could be learnt.
    """
    rows = with_row_key(docs, ROW)
    found = predict_languages(texts_by_row(rows), train(docs))
    kept = F.col("has_letter") if languages is None else F.col("lang_pred").isin(*languages)
    return without(rows, found.filter(~kept))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keeps one row of every group of equal texts, that of the smallest id."""
    rows = with_row_key(docs, ROW)
    return first_of_each(rows, mark_copies(texts_by_row(rows))
                         .select("doc_id", F.col("keep_id").alias("group")))


def drop_near_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keeps one row of every group of linked SimHash fingerprints, that of the smallest id."""
    rows = with_row_key(docs, ROW)
    return first_of_each(rows, near_duplicates(texts_by_row(rows))
                         .select("doc_id", F.col("component_id").alias("group")))


def drop_contaminated(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drops documents that hold a passage of the benchmark table."""
    rows = with_row_key(docs, ROW)
    items = spark.read.parquet(table_path(root, "benchmark"))
    return without(rows, contamination_report(texts_by_row(rows), items).filter("contaminated"))


def pack(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Packs what is left into sequences of 2,048 tokens.

    The workers still hold memory of the stages before, so the encoder remembers fewer words.
    """
    return pack_documents(docs, tokenizer_file(), kept_words=100_000)


STAGES = [
    ("language", identify_language),
    ("exact copies", drop_exact_copies),
    ("near copies", drop_near_copies),
    ("benchmark passages", drop_contaminated),
    ("packing", pack),
]


def run(spark: SparkSession, root: str, languages: Sequence[str] | None = None) -> DataFrame:
    """Runs every stage on the documents table; each result is written and read by the next.

    With ``languages``, only documents in one of them are packed.
    """
    docs = documents(spark, root)
    for name, stage in STAGES:
        path = scratch_path(spark, f"pipeline/{name.replace(' ', '_')}")
        options = {"languages": languages} if stage is identify_language else {}
        stage(spark, docs, root, **options).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
