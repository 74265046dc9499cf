"""Learns which retrieved chunks hold the expected value and ranks candidates by that chance."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docsift.functions.text import norm_text, tokenize
from docsift.operators.lexical import top_k_by
from docsift.sources.storage import stored

NUMBERS = ["dense_place", "bm25_place", "fused_score", "shared_words", "digits", "names_variable"]
FOLDS = 2


def candidate_traits(candidates: DataFrame, questions: DataFrame) -> DataFrame:
    """What the model sees of each candidate chunk, and ``holds_value``: 1, 0, or null without a label.

    ``candidates`` has query_id, chunk_id, dense_rank, bm25_rank (null where a list lacks the chunk),
    fused_score, section and chunk_text.
    """
    text, words = F.lower("chunk_text"), F.array_distinct(tokenize("query"))
    needle = norm_text("expected_value")
    asked = questions.select("query_id", "query", norm_text("variable").alias("name"), "expected_value")
    return candidates.join(asked, "query_id").select(
        "query_id", "chunk_id", "section", "fused_score",
        *[F.coalesce(1 / F.col(f"{ranker}_rank"), F.lit(0.0)).alias(f"{ranker}_place") for ranker in ("dense", "bm25")],
        (F.size(F.array_intersect(words, tokenize("chunk_text"))) / F.greatest(F.size(words), F.lit(1))
         ).alias("shared_words"),
        (F.regexp_count("chunk_text", F.lit("[0-9]")) / F.greatest(F.length("chunk_text"), F.lit(1))).alias("digits"),
        F.contains(text, F.col("name")).cast("double").alias("names_variable"),
        F.concat_ws("|", "name", "section").alias("place"),
        F.when(needle != "", F.contains(text, needle).cast("double")).alias("holds_value"))


def rerank(traits: DataFrame, top_k: int) -> DataFrame:
    """Each question's ``top_k`` candidates by their chance of holding the expected value.

    Questions are dealt into two halves, and each is ranked by a logistic regression that learnt
    from the labels of the other, so no label takes part in its own question's ranking.  Where a half has
    nothing to learn from, the fused order stays.
    """
    hasher = FeatureHasher(inputCols=[*NUMBERS, "place"], outputCol="features", numFeatures=1 << 12)
    rows = stored(traits.fillna(0.0, NUMBERS).withColumn("fold", F.pmod(F.xxhash64("query_id"), F.lit(FOLDS))),
                  "candidates")
    ranked = []
    for fold in range(FOLDS):
        learn = rows.where((F.col("fold") != fold) & F.col("holds_value").isNotNull())
        mine = rows.where(F.col("fold") == fold)
        if learn.select("holds_value").distinct().count() < 2:
            ranked.append(mine.withColumn("chance", F.lit(None).cast("double")))
            continue
        model = LogisticRegression(labelCol="holds_value", regParam=1e-3, maxIter=30).fit(hasher.transform(learn))
        ranked.append(model.transform(hasher.transform(mine))
                      .withColumn("chance", vector_to_array("probability")[1]).select(*rows.columns, "chance"))
    order = [F.col("chance").desc_nulls_last(), F.col("fused_score").desc(), F.col("chunk_id").asc()]
    scored = ranked[0]
    for more in ranked[1:]:
        scored = scored.unionByName(more)
    return top_k_by(scored.select("query_id", "chunk_id", "section", "fused_score", "chance"), top_k, order)
