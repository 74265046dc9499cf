"""How likely each logged answer is right, learnt from the scored answers to other questions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from docsift.functions.text import norm_text, strip_ws
from docsift.operators.evaluation import score_extractions
from docsift.sources.storage import stored

# Answers that a wider group counts for beside those of a narrower one.
PRIOR_ANSWERS = 4.0
# Groups of answers from wide to narrow; each adds a trait to those before.
TRAITS = ("is_number", "shape", "agreeing")


def answer_shape(answer: str | Column) -> Column:
    """An answer's outline: runs of digits become 9 and runs of words become a."""
    text = F.coalesce(norm_text(answer), F.lit("∅"))
    return F.regexp_replace(F.regexp_replace(text, r"\d+", "9"), r"\p{L}+(?: \p{L}+)*", "a")


def answer_confidence(answers: DataFrame, kinds: DataFrame) -> DataFrame:
    """answer_id, query_id, right and confidence of every distinct answer.

    ``right`` tells whether the answer scores in full, null without an expected value.  ``confidence``
    is the share of right answers among those of the same kind of variable, outline and agreement with
    other answers to their question, drawn towards the shares of wider groups where these are few.  All
    answers to the question itself are taken out of the counts first.  It is null only
    where no other question has a labelled answer.
    """
    numeric = F.broadcast(kinds.where("kind = 'numeric'").select("variable").distinct()
                          .withColumn("is_number", F.lit(True)))
    labelled = strip_ws(F.coalesce("expected", F.lit(""))) != ""
    scored = (score_extractions(answers, kinds).join(numeric, "variable", "left")
              .select("answer_id", "query_id", F.when(labelled, F.col("score") == 1.0).alias("right"),
                      F.coalesce("is_number", F.lit(False)).alias("is_number"),
                      answer_shape("extracted").alias("shape"),
                      F.coalesce(norm_text("extracted"), F.lit("")).alias("value")))
    scored = stored(scored, "scored_answers")
    same = scored.groupBy("query_id", "value").agg(F.least(F.count("*") - 1, F.lit(3)).alias("agreeing"))
    traits = stored(scored.join(same, ["query_id", "value"]).drop("value"), "answer_traits")

    own = traits.groupBy("query_id", *TRAITS).agg(
        F.count("right").alias("n"), F.count_if("right").alias("r"))
    all_n, all_r = own.agg(F.sum("n"), F.sum("r")).first()
    mine = Window.partitionBy("query_id")
    others_n, others_r = F.lit(all_n) - F.sum("n").over(mine), F.lit(all_r) - F.sum("r").over(mine)
    chance = own.withColumn("confidence", F.when(others_n > 0, others_r / others_n))
    for depth in range(1, len(TRAITS) + 1):
        keys = TRAITS[:depth]
        mine = Window.partitionBy("query_id", *keys)
        total = own.groupBy(*keys).agg(F.sum("n").alias("all_n"), F.sum("r").alias("all_r"))
        others_n, others_r = F.col("all_n") - F.sum("n").over(mine), F.col("all_r") - F.sum("r").over(mine)
        chance = chance.join(total, list(keys)).withColumn(
            "confidence", (others_r + PRIOR_ANSWERS * F.col("confidence")) / (others_n + PRIOR_ANSWERS)
        ).drop("all_n", "all_r")
    return traits.join(chance.drop("n", "r"), ["query_id", *TRAITS]).select(
        "answer_id", "query_id", "right", "confidence")
