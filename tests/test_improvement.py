"""Answer confidence, encoder comparison, learned ranking and repaired answers."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from docsift.operators import confidence as cf
from docsift.plans.retrieval import hybrid_search_job
from docsift.sources import tables as tb
from tests.conftest import sf_dir


def test_confidence_ignores_labels_of_the_question_itself(spark):
    root = sf_dir("odd")
    answers, kinds = tb.answers(spark, root), tb.variable_kinds(spark, root)
    before = {r.answer_id: r for r in cf.answer_confidence(answers, kinds).collect()}
    assert len(before) == answers.select("answer_id").distinct().count()
    question = next(r.query_id for r in before.values() if r.right)
    changed = answers.withColumn("expected_value", F.when(F.col("query_id") != question, F.col("expected_value"))
                                 .otherwise(F.lit("made up for this test")))
    after = cf.answer_confidence(changed, kinds).collect()
    assert all(r.confidence == pytest.approx(before[r.answer_id].confidence, abs=1e-12)
               for r in after if r.query_id == question)
    assert any(r.right != before[r.answer_id].right for r in after)
    alone = cf.answer_confidence(answers.where(F.col("query_id") == question), kinds).collect()
    assert alone and all(r.confidence is None for r in alone)


class Reader:
    """A stand-in model that gives every question for an amount the same one."""

    def generate(self, prompts, max_new_tokens):
        return [" 1,234 " if "numeric" in p else "" for p in prompts]
