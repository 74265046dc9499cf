"""Searchable collections, the section registry and answer grounding."""

from __future__ import annotations

import pytest

from docsift.plans import ingest as ig
from docsift.plans import retrieval as rt
from docsift.sources import tables as tb
from tests.conftest import assert_same, sf_dir


def _rows(df):
    return sorted((r.query_id, r.rank, r.chunk_id, round(r.fused_score, 12), r.section, r.chunk_text)
                  for r in df.collect())


def test_an_index_of_another_scope_is_refused(spark):
    root = sf_dir("odd")
    index = rt.lx.build_index(tb.chunks(spark, root), ())
    with pytest.raises(ValueError):
        rt.hybrid_search(tb.questions(spark, root), tb.query_vectors(spark, root),
                         tb.chunks(spark, root), index=index)


@pytest.mark.parametrize("sf", ["odd", "sf0.01"])
def test_registry_and_grounding_match_sql(spark, sf, tmp_path):
    root = sf_dir(sf)
    checked = ig.variable_section_registry_job(spark, root, str(tmp_path))
    assert_same(checked, root, ig.VARIABLE_SECTION_REGISTRY_SQL)
    assert spark.read.parquet(f"{tmp_path}/registry").count() == checked.where("valid").distinct().count()
    assert_same(ig.answer_grounding_job(spark, root), root, ig.ANSWER_GROUNDING_SQL)
