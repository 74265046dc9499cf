"""Cleaned filing texts and changes between years, against SQL and worked cases."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from docsift.operators import filing_text as ft
from docsift.plans import filing_text as pft
from tests.conftest import assert_same, sf_dir


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
@pytest.mark.parametrize("job, sql", [(pft.clean_filings_job, pft.CLEAN_FILINGS_SQL),
                                      (pft.filing_changes_job, pft.FILING_CHANGES_SQL)])
def test_jobs_match_sql(spark, sf, job, sql):
    root = sf_dir(sf)
    assert_same(job(spark, root), root, sql)


def test_clean_text(spark):
    cases = {"a\r\nb\rc": "a\nb\nc", " a   b ": "a b", "a \t b\t": "a\tb\t", "\n\na\n\n\n\nb\n": "a\n\nb",
             "a\n \t\t \nb": "a\n\nb", "− 5": "- 5", " \n\t": "", None: None, "a b\x0bc": "a b c"}
    rows = spark.createDataFrame([(t,) for t in cases], "t string")
    once = rows.select("t", ft.clean_text("t").alias("c")).withColumn("again", ft.clean_text("c")).collect()
    assert {r.t: r.c for r in once} == cases
    assert all(r.c == r.again for r in once)


def _filings(spark, *rows):
    return spark.createDataFrame([(c, f"{c}_{y}_{k}.txt", y, t) for k, (c, y, t) in enumerate(rows)],
                                 "cik string, filename string, year string, section_1 string")


def test_sections_that_say_nothing_are_left_out(spark):
    texts = ["Item 1. BUSINESS:\n\nNone.", "ITEM 1. Business", "ITEM 1. Business\n.", "not applicable\nNONE", None,
             "None\nItem 1. Business", "ITEM 2. Business"]
    form = spark.createDataFrame([("section_1", "1", "Business")], "section string, item string, title string")
    kept = ft.clean_filings(_filings(spark, *[(str(k), "2020", t) for k, t in enumerate(texts)]), form)
    assert sorted(r.cik for r in kept.collect()) == ["2", "5", "6"]


def test_changes_are_counted_against_the_latest_earlier_year(spark):
    got = ft.filing_changes(_filings(spark, ("1", "2017", "a\na\n b"), ("1", "2019", "a\nc\nb"), ("1", "2019", "c"),
                                     ("1", "2020", None), ("2", "2018", "a"), (None, "2019", "a"))).select(
        "year", "previous_year", "line", F.col("count_before").alias("x"), F.col("count_now").alias("y"))
    assert sorted(map(tuple, got.collect())) == [
        ("2019", "2017", "a", 2, 1), ("2019", "2017", "c", 0, 2),
        ("2020", "2019", "a", 1, 0), ("2020", "2019", "b", 1, 0), ("2020", "2019", "c", 2, 0)]
