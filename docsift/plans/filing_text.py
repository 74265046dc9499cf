"""Jobs over the texts of raw filings: cleaned sections, and what changed since the year before."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from docsift.functions.text import WS
from docsift.operators import filing_text as ft
from docsift.sources import tables as tb

_SECTIONS_SQL = """
s AS (SELECT cik, filename, year, section, t
      FROM (SELECT DISTINCT * FROM annual_filings) UNPIVOT (t FOR section IN (COLUMNS('^section_'))))"""

CLEAN_FILINGS_SQL = f"""
WITH {_SECTIONS_SQL},
a AS (SELECT * REPLACE (regexp_replace(replace(replace(replace(t, chr(13) || chr(10), chr(10)),
        chr(13), chr(10)), chr(8722), '-'), '{ft.BLANK}+', ' ', 'g') AS t) FROM s),
b AS (SELECT * REPLACE (string_split(trim(replace(replace(replace(replace(t, ' ' || chr(9), chr(9)),
        chr(9) || ' ', chr(9)), ' ' || chr(10), chr(10)), chr(10) || ' ', chr(10)), ' '), chr(10)) AS t) FROM a),
c AS (SELECT * REPLACE (trim(regexp_replace(array_to_string(list_transform(t,
        lambda l: CASE WHEN replace(l, chr(9), '') = '' THEN '' ELSE l END), chr(10)),
        '\\n\\n\\n+', chr(10) || chr(10), 'g'), chr(10)) AS t) FROM b)
SELECT cik, filename, year, section, t AS section_text
FROM c LEFT JOIN form_sections f USING (section)
WHERE len(list_filter(string_split(t, chr(10)), lambda l, i: l <> ''
  AND lower(l) NOT IN ('none', 'none.', 'not applicable', 'not applicable.')
  AND NOT coalesce(i = 1 AND lower(l) IN (lower('ITEM ' || f.item || '. ' || f.title),
      lower('ITEM ' || f.item || '. ' || f.title || '.'), lower('ITEM ' || f.item || '. ' || f.title || ':')),
      false))) > 0"""

FILING_CHANGES_SQL = f"""
WITH {_SECTIONS_SQL},
l AS (SELECT cik, year, section, regexp_replace(unnest(string_split(t, chr(10))), '^{WS}+|{WS}+$', '', 'g') AS line
      FROM s),
n AS (SELECT cik, year, section, line, count(*) AS n FROM l WHERE line <> '' GROUP BY ALL),
y AS (SELECT cik, year, lag(year) OVER (PARTITION BY cik ORDER BY year) AS previous_year
      FROM (SELECT DISTINCT cik, year FROM annual_filings))
SELECT y.cik, y.year, y.previous_year, section, line,
       coalesce(sum(n) FILTER (n.year = y.previous_year), 0)::BIGINT AS count_before,
       coalesce(sum(n) FILTER (n.year = y.year), 0)::BIGINT AS count_now
FROM y JOIN n ON n.cik = y.cik AND n.year IN (y.year, y.previous_year)
WHERE y.previous_year IS NOT NULL
GROUP BY ALL HAVING count_before <> count_now"""


def clean_filings_job(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned texts of all sections that say something."""
    return ft.clean_filings(tb.filings(spark, root), tb.read_table(spark, root, "form_sections"))


def filing_changes_job(spark: SparkSession, root: str) -> DataFrame:
    """Lines added to and removed from each company's filing since the year before."""
    return ft.filing_changes(tb.filings(spark, root)).select(
        "cik", "year", "previous_year", "section", "line", "count_before", "count_now")
