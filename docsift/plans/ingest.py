"""Filing-level jobs: scans, sections, chunking, ingest into a collection, validation, storage."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from docsift.operators import dense as dn
from docsift.operators import explore as xp
from docsift.operators import sections as sx
from docsift.operators import validation as va
from docsift.sources import collection as col
from docsift.sources import csvio, jsonio
from docsift.plans.scoring import sql_norm
from docsift.sources import tables as tb
from docsift.sources.filings import company_filter, restrict_filings, scan_filings
from docsift.sources.storage import cut_lineage, scratch_path

SCOPE = ("cik", "year")

SECTION_UNPIVOT_SQL = """
SELECT cik, filename, year, section, section_text
FROM annual_filings UNPIVOT INCLUDE NULLS (section_text FOR section IN (COLUMNS('^section_')))"""

NONEMPTY_SECTIONS_SQL = """
SELECT cik, filename, year, section, section_text
FROM annual_filings UNPIVOT (section_text FOR section IN (COLUMNS('^section_')))
WHERE length(section_text) > 0"""

PREVIEW_ROWS_SQL = """
SELECT DISTINCT chunk_id, section, substr(chunk_text, 1, 200) AS snippet
FROM filing_chunks ORDER BY chunk_id LIMIT 5"""

DUPLICATE_CHUNK_TEXTS_SQL = """
WITH c AS (SELECT DISTINCT chunk_id, cik, year, filename, section, chunk_text
           FROM filing_chunks WHERE length(chunk_text) > 0)
SELECT min(chunk_id) AS first_chunk_id, count(*)::BIGINT AS n_ids,
       count(DISTINCT filename)::BIGINT AS n_filings, count(DISTINCT cik)::BIGINT AS n_companies,
       list(DISTINCT section ORDER BY section) AS sections, length(chunk_text)::INT AS text_len,
       substr(chunk_text, 1, 200) AS snippet
FROM c GROUP BY chunk_text HAVING count(*) > 1"""

QUESTION_READINESS_SQL = f"""
WITH q AS (
  SELECT g.query_id, g.cik, g.year, coalesce(k.variable, {sql_norm("g.variable")}) AS variable,
         coalesce({sql_norm("g.expected_value")}, '') <> '' AS has_label
  FROM ground_truth g LEFT JOIN (SELECT DISTINCT variable FROM variable_kinds) k
    ON {sql_norm("k.variable")} = {sql_norm("g.variable")}),
f AS (SELECT DISTINCT cik, year FROM annual_filings),
c AS (SELECT DISTINCT cik, year FROM filing_chunks),
v AS (SELECT DISTINCT query_id FROM query_vectors WHERE embedding IS NOT NULL),
r AS (SELECT DISTINCT query_id FROM retriever_runs),
j AS (SELECT q.variable, q.has_label,
             f.cik IS NOT NULL AS has_filing, c.cik IS NOT NULL AS has_chunks,
             v.query_id IS NOT NULL AS has_vector, r.query_id IS NOT NULL AS has_runs
      FROM q LEFT JOIN f USING (cik, year) LEFT JOIN c USING (cik, year)
             LEFT JOIN v USING (query_id) LEFT JOIN r USING (query_id))
SELECT variable, count(*)::BIGINT AS questions,
       count_if(has_filing)::BIGINT AS with_filing, count_if(has_chunks)::BIGINT AS with_chunks,
       count_if(has_vector)::BIGINT AS with_vector, count_if(has_runs)::BIGINT AS with_runs,
       count_if(has_label)::BIGINT AS with_label,
       count_if(has_chunks AND has_vector AND has_label)::BIGINT AS ready
FROM j GROUP BY variable"""

LINE_EXPLODE_SQL = """
WITH f AS (SELECT DISTINCT filename, section_7 FROM annual_filings WHERE section_7 IS NOT NULL),
s AS (SELECT filename, string_split(section_7, chr(10)) AS parts FROM f)
SELECT filename, (i - 1)::INT AS line_pos, parts[i] AS line_text
FROM s, range(1, len(parts) + 1) t(i)"""

KEYWORD_SEARCH_SQL = LINE_EXPLODE_SQL.replace(
    "FROM s, range(1, len(parts) + 1) t(i)",
    "FROM s, range(1, len(parts) + 1) t(i) WHERE strpos(parts[i], 'Total revenues') > 0")

COMPANY_FILTER_SQL = """
SELECT cik, filename, year, split FROM annual_filings
WHERE cik = (SELECT min(cik) FROM annual_filings)"""

FILINGS_VALIDATION_SQL = """
WITH f AS (SELECT *, row_number() OVER (PARTITION BY annual_filings) AS copy FROM annual_filings)
SELECT cik, filename, year, reason IS NULL AS accepted, reason FROM (
  SELECT cik, filename, year, CASE
    WHEN coalesce(cik, '') = '' OR coalesce(filename, '') = '' OR coalesce(year, '') = '' THEN 'missing_key'
    WHEN filename <> cik || '_' || year || '.txt' THEN 'bad_filename'
    WHEN concat(*COLUMNS('^section_')) = '' THEN 'no_sections'
    WHEN copy > 1 THEN 'repeat' END AS reason FROM f)"""

GROUND_TRUTH_VALIDATION_SQL = r"""
WITH q AS (
  SELECT g.*, g.variable IN (SELECT variable FROM variable_kinds) AS known,
         g.variable IN (SELECT variable FROM variable_kinds WHERE kind = 'numeric') AS numeric,
         TRY_CAST(NULLIF(regexp_extract(translate(expected_value, ',$%', ''),
                  '-?[0-9]+\.?[0-9]*', 0), '') AS DOUBLE) AS num,
         regexp_replace(expected_value, '^[\t\n\x{0B}\f\r \x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r \x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS stripped
  FROM ground_truth g),
r AS (SELECT query_id, CASE WHEN stripped IS NULL OR stripped = '' THEN 'no_expected'
                            WHEN NOT known THEN 'unknown_variable'
                            WHEN numeric AND num IS NULL THEN 'unparsable' END AS reason FROM q)
SELECT query_id, reason IS NULL AS valid, reason FROM r"""

VARIABLE_SECTION_REGISTRY_SQL = """
WITH e AS (SELECT variable, section,
    CASE WHEN variable IS NULL OR variable NOT IN (SELECT variable FROM variable_kinds) THEN 'unknown_variable'
         WHEN section IS NULL OR section NOT IN (SELECT section FROM form_sections) THEN 'unknown_section'
    END AS reason FROM variable_sections)
SELECT variable, section, reason IS NULL AS valid, reason FROM e
UNION ALL SELECT DISTINCT variable, NULL, false, 'no_section' FROM variable_kinds
WHERE variable NOT IN (SELECT variable FROM e WHERE reason IS NULL)"""

ANSWER_GROUNDING_SQL = f"""
WITH a AS (SELECT DISTINCT answer_id, query_id, section, {sql_norm("extracted_value")} AS value FROM model_answers),
c AS (SELECT DISTINCT chunk_id, cik, year, section, lower(chunk_text) AS t FROM filing_chunks),
g AS (SELECT DISTINCT query_id, cik, year FROM ground_truth),
j AS (SELECT a.answer_id, coalesce(any_value(a.value), '') AS value, count(c.chunk_id) AS chunks,
             count_if(contains(c.t, a.value)) AS n,
             count_if(contains(c.t, a.value) AND c.section = a.section) AS cited
      FROM a LEFT JOIN g USING (query_id) LEFT JOIN c ON c.cik = g.cik AND c.year = g.year
      GROUP BY a.answer_id)
SELECT answer_id, CASE WHEN value = '' THEN 'no_answer' WHEN chunks = 0 THEN 'no_filing'
                       WHEN cited > 0 THEN 'cited_section' WHEN n > 0 THEN 'other_section'
                       ELSE 'none' END AS support,
       (CASE WHEN value = '' THEN 0 ELSE coalesce(n, 0) END)::BIGINT AS n_chunks FROM j"""

EXTRACTION_RECORD_SQL = """
WITH a AS (SELECT DISTINCT answer_id, query, variable, expected_value, extracted_value, section
           FROM model_answers),
m AS (SELECT answer_id, list_filter([CASE WHEN query IS NULL THEN 'query' END,
        CASE WHEN variable IS NULL THEN 'variable' END,
        CASE WHEN expected_value IS NULL THEN 'expected_value' END,
        CASE WHEN extracted_value IS NULL THEN 'extracted_value' END,
        CASE WHEN section IS NULL THEN 'section' END], lambda x: x IS NOT NULL) AS missing FROM a)
SELECT answer_id, len(missing) = 0 AS valid, missing FROM m"""


def _filings(spark: SparkSession, root: str) -> DataFrame:
    return tb.filings(spark, root)


def distinct_filings(df: DataFrame) -> DataFrame:
    """One row per filename; a filing delivered twice arrives as identical rows."""
    return tb.one_row_per_key(df, "filename")


def filings_scan_job(spark: SparkSession, root: str, years: Sequence[str] | None = None,
                     split: str | None = "train", cik: str | None = None) -> DataFrame:
    """The filing corpus with its declared schema, filtered by years, split and company."""
    return scan_filings(spark, tb.table_path(root, "annual_filings"), years, split, cik)


def company_filter_job(spark: SparkSession, root: str, cik: str | None = None) -> DataFrame:
    """Filings of one company (by default the lowest company id present)."""
    df = _filings(spark, root)
    if cik is not None:
        return company_filter(df, cik).select("cik", "filename", "year", "split")
    first = df.agg(F.min("cik").alias("_cik"))
    return (df.join(F.broadcast(first), df["cik"] == first["_cik"], "inner")
            .select("cik", "filename", "year", "split"))


def section_select_job(spark: SparkSession, root: str,
                       sections: Sequence[str] | None = None) -> DataFrame:
    """Keys and the named section columns that exist (unknown names are skipped), by default all."""
    return sx.section_select(_filings(spark, root), sections)


def section_unpivot_job(spark: SparkSession, root: str) -> DataFrame:
    """Every filing as one row per section column, nulls and empties included."""
    return sx.section_unpivot(_filings(spark, root))


def nonempty_sections_job(spark: SparkSession, root: str) -> DataFrame:
    """Sections with text, ready for chunking."""
    return sx.nonempty_sections(sx.section_unpivot(_filings(spark, root)))


def chunk_sections_job(spark: SparkSession, root: str, chunk_size: int = 500,
                       chunk_overlap: int = 100) -> DataFrame:
    """Overlapping chunks of every non-empty section text."""
    long = sx.nonempty_sections(sx.section_unpivot(_filings(spark, root)))
    return sx.chunk_sections(long, chunk_size, chunk_overlap).select(
        "cik", "filename", "year", "section", "chunk_pos", "chunk_text")


def table_aware_chunks_job(spark: SparkSession, root: str, chunk_size: int = 500,
                           chunk_overlap: int = 100) -> DataFrame:
    """Chunks of every distinct filing in which financial tables stay readable."""
    long = sx.section_unpivot(distinct_filings(_filings(spark, root)))
    return sx.table_aware_chunks(sx.nonempty_sections(long), chunk_size, chunk_overlap)


def _unique_chunks(filings: DataFrame, chunk_size: int = 500, chunk_overlap: int = 100) -> DataFrame:
    return sx.filing_chunks(filings, chunk_size, chunk_overlap)


def chunk_ids_job(spark: SparkSession, root: str, scope: Sequence[str] = SCOPE) -> DataFrame:
    """Gapless chunk ids per filing scope in section order, repeated filings once."""
    chunks = cut_lineage(_unique_chunks(_filings(spark, root)))
    return sx.chunk_ids(chunks, scope).select(
        "cik", "year", "filename", "section", "chunk_pos", "chunk_id")


def chunk_size_profile_job(spark: SparkSession, root: str) -> DataFrame:
    """Chunk count, longest chunk and total length per filing and section."""
    return sx.chunk_size_profile(_unique_chunks(_filings(spark, root)))


def line_explode_job(spark: SparkSession, root: str, section: str = "section_7") -> DataFrame:
    """Lines of one section of every distinct filing, with their positions."""
    return xp.line_explode(distinct_filings(_filings(spark, root)), section)


def keyword_search_job(spark: SparkSession, root: str, section: str = "section_7",
                       keyword: str = "Total revenues") -> DataFrame:
    """Lines of one section that contain a literal keyword."""
    return xp.keyword_search(line_explode_job(spark, root, section), keyword)


def column_profile_job(spark: SparkSession, root: str) -> DataFrame:
    """Name, length and preview of every field of every distinct filing."""
    return xp.column_profile(_filings(spark, root))


def preview_rows_job(spark: SparkSession, root: str, n: int = 5) -> DataFrame:
    """The first chunks of the collection with short snippets."""
    return xp.preview_rows(tb.chunks(spark, root), n)


def duplicate_chunk_texts_job(spark: SparkSession, root: str) -> DataFrame:
    """Texts stored under several chunk ids anywhere in the collection, to measure boilerplate."""
    return xp.duplicate_chunk_texts(tb.chunks(spark, root))


def ingest_filings(filings: DataFrame, split: str | None = "train", chunk_size: int = 500,
                   chunk_overlap: int = 100, scope: Sequence[str] = SCOPE,
                   encoder_factory=None) -> DataFrame:
    """Filings to embedded chunks: select the split, unpivot, drop empty sections,
    chunk, number within each scope and embed.

    The chunked sections are checkpointed once, so the chunker runs a single time
    although the numbering reads the chunks twice (counts, then ids).
    """
    kept = restrict_filings(filings, None, split, None)
    chunks = cut_lineage(_unique_chunks(kept, chunk_size, chunk_overlap))
    numbered = sx.chunk_ids(chunks, scope)
    embedded = dn.embed(numbered, "chunk_text", "embedding", encoder_factory)
    return embedded.select("cik", "filename", "year", "section", "chunk_pos", "chunk_id",
                           "chunk_text", "embedding")


def write_chunk_table(chunks: DataFrame, path: str) -> None:
    """Store a chunk collection partitioned by year, replacing an earlier run at ``path``."""
    (chunks.write.mode("overwrite").option("partitionOverwriteMode", "static")
     .partitionBy("year").parquet(path))


CHUNK_TABLE_SCHEMA = T.StructType([
    T.StructField("cik", T.StringType()), T.StructField("filename", T.StringType()),
    T.StructField("section", T.StringType()), T.StructField("chunk_pos", T.IntegerType()),
    T.StructField("chunk_id", T.LongType()), T.StructField("chunk_text", T.StringType()),
    T.StructField("embedding", tb.EMBEDDING), T.StructField("year", T.StringType()),
])


def read_chunk_table(spark: SparkSession, path: str) -> DataFrame:
    """Read a stored chunk collection; the ``year`` partition stays a string.

    Ingest writes one row per filing scope and chunk id, so the table is marked
    distinct and searches over it skip their deduplicating shuffles.
    """
    return tb.mark_distinct(spark.read.schema(CHUNK_TABLE_SCHEMA).parquet(path))


def ingest_filings_job(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """Ingest the train split into a stored chunk collection and read it back."""
    out = path or scratch_path(spark, "chunk_collection")
    write_chunk_table(ingest_filings(_filings(spark, root)), out)
    stored = read_chunk_table(spark, out)
    return stored.select("cik", "filename", "year", "section", "chunk_pos", "chunk_id",
                         "chunk_text", "embedding")


def filings_validation_job(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Accept or quarantine every raw filing row.

    One write stores whole rows as two tables, ``accepted=true`` and ``accepted=false`` under
    ``out``, a new folder; the second holds the reasons.
    """
    checked = va.filings_validation(_filings(spark, root))
    base = out or scratch_path(spark, "filings_validation")
    checked.write.partitionBy("accepted").parquet(base)
    return (spark.read.schema(checked.schema).parquet(base)
            .select("cik", "filename", "year", "accepted", "reason"))


def question_readiness_job(spark: SparkSession, root: str) -> DataFrame:
    """Per variable, how many labelled questions have a filing, chunks, a vector, lists and a label."""
    return va.question_readiness(tb.questions(spark, root), _filings(spark, root), tb.chunks(spark, root),
                                 tb.query_vectors(spark, root), tb.retriever_runs(spark, root),
                                 tb.variable_kinds(spark, root))


def variable_section_registry_job(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Check the data team's form sections per variable; store the registry and the rejected entries."""
    checked = cut_lineage(va.section_registry_validation(
        tb.read_table(spark, root, "variable_sections"), tb.variable_kinds(spark, root),
        tb.read_table(spark, root, "form_sections")))
    base = out or scratch_path(spark, "section_registry")
    (checked.where("valid").select("variable", "section").distinct()
     .write.parquet(f"{base}/registry"))
    checked.where("NOT valid").write.parquet(f"{base}/quarantine")
    return checked


def answer_grounding_job(spark: SparkSession, root: str) -> DataFrame:
    """Whether the filing asked about states each logged answer, and where."""
    return va.answer_grounding(tb.answers(spark, root), tb.questions(spark, root), tb.chunks(spark, root))


def ground_truth_validation_job(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Check labelled questions and store the invalid ones in a quarantine table."""
    checked = va.ground_truth_validation(tb.questions(spark, root), tb.variable_kinds(spark, root))
    base = out or scratch_path(spark, "ground_truth_validation")
    checked.where(~F.col("valid")).write.parquet(f"{base}/quarantine")
    return checked.select("query_id", "valid", "reason")


def extraction_record_job(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Validate logged extraction records and quarantine incomplete ones."""
    checked = va.extraction_record(tb.answers(spark, root))
    base = out or scratch_path(spark, "extraction_record")
    checked.where(~F.col("valid")).write.parquet(f"{base}/quarantine")
    return checked


def chunks_json_roundtrip_job(spark: SparkSession, root: str, form: str = "lines",
                              path: str | None = None) -> DataFrame:
    """Write the chunk collection as JSON records and read it back."""
    out = path or scratch_path(spark, "chunks_json")
    jsonio.write_chunks_json(tb.chunks(spark, root), out, form)
    return jsonio.read_chunks_json(spark, out, form)


def extractions_json_roundtrip_job(spark: SparkSession, root: str, form: str = "lines",
                                   path: str | None = None) -> DataFrame:
    """Write logged extraction records as JSON and read them back with the fixed schema."""
    out = path or scratch_path(spark, "extractions_json")
    jsonio.write_extractions_json(tb.answers(spark, root), out, form)
    return jsonio.read_extractions_json(spark, out, form)


def collection_replace_job(spark: SparkSession, root: str, store: str | None = None,
                           name: str = "filing_chunks") -> DataFrame:
    """Replace a named collection with the chunk table and open it again."""
    base = store or scratch_path(spark, "collections")
    col.replace_collection(tb.chunks(spark, root), base, name)
    return col.open_collection(spark, base, name)


def questions_csv_scan(spark: SparkSession, path: str) -> DataFrame:
    """Questions read from a quoted CSV file with a header."""
    return csvio.read_questions_csv(spark, path)
