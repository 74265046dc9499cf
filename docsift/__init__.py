"""docsift: retrieval, value extraction and scoring over large filing corpora, on Spark.

The package turns collections of long documents (annual reports split into form
sections) into chunked, embedded and keyword-indexed collections, searches them
for whole tables of questions at once (BM25, exact or approximate vector search,
reciprocal rank fusion), builds prompts for a generative model supplied by the
user, and scores the extracted answers against labelled values.

Every operator takes and returns Spark DataFrames; column names, search scope
and parameters are arguments.  Sub-packages:

* ``sources``   -- table schemas, scans and sinks (Parquet, JSON, CSV, collections)
* ``functions`` -- column expressions: tokens, amounts, scores, prompt templates, stems
* ``operators`` -- DataFrame operators: sections and chunks, lexical and dense search,
  fusion, extraction, evaluation, validation and sketches
* ``plans``     -- table-level jobs that compose the operators over a folder of tables
* ``streaming`` -- Structured Streaming jobs over answer logs and arriving filings
"""

__version__ = "0.1.0"
