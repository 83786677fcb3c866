"""Readmission analytics on Spark.

Hospital encounter extracts go in; a warehouse of staged encounters,
dimensions, facts and marts, profiling and cohort reports, a cleaned
one-row-per-patient modelling table, engineered features, class-balanced
classifiers and their evaluation come out.  Every step is a DataFrame
transformation (or an MLlib pipeline) so that the same code runs on a
laptop and on a large cluster.

Package layout:

* ``functions``  - column expressions (ICD-9 grouping, code groups, bands,
  exact half-up rounding, placeholder handling).
* ``operators``  - reusable DataFrame operators (deduplication, rate and
  share tables, keep-one-per-key, exact ranking, encoders, statistics).
* ``sources``    - readers and writers (typed encounter tables, the stacked
  code lookup, raw CSV extract lines, table and view publishing).
* ``plans``      - the jobs: warehouse, profiling, cohorts, cleaning,
  features, quality checks, modelling, evaluation, insights, ingestion.
* ``streaming``  - Structured Streaming jobs for extracts and corrections.
"""

__version__ = "0.1.0"
