"""Cleaning the raw extract into the one-row-per-patient modelling table.

Steps, in order: re-sent copies count once; ``?`` and the text ``None``
become null; each patient keeps the encounter with the longest stay (a null
stay ranks lowest, ties go to the lowest ``encounter_id``); the gender
``Unknown/Invalid`` is removed (null gender stays); null race, specialty and
diagnosis codes become ``Unknown``; specialties outside the ten most
frequent become ``Other``; the three diagnosis codes are grouped (grouping
A) into ``diag_N_cat``; the label ``readmit_30`` replaces ``readmitted``;
``weight``, ``payer_code`` and the two constant drugs are dropped.

The patient step is an aggregation (``max_by`` over the ordering), so the
placeholder patient number that holds a large share of all encounters is
reduced inside each task before the shuffle.  Copies need no separate
deduplication here: a copy can never change which encounter is kept.
Dedup precedes the gender filter, so a patient whose longest stay has an
invalid gender disappears.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from readmitkit.functions.icd9 import icd9_group
from readmitkit.functions.missing import null_if_any
from readmitkit.operators.dedup import keep_one_per_key, keep_winning_rows, nulls_lowest, order_key
from readmitkit.operators.encoders import RareValueCollapser, RareValueCollapserModel
from readmitkit.schema import (
    CONSTANT_DRUGS,
    INVALID_GENDER,
    NOT_TESTED,
    PLACEHOLDER,
    RAW_NAMES,
    READMIT_30_VALUE,
    TEXT_COLUMNS,
    UNKNOWN,
)
from readmitkit.session import path_in, workspace_dir
from readmitkit.sources.sinks import read_stored, replace_table
from readmitkit.sources.tables import distinct_encounters, read_encounters

UNUSABLE_COLUMNS = ["weight", "payer_code", *CONSTANT_DRUGS]
FILL_UNKNOWN = ["race", "medical_specialty", "diag_1", "diag_2", "diag_3"]
TOP_SPECIALTIES = 10
FUNNEL_STAGES = ["loaded", "after_dedup", "after_gender_filter", "final"]

# The 44 columns of the preprocessed table, in order.
PREPROCESSED_COLUMNS = [
    ("diag_" + c[5:] + "_cat") if c in ("diag_1", "diag_2", "diag_3") else c
    for c in RAW_NAMES
    if c not in ("encounter_id", "patient_nbr", "readmitted", *UNUSABLE_COLUMNS)
] + ["readmit_30"]


def replace_missing(df: DataFrame, tokens=(PLACEHOLDER, NOT_TESTED)) -> DataFrame:
    """Every text cell equal to one of ``tokens`` becomes null."""
    return df.withColumns({c: null_if_any(c, tokens) for c in df.columns if c in TEXT_COLUMNS})


def drop_identifiers(df: DataFrame, columns=("encounter_id",)) -> DataFrame:
    """Remove identifier columns where present."""
    return df.drop(*[c for c in columns if c in df.columns])


def longest_stay_per_patient(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """One row per patient: longest stay, null lowest, then lowest encounter_id."""
    ordering = order_key(*nulls_lowest("time_in_hospital"), -F.col("encounter_id"))
    if columns is None:
        return keep_winning_rows(df, "patient_nbr", ordering, "encounter_id")
    return keep_one_per_key(df, "patient_nbr", ordering, columns)


def drop_invalid_gender(df: DataFrame) -> DataFrame:
    return df.where(~F.col("gender").eqNullSafe(INVALID_GENDER))


def fill_unknown(df: DataFrame, columns=FILL_UNKNOWN) -> DataFrame:
    return df.fillna(UNKNOWN, subset=list(columns))


def categorize_diagnoses(df: DataFrame, variant: str = "A") -> DataFrame:
    """diag_N -> diag_N_cat in place."""
    cats = {c: icd9_group(c, variant) for c in ("diag_1", "diag_2", "diag_3")}
    out = df.withColumns(cats)
    return out.withColumnsRenamed({c: f"{c}_cat" for c in cats})


def binarize_target(df: DataFrame, source: str = "readmitted", target: str = "readmit_30") -> DataFrame:
    """target = 1 when source is '<30', else 0 (null too); source is dropped."""
    cols = [c for c in df.columns if c != source]
    return df.select(*cols, F.col(source).eqNullSafe(READMIT_30_VALUE).cast("int").alias(target))


def drop_unusable_columns(df: DataFrame) -> DataFrame:
    return df.drop(*[c for c in UNUSABLE_COLUMNS if c in df.columns])


def cleaned_values(rows: DataFrame) -> DataFrame:
    """The cleaning of single rows: none is removed, and nothing is learned from the others.

    Columns that are neither cleaned nor dropped stay.
    """
    return drop_unusable_columns(binarize_target(categorize_diagnoses(fill_unknown(rows))))


def patient_rows(raw: DataFrame, keep_key: bool = False) -> DataFrame:
    """Cleaning up to (not including) the specialty collapse.

    With ``keep_key`` the kept ``encounter_id`` stays as the first column, for
    splitting and scoring; it is never a feature.
    """
    kept = cleaned_values(drop_invalid_gender(replace_missing(longest_stay_per_patient(raw))))
    return kept.select(*(["encounter_id"] if keep_key else []), *PREPROCESSED_COLUMNS)


def fit_specialty_collapse(rows: DataFrame, top_n: int = TOP_SPECIALTIES) -> RareValueCollapserModel:
    return RareValueCollapser(inputCol="medical_specialty", topN=top_n).fit(rows)


def preprocess(raw: DataFrame, keep_key: bool = False, top_n: int = TOP_SPECIALTIES) -> DataFrame:
    """The preprocessed table (44 columns, or 45 with the key).

    Fitting the ten most frequent specialties runs one small aggregation;
    callers that reuse the cleaned rows should store them first (see
    ``build_preprocessed``).
    """
    rows = patient_rows(raw, keep_key)
    return fit_specialty_collapse(rows, top_n).transform(rows)


def funnel_counts(raw: DataFrame) -> DataFrame:
    """(stage, row_count) through the cleaning steps."""
    loaded = raw.agg(F.count_distinct("encounter_id").alias("n"))
    kept = longest_stay_per_patient(replace_missing(raw.select("encounter_id", "patient_nbr",
                                                               "time_in_hospital", "gender")),
                                    ["encounter_id", "gender"])
    counts = kept.agg(F.count(F.lit(1)).alias("patients"),
                      F.count_if(~F.col("gender").eqNullSafe(INVALID_GENDER)).alias("valid"))
    stages = loaded.select(F.lit("loaded").alias("stage"), F.col("n").alias("row_count"))
    stages = stages.unionByName(counts.select(F.inline(F.array(
        F.struct(F.lit("after_dedup").alias("stage"), F.col("patients").alias("row_count")),
        F.struct(F.lit("after_gender_filter").alias("stage"), F.col("valid").alias("row_count")),
        F.struct(F.lit("final").alias("stage"), F.col("valid").alias("row_count")),
    ))))
    return stages


def funnel_from_stored(raw: DataFrame, kept_rows: DataFrame) -> DataFrame:
    """The funnel when the kept, gender-filtered rows are already stored:
    one narrow aggregation over the extract plus a count of the stored rows."""
    distinct = raw.agg(F.count_distinct("encounter_id").alias("loaded"),
                       F.count_distinct("patient_nbr").alias("patients"))
    kept = kept_rows.agg(F.count(F.lit(1)).alias("kept"))
    both = distinct.withColumn("__k", F.lit(1)).join(F.broadcast(kept.withColumn("__k", F.lit(1))), "__k")
    return both.select(F.inline(F.array(
        F.struct(F.lit("loaded").alias("stage"), F.col("loaded").alias("row_count")),
        F.struct(F.lit("after_dedup").alias("stage"), F.col("patients").alias("row_count")),
        F.struct(F.lit("after_gender_filter").alias("stage"), F.col("kept").alias("row_count")),
        F.struct(F.lit("final").alias("stage"), F.col("kept").alias("row_count")),
    )))


def build_preprocessed(spark: SparkSession, raw: DataFrame, folder: str, keep_key: bool = True,
                       top_n: int = TOP_SPECIALTIES) -> DataFrame:
    """Store the cleaned rows once, fit the collapse on them, store the result.

    The table ``preprocessed`` always keeps the kept ``encounter_id`` (later
    steps refer to rows by it).  With ``keep_key`` it is returned; without,
    the 44-column table is also stored as ``preprocessed_encounters`` and
    that is returned.  The fitted specialty collapse is saved as
    ``specialty_collapse`` and the funnel counts as ``cleaning_funnel``.
    """
    replace_table(patient_rows(raw, keep_key=True), folder, "patient_rows")
    rows = read_stored(spark, folder, "patient_rows")
    model = fit_specialty_collapse(rows, top_n)
    model.write().overwrite().save(path_in(folder, "specialty_collapse"))
    replace_table(model.transform(rows), folder, "preprocessed")
    replace_table(funnel_from_stored(raw, rows).coalesce(1), folder, "cleaning_funnel")
    keyed = read_stored(spark, folder, "preprocessed")
    if keep_key:
        return keyed
    replace_table(keyed.drop("encounter_id"), folder, "preprocessed_encounters")
    return read_stored(spark, folder, "preprocessed_encounters")


def build_observed(spark: SparkSession, raw: DataFrame, folder: str, top_n: int = TOP_SPECIALTIES) -> DataFrame:
    """Write the preprocessed table and return the cleaning funnel, counted while writing.

    Copies are removed first, so that the step that keeps one encounter
    per patient also counts the patient's encounters.  All counts are taken in
    the last stage of a write, where Spark counts each finished task once,
    however often earlier work is repeated.
    """
    from pyspark.sql import Observation

    kept = keep_winning_rows(distinct_encounters(replace_missing(raw)), "patient_nbr",
                             order_key(*nulls_lowest("time_in_hospital"), -F.col("encounter_id")), "encounter_id",
                             n_rows="n_encounters")
    cleaning, writing = Observation(), Observation()
    rows = kept.observe(
        cleaning, F.sum("n_encounters").alias("loaded"), F.count(F.lit(1)).alias("after_dedup"),
        F.count_if(~F.col("gender").eqNullSafe(INVALID_GENDER)).alias("after_gender_filter"))
    replace_table(cleaned_values(drop_invalid_gender(rows)).select("encounter_id", *PREPROCESSED_COLUMNS),
                  folder, "patient_rows")
    stored = read_stored(spark, folder, "patient_rows")
    final = fit_specialty_collapse(stored, top_n).transform(stored).drop("encounter_id")
    replace_table(final.observe(writing, F.count(F.lit(1)).alias("final")), folder, "preprocessed_encounters")
    counts = cleaning.get | writing.get
    return spark.createDataFrame([(stage, counts.get(stage) or 0) for stage in FUNNEL_STAGES],
                                 "stage string, row_count long")


# --------------------------------------------------------------------------
# Jobs
# --------------------------------------------------------------------------

def cleaning_steps_observed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the preprocessed table; return the row counts of the cleaning steps, taken during the write."""
    folder = path_in(workspace_dir(spark, data_dir), "preprocessed_only")
    return build_observed(spark, read_encounters(spark, data_dir), folder)


def preprocess_encounters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the preprocessed table (44 columns) and its funnel; return the table."""
    folder = path_in(workspace_dir(spark, data_dir), "preprocessed_only")
    return build_preprocessed(spark, read_encounters(spark, data_dir), folder, keep_key=False)


def dedup_longest_stay(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = read_encounters(spark, data_dir).select("encounter_id", "patient_nbr", "time_in_hospital")
    return longest_stay_per_patient(raw, ["encounter_id", "time_in_hospital"])


def cleaning_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    return funnel_counts(read_encounters(spark, data_dir))


def collapse_rare_specialties(spark: SparkSession, data_dir: str,
                              top_n: int = TOP_SPECIALTIES) -> DataFrame:
    raw = read_encounters(spark, data_dir).select("encounter_id", "medical_specialty").distinct()
    enc = raw.withColumn("medical_specialty", F.nullif("medical_specialty", F.lit(PLACEHOLDER)))
    model = RareValueCollapser(inputCol="medical_specialty", topN=top_n).fit(enc)
    return model.transform(enc)


def preprocessed_rows(spark: SparkSession, data_dir: str, keep_key: bool = False) -> DataFrame:
    """The preprocessed table computed lazily (no write), for reports over it."""
    return preprocess(read_encounters(spark, data_dir), keep_key=keep_key)


# --------------------------------------------------------------------------
# Reference SQL (DuckDB dialect)
# --------------------------------------------------------------------------

def _variant_a_sql(c: str) -> str:
    x = f"TRY_CAST({c} AS DOUBLE)"
    return (f"CASE WHEN {c} IS NULL OR {c} = 'Unknown' THEN 'Unknown' "
            f"WHEN NOT regexp_full_match({c}, '[0-9]+(\\.[0-9]+)?') THEN 'Other' "
            f"WHEN {x} >= 250 AND {x} < 251 THEN 'Diabetes' "
            f"WHEN {x} BETWEEN 390 AND 459 OR {x} = 785 THEN 'Circulatory' "
            f"WHEN {x} BETWEEN 460 AND 519 OR {x} = 786 THEN 'Respiratory' "
            f"WHEN {x} BETWEEN 520 AND 579 OR {x} = 787 THEN 'Digestive' "
            f"WHEN {x} BETWEEN 580 AND 629 OR {x} = 788 THEN 'Genitourinary' "
            f"WHEN {x} BETWEEN 710 AND 739 THEN 'Musculoskeletal' "
            f"WHEN {x} BETWEEN 800 AND 999 THEN 'Injury' "
            f"WHEN {x} BETWEEN 140 AND 239 THEN 'Neoplasms' ELSE 'Other' END")


def _nulled_columns_sql() -> str:
    parts = []
    for c in RAW_NAMES:
        if c in TEXT_COLUMNS:
            parts.append(f"CASE WHEN {c} IN ('?', 'None') THEN NULL ELSE {c} END AS {c}")
        else:
            parts.append(c)
    return ", ".join(parts)


def _preprocessed_select(key: bool) -> str:
    cols = []
    for c in PREPROCESSED_COLUMNS:
        if c == "medical_specialty":
            cols.append("CASE WHEN medical_specialty IN (SELECT medical_specialty FROM top) "
                        "THEN medical_specialty ELSE 'Other' END AS medical_specialty")
        elif c.endswith("_cat"):
            cols.append(f"{_variant_a_sql(c[:-4])} AS {c}")
        elif c == "readmit_30":
            cols.append("CASE WHEN readmitted = '<30' THEN 1 ELSE 0 END AS readmit_30")
        else:
            cols.append(c)
    if key:
        cols = ["encounter_id", *cols]
    return ", ".join(cols)


PATIENT_ROWS_SQL_CTE = f"""
e AS (SELECT DISTINCT * FROM encounters),
n AS (SELECT {_nulled_columns_sql()} FROM e),
k AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY patient_nbr
        ORDER BY time_in_hospital DESC NULLS LAST, encounter_id) AS rn FROM n) WHERE rn = 1),
f AS (SELECT * REPLACE (COALESCE(race, 'Unknown') AS race,
        COALESCE(medical_specialty, 'Unknown') AS medical_specialty,
        COALESCE(diag_1, 'Unknown') AS diag_1, COALESCE(diag_2, 'Unknown') AS diag_2,
        COALESCE(diag_3, 'Unknown') AS diag_3)
      FROM k WHERE gender IS DISTINCT FROM 'Unknown/Invalid'),
top AS (SELECT medical_specialty FROM f GROUP BY medical_specialty
        ORDER BY COUNT(*) DESC, medical_specialty LIMIT 10)"""

PREPROCESSED_SQL_CTE = PATIENT_ROWS_SQL_CTE + f""",
pre AS (SELECT {_preprocessed_select(True)} FROM f)"""

PREPROCESS_ENCOUNTERS_SQL = f"WITH {PREPROCESSED_SQL_CTE}\nSELECT * EXCLUDE (encounter_id) FROM pre"

DEDUP_LONGEST_STAY_SQL = """
SELECT patient_nbr, encounter_id, time_in_hospital FROM (
  SELECT *, row_number() OVER (PARTITION BY patient_nbr
    ORDER BY time_in_hospital DESC NULLS LAST, encounter_id) AS rn FROM encounters) WHERE rn = 1"""

CLEANING_FUNNEL_SQL = f"""WITH {PATIENT_ROWS_SQL_CTE}
SELECT 'loaded' AS stage, COUNT(DISTINCT encounter_id) AS row_count FROM encounters
UNION ALL SELECT 'after_dedup', COUNT(*) FROM k
UNION ALL SELECT 'after_gender_filter', COUNT(*) FROM f
UNION ALL SELECT 'final', COUNT(*) FROM f"""

CLEANING_STEPS_OBSERVED_SQL = CLEANING_FUNNEL_SQL

COLLAPSE_RARE_SPECIALTIES_SQL = """
WITH e AS (SELECT DISTINCT encounter_id, NULLIF(medical_specialty, '?') AS medical_specialty FROM encounters),
top AS (SELECT medical_specialty FROM e WHERE medical_specialty IS NOT NULL GROUP BY 1
        ORDER BY COUNT(*) DESC, medical_specialty LIMIT 10)
SELECT encounter_id, CASE WHEN medical_specialty IN (SELECT medical_specialty FROM top)
  THEN medical_specialty ELSE 'Other' END AS medical_specialty FROM e"""
