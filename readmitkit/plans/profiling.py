"""Profiling of the raw encounter extract.

Every report counts a re-sent encounter once, so each starts from
``distinct_encounters`` projected onto the columns it needs (only those
columns are read from Parquet and shuffled).  Reports differ in what they
call missing: some read the extract as text (only ``?`` is a placeholder),
some treat ``?``, the text ``None`` and null alike; each says which.

Wide per-column profiles are computed in a single aggregation over all
columns and then turned into long form with ``inline``, so the extract is
scanned once however many columns it has.  They deduplicate a per-row
bitmask of the column flags rather than whole rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from readmitkit.functions.missing import is_missing
from readmitkit.functions.rounding import mean_half_up
from readmitkit.operators.rates import share_table
from readmitkit.schema import NOT_TESTED, PLACEHOLDER, RAW_COLUMNS, type_name
from readmitkit.sources.tables import distinct_encounters, read_encounters

TOP_SPECIALTIES = 10


def _enc(spark: SparkSession, data_dir: str, cols: list[str]) -> DataFrame:
    return distinct_encounters(read_encounters(spark, data_dir), cols)


def _count_if(cond) -> F.Column:
    return F.count_if(cond)


def _mean(col: str) -> F.Column:
    return mean_half_up(F.sum(col).cast("long"), F.count(col))


# --------------------------------------------------------------------------
# Building blocks
# --------------------------------------------------------------------------

def _bitmask(flags: list[F.Column]) -> F.Column:
    """One bit per flag (at most 63 flags) in a long."""
    mask = F.lit(0).cast("long")
    for i, f in enumerate(flags):
        mask = mask + F.when(f, F.lit(1 << i).cast("long")).otherwise(F.lit(0).cast("long"))
    return mask


def _bit(mask: str, i: int) -> F.Column:
    return F.shiftright(F.col(mask), i).bitwiseAND(F.lit(1))


def _present(name: str, dtype) -> F.Column:
    present = F.col(name).isNotNull()
    if isinstance(dtype, T.StringType):
        present = present & (F.col(name) != NOT_TESTED)
    return present


def column_profile(raw: DataFrame) -> DataFrame:
    """Per column: position, type, cells present (neither null nor 'None'), distinct encounters.

    Each row is reduced to its key and a 50-bit mask of present cells; copies
    of an encounter give the same mask, so removing duplicate (key, mask)
    pairs counts every encounter once while shuffling two numbers per row
    instead of the whole row.  Encounters are then counted per mask, and only
    the few distinct masks are taken apart.
    """
    masks = (raw.select("encounter_id", _bitmask([_present(n, t) for n, t in RAW_COLUMNS]).alias("m"))
             .distinct().groupBy("m").agg(F.count("*").alias("n")))
    wide = masks.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("__rows"),
                     *[F.sum(_bit("m", i) * F.col("n")).alias(f"__c{i}") for i in range(len(RAW_COLUMNS))])
    entries = [F.struct(F.lit(i + 1).alias("position"), F.lit(name).alias("column_name"),
                        F.lit(type_name(dtype)).alias("data_type"),
                        F.coalesce(F.col(f"__c{i}"), F.lit(0)).cast("long").alias("non_null_count"),
                        F.col("__rows").alias("row_count"))
               for i, (name, dtype) in enumerate(RAW_COLUMNS)]
    return wide.select(F.inline(F.array(*entries)))


def missing_ranked(raw: DataFrame) -> DataFrame:
    """Per column: cells null or 'None', and also '?'; ranked, non-zero only.

    Counted over distinct encounters with the same key-and-bitmask reduction
    as ``column_profile``.
    """
    before, after = [], []
    for name, dtype in RAW_COLUMNS:
        if isinstance(dtype, T.StringType):
            before.append(is_missing(name, (NOT_TESTED,)))
            after.append(is_missing(name, (NOT_TESTED, PLACEHOLDER)))
        else:
            before.append(F.col(name).isNull())
            after.append(F.col(name).isNull())
    masks = (raw.select("encounter_id", _bitmask(before).alias("b"), _bitmask(after).alias("a"))
             .distinct().groupBy("b", "a").agg(F.count("*").alias("n")))
    wide = masks.agg(*[F.sum(_bit(mask, i) * F.col("n")).alias(f"__{mask}{i}")
                       for mask in ("b", "a") for i in range(len(RAW_COLUMNS))])
    entries = [F.struct(F.lit(name).alias("column_name"),
                        F.coalesce(F.col(f"__b{i}"), F.lit(0)).cast("long").alias("missing_before"),
                        F.coalesce(F.col(f"__a{i}"), F.lit(0)).cast("long").alias("missing_after"))
               for i, (name, _) in enumerate(RAW_COLUMNS)]
    return (wide.select(F.inline(F.array(*entries)))
            .where(F.col("missing_after") > 0)
            .orderBy(F.col("missing_after").desc(), F.col("column_name").asc()))


# --------------------------------------------------------------------------
# Jobs
# --------------------------------------------------------------------------

def profile_row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = read_encounters(spark, data_dir)
    return raw.agg(F.count(F.lit(1)).alias("total_records"),
                   F.count_distinct("encounter_id").alias("total_encounters"))


def profile_placeholders(spark: SparkSession, data_dir: str) -> DataFrame:
    enc = _enc(spark, data_dir, ["race", "weight", "payer_code", "medical_specialty"])
    return enc.agg(
        _count_if(F.col("race") == PLACEHOLDER).alias("race_missing"),
        _count_if(F.col("weight") == PLACEHOLDER).alias("weight_missing"),
        _count_if(F.col("payer_code") == PLACEHOLDER).alias("payer_missing"),
        _count_if(F.col("medical_specialty") == PLACEHOLDER).alias("specialty_missing"),
        F.count(F.lit(1)).alias("total"),
    )


PROFILE_NULL_COLUMNS = [
    ("race", "missing_race"), ("weight", "missing_weight"), ("payer_code", "missing_payer"),
    ("medical_specialty", "missing_specialty"), ("max_glu_serum", "missing_glu_serum"),
    ("a1cresult", "missing_a1c"), ("diag_1", "missing_diag1"), ("diag_2", "missing_diag2"),
    ("diag_3", "missing_diag3"),
]


def profile_nulls(spark: SparkSession, data_dir: str) -> DataFrame:
    enc = _enc(spark, data_dir, [c for c, _ in PROFILE_NULL_COLUMNS])
    return enc.agg(*[_count_if(is_missing(c)).alias(alias) for c, alias in PROFILE_NULL_COLUMNS],
                   F.count(F.lit(1)).alias("total_rows"))


def profile_target_share(spark: SparkSession, data_dir: str) -> DataFrame:
    enc = _enc(spark, data_dir, ["readmitted"])
    return (share_table(enc, ["readmitted"], [], "count", "percentage")
            .orderBy(F.col("count").desc(), F.col("readmitted").asc()))


def profile_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    enc = _enc(spark, data_dir, ["patient_nbr"])
    agg = enc.agg(F.count(F.lit(1)).alias("total_encounters"),
                  F.count_distinct("patient_nbr").alias("unique_patients"))
    return agg.withColumn("duplicate_encounters",
                          F.col("total_encounters") - F.col("unique_patients"))


def profile_age_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    enc = _enc(spark, data_dir, ["age"])
    return (enc.groupBy("age").agg(F.count(F.lit(1)).alias("cnt"))
            .orderBy(F.col("age").asc_nulls_last()))


def profile_specialty_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    enc = _enc(spark, data_dir, ["medical_specialty"])
    return enc.agg(F.count_distinct("medical_specialty").alias("unique_specialties"),
                   _count_if(F.col("medical_specialty") == PLACEHOLDER).alias("missing_count"))


def profile_top_specialties(spark: SparkSession, data_dir: str, n: int = TOP_SPECIALTIES) -> DataFrame:
    enc = _enc(spark, data_dir, ["medical_specialty"])
    return (enc.where(F.col("medical_specialty").isNotNull()
                      & (F.col("medical_specialty") != PLACEHOLDER))
            .groupBy("medical_specialty").agg(F.count(F.lit(1)).alias("cnt"))
            .orderBy(F.col("cnt").desc(), F.col("medical_specialty").asc())
            .limit(n))


def profile_diagnosis_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    # Distinct counts are unaffected by re-sent rows, so no deduplication.
    raw = read_encounters(spark, data_dir)
    return raw.agg(F.count_distinct("diag_1").alias("diag1_unique"),
                   F.count_distinct("diag_2").alias("diag2_unique"),
                   F.count_distinct("diag_3").alias("diag3_unique"))


def profile_prior_utilization(spark: SparkSession, data_dir: str) -> DataFrame:
    enc = _enc(spark, data_dir, ["number_inpatient", "number_outpatient", "number_emergency"])
    return enc.agg(_mean("number_inpatient").alias("avg_inpatient"),
                   F.max("number_inpatient").alias("max_inpatient"),
                   _mean("number_outpatient").alias("avg_outpatient"),
                   _mean("number_emergency").alias("avg_emergency"))


def profile_outcome_within_age(spark: SparkSession, data_dir: str) -> DataFrame:
    enc = _enc(spark, data_dir, ["age", "readmitted"])
    enc = enc.select(F.nullif("age", F.lit(PLACEHOLDER)).alias("age"),
                     F.nullif("readmitted", F.lit(PLACEHOLDER)).alias("readmitted"))
    return (share_table(enc, ["age", "readmitted"], ["age"], "patient_count", "pct_within_age")
            .orderBy(F.col("age").asc_nulls_last(), F.col("readmitted").asc_nulls_last()))


def profile_outcome_by_a1c(spark: SparkSession, data_dir: str) -> DataFrame:
    enc = _enc(spark, data_dir, ["a1cresult", "readmitted"])
    enc = enc.select(F.when(is_missing("a1cresult"), F.lit("Not Tested"))
                     .otherwise(F.lit("Tested")).alias("hba1c_status"), "readmitted")
    return (share_table(enc, ["hba1c_status", "readmitted"], ["hba1c_status"], "count", "pct")
            .orderBy(F.col("hba1c_status").asc(), F.col("readmitted").asc_nulls_last()))


def profile_stay_by_outcome(spark: SparkSession, data_dir: str) -> DataFrame:
    enc = _enc(spark, data_dir, ["readmitted", "time_in_hospital"])
    return (enc.groupBy("readmitted")
            .agg(_mean("time_in_hospital").alias("avg_days"),
                 F.min("time_in_hospital").alias("min_days"),
                 F.max("time_in_hospital").alias("max_days"),
                 F.count(F.lit(1)).alias("count"))
            .orderBy(F.col("readmitted").asc_nulls_last()))


def profile_meds_by_outcome(spark: SparkSession, data_dir: str) -> DataFrame:
    enc = _enc(spark, data_dir, ["readmitted", "num_medications"])
    return (enc.groupBy("readmitted")
            .agg(_mean("num_medications").alias("avg_meds"),
                 F.min("num_medications").alias("min_meds"),
                 F.max("num_medications").alias("max_meds"))
            .orderBy(F.col("readmitted").asc_nulls_last()))


def profile_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    return column_profile(read_encounters(spark, data_dir))


def profile_missing_ranked(spark: SparkSession, data_dir: str) -> DataFrame:
    return missing_ranked(read_encounters(spark, data_dir))


# --------------------------------------------------------------------------
# Reference SQL (DuckDB dialect)
# --------------------------------------------------------------------------

_E = "e AS (SELECT DISTINCT * FROM encounters)"


def _mean_sql(c: str) -> str:
    return f"CAST(((200 * SUM({c}) + COUNT({c})) // (2 * COUNT({c}))) / 100.0 AS DOUBLE)"


def _pct_sql(num: str, den: str) -> str:
    return f"CAST(((20000 * ({num}) + ({den})) // (2 * ({den}))) / 100.0 AS DOUBLE)"


PROFILE_ROW_COUNT_SQL = """
SELECT COUNT(*) AS total_records, COUNT(DISTINCT encounter_id) AS total_encounters FROM encounters"""

PROFILE_PLACEHOLDERS_SQL = f"""WITH {_E}
SELECT COUNT(*) FILTER (WHERE race = '?') AS race_missing,
  COUNT(*) FILTER (WHERE weight = '?') AS weight_missing,
  COUNT(*) FILTER (WHERE payer_code = '?') AS payer_missing,
  COUNT(*) FILTER (WHERE medical_specialty = '?') AS specialty_missing,
  COUNT(*) AS total
FROM e"""


def _miss(c: str) -> str:
    return f"COUNT(*) FILTER (WHERE {c} IS NULL OR {c} IN ('?', 'None'))"


PROFILE_NULLS_SQL = f"""WITH {_E}
SELECT {_miss('race')} AS missing_race, {_miss('weight')} AS missing_weight,
  {_miss('payer_code')} AS missing_payer, {_miss('medical_specialty')} AS missing_specialty,
  {_miss('max_glu_serum')} AS missing_glu_serum, {_miss('a1cresult')} AS missing_a1c,
  {_miss('diag_1')} AS missing_diag1, {_miss('diag_2')} AS missing_diag2,
  {_miss('diag_3')} AS missing_diag3, COUNT(*) AS total_rows
FROM e"""

PROFILE_TARGET_SHARE_SQL = f"""WITH {_E},
c AS (SELECT readmitted, COUNT(*) AS count FROM e GROUP BY readmitted)
SELECT readmitted, count, {_pct_sql('count', 'SUM(count) OVER ()')} AS percentage
FROM c ORDER BY count DESC, readmitted"""

PROFILE_DUPLICATES_SQL = f"""WITH {_E}
SELECT COUNT(*) AS total_encounters, COUNT(DISTINCT patient_nbr) AS unique_patients,
  COUNT(*) - COUNT(DISTINCT patient_nbr) AS duplicate_encounters
FROM e"""

PROFILE_AGE_COUNTS_SQL = f"""WITH {_E}
SELECT age, COUNT(*) AS cnt FROM e GROUP BY age ORDER BY age NULLS LAST"""

PROFILE_SPECIALTY_CARDINALITY_SQL = f"""WITH {_E}
SELECT COUNT(DISTINCT medical_specialty) AS unique_specialties,
  COUNT(*) FILTER (WHERE medical_specialty = '?') AS missing_count
FROM e"""

PROFILE_TOP_SPECIALTIES_SQL = f"""WITH {_E}
SELECT medical_specialty, COUNT(*) AS cnt FROM e
WHERE medical_specialty IS NOT NULL AND medical_specialty <> '?'
GROUP BY medical_specialty ORDER BY cnt DESC, medical_specialty LIMIT 10"""

PROFILE_DIAGNOSIS_CARDINALITY_SQL = """
SELECT COUNT(DISTINCT diag_1) AS diag1_unique, COUNT(DISTINCT diag_2) AS diag2_unique,
  COUNT(DISTINCT diag_3) AS diag3_unique FROM encounters"""

PROFILE_PRIOR_UTILIZATION_SQL = f"""WITH {_E}
SELECT {_mean_sql('number_inpatient')} AS avg_inpatient, MAX(number_inpatient) AS max_inpatient,
  {_mean_sql('number_outpatient')} AS avg_outpatient, {_mean_sql('number_emergency')} AS avg_emergency
FROM e"""

PROFILE_OUTCOME_WITHIN_AGE_SQL = f"""WITH {_E},
c AS (SELECT NULLIF(age, '?') AS age, NULLIF(readmitted, '?') AS readmitted, COUNT(*) AS patient_count
      FROM e GROUP BY 1, 2)
SELECT age, readmitted, patient_count,
  {_pct_sql('patient_count', 'SUM(patient_count) OVER (PARTITION BY age)')} AS pct_within_age
FROM c ORDER BY age NULLS LAST, readmitted NULLS LAST"""

PROFILE_OUTCOME_BY_A1C_SQL = f"""WITH {_E},
c AS (SELECT CASE WHEN a1cresult IS NULL OR a1cresult IN ('?', 'None') THEN 'Not Tested' ELSE 'Tested' END
        AS hba1c_status, readmitted, COUNT(*) AS count FROM e GROUP BY 1, 2)
SELECT hba1c_status, readmitted, count,
  {_pct_sql('count', 'SUM(count) OVER (PARTITION BY hba1c_status)')} AS pct
FROM c ORDER BY hba1c_status, readmitted"""

PROFILE_STAY_BY_OUTCOME_SQL = f"""WITH {_E}
SELECT readmitted, {_mean_sql('time_in_hospital')} AS avg_days, MIN(time_in_hospital) AS min_days,
  MAX(time_in_hospital) AS max_days, COUNT(*) AS count
FROM e GROUP BY readmitted ORDER BY readmitted"""

PROFILE_MEDS_BY_OUTCOME_SQL = f"""WITH {_E}
SELECT readmitted, {_mean_sql('num_medications')} AS avg_meds, MIN(num_medications) AS min_meds,
  MAX(num_medications) AS max_meds
FROM e GROUP BY readmitted ORDER BY readmitted"""


def _columns_sql() -> str:
    parts = []
    for i, (name, dtype) in enumerate(RAW_COLUMNS):
        tname = type_name(dtype)
        cond = f"{name} IS NOT NULL" + (f" AND {name} <> 'None'" if tname == "string" else "")
        parts.append(f"SELECT CAST({i + 1} AS INTEGER) AS position, '{name}' AS column_name, "
                     f"'{tname}' AS data_type, COUNT(*) FILTER (WHERE {cond}) AS non_null_count, "
                     f"COUNT(*) AS row_count FROM e")
    return f"WITH {_E}\n" + "\nUNION ALL ".join(parts)


def _missing_ranked_sql() -> str:
    parts = []
    for name, dtype in RAW_COLUMNS:
        if type_name(dtype) == "string":
            before = f"{name} IS NULL OR {name} = 'None'"
            after = f"{name} IS NULL OR {name} IN ('None', '?')"
        else:
            before = after = f"{name} IS NULL"
        parts.append(f"SELECT '{name}' AS column_name, COUNT(*) FILTER (WHERE {before}) AS missing_before, "
                     f"COUNT(*) FILTER (WHERE {after}) AS missing_after FROM e")
    return (f"WITH {_E}, m AS (\n" + "\nUNION ALL ".join(parts) +
            ")\nSELECT * FROM m WHERE missing_after > 0 ORDER BY missing_after DESC, column_name")


PROFILE_COLUMNS_SQL = _columns_sql()
PROFILE_MISSING_RANKED_SQL = _missing_ranked_sql()
