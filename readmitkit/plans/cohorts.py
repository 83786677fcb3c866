"""Cohort reports: 30-day readmission rate by one or two keys.

Every report is ``rate_table`` over distinct encounters with the hit
``readmitted = '<30'``: one grouped aggregation with a map-side partial
step, then a sort of the (small) result.  Keys are derived with the column
functions in ``readmitkit.functions``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from readmitkit.functions.codes import (
    admission_type_group,
    diagnosis_count_group,
    discharge_group,
    flag,
    prior_inpatient_group,
    utilization_tier,
)
from readmitkit.functions.icd9 import icd9_group
from readmitkit.functions.missing import null_if_placeholder
from readmitkit.operators.rates import rate_table
from readmitkit.schema import KEY_DRUGS, PLACEHOLDER, READMIT_30_VALUE, UNKNOWN
from readmitkit.sources.tables import distinct_encounters, read_encounters

MIN_SPECIALTY_TOTAL = 100
TOP_RATE_SPECIALTIES = 15
MIN_DISPOSITION_TOTAL = 50
MIN_AGE_DIAGNOSIS_TOTAL = 50
TOP_UTILIZERS = 20


def _enc(spark: SparkSession, data_dir: str, cols: list[str]) -> DataFrame:
    return distinct_encounters(read_encounters(spark, data_dir), [*cols, "readmitted"])


def _rates(df: DataFrame, keys: list[str], **kw) -> DataFrame:
    return rate_table(df, keys, F.col("readmitted") == READMIT_30_VALUE, **kw)


def total_visits() -> F.Column:
    """Prior-year outpatient + inpatient + emergency visits; null if any is null."""
    return F.col("number_outpatient") + F.col("number_inpatient") + F.col("number_emergency")


def rate_by_age(spark: SparkSession, data_dir: str) -> DataFrame:
    out = _rates(_enc(spark, data_dir, ["age"]), ["age"])
    return (out.select("age", "readmit_30", "total", "readmit_rate")
            .orderBy(F.col("age").asc_nulls_last()))


def rate_by_race(spark: SparkSession, data_dir: str) -> DataFrame:
    enc = _enc(spark, data_dir, ["race"]).withColumn(
        "race", F.coalesce(null_if_placeholder("race"), F.lit(UNKNOWN)))
    return (_rates(enc, ["race"], rate_name="readmit_30_rate")
            .orderBy(F.col("total").desc(), F.col("race").asc()))


def rate_by_gender(spark: SparkSession, data_dir: str) -> DataFrame:
    enc = _enc(spark, data_dir, ["gender"]).withColumn("gender", null_if_placeholder("gender"))
    return (_rates(enc, ["gender"], rate_name="readmit_30_rate")
            .orderBy(F.col("total").desc(), F.col("gender").asc_nulls_last()))


def rate_top_specialties(spark: SparkSession, data_dir: str, n: int = TOP_RATE_SPECIALTIES,
                         min_total: int = MIN_SPECIALTY_TOTAL) -> DataFrame:
    enc = _enc(spark, data_dir, ["medical_specialty"]).where(
        F.col("medical_specialty").isNotNull() & (F.col("medical_specialty") != PLACEHOLDER))
    out = _rates(enc, ["medical_specialty"], total_name="total_encounters")
    return (out.where(F.col("total_encounters") > min_total)
            .orderBy(F.col("readmit_rate").desc(), F.col("medical_specialty").asc())
            .limit(n))


def rate_by_prior_inpatient(spark: SparkSession, data_dir: str) -> DataFrame:
    enc = _enc(spark, data_dir, ["number_inpatient"]).select(
        prior_inpatient_group("number_inpatient").alias("prior_inpatient_group"), "readmitted")
    return (_rates(enc, ["prior_inpatient_group"])
            .orderBy(F.col("readmit_rate").asc(), F.col("prior_inpatient_group").asc()))


def rate_by_disposition(spark: SparkSession, data_dir: str,
                        min_total: int = MIN_DISPOSITION_TOTAL) -> DataFrame:
    out = _rates(_enc(spark, data_dir, ["discharge_disposition_id"]), ["discharge_disposition_id"])
    return (out.where(F.col("total") > min_total)
            .orderBy(F.col("readmit_rate").desc(), F.col("discharge_disposition_id").asc_nulls_last()))


def rate_by_insulin(spark: SparkSession, data_dir: str) -> DataFrame:
    enc = _enc(spark, data_dir, ["insulin"]).withColumn("insulin", null_if_placeholder("insulin"))
    return _rates(enc, ["insulin"]).orderBy(F.col("readmit_rate").desc())


def rate_by_treatment(spark: SparkSession, data_dir: str) -> DataFrame:
    enc = (_enc(spark, data_dir, ["change", "diabetesmed"])
           .withColumn("change", null_if_placeholder("change"))
           .withColumn("diabetesmed", null_if_placeholder("diabetesmed")))
    return _rates(enc, ["change", "diabetesmed"]).orderBy(F.col("readmit_rate").desc())


def top_prior_utilizers(spark: SparkSession, data_dir: str, n: int = TOP_UTILIZERS) -> DataFrame:
    enc = distinct_encounters(read_encounters(spark, data_dir),
                              ["patient_nbr", "number_outpatient", "number_inpatient",
                               "number_emergency", "readmitted"])
    return (enc.select("encounter_id", "patient_nbr",
                       total_visits().alias("total_visits_prior"), "readmitted")
            .orderBy(F.col("total_visits_prior").desc_nulls_last(), F.col("encounter_id").asc())
            .limit(n))


def rate_by_utilization_tier(spark: SparkSession, data_dir: str) -> DataFrame:
    enc = _enc(spark, data_dir, ["number_outpatient", "number_inpatient", "number_emergency"])
    enc = enc.select(utilization_tier(total_visits()).alias("utilization_tier"), "readmitted")
    return (_rates(enc, ["utilization_tier"], rate_name="readmit_rate_30")
            .orderBy(F.col("readmit_rate_30").desc()))


def _with_primary_code(spark: SparkSession, data_dir: str, cols: list[str]) -> DataFrame:
    enc = _enc(spark, data_dir, ["diag_1", *cols])
    return enc.where(F.col("diag_1").isNotNull() & (F.col("diag_1") != PLACEHOLDER))


def rate_by_diagnosis(spark: SparkSession, data_dir: str) -> DataFrame:
    enc = _with_primary_code(spark, data_dir, []).select(
        icd9_group("diag_1", "C").alias("diagnosis_category"), "readmitted")
    return _rates(enc, ["diagnosis_category"]).orderBy(F.col("readmit_rate").desc())


def med_changes_count(drugs=KEY_DRUGS) -> F.Column:
    """How many drugs are prescribed or changed: non-null, not '?', not 'No'."""
    total = F.lit(0)
    for d in drugs:
        c = F.col(d)
        total = total + flag(c.isNotNull() & (c != PLACEHOLDER) & (c != "No"))
    return total.cast("int")


def rate_by_med_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    enc = _enc(spark, data_dir, KEY_DRUGS).select(med_changes_count().alias("med_changes"), "readmitted")
    return _rates(enc, ["med_changes"]).orderBy("med_changes")


def rate_by_discharge_group(spark: SparkSession, data_dir: str) -> DataFrame:
    enc = _enc(spark, data_dir, ["discharge_disposition_id"]).select(
        discharge_group("discharge_disposition_id").alias("discharge_group"), "readmitted")
    return _rates(enc, ["discharge_group"]).orderBy(F.col("readmit_rate").desc())


def rate_by_admission_type(spark: SparkSession, data_dir: str) -> DataFrame:
    enc = _enc(spark, data_dir, ["admission_type_id"]).select(
        admission_type_group("admission_type_id").alias("admission_type"), "readmitted")
    return _rates(enc, ["admission_type"]).orderBy(F.col("readmit_rate").desc())


def rate_by_age_diagnosis(spark: SparkSession, data_dir: str,
                          min_total: int = MIN_AGE_DIAGNOSIS_TOTAL) -> DataFrame:
    enc = _with_primary_code(spark, data_dir, ["age"]).select(
        "age", icd9_group("diag_1", "D").alias("diag_group"), "readmitted")
    return (_rates(enc, ["age", "diag_group"])
            .where(F.col("total") > min_total)
            .select("age", "diag_group", "total", "readmit_rate")
            .orderBy(F.col("age").asc_nulls_last(), F.col("diag_group").asc()))


def rate_by_diagnosis_count(spark: SparkSession, data_dir: str) -> DataFrame:
    enc = _enc(spark, data_dir, ["number_diagnoses"]).select(
        diagnosis_count_group("number_diagnoses").alias("diagnosis_count_group"), "readmitted")
    return _rates(enc, ["diagnosis_count_group"]).orderBy("diagnosis_count_group")


# --------------------------------------------------------------------------
# Reference SQL (DuckDB dialect)
# --------------------------------------------------------------------------

_E = "e AS (SELECT DISTINCT * FROM encounters)"
_HITS = "COUNT(*) FILTER (WHERE readmitted = '<30')"
_RATE = f"CAST(((20000 * {_HITS} + COUNT(*)) // (2 * COUNT(*))) / 100.0 AS DOUBLE)"


def _rate_sql(key_expr: str, key_name: str, where: str = "", rate_name: str = "readmit_rate",
              order: str = "", having: str = "", total_name: str = "total") -> str:
    w = f"WHERE {where}" if where else ""
    h = f"HAVING {having}" if having else ""
    o = f"ORDER BY {order}" if order else ""
    return (f"WITH {_E}\nSELECT {key_expr} AS {key_name}, COUNT(*) AS {total_name}, "
            f"{_HITS} AS readmit_30, {_RATE} AS {rate_name}\nFROM e {w} GROUP BY 1 {h} {o}")


RATE_BY_AGE_SQL = f"""WITH {_E}
SELECT age, {_HITS} AS readmit_30, COUNT(*) AS total, {_RATE} AS readmit_rate
FROM e GROUP BY age ORDER BY age NULLS LAST"""

RATE_BY_RACE_SQL = _rate_sql("COALESCE(NULLIF(race, '?'), 'Unknown')", "race",
                             rate_name="readmit_30_rate", order="total DESC, race")

RATE_BY_GENDER_SQL = _rate_sql("NULLIF(gender, '?')", "gender", rate_name="readmit_30_rate",
                               order="total DESC")

RATE_TOP_SPECIALTIES_SQL = _rate_sql(
    "medical_specialty", "medical_specialty",
    where="medical_specialty IS NOT NULL AND medical_specialty <> '?'",
    having="COUNT(*) > 100", total_name="total_encounters",
    order="readmit_rate DESC, medical_specialty LIMIT 15")

RATE_BY_PRIOR_INPATIENT_SQL = _rate_sql(
    "CASE WHEN number_inpatient = 0 THEN '0' WHEN number_inpatient = 1 THEN '1' "
    "WHEN number_inpatient IN (2, 3) THEN '2-3' ELSE '4+' END",
    "prior_inpatient_group", order="readmit_rate, prior_inpatient_group")

RATE_BY_DISPOSITION_SQL = _rate_sql("discharge_disposition_id", "discharge_disposition_id",
                                    having="COUNT(*) > 50",
                                    order="readmit_rate DESC, discharge_disposition_id")

RATE_BY_INSULIN_SQL = _rate_sql("NULLIF(insulin, '?')", "insulin", order="readmit_rate DESC")

RATE_BY_TREATMENT_SQL = f"""WITH {_E}
SELECT NULLIF(change, '?') AS change, NULLIF(diabetesmed, '?') AS diabetesmed, COUNT(*) AS total,
  {_HITS} AS readmit_30, {_RATE} AS readmit_rate
FROM e GROUP BY 1, 2 ORDER BY readmit_rate DESC"""

TOP_PRIOR_UTILIZERS_SQL = f"""WITH {_E}
SELECT encounter_id, patient_nbr,
  number_outpatient + number_inpatient + number_emergency AS total_visits_prior, readmitted
FROM e ORDER BY total_visits_prior DESC NULLS LAST, encounter_id LIMIT 20"""

RATE_BY_UTILIZATION_TIER_SQL = _rate_sql(
    "CASE WHEN number_outpatient + number_inpatient + number_emergency = 0 THEN 'No Prior Visits' "
    "WHEN number_outpatient + number_inpatient + number_emergency BETWEEN 1 AND 3 THEN 'Low Utilization' "
    "WHEN number_outpatient + number_inpatient + number_emergency BETWEEN 4 AND 7 THEN 'Medium Utilization' "
    "ELSE 'High Utilization' END", "utilization_tier", rate_name="readmit_rate_30",
    order="readmit_rate_30 DESC")

_X = "TRY_CAST(diag_1 AS DOUBLE)"
_NUM = "regexp_full_match(diag_1, '[0-9]+(\\.[0-9]+)?')"

def _changed(d: str) -> str:
    return f"(CASE WHEN {d} IS NOT NULL AND {d} NOT IN ('?', 'No') THEN 1 ELSE 0 END)"


RATE_BY_MED_CHANGES_SQL = _rate_sql(
    "CAST(" + " + ".join(_changed(d) for d in KEY_DRUGS) + " AS INTEGER)", "med_changes",
    order="med_changes")

RATE_BY_DISCHARGE_GROUP_SQL = _rate_sql(
    "CASE WHEN discharge_disposition_id IN (1, 6, 8) THEN 'Home' "
    "WHEN discharge_disposition_id IN (2, 3, 4, 5, 15, 22, 23, 24, 30) THEN 'Transfer/Facility' "
    "WHEN discharge_disposition_id IN (11, 13, 14, 19, 20, 21) THEN 'Expired/Hospice' "
    "WHEN discharge_disposition_id IN (9, 12) THEN 'Still Inpatient' ELSE 'Other/Unknown' END",
    "discharge_group", order="readmit_rate DESC")

RATE_BY_ADMISSION_TYPE_SQL = _rate_sql(
    "CASE admission_type_id WHEN 1 THEN 'Emergency' WHEN 2 THEN 'Urgent' WHEN 3 THEN 'Elective' "
    "WHEN 4 THEN 'Newborn' WHEN 7 THEN 'Trauma' ELSE 'Other/Unknown' END",
    "admission_type", order="readmit_rate DESC")

RATE_BY_AGE_DIAGNOSIS_SQL = f"""WITH {_E}
SELECT age, CASE WHEN NOT {_NUM} THEN 'Other'
    WHEN {_X} BETWEEN 390 AND 459 OR {_X} = 785 THEN 'Circulatory'
    WHEN {_X} BETWEEN 460 AND 519 OR {_X} = 786 THEN 'Respiratory'
    WHEN {_X} BETWEEN 250 AND 250.99 THEN 'Diabetes' ELSE 'Other' END AS diag_group,
  COUNT(*) AS total, {_RATE} AS readmit_rate
FROM e WHERE diag_1 IS NOT NULL AND diag_1 <> '?'
GROUP BY 1, 2 HAVING COUNT(*) > 50 ORDER BY age NULLS LAST, diag_group"""

RATE_BY_DIAGNOSIS_COUNT_SQL = _rate_sql(
    "CASE WHEN number_diagnoses BETWEEN 1 AND 3 THEN '1-3' WHEN number_diagnoses BETWEEN 4 AND 6 THEN '4-6' "
    "WHEN number_diagnoses BETWEEN 7 AND 9 THEN '7-9' ELSE '9+' END", "diagnosis_count_group",
    order="diagnosis_count_group")
