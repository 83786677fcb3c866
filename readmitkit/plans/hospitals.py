"""Reports that need to know when and where an encounter began.

``admissions`` has one row per registered encounter, with hospital and time.
Encounters without a row there, and rows of unknown encounters, are left out
of all reports here.

Rates by hospital and month, and the readmissions that a hospital's case mix
predicts, are sums over small tables of counts, so that neither a large
hospital nor a common diagnosis is ever gathered in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from readmitkit.functions.rounding import mean_half_up, pct_half_up
from readmitkit.operators.sequence import with_next
from readmitkit.plans.warehouse import fact_rows
from readmitkit.session import path_in, workspace_dir
from readmitkit.sources.sinks import read_stored, replace_table
from readmitkit.sources.tables import distinct_encounters, read_encounters, read_table

READMISSION_DAYS = 30


def join_admissions(encounters: DataFrame, admissions: DataFrame) -> DataFrame:
    """Encounters with their admissions.

    Both tables grow alike.  Compressed files make them look small enough to
    broadcast, which would gather all their rows in the driver.
    """
    return encounters.join(admissions.hint("merge"), "encounter_id")


def link_next_admissions(encounters: DataFrame, admissions: DataFrame) -> DataFrame:
    """Each encounter's next admission of the same patient, and the outcome that follows from the dates.

    ``days_to_next`` counts from the discharge date and is negative when stays
    overlap; it and the outcome are null if the length of stay is.
    """
    dated = join_admissions(encounters, admissions.select("encounter_id", "admitted_at"))
    day = F.to_date("admitted_at")
    linked = with_next(dated, "patient_nbr", day, ["admitted_at", "encounter_id"], ["admitted_at", "encounter_id"])
    discharged = F.date_add(day, F.col("time_in_hospital"))
    days = F.date_diff(F.to_date("next.admitted_at"), discharged)
    outcome = F.when(F.col("next").isNull(), "NO").when(days <= READMISSION_DAYS, "<30").when(
        days > READMISSION_DAYS, ">30")
    return linked.select("encounter_id", "patient_nbr", F.col("next.encounter_id").alias("next_encounter_id"),
                         days.alias("days_to_next"), outcome.alias("dated_outcome"), "readmitted")


def excess_readmissions(fact: DataFrame) -> DataFrame:
    """Readmissions per hospital against those that its case mix predicts.

    An encounter's predicted risk is the readmission rate, over all hospitals,
    of its age band and primary diagnosis group.
    """
    cells = fact.groupBy("hospital_id", "age", "diag_1_category").agg(
        F.count("*").alias("n"), F.sum("readmit_30").alias("hits"))
    alike = Window.partitionBy("age", "diag_1_category")
    risk = F.sum("hits").over(alike) / F.sum("n").over(alike)
    sums = cells.withColumn("expected", F.col("n") * risk).groupBy("hospital_id").agg(
        F.sum("n").alias("encounters"), F.sum("hits").cast("long").alias("readmit_30"),
        F.sum("expected").alias("expected"))
    ratio = F.when(F.col("expected") > 0, F.col("readmit_30") / F.col("expected"))
    return sums.withColumn("excess_ratio", ratio)


def monthly_kpis(fact: DataFrame, months: int = 12) -> DataFrame:
    """Readmission KPIs per hospital and month of admission, and the rate over the last ``months`` calendar months."""
    month = F.trunc(F.to_date("admitted_at"), "month")
    sums = fact.groupBy("hospital_id", month.alias("month")).agg(
        F.count("*").alias("total_encounters"), F.sum("readmit_30").cast("long").alias("readmit_30_count"),
        *(f(c).alias(f"{c}_{name}") for c in ("time_in_hospital", "num_medications")
          for name, f in (("sum", F.sum), ("n", F.count))))
    number = F.year("month") * 12 + F.month("month")
    recent = Window.partitionBy("hospital_id").orderBy(number).rangeBetween(1 - months, 0)
    return sums.select(
        "hospital_id", "month", "total_encounters", "readmit_30_count",
        pct_half_up("readmit_30_count", "total_encounters").alias("readmit_30_rate_pct"),
        mean_half_up("time_in_hospital_sum", "time_in_hospital_n").alias("avg_los_days"),
        mean_half_up("num_medications_sum", "num_medications_n").alias("avg_num_medications"),
        pct_half_up(F.sum("readmit_30_count").over(recent), F.sum("total_encounters").over(recent))
        .alias(f"rate_{months}_months_pct"))


# --------------------------------------------------------------------------
# Jobs
# --------------------------------------------------------------------------

def _dated_fact(spark: SparkSession, data_dir: str, columns: list[str]) -> DataFrame:
    return join_admissions(fact_rows(spark, data_dir, columns), read_table(spark, data_dir, "admissions"))


def link_readmissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return each encounter with the patient's next admission."""
    encounters = distinct_encounters(read_encounters(spark, data_dir),
                                     ["encounter_id", "patient_nbr", "time_in_hospital", "readmitted"])
    folder = path_in(workspace_dir(spark, data_dir), "hospitals")
    replace_table(link_next_admissions(encounters, read_table(spark, data_dir, "admissions")), folder,
                  "linked_encounters")
    return read_stored(spark, folder, "linked_encounters")


def hospital_excess_readmissions(spark: SparkSession, data_dir: str) -> DataFrame:
    return excess_readmissions(_dated_fact(spark, data_dir, ["age", "diag_1_category", "readmit_30"]))


def hospital_kpis_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    return monthly_kpis(_dated_fact(spark, data_dir, ["readmit_30", "time_in_hospital", "num_medications"]))


# --------------------------------------------------------------------------
# Reference SQL (DuckDB dialect)
# --------------------------------------------------------------------------

_DATED = """
e AS (SELECT DISTINCT encounter_id, patient_nbr, time_in_hospital, num_medications, readmitted FROM encounters),
d AS (SELECT e.*, hospital_id, admitted_at, CAST(admitted_at AS DATE) AS day,
        CASE WHEN readmitted = '<30' THEN 1 ELSE 0 END AS hit
      FROM e JOIN admissions USING (encounter_id))"""

LINK_READMISSIONS_SQL = f"""WITH {_DATED},
n AS (SELECT *, lead(encounter_id) OVER w AS next_encounter_id,
        CAST(lead(day) OVER w - (day + time_in_hospital) AS INTEGER) AS days_to_next
      FROM d WINDOW w AS (PARTITION BY patient_nbr ORDER BY admitted_at, encounter_id))
SELECT encounter_id, patient_nbr, next_encounter_id, days_to_next,
  CASE WHEN next_encounter_id IS NULL THEN 'NO' WHEN days_to_next <= 30 THEN '<30'
       WHEN days_to_next > 30 THEN '>30' END AS dated_outcome, readmitted FROM n"""


def _half_up(total: str, n: str) -> str:
    return f"CASE WHEN {n} > 0 THEN CAST((200 * {total} + {n}) // (2 * {n}) AS DOUBLE) / 100 END"


HOSPITAL_KPIS_MONTHLY_SQL = f"""WITH {_DATED},
m AS (SELECT hospital_id, CAST(date_trunc('month', day) AS DATE) AS month, COUNT(*) AS n, SUM(hit) AS hits,
        SUM(time_in_hospital) AS los, COUNT(time_in_hospital) AS los_n,
        SUM(num_medications) AS meds, COUNT(num_medications) AS meds_n
      FROM d GROUP BY 1, 2),
y AS (SELECT a.hospital_id, a.month, SUM(b.n) AS n, SUM(b.hits) AS hits FROM m a JOIN m b
        ON a.hospital_id = b.hospital_id AND b.month BETWEEN a.month - INTERVAL 11 MONTH AND a.month GROUP BY 1, 2)
SELECT m.hospital_id, m.month, m.n AS total_encounters, CAST(m.hits AS BIGINT) AS readmit_30_count,
  {_half_up('100 * m.hits', 'm.n')} AS readmit_30_rate_pct, {_half_up('los', 'los_n')} AS avg_los_days,
  {_half_up('meds', 'meds_n')} AS avg_num_medications, {_half_up('100 * y.hits', 'y.n')} AS rate_12_months_pct
FROM m JOIN y ON m.hospital_id = y.hospital_id AND m.month = y.month"""
