"""Reports by hospital and time, risk factors and deciles, on hand-worked rows made up for the tests."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from readmitkit.operators.sequence import with_next
from readmitkit.plans import cleaning, eda, features, hospitals, risk
from readmitkit.schema import RAW_SCHEMA
from readmitkit.sources.tables import read_encounters


def test_next_admission_and_outcome(spark):
    encounters = spark.createDataFrame(
        [(5, 1, 2, "NO"), (3, 1, 3, "<30"), (4, 1, 1, ">30"), (6, 1, None, "NO"), (7, 1, 1, "NO"), (8, 2, 1, "NO"),
         (9, 2, 1, "NO")],
        "encounter_id long, patient_nbr long, time_in_hospital int, readmitted string")
    # Encounters 3 and 5 begin in the same minute; 9 has no admission, and 99 no encounter.
    times = {3: (2020, 1, 1, 8), 5: (2020, 1, 1, 8), 4: (2020, 1, 1, 9), 6: (2020, 3, 1, 0), 7: (2020, 3, 1, 5),
             8: (2021, 1, 1, 0), 99: (2020, 1, 1, 8)}
    admissions = spark.createDataFrame([(i, dt.datetime(*at)) for i, at in times.items()],
                                       "encounter_id long, admitted_at timestamp_ntz")
    found = {row[0]: tuple(row)[2:5] for row in hospitals.link_next_admissions(encounters, admissions).collect()}
    assert found == {3: (5, -3, "<30"), 5: (4, -2, "<30"), 4: (6, 59, ">30"), 6: (7, None, None), 7: (None, None, "NO"),
                     8: (None, None, "NO")}


def test_linking_admissions_broadcasts_no_table(spark, tmp_path):
    ids = spark.range(1000)
    ids.select(F.col("id").alias("encounter_id"), (F.col("id") % 9).alias("patient_nbr"), F.lit(1).alias(
        "time_in_hospital"), F.lit("NO").alias("readmitted")).write.parquet(f"{tmp_path}/e")
    ids.select(F.col("id").alias("encounter_id"), F.lit(dt.datetime(2020, 1, 1)).alias("admitted_at")).write.parquet(
        f"{tmp_path}/a")
    linked = hospitals.link_next_admissions(spark.read.parquet(f"{tmp_path}/e"), spark.read.parquet(f"{tmp_path}/a"))
    assert "Broadcast" not in linked._jdf.queryExecution().executedPlan().toString()
    assert linked.where("next_encounter_id is null").count() == 9


def test_next_row_of_a_group_with_most_rows(spark):
    rows = spark.range(3000).select(F.when(F.col("id") % 10 < 9, 0).otherwise(F.col("id")).alias("g"), "id")
    got = with_next(rows, "g", F.floor(F.col("id") / 100), ["id"], ["id"]).where("g = 0").orderBy("id").collect()
    ids = [row["id"] for row in got]
    assert [row["next"] and row["next"]["id"] for row in got] == [*ids[1:], None]


def test_excess_readmissions_of_two_hospitals(spark):
    fact = spark.createDataFrame(
        [(1, "a", "x", 1), (1, "a", "x", 0), (2, "a", "x", 0), (2, "a", "x", 0), (2, "b", "x", 1), (3, "c", "y", 0)],
        "hospital_id long, age string, diag_1_category string, readmit_30 int")
    found = {row[0]: tuple(row)[1:] for row in hospitals.excess_readmissions(fact).collect()}
    assert found == {1: (2, 1, 0.5, 2.0), 2: (3, 1, 1.5, 1 / 1.5), 3: (1, 0, 0.0, None)}


def test_yearly_rate_over_months_with_gaps(spark):
    fact = spark.createDataFrame(
        [(1, dt.datetime(2020, 1, 31), 1, 2, None), (1, dt.datetime(2020, 12, 1), 0, 3, None),
         (1, dt.datetime(2021, 1, 1), 0, None, 5)],
        "hospital_id long, admitted_at timestamp_ntz, readmit_30 int, time_in_hospital int, num_medications int")
    found = [tuple(row)[1:] for row in hospitals.monthly_kpis(fact).orderBy("month").collect()]
    assert found == [(dt.date(2020, 1, 1), 1, 1, 100.0, 2.0, None, 100.0),
                     (dt.date(2020, 12, 1), 1, 0, 0.0, 3.0, None, 50.0),
                     (dt.date(2021, 1, 1), 1, 0, 0.0, None, 5.0, 0.0)]


def test_chi_squared_tail():
    assert risk.chi_squared_tail(2.0, 2) == pytest.approx(math.exp(-1), abs=1e-15)
    # Textbook critical values at 5 %, which are given to three places.
    for dof, critical in ((1, 3.841), (5, 11.070), (10, 18.307), (99, 123.225)):
        assert risk.chi_squared_tail(critical, dof) == pytest.approx(0.05, abs=2e-5)
    assert risk.chi_squared_tail(0.0, 3) == 1.0 and risk.chi_squared_tail(1e5, 3) == 0.0


def test_factors_against_the_label(spark):
    rows = spark.createDataFrame(
        [("a", 1, None, 1)] * 10 + [("a", 1, None, 0)] * 20 + [("b", 1, None, 1)] * 30 + [("b", 1, None, 0)] * 20
        + [(None, 1, None, 0)], "f string, same int, none int, readmit_30 int")
    found = {row["factor"]: tuple(row)[1:] for row in
             risk.factor_tests(rows, {name: F.col(name) for name in ("f", "same", "none")}).collect()}
    # 80 rows; 80 * (10 * 20 - 20 * 30)**2 / (30 * 50 * 40 * 40)
    expected = 80 * 400 ** 2 / (30 * 50 * 40 * 40)
    assert found["f"][0] == 80 and found["f"][2] == 1
    assert found["f"][1] == pytest.approx(expected) and found["f"][4] == pytest.approx(math.sqrt(expected / 80))
    assert found["same"] == (81, 0.0, 0, 1.0, 0.0) and found["none"] == (0, None, None, None, None)


def test_one_hot_in_long_form(spark):
    rows = spark.createDataFrame([(1, "b", 10), (2, "a", 9), (3, None, 10), (4, "B", None)],
                                 "encounter_id long, x string, n int")
    found = {tuple(row) for row in features.one_hot_long(rows, ["x", "n"]).collect()}
    assert found == {(1, "x_b", 1), (2, "x_a", 1), (2, "n_9", 1)}
    assert features.one_hot_long(rows, ["x", "n"], keep_first=True).count() == 6


def test_one_hot_forms_agree(spark, sf_small):
    wide = features.model_ready_table_build(spark, sf_small)
    long = {row[0].lower() for row in features.encode_one_hot_long(spark, sf_small).select("feature").distinct().collect()}
    encoded = {c.split("#")[0].lower() for c in wide.columns if c.startswith(tuple(f"{x}_" for x in features.ONE_HOT_COLUMNS))}
    assert encoded - {c.lower() for c in features.FEATURE_COLUMNS} <= long


def test_cleaning_counts_of_no_rows(spark, tmp_path):
    counts = cleaning.build_observed(spark, spark.createDataFrame([], RAW_SCHEMA), str(tmp_path)).collect()
    assert [row["row_count"] for row in counts] == [0, 0, 0, 0]


def test_correlations_follow_a_changed_input(spark, sf_small, tmp_path):
    raw = read_encounters(spark, sf_small)
    found = []
    for some in ("true", "patient_nbr % 3 = 0"):
        raw.where(some).write.mode("overwrite").parquet(f"{tmp_path}/encounters.parquet")
        rows = {(row["col_a"], row["col_b"]): row["corr"] for row in eda.correlation_matrix(spark, str(tmp_path)).collect()}
        assert len(rows) == 400 and rows["readmit_30", "readmit_30"] == 1.0
        found.append(rows["num_medications", "time_in_hospital"])
    assert found[0] != found[1]
