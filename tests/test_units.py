"""Unit cases on small rows built by the tests, including the odd ones."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from readmitkit.functions.codes import utilization_tier
from readmitkit.functions.icd9 import icd9_group
from readmitkit.functions.rounding import pct_half_up
from readmitkit.operators.encoders import FirstDroppedOneHot, PopulationScaler, RareValueCollapser
from readmitkit.plans import cleaning, features, ingest
from readmitkit.plans.cohorts import med_changes_count
from readmitkit.plans.features import DrugOrdinalEncoder, BinaryFlagEncoder, add_features
from readmitkit.schema import RAW_COLUMNS
from readmitkit.sources import tables
from readmitkit.sources.tables import distinct_encounters
from readmitkit.streaming import revisions


def _one_column(spark, values, name="code", dtype="string"):
    return spark.createDataFrame([(v,) for v in values], f"{name} {dtype}")


def test_icd9_grouping_a_on_plain_codes(spark):
    df = _one_column(spark, ["250", "400", "460", "V20", "E900"])
    got = [r[0] for r in df.select(icd9_group("code", "A")).collect()]
    assert got == ["Diabetes", "Circulatory", "Respiratory", "Other", "Other"]


EDGE_CODES = [None, "Unknown", "459", "785", "459.9", "999.9", "V57", "785.4", "787", "250.83",
              "250.995", "?", " 414", "428d", ""]
EXPECTED = {
    "A": ["Unknown", "Unknown", "Circulatory", "Circulatory", "Other", "Other", "Other", "Other",
          "Digestive", "Diabetes", "Diabetes", "Unknown", "Other", "Other", "Other"],
    "B": ["Unknown", "Other", "Circulatory", "Circulatory", "Other", "Other", "Other", "Circulatory",
          "Digestive", "Diabetes", "Other", "Unknown", "Other", "Other", "Other"],
    "C": [None, "Other", "Circulatory", "Circulatory", "Other", "Other", "Other", "Other",
          "Digestive", "Diabetes", "Other", None, "Other", "Other", "Other"],
    "D": [None, "Other", "Circulatory", "Circulatory", "Other", "Other", "Other", "Other",
          "Other", "Diabetes", "Other", None, "Other", "Other", "Other"],
}


@pytest.mark.parametrize("variant", ["A", "B", "C", "D"])
def test_icd9_groupings_on_edge_codes(spark, variant):
    df = _one_column(spark, EDGE_CODES)
    got = [r[0] for r in df.select(icd9_group("code", variant)).collect()]
    assert got == EXPECTED[variant]


def test_binarize_target_drops_source(spark):
    df = _one_column(spark, ["<30", ">30", "NO", "<30", None], "readmitted")
    out = cleaning.binarize_target(df)
    assert out.columns == ["readmit_30"]
    assert [r[0] for r in out.collect()] == [1, 0, 0, 1, 0]


def test_drop_unusable_columns(spark):
    df = spark.createDataFrame([(1, None, "A", "[0-10)"), (2, None, "B", "[10-20)")],
                               "encounter_id long, weight string, payer_code string, age string")
    assert cleaning.drop_unusable_columns(df).columns == ["encounter_id", "age"]


def test_total_visits_and_med_change_count(spark):
    df = spark.createDataFrame([(1, 2, 0, "No", "Steady", "No"), (0, 0, 1, "Steady", "No", "No"),
                                (3, 1, 2, "Up", "Down", "No"), (0, None, 0, "No", None, "No")],
                               "number_outpatient int, number_inpatient int, number_emergency int, "
                               "metformin string, insulin string, glipizide string")
    df = df.withColumns({"discharge_disposition_id": F.lit(1), "num_medications": F.lit(10),
                         "time_in_hospital": F.lit(0), "a1cresult": F.lit(None).cast("string"),
                         "diag_1_cat": F.lit("Other"), "diag_2_cat": F.lit("Diabetes"),
                         "diag_3_cat": F.lit("Other"), "number_diagnoses": F.lit(3)})
    out = add_features(df, drugs=["metformin", "insulin", "glipizide"]).collect()
    assert [r["total_visits_prior"] for r in out] == [3, 1, 6, None]
    # A null drug counts as a change (it is not exactly 'No').
    assert [r["med_change_count"] for r in out] == [1, 1, 2, 1]
    assert [r["high_utilizer"] for r in out] == [1, 0, 1, 0]
    assert [r["meds_per_day"] for r in out] == [None] * 4
    assert {r["any_diabetes_diag"] for r in out} == {1}


def test_drug_ordinals_and_binary_flags(spark):
    df = spark.createDataFrame([("No", "Ch", "Yes", "Male"), ("Steady", "No", "No", "Female"),
                                ("Up", "Ch", "Yes", None), ("Down", None, "Yes", "Male"),
                                (None, "No", None, "Unknown/Invalid")],
                               "metformin string, change string, diabetesmed string, gender string")
    out = BinaryFlagEncoder().transform(DrugOrdinalEncoder().transform(df)).collect()
    assert [r["metformin"] for r in out] == [0, 1, 2, 3, 0]
    assert [r["change"] for r in out] == [1, 0, 1, 0, 0]
    assert [r["diabetesmed"] for r in out] == [1, 0, 1, 1, 0]
    assert [r["gender"] for r in out] == [1, 0, 0, 1, 0]


def test_key_drug_change_count_skips_null_and_placeholder(spark):
    from readmitkit.schema import KEY_DRUGS
    row = {d: "No" for d in KEY_DRUGS}
    row["insulin"] = None
    row["metformin"] = "?"
    df = spark.createDataFrame([tuple(row[d] for d in KEY_DRUGS)], ", ".join(f"{d} string" for d in KEY_DRUGS))
    assert df.select(med_changes_count()).collect()[0][0] == 0


def test_utilization_tiers(spark):
    df = _one_column(spark, [0, 3, 4, 7, 8, None, -1], "t", "int")
    got = [r[0] for r in df.select(utilization_tier("t")).collect()]
    assert got == ["No Prior Visits", "Low Utilization", "Medium Utilization", "Medium Utilization",
                   "High Utilization", "High Utilization", "High Utilization"]


def test_half_up_rate_on_a_tie(spark):
    df = spark.createDataFrame([(23, 4000), (1, 8), (0, 5), (5, 0)], "h long, n long")
    got = [r[0] for r in df.select(pct_half_up("h", "n")).collect()]
    assert got == [0.58, 12.5, 0.0, None]


def test_longest_stay_tie_and_invalid_gender(spark):
    rows = [(1, 10, 9, "Male"), (2, 10, 9, "Male"), (3, 10, 2, "Male"),
            (4, 20, 5, "Unknown/Invalid"), (5, 20, 3, "Female"), (6, 30, None, "Female"),
            (7, 30, None, None), (7, 30, None, None)]
    df = spark.createDataFrame(rows, "encounter_id long, patient_nbr long, time_in_hospital int, gender string")
    kept = cleaning.longest_stay_per_patient(df, ["encounter_id", "time_in_hospital", "gender"])
    got = {r["patient_nbr"]: r["encounter_id"] for r in kept.collect()}
    assert got == {10: 1, 20: 4, 30: 6}
    after = cleaning.drop_invalid_gender(kept)
    assert sorted(r["patient_nbr"] for r in after.collect()) == [10, 30]


def test_rare_value_collapse_keeps_top_n(spark):
    values = ["a"] * 5 + ["b"] * 4 + ["c"] * 4 + ["d"] + [None]
    df = _one_column(spark, values, "medical_specialty")
    model = RareValueCollapser(inputCol="medical_specialty", topN=2).fit(df)
    assert model.kept() == ["a", "b"]
    got = sorted(r[0] for r in model.transform(df).distinct().collect())
    assert got == ["Other", "a", "b"]


def test_one_hot_drops_first_text_level(spark):
    df = spark.createDataFrame([(2, "x"), (3, "y"), (10, None), (2, "Y")], "admission_type_id int, race string")
    model = FirstDroppedOneHot(inputCols=["admission_type_id", "race"]).fit(df)
    assert model.levels()["admission_type_id"] == ["10", "2", "3"]
    out = model.transform(df)
    # Levels sort as text: "Y" < "x" < "y"; "Y" is dropped and "y" keeps a case-distinct name.
    assert model.levels()["race"] == ["Y", "x", "y"]
    assert out.columns == ["admission_type_id_2", "admission_type_id_3", "race_x", "race_y#2"]
    rows = [tuple(r) for r in out.collect()]
    assert rows == [(1, 0, 1, 0), (0, 1, 0, 1), (0, 0, 0, 0), (1, 0, 0, 0)]


def test_population_scaler(spark):
    df = spark.createDataFrame([(1.0, 5.0, None), (2.0, 5.0, 1.0), (3.0, 5.0, 3.0)], "a double, b double, c double")
    out = PopulationScaler(inputCols=["a", "b", "c"]).fit(df).transform(df).collect()
    assert [round(r["a"], 4) for r in out] == [-1.2247, 0.0, 1.2247]
    assert [r["b"] for r in out] == [0.0, 0.0, 0.0]
    assert out[0]["c"] is None and [r["c"] for r in out[1:]] == [-1.0, 1.0]


def test_preprocessed_columns_are_the_44():
    assert len(cleaning.PREPROCESSED_COLUMNS) == 44
    assert len(cleaning.PREPROCESSED_COLUMNS) + len(features.FEATURE_COLUMNS) == 52


def test_scaled_logistic_objective_matches_newton_solution(spark):
    """Spark's C = 1 weighted logistic regression equals a direct Newton solve."""
    import numpy as np
    rng = np.random.default_rng(0)
    n = 400
    x = rng.normal(size=(n, 3))
    y = (rng.random(n) < 1 / (1 + np.exp(-(0.5 + x @ np.array([1.0, -0.5, 0.0]))))).astype(int)
    w = np.where(y == 1, n / (2 * y.sum()), n / (2 * (n - y.sum())))
    rows = [(i, *map(float, x[i]), int(y[i]), float(w[i])) for i in range(n)]
    df = spark.createDataFrame(rows, "encounter_id long, a double, b double, c double, readmit_30 int, weight double")
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.feature import VectorAssembler
    lr = LogisticRegression(featuresCol="f", labelCol="readmit_30", weightCol="weight", regParam=1.0 / w.sum(),
                            standardization=False, tol=1e-12, maxIter=1000)
    m = lr.fit(VectorAssembler(inputCols=["a", "b", "c"], outputCol="f").transform(df))
    X = np.hstack([np.ones((n, 1)), x])
    beta = np.zeros(4)
    for _ in range(50):
        p = 1 / (1 + np.exp(-X @ beta))
        grad = X.T @ (w * (p - y)) + np.r_[0, beta[1:]]
        hess = X.T @ (X * (w * p * (1 - p))[:, None]) + np.diag([0, 1, 1, 1])
        beta -= np.linalg.solve(hess, grad)
    assert math.isclose(m.intercept, beta[0], abs_tol=1e-5)
    assert np.allclose(m.coefficients.toArray(), beta[1:], atol=1e-5)


def test_csv_round_trip_and_missing_modes(spark, sf_small, tmp_path):
    import os
    from readmitkit.sources.csv import read_encounters_csv
    from readmitkit.sources.sinks import write_stage_csv
    from readmitkit.sources.tables import read_encounters
    original = read_encounters(spark, sf_small)
    path = write_stage_csv(original, os.path.join(str(tmp_path), "encounters_csv"))
    text = read_encounters_csv(spark, path, "text")
    assert text.schema == original.schema
    assert text.exceptAll(original).count() == 0 and original.exceptAll(text).count() == 0
    typed = read_encounters_csv(spark, path, "typed")
    assert typed.where("a1cresult = 'None'").count() == 0
    assert typed.where("race = '?'").count() == original.where("race = '?'").count()
    nulled = read_encounters_csv(spark, path, "nulled")
    assert nulled.where("race = '?' or a1cresult = 'None'").count() == 0


def test_drop_identifiers(spark):
    df = spark.createDataFrame([(1, 2, "x")], "encounter_id long, patient_nbr long, race string")
    assert cleaning.drop_identifiers(df).columns == ["patient_nbr", "race"]


def test_only_rows_of_repeated_encounters_are_moved_to_remove_copies(spark):
    once = spark.range(0, 1000, 1, 3).select(F.col("id").alias("encounter_id"), F.lit("a").alias("age"))
    assert [row["encounter_id"] for row in distinct_encounters(once, ["age"]).collect()] == list(range(1000))


def test_copies_of_encounters_are_removed(spark):
    rows = [(1, "a"), (1, "a"), (2, None), (2, None), (3, "c"), (None, "d"), (None, "d"), (4, "e"), (4, "f")]
    df = spark.createDataFrame(rows, "encounter_id long, age string")
    got = [tuple(row) for row in distinct_encounters(df, ["age"]).collect()]
    assert len(got) == 6 and set(got) == set(rows)


def _wide(df):
    return df.select(*df.columns, *[F.lit(None).cast(t).alias(n) for n, t in RAW_COLUMNS if n not in df.columns])


def _noting(monkeypatch, module, name):
    """Have ``module.name`` note the encounter ids of the rows that it gets."""
    seen, call = [], getattr(module, name)

    def noted(rows, *args):
        seen.extend(sorted(row["encounter_id"] for row in rows.select("encounter_id").collect()))
        return call(rows, *args)

    monkeypatch.setattr(module, name, noted)
    return seen


def test_only_delivered_or_repeated_encounters_are_compared_in_a_merge(spark, monkeypatch):
    current = _wide(spark.createDataFrame([(i, "old") for i in (1, 2, 3, 3, 4)], "encounter_id long, race string"))
    # A made-up delivery for the test.
    delivered = _wide(spark.createDataFrame([("x_20240102_000.csv", 2, 1, "new"), ("x_20240102_000.csv", 3, 9, "new")],
                                            "file_name string, line_no long, encounter_id long, race string"))
    compared = _noting(monkeypatch, ingest, "keep_one_per_key")
    merged = sorted((row["encounter_id"], row["race"]) for row in ingest.merge(current, delivered).collect())
    assert merged == [(1, "new"), (2, "old"), (3, "old"), (4, "old"), (9, "new")]
    assert compared == [1, 1, 3, 3]


def test_only_revised_or_repeated_encounters_are_joined_with_corrections(spark, monkeypatch, tmp_path):
    raw = _wide(spark.createDataFrame([(i, "NO") for i in (1, 2, 3, 3, 4)], "encounter_id long, readmitted string"))
    # Made-up states for the test: a correction, a void and one of an unknown encounter.
    states = spark.createDataFrame(
        [(1, 0, "<30", None, None, None), (4, 1, None, None, None, None), (8, 0, "NO", None, None, None)],
        "encounter_id long, voided int, readmitted string, discharge_disposition_id int, time_in_hospital int, "
        "diag_1 string")
    messages = spark.createDataFrame([(7, 8), (6, 1)], "revision_id long, encounter_id long")
    monkeypatch.setattr(revisions, "latest_states", lambda *_: states)
    joined = _noting(monkeypatch, revisions, "apply_states")
    current = revisions.build_current(spark, raw, messages, str(tmp_path)).collect()
    assert sorted((row["encounter_id"], row["readmitted"]) for row in current) == [(1, "<30"), (2, "NO"), (3, "NO")]
    assert joined == [1, 3, 4]
    assert [tuple(row) for row in spark.read.parquet(str(tmp_path / "unknown_encounters")).collect()] == [(8, 7)]


def test_ids_are_dealt_out_before_they_are_counted(spark):
    plan = tables._repeated_ids(spark.range(9).withColumnRenamed("id", "encounter_id"))
    text = plan._jdf.queryExecution().executedPlan().toString()
    assert "Exchange hashpartitioning(encounter_id" in text
    # The plan is printed from its last step to its first.
    assert "Aggregate" not in text.split("Exchange hashpartitioning(encounter_id")[1]


def test_whole_rows_are_not_sorted_to_count_the_cleaning_steps(spark, monkeypatch, tmp_path):
    raw = _wide(spark.createDataFrame(
        [(1, 5, 3, "Male"), (2, 5, 7, "Male"), (2, 5, 7, "Male"), (3, 6, 1, "Unknown/Invalid"), (4, None, 2, "Female")],
        "encounter_id long, patient_nbr long, time_in_hospital int, gender string"))
    plans, store = [], cleaning.replace_table

    def noted(df, *args):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return store(df, *args)

    monkeypatch.setattr(cleaning, "replace_table", noted)
    steps = [tuple(row) for row in cleaning.build_observed(spark, raw, str(tmp_path)).collect()]
    assert steps == [("loaded", 4), ("after_dedup", 3), ("after_gender_filter", 2), ("final", 2)]
    sorted_first = [line for line in plans[0].splitlines() if "SortAggregate" in line]
    assert not any("race" in line for line in sorted_first)
    assert {row["encounter_id"] for row in spark.read.parquet(str(tmp_path / "patient_rows")).collect()} == {2, 4}
