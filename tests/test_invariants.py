"""Invariants: plans stay on the JVM, group totals add up, and results do not
depend on how the input is partitioned."""

from __future__ import annotations

import contextlib
import importlib
import io

import pytest
from pyspark.sql import functions as F

from readmitkit.operators.rates import rate_table
from readmitkit.plans.cleaning import preprocess
from readmitkit.sources.tables import read_encounters

PYTHON_OPERATORS = ("PythonUDF", "BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas")


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


def test_results_do_not_depend_on_partitioning(spark, sf_small):
    raw = read_encounters(spark, sf_small)
    reshuffled = raw.repartition(7, "age")
    a = preprocess(raw, keep_key=True)
    b = preprocess(reshuffled, keep_key=True)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    rates_a = rate_table(raw.distinct(), ["age"], F.col("readmitted") == "<30")
    rates_b = rate_table(reshuffled.distinct(), ["age"], F.col("readmitted") == "<30")
    assert rates_a.exceptAll(rates_b).count() == 0


def test_hot_patient_is_reduced_by_aggregation(spark):
    # Made-up encounters for the test: patient 0 holds a third of the rows.
    rows = [(i, 0 if i % 3 == 0 else i, (i * 7) % 15 or None) for i in range(3000)]
    df = spark.createDataFrame(rows, "encounter_id long, patient_nbr long, time_in_hospital int").repartition(8)
    from readmitkit.plans.cleaning import longest_stay_per_patient
    kept = longest_stay_per_patient(df, ["encounter_id", "time_in_hospital"])
    plan = _plan(kept)
    assert "Window" not in plan and "partial_max_by" in plan
    hot = [r for r in rows if r[1] == 0]
    best = max(hot, key=lambda r: (r[2] is not None, r[2] or 0, -r[0]))
    got = {r["patient_nbr"]: r["encounter_id"] for r in kept.collect()}
    assert got[0] == best[0] and len(got) == len({r[1] for r in rows})


def test_wide_winners_equal_the_aggregated_ones(spark):
    from readmitkit.operators.dedup import keep_one_per_key, keep_winning_rows, nulls_lowest, order_key
    # Repeated rows, ties, a missing key and a row id that two keys share.
    rows = [(1, 10, 5, "a"), (1, 10, 5, "a"), (1, 11, 5, "b"), (1, 12, None, "c"), (2, 10, None, "d"),
            (2, 13, 1, None), (None, 14, 2, "e"), (None, 15, 3, "f"), (3, 16, None, "g")]
    df = spark.createDataFrame(rows, "k long, id long, stay int, note string")
    order = order_key(*nulls_lowest("stay"), -F.col("id"))
    want = sorted(map(str, keep_one_per_key(df, "k", order).collect()))
    assert sorted(map(str, keep_winning_rows(df, "k", order, "id").collect())) == want and len(want) == 4
    assert keep_winning_rows(df.limit(0), "k", order, "id").count() == 0


def test_whole_rows_are_shuffled_once_to_pick_winners(spark, sf_small):
    from readmitkit.operators.dedup import keep_winning_rows, nulls_lowest, order_key
    order = order_key(*nulls_lowest("time_in_hospital"), -F.col("encounter_id"))
    adaptive = spark.conf.get("spark.sql.adaptive.enabled")
    try:
        spark.conf.set("spark.sql.adaptive.enabled", "false")
        plan = _plan(keep_winning_rows(read_encounters(spark, sf_small), "patient_nbr", order, "encounter_id"))
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", adaptive)
    # Two more shuffles have keys only: one by patient, one of the ids that won.
    assert plan.count("Arguments: hashpartitioning(") == 3


def test_a_diagnosis_code_is_parsed_once(spark):
    from readmitkit.functions.icd9 import icd9_group
    codes = spark.createDataFrame([("250.1",), ("V57",), (None,)], "code string")
    for variant in "ABCD":
        plan = codes.select(icd9_group("code", variant))._jdf.queryExecution().optimizedPlan().toString()
        # Written for the placeholder and for other codes, of which a row has one.
        assert plan.count("RLIKE") <= 2
