"""Jobs without reference SQL, checked against brute-force computations."""

from __future__ import annotations

import csv
import os
import random
import re

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import types as T

from readmitkit.operators.ranking import exact_auc, roc_points, running_totals
from readmitkit.plans import approx, ingest
from readmitkit.schema import RAW_COLUMNS


def test_exact_auc_and_roc_against_all_pairs(spark):
    rng = random.Random(3)
    rows = [("m1" if i % 3 else "m2", round(rng.random(), 2), int(rng.random() < 0.3)) for i in range(3000)]
    rows += [("empty_pos", 0.5, 0), ("empty_pos", 0.7, 0)]
    df = spark.createDataFrame(rows, "model string, score double, y int")
    got = {r["model"]: r for r in exact_auc(df, buckets=7).collect()}
    pdf = pd.DataFrame(rows, columns=["model", "score", "y"])
    for model, g in pdf.groupby("model"):
        pos, neg = g[g.y == 1].score.values, g[g.y == 0].score.values
        assert got[model]["n_pos"] == len(pos) and got[model]["n_neg"] == len(neg)
        if len(pos) == 0 or len(neg) == 0:
            assert got[model]["auc"] is None
            continue
        wins = (pos[:, None] > neg[None, :]).sum() + 0.5 * (pos[:, None] == neg[None, :]).sum()
        assert got[model]["auc"] == pytest.approx(wins / (len(pos) * len(neg)), abs=1e-12)
    roc = roc_points(df.where("model = 'm1'"), buckets=5).toPandas()
    g = pdf[pdf.model == "m1"]
    for r in roc.itertuples():
        sel = g[g.score >= r.threshold]
        assert r.tpr == pytest.approx((sel.y == 1).sum() / (g.y == 1).sum())
        assert r.fpr == pytest.approx((sel.y == 0).sum() / (g.y == 0).sum())
    assert len(roc) == g.score.nunique() + 1


def test_running_totals_with_and_without_ties(spark):
    rng = random.Random(5)
    rows = [(rng.choice(["a", "b"]), rng.randint(0, 30), i) for i in range(500)]
    df = spark.createDataFrame([(g, x, k, 1) for g, x, k in rows], "g string, x int, k long, one int")
    tied = {(r["g"], r["k"]): r["before_one"] for r in running_totals(df, ["g"], "x", ["one"], buckets=4).collect()}
    ranked = {(r["g"], r["k"]): r["before_one"]
              for r in running_totals(df, ["g"], "x", ["one"], buckets=4, tie_breakers=["k"]).collect()}
    for g_, x, k in rows:
        same = [(x2, k2) for g2, x2, k2 in rows if g2 == g_]
        assert tied[(g_, k)] == sum(1 for x2, _ in same if x2 < x)
        assert ranked[(g_, k)] == sum(1 for x2, k2 in same if (x2, k2) < (x, k))


# Made-up extract lines for the test: a header in a shuffled order, quoted
# commas, doubled quotes, an open quote, a short line, bad integers, blanks.
def _made_up_lines():
    names = [n for n, _ in RAW_COLUMNS]
    order = names[::-1]
    base = {n: "1" if isinstance(t, (T.IntegerType, T.LongType)) else "No" for n, t in RAW_COLUMNS}

    def line(**over):
        rec = dict(base, **over)
        return ",".join(rec[n] for n in order)

    return [
        ("f_20240101_000.csv", 1, ",".join(order)),
        ("f_20240101_000.csv", 2, line(encounter_id="10", medical_specialty='"Family Practice, General"')),
        ("f_20240101_000.csv", 3, line(encounter_id="11", race='"say ""hi"""', diag_1="?")),
        ("f_20240101_000.csv", 4, line(encounter_id="12", payer_code='"open')),
        ("f_20240101_000.csv", 5, line(encounter_id="13").rsplit(",", 3)[0]),
        ("f_20240101_000.csv", 6, line(encounter_id="14", time_in_hospital="3.5")),
        ("f_20240101_000.csv", 7, line(encounter_id="15", num_procedures="1O")),
        ("f_20240101_000.csv", 8, ""),
        ("f_20240101_000.csv", 9, line(encounter_id="-16", weight="", num_medications="+7")),
        ("f_20240101_000.csv", 10, line(encounter_id="10", medical_specialty='"Family Practice, General"')),
    ]


def test_merge_latest_delivery_wins(spark):
    from readmitkit.schema import RAW_NAMES
    cur = spark.createDataFrame([(1, "old"), (1, "old"), (2, "keep")], "encounter_id long, race string")
    new = spark.createDataFrame([("x_20240102_000.csv", 5, 1, "mid"), ("x_20240103_000.csv", 2, 1, "new"),
                                 ("x_20240101_000.csv", 9, 3, "added"), ("x_20240101_000.csv", 9, None, "no id")],
                                "file_name string, line_no long, encounter_id long, race string")

    def widen(df):
        from pyspark.sql import functions as F
        return df.select(*df.columns, *[F.lit(None).cast(t).alias(n) for n, t in RAW_COLUMNS if n not in df.columns])

    out = {r["encounter_id"]: r["race"] for r in ingest.merge(widen(cur), widen(new)).select(*RAW_NAMES).collect()}
    assert out == {1: "new", 2: "keep", 3: "added"}


def test_sketches_meet_their_bounds(spark, sf_medium):
    enc = pd.read_parquet(os.path.join(sf_medium, "encounters.parquet")).drop_duplicates("encounter_id")
    est = approx.approx_distinct_patients(spark, sf_medium).toPandas()
    exact = enc.groupby(enc.age.fillna("\0")).patient_nbr.nunique().to_dict()
    exact["ALL"] = enc.patient_nbr.nunique()
    for r in est.itertuples():
        truth = exact["\0" if r.age is None else r.age]
        assert abs(r.patients_est - truth) <= 0.05 * truth
    q = approx.approx_stay_quantiles(spark, sf_medium).toPandas()
    assert len(q) == enc.readmitted.nunique() * 2 * 4
    for r in q.itertuples():
        vals = enc[enc.readmitted == r.readmitted][r.measure].dropna().values
        m = len(vals)
        below, upto = (vals < r.value).sum(), (vals <= r.value).sum()
        assert r.value in vals
        assert below - (0.01 * m + 1) <= r.q * m <= upto + 0.01 * m + 1
    top = approx.approx_top_diagnoses(spark, sf_medium).toPandas()
    codes = enc[enc.diag_1.notna() & (enc.diag_1 != "?")].diag_1.value_counts()
    n = codes.sum()
    assert len(top) <= 20
    assert set(codes[codes > 0.02 * n].index) <= set(top.code)
    for r in top.itertuples():
        assert 0 <= r.count_est and abs(r.count_est - codes[r.code]) <= 0.005 * n


def test_correlation_against_numpy(spark):
    from readmitkit.operators.stats import pairwise_correlation
    rng = np.random.default_rng(11)
    n = 300
    a = rng.normal(size=n)
    b = 0.5 * a + rng.normal(size=n)
    rows = []
    for i in range(n):
        rows.append((float(a[i]) if i % 7 else None, float(b[i]) if i % 5 else None, 3.0, float(i % 4)))
    df = spark.createDataFrame(rows, "a double, b double, c double, d double")
    got = {(r["col_a"], r["col_b"]): r["corr"] for r in pairwise_correlation(df, ["a", "b", "c", "d"]).collect()}
    assert len(got) == 16
    pdf = pd.DataFrame(rows, columns=["a", "b", "c", "d"])
    for (x, y), value in got.items():
        keep = pdf[x].notna() & pdf[y].notna()
        xs, ys = pdf.loc[keep, x].to_numpy(), pdf.loc[keep, y].to_numpy()
        if xs.std() == 0 or ys.std() == 0:
            assert value is None
        else:
            assert value == pytest.approx(np.corrcoef(xs, ys)[0, 1], abs=1e-12)
        assert got[(y, x)] == value
    assert got[("a", "a")] == 1.0 and got[("d", "d")] == 1.0


def test_ingest_rerun_gives_the_same_tables(spark, sf_small, tmp_path):
    from readmitkit.sources.tables import read_table
    lines = read_table(spark, sf_small, "extract_lines")
    folder = str(tmp_path / "ingest")
    first = ingest.ingest(spark, lines, folder).collect()
    bad_first = ingest.quarantined_lines(spark, folder).collect()
    second = ingest.ingest(spark, lines, folder).collect()
    bad_second = ingest.quarantined_lines(spark, folder).collect()
    assert sorted(map(tuple, first), key=str) == sorted(map(tuple, second), key=str)
    assert sorted(map(tuple, bad_first)) == sorted(map(tuple, bad_second))
    assert len(first) + len(bad_first) == lines.where("line_no > 1 and trim(line) <> ''").count()
    assert ingest.ingest(spark, lines.where("line_no = 1"), folder).count() == 0
    assert ingest.quarantined_lines(spark, folder).count() == 0


def test_heavy_hitters_on_a_skewed_column(spark):
    rng = random.Random(9)
    # Made-up codes for the test: one code holds a third of the rows, a few
    # are frequent, the rest form a long tail.
    codes = ["428"] * 3000 + [f"h{i}" for i in range(5) for _ in range(400)]
    codes += [f"t{rng.randint(0, 3000)}" for _ in range(4000)]
    rng.shuffle(codes)
    df = spark.createDataFrame([(c,) for c in codes], "diag_1 string").repartition(6)
    k = 50
    got = {r["code"]: r["count_est"] for r in approx.heavy_hitters(df, "diag_1", k=k, top=20).collect()}
    truth = pd.Series(codes).value_counts()
    n = len(codes)
    assert {"428", "h0", "h1", "h2", "h3", "h4"} <= set(got)
    for code, est in got.items():
        assert 0 <= est <= truth[code] and truth[code] - est <= n / (k + 1)
