"""How well risk factors and risk scores tell patients apart.

``factor_tests`` is a chi-squared test of independence per factor.  Counts are
aggregated per category first, so only the sums of each factor reach the
driver, where the tail probability is worked out exactly.

``decile_report`` ranks each model's scores exactly with ``running_totals``, so
no task holds all scores of a model.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from readmitkit.operators.ranking import running_totals
from readmitkit.plans.evaluation import encounter_labels, labelled_scores
from readmitkit.plans.features import prepared
from readmitkit.sources.tables import read_encounters, read_table

MANY_MEDICATIONS = 15


def chi_squared_tail(statistic: float, dof: int) -> float:
    """Probability that a chi-squared variable with ``dof`` degrees of freedom exceeds ``statistic``.

    For whole degrees of freedom this is a finite sum of positive terms.
    """
    half = statistic / 2
    if dof <= 0 or half <= 0:
        return 1.0
    odd = dof % 2 / 2
    terms = (math.exp((i + odd) * math.log(half) - half - math.lgamma(i + odd + 1)) for i in range(dof // 2))
    return min(1.0, math.fsum(terms) + (math.erfc(math.sqrt(half)) if odd else 0.0))


def factor_tests(rows: DataFrame, factors: dict[str, F.Column], label: str = "readmit_30") -> DataFrame:
    """Pearson's chi-squared test of each factor against a 0/1 label.

    Each distinct value is a category; rows without a value don't count for a factor.
    """
    cells = rows.select(F.inline(F.array(*[
        F.struct(F.lit(name).alias("factor"), value.cast("string").alias("value"), F.col(label).alias("y"))
        for name, value in factors.items()])))
    counts = cells.where("value is not null").groupBy("factor", "value").agg(
        F.count_if(F.col("y") == 1).alias("hits"), F.count_if(F.col("y") == 0).alias("others"))
    totals = counts.groupBy("factor").agg(F.count("*").alias("categories"), F.sum("hits").alias("all_hits"),
                                          F.sum("others").alias("all_others"))
    n, patients = F.col("hits") + F.col("others"), F.col("all_hits") + F.col("all_others")

    def apart(seen: str, total: str) -> F.Column:
        expected = n * F.col(total) / patients
        return F.when(F.col(total) > 0, (F.col(seen) - expected) ** 2 / expected).otherwise(0.0)

    # One row per factor.
    sums = (counts.join(F.broadcast(totals), "factor").groupBy("factor").agg(
        F.first(patients).alias("patients"), F.first("categories").alias("categories"),
        F.first(F.least("all_hits", "all_others") > 0).alias("both"),
        F.sum(apart("hits", "all_hits") + apart("others", "all_others")).alias("statistic")))
    found = {row["factor"]: row for row in sums.collect()}
    out = []
    for name in factors:
        row = found.get(name)
        if row is None:
            out.append((name, 0, None, None, None, None))
            continue
        dof = (row["categories"] - 1) * int(row["both"])
        statistic = row["statistic"] if dof else 0.0
        out.append((name, row["patients"], statistic, dof, chi_squared_tail(statistic, dof),
                    math.sqrt(statistic / row["patients"])))
    return rows.sparkSession.createDataFrame(
        out, "factor string, patients long, statistic double, dof int, p_value double, effect double")


def decile_report(scored: DataFrame, parts: int = 10) -> DataFrame:
    """Observed readmissions by tenth of each model's scores, the highest scores first.

    ``scored`` has ``model``, ``score``, ``score_id`` (which decides ties) and the label ``y``.
    """
    rows = scored.select("model", "score", "score_id", "y", (-F.col("score")).alias("falling"), F.lit(1).alias("one"))
    ranked = running_totals(rows, ["model"], "falling", ["one"], tie_breakers=["score_id"])
    totals = rows.groupBy("model").agg(F.count("*").alias("n"), F.sum("y").alias("hits"))
    # ceil(parts * rank / n) in whole numbers, where the rank is one more than the rows before.
    above = F.lit(parts) * (F.col("before_one") + 1) + F.col("n") - 1
    decile = ((above - F.pmod(above, F.col("n"))) / F.col("n")).cast("int")
    # At most one row per model.
    tenths = ranked.join(F.broadcast(totals), "model").groupBy("model", decile.alias("decile")).agg(
        F.count("*").alias("scored"), F.sum("y").cast("long").alias("readmit_30"), F.avg("score").alias("mean_score"),
        F.first("hits").alias("hits"))
    so_far = F.sum("readmit_30").over(Window.partitionBy("model").orderBy("decile"))
    return tenths.select("model", "decile", "scored", "readmit_30", "mean_score",
                         (F.col("readmit_30") / F.col("scored")).alias("readmit_rate"),
                         F.when(F.col("hits") > 0, so_far / F.col("hits")).alias("captured"))


# --------------------------------------------------------------------------
# Jobs
# --------------------------------------------------------------------------

def risk_factor_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five published risk factors, tested over one row per patient."""
    return factor_tests(prepared(spark, data_dir, "featured"), {
        "prior_inpatient": F.col("number_inpatient"), "a1c_tested": F.col("a1c_tested"),
        "many_medications": F.col("num_medications") >= MANY_MEDICATIONS, "stay_days": F.col("time_in_hospital"),
        "discharge": F.col("discharge_disposition_id")})


def risk_decile_report(spark: SparkSession, data_dir: str) -> DataFrame:
    scores = read_table(spark, data_dir, "model_scores").select("score_id", "encounter_id", "model", "score")
    return decile_report(labelled_scores(scores, encounter_labels(read_encounters(spark, data_dir))))


# --------------------------------------------------------------------------
# Reference SQL (DuckDB dialect)
# --------------------------------------------------------------------------

RISK_DECILE_REPORT_SQL = """
WITH lab AS (SELECT encounter_id, MAX(CASE WHEN readmitted = '<30' THEN 1 ELSE 0 END) AS y
             FROM encounters GROUP BY encounter_id),
r AS (SELECT model, score, y, COUNT(*) OVER (PARTITION BY model) AS n, SUM(y) OVER (PARTITION BY model) AS hits,
        row_number() OVER (PARTITION BY model ORDER BY score DESC, score_id) AS place
      FROM model_scores JOIN lab USING (encounter_id) WHERE score IS NOT NULL),
t AS (SELECT model, CAST((10 * place + n - 1) // n AS INTEGER) AS decile, COUNT(*) AS scored,
        CAST(SUM(y) AS BIGINT) AS readmit_30, AVG(score) AS mean_score, MAX(hits) AS hits FROM r GROUP BY 1, 2)
SELECT model, decile, scored, readmit_30, mean_score, CAST(readmit_30 AS DOUBLE) / scored AS readmit_rate,
  CASE WHEN hits > 0 THEN CAST(SUM(readmit_30) OVER (PARTITION BY model ORDER BY decile) AS DOUBLE) / hits END AS captured
FROM t"""
