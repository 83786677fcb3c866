"""Small MLlib estimators whose fitted state is a handful of values.

* ``RareValueCollapser`` keeps the N most frequent values of a column and
  replaces every other value (and null) with ``Other``.
* ``FirstDroppedOneHot`` turns categorical columns into named 0/1 columns
  ``<column>_<level>``, with levels sorted as text and the first level
  dropped; null and unseen values give all zeros.
* ``PopulationScaler`` z-scores numeric columns with the population mean
  and deviation (a zero deviation is replaced by 1); null stays null.

Fitting runs one aggregation over the data; only the fitted values (at most
N values, the level lists, or two numbers per column) reach the driver.
Applying a fitted model is one projection of built-in expressions.  All
three save and load through MLlib's default parameter persistence, so they
can sit inside a ``PipelineModel``.
"""

from __future__ import annotations

import json

from pyspark import keyword_only
from pyspark.ml import Estimator, Model
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

OTHER = "Other"


class _HasColumns(Params):
    inputCols = Param(Params._dummy(), "inputCols", "input columns", TypeConverters.toListString)

    def getInputCols(self) -> list[str]:
        return self.getOrDefault(self.inputCols)


# ---------------------------------------------------------------------------

class _CollapserParams(Params):
    inputCol = Param(Params._dummy(), "inputCol", "column to collapse", TypeConverters.toString)
    topN = Param(Params._dummy(), "topN", "number of values kept", TypeConverters.toInt)
    otherValue = Param(Params._dummy(), "otherValue", "label of every other value",
                       TypeConverters.toString)


class RareValueCollapser(Estimator, _CollapserParams, DefaultParamsReadable, DefaultParamsWritable):
    """Keep the ``topN`` most frequent values (count desc, value asc)."""

    @keyword_only
    def __init__(self, inputCol: str = "medical_specialty", topN: int = 10, otherValue: str = OTHER):
        super().__init__()
        self._setDefault(inputCol="medical_specialty", topN=10, otherValue=OTHER)
        self._set(**self._input_kwargs)

    def _fit(self, dataset: DataFrame) -> "RareValueCollapserModel":
        col = self.getOrDefault(self.inputCol)
        n = self.getOrDefault(self.topN)
        top = (dataset.where(F.col(col).isNotNull())
               .groupBy(col).agg(F.count(F.lit(1)).alias("n"))
               .orderBy(F.col("n").desc(), F.col(col).asc())
               .limit(n).collect())
        return RareValueCollapserModel(inputCol=col, otherValue=self.getOrDefault(self.otherValue),
                                       keptValues=[r[0] for r in top])


class RareValueCollapserModel(Model, _CollapserParams, DefaultParamsReadable, DefaultParamsWritable):
    keptValues = Param(Params._dummy(), "keptValues", "values kept as they are",
                       TypeConverters.toListString)

    @keyword_only
    def __init__(self, inputCol: str = "medical_specialty", otherValue: str = OTHER,
                 keptValues: list[str] | None = None):
        super().__init__()
        self._setDefault(inputCol="medical_specialty", otherValue=OTHER, keptValues=[])
        self._set(**self._input_kwargs)

    def kept(self) -> list[str]:
        return list(self.getOrDefault(self.keptValues))

    def _transform(self, dataset: DataFrame) -> DataFrame:
        col = self.getOrDefault(self.inputCol)
        kept = self.kept()
        other = F.lit(self.getOrDefault(self.otherValue))
        out = F.when(F.col(col).isin(*kept), F.col(col)).otherwise(other) if kept else other
        return dataset.withColumn(col, out)


# ---------------------------------------------------------------------------


def dummy_names(column: str, levels: list[str]) -> list[str]:
    """Names ``<column>_<level>``; a name equal to an earlier one apart from
    letter case gets a ``#k`` suffix, since column names resolve without case."""
    names, seen = [], {}
    for level in levels:
        name = f"{column}_{level}"
        key = name.lower()
        if key in seen:
            seen[key] += 1
            name = f"{name}#{seen[key]}"
        else:
            seen[key] = 1
        names.append(name)
    return names


class FirstDroppedOneHot(Estimator, _HasColumns, DefaultParamsReadable, DefaultParamsWritable):
    """Fit the sorted level list of each column in one aggregation."""

    @keyword_only
    def __init__(self, inputCols: list[str] | None = None):
        super().__init__()
        self._setDefault(inputCols=[])
        self._set(**self._input_kwargs)

    def _fit(self, dataset: DataFrame) -> "FirstDroppedOneHotModel":
        cols = self.getInputCols()
        # Distinct values per column, gathered as (column, value) pairs by one
        # aggregation.  Each becomes a column of the result.
        pairs = dataset.select(F.inline(F.array(*[
            F.struct(F.lit(c).alias("column"), F.col(c).cast("string").alias("value"))
            for c in cols]))).where(F.col("value").isNotNull()).distinct()
        rows = pairs.collect()
        levels: dict[str, list[str]] = {c: [] for c in cols}
        for r in rows:
            levels[r["column"]].append(r["value"])
        for c in cols:
            levels[c] = sorted(levels[c])
        return FirstDroppedOneHotModel(inputCols=cols, levelsJson=json.dumps(levels))


class FirstDroppedOneHotModel(Model, _HasColumns, DefaultParamsReadable, DefaultParamsWritable):
    levelsJson = Param(Params._dummy(), "levelsJson", "sorted levels per column, as JSON",
                       TypeConverters.toString)

    @keyword_only
    def __init__(self, inputCols: list[str] | None = None, levelsJson: str = "{}"):
        super().__init__()
        self._setDefault(inputCols=[], levelsJson="{}")
        self._set(**self._input_kwargs)

    def levels(self) -> dict[str, list[str]]:
        return json.loads(self.getOrDefault(self.levelsJson))

    def output_columns(self) -> list[str]:
        out = []
        for c in self.getInputCols():
            out += dummy_names(c, self.levels()[c])[1:]
        return out

    def _transform(self, dataset: DataFrame) -> DataFrame:
        cols = self.getInputCols()
        levels = self.levels()
        keep = [F.col(f"`{c}`") for c in dataset.columns if c not in cols]
        dummies = []
        for c in cols:
            text = F.col(c).cast("string")
            for level, name in list(zip(levels[c], dummy_names(c, levels[c])))[1:]:
                dummies.append(F.when(text == F.lit(level), F.lit(1)).otherwise(F.lit(0)).alias(name))
        return dataset.select(*keep, *dummies)


# ---------------------------------------------------------------------------

class PopulationScaler(Estimator, _HasColumns, DefaultParamsReadable, DefaultParamsWritable):
    """Fit mean and population deviation of each column over its non-null values."""

    @keyword_only
    def __init__(self, inputCols: list[str] | None = None):
        super().__init__()
        self._setDefault(inputCols=[])
        self._set(**self._input_kwargs)

    def _fit(self, dataset: DataFrame) -> "PopulationScalerModel":
        cols = self.getInputCols()
        aggs = []
        for i, c in enumerate(cols):
            x = F.col(c).cast("double")
            aggs += [F.avg(x).alias(f"m{i}"), F.stddev_pop(x).alias(f"s{i}")]
        row = dataset.agg(*aggs).collect()[0]
        means = [row[f"m{i}"] for i in range(len(cols))]
        sds = [row[f"s{i}"] for i in range(len(cols))]
        return PopulationScalerModel(inputCols=cols, statsJson=json.dumps({"mean": means, "sd": sds}))


class PopulationScalerModel(Model, _HasColumns, DefaultParamsReadable, DefaultParamsWritable):
    statsJson = Param(Params._dummy(), "statsJson", "fitted means and deviations, as JSON",
                      TypeConverters.toString)

    @keyword_only
    def __init__(self, inputCols: list[str] | None = None, statsJson: str = "{}"):
        super().__init__()
        self._setDefault(inputCols=[], statsJson="{}")
        self._set(**self._input_kwargs)

    def stats(self) -> tuple[list, list]:
        s = json.loads(self.getOrDefault(self.statsJson))
        return s["mean"], s["sd"]

    def _transform(self, dataset: DataFrame) -> DataFrame:
        cols = self.getInputCols()
        means, sds = self.stats()
        exprs = {}
        for c, m, s in zip(cols, means, sds):
            scale = 1.0 if (s is None or s == 0.0) else float(s)
            centre = 0.0 if m is None else float(m)
            exprs[c] = (F.col(c).cast("double") - F.lit(centre)) / F.lit(scale)
        return dataset.withColumns(exprs)
