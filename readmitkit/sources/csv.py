"""Reading and writing encounter extracts as CSV files with a header.

Columns are bound by header name and cast to the declared encounter schema;
types are never inferred.  Missing values can be read three ways:

* ``text``   - every cell as sent: ``?`` and ``None`` stay text;
* ``typed``  - the text ``None`` (not tested) and empty cells become null,
  ``?`` stays until cleaning replaces it;
* ``nulled`` - ``?``, ``None`` and empty cells all become null.

Integer columns that do not hold a whole number become null in every mode.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from readmitkit.schema import NOT_TESTED, PLACEHOLDER, RAW_COLUMNS

MISSING_TOKENS = {"text": (), "typed": (NOT_TESTED, ""), "nulled": (PLACEHOLDER, NOT_TESTED, "")}


def read_text_csv(spark: SparkSession, path: str) -> DataFrame:
    """All columns as text, exactly as in the files (header required)."""
    return (spark.read.option("header", True).option("inferSchema", False)
            .option("nullValue", None).option("emptyValue", "").csv(path))


def read_encounters_csv(spark: SparkSession, path: str, mode: str = "typed") -> DataFrame:
    """Encounter CSV files -> the 50 typed encounter columns (absent columns are null)."""
    tokens = MISSING_TOKENS[mode]
    text = read_text_csv(spark, path)
    present = set(text.columns)
    cols = []
    for name, dtype in RAW_COLUMNS:
        if name not in present:
            cols.append(F.lit(None).cast(dtype).alias(name))
            continue
        c = F.col(name)
        if tokens:
            c = F.when(c.isin(*tokens), F.lit(None)).otherwise(c)
        if isinstance(dtype, (T.IntegerType, T.LongType)):
            c = F.when(F.trim(c).rlike(r"^[+-]?[0-9]+$"), F.trim(c).try_cast(dtype))
        cols.append(c.cast(dtype).alias(name))
    return text.select(*cols)
