"""Writing tables and publishing views.

A stored table is replaced in full on each run (write to the path with mode
``overwrite``), so a rerun after a stop is idempotent.  Views are published
as temporary views of the session so that consumers can read them with SQL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from readmitkit.session import path_in


def replace_table(df: DataFrame, folder: str, name: str, partition_by: list[str] | None = None) -> str:
    """Write ``df`` as Parquet table ``name`` under ``folder``, replacing it."""
    path = path_in(folder, name)
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def read_stored(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(path_in(folder, name))


def saved_at(spark: SparkSession, path: str) -> int:
    """When something was saved at a path, or 0 if nothing was; any other trouble with it is an error."""
    place = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    store = place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return store.getFileStatus(place).getModificationTime() if store.exists(place) else 0


def publish_view(df: DataFrame, name: str) -> DataFrame:
    """Register ``df`` under ``name`` for SQL consumers of this session."""
    df.createOrReplaceTempView(name)
    return df


def write_stage_csv(df: DataFrame, path: str, replace: bool = False) -> str:
    """Write a stage table as CSV with a header.

    The folder must not exist unless ``replace`` is set, in which case earlier
    output there is replaced.  Cells are written exactly: surrounding spaces
    are kept (quoted) and an empty text stays distinguishable from a missing
    value.
    """
    (df.write.mode("overwrite" if replace else "errorifexists").option("header", True)
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
     .csv(path))
    return path
