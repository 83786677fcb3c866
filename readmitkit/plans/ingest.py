"""Ingesting delivered extract files and merging them into the encounter table.

``ingest`` parses the extract lines (see ``sources.extracts``) and stores them
in one write, the typed rows and the quarantined bad lines as partitions of
their own.  Writing replaces earlier output, so a rerun over the same files
gives the same tables.

``merge`` upserts the good rows into the encounter table by
``encounter_id``: the current table and the delivered rows are unioned with
a priority (delivered rows win; among them the latest send date, then the
greatest file name, then the highest line number) and one grouped
aggregation keeps the winning row per key, which also removes re-sent copies
of the current table.  Encounters that occur once in both together stay where
they were read.  Merging the same files again gives the same table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from readmitkit.operators.dedup import keep_one_per_key, order_key
from readmitkit.schema import RAW_COLUMNS, RAW_NAMES
from readmitkit.session import path_in, workspace_dir
from readmitkit.sources.extracts import bad_lines, good_rows, parse_extract_lines, send_date
from readmitkit.sources.sinks import read_stored, replace_table
from readmitkit.sources.tables import part_by_repeats, read_encounters, read_table


def ingest(spark: SparkSession, lines: DataFrame, folder: str) -> DataFrame:
    """Parse and store extract lines; returns the typed rows."""
    bad = F.col("reason").isNotNull()
    checked = parse_extract_lines(lines).withColumns({
        "status": F.when(bad, "bad").otherwise("good"), "line": F.when(bad, F.col("line"))})
    replace_table(checked, folder, "extract_parsed", partition_by=["status"])
    return good_rows(_parsed(spark, folder, "good"))


def quarantined_lines(spark: SparkSession, folder: str) -> DataFrame:
    """The malformed lines of the last ingest under ``folder``, with their reasons."""
    return bad_lines(_parsed(spark, folder, "bad"))


def _parsed(spark: SparkSession, folder: str, status: str) -> DataFrame:
    # The schema is given because a delivery without any data line leaves no file to take it from.
    columns = T.StructType([T.StructField("file_name", T.StringType()), T.StructField("line_no", T.LongType()),
                            T.StructField("line", T.StringType()),
                            *(T.StructField(name, dtype) for name, dtype in RAW_COLUMNS),
                            T.StructField("reason", T.StringType()), T.StructField("status", T.StringType())])
    return spark.read.schema(columns).parquet(path_in(folder, "extract_parsed")).where(F.col("status") == status)


def merge(current: DataFrame, delivered: DataFrame) -> DataFrame:
    """One row per encounter_id: the latest delivery wins, else the current row."""
    base = current.select(*RAW_NAMES, F.lit(0).alias("__src"), F.lit("").alias("__date"),
                          F.lit("").alias("__file"), F.lit(0).cast("long").alias("__line"))
    new = (delivered.where(F.col("encounter_id").isNotNull())
           .select(*RAW_NAMES, F.lit(1).alias("__src"), send_date(F.col("file_name")).alias("__date"),
                   F.col("file_name").alias("__file"), F.col("line_no").cast("long").alias("__line")))
    both = base.unionByName(new)
    ordering = order_key("__src", "__date", "__file", "__line")
    once, others = part_by_repeats(both, both)
    merged = keep_one_per_key(others, "encounter_id", ordering, [c for c in RAW_NAMES if c != "encounter_id"])
    return once.select(*RAW_NAMES).unionAll(merged.select(*RAW_NAMES))


def _folder(spark: SparkSession, data_dir: str) -> str:
    return path_in(workspace_dir(spark, data_dir), "ingest")


def ingest_extract_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingest(spark, read_table(spark, data_dir, "extract_lines"), _folder(spark, data_dir))


def merge_extract_into_encounters(spark: SparkSession, data_dir: str) -> DataFrame:
    folder = _folder(spark, data_dir)
    delivered = ingest(spark, read_table(spark, data_dir, "extract_lines"), folder)
    replace_table(merge(read_encounters(spark, data_dir), delivered), folder, "encounters_merged")
    return read_stored(spark, folder, "encounters_merged")
