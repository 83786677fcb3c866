"""Live readmission KPIs over encounter extracts arriving as a stream.

The stream keeps the set of encounter ids seen so far (streaming
deduplication; state lives in the checkpoint, RocksDB-backed when the
session is built with ``build_session``) and running sums of the KPI
inputs (a streaming global aggregation).  After every micro-batch the
current KPI row is published, replacing the previous one.  The checkpoint
makes a restart after a stop resume exactly where it left off, so rows are
neither lost nor counted twice; re-sent encounters are ignored however late
they come.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from readmitkit.functions.codes import flag
from readmitkit.functions.rounding import mean_half_up, pct_half_up
from readmitkit.schema import READMIT_30_VALUE
from readmitkit.session import path_in, workspace_dir
from readmitkit.streaming.sources import stream_encounters


def running_sums(encounters: DataFrame) -> DataFrame:
    """Streaming (or static) encounters -> one row of KPI sums over distinct encounters."""
    narrow = encounters.select("encounter_id", "readmitted", "time_in_hospital", "num_medications")
    return narrow.dropDuplicates(["encounter_id"]).agg(
        F.count(F.lit(1)).alias("total_encounters"),
        F.sum(flag(F.col("readmitted") == READMIT_30_VALUE)).cast("long").alias("readmit_30_count"),
        F.sum("time_in_hospital").cast("long").alias("los_sum"),
        F.count("time_in_hospital").alias("los_n"),
        F.sum("num_medications").cast("long").alias("meds_sum"),
        F.count("num_medications").alias("meds_n"))


def kpis_from_sums(sums: DataFrame) -> DataFrame:
    count = F.coalesce(F.col("readmit_30_count"), F.lit(0)).cast("long")
    return sums.select(
        "total_encounters", count.alias("readmit_30_count"),
        pct_half_up(count, "total_encounters").alias("readmit_30_rate_pct"),
        mean_half_up("los_sum", "los_n").alias("avg_los_days"),
        mean_half_up("meds_sum", "meds_n").alias("avg_num_medications"))


def run_kpi_stream(spark: SparkSession, encounters: DataFrame, folder: str) -> DataFrame:
    """Run the KPI stream over everything available now; return the published row."""
    current = path_in(folder, "current")

    def publish(batch: DataFrame, batch_id: int) -> None:
        kpis_from_sums(batch).coalesce(1).write.mode("overwrite").parquet(current)

    query = (running_sums(encounters).writeStream
             .outputMode("complete")
             .foreachBatch(publish)
             .option("checkpointLocation", path_in(folder, "checkpoint"))
             .trigger(availableNow=True)
             .start())
    query.awaitTermination()
    return spark.read.parquet(current)


def stream_readmission_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    folder = path_in(workspace_dir(spark, data_dir), "streams", "readmission_kpis")
    return run_kpi_stream(spark, stream_encounters(spark, data_dir), folder)


# --------------------------------------------------------------------------
# Reference SQL (DuckDB dialect): the final row equals the KPI mart over
# the whole table.
# --------------------------------------------------------------------------

def _kpis_sql() -> str:
    from readmitkit.plans.warehouse import MART_READMISSION_KPIS_SQL
    return MART_READMISSION_KPIS_SQL


STREAM_READMISSION_KPIS_SQL = _kpis_sql()
