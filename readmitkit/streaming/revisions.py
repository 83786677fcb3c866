"""The encounter correction feed.

Messages ``(revision_id, encounter_id, action, revised_at, received_at,
new values...)`` arrive out of order and some are sent twice.

Applying corrections (``apply_encounter_revisions``)
    Applying an encounter's messages in event-time order is the same as a
    field-by-field "latest wins": each field takes the value of the latest
    (``revised_at``, ``revision_id``) correction that sets it, and one void
    anywhere removes the encounter.  Both are order-independent, idempotent
    aggregates (``max_by``, ``max``), so the stream keeps them as a streaming
    aggregation per encounter: late messages still land in the right place
    and re-sent messages change nothing.  Each micro-batch appends the
    updated per-encounter states to a state log (one folder per batch,
    replaced on replay); for the current encounter table, encounters that have a
    state are joined with their latest one.  Messages with an
    unknown action, or for an unknown encounter, are set aside.

Hourly counts (``revision_counts_hourly``) and late messages
    Each message falls in the UTC hour of its ``revised_at``; it is late when
    ``received_at`` is more than 24 hours after that hour ends.  Late messages
    go to a side output.  The others are deduplicated and counted per hour and
    source in append mode: with a 26-hour watermark on event time, a window is
    emitted once, after its lateness allowance has passed, and its state is
    then dropped.  Windows still open when the feed ends are completed from
    the same rule in one batch step.
"""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from readmitkit.operators.dedup import keep_one_per_key, order_key
from readmitkit.schema import RAW_NAMES, READMIT_30_VALUE
from readmitkit.session import path_in, workspace_dir
from readmitkit.sources.sinks import read_stored, replace_table
from readmitkit.sources.tables import part_by_repeats, read_encounters, read_table
from readmitkit.streaming.kpis import kpis_from_sums
from readmitkit.streaming.sources import stream_revisions

ACTIONS = ("correct", "void")
CORRECTED_FIELDS = ["readmitted", "discharge_disposition_id", "time_in_hospital", "diag_1"]
WINDOW = "1 hour"
LATENESS_HOURS = 24
WATERMARK_DELAY = "26 hours"


def normalised_action() -> F.Column:
    return F.lower(F.trim(F.col("action")))


def encounter_states(revisions: DataFrame) -> DataFrame:
    """Per encounter: voided flag and the latest correction of each field."""
    act = normalised_action()
    correct = act == "correct"
    order = F.struct("revised_at", "revision_id")
    latest = [F.max_by(F.col(f), F.when(correct & F.col(f).isNotNull(), order)).alias(f)
              for f in CORRECTED_FIELDS]
    return (revisions.where(act.isin(*ACTIONS))
            .groupBy("encounter_id")
            .agg(F.max((act == "void").cast("int")).alias("voided"), *latest))


def apply_states(encounters: DataFrame, states: DataFrame) -> DataFrame:
    """Encounters joined with their latest states, each row tagged with a status.

    ``encounters`` may hold just the columns that are needed.
    ``status`` is ``current`` (the encounter with corrections applied),
    ``voided`` or ``unknown`` (a state whose encounter is not in the table;
    only ``encounter_id`` is set).  One outer join on the key gives all three,
    so the encounter table is read and shuffled once.
    """
    s = states.select("encounter_id", "voided", *[F.col(f).alias(f"__new_{f}") for f in CORRECTED_FIELDS])
    e = encounters.withColumn("__known", F.lit(True))
    joined = e.join(s, on="encounter_id", how="full_outer")
    status = (F.when(F.col("__known").isNull(), F.lit("unknown"))
              .when(F.coalesce(F.col("voided") == 1, F.lit(False)), F.lit("voided"))
              .otherwise(F.lit("current")))
    return joined.select(*[F.coalesce(F.col(f"__new_{c}"), F.col(c)).alias(c) if c in CORRECTED_FIELDS
                           else F.col(c) for c in encounters.columns], status.alias("status"))


def run_revision_stream(spark: SparkSession, revisions: DataFrame, folder: str) -> None:
    """Keep per-encounter states from the feed; set aside unknown actions."""
    state_log = path_in(folder, "state_log")

    def append_states(batch: DataFrame, batch_id: int) -> None:
        # Replaying a batch after a restart rewrites the same folder.
        batch.write.mode("overwrite").parquet(path_in(state_log, f"batch_id={batch_id}"))

    states = (encounter_states(revisions).writeStream.outputMode("update")
              .foreachBatch(append_states)
              .option("checkpointLocation", path_in(folder, "checkpoint_states"))
              .trigger(availableNow=True).start())
    unknown_actions = (revisions.where(~normalised_action().isin(*ACTIONS)).dropDuplicates(["revision_id"]).writeStream
                       .format("parquet").option("path", path_in(folder, "unknown_actions"))
                       .option("checkpointLocation", path_in(folder, "checkpoint_unknown_actions"))
                       .trigger(availableNow=True).start())
    states.awaitTermination()
    unknown_actions.awaitTermination()


def latest_states(spark: SparkSession, folder: str) -> DataFrame:
    log = spark.read.parquet(path_in(folder, "state_log"))
    cols = ["voided", *CORRECTED_FIELDS]
    return keep_one_per_key(log, "encounter_id", order_key("batch_id"), cols)


def build_current(spark: SparkSession, raw: DataFrame, revisions_table: DataFrame, folder: str) -> DataFrame:
    """Store the current encounter table and set aside revisions of unknown encounters.

    Only encounters that have a state or may be repeated are deduplicated by key
    and joined with the states.  All others are current as they are, and are
    added to that partition of ``encounters_by_status`` without a shuffle or sort.
    """
    states = latest_states(spark, folder)
    once, others = part_by_repeats(raw, raw.select("encounter_id").unionAll(states.select("encounter_id")))
    applied = apply_states(others.dropDuplicates(["encounter_id"]), states)
    by_status = replace_table(applied, folder, "encounters_by_status", partition_by=["status"])
    once.write.mode("append").parquet(path_in(by_status, "status=current"))
    stored = read_stored(spark, folder, "encounters_by_status")
    unknown = stored.where(F.col("status") == "unknown").select("encounter_id")
    unknown_messages = revisions_table.join(unknown, on="encounter_id", how="left_semi").distinct()
    replace_table(unknown_messages, folder, "unknown_encounters")
    return current_encounters(spark, folder)


def current_encounters(spark: SparkSession, folder: str) -> DataFrame:
    """The current encounter table kept by the correction stream under ``folder``."""
    return (read_stored(spark, folder, "encounters_by_status")
            .where(F.col("status") == "current").select(*RAW_NAMES))


def _folder(spark: SparkSession, data_dir: str, name: str) -> str:
    return path_in(workspace_dir(spark, data_dir), "streams", name)


def apply_encounter_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    folder = _folder(spark, data_dir, "revisions")
    run_revision_stream(spark, stream_revisions(spark, data_dir), folder)
    return build_current(spark, read_encounters(spark, data_dir),
                         read_table(spark, data_dir, "encounter_revisions"), folder)


def revised_readmission_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """KPIs of the corrected encounters; only the columns they need are joined with the corrections."""
    folder = _folder(spark, data_dir, "revisions")
    run_revision_stream(spark, stream_revisions(spark, data_dir), folder)
    encounters = (read_encounters(spark, data_dir)
                  .select("encounter_id", "readmitted", "time_in_hospital", "num_medications")
                  .dropDuplicates(["encounter_id"]))
    current = apply_states(encounters, latest_states(spark, folder)).where(F.col("status") == "current")
    sums = current.agg(
        F.count(F.lit(1)).alias("total_encounters"),
        F.count_if(F.col("readmitted") == READMIT_30_VALUE).alias("readmit_30_count"),
        F.sum("time_in_hospital").cast("long").alias("los_sum"),
        F.count("time_in_hospital").alias("los_n"),
        F.sum("num_medications").cast("long").alias("meds_sum"),
        F.count("num_medications").alias("meds_n"))
    return kpis_from_sums(sums)


# --------------------------------------------------------------------------
# Hourly counts and late messages
# --------------------------------------------------------------------------

def as_utc_instant(column: str) -> F.Column:
    """A stored wall-clock time (UTC, no zone) as an instant, whatever the session zone.

    The microseconds since the zone-less epoch are taken directly, so no time
    zone (and no daylight-saving gap) is involved.
    """
    micros = F.expr(f"timestampdiff(MICROSECOND, TIMESTAMP_NTZ'1970-01-01 00:00:00', `{column}`)")
    return F.timestamp_micros(micros)


def with_event_hour(revisions: DataFrame) -> DataFrame:
    event = as_utc_instant("revised_at")
    hour = F.window(event, WINDOW)
    late = as_utc_instant("received_at") > hour.end + F.expr(f"INTERVAL {LATENESS_HOURS} HOURS")
    return revisions.withColumns({"event_time": event, "__late": late})


def late_messages(revisions: DataFrame) -> DataFrame:
    delay = ((F.unix_micros(as_utc_instant("received_at"))
              - F.unix_micros(as_utc_instant("revised_at"))) / F.lit(3600000000.0))
    return (with_event_hour(revisions).where("__late")
            .select("revision_id", "encounter_id", as_utc_instant("revised_at").alias("revised_at"),
                    as_utc_instant("received_at").alias("received_at"), delay.alias("delay_hours")))


def hourly_counts(revisions: DataFrame) -> DataFrame:
    """Counted (non-late) messages per UTC hour and source; input already deduplicated."""
    source = F.upper(F.trim(F.col("source_system")))
    return (revisions.where(~F.col("__late"))
            .groupBy(F.window("event_time", WINDOW).alias("window"), source.alias("source"))
            .agg(F.count(F.lit(1)).alias("revisions"),
                 F.count_if(normalised_action() == "void").alias("voids"))
            .select(F.col("window.start").alias("window_start"), "source", "revisions", "voids"))


def run_hourly_stream(spark: SparkSession, revisions: DataFrame, folder: str) -> None:
    marked = with_event_hour(revisions)
    late = (late_messages(revisions).writeStream.format("parquet")
            .option("path", path_in(folder, "late"))
            .option("checkpointLocation", path_in(folder, "checkpoint_late"))
            .trigger(availableNow=True).start())
    counted = (marked.where(~F.col("__late"))
               .withWatermark("event_time", WATERMARK_DELAY)
               .dropDuplicatesWithinWatermark(["revision_id"]))
    counts = (hourly_counts(counted).writeStream.outputMode("append").format("parquet")
              .option("path", path_in(folder, "closed_windows"))
              .option("checkpointLocation", path_in(folder, "checkpoint_counts"))
              .trigger(availableNow=True).start())
    late.awaitTermination()
    counts.awaitTermination()


def complete_counts(spark: SparkSession, revisions_table: DataFrame, folder: str) -> DataFrame:
    """Windows emitted by the stream, plus those still open at the end of the feed.

    The stream closes windows in order of time, so only messages after the last
    closed one are counted here.
    """
    closed = spark.read.parquet(path_in(folder, "closed_windows"))
    last = closed.agg(F.unix_seconds(F.max("window_start") + F.expr(f"INTERVAL {WINDOW}"))).first()[0]
    rest = revisions_table
    if last is not None:
        end = datetime.fromtimestamp(last, UTC).strftime("%Y-%m-%d %H:%M:%S")
        rest = rest.where(f"revised_at >= TIMESTAMP_NTZ'{end}'")
    still_open = hourly_counts(with_event_hour(rest.dropDuplicates(["revision_id"])))
    return closed.select("window_start", "source", "revisions", "voids").unionByName(still_open)


def revision_counts_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    folder = _folder(spark, data_dir, "hourly")
    run_hourly_stream(spark, stream_revisions(spark, data_dir), folder)
    replace_table(complete_counts(spark, read_table(spark, data_dir, "encounter_revisions"), folder),
                  folder, "hourly_counts")
    return read_stored(spark, folder, "hourly_counts")


def late_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    folder = _folder(spark, data_dir, "hourly")
    run_hourly_stream(spark, stream_revisions(spark, data_dir), folder)
    # The side output is append-only; a message sent twice appears twice.
    return spark.read.parquet(path_in(folder, "late")).distinct()


# --------------------------------------------------------------------------
# Reference SQL (DuckDB dialect)
# --------------------------------------------------------------------------

def _current_sql_cte() -> str:
    parts = []
    for f in CORRECTED_FIELDS:
        parts.append(f"""l_{f} AS (SELECT encounter_id, {f} AS v FROM (
    SELECT encounter_id, {f}, row_number() OVER (PARTITION BY encounter_id
      ORDER BY revised_at DESC, revision_id DESC) AS rn
    FROM a WHERE act = 'correct' AND {f} IS NOT NULL) WHERE rn = 1)""")
    cols = ", ".join(f"COALESCE(l_{c}.v, e.{c}) AS {c}" if c in CORRECTED_FIELDS else f"e.{c}"
                     for c in RAW_NAMES)
    joins = "\n".join(f"LEFT JOIN l_{f} ON e.encounter_id = l_{f}.encounter_id" for f in CORRECTED_FIELDS)
    return f"""
rv AS (SELECT DISTINCT * FROM encounter_revisions),
a AS (SELECT *, lower(trim(action)) AS act FROM rv WHERE lower(trim(action)) IN ('correct', 'void')),
e AS (SELECT DISTINCT * FROM encounters),
vd AS (SELECT DISTINCT encounter_id FROM a WHERE act = 'void'),
{", ".join(parts)},
cur AS (SELECT {cols} FROM e
{joins}
WHERE e.encounter_id NOT IN (SELECT encounter_id FROM vd))"""


APPLY_ENCOUNTER_REVISIONS_SQL = f"WITH {_current_sql_cte()}\nSELECT * FROM cur"

REVISED_READMISSION_KPIS_SQL = f"""WITH {_current_sql_cte()}
SELECT COUNT(*) AS total_encounters, COUNT(*) FILTER (WHERE readmitted = '<30') AS readmit_30_count,
  CAST(((20000 * COUNT(*) FILTER (WHERE readmitted = '<30') + COUNT(*)) // (2 * COUNT(*))) / 100.0 AS DOUBLE)
    AS readmit_30_rate_pct,
  CAST(((200 * SUM(time_in_hospital) + COUNT(time_in_hospital)) // (2 * COUNT(time_in_hospital))) / 100.0
    AS DOUBLE) AS avg_los_days,
  CAST(((200 * SUM(num_medications) + COUNT(num_medications)) // (2 * COUNT(num_medications))) / 100.0
    AS DOUBLE) AS avg_num_medications
FROM cur"""

_LATE_SQL_CTE = """
rv AS (SELECT DISTINCT * FROM encounter_revisions),
m AS (SELECT *, date_trunc('hour', revised_at) AS window_start,
        received_at > date_trunc('hour', revised_at) + INTERVAL 25 HOUR AS is_late FROM rv)"""

LATE_REVISIONS_SQL = f"""WITH {_LATE_SQL_CTE}
SELECT revision_id, encounter_id, revised_at, received_at,
  CAST(epoch_us(received_at) - epoch_us(revised_at) AS DOUBLE) / 3600000000.0 AS delay_hours
FROM m WHERE is_late"""

REVISION_COUNTS_HOURLY_SQL = f"""WITH {_LATE_SQL_CTE}
SELECT window_start, upper(trim(source_system)) AS source, COUNT(*) AS revisions,
  COUNT(*) FILTER (WHERE lower(trim(action)) = 'void') AS voids
FROM m WHERE NOT is_late GROUP BY 1, 2"""
