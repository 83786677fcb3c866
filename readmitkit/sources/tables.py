"""Typed access to the input tables.

Inputs are Parquet tables named after their content (``encounters``,
``id_mapping``, ``encounter_revisions``, ``extract_lines``, ``model_scores``)
inside one folder.  The encounter reader binds columns by name and casts them
to the declared schema, so a source with other physical types (or columns in
another order) still yields the same typed table; types are never inferred.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from readmitkit.schema import RAW_COLUMNS, RAW_NAMES

# At most 2**19 words of 64 bits tell which encounters may be repeated.
WORD_BITS = 19


def table_path(data_dir: str, name: str) -> str:
    """Location of a named table inside an input folder."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def table_version(spark: SparkSession, data_dir: str, name: str) -> str:
    """A digest of the table's files, which changes when any of them is added, replaced or removed.

    No column is read, only what Spark knows of each file.
    """
    files = read_table(spark, data_dir, name).select(
        "_metadata.file_path", "_metadata.file_size", "_metadata.file_modification_time").distinct()
    digest = F.xxhash64(*files.columns).cast("decimal(38,0)")
    count, total = files.agg(F.count("*"), F.sum(digest)).first()
    return f"{name} {count} {total}"


def conform_encounters(df: DataFrame) -> DataFrame:
    """Project a frame onto the 50 declared encounter columns, by name."""
    present = set(df.columns)
    cols = []
    for name, dtype in RAW_COLUMNS:
        if name in present:
            cols.append(F.col(name).cast(dtype).alias(name))
        else:
            cols.append(F.lit(None).cast(dtype).alias(name))
    return df.select(*cols)


def read_encounters(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw encounter extract, typed; re-sent copies are still present."""
    return conform_encounters(read_table(spark, data_dir, "encounters"))


def _repeated_ids(ids: DataFrame) -> DataFrame:
    """A bit table ``(word, bits)`` in which the bit of every repeated ``encounter_id`` is set.

    Its size is bounded, so some ids that occur once share a set bit.  Ids are
    dealt out before they are counted: most occur once, so counting them where
    they are read would only hold them all in memory.  The number of parts is
    given, since small ones would otherwise be joined into one per core.
    """
    parts = int(ids.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    repeated = (ids.select("encounter_id").repartition(parts, "encounter_id")
                .groupBy("encounter_id").count().where("count > 1"))
    word, bit = _bit_of_id()
    return repeated.groupBy(word.alias("word")).agg(
        F.coalesce(F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), bit)), F.lit(0)).alias("bits"))


def _bit_of_id() -> tuple[Column, Column]:
    digest = F.xxhash64("encounter_id")
    return F.shiftrightunsigned(digest, 64 - WORD_BITS), digest.bitwiseAND(F.lit(63)).cast("int")


def part_by_repeats(rows: DataFrame, ids: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``rows`` whose ``encounter_id`` occurs once in ``ids``, and the others.

    All ids are counted, but no row is shuffled.  A few rows whose id occurs
    once are among the others.  Both frames are read more than once and should
    be stored tables or projections of them.
    """
    word, bit = _bit_of_id()
    marked = rows.withColumn("__word", word).join(
        F.broadcast(_repeated_ids(ids).withColumnRenamed("word", "__word")), "__word", "left")
    repeated = F.call_function("bit_get", F.coalesce("bits", F.lit(0).cast("long")), bit) == 1
    return marked.where(~repeated).select(*rows.columns), marked.where(repeated).select(*rows.columns)


def distinct_encounters(raw: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """One row per encounter, projected onto ``columns`` (plus the key).

    A re-sent encounter is an exact copy of the original, so removing
    duplicate rows is the same as keeping one row per ``encounter_id``.  Few
    encounters are re-sent, so only rows whose id may be repeated are shuffled
    and compared as a whole.  The others stay where they were read.
    """
    cols = list(columns) if columns is not None else list(RAW_NAMES)
    if "encounter_id" not in cols:
        cols = ["encounter_id", *cols]
    once, others = part_by_repeats(raw.select(*cols), raw)
    return once.unionAll(others.distinct())
